"""Vectorised words and word shingles of Arrow text columns.

A word is a run of bytes other than space, tab, LF, VT, FF and CR. Words are hashed to 64 bits with
numpy over a column's UTF-8 buffer, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multipliers of the rolling hashes, modulo 2**64, and the seed of the byte codes.
BYTE_STEP = 0x9E3779B97F4A7C15
WORD_STEP = 0xC2B2AE3D27D4EB4F
BYTE_SEED = 20240301

#: Text is hashed in pieces of about this many bytes, to keep the intermediate arrays small.
PIECE_BYTES = 1 << 17


_POWERS: dict[int, np.ndarray] = {}


def _powers(step: int, count: int) -> np.ndarray:
    """`step` to the powers 0 to count - 1, kept for the next call."""
    known = _POWERS.get(step)
    if known is None or len(known) < count:
        known = np.full(max(count, PIECE_BYTES), step, np.uint64)
        known[0] = 1
        known = _POWERS[step] = np.multiply.accumulate(known)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    out = values.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        out ^= out >> np.uint64(shift)
        out *= np.uint64(factor)
    return out ^ (out >> np.uint64(33))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODES = np.random.default_rng(BYTE_SEED).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_INVERSE = pow(BYTE_STEP, -1, 1 << 64)
_WORD_INVERSE = pow(WORD_STEP, -1, 1 << 64)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def pieces(offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes of text, one row at least."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of consecutive rows, and where each row's words start in them.

    `fold` lower-cases A-Z first.
    """
    return find_words(data, offsets, fold)[:2]


def find_words(data: np.ndarray, offsets: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As `hash_words`, and the byte at which each word starts, counted from offsets[0]."""
    first, last = int(offsets[0]), int(offsets[-1])
    part, bounds = data[first:last], offsets - first
    inside = ~_SPACE[part]
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    cuts = bounds[(bounds > 0) & (bounds < len(part))]
    starts_here[cuts] = inside[cuts]
    starts = np.flatnonzero(starts_here)
    ends_here = inside.copy()
    ends_here[:-1] &= ~inside[1:]
    ends_here[cuts - 1] = inside[cuts - 1]
    ends = np.flatnonzero(ends_here) + 1
    sums = np.zeros(len(part) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _CODES)[part] * _powers(BYTE_STEP, len(part)), out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(part))[starts])
    return words, np.searchsorted(starts, bounds), starts


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of runs of values, from `starts` to before `ends`."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(WORD_STEP, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_WORD_INVERSE, len(values) + 1)[starts])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A hash of every string as a whole."""
    data, offsets = text_buffer(strings)
    parts = [np.zeros(0, np.uint64)]
    for first, past in pieces(offsets):
        at = offsets[first : past + 1] - offsets[first]
        parts.append(hash_runs(_CODES[data[offsets[first] : offsets[past]]], at[:-1], at[1:]))
    return np.concatenate(parts)


def shingle_sets(words: np.ndarray, rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct shingle hashes.

    A row with fewer than `size` words has its whole sequence as its one shingle; a row without
    words has none.
    """
    rolled = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k, factor in enumerate(_powers(WORD_STEP, size)):
        rolled += words[k : k + len(rolled)] * factor
    rolled = mix(rolled)
    for start, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if end - start >= size:
            found = np.sort(rolled[start : end - size + 1])
            keep = np.ones(len(found), bool)
            keep[1:] = found[1:] != found[:-1]
            yield found[keep]
        elif end > start:
            short = words[start:end] * _powers(WORD_STEP, end - start)
            yield mix(np.array([short.sum(dtype=np.uint64) + np.uint64(end - start)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
