"""Token ids of Arrow text columns by a byte-level BPE tokenizer.

Such a tokenizer never joins a word with what lies before its space, nor with a punctuation mark after it.
A column is therefore cut there, every distinct part is encoded once, and the ids are gathered with numpy.
"""

from __future__ import annotations

import functools
import os
import string

import numpy as np
import pyarrow as pa

from robocount.llm.words import pieces, text_buffer

#: Text encoded at once, in bytes, and known parts kept for the next texts; beyond it they are forgotten.
STEP_BYTES, KNOWN_PARTS = 1 << 22, 1 << 20

#: Bytes that start a visible character: ASCII ones, and letters of two bytes. White space of other
#: scripts starts with none of them.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = _VISIBLE[0xC3:0xE0] = True

#: ASCII letters and digits, and the punctuation marks of ASCII.
_WORD = np.isin(np.arange(256), np.frombuffer(string.ascii_letters.encode() + string.digits.encode(), np.uint8))
_MARK = np.isin(np.arange(256), np.frombuffer(string.punctuation.encode(), np.uint8))


@functools.lru_cache(maxsize=1)
def shared_encoder(tokenizer: str) -> Encoder:
    """This process's encoder; the tasks it runs in turn share the parts they know."""
    return Encoder(tokenizer)


class Encoder:
    """Encodes texts; strings that name special tokens are ordinary text."""

    def __init__(self, tokenizer: str) -> None:
        """`tokenizer` is the text of a tokenizer's JSON file."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark deals the work out
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _numbers(self, parts: list[str]) -> np.ndarray:
        """The number of each part among the known ones."""
        new = [part for part in parts if part not in self._known]
        if new:
            found = [e.ids for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
            self._known.update(zip(new, range(len(self._ends) - 1, len(self._ends) - 1 + len(new)), strict=True))
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
            self._ids = np.concatenate([self._ids, flat])
        return np.fromiter(map(self._known.__getitem__, parts), np.int64, len(parts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column, and where each row's ids start in them; null texts have none."""
        data, offsets = text_buffer(texts)
        ids, bounds = [], [np.zeros(1, np.int64)]
        for first, past in pieces(offsets, STEP_BYTES):
            found, ends = self._encode(data[offsets[first] : offsets[past]], offsets[first : past + 1] - offsets[first])
            ids.append(found)
            bounds.append(bounds[-1][-1] + ends)
        return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate(bounds)

    def _encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > KNOWN_PARTS:
            self._forget()
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
        cut[1:-1] |= _WORD[data[:-1]] & _MARK[data[1:]]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data)))
        parts = parts.dictionary_encode()
        number = self._numbers(parts.dictionary.to_pylist())[parts.indices.to_numpy()] if len(cuts) > 1 else cuts[:0]
        starts, sizes = self._ends[number], self._ends[number + 1] - self._ends[number]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(cuts, offsets[1:])]
