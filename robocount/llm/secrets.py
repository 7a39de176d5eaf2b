"""Secret scan: a keyword automaton finds hits, anchored patterns and checksums confirm them.

One Aho-Corasick pass over the ASCII-lowered text finds every keyword at once. Only at those hits is
a pattern tried, anchored at the hit, so the expensive patterns never run over plain prose. Kinds
that embed a checksum in the token are kept only when it holds.
"""

from __future__ import annotations

import functools
import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE_58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH_32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"


def crc_token_holds(token: str) -> bool:
    """Whether the last six base-62 digits are the CRC-32 of the thirty characters before them."""
    body, check = token[-36:-6], 0
    for c in token[-6:]:
        check = check * 62 + BASE_62.index(c)
    return check == zlib.crc32(body.encode())


def base58_key_holds(token: str) -> bool:
    """Whether a base-58 key ends in the first four bytes of its double SHA-256."""
    number = 0
    for c in token:
        number = number * 58 + BASE_58.index(c)
    if number.bit_length() > 8 * 82:
        return False
    raw = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def bech32_key_holds(token: str) -> bool:
    """Whether a bech32 string's six check characters hold."""
    prefix, _, data = token.lower().rpartition("1")
    values = [ord(c) >> 5 for c in prefix] + [0] + [ord(c) & 31 for c in prefix] + [BECH_32.index(c) for c in data]
    state = 1
    for value in values:
        top, state = state >> 25, (state & 0x1FFFFFF) << 5 ^ value
        for i, term in enumerate((0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)):
            state ^= term if top >> i & 1 else 0
    return state == 1


#: Kind: its keywords in lower case, the pattern tried at each hit, and the test of a match.
KEYWORD_KINDS = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        lambda found: found.end(2) - found.start(2) >= 12,
    ),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda found: found.end() - found.start() >= 18),
    "repository": (
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(r"(gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        lambda found: crc_token_holds(found[0]),
    ),
    "wallet": (
        ("xprv",),
        re.compile(rf"xprv[{BASE_58}]{{107}}(?![A-Za-z0-9])"),
        lambda found: base58_key_holds(found[0]),
    ),
    "identity": (
        ("age-secret-key-1",),
        re.compile(rf"AGE-SECRET-KEY-1[{BECH_32.upper()}]{{58}}(?![A-Za-z0-9])"),
        lambda found: bech32_key_holds(found[0]),
    ),
}

#: A run of lower-case hex digits has no keyword; its own length is the filter.
HEX_RUN = re.compile(r"[0-9a-f]{16,}")

#: All kinds, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "repository", "wallet", "identity")


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind, (keywords, _, _) in KEYWORD_KINDS.items():
        for word in keywords:
            words.add_word(word, (len(word) - 1, kind))
    words.make_automaton()
    return words


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of one text in code points, by start and then kind.

    Spans of one kind never overlap: a match, kept or not, is passed over before the next is tried.
    """
    if not text:
        return []
    lowered = text.lower() if text.isascii() else text.encode().lower().decode()
    spans = [("hex", found.start(), found.end()) for found in HEX_RUN.finditer(text)]
    passed = dict.fromkeys(KEYWORD_KINDS, 0)
    for last, (back, kind) in _automaton().iter(lowered):
        _, pattern, holds = KEYWORD_KINDS[kind]
        if last - back >= passed[kind] and (found := pattern.match(text, last - back)):
            passed[kind] = found.end()
            if holds(found):
                spans.append((kind, found.start(), found.end()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key and its `secrets`: an array of (kind, first, past), in code points.

    Rows are scanned whole and one by one: repeated rows and null keys come back as they are, and a
    null or empty text has an empty array. Other columns are ignored, whatever their names.
    """
    span = pa.struct([("kind", pa.string()), ("first", pa.int64()), ("past", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [dict(zip(("kind", "first", "past"), one, strict=True)) for one in find_secrets(text)]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["key", "secrets"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    spans = "array<struct<kind:string,first:bigint,past:bigint>>"
    return rows.mapInArrow(scan, f"key {kind}, secrets {spans}").withColumnRenamed("key", key)
