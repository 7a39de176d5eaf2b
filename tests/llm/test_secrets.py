"""Secret scan against a plain scan of every pattern, and its checksums.

All credentials here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

from pyspark.sql import Row

from robocount.llm import secrets

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)


def plain(text):
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(spans, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def test_base_kinds_match_a_plain_scan():
    pick = random.Random(3)
    parts = ["password", "PassWd", "token", "API_KEY", "apikey", "secret", "=", ": ", '"', " ", "AKIA", "AKIAQQ", "x" * 12,
             "0123456789abcdef", "ABCDEFGHIJKLMNOP", "é", "İ", "ſecret", "-", "\n", "deadbeef", "K"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 14)))
        assert secrets.find_secrets(text) == plain(text), text


def crc_token(body):
    check, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        check, digit = divmod(check, 62)
        digits = secrets.BASE_62[digit] + digits
    return "ghp_" + body + digits


def test_checksums_decide():
    token = crc_token("a1B2" * 7 + "zz")
    assert ("repository", 4, 44) in secrets.find_secrets(f"see {token}.")
    assert secrets.find_secrets(f"see {token[:-1]}{'0' if token[-1] != '0' else '1'}.") == []
    raw = bytes.fromhex("0488ade4") + bytes(range(74))
    number, key = int.from_bytes(raw + hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4], "big"), ""
    while number:
        number, digit = divmod(number, 58)
        key = secrets.BASE_58[digit] + key
    assert secrets.find_secrets(key) == [("wallet", 0, 111)]
    assert secrets.find_secrets(key[:-1] + ("a" if key[-1] != "a" else "b")) == []
    assert secrets.bech32_key_holds("A12UEL5L")  # the shortest valid string of the format's public description
    assert not secrets.bech32_key_holds("A12UEL5Q")


def test_odd_rows(spark):
    long = "word " * 60_000 + "token=abcdefghijkl"
    rows = [Row(doc_id=1, text=None, secrets="x", key=1), Row(doc_id=None, text="", secrets=None, key=2),
            Row(doc_id=2, text=long, secrets="", key=None), Row(doc_id=2, text=long, secrets="", key=None)]
    found = secrets.scan_secrets(spark.createDataFrame(rows))
    assert found.columns == ["doc_id", "secrets"]
    got = {(r.doc_id, tuple(tuple(s) for s in r.secrets)) for r in found.collect()}
    assert got == {(1, ()), (None, ()), (2, (("assign", 300_000, 300_018),))}
    assert found.limit(0).count() == 0
    assert secrets.scan_secrets(spark.createDataFrame(rows).limit(0)).count() == 0
