"""Token packing: ids as the tokenizer gives them, and every one in exactly one place."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from robocount.llm import balanced_packing, token_ids

ODD = [" ", "  ", "\n", "\t", "a", "b'", " é", " ", "　", "1", "!", "'s", "\x85", "\x1c", "\r\n", "漢", " ", " <|endoftext|>", "🙂", "\x00"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def whole_text(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_whole_texts(path, monkeypatch):
    monkeypatch.setattr(token_ids, "KNOWN_PARTS", 500)
    monkeypatch.setattr(token_ids, "STEP_BYTES", 2000)
    pick, encode = random.Random(3), whole_text(path)
    texts = ["".join(pick.choice(ODD) for _ in range(pick.randint(0, 30))) for _ in range(5000)] + [None]
    with open(path, encoding="utf-8") as file:
        ids, bounds = token_ids.Encoder(file.read()).encode(pa.array(texts))
    assert all(encode(text) == ids[a:b].tolist() for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True))


def test_balanced_sequences_are_full():
    pick = random.Random(8)
    for _ in range(40):
        sizes = np.array([pick.randint(1, pick.choice([20, 90, 300])) for _ in range(pick.randint(1, 200))])
        pieces, left, count = balanced_packing.balance(sizes, 64)
        filled = collections.Counter()
        for _, _, length, sequence, offset in pieces:
            assert filled[sequence] == offset
            filled[sequence] += length
        assert set(filled.values()) <= {64} and len(filled) == count
        assert sum(n for _, _, n in left) == sizes.sum() - 64 * count < 64


def test_costs_are_balanced():
    """One long document a sequence, rather than two in one and none in another."""
    pieces, left, count = balanced_packing.balance(np.array([50] * 8 + [7] * 16), 64)
    assert count == 8 and not left
    assert sorted(sequence for item, _, _, sequence, _ in pieces if item < 8) == list(range(8))


def test_every_id_is_packed_once(spark, path, monkeypatch):
    pick, encode = random.Random(2), whole_text(path)
    rows = [(i, "".join(pick.choice(ODD) for _ in range(pick.choice([0, 3, 40, 130, 30_000 if i == 7 else 50]))), 0) for i in range(300)]
    rows += [(-1, None, 0), (None, "twice", 0), (None, "twice", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(2)
    out = balanced_packing.pack_tokens(table, path, capacity=128, end=1).collect()
    of_document, of_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for piece in out:
        assert len(piece.ids) == 4 * piece.length > 0
        of_document[piece.doc_id].append((piece.start, np.frombuffer(piece.ids, "<u4").tolist(), piece.doc_tokens))
        of_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for key, text, _ in rows[:-2]:
        expected = [*encode(text), 1]
        assert [i for _, ids, _ in sorted(of_document[key]) for i in ids] == expected
        assert {total for _, _, total in of_document[key]} == {len(expected)}
    assert sum(len(ids) for _, ids, _ in of_document[None]) == 2 * len([*encode("twice"), 1])
    for places in of_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128 and end.bit_count() == 1
    assert balanced_packing.pack_tokens(table.limit(0), path).count() == 0
