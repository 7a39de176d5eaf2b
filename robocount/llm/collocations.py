"""Collocations: phrases of two or three words that stand together more often than their parts suggest.

Phrases are counted by length. A phrase can only be frequent if the phrases that it starts and ends with
are, so longer ones are counted only where a bitmap of the frequent shorter ones allows it. The counts then
lie in sorted streams, once by their first words and once by their last. Merge joins walk these streams side
by side: the first gives each phrase the count of what it starts with, the second of what it ends with, and
both give a pair the count of the most frequent triple that extends it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from robocount.llm.tables import saved
from robocount.llm.words import hash_runs, hash_strings, mix, pieces, text_buffer

#: Characters that end a piece of text, and those between words.
PIECE_ENDS, BETWEEN_WORDS = b".,;:!?\n\v\f\r", b" \t"

#: Text whose phrases are counted at once in a task, in bytes.
WINDOW_BYTES = 1 << 20

#: Size of the bitmap of frequent phrases. Were it full, more phrases would be counted, with the same result.
BITS = 1 << 27

#: Bits of one row of a bitmap aggregate.
ROW_BITS = 1 << 15

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS, _OUTSIDE = np.zeros(256, bool), np.zeros(256, bool)
_ENDS[list(PIECE_ENDS)] = _OUTSIDE[list(PIECE_ENDS + BETWEEN_WORDS)] = True


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a column, and the number, row and piece of each word in it."""
    data, offsets = text_buffer(texts)
    data, offsets = _LOWER[data[offsets[0] : offsets[-1]]], offsets - offsets[0]
    inside = np.concatenate([[False], ~_OUTSIDE[data], [False]])
    rows = np.unique(offsets[1:-1])
    joins = rows[inside[rows] & inside[rows + 1]]  # one row ends in a word and the next starts with one
    bounds = np.sort(np.concatenate([np.flatnonzero(inside[1:] != inside[:-1]), joins, joins]))
    if not len(bounds):
        return pa.array([], pa.large_string()), bounds, bounds, bounds
    strings = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
    strings = strings.dictionary_encode()  # words take turns with what lies between them
    starts = bounds[::2]
    words = strings.indices.to_numpy()[::2].astype(np.int64)
    return strings.dictionary, words, np.searchsorted(offsets, starts, "right") - 1, np.searchsorted(np.flatnonzero(_ENDS[data]), starts)


def phrase_bits(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, langs: np.ndarray) -> np.ndarray:
    """The bits of phrases, given the hashes of words, where each phrase lies in them, and its language's hash."""
    return (mix(hash_runs(words, starts, ends) + langs) % np.uint64(BITS)).astype(np.int64)


def count_phrases(langs: pa.Array, texts: pa.Array, size: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """`lang`, `phrase` and `count` of the phrases of `size` words in some texts.

    For single words the empty phrase counts all words of a language. Longer phrases are left out if the
    bitmap `frequent` lacks what they start or end with.
    """
    known, word, row, piece = _words(texts)
    coded = langs.dictionary_encode()
    lang = coded.indices.to_numpy().astype(np.int64)[row]
    at = np.arange(max(len(word) - size + 1, 0))
    at = at[(row[at] == row[at + size - 1]) & (piece[at] == piece[at + size - 1])]
    if frequent is not None and len(at):
        of_word, of_lang = hash_strings(known)[word], hash_strings(coded.dictionary)[lang]
        for skipped in (0, 1):
            bit = phrase_bits(of_word, at + skipped, at + skipped + size - 1, of_lang[at])
            at = at[(frequent[bit >> 3] >> (bit & 7) & 1) == 1]
    numbers, span = lang[at], max(len(coded.dictionary), 1)
    for place in range(size):
        if span > (1 << 62) // max(len(known), 1):
            numbers, span = np.unique(numbers, return_inverse=True)[1], len(at)
        numbers, span = numbers * len(known) + word[at + place], span * len(known)
    _, first, counts = np.unique(numbers, return_index=True, return_counts=True)
    chosen = at[first]
    phrases = pc.binary_join_element_wise(*[known.take(pa.array(word[chosen + place])) for place in range(size)], pa.scalar(" ", pa.large_string()))
    of = coded.dictionary.take(pa.array(lang[chosen]))
    if size == 1:
        phrases = pa.concat_arrays([phrases, pa.array([""] * len(coded.dictionary), pa.large_string())])
        of = pa.concat_arrays([of, coded.dictionary])
        counts = np.append(counts, np.bincount(lang, minlength=len(coded.dictionary)))
    return pa.RecordBatch.from_arrays([of.cast(pa.string()), phrases.cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "count"])


def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The languages and texts of some batches in windows of about WINDOW_BYTES of text, one row at least.

    Only the texts of one window are copied, however large the batches are. Memory that the last batch needed is
    given back before the next.
    """
    held, held_bytes = [], 0

    def window() -> tuple[pa.Array, pa.Array]:
        return tuple(pa.concat_arrays([part.column(c).cast(pa.large_string()) for part in held]) for c in (0, 1))

    for batch in batches:
        pa.default_memory_pool().release_unused()
        offsets = text_buffer(batch.column(1))[1]
        for first, past in pieces(offsets, WINDOW_BYTES):
            size = int(offsets[past] - offsets[first])
            if held and held_bytes + size > WINDOW_BYTES:
                yield window()
                held, held_bytes = [], 0
            held.append(batch.slice(first, past - first))
            held_bytes += size
    if held:
        yield window()


def counted_phrases(documents: DataFrame, size: int, least: int, shorter: DataFrame | None = None) -> DataFrame:
    """`lang`, `phrase` and `count` of all phrases of `size` words that occur `least` times in `documents`.

    `shorter` holds the frequent phrases of one word less.
    """
    shared = None if shorter is None else documents.sparkSession.sparkContext.broadcast(_bitmap(shorter))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = None if shared is None else shared.value
        for langs, texts in windows(batches):
            yield count_phrases(langs, texts, size, frequent)

    found = documents.mapInArrow(count, "lang string, phrase string, count bigint")
    return found.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | (F.col("phrase") == ""))


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap of BITS bits in which those of `phrases` are set."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch.column(1).cast(pa.large_string()), " ")
            bounds = words.offsets.to_numpy().astype(np.int64) - words.offsets[0].as_py()
            found = phrase_bits(hash_strings(words.flatten()), bounds[:-1], bounds[1:], hash_strings(batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(found // ROW_BITS), pa.array(found % ROW_BITS)], ["row", "bit"])

    rows = phrases.where("phrase != ''").select("lang", "phrase").mapInArrow(bits, "row bigint, bit bigint")
    bitmap = np.zeros((BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row in rows.groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():  # 4,096 rows at most
        bitmap[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def _part(first: int, words: int) -> Column:
    """`words` words of the column `phrase` from word number `first` on."""
    return F.array_join(F.slice(F.split("phrase", " "), first, words), " ")


def _merged(stream: DataFrame, part: Column, counts: DataFrame, *columns: Column) -> DataFrame:
    """`stream` with columns of the row of `counts` whose phrase is `part`, by a merge join of both."""
    side = counts.select(F.col("lang").alias("side_lang"), F.col("phrase").alias("side_phrase"), *columns)
    met = stream.withColumn("part", part).join(side.hint("merge"), (F.col("lang") == F.col("side_lang")) & (F.col("part") == F.col("side_phrase")))
    return met.drop("part", "side_lang", "side_phrase")


def _score(left: str, right: str, words: int) -> Column:
    """A cut after `words` words: its score in millionths, rounded down, and the counts of both sides."""
    wide = [f"CAST({name} AS DECIMAL(15, 0))" for name in ("a", left, right)]
    score = F.expr(f"{wide[0]} * {wide[0]} * 1000000 DIV ({wide[1]} * {wide[2]})")
    return F.struct(score.alias("score"), F.lit(words).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"))


def mine_collocations(documents: DataFrame, least: int = 10, best: int = 2000, covered: int = 50, lang: str = "lang", text: str = "text") -> DataFrame:
    """Each language's `best` phrases: `lang`, `rank` from 1, `phrase`, `a`, `l`, `r`, `n` and `score`.

    Text is cut at full stops, commas, colons, semicolons, exclamation and question marks and line ends, and
    what lies between into words at spaces and tabs, A to Z in lower case. A phrase of two or three words
    within one piece is a candidate if it occurs `least` times. `a` counts it, `l` and `r` what lies before
    and after a cut, and `n` all words of the language. The score is a * a / (l * r) in millionths, rounded
    down, at the cut where it is lowest, the first of equal ones. A pair goes if a candidate of three words
    that holds it occurs in `covered` percent of its places. Ties rank by `a`, then by the phrase's bytes.

    Rows without a language count as `und`, null and empty texts have no words, repeated rows count each, an
    empty table gives no rows, and other columns are ignored. Counts may reach 10 to the power of 15.
    """
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    words = saved(counted_phrases(texts, 1, least), "words")
    pairs = saved(counted_phrases(texts, 2, least, words), "pairs")
    triples = saved(counted_phrases(texts, 3, least, pairs), "triples")

    count = F.col("count")
    pairs = _merged(pairs.withColumnRenamed("count", "a"), _part(1, 1), words, count.alias("l"))
    pairs = saved(_merged(pairs, _part(2, 1), words, count.alias("r")), "pairs")
    triples = _merged(triples.withColumnRenamed("count", "a"), _part(1, 2), pairs, F.col("l").alias("l1"), F.col("a").alias("l2"))
    triples = saved(_merged(triples, _part(2, 2), pairs, F.col("a").alias("r1"), F.col("r").alias("r2")), "triples")

    longer = [triples.select("lang", part.alias("phrase"), F.col("a").alias("longest")) for part in (_part(1, 2), _part(2, 2))]
    longer = longer[0].unionByName(longer[1]).groupBy("lang", "phrase").agg(F.max("longest").alias("longest"))
    kept = pairs.join(longer.hint("merge"), ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longest") < covered * F.col("a"), F.lit(True)))
    scored = kept.select("lang", "phrase", "a", _score("l", "r", 1).alias("of")).unionByName(
        triples.select("lang", "phrase", "a", F.least(_score("l1", "r1", 1), _score("l2", "r2", 2)).alias("of"))
    )
    order = [F.col("of.score").desc(), F.col("a").desc(), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))  # a language's best are among the best of its shares
    shares = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("place") <= best)
    ranked = shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= best)
    total = F.broadcast(words.where("phrase = ''").select("lang", count.alias("n")))  # a row for each language
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "of.l", "of.r", "n", "of.score")
