"""Near copies: an exact similarity join on word shingles with adaptive multi-match prefixes.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold. All shingles are
put in one order, common ones last. Sets that link share at least `need` shingles among the first
`size - least overlap + need` of each, for any `need`. A text whose first shingles are common would
meet many others by chance, so its prefix is lengthened and more shared shingles are asked of its
partners before a pair is verified; the lengths weigh the estimated cost of both.

Texts with the same set are one class, so copies cost nothing more. Only components are asked for:
neighbours in the shingles' lists are linked first, and then only pairs between different components
are compared, so a large family of near copies is not compared pair by pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from robocount.llm.components import components
from robocount.llm.tables import saved
from robocount.llm.words import hash_words, mix, pieces, shingle_sets, text_buffer

#: Common shingles known to every task at most, and how often one has to occur in a block to be counted.
COMMON, SEEN = 400_000, 3
#: Shingles that a task holds before it passes on what it found.
BLOCK = 1_000_000
#: Required matches beyond the first, as shares of the set's size, from which each text takes the cheapest.
LENGTHS = (0.0, 1 / 32, 1 / 16, 1 / 8)
#: Cost of verifying a pair, in postings, and partners expected by a shingle that isn't common.
PAIR_COST, PARTNERS = 50.0, 0.05
#: Shingles of the classes in one group of a verifying task, about; and partner lists that a task adds up.
GROUP_SHINGLES, GROUP_LISTS = 2_000_000, 2000
#: The last eight bits of a class's number tell its size: the logarithm in steps of 1 / SIZE_STEPS.
SIZE_STEPS = 15
#: Needed texts up to this number are found by a broadcast of their keys, more by a shuffle.
BROADCAST_KEYS = 500_000


def _sets(batch: pa.RecordBatch, words: int, column: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """(row, shingle set) of each text of a batch."""
    data, offsets = text_buffer(batch.column(column))
    for first, past in pieces(offsets):
        yield from enumerate(shingle_sets(*hash_words(data, offsets[first : past + 1]), words), first)


def _class_of(shingles: np.ndarray) -> int:
    """A number for a set, the same for equal sets; its last eight bits tell the size."""
    number = int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])
    return number & ~255 | min(255, int(math.log(len(shingles)) * SIZE_STEPS))


def _reach(percent: int) -> int:
    """How far the size bits of two classes that link can lie apart."""
    return int(math.log(100 / percent) * SIZE_STEPS) + 1


def _rows(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _classes(rows: DataFrame, words: int) -> DataFrame:
    """(key, row, size, class) of every text, and (shingle, seen) of those that recur within a block."""
    key = rows.schema["key"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def recurring() -> pa.RecordBatch:
            shingles, seen = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            often = seen >= SEEN
            count = int(often.sum())
            blank = pa.nulls(count, pa.int64())
            columns = [pa.nulls(count, kind), blank, blank, blank, pa.array(shingles[often].view(np.int64)), pa.array(seen[often])]
            return pa.RecordBatch.from_arrays(columns, names)

        kind, names = pa.int64(), ["key", "row", "size", "class", "shingle", "seen"]
        for batch in batches:
            kind, sizes, classes = batch.column(0).type, [], []
            for _, shingles in _sets(batch, words):
                sizes.append(len(shingles))
                classes.append(_class_of(shingles) if len(shingles) else None)
                held.append(shingles)
                count += len(shingles)
                if count >= BLOCK:
                    yield recurring()
                    held, count = [], 0
            blank = pa.nulls(batch.num_rows, pa.int64())
            columns = [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), blank, blank]
            yield pa.RecordBatch.from_arrays(columns, names)
        if held:
            yield recurring()

    return rows.mapInArrow(describe, f"key {key}, row long, size long, class long, shingle long, seen long")


def _common(found: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, at most COMMON, in ascending order, and how often they were seen."""
    counts = saved(found.where("shingle is not null").groupBy("shingle").agg(F.sum("seen").alias("seen")), "shingles")
    step = F.floor(F.log2("seen") * 4)
    least, total = 0, 0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > COMMON:
            least = row["step"] + 1
            break
    table = counts.where(step >= least).toArrow()
    shingles, seen = table["shingle"].to_numpy().view(np.uint64), table["seen"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], seen[order]


def _prefix(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[np.ndarray, int]:
    """The shingles that a set shows to others, and how many of them a partner has to share."""
    known, seen = common
    at = np.minimum(np.searchsorted(known, shingles), max(len(known) - 1, 0))
    usual = known[at] == shingles if len(known) else np.zeros(len(shingles), bool)
    frequent, often = shingles[usual], seen[at[usual]] if len(known) else np.zeros(0)
    order = np.argsort(often, kind="stable")
    ordered = np.concatenate([shingles[~usual], frequent[order]])
    partners = np.cumsum(np.concatenate([np.full(len(shingles) - len(frequent), PARTNERS), often[order]]))
    overlap = -(-percent * len(shingles) // 100)
    best = None
    for share in LENGTHS:
        need = min(1 + int(share * len(shingles)), overlap)
        length = len(shingles) - overlap + need
        cost = length + PAIR_COST * partners[length - 1] / need
        if best is None or cost < best[0]:
            best = cost, length, need
    return ordered[: best[1]], best[2]


def _postings(rows: DataFrame, words: int, percent: int, common, parts: int) -> DataFrame:
    """Prefix shingles of all classes, packed by part: a shingle's 32 upper bits, its class and its need.

    Two shingles of a part that agree in those bits only propose a pair more, which is verified.
    """
    shared = rows.sparkSession.sparkContext.broadcast(common)

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, known = [], 0, set()

        def packed() -> pa.RecordBatch:
            shingles, sizes = np.concatenate([h[0] for h in held]), [len(h[0]) for h in held]
            classes, needs = (np.repeat(np.array([h[i] for h in held], kind), sizes) for i, kind in ((1, np.int64), (2, np.int32)))
            part = (shingles % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            places = (shingles >> np.uint64(32)).astype(np.uint32)
            columns = {name: [c[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for name, c in (("places", places), ("classes", classes), ("needs", needs))}
            return _rows(part=np.arange(parts, dtype=np.int32), **columns)

        for batch in batches:
            for _, shingles in _sets(batch, words, 0):
                if len(shingles) and (name := _class_of(shingles)) not in known:
                    known.add(name)
                    prefix, need = _prefix(shingles, shared.value, percent)
                    held.append((prefix, name, need))
                    count += len(prefix)
                if count >= BLOCK:
                    yield packed()
                    held, count = [], 0
        if held:
            yield packed()

    return rows.select("text").mapInArrow(show, "part int, places binary, classes binary, needs binary")


def _shared(postings: DataFrame) -> DataFrame:
    """(shingle, class, need, next_class, next_need) of shingles in several classes, each with the next."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for part, *blobs in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                places, classes, needs = (np.frombuffer(b, kind) for b, kind in zip(blobs, (np.uint32, np.int64, np.int32), strict=True))
                held.append((places.astype(np.int64) + (part << 32), classes, needs))
        if not held:
            return
        shingle, classes, needs = (np.concatenate([h[i] for h in held]) for i in range(3))
        held.clear()
        order = np.argsort(shingle, kind="stable")
        again = shingle[order[1:]] == shingle[order[:-1]]
        order = order[np.concatenate([again, [False]]) | np.concatenate([[False], again])]
        order = order[np.lexsort((classes[order], classes[order] & 255, shingle[order]))]  # like sizes side by side
        shingle, classes, needs = shingle[order], classes[order], needs[order]
        new = np.ones(len(order), bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (classes[1:] != classes[:-1])
        shingle, classes, needs = shingle[new], classes[new], needs[new]
        last = np.ones(len(shingle), bool)
        last[:-1] = shingle[1:] != shingle[:-1]
        single = last & np.concatenate([[True], last[:-1]])[: len(last)]
        following = (pa.array(np.roll(c, -1), mask=last) for c in (classes, needs))
        table = pa.table(dict(zip(("shingle", "class", "need", "next_class", "next_need"), (shingle, classes, needs, *following), strict=True)))
        yield from table.filter(pa.array(~single)).to_batches(max_chunksize=100_000)

    dealt = postings.repartition("part")
    return dealt.mapInArrow(gather, "shingle long, class long, need int, next_class long, next_need int")


def _partners(shared: DataFrame, roots: DataFrame, classes: int, percent: int) -> DataFrame:
    """(class, partners): classes of other components, of like size, that share enough shingles.

    A shingle whose classes are all in one component is left out before any pair is formed.
    """
    named = shared.select("shingle", "class", "need").join(roots.toDF("class", "root"), "class", "left")
    named = named.withColumn("root", F.coalesce("root", "class"))
    apart = named.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    lists = named.join(apart.select("shingle"), "shingle").repartition("shingle")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        shingle, classes, needs, roots = (table[c].to_numpy() for c in ("shingle", "class", "need", "root"))
        order = np.lexsort((classes & 255, shingle))
        shingle, classes, needs, roots = shingle[order], classes[order], needs[order], roots[order]
        found, count, row, apart = [], 0, np.arange(len(shingle)), 1
        while len(row := row[row + apart < len(shingle)]):
            row = row[(shingle[row] == shingle[row + apart]) & ((classes[row + apart] & 255) - (classes[row] & 255) <= reach)]
            differ = row[roots[row] != roots[row + apart]]
            found.append((differ, differ + apart))
            count, apart = count + len(differ), apart + 1
            if count >= BLOCK:
                yield _merged(found, classes, needs)
                found, count = [], 0
        if count:
            yield _merged(found, classes, needs)

    reach = _reach(percent)
    columns = ("shingle", "class", "need", "root")
    found = lists.select(*columns).mapInArrow(pair, "class long, partners array<long>, needs array<int>, times array<int>")
    group = F.pmod(F.shiftright("class", 8), F.lit(max(1, -(-classes // GROUP_LISTS)))).cast("int")

    def total(table: pa.Table) -> pa.Table:
        one, other = _unpacked(table, "partners")
        needs, times = (_unpacked(table, name)[1] for name in ("needs", "times"))
        order = np.lexsort((other, one))
        one, other, needs, times = one[order], other[order], needs[order], times[order]
        start = _changes(one, other)
        start = start[np.add.reduceat(times, start) >= needs[start]]
        return pa.Table.from_batches([_packed(one[start], partners=other[start])])

    return found.withColumn("group", group).groupBy("group").applyInArrow(total, "class long, partners array<long>")


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _unpacked(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """A column of arrays laid end to end, and the class of each element."""
    lists = [chunk for chunk in table[name].chunks]
    sizes = np.concatenate([np.zeros(0, np.int64), *(np.diff(c.offsets.to_numpy()) for c in lists)])
    return np.repeat(table["class"].to_numpy(), sizes), np.concatenate([c.flatten().to_numpy() for c in lists])


def _packed(one: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each class in the sorted column `one`, with the other columns as arrays."""
    start = _changes(one)
    cuts = pa.array(np.append(start, len(one)).astype(np.int32))
    return _rows(**{"class": one[start]}, **{name: pa.ListArray.from_arrays(cuts, pa.array(c)) for name, c in columns.items()})


def _merged(found: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, needs: np.ndarray) -> pa.RecordBatch:
    """One row a class: its partners, the matches each pair needs, and how many it has here."""
    one, other = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    need = np.minimum(needs[one], needs[other])
    one, other = np.sort([classes[one], classes[other]], axis=0)
    order = np.lexsort((other, one))
    one, other, need = one[order], other[order], need[order]
    start = _changes(one, other)
    times = np.diff(np.append(start, len(one))).astype(np.int32)
    return _packed(one[start], partners=other[start], needs=need[start], times=times)


def _size_groups(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each value of the size bits, the first of its groups and how many it is split into.

    Sizes with few shingles in all share a group, those with many are split.
    """
    held_by = np.zeros(256)
    for row in pairs.groupBy(F.col("class").bitwiseAND(255).alias("size")).count().collect():
        held_by[row["size"]] = row["count"] * math.exp(row["size"] / SIZE_STEPS)
    first, split = np.zeros(256, np.int64), np.maximum(1, np.ceil(held_by / GROUP_SHINGLES)).astype(np.int64)
    group = held = 0
    for size, shingles in enumerate(held_by.tolist()):
        if held and held + shingles > GROUP_SHINGLES:
            group, held = group + 1, 0
        first[size] = group
        group, held = group + int(split[size]) - 1, held + shingles
    return first, split


def _verified(pairs: DataFrame, documents: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, root) links among the classes of `pairs` (class, packed partners) that are similar enough.

    Classes are dealt into groups of like size, and a task compares two groups: a set travels once to
    each group it has partners in, not once for each pair, and partners are of like size.
    """
    pairs = saved(pairs, "partners")
    first, split = _size_groups(pairs)

    def cells_of(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        groups = [first[names & 255] + (names >> 8) % split[names & 255] for names in (one, other)]
        return np.minimum(*groups) << 32 | np.maximum(*groups)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = _unpacked(pa.Table.from_batches([batch]), "partners")
            cell = cells_of(one, other)
            order = np.lexsort((one, cell))
            cell, one, other = cell[order], one[order], other[order]
            start = _changes(cell, one)
            cuts = pa.array(np.append(start, len(one)).astype(np.int32))
            yield _rows(**{"class": one[start]}, cell=cell[start], partners=pa.ListArray.from_arrays(cuts, pa.array(other)))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            one, other = _unpacked(table, "partners")
            cell = cells_of(one, other)
            both = np.unique(np.stack([np.tile(cell, 2), np.concatenate([one, other])]), axis=1)
            yield _rows(cell=both[0], **{"class": both[1]})

    cells = saved(pairs.mapInArrow(deal, "class long, cell long, partners array<long>"), "pairs")
    wanted = cells.mapInArrow(members, "cell long, class long").groupBy("class").agg(F.collect_set("cell").alias("cells"))
    wanted = saved(wanted.join(classes, "class").select("row", "class", "cells"), "wanted")
    if wanted.count() <= BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    texts = documents.join(wanted, "row").select("text", "class", "cells")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()  # rows equal in key and text share a number, and one of them is enough
        for batch in batches:
            names, cells = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            held, size = [], 0
            for row, shingles in _sets(batch, words, 0):
                if len(shingles) and names[row] not in sent and _class_of(shingles) == names[row]:
                    sent.add(names[row])
                    held += [(cell, names[row], shingles.tobytes()) for cell in cells[row]]
                    size += len(shingles) * len(cells[row])
                if size >= BLOCK:
                    yield _rows(**dict(zip(("cell", "class", "shingles"), zip(*held, strict=True), strict=True)))
                    held, size = [], 0
            if held:
                yield _rows(**dict(zip(("cell", "class", "shingles"), zip(*held, strict=True), strict=True)))

    def compare(table: pa.Table) -> pa.Table:
        given = pyarrow.compute.is_valid(table["shingles"])
        own = table.filter(given)
        sets = {c: np.frombuffer(s.as_buffer(), np.uint64) for c, s in zip(own["class"].to_pylist(), own["shingles"], strict=True)}
        asked = _unpacked(table.filter(pyarrow.compute.invert(given)), "partners")
        root: dict[int, int] = {}

        def top(node: int) -> int:
            while (above := root.get(node, node)) != node:
                root[node] = root.get(above, above)
                node = above
            return node

        for one, other in zip(*(a.tolist() for a in asked), strict=True):
            small, large = sorted((sets[one], sets[other]), key=len)
            if 100 * len(small) < percent * len(large) or top(one) == top(other):
                continue
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            both = int((large[at] == small).sum())
            if 100 * both >= percent * (len(small) + len(large) - both):
                low, high = sorted((top(one), top(other)))
                root[high] = low
        return pa.table({"node": pa.array(list(root), pa.int64()), "root": pa.array([top(n) for n in root], pa.int64())})

    sets = texts.mapInArrow(send, "cell long, class long, shingles binary").withColumn("partners", F.lit(None).cast("array<long>"))
    both = cells.withColumn("shingles", F.lit(None).cast("binary")).unionByName(sets)
    return saved(both.groupBy("cell").applyInArrow(compare, "node long, root long"), "similar")


def near_copies(documents: DataFrame, words: int = 5, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) of every row: its set's size and the smallest key of its component.

    A text's set holds its distinct runs of `words` words, A-Z lower-cased, or all its words if they are
    fewer. Two texts link when 100 times the intersection reaches `percent` times the union; components
    follow links any number of steps. Null texts and texts without words link with nothing and are their
    own components. A null key names no component, but its row links like any other. Rows come
    back one for one, repeated ones too; other columns are ignored, whatever their names.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    rows = rows.withColumn("row", F.xxhash64("key", "text"))  # never null, so that any row's text can be fetched
    found = saved(_classes(rows, words), "classes")
    classes = found.where("size > 0").groupBy("class").agg(F.min("key").alias("key"), F.min("row").alias("row"))
    classes = saved(classes, "class-keys")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = saved(_shared(_postings(rows, words, percent, _common(found), parts)), "shared-shingles")

    least = F.least("need", "next_need").alias("least")
    alike = (F.col("next_class").bitwiseAND(255) - F.col("class").bitwiseAND(255)) <= _reach(percent)
    chain = shared.where(alike).groupBy("class", "next_class", least).count().where("count >= least")
    chain = chain.groupBy("class").agg(F.collect_set("next_class").alias("partners"))
    links = _verified(chain, rows, classes, words, percent)
    others = _partners(shared, components(links), classes.count(), percent)
    links = links.union(_verified(others, rows, classes, words, percent))

    named = classes.join(components(links).toDF("class", "root"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    named = saved(named, "class-roots")
    smallest = named.groupBy("root").agg(F.min("key").alias("component_id"))
    named = named.join(smallest, "root").select("class", "component_id")
    texts = found.where("size is not null").join(named, "class", "left")
    return texts.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
