"""Parsing robots.txt bodies inside tasks.

One pass of a regular expression finds a body's directives, so comments, pages of HTML and unknown lines
cost little, and a line is split and stripped only if it counts. Bodies are read as bytes; each byte is one
character of the texts returned (ISO-8859-1).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa

WHITESPACE = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"
_BLANK = b"[\t\x0b\x0c\r\x1c-\x1f \x85\xa0]*"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
AGENT, ALLOW, DISALLOW = b"User-agent", b"Allow", b"Disallow"
_STANDARD = re.compile(b"^" + _BLANK + b"(user-agent|allow|disallow)" + _BLANK + b":([^\n#]*)", re.MULTILINE | re.IGNORECASE)
_TOKEN = re.compile(b"[^/" + WHITESPACE + b"]*")

#: Entries that are held as Python objects before they are packed.
TOGETHER = 50_000

TEXT = pa.string()
RULES_TYPE = pa.list_(pa.struct([("pos", pa.int32()), ("user_agent", TEXT), ("key", TEXT), ("value", TEXT)]))
RUNS_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("user_agent", TEXT), ("lines", TEXT)]))
COUNTS_TYPE = pa.list_(pa.struct([("user_agent", TEXT), ("disallow_cnt", pa.int64()), ("allow_cnt", pa.int64())]))
GROUPS_TYPE = pa.list_(pa.struct([("agents", pa.list_(TEXT)), ("disallows", pa.list_(TEXT)), ("allows", pa.list_(TEXT))]))


def _lines_with(keys) -> re.Pattern:
    """Lines whose text before the first colon is exactly one of `keys`, after leading whitespace."""
    return re.compile(b"^" + _BLANK + b"(" + b"|".join(map(re.escape, keys)) + b"):([^\n]*)", re.MULTILINE)


_COUNTED = _lines_with([AGENT, ALLOW, DISALLOW])


def _text(value: bytes) -> str:
    return value.strip(WHITESPACE).decode("latin-1")


def rules(keys: list[str]) -> Callable[[bytes | None], Iterator[tuple]]:
    """A parser that gives (line number, agent, key, value) of each line with one of `keys`."""
    lines = _lines_with([AGENT, *(key.encode("latin-1") for key in keys)])

    def parse(body: bytes | None) -> Iterator[tuple]:
        agent, pos, seen = None, 0, 0
        for line in lines.finditer(body or b""):
            key, rest = line.groups()
            pos += body.count(b"\n", seen, line.start())
            seen = line.start()
            if key == AGENT:
                agent = _text(rest.partition(b":")[0])
            else:
                yield pos, agent, key.decode("latin-1"), _text(rest.partition(b"#")[0])

    return parse


def rule_runs(keys: list[str]) -> Callable[[bytes | None], Iterator[tuple]]:
    """A parser that gives what `rules` finds as (line number, agent, text) of each run of neighbouring rules.

    The rules of a run have the same agent and stand on successive lines, each as its key, a colon and its value.
    """
    parse = rules(keys)

    def runs(body: bytes | None) -> Iterator[tuple]:
        first, agent, lines = 0, None, []
        for pos, named, key, value in parse(body):
            if lines and (named != agent or pos != first + len(lines)):
                yield first, agent, "\n".join(lines)
                lines = []
            if not lines:
                first, agent = pos, named
            lines.append(f"{key}:{value}")
        if lines:
            yield first, agent, "\n".join(lines)

    return runs


def counts(sticky: bool) -> Callable[[bytes | None], Iterator[tuple]]:
    """A parser that gives (agent, disallows, allows) of each agent, in the order of their first lines.

    A missing body gives one row of nulls, one without directives a null agent with 0, 0. With `sticky` a
    kind of rule, once seen, counts again on every later directive.
    """

    def parse(body: bytes | None) -> Iterator[tuple]:
        if body is None:
            yield None, None, None
            return
        found, agent, disallow, allow = {}, None, 0, 0
        for line in _COUNTED.finditer(body):
            key, rest = line.groups()
            if key == AGENT:
                agent = _text(rest.partition(b":")[0])
            disallow = int(key == DISALLOW or (sticky and disallow))
            allow = int(key == ALLOW or (sticky and allow))
            count = found.setdefault(agent, [0, 0])
            count[0] += disallow
            count[1] += allow
        for agent, count in (found or {None: (0, 0)}).items():
            yield agent, *count

    return parse


def groups(body: bytes | None) -> Iterator[tuple]:
    """(agents, disallowed paths, allowed paths) of each group, read as the robots.txt standard says."""
    group, naming = None, False
    for line in _STANDARD.finditer((body or b"").removeprefix(BYTE_ORDER_MARK).replace(b"\r", b"\n")):
        key, value = line[1].lower(), line[2].strip(WHITESPACE)
        if key == b"user-agent":
            if not naming:
                if group:
                    yield tuple(map(list, group))
                group = {}, {}, {}
            value = _TOKEN.match(value)[0].lower()
        naming = key == b"user-agent"
        if group and value:
            group[0 if naming else 1 if key == b"disallow" else 2][value.decode("latin-1")] = None
    if group:
        yield tuple(map(list, group))


def parse_batches(batches: Iterator[pa.RecordBatch], parse, kind: pa.ListType) -> Iterator[pa.RecordBatch]:
    """Batches whose last column, the body, is replaced by the list of what `parse` gives for it."""
    for batch in batches:
        first, offsets, entries = 0, [0], []
        for past, body in enumerate(batch.columns[-1], 1):
            entries.extend(parse(body.as_py()))
            offsets.append(len(entries))
            if len(entries) >= TOGETHER or past == batch.num_rows:
                yield _packed(batch.slice(first, past - first), offsets, entries, kind)
                first, offsets, entries = past, [0], []


def _packed(rows: pa.RecordBatch, offsets: list[int], entries: list[tuple], kind: pa.ListType) -> pa.RecordBatch:
    fields = list(kind.value_type)
    columns = zip(*entries, strict=True) if entries else [[]] * len(fields)
    values = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)], fields=fields)
    parsed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
    return pa.RecordBatch.from_arrays([*rows.columns[:-1], parsed], [*rows.schema.names[:-1], "parsed"])
