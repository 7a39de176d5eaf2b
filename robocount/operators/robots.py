"""robots.txt operators: from typed responses to rule counts per agent.

Semantics, kept from the original job:

- only 200 responses are read; any other status (null included) gives one
  row with a null agent and null counts, and its body is never decoded;
- a body is decoded one byte per character and split on LF only;
- each line is stripped as Python's ``str.strip`` does; only lines with a
  colon count; the key is the text before the first colon (case-sensitive,
  not trimmed), the value the stripped text up to the second colon;
- ``Allow`` and ``Disallow`` each count 1 whatever their path and belong to
  the latest earlier ``User-agent`` of the response, else to a null agent;
- one row per response and agent: repeated blocks of an agent merge, an
  agent followed directly by another gets 0, 0, and a 200 response without
  any directive gets one null-agent row with 0, 0.

Two equivalent plans are provided. :func:`rule_counts` parses each body where
it is read, in one pass (see :mod:`robocount.operators.bodies`), so payloads
are never shuffled: only the small per-agent rows are exchanged, once, on the
record identity. :func:`rule_counts_by_window` explodes the directives and
attributes agents with a window, which is also what the standalone
line-level operators expose; it gives the same rows and serves as the
check of the first plan. Both take ``sticky=True`` to reproduce the counts
of the original code, where a rule kind once seen keeps counting.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from robocount.functions import (
    ALLOW_KEY,
    DIRECTIVE_KEYS,
    DISALLOW_KEY,
    USER_AGENT_KEY,
    allow_flag,
    decode_body,
    directive_key,
    directive_value,
    disallow_flag,
    fetch_date,
    is_ok,
    rule_flags,
    split_directive,
    strip_line,
)
from robocount.operators import bodies
from robocount.schemas import PUBLIC_RULE_COLUMNS, RULES_COLUMNS

cloudpickle.register_pickle_by_value(bodies)

RID = ["file_name", "record_index"]
RESPONSE_COLUMNS = ["file_name", "record_index", "fetched_at", "http_code", "target_uri", "domain"]
RULE_COUNT_COLUMNS = RESPONSE_COLUMNS + ["user_agent", "disallow_cnt", "allow_cnt"]


def _ok_text() -> Column:
    return F.when(is_ok("http_code"), decode_body("body"))


def _body_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _directive_array(text: Column) -> Column:
    """Directives of a decoded body as an array of (key, value) structs."""
    stripped = F.transform(_body_lines(text), strip_line)
    candidates = F.filter(stripped, lambda line: line.contains(":"))
    pairs = F.transform(candidates, split_directive)
    return F.filter(pairs, lambda d: d["key"].isin(*DIRECTIVE_KEYS))


def parsed_bodies(responses: DataFrame, columns, body: Column, parse, kind, schema: str) -> DataFrame:
    """``columns`` of the responses, and ``parsed``: what ``parse`` finds in the body, as an array of structs.

    ``kind`` and ``schema`` give the array's type in Arrow and in Spark. Filters on the result are
    never moved before the parsing, so each body is parsed once.
    """
    rows = responses.select(*columns, body.alias("body"))
    types = StructType([*rows.schema.fields[:-1], *StructType.fromDDL(f"parsed array<struct<{schema}>>")])
    return rows.mapInArrow(partial(bodies.parse_batches, parse=parse, kind=kind), types)


def rule_counts(responses: DataFrame, sticky: bool = False, also=(), marked: bool = False) -> DataFrame:
    """Count ``Allow`` and ``Disallow`` lines per response and agent.

    ``sticky=True`` gives the counts of the original code, where a rule kind
    once seen counts again on every later directive of the response.

    Columns named in ``also`` are kept; they must be equal in all copies. With
    ``marked``, ``is_first`` is true on exactly one row of each response, so
    that statistics can count responses by a sum.

    ``responses`` has the columns of :func:`~robocount.operators.records.typed_responses`;
    copies of a response may be present and count once. The counting runs
    inside each row; the only shuffle is on the response and agent, after the
    body has been reduced to counts per agent.
    """
    columns = [*RESPONSE_COLUMNS, *also]
    body = F.when(is_ok("http_code"), F.coalesce("body", F.lit(b"")))
    schema = "user_agent:string, disallow_cnt:bigint, allow_cnt:bigint"
    parsed = parsed_bodies(responses, columns, body, bodies.counts(sticky), bodies.COUNTS_TYPE, schema)
    exploded = parsed.select(*columns, F.posexplode("parsed").alias("place", "b")).select(*columns, "place", "b.*")
    # Copies of a response give identical rows. The aggregate drops them in its
    # map-side part, so even a record copied millions of times sends only a few
    # rows per map task through the one shuffle.
    per_agent = exploded.groupBy(*columns, "user_agent").agg(
        *[F.max(c).alias(c) for c in ("disallow_cnt", "allow_cnt")], F.min("place").alias("_place")
    )
    return per_agent.select(
        *columns,
        "user_agent",
        "disallow_cnt",
        "allow_cnt",
        *([(F.col("_place") == 0).alias("is_first")] if marked else []),
    )


# Line-level operators. Each takes the output of the one before it.


def explode_lines(responses: DataFrame) -> DataFrame:
    """Split each 200 body into its LF-separated lines, with 0-based ``pos``."""
    ok = responses.where(is_ok("http_code") & F.col("body").isNotNull())
    return ok.select(
        *RID, F.posexplode(_body_lines(decode_body("body"))).alias("pos", "line")
    ).select(*RID, F.col("pos").cast("int").alias("pos"), "line")


def strip_lines(lines: DataFrame) -> DataFrame:
    """Lines stripped of surrounding whitespace as Python's ``str.strip`` does."""
    return lines.select(*RID, "pos", strip_line("line").alias("stripped"))


def filter_key_value_lines(lines: DataFrame) -> DataFrame:
    """Stripped lines that contain a colon (so empty lines are dropped)."""
    stripped = lines.select(*RID, "pos", strip_line("line").alias("line"))
    return stripped.where(F.col("line").contains(":"))


def split_directives(lines: DataFrame) -> DataFrame:
    """Key (before the first colon) and stripped value (up to the second)."""
    return lines.select(
        *RID,
        "pos",
        directive_key("line").alias("key"),
        directive_value("line").alias("value"),
    )


def filter_directives(lines: DataFrame) -> DataFrame:
    """Keep ``User-agent``, ``Allow`` and ``Disallow`` lines, case-sensitively."""
    return split_directives(lines).where(F.col("key").isin(*DIRECTIVE_KEYS))


def directive_flags(directives: DataFrame) -> DataFrame:
    """``is_allow`` and ``is_disallow`` flags of each directive."""
    return directives.select(
        *RID,
        "pos",
        "key",
        rule_flags("key")["is_allow"].alias("is_allow"),
        rule_flags("key")["is_disallow"].alias("is_disallow"),
    )


def _running_window() -> Window:
    return (
        Window.partitionBy(*RID)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def attribute_agents(directives: DataFrame) -> DataFrame:
    """Give each directive the latest ``User-agent`` value at or before it."""
    agent = F.last(
        F.when(F.col("key") == USER_AGENT_KEY, F.col("value")), ignorenulls=True
    ).over(_running_window())
    return directives.withColumn("user_agent", agent)


def sticky_rule_flags(attributed: DataFrame) -> DataFrame:
    """Flags that stay 1 once a rule kind has appeared in the response."""
    w = _running_window()
    return attributed.select(
        *RID,
        "pos",
        "user_agent",
        F.max(allow_flag("key")).over(w).cast("int").alias("sticky_allow"),
        F.max(disallow_flag("key")).over(w).cast("int").alias("sticky_disallow"),
    )


def rule_counts_by_window(responses: DataFrame, sticky: bool = False) -> DataFrame:
    """Rule counts by exploding directives and attributing agents in a window.

    Gives the rows of :func:`rule_counts`. With ``sticky=True`` a rule kind,
    once seen in a response, counts again on every later directive, as the
    original code did (the worked example's second agent gets 3 disallows).
    """
    directives = F.coalesce(_directive_array(_ok_text()), F.array())
    rows = (
        responses.select(*RESPONSE_COLUMNS, F.posexplode_outer(directives).alias("pos", "d"))
        .select(*RESPONSE_COLUMNS, "pos", F.col("d.key").alias("key"), F.col("d.value").alias("value"))
        # Copies of a response explode to identical directive rows. Dropping
        # them here combines map-side, and no payload is ever shuffled.
        .dropDuplicates()
    )
    w = _running_window()
    agent = F.last(F.when(F.col("key") == USER_AGENT_KEY, F.col("value")), ignorenulls=True).over(w)
    if sticky:
        allow = F.max(allow_flag("key")).over(w)
        disallow = F.max(disallow_flag("key")).over(w)
    else:
        allow = allow_flag("key")
        disallow = disallow_flag("key")
    ok = is_ok("http_code")
    flagged = rows.select(
        *RESPONSE_COLUMNS,
        agent.alias("user_agent"),
        F.when(ok, disallow).alias("d"),
        F.when(ok, allow).alias("a"),
    )
    return (
        flagged.groupBy(*RESPONSE_COLUMNS, "user_agent")
        .agg(F.sum("d").cast("bigint").alias("disallow_cnt"), F.sum("a").cast("bigint").alias("allow_cnt"))
        .select(*RULE_COUNT_COLUMNS)
    )


def error_rows(responses: DataFrame) -> DataFrame:
    """The output row of each non-200 response: null agent and null counts."""
    return responses.where(~is_ok("http_code")).select(
        *RESPONSE_COLUMNS,
        F.lit(None).cast("string").alias("user_agent"),
        F.lit(None).cast("bigint").alias("disallow_cnt"),
        F.lit(None).cast("bigint").alias("allow_cnt"),
    )


def stamp_lineage(rules: DataFrame, run_date: str, file_name: str | None = None) -> DataFrame:
    """Add the run date and the source archive to every row."""
    source = F.lit(file_name) if file_name is not None else F.col("file_name")
    return rules.withColumns({"run_date": F.lit(run_date), "source_file": source})


def to_rules(counts: DataFrame, run_date: str) -> DataFrame:
    """Rule counts as stored rows: run date, fetch date and the stored order."""
    return counts.withColumns(
        {"run_date": F.lit(run_date), "fetch_date": fetch_date("fetched_at")}
    ).select(*RULES_COLUMNS)


def to_output(rules: DataFrame) -> DataFrame:
    """The public seven columns, in their published order."""
    return rules.select(*PUBLIC_RULE_COLUMNS)


def merge_rule_counts(rules: DataFrame) -> DataFrame:
    """Sum counts across responses sharing fetch time, status, URI and agent."""
    return (
        rules.groupBy("fetched_at", "http_code", "target_uri", "domain", "user_agent", "run_date")
        .agg(F.sum("disallow_cnt").alias("disallow_cnt"), F.sum("allow_cnt").alias("allow_cnt"))
        .select(
            "fetched_at",
            "http_code",
            "target_uri",
            "domain",
            "user_agent",
            "disallow_cnt",
            "allow_cnt",
            "run_date",
        )
    )


def union_rules(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; every row of every frame is kept."""
    return reduce(lambda left, right: left.unionByName(right), frames)


__all__ = [
    "ALLOW_KEY",
    "DISALLOW_KEY",
    "attribute_agents",
    "directive_flags",
    "error_rows",
    "explode_lines",
    "filter_directives",
    "filter_key_value_lines",
    "merge_rule_counts",
    "rule_counts",
    "rule_counts_by_window",
    "split_directives",
    "stamp_lineage",
    "sticky_rule_flags",
    "strip_lines",
    "to_output",
    "to_rules",
    "union_rules",
]
