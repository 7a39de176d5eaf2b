"""Declared schemas of every table the jobs read or write.

Types are never inferred: each read passes one of these, so a ``yyyyMMdd``
run date stays text and a fetch time stays a zone-less timestamp holding UTC.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per WARC record of an archive that was already framed.
WARC_RECORDS = _struct(
    ("file_name", StringType()),
    ("record_index", LongType()),
    ("warc_type", StringType()),
    ("warc_date", StringType()),
    ("record_id", StringType()),
    ("target_uri", StringType()),
    ("ip_address", StringType()),
    ("content_length", LongType()),
    ("http_head", StringType()),
    ("payload", BinaryType()),
)

# One row per landed archive file, as a binary-file listing gives it.
WARC_ARCHIVES = _struct(
    ("path", StringType()),
    ("file_name", StringType()),
    ("length", LongType()),
    ("modified_at", TimestampNTZType()),
    ("content", BinaryType()),
)

# One row per object of a bucket listing.
CRAWL_LISTING = _struct(
    ("path", StringType()),
    ("size_bytes", LongType()),
    ("last_modified", TimestampNTZType()),
    ("storage_class", StringType()),
)

# Output of the archive scan: one row per record read from an archive file.
SCANNED_RECORDS = _struct(
    ("file_name", StringType()),
    ("record_index", LongType()),
    ("warc_headers", MapType(StringType(), StringType())),
    ("http_head", StringType()),
    ("body", BinaryType()),
    ("error", StringType()),
)

# Archives chosen for a run.
MANIFEST = _struct(
    ("path", StringType()),
    ("file_name", StringType()),
    ("length", LongType()),
)

# Typed responses, one per (file_name, record_index).
RESPONSES = _struct(
    ("file_name", StringType()),
    ("record_index", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("http_code", IntegerType()),
    ("target_uri", StringType()),
    ("domain", StringType()),
    ("body", BinaryType()),
)

# Rule counts per response and agent, before lineage is stamped.
RULE_COUNTS = _struct(
    ("file_name", StringType()),
    ("record_index", LongType()),
    ("fetched_at", TimestampNTZType()),
    ("http_code", IntegerType()),
    ("target_uri", StringType()),
    ("domain", StringType()),
    ("user_agent", StringType()),
    ("disallow_cnt", LongType()),
    ("allow_cnt", LongType()),
)

# The stored rule rows. The first seven columns are the public output.
RULES = _struct(
    ("fetched_at", TimestampNTZType()),
    ("http_code", IntegerType()),
    ("domain", StringType()),
    ("user_agent", StringType()),
    ("disallow_cnt", LongType()),
    ("allow_cnt", LongType()),
    ("run_date", StringType()),
    ("file_name", StringType()),
    ("record_index", LongType()),
    ("target_uri", StringType()),
    ("fetch_date", DateType()),
)

# Rule lines with their values.
RULE_VALUES = _struct(
    ("file_name", StringType()),
    ("record_index", LongType()),
    ("pos", IntegerType()),
    ("fetched_at", TimestampNTZType()),
    ("domain", StringType()),
    ("user_agent", StringType()),
    ("key", StringType()),
    ("value", StringType()),
    ("fetch_date", DateType()),
)

# Partitions of a store, as its snapshots list them.
PARTITIONS = _struct(
    ("fetch_date", DateType()),
    ("file_name", StringType()),
    ("version", LongType()),
    ("files", LongType()),
    ("rows", LongType()),
    ("live", BooleanType()),
)

# Archive records that were cut short or could not be read.
DAMAGED_RECORDS = _struct(
    ("file_name", StringType()),
    ("record_index", LongType()),
    ("record_type", StringType()),
    ("target_uri", StringType()),
    ("error", StringType()),
    ("run_date", StringType()),
    ("fetch_date", DateType()),
)

PUBLIC_RULE_COLUMNS = [
    "fetched_at",
    "http_code",
    "domain",
    "user_agent",
    "disallow_cnt",
    "allow_cnt",
    "run_date",
]

RULES_COLUMNS = [field.name for field in RULES.fields]

# The statistics ledger, typed.
STATISTICS = _struct(
    ("date", DateType()),
    ("file_name", StringType()),
    ("run_date", StringType()),
    ("total_errors", LongType()),
    ("total_ok", LongType()),
    ("total_distinct_ua", LongType()),
    ("total_allows", LongType()),
    ("total_disallows", LongType()),
)

STATISTICS_COLUMNS = [field.name for field in STATISTICS.fields]

# The statistics ledger as CSV text: every column a string.
STATISTICS_TEXT = _struct(*[(name, StringType()) for name in STATISTICS_COLUMNS])

# Per-date statistics over all archives.
DAILY_STATISTICS = _struct(
    ("date", DateType()),
    ("total_errors", LongType()),
    ("total_ok", LongType()),
    ("total_distinct_ua", LongType()),
    ("total_allows", LongType()),
    ("total_disallows", LongType()),
)

TABLE_SCHEMAS = {
    "warc_records": WARC_RECORDS,
    "warc_archives": WARC_ARCHIVES,
    "crawl_listing": CRAWL_LISTING,
    "run_ledger": STATISTICS_TEXT,
    "stored_rules": RULES,
}


def with_fields(schema: StructType, *fields) -> StructType:
    """A copy of ``schema`` with ``(name, type)`` fields appended."""
    return StructType(list(schema.fields) + [StructField(n, t, True) for n, t in fields])
