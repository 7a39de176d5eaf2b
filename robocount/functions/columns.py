"""Scalar Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside the JVM and
whole-stage code generation. None of them can fail on dirty crawl data with
ANSI mode on: parsing uses ``try_cast`` and regular expressions rather than
``parse_url`` or strict casts.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes from text decoded as Latin-1: tab,
# LF, vertical tab, form feed, CR, the four separators U+001C to U+001F,
# space, NEL (U+0085) and no-break space (U+00A0).
PY_WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

# The host of a URI: an optional '<', a scheme, '://', optional user info,
# then a bracketed IPv6 literal or the run up to '/', '?', '#', ':' or '>'.
HOST_PATTERN = r"^<?[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*+@)?+(\[[^\]]*\]|[^/?#:>]+)"

# An HTTP status line at the very start of the head: 'HTTP/<version> NNN'.
STATUS_PATTERN = r"^HTTP/\S+[ \t]+([0-9]{3})"

# WARC-Date text the jobs accept: date, 'T' or space, time, optional 'Z'.
WARC_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?\z"

# The three robots.txt keys that are counted, compared case-sensitively.
USER_AGENT_KEY = "User-agent"
ALLOW_KEY = "Allow"
DISALLOW_KEY = "Disallow"
DIRECTIVE_KEYS = (USER_AGENT_KEY, ALLOW_KEY, DISALLOW_KEY)

# The bucket part of an object path, 's3://<bucket>/', in front of its key.
BUCKET_PREFIX_PATTERN = r"^s3://[^/]+/"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_body(body) -> Column:
    """Payload bytes as text, one character per byte (ISO-8859-1).

    Latin-1 maps every byte to the code point of the same value, so decoding
    can never fail and the text has as many characters as the body has bytes.
    """
    return F.decode(_col(body), "ISO-8859-1")


def strip_line(line) -> Column:
    """Remove surrounding whitespace the way Python's ``str.strip`` does.

    Spark's ``trim`` only removes spaces; this also removes CR, tab and the
    other characters of :data:`PY_WHITESPACE`.
    """
    return F.btrim(_col(line), F.lit(PY_WHITESPACE))


def directive_key(line) -> Column:
    """The text before the first colon, unchanged."""
    return F.split_part(_col(line), F.lit(":"), F.lit(1))


def directive_value(line) -> Column:
    """The text between the first and second colon, stripped."""
    return strip_line(F.split_part(_col(line), F.lit(":"), F.lit(2)))


def split_directive(line) -> Column:
    """Key and value of a candidate line, as a ``struct<key, value>``."""
    return F.struct(directive_key(line).alias("key"), directive_value(line).alias("value"))


def allow_flag(key) -> Column:
    """1 for an ``Allow`` directive, whatever its path; else 0."""
    return F.when(_col(key) == ALLOW_KEY, F.lit(1)).otherwise(F.lit(0))


def disallow_flag(key) -> Column:
    """1 for a ``Disallow`` directive, whatever its path; else 0."""
    return F.when(_col(key) == DISALLOW_KEY, F.lit(1)).otherwise(F.lit(0))


def rule_flags(key) -> Column:
    """``struct<is_disallow, is_allow>``: 1 for a rule of that kind, whatever its path."""
    return F.struct(disallow_flag(key).alias("is_disallow"), allow_flag(key).alias("is_allow"))


def archive_name(path) -> Column:
    """Last '/'-separated segment of a key or URL; empty for a folder key."""
    return F.substring_index(_col(path), "/", -1)


def archive_key(path) -> Column:
    """Object key of a bucket path: the path without a leading 's3://<bucket>/'."""
    return F.regexp_replace(_col(path), BUCKET_PREFIX_PATTERN, "")


def archive_url(base: str, key) -> Column:
    """Download URL of an object: the base URL followed directly by the key."""
    return F.concat(F.lit(base), _col(key))


def target_domain(uri) -> Column:
    """Lower-case host of a target URI; null when it has no host.

    Handles angle brackets, user info, ports, IPv6 literals, underscores and
    punycode, where ``parse_url`` would throw or give null.
    """
    host = F.regexp_extract(_col(uri), HOST_PATTERN, 1)
    return F.nullif(F.lower(host), F.lit(""))


def fetch_timestamp(text) -> Column:
    """``WARC-Date`` text as a zone-less UTC timestamp; null if unreadable.

    Accepts 'YYYY-MM-DD', 'T' or a space, 'hh:mm:ss' and an optional 'Z'.
    Impossible dates or times (February 30, hour 25) give null.
    """
    text = _col(text)
    normal = F.concat_ws(
        " ",
        F.regexp_extract(text, WARC_DATE_PATTERN, 1),
        F.regexp_extract(text, WARC_DATE_PATTERN, 2),
    )
    return F.when(text.rlike(WARC_DATE_PATTERN), normal.try_cast("timestamp_ntz"))


def fetch_date(ts) -> Column:
    """UTC calendar date of a zone-less fetch timestamp."""
    return F.to_date(_col(ts))


def resolve_run_date(value: str | None = None) -> str:
    """The run-date label: ``value`` when given, else today's UTC date.

    Resolved once on the driver so every row and every task of a run carries
    the same label, even across midnight.
    """
    if value:
        return value
    return datetime.now(timezone.utc).strftime("%Y%m%d")


def run_date_label(value: str | None = None) -> Column:
    """The run-date label as a literal Column (see :func:`resolve_run_date`)."""
    return F.lit(resolve_run_date(value))


def warc_header(headers, name: str) -> Column:
    """Value of a WARC header from a map with lower-case names; null if absent."""
    return F.try_element_at(_col(headers), F.lit(name.strip().lower()))


def http_status(http_head) -> Column:
    """Status code of the status line opening an HTTP head; null if absent."""
    code = F.regexp_extract(_col(http_head), STATUS_PATTERN, 1)
    return F.nullif(code, F.lit("")).try_cast("int")


def is_ok(http_code) -> Column:
    """True for status 200; false for any other status, null included."""
    return F.coalesce(_col(http_code) == 200, F.lit(False))
