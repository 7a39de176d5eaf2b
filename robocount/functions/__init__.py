"""Column expressions: parsing WARC and robots.txt fields."""

from robocount.functions.columns import (
    ALLOW_KEY,
    DIRECTIVE_KEYS,
    DISALLOW_KEY,
    HOST_PATTERN,
    PY_WHITESPACE,
    STATUS_PATTERN,
    USER_AGENT_KEY,
    WARC_DATE_PATTERN,
    allow_flag,
    archive_key,
    archive_name,
    archive_url,
    decode_body,
    directive_key,
    directive_value,
    disallow_flag,
    fetch_date,
    fetch_timestamp,
    http_status,
    is_ok,
    resolve_run_date,
    rule_flags,
    run_date_label,
    split_directive,
    strip_line,
    target_domain,
    warc_header,
)

__all__ = [
    "ALLOW_KEY",
    "DIRECTIVE_KEYS",
    "DISALLOW_KEY",
    "HOST_PATTERN",
    "PY_WHITESPACE",
    "STATUS_PATTERN",
    "USER_AGENT_KEY",
    "WARC_DATE_PATTERN",
    "allow_flag",
    "archive_key",
    "archive_name",
    "archive_url",
    "decode_body",
    "directive_key",
    "directive_value",
    "disallow_flag",
    "fetch_date",
    "fetch_timestamp",
    "http_status",
    "is_ok",
    "resolve_run_date",
    "rule_flags",
    "run_date_label",
    "split_directive",
    "strip_line",
    "target_domain",
    "warc_header",
]
