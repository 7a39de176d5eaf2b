"""DuckDB SQL stating what the reports of ``robocount.plans.crawl`` return.

Each constant is a standalone query over tables registered as views under
their names (``warc_records``). It is written independently of the Spark
plans (directives exploded to rows and agents attributed with a window,
bodies decoded byte by byte), so the tests that compare the two check the
Spark plans rather than restate them.
"""

# Characters Python's str.strip() removes from Latin-1 text.
_WS = "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||' '||chr(133)||chr(160)"
_DATE_RE = r"'^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?$'"
_HOST_RE = r"'^<?[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:>]+)'"
_STATUS_RE = r"'^HTTP/\S+[ \t]+([0-9]{3})'"


def _fetched_at(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, {_DATE_RE}) THEN TRY_CAST(regexp_extract({col}, {_DATE_RE}, 1) "
        f"|| ' ' || regexp_extract({col}, {_DATE_RE}, 2) AS TIMESTAMP) END"
    )


def _http_code(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, {_STATUS_RE}, 1), '') AS INTEGER)"


def _domain(col: str) -> str:
    return f"NULLIF(lower(regexp_extract({col}, {_HOST_RE}, 1)), '')"


def _latin1(col: str) -> str:
    """Latin-1 decoding: each byte, read as two hex digits, becomes the character of that code point."""
    pairs = f"regexp_extract_all(hex({col}), '..')"
    return f"array_to_string(list_transform({pairs}, lambda p: chr(('0x' || p)::INTEGER)), '')"


RESPONSES_CTE = f"""
responses AS (
  SELECT DISTINCT ON (file_name, record_index)
    file_name, record_index,
    {_fetched_at('warc_date')} AS fetched_at,
    {_http_code('http_head')} AS http_code,
    target_uri,
    {_domain('target_uri')} AS domain,
    payload AS body
  FROM warc_records WHERE warc_type = 'response'
)"""

LINES_CTE = f"""
{RESPONSES_CTE},
decoded AS (
  SELECT file_name, record_index, string_split({_latin1('body')}, chr(10)) AS parts
  FROM responses WHERE http_code = 200 AND body IS NOT NULL
),
lines AS (
  SELECT file_name, record_index, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS line
  FROM decoded
),
kv AS (
  SELECT file_name, record_index, pos, trim(line, {_WS}) AS line FROM lines
  WHERE contains(trim(line, {_WS}), ':')
),
split AS (
  SELECT file_name, record_index, pos, split_part(line, ':', 1) AS key,
         trim(split_part(line, ':', 2), {_WS}) AS value
  FROM kv
),
directives AS (
  SELECT * FROM split WHERE key IN ('User-agent', 'Allow', 'Disallow')
),
attributed AS (
  SELECT *, last_value(CASE WHEN key = 'User-agent' THEN value END IGNORE NULLS) OVER (
      PARTITION BY file_name, record_index ORDER BY pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS user_agent,
    max(CASE WHEN key = 'Allow' THEN 1 ELSE 0 END) OVER (
      PARTITION BY file_name, record_index ORDER BY pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sticky_allow,
    max(CASE WHEN key = 'Disallow' THEN 1 ELSE 0 END) OVER (
      PARTITION BY file_name, record_index ORDER BY pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sticky_disallow
  FROM directives
)"""


def _rule_counts_cte(disallow: str, allow: str) -> str:
    return f"""
{LINES_CTE},
counted AS (
  SELECT file_name, record_index, user_agent,
         CAST(sum({disallow}) AS BIGINT) AS disallow_cnt, CAST(sum({allow}) AS BIGINT) AS allow_cnt
  FROM attributed GROUP BY file_name, record_index, user_agent
),
rule_counts AS (
  SELECT r.file_name, r.record_index, r.fetched_at, r.http_code, r.target_uri, r.domain,
         c.user_agent, c.disallow_cnt, c.allow_cnt
  FROM responses r JOIN counted c USING (file_name, record_index)
  WHERE r.http_code = 200
  UNION ALL
  SELECT r.file_name, r.record_index, r.fetched_at, r.http_code, r.target_uri, r.domain,
         NULL, CAST(0 AS BIGINT), CAST(0 AS BIGINT)
  FROM responses r
  WHERE r.http_code = 200 AND NOT EXISTS (
    SELECT 1 FROM directives d WHERE d.file_name = r.file_name AND d.record_index = r.record_index)
  UNION ALL
  SELECT file_name, record_index, fetched_at, http_code, target_uri, domain,
         NULL, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
  FROM responses WHERE http_code IS DISTINCT FROM 200
)"""


RULE_COUNTS_CTE = _rule_counts_cte(
    "CASE WHEN key = 'Disallow' THEN 1 ELSE 0 END", "CASE WHEN key = 'Allow' THEN 1 ELSE 0 END"
)
STICKY_RULE_COUNTS_CTE = _rule_counts_cte("sticky_disallow", "sticky_allow")

RULES_CTE = f"""{RULE_COUNTS_CTE},
rules AS (
  SELECT fetched_at, http_code, domain, user_agent, disallow_cnt, allow_cnt, '20240401' AS run_date,
         file_name, record_index, target_uri, CAST(fetched_at AS DATE) AS fetch_date
  FROM rule_counts
)"""

_TOTALS = """
  count(DISTINCT CASE WHEN http_code IS DISTINCT FROM 200 THEN file_name || '/' || record_index END) AS total_errors,
  count(DISTINCT CASE WHEN http_code = 200 THEN file_name || '/' || record_index END) AS total_ok,
  count(DISTINCT user_agent) AS total_distinct_ua,
  CAST(coalesce(sum(allow_cnt), 0) AS BIGINT) AS total_allows,
  CAST(coalesce(sum(disallow_cnt), 0) AS BIGINT) AS total_disallows"""

FILTER_RESPONSES_SQL = "SELECT * FROM warc_records WHERE warc_type = 'response'"

DEDUPE_RECORDS_SQL = "SELECT DISTINCT ON (file_name, record_index) * FROM warc_records"

PROJECT_RESPONSES_SQL = f"WITH {RESPONSES_CTE} SELECT * FROM responses"

DECODE_BODIES_SQL = f"""
SELECT file_name, record_index, CASE WHEN payload IS NULL THEN NULL ELSE {_latin1('payload')} END AS text
FROM warc_records WHERE warc_type = 'response'"""

EXPLODE_LINES_SQL = f"WITH {LINES_CTE} SELECT file_name, record_index, pos, line FROM lines"

STRIP_LINES_SQL = f"WITH {LINES_CTE} SELECT file_name, record_index, pos, trim(line, {_WS}) AS stripped FROM lines"

FILTER_KEY_VALUE_LINES_SQL = f"WITH {LINES_CTE} SELECT * FROM kv"

SPLIT_DIRECTIVES_SQL = f"WITH {LINES_CTE} SELECT * FROM split"

FILTER_DIRECTIVES_SQL = f"WITH {LINES_CTE} SELECT * FROM directives"

DIRECTIVE_FLAGS_SQL = f"""WITH {LINES_CTE}
SELECT file_name, record_index, pos, key,
       CASE WHEN key = 'Allow' THEN 1 ELSE 0 END AS is_allow,
       CASE WHEN key = 'Disallow' THEN 1 ELSE 0 END AS is_disallow
FROM directives"""

ATTRIBUTE_AGENTS_SQL = f"""WITH {LINES_CTE}
SELECT file_name, record_index, pos, key, value, user_agent FROM attributed"""

STICKY_RULE_FLAGS_SQL = f"""WITH {LINES_CTE}
SELECT file_name, record_index, pos, user_agent, sticky_allow, sticky_disallow FROM attributed"""

ERROR_ROWS_SQL = f"""WITH {RESPONSES_CTE}
SELECT file_name, record_index, fetched_at, http_code, target_uri, domain,
       CAST(NULL AS VARCHAR) AS user_agent, CAST(NULL AS BIGINT) AS disallow_cnt, CAST(NULL AS BIGINT) AS allow_cnt
FROM responses WHERE http_code IS DISTINCT FROM 200"""

RULE_COUNTS_SQL = f"WITH {RULE_COUNTS_CTE} SELECT * FROM rule_counts"

RULE_COUNTS_STICKY_SQL = f"WITH {STICKY_RULE_COUNTS_CTE} SELECT * FROM rule_counts"

STAMP_LINEAGE_SQL = f"""WITH {RULE_COUNTS_CTE}
SELECT file_name, record_index, user_agent, disallow_cnt, allow_cnt, '20240401' AS run_date, file_name AS source_file
FROM rule_counts"""

EXTRACT_RULES_SQL = f"WITH {RULES_CTE} SELECT * FROM rules"

PUBLIC_RULES_OUTPUT_SQL = f"""WITH {RULES_CTE}
SELECT fetched_at, http_code, domain, user_agent, disallow_cnt, allow_cnt, run_date FROM rules"""

MERGE_RULE_COUNTS_SQL = f"""WITH {RULES_CTE}
SELECT fetched_at, http_code, target_uri, domain, user_agent,
       CAST(sum(disallow_cnt) AS BIGINT) AS disallow_cnt, CAST(sum(allow_cnt) AS BIGINT) AS allow_cnt, run_date
FROM rules GROUP BY fetched_at, http_code, target_uri, domain, user_agent, run_date"""

DAILY_CRAWL_STATISTICS_SQL = f"""WITH {RULE_COUNTS_CTE}
SELECT CAST(fetched_at AS DATE) AS date, {_TOTALS}
FROM rule_counts GROUP BY CAST(fetched_at AS DATE)"""

DAILY_STATISTICS_SQL = f"""WITH {RULE_COUNTS_CTE}
SELECT CAST(fetched_at AS DATE) AS date, file_name, '20240401' AS run_date, {_TOTALS}
FROM rule_counts GROUP BY CAST(fetched_at AS DATE), file_name"""

TIMESTAMP_STATISTICS_SQL = f"""WITH {RULES_CTE}
SELECT fetched_at AS date, file_name, run_date,
  CAST(coalesce(count_if(http_code IS DISTINCT FROM 200), 0) AS BIGINT) AS total_errors,
  CAST(coalesce(count_if(http_code = 200), 0) AS BIGINT) AS total_ok,
  count(DISTINCT user_agent) AS total_distinct_ua,
  CAST(coalesce(sum(allow_cnt), 0) AS BIGINT) AS total_allows,
  CAST(coalesce(sum(disallow_cnt), 0) AS BIGINT) AS total_disallows
FROM rules GROUP BY fetched_at, file_name, run_date"""

NO_DIRECTIVE_RESPONSES_SQL = f"""WITH {LINES_CTE},
ok AS (SELECT * FROM responses WHERE http_code = 200)
SELECT CAST(fetched_at AS DATE) AS date, count(*) AS ok_responses,
  CAST(coalesce(count_if(NOT EXISTS (SELECT 1 FROM directives d
      WHERE d.file_name = ok.file_name AND d.record_index = ok.record_index)), 0) AS BIGINT) AS without_directives,
  coalesce(count_if(NOT EXISTS (SELECT 1 FROM directives d
      WHERE d.file_name = ok.file_name AND d.record_index = ok.record_index)), 0) / count(*) AS share
FROM ok GROUP BY CAST(fetched_at AS DATE)"""

STATUS_CODE_BREAKDOWN_SQL = f"""WITH {RESPONSES_CTE}
SELECT CAST(fetched_at AS DATE) AS date, http_code, count(*) AS responses, count(DISTINCT domain) AS domains
FROM responses GROUP BY CAST(fetched_at AS DATE), http_code"""

FAILING_DOMAINS_SQL = f"""WITH {RESPONSES_CTE},
per_site AS (
  SELECT domain, count(*) AS responses,
         CAST(coalesce(count_if(http_code IS DISTINCT FROM 200), 0) AS BIGINT) AS failures,
         max(CASE WHEN http_code IS DISTINCT FROM 200 THEN fetched_at END) AS last_failure
  FROM responses WHERE domain IS NOT NULL GROUP BY domain
)
SELECT domain, responses, failures, failures / responses AS failure_share, last_failure
FROM per_site WHERE failures > 0"""

DOMAIN_FETCH_RETRIES_SQL = f"""WITH {RESPONSES_CTE}
SELECT CAST(fetched_at AS DATE) AS date, domain, count(*) AS fetches,
       CAST(coalesce(count_if(http_code IS DISTINCT FROM 200), 0) AS BIGINT) AS failures,
       count(DISTINCT target_uri) AS distinct_uris
FROM responses WHERE domain IS NOT NULL AND fetched_at IS NOT NULL
GROUP BY CAST(fetched_at AS DATE), domain HAVING count(*) >= 2"""

AFFECTED_FETCH_DATES_SQL = f"""WITH {RESPONSES_CTE},
per_date AS (
  SELECT file_name, CAST(fetched_at AS DATE) AS date, count(*) AS responses
  FROM responses GROUP BY file_name, CAST(fetched_at AS DATE)
),
info AS (
  SELECT file_name, max(CAST({_fetched_at('warc_date')} AS DATE)) AS archive_date
  FROM warc_records WHERE record_index = 0 AND warc_type = 'warcinfo' GROUP BY file_name
)
SELECT p.file_name, p.date, p.responses, i.archive_date, p.date < i.archive_date AS is_late
FROM per_date p LEFT JOIN info i USING (file_name)"""

ARCHIVE_PROCESSING_SUMMARY_SQL = f"""WITH {RESPONSES_CTE},
recs AS (
  SELECT file_name, count(DISTINCT record_index) AS records, count(*) - count(DISTINCT record_index) AS repeats
  FROM warc_records GROUP BY file_name
),
resp AS (
  SELECT file_name, count(*) AS responses,
    CAST(coalesce(count_if(http_code = 200), 0) AS BIGINT) AS ok,
    CAST(coalesce(count_if(http_code IS DISTINCT FROM 200), 0) AS BIGINT) AS errors,
    CAST(coalesce(count_if(fetched_at IS NULL), 0) AS BIGINT) AS bad_dates,
    CAST(coalesce(count_if(http_code IS NULL), 0) AS BIGINT) AS no_status,
    min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
  FROM responses GROUP BY file_name
)
SELECT r.file_name, r.records, r.repeats, coalesce(s.responses, 0) AS responses, coalesce(s.ok, 0) AS ok,
       coalesce(s.errors, 0) AS errors, coalesce(s.bad_dates, 0) AS bad_dates,
       coalesce(s.no_status, 0) AS no_status, s.first_fetch, s.last_fetch
FROM recs r LEFT JOIN resp s USING (file_name)"""

TARGET_DOMAINS_SQL = f"""
SELECT DISTINCT target_uri, {_domain('target_uri')} AS domain FROM warc_records WHERE target_uri IS NOT NULL"""

FETCH_TIMESTAMPS_SQL = f"SELECT DISTINCT warc_date, {_fetched_at('warc_date')} AS fetched_at FROM warc_records"

HTTP_STATUS_CODES_SQL = f"""
SELECT DISTINCT http_head, {_http_code('http_head')} AS http_code
FROM warc_records WHERE warc_type = 'response' AND http_head IS NOT NULL"""

VALIDATE_RECORDS_SQL = f"""
WITH numbered AS (
  SELECT file_name, record_index, warc_date, target_uri, http_head,
         row_number() OVER (PARTITION BY file_name, record_index) AS occurrence
  FROM warc_records WHERE warc_type = 'response'
),
reasoned AS (
  SELECT *, CASE
    WHEN occurrence > 1 THEN 'duplicate'
    WHEN {_fetched_at('warc_date')} IS NULL THEN 'bad_date'
    WHEN {_http_code('http_head')} IS NULL THEN 'no_status'
    WHEN {_domain('target_uri')} IS NULL THEN 'no_uri' END AS reason
  FROM numbered
)
SELECT file_name, record_index, reason, warc_date, target_uri FROM reasoned WHERE reason IS NOT NULL"""

QUERIES = {
    "filter_responses": FILTER_RESPONSES_SQL,
    "dedupe_records": DEDUPE_RECORDS_SQL,
    "project_responses": PROJECT_RESPONSES_SQL,
    "decode_bodies": DECODE_BODIES_SQL,
    "explode_lines": EXPLODE_LINES_SQL,
    "strip_lines": STRIP_LINES_SQL,
    "filter_key_value_lines": FILTER_KEY_VALUE_LINES_SQL,
    "split_directives": SPLIT_DIRECTIVES_SQL,
    "filter_directives": FILTER_DIRECTIVES_SQL,
    "directive_flags": DIRECTIVE_FLAGS_SQL,
    "attribute_agents": ATTRIBUTE_AGENTS_SQL,
    "sticky_rule_flags": STICKY_RULE_FLAGS_SQL,
    "error_rows": ERROR_ROWS_SQL,
    "rule_counts": RULE_COUNTS_SQL,
    "rule_counts_sticky": RULE_COUNTS_STICKY_SQL,
    "stamp_lineage": STAMP_LINEAGE_SQL,
    "extract_rules": EXTRACT_RULES_SQL,
    "public_rules_output": PUBLIC_RULES_OUTPUT_SQL,
    "merge_rule_counts": MERGE_RULE_COUNTS_SQL,
    "daily_crawl_statistics": DAILY_CRAWL_STATISTICS_SQL,
    "daily_statistics": DAILY_STATISTICS_SQL,
    "timestamp_statistics": TIMESTAMP_STATISTICS_SQL,
    "no_directive_responses": NO_DIRECTIVE_RESPONSES_SQL,
    "status_code_breakdown": STATUS_CODE_BREAKDOWN_SQL,
    "failing_domains": FAILING_DOMAINS_SQL,
    "domain_fetch_retries": DOMAIN_FETCH_RETRIES_SQL,
    "affected_fetch_dates": AFFECTED_FETCH_DATES_SQL,
    "archive_processing_summary": ARCHIVE_PROCESSING_SUMMARY_SQL,
    "target_domains": TARGET_DOMAINS_SQL,
    "fetch_timestamps": FETCH_TIMESTAMPS_SQL,
    "http_status_codes": HTTP_STATUS_CODES_SQL,
    "validate_records": VALIDATE_RECORDS_SQL,
}
