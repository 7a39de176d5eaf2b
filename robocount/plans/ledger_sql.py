"""DuckDB SQL stating what the reports of ``robocount.plans.ledger`` return.

Standalone queries over ``crawl_listing``, ``run_ledger`` and
``stored_rules`` registered as views under their names.
"""

LEDGER_CTE = """
ledger AS (
  SELECT TRY_CAST(NULLIF(trim(date), '') AS DATE) AS date, file_name, run_date,
         TRY_CAST(trim(total_errors) AS BIGINT) AS total_errors,
         TRY_CAST(trim(total_ok) AS BIGINT) AS total_ok,
         TRY_CAST(trim(total_distinct_ua) AS BIGINT) AS total_distinct_ua,
         TRY_CAST(trim(total_allows) AS BIGINT) AS total_allows,
         TRY_CAST(trim(total_disallows) AS BIGINT) AS total_disallows
  FROM run_ledger WHERE file_name IS DISTINCT FROM 'file_name'
)"""

CANDIDATES_CTE = """
candidates AS (
  SELECT path, any_value(regexp_extract(path, '[^/]*$', 0)) AS file_name, max(size_bytes) AS length
  FROM crawl_listing WHERE length(path) > 0 AND suffix(path, '.warc.gz') GROUP BY path
)"""

ARCHIVE_NAMES_SQL = "SELECT path, regexp_extract(path, '[^/]*$', 0) AS file_name FROM crawl_listing"

ARCHIVE_URLS_SQL = """
SELECT path, regexp_replace(path, '^s3://[^/]+/', '') AS key,
       'https://data.crawl.example/' || regexp_replace(path, '^s3://[^/]+/', '') AS url
FROM crawl_listing WHERE length(path) > 0"""

VALID_ARCHIVES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$', 0) AS file_name, size_bytes, last_modified, storage_class
FROM crawl_listing WHERE length(path) > 0"""

LIST_ARCHIVES_SQL = f"""WITH {CANDIDATES_CTE}
SELECT * FROM candidates WHERE starts_with(path, 's3://crawl-bucket/crawl-data/')"""

PENDING_ARCHIVES_SQL = f"""WITH {CANDIDATES_CTE}, {LEDGER_CTE}
SELECT * FROM candidates WHERE file_name NOT IN (SELECT file_name FROM ledger WHERE file_name IS NOT NULL)"""

NEXT_ARCHIVES_SQL = PENDING_ARCHIVES_SQL + " ORDER BY path LIMIT 5"

READ_STATISTICS_SQL = f"WITH {LEDGER_CTE} SELECT * FROM ledger"

WRITE_STATISTICS_SQL = READ_STATISTICS_SQL

PROCESSED_ARCHIVES_SQL = f"""WITH {LEDGER_CTE}
SELECT run_date, file_name, min(date) AS first_date, max(date) AS last_date, count(*) AS date_rows
FROM ledger GROUP BY run_date, file_name"""

RUN_DATE_LABEL_SQL = f"""WITH {LEDGER_CTE}
SELECT DISTINCT run_date, '20240401' AS label, run_date < '20240401' AS is_earlier
FROM ledger WHERE run_date IS NOT NULL"""

UNFINISHED_ARCHIVES_SQL = f"""WITH {LEDGER_CTE},
r AS (SELECT DISTINCT file_name FROM stored_rules WHERE file_name IS NOT NULL),
l AS (SELECT DISTINCT file_name FROM ledger WHERE date IS NOT NULL AND file_name IS NOT NULL)
SELECT file_name, 'rules_only' AS state FROM r WHERE file_name NOT IN (SELECT file_name FROM l)
UNION ALL
SELECT file_name, 'ledger_only' AS state FROM l WHERE file_name NOT IN (SELECT file_name FROM r)"""

LEDGER_RECONCILIATION_SQL = f"""WITH {LEDGER_CTE},
lft AS (
  SELECT DISTINCT * FROM ledger
  WHERE date IS NOT NULL AND file_name IN (SELECT file_name FROM stored_rules)
),
rgt AS (
  SELECT fetch_date AS date, file_name, run_date,
    count(DISTINCT CASE WHEN http_code IS DISTINCT FROM 200 THEN file_name || '/' || record_index END) AS total_errors,
    count(DISTINCT CASE WHEN http_code = 200 THEN file_name || '/' || record_index END) AS total_ok,
    count(DISTINCT user_agent) AS total_distinct_ua,
    CAST(coalesce(sum(allow_cnt), 0) AS BIGINT) AS total_allows,
    CAST(coalesce(sum(disallow_cnt), 0) AS BIGINT) AS total_disallows
  FROM (SELECT DISTINCT * FROM stored_rules) GROUP BY fetch_date, file_name, run_date
)
SELECT coalesce(l.date, r.date) AS date, coalesce(l.file_name, r.file_name) AS file_name,
       coalesce(l.run_date, r.run_date) AS run_date,
       l.total_ok AS ledger_ok, r.total_ok AS stored_ok,
       l.total_disallows AS ledger_disallows, r.total_disallows AS stored_disallows,
       coalesce(l.file_name IS NOT NULL AND r.file_name IS NOT NULL
         AND l.total_errors IS NOT DISTINCT FROM r.total_errors
         AND l.total_ok IS NOT DISTINCT FROM r.total_ok
         AND l.total_distinct_ua IS NOT DISTINCT FROM r.total_distinct_ua
         AND l.total_allows IS NOT DISTINCT FROM r.total_allows
         AND l.total_disallows IS NOT DISTINCT FROM r.total_disallows, false) AS matches
FROM lft l FULL OUTER JOIN rgt r
  ON l.date IS NOT DISTINCT FROM r.date AND l.file_name IS NOT DISTINCT FROM r.file_name
 AND l.run_date IS NOT DISTINCT FROM r.run_date"""

QUERIES = {
    "archive_names": ARCHIVE_NAMES_SQL,
    "archive_urls": ARCHIVE_URLS_SQL,
    "valid_archives": VALID_ARCHIVES_SQL,
    "list_archives": LIST_ARCHIVES_SQL,
    "pending_archives": PENDING_ARCHIVES_SQL,
    "next_archives": NEXT_ARCHIVES_SQL,
    "read_statistics": READ_STATISTICS_SQL,
    "write_statistics": WRITE_STATISTICS_SQL,
    "processed_archives": PROCESSED_ARCHIVES_SQL,
    "run_date_label": RUN_DATE_LABEL_SQL,
    "unfinished_archives": UNFINISHED_ARCHIVES_SQL,
    "ledger_reconciliation": LEDGER_RECONCILIATION_SQL,
}
