"""DuckDB SQL stating what the reports of ``robocount.plans.history`` return.

Standalone queries over ``stored_rules`` (and ``warc_records`` where a
report combines them) registered as views under their names.
"""

from robocount.plans.crawl_sql import RULES_CTE

STORED_COLUMNS = (
    "fetched_at, http_code, domain, user_agent, disallow_cnt, allow_cnt, run_date, "
    "file_name, record_index, target_uri, fetch_date"
)

_OK_AGENTS = """ok_agents AS (
  SELECT DISTINCT * FROM stored_rules WHERE http_code = 200 AND user_agent IS NOT NULL
)"""

STATISTICS_TOTALS = """
  count(DISTINCT CASE WHEN http_code IS DISTINCT FROM 200 THEN file_name || '/' || record_index END) AS total_errors,
  count(DISTINCT CASE WHEN http_code = 200 THEN file_name || '/' || record_index END) AS total_ok,
  count(DISTINCT user_agent) AS total_distinct_ua,
  CAST(coalesce(sum(allow_cnt), 0) AS BIGINT) AS total_allows,
  CAST(coalesce(sum(disallow_cnt), 0) AS BIGINT) AS total_disallows"""

STATISTICS_INPUT_SQL = "SELECT * FROM stored_rules WHERE length(file_name) > 0"

STATISTICS_FROM_STORED_RULES_SQL = f"""
SELECT fetch_date AS date, file_name, run_date, {STATISTICS_TOTALS}
FROM (SELECT DISTINCT * FROM stored_rules) GROUP BY fetch_date, file_name, run_date"""

AGENT_SITE_COVERAGE_SQL = f"""WITH {_OK_AGENTS}
SELECT user_agent, count(DISTINCT domain) AS sites,
       count(DISTINCT file_name || '/' || record_index) AS responses,
       CAST(sum(disallow_cnt) AS BIGINT) AS disallows, CAST(sum(allow_cnt) AS BIGINT) AS allows
FROM ok_agents GROUP BY user_agent"""

DAILY_AGENT_TREND_SQL = f"""WITH {_OK_AGENTS}
SELECT fetch_date, user_agent, count(DISTINCT domain) AS sites,
       CAST(sum(disallow_cnt) AS BIGINT) AS disallows, CAST(sum(allow_cnt) AS BIGINT) AS allows
FROM ok_agents WHERE fetch_date IS NOT NULL GROUP BY fetch_date, user_agent"""

TOP_NAMED_AGENTS_SQL = f"""WITH {_OK_AGENTS},
sites AS (
  SELECT fetch_date, user_agent, count(DISTINCT domain) AS sites
  FROM ok_agents WHERE fetch_date IS NOT NULL GROUP BY fetch_date, user_agent
),
ranked AS (
  SELECT fetch_date, CAST(row_number() OVER (PARTITION BY fetch_date ORDER BY sites DESC, user_agent ASC) AS INTEGER) AS rank,
         user_agent, sites
  FROM sites
)
SELECT * FROM ranked WHERE rank <= 10"""

LATEST_RULES_PER_DOMAIN_SQL = """
WITH ok AS (SELECT DISTINCT * FROM stored_rules WHERE http_code = 200 AND fetched_at IS NOT NULL),
latest AS (
  SELECT DISTINCT ON (domain) domain, file_name, record_index FROM ok
  ORDER BY domain, fetched_at DESC, file_name DESC, record_index DESC
)
SELECT o.domain, o.fetched_at, o.file_name, o.record_index, o.user_agent, o.disallow_cnt, o.allow_cnt
FROM ok o JOIN latest l USING (domain, file_name, record_index)"""

DOMAIN_RULE_CHANGES_SQL = """
WITH ok AS (SELECT DISTINCT * FROM stored_rules WHERE http_code = 200 AND fetched_at IS NOT NULL),
resp AS (
  SELECT domain, min(fetched_at) AS fetched_at, file_name, record_index, CAST(sum(disallow_cnt) AS BIGINT) AS disallows
  FROM ok GROUP BY domain, file_name, record_index
),
ordered AS (
  SELECT *, lag(fetched_at) OVER w AS prev_fetched_at, lag(disallows) OVER w AS prev_disallows,
         lag(record_index) OVER w AS prev_index, row_number() OVER w AS n
  FROM resp WINDOW w AS (PARTITION BY domain ORDER BY fetched_at, file_name, record_index)
)
SELECT domain, fetched_at, file_name, record_index, prev_fetched_at, disallows, prev_disallows,
       disallows - prev_disallows AS change
FROM ordered WHERE n > 1"""

DISTINCT_AGENTS_OVER_RANGE_SQL = """
SELECT DATE '2024-03-01' AS start, DATE '2024-03-28' AS "end",
       count(DISTINCT user_agent) AS distinct_agents, count(DISTINCT domain) AS distinct_domains,
       count(DISTINCT file_name || '/' || record_index) AS responses
FROM stored_rules WHERE fetch_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-28'"""

FETCH_DATES_SQL = "SELECT DISTINCT fetched_at, CAST(fetched_at AS DATE) AS fetch_date FROM stored_rules"

WRITE_RULES_SQL = f"SELECT {STORED_COLUMNS} FROM stored_rules"

COMPACT_RULES_SQL = WRITE_RULES_SQL

UNION_RULE_BATCHES_SQL = f"""WITH {RULES_CTE}
SELECT {STORED_COLUMNS} FROM stored_rules UNION ALL SELECT {STORED_COLUMNS} FROM rules"""

WILDCARD_ONLY_SITES_SQL = """
WITH per_site AS (
  SELECT fetch_date, domain,
    coalesce(bool_or(user_agent = '*'), false) AS wildcard,
    coalesce(bool_or(user_agent IS NOT NULL AND user_agent <> '*'), false) AS specific
  FROM stored_rules WHERE http_code = 200 AND fetch_date IS NOT NULL
  GROUP BY fetch_date, domain
)
SELECT fetch_date, count(*) AS sites,
  count(*) FILTER (WHERE wildcard AND NOT specific) AS wildcard_only,
  count(*) FILTER (WHERE specific) AS naming_specific,
  count(*) FILTER (WHERE NOT wildcard AND NOT specific) AS naming_none
FROM per_site GROUP BY fetch_date"""

QUERIES = {
    "statistics_input": STATISTICS_INPUT_SQL,
    "statistics_from_stored_rules": STATISTICS_FROM_STORED_RULES_SQL,
    "agent_site_coverage": AGENT_SITE_COVERAGE_SQL,
    "daily_agent_trend": DAILY_AGENT_TREND_SQL,
    "top_named_agents": TOP_NAMED_AGENTS_SQL,
    "wildcard_only_sites": WILDCARD_ONLY_SITES_SQL,
    "latest_rules_per_domain": LATEST_RULES_PER_DOMAIN_SQL,
    "domain_rule_changes": DOMAIN_RULE_CHANGES_SQL,
    "distinct_agents_over_range": DISTINCT_AGENTS_OVER_RANGE_SQL,
    "fetch_dates": FETCH_DATES_SQL,
    "write_rules": WRITE_RULES_SQL,
    "compact_rules": COMPACT_RULES_SQL,
    "union_rule_batches": UNION_RULE_BATCHES_SQL,
}
