"""DuckDB SQL stating what the reports of ``robocount.plans.policies`` return."""

from robocount.plans.crawl_sql import _WS, LINES_CTE

_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_AFTER_COLON = "substr(line, instr(line, ':') + 1)"

RULE_VALUES_CTE = f"""{LINES_CTE},
attributed_lines AS (
  SELECT *, split_part(line, ':', 1) AS key, last_value(
      CASE WHEN split_part(line, ':', 1) = 'User-agent' THEN trim(split_part(line, ':', 2), {_WS}) END IGNORE NULLS) OVER (
      PARTITION BY file_name, record_index ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS user_agent
  FROM kv
),
rule_values AS (
  SELECT file_name, record_index, pos, fetched_at, domain, user_agent, key,
         trim(split_part({_AFTER_COLON}, '#', 1), {_WS}) AS value, CAST(fetched_at AS DATE) AS fetch_date
  FROM attributed_lines JOIN responses USING (file_name, record_index)
  WHERE key IN ('Allow', 'Disallow', 'Crawl-delay')
),
current_responses AS (
  SELECT DISTINCT ON (domain) domain, fetched_at, file_name, record_index
  FROM responses WHERE http_code = 200 AND domain IS NOT NULL AND fetched_at IS NOT NULL
  ORDER BY domain, fetched_at DESC, file_name DESC, record_index DESC
)"""

EXTRACT_RULE_VALUES_SQL = f"WITH {RULE_VALUES_CTE} SELECT * FROM rule_values"

ROBOTS_RULE_PATHS_SQL = f"""WITH {RULE_VALUES_CTE},
paths AS (
  SELECT user_agent, value AS path, count(DISTINCT domain) AS sites FROM rule_values
  WHERE key = 'Disallow' AND value <> '' AND domain IS NOT NULL GROUP BY user_agent, value
)
SELECT *, rank() OVER (PARTITION BY user_agent ORDER BY sites DESC) AS rank FROM paths"""

CRAWL_DELAY_DIRECTIVES_SQL = f"""WITH {RULE_VALUES_CTE}
SELECT v.domain, v.user_agent,
       max(CASE WHEN regexp_full_match(value, '[0-9]+([.][0-9]+)?') THEN TRY_CAST(value AS DOUBLE) END) AS crawl_delay,
       count(*) AS lines
FROM rule_values v JOIN current_responses USING (file_name, record_index)
WHERE key = 'Crawl-delay' GROUP BY v.domain, v.user_agent"""

SITEMAP_URLS_SQL = f"""WITH {RULE_VALUES_CTE},
listed AS (
  SELECT r.domain, r.fetched_at, c.domain IS NOT NULL AS current,
         regexp_replace(regexp_replace(trim({_AFTER_COLON}, {_WS}), '^<', ''), '>$', '') AS sitemap
  FROM kv JOIN responses r USING (file_name, record_index) LEFT JOIN current_responses c USING (file_name, record_index)
  WHERE lower(trim(split_part(line, ':', 1), {_WS})) = 'sitemap' AND r.domain IS NOT NULL
)
SELECT domain, sitemap, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, bool_or(current) AS is_current
FROM listed WHERE sitemap <> '' GROUP BY domain, sitemap"""

MISSPELLED_DIRECTIVES_SQL = f"""WITH {LINES_CTE},
keyed AS (
  SELECT file_name, record_index, split_part(line, ':', 1) AS key,
         lower(trim(regexp_replace(split_part(line, ':', 1), '^ï»¿', ''), {_WS})) AS bare
  FROM kv
),
meant AS (
  SELECT *, CASE bare WHEN 'user-agent' THEN 'User-agent' WHEN 'allow' THEN 'Allow' WHEN 'disallow' THEN 'Disallow' END AS directive
  FROM keyed
)
SELECT key, directive, count(*) AS lines, count(DISTINCT file_name || '/' || record_index) AS responses,
       count(DISTINCT domain) AS sites
FROM meant JOIN responses USING (file_name, record_index) WHERE key <> directive GROUP BY key, directive"""

POLICIES_CTE = f"""{RULE_VALUES_CTE},
texts AS (
  SELECT domain, fetched_at, regexp_split_to_array(regexp_replace(text, '^ï»¿', ''), '\\r\\n|\\r|\\n') AS parts
  FROM current_responses JOIN (
    SELECT file_name, record_index, array_to_string(parts, chr(10)) AS text FROM decoded) USING (file_name, record_index)
),
pieces AS (
  SELECT domain, fetched_at, generate_subscripts(parts, 1) AS pos, split_part(unnest(parts), '#', 1) AS line FROM texts
),
entries AS (
  SELECT domain, fetched_at, pos, lower(trim(split_part(line, ':', 1), {_WS})) AS key, trim({_AFTER_COLON}, {_WS}) AS value
  FROM pieces WHERE contains(line, ':') AND lower(trim(split_part(line, ':', 1), {_WS})) IN ('user-agent', 'allow', 'disallow')
),
marked AS (
  SELECT *, key = 'user-agent' AND coalesce(lag(key) OVER (PARTITION BY domain ORDER BY pos), '') <> 'user-agent' AS opens
  FROM entries
),
blocks AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY domain ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block
  FROM marked
),
agents AS (
  SELECT DISTINCT domain, fetched_at, block,
         translate(split_part(split_part(translate(value, {_WS}, repeat(' ', 12)), ' ', 1), '/', 1), {_UPPER}, lower({_UPPER})) AS user_agent
  FROM blocks WHERE key = 'user-agent'
),
policies AS (
  SELECT a.domain, a.user_agent, a.fetched_at,
         coalesce(list_sort(list(DISTINCT b.value) FILTER (b.key = 'disallow' AND b.value <> '')), []) AS disallows,
         coalesce(list_sort(list(DISTINCT b.value) FILTER (b.key = 'allow' AND b.value <> '')), []) AS allows
  FROM agents a LEFT JOIN blocks b ON a.domain = b.domain AND a.block = b.block
  WHERE a.user_agent <> '' GROUP BY a.domain, a.user_agent, a.fetched_at
)"""

SITE_CRAWL_POLICIES_SQL = f"WITH {POLICIES_CTE} SELECT domain, user_agent, fetched_at, disallows, allows FROM policies"

BLOCKED_AGENTS_SQL = f"""WITH {POLICIES_CTE},
judged AS (
  SELECT user_agent, (list_contains(disallows, '/') OR list_contains(disallows, '/*')) AND len(allows) = 0 AS barred FROM policies
)
SELECT user_agent, count(*) AS sites, count(*) FILTER (barred) AS blocking_sites,
       count(*) FILTER (barred) / count(*) AS blocking_share
FROM judged GROUP BY user_agent"""

QUERIES = {
    "extract_rule_values": EXTRACT_RULE_VALUES_SQL,
    "robots_rule_paths": ROBOTS_RULE_PATHS_SQL,
    "crawl_delay_directives": CRAWL_DELAY_DIRECTIVES_SQL,
    "sitemap_urls": SITEMAP_URLS_SQL,
    "misspelled_directives": MISSPELLED_DIRECTIVES_SQL,
    "site_crawl_policies": SITE_CRAWL_POLICIES_SQL,
    "blocked_agents": BLOCKED_AGENTS_SQL,
}
