"""robocount: Spark jobs that count robots.txt rules in web-crawl archives.

The package scans WARC archives of robots.txt fetches, counts the ``Allow`` and
``Disallow`` rules each site gives each user agent, stores those rows as Parquet
laid out by fetch date and archive, and keeps daily crawl statistics in a CSV
ledger that also records which archives were processed.

Every step is a function from DataFrames (or Columns) to a DataFrame (or
Column), so Catalyst sees the whole plan:

- ``robocount.functions``: scalar Column expressions (parsing dates, hosts,
  status lines, robots.txt lines).
- ``robocount.sources`` / ``robocount.sinks``: archive scans, listings, the
  rule store and the statistics ledger.
- ``robocount.operators``: record cleaning, rule counting, statistics and
  reports.
- ``robocount.plans``: the daily batch jobs and ready-made reports over a
  folder of tables.
- ``robocount.streaming``: the same work as Structured Streaming queries.
"""

__version__ = "0.1.0"
