"""All reference SQL of the reports, keyed by report name."""

from robocount.plans import crawl_sql, history_sql, ledger_sql, policies_sql


def reference_queries() -> dict[str, str]:
    """DuckDB SQL per report, over tables registered as views under their names."""
    return {**crawl_sql.QUERIES, **history_sql.QUERIES, **ledger_sql.QUERIES, **policies_sql.QUERIES}
