"""Every report with reference SQL returns exactly the rows its SQL states.

Each report runs over the smallest tables and over the odd tables (nulls,
repeated rows, repeated keys), and is compared with DuckDB as a multiset.
"""

from __future__ import annotations

import pytest
from compare import difference, duckdb_over

from robocount.plans import crawl, crawl_sql, history, history_sql, ledger, ledger_sql, policies, policies_sql

# Each SQL module states the reports of the plan module it is named after.
PLANS = {crawl: crawl_sql, history: history_sql, ledger: ledger_sql, policies: policies_sql}
REPORTS = {name: getattr(plan, name) for plan, sql in PLANS.items() for name in sql.QUERIES}
SQL = {name: sql for module in PLANS.values() for name, sql in module.QUERIES.items()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, data_dir, tables, name):
    root = f"{data_dir}/{tables}"
    df = REPORTS[name](spark, root)
    assert difference(df, duckdb_over(root), SQL[name]) is None


def test_every_sql_names_a_report():
    assert all(callable(report) for report in REPORTS.values())
