"""Reports without SQL, checked against exact answers computed in pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from robocount.plans import history

TABLES = ["sf0.01", "odd"]


def _stored(data_dir, tables):
    return pd.read_parquet(f"{data_dir}/{tables}/stored_rules.parquet")


@pytest.mark.parametrize("tables", TABLES)
def test_distinct_agents_daily_within_bound(spark, data_dir, tables):
    stored = _stored(data_dir, tables).dropna(subset=["fetch_date"])
    exact = stored.groupby("fetch_date").agg(ua=("user_agent", "nunique"), sites=("domain", "nunique"))
    got = history.approx_distinct_agents_daily(spark, f"{data_dir}/{tables}").toPandas().set_index("fetch_date")
    assert set(got.index) == set(exact.index)
    for day, row in exact.iterrows():
        assert abs(got.loc[day, "est_distinct_ua"] - row.ua) <= 0.05 * row.ua
        assert abs(got.loc[day, "est_sites"] - row.sites) <= 0.05 * row.sites


@pytest.mark.parametrize("tables", TABLES)
def test_top_agents_keep_heavy_and_drop_light(spark, data_dir, tables):
    stored = _stored(data_dir, tables)
    rows = stored[(stored.http_code == 200) & stored.user_agent.notna()]
    total = len(rows)
    exact = rows.groupby("user_agent").size()
    got = history.approx_top_agents(spark, f"{data_dir}/{tables}").toPandas().set_index("user_agent")
    assert set(exact[exact >= 0.01 * total].index) <= set(got.index)
    assert not set(exact[exact < 0.005 * total].index) & set(got.index)
    for agent, row in got.iterrows():
        assert abs(row.est_rows - exact[agent]) <= 0.005 * total
        assert row.est_share == pytest.approx(row.est_rows / total)


@pytest.mark.parametrize("tables", TABLES)
def test_agent_name_variants_match_python(spark, data_dir, tables):
    agents = _stored(data_dir, tables).user_agent.dropna()
    groups = {}
    for agent in agents:
        groups.setdefault(agent.strip().casefold(), []).append(agent)
    expected = {
        form: (sorted(set(members), key=lambda s: s.encode("utf-8")), len(members))
        for form, members in groups.items()
        if len(set(members)) >= 2
    }
    got = {
        row.normal_form: (list(row.variants), row.rows)
        for row in history.agent_name_variants(spark, f"{data_dir}/{tables}").collect()
    }
    assert got == expected
