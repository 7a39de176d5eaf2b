"""Properties of rule counting over generated robots.txt bodies.

Bodies are made up by hypothesis from pieces that hit the parsing rules:
directive keys in several spellings, colons in values, CR and other Python
whitespace, bytes that are not UTF-8, and empty lines.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from test_rule_counts import _records, expected_counts

from robocount.operators import records, robots

KEYS = ["User-agent", "Allow", "Disallow", "user-agent", "DISALLOW", "Sitemap", "", "#User-agent"]
VALUES = ["*", "bot", "Bot ", " /a", "/x:y", "", "caf\xe9", "\x85/p", "a b"]
PADS = ["", " ", "\t", "\r", "\x0b", "\x1c", "\xa0"]

line = st.builds(
    lambda pad1, key, sep, value, pad2: pad1 + key + sep + value + pad2,
    st.sampled_from(PADS), st.sampled_from(KEYS), st.sampled_from([":", " :", ": ", ""]),
    st.sampled_from(VALUES), st.sampled_from(PADS),
)
body = st.lists(line, max_size=12).map(lambda lines: "\n".join(lines).encode("latin-1"))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(body, min_size=1, max_size=25), parts=st.integers(1, 7))
def test_counts_match_python_whatever_the_partitioning(spark, bodies, parts):
    frame = _records(spark, bodies)
    got = {}
    shuffled = frame.unionByName(frame).repartition(parts)
    for row in robots.rule_counts(records.typed_responses(shuffled)).collect():
        got.setdefault(row.record_index, {})[row.user_agent] = [row.disallow_cnt, row.allow_cnt]
    assert got == {i: dict(expected_counts(b)) for i, b in enumerate(bodies)}
