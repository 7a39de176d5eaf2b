"""Changes of policies and permissions of URLs, against plain Python on made-up robots.txt files."""

from __future__ import annotations

import collections
import datetime as dt
import random
import re

from robocount.operators import permissions, policy_changes
from robocount.operators.policies import response_policies
from robocount.schemas import RESPONSES

AGENTS, PATHS = ["ant", "bee", "*"], ["/", "/*", "/a", "/b$"]


def _history(pick):
    """Responses, and what each one's text says, as {agent: {(directive, path)}}."""
    rows, said = [], {}
    start = dt.datetime(2024, 3, 1)
    for number in range(150):
        rules = {agent: {(pick.choice(["Allow", "Disallow", "Disallow"]), pick.choice(PATHS)) for _ in range(pick.randint(0, 2))} for agent in AGENTS if pick.random() < 0.6}
        text = "".join(f"User-agent: {agent}\n" + "".join(f"{key}: {path}\n" for key, path in found) + "Disallow:\n" for agent, found in rules.items())
        code = pick.choice([200, 200, 200, 503, None])
        domain = pick.choice(["hot.test", "hot.test", "cold.test", None])
        time = pick.choice([None, *[start + dt.timedelta(minutes=pick.randint(0, 900))] * 9])
        row = (f"f{number % 3}", number, time, code, "u", domain, None if pick.random() < 0.1 else text.encode())
        rows += [row] * pick.choice([1, 1, 3])
        if code == 200 and domain and time:
            said[domain, time, row[0], number] = rules if row[-1] is not None else {}
    return rows, said


def _changes(said, entries):
    found, last = set(), {}
    for key in sorted(said):
        domain, time, file, number = key
        now = set(entries(said[key]))
        if domain in last:
            then, before = last[domain]
            found |= {(file, number, *entry, domain, time, then, entry in now) for entry in now ^ before}
        last[domain] = time, now
    return found


def test_changes_between_fetches(spark):
    rows, said = _history(random.Random(5))
    responses = spark.createDataFrame(rows, RESPONSES).repartition(4)

    def barred(rules):
        return [(a,) for a, found in rules.items() if {("Disallow", "/"), ("Disallow", "/*")} & found and not any(k == "Allow" for k, _ in found)]

    blocks = [tuple(row) for row in policy_changes.block_changes(responses).collect()]
    assert blocks and collections.Counter(blocks) == collections.Counter(_changes(said, barred))
    changes = [tuple(row) for row in policy_changes.rule_changes(responses).collect()]
    expected = _changes(said, lambda rules: [(a, key, path) for a, found in rules.items() for key, path in found])
    assert collections.Counter(changes) == collections.Counter(expected)


def test_permissions(spark):
    pick = random.Random(6)
    made = lambda letters, most: "/" + "".join(pick.choice(letters) for _ in range(pick.randint(0, most)))
    policies = [
        (f"s{n}.test", agent, *[sorted({made("ab*$_%\\", 5) for _ in range(pick.randint(0, 4))}) for _ in range(2)])
        for n in range(80) for agent in ("ant", "*", "bee") if pick.random() < 0.6
    ]
    urls = {(f"s{n}.test", made("ab$_%\\", 6)) for n in range(82) for _ in range(12)} | {("s1.test", "/robots.txt")}
    rules = {(domain, agent): [*((r, False) for r in bars), *((r, True) for r in allows)] for domain, agent, bars, allows in policies}

    def decided(domain, path):
        fitting = []
        for rule, allows in rules.get((domain, "ant"), rules.get((domain, "*"), [])):
            pattern = ".*".join(re.escape(part) for part in rule.removesuffix("$").split("*"))
            if path != "/robots.txt" and re.match(pattern + (r"\Z" if rule.endswith("$") else ""), path):
                fitting.append((-len(rule), not allows, rule))
        return (not min(fitting)[1], min(fitting)[2]) if fitting else (True, None)

    policies = spark.createDataFrame(policies, "domain string, user_agent string, disallows array<string>, allows array<string>")
    found = permissions.url_permissions(spark.createDataFrame(sorted(urls), "domain string, path string"), policies, "ant").collect()
    assert {tuple(row) for row in found} == {(*url, *decided(*url)) for url in urls} and len(found) == len(urls)


def test_permissions_of_odd_rows(spark):
    policies = [("a.test", "*", ["/a*b*c$", None, ""], None), ("b.test", "ant", [], []), ("b.test", "*", ["/"], []), (None, "*", ["/"], [])]
    urls = [("a.test", "/a1b2c"), ("a.test", "/a1b2c"), ("a.test", "/a1c"), ("a.test", None), ("b.test", "/x"), (None, "/x"), ("c.test", ""), ("a.test", "/robots.txt")]
    policies = spark.createDataFrame(policies, "domain string, user_agent string, disallows array<string>, allows array<string>")
    found = permissions.url_permissions(spark.createDataFrame(urls, "domain string, path string"), policies, "ant").collect()
    barred = [("a.test", "/a1b2c", False, "/a*b*c$")] * 2 + [("a.test", "/a1c", False, "")]
    free = [("a.test", None), ("b.test", "/x"), (None, "/x"), ("c.test", ""), ("a.test", "/robots.txt")]
    assert collections.Counter(map(tuple, found)) == collections.Counter(barred + [(*url, True, None) for url in free])


def test_policies_of_responses_without_a_number(spark):
    early, late = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)
    texts = [(1, early, "a.test", b"/a"), (1, early, "a.test", b"/a"), (None, early, "a.test", b"/b"), (None, early, "a.test", b"/c"), (None, late, "a.test", b"/d"), (None, None, "b.test", b"/e")]
    rows = [("f", number, time, 200, "u", domain, b"User-agent: *\nDisallow: " + path) for number, time, domain, path in texts]
    found = response_policies(spark.createDataFrame(rows, RESPONSES).repartition(3)).collect()
    assert sorted((row["record_index"] or 0, row["domain"], str(row["fetched_at"]), *row["disallows"]) for row in found) == [
        (0, "a.test", str(early), "/b", "/c"), (0, "a.test", str(late), "/d"), (0, "b.test", "None", "/e"), (1, "a.test", str(early), "/a"),
    ]
