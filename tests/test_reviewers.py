"""Reviewer groups and connected groups against a plain union-find.

All addresses and numbers here are made up for the tests.
"""

import random

import pytest

from starloom.operators import components
from starloom.operators.components import connected_groups
from starloom.plans.reviewers import reviewer_groups


def union_find(pairs):
    above = {}

    def root(x):
        while above.setdefault(x, x) != x:
            x = above[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        above[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(above)}


@pytest.mark.parametrize("shape", ["random", "chain", "star", "none"])
def test_connected_groups_equal_union_find(spark, shape):
    pick = random.Random(3)
    pairs = {
        "random": [(pick.randrange(900), pick.randrange(900)) for _ in range(500)],
        "chain": [(i, i + 1) for i in range(700)] + [(5, 5), (6, 5)],
        "star": [(0, i) for i in range(1, 2000)] + [(5000 + i, 5000) for i in range(9)],
        "none": [],
    }[shape]
    pick.shuffle(pairs)
    found = connected_groups(spark.createDataFrame(pairs, "x bigint, y bigint").repartition(5))
    assert {r.node: r.group_id for r in found.collect()} == union_find([p for p in pairs if p[0] != p[1]])


def test_reviewer_groups_with_a_widely_shared_address(spark, monkeypatch):
    monkeypatch.setattr(components, "KEY_PARTS", 4)
    pick = random.Random(5)
    reviews = [(pick.randrange(300), pick.randrange(400)) for _ in range(500)] + [(None, 1), (7, None)]
    reviews += reviews[:20]
    logs = []
    for i in range(0, 380):
        ip = "10.0.0.1" if pick.random() < 0.1 else pick.choice([None, "", f"10.1.{pick.randrange(250)}.9"])
        logs.append((i, ip, pick.choice([None, "", "10.0.0.1", f"0{pick.randrange(400)}"])))
    logs += logs[:30] + [(5, "10.9.9.9", None), (None, "10.0.0.1", None)]
    by_id = {}
    for i, ip, phone in logs:
        by_id.setdefault(i, set()).update({("i", ip)} if ip else (), {("p", phone)} if phone else ())
    users = {u for u, i in reviews if u is not None and i in by_id and i is not None}
    holders = {}
    for u, i in reviews:
        if u in users and i is not None:
            for value in by_id.get(i, ()):
                holders.setdefault(value, []).append(u)
    groups = {u: u for u in users} | union_find([(m[0], u) for m in holders.values() for u in m])
    sizes = list(groups.values())
    found = reviewer_groups(
        spark.createDataFrame(reviews, "user_id bigint, review_id bigint"),
        spark.createDataFrame(logs, "log_id bigint, ip string, phone_number string"),
    )
    rows = {r.user_id: (r.group_id, r.reviewers) for r in found.collect()}
    assert rows == {u: (g, sizes.count(g)) for u, g in groups.items()}
