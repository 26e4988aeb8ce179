"""Product recommendations: complete, new to the customer, and as good as popularity on a held-out day."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np

from conftest import plan_text
from starloom.plans import inputs, recommend


def test_recommendations_are_new_ranked_and_beat_the_floor(spark, sf01):
    lines = [tuple(r) for r in recommend.sold_lines(inputs.accepted_purchases(spark, sf01)).collect()]
    days = defaultdict(set)
    for customer, _, day in lines:
        days[customer].add(day)
    training, held_out = defaultdict(set), defaultdict(set)
    for customer, code, day in lines:
        late = len(days[customer] - {None}) > 1 and day == max(days[customer] - {None})
        (held_out if late else training)[customer].add(code)
    sold = Counter(code for codes in training.values() for code in codes)
    popular = sorted(sold, key=lambda code: (-sold[code], code))

    found = defaultdict(list)
    for r in sorted(recommend.recommend_products(spark, sf01).collect()):
        found[r.customer_id].append((r.rank, r.stock_code))
    hits = baseline = 0
    for customer, own in training.items():
        codes = [code for _, code in found[customer]]
        assert [rank for rank, _ in found[customer]] == list(range(1, min(10, len(sold) - len(own)) + 1))
        assert len(set(codes)) == len(codes) and not own & set(codes) and set(codes) <= sold.keys()
        hits += len(held_out[customer] & set(codes))
        baseline += len(held_out[customer] & set([c for c in popular if c not in own][:10]))
    assert found.keys() <= training.keys()
    assert hits >= 0.8 * baseline


def test_likeness_finds_what_similar_customers_buy(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PRODUCTS_AT_ONCE", 25)
    pick = random.Random(2)
    lines = []
    for customer in range(300):
        # Made up: two kinds of customers, each with products of their own.
        codes = pick.sample([f"{'ab'[customer % 2]}{i}" for i in range(40)], 16)
        lines += [(customer, code, dt.date(2022, 1, 1 + i // 4)) for i, code in enumerate(codes)]
    table = spark.createDataFrame(lines, "customer_id int, stock_code string, day date")
    rows = recommend.recommended_products(table).collect()
    assert len(rows) == 3000
    assert sum(r.stock_code[0] == "ab"[r.customer_id % 2] for r in rows) > 2700


def test_customer_vectors_are_means_over_all_blocks_without_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(recommend, "PRODUCTS_AT_ONCE", 3)
    pick = np.random.default_rng(5)
    vectors = {f"p{i}": pick.normal(size=recommend.SIGNS).tolist() for i in range(10)}
    baskets = {c: [f"p{i}" for i in pick.permutation(10)[: c + 1]] for c in range(10)}
    products = spark.createDataFrame(list(vectors.items()), "stock_code string, vector array<double>")
    known = recommend.customer_vectors(spark.createDataFrame(list(baskets.items()), "customer_id int, have array<string>"), products)
    assert "Exchange" not in plan_text(known)
    rows = known.collect()
    assert {r.customer_id: r.have for r in rows} == baskets
    for r in rows:
        np.testing.assert_allclose(r.vector, np.mean([vectors[code] for code in r.have], axis=0))


def test_no_lines(spark):
    assert recommend.recommended_products(spark.createDataFrame([], "customer_id int, stock_code string, day date")).count() == 0
