"""Source divergence against plain counting over all terms.

All texts here are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import divergence
from starloom.llm.divergence import PriceTree, price_differences, source_divergence


def plain_divergence(rows, least):
    """The same report by dictionaries: every term of every pair is looked at."""
    counts, found = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [
            "".join(c.lower() if c.isascii() else c for c in term)
            for term in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")
        ]
        counts[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in found[lang].items() if n >= least]

        def prices(groups):
            total = Counter()
            for g in groups:
                total.update({t: counts[g][t] for t in kept})
            size = sum(total.values())
            return total, {t: 1 + 10**9 * (total[t] + 5) // (size + 5 * len(kept)) for t in kept}

        groups = [g for g in counts if g[0] == lang]
        _, whole = prices(groups)
        for g in groups:
            own, p = prices([g])
            pairs = [(-sum(abs(p[t] - q) for t, q in prices([o])[1].items()), o[1].encode(), "pair") for o in groups if o != g]
            terms = [(whole[t] - p[t], t.encode(), "term") for t in kept if own[t] and p[t] > whole[t]]
            for part in (sorted(pairs), sorted(terms)[:50]):
                out |= {(*g, kind, item.decode(), -value, rank) for rank, (value, item, kind) in enumerate(part, 1)}
    return out


def made_up_rows():
    pick = random.Random(4)
    words = ["Apfel", "apfel,", "é", "ÉA", "x1y", "don't", "\x85z", "中文"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)]
    rows = [(" ".join(pick.choices(words[: pick.randint(1, 98)], k=pick.randint(0, 40))), pick.choice(["en", "de", None]), f"s{pick.randrange(37)}") for _ in range(900)]
    return rows + [(None, "en", None), ("", "none", "a"), ("rare", "none", "b"), ("rare", "none", None)] + rows[:50]


@pytest.mark.parametrize("tile", [(256, 4096), (16, 32)])
def test_divergence_equals_plain_counting(spark, monkeypatch, tile):
    monkeypatch.setattr(divergence, "TILE_ROWS", tile[0])
    monkeypatch.setattr(divergence, "TILE_COLUMNS", tile[1])
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, count int").repartition(5)
    assert {tuple(r) for r in source_divergence(docs, least_documents=3).collect()} == plain_divergence(rows, 3)


def test_divergence_of_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_price_trees_equal_dense_sums():
    random_numbers = np.random.default_rng(2)
    for columns in (0, 5, 200):
        dense, trees = [], []
        for rows in (3, 40):
            empty = random_numbers.integers(1, 99, rows)
            held = (random_numbers.random((rows, columns)) < 0.2) & (np.arange(columns) < 70)
            matrix = np.where(held, random_numbers.integers(100, 999, held.shape), empty[:, None])
            dense.append(matrix)
            trees.append(PriceTree(64, columns, empty, *np.nonzero(held), matrix[held]))
        expected = np.abs(dense[0][:, None] - dense[1]).sum(axis=2)
        assert (price_differences(*trees, columns)[:3, :40] == expected).all()
