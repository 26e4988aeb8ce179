"""Periodic runs against a search over all periods and places.

All texts here are made up for the tests.
"""

import hashlib
import random

from starloom.llm.periodic_runs import collapse_runs, collapsed_text, periodic_runs, run_digests


def all_runs(words):
    """Every run (start, length, period), found by trying all periods."""
    n, found = len(words), set()
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            stretch = words[at : at + length]
            if end > at and length >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.add((at, length, q))
            at = max(end, at + 1)
    return found


def repeating_texts(count, seed):
    pick = random.Random(seed)
    texts = []
    for _ in range(count):
        n, kinds = pick.choice([0, 1, 5, 6, 7, 20, 60, 200]), pick.choice([1, 2, 3, 50])
        words = [str(pick.randrange(kinds)) for _ in range(n)]
        for _ in range(pick.randint(0, 3) if n > 10 else 0):
            start, period = pick.randrange(n), pick.randint(1, n // 5)
            for i in range(start + period, min(n, start + pick.randint(3, 9) * period)):
                words[i] = words[i - period]
        texts.append(pick.choice([" ", "  ", "\n", " \t "]).join(words))
    return texts


def test_runs_and_collapsed_texts_equal_a_search_over_all_periods(spark):
    texts = repeating_texts(400, 3)
    texts += [None, " ", "a A a A a A a A", "b " * 5000, "x " + "long words repeat here " * 300, texts[-1]]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, period string").repartition(3)
    found = {}
    for r in periodic_runs(docs).collect():
        found.setdefault(r.doc_id, set()).add((r.start, r.length, r.period))
    reports = {r.doc_id: r for r in run_digests(collapse_runs(docs)).collect()}
    assert len(reports) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words) if len(words) < 3000 else {(0, len(words), 1)}
        assert found.get(i, set()) == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in sorted(runs, key=lambda r: (r[0], r[2])))
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        r = reports[i]
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *longest)
        assert r.exponent_milli == (1000 * longest[1] // longest[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


def test_runs_of_repeated_and_missing_ids_and_of_no_rows(spark):
    six, eight = "a a a a a a", "a b a b a b a b c"
    rows = [(1, six), (1, eight), (1, six), (None, eight), (None, "c"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(r.doc_id, r.start, r.length, r.period) for r in periodic_runs(docs).collect()}
    assert found == {(1, 0, 6, 1), (1, 0, 8, 2), (None, 0, 8, 2)}
    collapsed = sorted((str(r.doc_id), r.collapsed) for r in collapse_runs(docs).collect())
    assert collapsed == [("1", "a"), ("1", "a"), ("1", "a b c"), ("2", ""), ("None", "a b c"), ("None", "c")]
    assert collapse_runs(docs.where("false")).count() == 0


def test_overlapping_runs_are_cut_to_their_first_periods():
    text = "p p p p p p q p p p p p p q p p p p p p q p p p p p p q"
    runs = all_runs(text.split())
    assert (0, 28, 7) in runs and (0, 6, 1) in runs
    assert collapsed_text(text, sorted(runs)) == "p q"
