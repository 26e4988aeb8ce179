"""Toxicity scores on held-out texts, and trees and calibration against simple versions.

All texts here are made up for the tests; made-up words stand for insults.
"""

import random

import numpy as np

from starloom.llm.boosting import fit_isotonic, fit_trees
from starloom.llm.toxicity import N_FEATURES, Lexicon, fit_toxicity, score_documents, text_features

DOCS = "doc_id bigint, text string, score string"


def made_up_corpus(count):
    pick = random.Random(9)
    plain = ["".join(pick.choices("aeinorst", k=pick.randint(2, 9))) for _ in range(800)]
    rude = ["grubnik", "blorf", "zwakkel"]
    rows, labels = [], []
    for i in range(count):
        toxic = i % 7 == 0
        words = pick.choices(plain, k=pick.randint(5, 120))
        for _ in range(pick.randint(1, 4) if toxic else 0):
            words.insert(pick.randrange(len(words)), pick.choice(rude) + pick.choice(["", "s", "ery", "!"]))
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_texts_are_told_apart(spark):
    rows, labels = made_up_corpus(1200)
    odd = [(5000, None, None), (5001, "", None), (5002, "word " * 50_000 + "blorf", None), (5003, rows[0][1], "x"), (5003, "a", "x"), (None, "a", None)]
    docs = spark.createDataFrame(rows + odd, DOCS).repartition(4)
    table = spark.createDataFrame(labels + [(None, 1), (3, None), (1, 7), (7, 1)], "doc_id bigint, toxic int")
    scored = score_documents(docs, fit_toxicity(docs, table)).collect()
    assert len(scored) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    truth = dict(labels)
    held_out = [r for r in scored if r.held_out and r.doc_id in truth]
    assert len(held_out) > 150
    assert np.mean([r.predicted == truth[r.doc_id] for r in held_out]) > 0.97
    assert {r.predicted for r in scored if r.doc_id in (5000, 5001)} == {0}


def test_without_rows_or_labels(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    model = fit_toxicity(none, labels)
    assert score_documents(none, model).count() == 0
    assert abs(score_documents(spark.createDataFrame([(1, "a", "b")], DOCS), model).first().score - 0.5) < 0.01


def test_features_see_obfuscation_closeness_and_signs():
    lexicon = Lexicon({b"blorf": 3.0, b"grub-": 2.0})
    near = text_features("you blorf", lexicon)
    far = text_features("you " + "a " * 20 + "blorf", lexicon)
    hidden = text_features("you bl0rf", lexicon)
    assert near[0] == far[0] == hidden[0] == 3.0 and near[5] > far[5] == 0
    assert hidden[-1] == 0.5 and near[-1] == 0
    assert text_features("GRUBNIK!", lexicon)[0] == 2.0
    assert text_features("YOU!", lexicon)[8] == 0.75 and text_features("YOU!", lexicon)[9] == 0.25
    assert text_features(None, lexicon) == text_features("¿", lexicon)[:0] + [0.0] * N_FEATURES


def test_trees_learn_an_interaction_and_calibration_rises():
    pick = np.random.default_rng(1)
    rows = pick.random((3000, 4))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 2] > 0.3)).astype(float)
    trees = fit_trees(rows[:2000], labels[:2000])
    margins = trees.margins(rows[2000:])
    assert ((margins > 0) == labels[2000:]).mean() > 0.95
    noisy = np.where(pick.random(1000) < 0.2, 1 - labels[2000:], labels[2000:])
    places, shares = fit_isotonic(margins, noisy)
    assert (np.diff(places) >= 0).all() and (np.diff(shares) >= 0).all()
    fitted = np.interp(margins, places, shares)
    assert abs(fitted.mean() - noisy.mean()) < 1e-9
    # No other rising function of the margin comes closer.
    for rising in (np.where(margins > 0, 0.8, 0.2), 1 / (1 + np.exp(-margins)), np.full(1000, noisy.mean())):
        assert ((fitted - noisy) ** 2).mean() <= ((rising - noisy) ** 2).mean()
