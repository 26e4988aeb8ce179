"""Tokens, stop words and the keyword flag."""

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from starloom.functions import text

# Made-up review snippets for the test.
TOKEN_CASES = [
    ("A  Good film ", ["a", "", "good", "film"]),
    ("good.", ["good."]),
    ("x\tgood\ny", ["x", "good", "y"]),
    (" a", ["", "a"]),
    ("", [""]),
    (" ", []),
    ("\r\n\t \x0b\x0c", []),
    ("a good", ["a good"]),
    ("ΣΑΣ Good", ["σας", "good"]),
    (None, None),
]


def test_tokenize_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", text.tokenize(F.col("s")).alias("t")).collect()}
    for i, (_, expected) in enumerate(TOKEN_CASES):
        assert got[i] == expected, TOKEN_CASES[i]


FLAG_CASES = [
    ("Good film", 1),
    ("not good", 1),
    ("GOOD and good", 1),
    ("good.", 0),
    ("good!", 0),
    ("goodness", 0),
    ("gooood", 0),
    ("", 0),
    ("   ", 0),
    (None, 0),
    ("very\tgood\r\n", 1),
    ("a good", 0),
    ("the good", 1),
]


def test_positive_flag_cases(spark):
    df = spark.createDataFrame(FLAG_CASES, "s string, expected int")
    rows = df.select("s", "expected", text.positive_flag(F.col("s")).alias("flag")).collect()
    for r in rows:
        assert r.flag == r.expected, r.s


def test_flag_equals_token_membership_on_real_reviews(spark, odd):
    raw = spark.read.parquet(f"{odd}/movie_review.parquet")
    tokens = text.tokenize(F.col("review_str"))
    by_tokens = F.coalesce(F.array_contains(tokens, "good"), F.lit(False)).cast("int")
    mismatches = raw.where(by_tokens != text.positive_flag(F.col("review_str"))).count()
    assert mismatches == 0


def test_tokenize_matches_ml_tokenizer(spark, odd):
    raw = spark.read.parquet(f"{odd}/movie_review.parquet").where(F.col("review_str").isNotNull())
    ml = Tokenizer(inputCol="review_str", outputCol="ml").transform(raw)
    diff = ml.where(F.col("ml") != text.tokenize(F.col("review_str"))).count()
    assert diff == 0


def test_stop_words_match_ml_remover(spark, odd):
    raw = spark.read.parquet(f"{odd}/movie_review.parquet").where(F.col("review_str").isNotNull())
    tok = raw.select(text.tokenize(F.col("review_str")).alias("tokens"))
    ml = StopWordsRemover(inputCol="tokens", outputCol="ml").transform(tok)
    diff = ml.where(F.col("ml") != text.remove_stop_words(F.col("tokens"))).count()
    assert diff == 0
    assert len(text.english_stop_words()) == 181
    assert "good" not in text.english_stop_words()


def test_stop_words_keep_order_repeats_and_empty_tokens(spark):
    df = spark.createDataFrame([(["The", "film", "", "film", "was", "NOT", "good"],)], "t array<string>")
    got = df.select(text.remove_stop_words(F.col("t")).alias("w")).first().w
    assert got == ["film", "", "film", "good"]


@pytest.mark.parametrize("word", ["good", "bad"])
def test_flag_ignores_case(spark, word):
    df = spark.createDataFrame([(f"It was {word.upper()}",)], "s string")
    assert df.select(text.positive_flag(F.col("s"), word).alias("f")).first().f == 1


def test_kelvin_sign_lower_cases_to_k(spark):
    # Made-up text with a Kelvin sign, which lower-cases to an ASCII k.
    df = spark.createDataFrame([("so O\u212a then",), ("GOOD",)], "s string")
    rows = df.select(
        text.positive_flag(F.col("s"), "ok").alias("ok"), text.positive_flag(F.col("s")).alias("good")
    ).collect()
    assert [(r.ok, r.good) for r in rows] == [(1, 0), (0, 1)]


def test_tokenize_takes_long_runs_of_blanks(spark):
    from starloom.functions.text import tokenize

    # Made up: blanks inside a text, which a trailing-blank pattern would try one by one.
    text = "Good" + " " * 40_000 + "end \t\r\n"
    df = spark.createDataFrame([(text,)], "t string")
    tokens = df.select(tokenize(df.t).alias("x")).first().x
    assert tokens == ["good", *[""] * 39_999, "end"]
