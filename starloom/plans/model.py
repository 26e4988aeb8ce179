"""Predicting a review's 1-5 rating from its text.

Training examples pair accepted reviews with accepted logs of the same id
whose rating is a clean 1-5 value; the review text is the only input.
Reviews whose id ends in 0 (``review_id % 10 = 0``) are held out and never
trained on.

The model is a Spark ML pipeline, trained and applied on the executors:
the library's tokens without stop words, hashed term frequencies, IDF
weighting and a multinomial logistic regression.  The reported rating is
the weighted median of the predicted class probabilities, which is the
choice that minimises the expected absolute error (the quality measure),
rather than the most probable class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import text
from starloom.operators import logs as log_ops
from starloom.plans import inputs
from starloom.sources import tables

HOLDOUT_MODULUS = 10
NUM_FEATURES = 1 << 16


def rating_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, review_str, rating_value) for every review-log pair with a rating.

    Reviews and logs are reduced to distinct (id, text) and (id, rating)
    rows before the join, so repeated deliveries do not multiply examples.
    """
    raw = tables.movie_review(spark, data_dir)
    reviews = (
        raw.where(F.col("user_id").isNotNull() & F.col("review_id").isNotNull())
        .select("review_id", "review_str")
        .distinct()
    )
    logs = (
        inputs.accepted_logs(spark, data_dir, extra=("rating",))
        .select(
            F.col("log_id").alias("review_id"),
            log_ops.rating_value(F.col("rating")).alias("rating_value"),
        )
        .where(F.col("rating_value").isNotNull())
        .distinct()
    )
    return reviews.join(logs, "review_id")


def _features(df: DataFrame) -> DataFrame:
    words = text.remove_stop_words(text.tokenize(F.col("review_str")))
    return df.withColumn(
        "words", F.coalesce(F.filter(words, lambda w: w != ""), F.array().cast("array<string>"))
    )


def fit_rating_model(train: DataFrame, max_iter: int = 30, reg: float = 0.02):
    """Fit the text pipeline on examples with ``review_str`` and ``rating_value``."""
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(
                featuresCol="features",
                labelCol="label",
                family="multinomial",
                maxIter=max_iter,
                regParam=reg,
                elasticNetParam=0.0,
            ),
        ]
    )
    prepared = _features(train).withColumn("label", (F.col("rating_value") - 1).cast("double"))
    return pipeline.fit(prepared)


def predict_ratings(model, df: DataFrame) -> DataFrame:
    """Add ``predicted_rating``: the weighted median rating (1-5) of the
    predicted class probabilities."""
    scored = model.transform(_features(df))
    probs = vector_to_array(F.col("probability"))
    cumulative = F.transform(
        probs, lambda p, i: F.aggregate(F.slice(probs, 1, i + 1), F.lit(0.0), lambda a, b: a + b)
    )
    first_half = F.array_position(F.transform(cumulative, lambda c: c >= 0.5), True)
    return scored.withColumn("predicted_rating", first_half.cast("int")).drop(
        "words", "tf", "features", "rawPrediction", "probability", "prediction"
    )


def review_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on non-held-out examples; one prediction per held-out review id."""
    examples = rating_examples(spark, data_dir)
    held = (F.col("review_id") % HOLDOUT_MODULUS) == 0
    model = fit_rating_model(examples.where(~held))
    texts = examples.where(held).select("review_id", "review_str").distinct()
    predicted = predict_ratings(model, texts)
    # A review id delivered with several texts gets the prediction of its
    # smallest text, so the output has exactly one row per id.
    return predicted.groupBy("review_id").agg(
        F.min_by("predicted_rating", F.coalesce("review_str", F.lit(""))).alias(
            "predicted_rating"
        )
    )
