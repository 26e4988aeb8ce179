"""Monthly music chart analytics over the accepted chart rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators import chart as chart_ops
from starloom.plans import inputs

REVENUE = "decimal(38,9)"


def chart_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, distinct (artist, song) pairs and total revenue per month."""
    c = inputs.accepted_chart(spark, data_dir)
    per_song = c.groupBy("month", "artist", "song").agg(
        F.count(F.lit(1)).alias("n"), F.sum("indicative_revenue").alias("rev")
    )
    return per_song.groupBy("month").agg(
        F.sum("n").cast("long").alias("entries"),
        F.count(F.lit(1)).alias("songs"),
        F.sum("rev").cast(REVENUE).alias("total_revenue"),
    )


def chart_top_artists(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` artists by indicative revenue over all months (a top-k)."""
    c = inputs.accepted_chart(spark, data_dir).where(F.col("artist").isNotNull())
    per_song = c.groupBy("artist", "song").agg(F.sum("indicative_revenue").alias("rev"))
    per_artist = per_song.groupBy("artist").agg(
        F.coalesce(F.sum("rev"), F.lit(0)).cast(REVENUE).alias("revenue"),
        F.count("song").alias("songs"),
    )
    best = per_artist.orderBy(F.col("revenue").desc(), F.col("artist").asc()).limit(top)
    w = Window.orderBy(F.col("revenue").desc(), F.col("artist").asc())
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "artist", "revenue", "songs"
    )


def chart_song_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart career per (artist, song): months, best position, revenue, first and last month."""
    c = inputs.accepted_chart(spark, data_dir)
    per_month = c.groupBy("artist", "song", "month").agg(
        F.min("position").alias("best"), F.sum("indicative_revenue").alias("rev")
    )
    return per_month.groupBy("artist", "song").agg(
        F.count("month").alias("months"),
        F.min("best").cast("int").alias("best_position"),
        F.sum("rev").cast(REVENUE).alias("total_revenue"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )


def chart_country_number_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Songs ranked first in a country's chart, per month and country."""
    c = inputs.accepted_chart(spark, data_dir)
    ranks = chart_ops.country_ranks(c).where(F.col("country_rank") == 1)
    return ranks.groupBy("month", "country", "artist", "song").agg(
        F.count(F.lit(1)).alias("entries")
    )


def chart_country_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country column: charting entries, distinct songs and mean rank.

    Always six rows: the measures come from one global aggregation (which
    yields a row even over no input) that is then unpivoted.
    """
    c = inputs.accepted_chart(spark, data_dir)
    countries = schemas.CHART_COUNTRIES
    per_song = c.groupBy("artist", "song").agg(
        *[F.count(k).alias(f"n_{k}") for k in countries],
        *[F.sum(k).alias(f"s_{k}") for k in countries],
    )
    totals = per_song.agg(
        *[F.sum(f"n_{k}").alias(f"n_{k}") for k in countries],
        *[F.count_if(F.col(f"n_{k}") > 0).alias(f"songs_{k}") for k in countries],
        *[F.sum(f"s_{k}").alias(f"s_{k}") for k in countries],
    )
    stacked = ", ".join(f"'{k}', n_{k}, songs_{k}, s_{k}" for k in countries)
    long = totals.select(
        F.expr(f"stack({len(countries)}, {stacked}) AS (country, entries, songs, rank_sum)")
    )
    return long.select(
        "country",
        F.coalesce(F.col("entries"), F.lit(0)).cast("long").alias("entries"),
        F.col("songs").cast("long").alias("songs"),
        F.try_divide(F.col("rank_sum").cast("double"), F.col("entries").cast("double")).alias(
            "mean_rank"
        ),
    )


def chart_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month movement of every song in every country chart.

    Per (artist, song, country) and month the song's best rank that month
    (NULL months and non-charting rows left out); ``previous_month`` and
    ``previous_rank`` are those of the song's previous charting month in
    that country, and ``rank_change`` is previous minus current (positive
    means the song climbed).  The window holds one row per month, so it
    stays small however many entries a song has.
    """
    c = inputs.accepted_chart(spark, data_dir).where(F.col("month").isNotNull())
    ranks = chart_ops.country_ranks(c).where(F.col("country_rank").isNotNull())
    monthly = ranks.groupBy("artist", "song", "country", "month").agg(
        F.min("country_rank").alias("rank")
    )
    w = Window.partitionBy("artist", "song", "country").orderBy("month")
    moved = monthly.select(
        "artist",
        "song",
        "country",
        "month",
        F.col("rank").cast("int").alias("rank"),
        F.lag("month").over(w).alias("previous_month"),
        F.lag("rank").over(w).cast("int").alias("previous_rank"),
    )
    return moved.withColumn(
        "rank_change", (F.col("previous_rank") - F.col("rank")).cast("int")
    )
