"""Validation and unpivoting of the monthly music chart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import schemas


def chart_reject_column(df: DataFrame) -> Column:
    """Name of the first text column over its limit (month, artist, song), or NULL."""
    failing = F.lit(None).cast("string")
    for column, limit in reversed(list(schemas.CHART_LIMITS.items())):
        too_long = F.coalesce(F.char_length(F.col(column)) > limit, F.lit(False))
        failing = F.when(too_long, F.lit(column)).otherwise(failing)
    return failing


def with_chart_check(raw: DataFrame) -> DataFrame:
    return raw.withColumn("failing_column", chart_reject_column(raw))


def accepted_chart_rows(raw: DataFrame) -> DataFrame:
    """Chart rows the typed load accepts, all values kept exactly."""
    cols = [f.name for f in schemas.CHART_TABLE.fields]
    return with_chart_check(raw).where(F.col("failing_column").isNull()).select(*cols)


def chart_rejects(raw: DataFrame) -> DataFrame:
    """Chart rows the typed load rejects, with the first failing column."""
    return with_chart_check(raw).where(F.col("failing_column").isNotNull())


def country_ranks(chart: DataFrame, extra=()) -> DataFrame:
    """Unpivot the six country columns: one row per input row and country,
    with ``country`` (the column name) and ``country_rank`` (may be NULL).

    Uses ``stack`` so the unpivot is a single generator in the scan stage.
    """
    pairs = ", ".join(f"'{c}', {c}" for c in schemas.CHART_COUNTRIES)
    base = ["month", "position", "artist", "song", "indicative_revenue", *extra]
    return chart.select(
        *base,
        F.expr(f"stack({len(schemas.CHART_COUNTRIES)}, {pairs}) AS (country, country_rank)"),
    )
