"""Generic data-quality operators: required columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def required_violations(df: DataFrame, columns) -> DataFrame:
    """One row per required column with the number of rows where it is NULL.

    A single aggregation pass counts every column at once.
    """
    counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counted.select(
        F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, violations)")
    ).select("column_name", F.col("violations").cast("long").alias("violations"))


def enforce_required(df: DataFrame, columns, on_violation: str = "drop") -> DataFrame:
    """Apply ``REQUIRED`` columns to a load.

    ``drop`` keeps only rows where every listed column is present (count the
    others with ``required_violations``); ``fail`` makes the job fail on the
    first row with a NULL in a listed column, as a strict loader would.
    """
    if on_violation == "drop":
        present = F.lit(True)
        for c in columns:
            present = present & F.col(c).isNotNull()
        return df.where(present)
    if on_violation == "fail":
        checked = [
            F.when(
                F.col(c).isNull(), F.raise_error(F.lit(f"required column {c} is NULL"))
            ).otherwise(F.col(c)).alias(c)
            if c in columns
            else F.col(c)
            for c in df.columns
        ]
        return df.select(*checked)
    raise ValueError(f"unknown on_violation: {on_violation}")
