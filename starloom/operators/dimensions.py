"""Star-schema dimensions built from the accepted review logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import dates
from starloom.session import ensure_checkpoint_dir


def dim_date(logs: DataFrame) -> DataFrame:
    """One row per distinct ``log_date``: key yyyymmdd, weekday, month, year, season.

    Only dates that occur are listed; gaps are not filled.  The distinct is
    computed with a partial (map-side) aggregation, so only the distinct
    dates per task cross the shuffle.
    """
    d = F.col("log_date")
    return (
        logs.select("log_date")
        .where(d.isNotNull())
        .distinct()
        .select(
            dates.date_key(d).alias("id_dim_date"),
            d,
            dates.weekday_name(d).alias("day"),
            dates.month_name(d).alias("month"),
            dates.year_text(d).alias("year"),
            dates.season(d).alias("season"),
        )
    )


def numbered_values(values: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number the distinct values of every attribute 1, 2, 3 ... without gaps.

    ``values`` has the columns ``attribute`` and ``value``; the result adds
    ``id``, in ascending code-point order of the values with NULL first.
    (Spark compares strings by UTF-8 bytes, which is code-point order.)

    No task sees all values: they are range-partitioned and sorted within
    each partition, every row gets its position there, and running totals per
    attribute turn positions into ids.  The totals are one row per attribute
    and partition, which bounds what is broadcast.  The positioned values are
    checkpointed once, because another evaluation could choose other ranges.
    """
    ensure_checkpoint_dir(values.sparkSession)
    order = [F.col("attribute"), F.col("value").asc_nulls_first()]
    distinct = values.select("attribute", "value").distinct()
    ranged = (
        distinct.repartitionByRange(partitions, *order)
        if partitions
        else distinct.repartitionByRange(*order)
    )
    # monotonically_increasing_id = partition index << 33 | position in partition.
    located = (
        ranged.sortWithinPartitions(*order)
        .select("attribute", "value", F.monotonically_increasing_id().alias("_mid"))
        .select(
            "attribute",
            "value",
            F.shiftright("_mid", 33).alias("_part"),
            F.col("_mid").bitwiseAND((1 << 33) - 1).alias("_pos"),
        )
        .checkpoint(eager=True)
    )
    runs = located.groupBy("attribute", "_part").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = (
        Window.partitionBy("attribute").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier = F.coalesce(F.sum("_n").over(before), F.lit(0))
    shifts = runs.select("attribute", "_part", (earlier - F.col("_first") + 1).alias("_shift"))
    return located.join(F.broadcast(shifts), ["attribute", "_part"]).select(
        "attribute", (F.col("_pos") + F.col("_shift")).cast("long").alias("id"), "value"
    )


def surrogate_ids(
    values: DataFrame, column: str, id_name: str, partitions: int | None = None
) -> DataFrame:
    """``(id_name, column)``: the distinct values of one column, numbered."""
    named = values.select(F.lit(column).alias("attribute"), F.col(column).alias("value"))
    return numbered_values(named, partitions).select(
        F.col("id").alias(id_name), F.col("value").alias(column)
    )


def attribute_dimensions(logs: DataFrame, specs) -> dict[str, DataFrame]:
    """Several attribute dimensions from one pass over the logs.

    ``specs`` lists ``(attribute, id_name)`` pairs; each attribute gets a
    dimension ``(id_name, attribute)``.
    """
    pairs = ", ".join(f"'{a}', {a}" for a, _ in specs)
    stacked = logs.select(F.expr(f"stack({len(specs)}, {pairs}) AS (attribute, value)"))
    numbered = numbered_values(stacked)
    return {
        attribute: numbered.where(F.col("attribute") == attribute).select(
            F.col("id").alias(id_name), F.col("value").alias(attribute)
        )
        for attribute, id_name in specs
    }
