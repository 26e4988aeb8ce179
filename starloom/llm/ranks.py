"""Gapless numbering inside groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, order: list[str], name: str, spread: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... within each value of ``group``.

    Every group is dealt into ``spread`` parts by a hash of the ``order``
    columns.  Parts are numbered on their own and shifted by the sizes of the
    parts before them, so no task holds a whole group.  Rows equal in all
    ``order`` columns share a part and get adjacent numbers.  By default there
    are as many parts as shuffle partitions.
    """
    spread = spread or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(spread)))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        parts.groupBy(F.col(group).alias("_group"), "_part")
        .count()
        .select("_group", F.col("_part").alias("_of"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy(group, "_part").orderBy(*order)
    return (
        parts.withColumn("_number", F.row_number().over(inside))
        .join(sizes, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(name, F.col("_before") + F.col("_number") - 1)
        .drop("_part", "_group", "_of", "_before", "_number")
    )
