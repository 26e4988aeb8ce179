"""As-of join: for each probe row, the latest build row strictly before it.

Spark has no as-of join, and the usual window formulation (one window per
key, ordered by time) sorts every row of a key in one task, so a key that
holds a large share of the data becomes one huge task.  This operator splits
keys across tasks instead:

1. probes and builds are unioned and range-partitioned on (key, time), so
   the rows of a hot key spread over consecutive partitions; the positioned
   rows are checkpointed once so every later step sees the same partitioning;
2. within each partition a window carries the latest build forward to every
   probe of the same key (window groups are bounded by the partition size);
3. a small table with one row per (partition, key) holds the latest build of
   that partition; a window over it (at most one row per partition for a key)
   gives each partition the latest build of all earlier partitions;
4. each probe takes the later of its in-partition build and that carry.

Builds are first cut to keys that occur among the probes and to one row
per key and instant, so only rows that can matter are partitioned.

"Latest" compares (time, tie-break columns) as a struct, so among builds at
the same instant the largest tie-break wins; builds at the probe's own
instant do not count (strictly before).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir


def asof_join(
    probes: DataFrame,
    builds: DataFrame,
    keys,
    time: str,
    payload,
    partitions: int | None = None,
) -> DataFrame:
    """Every probe row with ``match``: a struct of the build's ``time`` and
    ``payload`` columns for the latest build with equal ``keys`` and a
    strictly earlier ``time`` (NULL when there is none).

    Probe rows with a NULL key or time get NULL.  ``payload`` columns also
    break ties between builds at the same time (largest wins).
    """
    spark = probes.sparkSession
    ensure_checkpoint_dir(spark)
    keys = list(keys)
    payload = list(payload)
    probe_cols = probes.columns
    build_struct = F.struct(F.col(time).alias("time"), *[F.col(c) for c in payload])
    probe_struct = F.struct(*[F.col(c) for c in probe_cols])

    tagged_probes = probes.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col(time).alias("_t"),
        F.lit(0).alias("_kind"),  # probes sort before builds at the same time
        probe_struct.alias("_probe"),
        F.lit(None).cast(_type_of(builds, build_struct)).alias("_build"),
    )
    usable = F.col(time).isNotNull()
    for k in keys:
        usable = usable & F.col(k).isNotNull()
    # Only builds whose key occurs among the probes can match, and only the
    # largest build per key and instant can win: both cuts happen before
    # the range partitioning (a semi join on distinct probe keys, then a
    # partial aggregation).
    probe_keys = probes.select(*keys).distinct()
    relevant = builds.where(usable).join(probe_keys, keys, "left_semi")
    latest = relevant.groupBy(*keys, time).agg(F.max(build_struct).alias("_build"))
    tagged_builds = latest.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col(time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(_type_of(probes, probe_struct)).alias("_probe"),
        F.col("_build"),
    )

    key_cols = [f"_k{i}" for i in range(len(keys))]
    order = [*key_cols, "_t", "_kind"]
    union = tagged_probes.unionByName(tagged_builds)
    ranged = (
        union.repartitionByRange(partitions, *order)
        if partitions
        else union.repartitionByRange(*order)
    )
    located = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    before = Window.partitionBy("_pid", *key_cols).orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, -1
    )
    within = located.withColumn("_inside", F.max("_build").over(before))

    per_part = located.groupBy("_pid", *key_cols).agg(F.max("_build").alias("_last"))
    earlier = Window.partitionBy(*key_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = per_part.select("_pid", *key_cols, F.max("_last").over(earlier).alias("_carry"))

    probed = within.where(F.col("_kind") == 0).join(carry, ["_pid", *key_cols], "left")
    valid = F.col("_t").isNotNull()
    for k in key_cols:
        valid = valid & F.col(k).isNotNull()
    match = F.when(valid, F.greatest(F.col("_inside"), F.col("_carry")))
    return probed.select(*[F.col(f"_probe.{c}").alias(c) for c in probe_cols], match.alias("match"))


def _type_of(df: DataFrame, column) -> object:
    return df.select(column.alias("c")).schema["c"].dataType
