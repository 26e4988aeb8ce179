"""Tables that grow by runs, for jobs that must count every delivery exactly once.

Every row carries the run that wrote it, and a run counts only once it is listed
as complete, which is the last thing it does.  What a broken run has left behind
is never read, so the same deliveries can be offered again at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sinks import tables as sink_tables

RUNS_DDL = "run STRING, number BIGINT, merged BOOLEAN, as_of DATE"


class RunTables:
    """The tables of one namespace as one run sees them: what earlier complete runs have stored.

    ``merge_after``: after so many runs, sums are stored whole instead of as
    changes, and later runs read no older ones.  One run works at a time.
    """

    def __init__(self, spark: SparkSession, db: str, merge_after: int = 30):
        self.spark, self.db, self.run = spark, db, uuid.uuid4().hex
        sink_tables.ensure_table(spark, f"{db}.refresh_runs", RUNS_DDL)
        last = self._runs().agg(
            F.max("number").alias("last"), F.max(F.when(F.col("merged"), F.col("number"))).alias("merged")
        ).first()
        self.number = (last["last"] or 0) + 1
        self.merged_at = last["merged"] or 0
        self.merges = self.number - self.merged_at >= merge_after

    def _runs(self) -> DataFrame:
        return self.spark.table(f"{self.db}.refresh_runs")

    def rows(self, name: str, schema: str, since: int = 0) -> DataFrame:
        """Rows of all complete runs, or of those from number ``since`` on."""
        table = f"{self.db}.{name}"
        if not sink_tables.table_exists(self.spark, table):
            return self.spark.createDataFrame([], schema)
        complete = self._runs().where(F.col("number") >= since).select("run")
        return self.spark.table(table).join(complete, "run", "left_semi").drop("run")

    def add(self, name: str, rows: DataFrame) -> None:
        """Store rows of this run."""
        (
            rows.withColumn("run", F.lit(self.run))
            .write.mode("append")
            .format("parquet")
            .partitionBy("run")
            .saveAsTable(f"{self.db}.{name}")
        )

    def sums(self, name: str, schema: str, keys: list[str]) -> DataFrame:
        """Stored sums per key: every column that is no key, added up over the runs."""
        return added_up(self.rows(name, schema, self.merged_at), keys)

    def add_sums(self, name: str, schema: str, changes: DataFrame, keys: list[str]) -> None:
        """Add changes to the stored sums; ``changes`` has one row per key."""
        whole = added_up(changes.unionByName(self.sums(name, schema, keys)), keys) if self.merges else changes
        self.add(name, whole)

    def complete(self, as_of) -> None:
        """From now on, what this run has stored counts."""
        row = self.spark.range(1).select(
            F.lit(self.run).alias("run"),
            F.lit(self.number).cast("bigint").alias("number"),
            F.lit(self.merges).alias("merged"),
            F.lit(as_of).cast("date").alias("as_of"),
        )
        row.write.insertInto(f"{self.db}.refresh_runs")


def added_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with the sums of all other columns, in their own types; a sum of NULLs is NULL."""
    types = dict(rows.dtypes)
    sums = [F.sum(c).cast(types[c]).alias(c) for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*sums)
