"""Catalog tables and the loading modes the jobs use.

* ``ensure_table``         create the namespace and a typed table if absent
* ``replace_table``        full refresh, creating the table when needed
* ``clear_and_load``       replace all rows, keep the table's definition
* ``reload_if_populated``  count rows, clear only when there are any, load
* ``append_table``         add rows to whatever is there
* ``create_table_as``      materialise once; later runs leave the table alone

Tables are Parquet data sources in the session catalog.  Writes go through
Spark's commit protocol, so a lost executor only re-runs its tasks and
never leaves partial files behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.session import fresh_dir
from starloom.sinks.files import csv_export


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")
    return name


def fresh_database(spark: SparkSession, label: str) -> str:
    """A new, empty namespace whose tables live under the shared folder."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    return create_database(spark, name, fresh_dir(spark, name))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def ensure_table(spark: SparkSession, name: str, ddl: str) -> None:
    """Create the namespace (if qualified) and a typed Parquet table if absent.

    An existing table keeps its rows.  ``VARCHAR(n)`` columns are enforced
    by Spark on every insert.
    """
    if "." in name:
        create_database(spark, name.split(".", 1)[0])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet")


def count_rows(spark: SparkSession, name: str) -> int:
    """``SELECT COUNT(*) AS total_rows FROM name``."""
    return spark.sql(f"SELECT COUNT(*) AS total_rows FROM {name}").first()["total_rows"]


def truncate(spark: SparkSession, name: str) -> None:
    spark.sql(f"TRUNCATE TABLE {name}")


def clear_and_load(df: DataFrame, name: str) -> None:
    """Replace every row by ``df``, bound by position, and keep the definition."""
    df.write.insertInto(name, overwrite=True)


def reload_if_populated(df: DataFrame, name: str) -> int:
    """Count the table's rows; clear it only when the count is above zero;
    then load ``df``.  Returns the count found before loading."""
    spark = df.sparkSession
    existing = count_rows(spark, name)
    if existing > 0:
        truncate(spark, name)
    df.write.insertInto(name)
    return existing


def replace_table(
    df: DataFrame, name: str, bucket_by: str | None = None, buckets: int | None = None
) -> bool:
    """Full refresh: overwrite the table, creating it when needed.

    With ``bucket_by`` the table is hash-bucketed (and sorted) on that
    column into ``buckets`` files, so later aggregations and joins on the
    column read co-located rows without a shuffle.  Rows are first
    partitioned by the same hash, so each task writes exactly one bucket.
    """
    if bucket_by:
        n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        (
            df.repartition(n, bucket_by)
            .write.mode("overwrite")
            .format("parquet")
            .bucketBy(n, bucket_by)
            .sortBy(bucket_by)
            .saveAsTable(name)
        )
        return True
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return True


def attach_csv(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Name an exported CSV folder as a table, so that later jobs can find and replace its rows."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    kept = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    options = ", ".join(f"'{key}' '{value}'" for key, value in kept.items())
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING csv OPTIONS ({options}) LOCATION '{path}'")


def publish_csv(df: DataFrame, name: str) -> str:
    """Export ``df`` as CSV and let the view ``name`` show it in place of the export before.

    Files go to a new folder, whose path is returned.  The view changes in one
    step once they are complete, so readers see the old export or the new one,
    never none or a part.  Folders of earlier exports stay.
    """
    path = fresh_dir(df.sparkSession, "export")
    csv_export(df, path)
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    attach_csv(df.sparkSession, table, path, df.schema)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {table}")
    return path


def append_table(df: DataFrame, name: str) -> None:
    """Append rows, creating the table on first use."""
    df.write.mode("append").format("parquet").saveAsTable(name)


def create_table_as(df: DataFrame, name: str) -> bool:
    """Materialise ``df`` under ``name`` only if no such table exists.

    Returns True when the table was created by this call.  An existing
    table is neither replaced nor appended to.
    """
    spark = df.sparkSession
    if table_exists(spark, name):
        return False
    df.write.mode("ignore").format("parquet").saveAsTable(name)
    return True
