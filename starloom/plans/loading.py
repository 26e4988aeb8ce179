"""Operational loads, warehouse copies, exports and connector round trips.

Each job takes the data folder of the raw inputs and, optionally, the
namespace or folder to write to.  Without one it creates a fresh namespace
(or folder) under the cluster's shared folder (``spark.checkpoint.dir``),
so repeated runs never interfere.  Every job returns what it wrote, read
back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators import chart as chart_ops
from starloom.operators import purchases as purchase_ops
from starloom.session import fresh_dir
from starloom.sinks import files as sink_files
from starloom.sinks import tables as sink_tables
from starloom.sources import files as source_files
from starloom.sources import jdbc, tables

_log = logging.getLogger(__name__)


def target_database(spark: SparkSession, database: str | None, label: str) -> str:
    """``database`` (created if absent), or a fresh namespace under the shared folder."""
    if database:
        return sink_tables.create_database(spark, database)
    return sink_tables.fresh_database(spark, label)


def load_purchases(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Typed, repeatable load of purchase lines into ``table``.

    Creates the table if absent, writes rejected lines with their reason to
    ``quarantine`` (replaced each run), clears ``table`` and loads the
    accepted lines.  Returns the loaded table.
    """
    sink_tables.ensure_table(spark, table, schemas.PURCHASE_TABLE_DDL)
    sink_tables.replace_table(purchase_ops.purchase_rejects(raw), quarantine)
    sink_tables.clear_and_load(purchase_ops.accepted_purchases(raw), table)
    return spark.table(table)


def ingest_user_purchases(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the purchase file into the typed operational table ``user_purchase``."""
    db = target_database(spark, database, "operational")
    raw = tables.user_purchase(spark, data_dir)
    return load_purchases(spark, raw, f"{db}.user_purchase", f"{db}.user_purchase_rejects")


def load_chart(spark: SparkSession, raw: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Typed load of chart rows that clears ``table`` only when it holds rows."""
    sink_tables.ensure_table(spark, table, schemas.CHART_TABLE_DDL)
    sink_tables.replace_table(chart_ops.chart_rejects(raw), quarantine)
    sink_tables.reload_if_populated(chart_ops.accepted_chart_rows(raw), table)
    return spark.table(table)


def ingest_chart_data(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the monthly chart into the typed operational table ``chart_data``."""
    db = target_database(spark, database, "operational")
    raw = tables.chart_data(spark, data_dir)
    return load_chart(spark, raw, f"{db}.chart_data", f"{db}.chart_data_rejects")


def copy_table_append(spark: SparkSession, source: str, target: str) -> int:
    """Append every row of ``source`` to ``target``; returns the rows copied.

    The count is collected with ``observe`` during the write itself, so the
    source is read once.
    """
    from pyspark.sql import Observation

    seen = Observation("copied")
    rows = spark.table(source).observe(seen, F.count(F.lit(1)).alias("rows"))
    sink_tables.append_table(rows, target)
    return int(seen.get["rows"])


def report_load(spark: SparkSession, history: str, table: str, copied: int) -> None:
    """Add the number of rows loaded into a table to the load history."""
    report = spark.range(1).select(
        F.lit(table).alias("table_name"),
        F.lit(copied).cast("long").alias("rows_copied"),
        F.current_timestamp().alias("copied_at"),
    )
    sink_tables.append_table(report, history)


def copy_purchases_to_warehouse(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Load the operational purchase table, then append all of it to the
    warehouse table ``user_purchase``; the rows copied are added to the
    warehouse table ``load_history``."""
    operational = target_database(spark, None, "operational")
    raw = tables.user_purchase(spark, data_dir)
    load_purchases(
        spark, raw, f"{operational}.user_purchase", f"{operational}.user_purchase_rejects"
    )
    db = target_database(spark, database, "warehouse")
    copied = copy_table_append(spark, f"{operational}.user_purchase", f"{db}.user_purchase")
    report_load(spark, f"{db}.load_history", "user_purchase", copied)
    return spark.table(f"{db}.user_purchase")


def export_purchases_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the accepted purchases as CSV with a header and read them back."""
    path = out_dir or fresh_dir(spark, "purchases_csv")
    purchases = ingest_user_purchases(spark, data_dir)
    sink_files.csv_export(purchases, path)
    return source_files.csv_scan_typed(spark, path, schemas.PURCHASE_TABLE)


def bulk_text_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted purchases as bulk-load text and read them back typed."""
    path = out_dir or fresh_dir(spark, "purchases_bulk")
    purchases = purchase_ops.accepted_purchases(tables.user_purchase(spark, data_dir))
    sink_files.bulk_text_write(purchases, path)
    return source_files.bulk_text_scan(spark, path, schemas.PURCHASE_TABLE)


def review_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw reviews as CSV and read them back as text, unchanged."""
    path = out_dir or fresh_dir(spark, "reviews_csv")
    reviews = tables.movie_review(spark, data_dir)
    sink_files.csv_export(reviews, path)
    return source_files.csv_scan(spark, path).select(
        "review_id", "user_id", "review_str", "source_file"
    )


def purchases_jdbc_round_trip(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "USER_PURCHASE",
    partitions: int = 8,
) -> DataFrame:
    """Append accepted purchases to a database table and read it all back.

    ``url`` names the database; by default an in-memory Derby database
    embedded in this JVM is used, which only works where executors share
    the driver's JVM (local mode).  On a cluster pass the URL of a real
    database.  Text columns use Spark's default JDBC mapping; their declared
    lengths are enforced by the validation before the append.
    """
    import uuid

    url = url or f"jdbc:derby:memory:starloom_{uuid.uuid4().hex[:8]};create=true"
    purchases = purchase_ops.accepted_purchases(tables.user_purchase(spark, data_dir))
    jdbc.jdbc_load(purchases.repartition(partitions), url, table)
    # Spark creates the columns with quoted lower-case names.
    back = jdbc.jdbc_scan_partitioned(
        spark, url, table, '"customer_id"', partitions, properties={"preferTimestampNTZ": "true"}
    )
    return back.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.PURCHASE_TABLE.fields]
    )


LOG_XML_ATTRIBUTES = ("id", "date", "device", "os", "location", "browser", "ip", "phone_number")


def log_xml_file_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted logs as XML documents of ``<log .../>`` elements and
    read them back into the typed log columns.

    Attributes are written as text and read with a text schema, then the id
    is cast to bigint and the date to date.  Every task writes its own
    document, so no single task handles all logs.
    """
    from starloom.plans import inputs

    path = out_dir or fresh_dir(spark, "logs_xml")
    logs = inputs.accepted_logs(spark, data_dir)
    renamed = logs.select(
        F.col("log_id").alias("id"),
        F.date_format("log_date", "yyyy-MM-dd").alias("date"),
        "device",
        "os",
        "location",
        "browser",
        "ip",
        "phone_number",
    )
    sink_files.xml_document_write(renamed, path, "log", "logs", LOG_XML_ATTRIBUTES)
    back = source_files.xml_scan(spark, path, "log", LOG_XML_ATTRIBUTES)
    return back.select(
        F.col("id").cast("long").alias("log_id"),
        F.to_date("date", "yyyy-MM-dd").alias("log_date"),
        "device",
        "os",
        "location",
        "browser",
        "ip",
        "phone_number",
    )


def rows_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows per landing file of each raw input (valid or not)."""
    counts = [
        tables.read_table(spark, data_dir, name)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("total_rows"))
        .select(F.lit(name).alias("table_name"), "source_file", "total_rows")
        for name in ("user_purchase", "movie_review", "log_reviews")
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def jdbc_table_to_warehouse(
    spark: SparkSession,
    url: str,
    table: str,
    target: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    null_column: str | None = None,
    ddl: str | None = None,
) -> int:
    """Read a whole database table over JDBC and append it to a warehouse
    table; returns the rows copied (counted while writing).

    With ``partition_column`` (an evenly spread integer) the table is read by
    parallel queries instead of one, see ``jdbc_scan_partitioned``.  With ``ddl``
    the warehouse table gets these columns if it is absent, and the database's
    are bound to them by position."""
    from pyspark.sql import Observation

    seen = Observation("copied")
    source = (
        jdbc.jdbc_scan_partitioned(spark, url, table, partition_column, num_partitions, properties, null_column)
        if partition_column
        else jdbc.jdbc_scan(spark, url, table, properties)
    )
    rows = source.observe(seen, F.count(F.lit(1)).alias("rows"))
    if ddl:
        sink_tables.ensure_table(spark, target, ddl)
        rows.write.insertInto(target)
    else:
        sink_tables.append_table(rows, target)
    copied = int(seen.get["rows"])
    _log.info("copied %d rows from %s to %s", copied, table, target)
    return copied


def copy_database_purchases(
    spark: SparkSession, url: str, table: str, db: str, properties: dict | None = None, partitions: int = 8
) -> int:
    """Append the purchase table of a database to the warehouse table ``user_purchase`` of ``db``.

    Returns the rows loaded, which are also added to the table ``load_history``.
    Lines without a customer are dealt over the parallel queries by the minute of
    their invoice.
    """
    copied = jdbc_table_to_warehouse(
        spark,
        url,
        table,
        f"{db}.user_purchase",
        {"preferTimestampNTZ": "true", **(properties or {})},
        '"customer_id"',
        partitions,
        '{fn MINUTE("invoice_date")}',
        schemas.PURCHASE_TABLE_DDL,
    )
    report_load(spark, f"{db}.load_history", "user_purchase", copied)
    return copied


def jdbc_query_to_csv(spark: SparkSession, url: str, query: str, view: str, properties: dict | None = None) -> str:
    """Export the result of a database query as CSV with a header line; returns the folder.

    The view ``view`` shows the latest export, see ``publish_csv``.
    """
    options = {"preferTimestampNTZ": "true", **(properties or {})}
    return sink_tables.publish_csv(jdbc.jdbc_query(spark, url, query, options), view)
