"""Warehouse builds and log staging from the files that are delivered: CSV and XML documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.xml_records import LOG_ATTRIBUTES
from starloom.operators import logs as log_ops
from starloom.plans.loading import load_chart, target_database
from starloom.plans.warehouse import DEFAULT_AS_OF, build_from_raw
from starloom.session import stored
from starloom.sinks import tables as sink_tables
from starloom.sources import files as source_files
from starloom.sources.tables import RAW_SCHEMAS


def csv_delivery(spark: SparkSession, path: str, schema, quarantine: str) -> DataFrame:
    """The fitting records of some CSV files; the table ``quarantine`` is replaced by the others."""
    records = stored(source_files.csv_records(spark, path, schema), "csv-records")
    sink_tables.replace_table(records.where("misfit is not null").select("record", "misfit"), quarantine)
    return records.where("misfit is null").select(*schema.names)


def warehouse_from_csv(spark: SparkSession, csv_dir: str, as_of=DEFAULT_AS_OF, database: str | None = None) -> DataFrame:
    """Build the whole warehouse, and load the chart, from CSV files with a header line.

    ``csv_dir`` has a folder for each raw table (``user_purchase``,
    ``movie_review``, ``log_reviews``, ``chart_data``) with any number of files.
    Records with a wrong number of fields, or with a value that its declared type
    can't hold, go to the table ``<name>_misfits``.  All tables are replaced, and
    the files are only read.  Returns the fact, read back from its export.
    """
    db = target_database(spark, database, "warehouse")
    raw = {
        name: csv_delivery(spark, f"{csv_dir}/{name}", schema, f"{db}.{name}_misfits") for name, schema in RAW_SCHEMAS.items()
    }
    load_chart(spark, raw["chart_data"], f"{db}.chart_data", f"{db}.chart_data_rejects")
    return build_from_raw(raw["user_purchase"], raw["movie_review"], raw["log_reviews"], db, as_of)


def stage_document_logs(spark: SparkSession, path: str, database: str | None = None) -> DataFrame:
    """Stage the ``log`` elements directly under the root of each XML document in ``path``.

    Elements without a valid id or date go to ``review_log_rejects`` with the
    reason, and so does a document that is not well-formed, as one row.  Both
    tables are replaced.  Returns the staged logs.
    """
    db = target_database(spark, database, "stage")
    elements = source_files.xml_children(spark, path, "log", LOG_ATTRIBUTES)
    checked = stored(log_ops.checked_log_attributes(elements), "document-logs")
    rejects = checked.where("reason is not null").drop("log_id", "log_date")
    sink_tables.replace_table(rejects, f"{db}.review_log_rejects")
    accepted = checked.where(F.col("reason").isNull()).select(*log_ops.LOG_OUTPUT)
    sink_tables.replace_table(accepted, f"{db}.review_logs")
    return spark.table(f"{db}.review_logs")
