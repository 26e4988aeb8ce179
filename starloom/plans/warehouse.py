"""Staging, warehouse tables, the star schema and the end-to-end build.

Dependency order of the full build (``build_warehouse``):

1. typed purchase load (operational table, rejects quarantined);
2. staged positive reviews and parsed review logs (rejects quarantined);
3. warehouse review and log tables with their required columns enforced;
4. the five dimensions, then the fact, then the fact's CSV export.

Parsed logs are written once to the stage and every later step reads the
staged table, so the XML is parsed once per build.  The four attribute
dimensions come from one shared distinct pass.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.functions import text
from starloom.operators import dimensions as dim_ops
from starloom.operators import fact as fact_ops
from starloom.operators import logs as log_ops
from starloom.operators import reviews as review_ops
from starloom.plans import inputs
from starloom.plans.loading import load_purchases, target_database
from starloom.session import fresh_dir, stored
from starloom.sinks import files as sink_files
from starloom.sinks import tables as sink_tables
from starloom.sources import files as source_files
from starloom.sources import tables

_log = logging.getLogger(__name__)

DEFAULT_AS_OF = _dt.date(2023, 1, 1)


# -- staging ---------------------------------------------------------------


def read_raw_reviews(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw reviews from Parquet, or from CSV files with a header line."""
    if fmt == "csv":
        raw = source_files.csv_scan(spark, path)
        return raw.select(
            F.col("review_id").cast("long").alias("review_id"),
            F.col("user_id").cast("long").alias("user_id"),
            "review_str",
            *([F.col("source_file")] if "source_file" in raw.columns else []),
        )
    return spark.read.schema(schemas.RAW_MOVIE_REVIEW).parquet(path)


def stage_reviews(raw: DataFrame, table: str, word: str = text.POSITIVE_WORD) -> DataFrame:
    """Replace the stage table with the reviews that hold ``word``."""
    sink_tables.replace_table(review_ops.positive_reviews(raw, word), table)
    return raw.sparkSession.table(table)


def stage_positive_reviews(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    raw_path: str | None = None,
    raw_format: str = "parquet",
) -> DataFrame:
    """Stage the reviews containing ``good`` (positive_review = 1) as a table.

    The raw reviews are the ``movie_review`` table of ``data_dir``, or the
    files at ``raw_path`` (``raw_format`` ``csv``: read by header line).
    """
    db = target_database(spark, database, "stage")
    raw = (
        read_raw_reviews(spark, raw_path, raw_format)
        if raw_path
        else tables.movie_review(spark, data_dir)
    )
    return stage_reviews(raw, f"{db}.positive_reviews")


def stamp_insert_time(df: DataFrame, as_of) -> DataFrame:
    """Add ``insert_date``: the load timestamp, one value for the whole run.

    ``as_of`` is a wall-clock time, as a ``datetime`` or ISO text; no time zone
    of the process or the session changes it.
    """
    return df.withColumn("insert_date", F.lit(str(as_of)).cast("timestamp_ntz"))


def stamp_review_insert_time(
    spark: SparkSession, data_dir: str, as_of=_dt.datetime(2023, 1, 1, 0, 0, 0)
) -> DataFrame:
    """Staged positive reviews with the load timestamp added."""
    staged = stage_positive_reviews(spark, data_dir)
    return stamp_insert_time(staged, as_of)


def stage_logs(
    raw: DataFrame, table: str, quarantine: str, date_format=log_ops.DEFAULT_DATE_FORMAT
) -> DataFrame:
    """Parse log records once, stage the accepted ones and quarantine the rest.

    The parse is written to the shared folder first (one pass over the XML);
    the stage and the quarantine are both cut from it.
    """
    parsed_rows = log_ops.checked_logs(raw, date_format)
    # Only quarantined records keep their raw text; accepted ones are stored
    # as parsed columns, so the raw XML is not written twice.
    parsed_rows = parsed_rows.withColumn(
        "xml", F.when(F.col("reason").isNotNull(), F.col("xml"))
    )
    parsed = stored(parsed_rows, "parsed-logs")
    sink_tables.replace_table(
        parsed.where(F.col("reason").isNull()).select(*log_ops.LOG_OUTPUT), table
    )
    sink_tables.replace_table(
        parsed.where(F.col("reason").isNotNull()).select(
            "xml", "source_file", "landed_at", "reason"
        ),
        quarantine,
    )
    return raw.sparkSession.table(table)


def stage_review_logs(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Parse XML review logs into the eight log columns and stage them."""
    db = target_database(spark, database, "stage")
    return stage_logs(
        tables.log_reviews(spark, data_dir), f"{db}.review_logs", f"{db}.review_log_rejects"
    )


def extract_ratings(raw: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` with every record's rating text (xml dropped)."""
    sink_tables.replace_table(log_ops.extract_log_ratings(raw), table)
    return raw.sparkSession.table(table)


def extract_log_ratings(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Stage every log record with its rating text as a columnar table."""
    db = target_database(spark, database, "stage")
    return extract_ratings(tables.log_reviews(spark, data_dir), f"{db}.rated_logs")


def list_stage_files(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Stage reviews, logs and ratings under one fresh prefix and list its data files."""
    from starloom.sources.files import file_manifest

    location = prefix or fresh_dir(spark, "stage_listing")
    db = sink_tables.create_database(spark, f"stage_{uuid.uuid4().hex[:12]}", location)
    stage_reviews(tables.movie_review(spark, data_dir), f"{db}.positive_reviews")
    stage_logs(tables.log_reviews(spark, data_dir), f"{db}.review_logs", f"{db}.review_log_rejects")
    extract_ratings(tables.log_reviews(spark, data_dir), f"{db}.rated_logs")
    return file_manifest(spark, location)


# -- warehouse tables --------------------------------------------------------


def load_review_table(raw: DataFrame, table: str, buckets: int | None = None) -> DataFrame:
    """Replace the warehouse review table with every classified review whose
    required columns are present; returns the loaded table.

    With ``buckets`` the table is bucketed on ``review_id`` (see
    ``load_log_table``).  Rows without a required column are counted during
    the write and reported as warnings."""
    missing = Observation("missing")
    counts = [F.count_if(F.col(c).isNull()).alias(c) for c in schemas.MOVIE_REVIEW_REQUIRED]
    sink_tables.replace_table(
        review_ops.accepted_reviews(raw.observe(missing, *counts)),
        table,
        bucket_by="review_id" if buckets else None,
        buckets=buckets,
    )
    for column, rows in missing.get.items():
        if rows:
            _log.warning("%s: %d rows with NULL %s not loaded", table, rows, column)
    return raw.sparkSession.table(table)


def load_movie_review_warehouse(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Warehouse table ``movie_review``: user_id and review_id required."""
    db = target_database(spark, database, "warehouse")
    return load_review_table(tables.movie_review(spark, data_dir), f"{db}.movie_review")


def load_log_table(staged_logs: DataFrame, table: str, buckets: int | None = None) -> DataFrame:
    """Replace the warehouse log table with the staged logs (log_id and
    log_date are never NULL there: records without them were quarantined).

    With ``buckets`` the table is bucketed on ``log_id``; when the review
    table is bucketed on ``review_id`` into as many buckets, the fact's
    per-id aggregations and its review-log join read both tables without
    shuffling either."""
    required = F.col("log_id").isNotNull() & F.col("log_date").isNotNull()
    sink_tables.replace_table(
        staged_logs.where(required).select(*log_ops.LOG_OUTPUT),
        table,
        bucket_by="log_id" if buckets else None,
        buckets=buckets,
    )
    return staged_logs.sparkSession.table(table)


def load_log_reviews_warehouse(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Warehouse table ``log_reviews`` from the parsed logs."""
    db = target_database(spark, database, "warehouse")
    staged = stage_logs(
        tables.log_reviews(spark, data_dir), f"{db}.stage_logs", f"{db}.log_rejects"
    )
    missing = (
        spark.table(f"{db}.log_rejects")
        .where(F.col("reason").isin("bad_id", "bad_date"))
        .groupBy("reason")
        .count()
        .collect()
    )
    for row in missing:
        _log.warning("%s.log_reviews: %d records not loaded (%s)", db, row["count"], row["reason"])
    return load_log_table(staged, f"{db}.log_reviews")


# -- star schema --------------------------------------------------------------


def build_dimensions(
    spark: SparkSession, logs: DataFrame, db: str, replace: bool = False
) -> dict[str, str]:
    """Write the five dimension tables; returns their names.

    By default each table is created only if absent (a daily run leaves an
    existing dimension alone); with ``replace`` every table is rebuilt.
    The four attribute dimensions share one pass over the logs.
    """
    write = sink_tables.replace_table if replace else sink_tables.create_table_as
    names = {"date": f"{db}.dim_date"}
    names.update({a: f"{db}.{name}" for a, name, _ in schemas.ATTRIBUTE_DIMENSIONS})
    if replace or not sink_tables.table_exists(spark, names["date"]):
        write(dim_ops.dim_date(logs), names["date"])
    missing = [
        (a, id_name)
        for a, _, id_name in schemas.ATTRIBUTE_DIMENSIONS
        if replace or not sink_tables.table_exists(spark, names[a])
    ]
    if missing:
        for attribute, dimension in dim_ops.attribute_dimensions(logs, missing).items():
            write(dimension, names[attribute])
    return names


def build_fact(
    spark: SparkSession,
    purchases: DataFrame,
    reviews: DataFrame,
    logs: DataFrame,
    dim_names: dict[str, str],
    as_of,
) -> DataFrame:
    """The fact over materialised dimensions."""
    attribute_dims = {a: spark.table(dim_names[a]) for a, _, _ in schemas.ATTRIBUTE_DIMENSIONS}
    return fact_ops.fact_movie_analytics(
        purchases, reviews, logs, spark.table(dim_names["date"]), attribute_dims, as_of
    )


def _dimension_query(spark, data_dir, database, key):
    """One dimension table; an existing one is returned without reading the logs."""
    db = target_database(spark, database, "warehouse")
    names = {a: (name, id_name) for a, name, id_name in schemas.ATTRIBUTE_DIMENSIONS}
    name, id_name = names.get(key, ("dim_date", None))
    table = f"{db}.{name}"
    if not sink_tables.table_exists(spark, table):
        logs = inputs.accepted_logs(spark, data_dir)
        dimension = dim_ops.surrogate_ids(logs, key, id_name) if id_name else dim_ops.dim_date(logs)
        sink_tables.create_table_as(dimension, table)
    return spark.table(table)


def dim_date(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Date dimension: one row per distinct accepted log date (created once)."""
    return _dimension_query(spark, data_dir, database, "date")


def dim_devices(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Device dimension with gap-free ids in code-point order, NULL first."""
    return _dimension_query(spark, data_dir, database, "device")


def dim_location(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Location dimension with gap-free ids in code-point order, NULL first."""
    return _dimension_query(spark, data_dir, database, "location")


def dim_os(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """OS dimension with gap-free ids in code-point order, NULL first."""
    return _dimension_query(spark, data_dir, database, "os")


def dim_browser(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Browser dimension with gap-free ids in code-point order, NULL first."""
    return _dimension_query(spark, data_dir, database, "browser")


def fact_movie_analytics(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, database: str | None = None
) -> DataFrame:
    """Dimensions, then the fact table ``fact_movie_analytics`` (created once)."""
    db = target_database(spark, database, "warehouse")
    # Parse the XML once into a staged table of accepted logs; the five
    # dimensions and the fact all read the staged rows.
    sink_tables.replace_table(inputs.accepted_logs(spark, data_dir), f"{db}.stage_review_logs")
    logs = spark.table(f"{db}.stage_review_logs")
    names = build_dimensions(spark, logs, db)
    fact = build_fact(
        spark,
        inputs.accepted_purchases(spark, data_dir),
        inputs.accepted_reviews(spark, data_dir),
        logs,
        names,
        as_of,
    )
    table = f"{db}.fact_movie_analytics"
    sink_tables.create_table_as(fact, table)
    return spark.table(table)


def fact_query(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The fact as a query, without any catalog table (dimensions inline)."""
    logs = stored(inputs.accepted_logs(spark, data_dir), "accepted-logs")
    attribute_dims = dim_ops.attribute_dimensions(
        logs, [(a, id_name) for a, _, id_name in schemas.ATTRIBUTE_DIMENSIONS]
    )
    return fact_ops.fact_movie_analytics(
        inputs.accepted_purchases(spark, data_dir),
        inputs.accepted_reviews(spark, data_dir),
        logs,
        dim_ops.dim_date(logs),
        attribute_dims,
        as_of,
    )


def export_csv_typed(df: DataFrame, path: str, schema) -> DataFrame:
    """Export ``df`` as CSV with a header line and read it back typed."""
    sink_files.csv_export(df, path)
    return source_files.csv_scan_typed(df.sparkSession, path, schema)


def export_fact_csv(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Export the fact as CSV with a header line; returns the files read back."""
    path = out_dir or fresh_dir(spark, "fact_csv")
    fact = fact_movie_analytics(spark, data_dir, as_of)
    return export_csv_typed(fact, path, schemas.FACT_TABLE)


def fact_into_table(
    spark: SparkSession,
    purchases: DataFrame,
    reviews: DataFrame,
    logs: DataFrame,
    table: str,
    dims_db: str,
    as_of,
) -> bool:
    """Materialise the fact under ``table`` only if it does not exist yet.

    Returns True when this call created it; a later daily run with other
    inputs or another ``as_of`` leaves the existing table untouched.  The
    logs are written once before use, so their XML is parsed once.
    """
    if sink_tables.table_exists(spark, table):
        return False
    logs = stored(logs, "accepted-logs")
    names = build_dimensions(spark, logs, dims_db)
    fact = build_fact(spark, purchases, reviews, logs, names, as_of)
    return sink_tables.create_table_as(fact, table)


# -- end to end ---------------------------------------------------------------


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    database: str | None = None,
    export_dir: str | None = None,
    bucket_tables: bool = False,
) -> DataFrame:
    """Raw inputs to stage, warehouse tables, star schema and exported fact.

    ``bucket_tables`` writes the warehouse review and log tables bucketed on
    the review id.  That moves whole rows through one shuffle at load time,
    so it pays off when many later jobs join or group on the id; the fact
    alone shuffles only its narrow pre-aggregated rows and does better
    without it.

    Every output is replaced on each run (the dimensions and the fact are
    rebuilt together, because surrogate ids may shift when new values
    appear); inputs are never touched.  Returns the fact read back from
    its CSV export, which is also the table ``fact_export``.
    """
    return build_from_raw(
        tables.user_purchase(spark, data_dir),
        tables.movie_review(spark, data_dir),
        tables.log_reviews(spark, data_dir),
        target_database(spark, database, "warehouse"),
        as_of,
        export_dir,
        bucket_tables,
    )


def build_from_raw(
    purchases: DataFrame,
    raw_reviews: DataFrame,
    raw_logs: DataFrame,
    db: str,
    as_of=DEFAULT_AS_OF,
    export_dir: str | None = None,
    bucket_tables: bool = False,
) -> DataFrame:
    """``build_warehouse`` from raw rows of any source into the namespace ``db``."""
    spark = purchases.sparkSession
    export = export_dir or fresh_dir(spark, "fact_export")
    load_purchases(spark, purchases, f"{db}.user_purchase", f"{db}.user_purchase_rejects")
    stage_reviews(raw_reviews, f"{db}.stage_positive_reviews")
    logs = stage_logs(raw_logs, f"{db}.stage_review_logs", f"{db}.review_log_rejects")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions")) if bucket_tables else None
    reviews = load_review_table(raw_reviews, f"{db}.movie_review", buckets)
    logs = load_log_table(logs, f"{db}.log_reviews", buckets)

    names = build_dimensions(spark, logs, db, replace=True)
    fact = build_fact(spark, spark.table(f"{db}.user_purchase"), reviews, logs, names, as_of)
    sink_tables.replace_table(fact, f"{db}.fact_movie_analytics")
    exported = export_csv_typed(spark.table(f"{db}.fact_movie_analytics"), export, schemas.FACT_TABLE)
    sink_tables.attach_csv(spark, f"{db}.fact_export", export, schemas.FACT_TABLE)
    return exported
