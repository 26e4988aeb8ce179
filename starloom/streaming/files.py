"""Exactly-once ingestion of landing files with Structured Streaming.

Landing folders receive one file per delivery; the ``source_file`` column
names the delivery (it may also come from a ``source_file=...`` folder
level).  Each job reads the folder as a file stream, so Spark records in
its checkpoint which files were processed: a restarted job neither reads a
file twice nor skips one.

Two sink styles are used:

* row outputs go to Spark's file sink, whose commit log makes every
  micro-batch visible exactly once; accepted and rejected rows are written
  by one query into ``outcome=accepted`` / ``outcome=rejected`` folders, so
  each record is parsed and validated once;
* running aggregates are kept in Spark's state store (``complete`` mode)
  and every epoch's result table is written to its own folder; readers
  take the newest committed epoch.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom import schemas
from starloom.functions import money, text
from starloom.operators import logs as log_ops
from starloom.operators import purchases as purchase_ops
from starloom.sinks.files import CSV_OPTIONS, CSV_READ_NULL_MARKER
from starloom.sources.tables import RAW_SCHEMAS

ACCEPTED = "accepted"
REJECTED = "rejected"


def landing_stream(
    spark: SparkSession,
    path: str,
    table: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over a landing folder of one raw input.

    Parquet landing files carry ``source_file`` as a column (or as a
    ``source_file=...`` folder level).  CSV landing files are read by header
    with quoted multi-line values, and ``source_file`` is the path of the
    file each row came from.

    A micro-batch takes all new files, or as many as one of the limits allows.
    Every batch has fixed costs, so where deliveries are small, limit the bytes.
    """
    schema = RAW_SCHEMAS[table]
    limits = {"maxFilesPerTrigger": max_files_per_trigger, "maxBytesPerTrigger": max_bytes_per_trigger}
    limits = {name: str(limit) for name, limit in limits.items() if limit}
    if fmt == "csv":
        data_fields = [f for f in schema.fields if f.name != "source_file"]
        reader = spark.readStream.schema(T.StructType(data_fields))
        rows = (
            reader.options(**CSV_OPTIONS, **limits)
            .option("nullValue", CSV_READ_NULL_MARKER)
            .option("header", "true")
            .option("multiLine", "true")
            .csv(path)
        )
        return rows.select(
            *[F.col(f.name) for f in schema.fields if f.name != "source_file"],
            F.col("_metadata.file_path").alias("source_file"),
        ).select(*[f.name for f in schema.fields])
    return spark.readStream.schema(schema).options(**limits).format(fmt).load(path)


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def start_outcome_sink(
    checked: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Write a stream with an ``outcome`` column to a Parquet file sink
    partitioned by outcome (exactly once, append only)."""
    writer = (
        checked.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("outcome")
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def read_outcome(spark: SparkSession, out_path: str, outcome: str = ACCEPTED) -> DataFrame:
    """Committed rows of one outcome (the sink's log hides uncommitted files)."""
    return spark.read.parquet(out_path).where(F.col("outcome") == outcome).drop("outcome")


# -- purchases ------------------------------------------------------------------


def checked_purchases(stream: DataFrame) -> DataFrame:
    """Purchase lines with the typed price and an ``outcome`` (+ ``reason``)."""
    with_reason = purchase_ops.with_reject_reason(stream)
    rounded = purchase_ops.rounded_price(F.col("unit_price"))
    return with_reason.select(
        *[c for c in schemas.PURCHASE_COLUMNS if c != "unit_price"],
        F.when(F.col("reason").isNull(), rounded.cast(schemas.PURCHASE_PRICE_TYPE)).alias(
            "unit_price"
        ),
        F.col("unit_price").alias("raw_unit_price"),
        "source_file",
        "reason",
        F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
    )


def start_purchase_ingest(
    spark: SparkSession,
    landing: str,
    out_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load each arriving purchase file once: accepted lines and rejected
    lines (with their reason) land in the two outcome folders."""
    stream = landing_stream(spark, landing, "user_purchase", fmt, max_files_per_trigger, max_bytes_per_trigger)
    return start_outcome_sink(
        checked_purchases(stream), out_path, checkpoint, available_now, processing_time
    )


def loaded_purchases(spark: SparkSession, out_path: str) -> DataFrame:
    """Accepted purchase lines loaded so far, with their source file."""
    return read_outcome(spark, out_path).select(
        *schemas.PURCHASE_COLUMNS, "source_file"
    )


# -- reviews --------------------------------------------------------------------


def checked_reviews(stream: DataFrame) -> DataFrame:
    """Reviews flagged 0/1 with an ``outcome``: rejected when a required id is NULL."""
    missing = F.col("user_id").isNull() | F.col("review_id").isNull()
    return stream.select(
        "user_id",
        text.positive_flag(F.col("review_str")).alias("positive_review"),
        "review_id",
        "source_file",
        F.when(missing, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)).alias("outcome"),
    )


def start_review_ingest(
    spark: SparkSession,
    landing: str,
    out_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Classify each arriving review file once; rows missing a required id
    go to the rejected outcome, where they are counted."""
    stream = landing_stream(spark, landing, "movie_review", fmt, max_files_per_trigger, max_bytes_per_trigger)
    return start_outcome_sink(
        checked_reviews(stream), out_path, checkpoint, available_now, processing_time
    )


def loaded_reviews(spark: SparkSession, out_path: str) -> DataFrame:
    return read_outcome(spark, out_path).select(
        "user_id", "positive_review", "review_id", "source_file"
    )


def rejected_review_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Rejected review rows per missing required column."""
    rejected = read_outcome(spark, out_path, REJECTED)
    return rejected.agg(
        F.count_if(F.col("user_id").isNull()).alias("user_id"),
        F.count_if(F.col("review_id").isNull()).alias("review_id"),
    )


# -- review logs ----------------------------------------------------------------


def checked_log_stream(stream: DataFrame, date_format=log_ops.DEFAULT_DATE_FORMAT) -> DataFrame:
    checked = log_ops.checked_logs(stream, date_format)
    return checked.select(
        *log_ops.LOG_OUTPUT,
        "source_file",
        "landed_at",
        "rating",
        "reason",
        F.when(F.col("reason").isNull(), F.lit("")).otherwise(F.col("xml")).alias("xml"),
        F.when(F.col("reason").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias(
            "outcome"
        ),
    )


def start_log_ingest(
    spark: SparkSession,
    landing: str,
    out_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse and stage each arriving log file once; malformed records are
    quarantined with their reason and raw text."""
    stream = landing_stream(spark, landing, "log_reviews", fmt, max_files_per_trigger, max_bytes_per_trigger)
    return start_outcome_sink(
        checked_log_stream(stream), out_path, checkpoint, available_now, processing_time
    )


def loaded_logs(spark: SparkSession, out_path: str) -> DataFrame:
    return read_outcome(spark, out_path).select(
        *log_ops.LOG_OUTPUT, "source_file", "landed_at"
    )


# -- running aggregates -----------------------------------------------------------


def start_epoch_tables(
    aggregated: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "complete",
) -> StreamingQuery:
    """Write a result table of every epoch to its own folder.

    The table is the stream's whole result so far or, with ``output_mode``
    ``append``, what the epoch added; ``reduce`` may aggregate it further
    before it is written.  A replayed epoch whose earlier attempt left no
    commit marker writes to a new attempt folder, so nothing is overwritten
    or deleted.  Every epoch keeps its table, so use this for small result
    tables (one row per day, per device, ...) and a coarse trigger interval.
    """

    def write_epoch(batch: DataFrame, epoch_id: int) -> None:
        target = f"{out_path}/epoch={epoch_id:012d}-attempt-{uuid.uuid4().hex[:8]}"
        result = reduce(batch) if reduce else batch
        result.write.mode("errorifexists").parquet(target)

    writer = (
        aggregated.writeStream.outputMode(output_mode)
        .foreachBatch(write_epoch)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def latest_epoch(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest committed epoch table written by ``start_epoch_tables``.

    Epoch folders appear to the reader as the partition column ``epoch``;
    files of an attempt that never committed stay in hidden temporary
    folders and are not read.  Folder names sort by epoch id, so the newest
    epoch is the largest value.
    """
    tables = spark.read.parquet(out_path)
    newest = tables.agg(F.max("epoch")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no committed epoch under {out_path}")
    return tables.where(F.col("epoch") == newest).drop("epoch")


def _daily_totals(per_customer: DataFrame) -> DataFrame:
    """Reduce one row per day and customer to one row per day."""
    return per_customer.groupBy("invoice_day").agg(
        F.sum("lines").alias("lines"),
        F.sum("net_spend").cast(schemas.MONEY).alias("net_spend"),
        F.count("customer_id").alias("customers"),
    )


def start_daily_net_spend(
    checked_purchases_stream: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep totals per invoice day over accepted purchase lines.

    The state store holds one small row per day and customer, so no row grows
    with the number of buyers; each epoch reduces them to days.  No watermark:
    late files still update their own day.
    """
    accepted = checked_purchases_stream.where(F.col("outcome") == ACCEPTED)
    amount = money.line_amount(F.col("quantity"), F.col("unit_price"))
    per_customer = accepted.groupBy(
        F.to_date("invoice_date").alias("invoice_day"), "customer_id"
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(amount).alias("net_spend"))
    return start_epoch_tables(
        per_customer, out_path, checkpoint, available_now, processing_time, reduce=_daily_totals
    )


def read_daily_net_spend(spark: SparkSession, out_path: str) -> DataFrame:
    """Current totals per invoice day (the newest epoch table)."""
    return latest_epoch(spark, out_path).select("invoice_day", "lines", "net_spend", "customers")


def late_log_arrivals_stream(checked_logs_stream: DataFrame, late_days: int = 7) -> DataFrame:
    """Running counts per landing day of accepted logs, late ones and the
    largest delay from log date to landing day."""
    accepted = checked_logs_stream.where(F.col("outcome") == ACCEPTED)
    delay = F.datediff(F.to_date("landed_at"), F.col("log_date"))
    return accepted.groupBy(F.to_date("landed_at").alias("landing_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay > late_days).alias("late_records"),
        F.max(delay).alias("max_delay_days"),
    )


def read_late_log_arrivals(spark: SparkSession, out_path: str) -> DataFrame:
    latest = latest_epoch(spark, out_path)
    return latest.select(
        "landing_day",
        F.col("records").cast("long").alias("records"),
        F.col("late_records").cast("long").alias("late_records"),
        F.col("max_delay_days").cast("int").alias("max_delay_days"),
    )


# -- reviews x logs per device --------------------------------------------------------


def device_pairs(review_stream: DataFrame, log_stream: DataFrame) -> DataFrame:
    """Every pair of an accepted review and an accepted log with the same id.

    Both sides stay in the join's state without a watermark, so records may
    arrive in any order and with any delay.
    """
    reviews = review_stream.where(F.col("outcome") == ACCEPTED).select("review_id", "positive_review")
    logs = log_stream.where(F.col("outcome") == ACCEPTED).select("log_id", "device")
    return reviews.join(logs, F.col("review_id") == F.col("log_id")).select("device", "positive_review")


def _pairs_by_device(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("device").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("positive_review").alias("positives")
    )


def start_device_pair_counts(
    spark: SparkSession,
    review_landing: str,
    log_landing: str,
    out_path: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count review-log pairs and positive ones per device as files arrive;
    each epoch writes the counts of its new pairs."""
    reviews = checked_reviews(
        landing_stream(spark, review_landing, "movie_review", fmt, max_files_per_trigger, max_bytes_per_trigger)
    )
    logs = checked_log_stream(
        landing_stream(spark, log_landing, "log_reviews", fmt, max_files_per_trigger, max_bytes_per_trigger)
    )
    return start_epoch_tables(
        device_pairs(reviews, logs),
        out_path,
        checkpoint,
        available_now,
        processing_time,
        reduce=_pairs_by_device,
        output_mode="append",
    )


def read_device_pair_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current per-device counts: the sum over all epochs.

    A replayed epoch finds the same pairs again, so one attempt of each counts.
    """
    counts = spark.read.parquet(out_path)
    number = F.substring_index("epoch", "-attempt-", 1)
    attempts = counts.select("epoch").distinct().groupBy(number).agg(F.max("epoch").alias("epoch"))
    return (
        counts.join(attempts, "epoch", "left_semi")
        .groupBy("device")
        .agg(
            F.sum("reviews").cast("long").alias("reviews"),
            F.sum("positives").cast("long").alias("positives"),
        )
    )
