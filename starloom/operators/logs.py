"""Review-log records: parse, accept or quarantine, and extract ratings.

A record is accepted when its ``xml`` is one well-formed element named
``log``, its ``id`` attribute is a decimal integer that fits 64 bits and its
``date`` attribute is a real calendar date in the expected format.  The XML
itself is parsed once per record (see ``functions.xml_records``); everything
after that is Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import xml_records as X

DEFAULT_DATE_FORMAT = "yyyy-MM-dd"

# Reject reasons, in the order they are checked.
LOG_REJECT_REASONS = ("empty", "malformed", "wrong_root", "bad_id", "bad_date")

_PARSED = "_parsed"


def with_parsed(raw: DataFrame) -> DataFrame:
    """Raw records plus a struct column with the XML parse of ``xml``."""
    return raw.withColumn(_PARSED, X.parse_xml_record(F.col("xml")))


def valid_id(id_text: Column) -> Column:
    """The id as a bigint when it is a decimal integer within 64 bits, else NULL."""
    return F.when(id_text.rlike(r"^-?[0-9]+\z"), id_text.try_cast("long"))


def valid_date(date_text: Column, date_format: str = DEFAULT_DATE_FORMAT) -> Column:
    """The date when the text is a real calendar date written in ``date_format``.

    The parsed date must format back to the very same text, which rules out
    lenient readings such as missing zero padding.
    """
    parsed = F.try_to_date(date_text, date_format)
    return F.when(F.date_format(parsed, date_format) == date_text, parsed)


def _reason(date_format: str) -> Column:
    p = F.col(_PARSED)
    return (
        F.when(p.status == X.STATUS_EMPTY, F.lit("empty"))
        .when(p.status == X.STATUS_MALFORMED, F.lit("malformed"))
        .when(p.root != F.lit("log"), F.lit("wrong_root"))
        .when(valid_id(p["id"]).isNull(), F.lit("bad_id"))
        .when(valid_date(p["date"], date_format).isNull(), F.lit("bad_date"))
    )


def checked_logs(raw: DataFrame, date_format: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """Every record with ``reason`` (NULL when accepted), the eight log
    columns and the rating text, next to the raw columns."""
    parsed = with_parsed(raw)
    p = F.col(_PARSED)
    return parsed.select(
        *[F.col(c) for c in raw.columns],
        _reason(date_format).alias("reason"),
        valid_id(p["id"]).alias("log_id"),
        valid_date(p["date"], date_format).alias("log_date"),
        p.device.alias("device"),
        p.os.alias("os"),
        p.location.alias("location"),
        p.browser.alias("browser"),
        p.ip.alias("ip"),
        p.phone_number.alias("phone_number"),
        p.rating.alias("rating"),
    )


def checked_log_attributes(elements: DataFrame, date_format: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """``log`` elements read from documents, with ``reason`` (NULL when accepted) and the eight log columns.

    ``elements`` has the attributes as text and ``damage`` for documents that
    could not be read.
    """
    log_id, log_date = valid_id(F.col("id")), valid_date(F.col("date"), date_format)
    reason = F.when(F.col("damage").isNotNull(), "malformed").when(log_id.isNull(), "bad_id").when(log_date.isNull(), "bad_date")
    named = {"log_id": log_id, "log_date": log_date}
    return elements.select("*", reason.alias("reason"), *[c.alias(name) for name, c in named.items()])


LOG_OUTPUT = ("log_id", "log_date", "device", "os", "location", "browser", "ip", "phone_number")


def accepted_logs(
    raw: DataFrame, date_format: str = DEFAULT_DATE_FORMAT, extra=()
) -> DataFrame:
    """The accepted records as the eight warehouse log columns (repeats kept).

    ``extra`` names additional columns to keep: raw columns such as
    ``source_file`` or ``landed_at``, or ``rating``.
    """
    checked = checked_logs(raw, date_format)
    return checked.where(F.col("reason").isNull()).select(
        *[F.col(c) for c in LOG_OUTPUT], *[F.col(c) for c in extra]
    )


def log_rejects(raw: DataFrame, date_format: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """Records parsing rejects: ``xml, source_file, landed_at, reason``."""
    checked = checked_logs(raw, date_format)
    return checked.where(F.col("reason").isNotNull()).select(
        "xml", "source_file", "landed_at", "reason"
    )


def rating_value(rating: Column) -> Column:
    """The rating as an int 1..5 when the text, with surrounding white space
    removed, is one of '1' to '5'; otherwise NULL."""
    digit = F.regexp_extract(rating, "^[ \\t\\n\\x0B\\f\\r]*([1-5])[ \\t\\n\\x0B\\f\\r]*\\z", 1)
    return F.when(rating.isNotNull() & (digit != ""), digit.cast("int"))


def extract_log_ratings(raw: DataFrame) -> DataFrame:
    """Every record with its rating text; the ``xml`` column is dropped."""
    return raw.select(
        F.col("source_file"), F.col("landed_at"), X.rating_text(F.col("xml")).alias("rating")
    )


def required_log_violations(raw: DataFrame, date_format: str = DEFAULT_DATE_FORMAT) -> DataFrame:
    """Per required log column, records that are well-formed ``log`` elements
    but lack a valid id (``log_id``) or date (``log_date``)."""
    parsed = with_parsed(raw)
    p = F.col(_PARSED)
    is_log = (p.status == X.STATUS_OK) & (p.root == F.lit("log"))
    counted = parsed.agg(
        F.count_if(is_log & valid_id(p["id"]).isNull()).alias("log_id"),
        F.count_if(is_log & valid_date(p["date"], date_format).isNull()).alias("log_date"),
    )
    return counted.select(
        F.explode(
            F.array(
                F.struct(F.lit("log_id").alias("column_name"), F.col("log_id").alias("violations")),
                F.struct(
                    F.lit("log_date").alias("column_name"), F.col("log_date").alias("violations")
                ),
            )
        ).alias("v")
    ).select(
        F.lit("log_reviews").alias("table_name"),
        "v.column_name",
        F.col("v.violations").cast("long").alias("violations"),
    )
