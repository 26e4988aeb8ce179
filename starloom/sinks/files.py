"""File writers: CSV exports, bulk-load text and XML documents.

Every writer produces a folder of part files, one per task, so writing
scales with the cluster; readers in ``starloom.sources.files`` read the
folders back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# CSV options shared by writer and reader: comma separated, double-quote
# quoting with inner quotes doubled, nothing trimmed, NULL written as an
# empty field and the empty string as "".
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Bulk-load text format: one line per row, tab between fields, \N for NULL,
# and backslash, tab, line feed and carriage return inside values written
# as \\, \t, \n and \r.
BULK_NULL = "\\N"

# When reading CSV, an unquoted empty field is reported as this marker and
# turned into NULL, while a quoted empty field ("") stays the empty string.
# It is drawn anew in every process, so no text can equal it.
CSV_READ_NULL_MARKER = uuid.uuid4().hex
BULK_SEP = "\t"


def csv_export(
    df: DataFrame,
    path: str,
    header: bool = True,
    mode: str = "errorifexists",
    sep: str = ",",
    rows_per_file: int = 100_000,
) -> None:
    """Write ``df`` as CSV with a header line in every part file.

    One task must read a whole file when values may hold line breaks, so no file
    gets more than ``rows_per_file`` rows, however many a task writes.

    Values that contain the separator, a quote or a line break are quoted
    with inner quotes doubled; NULL is an empty, unquoted field and the
    empty string is written as ``""``.
    """
    (
        df.write.mode(mode)
        .options(**CSV_OPTIONS)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("maxRecordsPerFile", rows_per_file)
        .csv(path)
    )


def _bulk_escape(c):
    escaped = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit("\t"), F.lit("\\t"))
    escaped = F.replace(escaped, F.lit("\n"), F.lit("\\n"))
    escaped = F.replace(escaped, F.lit("\r"), F.lit("\\r"))
    return F.coalesce(escaped, F.lit(BULK_NULL))


def bulk_text_lines(df: DataFrame) -> DataFrame:
    """One ``value`` line per row in the bulk-load text format."""
    fields = [_bulk_escape(F.col(c).cast("string")) for c in df.columns]
    return df.select(F.concat_ws(BULK_SEP, *fields).alias("value"))


def bulk_text_write(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` in the bulk-load text format (no header)."""
    bulk_text_lines(df).write.mode(mode).option("lineSep", "\n").text(path)


def xml_document_write(
    df: DataFrame,
    path: str,
    row_tag: str,
    root_tag: str,
    attributes,
    mode: str = "errorifexists",
) -> None:
    """Write rows as ``<root_tag>`` documents of ``<row_tag a=".." ../>`` elements.

    Each listed column becomes an attribute (cast to text first, so dates
    are written as ``yyyy-MM-dd``); NULL attributes are omitted and values
    are escaped by the XML writer.  Each task writes one well-formed
    document, so the write is spread over the cluster.
    """
    cols = [F.col(c).cast("string").alias(f"_{c}") for c in attributes]
    (
        df.select(*cols)
        .write.mode(mode)
        .format("xml")
        .option("rowTag", row_tag)
        .option("rootTag", root_tag)
        .save(path)
    )
