"""Exact parsing of one-line XML review-log records.

A log record is accepted only when the text is one well-formed XML element
with nothing but white space around it.  Spark's ``from_xml`` cannot decide
that (it ignores trailing junk, keeps the last of repeated children and
trims text) and the ``xpath`` functions fail the whole job on malformed
input, so the check runs the standard-library expat parser inside a
vectorised (Arrow-batched) pandas UDF.  The helper only parses; validation
of ids and dates, joins and aggregation stay in Spark expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Attributes of <log> that the warehouse keeps, in table order.
LOG_ATTRIBUTES = ("id", "date", "device", "os", "location", "browser", "ip", "phone_number")

# XML white space: space, tab, carriage return and line feed.
XML_SPACE = " \t\r\n"

STATUS_OK = "ok"
STATUS_EMPTY = "empty"
STATUS_MALFORMED = "malformed"

RECORD_TYPE = T.StructType(
    [T.StructField("status", T.StringType()), T.StructField("root", T.StringType())]
    + [T.StructField(a, T.StringType()) for a in LOG_ATTRIBUTES]
    + [T.StructField("rating", T.StringType())]
)
_FIELDS = [f.name for f in RECORD_TYPE.fields]


class _Reject(Exception):
    """Raised from a parser callback to stop on content that is not allowed."""


def parse_record(text: str | None) -> dict:
    """Parse one record; returns the fields of ``RECORD_TYPE`` as a dict.

    ``status`` is ``empty`` (NULL or only white space), ``malformed`` (not
    a single well-formed element, or an XML declaration, DOCTYPE, comment or
    processing instruction outside it) or ``ok``.  For ``ok`` records
    ``root`` is the element name, the attribute fields hold the entity-
    decoded attribute values (NULL when absent) and ``rating`` is the text
    of the root's first direct ``rating`` child up to its first nested
    element, or NULL when there is no such child or its text is empty.
    """
    out = dict.fromkeys(_FIELDS)
    if text is None or text.strip(XML_SPACE) == "":
        out["status"] = STATUS_EMPTY
        return out

    import xml.parsers.expat as expat

    depth = 0
    root = None
    attrs: dict = {}
    rating_parts: list[str] = []
    rating_state = 0  # 0 not seen, 1 collecting, 2 done

    def start(name, attributes):
        nonlocal depth, root, attrs, rating_state
        if depth == 0:
            root, attrs = name, attributes
        elif depth == 1 and name == "rating" and rating_state == 0:
            rating_state = 1
        elif rating_state == 1:
            rating_state = 2
        depth += 1

    def end(name):
        nonlocal depth, rating_state
        depth -= 1
        if depth == 1 and rating_state == 1:
            rating_state = 2

    def chars(data):
        if rating_state == 1 and depth == 2:
            rating_parts.append(data)

    def outside_only(*_args):
        if depth == 0:
            raise _Reject()

    def reject(*_args):
        raise _Reject()

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.CommentHandler = outside_only
    parser.ProcessingInstructionHandler = outside_only
    parser.XmlDeclHandler = reject
    parser.StartDoctypeDeclHandler = reject
    parser.EntityDeclHandler = reject
    try:
        parser.Parse(text, True)
    except (expat.ExpatError, _Reject, ValueError):
        out["status"] = STATUS_MALFORMED
        return out
    if root is None:
        out["status"] = STATUS_MALFORMED
        return out

    out["status"] = STATUS_OK
    out["root"] = root
    for a in LOG_ATTRIBUTES:
        out[a] = attrs.get(a)
    rating = "".join(rating_parts)
    out["rating"] = rating if rating else None
    return out


def direct_children(document: bytes, tag: str) -> tuple[list[dict[str, str]], str | None]:
    """Attributes of every ``tag`` element directly under the root, and what is wrong with the document."""
    import xml.parsers.expat as expat

    depth = 0
    found: list[dict[str, str]] = []

    def start(name, attributes):
        nonlocal depth
        if depth == 1 and name == tag:
            found.append(attributes)
        depth += 1

    def end(_name):
        nonlocal depth
        depth -= 1

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    try:
        parser.Parse(document, True)
    except expat.ExpatError as error:
        return [], str(error)
    return found, None


def _parse_batch(texts: pd.Series) -> pd.DataFrame:
    rows = [parse_record(t) for t in texts]
    return pd.DataFrame.from_records(rows, columns=_FIELDS)


# Declared non-deterministic only so that the optimizer never copies the
# call into a pushed-down filter: each record is then parsed exactly once,
# and the filter runs on the parsed struct.
_parse_records = F.pandas_udf(_parse_batch, RECORD_TYPE).asNondeterministic()


def parse_xml_record(xml: Column) -> Column:
    """Struct column with the parse of each record (see ``parse_record``)."""
    return _parse_records(xml)


@F.pandas_udf(T.StringType())
def _rating_text(texts: pd.Series) -> pd.Series:
    return pd.Series([parse_record(t)["rating"] for t in texts], dtype=object)


def rating_text(xml: Column) -> Column:
    """The rating text of each record, exactly as ``parse_record`` defines it."""
    return _rating_text(xml)


def register_parse_xml(spark, name: str = "parse_xml") -> None:
    """Register the exact rating extraction for use from SQL as ``name(text)``."""
    spark.udf.register(name, _rating_text)
