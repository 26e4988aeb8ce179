"""Typed validation of purchase lines against the operational table's DDL.

The target table declares ``invoice_number VARCHAR(10), stock_code
VARCHAR(20), detail VARCHAR(1000), ..., unit_price NUMERIC(8,3), ...,
country VARCHAR(20)``.  A line is accepted when every string fits its limit
(counted in Unicode characters; NULL always fits) and the price, rounded
half away from zero to three decimals, fits NUMERIC(8,3).  The checks are
plain column expressions, so validation fuses into the scan stage and costs
no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import schemas

# Rules in the order they are checked; a rejected row reports the first it breaks.
PURCHASE_RULES = (
    ("invoice_number_too_long", "invoice_number", 10),
    ("stock_code_too_long", "stock_code", 20),
    ("detail_too_long", "detail", 1000),
    ("unit_price_overflow", "unit_price", None),
    ("country_too_long", "country", 20),
)

# Absolute value a NUMERIC(8,3) price must stay below.
PRICE_LIMIT = 100000


def rounded_price(unit_price: Column) -> Column:
    """Price rounded half away from zero to three decimals."""
    return F.round(unit_price, 3)


def purchase_reject_reason(df: DataFrame) -> Column:
    """The first broken rule of each row, or NULL when the row is accepted."""
    reason = F.lit(None).cast("string")
    for name, column, limit in reversed(PURCHASE_RULES):
        if limit is None:
            broken = F.abs(rounded_price(F.col(column))) >= PRICE_LIMIT
        else:
            broken = F.char_length(F.col(column)) > limit
        reason = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """The raw lines plus ``reason`` (NULL for accepted lines)."""
    return raw.withColumn("reason", purchase_reject_reason(raw))


def accepted_purchases(raw: DataFrame, keep_source_file: bool = False) -> DataFrame:
    """Lines the typed load accepts, with the price converted to NUMERIC(8,3).

    Values are kept as given otherwise; repeated lines stay.  These rows are
    what every purchase analysis reads.
    """
    checked = with_reject_reason(raw).where(F.col("reason").isNull())
    cols = [
        rounded_price(F.col("unit_price")).cast(schemas.PURCHASE_PRICE_TYPE).alias("unit_price")
        if c == "unit_price"
        else F.col(c)
        for c in schemas.PURCHASE_COLUMNS
    ]
    if keep_source_file:
        cols.append(F.col("source_file"))
    return checked.select(*cols)


def purchase_rejects(raw: DataFrame) -> DataFrame:
    """Lines the typed load rejects: the nine input columns plus ``reason``."""
    return with_reject_reason(raw).where(F.col("reason").isNotNull())
