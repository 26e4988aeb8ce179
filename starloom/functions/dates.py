"""Calendar attributes of a date column, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons by month number.
WINTER_MONTHS = (12, 1, 2)
SPRING_MONTHS = (3, 4, 5)
SUMMER_MONTHS = (6, 7, 8)


def date_key(d: Column) -> Column:
    """The date as the integer yyyymmdd (2021-04-25 gives 20210425)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def weekday_name(d: Column) -> Column:
    """Full English weekday name, e.g. ``Sunday``."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. ``April``."""
    return F.date_format(d, "MMMM")


def year_text(d: Column) -> Column:
    """Four-digit year as text."""
    return F.date_format(d, "yyyy")


def season(d: Column) -> Column:
    """Winter (Dec-Feb), Spring (Mar-May), Summer (Jun-Aug), otherwise Fall."""
    m = F.month(d)
    return (
        F.when(m.isin(*WINTER_MONTHS), F.lit("Winter"))
        .when(m.isin(*SPRING_MONTHS), F.lit("Spring"))
        .when(m.isin(*SUMMER_MONTHS), F.lit("Summer"))
        .otherwise(F.lit("Fall"))
    )


def year_month(ts: Column) -> Column:
    """Calendar month of a date or timestamp written ``yyyy-MM``."""
    return F.date_format(ts, "yyyy-MM")
