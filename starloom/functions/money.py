"""Exact decimal money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schemas import MONEY


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Quantity times unit price; NULL when either is NULL (exact decimal)."""
    return quantity * unit_price


def sum_money(amount: Column) -> Column:
    """Exact decimal sum as decimal(38,3); NULL over no non-NULL amount."""
    return F.sum(amount).cast(MONEY)


def sum_money_or_zero(amount: Column) -> Column:
    """Exact decimal sum as decimal(38,3); 0 over no non-NULL amount."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def is_cancellation(invoice_number: Column) -> Column:
    """Invoices starting with ``C`` (case-sensitive) are cancellations.

    A NULL invoice number does not start with ``C``, so it is not one.
    """
    return F.coalesce(invoice_number.startswith("C"), F.lit(False))
