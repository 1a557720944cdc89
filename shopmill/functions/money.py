"""Exact decimal arithmetic, so that no sum depends on the order or partitioning of its rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, when

EXACT_AMOUNT_TYPE = "decimal(38,4)"
CENT_AMOUNT_TYPE = "decimal(38,2)"


def two_places(number: Column) -> Column:
    """Convert a double to ``decimal(15,2)``; null if it is NaN, infinite or too large.

    The double's shortest decimal form is what gets rounded, so 1.005 becomes 1.01.
    """
    # The cast goes through text, which is slow. Whole cents, the usual case, can do without.
    cents = rint(number * 100)
    is_whole_cents = (cents / 100 == number) & (F.abs(number) < 1e12)
    from_cents = cents.cast("bigint").cast("decimal(14,0)") * lit(Decimal("0.01"))
    by_text = number.try_cast("decimal(15,2)")
    return when(is_whole_cents, from_cents.cast("decimal(15,2)")).otherwise(by_text)


def total_amount(amount: Column | str) -> Column:
    """Aggregate: the exact sum of the amounts, 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(EXACT_AMOUNT_TYPE)


def round_to_cents(amount: Column) -> Column:
    """Keep two places of a decimal amount, halves going away from zero."""
    return F.round(amount, 2).cast(CENT_AMOUNT_TYPE)


def convert_currency(amount: Column, rate: Column) -> Column:
    """Multiply an exact amount by a ``decimal(10,6)`` rate, rounding only once, to cents."""
    # A product wider than 38 digits loses places, which would be a second, hidden rounding.
    return round_to_cents(amount.cast("decimal(27,4)") * rate)
