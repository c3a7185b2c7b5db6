"""Exact monetary arithmetic. Stored amounts have 12 digits; sums use Spark's maximum precision."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(38,2)"
# Exclusive upper bound on the absolute value of a stored amount.
MONEY_LIMIT = 10**10


def line_total(price_col: str = "unit_price") -> Column:
    """Return quantity times price, in a type wide enough to avoid overflow."""
    return F.col("quantity") * F.col(price_col)


def is_in_money_range(amount: Column) -> Column:
    return F.abs(amount) < MONEY_LIMIT


def money_or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(MONEY_SUM)


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return money_or_zero(F.sum(amount))


def cents(amount_col: str) -> Column:
    return (F.col(amount_col) * 100).cast("long")


def from_cents(amount_cents: Column) -> Column:
    return (amount_cents.cast("decimal(12,0)") * Decimal("0.01")).cast(MONEY)
