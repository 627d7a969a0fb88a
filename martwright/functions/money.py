"""Exact money arithmetic. Amounts are decimals or integer cents, never floats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WIDE_MONEY = "decimal(28,2)"

_CENT = "0.01BD"


def cents_to_dollars_sql(cents: str) -> str:
    """Return the SQL equivalent of ``cents_to_dollars``, for use in catalog views."""
    return f"CAST({cents} * {_CENT} AS {MONEY})"


def cents_to_dollars(cents: Column) -> Column:
    """Convert cents to exact dollars: 150 becomes 1.50 and -5 becomes -0.05."""
    return (cents * F.expr(_CENT)).cast(MONEY)


def cents_to_whole_dollars(cents: Column) -> Column:
    """Convert cents to whole dollars, truncating toward zero like warehouse integer division."""
    return F.call_function("div", cents, F.lit(100))


def dollars_to_cents(amount: Column) -> Column:
    """Convert dollars to integer cents, which Spark sums much faster than wide decimals."""
    return (amount * 100).cast("bigint")


def total(amount: Column) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return cents_to_dollars(F.sum(dollars_to_cents(amount)))


def sum_money_or_zero(amount: Column | str, money_type: str = MONEY) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(money_type)
