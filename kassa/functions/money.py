"""Exact money arithmetic.

Amounts arrive as doubles with two decimal places. Summing doubles in arrival
order gives totals that depend on the order of addition, so every total is
summed as a decimal and only the result is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type amounts are summed in: 22 integer digits, 6 places, so sums of
# two-place amounts are exact and the sum type (38, 6) cannot overflow in practice.
AMOUNT_DECIMAL = "decimal(28,6)"
#: How far sums of the larger amounts may differ, as a share of the total, by the order they were added in.
PARTS_TOLERANCE = 1e-9


def _column(amount: Column | str) -> Column:
    return F.col(amount) if isinstance(amount, str) else amount


def as_decimal(amount: Column | str) -> Column:
    """The amount as an exact decimal; null if it has too many digits or is not a number."""
    return _column(amount).try_cast(AMOUNT_DECIMAL)


def amount_parts(amount: Column | str) -> tuple[Column, Column]:
    """The amount as a decimal if that is exact, else as a double; the other of the two is null."""
    value, decimal = _column(amount).cast("double"), as_decimal(amount)
    fits = F.coalesce(decimal.cast("double") == value, F.lit(False))
    return F.when(fits, decimal), F.when(~fits, value)


def joined(exact: Column, rest: Column) -> Column:
    """One double from the sums of both parts."""
    exact = exact.cast("double")
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)


def exact_sum(amount: Column | str) -> Column:
    """Sum of amounts as a double: exact over all that fit the decimal type, plus the double sum of the rest."""
    exact, rest = amount_parts(amount)
    return joined(F.sum(exact), F.sum(rest))


def same_amount(a: Column | str, b: Column | str) -> Column:
    """Whether two amounts are equal: as decimals where both fit, else as doubles; null if one is null."""
    return F.coalesce(as_decimal(a) == as_decimal(b), _column(a).cast("double") == _column(b).cast("double"))


def amount_difference(a: Column | str, b: Column | str) -> Column:
    """``a`` minus ``b`` as a double, exact where both fit the decimal type."""
    return F.coalesce((as_decimal(a) - as_decimal(b)).cast("double"), _column(a).cast("double") - _column(b).cast("double"))


def line_total(price: Column | str, quantity: Column | str) -> Column:
    """Price times quantity as a double, rounded to cents on the decimal values, halves away from zero.

    Prices beyond the decimal type have no cents left, so their product is the total.
    """
    p, q = _column(price), _column(quantity)
    return F.coalesce(F.round(as_decimal(p) * q.cast("decimal(12,0)"), 2).cast("double"), p.cast("double") * q)
