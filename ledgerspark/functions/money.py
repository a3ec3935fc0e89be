"""Money arithmetic: decimal sums, per-line rounding and exact conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.schemas import MONEY, QTY


def money(c) -> Column:
    """Cast to ``decimal(18,2)``."""
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY)


def msum(c) -> Column:
    """Sum of a money column, typed ``decimal(18,2)``; an empty sum is NULL."""
    return F.sum(F.col(c) if isinstance(c, str) else c).cast(MONEY)


def msum0(c) -> Column:
    """Sum of a money column with no rows read as 0."""
    return F.coalesce(msum(c), F.lit(0).cast(MONEY))


def qsum0(c) -> Column:
    return F.coalesce(F.sum(F.col(c) if isinstance(c, str) else c).cast(QTY), F.lit(0).cast(QTY))


def round2(c: Column) -> Column:
    """Round to cents, half away from zero (Spark's decimal ``round``)."""
    return F.round(c, 2).cast(MONEY)


def convert(amount: Column, num_rate: Column, den_rate: Column) -> Column:
    """``round(amount x num_rate / den_rate, 2)``, multiplying before dividing.

    The product is narrowed to ``decimal(28,10)`` so that the quotient keeps
    12 decimals: close enough that no value near a half cent is mis-rounded.
    """
    product = (amount.cast("decimal(18,2)") * num_rate.cast("decimal(18,8)")).cast("decimal(28,10)")
    return round2(product / den_rate.cast("decimal(18,8)"))


def scale(amount: Column, part: Column, whole: Column) -> Column:
    """``round(amount x part / whole, 2)`` for three money amounts of up to 14 digits before the point; null if ``whole`` is 0."""
    product = (amount.cast("decimal(18,2)") * part.cast("decimal(18,2)")).cast("decimal(32,4)")
    return round2(product / F.nullif(whole.cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)")))


def prorate(amount: Column, part: Column, whole: Column) -> Column:
    """``round(amount x part / whole, 2)`` for integer ``part`` and ``whole``."""
    product = amount.cast("decimal(16,2)") * part.cast("decimal(11,0)")
    return round2(product / whole.cast("decimal(11,0)"))


def zero() -> Column:
    """Money zero, ``decimal(18,2)``."""
    return F.lit(0).cast(MONEY)


def unit_rate() -> Column:
    """The rate read when none is usable: 1, ``decimal(18,8)``."""
    return F.lit(1).cast("decimal(18,8)")
