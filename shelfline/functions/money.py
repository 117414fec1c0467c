"""Exact rounding and division of money and quantity values.

Sales quantities and amounts are DECIMAL(38,2). Dividing two such values in
Spark keeps only six decimal places before a final ``round``, which can round
twice (and truncating a value rounded to six places can be off by one). These
helpers divide the values as integer hundredths, so the result is rounded or
truncated once, exactly. If the hundredths do not fit in a long they fall back
to decimal division with ten places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hundredths(c: Column) -> Column:
    """A two-place decimal as an exact long count of hundredths; null on overflow."""
    return (c.cast("decimal(38,2)") * F.lit(100)).try_cast("bigint")


def _floor_div(m: Column, d: Column) -> Column:
    """floor(m / d) for longs m >= 0 and d > 0, computed exactly.

    ``m - m % d`` is a multiple of ``d``, so the decimal quotient is an exact integer.
    """
    multiple = (m - m % d).cast("decimal(38,0)")
    return (multiple / d.cast("decimal(38,0)")).cast("bigint")


def _wide_ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.try_cast("decimal(28,2)"), den.try_cast("decimal(28,2)"))


def round_money(x: Column | str) -> Column:
    """Round half up (away from zero) to two places."""
    return F.round(_col(x), 2)


def round_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half up to two places; null when ``den`` is zero or null."""
    n, d = _col(num), _col(den)
    a, q = _hundredths(n), _hundredths(d)
    abs_a, abs_q = F.abs(a), F.abs(q)
    # |a / q| rounded half up, in hundredths: floor((200 |a| + |q|) / (2 |q|)).
    numerator = F.try_add(F.try_multiply(abs_a, F.lit(200)), abs_q)
    denominator = F.try_multiply(abs_q, F.lit(2))
    sign = F.sign(a).cast("bigint") * F.sign(q).cast("bigint")
    exact = ((sign * _floor_div(numerator, denominator)).cast("decimal(38,0)")
             / F.lit(100)).cast("decimal(38,2)")
    fallback = F.round(_wide_ratio(n, d), 2).cast("decimal(38,2)")
    return (F.when(d == 0, F.lit(None).cast("decimal(38,2)"))
            .when(numerator.isNotNull() & denominator.isNotNull(), exact)
            .otherwise(fallback))


def truncated_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` truncated toward zero to an int; null on a zero divisor or overflow."""
    n, d = _col(num), _col(den)
    a, q = _hundredths(n), _hundredths(d)
    sign = F.sign(a).cast("bigint") * F.sign(q).cast("bigint")
    exact = (sign * _floor_div(F.abs(a), F.abs(q))).try_cast("int")
    fallback = _wide_ratio(n, d).try_cast("int")
    return (F.when(d == 0, F.lit(None).cast("int"))
            .when(a.isNotNull() & q.isNotNull(), exact)
            .otherwise(fallback))
