"""Exact integer arithmetic for averages and unit breakdowns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column) -> Column:
    """Integer division rounded toward minus infinity, for ``b > 0``.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the decimal quotient
    is exact and never goes through a double.
    """
    exact_multiple = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return (exact_multiple / b.cast("decimal(38,0)")).cast("long")


def mean_half_up(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded to ``places`` decimals, halves upward.

    Works on the integer sum and count, so 23/40 gives 0.58 exactly where a
    double average could land just below the half.  Null when ``count`` is 0.
    """
    scale = 10 ** places
    a = F.lit(2 * scale) * total.cast("long") + count.cast("long")
    b = F.lit(2) * count.cast("long")
    return F.when(count > 0, floor_div(a, b).cast("double") / F.lit(float(scale)))


def units_and_rest(total: Column, unit: int, unit_word: str, rest_word: str) -> Column:
    """Text such as ``'3 match 31 min'`` for 301 minutes with a 90-minute unit.

    The quotient is rounded toward zero and the remainder keeps the sign of
    ``total``, as integer ``/`` and ``%`` do in SQL; words are never
    pluralized.
    """
    t = total.cast("long")
    quotient = F.when(t >= 0, floor_div(t, F.lit(unit))).otherwise(-floor_div(-t, F.lit(unit)))
    remainder = t - quotient * F.lit(unit)
    return F.format_string(f"%d {unit_word} %d {rest_word}", quotient, remainder)
