"""Model arithmetic on raw text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwell.functions.text import is_unsigned


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tax(price: Column | str, quantity: Column | str, rate: float = 10.0) -> Column:
    """``price * quantity * rate / 100`` as doubles, in that order, unrounded.

    NULL unless both texts are unsigned numbers.
    """
    price, quantity = _col(price), _col(quantity)
    value = price.try_cast("double") * quantity.try_cast("double") * F.lit(float(rate)) / F.lit(100.0)
    return F.when(is_unsigned(price) & is_unsigned(quantity), value)


def percentage(
    numerator: Column | str,
    denominator: Column | str | int | float,
    denominator_parsed: bool = False,
) -> Column:
    """``(numerator / denominator) * 100`` as doubles.

    NULL unless both are unsigned numbers; a zero denominator in the data gives
    NULL, and a literal zero denominator gives 0. With ``denominator_parsed``
    the denominator is an already-parsed number, so only NULL fails: printing a
    double as text (``1.23456789E7``) would not match the unsigned pattern.
    """
    if isinstance(denominator, (int, float)) and denominator == 0:
        return F.lit(0.0)
    numerator = _col(numerator)
    denominator = F.lit(str(denominator)) if isinstance(denominator, (int, float)) else _col(denominator)
    value = denominator.cast("double") if denominator_parsed else denominator.try_cast("double")
    guard = value.isNotNull() if denominator_parsed else is_unsigned(denominator)
    ratio = F.try_divide(numerator.try_cast("double"), value)
    return F.when(is_unsigned(numerator) & guard & (value != F.lit(0.0)), ratio * F.lit(100.0))


def percent_1dp(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` rounded to one decimal with exact halves up.

    Integer arithmetic, ``floor((2000 * part + whole) / (2 * whole)) / 10``,
    so no binary rounding error can move a half. NULL when ``whole`` is 0.
    """
    part, whole = _col(part).cast("long"), _col(whole).cast("long")
    tenths = F.floor((F.lit(2000) * part + whole) / (F.lit(2) * whole))
    return F.when(whole > 0, tenths.cast("double") / F.lit(10.0))
