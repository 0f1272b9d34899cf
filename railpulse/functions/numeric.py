"""Rounding rules that must hold exactly, whatever the engine's float behaviour."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals.

    Both inputs must be whole numbers (integer columns, such as sums and counts
    of minutes). The quotient is rounded in 64-bit integer arithmetic, so 10/3
    gives 3.33 and 667/200 gives 3.34 with no binary error; it is exact while
    2 * 10^places * |numerator| + denominator stays below 2^53, and overflow
    raises rather than rounds. A null or zero denominator gives null.
    """
    scale = 10 ** places
    num = numerator.cast("long")
    den = denominator.cast("long")
    top = F.abs(num) * F.lit(2 * scale) + den
    bottom = den * F.lit(2)
    # top - top % bottom is a multiple of bottom, so this division is exact.
    whole = F.try_divide(top - top % bottom, bottom).cast("long")
    signed = F.when(num < 0, -whole).otherwise(whole)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))


def round_half_away_exact(numerator: Column, denominator: Column, places: int) -> Column:
    """As ``round_half_away`` for whole numbers of any size, in 38-digit decimals.

    Used where the numerator is a decimal sum scaled to whole units (such as
    rain in millionths of a millimetre), which can exceed the 64-bit range.
    """
    scale = 10 ** places
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    # round(|n| / d) = floor((2 * 10^p * |n| + d) / (2 * d)), taken as an exact
    # integer quotient: the remainder is removed first, so the division is exact.
    top = (F.abs(num) * F.lit(2 * scale) + den).cast("decimal(38,0)")
    bottom = (den * F.lit(2)).cast("decimal(38,0)")
    whole = F.try_divide(top - top % bottom, bottom)
    signed = F.when(num < 0, -whole).otherwise(whole)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))


def round_binary_half_even(value: Column, places: int) -> Column:
    """Round a double to ``places`` decimals as its exact binary value dictates.

    Halfway cases go to the even digit, matching how a binary double prints:
    1/8 gives 0.12, 1/40 gives 0.03 (0.025 is stored slightly above), 3/40 gives 0.07.
    """
    text = F.regexp_replace(F.format_number(value, places), ",", "")
    return F.when(value.isNotNull(), text.cast("double"))
