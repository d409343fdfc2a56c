"""Exact half-up rounding of ratios of integer sums.

Averages are kept as integer sums and counts (the wellbeing index in
hundredths), so partial aggregates combine exactly in any partitioning, and the
final ratio is rounded half away from zero with integer arithmetic only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hundredths(value: Column) -> Column:
    """A 2-decimal DOUBLE as an exact BIGINT number of hundredths."""
    return F.round(value * 100, 0).cast("bigint")


def ratio_half_up(numerator: str, denominator: str, decimals: int,
                  multiplier: int = 1, unit: int = 1) -> Column:
    """``numerator * multiplier / (denominator * unit)`` rounded half up, as DOUBLE.

    ``numerator`` and ``denominator`` name integer columns; NULL when the
    denominator is 0 or NULL. ``unit`` is 100 for sums kept in hundredths and
    ``multiplier`` 100 for percentages.
    """
    scale = 10 ** decimals
    num, den = f"`{numerator}`", f"`{denominator}`"
    a = f"(abs({num}) * {multiplier * scale})"
    b = f"({den} * {unit})"
    return F.expr(
        f"CASE WHEN {den} > 0 THEN CAST(CAST(sign({num}) AS BIGINT) * ((2 * {a} + {b}) DIV (2 * {b})) AS DOUBLE) / {scale} END"
    )
