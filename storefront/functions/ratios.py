"""Exact rounded ratios.

Rates are shown to two decimals, rounded half away from zero, computed from the
exact quotient. Floating point (23/160*100 = 14.374999...) and Spark's decimal
division (rounds to six places first, so 10252/10201 -> 1.005000 -> 1.01) both
get some cases wrong, so the rounding is done in integer arithmetic:

    round(n / d, 2) = sign * ((200*|n| + |d|) div (2*|d|)) / 100

with the 200 replaced by 20000 for percentages. Decimal inputs are first turned
into whole numbers of their smallest unit (cents), which leaves the quotient
unchanged. Everything stays inside built-in expressions, so it runs in
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATE_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: Column | str, denominator: Column | str, *, percent: bool = False,
                  unit_scale: int = 0) -> Column:
    """``numerator / denominator`` (times 100 when ``percent``) as decimal(18,2).

    Rounds half away from zero from the exact quotient. NULL when either side is
    NULL or the denominator is zero. ``unit_scale`` is the number of decimal
    places of decimal inputs (2 for money); integer counts use 0.
    """
    n, d = _col(numerator), _col(denominator)
    if unit_scale:
        n = n * F.lit(10**unit_scale)
        d = d * F.lit(10**unit_scale)
    n = n.cast("decimal(38,0)")
    d = d.cast("decimal(38,0)")
    factor = F.lit(20000 if percent else 200).cast("decimal(38,0)")
    hundredths = F.call_function(
        "div", factor * F.abs(n) + F.abs(d), (F.lit(2) * F.abs(d)).cast("decimal(38,0)")
    )
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return (
        F.when(d == 0, F.lit(None).cast(RATE_TYPE))
        .otherwise((signed.cast("decimal(38,0)") / F.lit(100)).cast(RATE_TYPE))
    )


def rounded_ratio_sql(numerator: str, denominator: str, *, percent: bool = False) -> str:
    """The same rounding for non-negative integer operands, as a DuckDB expression."""
    factor = 20000 if percent else 200
    return (
        f"(CASE WHEN ({denominator}) = 0 THEN NULL ELSE CAST(((({factor}::HUGEINT * ({numerator})) "
        f"+ ({denominator})) // (2 * ({denominator}))) AS DECIMAL(38,0)) / 100 END)::DECIMAL(18,2)"
    )


def sorted_summary(df, *order):
    """Sort a summary whose rows are bounded by a small dimension (traffic
    sources, products, calendar days, funnel steps) inside one partition.

    A global sort would first sample the data to pick range boundaries, an
    extra job that costs more than sorting a few thousand rows in one task.
    Never use it for results with a row per session, user or item.
    """
    return df.coalesce(1).orderBy(*order)
