"""Exact decimal ratios rounded half away from zero, as the reports state them.

Spark's ``avg`` of an integer is a double and its decimal ``avg`` rounds at six
places before any later rounding, so reports compute ratios here instead: both
operands become integers at a common scale and the rounding is integer
arithmetic on ``decimal(38, 0)``, exact at any data volume.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _integral(col: Column, shift: int) -> Column:
    # Operands carry at most two decimals, so shifting by 10^shift (shift >= 2) is exact.
    return (col.cast("decimal(30,2)") * F.lit(10**shift).cast("decimal(20,0)")).cast(_INT)


def half_up_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals; NULL when ``den`` is 0 or NULL.

    Returns ``decimal(38, places)``.
    """
    n = _integral(num, 2 + places)
    d = _integral(den, 2)
    two = F.lit(2).cast("decimal(1,0)")
    x = F.abs(n) * two + F.abs(d)
    y = F.abs(d) * two
    q = ((x - x % y) / y).cast(_INT)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    scaled = (signed.cast(f"decimal(38,{places})") / F.lit(10**places).cast("decimal(20,0)")).cast(f"decimal(38,{places})")
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast(f"decimal(38,{places})")).otherwise(scaled)


def half_up_pct(part: Column, whole: Column, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half up to ``places`` decimals, as ``decimal(38, places)``."""
    return half_up_ratio(part.cast("decimal(30,2)") * F.lit(100).cast("decimal(3,0)"), whole, places)


def money_sum(col: Column, precision: int = 28) -> Column:
    """Exact sum of a money column as ``decimal(precision, 2)``."""
    return F.sum(col).cast(f"decimal({precision},2)")
