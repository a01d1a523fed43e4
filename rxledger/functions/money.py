"""Money columns.

Amounts are ``decimal(18,2)`` from the landed files on, so sums are exact and do
not depend on row order (a double sum would).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def format_money(c: Column | str) -> Column:
    """Round half away from zero to two decimals and print without separators.

    Casting to a scale-2 decimal rounds HALF_UP; the string cast keeps the trailing
    zero ('144.80') and a leading '-' for credits.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(DecimalType(38, 2)).cast("string")


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, as ``decimal(18,2)``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(MONEY)


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double; null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double") * F.lit(scale), F.when(den != 0, den.cast("double")))
