"""Histories as runs: maximal sequences of consecutive observations with the same value.

Observations are first reduced to one value per key and time (an aggregate);
a window per key then marks where the value changes.  A key's window holds one
row per distinct time of that key (snapshots, quarterly files, months), a short
series however many raw rows the key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def runs(obs: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Runs of equal ``value`` (null counts as a value) per ``key`` over ascending ``time``.

    ``obs`` holds one row per key and time.  Returns key, value, start and end
    (the run's first and last time) and next_start (the next run's first time).
    """
    w = Window.partitionBy(key).orderBy(time)
    prev = F.lag(value).over(w)
    first = F.row_number().over(w) == 1
    change = F.when(first | ~F.col(value).eqNullSafe(prev), 1).otherwise(0)
    marked = obs.withColumn("_change", change).withColumn(
        "_run", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = marked.groupBy(key, "_run").agg(
        F.first(value, ignorenulls=False).alias(value), F.min(time).alias("start"), F.max(time).alias("end"))
    return grouped.withColumn("next_start", F.lead("start").over(Window.partitionBy(key).orderBy("start"))) \
        .drop("_run")


def one_value_nulls_first(rows: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """One value per key and time: the smallest, with null smallest of all."""
    return rows.groupBy(key, time).agg(
        F.when(F.max(F.col(value).isNull()), F.lit(None)).otherwise(F.min(value)).alias(value))


def dominant_value(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key, the value carried by most rows, ties to the smallest value."""
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("_n"))
    return counts.groupBy(*keys).agg(F.min_by(value, F.struct(-F.col("_n"), F.col(value))).alias(value))
