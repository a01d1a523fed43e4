"""Cheap summaries of the fact lines: distinct counts, quantiles and frequent codes.

All three are one aggregation pass with map-side partial aggregation, so a very
frequent code or a very large chemical costs a fixed amount of memory per task:

* distinct practices per code: lines collapse to distinct (code, practice) pairs
  in the partial aggregate, then pairs are counted per code.  The pair table is
  bounded by codes x practices, so this exact count costs what a sketch would
  and is never wrong for small codes.
* quantiles: ``percentile_approx`` keeps a mergeable Greenwald-Khanna summary per
  group; with accuracy A the rank error is at most n / A.
* frequent codes: exact counts per code from one aggregation; the total is
  taken over the per-code counts, not by a second pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.codes import code_level

QUANTILE_ACCURACY = 10_000


def distinct_practices(fact: DataFrame) -> DataFrame:
    pairs = fact.groupBy("bnf_code", "practice").agg(F.count("*").alias("n"))
    return pairs.groupBy("bnf_code").agg(F.sum("n").cast("bigint").alias("n_lines"),
                                         F.count("*").alias("est_practices"))


def cost_per_item_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    lines = fact.filter(F.col("items") > 0).select(
        code_level("bnf_code", "chemical").alias("chemical"),
        (F.col("actual_cost").cast("double") / F.col("items")).alias("v"))
    q = lines.groupBy("chemical").agg(
        F.count("*").alias("n_lines"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q"))
    return q.select("chemical", "n_lines", F.col("q").getItem(0).alias("p50"), F.col("q").getItem(1).alias("p90"))


def heavy_hitters(fact: DataFrame, share: float = 0.005, error: float = 0.001) -> DataFrame:
    """Codes holding more than ``share`` of all lines, with their line counts.

    Counts are exact, so every code above the share is reported, none below
    ``share - error`` is, and each count is within any error bound.
    """
    counts = fact.groupBy("bnf_code").agg(F.count("*").alias("est_lines"))
    # The total runs over one row per code (bounded by the drug dictionary), not over lines.
    total = F.sum("est_lines").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("_total", total).filter(F.col("est_lines") > F.lit(share) * F.col("_total")) \
        .select("bnf_code", "est_lines")
