"""Measures against their reference SQL, plus the ratio-of-sums rules."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from rxledger.plans import measures as mp
from rxledger.plans.dimensions import weighted_list_size
from tests.oracle import assert_same_rows

CASES = [
    (mp.calculate_measures, mp.CALCULATE_MEASURES_SQL),
    (mp.measure_by_practice, mp.MEASURE_BY_PRACTICE_SQL),
    (mp.measure_quarter_totals, mp.MEASURE_QUARTER_TOTALS_SQL),
    (mp.measure_per_weighted_list, mp.MEASURE_PER_WEIGHTED_LIST_SQL),
    (mp.measure_all_orgs, mp.MEASURE_ALL_ORGS_SQL),
    (mp.measure_by_ccg, mp.MEASURE_BY_CCG_SQL),
    (mp.measure_freshness, mp.MEASURE_FRESHNESS_SQL),
    (mp.reconcile_measures, mp.RECONCILE_MEASURES_SQL),
    (mp.measure_deciles, mp.MEASURE_DECILES_SQL),
    (mp.practice_measure_percentiles, mp.PRACTICE_MEASURE_PERCENTILES_SQL),
    (mp.measure_outliers, mp.MEASURE_OUTLIERS_SQL),
    (mp.quarter_measure_change_alerts, mp.QUARTER_MEASURE_CHANGE_ALERTS_SQL),
    (mp.export_measure_series, mp.EXPORT_MEASURE_SERIES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, mid_dir, odd_dir, fn, sql):
    for d in (mid_dir, odd_dir):
        assert assert_same_rows(fn(spark, d), d, sql) >= 0


def test_published_precision(spark):
    # 577 over 7581.92 checked at 0 and 2 decimals.
    figs = mp.figures_frame(spark, [mp.PublishedFigure("m", "P", "2015-07-01", 577, 7581.92, 7.61, 0, 2),
                                    mp.PublishedFigure("m", "P", "2015-07-01", 577, 7581.92, 7.62, 0, 2)])
    q = spark.createDataFrame([("m", "P", "2015-07-01", 577.0, 7581.92, 100 * 577 / 7581.92)],
                              "measure string, practice string, quarter string, numerator double, "
                              "denominator double, calc_value double").withColumn("quarter", F.to_date("quarter"))
    oks = sorted(r.ok for r in mp.reconcile(q, figs.limit(1)).collect() + mp.reconcile(
        q, figs.filter("value > 7.615")).collect())
    assert oks == [False, True]


def test_export_writes_json_and_csv(spark, small_dir, scratch):
    mp.export_results(spark, small_dir, scratch + "/out")
    js = spark.read.json(scratch + "/out/measures")
    assert js.count() == mp.export_measure_series(spark, small_dir).count()
    assert os.path.isdir(scratch + "/out/spending/bnf_section_by_all")


def test_group_measures_sum_to_national(spark, mid_dir):
    groups = mp.measure_by_ccg(spark, mid_dir).groupBy("measure", "month").agg(F.sum("numerator").alias("n"))
    nat = mp.measure_all_orgs(spark, mid_dir).select("measure", "month", F.col("numerator").alias("m"))
    assert groups.join(nat, ["measure", "month"]).filter("abs(n - m) > 1e-6").count() == 0
