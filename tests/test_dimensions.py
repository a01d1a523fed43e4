"""Dimension jobs against their reference SQL, plus row-count invariants of the enrichments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rxledger.operators import dimensions as dim
from rxledger.plans import dimensions as dp
from tests.oracle import assert_same_rows

CASES = [
    (dp.upsert_practices, dp.UPSERT_PRACTICES_SQL),
    (dp.practice_address_fallback, dp.PRACTICE_ADDRESS_FALLBACK_SQL),
    (dp.attach_ccg_details, dp.ATTACH_CCG_DETAILS_SQL),
    (dp.geocode_practices, dp.GEOCODE_PRACTICES_SQL),
    (dp.dispensing_status, dp.DISPENSING_STATUS_SQL),
    (dp.list_sizes_by_month, dp.LIST_SIZES_BY_MONTH_SQL),
    (dp.weighted_list_size, dp.WEIGHTED_LIST_SIZE_SQL),
    (dp.decode_prescribing_codes, dp.DECODE_PRESCRIBING_CODES_SQL),
    (dp.attach_adq, dp.ATTACH_ADQ_SQL),
    (dp.adq_usage_by_ccg, dp.ADQ_USAGE_BY_CCG_SQL),
    (dp.import_chemical_names, dp.IMPORT_CHEMICAL_NAMES_SQL),
    (dp.refresh_bnf_codes, dp.REFRESH_BNF_CODES_SQL),
    (dp.bnf_code_levels, dp.BNF_CODE_LEVELS_SQL),
    (dp.orphan_codes, dp.ORPHAN_CODES_SQL),
    (dp.practice_openings_closings, dp.PRACTICE_OPENINGS_CLOSINGS_SQL),
    (dp.list_size_trend, dp.LIST_SIZE_TREND_SQL),
    (dp.dispensing_spend_share, dp.DISPENSING_SPEND_SHARE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, mid_dir, odd_dir, fn, sql):
    for d in (mid_dir, odd_dir):
        assert assert_same_rows(fn(spark, d), d, sql) > 0


def test_merge_one_snapshot_at_a_time_equals_latest(spark, odd_dir):
    from rxledger.sources.tables import read_table
    records = read_table(spark, odd_dir, "practice_records").filter("source = 'register'")
    snapshots = sorted(r.snapshot for r in records.select("snapshot").distinct().collect())
    table = None
    for s in snapshots:
        rows = records.filter(F.col("snapshot") == s)
        table = dim.practice_table(rows) if table is None else dim.merge_practices(table, rows)
    assert sorted(table.collect()) == sorted(dp.upsert_practices(spark, odd_dir).collect())


def test_required_columns_fail_the_load_and_keep_the_old_table(spark, scratch, small_dir):
    from rxledger.sources.tables import read_table
    good = read_table(spark, small_dir, "bnf_codes")
    dp.replace_bnf_table(good, scratch + "/bnf")
    bad = spark.createDataFrame(
        [tuple(["0101010A0AAAAAA", None] + ["x"] * 12)], ", ".join(f"{c} string" for c in dp.BNF_COLUMNS))
    with pytest.raises(Exception, match="required column chapter"):
        dp.replace_bnf_table(bad, scratch + "/bnf")
    assert spark.read.parquet(scratch + "/bnf").count() == good.count()
    with pytest.raises(Exception, match="required column chapter"):
        dim.require_columns(bad, ("chapter",), "drug dictionary").collect()
