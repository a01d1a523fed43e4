"""Spending series against their reference SQL, on a clean and an odd table set."""

from __future__ import annotations

import contextlib
import io
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rxledger.operators.fact import valid_lines
from rxledger.operators.spending import selected_series, series_from_summaries, spending_summaries
from rxledger.plans import spending as sp
from rxledger.sources.tables import read_table
from tests.oracle import assert_same_rows

CASES = [
    (sp.presentation_by_all, sp.PRESENTATION_BY_ALL_SQL),
    (sp.chemical_by_all, sp.CHEMICAL_BY_ALL_SQL),
    (sp.bnf_section_by_all, sp.BNF_SECTION_BY_ALL_SQL),
    (sp.presentation_by_one_practice, sp.PRESENTATION_BY_ONE_PRACTICE_SQL),
    (sp.chemical_by_one_practice, sp.CHEMICAL_BY_ONE_PRACTICE_SQL),
    (sp.multiple_chemicals_by_one_practice, sp.MULTIPLE_CHEMICALS_BY_ONE_PRACTICE_SQL),
    (sp.bnf_section_by_one_practice, sp.BNF_SECTION_BY_ONE_PRACTICE_SQL),
    (sp.presentation_by_one_ccg, sp.PRESENTATION_BY_ONE_CCG_SQL),
    (sp.chemical_by_one_ccg, sp.CHEMICAL_BY_ONE_CCG_SQL),
    (sp.bnf_section_by_one_ccg, sp.BNF_SECTION_BY_ONE_CCG_SQL),
    (sp.generic_spending, sp.GENERIC_SPENDING_SQL),
    (sp.spending_by_orgs, sp.SPENDING_BY_ORGS_SQL),
    (sp.monthly_spine_spending, sp.MONTHLY_SPINE_SPENDING_SQL),
    (sp.sample_months, sp.SAMPLE_MONTHS_SQL),
    (sp.refresh_spending_summaries, sp.REFRESH_SPENDING_SUMMARIES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_series_match_reference(spark, mid_dir, odd_dir, fn, sql):
    for d in (mid_dir, odd_dir):
        n = assert_same_rows(fn(spark, d), d, sql, ordered=fn is not sp.refresh_spending_summaries)
        assert n > 0


def test_window_excludes_month_exactly_five_years_back(spark, mid_dir):
    df = sp.bnf_section_by_all(spark, mid_dir, last_month="2018-12-01")
    months = [r.month.isoformat() for r in df.collect()]
    assert months[0] >= "2014-01-01"
    assert "2013-12-01" not in months


def test_cost_keeps_trailing_zero_and_sign(spark):
    from rxledger.functions.money import format_money
    df = spark.createDataFrame([("144.80",), ("-0.5",), ("2.675",)], "v string").select(
        format_money(F.col("v").cast("decimal(18,3)")).alias("s"))
    assert [r.s for r in df.collect()] == ["144.80", "-0.50", "2.68"]


def test_overlapping_prefixes_count_a_line_once(spark, mid_dir):
    one = sp.multiple_chemicals_by_one_practice(spark, mid_dir, codes=["02010"]).collect()
    many = sp.multiple_chemicals_by_one_practice(
        spark, mid_dir, codes=["02010", "0201010A0", "0201010A0", "02010"]).collect()
    assert one == many


def test_section_equals_sum_of_its_chemicals(spark, mid_dir):
    section = {r.month: r.items for r in sp.bnf_section_by_all(spark, mid_dir).collect()}
    orgs = sp.spending_by_orgs(spark, mid_dir, level="ccg", codes=["0201"]).groupBy("month").agg(
        F.sum("items").alias("items"))
    assert {r.month: r.items for r in orgs.collect()} == section


def test_summaries_roll_up(spark, mid_dir):
    s = sp.refresh_spending_summaries(spark, mid_dir)
    ccg = s.filter("org_level = 'ccg' AND drug_level = 'all'").groupBy("month").agg(
        F.sum("actual_cost").alias("c"))
    nat = s.filter("org_level = 'all' AND drug_level = 'all'").select("month", F.col("actual_cost").alias("n"))
    assert ccg.join(nat, "month").filter("c != n").count() == 0


def test_expectations_match_every_series(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        records = {r.series: r for r in sp.update_spending_expectations(spark, folder).collect()}
        assert set(records) == set(sp.CHECKED_SERIES)
        for name, r in records.items():
            rows = getattr(sp, name)(spark, folder).collect()
            assert list(zip(r.months, r.items, r.cost, r.quantity)) == [tuple(row) for row in rows]


def scans(df):
    """How often the physical plan reads files."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().count("FileScan")


def test_all_checked_series_read_the_lines_once(spark, mid_dir):
    assert scans(sp.checked_series(spark, mid_dir)) == 1


@pytest.mark.parametrize("selection,level", [
    (sp.Selection(), "all"), (sp.Selection(["02"]), "section"), (sp.Selection(["0201", "02010"]), "chemical"),
    (sp.Selection(["0401010A0A"]), "presentation"), (sp.Selection([sp.PRESENTATION], exact=True), "presentation"),
    (sp.Selection(generic_only=True), "presentation")])
def test_summaries_answer_like_the_lines(spark, odd_dir, selection, level):
    assert selection.drug_level() == level
    rx = read_table(spark, odd_dir, "rx_lines")
    selections = {"nation": selection, "group": replace(selection, org_level="ccg", orgs=["9KQ"])}
    lines = sorted(selected_series(valid_lines(rx), selections).collect())
    assert lines and lines == sorted(
        series_from_summaries(sp.refresh_spending_summaries(spark, odd_dir), selections).collect())


@pytest.mark.parametrize("sel,org", [
    (sp.Selection(codes=["02"]), None),
    (sp.Selection(codes=["0501010A0AAAAAA"], exact=True, org_level="ccg", orgs=["9KQ", "9XA"]), "pct"),
    (sp.Selection(codes=["04", "0401", "1"]), "practice"),
    (sp.Selection(generic_only=True), "pct"),
    (sp.Selection(codes=["ZZ"]), None),
])
def test_one_pass_series_equals_two_pass(spark, odd_dir, sel, org):
    from rxledger.operators.fact import fact_lines, latest_month
    from rxledger.operators.spending import in_window, monthly_series, trailing_series
    rx = read_table(spark, odd_dir, "rx_lines")
    one = trailing_series(valid_lines(rx), sel.predicate(), org).collect()
    two = monthly_series(fact_lines(rx, where=sel.predicate() & in_window(latest_month(rx))), org).collect()
    assert one == two


def test_series_of_organisations_shuffle_lines_before_comparing_them(spark, small_dir):
    """Nearly all lines differ, so grouping them in the scan would hold them all in memory."""
    from rxledger.operators.spending import trailing_series
    valid = valid_lines(read_table(spark, small_dir, "rx_lines"))
    plan = trailing_series(valid, F.lit(True), "pct")._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [file_path" in plan


def test_summaries_do_not_multiply_sums_before_a_shuffle(spark):
    """Twelve summaries of two practices in one group; no sum is copied for each of them."""
    lines = spark.sql("""SELECT DATE '2018-01-01' AS month, practice, 'G1' AS pct, '0201010A0AAAAAA' AS bnf_code, items,
        CAST(1.25 AS DECIMAL(18,2)) AS actual_cost, 3L AS quantity FROM VALUES ('Z1', 1L), ('Z1', 2L), ('Z2', 4L) AS t(practice, items)""")
    summaries = spending_summaries(lines)
    assert "Expand" not in summaries._jdf.queryExecution().toString()
    drugs = {"presentation": "0201010A0AAAAAA", "chemical": "0201010A0", "section": "0201", "all": "*"}
    expected = {(level, org, drug_level, drug, items) for level, org, items in (
        ("practice", "Z1", 3), ("practice", "Z2", 4), ("ccg", "G1", 7), ("all", "*", 7)) for drug_level, drug in drugs.items()}
    rows = summaries.collect()
    assert len(rows) == 16 and {(r.org_level, r.org, r.drug_level, r.drug, r["items"]) for r in rows} == expected
