"""Jobs on a few made-up rows whose results were worked out by hand, ties, repeats and nulls included."""

from __future__ import annotations

import hashlib
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from rxledger.plans import analytics, dimensions

OLD, LATE, NEW = (f"prescribing/T{m}PDPI+BNFT.CSV" for m in ("201712", "201811", "201812"))
STATIN, HEART = "0201010A0AAAAAA", "0401010B0AAAAAA"
DEC_17, OCT, NOV, DEC = date(2017, 12, 1), date(2018, 10, 1), date(2018, 11, 1), date(2018, 12, 1)

LINE_SCHEMA = ("file_path string, line_no long, period string, practice string, pct string, bnf_code string, items long, "
               "cost string, quantity long")
LINES = [
    (OLD, 1, "201712", "A", "G1", STATIN, 10, "100.00", 100),
    (LATE, 1, "201811", "A", "G1", STATIN, 4, "40.00", 20),
    # Repeated, so practice A has one line of each group in November.
    (LATE, 2, "201811", "A", "G2", STATIN, 1, "5.00", 10),
    (LATE, 2, "201811", "A", "G2", STATIN, 1, "5.00", 10),
    (NEW, 1, "201812", " a ", "G2", STATIN, 3, "30.00", 10),
    (NEW, 2, "201812", "B", "G2", STATIN, 5, "10.00", 10),
    (NEW, 3, "201811", "B", "G2", STATIN, 2, "7.50", 5),
    (NEW, 4, "201812", "B", "G2", HEART, 1, "8.00", 4),
    # Invalid without a practice, and repeated with another number of items.
    (NEW, 5, "201812", None, "G2", STATIN, 1, "1.00", 1),
    (NEW, 5, "201812", None, "G2", STATIN, 2, "1.00", 1),
]

KML = "<Placemark><Polygon><LinearRing><coordinates>{}</coordinates></LinearRing></Polygon></Placemark>"


@pytest.fixture(scope="module")
def tables(spark):
    """A folder of small input tables."""
    folder = tempfile.mkdtemp(prefix="rxledger-worked-", dir="/tmp")

    def write(name, rows, schema, *columns):
        df = spark.createDataFrame(rows, schema)
        (df.select(*columns) if columns else df).write.parquet(f"{folder}/{name}.parquet")

    write("rx_lines", LINES, LINE_SCHEMA, "file_path", "line_no", F.lit("Q1").alias("sha"), "pct", "practice", "bnf_code",
          F.lit("name").alias("bnf_name"), "items", F.col("cost").cast("decimal(18,2)").alias("net_cost"),
          F.col("cost").cast("decimal(18,2)").alias("actual_cost"), "quantity", "period", F.lit("").alias("dummy"),
          F.lit(datetime(2019, 1, 1)).alias("landed_at"))
    write("adqs", [(STATIN, 2.0, "mg")], "presentation_code string, adq_value double, adq_unit string")
    write("ccgs", [("G1", "One", date(2018, 10, 15), KML.format("0,0 1,0,5\n1,1 0,0")), ("G2", "Two", date(2018, 11, 20), None),
                   ("G3", "Three", date(2018, 1, 1), KML.format("1 2,3"))],
          "code string, name string, open_date date, boundary_kml string")
    sizes = [f"{sex}_{band}" for band in ("0_4", "5_14", "15_24", "25_34", "35_44", "45_54", "55_64", "65_74", "75_plus")
             for sex in ("male", "female")]
    write("list_sizes", [(" a ", "2018_12", 5, None, 4), ("A", "2018_12", 7, None, None)],
          "practice string, period string, male_0_4 long, female_0_4 long, female_75_plus long", "practice", "period",
          *[c if c in ("male_0_4", "female_0_4", "female_75_plus") else F.lit(0).cast("long").alias(c) for c in sizes])
    write("star_weights", [("s", "0_4", "male", 0.5), ("s", "0_4", "female", 2.0), ("s", "75_plus", "female", 1.5)],
          "scheme string, band string, gender string, weight double")
    write("chem_names", [("c ", "Aspirin", "201803"), ("c", " ASPIRIN", "201806"), ("c", "Zinc", "201812"),
                         ("c", "acetyl", "201812"), ("c", "aspirin", "201903")], "chemical_code string, name string, period string")
    write("practice_records", [("P", "register", date(2018, 1, 1), "X"), ("P", "register", date(2018, 2, 1), " x "),
                               ("P", "register", date(2018, 3, 1), "Y"), ("P", "register", date(2018, 3, 1), None),
                               ("P", "register", date(2018, 4, 1), "X"), ("P", "addresses", date(2018, 5, 1), "Z")],
          "code string, source string, snapshot date, ccg string")
    return folder


def rows(df, *columns):
    """The rows as tuples, in the order of their text."""
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def test_year_on_year_change(spark, tables):
    got = rows(analytics.spending_yoy_change(spark, tables), "pct", "chemical", "cost_now", "cost_before", "change", "pct_change")
    none = Decimal("0.00")
    assert got == [("G1", STATIN[:9], none, Decimal("100.00"), Decimal("-100.00"), -100.0),
                   ("G2", STATIN[:9], Decimal("40.00"), none, Decimal("40.00"), None),
                   ("G2", HEART[:9], Decimal("8.00"), none, Decimal("8.00"), None)]


def test_savings_against_the_cheapest_tenth(spark, tables):
    # Unit prices are 3.00 and 1.00, so the tenth percentile is 1.20.
    (got,) = rows(analytics.price_per_unit_savings(spark, tables), "practice", "bnf_code", "quantity", "ppu", "benchmark", "saving")
    assert got[:3] == ("A", STATIN, 10) and got[3:] == pytest.approx((3.0, 1.2, 18.0))


def test_months_covered_since_a_group_opened(spark, tables):
    got = {r.org: r for r in analytics.month_coverage(spark, tables).collect()}
    assert sorted(got) == ["*", "G1", "G2"]
    assert (got["G1"].n_months, got["G1"].expected, got["G1"].missing, got["G1"].ok) == (2, 3, [OCT, DEC], False)
    assert (got["G2"].n_months, got["G2"].expected, got["G2"].missing, got["G2"].ok) == (2, 2, [], True)
    assert (got["*"].n_months, got["*"].expected, len(got["*"].missing)) == (3, 60, 57)


def test_daily_quantities_by_group(spark, tables):
    got = rows(dimensions.adq_usage_by_ccg(spark, tables), "pct", "section", "month", "adq_total", "n_with_adq", "n_without_adq")
    assert got == [("G1", "0201", DEC_17, 50.0, 1, 0), ("G1", "0201", NOV, 10.0, 1, 0), ("G2", "0201", NOV, 7.5, 2, 0),
                   ("G2", "0201", DEC, 10.0, 2, 0), ("G2", "0401", DEC, None, 0, 1)]


def test_list_sizes_take_the_greatest_count_for_three_months(spark, tables):
    sizes = dimensions.list_sizes_by_month(spark, tables)
    assert sizes.count() == 3 * 18
    assert rows(sizes.filter("band = '0_4'"), "practice", "month", "gender", "patients") == sorted(
        [("A", m, g, n) for m in (OCT, NOV, DEC) for g, n in (("female", None), ("male", 7))], key=str)
    assert rows(dimensions.weighted_list_size(spark, tables), "practice", "month", "scheme", "patients", "weighted") == [
        ("A", m, "s", 11, 9.5) for m in (OCT, NOV, DEC)]


def measure_rows(spark, values, column="practice"):
    return spark.createDataFrame([("m", f"P{i}", DEC, v) for i, v in enumerate(values)],
                                 f"measure string, {column} string, month date, calc_value double")
