"""Column functions against plain-Python statements of the same rules, on generated inputs."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxledger.functions.money import format_money
from rxledger.functions.periods import (file_name, folder_month, months_since, name_month, path_folder,
                                        period_month)

PERIODS = st.one_of(
    st.from_regex(r"\A[ \t\n]{0,2}[0-9]{6}[ \t\n]{0,2}\Z"),
    st.from_regex(r"\A[0-9]{4}-[0-9]{1,2}\Z"),
    st.text(alphabet="0123456789 _-\t", max_size=9),
    st.none(),
)


def _period(p):
    if p is None:
        return None
    # White space is ASCII white space (space, tab, line breaks, form feed, vertical tab).
    m = re.fullmatch(r"\s*([0-9]{4})(0[1-9]|1[0-2])\s*", p, re.ASCII)
    # Year 0000 is a valid period; dates start at year 1, so it maps to year 1.
    return dt.date(max(int(m.group(1)), 1), int(m.group(2)), 1) if m else None


@settings(max_examples=25, deadline=None)
@given(st.lists(PERIODS, min_size=1, max_size=40))
def test_period_month_matches_python(spark, periods):
    df = spark.createDataFrame([(p,) for p in periods], "p string")
    got = [r.m for r in df.select(period_month("p").alias("m")).collect()]
    assert got == [_period(p) for p in periods]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False), min_size=1,
                max_size=30))
def test_money_rounds_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values], "v string")
    got = [r.s for r in df.select(format_money(F.col("v").cast("decimal(20,3)")).alias("s")).collect()]
    want = [str(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for v in values]
    assert got == want


def test_path_parts(spark):
    # Made-up landed paths with spaces, '+', copies and bad months.
    rows = [("prescribing/2016_03/T201601PDPI+BNFT.CSV",), ("a/2016_13/2017_02/T201713CHEM SUBS.csv",),
            ("patient_list_size/2018_12/patient_list_size_new (1).csv",), ("plain.csv",)]
    df = spark.createDataFrame(rows, "path string").select(
        "path", file_name("path").alias("f"), path_folder("path").alias("d"), folder_month("path").alias("fm"),
        name_month("path").alias("nm"))
    got = [(r.f, r.d, r.fm, r.nm) for r in df.collect()]
    assert got == [("T201601PDPI+BNFT.CSV", "2016_03", dt.date(2016, 3, 1), dt.date(2016, 1, 1)),
                   ("T201713CHEM SUBS.csv", "2017_02", dt.date(2017, 2, 1), None),
                   ("patient_list_size_new (1).csv", "2018_12", dt.date(2018, 12, 1), None),
                   ("plain.csv", "", None, None)]


def test_months_since_is_inclusive(spark):
    df = spark.createDataFrame([(dt.date(2013, 4, 1), dt.date(2018, 3, 15))], "s date, e date")
    assert df.select(months_since(F.col("s"), F.col("e")).alias("n")).first().n == 60


CODES = st.text(alphabet="0123A", min_size=0, max_size=6)


@settings(max_examples=25, deadline=None)
@given(st.lists(CODES, min_size=1, max_size=30), st.lists(CODES, min_size=0, max_size=6))
def test_prefix_match_counts_each_code_once(spark, codes, prefixes):
    from rxledger.functions.codes import starts_with_any
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = [r.m for r in df.select(starts_with_any("c", prefixes).alias("m")).collect()]
    assert got == [any(c.startswith(p) for p in prefixes) for c in codes]
