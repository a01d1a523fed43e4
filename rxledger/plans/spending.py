"""Spending jobs: the checked monthly series, organisation series and summaries.

Every job takes ``(spark, tables_dir)`` plus its parameters and returns a lazy
DataFrame.  The drug, organisation and month filters are pushed in before the
fact lines' de-duplicating shuffle (see ``operators.fact``), so a series reads
the whole table but shuffles only the lines it keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.codes import starts_with_any
from rxledger.functions.money import MONEY, money_sum
from rxledger.operators.fact import fact_lines, latest_month, month_value, valid_lines
from rxledger.operators.spending import (Selection, in_window, month_spine, monthly_series,
                                         selected_series, spending_summaries, spending_totals, trailing_series)
from rxledger.plans.reference import GENERIC_RE, LAST_MONTH_CTE, with_fact
from rxledger.sources.sinks import months_of, read_or_empty, replace_months
from rxledger.sources.tables import read_table

# Default parameters of the checked series.
PRESENTATION = "0501010A0AAAAAA"
CHEMICAL = "0401010A0"
SECTION = "0201"
PRACTICE = "Z10000"
CCG = "9KQ"
CHEMICAL_SET = ("0201010A0", "0201010A0", "0202010A0", "0203010A0", "02010")


def spending_series(spark: SparkSession, tables_dir: str, selection: Selection,
                    last_month: str | None = None) -> DataFrame:
    """Monthly items, cost text and quantity of the selected lines in the five-year window."""
    rx = read_table(spark, tables_dir, "rx_lines")
    if last_month is None:
        return trailing_series(valid_lines(rx), selection.predicate())
    lines = fact_lines(rx, where=selection.predicate() & in_window(month_value(last_month, rx)))
    return monthly_series(lines)


def read_fact_table(spark: SparkSession, fact_path: str) -> DataFrame:
    """The written fact table (month-partitioned, codes already clean)."""
    from rxledger.operators.fact import FACT_COLUMNS
    from rxledger.sources.schemas import FACT
    return spark.read.schema(FACT).parquet(fact_path).select(*FACT_COLUMNS)


def series_over_fact(spark: SparkSession, fact_path: str, selection: Selection,
                     last_month: str | None = None) -> DataFrame:
    """A checked series read from the written fact table.

    The latest month is read from the table's month partitions (a footer-only
    scan), so the window becomes a literal: Parquet reads only the partitions of
    the five-year window, and code prefixes reach the scan as ``StringStartsWith``.
    """
    fact = read_fact_table(spark, fact_path)
    last = last_month or fact.agg(F.max("month")).first()[0]
    if last is None:
        return monthly_series(fact.limit(0))
    window = in_window(F.lit(last).cast("date"))
    return monthly_series(fact.filter(selection.predicate() & window))


def presentation_by_all(spark, tables_dir, code=PRESENTATION, last_month=None):
    """National monthly spending on one presentation."""
    return spending_series(spark, tables_dir, Selection(codes=[code], exact=True), last_month)


def chemical_by_all(spark, tables_dir, code=CHEMICAL, last_month=None):
    """National monthly spending on one chemical (all its presentations)."""
    return spending_series(spark, tables_dir, Selection(codes=[code]), last_month)


def bnf_section_by_all(spark, tables_dir, code=SECTION, last_month=None):
    """National monthly spending on one BNF section: the flagship series."""
    return spending_series(spark, tables_dir, Selection(codes=[code]), last_month)


def presentation_by_one_practice(spark, tables_dir, code=PRESENTATION, practice=PRACTICE,
                                 last_month=None):
    """One practice's monthly spending on one presentation."""
    sel = Selection(codes=[code], exact=True, org_level="practice", orgs=[practice])
    return spending_series(spark, tables_dir, sel, last_month)


def chemical_by_one_practice(spark, tables_dir, code=CHEMICAL, practice=PRACTICE, last_month=None):
    """One practice's monthly spending on one chemical."""
    sel = Selection(codes=[code], org_level="practice", orgs=[practice])
    return spending_series(spark, tables_dir, sel, last_month)


def multiple_chemicals_by_one_practice(spark, tables_dir, codes: Sequence[str] = CHEMICAL_SET,
                                       practice=PRACTICE, last_month=None):
    """Several chemicals summed together; a line matching several prefixes counts once."""
    sel = Selection(codes=list(codes), org_level="practice", orgs=[practice])
    return spending_series(spark, tables_dir, sel, last_month)


def bnf_section_by_one_practice(spark, tables_dir, code=SECTION, practice=PRACTICE, last_month=None):
    """One practice's monthly spending on one BNF section."""
    sel = Selection(codes=[code], org_level="practice", orgs=[practice])
    return spending_series(spark, tables_dir, sel, last_month)


def presentation_by_one_ccg(spark, tables_dir, code=PRESENTATION, ccg=CCG, last_month=None):
    """One group's spending, by the group recorded on each line (not the current one)."""
    sel = Selection(codes=[code], exact=True, org_level="ccg", orgs=[ccg])
    return spending_series(spark, tables_dir, sel, last_month)


def chemical_by_one_ccg(spark, tables_dir, code=CHEMICAL, ccg=CCG, last_month=None):
    """One group's monthly spending on one chemical, by the group on each line."""
    sel = Selection(codes=[code], org_level="ccg", orgs=[ccg])
    return spending_series(spark, tables_dir, sel, last_month)


def bnf_section_by_one_ccg(spark, tables_dir, code=SECTION, ccg=CCG, last_month=None):
    """One group's monthly spending on one BNF section, by the group on each line."""
    sel = Selection(codes=[code], org_level="ccg", orgs=[ccg])
    return spending_series(spark, tables_dir, sel, last_month)


#: What each of the ten checked series selects with its default parameters, in report order.
CHECKED_SERIES = {
    "presentation_by_all": Selection([PRESENTATION], exact=True),
    "chemical_by_all": Selection([CHEMICAL]),
    "bnf_section_by_all": Selection([SECTION]),
    "presentation_by_one_practice": Selection([PRESENTATION], exact=True, org_level="practice", orgs=[PRACTICE]),
    "chemical_by_one_practice": Selection([CHEMICAL], org_level="practice", orgs=[PRACTICE]),
    "multiple_chemicals_by_one_practice": Selection(CHEMICAL_SET, org_level="practice", orgs=[PRACTICE]),
    "bnf_section_by_one_practice": Selection([SECTION], org_level="practice", orgs=[PRACTICE]),
    "presentation_by_one_ccg": Selection([PRESENTATION], exact=True, org_level="ccg", orgs=[CCG]),
    "chemical_by_one_ccg": Selection([CHEMICAL], org_level="ccg", orgs=[CCG]),
    "bnf_section_by_one_ccg": Selection([SECTION], org_level="ccg", orgs=[CCG]),
}


def checked_series(spark: SparkSession, tables_dir: str, last_month: str | None = None) -> DataFrame:
    """All ten checked series in one pass over the lines, told apart by ``series``."""
    return selected_series(valid_lines(read_table(spark, tables_dir, "rx_lines")), CHECKED_SERIES, last_month)


def spending_by_orgs(spark, tables_dir, level: str = "ccg", orgs: Sequence[str] | None = None,
                     codes: Sequence[str] | None = None, last_month=None):
    """One monthly series per organisation for any organisations and drug prefixes."""
    sel = Selection(codes=codes, org_level=level, orgs=orgs)
    org_column = {"practice": "practice", "ccg": "pct"}[level]
    rx = read_table(spark, tables_dir, "rx_lines")
    if last_month is None:
        return trailing_series(valid_lines(rx), sel.predicate(), org_column)
    lines = fact_lines(rx, where=sel.predicate() & in_window(month_value(last_month, rx)))
    return monthly_series(lines, org_column=org_column)


def generic_spending(spark, tables_dir, last_month=None):
    """National monthly spending on generic presentations in the five-year window."""
    return spending_series(spark, tables_dir, Selection(generic_only=True), last_month)


def monthly_spine_spending(spark, tables_dir, code=SECTION, start="2013-01-01", end=None):
    """Spending on a prefix for every month from start to end, zero where nothing was prescribed.

    The month spine is generated from the two bounds (``sequence``) and left-joined
    to the aggregated series, so the join sides are months, never lines.
    """
    rx = read_table(spark, tables_dir, "rx_lines")
    s = F.to_date(F.lit(start))
    e = month_value(end, rx)
    lines = fact_lines(rx, where=starts_with_any("bnf_code", [code])
                       & (F.col("month") >= s) & (F.col("month") <= e))
    totals = spending_totals(lines)
    spine = spark.range(1).select(F.explode(month_spine(s, e)).alias("month"))
    return (spine.join(totals, "month", "left")
            .select("month",
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                    F.coalesce("actual_cost", F.lit(0).cast(MONEY)).cast(MONEY).alias("actual_cost"),
                    F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"))
            .orderBy("month"))


def sample_months(spark, tables_dir, base_year: int = 2014):
    """Totals of the latest month, the month a year before, and that month in a base year."""
    rx = read_table(spark, tables_dir, "rx_lines")
    m = latest_month(rx)
    months = [m, F.add_months(m, -12), F.make_date(F.lit(base_year), F.month(m), F.lit(1))]
    picked = spark.range(1).select(F.explode(F.array_distinct(F.array(*months))).alias("month"))
    lines = fact_lines(rx, where=F.col("month").isin(*months))
    totals = lines.groupBy("month").agg(
        F.count("*").alias("n_lines"),
        F.sum("items").cast("bigint").alias("items"),
        money_sum("actual_cost").alias("actual_cost"),
        F.sum("quantity").cast("bigint").alias("quantity"))
    return (picked.join(totals, "month", "left")
            .select("month", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                    F.coalesce("actual_cost", F.lit(0).cast(MONEY)).cast(MONEY).alias("actual_cost"),
                    F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"))
            .orderBy("month"))


def refresh_spending_summaries(spark, tables_dir):
    """The pre-aggregated spending tables by month, organisation level and drug level."""
    rx = read_table(spark, tables_dir, "rx_lines")
    return spending_summaries(fact_lines(rx))


SUMMARY_SCHEMA = ("org_level string, org string, drug_level string, drug string, items bigint, "
                  "actual_cost decimal(18,2), quantity bigint, month date")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The written summary tables, partitioned by month; none yet when no line was loaded."""
    return read_or_empty(spark, path, SUMMARY_SCHEMA)


def refresh_summary_months(fact: DataFrame, changed_months: DataFrame, path: str) -> None:
    """Rewrite the summaries of the months whose lines changed; one without lines leaves, others stay."""
    months = months_of(changed_months)
    replace_months(spending_summaries(fact.filter(F.col("month").isin(sorted(months)))), path, months)


def series_records(spark: SparkSession, series: DataFrame) -> DataFrame:
    """One record per checked series, its months and values as arrays in month order; empty series too."""
    folded = series.groupBy("series").agg(
        F.sort_array(F.collect_list(F.struct("month", "items", "actual_cost", "quantity"))).alias("s"))
    names = spark.createDataFrame([(n,) for n in CHECKED_SERIES], "series string")
    empty = F.array()
    return names.join(folded, "series", "left").select(
        "series",
        F.coalesce(F.col("s.month"), empty.cast("array<date>")).alias("months"),
        F.coalesce(F.col("s.items"), empty.cast("array<bigint>")).alias("items"),
        F.coalesce(F.col("s.actual_cost"), empty.cast("array<string>")).alias("cost"),
        F.coalesce(F.col("s.quantity"), empty.cast("array<bigint>")).alias("quantity"))


def update_spending_expectations(spark, tables_dir, last_month=None):
    """Each checked series as month-ordered arrays: the expectations later checks compare to."""
    return series_records(spark, checked_series(spark, tables_dir, last_month))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the series above, with their default parameters.

def _series_sql(where: str) -> str:
    return with_fact(f"""
SELECT month, CAST(sum(items) AS BIGINT) AS items,
       CAST(CAST(sum(actual_cost) AS DECIMAL(38,2)) AS VARCHAR) AS actual_cost,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM fact, last
WHERE ({where}) AND month > l - INTERVAL 60 MONTH
GROUP BY month ORDER BY month""", LAST_MONTH_CTE)


PRESENTATION_BY_ALL_SQL = _series_sql(f"bnf_code = '{PRESENTATION}'")
CHEMICAL_BY_ALL_SQL = _series_sql(f"bnf_code LIKE '{CHEMICAL}%'")
BNF_SECTION_BY_ALL_SQL = _series_sql(f"bnf_code LIKE '{SECTION}%'")
PRESENTATION_BY_ONE_PRACTICE_SQL = _series_sql(
    f"bnf_code = '{PRESENTATION}' AND practice = '{PRACTICE}'")
CHEMICAL_BY_ONE_PRACTICE_SQL = _series_sql(f"bnf_code LIKE '{CHEMICAL}%' AND practice = '{PRACTICE}'")
MULTIPLE_CHEMICALS_BY_ONE_PRACTICE_SQL = _series_sql(
    "(" + " OR ".join(f"bnf_code LIKE '{c}%'" for c in CHEMICAL_SET) + f") AND practice = '{PRACTICE}'")
BNF_SECTION_BY_ONE_PRACTICE_SQL = _series_sql(f"bnf_code LIKE '{SECTION}%' AND practice = '{PRACTICE}'")
PRESENTATION_BY_ONE_CCG_SQL = _series_sql(f"bnf_code = '{PRESENTATION}' AND pct = '{CCG}'")
CHEMICAL_BY_ONE_CCG_SQL = _series_sql(f"bnf_code LIKE '{CHEMICAL}%' AND pct = '{CCG}'")
BNF_SECTION_BY_ONE_CCG_SQL = _series_sql(f"bnf_code LIKE '{SECTION}%' AND pct = '{CCG}'")
GENERIC_SPENDING_SQL = _series_sql(f"regexp_matches(bnf_code, {GENERIC_RE})")

SPENDING_BY_ORGS_SQL = with_fact("""
SELECT pct AS org, month, CAST(sum(items) AS BIGINT) AS items,
       CAST(CAST(sum(actual_cost) AS DECIMAL(38,2)) AS VARCHAR) AS actual_cost,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM fact, last WHERE month > l - INTERVAL 60 MONTH
GROUP BY pct, month ORDER BY org, month""", LAST_MONTH_CTE)

MONTHLY_SPINE_SPENDING_SQL = with_fact(f"""
SELECT CAST(m AS DATE) AS month, CAST(coalesce(sum(f.items), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(f.actual_cost), 0) AS DECIMAL(18,2)) AS actual_cost,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity
FROM last, generate_series(DATE '2013-01-01', last.l, INTERVAL 1 MONTH) AS g(m)
LEFT JOIN fact f ON f.month = CAST(g.m AS DATE) AND f.bnf_code LIKE '{SECTION}%'
GROUP BY m ORDER BY month""", LAST_MONTH_CTE)

SAMPLE_MONTHS_SQL = with_fact("""
SELECT p.month, count(f.line_no) AS n_lines, CAST(coalesce(sum(f.items), 0) AS BIGINT) AS items,
       CAST(coalesce(sum(f.actual_cost), 0) AS DECIMAL(18,2)) AS actual_cost,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS quantity
FROM (SELECT DISTINCT month FROM (
        SELECT l AS month FROM last
        UNION ALL SELECT CAST(l - INTERVAL 12 MONTH AS DATE) FROM last
        UNION ALL SELECT make_date(2014, month(l), 1) FROM last)) p
LEFT JOIN fact f ON f.month = p.month
GROUP BY p.month ORDER BY p.month""", LAST_MONTH_CTE)

REFRESH_SPENDING_SUMMARIES_SQL = with_fact("""
SELECT month,
       CASE WHEN grouping(practice) = 0 THEN 'practice' WHEN grouping(pct) = 0 THEN 'ccg' ELSE 'all' END AS org_level,
       CASE WHEN grouping(practice) = 0 THEN practice WHEN grouping(pct) = 0 THEN pct ELSE '*' END AS org,
       CASE WHEN grouping(bnf_code) = 0 THEN 'presentation' WHEN grouping(chemical) = 0 THEN 'chemical'
            WHEN grouping(section) = 0 THEN 'section' ELSE 'all' END AS drug_level,
       CASE WHEN grouping(bnf_code) = 0 THEN bnf_code WHEN grouping(chemical) = 0 THEN chemical
            WHEN grouping(section) = 0 THEN section ELSE '*' END AS drug,
       CAST(sum(items) AS BIGINT) AS items, CAST(sum(actual_cost) AS DECIMAL(18,2)) AS actual_cost,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM (SELECT *, substr(bnf_code, 1, 9) AS chemical, substr(bnf_code, 1, 4) AS section FROM fact)
GROUP BY GROUPING SETS (
  (month, practice, bnf_code), (month, practice, chemical), (month, practice, section), (month, practice),
  (month, pct, bnf_code), (month, pct, chemical), (month, pct, section), (month, pct),
  (month, bnf_code), (month, chemical), (month, section), (month))""")
