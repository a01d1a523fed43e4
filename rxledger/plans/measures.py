"""Measure jobs: compute, summarise, rank and check prescribing measures.

``calculate_measures`` is the measure table; everything else reads its rows.
``write_measures`` persists it partitioned by month.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.codes import starts_with_any
from rxledger.functions.money import ratio
from rxledger.operators import measures as ms
from rxledger.operators.fact import fact_lines, latest_month
from rxledger.plans.dimensions import WEIGHTED_LIST_SIZE_CTE, weighted_list_size
from rxledger.plans.reference import LAST_MONTH_CTE, with_fact
from rxledger.plans.spending import CHECKED_SERIES, checked_series
from rxledger.session import fresh_dir, remove_own_folder
from rxledger.sources.sinks import months_of, overwrite_months, replace_months, write_csv_with_header, write_json_lines
from rxledger.sources.tables import read_table


def compute_measures(spark: SparkSession, tables_dir: str, definitions: DataFrame | None = None,
                     practice: str | None = None) -> DataFrame:
    """Measure rows for the given definitions (defaults when None), optionally for one practice."""
    weighted = weighted_list_size(spark, tables_dir)
    where = None
    if practice is not None:
        where = F.col("practice") == practice
        weighted = weighted.filter(where)
    fact = fact_lines(read_table(spark, tables_dir, "rx_lines"), where=where).select("practice", "month", "bnf_code", "items")
    return ms.measure_values(fact, ms.definitions_frame(spark) if definitions is None else definitions, weighted)


def calculate_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every defined measure per practice and month (definitions loaded as a table)."""
    return compute_measures(spark, tables_dir, ms.definitions_frame(spark))


def write_measures(values: DataFrame, path: str) -> None:
    """Write the measure table by month; a month without values leaves it."""
    replace_months(values, path)


#: Measure rows that a task writes, about: few enough to sort by month in memory.
ROWS_PER_TASK = 2_000_000


def store_measures(fact: DataFrame, definitions: DataFrame, weighted: DataFrame, path: str, months: Iterable | None = None) -> None:
    """Calculate the measures of fact lines and put them in place of the given months of a table, or of all of them.

    The sums of each practice-month are stored first.  They are few and tell how many
    rows will follow, which are then written once, straight into the table.
    """
    spark, table = fact.sparkSession, ms.MeasureTable(definitions.collect())
    staging = fresh_dir(spark, "staging-measures")
    ms.measure_sums(fact, table, weighted).write.parquet(staging)
    sums = spark.read.parquet(staging)
    tasks = -(-sums.count() * len(table.ids) // ROWS_PER_TASK)
    spread = sums.repartitionByRange(max(1, tasks), "month", "practice")
    overwrite_months(ms.measure_rows(spread, table), path, months_of(sums) if len(table.ids) else set(), months)
    remove_own_folder(spark, staging)


def measure_by_practice(spark: SparkSession, tables_dir: str, measure: str = "m_0201_of_02",
                        practice: str = "Z10000") -> DataFrame:
    """One measure's monthly series for one practice; the practice filter reaches the scan."""
    defs = [m for m in ms.DEFAULT_MEASURES if m.id == measure]
    if not defs:
        raise ValueError(f"unknown measure {measure!r}")
    values = compute_measures(spark, tables_dir, ms.definitions_frame(spark, defs), practice=practice)
    return values.select("month", "numerator", "denominator", "calc_value").orderBy("month")


def measure_quarter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly measure values per practice: sums first, then the ratio."""
    return ms.quarter_totals(calculate_measures(spark, tables_dir))


def measure_per_weighted_list(spark: SparkSession, tables_dir: str, code: str = "05",
                              scheme: str = "star_pu_antibacterial_2013") -> DataFrame:
    """Items per weighted patient for every practice-month with a list size, 0 items included."""
    rx = read_table(spark, tables_dir, "rx_lines")
    items = fact_lines(rx, where=starts_with_any("bnf_code", [code])).groupBy("practice", "month").agg(
        F.sum("items").cast("double").alias("numerator"))
    sizes = weighted_list_size(spark, tables_dir).filter(F.col("scheme") == scheme).select(
        "practice", "month", F.col("weighted").alias("denominator"))
    return sizes.join(items, ["practice", "month"], "left").select(
        "practice", "month", F.coalesce("numerator", F.lit(0.0)).alias("numerator"), "denominator",
        ratio(F.coalesce("numerator", F.lit(0.0)), F.col("denominator"), 100.0).alias("calc_value"))


def measure_all_orgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National monthly series of every measure, summed over practices."""
    return ms.national_series(calculate_measures(spark, tables_dir))


def measure_by_ccg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly measure values per commissioning group: practices' sums, then the ratio.

    A practice-month counts toward the group carried by most of its lines (ties
    to the smallest code), so a practice that moves group mid-history moves its
    measures with it.  Groups sum numerators and non-null denominators first and
    divide once; ratios are never averaged.
    """
    from rxledger.operators.history import dominant_value
    values = calculate_measures(spark, tables_dir)
    lines = fact_lines(read_table(spark, tables_dir, "rx_lines")).select("practice", "month", "pct")
    group = dominant_value(lines, ["practice", "month"], "pct")
    g = values.join(group, ["practice", "month"]).groupBy("measure", "pct", "month").agg(
        F.sum("numerator").alias("numerator"), F.sum("denominator").alias("denominator"),
        F.count("*").alias("n_practices"))
    return g.select("measure", "pct", "month", "numerator", "denominator",
                    ratio(F.col("numerator"), F.col("denominator"), 100.0).alias("calc_value"), "n_practices")


def measure_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each defined measure's last month against the latest fact month."""
    return freshness(spark, calculate_measures(spark, tables_dir), latest_month(read_table(spark, tables_dir, "rx_lines")))


def freshness(spark: SparkSession, values: DataFrame, expected: Column, definitions: DataFrame | None = None) -> DataFrame:
    """Whether the values of each defined measure reach the expected month."""
    defs = (ms.definitions_frame(spark) if definitions is None else definitions).select(F.col("id").alias("measure"))
    last = values.groupBy("measure").agg(F.max("month").alias("last_month"))
    return defs.join(last, "measure", "left").select(
        "measure", "last_month", expected.alias("expected"),
        F.coalesce(F.col("last_month") == expected, F.lit(False)).alias("ok"))


@dataclass(frozen=True)
class PublishedFigure:
    measure: str
    practice: str
    quarter: str
    numerator: float
    denominator: float
    value: float
    denominator_decimals: int
    value_decimals: int


#: Figures published for practice A81001, July to September 2015 (measure, numerator,
#: denominator, value, and the decimals each figure was printed with).
PUBLISHED_FIGURES = (
    PublishedFigure("ktt3_lipid_modifying_drugs", "A81001", "2015-07-01", 34, 1265, 2.688, 0, 3),
    PublishedFigure("ktt9_antibiotics", "A81001", "2015-07-01", 577, 7581.92, 7.61, 2, 2),
    PublishedFigure("ktt9_cephalosporins", "A81001", "2015-07-01", 30, 577, 5.199, 0, 3),
    PublishedFigure("ktt12_diabetes_insulin", "A81001", "2015-07-01", 44, 64, 68.750, 0, 3),
    PublishedFigure("ktt13_nsaids_ibuprofen", "A81001", "2015-07-01", 57, 413, 13.801, 0, 3),
)

FIGURE_SCHEMA = ("measure string, practice string, quarter date, numerator double, denominator double, "
                 "value double, denominator_decimals int, value_decimals int")


def figures_frame(spark: SparkSession, figures: Sequence[PublishedFigure] = PUBLISHED_FIGURES) -> DataFrame:
    """Published figures as a table, for ``reconcile``."""
    import datetime as dt
    return spark.createDataFrame(
        [(f.measure, f.practice, dt.date.fromisoformat(f.quarter), float(f.numerator), float(f.denominator),
          float(f.value), f.denominator_decimals, f.value_decimals) for f in figures], FIGURE_SCHEMA)


def round_half_away(value: str, decimals: str):
    """Round a double half away from zero to a per-row number of decimals."""
    scale = F.pow(F.lit(10.0), F.col(decimals))
    return F.signum(value) * F.floor(F.abs(value) * scale + 0.5) / scale


def reconcile(quarters: DataFrame, figures: DataFrame) -> DataFrame:
    """Compare computed quarter values with published figures at each figure's precision."""
    c = quarters.select("measure", "practice", "quarter", F.col("numerator").alias("c_num"),
                        F.col("denominator").alias("c_den"), F.col("calc_value").alias("c_val"),
                        F.lit(True).alias("_found"))
    j = figures.join(c, ["measure", "practice", "quarter"], "left")
    found = F.coalesce("_found", F.lit(False))
    num_ok = found & F.coalesce(F.col("c_num") == F.col("numerator"), F.lit(False))
    den_ok = found & F.coalesce(round_half_away("c_den", "denominator_decimals")
                                == round_half_away("denominator", "denominator_decimals"), F.lit(False))
    val_ok = found & F.coalesce(round_half_away("c_val", "value_decimals")
                                == round_half_away("value", "value_decimals"), F.lit(False))
    return j.select("measure", "practice", "quarter", F.col("c_num").alias("numerator"),
                    F.col("c_den").alias("denominator"), F.col("c_val").alias("calc_value"),
                    num_ok.alias("numerator_ok"), den_ok.alias("denominator_ok"), val_ok.alias("value_ok"),
                    (num_ok & den_ok & val_ok).alias("ok"))


def reconcile_measures(spark: SparkSession, tables_dir: str, figures: DataFrame | None = None) -> DataFrame:
    """Quarter totals compared with published figures at each figure's precision."""
    figs = figures if figures is not None else figures_frame(spark)
    return reconcile(measure_quarter_totals(spark, tables_dir), figs)


def measure_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deciles of each measure across practices per month."""
    return ms.deciles(calculate_measures(spark, tables_dir))


def practice_measure_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each practice's percentile within its measure and month."""
    return ms.percentiles(calculate_measures(spark, tables_dir))


def measure_outliers(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    """Practice values at least ``k`` standard deviations from the month's mean."""
    return ms.outliers(calculate_measures(spark, tables_dir), k)


def quarter_measure_change_alerts(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    """Quarters whose value moved more than ``threshold`` points from the one before."""
    return ms.change_alerts(measure_quarter_totals(spark, tables_dir), threshold).select(
        "measure", "practice", "quarter", "calc_value", "previous_value", "change")


def export_measure_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures as nested records: one per measure and practice with its dated series."""
    return ms.nested_series(calculate_measures(spark, tables_dir))


def export_results(spark: SparkSession, tables_dir: str, dest: str) -> None:
    """Write measures as JSON (one object per measure and practice) and each spending series as CSV."""
    write_json_lines(export_measure_series(spark, tables_dir), f"{dest}/measures")
    series = checked_series(spark, tables_dir).cache()
    for name in CHECKED_SERIES:
        one = series.filter(F.col("series") == name).drop("series")
        write_csv_with_header(one.coalesce(1).sortWithinPartitions("month"), f"{dest}/spending/{name}")
    series.unpersist()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the default definitions.

def _prefix_cond(prefixes) -> str:
    return "(" + " OR ".join(f"bnf_code LIKE '{p}%'" for p in prefixes) + ")"


def _measure_select(m: ms.Measure) -> str:
    num = f"CAST(sum(CASE WHEN {_prefix_cond(m.numerator_prefixes)} THEN items ELSE 0 END) AS DOUBLE)"
    if m.denominator_scheme is None:
        den = f"CAST(sum(CASE WHEN {_prefix_cond(m.denominator_prefixes)} THEN items ELSE 0 END) AS DOUBLE)"
        return f"SELECT '{m.id}' AS measure, practice, month, {num} AS numerator, {den} AS denominator " \
               f"FROM fact GROUP BY practice, month"
    return (f"SELECT '{m.id}' AS measure, f.practice, f.month, f.numerator, w.weighted AS denominator "
            f"FROM (SELECT practice, month, {num} AS numerator FROM fact GROUP BY practice, month) f "
            f"LEFT JOIN weighted w ON w.practice = f.practice AND w.month = f.month "
            f"AND w.scheme = '{m.denominator_scheme}'")


MEASURE_VALUES_CTE = WEIGHTED_LIST_SIZE_CTE + """,
measure_rows AS (
""" + "\n  UNION ALL\n".join(_measure_select(m) for m in ms.DEFAULT_MEASURES) + """),
mvalues AS (
  SELECT measure, practice, month, numerator, denominator,
         CASE WHEN denominator <> 0 THEN 100.0 * numerator / denominator END AS calc_value
  FROM measure_rows)"""

CALCULATE_MEASURES_SQL = with_fact("SELECT * FROM mvalues", MEASURE_VALUES_CTE)

MEASURE_BY_PRACTICE_SQL = with_fact("""
SELECT month, numerator, denominator, calc_value FROM mvalues
WHERE measure = 'm_0201_of_02' AND practice = 'Z10000' ORDER BY month""", MEASURE_VALUES_CTE)

QUARTERS_CTE = """quarters AS (
  SELECT measure, practice, CAST(date_trunc('quarter', month) AS DATE) AS quarter,
         sum(numerator) AS numerator, sum(denominator) AS denominator,
         CASE WHEN sum(denominator) <> 0 THEN 100.0 * sum(numerator) / sum(denominator) END AS calc_value,
         count(*) AS n_months
  FROM mvalues GROUP BY 1, 2, 3)"""

MEASURE_QUARTER_TOTALS_SQL = with_fact("SELECT * FROM quarters", MEASURE_VALUES_CTE, QUARTERS_CTE)

MEASURE_PER_WEIGHTED_LIST_SQL = with_fact("""
SELECT w.practice, w.month, coalesce(f.n, 0.0) AS numerator, w.weighted AS denominator,
       CASE WHEN w.weighted <> 0 THEN 100.0 * coalesce(f.n, 0.0) / w.weighted END AS calc_value
FROM weighted w
LEFT JOIN (SELECT practice, month, CAST(sum(items) AS DOUBLE) AS n FROM fact
           WHERE bnf_code LIKE '05%' GROUP BY 1, 2) f ON f.practice = w.practice AND f.month = w.month
WHERE w.scheme = 'star_pu_antibacterial_2013'""", WEIGHTED_LIST_SIZE_CTE)

MEASURE_ALL_ORGS_SQL = with_fact("""
SELECT measure, month, sum(numerator) AS numerator, sum(denominator) AS denominator,
       CASE WHEN sum(denominator) <> 0 THEN 100.0 * sum(numerator) / sum(denominator) END AS calc_value
FROM mvalues GROUP BY 1, 2""", MEASURE_VALUES_CTE)

MEASURE_BY_CCG_SQL = with_fact("""
SELECT v.measure, g.pct, v.month, sum(v.numerator) AS numerator, sum(v.denominator) AS denominator,
       CASE WHEN sum(v.denominator) <> 0 THEN 100.0 * sum(v.numerator) / sum(v.denominator) END AS calc_value,
       count(*) AS n_practices
FROM mvalues v JOIN (
  SELECT practice, month, pct FROM (
    SELECT practice, month, pct,
           row_number() OVER (PARTITION BY practice, month ORDER BY count(*) DESC, pct) AS rn
    FROM fact GROUP BY practice, month, pct) WHERE rn = 1) g
  ON g.practice = v.practice AND g.month = v.month
GROUP BY v.measure, g.pct, v.month""", MEASURE_VALUES_CTE)

MEASURE_FRESHNESS_SQL = with_fact("""
SELECT d.measure, l.last_month, (SELECT l FROM last) AS expected,
       coalesce(l.last_month = (SELECT l FROM last), false) AS ok
FROM (VALUES """ + ", ".join(f"('{m.id}')" for m in ms.DEFAULT_MEASURES) + """) d(measure)
LEFT JOIN (SELECT measure, max(month) AS last_month FROM mvalues GROUP BY 1) l USING (measure)""",
                                  MEASURE_VALUES_CTE, LAST_MONTH_CTE)

def _round_sql(x: str, d: str) -> str:
    return f"(sign({x}) * floor(abs({x}) * pow(10, {d}) + 0.5) / pow(10, {d}))"


_DEN_OK = f"coalesce({_round_sql('q.denominator', 'f.dd')} = {_round_sql('f.denominator', 'f.dd')}, false)"
_VAL_OK = f"coalesce({_round_sql('q.calc_value', 'f.vd')} = {_round_sql('f.value', 'f.vd')}, false)"

RECONCILE_MEASURES_SQL = with_fact(f"""
SELECT f.measure, f.practice, f.quarter, q.numerator, q.denominator, q.calc_value,
       coalesce(q.numerator = f.numerator, false) AS numerator_ok,
       {_DEN_OK} AS denominator_ok, {_VAL_OK} AS value_ok,
       coalesce(q.numerator = f.numerator, false) AND {_DEN_OK} AND {_VAL_OK} AS ok
FROM (VALUES """ + ", ".join(
    f"('{f.measure}', '{f.practice}', DATE '{f.quarter}', {float(f.numerator)}, {float(f.denominator)}, "
    f"{float(f.value)}, {f.denominator_decimals}, {f.value_decimals})" for f in PUBLISHED_FIGURES) + """
) f(measure, practice, quarter, numerator, denominator, value, dd, vd)
LEFT JOIN quarters q ON q.measure = f.measure AND q.practice = f.practice AND q.quarter = f.quarter""",
                                   MEASURE_VALUES_CTE, QUARTERS_CTE)

MEASURE_DECILES_SQL = with_fact("""
SELECT measure, month, CAST(unnest(ps) AS INTEGER) AS percentile, unnest(vals) AS value
FROM (SELECT measure, month, [10, 20, 30, 40, 50, 60, 70, 80, 90] AS ps,
             quantile_cont(calc_value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS vals
      FROM mvalues WHERE calc_value IS NOT NULL GROUP BY measure, month)""", MEASURE_VALUES_CTE)

PRACTICE_MEASURE_PERCENTILES_SQL = with_fact("""
SELECT measure, practice, month, calc_value,
       100.0 * percent_rank() OVER (PARTITION BY measure, month ORDER BY calc_value) AS percentile
FROM mvalues WHERE calc_value IS NOT NULL""", MEASURE_VALUES_CTE)

MEASURE_OUTLIERS_SQL = with_fact("""
SELECT measure, month, practice, calc_value, z FROM (
  SELECT *, (calc_value - avg(calc_value) OVER w) / stddev_pop(calc_value) OVER w AS z,
         stddev_pop(calc_value) OVER w AS sd
  FROM mvalues WHERE calc_value IS NOT NULL
  WINDOW w AS (PARTITION BY measure, month))
WHERE sd > 0 AND abs(z) >= 3""", MEASURE_VALUES_CTE)

QUARTER_MEASURE_CHANGE_ALERTS_SQL = with_fact("""
SELECT c.measure, c.practice, c.quarter, c.calc_value, p.calc_value AS previous_value,
       c.calc_value - p.calc_value AS change
FROM quarters c JOIN quarters p
  ON p.measure = c.measure AND p.practice = c.practice AND p.quarter = c.quarter - INTERVAL 3 MONTH
WHERE c.calc_value IS NOT NULL AND p.calc_value IS NOT NULL AND abs(c.calc_value - p.calc_value) > 10""",
                                              MEASURE_VALUES_CTE, QUARTERS_CTE)

EXPORT_MEASURE_SERIES_SQL = with_fact("""
SELECT measure, practice,
       list({'date': strftime(month, '%Y-%m-%d'), 'numerator': numerator, 'denominator': denominator}
            ORDER BY month) AS data
FROM mvalues GROUP BY 1, 2""", MEASURE_VALUES_CTE)
