"""Dimension jobs: the practice table and everything attached to practices and drugs.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; writers persist
the tables (a new version folder per run for the practice table, since plain
Parquet has no MERGE).  Enrichment joins never change the row count of the
table they enrich: the looked-up side is made unique on its key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.codes import code_level, is_generic
from rxledger.functions.money import money_sum, ratio
from rxledger.operators import dimensions as dim
from rxledger.operators.fact import fact_lines
from rxledger.plans.reference import GENERIC_RE, with_fact
from rxledger.sources.schemas import BNF_COLUMNS, BNF_REQUIRED
from rxledger.sources.sinks import replace_table
from rxledger.sources.tables import read_table


def _practices(spark, tables_dir) -> DataFrame:
    return dim.practice_table(read_table(spark, tables_dir, "practice_records"))


def upsert_practices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The practice table: each code's newest register row."""
    return _practices(spark, tables_dir)


def write_practice_version(practices: DataFrame, root: str, version: str) -> str:
    """Write a new version of the practice table under ``root`` and return its folder."""
    path = f"{root.rstrip('/')}/practices/version={version}"
    replace_table(practices, path)
    return path


def practice_address_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One address for every practice ever seen, register first, address files for the rest."""
    return dim.practice_addresses(read_table(spark, tables_dir, "practice_records"))


def attach_ccg_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current practice with its group's name, region and dates."""
    return dim.ccg_details(_practices(spark, tables_dir), read_table(spark, tables_dir, "ccgs"))


def geocode_practices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current practice's coordinates, looked up by normalised postcode."""
    return dim.geocode(_practices(spark, tables_dir), read_table(spark, tables_dir, "postcodes"))


def dispensing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current practice flagged when its postcode is on the latest dispensing list."""
    return dim.dispensing_flags(_practices(spark, tables_dir), read_table(spark, tables_dir, "dispensing"))


def practices_with_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The practice table with coordinates and the dispensing flag written onto it."""
    p = _practices(spark, tables_dir)
    geo = dim.geocode(p, read_table(spark, tables_dir, "postcodes")).select("code", "lat", "lon")
    disp = dim.dispensing_flags(p, read_table(spark, tables_dir, "dispensing"))
    return p.join(geo, "code", "left").join(disp, "code", "left")


def list_sizes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly list sizes spread over their months, one row per band and gender."""
    return dim.list_sizes_long(read_table(spark, tables_dir, "list_sizes"))


def weighted_list_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted list sizes, the denominators of per-patient measures."""
    return dim.weighted_sizes(list_sizes_by_month(spark, tables_dir),
                              read_table(spark, tables_dir, "star_weights"))


def decode_prescribing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact line with the names of its seven BNF levels (nulls when unknown)."""
    fact = fact_lines(read_table(spark, tables_dir, "rx_lines")).select("file_path", "line_no", "bnf_code")
    return dim.decode_codes(fact, read_table(spark, tables_dir, "bnf_codes")).select(
        "file_path", "line_no", "bnf_code", "chapter", "section", "para", "subpara", "chemical", "product",
        "presentation")


def attach_adq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact line's quantity in average daily quantities (null without an ADQ)."""
    fact = fact_lines(read_table(spark, tables_dir, "rx_lines")).select(
        "file_path", "line_no", "bnf_code", "quantity")
    return dim.with_adq(fact, read_table(spark, tables_dir, "adqs")).select(
        "file_path", "line_no", "bnf_code", "quantity", "adq_quantity")


def adq_usage_by_ccg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ADQs prescribed per group, section and month, with lines lacking an ADQ counted."""
    fact = fact_lines(read_table(spark, tables_dir, "rx_lines")).select(
        "pct", "month", "bnf_code", "quantity")
    lines = dim.with_adq(fact, read_table(spark, tables_dir, "adqs"))
    return lines.groupBy("pct", code_level("bnf_code", "section").alias("section"), "month").agg(
        F.sum("adq_quantity").alias("adq_total"),
        F.count("adq_quantity").alias("n_with_adq"),
        F.count_if(F.col("adq_quantity").isNull()).alias("n_without_adq"))


def import_chemical_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current name of every chemical; written by replacing the chemical table wholly."""
    return dim.current_chemical_names(read_table(spark, tables_dir, "chem_names"))


def refresh_bnf_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest drug dictionary, checked for its required columns (the job fails otherwise)."""
    bnf = read_table(spark, tables_dir, "bnf_codes").select(*BNF_COLUMNS)
    return dim.require_columns(bnf, BNF_REQUIRED, "drug dictionary")


def replace_bnf_table(new_dictionary: DataFrame, path: str) -> None:
    """Validate, then replace the dictionary table wholly; a failed check leaves the old one.

    An overwrite removes the old files before its job runs, so the required
    columns are checked first (one pass that stops at the first bad row).
    """
    new = new_dictionary.select(*BNF_COLUMNS)
    missing = None
    for c in BNF_REQUIRED:
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    bad = new.filter(missing).limit(1).collect()
    if bad:
        absent = [c for c in BNF_REQUIRED if bad[0][c] is None]
        raise ValueError(f"drug dictionary: required column {absent[0]} is null; the table is unchanged")
    replace_table(new, path)


def load_bnf_latest(spark: SparkSession, landing_root: str, dest: str, pattern: str = r"bnf_codes") -> str:
    """Replace the dictionary table with the most recently landed dictionary file.

    The landing folder is listed (no contents read), the newest matching file
    by modification time is read with the fixed dictionary schema, checked for its
    required columns and written over the table.  Returns the file loaded.
    """
    from rxledger.sources.csv_files import scan_bnf_csv, scan_landing_zone
    listing = scan_landing_zone(spark, landing_root, pattern)
    newest = listing.agg(F.max_by("path", F.struct("modified_at", "path")).alias("p")).first()["p"]
    if newest is None:
        raise FileNotFoundError(f"no dictionary file matching {pattern!r} under {landing_root}")
    replace_bnf_table(scan_bnf_csv(spark, newest), dest)
    return newest


def bnf_code_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prescribed code split into levels, flagged generic and checked against the dictionary."""
    codes = fact_lines(read_table(spark, tables_dir, "rx_lines")).groupBy("bnf_code").agg(
        F.count("*").alias("n_lines"))
    known = read_table(spark, tables_dir, "bnf_codes").select(
        F.col("presentation_code").alias("bnf_code"), F.lit(True).alias("_known")).distinct()
    return codes.join(known, "bnf_code", "left").select(
        "bnf_code", code_level("bnf_code", "section").alias("section"),
        code_level("bnf_code", "chemical").alias("chemical"),
        code_level("bnf_code", "product").alias("product"),
        is_generic("bnf_code").alias("generic"),
        F.coalesce("_known", F.lit(False)).alias("in_dictionary"), "n_lines")


def orphan_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prescribed codes missing from the dictionary and the prescribing they carry.

    The fact lines are summed per code first; only that small table meets the
    dictionary in the anti join.
    """
    per_code = fact_lines(read_table(spark, tables_dir, "rx_lines")).groupBy("bnf_code").agg(
        F.count("*").alias("n_lines"), F.sum("items").cast("bigint").alias("items"),
        money_sum("actual_cost").alias("actual_cost"), F.min("month").alias("first_month"),
        F.max("month").alias("last_month"))
    known = read_table(spark, tables_dir, "bnf_codes").select(F.col("presentation_code").alias("bnf_code"))
    return per_code.join(known, "bnf_code", "left_anti")


def practice_openings_closings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Practices opening and closing per month, from the current practice table."""
    p = _practices(spark, tables_dir)
    events = p.select(F.explode(F.array(
        F.struct(F.trunc("open_date", "month").alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c")),
        F.struct(F.trunc("close_date", "month").alias("month"), F.lit(0).alias("o"), F.lit(1).alias("c")),
    )).alias("e")).select("e.*").filter(F.col("month").isNotNull())
    return events.groupBy("month").agg(F.sum("o").cast("bigint").alias("opened"),
                                       F.sum("c").cast("bigint").alias("closed"))


def list_size_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered patients per group and month, by current membership (null when unknown)."""
    sizes = list_sizes_by_month(spark, tables_dir)
    per_practice = sizes.groupBy("practice", "month").agg(
        F.sum(F.coalesce("patients", F.lit(0))).alias("patients"))
    groups = _practices(spark, tables_dir).select(F.col("code").alias("practice"), "ccg")
    return per_practice.join(groups, "practice", "left").groupBy("ccg", "month").agg(
        F.sum("patients").cast("bigint").alias("patients"),
        F.count_distinct("practice").alias("n_practices"))


def dispensing_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of national cost written by dispensing practices (current status)."""
    per_practice = fact_lines(read_table(spark, tables_dir, "rx_lines")).groupBy("practice", "month").agg(
        F.sum("actual_cost").alias("cost"))
    flags = dispensing_status(spark, tables_dir).select(F.col("code").alias("practice"), "dispensing")
    j = per_practice.join(flags, "practice", "left")
    out = j.groupBy("month").agg(
        F.coalesce(money_sum(F.when(F.col("dispensing"), F.col("cost"))),
                   F.lit(0).cast("decimal(18,2)")).alias("dispensing_cost"),
        money_sum("cost").alias("total_cost"))
    return out.withColumn("share", ratio(F.col("dispensing_cost"), F.col("total_cost"), 100.0))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PRACTICES_CTE = """
practices AS (
  SELECT upper(trim(code)) AS code, name, address1, address2, town, postcode, ccg, setting, status,
         open_date, close_date, snapshot
  FROM (SELECT *, row_number() OVER (PARTITION BY upper(trim(code))
                   ORDER BY snapshot DESC, name ASC NULLS FIRST, postcode ASC NULLS FIRST,
                            address1 ASC NULLS FIRST) AS rn
        FROM practice_records WHERE source = 'register') WHERE rn = 1)"""

UPSERT_PRACTICES_SQL = f"WITH {PRACTICES_CTE} SELECT * FROM practices"

PRACTICE_ADDRESS_FALLBACK_SQL = """
SELECT upper(trim(code)) AS code, source, snapshot, name, address1, town, postcode
FROM (SELECT *, row_number() OVER (PARTITION BY upper(trim(code))
                 ORDER BY CASE WHEN source = 'register' THEN 0 ELSE 1 END, snapshot DESC,
                          name ASC NULLS FIRST, postcode ASC NULLS FIRST, address1 ASC NULLS FIRST) AS rn
      FROM practice_records) WHERE rn = 1"""

ATTACH_CCG_DETAILS_SQL = f"""WITH {PRACTICES_CTE}
SELECT p.code, p.ccg, c.name AS ccg_name, c.region, c.open_date AS ccg_open_date,
       c.close_date AS ccg_close_date
FROM practices p LEFT JOIN ccgs c ON upper(trim(c.code)) = upper(trim(p.ccg))"""

GEOCODE_PRACTICES_SQL = f"""WITH {PRACTICES_CTE}
SELECT p.code, regexp_replace(upper(p.postcode), '\\s', '', 'g') AS postcode, d.lat, d.lon
FROM practices p LEFT JOIN postcodes d
  ON regexp_replace(upper(d.postcode), '\\s', '', 'g') = regexp_replace(upper(p.postcode), '\\s', '', 'g')"""

DISPENSING_STATUS_SQL = f"""WITH {PRACTICES_CTE},
listed AS (
  SELECT regexp_replace(upper(postcode), '\\s', '', 'g') AS pc, max(gp_count) AS gp_count
  FROM dispensing WHERE period = (SELECT max(period) FROM dispensing) GROUP BY 1)
SELECT p.code, l.pc IS NOT NULL AS dispensing, CAST(l.gp_count AS INTEGER) AS gp_count
FROM practices p LEFT JOIN listed l ON l.pc = regexp_replace(upper(p.postcode), '\\s', '', 'g')"""

LIST_SIZES_MONTHLY_CTE = f"""
merged AS (
  SELECT upper(trim(practice)) AS practice, period,
         {", ".join(f"max({g}_{b}) AS {g}_{b}" for b in dim.BANDS for g in dim.GENDERS)}
  FROM list_sizes GROUP BY 1, 2),
stacked AS (
  SELECT practice, period, CAST(strptime(period, '%Y_%m') AS DATE) AS q_end,
         unnest([{", ".join(f"{{'band': '{b}', 'gender': '{g}', 'patients': {g}_{b}}}" for b in dim.BANDS for g in dim.GENDERS)}]) AS s
  FROM merged),
spread AS (
  SELECT practice, period, s.band AS band, s.gender AS gender, s.patients AS patients,
         CAST(unnest(generate_series(q_end - INTERVAL 2 MONTH, CAST(q_end AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM stacked),
monthly AS (
  SELECT practice, month, band, gender, CAST(arg_max(patients, period) AS BIGINT) AS patients
  FROM spread GROUP BY 1, 2, 3, 4)"""

LIST_SIZES_BY_MONTH_SQL = f"WITH {LIST_SIZES_MONTHLY_CTE} SELECT * FROM monthly"

WEIGHTED_LIST_SIZE_CTE = LIST_SIZES_MONTHLY_CTE + """,
weights AS (SELECT DISTINCT scheme, band, gender, weight FROM star_weights),
weighted AS (
  SELECT m.practice, m.month, w.scheme,
         CAST(sum(coalesce(m.patients, 0)) AS BIGINT) AS patients,
         CAST(sum(coalesce(m.patients, 0) * w.weight) AS DOUBLE) AS weighted
  FROM monthly m JOIN weights w ON w.band = m.band AND w.gender = m.gender
  GROUP BY 1, 2, 3)"""

WEIGHTED_LIST_SIZE_SQL = f"WITH {WEIGHTED_LIST_SIZE_CTE} SELECT * FROM weighted"

DECODE_PRESCRIBING_CODES_SQL = with_fact("""
SELECT f.file_path, f.line_no, f.bnf_code, b.chapter, b.section, b.para, b.subpara, b.chemical,
       b.product, b.presentation
FROM fact f LEFT JOIN bnf_codes b ON b.presentation_code = f.bnf_code""")

ADQ_CTE = """adq AS (
  SELECT presentation_code, CASE WHEN max(adq_value) <> 0 THEN max(adq_value) END AS adq_value
  FROM adqs GROUP BY 1)"""

ATTACH_ADQ_SQL = with_fact("""
SELECT f.file_path, f.line_no, f.bnf_code, f.quantity, CAST(f.quantity AS DOUBLE) / a.adq_value AS adq_quantity
FROM fact f LEFT JOIN adq a ON a.presentation_code = f.bnf_code""", ADQ_CTE)

ADQ_USAGE_BY_CCG_SQL = with_fact("""
SELECT pct, substr(bnf_code, 1, 4) AS section, month, sum(q) AS adq_total,
       count(q) AS n_with_adq, count(*) - count(q) AS n_without_adq
FROM (SELECT f.*, CAST(f.quantity AS DOUBLE) / a.adq_value AS q
      FROM fact f LEFT JOIN adq a ON a.presentation_code = f.bnf_code)
GROUP BY 1, 2, 3""", ADQ_CTE)

IMPORT_CHEMICAL_NAMES_SQL = """
SELECT chemical_code, min(name) AS name, period
FROM (SELECT trim(chemical_code) AS chemical_code, trim(name) AS name, period,
             max(period) OVER (PARTITION BY trim(chemical_code)) AS last
      FROM chem_names)
WHERE period = last GROUP BY chemical_code, period"""

REFRESH_BNF_CODES_SQL = "SELECT " + ", ".join(BNF_COLUMNS) + " FROM bnf_codes"

BNF_CODE_LEVELS_SQL = with_fact(f"""
SELECT c.bnf_code, substr(c.bnf_code, 1, 4) AS section, substr(c.bnf_code, 1, 9) AS chemical,
       substr(c.bnf_code, 1, 11) AS product, regexp_matches(c.bnf_code, {GENERIC_RE}) AS generic,
       EXISTS (SELECT 1 FROM bnf_codes b WHERE b.presentation_code = c.bnf_code) AS in_dictionary,
       c.n_lines
FROM (SELECT bnf_code, count(*) AS n_lines FROM fact GROUP BY 1) c""")

ORPHAN_CODES_SQL = with_fact("""
SELECT bnf_code, count(*) AS n_lines, CAST(sum(items) AS BIGINT) AS items,
       CAST(sum(actual_cost) AS DECIMAL(18,2)) AS actual_cost, min(month) AS first_month,
       max(month) AS last_month
FROM fact WHERE bnf_code NOT IN (SELECT presentation_code FROM bnf_codes)
GROUP BY bnf_code""")

PRACTICE_OPENINGS_CLOSINGS_SQL = f"""WITH {PRACTICES_CTE}
SELECT month, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed
FROM (SELECT CAST(date_trunc('month', open_date) AS DATE) AS month, 1 AS o, 0 AS c FROM practices
      UNION ALL
      SELECT CAST(date_trunc('month', close_date) AS DATE), 0, 1 FROM practices)
WHERE month IS NOT NULL GROUP BY month"""

LIST_SIZE_TREND_SQL = f"""WITH {PRACTICES_CTE}, {LIST_SIZES_MONTHLY_CTE}
SELECT p.ccg, m.month, CAST(sum(coalesce(m.patients, 0)) AS BIGINT) AS patients,
       count(DISTINCT m.practice) AS n_practices
FROM monthly m LEFT JOIN practices p ON p.code = m.practice
GROUP BY 1, 2"""

DISPENSING_SPEND_SHARE_SQL = with_fact(f"""
SELECT month, CAST(coalesce(sum(CASE WHEN d.dispensing THEN actual_cost END), 0) AS DECIMAL(18,2)) AS dispensing_cost,
       CAST(sum(actual_cost) AS DECIMAL(18,2)) AS total_cost,
       CASE WHEN sum(actual_cost) <> 0 THEN 100.0 * CAST(coalesce(sum(CASE WHEN d.dispensing THEN actual_cost END), 0) AS DOUBLE)
                                             / CAST(sum(actual_cost) AS DOUBLE) END AS share
FROM fact f LEFT JOIN ({DISPENSING_STATUS_SQL.replace("WITH ", "WITH ", 1)}) d ON d.code = f.practice
GROUP BY month""")
