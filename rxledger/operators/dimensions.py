"""Dimension tables: practices, groups, postcodes, dispensing, list sizes and drug lookups.

Every "pick one row per key" step is an aggregate (``min_by`` over an ordering
struct) rather than a window, so partial aggregation runs before the shuffle and
a key with very many rows costs no more than any other.  Joins to small
reference tables leave the strategy to Spark: the planner broadcasts a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and AQE
re-plans on runtime sizes, falling back to a sort-merge join beyond that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.codes import clean_code, clean_postcode
from rxledger.functions.html import strip_ws

PRACTICE_COLUMNS = ("name", "address1", "address2", "town", "postcode", "ccg", "setting", "status",
                    "open_date", "close_date")

#: Age bands and genders of the quarterly list-size columns, in column order.
BANDS = ("0_4", "5_14", "15_24", "25_34", "35_44", "45_54", "55_64", "65_74", "75_plus")
GENDERS = ("male", "female")


def _latest_first(snapshot: str = "snapshot") -> Column:
    """A sort key putting the latest snapshot first (days before a far date)."""
    return F.datediff(F.lit("9999-12-31").cast("date"), F.col(snapshot))


def pick_practice_row(rows: DataFrame, rank: Column | None = None) -> DataFrame:
    """One row per cleaned code: the latest snapshot, ties to the least (name, postcode, address1).

    ``rank`` orders sources before snapshots (lower wins) when given.
    """
    keyed = rows.withColumn("code", clean_code("code"))
    parts = ([rank.alias("r")] if rank is not None else []) + [
        _latest_first().alias("age"), F.col("name"), F.col("postcode"), F.col("address1")]
    payload = F.struct(*[c for c in rows.columns if c != "code"])
    return keyed.groupBy("code").agg(F.min_by(payload, F.struct(*parts)).alias("p")).select("code", "p.*")


def practice_table(records: DataFrame) -> DataFrame:
    """The current practice table: newest register row per code."""
    register = records.filter(F.col("source") == "register")
    picked = pick_practice_row(register)
    return picked.select("code", *PRACTICE_COLUMNS, "snapshot")


def merge_practices(current: DataFrame, snapshot_rows: DataFrame) -> DataFrame:
    """Merge a register snapshot into the practice table: new codes inserted, known ones updated.

    The incoming rows win when their snapshot is newer; practices missing from
    the snapshot keep their last values.
    """
    incoming = snapshot_rows.select("code", *PRACTICE_COLUMNS, "snapshot")
    return pick_practice_row(current.select("code", *PRACTICE_COLUMNS, "snapshot").unionByName(incoming)) \
        .select("code", *PRACTICE_COLUMNS, "snapshot")


def practice_addresses(records: DataFrame) -> DataFrame:
    """One address per code ever seen: the register where it appears, else the address files."""
    rank = F.when(F.col("source") == "register", 0).otherwise(1)
    picked = pick_practice_row(records, rank)
    return picked.select("code", "source", "snapshot", "name", "address1", "town", "postcode")


def ccg_details(practices: DataFrame, ccgs: DataFrame) -> DataFrame:
    """Each practice with its group's name, region and dates (nulls when unmatched)."""
    groups = ccgs.select(clean_code("code").alias("_k"), F.col("name").alias("ccg_name"), "region",
                         F.col("open_date").alias("ccg_open_date"), F.col("close_date").alias("ccg_close_date"))
    groups = groups.groupBy("_k").agg(F.min_by(F.struct("ccg_name", "region", "ccg_open_date", "ccg_close_date"),
                                               F.col("ccg_name")).alias("g")).select("_k", "g.*")
    return practices.withColumn("_k", clean_code("ccg")).join(groups, "_k", "left").select(
        "code", "ccg", "ccg_name", "region", "ccg_open_date", "ccg_close_date")


def geocode(practices: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Coordinates of each practice by normalised postcode (nulls when unmatched)."""
    directory = postcodes.select(clean_postcode("postcode").alias("postcode"), "lat", "lon") \
        .groupBy("postcode").agg(F.min_by(F.struct("lat", "lon"), F.col("lat").isNull()).alias("c")) \
        .select("postcode", "c.lat", "c.lon")
    return practices.select("code", clean_postcode("postcode").alias("postcode")) \
        .join(directory, "postcode", "left").select("code", "postcode", "lat", "lon")


def dispensing_flags(practices: DataFrame, dispensing: DataFrame) -> DataFrame:
    """Flag practices whose normalised postcode is on the latest dispensing list.

    The list has no practice codes, so rows match on postcode; only the greatest
    period counts, and names are not compared.
    """
    latest = dispensing.agg(F.max("period")).scalar()
    listed = (dispensing.filter(F.col("period") == latest)
              .groupBy(clean_postcode("postcode").alias("_pc"))
              .agg(F.max("gp_count").alias("gp_count"), F.lit(True).alias("_listed")))
    return (practices.withColumn("_pc", clean_postcode("postcode")).join(listed, "_pc", "left")
            .select("code", F.coalesce("_listed", F.lit(False)).alias("dispensing"),
                    F.col("gp_count").cast("int").alias("gp_count")))


def list_sizes_long(list_sizes: DataFrame) -> DataFrame:
    """Quarterly list sizes as monthly long-form counts per band and gender.

    Rows of one practice and period are merged first (greatest non-null count per
    column), then unpivoted and spread over the quarter's three months.
    """
    count_cols = [f"{g}_{b}" for b in BANDS for g in GENDERS]
    merged = list_sizes.groupBy(clean_code("practice").alias("practice"), "period").agg(
        *[F.max(c).alias(c) for c in count_cols])
    quarter_end = F.to_date("period", "yyyy_MM")
    stacked = merged.select(
        "practice", "period", quarter_end.alias("_end"),
        F.explode(F.array(*[F.struct(F.lit(b).alias("band"), F.lit(g).alias("gender"),
                                     F.col(f"{g}_{b}").alias("patients"))
                            for b in BANDS for g in GENDERS])).alias("s"))
    months = stacked.select(
        "practice", "_end", "s.band", "s.gender", "s.patients",
        F.explode(F.sequence(F.add_months("_end", -2), F.col("_end"), F.expr("interval 1 month"))).alias("month"))
    # A month claimed by two periods takes the later period's value (ordered by the
    # quarter's end date, a fixed-width key, so the aggregate stays hash-based).
    return months.groupBy("practice", "month", "band", "gender").agg(
        F.max_by("patients", "_end").alias("patients")) \
        .select("practice", "month", "band", "gender", F.col("patients").cast("bigint").alias("patients"))


def weighted_sizes(long_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Weighted list size per practice, month and scheme: patients times band-gender weight.

    The weights table is a fixed grid (schemes x bands x genders) joined on band
    and gender, so each practice-month meets every scheme; null counts are 0.
    """
    w = weights.select("scheme", "band", "gender", "weight").distinct()
    counts = long_sizes.withColumn("patients", F.coalesce("patients", F.lit(0)))
    totals = counts.groupBy("practice", "month").agg(F.sum("patients").cast("bigint").alias("patients"))
    weighted = counts.join(w, ["band", "gender"]).groupBy("practice", "month", "scheme").agg(
        F.sum(F.col("patients") * F.col("weight")).cast("double").alias("weighted"))
    return weighted.join(totals, ["practice", "month"]).select(
        "practice", "month", "scheme", "patients", "weighted")


def adq_values(adqs: DataFrame) -> DataFrame:
    """One usable ADQ per presentation: the greatest non-null value, null when zero."""
    return adqs.groupBy("presentation_code").agg(F.max("adq_value").alias("adq_value")) \
        .withColumn("adq_value", F.when(F.col("adq_value") != 0, F.col("adq_value")))


def with_adq(fact: DataFrame, adqs: DataFrame) -> DataFrame:
    """Fact lines with ``adq_quantity`` = quantity / ADQ (null without a usable ADQ)."""
    v = adq_values(adqs).withColumnRenamed("presentation_code", "bnf_code")
    return fact.join(v, "bnf_code", "left").withColumn(
        "adq_quantity", F.try_divide(F.col("quantity").cast("double"), F.col("adq_value")))


def decode_codes(fact: DataFrame, bnf: DataFrame) -> DataFrame:
    """Fact lines with the seven level names of their presentation code (nulls when unknown)."""
    names = bnf.select(F.col("presentation_code").alias("bnf_code"), "chapter", "section", "para", "subpara",
                       "chemical", "product", "presentation")
    return fact.join(names, "bnf_code", "left")


def current_chemical_names(chem_names: DataFrame) -> DataFrame:
    """The name of each chemical in its latest file (smallest name when that file holds several)."""
    rows = chem_names.select(strip_ws(F.col("chemical_code")).alias("chemical_code"),
                             strip_ws(F.col("name")).alias("name"), "period")
    per_period = rows.groupBy("chemical_code", "period").agg(F.min("name").alias("name"))
    return per_period.groupBy("chemical_code").agg(
        F.max_by(F.struct("name", "period"), "period").alias("c")).select("chemical_code", "c.name", "c.period")


def attach_chemical_names(fact: DataFrame, chem_names: DataFrame) -> DataFrame:
    """Fact lines with the current name of their chemical (first nine characters of the code).

    The names table has one row per chemical, so the join never changes the line count.
    """
    names = current_chemical_names(chem_names).select(
        F.col("chemical_code").alias("_chem"), F.col("name").alias("chemical_name"))
    return fact.withColumn("_chem", F.substring("bnf_code", 1, 9)).join(names, "_chem", "left").drop("_chem")


def require_columns(df: DataFrame, required, what: str) -> DataFrame:
    """Fail the job when a row lacks a required column; the check runs inside the plan."""
    checked = []
    for c in df.columns:
        col = F.col(c)
        if c in required:
            col = F.when(col.isNull(), F.raise_error(F.lit(f"{what}: required column {c} is null"))) \
                   .otherwise(col).alias(c)
        checked.append(col)
    return df.select(*checked)
