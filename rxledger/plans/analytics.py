"""Reporting jobs over the fact lines: grids, ratios, rankings, coverage, sketches, clusters, forecasts.

Every report first aggregates lines to the grain it reports (practice-month,
group-section-month, code-year ...) with map-side partial aggregation; windows
and rankings then run over those aggregates, whose groups are bounded by the
number of practices or codes, never by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxledger.functions.codes import code_level, is_generic
from rxledger.functions.money import MONEY, money_sum, ratio
from rxledger.operators import sketches
from rxledger.operators.fact import fact_lines, latest_month, month_value, valid_lines
from rxledger.operators.spending import WINDOW_MONTHS, in_window, month_spine
from rxledger.plans.dimensions import WEIGHTED_LIST_SIZE_CTE, weighted_list_size
from rxledger.plans.reference import GENERIC_RE, LAST_MONTH_CTE, with_fact
from rxledger.sources.sinks import stored_once
from rxledger.sources.tables import read_table


def _fact(spark, tables_dir, where=None) -> DataFrame:
    return fact_lines(read_table(spark, tables_dir, "rx_lines"), where=where)


def ccg_spending_by_section(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spending by group and section, with the number of prescribing practices."""
    per_practice = _fact(spark, tables_dir).groupBy(
        "pct", code_level("bnf_code", "section").alias("section"), "month", "practice").agg(
        F.sum("items").alias("items"), F.sum("actual_cost").alias("actual_cost"), F.sum("quantity").alias("quantity"))
    return per_practice.groupBy("pct", "section", "month").agg(
        F.sum("items").cast("bigint").alias("items"), money_sum("actual_cost").alias("actual_cost"),
        F.sum("quantity").cast("bigint").alias("quantity"), F.count("*").alias("n_practices"))


def discount_rate_by_ccg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly ratio of actual cost to net ingredient cost per group."""
    g = _fact(spark, tables_dir).groupBy("pct", "month").agg(
        money_sum("net_cost").alias("net_cost"), money_sum("actual_cost").alias("actual_cost"))
    return g.withColumn("ratio", ratio(F.col("actual_cost"), F.col("net_cost")))


def generic_share_by_practice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each practice's monthly items written as generics."""
    g = _fact(spark, tables_dir).groupBy("practice", "month").agg(
        F.sum(F.when(is_generic("bnf_code"), F.col("items")).otherwise(0)).cast("bigint").alias("generic_items"),
        F.sum("items").cast("bigint").alias("total_items"))
    return g.withColumn("share", ratio(F.col("generic_items"), F.col("total_items"), 100.0))


def price_per_unit_savings(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    """Practices paying more per unit than the cheapest tenth for the same presentation and month.

    The benchmark is an exact 10th percentile over practices per presentation: a
    group holds one value per practice, bounded by the number of practices.
    """
    rx = read_table(spark, tables_dir, "rx_lines")
    m = month_value(month, rx)
    per = fact_lines(rx, where=F.col("month") == m).groupBy("practice", "bnf_code").agg(
        F.sum("actual_cost").alias("cost"), F.sum("quantity").cast("bigint").alias("quantity")) \
        .filter(F.col("quantity") > 0).withColumn("ppu", F.col("cost").cast("double") / F.col("quantity"))
    bench = per.groupBy("bnf_code").agg(F.percentile("ppu", 0.1).alias("benchmark"))
    out = per.join(bench, "bnf_code").withColumn("saving", (F.col("ppu") - F.col("benchmark")) * F.col("quantity"))
    return out.filter(F.col("saving") > 0).select("practice", "bnf_code", "quantity", "ppu", "benchmark", "saving")


def spending_yoy_change(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    """Cost per group and chemical in a month against the same month a year before."""
    rx = read_table(spark, tables_dir, "rx_lines")
    m = month_value(month, rx)
    before = F.add_months(m, -12)
    lines = fact_lines(rx, where=(F.col("month") == m) | (F.col("month") == before))
    g = lines.groupBy("pct", code_level("bnf_code", "chemical").alias("chemical")).agg(
        money_sum(F.when(F.col("month") == m, F.col("actual_cost"))).alias("cost_now"),
        money_sum(F.when(F.col("month") == before, F.col("actual_cost"))).alias("cost_before"))
    zero = F.lit(0).cast(MONEY)
    g = g.select("pct", "chemical", F.coalesce("cost_now", zero).alias("cost_now"),
                 F.coalesce("cost_before", zero).alias("cost_before"))
    change = (F.col("cost_now") - F.col("cost_before")).cast(MONEY)
    return g.select("pct", "chemical", "cost_now", "cost_before", change.alias("change"),
                    ratio(change, F.col("cost_before"), 100.0).alias("pct_change"))


def practice_cost_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cost per registered and per ASTRO-PU weighted patient."""
    cost = _fact(spark, tables_dir).groupBy("practice", "month").agg(money_sum("actual_cost").alias("actual_cost"))
    sizes = weighted_list_size(spark, tables_dir).filter(F.col("scheme") == "astro_pu_cost_2013").select(
        "practice", "month", "patients", F.col("weighted").alias("astro_pu"))
    j = cost.join(sizes, ["practice", "month"])
    return j.select("practice", "month", "actual_cost", "patients", "astro_pu",
                    ratio(F.col("actual_cost"), F.col("patients")).alias("cost_per_patient"),
                    ratio(F.col("actual_cost"), F.col("astro_pu")).alias("cost_per_astro_pu"))


def top_practices_by_cost_per_patient(spark: SparkSession, tables_dir: str, month: str | None = None,
                                      k: int = 10) -> DataFrame:
    """The ``k`` practices with the highest cost per weighted patient in a month."""
    rows = practice_cost_per_patient(spark, tables_dir).filter(F.col("cost_per_astro_pu").isNotNull())
    m = F.to_date(F.lit(month)) if month else rows.agg(F.max("month")).scalar()
    top = rows.filter(F.col("month") == m).orderBy(F.desc("cost_per_astro_pu"), "practice").limit(k)
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("cost_per_astro_pu"), "practice")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "practice", "cost_per_astro_pu")


def top_presentations_by_cost(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` costliest presentations of each calendar year."""
    per = _fact(spark, tables_dir).groupBy(F.year("month").alias("year"), "bnf_code").agg(
        money_sum("actual_cost").alias("actual_cost"), F.sum("items").cast("bigint").alias("items"))
    w = Window.partitionBy("year").orderBy(F.desc("actual_cost"), "bnf_code")
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(F.col("year").cast("int").alias("year"), "rank", "bnf_code", "actual_cost", "items")


def month_coverage(spark: SparkSession, tables_dir: str, last_month: str | None = None) -> DataFrame:
    """Every group and the nation checked for prescribing in each window month since opening."""
    rx = read_table(spark, tables_dir, "rx_lines")
    last = month_value(last_month, rx)
    first = F.add_months(last, -(WINDOW_MONTHS - 1))
    # Distinct (group, month) pairs need no line de-duplication: copies share them.
    lines = valid_lines(rx).select("pct", "month").distinct()
    orgs = lines.select(F.col("pct").alias("org")).distinct().unionByName(
        spark.range(1).select(F.lit("*").alias("org")))
    in_win = lines.filter(in_window(last) & (F.col("month") <= last))
    seen = in_win.select(F.col("pct").alias("org"), "month").unionByName(
        in_win.select(F.lit("*").alias("org"), "month")).distinct() \
        .groupBy("org").agg(F.collect_set("month").alias("seen"))
    opened = read_table(spark, tables_dir, "ccgs").groupBy(F.upper(F.trim("code")).alias("org")).agg(
        F.min(F.trunc("open_date", "month")).alias("opened"))
    j = orgs.join(opened, "org", "left").join(seen, "org", "left")
    start = F.greatest(first, F.coalesce("opened", first))
    spine = month_spine(start, last)
    seen_arr = F.coalesce("seen", F.array().cast("array<date>"))
    missing = F.sort_array(F.array_except(spine, seen_arr))
    return j.select("org", F.size(seen_arr).cast("bigint").alias("n_months"),
                    F.size(spine).cast("bigint").alias("expected"), missing.alias("missing"),
                    (F.size(missing) == 0).alias("ok"))


def approx_distinct_practices_per_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct prescribing practices per presentation."""
    return sketches.distinct_practices(_fact(spark, tables_dir).select("bnf_code", "practice"))


def approx_cost_per_item_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of cost per item per chemical (sketch)."""
    return sketches.cost_per_item_quantiles(_fact(spark, tables_dir).select("bnf_code", "items", "actual_cost"))


def heavy_hitter_presentations(spark: SparkSession, tables_dir: str, share: float = 0.005,
                               error: float = 0.001) -> DataFrame:
    """Presentations holding more than ``share`` of all lines."""
    return sketches.heavy_hitters(_fact(spark, tables_dir).select("bnf_code"), share, error)


def chapter_shares(fact: DataFrame, chapters: list[str]) -> DataFrame:
    """Each practice's share of cost per drug chapter, one column per chapter."""
    per = fact.groupBy("practice", code_level("bnf_code", "chapter").alias("chapter")).agg(
        F.sum("actual_cost").cast("double").alias("cost"))
    wide = per.groupBy("practice").pivot("chapter", chapters).agg(F.sum("cost")).na.fill(0.0)
    total = sum((F.col(f"`{c}`") for c in chapters), F.lit(0.0))
    return wide.select("practice", *[F.coalesce(ratio(F.col(f"`{c}`"), total), F.lit(0.0)).alias(f"share_{c}")
                                     for c in chapters])


def practice_prescribing_clusters(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Group practices with similar prescribing mixes: k-means over their chapter cost shares.

    The lines are summed once, by practice and chapter.  The feature table has one row
    per practice; k-means runs distributed in Spark ML.  Returns practice, cluster, the practice's distance to its centre
    and its chapter shares.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    costs = stored_once(_fact(spark, tables_dir).groupBy("practice", code_level("bnf_code", "chapter").alias("bnf_code")).agg(
        F.sum("actual_cost").alias("actual_cost")), "chapter-costs")
    # Chapters are the two-character prefixes that lines carry, so no cost is left out.
    chapters = sorted(r.bnf_code for r in costs.select("bnf_code").distinct().collect())
    shares = chapter_shares(costs, chapters)
    cols = [f"share_{c}" for c in chapters]
    features = VectorAssembler(inputCols=cols, outputCol="features").transform(shares)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centres = model.clusterCenters()
    assigned = model.transform(features)
    centre_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    shares_arr = F.array(*[F.col(c) for c in cols])
    dist = F.sqrt(F.aggregate(F.arrays_zip(shares_arr.alias("x"), F.element_at(centre_col, F.col("cluster") + 1).alias("y")),
                              F.lit(0.0), lambda acc, z: acc + (z["x"] - z["y"]) * (z["x"] - z["y"])))
    return assigned.select("practice", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"),
                           *cols)


def spend_forecast(spark: SparkSession, tables_dir: str, horizon: int = 3) -> DataFrame:
    """Next months' cost per group from a least-squares trend over its monthly history.

    Per group: sums of t, y, t*y and t*t over all its months give the
    slope and intercept in one aggregation; each of the ``horizon`` next months
    is the trend's value there.  Groups with one month of history get a flat line.
    """
    rx = read_table(spark, tables_dir, "rx_lines")
    last = latest_month(rx)
    monthly = fact_lines(rx).groupBy("pct", "month").agg(
        F.sum("actual_cost").cast("double").alias("y"))
    t = F.months_between("month", last).cast("double")
    fit = monthly.withColumn("t", t).groupBy("pct").agg(
        F.count("*").alias("n"), F.avg("t").alias("mt"), F.avg("y").alias("my"),
        F.covar_pop("t", "y").alias("cty"), F.var_pop("t").alias("vt"))
    slope = F.coalesce(F.try_divide(F.col("cty"), F.when(F.col("vt") > 0, F.col("vt"))), F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mt"))
    ahead = fit.select("pct", "n", "slope", "intercept", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return ahead.select("pct", F.add_months(last, F.col("h")).alias("month"),
                        (F.col("intercept") + F.col("slope") * F.col("h")).alias("forecast_cost"),
                        F.col("n").alias("history_months"))


def explain_cost_changes(spark: SparkSession, tables_dir: str, last_month: str | None = None) -> DataFrame:
    """Why each group's spending on a section changed over a year: price, volume, or codes started and stopped.

    The twelve months to ``last_month`` are compared with the twelve before.  A code with a
    quantity in both years splits its change into price and volume; the rest is its other effect.
    """
    rx = read_table(spark, tables_dir, "rx_lines")
    last = month_value(last_month, rx)
    lines = fact_lines(rx, where=(F.col("month") <= last) & (F.col("month") > F.add_months(last, -24)))
    now = F.col("month") > F.add_months(last, -12)
    zero = F.lit(0).cast(MONEY)
    codes = lines.groupBy("pct", "bnf_code").agg(
        money_sum(F.when(now, F.col("actual_cost")).otherwise(zero)).alias("c1"),
        money_sum(F.when(~now, F.col("actual_cost")).otherwise(zero)).alias("c0"),
        F.sum(F.when(now, F.col("quantity")).otherwise(0)).cast("double").alias("q1"),
        F.sum(F.when(~now, F.col("quantity")).otherwise(0)).cast("double").alias("q0"))
    c0, c1, q0, q1 = F.col("c0").cast("double"), F.col("c1").cast("double"), F.col("q0"), F.col("q1")
    both = (q0 > 0) & (q1 > 0)
    return codes.groupBy("pct", code_level("bnf_code", "section").alias("section")).agg(
        money_sum("c1").alias("cost_now"), money_sum("c0").alias("cost_before"),
        F.sum(F.when(both, (c1 / q1 - c0 / q0) * q1).otherwise(0.0)).alias("price_effect"),
        F.sum(F.when(both, (q1 - q0) * c0 / q0).otherwise(0.0)).alias("volume_effect"),
        F.sum(F.when(both, 0.0).otherwise((F.col("c1") - F.col("c0")).cast("double"))).alias("other_effect"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CCG_SPENDING_BY_SECTION_SQL = with_fact("""
SELECT pct, substr(bnf_code, 1, 4) AS section, month, CAST(sum(items) AS BIGINT) AS items,
       CAST(sum(actual_cost) AS DECIMAL(18,2)) AS actual_cost, CAST(sum(quantity) AS BIGINT) AS quantity,
       count(DISTINCT practice) AS n_practices
FROM fact GROUP BY 1, 2, 3""")

DISCOUNT_RATE_BY_CCG_SQL = with_fact("""
SELECT pct, month, CAST(sum(net_cost) AS DECIMAL(18,2)) AS net_cost,
       CAST(sum(actual_cost) AS DECIMAL(18,2)) AS actual_cost,
       CASE WHEN sum(net_cost) <> 0 THEN CAST(sum(actual_cost) AS DOUBLE) / CAST(sum(net_cost) AS DOUBLE) END AS ratio
FROM fact GROUP BY 1, 2""")

GENERIC_SHARE_BY_PRACTICE_SQL = with_fact(f"""
SELECT practice, month,
       CAST(sum(CASE WHEN regexp_matches(bnf_code, {GENERIC_RE}) THEN items ELSE 0 END) AS BIGINT) AS generic_items,
       CAST(sum(items) AS BIGINT) AS total_items,
       CASE WHEN sum(items) <> 0 THEN 100.0 * sum(CASE WHEN regexp_matches(bnf_code, {GENERIC_RE}) THEN items ELSE 0 END)
                                     / sum(items) END AS share
FROM fact GROUP BY 1, 2""")

PRICE_PER_UNIT_SAVINGS_SQL = with_fact("""
SELECT practice, bnf_code, quantity, ppu, benchmark, (ppu - benchmark) * quantity AS saving FROM (
  SELECT p.*, quantile_cont(ppu, 0.1) OVER (PARTITION BY bnf_code) AS benchmark FROM (
    SELECT practice, bnf_code, CAST(sum(quantity) AS BIGINT) AS quantity,
           CAST(sum(actual_cost) AS DOUBLE) / sum(quantity) AS ppu
    FROM fact, last WHERE month = l GROUP BY 1, 2 HAVING sum(quantity) > 0) p)
WHERE (ppu - benchmark) * quantity > 0""", LAST_MONTH_CTE)

SPENDING_YOY_CHANGE_SQL = with_fact("""
SELECT pct, chemical, cost_now, cost_before, CAST(cost_now - cost_before AS DECIMAL(18,2)) AS change,
       CASE WHEN cost_before <> 0 THEN 100.0 * CAST(cost_now - cost_before AS DOUBLE) / CAST(cost_before AS DOUBLE) END AS pct_change
FROM (SELECT pct, substr(bnf_code, 1, 9) AS chemical,
             CAST(coalesce(sum(CASE WHEN month = l THEN actual_cost END), 0) AS DECIMAL(18,2)) AS cost_now,
             CAST(coalesce(sum(CASE WHEN month = l - INTERVAL 12 MONTH THEN actual_cost END), 0) AS DECIMAL(18,2)) AS cost_before
      FROM fact, last WHERE month = l OR month = l - INTERVAL 12 MONTH GROUP BY 1, 2)""", LAST_MONTH_CTE)

_COST_PER_PATIENT_CTE = """cpp AS (
  SELECT c.practice, c.month, c.actual_cost, w.patients, w.weighted AS astro_pu,
         CASE WHEN w.patients <> 0 THEN CAST(c.actual_cost AS DOUBLE) / w.patients END AS cost_per_patient,
         CASE WHEN w.weighted <> 0 THEN CAST(c.actual_cost AS DOUBLE) / w.weighted END AS cost_per_astro_pu
  FROM (SELECT practice, month, CAST(sum(actual_cost) AS DECIMAL(18,2)) AS actual_cost FROM fact GROUP BY 1, 2) c
  JOIN weighted w ON w.practice = c.practice AND w.month = c.month AND w.scheme = 'astro_pu_cost_2013')"""

PRACTICE_COST_PER_PATIENT_SQL = with_fact("SELECT * FROM cpp", WEIGHTED_LIST_SIZE_CTE, _COST_PER_PATIENT_CTE)

TOP_PRACTICES_BY_COST_PER_PATIENT_SQL = with_fact("""
SELECT CAST(row_number() OVER (ORDER BY cost_per_astro_pu DESC, practice) AS INTEGER) AS rank, practice, cost_per_astro_pu
FROM cpp WHERE cost_per_astro_pu IS NOT NULL
  AND month = (SELECT max(month) FROM cpp WHERE cost_per_astro_pu IS NOT NULL)
ORDER BY rank LIMIT 10""", WEIGHTED_LIST_SIZE_CTE, _COST_PER_PATIENT_CTE)

TOP_PRESENTATIONS_BY_COST_SQL = with_fact("""
SELECT year, rank, bnf_code, actual_cost, items FROM (
  SELECT CAST(year(month) AS INTEGER) AS year, bnf_code, CAST(sum(actual_cost) AS DECIMAL(18,2)) AS actual_cost,
         CAST(sum(items) AS BIGINT) AS items,
         CAST(row_number() OVER (PARTITION BY year(month) ORDER BY sum(actual_cost) DESC, bnf_code) AS INTEGER) AS rank
  FROM fact GROUP BY year(month), bnf_code)
WHERE rank <= 20""")

MONTH_COVERAGE_SQL = with_fact("""
SELECT o.org, CAST(coalesce(s.n, 0) AS BIGINT) AS n_months,
       CAST(len(e.months) AS BIGINT) AS expected,
       list_sort(list_filter(e.months, lambda m: NOT list_contains(coalesce(s.seen, []), m))) AS missing,
       len(list_filter(e.months, lambda m: NOT list_contains(coalesce(s.seen, []), m))) = 0 AS ok
FROM (SELECT DISTINCT pct AS org FROM fact UNION SELECT '*') o
LEFT JOIN (SELECT org, count(*) AS n, list(month) AS seen FROM (
             SELECT DISTINCT pct AS org, month FROM fact, last WHERE month > l - INTERVAL 60 MONTH AND month <= l
             UNION SELECT DISTINCT '*', month FROM fact, last WHERE month > l - INTERVAL 60 MONTH AND month <= l)
           GROUP BY org) s ON s.org = o.org
LEFT JOIN (SELECT upper(trim(code)) AS org, min(CAST(date_trunc('month', open_date) AS DATE)) AS opened
           FROM ccgs GROUP BY 1) c ON c.org = o.org
CROSS JOIN last
CROSS JOIN LATERAL (SELECT coalesce(list(CAST(g AS DATE) ORDER BY g), []) AS months
  FROM generate_series(CAST(greatest(CAST(l - INTERVAL 59 MONTH AS DATE), coalesce(c.opened, CAST(l - INTERVAL 59 MONTH AS DATE))) AS TIMESTAMP),
                       CAST(l AS TIMESTAMP), INTERVAL 1 MONTH) t(g)) e""", LAST_MONTH_CTE)

APPROX_DISTINCT_PRACTICES_PER_CODE_SQL = with_fact("""
SELECT bnf_code, count(*) AS n_lines, count(DISTINCT practice) AS est_practices FROM fact GROUP BY 1""")

HEAVY_HITTER_PRESENTATIONS_SQL = with_fact("""
SELECT bnf_code, n AS est_lines FROM (
  SELECT bnf_code, count(*) AS n, sum(count(*)) OVER () AS total FROM fact GROUP BY 1)
WHERE n > 0.005 * total""")


EXPLAIN_COST_CHANGES_SQL = with_fact("""
SELECT pct, substr(bnf_code, 1, 4) AS section, CAST(sum(c1) AS DECIMAL(18,2)) AS cost_now, CAST(sum(c0) AS DECIMAL(18,2)) AS cost_before,
       sum(CASE WHEN q0 > 0 AND q1 > 0 THEN (CAST(c1 AS DOUBLE) / q1 - CAST(c0 AS DOUBLE) / q0) * q1 ELSE 0.0::DOUBLE END) AS price_effect,
       sum(CASE WHEN q0 > 0 AND q1 > 0 THEN (q1 - q0) * CAST(c0 AS DOUBLE) / q0 ELSE 0.0::DOUBLE END) AS volume_effect,
       sum(CASE WHEN q0 > 0 AND q1 > 0 THEN 0.0::DOUBLE ELSE CAST(c1 - c0 AS DOUBLE) END) AS other_effect
FROM (SELECT pct, bnf_code, coalesce(sum(actual_cost) FILTER (month > l - INTERVAL 12 MONTH), 0) AS c1,
             coalesce(sum(actual_cost) FILTER (month <= l - INTERVAL 12 MONTH), 0) AS c0,
             CAST(coalesce(sum(quantity) FILTER (month > l - INTERVAL 12 MONTH), 0) AS DOUBLE) AS q1,
             CAST(coalesce(sum(quantity) FILTER (month <= l - INTERVAL 12 MONTH), 0) AS DOUBLE) AS q0
      FROM fact, last WHERE month > l - INTERVAL 24 MONTH GROUP BY pct, bnf_code)
GROUP BY ALL""", LAST_MONTH_CTE)
