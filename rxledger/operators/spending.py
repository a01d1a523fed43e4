"""Spending series: filter fact lines by drug and organisation, then sum by month.

All spending queries share one shape: keep lines of some drug codes and some
organisations whose month lies in the trailing five-year window, group by month
(and organisation), and return items, quantity and the exact cost.  The plan is
a pushed-down scan, a partial hash aggregate per task, one small shuffle on the
grouping keys and a final aggregate; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.codes import LEVEL_WIDTHS, code_level, is_generic, starts_with_any
from rxledger.functions.money import MONEY, format_money, money_sum
from rxledger.operators.fact import KEY, spread

#: Months in a spending query's trailing window.
WINDOW_MONTHS = 60

ORG_COLUMN = {"practice": "practice", "ccg": "pct"}


@dataclass(frozen=True)
class Selection:
    """Which lines a spending query keeps.

    ``codes``: drug codes, matched exactly (``exact=True``) or as prefixes; ``None``
    keeps every drug.  ``org_level``: 'practice', 'ccg' (the group on the line) or
    'all'.  ``orgs``: organisation codes, ``None`` for all.  ``generic_only`` keeps
    generic presentations only.
    """

    codes: Sequence[str] | None = None
    exact: bool = False
    org_level: str = "all"
    orgs: Sequence[str] | None = None
    generic_only: bool = False

    def predicate(self) -> Column:
        cond = F.lit(True)
        if self.codes is not None:
            if self.exact:
                cond = cond & F.col("bnf_code").isin(list(dict.fromkeys(self.codes)))
            else:
                cond = cond & starts_with_any("bnf_code", self.codes)
        if self.org_level != "all" and self.orgs is not None:
            cond = cond & F.col(ORG_COLUMN[self.org_level]).isin(list(dict.fromkeys(self.orgs)))
        if self.generic_only:
            cond = cond & is_generic("bnf_code")
        return cond

    def drug_level(self) -> str:
        """The coarsest summary level whose codes are long enough to be matched."""
        if self.exact or self.generic_only:
            return "presentation"
        longest = max(map(len, self.codes)) if self.codes else 0
        return next((level for level in ("all", "section", "chemical")
                     if longest <= LEVEL_WIDTHS.get(level, 0)), "presentation")


def in_window(last_month: Column, months: int = WINDOW_MONTHS) -> Column:
    """Months strictly after ``last_month`` minus ``months``; there is no upper bound."""
    return F.col("month") > F.add_months(last_month, -months)


def spending_totals(lines: DataFrame, by: Iterable[str] = ("month",)) -> DataFrame:
    """Items, exact cost and quantity summed per ``by`` key."""
    return lines.groupBy(*by).agg(
        F.sum("items").cast("bigint").alias("items"),
        money_sum("actual_cost").alias("actual_cost"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def monthly_series(lines: DataFrame, org_column: str | None = None) -> DataFrame:
    """The checked series layout: month, items, cost as two-decimal text, quantity."""
    by = ["month"] if org_column is None else [org_column, "month"]
    totals = spending_totals(lines, by)
    cols = ([F.col(org_column).alias("org")] if org_column else []) + [
        "month", "items", format_money("actual_cost").alias("actual_cost"), "quantity"]
    return totals.select(*cols).orderBy(*(["org"] if org_column else []), "month")


def trailing_series(valid: DataFrame, predicate: Column, org_column: str | None = None,
                    months: int = WINDOW_MONTHS) -> DataFrame:
    """The monthly series of the five years to the latest month.

    ``valid`` are valid, normalised lines with repeats.  The latest month is that
    of *all* lines, but only the kept lines need de-duplicating.

    Without organisations the predicate keeps few lines, and one pass does both:
    rejected lines lose their identity and collapse to one row per month in the
    map-side partial aggregate, while kept lines are grouped on ``(file_path, line_no)``.
    With organisations it may keep nearly all lines, too many to group before their
    shuffle, so the latest month is taken by a scan of its own.
    """
    keep = F.coalesce(predicate, F.lit(False))
    values = ("items", "actual_cost", "quantity")
    if org_column is not None:
        lines = spread(valid.filter(keep).select("month", org_column, *KEY, *values), *KEY).dropDuplicates(list(KEY))
        return monthly_series(lines.filter(in_window(valid.agg(F.max("month")).scalar(), months)), org_column)
    keyed = valid.select("month", keep.alias("_keep"), F.when(keep, F.col("file_path")).alias("_f"),
                         F.when(keep, F.col("line_no")).alias("_l"), *[F.when(keep, F.col(c)).alias(c) for c in values])
    lines = keyed.groupBy("month", "_keep", "_f", "_l").agg(*[F.first(c).alias(c) for c in values])
    per = lines.groupBy("month").agg(
        F.max("_keep").alias("_kept"),
        F.sum("items").cast("bigint").alias("items"), money_sum("actual_cost").alias("actual_cost"),
        F.sum("quantity").cast("bigint").alias("quantity"))
    # One row per month: the window is as long as the calendar.
    dated = per.withColumn("_last", F.max("month").over(Window.partitionBy(F.lit(1))))
    series = dated.filter(F.col("_kept") & in_window(F.col("_last"), months))
    return series.select("month", "items", format_money("actual_cost").alias("actual_cost"), "quantity").orderBy("month")


def _named_series(rows: DataFrame, last_month: str | None, months: int) -> DataFrame:
    """Sum rows by each series that their ``series`` array names, and keep the window.

    Rows of no series count toward the latest month only.  The sums are one row per
    series and month, so the window function sees the calendar, never lines.
    """
    per = spending_totals(rows.withColumn("series", F.explode_outer("series")), ("series", "month"))
    last = F.max("month").over(Window.partitionBy(F.lit(1))) if last_month is None else F.to_date(F.lit(last_month))
    return per.withColumn("_last", last).filter(F.col("series").isNotNull() & in_window(F.col("_last"), months)).select(
        "series", "month", "items", format_money("actual_cost").alias("actual_cost"), "quantity")


def _names(predicates: Mapping[str, Column]) -> Column:
    return F.array_compact(F.array(*[F.when(p, F.lit(name)) for name, p in predicates.items()]))


def series_names(selections: Mapping[str, Selection]) -> Column:
    """Array of the names of the selections that keep a line."""
    return _names({name: s.predicate() for name, s in selections.items()})


def selected_series(valid: DataFrame, selections: Mapping[str, Selection], last_month: str | None = None,
                    months: int = WINDOW_MONTHS) -> DataFrame:
    """The monthly series of several selections, by name, in one pass over valid lines with repeats.

    As in ``trailing_series``, lines that no selection keeps collapse to one row a month
    before the shuffle; a kept line is shuffled once, with the names of all its series.
    """
    named = valid.withColumn("series", series_names(selections))
    kept = F.size("series") > 0
    values = ("items", "actual_cost", "quantity")
    keyed = named.select("month", "series", *[F.when(kept, F.col(c)).alias(c) for c in ("file_path", "line_no", *values)])
    lines = keyed.groupBy("month", "series", "file_path", "line_no").agg(*[F.first(c).alias(c) for c in values])
    return _named_series(lines, last_month, months)


def series_from_summaries(summaries: DataFrame, selections: Mapping[str, Selection], last_month: str | None = None,
                          months: int = WINDOW_MONTHS) -> DataFrame:
    """``selected_series`` answered from the pre-aggregated summaries, without reading lines."""
    def holds(s: Selection) -> Column:
        level = (F.col("org_level") == s.org_level) & (F.col("drug_level") == s.drug_level())
        return level & s.predicate()

    rows = summaries.withColumns({"bnf_code": F.col("drug"), "practice": F.col("org"), "pct": F.col("org")})
    predicates = {name: holds(s) for name, s in selections.items()}
    every_month = (F.col("org_level") == "all") & (F.col("drug_level") == "all")
    needed = rows.filter(reduce(or_, predicates.values(), every_month))
    return _named_series(needed.withColumn("series", _names(predicates)), last_month, months)


def month_spine(start: Column, end: Column) -> Column:
    """Array of every month from ``start`` to ``end`` inclusive (empty when start > end)."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month"))).otherwise(
        F.array().cast("array<date>"))


#: Organisation and drug levels of the pre-aggregated summaries.
SUMMARY_ORG_LEVELS = ("practice", "ccg", "all")
SUMMARY_DRUG_LEVELS = ("presentation", "chemical", "section", "all")


#: What a summary row is told apart by.
SUMMARY_KEY = ("month", "org_level", "org", "drug_level", "drug")
SUMMARY_VALUES = ("n_lines", "items", "actual_cost", "quantity")


def spending_summaries(fact: DataFrame) -> DataFrame:
    """Spending by month x organisation level x drug level; see ``counted_summaries``."""
    return counted_summaries(fact).drop("n_lines")


def counted_summaries(fact: DataFrame) -> DataFrame:
    """Spending and number of lines by month x organisation level x drug level.

    Lines are first summed to the finest grain (month, practice, pct, code), which
    takes one shuffle; the twelve summaries are then made from those sums.
    """
    return _all_levels(_finest(fact.withColumn("n_lines", F.lit(1))))


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How the summaries change when the fact lines ``before`` give way to ``after``.

    One row per summary row with a difference; values are signed.  Lines that are the
    same on both sides cancel out at the finest grain.
    """
    def signed(lines: DataFrame, sign: int) -> DataFrame:
        values = {c: (F.col(c) * sign).cast(MONEY if c == "actual_cost" else "long") for c in ("items", "actual_cost", "quantity")}
        return lines.select("month", "practice", "pct", "bnf_code", F.lit(sign).alias("n_lines"), *[v.alias(c) for c, v in values.items()])

    differs = reduce(or_, [F.col(c) != 0 for c in SUMMARY_VALUES])
    return _all_levels(_finest(signed(before, -1).unionByName(signed(after, 1))).filter(differs)).filter(differs)


def _summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"), F.sum("items").cast("bigint").alias("items"),
        money_sum("actual_cost").alias("actual_cost"), F.sum("quantity").cast("bigint").alias("quantity"))


def _finest(lines: DataFrame) -> DataFrame:
    """Sums by month, practice, group and code, each practice's month in one partition."""
    return _summed(spread(lines, "month", "practice"), "month", "practice", "pct", "bnf_code")


def _drug_levels(sums: DataFrame, org_level: str, org: str | None) -> DataFrame:
    """Sums by code of an organisation level, summed at every drug level."""
    drugs = {"presentation": F.col("bnf_code"), "chemical": code_level("bnf_code", "chemical"),
             "section": code_level("bnf_code", "section"), "all": F.lit("*")}
    levels = F.array(*[F.struct(F.lit(level).alias("drug_level"), drugs[level].alias("drug")) for level in SUMMARY_DRUG_LEVELS])
    orgs = [org] if org else []
    rows = _summed(sums.select("month", *orgs, F.inline(levels), *SUMMARY_VALUES), "month", *orgs, "drug_level", "drug")
    return rows.select("month", F.lit(org_level).alias("org_level"), (F.col(org) if org else F.lit("*")).alias("org"),
                       "drug_level", "drug", *SUMMARY_VALUES)


def _all_levels(finest: DataFrame) -> DataFrame:
    """The twelve summaries of sums by month, practice, group and code.

    Only sums by code are shuffled, once for each organisation level above the practice;
    the drug levels of a practice or group are summed where its month already lies.
    """
    groups = _summed(spread(finest.drop("practice"), "month", "pct"), "month", "pct", "bnf_code")
    nation = _summed(finest, "month", "bnf_code")
    return _drug_levels(finest, "practice", "practice").unionByName(_drug_levels(groups, "ccg", "pct")).unionByName(
        _drug_levels(nation, "all", None))
