"""Prescribing lines: validation, normalisation and the fact lines.

A landed line is identified by ``(file_path, line_no)``; repeated rows with the
same identity are copies.  A line is valid when every required column is
non-null and its period is ``yyyyMM`` with a month 01-12 (white space around it
allowed).  Valid lines are normalised (codes trimmed and upper-cased, the name
trimmed) and get ``month``, the first day of their own period, so late lines
belong to the month they report, whatever file carried them.

Every step before the de-duplication is row-wise, so callers push their own
row filters (a drug prefix, a practice, a month window) in *before* the one
shuffle that removes repeated lines: ``fact_lines(rx, where=...)``.  Because
copies are equal in every column, filtering first and de-duplicating after
gives the same rows as the other way round, at a fraction of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.codes import clean_code
from rxledger.functions.periods import is_valid_period, month_of_digits, period_text

#: Columns a prescribing line must carry, in the reason order used by the quarantine.
REQUIRED = ("sha", "pct", "practice", "bnf_code", "bnf_name", "items", "net_cost",
            "actual_cost", "quantity")

#: Columns of the fact table, in order.
FACT_COLUMNS = ("file_path", "line_no", "sha", "pct", "practice", "bnf_code", "bnf_name",
                "items", "net_cost", "actual_cost", "quantity", "month")

KEY = ("file_path", "line_no")


def line_reasons(period: Column | None = None) -> Column:
    """Sorted array of the reasons a raw line fails validation (empty when valid)."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in REQUIRED]
    checks.append(F.when(~is_valid_period(period if period is not None else F.col("period")),
                         F.lit("bad_period")))
    return F.sort_array(F.array_distinct(F.array_compact(F.array(*checks))))


def is_valid_line() -> Column:
    cond = is_valid_period("period")
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def normalised(rx: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Row-wise normalisation of lines that passed ``is_valid_line`` to the fact layout."""
    return rx.select(
        "file_path", "line_no",
        clean_code("sha").alias("sha"),
        clean_code("pct").alias("pct"),
        clean_code("practice").alias("practice"),
        clean_code("bnf_code").alias("bnf_code"),
        F.trim("bnf_name").alias("bnf_name"),
        "items", "net_cost", "actual_cost", "quantity",
        month_of_digits(period_text("period")).alias("month"),
        *extra,
    )


def valid_lines(rx: DataFrame, where: Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid, normalised lines, repeats still present; ``where`` filters normalised columns."""
    out = normalised(rx.filter(is_valid_line()), extra)
    return out if where is None else out.filter(where)


def fact_lines(rx: DataFrame, where: Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct valid ``(file_path, line_no)``: the fact table's rows.

    ``where`` is applied before the de-duplicating shuffle (see the module notes).
    """
    return spread(valid_lines(rx, where, extra), *KEY).dropDuplicates(list(KEY))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal keys together, in as many partitions as ``spark.sql.shuffle.partitions`` says.

    Lines compress to a few bytes each, so scan tasks and merged partitions, which go by
    size, hold more of them than a task can sort in memory.  Grouping by these keys, or by
    more, then needs no other shuffle and no first grouping in the scan, where nearly all
    lines differ.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_month(rx: DataFrame) -> Column:
    """The latest fact month as a scalar subquery column.

    No de-duplication is needed for a maximum, and ``yyyyMM`` text orders like
    its months, so the maximum is taken over the text and converted once.
    """
    last = rx.filter(is_valid_line()).agg(F.max(period_text("period")).alias("p"))
    return last.select(F.when(F.col("p").isNotNull(), month_of_digits(F.col("p")))).scalar()


def month_value(last_month: str | None, rx: DataFrame) -> Column:
    """A month parameter: the given ``yyyy-MM-dd`` text, or the latest fact month."""
    if last_month is None:
        return latest_month(rx)
    return F.to_date(F.lit(last_month))


def invalid_lines(rx: DataFrame) -> DataFrame:
    """One row per distinct failing ``(file_path, line_no)`` with its sorted reasons."""
    failing = rx.filter(~is_valid_line()).select("file_path", "line_no", line_reasons().alias("reasons"))
    return failing.dropDuplicates(list(KEY))
