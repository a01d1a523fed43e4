"""Shared pieces of the reference SQL that states, in DuckDB's dialect, what a job returns.

The tests run each job on Spark and its reference SQL on DuckDB over the same
input tables (registered as views under their table names) and compare rows.
"""

from __future__ import annotations

#: Valid ``yyyyMM`` period, white space around allowed.
PERIOD_RE = r"'^\s*([0-9]{4}(0[1-9]|1[0-2]))\s*$'"

#: The fact lines: valid, normalised, one row per (file_path, line_no).
FACT_LINES_CTE = rf"""
fact AS (
  SELECT DISTINCT file_path, line_no,
         upper(trim(sha)) AS sha, upper(trim(pct)) AS pct,
         upper(trim(practice)) AS practice, upper(trim(bnf_code)) AS bnf_code,
         trim(bnf_name) AS bnf_name, items, net_cost, actual_cost, quantity,
         CAST(try_strptime(regexp_extract(period, {PERIOD_RE}, 1), '%Y%m') AS DATE) AS month
  FROM rx_lines
  WHERE sha IS NOT NULL AND pct IS NOT NULL AND practice IS NOT NULL
    AND bnf_code IS NOT NULL AND bnf_name IS NOT NULL AND items IS NOT NULL
    AND net_cost IS NOT NULL AND actual_cost IS NOT NULL AND quantity IS NOT NULL
    AND regexp_matches(period, {PERIOD_RE})
)"""

#: The latest fact month, as a one-row table ``last(l)``.
LAST_MONTH_CTE = "last AS (SELECT max(month) AS l FROM fact)"

#: A generic presentation code.
GENERIC_RE = "'^[A-Za-z0-9]{9}AA[A-Za-z0-9]{4}$'"


def with_fact(body: str, *ctes: str) -> str:
    """``WITH fact AS (...), <ctes> <body>``."""
    parts = [FACT_LINES_CTE, *ctes]
    return "WITH " + ",\n".join(parts) + "\n" + body
