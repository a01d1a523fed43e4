"""File-keeping jobs over the file log: pending loads, latest files, backlogs and names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.periods import folder_month, month_folder, name_month
from rxledger.operators import incremental as inc
from rxledger.session import fresh_dir
from rxledger.sources.sinks import append_table, read_or_empty, replace_table, write_table
from rxledger.sources.tables import read_table


def _log(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "file_log")


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files each importer would pick on a rerun of the monthly update."""
    return inc.pending(_log(spark, tables_dir), inc.rules_frame(spark))


def latest_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest import record per importer rule; a blank record marks its source as an error."""
    return inc.latest_imports(_log(spark, tables_dir), inc.rules_frame(spark))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest matching file per rule, locally by path and in the archive by time."""
    return inc.latest_snapshots(_log(spark, tables_dir), inc.rules_frame(spark))


def archive_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files the archive does not hold yet."""
    return inc.archive_backlog(_log(spark, tables_dir))


def record_uploads(backlog: DataFrame, file_log_path: str) -> None:
    """Append an 'archived' record for each uploaded file to the file log table."""
    append_table(inc.listing_records(backlog, "archived"), file_log_path)


def restore_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule, the newest archived file when it is missing locally."""
    return inc.restore_backlog(_log(spark, tables_dir), inc.rules_frame(spark))


def record_restores(restored: DataFrame, file_log_path: str) -> None:
    """Append a 'landed' record for each restored file to the file log table."""
    append_table(inc.listing_records(restored, "landed"), file_log_path)


def changed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register snapshots with the rows each added and removed against the one before."""
    register = read_table(spark, tables_dir, "practice_records").filter(F.col("source") == "register")
    return inc.snapshot_changes(register)


def store_changed_snapshots(spark: SparkSession, tables_dir: str, dest: str) -> None:
    """Keep only snapshots that differ from the previous one, one dated folder each."""
    register = read_table(spark, tables_dir, "practice_records").filter(F.col("source") == "register")
    changed = inc.snapshot_changes(register).filter("changed").select("snapshot")
    write_table(register.join(changed, "snapshot", "left_semi"), dest, "replace", ["snapshot"])


def register_differences(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """The practice register as its first snapshot and the differences since, stored by snapshot at ``dest``.

    ``dest`` is a fresh folder by default.  ``operators.incremental.snapshot_at`` rebuilds the register of any date.
    """
    dest = dest or fresh_dir(spark, "register")
    register = read_table(spark, tables_dir, "practice_records").filter(F.col("source") == "register").drop("source")
    differences = inc.snapshot_differences(register.select("snapshot", *[c for c in register.columns if c != "snapshot"]))
    replace_table(differences.hint("rebalance", "snapshot"), dest, ["snapshot"])
    return read_or_empty(spark, dest, differences.schema).select(*differences.columns)


def file_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month of each logged file from its folder and from its name, and back as a folder."""
    paths = _log(spark, tables_dir).filter(F.col("path") != "").select("path").distinct()
    nm = name_month("path")
    return paths.select("path", folder_month("path").alias("folder_month"), nm.alias("name_month"),
                        month_folder(nm).alias("name_folder"))


def classify_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed file names normalised and sorted into PDPI, ADDR, CHEM or other."""
    paths = inc.of_kind(_log(spark, tables_dir), "landed").select("path").distinct()
    return paths.select("path", inc.normalised_name("path").alias("normalised_name"),
                        inc.file_kind("path").alias("kind"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

RULES_CTE = "rules(source, pattern, always_import) AS (VALUES " + ", ".join(
    f"('{r.source}', '{r.pattern}', {str(r.always_import).lower()})" for r in inc.IMPORTER_RULES) + ")"

_NAME = "regexp_extract(path, '([^/]*)$', 1)"
_FOLDER = "regexp_extract(path, '(^|/)([^/]*)/[^/]*$', 2)"

PENDING_FILES_SQL = f"""WITH {RULES_CTE},
landed AS (SELECT DISTINCT source, path FROM file_log WHERE kind = 'landed' AND path <> ''),
done AS (SELECT DISTINCT i.source, r.pattern, {_FOLDER.replace('path', 'i.path')} AS folder
         FROM (SELECT DISTINCT source, path FROM file_log WHERE kind = 'imported' AND path <> '') i
         JOIN rules r ON r.source = i.source AND strpos({_NAME.replace('path', 'i.path')}, r.pattern) > 0)
SELECT l.source, r.pattern, l.path
FROM landed l JOIN rules r ON r.source = l.source AND strpos({_NAME.replace('path', 'l.path')}, r.pattern) > 0
WHERE r.always_import OR NOT EXISTS (
  SELECT 1 FROM done d WHERE d.source = l.source AND d.pattern = r.pattern
                         AND d.folder = {_FOLDER.replace('path', 'l.path')})"""

LATEST_IMPORT_SQL = f"""WITH {RULES_CTE},
imports AS (SELECT DISTINCT source, path, event_at FROM file_log WHERE kind = 'imported'),
m AS (SELECT r.source, r.pattern, i.path, i.event_at,
             row_number() OVER (PARTITION BY r.source, r.pattern ORDER BY i.event_at DESC, i.path DESC) AS rn
      FROM imports i JOIN rules r ON r.source = i.source AND i.path <> ''
       AND strpos({_NAME.replace('path', 'i.path')}, r.pattern) > 0),
blank AS (SELECT DISTINCT source FROM imports WHERE path = '')
SELECT m.source, m.pattern, CASE WHEN b.source IS NULL THEN m.path END AS path,
       CASE WHEN b.source IS NULL THEN m.event_at END AS imported_at, b.source IS NOT NULL AS error
FROM m LEFT JOIN blank b ON b.source = m.source WHERE m.rn = 1"""

_SNAPSHOT_CTES = f"""{RULES_CTE},
loc AS (SELECT r.source, r.pattern, max(l.path) AS local_path
        FROM file_log l JOIN rules r ON r.source = l.source
        WHERE l.kind = 'landed' AND l.path <> '' AND strpos({_NAME.replace('path', 'l.path')}, r.pattern) > 0
        GROUP BY 1, 2),
arc AS (SELECT source, pattern, path AS archive_path, event_at AS archived_at FROM (
          SELECT r.source, r.pattern, a.path, a.event_at,
                 row_number() OVER (PARTITION BY r.source, r.pattern ORDER BY a.event_at DESC, a.path DESC) rn
          FROM file_log a JOIN rules r ON r.source = a.source
          WHERE a.kind = 'archived' AND strpos({_NAME.replace('path', 'a.path')}, r.pattern) > 0) WHERE rn = 1),
snap AS (
SELECT coalesce(loc.source, arc.source) AS source, coalesce(loc.pattern, arc.pattern) AS pattern,
       loc.local_path, arc.archive_path, arc.archived_at
FROM loc FULL OUTER JOIN arc ON loc.source = arc.source AND loc.pattern = arc.pattern)"""

LATEST_SNAPSHOT_SQL = f"WITH {_SNAPSHOT_CTES} SELECT * FROM snap"

ARCHIVE_BACKLOG_SQL = """
SELECT min(source) AS source, path, min(event_at) AS landed_at
FROM file_log WHERE kind = 'landed' AND path <> ''
  AND path NOT IN (SELECT path FROM file_log WHERE kind = 'archived')
GROUP BY path"""

RESTORE_BACKLOG_SQL = f"""WITH {_SNAPSHOT_CTES}
SELECT source, pattern, archive_path AS path FROM snap
WHERE archive_path IS NOT NULL AND archive_path NOT IN (SELECT path FROM file_log WHERE kind = 'landed')"""

_REG_COLS = ("code", "source", "name", "address1", "address2", "town", "postcode", "ccg", "setting", "status",
             "open_date", "close_date")

CHANGED_SNAPSHOTS_SQL = f"""WITH keyed AS (
  SELECT DISTINCT snapshot, {", ".join(_REG_COLS)} FROM practice_records WHERE source = 'register'),
dates AS (SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS prev FROM (SELECT DISTINCT snapshot FROM keyed)),
counts AS (SELECT snapshot, count(*) AS n_rows FROM keyed GROUP BY 1),
added AS (SELECT d.snapshot, count(*) AS n FROM dates d JOIN keyed k ON k.snapshot = d.snapshot
          WHERE d.prev IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM keyed o WHERE o.snapshot = d.prev AND {" AND ".join(f"o.{c} IS NOT DISTINCT FROM k.{c}" for c in _REG_COLS)})
          GROUP BY 1),
removed AS (SELECT d.snapshot, count(*) AS n FROM dates d JOIN keyed o ON o.snapshot = d.prev
            WHERE NOT EXISTS (
              SELECT 1 FROM keyed k WHERE k.snapshot = d.snapshot AND {" AND ".join(f"o.{c} IS NOT DISTINCT FROM k.{c}" for c in _REG_COLS)})
            GROUP BY 1)
SELECT d.snapshot, c.n_rows,
       CAST(CASE WHEN d.prev IS NULL THEN c.n_rows ELSE coalesce(a.n, 0) END AS BIGINT) AS added,
       CAST(CASE WHEN d.prev IS NULL THEN 0 ELSE coalesce(r.n, 0) END AS BIGINT) AS removed,
       (CASE WHEN d.prev IS NULL THEN c.n_rows ELSE coalesce(a.n, 0) + coalesce(r.n, 0) END) > 0 AS changed
FROM dates d JOIN counts c USING (snapshot) LEFT JOIN added a USING (snapshot) LEFT JOIN removed r USING (snapshot)
ORDER BY d.snapshot"""

_REGISTER = ", ".join(c for c in _REG_COLS if c != "source")

REGISTER_DIFFERENCES_SQL = f"""WITH copies AS (
  SELECT snapshot, {_REGISTER}, count(*) AS n FROM practice_records WHERE source = 'register' GROUP BY ALL),
dates AS (SELECT snapshot, lead(snapshot) OVER (ORDER BY snapshot) AS next FROM (SELECT DISTINCT snapshot FROM copies))
SELECT snapshot, {_REGISTER}, CAST(sum(n) AS BIGINT) AS copies_change FROM (
  SELECT snapshot, {_REGISTER}, n FROM copies
  UNION ALL SELECT next, {_REGISTER}, -n FROM copies JOIN dates USING (snapshot) WHERE next IS NOT NULL)
GROUP BY ALL HAVING sum(n) <> 0"""

FILE_PERIODS_SQL = f"""
SELECT path,
  CAST(try_strptime(nullif(regexp_extract(path, '(^|/)([0-9]{{4}}_(0[1-9]|1[0-2]))(/|$)', 2), ''), '%Y_%m') AS DATE) AS folder_month,
  CAST(try_strptime(nullif(regexp_extract(regexp_extract({_NAME}, 'T([0-9]{{6}})(PDPI|CHEM|ADDR)', 1),
                                          '^([0-9]{{4}}(0[1-9]|1[0-2]))$', 1), ''), '%Y%m') AS DATE) AS name_month,
  strftime(CAST(try_strptime(nullif(regexp_extract(regexp_extract({_NAME}, 'T([0-9]{{6}})(PDPI|CHEM|ADDR)', 1),
                                          '^([0-9]{{4}}(0[1-9]|1[0-2]))$', 1), ''), '%Y%m') AS DATE), '%Y_%m') AS name_folder
FROM (SELECT DISTINCT path FROM file_log WHERE path <> '')"""

CLASSIFY_LANDED_FILES_SQL = f"""
SELECT path,
  CASE WHEN strpos(n, '.') > 0 THEN regexp_extract(n, '^(.*)\\.[^.]*$', 1) || '.' || upper(regexp_extract(n, '\\.([^.]*)$', 1))
       ELSE n END AS normalised_name,
  CASE WHEN strpos(upper(n), 'PDPI') > 0 THEN 'PDPI' WHEN strpos(upper(n), 'ADDR') > 0 THEN 'ADDR'
       WHEN strpos(upper(n), 'CHEM') > 0 THEN 'CHEM' ELSE 'other' END AS kind
FROM (SELECT DISTINCT path, {_NAME} AS n FROM file_log WHERE kind = 'landed' AND path <> '')"""
