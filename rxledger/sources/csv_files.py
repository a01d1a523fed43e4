"""Scans of landed comma-separated files.

``scan_prescribing_csv`` reads monthly prescribing files by position with one
header row and gives every data line its physical line number, so a line keeps
the identity ``(file_path, line_no)`` it has in the landed file.  Spark splits a
large file into blocks read by different tasks; each line belongs to exactly one
block, rows of a block are read in order by one task, and the blocks of a file
are ordered by their start offset.  Line numbers are therefore the lines of the
earlier blocks plus the position inside the block, computed from a per-block
count (one row per block) without sending a whole file to one task.
"""

from __future__ import annotations

import csv
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rxledger.functions.periods import folder_month
from rxledger.sources.schemas import BNF_COLUMNS, PRESCRIBING_CSV_COLUMNS, all_strings

#: Characters that one value of a file may have.
MAX_VALUE = 64 << 20


def with_line_numbers(raw: DataFrame) -> DataFrame:
    """Add ``file_path`` and the 1-based physical ``line_no`` to rows of a text-like scan."""
    rows = raw.select("*", F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_block_start").alias("_block"),
                      F.monotonically_increasing_id().alias("_rid"))
    blocks = rows.groupBy("file_path", "_block").agg(F.count("*").alias("_n"), F.min("_rid").alias("_first"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = rows.join(blocks, ["file_path", "_block"])
    return out.withColumn("line_no", (F.col("_before") + F.col("_rid") - F.col("_first") + 1).cast("bigint")) \
              .drop("_block", "_rid", "_n", "_first", "_before")


def _decimal(c: str) -> Column:
    return F.expr(f"try_cast(trim({c}) AS decimal(18,2))").cast(DecimalType(18, 2))


def csv_records(lines: Iterable[str]) -> Iterator[tuple[int, str]]:
    """The text of each CSV record with the number of its first line; values may hold line breaks.

    A value of more than ``MAX_VALUE`` characters, such as a quote that is never closed, is an error.
    """
    csv.field_size_limit(MAX_VALUE)
    held: list[str] = []

    def noted():
        for line in lines:
            held.append(line)
            yield line

    start = 1
    for _ in csv.reader(noted()):
        yield start, "".join(held).rstrip("\r\n")
        start += len(held)
        held.clear()


def prescribing_lines(records: DataFrame) -> DataFrame:
    """Typed lines in the ``rx_lines`` layout from the text ``value`` of numbered CSV records.

    The header (line 1) and blank lines are skipped, and numbers that do not parse
    become null (the validation then rejects the line).
    """
    columns = ", ".join(f"{c} string" for c in PRESCRIBING_CSV_COLUMNS)
    data = records.filter((F.col("line_no") > 1) & (F.trim("value") != ""))
    lines = data.withColumn("row", F.from_csv("value", columns)).select("file_path", "line_no", "landed_at", "row.*")
    return lines.select(
        "file_path", "line_no", "sha", "pct", "practice", "bnf_code", "bnf_name",
        F.expr("try_cast(trim(items) AS bigint)").alias("items"),
        _decimal("net_cost").alias("net_cost"), _decimal("actual_cost").alias("actual_cost"),
        F.expr("try_cast(trim(quantity) AS bigint)").alias("quantity"),
        "period", "dummy", "landed_at")


def scan_prescribing_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Prescribing lines of landed CSV files in the ``rx_lines`` layout.

    ``landed_at`` is the file's modification time.  File paths are URL-decoded from
    ``_metadata`` with '+' protected, so names such as ``T201401PDPI+BNFT.CSV`` keep
    their '+'.  Files are read as text, as Spark's CSV reader would drop blank lines
    before they are counted, and in blocks, so a value can't hold a line break here.
    """
    raw = spark.read.text([paths] if isinstance(paths, str) else list(paths)).withColumn(
        "landed_at", F.col("_metadata.file_modification_time"))
    path = F.url_decode(F.regexp_replace("file_path", r"\+", "%2B"))
    return prescribing_lines(with_line_numbers(raw).withColumn("file_path", path))


def scan_bnf_csv(spark: SparkSession, path: str) -> DataFrame:
    """The drug dictionary file: fourteen strings by position, one header row."""
    return spark.read.schema(all_strings(BNF_COLUMNS)).option("header", True).csv(path)


def scan_landing_zone(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Files under ``root`` whose path matches ``pattern``, with the period of their folder.

    A binary listing (no file contents are read) gives path, size and
    modification time; the unanchored regex is applied to the whole path.
    """
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
               .select(F.url_decode(F.regexp_replace("path", r"\+", "%2B")).alias("path"),
                       F.col("length").alias("bytes"), F.col("modificationTime").alias("modified_at")))
    return listing.filter(F.col("path").rlike(pattern)).withColumn("period", folder_month("path"))
