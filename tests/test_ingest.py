"""The fact load, the quarantine and the file-level reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rxledger.operators.fact import fact_lines
from rxledger.sources.csv_files import scan_prescribing_csv


def _write_landing_csv(spark, rx, root):
    """Write each landed file of ``rx`` back out as a CSV with a header, as landed."""
    pdf = rx.orderBy("file_path", "line_no").toPandas()
    cols = ["sha", "pct", "practice", "bnf_code", "bnf_name", "items", "net_cost", "actual_cost",
            "quantity", "period", "dummy"]
    paths = []
    for path, g in pdf.groupby("file_path"):
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        out = g.drop_duplicates(["line_no"]).set_index("line_no").reindex(
            range(2, int(g.line_no.max()) + 1))
        out = out[cols].astype({"items": "Int64", "quantity": "Int64"})
        out.to_csv(target, index=False, header=True)
        paths.append(target)
    return paths


def test_line_numbers_survive_split_files(spark, scratch):
    # A made-up 20,000-line file, read in 64 KB splits so many tasks share one file.
    path = os.path.join(scratch, "big", "T201801PDPI BNFT.CSV")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as fh:
        fh.write("sha,pct,practice,bnf_code,bnf_name,items,net_cost,actual_cost,quantity,period,dummy\n")
        for i in range(2, 20_002):
            fh.write(f"W01,9AA,Z{i % 97:05d},0101010A0AAAAAA,name {i},{i},1.00,0.90,{i * 3},201801,\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        scanned = scan_prescribing_csv(spark, path)
        assert scanned.rdd.getNumPartitions() > 4
        rows = scanned.select("line_no", "items", "quantity").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 20_000
    assert all(r.items == r.line_no and r.quantity == 3 * r.line_no for r in rows)
    assert sorted(r.line_no for r in rows) == list(range(2, 20_002))


def test_blank_lines_count_in_line_numbers(spark, scratch):
    """Made-up file whose third line is blank."""
    row = "Q30,5D7,A86001,0401010Z0AAAAAA,{},1,1.20,1.11,7,201401, "
    with open(scratch + "/T201401PDPI+BNFT.CSV", "w") as f:
        f.write("\n".join(["SHA,PCT,...", row.format("Zopiclone"), "", row.format('"Tab, 7.5mg"')]) + "\n\n")
    got = scan_prescribing_csv(spark, scratch + "/T201401PDPI+BNFT.CSV").orderBy("line_no").collect()
    assert [(r.line_no, r.bnf_name, r.quantity) for r in got] == [(2, "Zopiclone", 7), (4, "Tab, 7.5mg", 7)]


def _made_up_lines(spark, n=400):
    """Lines made up for the test: two files, each line twice."""
    number = F.col("id") % (n // 2)
    return spark.range(n).select(
        F.concat(F.lit("prescribing/2018_0"), (number % 2 + 1).cast("string")).alias("file_path"), number.alias("line_no"),
        *[F.lit(v).alias(c) for c, v in (("sha", "W01"), ("pct", "9KQ"), ("practice", "Z1"), ("bnf_code", "0201"), ("bnf_name", "x"))],
        F.lit(1).cast("bigint").alias("items"), F.lit("1.5").cast("decimal(18,2)").alias("net_cost"),
        F.lit("1.5").cast("decimal(18,2)").alias("actual_cost"), F.lit(2).cast("bigint").alias("quantity"),
        F.lit("201801").alias("period"), F.lit(None).cast("string").alias("dummy"), F.lit(None).cast("timestamp").alias("landed_at"))


def test_lines_are_compared_in_all_partitions(spark):
    """However well lines compress, they aren't gathered in a few large tasks to find the copies."""
    lines = fact_lines(_made_up_lines(spark))
    assert lines.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert lines.count() == 200
