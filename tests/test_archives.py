"""Zipped monthly archives: members unpacked with line numbers, wrong member counts rejected."""

from __future__ import annotations

import os
import zipfile

from rxledger.sources import archives
from rxledger.operators.fact import fact_lines
from rxledger.sources.csv_files import scan_prescribing_csv


def _zip(path, members):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def test_scan_accepts_three_members_and_rejects_others(spark, scratch, monkeypatch):
    # Made-up archives: one complete month, one missing its chemical file.
    header = "sha,pct,practice,bnf_code,bnf_name,items,net_cost,actual_cost,quantity,period,dummy\n"
    lines = "".join(f"W01,9AA,Z1,0101010A0AAAAAA,n,{i},1.00,0.90,2,201801,\n" for i in range(1, 8))
    _zip(os.path.join(scratch, "a.zip"), {"T201801PDPI BNFT.CSV": header + lines, "T201801ADDR BNFT.CSV": "x\n",
                                          "T201801CHEM SUBS.CSV": "y\nz\n"})
    _zip(os.path.join(scratch, "b.ZIP"), {"T201802PDPI BNFT.CSV": header, "T201802ADDR BNFT.CSV": "x\n"})
    monkeypatch.setattr(archives, "CHUNK_LINES", 3)
    scanned = archives.scan_archives(spark, scratch)
    summary = {(os.path.basename(r.archive), r.member): (r.n_members, r.n_lines, r.accepted)
               for r in archives.member_summary(scanned).collect()}
    assert summary == {("a.zip", "T201801PDPI BNFT.CSV"): (3, 8, True), ("a.zip", "T201801ADDR BNFT.CSV"): (3, 1, True),
                       ("a.zip", "T201801CHEM SUBS.CSV"): (3, 2, True), ("b.ZIP", None): (2, 0, False)}
    typed = archives.prescribing_members(scanned).orderBy("line_no").collect()
    assert [r.line_no for r in typed] == list(range(2, 9)) and [r.items for r in typed] == list(range(1, 8))
    named = archives.scan_archives(spark, scratch, member_pattern="ADDR")
    assert named.select("member").distinct().count() == 2


def test_archives_larger_than_a_row_are_unpacked(spark, scratch):
    # Made-up archive; the setting stands for the size above which Spark refuses a file as one row.
    _zip(os.path.join(scratch, "m.zip"), {"A": "x,y\n1,\"a\nb\"\n2,c\n", "B": "x\n", "C": ""})
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "10")
    try:
        assert {r.member: r.data_rows for r in archives.unpacked_members(spark, scratch).collect()} == {"A": 2, "B": 0, "C": 0}
        assert archives.scan_archives(spark, scratch).count() == 4
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_members_of_accepted_archives_are_written(spark, scratch):
    # Made-up archives; one name tries to lead out of the folder, and one archive lacks a member.
    members = {"A B.CSV": "x,y\r\n1,é\r\n" * 90_000, "../C": "x\n\n1", "D": ""}
    _zip(os.path.join(scratch, "m.zip"), members)
    _zip(os.path.join(scratch, "n.zip"), {"A": "x\n", "B": "x\n"})
    rows = archives.unpacked_members(spark, scratch).collect()
    written = {r.member: open(r.file.removeprefix("file:"), "rb").read().decode() for r in rows if r.accepted}
    assert written == members and {r.data_rows for r in rows if r.accepted} == {179_999, 1, 0}
    assert [(r.archive, r.data_rows, r.file) for r in rows if not r.accepted] == [("n.zip", None, None)] * 2


HEADER = "sha,pct,practice,bnf_code,bnf_name,items,net_cost,actual_cost,quantity,period,dummy\r\n"


def test_zipped_and_unzipped_months_give_the_same_fact_lines(spark, scratch):
    # Made-up lines: a quoted comma, a lone quote, an empty line, a missing cost and odd white space.
    names = ["Plain", '"Drops, 5 ml"', '5" tube', "Creme é", '"Quoted"']
    text = HEADER + "".join(f"W01, 9aa,Z1,0101010A0AAAAAA,{n}, {i} ,1.00,{'' if i == 3 else '0.90'},2,201801,\r\n"
                            + "\r\n" * (i == 1) for i, n in enumerate(names))
    with open(os.path.join(scratch, "T201801PDPI BNFT.CSV"), "w", encoding="utf-8", newline="") as out:
        out.write(text)
    _zip(os.path.join(scratch, "m.zip"), {"T201801PDPI BNFT.CSV": text, "A": "", "C": ""})
    plain = fact_lines(scan_prescribing_csv(spark, f"{scratch}/*.CSV")).drop("file_path").orderBy("line_no").collect()
    zipped = archives.prescribing_members(archives.scan_archives(spark, scratch))
    assert fact_lines(zipped).drop("file_path").orderBy("line_no").collect() == plain
    assert [(r.line_no, r.items) for r in plain] == [(2, 0), (3, 1), (5, 2), (7, 4)]
    assert zipped.filter("landed_at is null").count() == 0


def test_values_keep_their_line_breaks_and_length(spark, scratch):
    # Made-up names: one over three lines, and one longer than the csv module's usual limit.
    broken, long = "one\ntwo, three\n", "x" * 200_000
    text = HEADER + "".join(f'W01,9AA,Z1,0101010A0AAAAAA,"{n}",1,1.00,0.90,2,201801,\r\n' for n in (broken, long, "last"))
    _zip(os.path.join(scratch, "m.zip"), {"T201801PDPI BNFT.CSV": text, "A": "", "C": ""})
    _zip(os.path.join(scratch, "none.zip"), {})
    scanned = archives.scan_archives(spark, scratch)
    typed = archives.prescribing_members(scanned).orderBy("line_no").collect()
    assert [(r.line_no, r.bnf_name, r.period) for r in typed] == [(2, broken, "201801"), (5, long, "201801"), (6, "last", "201801")]
    assert [r.n_members for r in scanned.filter("member is null").collect()] == [0]
    assert {r.data_rows for r in archives.unpacked_members(spark, scratch).collect()} == {3, 0}
