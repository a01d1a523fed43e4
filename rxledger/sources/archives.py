"""Zipped monthly archives: list and unpack their members.

A monthly archive holds exactly three members (the prescribing, address and
chemical files); an archive with any other number is rejected whole.  Spark lists
the archives' paths only, and tasks open them as seekable streams on the shared file
system, so an archive of any size is never in memory whole.  Each member is read by a
task of its own, in chunks of ``CHUNK_LINES`` CSV records.  Records come out with their
member name and the number of their first line, and prescribing members go on to the
same typed lines as unzipped files.
"""

from __future__ import annotations

import io
import re
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.session import ensure_checkpoint_dir, fresh_dir
from rxledger.sources.csv_files import csv_records, prescribing_lines

#: Members a monthly archive must hold.
MEMBERS_PER_ARCHIVE = 3
CHUNK_LINES = 50_000

#: Bytes of a member that are unpacked and written at once.
COPY_BYTES = 1 << 20

MEMBER_SCHEMA = ("archive string, landed_at timestamp, member string, n_members int, line_no bigint, "
                 "line string")


def _paths(spark: SparkSession, archives: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]")
            .option("recursiveFileLookup", "true").load(archives).select("path", "modificationTime"))


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or a local path, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


@contextmanager
def _opened(path: str) -> Iterator[zipfile.ZipFile]:
    files, at = _located(path)
    with files.open_input_file(at) as source:
        # Looking for the end record of an empty archive seeks before the file's start, which Arrow refuses.
        with zipfile.ZipFile(io.BytesIO(source.read()) if source.size() < 100 else source) as zf:
            yield zf


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, landed_at in batch.itertuples(index=False):
            with _opened(path) as zf:
                members = [(i, m.filename) for i, m in enumerate(zf.infolist()) if not m.is_dir()]
            places, names = zip(*members) if members else ([None], [None])
            yield pd.DataFrame({"path": path, "landed_at": landed_at, "place": pd.array(places, "Int32"), "member": names,
                                "n_members": len(members)})


def _members(spark: SparkSession, archives: str) -> DataFrame:
    """The members of the zips, and a row with a null member for each zip without any."""
    return _paths(spark, archives).mapInPandas(
        _list_members, "path string, landed_at timestamp, place int, member string, n_members int")


def _dealt(members: DataFrame) -> DataFrame:
    """Members dealt out one by one, so that those of one archive are unpacked side by side."""
    # With a given number of partitions Spark doesn't join these few short rows into one task.
    return members.repartition(int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path", "place")


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, landed_at, place, name, n_members in batch.itertuples(index=False):
            about = {"archive": path, "landed_at": landed_at, "member": name, "n_members": n_members}
            if pd.isna(place):
                yield pd.DataFrame(about | {"line_no": pd.array([None], "Int64"), "line": [None]})
                continue
            with _opened(path) as zf, zf.open(zf.infolist()[int(place)]) as member:
                records = csv_records(io.TextIOWrapper(member, encoding="utf-8", errors="replace", newline=""))
                while chunk := list(islice(records, CHUNK_LINES)):
                    numbers, lines = zip(*chunk)
                    yield pd.DataFrame(about | {"line_no": numbers, "line": lines})


def scan_archives(spark: SparkSession, archives: str, expected: int | None = MEMBERS_PER_ARCHIVE,
                  member_pattern: str | None = None) -> DataFrame:
    """CSV records of every member of the zips under ``archives``.

    With ``member_pattern`` only matching members are unpacked (any member count);
    otherwise archives whose member count differs from ``expected`` yield one row
    with a null member, the rejection record.  ``landed_at`` is the archive's
    modification time.
    """
    members = _members(spark, archives)
    if member_pattern is not None:
        members = members.filter(F.col("member").rlike(member_pattern))
    elif expected is not None:
        accepted = F.col("n_members") == expected
        members = members.select("path", "landed_at", F.when(accepted, F.col("place")).alias("place"),
                                 F.when(accepted, F.col("member")).alias("member"), "n_members").distinct()
    return _dealt(members).mapInPandas(_unpack, MEMBER_SCHEMA)


def member_summary(lines: DataFrame) -> DataFrame:
    """One row per archive member (or rejected archive): member count, acceptance, line count."""
    return lines.groupBy("archive", "member").agg(
        F.max("n_members").alias("n_members"), F.count("line").alias("n_lines")
    ).withColumn("accepted", F.col("member").isNotNull())


def prescribing_members(lines: DataFrame) -> DataFrame:
    """Typed prescribing lines of the PDPI members (header skipped), in the layout of landed files."""
    return prescribing_lines(lines.filter(F.upper("member").contains("PDPI")).select(
        F.concat_ws("!", "archive", "member").alias("file_path"), "line_no", F.col("line").alias("value"), "landed_at"))


class _Copied(io.RawIOBase):
    """A stream that writes to ``out`` what is read from it."""

    def __init__(self, source, out):
        self.source, self.out = source, out

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.source.read(len(buffer))
        self.out.write(data)
        buffer[:len(data)] = data
        return len(data)


def _write_members(batches: Iterator[pd.DataFrame], expected: int, folder: str) -> Iterator[pd.DataFrame]:
    files, root = _located(folder)
    files.create_dir(root)
    for batch in batches:
        for path, place, name, n_members in batch.itertuples(index=False):
            rows = file = None
            if n_members == expected:
                # A repeated task writes a file of its own, and no member's name leads out of the folder.
                file = f"{uuid.uuid4().hex}-{name.rpartition('/')[2]}"
                with (_opened(path) as zf, zf.open(zf.infolist()[place]) as member,
                      files.open_output_stream(f"{root}/{file}", compression=None) as out):
                    copied = io.BufferedReader(_Copied(member, out), COPY_BYTES)
                    text = io.TextIOWrapper(copied, encoding="utf-8", errors="replace", newline="")
                    rows = max(sum(1 for _, record in csv_records(text) if record) - 1, 0)
            yield pd.DataFrame({"archive": [path.rpartition("/")[2]], "member": [name],
                                "accepted": [n_members == expected], "data_rows": pd.array([rows], "Int64"),
                                "file": [file and f"{folder}/{file}"]})


def unpacked_members(spark: SparkSession, archives: str, expected: int = MEMBERS_PER_ARCHIVE) -> DataFrame:
    """Write the members of the zips under ``archives`` as files: (archive, member, accepted, data_rows, file).

    The files are in a new folder under the shared one, written when this is called.
    Rows are CSV records after the header, so line breaks inside values don't count.
    An archive without exactly ``expected`` members is rejected and not unpacked:
    its members have null ``data_rows`` and ``file``.
    """
    ensure_checkpoint_dir(spark)
    folder = fresh_dir(spark, "members")
    members = _members(spark, archives).filter("place is not null").select("path", "place", "member", "n_members")
    return _dealt(members).mapInPandas(lambda batches: _write_members(batches, expected, folder),
                                       "archive string, member string, accepted boolean, data_rows long, file string").checkpoint()
