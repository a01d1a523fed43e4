"""WARC archives of web pages, written with an index and read back by byte ranges.

Every page becomes a record, compressed on its own so that it can be read alone.
The index is written first-hand with the records: file, offset, length, URL and
digest.  A reader selects records in the index, sorts them by file and offset,
and joins neighbouring ranges into one read.

Archives are written from tasks to a folder that every executor reaches.  A file
carries a name of its own for each attempt of a task and counts only once the
index lists it, so a repeated task leaves at most a file that nobody reads.
"""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads of fewer bytes are stored each time.
MIN_REVISIT_BYTES = 0

#: Records are read together if at most so many unselected bytes lie between them ...
MAX_GAP = 1 << 16
#: ... and the read stays within this size.
MAX_READ = 8 << 20
#: Stretch of a file whose records go to one task.
STRETCH = 16 << 20
#: Payloads are handed on as soon as so many unpacked bytes are held.
MAX_UNPACKED = 32 << 20

INDEX = "file string, offset long, length long, page_id long, url string, digest string, record_type string"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
           "payload_digest string")

_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or a local path, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A compressed record: the whole response, or a revisit without the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _urn(page_id), "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": _urn(refers_to) if revisit else None,
        "WARC-Profile": _IDENTICAL if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}


def parsed(member: bytes) -> tuple:
    """The columns of ``RECORDS`` from a compressed record; a response's length and digest come from its payload."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    if warc["warc-type"] == "response":
        body, size, digest = payload, len(payload), base64.b32encode(sha1(payload).digest()).decode()
    else:
        body, size, digest = None, int(_fields(http)["content-length"]), warc["warc-payload-digest"].partition(":")[2]
    return (_page(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"],
            _page(warc.get("warc-refers-to")), body, size, digest)


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    """Rows with integers that may be null."""
    columns = [c.split() for c in schema.split(", ")]
    frame = pd.DataFrame(rows, columns=[name for name, _ in columns], dtype=object)
    return frame.astype({name: "Int64" for name, kind in columns if kind == "long"})


def _writer(folder: str, date: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = None
        for batch in batches:
            if out is None and len(batch):
                files, at = _located(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                out, offset = files.open_output_stream(at, compression=None), 0
            index = []
            for page_id, url, html, sha, first in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                digest = base64.b32encode(bytes.fromhex(sha)).decode()
                page_id, first = (None if i is None else int(i) for i in (page_id, first))
                packed = record(page_id, url, html.encode("utf-8", "surrogatepass"), digest, first, date)
                out.write(packed)
                index.append((at.rpartition("/")[2], offset, len(packed), page_id, url, digest,
                              "response" if first is None else "revisit"))
                offset += len(packed)
            yield _frame(index, INDEX)
        if out is not None:
            out.close()
    return write


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record a row into new archives in ``folder``, and their index into ``folder``/index.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the smallest
    id is a response and the others are revisits of it.  A null page counts as
    empty.  A record with a null id is a response.  Repeated rows are written as
    often as they occur.  A null URL is left out of its record, and in the record
    white space and control characters of a URL are percent-encoded.  Other columns
    are not read.  An empty table gives an empty index.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("sha"))
    large = rows.filter(F.octet_length("html") >= min_revisit_bytes).select("page_id", "sha")
    firsts = large.groupBy("sha").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    revisits = large.join(firsts, "sha").filter(F.col("page_id") != F.col("first")).select("page_id", "sha", "first").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = rows.join(revisits, ["page_id", "sha"], "left").select("page_id", "url", "html", "sha", "first")
    records.mapInPandas(_writer(folder, date), INDEX).write.parquet(f"{folder}/index")


def _frames(records: Iterator[tuple], most: int) -> Iterator[pd.DataFrame]:
    """Records in frames whose payloads exceed ``most`` bytes by less than their last one."""
    rows, unpacked = [], 0
    for row in records:
        rows.append(row)
        unpacked += len(row[4] or b"")
        if unpacked >= most:
            yield _frame(rows, RECORDS)
            rows, unpacked = [], 0
    if rows:
        yield _frame(rows, RECORDS)


def _reader(folder: str):
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[str, int, int]]]:
        """Neighbouring records that are read together."""
        held: list[tuple[str, int, int]] = []
        for batch in batches:
            for file, offset, length in batch[["file", "offset", "length"]].itertuples(index=False):
                if held and (file != held[0][0] or offset > held[-1][1] + held[-1][2] + MAX_GAP
                             or offset + length > held[0][1] + MAX_READ):
                    yield held
                    held = []
                held.append((file, offset, length))
        if held:
            yield held

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = _located(folder)
        name, source = None, None
        for held in ranges(batches):
            if held[0][0] != name:
                name, source = held[0][0], files.open_input_file(f"{root}/{held[0][0]}")
            start = held[0][1]
            data = memoryview(source.read_at(held[-1][1] + held[-1][2] - start, start))
            yield from _frames((parsed(data[o - start:o - start + n]) for _, o, n in held), MAX_UNPACKED)
    return read


def read_archives(spark: SparkSession, folder: str, where: Column | None = None) -> DataFrame:
    """The records of ``write_archives`` that the index selects by ``where``, all by default.

    Columns as in ``RECORDS``.  The payload of a revisit is null; its length and
    digest are those of the full payload.  The number of reading tasks follows the
    size of the selected records.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    chosen = (index if where is None else index.filter(where)).select(
        "file", "offset", "length", F.floor(F.col("offset") / STRETCH).alias("stretch"))
    size = chosen.agg(F.sum("length")).first()[0] or 0
    # With a given number of partitions Spark doesn't join the short index rows into one task.
    return (chosen.repartition(size // STRETCH + 1, "file", "stretch").sortWithinPartitions("file", "offset")
            .mapInPandas(_reader(folder), RECORDS))
