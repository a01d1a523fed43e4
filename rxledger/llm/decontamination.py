"""Removal of benchmark passages from training documents.

Benchmark items are cut into windows of consecutive words.  The words that occur
there are numbered, a window is hashed from its numbers, and the set of hashes is
sent to all tasks.  Every window of a document is looked up in that set; the words
of a hit are then compared themselves, so that equal hashes alone mark nothing.

What is sent is bounded: a benchmark of more than ``PORTION_BYTES`` is taken in
portions, each of which passes over the documents on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.session import fresh_dir

WINDOW_WORDS = 10

#: Benchmark text whose windows are sent to all tasks at once; they take about fifty times as much memory.
PORTION_BYTES = 4 << 20

#: Letters, digits and all signs beyond ASCII make words; A-Z are read as a-z.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

#: Bytes whose words are looked up at once, which bounds the memory for a long text.
_STRETCH = 1 << 22

#: What a document holds of the benchmark: its number of words, the bounds of its passages
#: (first word and the word after the last, one passage after the other) and the items.
FOUND = "n_words bigint, n_hit bigint, bounds array<bigint>, items array<string>"


def _normalised(text: str | None) -> bytes:
    """A text in UTF-8 with nothing but words and spaces."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_SEPARATED)


def _hashes(numbers: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive numbers."""
    n = max(0, len(numbers) - width + 1)
    hashed = np.zeros(n, np.uint64)
    for at in range(width):
        hashed = (hashed ^ numbers[at:at + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    return hashed


class Windows:
    """The windows of benchmark items, each with the items that hold it."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], width: int = WINDOW_WORDS):
        """``items`` are ids and texts; one of fewer words than ``width``, but not none, is a single window."""
        self.holders: dict[bytes, set[str | None]] = {}
        for item, text in items:
            words = _normalised(text).split()
            own = min(width, len(words))
            for at in range(len(words) - own + 1 if words else 0):
                self.holders.setdefault(b" ".join(words[at:at + own]), set()).add(item)

    def __getstate__(self) -> dict:
        return {"holders": self.holders}

    @cached_property
    def numbers(self) -> dict[bytes, int]:
        """Every word of the windows by its number, from 1."""
        return {word: i for i, word in enumerate(dict.fromkeys(w for window in self.holders for w in window.split()), 1)}

    @cached_property
    def hashes(self) -> dict[int, np.ndarray]:
        """Sorted hashes of the windows of each width."""
        by_width: dict[int, list[int]] = {}
        for window in self.holders:
            numbers = [self.numbers[word] for word in window.split()]
            by_width.setdefault(len(numbers), []).extend(numbers)
        return {width: np.unique(_hashes(np.array(flat, np.uint64), width)[::width]) for width, flat in by_width.items()}

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str | None]]]:
        """Windows among the words: first word, the word after the last, and the items."""
        numbers = np.fromiter(map(self.numbers.get, words, [0] * len(words)), np.uint64, len(words))
        for width, known in self.hashes.items():
            found = _hashes(numbers, width)
            place = np.searchsorted(known, found).clip(max=len(known) - 1)
            for at in np.flatnonzero(known[place] == found).tolist():
                items = self.holders.get(b" ".join(words[at:at + width]))
                if items:
                    yield at, at + width, items

    def scan(self, text: str | None, bounds: Iterable[int] = (), items: Iterable[str] = ()) -> tuple[int, int, list[int], list[str]]:
        """What a text holds of the benchmark (see ``FOUND``), added to what was found before."""
        raw, at, n_words = _normalised(text), 0, 0
        before = np.array(list(bounds), np.int64)
        passages, held = list(zip(before[::2].tolist(), before[1::2].tolist())), set(items)
        kept: list[bytes] = []
        while at < len(raw):
            end = raw.find(b" ", at + _STRETCH)
            end = len(raw) if end < 0 else end
            # A window may start among the last words of the stretch before.
            words = kept + raw[at:end].split()
            start = n_words - len(kept)
            for first, last, own in self.hits(words):
                passages.append((start + first, start + last))
                held |= own
            n_words, at = start + len(words), end
            kept = words[-max(self.hashes, default=1):]
        if not passages:
            return n_words, 0, [], []
        hit = np.zeros(n_words + 2, np.int8)
        for first, last in passages:
            hit[first + 1:last + 1] = 1
        return n_words, int(hit.sum()), np.flatnonzero(np.diff(hit)).tolist(), sorted(held - {None})


def without_passages(text: str | None, bounds: Iterable[int]) -> str | None:
    """The text without its passages, each cut from its first letter to its last."""
    ends = list(bounds)
    if not ends:
        return text
    kept, at = [], 0
    wanted = dict(zip(ends[::2], ends[1::2]))
    last = -1
    for number, word in enumerate(_WORD.finditer(text)):
        if number in wanted:
            kept.append(text[at:word.start()])
            last = wanted[number] - 1
        if number == last:
            at = word.end()
    return "".join(kept) + text[at:]


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", width: int = WINDOW_WORDS, portion_bytes: int = PORTION_BYTES) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, and beside it in ``found`` what it holds of the benchmark.

    See ``FOUND``.  A null or empty text has no words, and neither has such an item.  Items
    without an id mark words, but aren't listed; items that share an id count as one.
    Repeated rows are each looked at.  All columns of ``docs`` stay in ``row``, so none can clash.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).filter("text != ''")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = -(-size // portion_bytes) or 1
    found = docs.select(F.struct("*").alias("row"), F.lit(None).cast(f"struct<{FOUND}>").alias("found"))
    folder = fresh_dir(spark, "passages")
    for portion in range(portions):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(portions)) == portion)
        windows = spark.sparkContext.broadcast(Windows([(r.item, r.text) for r in own.collect()], width))
        found = found.select("row", _scan(windows)(F.col("row")[text_col], F.col("found.bounds"), F.col("found.items")).alias("found"))
        if portion < portions - 1:
            # Written here, so that no task holds the windows of two portions.
            found.write.parquet(f"{folder}/{portion}")
            found = spark.read.parquet(f"{folder}/{portion}")
    return found


def _scan(windows):
    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series, bounds: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = [windows.value.scan(t, () if b is None else b, () if i is None else i) for t, b, i in zip(texts, bounds, items)]
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "bounds", "items"])
    return scan


def _cleaned(text: Column, bounds: Column) -> Column:
    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, bounds: pd.Series) -> pd.Series:
        return pd.Series([without_passages(t, b) for t, b in zip(texts, bounds)], dtype=object)
    return cleaned(text, bounds)


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "passages", text_col: str = "text", **how) -> DataFrame:
    """``docs`` without the benchmark's passages, or without the documents that hold any.

    ``remove`` is ``passages`` or ``documents``.  Other columns stay as they are; for the rest
    and for further arguments see ``find_passages``.
    """
    if remove not in ("passages", "documents"):
        raise ValueError(f"remove passages or documents, not {remove!r}")
    found = find_passages(docs, benchmark, text_col, **how)
    if remove == "documents":
        return found.filter("found.n_hit = 0").select("row.*")
    cleaned = found.withColumn("cleaned", _cleaned(F.col("row")[text_col], F.col("found.bounds")))
    return cleaned.select([(F.col("cleaned") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
