"""Compression of vectors into codes: one small number for each part of a vector.

Components become integers.  A vector is cut into equal parts, and each part is
written as the number of the nearest entry in the codebook of its position.
Codebooks start from the first vectors and are moved to the mean of their parts a
few times.

The nearest entry is found exactly without measuring all of them.  In each
dimension the entries' coordinates are sorted, and every place in that order
carries a mask of the entries before it.  The distance to any one entry is an
initial radius: what is nearer lies within it in every dimension.  That range is a
slice of the sorted coordinates, the exclusive or of two masks, and the slices of
all dimensions, intersected, leave few candidates to measure.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.session import ensure_checkpoint_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2

#: Steps in which a component is counted, for each unit.
STEPS = 256

#: Larger components are taken as this many steps, so that sums of squares stay below 2^63.
_FARTHEST = 1 << 24

#: Vectors coded at once, which bounds the memory of a task.
_BLOCK = 1 << 14


def to_steps(vectors: np.ndarray) -> np.ndarray:
    """Components as integers, rounded down."""
    return np.clip(np.floor(vectors.astype(np.float64) * STEPS), -_FARTHEST, _FARTHEST).astype(np.int64)


class PartCoder:
    """Finds the nearest of up to 64 entries for many parts at once."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, axis=0)
        bits = np.uint64(1) << self.order.astype(np.uint64)
        # Row i holds, for each dimension, the entries at the first i places.
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def _distance(self, parts: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return np.square(parts - self.entries[entry]).sum(axis=1)

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries that lie within the radius in every dimension."""
        mask = np.full(len(parts), ~np.uint64(0))
        for d in range(parts.shape[1]):
            start = np.searchsorted(self.sorted[:, d], parts[:, d] - radius, "left")
            end = np.searchsorted(self.sorted[:, d], parts[:, d] + radius, "right")
            mask &= self.before[end, d] ^ self.before[start, d]
        return mask

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each part's nearest entry, the lowest of equals, and the squared distance."""
        # The entry whose first coordinate comes next gives the radius, rounded up.
        best = self.order[np.searchsorted(self.sorted[:, 0], parts[:, 0]).clip(max=len(self.entries) - 1), 0]
        least = self._distance(parts, best)
        left = self.candidates(parts, np.sqrt(least).astype(np.int64) + 1)
        rows = np.flatnonzero(left)
        while len(rows):
            lowest = left[rows] & (~left[rows] + np.uint64(1))
            entry = np.bitwise_count(lowest - np.uint64(1)).astype(np.int64)
            distance = self._distance(parts[rows], entry)
            nearer = (distance < least[rows]) | ((distance == least[rows]) & (entry < best[rows]))
            best[rows[nearer]], least[rows[nearer]] = entry[nearer], distance[nearer]
            left[rows] ^= lowest
            rows = rows[left[rows] != 0]
        return best, least


def code_block(vectors: np.ndarray, coders: list[PartCoder]) -> tuple[np.ndarray, np.ndarray]:
    """Codes (vectors x parts) and summed squared distances of integer vectors."""
    parts = vectors.reshape(len(vectors), len(coders), -1)
    found = [coder.nearest(parts[:, p]) for p, coder in enumerate(coders)]
    return np.stack([code for code, _ in found], axis=1), sum(distance for _, distance in found)


def _vectors(column: pa.Array, at: int, width: int) -> np.ndarray:
    """Integer vectors of a block of rows without nulls."""
    return to_steps(column.slice(at, _BLOCK).flatten().to_numpy(zero_copy_only=False).reshape(-1, width))


def whole_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is there and has neither null nor non-finite components."""
    vector, infinity = F.col(vector_col), float("inf")
    # array_contains gives null, not false, where it finds nothing but a null component.
    numbers = F.coalesce(~F.array_contains(vector, F.lit(float("nan")).cast(_component(vectors, vector_col))), F.lit(False))
    return vectors.filter(numbers & (F.array_max(vector) < infinity) & (F.array_min(vector) > -infinity))


def _component(vectors: DataFrame, vector_col: str) -> str:
    return vectors.schema[vector_col].dataType.elementType.simpleString()


def _first(vectors: DataFrame, n: int) -> list[list[float]]:
    """The vectors with the ``n`` smallest ids."""
    return [r.v for r in vectors.orderBy(F.asc_nulls_last("id"), "v").limit(n).collect()]


def moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of the parts nearest to it, rounded down; unused ones stay.

    ``vectors`` holds whole vectors in ``v``.  The driver gets one sum for each entry.
    """
    n_parts, n_entries, size = books.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = [PartCoder(entries) for entries in books]
        count, total = np.zeros((n_parts, n_entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                block = _vectors(batch["v"], at, n_parts * size)
                codes, _ = code_block(block, coders)
                for p, own in enumerate(block.reshape(len(block), n_parts, size).transpose(1, 0, 2)):
                    np.add.at(count[p], codes[:, p], 1)
                    np.add.at(total[p], codes[:, p], own)
        part, entry = np.nonzero(count)
        used = total[part, entry]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(count[part, entry]), *[pa.array(used[:, d]) for d in range(size)]],
            ["part", "entry", "n", *[f"s{d}" for d in range(size)]])

    schema = "part bigint, entry bigint, n bigint, " + ", ".join(f"s{d} bigint" for d in range(size))
    summed = vectors.select("v").mapInArrow(sums, schema).groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(f"s{d}").alias(f"s{d}") for d in range(size)])
    result = books.copy()
    for part, entry, n, *total in summed.collect():
        result[part, entry] = np.array(total) // n
    return result


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Each whole vector's code, its squared error, that of its label, and the digest of the codebooks.

    ``code`` has two hexadecimal digits for each part.  Rows without a vector, or with a null
    or non-finite component, are left out, as are those of another length than the vector with
    the smallest id; a length that ``parts`` doesn't divide is an error.  Repeated rows and null
    ids are coded like others; with fewer vectors than ``entries`` (64 at most), codebooks are as
    short.  Null labels are summed together.  Other columns are not read, so their names can't clash.
    """
    if not 0 < entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = whole_vectors(vectors, vector_col).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.col(label_col).alias("label"))
    first = _first(whole, entries)
    width = len(first[0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    whole = whole.filter(F.size("v") == width)
    if any(len(v) != width for v in first):
        first = _first(whole, entries)
    books = to_steps(np.array(first)).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = moved(whole, books)

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = [PartCoder(entries) for entries in books]
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                codes, error = code_block(_vectors(batch["v"], at, width), coders)
                text = codes.astype(np.uint8).tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(at, _BLOCK), pa.array([text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)]),
                     pa.array(error), batch["label"].slice(at, _BLOCK)], ["id", "code", "error", "label"])

    kinds = {f.name: f.dataType.simpleString() for f in whole.schema}
    found = whole.mapInArrow(coded, f"id {kinds['id']}, code string, error bigint, label {kinds['label']}").checkpoint()
    by_label = found.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "own")
    return found.join(by_label, F.col("label").eqNullSafe(F.col("own"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
