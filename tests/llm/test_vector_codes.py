"""Vector codes against a version that measures every entry, and its codebooks against plain means."""

import hashlib
import math
import random

import numpy as np
import pytest

from rxledger.llm.vector_codes import PartCoder, codebook_digest, compress

SCHEMA = "vec_id long, embedding array<float>, label int, code string, id string"


def plain_codes(rows, parts, entries, rounds=2):
    """Codes, errors and codebooks of (id, vector) by the definition."""
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    size = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for i, v in whole.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in cut.values():
                own[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(c) for c in zip(*found)) if found else entry for found, entry in zip(own, book)]
    found = {i: [nearest(part, book) for part, book in zip(v, books)] for i, v in cut.items()}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_of_odd_vectors(spark):
    rng = random.Random(4)
    vectors = [[rng.gauss(0, 0.3) for _ in range(8)] for _ in range(300)]
    vectors += [vectors[0]] * 30 + [[0.0] * 8, [1e30] + [0.5] * 7, [-0.001] * 8, None, [None] + [0.1] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [-float("inf")] * 8]
    vectors[-7] = [900.25] + [0.5] * 7
    rows = [(i, v, None if i % 3 else i % 2, "clash", "clash") for i, v in enumerate(vectors)]
    rng.shuffle(rows)
    expected, books = plain_codes([r[:2] for r in rows], 4, 20)
    got = {r.vec_id: r for r in compress(spark.createDataFrame(rows, SCHEMA), parts=4, entries=20).collect()}
    assert {i: (r.code, r.error) for i, r in got.items()} == expected and len(got) == len(rows) - 5
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    labels = {r[0]: r[2] for r in rows}
    for i, r in got.items():
        assert r.codebooks_sha256 == digest
        assert r.label_error == sum(error for j, (_, error) in expected.items() if labels[j] == labels[i])


def test_nearest_entry_with_ties_and_full_codebooks():
    rng = np.random.default_rng(2)
    for n in (1, 2, 63, 64):
        entries, parts = rng.integers(-6, 6, (n, 3)), rng.integers(-8, 8, (2000, 3))
        every = np.square(parts[:, None] - entries[None]).sum(axis=2)
        entry, distance = PartCoder(entries).nearest(parts)
        assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_candidates_are_few_and_hold_all_within_the_radius():
    rng = np.random.default_rng(3)
    entries, parts = rng.integers(-200, 200, (64, 4)), rng.integers(-200, 200, (500, 4))
    masks = PartCoder(entries).candidates(parts, np.full(500, 60))
    within = (np.abs(parts[:, None] - entries[None]) <= 60).all(axis=2)
    assert [sum(1 << int(e) for e in np.flatnonzero(w)) for w in within] == masks.tolist()


def test_few_rows_repeats_other_lengths_and_no_rows(spark):
    rows = [(2, [0.5, 0.5], 1), (2, [0.5, 0.5], 1), (None, [0.25, 0.5], None), (7, [0.5], 1), (8, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((str(r.vec_id), r.code, r.error) for r in compress(vectors, parts=2).collect())
    assert got == [("2", "0000", 0), ("2", "0000", 0), ("None", "0200", 0)]
    assert compress(vectors.limit(0)).count() == 0 and codebook_digest(np.zeros((1, 0, 1), np.int64))
    with pytest.raises(ValueError):
        compress(vectors, parts=3)
