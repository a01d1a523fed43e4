"""Near and exact duplicates against brute-force versions."""

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from rxledger.llm.exact_dedup import exact_duplicates
from rxledger.llm.simhash import fingerprint, hex_digits, linked, near_duplicates

SCHEMA = "doc_id long, text string, component_id string, hash string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=3):
    """Smallest reachable id of every (id, fingerprint), by trying all pairs until nothing changes."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= max_bits and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def odd_texts():
    rng = random.Random(7)
    words = ["alpha", "Beta", "gamma", "DELTA", "é", " x", "zeta"]
    long = " ".join(rng.choice(words) for _ in range(40_000))
    base = [rng.choice(words) + str(rng.randrange(60)) for _ in range(300)]
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in range(0, 300, 12)]
    return [None, "", " \t\n", "one", "one two", "ONE TWO", "a b c d", long, long + " end", *near, near[0], near[0]]


def test_fingerprint_by_definition():
    for text in odd_texts():
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_near_duplicates_of_odd_rows(spark):
    texts = odd_texts()
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    expected = plain_components([(i, plain_fingerprint(t)) for i, t, *_ in rows])
    assert len(set(expected.values())) < len(texts)
    for block in (4096, 3):
        got = near_duplicates(spark.createDataFrame(rows, SCHEMA), posting_block=block)
        found = got.select("doc_id", hex_digits("simhash").alias("f"), "component_id").collect()
        assert {r.doc_id: r.component_id for r in found} == expected
        assert all(r.f == f"{plain_fingerprint(texts[r.doc_id]):016x}" for r in found)


def test_near_duplicates_defined_for_null_ids_repeats_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c", "", ""), (5, "a b c", "", ""), (5, "a b c", "", ""), (None, "x y", "", "")], SCHEMA)
    got = sorted((str(r.doc_id), str(r.component_id)) for r in near_duplicates(docs).collect())
    assert got == [("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_within_a_posting_reach_the_first():
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(12)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints * 6]
    expected = plain_components(list(enumerate(prints)))
    assert linked(np.array(prints, np.uint64)).tolist() == [expected[i] for i in range(len(prints))]


def test_exact_duplicates_of_odd_rows(spark):
    texts = [None, "", " ", "same", "same", "Same", "same\n", "é", "é", "long " * 100_000, "long " * 100_000, "same"]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)
    for keep, pick in (("smallest", min), ("largest", max)):
        for r in exact_duplicates(docs, keep=keep).collect():
            own = [i for i, t in enumerate(texts) if (t or "") == (texts[r.doc_id] or "")]
            assert (r.keep_id, r.group_size, r.kept) == (pick(own), len(own), r.doc_id == pick(own))
            assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert exact_duplicates(docs.limit(0)).count() == 0
    repeated = spark.createDataFrame([(1, "a", "", ""), (1, "a", "", ""), (None, "a", "", "")], SCHEMA)
    assert sorted((str(r.doc_id), r.keep_id, r.kept) for r in exact_duplicates(repeated).collect()) == [
        ("1", 1, True), ("1", 1, True), ("None", 1, False)]


def test_pipeline_keeps_texts_apart_that_share_a_hash(spark, monkeypatch):
    rows = [(3, "a", "x", ""), (1, "b", "x", ""), (2, "a", "y", ""), (None, "a", "z", ""), (5, None, "v", ""), (4, "", "w", ""), (None, "c", "u", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    # Every text gets the same hash.
    monkeypatch.setattr(F, "md5", lambda text: F.lit("00" * 16))
    monkeypatch.setattr(F, "sha2", lambda text, bits: F.lit("00" * 32))
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(2, "a", "y", ""), (1, "b", "x", ""), (4, "", "w", ""), (None, "c", "u", "")], key=str)
