"""Spans against plain versions, long texts in linear time, and stages that leave further columns alone."""

import random
import re
import time

import numpy as np

import corpus_pipeline
from rxledger.llm import personal_data, secret_scan
from rxledger.llm.spans import Covered

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def test_addresses_equal_those_of_one_pattern():
    rng = random.Random(8)
    for _ in range(20_000):
        text = "".join(rng.choice("aB1.@-_ +%") for _ in range(rng.randrange(0, 25)))
        expected = [("email", m.start(), m.end()) for m in EMAIL.finditer(text)]
        assert [s for s in personal_data.pattern_spans(text) if s[0] == "email"] == expected, text


def test_covered_places_equal_a_search_through_all_spans():
    rng = random.Random(9)
    for _ in range(2000):
        spans = [("x", s := rng.randrange(30), s + rng.randrange(1, 6)) for _ in range(rng.randrange(6))]
        span = ("y", s := rng.randrange(30), s + rng.randrange(1, 6))
        assert Covered(spans).touches(span) == any(span[1] < end and start < span[2] for _, start, end in spans)


def seconds(work, *args):
    start = time.process_time()
    work(*args)
    return time.process_time() - start


def test_time_grows_with_the_length_of_a_text():
    """Made-up checksum lists and handles; a quadratic search would take eight times as long for each step."""
    ratios = np.zeros((secret_scan._SIZE, secret_scan._SIZE)) + 1.0
    sums = lambda n: "\n".join(f"{i:032x}  file-number-{i:08d}" for i in range(n))
    handles = lambda n: " ".join(f"@name{i}.x" for i in range(n))
    for work, text in ((lambda t: secret_scan.find(t, ratios), sums), (personal_data.pattern_spans, handles)):
        short = min(seconds(work, text(25_000)) for _ in range(2))
        assert seconds(work, text(200_000)) < 20 * short + 1


def test_stages_keep_further_columns(spark):
    texts = ["The quick brown fox jumps over the lazy dog near the river bank", "Another text with quite different words in it, every one", "123", None]
    rows = [(i, t, "en", "src", 1, f"f{i}", f"d{i}", f"c{i}", f"r{i}") for i, t in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found string, text_digest string, copy string, row string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    left = {tuple(r) for r in docs.collect()}
    assert left and left <= set(rows[:2])
