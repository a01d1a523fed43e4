"""Language, mixing, quality, personal data, secrets and archives on small made-up rows."""

import base64
import collections
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxledger.llm import language, mixing, personal_data, quality, secret_scan, warc

TEXTS = "doc_id long, text string"


def test_held_out_documents_get_their_language(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").filter("lang is not null and length(text) > 100")
    profiles = language.learn_profiles(docs.filter("doc_id % 4 != 1"))
    found = docs.filter("doc_id % 4 = 1").select("lang", language.language("text", profiles).alias("f")).select("lang", "f.*")
    right, total, low, high = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")),
                                        F.count("*"), F.min("score"), F.max("score")).first()
    assert total > 100 and right >= 0.98 * total and 0 <= low <= high <= 1


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat and the dog"), (2, "der Hund und die Katze"), (3, None), (4, ""), (5, "123 !"), (6, "the " * 400_000)]
    docs = spark.createDataFrame(rows, TEXTS).withColumn("lang", F.when(F.col("doc_id") == 1, "en").when(F.col("doc_id") == 2, "de"))
    profiles = language.learn_profiles(docs)
    got = {r.doc_id: r.f for r in docs.select("doc_id", language.language("text", profiles).alias("f")).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["en", "de", "und", "und", "und", "en"] and got[1].score == 1
    assert language.learn_profiles(docs.limit(0)) == {}


def test_ngrams_of_a_long_text_equal_those_of_its_parts(monkeypatch):
    text = "Ab, cd e.\n\nFgh" * 50
    whole = language.ngram_counts(text)
    assert dict(zip(*map(np.ndarray.tolist, language.ngram_counts("ab")))) == {
        ord("a"): 1, ord("b"): 1, 32 << 21 | 97: 1, 97 << 21 | 98: 1, 98 << 21 | 32: 1,
        (32 << 21 | 97) << 21 | 98: 1, (97 << 21 | 98) << 21 | 32: 1}
    for block in (1, 2, 3, 7, 64):
        monkeypatch.setattr(language, "_BLOCK", block)
        assert all(map(np.array_equal, language.ngram_counts(text), whole))
    assert len(language.ngram_counts(" \n 1 ")[0]) == 0


def plain_targets(sizes, weights, budget, most):
    free, targets = dict(weights), {}
    while free:
        level = budget / sum(free.values())
        over = [s for s in free if free[s] * level > most * sizes[s]]
        if not over:
            return targets | {s: free[s] * level for s in free}
        for s in over:
            targets[s] = most * sizes[s]
            budget -= targets[s]
            del free[s]
    return targets


@pytest.mark.parametrize("ratio", [0.4, 1.5, 3.0])
def test_mix_comes_near_its_targets(spark, ratio):
    rows = [(i, f"s{i % 7}" if i % 7 else None, (i * 37) % 90 if i % 50 else 3000) for i in range(4000)] + [(9999, "empty", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = mixing.cyclic_weights(docs, (5, 2, 1))
    order = ["empty", *[f"s{i}" for i in range(1, 7)], None]
    given = {r.source: r.weight for r in weights.collect()}
    assert given == {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    mixed = mixing.mix(docs, weights, ratio).collect()
    sizes, taken = collections.Counter(), collections.Counter()
    for r in mixed:
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 2
    targets = plain_targets(sizes, given, ratio * sum(sizes.values()), 2.0)
    assert len(mixed) == len(rows)
    for r in mixed:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source]
    # The last document taken or left out is off by half its size at most; others share its slot.
    assert all(abs(taken[s] - targets[s]) <= 3000 / 2 + 90 for s in sizes)
    assert sorted(map(tuple, mixing.mix(docs, weights, ratio).collect()), key=str) == sorted(map(tuple, mixed), key=str)


@pytest.mark.parametrize("ratio", [0.3, 0.6, 1.6])
def test_mix_meets_its_target_beside_a_very_long_document(spark, ratio):
    rows = [(i, f"s{i % 9}", 1000 if i < 9 else 10) for i in range(909)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = collections.Counter()
    for r in mixing.mix(docs, mixing.cyclic_weights(docs, (1,)), ratio).collect():
        taken[r.source] += r.copies * r.size
    assert len(taken) == 9 and all(abs(n - ratio * 2000) <= 5 for n in taken.values())


def test_mix_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix(none, mixing.cyclic_weights(none, (1,)), 1.5).count() == 0


def plain_measures(text):
    word = r"[^\x20\x09-\x0D]+"
    words, lines = re.findall(word, text or ""), [x for x in (text or "").split("\n") if re.search(word, x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_and_verdict(spark):
    prose = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}o" for i in range(200)) + "."
    texts = [None, "", " \n\t", "a b c a b c", "a a a a a a", "x y", "l\nl\n \nl\x0b\x0c", "é €😀 # | <b>", prose, prose.upper(),
             prose.replace(" ", " ### "), "\n".join([prose[:90]] * 9), "one two three " * 9000, prose]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXTS).withColumn("words", F.lit("clash"))
    got = {r.doc_id: r for r in quality.quality(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(text), text
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
    assert {i for i in got if got[i].kept} == {8, 13}
    assert quality.quality(docs.limit(0)).count() == 0


def test_personal_data_by_pattern_and_by_consistency(spark):
    """Addresses and numbers are made up for the test; the cards are published test numbers."""
    assert personal_data.pattern_spans("a@b.co, 300.1.1.1 10.0.0.1, 4111 1111 1111 1111, 4111111111111112, +1 (017) 555-7713") == [
        ("email", 0, 6), ("ip", 18, 26), ("card", 28, 47), ("phone", 67, 84)]
    given = [(i, f"call +1 ({100 + i}) 555-{1000 + i} today, yes +1 ({100 + i}) 555-{1000 + i} please") for i in range(60)]
    potentials = personal_data.learn_potentials(spark.createDataFrame(given, TEXTS))
    rows = [(i, f"call +1 (200) 555-{3000 + i} today. or 555-{3000 + i} please") for i in range(60)]
    rows += [(90, None), (91, ""), (92, "version 3. of 4.0."), (93, "9" * 100_000)]
    docs = spark.createDataFrame(rows, TEXTS)
    found = docs.select("doc_id", personal_data.personal_data("text", potentials).alias("f")).collect()
    for r in found:
        assert set(r.f.known) <= set(r.f.found)
        assert len(r.f.found) == (2 if r.doc_id < 60 else 0)


def test_random_strings_are_told_from_words(spark):
    """Keys are digests of numbers, made up for the test."""
    key = lambda i: base64.b64encode(hashlib.sha256(str(i).encode()).digest()).decode()[:30]
    words = "ordinary_identifier_name and the configuration of international standards version2settings "
    docs = spark.createDataFrame([(i, f"{words * 5} token = '{key(i)}'") for i in range(200)] + [(300, None), (301, "")], TEXTS)
    ratios = secret_scan.learn_ratios(docs)
    tested = [secret_scan.find(f"see {key(i)} there", ratios) for i in range(1000, 1200)]
    assert sum(bool(s) for s in tested) >= 190
    assert secret_scan.find(words, ratios) == []
    spans = {r.doc_id: r.s for r in docs.select("doc_id", secret_scan.secrets("text", ratios).alias("s")).collect()}
    assert spans[300] == spans[301] == [] and [s.kind for s in spans[0]] == ["assign"]
    assert secret_scan.pattern_spans("secret=token: abcdefgh") == []


def test_archives_round_trip(spark, scratch):
    rows = [(3, "http://a/\r\nX: y", "<p>same é</p>", 0), (1, "http://b", "<p>same é</p>", 0), (2, None, None, 0), (7, "u", "", 0),
            (None, "http://c", "<p>same é</p>", 0), (9, "http://d", "x\r\n\r\n" * 200_000, 0), (8, "http://e", "WARC/1.1\r\n\r\n", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, sha int")
    warc.write_archives(pages, f"{scratch}/all")
    got = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/all").collect()}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        data, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == data
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: 1, 7: 2}
    assert [r.page_id for r in warc.read_archives(spark, f"{scratch}/all", F.col("url") == "http://b").collect()] == [1]
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
    assert os.path.isdir(f"{scratch}/none/index")


def test_archives_are_read_by_several_tasks(spark, scratch, monkeypatch):
    pages = spark.createDataFrame([(i, "http://a", made_up_text(i)) for i in range(400)], "page_id long, url string, html string")
    warc.write_archives(pages, scratch)
    monkeypatch.setattr(warc, "STRETCH", 8 << 10)
    read = warc.read_archives(spark, scratch)
    assert read.rdd.getNumPartitions() > 8 and read.select(F.spark_partition_id()).distinct().count() > 4
    assert sorted((r.page_id, bytes(r.payload).decode()) for r in read.collect()) == [(i, made_up_text(i)) for i in range(400)]


def test_payloads_that_unpack_to_much_come_in_several_frames():
    packed = warc.record(1, None, b"a" * 1_000_000, "", None, "2020-01-01T00:00:00Z")
    assert len(packed) < 10_000
    frames = list(warc._frames((warc.parsed(packed) for _ in range(7)), 2_500_000))
    assert [len(f) for f in frames] == [3, 3, 1] and list(warc._frames(iter(()), 1)) == []


def test_pipeline_stages_keep_the_columns(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, result = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, result, small_dir).checkpoint()
        assert result.columns == columns and result.count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).count() == 0
    assert corpus_pipeline.run(spark, small_dir).count() == result.count()


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def through_stages(spark, rows, first, last):
    """Made-up documents (id, text, language) after some of the pipeline's stages."""
    import corpus_pipeline

    docs = spark.createDataFrame([(i, text, lang, "made up", len(text)) for i, text, lang in rows], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES[first:last]:
        docs = stage(spark, docs, None).checkpoint()
    return docs.collect()


def made_up_text(seed):
    return " ".join(hashlib.sha256(f"{seed} {i}".encode()).hexdigest()[:6] for i in range(80))


def test_pipeline_takes_a_repeated_row_as_one_document(spark):
    rows = [(1, made_up_text(1), "en")] * 3 + [(1, made_up_text(2), "en"), (3, made_up_text(1), "en")]
    rows += [(i, made_up_text(i), "en") for i in range(4, 9)]
    assert sorted((r.doc_id, r.text) for r in through_stages(spark, rows, 1, 3)) == sorted({(i, t) for i, t, _ in rows if i != 3})
    taken = collections.Counter(r.text for r in through_stages(spark, rows, 1, 4))
    assert taken and max(taken.values()) <= 2


def test_pipeline_keeps_documents_without_an_id(spark):
    same = made_up_text(3)
    rows = [(None, made_up_text(1), "en"), (None, made_up_text(2), "en"), (None, same, "en"), (7, same, "en"), (None, same.upper(), "en")]
    assert {(r.doc_id, r.text) for r in through_stages(spark, rows, 0, 3)} == {(None, rows[0][1]), (None, rows[1][1]), (7, same)}
    assert None in {r.doc_id for r in through_stages(spark, rows, 0, 4)}


def test_pipeline_returns_the_tokens(spark):
    from rxledger.llm import byte_bpe

    text = made_up_text(1)
    row, = through_stages(spark, [(1, text, "en")], 4, 5)
    assert len(row.ids) == 4 * row.n_tokens and hashlib.sha256(row.ids).hexdigest() == row.ids_sha256
    assert byte_bpe.Codec(byte_bpe.read_ranks(byte_bpe.vocabulary_path())).decode(row.ids).decode() == text


def test_pipeline_keeps_unlabelled_documents(spark):
    rows = [(1, "clean words", None), (2, "12 + 3!", None), (3, "", None), (4, "7 é", None)]
    assert {r.doc_id for r in through_stages(spark, rows, 0, 1)} == {1, 4}
    assert {r.doc_id for r in through_stages(spark, [*rows, (5, "more words", "en")], 0, 1)} == {1, 4, 5}
