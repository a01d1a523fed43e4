"""From raw documents to training tokens: a pipeline of five stages.

A stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  All but the last
return the columns of their input, further ones of any name unchanged.  ``run`` writes each stage's result to the
shared checkpoint folder and reads it again for the next, so that a lost executor
repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm import exact_dedup, language, mixing, queries, simhash
from rxledger.session import ensure_checkpoint_dir, fresh_dir
from rxledger.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, those without a letter.

    If no document is labelled, there is no language to compare with, and every
    document with a letter stays.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.filter(language.has_letter("text"))
    return docs.filter(language.language("text", profiles)["lang_pred"] != language.UNDETERMINED)


def _text_digest() -> Column:
    """Names a document by its text, whatever its id; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_digest")


def _rows(docs: DataFrame) -> DataFrame:
    """Documents by the digest of their text, each whole in ``row``, so that no column of theirs can clash."""
    return docs.select(_text_digest(), F.struct("*").alias("row"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of equal texts, that with the smallest id.

    Of repeated rows one stays, and a row without an id only if its whole group has none.
    """
    return exact_dedup.first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id.

    A document without an id stays only if its whole group has none.  No two texts
    may be equal, as ``drop_exact_copies`` leaves them.
    """
    ensure_checkpoint_dir(spark)
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", _text_digest())
    firsts = docs.select(simhash.simhash("text").alias("simhash"), named.alias("named")).groupBy("simhash").agg(
        F.min("named").alias("first")).checkpoint()
    groups = simhash.fingerprint_groups(firsts.select("simhash", F.col("simhash").alias("node")))
    kept = firsts.join(groups, "simhash").groupBy("component_id").agg(F.min("first").alias("first")).select("first.text_digest")
    return _rows(docs).join(kept, "text_digest", "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its target; copies are rows.

    No two texts may be equal, as ``drop_exact_copies`` leaves them.
    """
    sized = docs.select(_text_digest().alias("doc_id"), "source", mixing.word_count("text").alias("size"))
    taken = mixing.mix(sized, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS), queries.MIX_RATIO)
    copies = taken.filter("copies > 0").select(
        F.col("doc_id").alias("text_digest"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return _rows(docs).join(copies, "text_digest").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document; the result has its tokens as packed ids, their number and digests."""
    return queries.encoded_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = fresh_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
