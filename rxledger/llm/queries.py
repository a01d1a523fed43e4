"""The operators applied to whole tables, with their production parameters.

Every function takes ``(spark, tables_dir)`` and returns one row per document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.llm import (alignment, byte_bpe, decontamination, exact_dedup, language, mixing, personal_data, piece_counts, quality,
                          secret_scan, simhash, spans, vector_codes, warc)
from rxledger.session import fresh_dir
from rxledger.sources.tables import read_table

#: Documents are dealt into so many parts by a checksum of their id; one part is held out from learning.
FOLDS, HELD_OUT_FOLD = 4, 2

#: Weights of sources in their order, and the size of the mix against that of all documents.
SOURCE_WEIGHTS, MIX_RATIO = (5, 2, 1), 1.5


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id that it reaches over near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", simhash.hex_digits("simhash").alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts, of which the newest, with the largest id, stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), keep="largest")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages, written to archives and read back."""
    folder = fresh_dir(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from learning, to measure accuracy on."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT_FOLD


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language, learned from the documents that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = language.learn_profiles(docs.filter(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language.language("text", profiles).alias("found")).select(
        "doc_id", "held_out", "found.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), MIX_RATIO)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measures and whether it meets the quality rules."""
    return quality.quality(read_table(spark, tables_dir, "documents"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of each document: counts and digest of the known forms, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_data("text", personal_data.learn_potentials(docs)).alias("f"))
    return found.select(
        "doc_id", *[F.size(spans.of_kinds("f.known", (k,))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(spans.as_text("f.known"), 256).alias("base_sha256"), spans.as_text("f.found").alias("spans"))


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Each document's packed tokens, their number and digest, and the digest of the bytes they decode to."""
    tokenizer = byte_bpe.Tokenizer(docs.sparkSession)
    ids = docs.select("doc_id", tokenizer.encode("text").alias("ids"))
    return ids.select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``encoded_documents`` over all documents, without the tokens themselves."""
    return encoded_documents(read_table(spark, tables_dir, "documents")).drop("ids")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts and digest of the known forms, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_scan.secrets("text", secret_scan.learn_ratios(docs)).alias("found"))
    return found.select(
        "doc_id", *[F.size(spans.of_kinds("found", (k,))).cast("long").alias(f"n_{k}") for k in secret_scan.PATTERN_KINDS],
        F.sha2(spans.as_text(spans.of_kinds("found", secret_scan.PATTERN_KINDS)), 256).alias("base_sha256"),
        spans.as_text("found").alias("spans"))


def document_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of greedy word pieces of each document, to plan batches without tokenising."""
    return read_table(spark, tables_dir, "documents").select("doc_id", piece_counts.count_pieces(spark, "text").alias("n_pieces"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokenizer align on each document."""
    return alignment.align_documents(read_table(spark, tables_dir, "documents"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's code and error."""
    return vector_codes.compress(read_table(spark, tables_dir, "embeddings"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    found = decontamination.find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "row.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))
