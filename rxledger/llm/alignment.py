"""Alignment of two tokenizers over a corpus: which tokens of one cover which of the other.

Documents with the same text are aligned once.  The texts are shuffled whole, so
copies meet and leave one row with their number; that text is tokenised by a
byte-level BPE (the first tokenizer, which reads a space before the text) and by a
sentencepiece model (the second, which puts that space itself).  Both cut the same
bytes, so each cut of either one ends a link: a pair of tokens whose bytes overlap.

Links are counted over the corpus by their pair of ids, each text weighing as many
times as it has copies.  The counts then go back to the texts, and from these to
all documents that hold them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxledger.llm.byte_bpe import BYTE_CHARS, vocabulary_path
from rxledger.session import fresh_dir

#: A word with the space before it.  Neither tokenizer joins a sign and a space after it,
#: so the words of a text can be tokenised on their own.  Space at the end stays with the last word.
_WORD = re.compile(r" \s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?")
_BOUNDARY = re.compile(r"(?<=\S)(?= \s*\S)")

#: Characters tokenised at once, which bounds the memory for long texts and many short ones.
_STRETCH = 1 << 21

#: Words that the first tokenizer gets at once, as it keeps much beside their ids until they are read.
_ENCODED = 4096

#: Pairs of ids up to which their counts are sent to all tasks; a larger table is joined by shuffle.
BROADCAST_PAIRS = 2_000_000

#: A pair of ids is one number: the first id above so many bits, the second below.
_ID_BITS = 32

MEASURES = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = ("digest binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
           "groups_sha256 string, pairs array<struct<pair: bigint, n: bigint>>")


def _ends(ids: list[list[int]], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and the offset at which each one's bytes end."""
    flat = np.fromiter(chain.from_iterable(ids), np.int64)
    return flat, np.cumsum(sizes[flat])


def _per_word(sorted_ends: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
    """How many of the offsets lie in each word."""
    return np.diff(np.searchsorted(sorted_ends, word_ends, "right"), prepend=0)


class Aligner:
    """Aligns texts by a byte-level BPE file and a sentencepiece model file."""

    def __init__(self, first: str, second: str):
        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        byte_of = {c: b for b, c in enumerate(BYTE_CHARS)}
        n_first, n_second = self.first.get_vocab_size(), self.second.get_piece_size()
        # Special tokens never come out, whatever characters they are written with.
        self.first_bytes = [bytes(byte_of.get(c, 0) for c in self.first.id_to_token(i)) for i in range(n_first)]
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(n_second)))]
        self.first_sizes = np.array([len(b) for b in self.first_bytes])
        self.second_sizes = np.array([len(b) for b in self.second_bytes])
        # Every id as text before each sign that can follow it.
        self.named = np.array([f"{i}{sign}" for sign in ",|;" for i in range(max(n_first, n_second))], object)

    def _given_back(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> bool:
        """Whether the bytes of either tokenizer's tokens, put together, are those of the words, one by one."""
        raw = "".join(words).encode()
        sizes = np.cumsum([len(w.encode()) for w in words])
        return all(b"".join(map(pieces.__getitem__, chain.from_iterable(ids))) == raw and
                   np.array_equal(np.concatenate([[0], _ends(ids, own)[1]])[np.cumsum(list(map(len, ids)))], sizes)
                   for pieces, own, ids in ((self.first_bytes, self.first_sizes, a), (self.second_bytes, self.second_sizes, b)))

    def align_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[str | None]]:
        """Measures of each word, the links of all words in order, and the groups of each word as text.

        A link is one number made of its two ids (``pair_ids`` takes it apart).  A word that
        the tokens don't give back byte for byte has no groups (None) and no links.
        """
        a = [e.ids for at in range(0, len(words), _ENCODED)
             for e in self.first.encode_batch_fast(words[at:at + _ENCODED], add_special_tokens=False)]
        b = self.second.encode([w[1:] for w in words], num_threads=1)
        whole = [True] * len(words)
        if not self._given_back(words, a, b):
            whole = [self._given_back([w], [x], [y]) for w, x, y in zip(words, a, b)]
            a, b = [x if ok else [] for x, ok in zip(a, whole)], [y if ok else [] for y, ok in zip(b, whole)]
        (a_ids, a_ends), (b_ids, b_ends) = _ends(a, self.first_sizes), _ends(b, self.second_sizes)
        word_ends = np.concatenate([[0], a_ends])[np.cumsum(list(map(len, a)))]
        # Ends that both have stand in the merged offsets twice.
        merged = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        again = np.diff(merged, prepend=0) == 0
        link_ends, group_ends = merged[~again], merged[again]
        links = a_ids[np.searchsorted(a_ends, link_ends)] << _ID_BITS | b_ids[np.searchsorted(b_ends, link_ends)]

        n_a, n_b = np.array([len(x) for x in a]), np.array([len(y) for y in b])
        measures = np.stack([n_a, n_b, _per_word(group_ends, word_ends), _per_word(link_ends, word_ends)])
        a_group, b_group = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        size = len(self.named) // 3
        signs = np.concatenate([a_ids + size * (group_ends[a_group] == a_ends), b_ids + 2 * size * (group_ends[b_group] == b_ends)])
        text, ends = self.named[signs[order]].tolist(), np.cumsum(n_a + n_b).tolist()
        groups = ["".join(text[start:end])[:-1] if ok else None for start, end, ok in zip([0, *ends], ends, whole)]
        return measures, links, groups

    def align_texts(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Measures and digest of the groups of each text, and its links: owner, pair and number, by owner."""
        totals, whole = np.zeros((len(MEASURES), len(texts)), np.int64), np.ones(len(texts), bool)
        digests = [hashlib.sha256() for _ in texts]
        found = []
        for held in _stretches(texts):
            distinct = list(dict.fromkeys(chain.from_iterable(own for *_, own in held)))
            measures, links, groups = self.align_words(distinct)
            groups_of, number = dict(zip(distinct, groups)), dict(zip(distinct, range(len(distinct))))
            for row, first, own in held:
                parts = list(map(groups_of.__getitem__, own))
                if None in parts:
                    whole[row] = False
                else:
                    digests[row].update((("" if first else ";") + ";".join(parts)).encode())
            word = np.fromiter(map(number.__getitem__, chain.from_iterable(own for *_, own in held)), np.int64)
            owner = np.repeat([row for row, *_ in held], [len(own) for *_, own in held])
            for total, measure in zip(totals, measures):
                total += np.bincount(owner, measure[word], len(texts)).astype(np.int64)
            count = measures[-1][word]
            starts = np.cumsum(measures[-1]) - measures[-1]
            at = np.arange(count.sum()) + np.repeat(starts[word] - (np.cumsum(count) - count), count)
            found.append(_tally(np.repeat(owner, count), links[at]))
        owner, pair, n = map(np.concatenate, zip(*found)) if found else np.zeros((3, 0), np.int64)
        kept = whole[owner]
        return totals * whole, [d.hexdigest() if ok else "" for d, ok in zip(digests, whole)], owner[kept], pair[kept], n[kept]


def _tally(owner: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each pair of each owner, by owner."""
    distinct, place = np.unique(pair, return_inverse=True)
    key, n = np.unique(owner * max(1, len(distinct)) + place, return_counts=True)
    return key // max(1, len(distinct)), distinct[key % max(1, len(distinct))], n


def _stretches(texts: list[str]) -> Iterator[list[tuple[int, bool, list[str]]]]:
    """The words of all texts in portions of bounded size: text number, whether its start, and words."""
    held, size = [], 0
    for row, text in enumerate(texts):
        spaced, at = " " + text, 0
        while at < len(spaced):
            boundary = _BOUNDARY.search(spaced, at + _STRETCH)
            part = spaced[at:boundary.start() if boundary else len(spaced)]
            held.append((row, at == 0, _WORD.findall(part) or [part]))
            at, size = at + len(part), size + len(part)
            if size >= _STRETCH:
                yield held
                held, size = [], 0
    if held:
        yield held


@lru_cache(maxsize=2)
def _aligner(first: str, second: str) -> Aligner:
    return Aligner(first, second)


def pair_ids(pair: Column | str) -> tuple[Column, Column]:
    """The ids of a pair: of the first tokenizer and of the second."""
    pair = F.col(pair) if isinstance(pair, str) else pair
    return F.shiftright(pair, _ID_BITS).cast("int"), pair.bitwiseAND((1 << _ID_BITS) - 1).cast("int")


def align_distinct(docs: DataFrame, text_col: str = "text", first: str | None = None, second: str | None = None) -> DataFrame:
    """Every distinct text's digest, number of copies, measures, groups and pairs; null and empty ones are left out.

    ``first`` and ``second`` are the files of the tokenizers, readable on every worker.
    """
    first, second = first or vocabulary_path(name="byte_bpe_50k.json"), second or vocabulary_path(name="piece_bpe_32k.model")

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(first, second)
        for batch in batches:
            measures, groups, owner, pair, n = aligner.align_texts(batch["text"].to_pylist())
            offsets = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            pairs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(pair), pa.array(n)], ["pair", "n"]))
            yield pa.RecordBatch.from_arrays([batch["digest"], batch["copies"], *map(pa.array, measures), pa.array(groups, pa.string()), pairs],
                                             ["digest", "copies", *MEASURES, "groups_sha256", "pairs"])

    text = docs.select(F.col(text_col).alias("text")).filter("text != ''")
    distinct = text.groupBy("text").agg(F.count("*").alias("copies"))
    return distinct.select(_digest("text").alias("digest"), "copies", "text").mapInArrow(aligned, ALIGNED)


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(text, 256))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus join each pair, and whether no other pair of its second id has more."""
    pairs = aligned.select("copies", F.inline("pairs")).groupBy("pair").agg(F.sum(F.col("n") * F.col("copies")).alias("links"))
    # As many rows share a second id as there are first ids at most.
    highest = F.max("links").over(Window.partitionBy(pair_ids("pair")[1]))
    return pairs.select("pair", "links", (F.col("links") == highest).alias("best"))


def align_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", first: str | None = None,
                    second: str | None = None, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How two tokenizers align on each document.

    One row per row of ``docs``, repeated and null ids too: ``n_a`` and ``n_b`` tokens,
    ``n_groups`` cuts that both make, ``n_links`` overlapping tokens, ``n_best`` links whose
    pair is the corpus's most frequent for its second id (ties included), ``count_sum``, the
    frequencies of its links summed, and ``groups_sha256``.  A null or empty text, or one that
    the tokens don't give back byte for byte, has zeros and an empty digest.  Texts of any
    length are taken in portions.  Other columns are not read, so their names can't clash.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "alignment")
    align_distinct(docs, text_col, first, second).withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    pair_counts(texts).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    if counts.count() <= broadcast_pairs:
        counts = F.broadcast(counts)
    sums = texts.select("number", F.inline("pairs")).join(counts, "pair").groupBy("number").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("links")).alias("count_sum"))
    measured = texts.drop("pairs", "copies").join(sums, "number", "left").drop("number")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*MEASURES, "n_best", "count_sum")]
    return docs.select(F.col(id_col).alias("id"), _digest(text_col).alias("digest")).join(measured, "digest", "left").select(
        F.col("id").alias(id_col), *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
