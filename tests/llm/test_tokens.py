"""Byte-level BPE against another library, round trips, and piece counts against greedy matching."""

import random
import struct

import tiktoken

from rxledger.llm.byte_bpe import SPLIT_PATTERN, Codec, Tokenizer, read_ranks, vocabulary_path
from rxledger.llm.piece_counts import PieceCounter, count_pieces

PIECES = read_ranks(vocabulary_path())


def odd_strings(n):
    rng = random.Random(3)
    draw = [lambda: rng.randrange(32, 127), lambda: rng.randrange(0, 0x250), lambda: rng.randrange(0x250, 0xD7FF),
            lambda: rng.randrange(0x1F300, 0x1F6FF), lambda: 32, lambda: 10, lambda: 39]
    return ["".join(chr(rng.choice(draw)()) for _ in range(rng.randrange(1, 30))) for _ in range(n)] + [
        "", "<|endoftext|>", "  a  b \n\n c", "can't WE'LL", "x" * 3000, "word " * 300_000 + "\n\n"]


def test_ids_equal_another_librarys_and_decode_to_the_text():
    other = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks={piece: rank for rank, piece in enumerate(PIECES)})
    codec, texts = Codec(PIECES), odd_strings(3000)
    for text, packed in zip(texts, codec.encode_all(texts)):
        assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == other.encode_ordinary(text)
        assert codec.decode(packed) == text.encode()


def test_columns_handle_nulls_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "héllo wörld"), (3, "héllo wörld")], "doc_id long, text string")
    tokenizer = Tokenizer(spark)
    back = docs.select("text", tokenizer.encode("text").alias("ids")).select("text", tokenizer.decode("ids").cast("string").alias("t"))
    assert all(r.t == (r.text or "") for r in back.collect())
    assert [r[0] for r in docs.select(count_pieces(spark, "text")).collect()][:2] == [0, 0]
    assert docs.limit(0).select(tokenizer.encode("text"), count_pieces(spark, "text")).count() == 0


def greedy(word, pieces):
    """Number of longest pieces from left to right; 1 if there is none at some place."""
    taken = at = 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in pieces), None)
        if end is None:
            return 1
        taken, at = taken + 1, end
    return taken


def test_piece_counts_equal_greedy_matching():
    rng = random.Random(5)
    for _ in range(300):
        pieces = {bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 6))) for _ in range(rng.randrange(1, 12))}
        counter = PieceCounter(pieces)
        for _ in range(60):
            word = bytes(rng.choice(b"abc") for _ in range(rng.randrange(0, 14)))
            assert counter.count(word) == greedy(word, pieces), (word, pieces)


def test_piece_counts_with_a_real_vocabulary():
    counter, pieces = PieceCounter(PIECES), set(PIECES)
    for word in ("hello", " unbelievable", " héllo", "12345", "x" * 500):
        assert counter.count(word.encode()) == greedy(word.encode(), pieces)
    assert counter.total(" unbelievable hello") == greedy(b" unbelievable", pieces) + greedy(b" hello", pieces)
