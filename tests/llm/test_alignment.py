"""Tokenizer alignment against a version that compares all tokens of whole texts."""

import hashlib
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from rxledger.llm import alignment
from rxledger.llm.byte_bpe import BYTE_CHARS, vocabulary_path

TEXTS = [None, "", " ", "  ", "\n", "a ", " a", "Hello world", "Hello world", "hello  wide \n\n world \t", "tab\tnew\nline x", "naïve — déjà 数据 🙂🙂",
         "<|endoftext|> </s> <0x41>", "an ▁ odd sign", "under▁score", "can't we'll 12345 67,89", "\x1c a\x1d b \x85c d  e", "x" * 3000,
         " ".join(f"word{i % 70}" for i in range(3000)), "Hello world"]


def plain_tokens(text):
    """Ids and bytes of both tokenizers over a whole text, or None if either changes it."""
    first = Tokenizer.from_file(vocabulary_path(name="byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(name="piece_bpe_32k.model"))
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    raw_a = [bytes(BYTE_CHARS.index(c) for c in first.id_to_token(i)) for i in a]
    raw_b = [bytes.fromhex(p[3:5]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
    whole = (" " + text).encode()
    return list(zip(a, raw_a)), list(zip(b, raw_b)), b"".join(raw_a) == whole == b"".join(raw_b)


def placed(tokens):
    at, out = 0, []
    for i, raw in tokens:
        out.append((i, at, at + len(raw)))
        at += len(raw)
    return out


def plain_alignment(texts):
    """Per text: n_a, n_b, n_groups, n_links, n_best, count_sum, digest, by trying all pairs of near tokens."""
    aligned = []
    for text in texts:
        a, b, whole = plain_tokens(text) if text else ([], [], False)
        a, b = (placed(a), placed(b)) if whole else ([], [])
        links = [(x, y) for x, s, e in a for y, t, f in b[max(0, s // 4 - 9):] if s < f and t < e] if len(a) < 2000 else [
            (x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in (a, b))
                          for start, end in zip([0, *cuts], cuts))
        aligned.append((len(a), len(b), len(cuts), links, hashlib.sha256(groups.encode()).hexdigest() if a else ""))
    counts = Counter(link for *_, links, _ in aligned for link in links)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    return [(n_a, n_b, n_groups, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for n_a, n_b, n_groups, links, digest in aligned]


def test_alignment_of_odd_texts(spark):
    expected = plain_alignment(TEXTS)
    assert sum(not e[0] for e in expected) > 3 and max(e[5] for e in expected) > 1000
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, digest string, copies string")
    for broadcast_pairs in (alignment.BROADCAST_PAIRS, 0):
        got = alignment.align_documents(docs, broadcast_pairs=broadcast_pairs)
        assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        assert [tuple(r)[1:] for r in sorted(got.collect())] == expected


def test_long_texts_are_taken_in_portions(monkeypatch):
    aligner = alignment.Aligner(vocabulary_path(name="byte_bpe_50k.json"), vocabulary_path(name="piece_bpe_32k.model"))
    texts = [t for t in TEXTS if t]
    measures, digests, owner, pair, n = aligner.align_texts(texts)
    monkeypatch.setattr(alignment, "_STRETCH", 50)
    portions = aligner.align_texts(texts)
    assert (portions[0] == measures).all() and portions[1] == digests

    def tallied(owner, pair, n):
        total = Counter()
        for key, count in zip(zip(owner.tolist(), pair.tolist()), n.tolist()):
            total[key] += count
        return total
    assert tallied(*portions[2:]) == tallied(owner, pair, n)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same"), (None, None)], "doc_id long, text string")
    got = alignment.align_documents(docs).collect()
    assert sorted((str(r.doc_id), r.n_a, r.count_sum) for r in got) == [("1", 1, 3), ("1", 1, 3), ("None", 0, 0), ("None", 1, 3)]
    assert alignment.align_documents(docs.limit(0)).count() == 0
