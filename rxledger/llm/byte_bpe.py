"""Byte-level BPE encoding and decoding with a sentencepiece model made from the vocabulary.

A vocabulary file lists byte strings with their ranks.  Each byte gets a printable
character, so every byte string becomes a piece of text; the serialised model
holds the pieces in order of rank, scored by negative rank, and leaves text as it
is.  Sentencepiece then joins the neighbours of lowest rank first, which is the
merge order of the vocabulary.  Texts are cut by the split pattern and each cut is
encoded on its own; ids are turned back into bytes by the inverse mapping.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

#: How a text is cut before encoding: English endings, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_CUTS = regex.compile(SPLIT_PATTERN)

#: White space as the split pattern understands it, and everything else.
_SPACE, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"

#: The same cuts with letters, digits and signs joined: what lies between two of these is cut on its own.
_CHUNK = re.compile(rf" ?{_INK}+|{_SPACE}+(?!{_INK})|{_SPACE}+")
_BOUNDARY = re.compile(rf"(?<={_INK})(?= {_INK})")

#: Characters cut at once, which bounds the memory for a long text.
_STRETCH = 1 << 20

#: Chunks whose ids are looked up together.
_SETTLED = 1 << 17

#: Distinct chunks that a worker remembers; when they are more, it starts afresh.
CACHED_CHUNKS = 500_000

#: A printable character for each byte: itself where it is printable, else one from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_CHARS = "".join(chr(b) if b in _PRINTABLE else chr(0x100 + _OTHERS.index(b)) for b in range(256))


def printable(data: bytes) -> str:
    """The bytes as a string of their characters."""
    return codecs.charmap_decode(data, "strict", BYTE_CHARS)[0]


def chunks(text: str | None) -> Iterator[list[str]]:
    """Lists of pieces of a text, in order, whose cuts don't depend on one another."""
    text, at = text or "", 0
    while at < len(text):
        boundary = _BOUNDARY.search(text, at + _STRETCH)
        end = boundary.start() if boundary else len(text)
        yield _CHUNK.findall(text[at:end])
        at = end


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the folder of tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> list[bytes]:
    """Byte strings of a rank file (base64, space, rank on each line), in order of rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def serialised_model(pieces: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks of the pieces; the id after the last is unknown."""
    model = sentencepiece_model_pb2.ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=printable(piece), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=model.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model.trainer_spec.BPE
    model.trainer_spec.unk_id = len(pieces)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def cuts(chunk: str) -> list[str]:
    """The cuts of a chunk by the split pattern; one of letters only, after a space at most, is a cut itself."""
    return [chunk] if chunk.strip(" ").isalpha() else _CUTS.findall(chunk)


class Codec:
    """Encodes and decodes texts, and remembers the ids of chunks and cuts."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pieces
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialised_model(pieces))
        self.known: dict[str, bytes] = {}

    def _learn(self, found: list[list[str]]) -> None:
        if len(self.known) > CACHED_CHUNKS:
            self.known = {}
        by_chunk = {chunk: cuts(chunk) for chunk in set(filterfalse(self.known.__contains__, chain(*found)))}
        new = list(set(filterfalse(self.known.__contains__, chain(*by_chunk.values()))))
        if new:
            encoded = self.model.encode([printable(cut.encode("utf-8", "surrogatepass")) for cut in new], num_threads=1)
            self.known.update(zip(new, (struct.pack(f"<{len(ids)}I", *ids) for ids in encoded)))
        for chunk, own in by_chunk.items():
            if len(own) > 1:
                self.known[chunk] = b"".join(map(self.known.__getitem__, own))

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; empty for null."""
        packed: list[list[bytes]] = []
        held: list[list[str]] = []
        owners: list[int] = []
        size = 0

        def settle() -> None:
            self._learn(held)
            for owner, found in zip(owners, held):
                packed[owner].append(b"".join(map(self.known.__getitem__, found)))
            held.clear()
            owners.clear()

        for text in texts:
            packed.append([])
            for found in chunks(text):
                held.append(found)
                owners.append(len(packed) - 1)
                size += len(found)
                if size > _SETTLED:
                    settle()
                    size = 0
        settle()
        return [b"".join(parts) for parts in packed]

    def decode(self, packed: bytes | None) -> bytes:
        """Bytes of the text that the ids encode; empty for null."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(pieces: tuple[bytes, ...]) -> Codec:
    return Codec(list(pieces))


class Tokenizer:
    """Columns that encode and decode with one vocabulary.

    The file is read where the job is started; tasks get its pieces by broadcast,
    a few megabytes whatever the size of the data.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._pieces = spark.sparkContext.broadcast(tuple(read_ranks(path or vocabulary_path())))

    def encode(self, text: Column | str) -> Column:
        """Packed ids (binary, four bytes a token, lowest first); a null or empty text has none.

        Special tokens are not looked for: their text is encoded like any other.
        """
        pieces = self._pieces

        @F.pandas_udf("binary")
        def encoded(texts: pd.Series) -> pd.Series:
            return pd.Series(_codec(pieces.value).encode_all(texts), dtype=object)
        return encoded(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes (binary) that packed ids stand for; ``cast("string")`` gives the text."""
        pieces = self._pieces

        @F.pandas_udf("binary")
        def decoded(packed: pd.Series) -> pd.Series:
            return packed.map(_codec(pieces.value).decode)
        return decoded(ids)
