"""Token counts by greedy longest match, without building the tokens.

A vocabulary becomes a trie.  Where a text leaves the trie, greedy matching would
take the longest piece so far and start again with the rest.  Failure links say
where it would stand then, and how many pieces it would have taken on the way, so
one pass over the characters, without going back, gives the number of pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rxledger.llm.byte_bpe import CACHED_CHUNKS, chunks, cuts, read_ranks, vocabulary_path


class PieceCounter(dict):
    """Counts pieces of words (byte strings); as a dictionary, remembered counts by chunk of text.

    A node is the number of a string of bytes that starts some piece.  ``step``
    leads from a node and a byte to the next node, ``fail`` to where matching goes
    on once the longest pieces are taken (or -1, if the string can't be cut into
    pieces), and ``popped`` is their number.
    """

    def __init__(self, pieces: Iterable[bytes]):
        super().__init__()
        self.step: list[dict[int, int]] = [{}]
        final = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.step[node]:
                    self.step[node][byte] = len(self.step)
                    self.step.append({})
                    final.append(False)
                node = self.step[node][byte]
            final[node] = node > 0
        self.fail, self.popped = [-1] * len(self.step), [0] * len(self.step)
        ahead = deque([0])
        while ahead:
            parent = ahead.popleft()
            for byte, node in self.step[parent].items():
                ahead.append(node)
                if final[node]:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                at, taken = self.fail[parent], self.popped[parent]
                while at >= 0 and byte not in self.step[at]:
                    taken += self.popped[at]
                    at = self.fail[at]
                if at >= 0:
                    self.fail[node], self.popped[node] = self.step[at][byte], taken

    def count(self, word: bytes) -> int:
        """Number of pieces of a word; 1, the unknown piece, where greedy matching gets stuck."""
        node = taken = 0
        step, fail, popped = self.step, self.fail, self.popped
        for byte in word:
            while byte not in step[node]:
                taken += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = step[node][byte]
        while node > 0:
            taken += popped[node]
            node = fail[node]
        return taken if node == 0 else 1

    def __missing__(self, chunk: str) -> int:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        count = self[chunk] = sum(self.count(word.encode("utf-8", "surrogatepass")) for word in cuts(chunk))
        return count

    def total(self, text: str | None) -> int:
        """Number of pieces of a text, cut into words first; 0 for null."""
        return sum(sum(map(self.__getitem__, found)) for found in chunks(text))


@lru_cache(maxsize=2)
def _counter(pieces: tuple[bytes, ...]) -> PieceCounter:
    return PieceCounter(pieces)


def count_pieces(spark: SparkSession, text: Column | str, path: str | None = None) -> Column:
    """Column (bigint) with the number of word pieces of a text column; 0 for a null or empty text.

    ``path`` is a rank file whose byte strings are the pieces; those that start a
    word begin with a space.  A text is cut into words as for byte-level BPE.
    """
    pieces = spark.sparkContext.broadcast(tuple(read_ranks(path or vocabulary_path())))

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(map(_counter(pieces.value).total, texts), dtype="int64")
    return counted(text)
