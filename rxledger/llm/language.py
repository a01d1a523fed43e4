"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order of frequency; a
document gets such a list too, and goes to the language whose profile is nearest
by out-of-place distance: the sum, over the document's n-grams, of how far apart
the two ranks lie, with a fixed distance for n-grams that the profile lacks.

Text is reduced to lower-case letters with one space between words.  N-grams of
one to three characters fit in one 64-bit integer, so they are counted by
sorting integers.  Profiles are learned from all labelled documents: each
task sends the counts of a batch, and Spark sums them by language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile.
PROFILE_SIZE = 300

#: The answer for a text without letters.
UNDETERMINED = "und"

_SPACE, _BITS, _LONGEST = 32, 21, 3

#: Characters whose n-grams are sorted at once, which bounds the memory for a long text.
_BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """By code point: the lower-case letter, or a space for anything but a letter."""
    table = np.full(0x110000, _SPACE, np.int64)
    for c in range(0x110000):
        letter = chr(c)
        if letter.isalpha():
            low = letter.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def _merged(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(grams, return_inverse=True)
    return distinct, np.bincount(at, counts, len(distinct)).astype(np.int64)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, packed into integers, and how often each occurs."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    text = text or ""
    # A text counts as standing between spaces.  Each block starts with the last two
    # characters of the one before, so that n-grams across the border are counted, and once.
    held = np.array([_SPACE])
    for at in range(0, len(text), _BLOCK):
        block = text[at:at + _BLOCK] + (" " if at + _BLOCK >= len(text) else "")
        points = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
        chars = np.concatenate((held, _letters()[points]))
        blank = chars == _SPACE
        chars = chars[~(blank & np.concatenate(([False], blank[:-1])))]
        new = chars[len(held):]
        pairs = chars[:-1] << _BITS | chars[1:]
        triples = pairs[:-1] << _BITS | chars[2:]
        found.append(np.unique(np.concatenate((new[new != _SPACE], pairs[len(held) - 1:], triples)), return_counts=True))
        held = chars[1 - _LONGEST:]
    if len(found) <= 2:
        return found[-1]
    return _merged(np.concatenate([g for g, _ in found]), np.concatenate([n for _, n in found]))


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, equal counts by n-gram."""
    return grams[np.lexsort((grams, -counts))[:size]]


def _batch_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            found = [ngram_counts(t) for t in texts]
            grams, counts = _merged(np.concatenate([g for g, _ in found]), np.concatenate([n for _, n in found]))
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's most frequent n-grams in order, from every labelled document.

    Rows with a null text or language teach nothing.  Only ``size`` integers a
    language reach the caller; there are under 8,000 living languages.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    counts = (rows.mapInPandas(_batch_counts, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Identifier:
    """Ranks documents against a fixed set of profiles."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.size = size
        self.langs = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        #: By language and n-gram: its rank there, or -1; the last column stands for n-grams in no profile.
        self.ranks = np.full((len(self.langs), len(self.grams) + 1), -1)
        for i, lang in enumerate(self.langs):
            self.ranks[i, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score: 1 for its very profile, 0 for no n-gram in common."""
        own = ranked(*ngram_counts(text), self.size)
        if not len(own) or not self.langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, own)
        at[at < len(self.grams)] = np.where(self.grams[at[at < len(self.grams)]] == own[at < len(self.grams)],
                                            at[at < len(self.grams)], len(self.grams))
        ranks = self.ranks[:, at]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(np.argmin(apart))
        return self.langs[best], 1.0 - float(apart[best]) / (self.size * len(own))


def language(text: Column | str, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """Column struct<lang_pred: string, score: double> for a text column.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text when there are no profiles.  Equally near languages go to the first by name.
    """
    identify = Identifier(profiles, size)

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(t) for t in texts], columns=["lang_pred", "score"])
    return of(text)


def has_letter(text: Column | str) -> Column:
    """Whether a text has a letter, and so a language; false for null."""
    @F.pandas_udf("boolean")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
    return of(text)
