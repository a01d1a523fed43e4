"""Secrets in text: known forms, and random strings told apart by Markov models.

Assignments to password-like names, access keys and long hexadecimal strings are
found by pattern.  Other long tokens are judged by two character models, one of
random strings and one of ordinary words and identifiers: a token whose characters
follow one another as in random strings has a high log-likelihood ratio.

The labels come from the texts themselves: values found by pattern teach the
random model, all other text the ordinary one.  Each task adds up its own pairs of
characters, and the sums have a fixed size.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.llm.spans import SPANS, Covered, Span

#: Kinds found by pattern, in the order in which spans that start together are listed.
PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_MIXED = re.compile(r"(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])")
MIN_VALUE = 6

#: Log-likelihood ratio from which a token counts as random: about one token in 20,000 is expected to be a secret.
MIN_RATIO = 10.0

#: Characters of tokens; all others count as 0.
_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_SIZE = len(_ALPHABET) + 1
_CLASSES = np.zeros(256, np.int64)
_CLASSES[np.frombuffer(_ALPHABET.encode(), np.uint8)] = np.arange(1, _SIZE)


def pattern_spans(text: str) -> list[tuple[Span, str]]:
    """Spans of known forms with their secret values, by start, then kind."""
    found = [(("assign", m.start(), m.end()), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(("access", m.start(), m.end()), m[0]) for m in _ACCESS.finditer(text)]
    found += [(("hex", m.start(), m.end()), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda f: f[0][1])


def _pairs(text: str) -> np.ndarray:
    """Cells of the pairs of neighbours among token characters."""
    chars = _CLASSES[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]
    first, second = chars[:-1], chars[1:]
    return (first * _SIZE + second)[(first > 0) & (second > 0)]


def _batch_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    everything, secret = np.zeros(_SIZE ** 2, np.int64), np.zeros(_SIZE ** 2, np.int64)
    for batch in batches:
        for text in batch["text"]:
            everything += np.bincount(_pairs(text), minlength=_SIZE ** 2)
            for _, value in pattern_spans(text):
                secret += np.bincount(_pairs(value), minlength=_SIZE ** 2)
    cells = np.flatnonzero(everything)
    yield pd.DataFrame({"cell": cells, "ordinary": np.maximum(everything - secret, 0)[cells], "random": secret[cells]})


def learn_ratios(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-likelihood ratio, random over ordinary, of each character after each other.

    Every pair starts with a count of one, so without any text the ratio is 0.
    """
    counted = (docs.select(F.col(text_col).alias("text")).dropna()
               .mapInPandas(_batch_pairs, "cell long, ordinary long, random long")
               .groupBy("cell").agg(F.sum("ordinary"), F.sum("random")).collect())
    counts = np.ones((2, _SIZE ** 2))
    for cell, ordinary, random in counted:
        counts[:, cell] += ordinary, random
    ordinary, random = np.log(counts.reshape(2, _SIZE, _SIZE) / counts.reshape(2, _SIZE, _SIZE).sum(axis=2, keepdims=True))
    return random - ordinary


def find(text: str | None, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> list[Span]:
    """All secrets of a text by start, then kind; random tokens only where no known form lies."""
    text = text or ""
    known = [span for span, _ in pattern_spans(text)]
    flat, covered = ratios.ravel(), Covered(known)
    added = [span for m in _TOKEN.finditer(text)
             if _MIXED.match(m[0]) and flat[_pairs(m[0])].sum() >= min_ratio
             and not covered.touches(span := ("random", m.start(), m.end()))]
    return sorted(known + added, key=lambda s: s[1])


def secrets(text: Column | str, ratios: np.ndarray, min_ratio: float = MIN_RATIO) -> Column:
    """Column of spans with kinds assign, access, hex and random; empty for a null or empty text."""
    @F.pandas_udf(SPANS)
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find(t, ratios, min_ratio)] for t in texts],
                         dtype=object)
    return of(text)
