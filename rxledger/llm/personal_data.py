"""Personal data in text: known forms, and what a skip-chain model infers from them.

E-mail addresses, IP addresses, payment cards and telephone numbers are found by
pattern.  A conditional random field then labels every token that holds a digit
or an @.  Neighbouring tokens share a potential, and so do occurrences of the
same token however far apart, so a number that is recognised in one place is
recognised where it recurs without its prefix.  Loopy message passing brings the
labels of a document into agreement.

The potentials are estimated piece by piece from counts over all texts, labelled
by the patterns.  Features are hashed, so the counts have a fixed size.  All
documents of a batch form one graph, without links between documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.llm.spans import SPANS, Covered, Span

KINDS = ("email", "ip", "card", "phone")

#: Characters before the @ of an address.
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

_TELLING = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_EDGES = re.compile(r"^[^\w+@(]+|[^\w)]+$")

#: Hashed features of each sort.
BUCKETS = 1 << 12
_SORTS = ("shape", "before", "after")
_LABELS = len(KINDS) + 1

#: Probability from which a label adds a span.
MIN_PROBABILITY = 0.9
_ROUNDS, _DAMPING = 12, 0.5


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of known forms by kind, then start."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            free = m.end()
    if not _TELLING.search(text):
        return found
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(int(part.lstrip("0")[:4] or 0) <= 255 for part in m[0].split("."))]
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, m.start(), m.end()))
    return found


@dataclass
class Graph:
    """Tokens of texts and the links among them."""

    spans: list[tuple[int, int]]
    features: np.ndarray  # by token: a bucket for each sort
    labels: np.ndarray  # by token: 0, or 1 + the kind of the pattern span over it
    links: np.ndarray  # (first token, second token, 0 for neighbours or 1 for the same token again)


def _features(core: str, before: str, after: str) -> list[int]:
    digits = _NOT_DIGIT.sub("", core)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", core))[:40] + str(len(digits) > 12 and luhn(digits))
    return [crc32(f.encode("utf-8", "surrogatepass")) % BUCKETS for f in (shape, before[-20:].lower(), after[:20].lower())]


def graph_of(text: str, known: list[Span]) -> Graph:
    """The graph of one text; a token is linked to its next occurrence only, so links grow with tokens."""
    words = list(_WORD.finditer(text)) if _TELLING.search(text) else []
    spans, features, labels, links = [], [], [], []
    last, seen = -2, {}
    by_start = sorted((s, e, k) for k, s, e in known)
    at = 0
    for i, word in enumerate(words):
        if not _TELLING.search(word[0]):
            continue
        core = _EDGES.sub("", word[0]) or word[0]
        start = word.start() + word[0].index(core)
        while at < len(by_start) and by_start[at][1] <= start:
            at += 1
        over = next((k for s, e, k in by_start[at:at + len(KINDS)] if s < start + len(core) and start < e), None)
        node = len(spans)
        spans.append((start, start + len(core)))
        features.append(_features(core, words[i - 1][0] if i else "", words[i + 1][0] if i + 1 < len(words) else ""))
        labels.append(1 + KINDS.index(over) if over else 0)
        if last == i - 1:
            links.append((node - 1, node, 0))
        key = re.sub(r"\W+", "", core).lower()
        if key in seen:
            links.append((seen[key], node, 1))
        last, seen[key] = i, node
    return Graph(spans, np.array(features, np.int64).reshape(-1, len(_SORTS)), np.array(labels, np.int64),
                 np.array(links, np.int64).reshape(-1, 3))


def _batch_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of (factor, key, label): features with labels, and pairs of linked labels."""
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            graph = graph_of(text, pattern_spans(text))
            for sort in range(len(_SORTS)):
                counts.update(zip([sort] * len(graph.labels), graph.features[:, sort].tolist(), graph.labels.tolist()))
            for a, b, again in graph.links.tolist():
                counts[len(_SORTS) + again, int(graph.labels[a]), int(graph.labels[b])] += 1
    yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["factor", "key", "label", "n"])


@dataclass
class Potentials:
    """Log potentials of the features (sort, bucket, label) and of links (sort, label, label)."""

    features: np.ndarray
    links: np.ndarray


def learn_potentials(docs: DataFrame, text_col: str = "text") -> Potentials:
    """Potentials from all texts.

    A token of a shape never seen counts as no personal data; other unseen features
    and pairs say nothing about the label.
    """
    counted = (docs.select(F.col(text_col).alias("text")).dropna()
               .mapInPandas(_batch_counts, "factor int, key int, label int, n long")
               .groupBy("factor", "key", "label").agg(F.sum("n")).collect())
    features, links = np.zeros((len(_SORTS), BUCKETS, _LABELS)), np.zeros((2, _LABELS, _LABELS))
    for factor, key, label, n in counted:
        (features[factor] if factor < len(_SORTS) else links[factor - len(_SORTS)])[key, label] += n
    prior = features[0].sum(axis=0) + 1
    prior /= prior.sum()
    features[0] += np.where(np.arange(_LABELS) == 0, 1.0, 0.01)
    features[1:] += prior
    features = np.log(features / features.sum(axis=2, keepdims=True)) - np.log(prior)
    features[0] += np.log(prior)
    links += np.outer(prior, prior)
    links /= links.sum(axis=(1, 2), keepdims=True)
    return Potentials(features, np.log(links) - np.log(links.sum(axis=2, keepdims=True)) - np.log(links.sum(axis=1, keepdims=True)))


def beliefs(unary: np.ndarray, links: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Probabilities of the labels of each token after loopy message passing."""
    source, target = np.concatenate((links[:, 0], links[:, 1])), np.concatenate((links[:, 1], links[:, 0]))
    shared = np.concatenate((pairs[links[:, 2]], pairs[links[:, 2]].transpose(0, 2, 1)))
    back = np.roll(np.arange(len(source)), len(links))
    sent = np.zeros((len(source), unary.shape[1]))
    total = unary.copy()
    for _ in range(_ROUNDS if len(links) else 0):
        told = np.logaddexp.reduce((total[source] - sent[back])[:, :, None] + shared, axis=1)
        sent = _DAMPING * sent + (1 - _DAMPING) * (told - told.max(axis=1, keepdims=True))
        total = unary.copy()
        np.add.at(total, target, sent)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def find_all(texts: list[str], potentials: Potentials, min_probability: float = MIN_PROBABILITY) -> list[list[Span]]:
    """The spans of each text by kind, then start; inferred ones only where no known form lies."""
    known = [pattern_spans(t) for t in texts]
    graphs = [graph_of(t, k) for t, k in zip(texts, known)]
    starts = np.cumsum([0] + [len(g.spans) for g in graphs])
    features = np.concatenate([g.features for g in graphs] or [np.empty((0, len(_SORTS)), np.int64)])
    if not len(features):
        return known
    links = np.concatenate([g.links + [at, at, 0] for g, at in zip(graphs, starts)])
    unary = sum(potentials.features[sort][features[:, sort]] for sort in range(len(_SORTS)))
    labels = np.concatenate([g.labels for g in graphs])
    unary[labels > 0] = np.where(np.arange(_LABELS) == labels[labels > 0, None], 0.0, -50.0)
    sure = beliefs(unary, links, potentials.links)
    best = sure.argmax(axis=1)
    covered: dict[int, Covered] = {}
    for node in np.flatnonzero((best > 0) & (labels == 0) & (sure.max(axis=1) >= min_probability)):
        doc = int(np.searchsorted(starts, node, side="right")) - 1
        span = (KINDS[best[node] - 1], *graphs[doc].spans[node - starts[doc]])
        # Tokens don't overlap one another, so only known forms can be in the way.
        if doc not in covered:
            covered[doc] = Covered(known[doc])
        if not covered[doc].touches(span):
            known[doc].append(span)
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in known]


def personal_data(text: Column | str, potentials: Potentials, min_probability: float = MIN_PROBABILITY) -> Column:
    """Column struct<known: spans, found: spans> for a text column.

    ``known`` has the spans found by pattern, ``found`` these and the inferred
    ones.  Both are empty for a null or empty text.
    """
    @F.pandas_udf(f"known {SPANS}, found {SPANS}")
    def of(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        rows = [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in pair]
                for pair in zip(map(pattern_spans, texts), find_all(texts, potentials, min_probability))]
        return pd.DataFrame(rows, columns=["known", "found"])
    return of(text)
