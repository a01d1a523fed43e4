"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint has a bit set where over half of a text's word shingles have it
set in their 64-bit hash.  Two fingerprints that differ in three bits at most
agree in at least five of their eight bytes, wherever the bits lie.  Candidates
come from an inverted index over byte positions: equal fingerprints are first
reduced to one, then each is posted under the values it has at fourteen sets of
four positions.  The sets are chosen so that any three positions leave one of
them untouched; hence every pair within reach shares a posting, while a posting
holds a 2^32nd of unrelated fingerprints instead of the 256th that a single
byte would select.

Inside a posting the equal positional bytes of each pair are tallied, pairs with
the guaranteed number are retained, and their differing bits are counted.  A
posting gives one link from each fingerprint to the smallest that it reaches
there, never all pairs.  A posting that outgrows ``POSTING_BLOCK`` is dealt into
blocks, and every two blocks meet in a group of their own, so that no task holds
an unbounded group and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.operators.graph import connected
from rxledger.session import ensure_checkpoint_dir

#: Words as runs of anything but ASCII white space, the separators of ``bytes.split``.
SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 3

#: Fingerprints of one posting that are compared in one group.
POSTING_BLOCK = 4096

#: Hashes whose bits are counted at once, which bounds the memory for a long text.
_HASH_BLOCK = 1 << 14

#: The fourteen sets of four byte positions whose numbers cancel out under exclusive or.
POSITION_SETS = [s for s in combinations(range(8), 4) if s[0] ^ s[1] ^ s[2] ^ s[3] == 0]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    Letters A-Z are lower-cased.  Repeated shingles count each time; a text with
    fewer words than a shingle is hashed whole, and one without words (or null)
    has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:] - 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), _HASH_BLOCK):
        block = slice(at, at + _HASH_BLOCK)
        hashes = np.array([digest(joined[s:e], seed) for s, e in zip(starts[block].tolist(), ends[block].tolist())],
                          np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> Column:
    """Column of fingerprints (bigint) of a text column; see ``fingerprint``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words, seed) for t in texts], dtype="int64")
    return of(text)


def linked(prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each fingerprint the position of the first one that it reaches through links among them."""
    label = np.arange(len(prints))
    for i in range(1, len(prints)):
        differ = prints[:i] ^ prints[i]
        shared_bytes = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        retained = np.flatnonzero(shared_bytes >= 8 - max_bits)
        near = retained[np.bitwise_count(differ[retained]) <= max_bits]
        if len(near):
            groups = np.unique(label[near])
            label[i] = groups[0]
            if len(groups) > 1:
                label[:i][np.isin(label[:i], groups)] = groups[0]
    return label


def _posting_links(max_bits: int):
    """Batches sorted by posting and id -> (node, low) links; a posting may span batches."""
    keys = ["positions", "shared", "low_block", "high_block"]

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        k = rows[keys].to_numpy()
        cuts = np.flatnonzero((k[1:] != k[:-1]).any(axis=1)) + 1
        edges = np.concatenate(([0], cuts, [len(rows)]))
        ids, prints = rows["node"].to_numpy(), rows["simhash"].to_numpy().view(np.uint64)
        node, low = [ids[:0]], [ids[:0]]
        for g in np.flatnonzero(np.diff(edges) > 1):
            own = slice(edges[g], edges[g + 1])
            label = linked(prints[own], max_bits)
            moved = np.flatnonzero(label != np.arange(len(label)))
            node.append(ids[own][moved])
            low.append(ids[own][label[moved]])
        return pd.DataFrame({"node": np.concatenate(node), "low": np.concatenate(low)})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows[keys].to_numpy() == rows[keys].iloc[-1].to_numpy()).all(axis=1)
            cut = len(rows) - int(last.sum())
            held = rows.iloc[cut:].reset_index(drop=True)
            if cut:
                yield links_of(rows.iloc[:cut])
        if held is not None and len(held):
            yield links_of(held)
    return scan


def _postings(distinct: DataFrame, block: int) -> DataFrame:
    """Rows (positions, shared, low_block, high_block, simhash, node) of the inverted index."""
    masks = [sum(0xFF << (8 * p) for p in s) for s in POSITION_SETS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = distinct.select("simhash", "node", F.posexplode(F.array(
        *[F.col("simhash").bitwiseAND(F.lit(m)) for m in signed])).alias("positions", "shared"))
    long = postings.groupBy("positions", "shared").count().filter(F.col("count") > block).select(
        "positions", "shared", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("simhash"), F.col("blocks")).cast("int")
    return (postings.join(long, ["positions", "shared"], "left")
            .withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("positions", "shared", F.least("own", "other").alias("low_block"),
                    F.greatest("own", "other").alias("high_block"), "simhash", "node"))


def fingerprint_groups(distinct: DataFrame, max_bits: int = MAX_BITS, posting_block: int = POSTING_BLOCK) -> DataFrame:
    """Group of each distinct fingerprint: (simhash, component_id), from rows (simhash, node).

    ``component_id`` is the smallest node reachable over links.  Nodes are integers
    that differ from one another; a fingerprint without one is not linked.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the position sets guarantee a shared posting for up to 3 differing bits")
    keys = ["positions", "shared", "low_block", "high_block"]
    links = (_postings(distinct.filter(F.col("node").isNotNull()), posting_block)
             .repartition(*keys).sortWithinPartitions(*keys, "node")
             .mapInPandas(_posting_links(max_bits), "node long, low long"))
    groups = connected(links, "node", "low")
    return distinct.join(groups, "node", "left").select("simhash", F.coalesce("group_id", "node").alias("component_id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bits: int = MAX_BITS,
                    shingle_words: int = SHINGLE_WORDS, posting_block: int = POSTING_BLOCK) -> DataFrame:
    """Every document with its fingerprint and its group: (id_col, simhash, component_id).

    Documents whose fingerprints differ in ``max_bits`` bits or fewer (three at
    most) are linked; ``component_id`` is the smallest id reachable over links,
    its own for a document without any.  Ids must be integers.  A null or blank
    text has fingerprint 0 and is linked like any other.  Repeated rows are
    returned as often as they occur.  A null id gets its group's ``component_id``
    (null when the whole group has none) and never names a group.  Other columns
    are not read, so their names can't clash.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).cast("long").alias("id"),
                         simhash(F.col(text_col), shingle_words).alias("simhash")).checkpoint()
    placed = fingerprint_groups(prints.groupBy("simhash").agg(F.min("id").alias("node")), max_bits, posting_block)
    return prints.join(placed, "simhash").select(F.col("id").alias(id_col), "simhash", "component_id")


def hex_digits(simhash_col: Column | str) -> Column:
    """A fingerprint as sixteen lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(simhash_col)), 16, "0")
