"""Exact duplicates: documents with the same text, byte by byte.

Documents are grouped by a 128-bit hash of their text and, within a hash, by the
text itself, so two texts that share a hash stay apart.  Copies collapse in
each map task before the shuffle: a group that holds a third of all documents
costs each task one row.  ``exact_duplicates`` tells every document its group, for which
only ids and digests are shuffled; ``first_copies`` keeps one whole row of each group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _by_text(docs: DataFrame, text: Column, *columns: Column) -> DataFrame:
    """Columns of each row beside its text and the hash of that; rows that agree in both are copies."""
    content = F.coalesce(text, F.lit(""))
    return docs.select(*columns, content.alias("content"), F.unhex(F.md5(content)).alias("hash"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Every row's group of equal texts: (id_col, keep_id, group_size, kept, text_sha256).

    ``keep`` names the id that stays, the ``smallest`` or ``largest`` of a group.
    A null text counts as empty.  ``group_size`` counts rows, repeated ones too.
    Repeated rows of the id that stays are all kept, as nothing tells them apart.
    A null id stays only if its whole group has none.  Other columns are not read,
    so their names can't clash.  An empty table gives an empty result.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    hashed = _by_text(docs, F.col(text_col), F.col(id_col).alias("id"))
    groups = hashed.groupBy("hash", "content").agg(pick("id").alias("keep_id"), F.count("*").alias("group_size"))
    return (hashed.select("id", "hash", F.sha2("content", 256).alias("text_sha256"))
            .join(groups.select("hash", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"),
                  ["hash", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, that with the smallest id, with all columns of ``docs``.

    A null text counts as empty.  Of repeated rows one stays, and a row without an id
    only if its whole group has none.
    """
    # A group's text stands in its key, so its rows only say whether they have one.
    row = F.struct(*[(F.col(text_col).isNotNull() if c == text_col else F.col(f"`{c}`")).alias(c) for c in docs.columns])
    ranked = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), row.alias("row"))
    first = _by_text(docs, F.col(text_col), ranked.alias("ranked")).groupBy("hash", "content").agg(F.min("ranked").alias("first"))
    columns = {c: F.col("first.row").getField(c) for c in docs.columns}
    columns[text_col] = F.when(columns[text_col], F.col("content"))
    return first.select(*[value.alias(c) for c, value in columns.items()])
