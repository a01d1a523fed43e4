"""Running spending totals per group and month, kept in the stream's state.

Two kinds of state live in the checkpoint:

- which lines were counted: one bit a line, held per file and block of
  ``2 ** BLOCK_BITS`` line numbers.  A line that lands again, in the same batch or
  years later, is dropped there.  A billion lines take about 125 MB over all executors;
- the totals themselves, one row per group and month.

Each micro-batch gives the new totals of the groups and months that it changed.
They replace the rows of the served table, so a batch that is replayed after a
failure writes the same totals again and counts nothing twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rxledger.functions.money import money_sum
from rxledger.operators.fact import valid_lines
from rxledger.session import fresh_dir, remove_own_folder
from rxledger.sources.sinks import months_of, read_or_empty, replace_months

TOTALS = "pct string, items bigint, actual_cost decimal(18,2), quantity bigint, n_lines bigint, month date"

BLOCK_BITS = 16

_COUNTED = "pct string, month date, items bigint, pence bigint, quantity bigint"


def _uncounted(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The lines of a block that were not seen before; the state holds a bit for each line seen."""
    packed = state.get[0] if state.exists else bytes((1 << BLOCK_BITS) // 8)
    seen = np.unpackbits(np.frombuffer(packed, np.uint8))
    for batch in batches:
        places, first = np.unique(batch["place"].to_numpy(np.int64), return_index=True)
        new = first[seen[places] == 0]
        seen[places] = 1
        if len(new):
            yield batch.iloc[np.sort(new)][["pct", "month", "items", "pence", "quantity"]]
    state.update((np.packbits(seen).tobytes(),))


def running_totals(lines: DataFrame) -> DataFrame:
    """Totals per group (the pct on the line) and month over a stream of landed lines.

    Each valid ``(file_path, line_no)`` counts once.  Lines without a number are copies of
    one line of their file, as in the fact table.
    """
    valid = valid_lines(lines).select(
        "file_path", F.shiftright("line_no", BLOCK_BITS).alias("block"),
        F.coalesce(F.col("line_no").bitwiseAND((1 << BLOCK_BITS) - 1), F.lit(0)).alias("place"),
        # Whole pence travel to Python and back as integers.
        "pct", "month", "items", (F.col("actual_cost") * 100).cast("bigint").alias("pence"), "quantity")
    new = valid.groupBy("file_path", "block").applyInPandasWithState(
        _uncounted, _COUNTED, "seen binary", "append", GroupStateTimeout.NoTimeout)
    cost = (F.col("pence").cast("decimal(18,0)") / 100).cast("decimal(18,2)")
    return new.withColumn("actual_cost", cost).groupBy("pct", "month").agg(
        F.sum("items").alias("items"), money_sum("actual_cost").alias("actual_cost"),
        F.sum("quantity").alias("quantity"), F.count("*").alias("n_lines"))


def serve(changed: DataFrame, path: str) -> None:
    """Put changed totals in place of those of the same group and month in the table at ``path``."""
    spark = changed.sparkSession
    # Written once: reading a micro-batch again would run its state updates again.
    staging = fresh_dir(spark, "staging-totals")
    changed.select("pct", "items", "actual_cost", "quantity", "n_lines", "month").write.parquet(staging)
    new = spark.read.schema(TOTALS).parquet(staging)
    months = months_of(new)
    if months:
        old = read_or_empty(spark, path, TOTALS).filter(F.col("month").isin(list(months)))
        replace_months(old.join(new, ["pct", "month"], "left_anti").unionByName(new), path, months)
    remove_own_folder(spark, staging)


def start(lines: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Bring the totals at ``path`` up to date with every file landed so far."""
    return (running_totals(lines).writeStream.outputMode("update")
            .foreachBatch(lambda df, _epoch: serve(df, path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def served(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, TOTALS).select("pct", "month", "items", "actual_cost", "quantity", "n_lines")
