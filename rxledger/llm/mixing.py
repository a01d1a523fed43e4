"""Mix sources to target weights, repeating none more often than a limit.

Every source's share of the budget follows its weight.  A source that would be
repeated more than ``max_epochs`` times is clamped there, and what it can't take
is dealt to the others in proportion to their weights, until no source is above
its limit.  Each round is one aggregate over the table of sources.

A source then takes all its documents as often as its whole number of epochs and
a seeded selection of them once more.  Small documents fall into fine slots by a
seeded hash, and one larger than a mean slot has a slot of its own, so that a source
has a bounded number of slots.  The selection decides them from the largest down:
by chance, unless only one choice lets the slots that follow fill what is missing.
Of several such selections the nearest to the target counts.  Slots are summed
before they are shuffled, so a source that holds a third of the documents is spread
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.session import ensure_checkpoint_dir

MAX_EPOCHS = 2.0
SEED = 42

#: Parts into which the small documents of a source are dealt.
SLOTS = 4096

#: Selections that are tried for each source.
TRIES = 8

#: Words as runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of sources (source_size, weight, ...).

    The level is what a unit of weight receives.  It rises with every source that
    is clamped, so a clamped one stays so, and the loop ends when a round clamps no
    further source.  If all sources together can't fill the budget, all are clamped.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        now, taken, weight = sources.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight").cast("double"))), F.lit(0.0))).first()
        if now == clamped or not weight:
            break
        level, clamped = max(0.0, budget - taken) / weight, now
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)) if weight else limit)


def _with_source(left: DataFrame, right: DataFrame, *others: str) -> DataFrame:
    """Left join on ``source``, in which null equals null, and on ``others``."""
    keys = ["source", *others]
    for key in keys:
        right = right.withColumnRenamed(key, f"same_{key}")
    return left.join(right, [F.col(key).eqNullSafe(F.col(f"same_{key}")) for key in keys], "left").drop(
        *[f"same_{key}" for key in keys])


def _selection(slots: Column, rest: Column, size: Column, attempt: Column) -> Column:
    """One selection from slots in falling order of size: struct(off, taken), a digit 1 or 0 for each slot in ``taken``.

    The state holds what is missing and what the slots ahead can give.
    """
    def decide(state: Column, slot: Column) -> Column:
        missing, after = state["missing"], state["ahead"] - slot["size"]
        off_with = F.greatest(slot["size"] - missing, missing - slot["size"] - after, F.lit(0.0))
        off_without = F.greatest(missing - after, -missing, F.lit(0.0))
        chance = F.pmod(F.xxhash64(slot["slot"], attempt), F.lit(1 << 30)) / F.lit(float(1 << 30))
        take = (off_with < off_without) | ((off_with == off_without) & (chance * state["ahead"] < missing))
        return F.struct(F.when(take, missing - slot["size"]).otherwise(missing).alias("missing"), after.alias("ahead"),
                        F.concat(state["taken"], F.when(take, F.lit("1")).otherwise(F.lit("0"))).alias("taken"))

    start = F.struct(rest.cast("double").alias("missing"), size.cast("double").alias("ahead"), F.lit("").alias("taken"))
    return F.aggregate(slots, start, decide, lambda end: F.struct(F.abs(end["missing"]).alias("off"), end["taken"].alias("taken")))


def mix(sized: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: float = MAX_EPOCHS,
        seed: int = SEED) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies).

    ``sized`` has (doc_id, source, size), ``weights`` one row (source, weight) a
    source; the mix aims at ``budget_ratio`` times the size of all documents.

    A null source is a source of its own.  A source without a weight, or with
    weight 0, is left out: target and copies 0.  A null size counts as 0.  Repeated
    rows are taken alike.  Other columns are not read, so their names can't clash.
    An empty table gives an empty result.
    """
    ensure_checkpoint_dir(sized.sparkSession)
    sized = sized.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                         F.xxhash64("doc_id", F.lit(seed)).alias("hash")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = _with_source(totals, weights.select("source", "weight")).fillna(0, ["weight"]).checkpoint()
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    planned = source_targets(sources, budget_ratio * total, max_epochs).withColumn("whole", whole).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()

    large = F.col("size") * SLOTS > F.col("source_size")
    slot = F.when(large, F.col("hash")).otherwise(F.pmod("hash", F.lit(SLOTS)))
    dealt = _with_source(sized, planned.select("source", "source_size")).select("doc_id", "source", "size", slot.alias("slot"))
    falling = F.struct((-F.col("size")).alias("order"), "slot", F.col("size").cast("double").alias("size"))
    slots = dealt.groupBy("source", "slot").agg(F.sum("size").alias("size")).groupBy("source").agg(
        F.sort_array(F.collect_list(falling)).alias("slots"))
    tried = F.transform(F.sequence(F.lit(1), F.lit(TRIES)),
                        lambda attempt: _selection(F.col("slots"), F.col("rest"), F.col("source_size"), attempt))
    chosen = _with_source(planned, slots).withColumn("taken", F.array_min(tried)["taken"]).select(
        "source", "source_size", "target", "whole", F.inline(F.arrays_zip(F.col("slots.slot").alias("slot"), F.split("taken", "").alias("once_more"))))
    # Sources are joined slot by slot, which spreads the documents of a large one.
    return _with_source(dealt, chosen.checkpoint(), "slot").select(
        "doc_id", "source", "size", "source_size", "target",
        F.when(F.col("target") > 0, F.col("whole") + F.col("once_more").cast("long")).otherwise(0).cast("long").alias("copies"))


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """Weights (source, weight) that repeat over the distinct sources in code-point order, null last.

    Sources are numbered within ranges, and each range starts after the counts of
    those before it, so no task sees them all.
    """
    ensure_checkpoint_dir(sources.sparkSession)
    order = [F.col("source").isNull(), F.col("source")]
    ranged = sources.select("source").distinct().repartitionByRange(*order).withColumn(
        "range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("range").count().withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) - 1 + F.col("start")
    turn = F.pmod(place, F.lit(len(cycle))).cast("int")
    return ranged.join(starts, "range").select("source", F.get(F.array(*map(F.lit, cycle)), turn).alias("weight"))
