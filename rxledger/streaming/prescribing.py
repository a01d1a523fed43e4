"""Load prescribing lines as their files land, with Structured Streaming.

A file-source stream watches a landing folder of line files (the ``rx_lines``
layout, one landed prescribing file's lines kept together in one data file).
Two queries read it, each with a checkpoint of its own.

The load hands every micro-batch to ``foreachBatch``, where it goes through the
same load as the batch job (``plans.ingest.load_prescribing_lines``): further
lines of a known file are added to it, the months the batch touches are rebuilt
from what the fact table held plus the new lines, invalid lines are appended to
the quarantine (never twice), and each file gets one import record.

The totals per group and month are kept as state (``streaming.totals``).

Progress (which landed files were consumed) lives in the checkpoints.  The load's
de-duplication state lives in the fact table itself, and a replayed batch after a
failure rewrites the same months to the same content.  Late lines update the
month they belong to whenever they land; no month is ever closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rxledger.operators.fact import FACT_COLUMNS
from rxledger.plans.ingest import Warehouse, load_prescribing_lines, read_quarantine
from rxledger.sources.schemas import FACT, PRESCRIBING_LINE
from rxledger.streaming import totals


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the line files landing under ``landing_dir``."""
    reader = spark.readStream.schema(PRESCRIBING_LINE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint: str,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load every file landed so far (``availableNow``), in as many batches as the limit gives."""
    lines = landed_lines(spark, landing_dir, max_files_per_trigger)
    return (lines.writeStream.foreachBatch(lambda df, _epoch: load_prescribing_lines(spark, df, warehouse, merge=True))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_until_caught_up(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Load every file landed so far, then bring the served totals up to date with them."""
    start(spark, landing_dir, warehouse, f"{checkpoint}/load", max_files_per_trigger).awaitTermination()
    lines = landed_lines(spark, landing_dir, max_files_per_trigger)
    totals.start(lines, totals_path(warehouse), f"{checkpoint}/totals").awaitTermination()


def fact_table(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return spark.read.schema(FACT).parquet(warehouse.fact).select(*FACT_COLUMNS)


def quarantine_table(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return read_quarantine(spark, warehouse).drop("folder")


def totals_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/ccg_monthly_totals"


def totals_table(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return totals.served(spark, totals_path(warehouse))
