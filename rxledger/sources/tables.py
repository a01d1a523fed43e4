"""Readers for the platform's input tables, each one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Names of the input tables a monthly run receives.
TABLES = (
    "rx_lines", "bnf_codes", "chem_names", "adqs", "star_weights", "measure_definitions", "ccgs",
    "practice_records", "list_sizes", "postcodes", "dispensing", "file_log", "profile_pages",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes its columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
