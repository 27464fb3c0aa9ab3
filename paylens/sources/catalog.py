"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.sources.schemas import INPUT_TABLES


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed payment history."""
    return read_input(spark, data_dir, "card_txns")
