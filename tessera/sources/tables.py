"""Typed table readers.

Tables are Parquet datasets named ``<root>/<name>.parquet``. Every read uses the
declared schema, so column pruning and filter pushdown reach the scan and no
inference pass runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables under ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def viewing_fact(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "viewing_fact")


def title_dim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_dim")


def member_dim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_dim")


def location_dim(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "location_dim")


def store_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_lines")


def tpch_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tpch_lines")


def text_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "text_lines")
