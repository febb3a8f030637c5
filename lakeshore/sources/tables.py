"""Readers for the raw Parquet tables, one file or folder per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeshore.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` under `data_dir` (`<dir>/<name>.parquet`)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, so a drifting file cannot change types."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
