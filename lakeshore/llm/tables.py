"""Tables that a job writes between its steps, so that later steps read them instead of computing anew."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing uses yet, under the folder that the cluster shares for checkpoints."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` and return the written table: its rows survive the loss of an executor."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
