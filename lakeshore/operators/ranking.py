"""Numbering rows in a total order without moving every row into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeshore import session


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add `name` = 1, 2, ... following `order`, which must be a total order.

    Rows are range-partitioned and sorted by `order`, materialised once in the checkpoint
    folder (so the partition boundaries cannot change between the two reads below), numbered
    within their partition, and shifted by the row counts of the earlier partitions (one small
    row per partition). No step sends all rows to one task."""
    session.checkpoint_root(df.sparkSession)
    ordered = (df.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id()).checkpoint())
    local = ordered.withColumn("_rn", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_pid", "_rn", "_off"))
