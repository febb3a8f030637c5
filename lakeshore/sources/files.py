"""File collections as DataFrames.

`list_folder` lists the regular files directly inside one folder through the Hadoop file
system API (any scheme the cluster supports), without recursion and without the hidden-name
and empty-file filters of Spark's file sources: names starting with '_' or '.', empty files and
any extension are all listed. Only the folder's metadata passes through the driver; the bytes
are read by executors (`with_content`), one Arrow batch of files at a time.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore import session


def _raw_fs(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    checksummed = spark._jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem")
    if checksummed.isInstance(fs):
        # Checksum file systems hide their own '.crc' files; list the underlying one instead.
        fs = fs.getRawFileSystem()
    return fs, path


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One row per regular file directly inside `folder`: path, name, size. A folder that does
    not exist has no files."""
    fs, path = _raw_fs(spark, folder)
    if not fs.exists(path):
        return spark.createDataFrame([], "path string, name string, size bigint")
    rows = [(str(s.getPath().toUri().getPath()), s.getPath().getName(), int(s.getLen()))
            for s in fs.listStatus(path) if s.isFile()]
    return spark.createDataFrame(rows, "path string, name string, size bigint")


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _read_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        contents = []
        for p in pdf["path"]:
            with open(_local_path(p), "rb") as fh:
                contents.append(fh.read())
        yield pdf.assign(content=contents)


def with_content(files: DataFrame) -> DataFrame:
    """Add each file's bytes as `content` (binary), read on the executors."""
    session.ship_library(files.sparkSession)
    schema = T.StructType(files.schema.fields + [T.StructField("content", T.BinaryType())])
    return files.mapInPandas(_read_bytes, schema)


def scan_folder(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """List one folder and read every file: name, size, content."""
    listed = list_folder(spark, folder)
    n = partitions or max(1, min(spark.sparkContext.defaultParallelism, 64))
    return with_content(listed.repartition(n)).select("name", "size", "content").withColumn(
        "size", F.col("size").cast("bigint"))
