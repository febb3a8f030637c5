"""Where written tables and stream checkpoints live.

Tables are external Parquet tables in one database. Every rewrite goes to a new version folder under the
session's warehouse (shared storage on a cluster), and the table's name is then pointed at it. DataFrames
planned before keep reading the old version. The newest complete version in storage is the table, so a
session with an empty catalog finds what an earlier one wrote. A version is removed an hour after the
same run replaced it."""

from __future__ import annotations

import tempfile
import time
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DATABASE = "lakeshore"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which this library's tables are stored."""
    return _join(spark.conf.get("spark.sql.warehouse.dir"), f"{DATABASE}_tables")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    When the session names none, a folder under the warehouse is set, so that `checkpoint()`
    and stream checkpoints still land on shared storage rather than on one machine."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def qualified(name: str) -> str:
    return name if "." in name else f"{DATABASE}.{name}"


def ensure_database(spark: SparkSession) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that holds a table's versions."""
    return _join(warehouse_root(spark), qualified(name).split(".")[-1])


def _files(spark: SparkSession, path: str):
    """The file system of `path`, and `path` as it names it."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _new_version(spark: SparkSession, name: str) -> str:
    return _join(table_location(spark, name), f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def stored_location(spark: SparkSession, name: str) -> str | None:
    """The newest complete version of a table in storage; None if there is none or it was dropped."""
    files, root = _files(spark, table_location(spark, name))
    if not files.exists(root):
        return None
    marks = (f"{f.getPath()}/{mark}" for f in files.listStatus(root) if f.isDirectory() for mark in ("_SUCCESS", "_DROPPED")
             if files.exists(_files(spark, f"{f.getPath()}/{mark}")[1]))
    version, mark = max(marks, default="/_DROPPED").rsplit("/", 1)
    if mark == "_DROPPED" or files.getContentSummary(_files(spark, version)[1]).getFileCount() < 2:
        return None  # a version without data files has no schema either
    return version


def _point(spark: SparkSession, name: str, path: str, schema: StructType | None = None,
           partition_by: list[str] | None = None) -> None:
    """Make the catalog's table read the version at `path`, whose files tell the schema if none is given."""
    ensure_database(spark)
    spark.sql(f"DROP TABLE IF EXISTS {qualified(name)}")
    if schema and partition_by:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {qualified(name)} ({columns}) USING parquet "
                  f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'")
    else:
        spark.catalog.createTable(qualified(name), path=path, source="parquet", schema=schema)
    if partition_by or spark.sql(f"DESCRIBE TABLE {qualified(name)}").where("col_name = '# Partition Information'").count():
        spark.sql(f"MSCK REPAIR TABLE {qualified(name)}")


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the table is in the catalog, or in storage, from where the catalog then learns of it."""
    if spark.catalog.tableExists(qualified(name)):
        return True
    path = stored_location(spark, name)
    if path:
        _point(spark, name, path)
    return path is not None


def current_location(spark: SparkSession, name: str) -> str | None:
    """Where table `name` stores its files now, or None when it does not exist."""
    if not table_exists(spark, name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified(name)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


_REPLACED: list[tuple[float, str]] = []
_WRITTEN: set[str] = set()
KEEP_SECONDS = 3600


def _retire(spark: SparkSession, path: str | None) -> None:
    """Note that a version was replaced, and remove those of this run that were replaced long ago."""
    if path in _WRITTEN:
        _REPLACED.append((time.time(), path))
    while _REPLACED and _REPLACED[0][0] < time.time() - KEEP_SECONDS:
        files, place = _files(spark, _REPLACED.pop(0)[1])
        files.delete(place, True)


def overwrite_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    """Replace a table's rows and schema. `df` may read the table itself."""
    spark = df.sparkSession
    old, path = stored_location(spark, name), _new_version(spark, name)
    df.write.partitionBy(*partition_by or []).parquet(path)
    _WRITTEN.add(path)
    _point(spark, name, path, df.schema, partition_by)
    _retire(spark, old)
    return qualified(name)


def append_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
    """Append rows to a table, creating it on first use."""
    spark = df.sparkSession
    if not table_exists(spark, name):
        return overwrite_table(df, name, partition_by)
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified(name))
    return qualified(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table; the files of its last version stay for DataFrames that read them."""
    spark.sql(f"DROP TABLE IF EXISTS {qualified(name)}")
    old = stored_location(spark, name)
    if old:
        files, mark = _files(spark, f"{_new_version(spark, name)}/_DROPPED")
        files.create(mark).close()
        _retire(spark, old)


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Jobs that run Python on executors call this. The package is zipped beside the running program and
    handed to Spark, whose file server gives it to every executor."""
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="lakeshore-")) / "lakeshore.zip"
    with zipfile.ZipFile(archive, "w") as packed:
        for file in sorted(package.rglob("*.py")):
            packed.write(file, file.relative_to(package.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin `df` over the cluster's cores when it arrives in fewer partitions (for example
    one Parquet row group), before costly per-row work; large inputs are left as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
