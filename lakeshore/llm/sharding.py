"""Shuffled shards of a corpus, by an external shuffle in two passes.

The first pass scatters rows over buckets that fit in memory, by seeded hashes of their key. The
second brings each bucket into random order (Fisher-Yates) and writes it. Reading a shard's buckets
one after another gives all its rows in random order, however large the corpus is.

A row's shard depends on its key and the number of shards alone: it is the shard whose hash with the
key is highest. With one more shard, rows move only into the new one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lakeshore.session import ship_library

BUCKET_BYTES = 32 << 20


def text_bytes(text: str = "text") -> Column:
    """Bytes that a row takes: its text in UTF-8, and 16 for its key and offsets."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("bigint")


def shard_of(key: str, shards: int, seed: int = 1) -> Column:
    """Number of the shard, from 0, that a key belongs to. Rows without a key share one."""
    best = F.greatest(*(F.struct(F.xxhash64(F.lit(seed), key, F.lit(i)), F.lit(i).alias("shard")) for i in range(shards)),
                      F.struct(F.lit(-(1 << 63)), F.lit(0).alias("shard")))
    return best["shard"]


def write_shuffled(docs: DataFrame, path: str, shards: int, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write all rows of `docs` (`doc_id`, `text` and more) to `path`, a folder per shard.

    Added columns: `shard`, `bucket` and the row's `place` in its bucket; columns of these names are
    replaced. The order is the same in every run, since each bucket is sorted by key and text before it
    is shuffled. An empty table gives an empty folder with the same columns."""
    total = docs.agg(F.coalesce(F.sum(text_bytes()), F.lit(0))).first()[0]
    buckets = -(-total // (shards * bucket_bytes)) or 1
    rows = docs.withColumns({"shard": shard_of("doc_id", shards, seed),
                             "bucket": F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(buckets)).cast("int")})
    rows = rows.withColumn("place", F.lit(0))

    ship_library(docs.sparkSession)

    def shuffle(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        number = [seed, bucket["shard"][0].as_py(), bucket["bucket"][0].as_py()]
        order = np.random.default_rng(number).permutation(len(bucket))
        at = bucket.schema.get_field_index("place")
        return bucket.take(order).set_column(at, bucket.schema.field(at), pa.array(np.arange(len(bucket)), pa.int32()))

    (rows.groupBy("shard", "bucket").applyInArrow(shuffle, rows.schema)
     .write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, columns: StructType) -> DataFrame:
    """The rows that `write_shuffled` wrote for a table with these columns, none if it was empty."""
    own = [f for f in columns if f.name not in ("bucket", "place", "shard")]
    return spark.read.schema(StructType([*own, *(StructField(c, IntegerType()) for c in ("bucket", "place", "shard"))])).parquet(path)


def with_slots(rows: DataFrame) -> DataFrame:
    """Add `slot`, a row's position in its shard from 0, to rows with `shard`, `bucket` and `place`."""
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("size"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return rows.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("place")).drop("start")


def shard_digests(rows: DataFrame, shards: int, seed: int = 1) -> DataFrame:
    """Where each row of written shards lies, its size and checksum, and its shard if there were one more."""
    newer = F.xxhash64(F.lit(seed), "doc_id", F.lit(shards)) > F.xxhash64(F.lit(seed), "doc_id", F.col("shard"))
    digests = rows.select("doc_id", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                          F.lit("key").alias("law"), "shard", "bucket", "place",
                          F.when(newer, shards).otherwise(F.col("shard")).alias("grown_shard"))
    return with_slots(digests).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
