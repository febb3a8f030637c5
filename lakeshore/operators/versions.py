"""What differs between two versions of a table, repeated rows included.

Rows fall into buckets by a hash of all their columns. A bucket whose rows add up to the same digests in both
versions is the same in both, so only the others are shuffled and counted row by row. After a small change
to a large table that is a small part of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16


def _hash(columns: list[str], salt: int) -> Column:
    """A hash of a row, in which a null is a value of its own."""
    return F.xxhash64(F.lit(salt), *columns, *(F.col(c).isNull() for c in columns))


def table_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row whose number of copies differs, with `copies_before` and `copies_after`.

    Both versions have the same columns; nulls equal each other."""
    columns = before.columns
    bucket = F.pmod(_hash(columns, 1), F.lit(BUCKETS))
    digest = lambda df, side: (df.groupBy(bucket.alias("bucket")).agg(F.struct(
        F.count("*").alias("rows"), F.bit_xor(_hash(columns, 2)).alias("odd"),
        F.sum(_hash(columns, 3).cast("decimal(38,0)")).alias("total")).alias(side)))
    changed = (digest(before, "one").join(digest(after, "other"), "bucket", "full")
               .where(~F.col("one").eqNullSafe(F.col("other"))).select("bucket"))
    rows = before.withColumn("side", F.lit(0)).unionByName(after.withColumn("side", F.lit(1)))
    rows = rows.withColumn("bucket", bucket).join(F.broadcast(changed), "bucket", "left_semi")  # BUCKETS rows at most
    return (rows.groupBy(*columns).agg(F.count_if(F.col("side") == 0).alias("copies_before"), F.count_if(F.col("side") == 1).alias("copies_after"))
            .where("copies_before <> copies_after"))
