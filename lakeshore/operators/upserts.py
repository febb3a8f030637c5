"""Upserts of evaluation records that rewrite only the parts of the dataset which change.

The dataset is stored in buckets by a hash of the record's inputs. A merge finds the records that it adds or
replaces, reads the buckets that these belong to, and writes those buckets anew. All other files stay as
they are."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators.evaluation import DATASET_DDL, dataset_candidates

BUCKETS = 64


@dataclass
class Merged:
    """Distinct records of a merge: new ones, those with a later source than before, and the others."""

    inserted: int = 0
    replaced: int = 0
    unchanged: int = 0


def create_dataset(spark: SparkSession, table: str) -> None:
    """Start with an empty dataset; an earlier one is replaced."""
    session.drop_table(spark, table)
    session.overwrite_table(spark.createDataFrame([], f"{DATASET_DDL}, bucket int"), table, ["bucket"])


def upsert(spark: SparkSession, table: str, found: DataFrame) -> Merged:
    """Merge traces (`trace_id`, `inputs`, `timestamp_ms`) into the dataset `table`; the later source of a record wins.

    Merging the same traces again changes nothing. If a merge is stopped, merging the same traces completes it."""
    name, columns = session.qualified(table), DATASET_DDL.replace(" string", "").replace(" bigint", "").split(", ")
    session.checkpoint_root(spark)
    known = spark.table(name)
    new = dataset_candidates(found).withColumn("bucket", F.pmod(F.xxhash64("inputs"), F.lit(BUCKETS)).cast("int"))
    source = lambda side: F.struct(f"{side}.updated_ms", f"{side}.source_trace_id")
    outcome = (F.when(F.col("old.inputs").isNull(), "inserted").when(source("new") > source("old"), "replaced").otherwise("unchanged"))
    judged = (new.alias("new").join(known.alias("old"), ["bucket", "inputs"], "left")
              .select("bucket", *(f"new.{c}" if c != "inputs" else c for c in columns), outcome.alias("outcome")).checkpoint())
    counts = {r.outcome: r for r in judged.groupBy("outcome").agg(F.count("*").alias("n"), F.collect_set("bucket").alias("buckets")).collect()}
    result = Merged(**{o: r.n for o, r in counts.items()})
    touched = sorted({b for o, r in counts.items() if o != "unchanged" for b in r.buckets})
    if touched:
        changed = judged.where("outcome <> 'unchanged'").drop("outcome")
        kept = known.where(F.col("bucket").isin(touched)).join(changed.select("bucket", "inputs"), ["bucket", "inputs"], "left_anti")
        rows = kept.select(*columns, "bucket").unionByName(changed.select(*columns, "bucket")).checkpoint()  # read before its files are replaced
        (rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(session.current_location(spark, table)))
        spark.sql(f"MSCK REPAIR TABLE {name}")
        spark.sql(f"REFRESH TABLE {name}")
    return result
