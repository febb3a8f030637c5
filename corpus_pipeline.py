"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept, with all their columns, and its decisions
take effect: toxic documents go, one document of each group of near copies stays, documents that hold a
benchmark passage go, and personal data is masked. The last stage turns the texts into token ids.

Every stage's result is written as Parquet before the next one starts, so a lost executor costs one
stage at most."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakeshore.llm import bpe, contamination, near_duplicates, personal_data, toxicity
from lakeshore.llm.tables import written
from lakeshore.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic; learned from the table `labels`."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, spark.read.parquet(table_path(sf_dir, "labels"))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the table `benchmark`."""
    return contamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token count, token ids and the text decoded from them, per document."""
    return bpe.encode_documents(docs, bpe.vocabulary_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("benchmark_passages", drop_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents` of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
