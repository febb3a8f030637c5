"""The corpus operators applied to the tables of a data folder, each over its whole table.

Every function takes a session and the folder, and returns one row per document unless it says
otherwise. The tables are `documents` (`doc_id`, `text`, `lang`), `labels` (`doc_id`, `toxic`),
`benchmark` (`item_id`, `text`) and `embeddings` (`vec_id`, `embedding`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import (bpe, contamination, language, language_model, licences, near_duplicates, neighbours, personal_data,
                           phrases, repeats, sharding, toxicity)
from lakeshore.llm.tables import new_folder
from lakeshore.sources.tables import table_path

SHARDS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count per document, with digests of its token ids and of the text decoded from them."""
    return bpe.encode_documents(_table(spark, data_dir, "documents"), bpe.vocabulary_path(), keep_ids=False)


def shuffle_into_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and position of each document after a full shuffle into 40 shards."""
    path = new_folder(spark, "shards")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    sharding.write_shuffled(docs, path, SHARDS)
    return sharding.shard_digests(sharding.read_shards(spark, path, docs.schema), SHARDS)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to, named by the group's lowest `doc_id`."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per passage that states a licence."""
    return licences.scan_licences(_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item of which it holds at least half."""
    return contamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def find_private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts by kind, and all spans."""
    return personal_data.span_digests(personal_data.find_personal_data(_table(spark, data_dir, "documents")))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score per document, learned from the labels that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    scores = toxicity.score_documents(docs, toxicity.fit(docs, _table(spark, data_dir, "labels")))
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 400 bytes that start more than once."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents"), keep_text=False)


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors to every vector whose id is divisible by 20, one row each."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(neighbours.build_index(vectors), vectors.where("vec_id % 20 = 0"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language per document, learned from the documents that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    found = language.identify_documents(docs, language.learn_profiles(docs))
    return found.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a language model of the documents that aren't held out."""
    return language_model.score_texts(_table(spark, data_dir, "documents"), language_model.subwords_path())


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
