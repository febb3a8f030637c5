"""The most central sentences of each document, by repeated passes over a graph of sentences.

Two sentences are linked by the words they share. A sentence is central if central sentences are linked to
it. The links are never listed: in each pass, sentences hand their score to their words, and words hand on
what they got to their sentences, so the work grows with the number of words and not with pairs of sentences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore import session

DAMPING = 0.85
PRECISION = 1e-7
SUMMARY = 5
PART_ROWS = 20_000


def split_sentences(elements: DataFrame) -> DataFrame:
    """`path`, `position`, `sentence_no` (from 1 within its element), `sentence` and its distinct `words`, for
    the running text of documents. What holds no letter or digit is no sentence."""
    pieces = F.transform(F.split("text", r"(?<=[.!?])\s+"), lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    pieces = F.filter(pieces, lambda s: s.rlike(r"[\p{L}\p{N}]"))
    rows = elements.where(F.col("kind").isin("paragraph", "list_item")).select("path", "position", F.posexplode(pieces).alias("at", "sentence"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("sentence"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    return rows.select("path", "position", (F.col("at") + 1).alias("sentence_no"), "sentence", words.alias("words"))


def centrality(document: np.ndarray, sentence: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Score of each sentence. `document` tells the document of each sentence; `sentence` and `word` are the
    pairs of a sentence and a word in it, where words of different documents have different numbers."""
    sizes = np.bincount(document)[document]
    share = 1 / np.sqrt(np.bincount(sentence, minlength=len(document)))

    def linked(values: np.ndarray) -> np.ndarray:
        """For each sentence, the sum of the others' values, weighted by the links to them."""
        words = np.bincount(word, (values * share)[sentence])
        return np.maximum(np.bincount(sentence, words[word], minlength=len(document)) * share - values, 0)

    reach = linked(np.ones(len(document)))
    reach[reach < 1e-9] = np.inf  # shares no word with others, so it hands on nothing
    score = 1 / sizes
    while True:
        new = (1 - DAMPING) / sizes + DAMPING * linked(score / reach)
        if np.all(np.abs(new - score) <= PRECISION * new):
            return new
        score = new


def key_sentences(sentences: DataFrame) -> DataFrame:
    """Add `score` and `in_summary` (the SUMMARY best of each document, ties to the earlier one) to sentences.

    Documents are scored many at a time; a task holds the words of one document at least."""
    session.ship_library(sentences.sparkSession)
    parts = sentences.count() // PART_ROWS + 1

    def score(group: pa.Table) -> pa.Table:
        document = group["path"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
        words = group["words"].combine_chunks()
        sentence = np.repeat(np.arange(len(group)), words.value_lengths().to_numpy())
        coded = words.flatten().dictionary_encode()
        keys = document[sentence] * len(coded.dictionary) + coded.indices.to_numpy()
        found = centrality(document, sentence, np.unique(keys, return_inverse=True)[1])
        return group.drop_columns(["words", "part"]).append_column("score", pa.array(found))

    rows = sentences.withColumn("part", F.pmod(F.xxhash64("path"), F.lit(parts)))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sentences.schema if f.name != "words")
    scored = rows.groupBy("part").applyInArrow(score, f"{kinds}, score double")
    # equal sentences may differ in the last digits, which must not order them
    best = Window.partitionBy("path").orderBy(F.desc(F.round("score", 12)), "position", "sentence_no")
    return scored.withColumn("in_summary", F.row_number().over(best) <= SUMMARY)


def summaries(scored: DataFrame) -> DataFrame:
    """`path` and `summary`: each document's key sentences in reading order."""
    chosen = F.array_sort(F.collect_list(F.struct("position", "sentence_no", "sentence")))
    return scored.where("in_summary").groupBy("path").agg(F.array_join(chosen["sentence"], " ").alias("summary"))
