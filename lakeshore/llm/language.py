"""Language identification by rank order.

A language's profile is its most frequent letter n-grams (one to three characters, word ends
included) in order of frequency. A document is given the language whose profile is nearest to the
document's own: each of its n-grams costs as many points as its two ranks differ, or the profile's
size if the profile lacks it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.texts import map_batches, slices
from lakeshore.llm.toxicity import held_out

UNKNOWN = "und"
PROFILE = 400
SALTS = 64


def letters() -> np.ndarray:
    """For each character its lower-case letter, or 0 if it isn't a letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.int64)


def ngrams(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text and their counts; 21 bits a letter, words parted by 0."""
    codes = table[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]
    two = codes[:-1] << 21 | codes[1:]
    three = two[:-1] << 21 | codes[2:]
    return np.unique(np.concatenate([codes[codes > 0], two, three[codes[1:-1] > 0]]), return_counts=True)


def top(keys: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, those of equal count by their letters."""
    return keys[np.lexsort((keys, -counts))[:size]]


class Profiles:
    """Ranked n-grams of each language, as arrays that tasks search."""

    def __init__(self, ranked: dict[str, np.ndarray], size: int):
        self.names, self.size, self.table = sorted(ranked), size, letters()
        self.sorted = [np.sort(ranked[n]) for n in self.names]
        self.ranks = [np.argsort(ranked[n], kind="stable") for n in self.names]

    def identify(self, text: str | None) -> tuple[str, float]:
        """Language and a score: 1 for a document with the profile's own order, 0 for nothing in common."""
        keys, counts = ngrams(text or "", self.table)
        if not self.names or not len(keys) or keys[-1] == 0:
            return UNKNOWN, 0.0
        own = top(keys, counts, self.size)
        order = np.arange(len(own))
        costs = []
        for known, ranks in zip(self.sorted, self.ranks):
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            costs.append(np.where(known[at] == own, np.abs(ranks[at] - order), self.size).sum())
        best = int(np.argmin(costs))
        return self.names[best], float(1 - min(1.0, costs[best] / (self.size * len(own))))


def learn_profiles(docs: DataFrame, rows_per_language: int = 2048, size: int = PROFILE) -> Profiles:
    """Profiles from `text` and `lang` of documents that aren't held out.

    Of each language about `rows_per_language` documents are read, those with the lowest key hashes in
    each of 64 groups, so that no language's rows meet in one task. Rows without text or language teach
    nothing."""
    table = docs.sparkSession.sparkContext.broadcast(letters())
    key = F.xxhash64("doc_id")
    group = Window.partitionBy("lang", "salt").orderBy("place", "doc_id")
    chosen = (docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
              .select("doc_id", "lang", key.alias("place"), F.pmod(key, F.lit(SALTS)).alias("salt"))
              .withColumn("n", F.row_number().over(group)).where(F.col("n") <= -(-rows_per_language // SALTS)))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang").distinct()), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            total: dict[str, list] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                total.setdefault(lang, []).append(ngrams(text or "", table.value))
            for lang, found in total.items():
                keys, inverse = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
                counts = np.bincount(inverse, np.concatenate([c for _, c in found]), minlength=len(keys))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys, pa.int64()), pa.array(counts.astype(np.int64))], ["lang", "ngram", "n"])

    counts = (map_batches(rows.select("lang", "text"), count, "lang string, ngram bigint, n bigint")
              .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    ranked = (counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")))
              .where(F.col("rank") <= size).orderBy("lang", "rank").collect())
    profiles: dict[str, list[int]] = {}
    for row in ranked:
        profiles.setdefault(row.lang, []).append(row.ngram)
    return Profiles({k: np.array(v, np.int64) for k, v in profiles.items()}, size)


def identify_documents(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` per row. A text without letters, or a null one, is `und` with score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shared.value.identify(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, lang_pred string, score double")
