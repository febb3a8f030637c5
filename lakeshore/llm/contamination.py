"""Benchmark passages in documents, by greedy string tiling.

A document and a benchmark item that share a run of five words (found by Karp-Rabin hashes) are
compared: again and again the longest common run that overlaps no earlier one is marked in both, until
none of five words is left. The marked share of the item's words is its coverage. So a passage is
found whole, in pieces and in another order.

The benchmark is a set of questions put to all documents. It is read in blocks of bounded size, each
sent to every task, one pass over the documents per block."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lakeshore.llm.texts import buffers, map_batches, shingle_hashes, slices, word_hashes

WORDS = 5
COVERAGE = 0.5
BLOCK_BYTES = 32 << 20


def tiles(left: np.ndarray, right: np.ndarray, size: int, left_words: int, right_words: int) -> list[tuple[int, int, int]]:
    """Common runs (start in either text, length) from the places where runs of `size` words agree."""
    order = np.lexsort((left, left - right))
    left, right = left[order], right[order]
    breaks = np.flatnonzero((np.diff(left) != 1) | (np.diff(right) != 1)) + 1
    bounds = [0, *breaks.tolist(), len(left)]
    runs = [(-(b - a + size - 1), int(left[a]), int(right[a])) for a, b in zip(bounds, bounds[1:])]
    heapq.heapify(runs)
    used = np.zeros(left_words, bool), np.zeros(right_words, bool)
    found = []
    while runs:
        length, i, j = heapq.heappop(runs)
        taken = used[0][i:i - length] | used[1][j:j - length]
        if not taken.any():
            used[0][i:i - length] = used[1][j:j - length] = True
            found.append((i, j, -length))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[1], taken.view(np.int8), [1]])))
        for a, b in edges.reshape(-1, 2).tolist():  # what is left of the run between marked words
            if b - a >= size:
                heapq.heappush(runs, (a - b, i + a, j + a))
    return found


class Questions:
    """Seeds of one block of benchmark items: the hash of each run of words, its item and place."""

    def __init__(self, items: list, texts: list[str], size: int):
        words, rows = word_hashes(*buffers(pa.array(texts, pa.string())))
        seeds, ends = shingle_hashes(words, rows, size)
        owner = np.repeat(np.arange(len(items)), np.diff(ends))
        order = np.argsort(seeds, kind="stable")
        self.items, self.lengths, self.size = items, np.diff(rows), size
        self.seeds, self.owner, self.place = seeds[order], owner[order], (np.arange(len(seeds)) - ends[owner])[order]

    def matches(self, column: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Row of the column, index of an item and the item's coverage, for all that share a run of words."""
        words, rows = word_hashes(*buffers(column))
        runs, ends = shingle_hashes(words, rows, self.size)
        if not len(runs) or not len(self.seeds):
            return
        first = np.searchsorted(self.seeds, runs)
        hits = np.flatnonzero(self.seeds[np.minimum(first, len(self.seeds) - 1)] == runs)
        counts = np.searchsorted(self.seeds, runs[hits], side="right") - first[hits]
        seed = np.repeat(first[hits] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        hits = np.repeat(hits, counts)
        row = np.searchsorted(ends, hits, side="right") - 1
        item, lengths = self.owner[seed], np.diff(rows)
        order = np.lexsort((item, row))
        row, item, left, right = row[order], item[order], (hits - ends[row])[order], self.place[seed][order]
        bounds = [0, *(np.flatnonzero((np.diff(row) != 0) | (np.diff(item) != 0)) + 1).tolist(), len(row)]
        for a, b in zip(bounds, bounds[1:]):
            if a < b:
                total = self.lengths[item[a]]
                found = tiles(left[a:b], right[a:b], self.size, lengths[row[a]], total)
                yield int(row[a]), int(item[a]), sum(n for _, _, n in found) / total


def question_blocks(benchmark: DataFrame, size: int, block_bytes: int) -> Iterator[Questions]:
    """The benchmark's items with text, in blocks of about `block_bytes`."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = total // block_bytes + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows.sort(key=lambda r: (r.item_id is None, r.item_id, r.text))
        yield Questions([r.item_id for r in rows], [r.text for r in rows], size)


def find_passages(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, size: int = WORDS,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`doc_id`, `item_id` and `coverage`, for each document that holds so much of an item.

    Items of fewer than `size` words say too little to be told from common speech and are never found;
    nor is anything in a null or empty text. Repeated rows of either table give repeated or single rows:
    documents are read row by row, equal items once."""
    kinds = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType
    found = None
    for questions in question_blocks(benchmark, size, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(questions)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked = shared.value
            for batch in slices(batches):
                hits = [m for m in asked.matches(batch.column("text")) if m[2] >= coverage]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array([r for r, _, _ in hits], pa.int64())),
                    pa.array([asked.items[i] for _, i, _ in hits], item_type),
                    pa.array([c for _, _, c in hits], pa.float64())], ["doc_id", "item_id", "coverage"])

        item_type = to_arrow_type(kinds[1])
        part = map_batches(docs.select("doc_id", "text"), run, f"doc_id {kinds[0]}, item_id {kinds[1].simpleString()}, coverage double")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, size: int = WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of `docs` that hold less than `coverage` of every benchmark item, with all their columns."""
    for questions in question_blocks(benchmark, size, block_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(questions)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                keep = np.ones(len(batch), bool)
                keep[[row for row, _, share in shared.value.matches(batch.column("text")) if share >= coverage]] = False
                yield batch.filter(pa.array(keep))

        docs = map_batches(docs, run, docs.schema)
    return docs
