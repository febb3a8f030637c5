"""Near-duplicate documents by ProbMinHash, banding and an exact check.

A document is the set of its runs of five words; how often a run occurs doesn't matter. In ProbMinHash,
here with equal weights, every run arrives at random times, and each arrival bids for a random register;
the first arrival in a register wins it. Two documents agree in a register with a probability equal to
the Jaccard similarity of their sets. A run stops arriving once it can't win any more.

Documents that agree in a whole band of registers are candidates. A candidate pair counts if the exact
Jaccard similarity of the two sets of runs reaches the threshold. Groups are the connected components
of such pairs. To avoid all pairs within a large group:

1. equal sets are one node from the start;
2. in each band bucket, every node is compared with one pivot only, which differs from band to band, so
   that a node that is too far from one pivot meets others;
3. nodes outside a bucket's largest group are compared with several more members of that group;
4. then only pairs that share a bucket but not yet a group are compared, so no link between groups is lost.
   A short mask of each set bounds how much two sets, or two groups of them, can share. The join drops
   what the bound rules out, and only the rest is compared run by run.

A text of fewer than five words is one run. A text without words is a copy only of an equal text, and
a null text of none."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import written
from lakeshore.llm.texts import buffers, map_batches, mix, shingle_hashes, slices, word_hashes

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 25, 6
PIVOTS = 8
MEMBERS = 8
MASK_WORDS = 8
BLOCK = 500
_STEP = np.uint64(0x9E3779B97F4A7C15)


def distinct_runs(column: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of words (32-bit hashes, sorted per row), and the runs before each row."""
    data, offsets = buffers(column)
    words, rows = word_hashes(data, offsets)
    lengths = np.diff(rows)
    missing = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
    words = np.insert(words, np.repeat(rows[1:], missing), 0)
    rows = rows + np.concatenate([[0], np.cumsum(missing)])
    runs, ends = shingle_hashes(words, rows, size)
    owner = np.repeat(np.arange(len(column), dtype=np.uint64), np.diff(ends))
    keys = np.sort(owner << np.uint64(32) | runs >> np.uint64(32))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    starts = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(32))
    return (keys & np.uint64(0xFFFFFFFF)), starts


def signatures(runs: np.ndarray, starts: np.ndarray, registers: int) -> np.ndarray:
    """The run that wins each register, a line per document; a document without runs has zeros."""
    documents = len(starts) - 1
    owner = np.repeat(np.arange(documents), np.diff(starts))
    first = np.full(documents * registers, np.inf)
    winner = np.zeros(documents * registers, np.uint64)
    last = np.full(documents, np.inf)
    time = np.zeros(len(runs))
    seed = mix(runs + _STEP)
    while len(runs):
        seed = mix(seed + _STEP)
        time = time - np.log((seed >> np.uint64(11)).astype(float) * 2.0 ** -53 + 2.0 ** -54)
        bids = time < last[owner]
        runs, owner, time, seed = runs[bids], owner[bids], time[bids], seed[bids]
        at = owner * registers + (mix(seed ^ _STEP) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        winner[at[won]] = runs[won]
        open_ = np.flatnonzero(np.bincount(owner, minlength=documents))
        last[open_] = first.reshape(documents, registers)[open_].max(axis=1)
    return winner.reshape(documents, registers)


def masks(runs: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A few 64-bit words per document, with a bit set for each of its runs; runs may share a bit."""
    documents, bits = len(starts) - 1, 64 * MASK_WORDS
    owner = np.repeat(np.arange(documents), np.diff(starts))
    found = np.zeros(documents * bits, bool)
    found[owner * bits + (mix(runs) % np.uint64(bits)).astype(np.int64)] = True
    return pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(found).view(np.int64)), MASK_WORDS).cast(pa.list_(pa.int64()))


def sketch(docs: DataFrame) -> DataFrame:
    """`doc_id`, two hashes of its set of runs (`a`, `b`), the `runs` themselves, their `mask` and a hash per band (`bands`)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text = batch.column("text")
            runs, starts = distinct_runs(text)
            winners = signatures(runs, starts, BANDS * ROWS).reshape(-1, BANDS, ROWS)
            bands = np.zeros(winners.shape[:2], np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
            for k in range(ROWS):
                bands = mix(bands * _STEP + winners[:, :, k])
            sizes = np.diff(starts)
            whole = []
            for salt in mix(np.arange(1, 3, dtype=np.uint64)):
                total = np.append(np.uint64(0), np.cumsum(mix(runs ^ salt), dtype=np.uint64))
                whole.append((total[starts[1:]] - total[starts[:-1]]).view(np.int64).tolist())
            for i in np.flatnonzero(sizes == 0):
                value = text[int(i)].as_py()
                digest = hashlib.blake2b((value or "").encode(), digest_size=16).digest()
                for k in (0, 1):
                    whole[k][i] = None if value is None else int.from_bytes(digest[8 * k:8 * k + 8], "little", signed=True)
            flat = pa.array(bands.view(np.int64).ravel())
            full = np.repeat(sizes > 0, BANDS)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(whole[0], pa.int64()), pa.array(whole[1], pa.int64()),
                pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(runs.astype(np.uint32).view(np.int32))),
                masks(runs, starts),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)), flat.filter(pa.array(full))),
            ], ["doc_id", "a", "b", "runs", "mask", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, a bigint, b bigint, runs array<int>, mask array<bigint>, bands array<bigint>")


def components(links: DataFrame) -> DataFrame:
    """`node` and the lowest node of its component (`top`), for the nodes of `links` (`low`, `high`).

    Large-star and small-star steps by turns: each node's neighbours are linked to its lowest one, until
    every component is a star. Each step is written, so an executor's loss doesn't undo the others."""
    both = lambda e: e.select(F.col("low").alias("node"), F.col("high").alias("next")).unionByName(
        e.select(F.col("high").alias("node"), F.col("low").alias("next")))
    links, before = written(links.distinct(), "links"), None
    while True:
        near = both(links)
        least = near.groupBy("node").agg(F.least("node", F.min("next")).alias("top"))
        large = near.where("next > node").join(least, "node").select(F.col("top").alias("low"), F.col("next").alias("high"))
        large = written(large.where("low < high").distinct(), "links")
        least = large.groupBy("high").agg(F.min("low").alias("top"))
        small = large.join(least, "high").select(F.col("top").alias("first"), "low", "high")
        small = small.select(F.explode(F.array(F.struct(F.col("first").alias("low"), F.col("low").alias("high")),
                                               F.struct(F.col("first").alias("low"), "high"))).alias("link"))
        links = written(small.select("link.*").where("low < high").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("top"))
        before = state


def similar(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Those of `pairs` (`low`, `high`) whose sets of runs reach the threshold."""
    runs = sketches.select("doc_id", "runs")
    sides = (pairs.join(runs.select(F.col("doc_id").alias("high"), F.col("runs").alias("x")), "high")
             .join(runs.select(F.col("doc_id").alias("low"), F.col("runs").alias("y")), "low"))
    shared = F.size(F.array_intersect("x", "y"))
    return sides.where(shared >= threshold * (F.size("x") + F.size("y") - shared)).select("low", "high")


def could_match(x: str, y: str, threshold: float) -> Column:
    """False only if no set of side `x` and no set of side `y` can reach the threshold.

    A side is one set or a group of sets: the bits that every set has (`every0_x` and so on), those that
    some set has (`some0_x`), and the largest size. A bit that every set of one side has and none of the
    other's stands for a run that the two don't share."""
    apart = [F.bit_count(F.col(f"every{k}_{a}").bitwiseAND(F.bitwise_not(F.col(f"some{k}_{b}"))))
             for a, b in ((x, y), (y, x)) for k in range(MASK_WORDS)]
    return (1 + threshold) * reduce(add, apart) <= (1 - threshold) * (F.col(f"size_{x}") + F.col(f"size_{y}")) + 1e-6


def to_largest_groups(nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (`low`, `high`) of each node outside the largest group of its band with MEMBERS members of that group.

    In a large group of near copies some miss the pivots by little, and nearly all of these are close enough to
    one of a few other members. Without this step each would meet the whole group."""
    picked = F.array(*(F.min(F.struct(F.xxhash64(F.lit(i), "node").alias("turn"), "node", "size")) for i in range(MEMBERS)))
    groups = nodes.groupBy("band", "top").agg(F.count("*").alias("n"), picked.alias("members"))
    largest = groups.where("n > 1").groupBy("band").agg(F.max_by(F.struct("top", "members"), F.struct("n", "top")).alias("main"))
    pairs = nodes.join(largest, "band").where("top <> main.top").select("node", "size", F.explode("main.members").alias("other"))
    alike = F.least("size", "other.size") >= threshold * F.greatest("size", "other.size")
    return pairs.where(alike).select(F.least("node", "other.node").alias("low"), F.greatest("node", "other.node").alias("high")).distinct()


def across_groups(nodes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (`low`, `high`) of `nodes` that share a band but not a group (`top`), without those that can't match.

    Groups are compared before their members. A band with many groups is dealt out in blocks."""
    side = lambda df, s: df.select(*(F.col(c).alias(c if c in ("band", "block") else f"{c}_{s}") for c in df.columns))
    bits = lambda name, f: [f(F.col("mask")[k]).alias(f"{name}{k}") for k in range(MASK_WORDS)]
    groups = written(nodes.groupBy("band", "top").agg(F.max("size").alias("size"), *bits("every", F.bit_and), *bits("some", F.bit_or)), "groups")
    blocks = groups.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    groups = groups.join(blocks, "band")
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = groups.withColumn("block", F.pmod(F.xxhash64("top"), "blocks")).drop("blocks").repartition(tasks, "band", "block")
    again = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks").repartition(tasks, "band", "block")
    near = (side(once, "a").join(side(again, "b"), ["band", "block"])
            .where((F.col("top_a") < F.col("top_b")) & could_match("a", "b", threshold)).drop("block"))
    one = nodes.select("band", "node", "top", "size", *bits("every", lambda c: c), *bits("some", lambda c: c))
    return (near.join(side(one, "x").withColumnRenamed("top_x", "top_a"), ["band", "top_a"]).where(could_match("x", "b", threshold))
            .join(side(one, "y").withColumnRenamed("top_y", "top_b"), ["band", "top_b"]).where(could_match("x", "y", threshold))
            .select(F.least("node_x", "node_y").alias("low"), F.greatest("node_x", "node_y").alias("high")).distinct())


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """`doc_id` and `class_id`, the lowest `doc_id` of its group, per row of `docs`; other columns are not read."""
    sketches = written(sketch(docs), "sketches")
    sets = sketches.where("a IS NOT NULL").groupBy("a", "b").agg(F.min("doc_id").alias("node"))
    nodes = written(sketches.select("doc_id", "a", "b").join(sets, ["a", "b"], "left")
                    .select("doc_id", F.coalesce("node", "doc_id").alias("node")), "nodes")
    only = nodes.where("doc_id = node").select("doc_id")
    buckets = (sketches.join(only, "doc_id", "left_semi")
               .select(F.posexplode("bands").alias("number", "band"), F.col("doc_id").alias("node"), F.size("runs").alias("size")))
    turn = F.xxhash64(F.col("number") % PIVOTS, "node")
    shared = buckets.groupBy("band").agg(F.min(F.struct(turn, "node", "size")).alias("pivot"), F.count("*").alias("n")).where("n > 1")
    buckets = written(buckets.join(shared.select("band", "pivot"), "band"), "buckets")

    fits = lambda a, b: F.least(a, b) >= threshold * F.greatest(a, b)
    stars = (buckets.where((F.col("pivot.node") != F.col("node")) & fits(F.col("pivot.size"), F.col("size")))
             .select(F.least("pivot.node", "node").alias("low"), F.greatest("pivot.node", "node").alias("high")).distinct())
    links = written(similar(stars, sketches, threshold), "links")
    tops = components(links)

    mask = sketches.select(F.col("doc_id").alias("node"), "mask")

    def mixed(tops: DataFrame) -> DataFrame:
        """The nodes of those bands that hold several groups."""
        grouped = buckets.join(tops, "node", "left").withColumn("top", F.coalesce("top", "node")).select("band", "node", "size", "top")
        several = grouped.groupBy("band").agg(F.min("top").alias("x"), F.max("top").alias("y")).where("x < y").select("band")
        return grouped.join(several, "band", "left_semi")

    tried = written(to_largest_groups(mixed(tops), threshold).join(stars, ["low", "high"], "left_anti"), "pairs")
    more = written(similar(tried, sketches, threshold), "links")
    if not more.isEmpty():
        links = links.unionByName(more)
        tops = components(links)
    rest = across_groups(written(mixed(tops).join(mask, "node"), "buckets"), threshold)
    rest = rest.join(stars, ["low", "high"], "left_anti").join(tried, ["low", "high"], "left_anti")
    more = written(similar(rest, sketches, threshold), "links")
    if not more.isEmpty():
        tops = components(links.unionByName(more))
    return nodes.join(tops, "node", "left").select("doc_id", F.coalesce("top", "node").alias("class_id"))


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` whose `doc_id` is the lowest of its group, with all their columns.

    Rows without a `doc_id` can't be told apart and all stay."""
    classes = near_duplicate_classes(docs.where(F.col("doc_id").isNotNull()), threshold)
    return docs.join(classes.where("class_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
