"""Approximate nearest neighbours by inner product, over robust-pruned graphs.

Vectors are dealt into shards by a hash of their id, and each shard gets a directed graph. To place a
vector, a greedy search proposes neighbours; robust pruning keeps the nearest and drops every other
that is much nearer to one already kept than to the vector, so that edges point in many directions. A
beam search walks each shard's graph for every query, and the shards' answers are merged.

The graphs are built for distances. An added coordinate gives all vectors of a shard the same length,
which turns the largest inner product into the smallest distance. Equal vectors are one vertex."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.tables import written
from lakeshore.llm.texts import map_batches
from lakeshore.session import ship_library

SHARD_ROWS = 10_000
QUERY_BLOCK = 20_000
DEGREE, BEAM, SLACK = 32, 64, 1.2
_AT_ONCE = 256


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int,
                width: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Vertices near each query, nearest first, and their squared distances; -1 where there are none."""
    count = len(queries)
    lines = np.arange(count)[:, None]
    found = np.full((count, beam), -1)
    distance = np.full((count, beam), np.inf, np.float32)
    found[:, :len(start)] = start
    distance[:, :len(start)] = ((points[start][None] - queries[:, None]) ** 2).sum(axis=2)
    seen = np.zeros((count, len(points)), bool)
    seen[:, start] = True
    opened = np.zeros((count, beam), bool)
    while True:
        waiting = np.where(opened, np.inf, distance)
        best = np.argpartition(waiting, width, axis=1)[:, :width]
        useful = np.isfinite(waiting[lines, best])
        if not useful.any():
            order = np.argsort(distance, axis=1, kind="stable")
            return found[lines, order], distance[lines, order]
        opened[lines, best] = True
        near = np.where(useful[:, :, None], edges[found[lines, best]], -1).reshape(count, -1)
        near[seen[lines, near] & (near >= 0)] = -1
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        row, column = np.nonzero(near >= 0)
        seen[row, near[row, column]] = True
        away = np.full(near.shape, np.inf, np.float32)
        away[row, column] = ((points[near[row, column]] - queries[row]) ** 2).sum(axis=1)
        found, distance = np.hstack([found, near]), np.hstack([distance, away])
        opened = np.hstack([opened, np.zeros(near.shape, bool)])
        keep = np.argpartition(distance, beam, axis=1)[:, :beam]
        found, distance, opened = found[lines, keep], distance[lines, keep], opened[lines, keep]


def robust_prune(points: np.ndarray, vertices: np.ndarray, near: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """For each vertex, at most `degree` of the proposed neighbours `near` (-1: none) in varied directions."""
    lines = np.arange(len(vertices))
    near = np.where(near == vertices[:, None], -1, near)
    own = points[vertices]
    away = np.where(near >= 0, ((points[near] - own[:, None]) ** 2).sum(axis=2), np.inf)
    kept = np.full((len(vertices), degree), -1)
    vectors = points[near]
    squares = (vectors ** 2).sum(axis=2)
    between = squares[:, :, None] + squares[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1)
    covers = slack * slack * between <= away[:, None]
    alive = away.copy()
    for k in range(degree):
        best = np.argmin(alive, axis=1)
        there = np.isfinite(alive[lines, best])
        if not there.any():
            break
        kept[there, k] = near[there, best[there]]
        alive[covers[lines, best]] = np.inf
        alive[lines, best] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Out-edges of each vertex (-1: none), and the vertices where searches start."""
    count = len(points)
    rng = np.random.default_rng(seed)
    start = np.unique(np.append(np.argmin(((points - points.mean(axis=0)) ** 2).sum(axis=1)), rng.integers(0, count, 3)))
    edges = np.full((count, 2 * degree), -1)  # room for edges back between two prunings
    edges[:, :degree] = rng.integers(0, count, (count, degree))
    for slack in (1.0, SLACK):
        order = rng.permutation(count)
        for at in range(0, count, _AT_ONCE):
            some = order[at:at + _AT_ONCE]
            near, _ = beam_search(points, edges, points[some], start, beam)
            edges[some, degree:] = -1
            edges[some, :degree] = robust_prune(points, some, np.hstack([near, edges[some, :degree]]), degree, slack)
            source, target = np.repeat(some, degree), edges[some, :degree].ravel()
            turn = np.argsort(target, kind="stable")
            turn = turn[target[turn] >= 0]
            rows, first, sizes = np.unique(target[turn], return_index=True, return_counts=True)
            back = np.full((len(rows), int(sizes.max(initial=0))), -1)
            back[np.repeat(np.arange(len(rows)), sizes), np.arange(len(turn)) - np.repeat(first, sizes)] = source[turn]
            offered = -np.sort(-np.hstack([edges[rows], back]), axis=1)
            offered[:, 1:][offered[:, 1:] == offered[:, :-1]] = -1
            offered = -np.sort(-offered, axis=1)
            edges[rows] = offered[:, :2 * degree]
            full = np.flatnonzero((offered >= 0).sum(axis=1) > 2 * degree)
            for part in np.split(full, range(_AT_ONCE, len(full), _AT_ONCE)):
                edges[rows[part], degree:] = -1
                edges[rows[part], :degree] = robust_prune(points, rows[part], offered[part], degree, slack)
    return edges, start


class Shard:
    """One shard's vectors, the ids that have each of them, and the graph."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.vectors, vertex = np.unique(vectors[order], axis=0, return_inverse=True)
        by_vertex = np.argsort(vertex.ravel(), kind="stable")
        self.ids = ids[order][by_vertex]
        self.bounds = np.searchsorted(vertex.ravel()[by_vertex], np.arange(len(self.vectors) + 1))
        self.edges, self.start = build_graph(self.points())

    def points(self) -> np.ndarray:
        squares = (self.vectors ** 2).sum(axis=1)
        return np.column_stack([self.vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)

    def dump(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, **vars(self))
        return file.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Shard:
        shard = cls.__new__(cls)
        vars(shard).update(np.load(io.BytesIO(data)))
        return shard

    def search(self, ids: np.ndarray, vectors: np.ndarray, count: int, beam: int) -> Iterator[tuple[int, int, float]]:
        """Query, neighbour and inner product, for up to `count` neighbours of each query."""
        points = self.points()
        # distances order as inner products do when the query's own added coordinate is 0, whatever its length
        longest = np.linalg.norm(points[0])
        scaled = vectors * (longest / np.linalg.norm(vectors, axis=1, keepdims=True))
        queries = np.column_stack([scaled, np.zeros(len(vectors))]).astype(np.float32)
        for at in range(0, len(ids), _AT_ONCE):
            found, _ = beam_search(points, self.edges, queries[at:at + _AT_ONCE], self.start, beam)
            for query, vector, near in zip(ids[at:at + _AT_ONCE].tolist(), vectors[at:at + _AT_ONCE], found):
                near = near[near >= 0]
                scores = (self.vectors[near] * vector).sum(axis=1)
                answers = []
                least = np.sort(scores)[::-1][:count + 1].min(initial=np.inf)
                for k in np.flatnonzero(scores >= least):  # of equal scores all, since ids decide between them
                    same = self.ids[self.bounds[near[k]]:self.bounds[near[k] + 1]][:count + 1]
                    answers += [(-float(scores[k]), i) for i in same.tolist() if i != query]
                yield from ((query, i, -s) for s, i in sorted(answers)[:count])


def usable(vector: str) -> Column:
    """True for vectors with a direction: no null, infinite or undefined component, and not all zero."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A written table with one row per shard of `vectors` (`vec_id`, `embedding`): `dimension` and `graph`.

    Vectors of different lengths go to different shards. Repeated rows count once."""
    ship_library(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable("embedding"))
    shards = rows.count() // shard_rows + 1
    rows = rows.select("vec_id", "embedding", F.size("embedding").alias("dimension"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))

    def build(group: pa.Table) -> pa.Table:
        dimension = group["dimension"][0].as_py()
        flat = group["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        both = np.column_stack([group["vec_id"].to_numpy().view(np.float64), flat.reshape(-1, dimension)])
        _, first = np.unique(both.view(np.int64), axis=0, return_index=True)
        graph = Shard(group["vec_id"].to_numpy()[first], both[first, 1:]).dump()
        return pa.table({"dimension": pa.array([dimension], pa.int32()), "graph": pa.array([graph], pa.binary())})

    # a graph takes long to build from few bytes, so tasks are made by hand: most hold one shard
    tasks = min(4 * shards, 8 * vectors.sparkSession.sparkContext.defaultParallelism + shards)
    return written(rows.repartition(tasks, "dimension", "shard").groupBy("dimension", "shard").applyInArrow(build, "dimension int, graph binary"), "graphs")


def nearest(index: DataFrame, queries: DataFrame, count: int = 20, beam: int = BEAM, block: int = QUERY_BLOCK) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score`: up to `count` vectors of largest inner product per query.

    Queries (`vec_id`, `embedding`) are put to all shards in blocks of about `block`; a query isn't its own
    neighbour. Equal scores rank by `vec_id`. Unusable vectors get no answer."""
    asked = (queries.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
             .where(usable("embedding") & F.col("vec_id").isNotNull()).dropDuplicates(["vec_id"]))
    blocks = asked.count() // block + 1
    answers = None
    for number in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).collect()
        by_dimension: dict[int, list] = {}
        for row in rows:
            by_dimension.setdefault(len(row.embedding), []).append(row)
        shared = index.sparkSession.sparkContext.broadcast({
            d: (np.array([r.vec_id for r in some]), np.array([r.embedding for r in some])) for d, some in by_dimension.items()})

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dimension, graph in zip(batch.column("dimension").to_pylist(), batch.column("graph")):
                    if dimension in shared.value:
                        found = list(Shard.load(graph.as_py()).search(*shared.value[dimension], count, beam))
                        columns = list(zip(*found)) or [[], [], []]
                        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

        part = map_batches(index.repartition(index.sparkSession.sparkContext.defaultParallelism), run, "query_id bigint, vec_id bigint, score double")
        answers = part if answers is None else answers.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
