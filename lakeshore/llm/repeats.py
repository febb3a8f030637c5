"""Removal of long passages that occur more than once in a corpus, by suffix sorting.

A byte goes if it lies in a string of 400 bytes that also starts anywhere else, in the same document or
in another. Sorting all suffixes of a corpus in one place is out of the question, so they are dealt out
so that equal strings meet:

1. Each string of 400 bytes is named by the lowest-hashed 64 bytes in it, its anchor. Neighbouring
   strings with one anchor form a piece, cut at fixed distances from the anchor. All strings of a piece
   share a core of 232 bytes, and equal strings have equal cores.
2. A piece whose core occurs once has no repeats. A piece that occurs twice as a whole is all repeats.
3. The rest, mostly the edges of repeated passages, is sorted core by core. A suffix array brings equal
   strings side by side. The core counts as one letter there.

The suffix array is built by grouping. Suffixes start in one group per first letter. Groups are taken
from the highest down; each member passes its group's word on to the nearest suffix before it that isn't
done, which moves to a group of its own above its old one. In the end every group shares one Lyndon
prefix, and one pass from the lowest suffix on gives the order within groups. No letters are renamed and
nothing recurs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import written
from lakeshore.llm.texts import buffers, map_batches, mix, powers, slices
from lakeshore.session import ship_library

WINDOW = 400
ANCHOR = 64
BUCKET = 169
CORE = WINDOW - BUCKET + 1
LARGE_GROUP = 5_000
SORTED_BYTES = 1 << 17
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PLACE = np.uint64((1 << 28) - 1)


class Hashes:
    """Hash of any part of an array of bytes, from sums up to each place."""

    def __init__(self, data: np.ndarray):
        self.sums = np.append(np.uint64(0), np.cumsum(_VALUES[data] * powers(_BASE, len(data)), dtype=np.uint64))
        self.back = powers(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.back[start])


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each piece: row, first and last start of a string, start of the core, hashes of core and piece.

    Places count from the start of the row, that of the core from the piece's first string."""
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return none, none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    hashes = Hashes(data)
    low = hashes.of(np.arange(len(data) - ANCHOR + 1), np.arange(ANCHOR, len(data) + 1)) & ~_PLACE
    low |= np.arange(len(low), dtype=np.uint64)
    reach, size = WINDOW - ANCHOR + 1, 1
    total = len(data) - WINDOW + 1
    while 2 * size <= reach:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:total], low[reach - size:reach - size + total])
    row = np.repeat(np.arange(len(offsets) - 1), np.maximum(np.diff(offsets) - WINDOW + 1, 0))
    lengths = np.maximum(np.diff(offsets) - WINDOW + 1, 0)
    ends = np.cumsum(lengths)
    start = np.arange(len(row)) + np.repeat(offsets[:-1] - ends + lengths, lengths)
    at = (low[start] & _PLACE).astype(np.int64)
    part = (at - start) // BUCKET
    first = np.flatnonzero(np.append(True, (np.diff(at) != 0) | (np.diff(part) != 0) | (np.diff(row) != 0))) if len(row) else none
    last = np.append(first[1:], len(row)) - 1
    core = (at - part * BUCKET)[first]
    whole = hashes.of(start[first], start[last] + WINDOW)
    whole = mix(whole ^ ((at - start)[first] * 1024 + (at - start)[last]).astype(np.uint64))
    begin = offsets[row[first]]
    return (row[first], start[first] - begin, start[last] - begin, core - start[first],
            hashes.of(core, core + CORE), whole)


def suffix_array(letters: list[int]) -> list[int]:
    """Starts of all suffixes of a list of letters, in ascending order of the suffixes."""
    size = len(letters)
    names = sorted(set(letters))
    number = {letter: i for i, letter in enumerate(names)}
    group = [number[letter] for letter in letters]
    members: list[list[int]] = [[] for _ in names]
    for i, g in enumerate(group):
        members[g].append(i)
    upper, lower = list(range(1, len(names) + 1)), list(range(-1, len(names) - 1))  # neighbours of each group
    upper[-1:] = [-1]
    open_ = list(range(-1, size))  # at i + 1: i, or for a suffix that is done, where to look on before it
    before = [-1] * size
    first = [0] * size
    end, current = size, len(names) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        members[current] = []
        for i in own:
            open_[i + 1] = i - 1
        words: dict[int, int] = {}
        for i in own:
            j = i - 1
            while (k := open_[j + 1]) != j:
                open_[j + 1] = open_[k + 1]
                j = k
            before[i] = j
            if j >= 0:
                words[j] = words.get(j, 0) + 1
        end -= len(own)
        for i in own:
            first[i] = current
        members[current] = [end]  # from here on, the place of the group's next suffix
        # the more often the word follows a suffix, the higher it goes
        by_count: dict[int, list[int]] = {}
        for j, n in words.items():
            by_count.setdefault(n, []).append(j)
        for n in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for j in by_count[n]:
                old = group[j]
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(members)
                    members.append([])
                    above = upper[old]
                    upper.append(above)
                    lower.append(old)
                    upper[old] = new
                    if above >= 0:
                        lower[above] = new
                members[new].append(j)
            for j in by_count[n]:
                group[j] = moved[group[j]]
        current = lower[current]
    order = [-1] * size
    placed = [False] * size
    i, j = 0, size - 1
    while True:
        while j >= 0 and not placed[j]:
            place = members[first[j]]
            order[place[0]] = j
            place[0] += 1
            placed[j] = True
            j = before[j]
        if i == size:
            return order
        j = order[i] - 1
        i += 1


def repeated_strings(sides: list[tuple[int, bytes, bytes]]) -> list[np.ndarray]:
    """For pieces given as core, bytes before it and after it: which of a piece's strings another one has too."""
    names = {core: 256 + i for i, core in enumerate(dict.fromkeys(core for core, _, _ in sides))}
    letters: list[int] = []
    starts, counts = [], []
    for core, left, right in sides:
        starts.append(len(letters))
        counts.append(len(left) + len(right) + CORE - WINDOW + 1)
        letters += [*left, names[core], *right, -1]
    flat = np.array(letters, np.int64)
    length = WINDOW - CORE + 1
    values = np.append(np.uint64(0), np.cumsum(mix((flat + 2).astype(np.uint64)) * powers(_BASE, len(flat)), dtype=np.uint64))
    at = np.repeat(np.array(starts), counts) + np.arange(sum(counts)) - np.repeat(np.cumsum(counts) - counts, counts)
    string = mix((values[at + length] - values[at]) * powers(_INVERSE, len(flat) + 1)[at])
    _, kind, times = np.unique(string, return_inverse=True, return_counts=True)
    found = times[kind] > 1
    # only strings whose hash occurs again can be equal to others, so only the text under them is sorted
    edge = np.zeros(len(flat) + 1, np.int64)
    np.add.at(edge, at[found], 1)
    np.add.at(edge, at[found] + length, -1)
    kept = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
    if len(kept):
        last = np.diff(kept, append=len(flat) + 1) > 1
        place = np.zeros(len(flat), np.int64)
        place[kept] = np.arange(len(kept)) + np.cumsum(last) - last
        text = np.insert(flat[kept], np.flatnonzero(last) + 1, -1)
        found[found] = _has_equal(text, place[at[found]], length)
    return np.split(found, np.cumsum(counts)[:-1])


def _has_equal(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For strings of `text`, whether a neighbour in the suffix array shares a prefix of at least `length` letters."""
    order = np.array(suffix_array(text.tolist()))
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    pairs = np.flatnonzero(wanted[order[1:]] & wanted[order[:-1]])
    found = np.zeros(len(text), bool)
    for part in np.array_split(pairs, len(pairs) // 20_000 + 1):
        one, other = order[part], order[part + 1]
        letters = np.lib.stride_tricks.sliding_window_view(text, length)
        same = (letters[one] == letters[other]).all(axis=1)
        found[one[same]] = found[other[same]] = True
    return found[starts]


def _runs(found: np.ndarray) -> Iterator[tuple[int, int]]:
    """First start and end (exclusive) of the bytes under each run of repeated strings."""
    for a, b in np.flatnonzero(np.diff(np.concatenate([[0], found.view(np.int8), [0]]))).reshape(-1, 2).tolist():
        yield a, b - 1 + WINDOW


def repeated_spans(docs: DataFrame) -> DataFrame:
    """`doc_id`, `start` and `stop` (bytes, end exclusive) of repeated text; spans may touch and overlap."""
    ship_library(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, first, last, lead, core, whole = pieces(*buffers(batch.column("text")))
            small = [pa.array(x.astype(np.int32)) for x in (first, last, lead)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), *small, pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))],
                                             ["doc_id", "first", "last", "lead", "core", "whole"])

    every = written(map_batches(docs, cut, f"doc_id {kind}, first int, last int, lead int, core bigint, whole bigint"), "pieces")
    wholes = every.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "first", "last", "lead")).alias("one"))
    cores = wholes.groupBy("core").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1").drop("total")
    known = written(wholes.join(cores, "core"), "pieces")
    equal = (every.join(known.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")
             .select("doc_id", F.col("first").alias("start"), (F.col("last") + WINDOW).alias("stop")))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for key, text, wanted in zip(batch.column("doc_id"), batch.column("text"), batch.column("wanted").to_pylist()):
                data = text.as_py().encode()
                middle = [w["first"] + w["lead"] for w in wanted]
                yield pa.RecordBatch.from_arrays([
                    pa.array([key.as_py()] * len(wanted), key.type), *(pa.array([w[c] for w in wanted], t) for c, t in (("first", pa.int32()), ("core", pa.int64()), ("n", pa.int64()), ("kinds", pa.int64()))),
                    pa.array([data[w["first"]:m] for w, m in zip(wanted, middle)], pa.binary()),
                    pa.array([data[m + CORE:w["last"] + WINDOW] for w, m in zip(wanted, middle)], pa.binary())], ["doc_id", "first", "core", "n", "kinds", "left", "right"])

    wanted = known.where("kinds > 1").select("one.*", "core", "n", "kinds").groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "lead", "core", "n", "kinds")).alias("wanted"))
    edges = written(map_batches(docs.join(wanted, "doc_id"), sides, f"doc_id {kind}, first int, core bigint, n bigint, kinds bigint, left binary, right binary"), "edges")

    def sort(group: pa.Table) -> pa.Table:
        columns = group.to_pydict()
        found = repeated_strings(list(zip(columns["core"], columns["left"], columns["right"])))
        spans = [(key, first + a, first + b) for key, first, n, f in zip(columns["doc_id"], columns["first"], columns["n"], found) if n == 1 for a, b in _runs(f)]
        keys, starts, stops = zip(*spans) if spans else ([], [], [])
        return pa.table([pa.array(keys, group.schema.field("doc_id").type), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())], ["doc_id", "start", "stop"])

    # sorting takes long for few bytes, so tasks are made by hand: enough to keep all cores at work
    amount = edges.agg(F.coalesce(F.sum(F.octet_length("left") + F.octet_length("right")), F.lit(0))).first()[0]
    groups = amount // SORTED_BYTES + 1
    tasks = min(groups, 8 * docs.sparkSession.sparkContext.defaultParallelism + groups // 64)
    usual = edges.where(F.col("kinds") <= LARGE_GROUP).withColumn("part", F.pmod(F.xxhash64("core"), F.lit(groups))).repartition(tasks, "part")
    shown = f"doc_id {kind}, start int, stop int"
    spans = equal.unionByName(usual.groupBy("part").applyInArrow(sort, shown))
    large = edges.where(F.col("kinds") > LARGE_GROUP)
    return spans if large.isEmpty() else spans.unionByName(_counted(large))


def _counted(edges: DataFrame) -> DataFrame:
    """Repeated strings of cores with so many pieces that no task should sort them together.

    Such a core's strings are dealt out one by one, and equal ones are counted where they meet."""
    length = WINDOW - CORE
    place = F.explode(F.sequence(F.lit(0), F.octet_length("left") + F.octet_length("right") - length)).alias("place")
    rows = edges.select("doc_id", "first", "core", "n", "left", "right", place)
    before = F.octet_length("left") - F.col("place")
    string = F.concat(F.col("left").substr(F.col("place") + 1, before), F.col("right").substr(F.lit(1), length - before))
    rows = rows.select("doc_id", "first", "n", "place", F.struct("core", before.alias("before"), F.xxhash64(string).alias("a"), F.crc32(string).alias("b")).alias("string"))
    twice = rows.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    start = F.col("first") + F.col("place")
    return rows.where("n = 1").join(twice, "string", "left_semi").select("doc_id", start.alias("start"), (start + WINDOW).alias("stop"))


def remove_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Per row of `docs`: `doc_id`, `n_bytes`, `n_removed`, `n_spans` (runs of removed bytes) and `kept`.

    `kept` is what is left of the text as bytes, since a cut may fall within a character; with
    `keep_text=False` the column is `kept_sha256`. A null text counts as empty. A repeated row is one more
    place where its strings start. Rows without a `doc_id` count as such places too, but stay whole."""
    docs = docs.select("doc_id", "text")
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data = np.frombuffer((text or "").encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, [s["start"] for s in spans or []], 1)
                np.add.at(depth, [s["stop"] for s in spans or []], -1)
                gone = np.cumsum(depth)[:-1] > 0
                kept = data[~gone].tobytes()
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), kept if keep_text else hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary() if keep_text else pa.string())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept" if keep_text else "kept_sha256"])

    last = "kept binary" if keep_text else "kept_sha256 string"
    return map_batches(docs.join(spans, "doc_id", "left"), cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, {last}")
