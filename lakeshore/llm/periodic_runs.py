"""Stretches of text that repeat themselves word by word at least four times, and texts without them.

Internal pattern matching finds them. Texts are cut into blocks of 2, 4, 8, ... words. Where a stretch has
period p, some block longer than p, but at most twice as long, lies wholly in it and occurs again p words
later or earlier. Occurrences of a block in its neighbourhood form a progression, and its step, the
distance to the nearest one, is the candidate period. A suffix array holds all occurrences of a block side
by side, and a wavelet tree over it finds the nearest one on either side (range successor). Each candidate
is then widened as far as words one period apart are equal."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeshore.llm.texts import map_batches, slices

TIMES = 4
SHORTEST = 6

Run = tuple[int, int, int]  # start, length, period


class WaveletTree:
    """Numbers below 2^bits, one bit level after another, that answers questions about ranges of places."""

    def __init__(self, values: np.ndarray):
        self.levels: list[tuple[int, np.ndarray]] = []  # bit, zeros before each place
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = (values >> bit) & 1 == 1
            self.levels.append((bit, np.append(0, np.cumsum(~ones))))
            values = np.concatenate([values[~ones], values[ones]])

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers at places low to high - 1 are less than `limit`, itself one of the numbers."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = (limit >> bit) & 1 == 1
            found += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number with this rank, from 0, among those at places low to high - 1."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            found += one.astype(np.int64) << bit
            rank = np.where(one, rank - (b - a), rank)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found


def block_intervals(symbols: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Suffix array by doubling, and for block lengths 2, 4, 8, ...: the blocks (their starts) that occur
    more than once, and where in the array the suffixes that start like them begin and end.

    Blocks start at multiples of their length as `numbers` counts them."""
    size = len(symbols)
    array = np.argsort(symbols, kind="stable")
    ordered = symbols[array]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if size else np.zeros(0, np.int64)
    rank = np.empty(size, np.int64)
    rank[array] = np.repeat(first, np.diff(np.append(first, size)))
    sizes = np.diff(np.append(first, size))
    places = np.flatnonzero(np.repeat(sizes, sizes) > 1)  # of suffixes that aren't alone yet
    length, found = 1, []
    while len(places):
        rows = array[places]
        after = np.where(rows + length < size, rank[np.minimum(rows + length, size - 1)], -1) + 1
        key = rank[rows] * (size + 1) + after
        order = np.argsort(key, kind="stable")
        array[places], key = rows[order], key[order]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(first, len(key)))
        rank[array[places]] = np.repeat(places[first], sizes)
        often = np.repeat(sizes, sizes)
        places, often = places[often > 1], often[often > 1]
        length *= 2
        starts = array[places]
        aligned = numbers[starts] % length == 0
        found.append((starts[aligned], rank[starts[aligned]], rank[starts[aligned]] + often[aligned]))
    return array, found


def candidates(symbols: np.ndarray, numbers: np.ndarray) -> list[tuple[int, int, int]]:
    """Period, start and end of stretches in which a block occurs twice, less than its length apart."""
    array, levels = block_intervals(symbols, numbers)
    if not levels or not len(levels[0][0]):
        return []
    # only suffixes that share two words with another one are ever asked for
    edge = np.zeros(len(array) + 1, np.int64)
    np.add.at(edge, levels[0][1], 1)
    np.add.at(edge, levels[0][2], -1)
    shared = np.cumsum(edge[:-1]) > 0
    before = np.append(0, np.cumsum(shared))
    tree = WaveletTree(array[shared])
    found = []
    for k, (start, low, high) in enumerate(levels, 1):
        low, high = before[low], before[high]
        own = tree.below(low, high, start)
        for step in (1, -1):
            there = (own + step >= 0) & (own + step < high - low)
            other = tree.smallest(low[there], high[there], own[there] + step)
            gap = np.abs(other - start[there])
            near = (gap >= 1 << (k - 1)) & (gap < 1 << k)
            begin = np.minimum(other, start[there])[near]
            found += zip(gap[near].tolist(), begin.tolist(), (begin + gap[near] + (1 << k)).tolist())
    return sorted(set(found))


def equal_ahead(symbols: np.ndarray, at: int, gap: int, stop: int) -> int:
    """From `at` on, how many symbols equal those `gap` further on, up to `stop`."""
    done, size = 0, 16
    while at + done + gap < stop:
        size = min(size, stop - at - done - gap)
        a = symbols[at + done:at + done + size]
        different = np.flatnonzero(a != symbols[at + done + gap:at + done + gap + size])
        if len(different):
            return done + int(different[0])
        done, size = done + size, 2 * size
    return done


def find_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """Runs of each text by start, then period."""
    found: list[list[Run]] = [[] for _ in texts]
    sizes = np.array([len(t) for t in texts], np.int64)
    total = int(sizes.sum())
    if not total:
        return found
    words = pa.array([w for t in texts for w in t], pa.large_binary()).dictionary_encode()
    # words of different texts differ, so no comparison reaches over a text's end
    owner = np.repeat(np.arange(len(texts)), sizes)
    symbols = words.indices.to_numpy().astype(np.int64) + owner * len(words.dictionary)
    offsets = np.append(0, np.cumsum(sizes))
    backwards = symbols[::-1]
    covered: tuple[int, int] = (0, 0)
    for gap, start, stop in candidates(symbols, np.arange(total) - offsets[owner]):
        if covered[0] == gap and stop <= covered[1]:
            continue
        text = int(owner[start])
        left = start - equal_ahead(backwards, total - start - gap, gap, total - int(offsets[text]))
        right = start + gap + equal_ahead(symbols, start, gap, int(offsets[text + 1]))
        covered = (gap, right)
        if right - left >= max(SHORTEST, TIMES * gap):
            found[text].append((left - int(offsets[text]), right - left, gap))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run repeats: of each run, its first period stays."""
    if not runs:
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def strongest(runs: list[Run]) -> Run | None:
    """The run that repeats most often; of equal ones the first, then the one with the shortest period."""
    return min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)


def periodic_runs(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Per row of `docs` (`doc_id`, `text`): `n_runs`, the strongest run's `start`, `length`, `period` and
    `exponent_milli` (how often it repeats, in thousandths), all `runs`, and the `collapsed` text.

    Words are what lies between ASCII white space, numbered from 0. Runs have at least SHORTEST words and
    TIMES periods, and their period is the smallest one. With `keep_text=False` digests take the place of the
    last two columns: of `start,length,period` lines, and of the text. A null text is empty; repeated rows give
    repeated rows. A task holds the words of about 2 MB of text, or of one longer text, some 200 bytes a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
            found = find_runs(texts)
            rows = [best + (1000 * best[1] // best[2],) if (best := strongest(r)) else (None,) * 4 for r in found]
            columns = [pa.array([len(r) for r in found], pa.int64()), *(pa.array(c, pa.int64()) for c in zip(*rows))]
            collapsed = [b" ".join(collapse(t, r)) for t, r in zip(texts, found)]
            if keep_text:
                lists = pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found], kinds)
                columns += [lists, pa.array([c.decode() for c in collapsed], pa.string())]
            else:
                lines = ("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode() for runs in found)
                columns += [pa.array([hashlib.sha256(x).hexdigest() for x in part], pa.string()) for part in (lines, collapsed)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    kinds = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
    last = {"runs": "array<struct<start: bigint, length: bigint, period: bigint>>", "collapsed": "string"} if keep_text else {
        "runs_sha256": "string", "collapsed_sha256": "string"}
    names = ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", *last]
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{c} bigint" for c in names[1:6])
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, {numbers}, " + ", ".join(f"{c} {t}" for c, t in last.items()))
