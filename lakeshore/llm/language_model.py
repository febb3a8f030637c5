"""Log-probabilities of texts under a language model learned from the corpus itself.

Texts are read as words between white space, with A to Z in lower case, and an end after the last word.
Words are cut into subword ids of a published vocabulary, and the probability of a text is that of its ids.

What the model knows grows with the corpus: every training text counts towards the frequency of each id
and of each pair of neighbouring symbols. A symbol is one of the commoner ids or a class of rarer ones;
within a class an id has its share of the class's count. On top of the pair counts stands causal
self-attention over the symbols before (see `attention`). It trains on every window of the training texts,
dealt into groups of about START_WINDOWS. The first group gives common weights; then all groups train on
from there side by side, and their mean is the model.

For comparison each text also has a base score from single word counts. The counts of all but the
commonest words stay in a table that the texts' rarer words are joined with."""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm import attention
from lakeshore.llm.tables import written
from lakeshore.llm.texts import map_batches, mix, slices
from lakeshore.session import ship_library, spread

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SYMBOLS = 1024
CLASSES = 16
END = SYMBOLS - 1
COMMON_WORDS = 1 << 16
KEY_BYTES = 32
KEPT_BYTES = 64 << 20
PIECE_IDS = 500_000
START_WINDOWS = 200_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def subwords(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file: one token in base64 and its id per line."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def subwords_path(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(key: Column) -> Column:
    """True for the tenth of all keys that is never learned from; a null key is learned from."""
    return F.coalesce(F.crc32(key.cast("string")) % 10 == 0, F.lit(False))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_LOWER).split()


def word_keys(words: list[bytes]) -> pa.Array:
    """The words themselves; of those over KEY_BYTES, a digest after a space, which no word starts with."""
    keys = pa.array(words, pa.binary())
    if len(words) and pc.max(pc.binary_length(keys)).as_py() > KEY_BYTES:
        keys = pa.array([w if len(w) <= KEY_BYTES else b" " + hashlib.blake2b(w, digest_size=KEY_BYTES).digest() for w in words], pa.binary())
    return keys


def count_words(docs: DataFrame) -> DataFrame:
    """`word` (as `word_keys` gives it) and `n`, its occurrences in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = word_keys([w for t in batch.column("text").to_pylist() for w in split_words(t)]).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field(0), counts.field(1)], ["word", "n"])

    return map_batches(docs.select("text"), run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Subwords:
    """Ids of words, each with a space before it; keeps those met so far, up to KEPT_BYTES."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids in one array, and how many each word has."""
        if self.size > KEPT_BYTES:
            self.known, self.size = {}, 0
        found = []
        for word in words:
            ids = self.known.get(word)
            if ids is None:
                ids = self.known[word] = array("i", self.encoding.encode_ordinary(" " + word.decode())).tobytes()
                self.size += len(word) + len(ids) + 150
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32), np.array([len(i) // 4 for i in found], np.int64)


def encode(docs: DataFrame, common: pa.Table, encoding: tiktoken.Encoding) -> DataFrame:
    """Per row: `doc_id`, `held_out`, subword `ids`, `n_tokens`, and for the words in `common` (`word`, `n`)
    their number and sum of log counts (`n_known`, `known`); the others are listed in `rarer`."""
    logs = np.log10(common["n"].to_numpy() + 0.1)
    shared = docs.sparkSession.sparkContext.broadcast((common["word"].combine_chunks(), logs, Subwords(encoding)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_logs, encoder = shared.value
        for batch in slices(batches):
            texts = [split_words(t) for t in batch.column("text").to_pylist()]
            owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            coded = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
            distinct, word = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
            ids, sizes = encoder.encode(distinct)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(ids)).take(coded.indices)
            keys = word_keys(distinct)
            at = pc.index_in(keys, known_words).fill_null(-1).to_numpy()[word]
            found = at >= 0
            count = lambda *x: np.bincount(*x, minlength=len(texts))
            ends = lambda counts: pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("held_out"), pa.ListArray.from_arrays(ends(count(owner, sizes[word])), lists.flatten()),
                pa.array(count(owner) + 1), pa.array(count(owner[found])), pa.array(count(owner[found], known_logs[at[found]]).astype(float)),
                pa.ListArray.from_arrays(ends(count(owner[~found])), keys.take(pa.array(word[~found])))],
                ["doc_id", "held_out", "ids", "n_tokens", "n_known", "known", "rarer"])

    rows = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {kind}, held_out boolean, ids array<int>, n_tokens bigint, n_known bigint, known double, rarer array<binary>")


def _counts(rows: DataFrame, size: int, numbers) -> np.ndarray:
    """How often each number below `size` occurs in what `numbers` makes of the rows' flat ids and offsets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in _pieces(batches):
            total += np.bincount(numbers(*_flat(batch.column("ids"))), minlength=size)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["number", "n"])

    found = map_batches(rows.select("ids"), run, "number bigint, n bigint").groupBy("number").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size)
    counts[found["number"].to_numpy()] = found["n"].to_numpy()
    return counts


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece has about PIECE_IDS ids; a longer text stands alone."""
    for batch in batches:
        offsets = batch.column("ids").offsets.to_numpy()
        start = 0
        while start < len(batch):
            stop = max(int(np.searchsorted(offsets, offsets[start] + PIECE_IDS, side="right")) - 1, start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a list column, and where each row starts and the last one ends."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy()[offsets[0]:offsets[-1]], offsets - offsets[0]


def _sequences(symbol: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each row between two ends, and their offsets."""
    rows = len(offsets) - 1
    out = np.full(len(ids) + 2 * rows, END, np.int64)
    out[np.arange(len(ids)) + 2 * np.repeat(np.arange(rows), np.diff(offsets)) + 1] = symbol[ids]
    return out, offsets + 2 * np.arange(rows + 1)


def _pairs(symbol: np.ndarray):
    def numbers(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        symbols, bounds = _sequences(symbol, ids, offsets)
        inside = np.ones(len(symbols), bool)
        inside[bounds[1:] - 1] = False
        at = np.flatnonzero(inside)
        return symbols[at] * SYMBOLS + symbols[at + 1]

    return numbers


class LanguageModel:
    """Symbols of ids, counts, and attention weights, with the log-probabilities that follow from them."""

    def __init__(self, symbol: np.ndarray, within: np.ndarray, prior: np.ndarray, weights: attention.Weights):
        self.symbol, self.within = symbol, within
        self.scorer = attention.Scorer(weights, prior)

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Log10 probability of each row."""
        symbols, bounds = _sequences(self.symbol, ids, offsets)
        found = np.append(0.0, np.cumsum(self.scorer.score(symbols, bounds)))
        inner = np.append(0.0, np.cumsum(self.within[ids]))
        return (found[bounds[1:]] - found[bounds[:-1]] + inner[offsets[1:]] - inner[offsets[:-1]]) / np.log(10)


def symbols_of(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbol of each id, and the log of the id's share of its symbol: the commonest ids have symbols of
    their own, and the others share one with those of similar rank."""
    own = SYMBOLS - CLASSES - 1
    symbol = np.empty(len(counts), np.int64)
    order = np.argsort(-counts, kind="stable")
    rank = np.arange(len(counts))
    symbol[order] = np.where(rank < own, rank, own + np.minimum(np.log2(np.maximum(rank - own, 0) + 1).astype(int), CLASSES - 1))
    return symbol, np.log((counts + 0.1) / np.bincount(symbol, counts + 0.1, minlength=SYMBOLS)[symbol])


def prior_of(pairs: np.ndarray, strength: float = 20.0) -> np.ndarray:
    """Chance of each symbol after each other one, from counts of pairs."""
    single = pairs.sum(0) + 0.5
    return ((pairs + strength * single / single.sum()) / (pairs.sum(1, keepdims=True) + strength)).astype(np.float32)


def training_windows(rows: DataFrame, symbol: np.ndarray) -> tuple[DataFrame, int]:
    """All windows of the rows' texts, as bytes dealt into `part` 0 to n - 1, and n."""
    size = attention.WINDOW
    total = rows.agg(F.coalesce(F.sum(F.ceil((F.size("ids") + 1) / size)), F.lit(0))).first()[0]
    parts = max(1, round(total / START_WINDOWS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            symbols, bounds = _sequences(symbol, *_flat(batch.column("ids")))
            counts = -(-(np.diff(bounds) - 1) // size)
            row = np.repeat(np.arange(len(counts)), counts)
            number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            place = (bounds[row] + number * size)[:, None] + np.arange(size + 1)
            windows = np.where(place < bounds[row + 1, None], symbols[np.minimum(place, len(symbols) - 1)], -1).astype(np.int16)
            part = mix(mix(batch.column("row").to_numpy().astype(np.uint64))[row] + number.astype(np.uint64)) % np.uint64(parts)
            ends = np.arange(len(row) + 1, dtype=np.int32) * np.int32(2 * (size + 1))
            found = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(ends), pa.py_buffer(windows)])
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), found], ["part", "window"])

    return written(map_batches(rows.select("row", "ids"), run, "part bigint, window binary"), "windows"), parts


def fit_weights(windows: DataFrame, parts: int, prior: np.ndarray) -> attention.Weights:
    """Train on part 0, then on every part side by side from there, and take the mean."""
    ship_library(windows.sparkSession)
    start = attention.new_weights(len(prior))
    shapes = {name: w.shape for name, w in start.items()}
    unpack = lambda data: dict(zip(shapes, (x.reshape(s) for x, s in zip(np.split(np.frombuffer(data, np.float32), np.cumsum([np.prod(s, dtype=int) for s in shapes.values()])[:-1]), shapes.values()))))
    context = windows.sparkSession.sparkContext

    def trained(rows: DataFrame, weights: attention.Weights, rate: float) -> DataFrame:
        shared = context.broadcast((weights, prior))

        def run(group: pa.Table) -> pa.Table:
            data = np.frombuffer(b"".join(sorted(group["window"].to_pylist())), np.int16).reshape(len(group), -1)
            found = attention.train(*shared.value, data, rate)
            return pa.table({"part": group["part"][:1], "weights": pa.array([b"".join(w.tobytes() for w in found.values())], pa.binary())})

        return rows.groupBy("part").applyInArrow(run, "part bigint, weights binary")

    def mean(group: pa.Table) -> pa.Table:
        total = np.mean([np.frombuffer(w, np.float32) for w in group["weights"].to_pylist()], axis=0)
        return pa.table({"part": group["part"][:1], "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    first = trained(windows.where("part = 0"), start, 0.25).first()
    if first is None:
        return start
    if parts == 1:
        return unpack(first["weights"])
    rows = written(trained(windows, unpack(first["weights"]), 0.1), "weights")
    while parts > 1:  # means of up to 32 at a time, so that no task holds them all
        parts = -(-parts // 32)
        rows = rows.withColumn("part", F.col("part") % parts).groupBy("part").applyInArrow(mean, "part bigint, weights binary")
    return unpack(rows.first()["weights"])


def score_texts(docs: DataFrame, path: str) -> DataFrame:
    """Per row of `docs` (`doc_id`, `text`): `held_out`, `n_tokens`, `n_known` (tokens that training texts
    have too), `train_tokens`, `base_score` and `score`, both log10 probabilities.

    `path` is a vocabulary's rank file. A null text is empty and has one token, its end. Repeated rows are
    scored, and learned from, once each. Without rows to learn from, all tokens are unknown. A task holds
    the ids of one text and arrays of their length, about 60 bytes for each byte of its longest text."""
    docs = docs.select("doc_id", "text")
    learned = docs.where(~held_out(F.col("doc_id")))
    counts = written(count_words(learned), "words")
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = learned.count()
    tokens, vocabulary = words + ends, distinct + (ends > 0)
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    encoding = subwords(path)
    rows = written(encode(spread(docs), common, encoding).withColumn("row", F.monotonically_increasing_id()), "ids")

    seen = rows.where("NOT held_out")
    symbol, within = symbols_of(_counts(seen, encoding.n_vocab, lambda ids, _: ids))
    prior = prior_of(_counts(seen, SYMBOLS ** 2, _pairs(symbol)).reshape(SYMBOLS, SYMBOLS))
    model = LanguageModel(symbol, within, prior, fit_weights(*training_windows(seen, symbol), prior))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            scores = shared.value.score(*_flat(batch.column("ids")))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores)], [*kept, "score"])

    kept = ["row", "doc_id", "held_out", "n_tokens", "n_known", "known"]
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    scored = map_batches(rows.select(*kept, "ids"), run, ", ".join(f"{c} {kinds[c]}" for c in kept) + ", score double")
    rarer = (rows.select("row", F.explode("rarer").alias("word")).join(counts, "word", "left").groupBy("row")
             .agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rest")))
    size = float(np.log10(tokens + 0.1 * (vocabulary + 1)))
    nothing = lambda c: F.coalesce(c, F.lit(0))
    return scored.join(rarer, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + nothing("more") + int(ends > 0)).alias("n_known"), F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("known") + nothing("rest") + float(np.log10(ends + 0.1)) - F.col("n_tokens") * size).alias("base_score"), "score")
