"""Toxicity scores from a support vector machine over a subsequence string kernel.

Two words are alike by the four-letter subsequences they share, where the ends of a word count as
letters; each letter skipped lowers a subsequence's weight. So `idiot`, `idxiot` and `i.d.i.o.t` are near each other, and so are words
with a common stem. Training reduces the kernel to a few hundred landmark words (Nyström), where the
machine is linear. Its weights can be added up per subsequence, which is the table that tasks use.

Labels mark whole documents, yet one sentence or word makes a document toxic. Training therefore
picks the most telling word of each toxic document and repeats this as the machine improves, against
the worst-scored words of clean documents. A word tells by its value and by how much more often it occurs
in toxic documents than in clean ones, so a clean document that quotes an insult, or has a wrong label,
doesn't hide it. A document's score is that of its worst word."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.texts import map_batches, slices

SYMBOLS = 40
EDGE = SYMBOLS - 1
REACH = 5
DECAY = 0.6
PATTERNS = [(a, b, c, DECAY ** (c - 3)) for c in range(3, REACH + 1) for b in range(2, c) for a in range(1, b)]
CODES = SYMBOLS ** 4
_SPACED = regex.compile(r"(?<!\S)\p{L}(?:\s\p{L}){2,}(?!\S)")
KEPT_BYTES = 32 << 20
SURE = 3.0  # standard deviations from which a word of clean documents counts as a toxic one
WEIGHT = 0.5  # of a standard deviation of `surplus`, against one of the machine's values


def _codes() -> np.ndarray:
    """A symbol for each character: 26 letters, the others shared out; ASCII punctuation is skipped (0)."""
    points = np.arange(0x110000, dtype=np.uint64)
    codes = (27 + points % np.uint64(EDGE - 27)).astype(np.int32)
    codes[:48], codes[58:128] = 0, 0
    codes[97:123] = np.arange(1, 27)
    codes[10] = EDGE
    return codes


_CODES = _codes()


def pieces(text: str) -> set[str]:
    """Distinct words in lower case, and letters written one by one as a word of their own."""
    text = text.lower()
    return {*text.split(), *("".join(m.split()) for m in _SPACED.findall(text))}


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each pattern of skipped letters: index of the word, the subsequence's number, its weight.

    Weights are scaled so that a word has length one."""
    points = np.frombuffer(("\n" + "\n\n".join(words) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.cumsum(points == 10) // 2
    owner[points == 10] = np.repeat(np.arange(len(words)), 2) if words else 0
    codes = _CODES[points]
    owner, codes = owner[codes > 0], codes[codes > 0]
    sizes = np.bincount(owner, minlength=len(words))
    norm = np.sqrt(sum(w * w * np.maximum(sizes - c, 0) for _, _, c, w in PATTERNS)) + 1e-9
    for a, b, c, weight in PATTERNS:
        at = np.flatnonzero(owner[c:] == owner[:-c]) if len(owner) > c else np.zeros(0, np.int64)
        code = ((codes[at] * SYMBOLS + codes[at + a]) * SYMBOLS + codes[at + b]) * SYMBOLS + codes[at + c]
        yield owner[at], code, weight / norm[owner[at]]


@dataclass
class ToxicWords:
    """A trained machine: weight of each subsequence, and the line from a word's value to a score."""

    weights: np.ndarray
    slope: float
    middle: float

    def values(self, words: list[str]) -> np.ndarray:
        total = np.zeros(len(words))
        for start in range(0, len(words), 5000):
            part = words[start:start + 5000]
            for owner, code, weight in subsequences(part):
                total[start:start + 5000] += np.bincount(owner, self.weights[code] * weight, minlength=len(part))
        return total

    def probability(self, value: float) -> float:
        return float(1 / (1 + np.exp(np.clip(-self.slope * (value - self.middle), -50, 50))))


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Kernel of each word with each landmark."""
    used = np.unique(np.concatenate([c for _, c, _ in subsequences(landmarks)]))
    table = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    for owner, code, weight in subsequences(landmarks):
        np.add.at(table, (np.searchsorted(used, code), owner), weight)
    out = []
    for start in range(0, len(words), 100):
        part = words[start:start + 100]
        found = np.zeros(len(part) * (len(used) + 1))
        for owner, code, weight in subsequences(part):
            row = np.minimum(np.searchsorted(used, code), len(used) - 1)
            row = np.where(used[row] == code, row, len(used))
            found += np.bincount(owner * (len(used) + 1) + row, weight, minlength=len(found))
        out.append(found.reshape(len(part), -1).astype(np.float32) @ table)
    return np.concatenate(out)


def linear_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 3e-4) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last column of x is the bias."""
    v = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ v) < 1
        scaled = x[inside] * weight[inside, None]
        new = np.linalg.solve(scaled.T @ x[inside] + penalty * np.eye(x.shape[1]), scaled.T @ y[inside])
        if np.allclose(new, v, atol=1e-5):
            break
        v = new
    return v


def surplus(bad: np.ndarray, good: np.ndarray, all_bad: int, all_good: int) -> np.ndarray:
    """How surely words occur more often in toxic documents (above 0) or in clean ones (below 0).

    From the numbers of documents of each label with a word, and of all: the signed root of the likelihood
    ratio against equal rates, in standard deviations."""
    share = all_bad / (all_bad + all_good)
    part = lambda seen, expected: seen * np.log(np.maximum(seen, 1e-9) / expected)
    ratio = part(bad, (bad + good) * share) + part(good, (bad + good) * (1 - share))
    return np.sign(bad / all_bad - good / all_good) * np.sqrt(2 * np.maximum(ratio, 0))


def train(texts: list[str | None], toxic: list[int]) -> ToxicWords:
    """Fit on labelled documents."""
    return train_on_words([sorted(pieces(t or "")) for t in texts], toxic)


def train_on_words(bags: list[list[str]], toxic: list[int], landmarks: int = 400, rounds: int = 4, seed: int = 7) -> ToxicWords:
    """Fit on the distinct words of labelled documents. With only one label present, the machine gives every text 0 or 1."""
    good = [b for b, t in zip(bags, toxic) if not t]
    bad = [b for b, t in zip(bags, toxic) if t]
    nothing = np.zeros(CODES)
    if not good or not bad:
        return ToxicWords(nothing, 1.0, -50.0 if bad else 50.0)
    rng = np.random.default_rng(seed)
    bad_words = sorted(set().union(*bad))
    if not bad_words:
        return ToxicWords(nothing, 1.0, 50.0)
    number = {w: i for i, w in enumerate(bad_words)}
    inside = [np.array([number[w] for w in b], np.int64) for b in bad]
    seen = np.bincount(np.concatenate(inside), minlength=len(bad_words))
    in_clean = Counter(w for b in good for w in b)
    more = surplus(seen, np.array([in_clean[w] for w in bad_words]), len(bad), len(good))
    telling = {w for w, m in zip(bad_words, more) if m >= SURE}
    clean = sorted(in_clean.keys() - telling)

    def presence(all_bags: list[list[str]]) -> np.ndarray:
        counts = np.zeros(CODES)
        for bag in all_bags:
            counts[np.unique(np.concatenate([c for _, c, _ in subsequences(bag)]))] += 1
        return (counts + 0.5) / (len(all_bags) + 1)

    model = ToxicWords(np.log(presence(bad) / presence(good)), 1.0, 0.0)
    hard: list[str] = []
    for _ in range(rounds):
        values = model.values(bad_words)
        values = values / (values.std() + 1e-9) + WEIGHT * more
        told = [bad_words[i[np.argmax(values[i])]] for i in inside if len(i)]
        worst = np.argsort(-model.values(clean), kind="stable")[:2000]
        hard = sorted({*hard, *(clean[i] for i in worst)})
        others = sorted({*hard, *rng.choice(clean, min(4000, len(clean)), replace=False).tolist()})
        marks = sorted({*rng.permutation(sorted(set(told)))[:landmarks // 2].tolist(),
                        *(clean[i] for i in worst[:landmarks // 4]), *rng.permutation(others)[:landmarks // 4].tolist()})
        inner, vectors = np.linalg.eigh(kernel(marks, marks).astype(float))
        root = vectors / np.sqrt(np.maximum(inner, 1e-3))
        words = told + others
        x = np.column_stack([kernel(words, marks) @ root, np.ones(len(words))])
        y = np.repeat([1.0, -1.0], [len(told), len(others)])
        v = linear_svm(x, y, np.repeat([1 / len(told), 10 / max(len(others), 1)], [len(told), len(others)]))
        table = nothing.copy()
        along = root @ v[:-1]
        for owner, code, weight in subsequences(marks):
            np.add.at(table, code, weight * along[owner])
        model = ToxicWords(table, 1.0, 0.0)
    best = [np.array([model.values(b).max() if b else -9.0 for b in part]) for part in (good, bad)]
    cuts = np.unique(np.concatenate(best))
    cuts = np.append(cuts[0] - 1, (cuts[1:] + cuts[:-1]) / 2)
    # a clean document lost costs as much as a toxic one kept; among equal cuts, the middle one
    errors = np.array([(best[0] >= c).mean() + (best[1] < c).mean() for c in cuts])
    least = np.flatnonzero(errors <= errors.min() + 1e-12)
    return ToxicWords(model.weights, 8.0, float(cuts[least[len(least) // 2]]))


class Scorer:
    """Scores documents; keeps the values of the words met so far, up to KEPT_BYTES."""

    def __init__(self, model: ToxicWords):
        self.model = model
        self.known: dict[str, float] = {}
        self.size = 0

    def score(self, texts: list[str | None]) -> list[float]:
        if self.size > KEPT_BYTES:
            self.known, self.size = {}, 0
        bags = [pieces(t or "") for t in texts]
        new = [w for w in set().union(*bags) if w not in self.known]
        self.known.update(zip(new, self.model.values(new).tolist()))
        self.size += sum(map(len, new)) + 180 * len(new)
        return [self.model.probability(max(map(self.known.__getitem__, bag))) if bag else 0.0 for bag in bags]


def held_out(key: Column) -> Column:
    """True for the fifth of all keys that is never trained on."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000) -> ToxicWords:
    """Train on at most `rows_per_label` documents of each label, none of them held out.

    The rows are those with the lowest key hashes. Their whole texts are read; tasks reduce them to distinct
    words, and one task trains on these, so that only the finished machine reaches the driver."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
        chosen = part if chosen is None else chosen.unionByName(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bags = pa.array([sorted(pieces(t or "")) for t in batch.column("text").to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), bags], ["doc_id", "toxic", "words"])

    def learn(found: pa.Table) -> pa.Table:
        found = found.sort_by("doc_id").combine_chunks()
        # each word is one object, however many documents it is in
        words = found["words"].combine_chunks()
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        flat = [distinct[i] for i in coded.indices.to_numpy()]
        ends = np.append(0, np.cumsum(words.value_lengths().to_numpy())).tolist()
        model = train_on_words([flat[a:b] for a, b in zip(ends, ends[1:])], found["toxic"].to_pylist())
        return pa.table({"weights": pa.array([model.weights.tobytes()], pa.binary()), "slope": [model.slope], "middle": [model.middle]})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id")
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    found = map_batches(rows, run, f"doc_id {kinds['doc_id']}, toxic {kinds['toxic']}, words array<string>")
    model = found.groupBy().applyInArrow(learn, "weights binary, slope double, middle double").first()
    return ToxicWords(np.frombuffer(model["weights"]), model["slope"], model["middle"]) if model else train_on_words([], [])


def score_documents(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """`doc_id` and `score` (0 to 1) per row; a null or empty text scores 0. Other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(Scorer(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = shared.value.score(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """The rows of `docs` that score under 0.5, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(Scorer(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = shared.value.score(batch.column("text").to_pylist())
            yield batch.filter(pa.array([s < 0.5 for s in scores], pa.bool_()))

    return map_batches(docs, run, docs.schema)
