"""The language model: exact counts, probabilities that sum to one, true gradients. All texts are made up."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np

from lakeshore.llm import attention, language_model

SCHEMA = "doc_id bigint, text string, score double, ids string"


def model_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(spark, texts: list[str | None]) -> dict:
    docs = spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: r for r in language_model.score_texts(docs, language_model.subwords_path()).collect()}


def orderly_texts(count: int) -> list[str]:
    """Sentences whose next word depends on the first word, some words before."""
    rng = random.Random(5)
    endings = {"sun": "gold", "moon": "silver", "rain": "grey"}
    return [" ".join(f"{w} {rng.choice('one two three'.split())} {endings[w]}" for w in [rng.choice(list(endings))] * rng.randint(3, 30)) for _ in range(count)]


def test_base_scores_equal_counts_of_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 5)  # so that most words go through the join
    texts = [None, "", " \n ", "One one", "One one", "ein Wort ÄÖ x\x1cy", "w" * 100 + " z", "w" * 100, "unseen " * 3, *orderly_texts(40), "a b " * 5000]
    got = scored(spark, texts)
    learned = [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 10]
    counts = Counter(w for i in learned for w in model_words(texts[i]))
    total, distinct = sum(counts.values()) + len(learned), len(counts) + 1
    assert sorted(got) == list(range(len(texts)))
    for i, text in enumerate(texts):
        tokens = [counts[w] for w in model_words(text)] + [len(learned)]
        base = sum(math.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in tokens)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (i not in learned, len(tokens), sum(c > 0 for c in tokens), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0


def test_an_empty_table_and_one_without_training_rows(spark):
    assert scored(spark, []) == {}
    docs = spark.createDataFrame([(i, "some text") for i in range(200) if zlib.crc32(str(i).encode()) % 10 == 0], "doc_id bigint, text string")
    rows = language_model.score_texts(docs, language_model.subwords_path()).collect()
    assert rows and all(r.held_out and r.n_known == 0 and r.train_tokens == 0 and r.score < 0 for r in rows)


def test_held_out_texts_are_likelier_than_by_word_counts_also_when_groups_train_side_by_side(spark, monkeypatch):
    monkeypatch.setattr(language_model, "START_WINDOWS", 400)
    rows = [r for r in scored(spark, orderly_texts(900)).values() if r.held_out]
    assert sum(r.score for r in rows) > 0.6 * sum(r.base_score for r in rows)


def test_attention_trains_on_every_symbol_of_the_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "START_WINDOWS", 20)
    sizes = [0, 1, 46, 47, 48, 95, 96, 5000, *range(100, 400)]
    rows = spark.createDataFrame([(i, [i % 50] * n) for i, n in enumerate(sizes)], "row bigint, ids array<int>")
    windows, parts = language_model.training_windows(rows, np.arange(50))
    found = windows.collect()
    targets = Counter(np.concatenate([np.frombuffer(r.window, np.int16)[1:] for r in found]).tolist())
    wanted = Counter({language_model.END: len(sizes)})
    for i, n in enumerate(sizes):
        wanted[i % 50] += n
    del targets[-1]
    assert targets == +wanted
    assert {r.part for r in found} == set(range(parts)) and parts == round(len(found) / 20)


def small_model(seed: int, symbols: int = 30):
    rng = np.random.default_rng(seed)
    prior = rng.random((symbols, symbols)).astype(np.float32)
    weights = attention.new_weights(symbols)
    weights["out"] *= 20
    return rng, weights, prior / prior.sum(1, keepdims=True)


def test_probabilities_of_all_next_symbols_sum_to_one():
    rng, weights, prior = small_model(1)
    scorer = attention.Scorer(weights, prior)
    start = rng.integers(30, size=100)
    rows = np.concatenate([np.append(start, s) for s in range(30)])
    last = scorer.score(rows, np.arange(31) * 101)[100::101]
    assert math.isclose(np.exp(last).sum(), 1, rel_tol=1e-4)


def test_each_symbol_is_scored_once_from_symbols_before_it_only():
    rng, weights, prior = small_model(2)
    scorer = attention.Scorer(weights, prior)
    row = rng.integers(30, size=333)
    whole = scorer.score(row, np.array([0, 333]))
    assert whole[0] == 0 and (whole[1:] < 0).all()
    for cut in (2, 48, 49, 60, 200):
        assert np.allclose(scorer.score(row[:cut], np.array([0, cut])), whole[:cut], atol=1e-4)
    assert np.allclose(scorer.score(np.tile(row, 2), np.array([0, 0, 333, 666])), np.tile(whole, 2), atol=1e-4)


def test_gradients_equal_differences():
    rng, weights, prior = small_model(3)
    inputs, targets = rng.integers(30, size=(2, 3, attention.WINDOW))
    targets[0, 5:] = -1
    weights = {name: w.astype(float) for name, w in weights.items()}
    found = attention.gradients(weights, prior, inputs, targets)[1]
    for name, w in weights.items():
        direction = rng.normal(size=w.shape)
        moved = [attention.gradients({**weights, name: w + step * direction}, prior, inputs, targets)[0] for step in (1e-4, -1e-4)]
        assert math.isclose((moved[0] - moved[1]) / 2e-4, (found[name] * direction).sum(), rel_tol=0.02, abs_tol=1e-4), name


def test_training_compares_no_position_with_all_symbols():
    symbols, windows = 1024, 256
    rng, weights, prior = small_model(4, symbols)
    inputs, targets = rng.integers(symbols, size=(2, windows, attention.WINDOW))
    tracemalloc.start()
    attention.gradients(weights, prior, inputs, targets)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < inputs.size * symbols * 4 / 2


def test_long_texts_are_judged_by_all_symbols_before_without_comparing_places():
    rng, weights, prior = small_model(5)
    row = rng.integers(30, size=4001)
    tracemalloc.start()
    loss = attention.gradients(weights, prior, row[None, :-1], row[None, 1:])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4000 * 4000
    scores = attention.Scorer(weights, prior).score(np.tile(row, 8), np.arange(9) * len(row)).reshape(8, -1)
    gain = scores[0, 1:] - np.log(prior[row[:-1], row[1:]])
    assert np.allclose(scores, scores[0], atol=1e-4) and math.isclose(-gain.mean(), loss, rel_tol=1e-3)
