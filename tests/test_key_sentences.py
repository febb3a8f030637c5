"""Central sentences against a plain version that compares every pair. The texts are made up."""

from __future__ import annotations

import math
import random
import re

import pytest

from lakeshore.operators import key_sentences

ELEMENTS = "path string, position int, kind string, text string"


def plain_sentences(rows: list[tuple]) -> dict[str, list[tuple]]:
    found: dict[str, list[tuple]] = {}
    for path, position, kind, text in rows:
        if text is not None and kind in ("paragraph", "list_item"):
            parts = [s.strip() for s in re.split(r"(?<=[.!?])\s+", text)]
            parts = [(s, set(re.findall(r"[^\W_]+", s.lower()))) for s in parts if re.search(r"[^\W_]", s)]
            found.setdefault(path, []).extend((position, n, s, w) for n, (s, w) in enumerate(parts, 1))
    return {path: s for path, s in found.items() if s}


def plain_scores(words: list[set]) -> list[float]:
    size = len(words)
    link = [[len(a & b) / math.sqrt(len(a) * len(b)) if i != j else 0 for j, b in enumerate(words)] for i, a in enumerate(words)]
    reach = [sum(row) for row in link]
    score = [1 / size] * size
    for _ in range(300):
        score = [0.15 / size + 0.85 * sum(score[j] * link[i][j] / reach[j] for j in range(size) if link[i][j]) for i in range(size)]
    return score


def made_up_elements() -> list[tuple]:
    rng = random.Random(8)
    words = [f"word{i}" for i in range(25)]
    sentence = lambda: " ".join(rng.choices(words, k=rng.randint(1, 9))) + rng.choice([".", "!", "? ", ".\n"])
    rows = [(f"f{rng.randrange(6)}", i, rng.choice(["paragraph", "list_item", "title"]), " ".join(sentence() for _ in range(rng.randint(1, 7)))) for i in range(60)]
    odd = ["", " ", None, "...", "Same same. Same same.", "No stop", "v1.2 is out. Ünïque!", "Alone stands here."]
    return [*rows, *(("odd", i, "paragraph", t) for i, t in enumerate(odd)), ("one", 1, "paragraph", "Only this."), ("none", 1, "paragraph", None)]


@pytest.mark.parametrize("part_rows", [20_000, 10])
def test_scores_equal_a_comparison_of_every_pair(spark, monkeypatch, part_rows):
    monkeypatch.setattr(key_sentences, "PART_ROWS", part_rows)
    rows = made_up_elements()
    scored = key_sentences.key_sentences(key_sentences.split_sentences(spark.createDataFrame(rows, ELEMENTS)))
    got = {(r.path, r.position, r.sentence_no): r for r in scored.collect()}
    expected = plain_sentences(rows)
    assert len(got) == sum(map(len, expected.values()))
    for path, sentences in expected.items():
        scores = plain_scores([s[3] for s in sentences])
        best = sorted(range(len(sentences)), key=lambda i: (-round(scores[i], 10), sentences[i][:2]))[:5]
        for i, (position, number, sentence, _) in enumerate(sentences):
            row = got[path, position, number]
            assert row.sentence == sentence and row.score == pytest.approx(scores[i], rel=1e-4) and row.in_summary == (i in best)


def test_a_summary_keeps_the_reading_order(spark):
    rows = [("a", 2, 1, "Third.", 0.5, True), ("a", 1, 2, "Second.", 0.1, True), ("a", 1, 1, "First.", 0.2, True), ("a", 0, 1, "Left out.", 0.0, False)]
    scored = spark.createDataFrame(rows, "path string, position int, sentence_no int, sentence string, score double, in_summary boolean")
    assert [tuple(r) for r in key_sentences.summaries(scored).collect()] == [("a", "First. Second. Third.")]
    assert key_sentences.key_sentences(key_sentences.split_sentences(spark.createDataFrame([], ELEMENTS))).collect() == []
