"""Phrase collocations against a count of every phrase. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeshore.llm import phrases


def every_phrase(rows: list[tuple[str | None, str | None]], top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if a >= 100 and len(p) > 1}
        parts = {q for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if (q := p[i:j]) != p and a >= often[q]}
        ranked = []
        for p, a in often.items():
            if p not in parts:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def corpus() -> list[tuple[str | None, str | None]]:
    rng = random.Random(3)
    common = ["the", "of", "Well", "known", "a\x00b", "naïve", "x" * 40]
    rows = []
    for i in range(400):
        words = [rng.choice(common) if rng.random() < 0.7 else f"w{rng.randrange(300)}" for _ in range(rng.randint(0, 60))]
        text = " ".join(w + rng.choice(["", "", "", ",", "\t", "\n", ". "]) for w in words) + " in the long run as it were "
        rows.append((rng.choice(["en", "en", "de", None]), text))
    return [*rows, (None, None), ("en", ""), ("fr", "..."), ("en", "no no no " * 9000), *rows[:20]]


@pytest.mark.parametrize(("group_rows", "top"), [(200_000, 2000), (3, 7)])
def test_phrases_equal_a_count_of_every_one(spark, monkeypatch, group_rows, top):
    monkeypatch.setattr(phrases.partition, "__defaults__", (group_rows,))
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    assert sorted(map(tuple, phrases.collocations(docs, top).collect())) == every_phrase(rows, top)


def test_no_group_holds_a_large_prefix(spark):
    rng = random.Random(4)
    texts = {" ".join(rng.choice("ab") for _ in range(rng.randint(2, 5))) for _ in range(900)}
    rows = phrases.partition(spark.createDataFrame([("a", t, 1) for t in texts], "lang string, suffix string, n bigint"), 5)
    sizes = rows.groupBy(F.expr("substring_index(suffix, ' ', depth)").alias("prefix")).agg(F.count("*").alias("n"), F.countDistinct("part").alias("parts")).collect()
    assert sum(r.n for r in sizes) == len(texts) and all(r.n <= 5 and r.parts == 1 for r in sizes)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3 * 10 ** 12 + 7
    words = spark.createDataFrame([("a", "x", big), ("a", "y", big - 1)], "lang string, phrase string, n bigint")
    row = phrases.score_phrases(spark.createDataFrame([("a", "x y", big - 5)], "lang string, phrase string, n bigint"), words).first()
    assert row.score == 1000 * (big - 5) * (2 * big - 1) // (big * (big - 1))


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
