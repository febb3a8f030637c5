"""Fitted thresholds against a trial of every threshold. Emails and verdicts are made up."""

from __future__ import annotations

import datetime
import json
import random
import re
from collections import defaultdict

import pytest

from lakeshore.operators import thresholds
from lakeshore.sources.schemas import SCHEMAS

VOCABULARY = "invoice meeting thanks renewal Friday call update price budget team".split()


def made_up_calls(count: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(9)
    text = lambda: " ".join(rng.choices(VOCABULARY, k=rng.randint(0, 8))) + "."
    traces, feedback = [], []
    for i in range(count):
        day = datetime.datetime(2026, 3, 1 + i % 3)
        documents = json.dumps([{"id": "1", "page_content": text(), "metadata": {}}]) if i % 11 else None
        outputs = json.dumps({"email": text()}) if i % 13 else None
        row = (f"t{i}", f"run{i % 3}", 0, 1, "OK", json.dumps({"user_instructions": text()}), outputs, None, {}, [("s", None, "r", "RETRIEVER", "", documents)], day)
        traces += [row] * (1 + (i % 7 == 0))
        for k, scorer in enumerate(["retrieval_groundedness", "follows_instructions", "relevance_to_query", "safety"]):
            for again in range(1 + (i % 5 == 0)):
                feedback.append((8 * i + 2 * k + again, f"run{i % 3}", f"t{i}", f"r{i}", scorer, rng.choice([True, True, False, None]), "", None, day + datetime.timedelta(hours=again)))
    return traces, feedback


def shares(trace: tuple) -> dict[str, float] | None:
    documents = trace[9][0][5]
    if trace[6] is None or documents is None:
        return None
    words = lambda t: set(re.findall("[a-z0-9]+", t.lower()))
    e, i, c = words(json.loads(trace[6])["email"]), words(json.loads(trace[5])["user_instructions"]), words(json.loads(documents)[0]["page_content"])
    share = lambda a, b: len(a) / len(b) if b else 0.0
    return {"retrieval_groundedness": share(e & c, e), "follows_instructions": share(i & e, i), "relevance_to_query": share(e & i, e | i)}


def test_no_threshold_does_better(spark):
    traces, feedback = made_up_calls(240)
    scores = {t[0]: shares(t) for t in traces}
    current = {(f[2], f[4]): f for f in sorted(feedback, key=lambda f: (f[8], f[0]))}
    fitted, held = defaultdict(list), defaultdict(list)
    for (trace, scorer), f in current.items():
        if f[5] is not None and scores[trace] and scorer in scores[trace]:
            (held if f[1] == "run2" else fitted)[scorer].append((scores[trace][scorer], f[5]))
    agree = lambda pairs, t: sum((s >= t) == passed for s, passed in pairs)
    got = thresholds.fit_thresholds(spark.createDataFrame(traces, SCHEMAS["traces"]), spark.createDataFrame(feedback, SCHEMAS["judge_feedback"])).collect()
    assert {r.scorer for r in got} == set(fitted) and len(got) == 3
    for r in got:
        pairs, unseen = fitted[r.scorer], held[r.scorer]
        best = min({*(s for s, _ in pairs), 2.0}, key=lambda t: (-agree(pairs, t), t))
        assert (r.threshold, r.fitted, r.held_out) == (pytest.approx(best), len(pairs), len(unseen))
        assert r.fit_agreement == pytest.approx(agree(pairs, best) / len(pairs)) and r.held_out_agreement == pytest.approx(agree(unseen, best) / len(unseen))
        passed = sum(p for _, p in unseen)
        assert r.baseline == pytest.approx(max(passed, len(unseen) - passed) / len(unseen))


def test_without_verdicts_there_is_nothing_to_fit(spark):
    traces, _ = made_up_calls(5)
    assert thresholds.fit_thresholds(spark.createDataFrame(traces, SCHEMAS["traces"]), spark.createDataFrame([], SCHEMAS["judge_feedback"])).collect() == []
