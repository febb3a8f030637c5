"""Differences between tables, upserts that leave files alone, and intervals of run comparisons. Rows are made up."""

from __future__ import annotations

import datetime
import json
import os
import random
from collections import Counter

import numpy as np
import pytest

from lakeshore import session
from lakeshore.operators import confidence, evaluation, upserts, versions


@pytest.mark.parametrize("buckets", [1 << 16, 3])
def test_difference_counts_copies(spark, monkeypatch, buckets):
    monkeypatch.setattr(versions, "BUCKETS", buckets)
    rng = random.Random(4)
    row = lambda: (rng.choice([1, 2, None]), rng.choice(["a", "b", " a", None]), rng.choice(["a", None]))
    one, other = [row() for _ in range(60)], [row() for _ in range(70)]
    frame = lambda rows: spark.createDataFrame(rows, "id int, x string, y string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in versions.table_difference(frame(one), frame(other)).collect()}
    a, b = Counter(one), Counter(other)
    assert got == {r: (a[r], b[r]) for r in a | b if a[r] != b[r]}
    assert versions.table_difference(frame(one), frame(one[::-1])).collect() == []
    assert versions.table_difference(frame([(None, "a", None)]), frame([(None, None, "a")])).count() == 2


def stored_files(spark, table: str) -> dict[str, float]:
    root = session.current_location(spark, table).removeprefix("file:")
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


def test_upserts_equal_one_merge_and_leave_other_files_alone(spark):
    rng = random.Random(7)
    calls = [(f"t{i:03}", json.dumps({"customer_name": f"c{rng.randrange(60)}", "user_instructions": "x"}), rng.randrange(50)) for i in range(300)]
    frame = lambda rows: spark.createDataFrame(rows, "trace_id string, inputs string, timestamp_ms bigint")
    upserts.create_dataset(spark, "upsert_test")
    seen: dict[str, tuple] = {}
    for start in range(0, 300, 100):
        batch: dict[str, tuple] = {}
        for trace, inputs, ms in calls[start:start + 100]:
            batch[inputs] = max(batch.get(inputs, (-1, "")), (ms, trace))
        expected = Counter("inserted" if k not in seen else "replaced" if v > seen[k] else "unchanged" for k, v in batch.items())
        merged = upserts.upsert(spark, "upsert_test", frame(calls[start:start + 100]))
        assert vars(merged) == {k: expected[k] for k in ("inserted", "replaced", "unchanged")}
        seen |= {k: max(v, seen.get(k, v)) for k, v in batch.items()}
    columns = ["inputs", "record_id", "source_trace_id", "updated_ms"]
    rows = lambda df: sorted(map(tuple, df.select(columns).collect()))
    assert rows(spark.table("lakeshore.upsert_test")) == rows(evaluation.dataset_candidates(frame(calls)))
    files = stored_files(spark, "upsert_test")
    assert upserts.upsert(spark, "upsert_test", frame(calls)).unchanged == len(seen)
    assert stored_files(spark, "upsert_test") == files
    upserts.upsert(spark, "upsert_test", frame([("late", '{"customer_name": "new"}', 99)]))
    after = stored_files(spark, "upsert_test")
    assert len(files.items() - after.items()) <= 1 and len(files) > 20


def test_intervals_agree_with_plain_resampling(spark):
    rng = random.Random(2)
    now = datetime.datetime(2026, 3, 1)
    passes = {(run, i): rng.random() < share for run, share in (("a", 0.5), ("b", 0.75)) for i in range(80)}
    rows = [(n, run, f"{run}{i}", f"r{i}", "tone", p if i % 9 else None, None, None, now) for n, ((run, i), p) in enumerate(passes.items())]
    feedback = spark.createDataFrame(rows, "feedback_id bigint, run_id string, trace_id string, record_id string, scorer string, passed boolean, rationale string, error string, created_at timestamp")
    (got,) = confidence.difference_interval(feedback, "a", "b").collect()
    steps = np.array([int(passes["b", i]) - int(passes["a", i]) for i in range(80) if i % 9])
    means = np.random.default_rng(1).choice(steps, (20_000, len(steps))).mean(axis=1)
    low, high = np.quantile(means, [0.025, 0.975])
    assert (got.records, got.difference) == (len(steps), pytest.approx(steps.mean()))
    assert (got.low, got.high) == (pytest.approx(low, abs=0.03), pytest.approx(high, abs=0.03))
