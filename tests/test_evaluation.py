"""Evaluation dataset, judge reports, model calls and rule scorers."""

from __future__ import annotations

import json
import os
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from lakeshore.operators import evaluation as ev
from lakeshore.operators import scoring as sc
from lakeshore.plans import assistant_queries as aq
from lakeshore.plans import evaluation_queries as eq
from lakeshore.sources.schemas import SCHEMAS


def _canonical(text):
    return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_dataset_merge_equals_python(spark, sf001):
    got = {r.inputs: (r.source_trace_id, r.updated_ms, r.customer_name, r.record_id)
           for r in eq.eval_dataset_merge(spark, sf001, table="dataset_test").collect()}
    latest: dict = {}
    for r in aq.trace_search(spark, sf001).collect():
        key = _canonical(r.inputs)
        if key not in latest or (r.timestamp_ms, r.trace_id) > latest[key]:
            latest[key] = (r.timestamp_ms, r.trace_id)
    assert set(got) == set(latest)
    for key, (ts, tid) in latest.items():
        assert got[key][:3] == (tid, ts, json.loads(key)["customer_name"])
    assert len({v[3] for v in got.values()}) == len(got)


def test_merging_again_changes_nothing_and_later_traces_win(spark, sf001):
    found = aq.trace_search(spark, sf001)
    ev.reset_dataset(spark, "dataset_merge_test")
    once = sorted(tuple(r) for r in ev.merge_records(spark, "dataset_merge_test", found).collect())
    twice = sorted(tuple(r) for r in ev.merge_records(spark, "dataset_merge_test", found).collect())
    assert once == twice
    newer = found.limit(1).withColumn("timestamp_ms", F.col("timestamp_ms") + 1).withColumn("trace_id", F.lit("tr-new"))
    merged = {r.inputs: r.source_trace_id for r in ev.merge_records(spark, "dataset_merge_test", newer).collect()}
    assert list(merged.values()).count("tr-new") == 1 and len(merged) == len(once)
    preview = ev.preview(spark.table("lakeshore.dataset_merge_test")).collect()
    assert [r.inputs for r in preview] == sorted(merged)[:5] and {r.total for r in preview} == {len(merged)}


def test_canonical_json_matches_python(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "traces.parquet")).column("inputs").to_pylist()
    df = spark.createDataFrame([(t,) for t in rows], "inputs string")
    for r in df.select("inputs", ev.canonical_json(F.col("inputs")).alias("c")).collect():
        assert r.c == _canonical(r.inputs)


def test_canonical_json_keeps_types_and_sorts_every_level(spark):
    texts = ['{"b": {"d": 1, "c": [2, "2"]}, "a": "1"}', '{"a":"1","b":{"c":[2,"2"],"d":1}}', '{"a": 1}', "[1]", "{", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.c for r in df.select("i", ev.canonical_json(F.col("t")).alias("c")).orderBy("i").collect()]
    assert got == ['{"a":"1","b":{"c":[2,"2"],"d":1}}'] * 2 + ['{"a":1}', None, None, None]


def test_run_reports_on_made_up_feedback(spark):
    # made-up verdicts for the test: a re-score, a missing record, an unjudged verdict
    rows = [(1, "A", "t1", "r1", "s", False, 1), (2, "A", "t1", "r1", "s", True, 2), (3, "B", "t2", "r1", "s", True, 3),
            (4, "A", "t3", "r2", "s", True, 1), (5, "B", "t4", "r3", "s", None, 1), (6, "A", "t5", "r3", "s", False, 1)]
    fb = (spark.createDataFrame(rows, "feedback_id bigint, run_id string, trace_id string, record_id string, "
                                      "scorer string, passed boolean, t int")
          .withColumn("rationale", F.lit(None).cast("string")).withColumn("error", F.lit(None).cast("string"))
          .withColumn("created_at", F.timestamp_seconds("t")).drop("t"))
    metrics = {r.run_id: (r.assessed, r.passed, r.failed, r.unjudged, r.pass_rate)
               for r in ev.run_metrics(fb).collect()}
    assert metrics == {"A": (3, 2, 1, 0, 2 / 3), "B": (2, 1, 0, 1, 1.0)}
    cmp = {r.record_id: r.outcome for r in ev.compare_runs(fb, "A", "B").collect()}
    assert cmp == {"r1": "unchanged", "r2": "missing_b", "r3": "unjudged"}
    summary = ev.compare_summary(ev.compare_runs(fb, "A", "B")).first().asDict()
    assert summary == {"scorer": "s", "improved": 0, "regressed": 0, "unchanged": 1, "unjudged": 1,
                       "missing_a": 0, "missing_b": 1}
    assert ev.latest_runs(fb, 2) == ["B", "A"]


class _Flaky:
    """A backend that fails on one marked request and counts its calls."""

    calls = 0

    def complete(self, requests):
        out = []
        for r in requests:
            text = r["messages"][-1]["content"]
            if "FAIL" in text:
                raise RuntimeError("backend refused")
            out.append(text.upper())
        return out


def test_rule_scorers_on_made_up_emails(spark):
    # made-up emails for the test: one meets every rule, one breaks each guideline
    good = ("Dear Oona,\n\nThank you for the storage review. As requested, here is a short summary of the export "
            "limits and the faster export options we discussed for your storage plan, with the pricing for each "
            "tier and the support options.\n\nCould we meet on Tuesday next week to confirm the next steps?\n\n"
            "Best regards,\nAnouk")
    bad = "hey guys!! gonna send STUFF lol"
    df = spark.createDataFrame([(1, good, "storage review export limits faster export pricing tier", "Summarize the storage review",
                                 "Oona Grisolm"), (2, bad, "", "Summarize the storage review", "Oona Grisolm"),
                                (3, None, "", "x", None)],
                               "id int, email string, context string, user_instructions string, contact_name string")
    got = {(r.id, r.scorer): (r.passed, r.error) for r in sc.score_rules(df, ["id"]).collect()}
    assert {s: got[(1, s)] for s in sc.SCORERS} == {s: (True, None) for s in sc.SCORERS}
    for s in ["concise_communication", "mentions_contact_name", "professional_tone", "includes_next_steps"]:
        assert got[(2, s)][0] is False, s
    assert all(got[(3, s)] == (None, "no output to score") for s in sc.SCORERS)


def test_reports_without_feedback_are_empty(spark, tmp_path):
    for name in ("judge_feedback", "traces"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (eq.run_results, eq.run_compare, eq.scorer_pass_rate_by_customer,
                eq.run_compare_confidence):
        assert job(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_run_results_attach_current_verdicts(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    feedback, traces = (pq.read_table(os.path.join(data_dir, f"{t}.parquet")).to_pylist() for t in ("judge_feedback", "traces"))
    run = max(r["run_id"] for r in feedback)
    current = {}
    for r in sorted((r for r in feedback if r["run_id"] == run), key=lambda r: (r["created_at"], r["feedback_id"])):
        current.setdefault(r["trace_id"], {})[r["scorer"]] = tuple(r[k] for k in ("scorer", "passed", "rationale", "error"))
    expected = {t["trace_id"]: (t["inputs"], t["outputs"], t["status"], [v for _, v in sorted(current.get(t["trace_id"], {}).items())])
                for t in traces if t["run_id"] == run}
    rows = eq.run_results(spark, data_dir, run).collect()
    assert len(rows) == len(expected) > 0
    assert {r.trace_id: (r.inputs, r.outputs, r.status, [tuple(a) for a in r.assessments]) for r in rows} == expected
