"""Trace jobs: span depths, retriever documents, approximate aggregates within their error
bounds, distributed ranking, idempotent loads and stream restarts."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import canon
from lakeshore import session
from lakeshore.operators import traces as tr
from lakeshore.operators.ranking import global_row_number
from lakeshore.plans import assistant_queries as aq
from lakeshore.sources.schemas import SCHEMAS
from lakeshore.streaming import assembly
from lakeshore.streaming import traces as st


def _trace(trace_id, spans, **kw):
    row = {"trace_id": trace_id, "run_id": None, "timestamp_ms": 1_774_000_000_000, "duration_ms": 10, "status": "OK",
           "inputs": '{"customer_name": "A", "user_instructions": "x"}', "outputs": None, "error": None,
           "tags": {"trace_name": "app"}, "logged_at": datetime(2026, 3, 20, tzinfo=timezone.utc),
           "spans": [dict(zip(["span_id", "parent_id", "name", "span_type", "inputs", "outputs"], s)) for s in spans]}
    row.update(kw)
    return row


def test_span_depths(spark):
    rows = [
        _trace("t1", [("c", "b", "n", "CHAT_MODEL", None, None), ("a", None, "n", "CHAIN", None, None),
                      ("b", "a", "n", "RETRIEVER", None, "[]")]),
        _trace("t2", [("x", "missing", "n", "CHAIN", None, None), ("y", "x", "n", "CHAIN", None, None)]),
        _trace("t3", [("p", "q", "n", "CHAIN", None, None), ("q", "p", "n", "CHAIN", None, None)]),
    ]
    df = spark.createDataFrame(rows + rows[:1], SCHEMAS["traces"])
    got = {(r.trace_id, r.span_id): r.depth for r in tr.flatten_spans(df).collect()}
    assert got == {("t1", "a"): 0, ("t1", "b"): 1, ("t1", "c"): 2, ("t2", "x"): None, ("t2", "y"): None,
                   ("t3", "p"): None, ("t3", "q"): None}


def test_retriever_documents(spark):
    docs = json.dumps([{"id": "1", "page_content": "first", "metadata": {"type": "a"}},
                       {"id": "2", "page_content": "second", "metadata": {}}])
    rows = [
        _trace("ok", [("r2", None, "n", "RETRIEVER", None, '[{"id": "x", "page_content": "later span"}]'),
                      ("r1", None, "n", "RETRIEVER", None, docs)]),
        _trace("empty", [("r", None, "n", "RETRIEVER", None, "[]")]),
        _trace("object", [("r", None, "n", "RETRIEVER", None, '{"id": "1", "page_content": "x"}')]),
        _trace("none", [("c", None, "n", "CHAIN", None, None)]),
        _trace("broken", [("r", None, "n", "RETRIEVER", None, '[{"id": ')]),
    ]
    got = {r.trace_id: (r.n_documents, r.context) for r in tr.retriever_context(
        spark.createDataFrame(rows, SCHEMAS["traces"])).collect()}
    assert got == {"ok": (2, "first\nsecond"), "empty": (0, ""), "object": (None, None), "none": (None, None),
                   "broken": (None, None)}


def _unique_rows(data_dir):
    rows = {r["trace_id"]: r for r in pq.read_table(os.path.join(data_dir, "traces.parquet")).to_pylist()}
    return list(rows.values())


def test_latency_percentiles_within_rank_tolerance(spark, sf001):
    groups = defaultdict(list)
    for r in _unique_rows(sf001):
        if r["duration_ms"] is not None:
            day = datetime.fromtimestamp(r["timestamp_ms"] // 1000, tz=timezone.utc).date()
            groups[(day, dict(r["tags"] or {}).get("trace_name"))].append(r["duration_ms"])
    for row in aq.trace_latency_percentiles(spark, sf001).collect():
        values = sorted(groups[(row.day, row.trace_name)])
        assert row.n == len(values)
        for q, got in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1e-9


def test_daily_customers_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    count = defaultdict(int)
    for r in _unique_rows(sf001):
        day = datetime.fromtimestamp(r["timestamp_ms"] // 1000, tz=timezone.utc).date()
        count[day] += 1
        name = json.loads(r["inputs"]).get("customer_name")
        if name is not None:
            exact[day].add(name)
    for row in aq.daily_distinct_customers_approx(spark, sf001).collect():
        assert row.traces == count[row.day]
        assert abs(row.customers - len(exact[row.day])) <= 0.05 * len(exact[row.day])


def test_global_row_number_matches_sorting(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 1000).alias("k"), F.col("id").cast("string").alias("tie"))
    ranked = global_row_number(df, [F.col("k").desc(), F.col("tie").asc()])
    got = [(r.rank, r.k, r.tie) for r in ranked.orderBy("rank").collect()]
    expected = sorted(((r.k, r.tie) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(k, t) for _, k, t in got] == expected
    assert [r for r, _, _ in got] == list(range(1, 5001))


def test_trace_load_is_idempotent(spark, odd_dir):
    first = aq.trace_load(spark, odd_dir, table="traces_load_test")
    n = first.count()
    again = aq.trace_load(spark, odd_dir, table="traces_load_test", reset=False)
    assert again.count() == n == len(_unique_rows(odd_dir))


def _write_exports(spark, data_dir, folder, days):
    df = spark.read.schema(SCHEMAS["traces"]).parquet(os.path.join(data_dir, "traces.parquet"))
    part = df.filter(F.to_date("logged_at").isin(days))
    if part.limit(1).count():
        part.coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_loses_and_repeats_nothing(spark, odd_dir, tmp_path):
    all_days = sorted({r["logged_at"].date() for r in pq.read_table(os.path.join(odd_dir, "traces.parquet")).to_pylist()})
    half = len(all_days) // 2
    exports, checkpoint = str(tmp_path / "exports"), str(tmp_path / "checkpoint")
    session.drop_table(spark, "traces_stream_test")
    session.drop_table(spark, "traces_hourly_test")
    _write_exports(spark, odd_dir, exports, all_days[:half])
    st.run_trace_ingest(spark, exports, "traces_stream_test", checkpoint, hourly_table="traces_hourly_test",
                        files_per_batch=1)
    # restart after a stop: the rest of the exports arrive, including copies of earlier traces
    _write_exports(spark, odd_dir, exports, all_days[half:])
    _write_exports(spark, odd_dir, exports, all_days[:1])
    st.run_trace_ingest(spark, exports, "traces_stream_test", checkpoint, hourly_table="traces_hourly_test",
                        files_per_batch=1)
    st.run_trace_ingest(spark, exports, "traces_stream_test", checkpoint, hourly_table="traces_hourly_test")
    spark.sql("REFRESH TABLE lakeshore.traces_stream_test")
    streamed = spark.table("lakeshore.traces_stream_test").drop("day")
    batch = aq.trace_load(spark, odd_dir, table="traces_batch_test").drop("day")
    assert canon(streamed.collect()) == canon(batch.collect())
    spark.sql("REFRESH TABLE lakeshore.traces_hourly_test")
    hourly = spark.table("lakeshore.traces_hourly_test").drop("day")
    expected = tr.hourly_status(tr.unique_traces(spark.read.schema(SCHEMAS["traces"]).parquet(
        os.path.join(odd_dir, "traces.parquet"))))
    assert canon(hourly.collect()) == canon(expected.collect())


@pytest.mark.parametrize("cutoff", [0, 1774224000000])
def test_trace_search_ranks_follow_order(spark, odd_dir, cutoff):
    got = aq.trace_search(spark, odd_dir, cutoff_ms=cutoff).collect()
    order = [(r.timestamp_ms, r.trace_id) for r in sorted(got, key=lambda r: r.rank)]
    assert order == sorted(order, key=lambda t: (-t[0], t[1]))
    assert [r.rank for r in sorted(got, key=lambda r: r.rank)] == list(range(1, len(got) + 1))


def _plain_traces(spans, timings):
    """The same traces from all events at once, in plain Python."""
    times = defaultdict(list)
    for trace, span, start, end in timings:
        times[trace, span].append((start, end))
    found = defaultdict(set)
    for trace, span in spans:
        found[trace].add(span)
    rows = {}
    for trace, distinct in found.items():
        ends = []
        for s in sorted(distinct, key=lambda s: (s[0] is not None, s[0] or "", str(s))):
            known = times[trace, s[0]] if s[0] is not None else []
            ends.append((*s, min((a for a, _ in known if a is not None), default=None), max((b for _, b in known if b is not None), default=None)))
        ids = {s[0] for s in distinct}
        whole = (sum(s[1] is None for s in distinct) == 1 and all(s[1] is None or s[1] in ids for s in distinct)
                 and all(s[-1] is not None for s in ends))
        rows[trace] = (ends, whole)
    return rows


def test_traces_from_late_and_repeated_span_events(spark, tmp_path):
    def span(i, parent, name="step"):
        return (i, parent, name, "CHAIN", '{"q": "é|\\n"}', None)

    # Made-up events: t1 arrives child first, t2 lacks a parent, t3 has no times, t4 times only.
    first = ([("t1", span("b", "a")), ("t1", span("b", "a")), ("t2", span("y", "x")), ("t3", span("r", None)), ("t5", span(None, None))],
             [("t1", "b", 5, 9), ("t2", "y", 1, 2), ("t4", "z", 1, 2), ("t5", "r", 1, 2)])
    second = ([("t1", span("a", None)), ("t1", span("b", "a")), ("t3", span("r", None, "other"))],
              [("t1", "a", 1, None), ("t1", "a", 2, 11), ("t1", "b", 4, 6), ("t1", "b", 5, 9)])
    third = ([("t2", span("x", None))], [("t2", "x", 0, 4)])
    root, folders = str(tmp_path / "out"), [str(tmp_path / "spans"), str(tmp_path / "timings")]
    released = []
    for spans, timings in (first, second, third):
        spark.createDataFrame(spans, assembly.SPAN_EVENT).coalesce(1).write.mode("append").parquet(folders[0])
        spark.createDataFrame([(i, *t) for i, t in enumerate(timings)], SCHEMAS["span_timings"]).coalesce(1).write.mode("append").parquet(folders[1])
        # Every run is a restart. With a quiet time of nothing, the next run releases what the last one left.
        assembly.start_assembly(spark, *folders, root, quiet=timedelta(0), files_per_batch=1, delay="0 seconds").awaitTermination()
        released.append(spark.read.schema(assembly.PART).parquet(f"{root}/parts").where("trace_id = 't2'").count())
    got = {r.trace_id: ([tuple(s) for s in r.spans], r.complete) for r in assembly.read_traces(spark, root).collect()}
    assert got == _plain_traces(*[sum((part[k] for part in (first, second, third)), []) for k in (0, 1)])
    assert got["t1"][1] and got["t2"][1] and not got["t3"][1] and "t4" not in got
    # t2 was released after the first run; its late event opened it again.
    assert released == [0, 1, 1]
    assert assembly.open_parts(spark, root).where("trace_id = 't2'").count() == 1


def test_open_traces_are_read_from_the_state(spark, tmp_path):
    root, folders = str(tmp_path / "out"), [str(tmp_path / "spans"), str(tmp_path / "timings")]
    spark.createDataFrame([("t", ("a", None, "n", "CHAIN", None, None))], assembly.SPAN_EVENT).write.parquet(folders[0])
    spark.createDataFrame([(1, "t", "a", 3, 4)], SCHEMAS["span_timings"]).write.parquet(folders[1])
    assembly.start_assembly(spark, *folders, root).awaitTermination()
    assert spark.read.schema(assembly.PART).parquet(f"{root}/parts").count() == 0
    [row] = assembly.read_traces(spark, root).collect()
    assert (row.trace_id, row.complete, [tuple(s) for s in row.spans]) == ("t", True, [("a", None, "n", "CHAIN", None, None, 3, 4)])
