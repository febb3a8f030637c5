"""Traces put together from single span events while they arrive.

Applications send each span of a call as an event of its own, and its times as another. Both come late,
repeated and in any order. The stream keeps a trace's events in Spark's state until none has arrived for a
while; then a timer releases them to storage and frees the state, so that the state holds only calls under way.
Events that come after that open the trace again and are released as a further part.

Reading the traces unites their parts and the events still in state. Equal events count once and times widen a
span, so the same events give the same traces however they were ordered, batched, repeated or replayed."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lakeshore import session
from lakeshore.sources.schemas import SCHEMAS, SPAN

SPAN_EVENT = "trace_id string, span " + SPAN.simpleString()
PART = "trace_id string, events array<string>"
EVENT = f"span {SPAN.simpleString()}, span_id string, start_ms bigint, end_ms bigint"


def _events(spans: DataFrame, timings: DataFrame) -> DataFrame:
    """Both kinds of events as JSON texts, with the time of their arrival."""
    span = spans.where("span IS NOT NULL").select("trace_id", F.to_json(F.struct("span", "span.span_id")).alias("event"))
    times = timings.select("trace_id", F.to_json(F.struct("span_id", "start_ms", "end_ms")).alias("event"))
    return span.unionByName(times).where("trace_id IS NOT NULL").withColumn("arrived", F.current_timestamp())


def _hold_until_quiet(quiet: timedelta):
    quiet_ms = max(1, int(quiet.total_seconds() * 1000))

    def hold(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = json.loads(state.get[0]) if state.exists else []
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"trace_id": [key[0]], "events": [held]})
            return
        events, last = dict.fromkeys(held), 0
        for batch in batches:
            events.update(dict.fromkeys(batch["event"]))
            last = max(last, int(batch["arrived"].max().timestamp() * 1000))
        state.update((json.dumps(list(events)),))
        state.setTimeoutTimestamp(max(last, state.getCurrentWatermarkMs()) + quiet_ms)

    return hold


def start_assembly(spark: SparkSession, span_dir: str, timing_dir: str, root: str, quiet: timedelta = timedelta(minutes=10),
                   files_per_batch: int = 100, available_now: bool = True, delay: str = "1 hour") -> StreamingQuery:
    """Start to assemble the span events and timings that arrive as Parquet files in two folders.

    Released parts and the stream's progress are kept under `root`; a stream started again with the same `root`
    goes on where the last one stopped. A trace is released once nothing has arrived for it during `quiet`
    and the `delay`, by which clocks of machines that run the stream may differ. With `available_now` the stream
    takes what is there and stops, otherwise it keeps running."""
    session.ship_library(spark)

    def arriving(folder: str, schema: str) -> DataFrame:
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)

    events = _events(arriving(span_dir, SPAN_EVENT), arriving(timing_dir, SCHEMAS["span_timings"]))
    # Arrival is the batch's own time, so no event is behind the watermark, however late it comes.
    parts = (events.withWatermark("arrived", delay).groupBy("trace_id")
             .applyInPandasWithState(_hold_until_quiet(quiet), PART, "events string", "append", GroupStateTimeout.EventTimeTimeout))
    writer = parts.writeStream.format("parquet").option("path", f"{root}/parts").option("checkpointLocation", f"{root}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def open_parts(spark: SparkSession, root: str) -> DataFrame:
    """Events of the traces that the stream still holds, as of its last finished batch."""
    held = spark.read.format("statestore").load(f"{root}/progress")
    return held.select("key.trace_id", F.from_json("value.groupState.events", "array<string>").alias("events"))


def assembled_traces(parts: DataFrame) -> DataFrame:
    """One row per trace with a span event: its distinct spans by id, each with its first start and last end.

    `complete` says that the spans form one tree without missing parents and that all of them have ended."""
    event = parts.select("trace_id", F.explode("events").alias("event")).select("trace_id", F.from_json("event", EVENT).alias("e"))
    timed = F.col("e.span_id").isNotNull()
    spans = (event.groupBy("trace_id", "e.span_id")
             .agg(F.collect_set("e.span").alias("spans"), F.min(F.when(timed, F.col("e.start_ms"))).alias("start_ms"),
                  F.max(F.when(timed, F.col("e.end_ms"))).alias("end_ms"))
             .select("trace_id", "start_ms", "end_ms", F.explode("spans").alias("span"))
             .select("trace_id", F.struct("span.*", "start_ms", "end_ms").alias("span")))
    traces = spans.groupBy("trace_id").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    roots = F.size(F.filter("spans", lambda s: s["parent_id"].isNull()))
    parents = F.array_compact(F.col("spans.parent_id"))
    known = F.size(F.array_except(parents, F.col("spans.span_id"))) == 0
    return traces.select("trace_id", "spans", ((roots == 1) & known & ~F.exists("spans", lambda s: s["end_ms"].isNull())).alias("complete"))


def read_traces(spark: SparkSession, root: str) -> DataFrame:
    """All traces assembled so far under `root`, those still under way included."""
    released = spark.read.schema(PART).parquet(f"{root}/parts")
    return assembled_traces(released.unionByName(open_parts(spark, root)))
