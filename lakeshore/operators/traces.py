"""Jobs over application traces: one row per call with its request, reply, status, tags and
the spans of its retriever and model steps.

Exported traces may arrive more than once (identical copies) and late; every job counts each
`trace_id` once. Days and hours are UTC and come from `timestamp_ms` by arithmetic, so they do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakeshore import session
from lakeshore.functions.text import strip_ws
from lakeshore.operators.ranking import global_row_number

REQUEST_DDL = "customer_name string, user_instructions string"
DOCUMENT_TYPE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("page_content", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])
DOCUMENTS_DDL = "array<struct<id:string,page_content:string,metadata:map<string,string>>>"
MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def unique_traces(traces: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per trace_id. Project the needed columns first so the shuffle carries only them."""
    cols = columns or traces.columns
    if "trace_id" not in cols:
        cols = ["trace_id", *cols]
    return traces.select(*cols).dropDuplicates(["trace_id"])


def trace_name(tags: Column | None = None) -> Column:
    """The `trace_name` tag (NULL when missing)."""
    return F.try_element_at(F.col("tags") if tags is None else tags, F.lit("trace_name"))


def utc_day(ms: Column | None = None) -> Column:
    """UTC calendar day of an epoch-milliseconds column (default `timestamp_ms`)."""
    ms = F.col("timestamp_ms") if ms is None else ms
    return F.date_from_unix_date(F.floor(ms / MS_PER_DAY).cast("int"))


def utc_hour_start(ms: Column | None = None) -> Column:
    """Start of the UTC hour of an epoch-milliseconds column (default `timestamp_ms`)."""
    ms = F.col("timestamp_ms") if ms is None else ms
    return F.timestamp_millis(F.floor(ms / MS_PER_HOUR) * MS_PER_HOUR)


def request_fields(inputs: Column | None = None) -> Column:
    """The request's customer_name and user_instructions from its inputs JSON object."""
    return F.from_json(F.col("inputs") if inputs is None else inputs, REQUEST_DDL)


def customer_name(inputs: Column | None = None) -> Column:
    return request_fields(inputs)["customer_name"]


def search_traces(traces: DataFrame, cutoff_ms: int, name: str, status: str = "OK") -> DataFrame:
    """Traces of application `name` with `status` started strictly after `cutoff_ms`, newest
    first (ties by trace_id), numbered from 1."""
    found = unique_traces(
        traces.filter((F.col("timestamp_ms") > F.lit(cutoff_ms)) & (F.col("status") == F.lit(status))
                      & (trace_name() == F.lit(name))),
        ["trace_id", "timestamp_ms", "run_id", "inputs", "outputs"])
    ranked = global_row_number(found, [F.col("timestamp_ms").desc(), F.col("trace_id").asc()])
    return ranked.select("rank", "trace_id", "timestamp_ms", "run_id", "inputs", "outputs")


def with_day(traces: DataFrame) -> DataFrame:
    return traces.withColumn("day", utc_day())


def merge_traces(batch: DataFrame, table: str = "traces") -> list:
    """Append the traces of `batch` not yet in the day-partitioned trace table; each trace is
    kept once however often it is exported. Only the day partitions the batch touches are
    read for the check. Returns the days that received traces."""
    spark = batch.sparkSession
    # The touched days come from a cheap distinct projection (bounded by the days in the batch);
    # the de-duplication itself runs once, inside the write below.
    days = [r["day"] for r in batch.select(utc_day().alias("day")).distinct().collect()]
    new = with_day(unique_traces(batch))
    if not days:
        return []
    if session.table_exists(spark, table):
        spark.sql(f"REFRESH TABLE {session.qualified(table)}")
        existing = (spark.table(session.qualified(table)).filter(F.col("day").isin(days))
                    .select("day", "trace_id"))
        new = new.join(existing, ["day", "trace_id"], "left_anti")
    session.append_table(new, table, partition_by=["day"])
    return days


def hourly_status(unique: DataFrame) -> DataFrame:
    """Calls and mean duration per UTC hour window, trace name and status (one row per trace
    in the input)."""
    return (unique.groupBy(utc_hour_start().alias("window_start"), trace_name().alias("trace_name"), "status")
            .agg(F.count(F.lit(1)).alias("calls"), F.avg("duration_ms").alias("avg_duration_ms")))


def latency_percentiles(traces: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate p50/p95/p99 of duration per UTC day and trace name."""
    t = (unique_traces(traces, ["trace_id", "timestamp_ms", "duration_ms", "tags"])
         .filter(F.col("duration_ms").isNotNull())
         .select(utc_day().alias("day"), trace_name().alias("trace_name"), "duration_ms"))
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (t.groupBy("day", "trace_name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("day", "trace_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def daily_customers(traces: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact traces and estimated distinct customers (HyperLogLog++) per UTC day."""
    t = unique_traces(traces, ["trace_id", "timestamp_ms", "inputs"])
    return (t.groupBy(utc_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("traces"),
                 F.approx_count_distinct(customer_name(), rsd).alias("customers")))


def top_customers(traces: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the k customers with the most live traces (ties by name)."""
    t = (unique_traces(traces.filter(F.col("run_id").isNull()), ["trace_id", "timestamp_ms", "inputs"])
         .select(utc_day().alias("day"), customer_name().alias("customer_name"))
         .filter(F.col("customer_name").isNotNull()))
    counts = t.groupBy("day", "customer_name").agg(F.count(F.lit(1)).alias("traces"))
    w = Window.partitionBy("day").orderBy(F.col("traces").desc(), F.col("customer_name").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k).select("day", "rank", "customer_name", "traces"))


def _span_depth(spans: Column, span: Column) -> Column:
    state = T.StructType([T.StructField("cur", T.StringType()), T.StructField("d", T.IntegerType()),
                          T.StructField("done", T.BooleanType()), T.StructField("broken", T.BooleanType())])
    init = F.struct(span["parent_id"].alias("cur"), F.lit(0).alias("d"),
                    span["parent_id"].isNull().alias("done"), F.lit(False).alias("broken")).cast(state)

    def step(acc: Column, _i: Column) -> Column:
        parent = F.get(F.filter(spans, lambda x: x["span_id"] == acc["cur"]), 0)
        moved = F.when(parent.isNull(),
                       F.struct(F.lit(None).cast("string").alias("cur"), acc["d"].alias("d"),
                                F.lit(False).alias("done"), F.lit(True).alias("broken")))
        moved = moved.otherwise(F.struct(parent["parent_id"].alias("cur"), (acc["d"] + 1).alias("d"),
                                         parent["parent_id"].isNull().alias("done"), F.lit(False).alias("broken")))
        return F.when(acc["done"] | acc["broken"], acc).otherwise(moved.cast(state))

    final = F.aggregate(F.sequence(F.lit(1), F.greatest(F.size(spans), F.lit(1))), init, step)
    return F.when(final["done"], final["d"])


def flatten_spans(traces: DataFrame) -> DataFrame:
    """One row per span with its depth in the call tree (0 for a root, NULL when a parent link
    leads to a missing span or a cycle). The walk stays inside each trace's own spans array."""
    t = unique_traces(traces, ["trace_id", "spans"])
    with_depth = t.select("trace_id", F.transform("spans", lambda s: F.struct(
        s["span_id"].alias("span_id"), s["parent_id"].alias("parent_id"), s["name"].alias("name"),
        s["span_type"].alias("span_type"), _span_depth(F.col("spans"), s).alias("depth"))).alias("_s"))
    return with_depth.select("trace_id", F.inline("_s"))


def retriever_documents(spans: Column) -> Column:
    """The documents returned by the retriever span (smallest span_id among RETRIEVER spans);
    NULL when there is none or its outputs are not a JSON array."""
    retr = F.array_min(F.transform(F.filter(spans, lambda s: s["span_type"] == "RETRIEVER"),
                                   lambda s: F.struct(s["span_id"].alias("id"), s["outputs"].alias("out"))))
    out = retr["out"]
    return F.when(F.coalesce(strip_ws(out).startswith("["), F.lit(False)), F.from_json(out, DOCUMENTS_DDL))


def retriever_context(traces: DataFrame) -> DataFrame:
    """Per trace: number of retrieved documents and their texts joined by line feeds."""
    t = unique_traces(traces, ["trace_id", "spans"]).withColumn("_d", retriever_documents(F.col("spans")))
    return t.select("trace_id", F.when(F.col("_d").isNotNull(), F.size("_d")).cast("int").alias("n_documents"),
                    F.array_join(F.transform("_d", lambda d: d["page_content"]), "\n").alias("context"))


def error_breakdown(traces: DataFrame) -> DataFrame:
    """Failed and unfinished calls per UTC day, status and error, with distinct customers."""
    t = (unique_traces(traces.filter(F.col("status") != F.lit("OK")),
                       ["trace_id", "timestamp_ms", "status", "error", "inputs"])
         .select(utc_day().alias("day"), "status", "error", customer_name().alias("customer_name")))
    return t.groupBy("day", "status", "error").agg(F.count(F.lit(1)).alias("calls"),
                                                   F.count_distinct("customer_name").alias("customers"))


def span_latency(traces: DataFrame, timings: DataFrame, span_types: tuple[str, ...] = ("RETRIEVER", "CHAT_MODEL")) -> DataFrame:
    """Per UTC day and span name, the mean time that a call spends in such spans and its share of the call.

    A call may run one span several times. Timings that end before they start, or not at all, don't count."""
    calls = unique_traces(traces.where("duration_ms > 0"), ["trace_id", "timestamp_ms", "duration_ms", "spans"])
    spans = (calls.select("trace_id", utc_day().alias("day"), "duration_ms", F.explode("spans").alias("s"))
             .where(F.col("s.span_type").isin(*span_types))
             .select("trace_id", "day", "duration_ms", "s.span_id", F.col("s.name").alias("span_name"), "s.span_type").distinct())
    ended = timings.where("end_ms >= start_ms").dropDuplicates(["timing_id"])
    per_call = (spans.join(ended, ["trace_id", "span_id"]).groupBy("trace_id", "day", "duration_ms", "span_name", "span_type")
                .agg(F.sum(F.col("end_ms") - F.col("start_ms")).alias("ms")))
    return (per_call.groupBy("day", "span_name", "span_type")
            .agg(F.count(F.lit(1)).alias("calls"), F.avg("ms").alias("avg_span_ms"), F.avg(F.col("ms") / F.col("duration_ms")).alias("avg_share")))
