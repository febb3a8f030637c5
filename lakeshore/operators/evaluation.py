"""Evaluation dataset and judge feedback jobs.

The evaluation dataset holds one record per distinct request input (the inputs JSON compared
by content, in a canonical form), pointing at the latest trace that carried it. Judge feedback
holds one row per verdict; a verdict may be re-scored, and the latest one (by created_at, then
feedback_id) is the current one. Runs are summarised, compared and broken down with grouped
aggregations on those current verdicts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators import traces as tr

DATASET_DDL = ("record_id string, inputs string, customer_name string, user_instructions string, "
               "source_trace_id string, updated_ms bigint")
OUTCOMES = ["improved", "regressed", "unchanged", "unjudged", "missing_a", "missing_b"]


def canonical_json(text: Column) -> Column:
    """A JSON object rewritten with sorted keys at every level, no spaces between tokens and characters
    not escaped beyond what JSON requires, so equal contents give equal text. Values keep their types:
    1 and "1" differ. NULL for anything but an object."""
    plain = F.to_json(F.try_parse_json(text))
    return F.when(plain.startswith("{"), plain)


def dataset_candidates(found: DataFrame) -> DataFrame:
    """Records from searched traces: one per canonical inputs, latest trace winning
    (greatest timestamp_ms, ties to the greatest trace_id)."""
    t = found.withColumn("_canon", canonical_json(F.col("inputs")))
    latest = F.max_by(F.struct("trace_id", "timestamp_ms"), F.struct("timestamp_ms", "trace_id"))
    per = t.filter(F.col("_canon").isNotNull()).groupBy("_canon").agg(latest.alias("_l"))
    req = tr.request_fields(F.col("_canon"))
    return per.select(F.concat(F.lit("rec-"), F.sha2(F.col("_canon"), 256)).alias("record_id"),
                      F.col("_canon").alias("inputs"), req["customer_name"].alias("customer_name"),
                      req["user_instructions"].alias("user_instructions"),
                      F.col("_l.trace_id").alias("source_trace_id"), F.col("_l.timestamp_ms").alias("updated_ms"))


def reset_dataset(spark: SparkSession, table: str) -> None:
    """Drop the dataset table and create it empty."""
    session.drop_table(spark, table)
    session.overwrite_table(spark.createDataFrame([], DATASET_DDL), table)


def merge_records(spark: SparkSession, table: str, found: DataFrame) -> DataFrame:
    """Upsert searched traces into the dataset: a matching record takes the later source trace,
    new inputs are added. The merged contents are written as a new version and the table is
    repointed, so the table is never overwritten while it is being read. Merging the same
    traces again changes nothing."""
    if not session.table_exists(spark, table):
        reset_dataset(spark, table)
    current = spark.table(session.qualified(table))
    both = current.unionByName(dataset_candidates(found))
    keep = F.max_by(F.struct(*[c for c in both.columns if c != "inputs"]),
                    F.struct("updated_ms", "source_trace_id"))
    merged = both.groupBy("inputs").agg(keep.alias("_k")).select("inputs", "_k.*").select(
        "record_id", "inputs", "customer_name", "user_instructions", "source_trace_id", "updated_ms")
    session.overwrite_table(merged, table)
    return spark.table(session.qualified(table))


def preview(dataset: DataFrame, n: int = 5) -> DataFrame:
    """The n records with the smallest canonical inputs, with the total record count."""
    total = dataset.select(F.count(F.lit(1))).scalar()
    return (dataset.orderBy("inputs").limit(n)
            .select("inputs", "source_trace_id", total.alias("total")))


def current_verdicts(feedback: DataFrame) -> DataFrame:
    """The latest verdict per (run_id, trace_id, scorer)."""
    latest = F.max_by(F.struct("record_id", "passed", "rationale", "error", "created_at", "feedback_id"),
                      F.struct("created_at", "feedback_id"))
    return feedback.groupBy("run_id", "trace_id", "scorer").agg(latest.alias("_v")).select(
        "run_id", "trace_id", "scorer", "_v.*")


def _pass_rate(passed: Column, failed: Column) -> Column:
    return F.when(passed + failed > 0, passed / (passed + failed))


def run_metrics(feedback: DataFrame) -> DataFrame:
    """Per run and scorer: current verdicts given, passed, failed, not judged, pass rate."""
    c = current_verdicts(feedback)
    return (c.groupBy("run_id", "scorer")
            .agg(F.count(F.lit(1)).alias("assessed"), F.count_if(F.col("passed")).alias("passed"),
                 F.count_if(~F.col("passed")).alias("failed"), F.count_if(F.col("passed").isNull()).alias("unjudged"))
            .withColumn("pass_rate", _pass_rate(F.col("passed"), F.col("failed"))))


def run_results(traces: DataFrame, feedback: DataFrame, run_id: str) -> DataFrame:
    """One run's traces with their current verdicts attached, sorted by scorer."""
    t = tr.unique_traces(traces.filter(F.col("run_id") == F.lit(run_id)),
                         ["trace_id", "inputs", "outputs", "status"])
    v = (current_verdicts(feedback.filter(F.col("run_id") == F.lit(run_id)))
         .groupBy("trace_id")
         .agg(F.array_sort(F.collect_list(F.struct("scorer", "passed", "rationale", "error"))).alias("assessments")))
    empty = F.array().cast("array<struct<scorer:string,passed:boolean,rationale:string,error:string>>")
    return (t.join(v, "trace_id", "left")
            .select("trace_id", "inputs", "outputs", "status", F.coalesce("assessments", empty).alias("assessments")))


def record_verdicts(feedback: DataFrame) -> DataFrame:
    """A record's verdict per run and scorer: across all its traces' current verdicts, the
    latest (created_at, then feedback_id)."""
    latest = F.max_by(F.col("passed"), F.struct("created_at", "feedback_id"))
    return feedback.groupBy("run_id", "record_id", "scorer").agg(latest.alias("passed"))


def compare_runs(feedback: DataFrame, run_a: str, run_b: str) -> DataFrame:
    """Record-by-record, scorer-by-scorer outcome between runs A and B."""
    rv = record_verdicts(feedback.filter(F.col("run_id").isin(run_a, run_b)))
    a = rv.filter(F.col("run_id") == run_a).select("record_id", "scorer", F.col("passed").alias("passed_a"),
                                                   F.lit(True).alias("_in_a"))
    b = rv.filter(F.col("run_id") == run_b).select("record_id", "scorer", F.col("passed").alias("passed_b"),
                                                   F.lit(True).alias("_in_b"))
    pa, pb = F.col("passed_a"), F.col("passed_b")
    outcome = (F.when(F.col("_in_a").isNull(), "missing_a").when(F.col("_in_b").isNull(), "missing_b")
               .when(pa.isNull() | pb.isNull(), "unjudged")
               .when(~pa & pb, "improved").when(pa & ~pb, "regressed").otherwise("unchanged"))
    return (a.join(b, ["record_id", "scorer"], "full")
            .select("record_id", "scorer", "passed_a", "passed_b", outcome.alias("outcome")))


def compare_summary(compared: DataFrame) -> DataFrame:
    """Per scorer, the number of records with each outcome (every outcome column present)."""
    return compared.groupBy("scorer").agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])


def pass_rate_by_customer(traces: DataFrame, feedback: DataFrame, run_id: str) -> DataFrame:
    """One run's current verdicts per customer and scorer; verdicts of missing traces left out."""
    v = current_verdicts(feedback.filter(F.col("run_id") == F.lit(run_id)))
    t = tr.unique_traces(traces, ["trace_id", "inputs"]).select("trace_id", tr.customer_name().alias("customer_name"))
    return (v.join(t, "trace_id")
            .groupBy("customer_name", "scorer")
            .agg(F.count_if(F.col("passed")).alias("passed"), F.count_if(~F.col("passed")).alias("failed"))
            .withColumn("pass_rate", _pass_rate(F.col("passed"), F.col("failed"))))


def latest_runs(feedback: DataFrame, n: int = 2) -> list[str]:
    """The ids of the n most recently started runs (by first verdict time), newest first."""
    rows = (feedback.groupBy("run_id").agg(F.min("created_at").alias("_s"))
            .orderBy(F.col("_s").desc(), F.col("run_id").desc()).limit(n).collect())
    return [r["run_id"] for r in rows]


def review_queue(traces: DataFrame, feedback: DataFrame) -> DataFrame:
    """Evaluated emails that a person should look at: a judge gave no verdict on them, or changed its mind.

    Lists the judges of either kind per run and trace; emails that were only failed are clear cases."""
    latest = F.max_by("passed", F.struct("created_at", "feedback_id"))
    judged = (feedback.groupBy("run_id", "trace_id", "scorer")
              .agg(latest.isNull().alias("open"), (F.count_distinct("passed") == 2).alias("turned")))
    doubts = (judged.where("open OR turned").groupBy("run_id", "trace_id")
              .agg(*[F.array_sort(F.collect_list(F.when(F.col(flag), F.col("scorer")))).alias(name)
                     for flag, name in (("open", "unjudged"), ("turned", "reversed"))]))
    reply = F.try_variant_get(F.try_parse_json("outputs"), "$.email", "variant")
    email = F.when(F.schema_of_variant(reply) == "STRING", F.try_variant_get(reply, "$", "string"))
    emails = traces.select("trace_id", email.alias("email")).where("email IS NOT NULL").dropDuplicates(["trace_id"])
    return doubts.join(emails, "trace_id").select("run_id", "trace_id", "email", "unjudged", "reversed")
