"""Evaluation jobs: the evaluation dataset built from searched traces, and reports over judge
feedback (`judge_feedback`) and evaluation-run traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators import evaluation as ev
from lakeshore.plans.assistant_queries import DEFAULT_CUTOFF_MS, DEFAULT_TRACE_NAME
from lakeshore.operators import traces as tr
from lakeshore.operators import confidence, thresholds, upserts
from lakeshore.sources.tables import read_table

DATASET_TABLE = "eval_dataset"


def _feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "judge_feedback")


def eval_dataset_merge(spark: SparkSession, data_dir: str, table: str = DATASET_TABLE,
                       cutoff_ms: int = DEFAULT_CUTOFF_MS, name: str = DEFAULT_TRACE_NAME) -> DataFrame:
    """Reset the evaluation dataset and upsert the searched traces into it."""
    found = tr.search_traces(read_table(spark, data_dir, "traces"), cutoff_ms, name)
    ev.reset_dataset(spark, table)
    return ev.merge_records(spark, table, found)


def dataset_count_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged dataset's record count with its first five records by canonical inputs."""
    return ev.preview(eval_dataset_merge(spark, data_dir))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and scorer: verdicts, passes, failures, unjudged and pass rate."""
    return ev.run_metrics(_feedback(spark, data_dir))


_CURRENT_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, trace_id, scorer
                                            ORDER BY created_at DESC, feedback_id DESC) AS rn
               FROM judge_feedback) WHERE rn = 1
"""

RUN_METRICS_SQL = f"""
SELECT run_id, scorer, count(*) AS assessed, count(*) FILTER (WHERE passed) AS passed,
       count(*) FILTER (WHERE NOT passed) AS failed, count(*) FILTER (WHERE passed IS NULL) AS unjudged,
       CASE WHEN count(passed) > 0 THEN (count(*) FILTER (WHERE passed)) / count(passed) END AS pass_rate
FROM ({_CURRENT_SQL}) GROUP BY run_id, scorer
"""


def _latest(spark: SparkSession, data_dir: str, n: int) -> list[str]:
    """The latest runs; without any feedback a name that no run has, which gives empty reports."""
    return ev.latest_runs(_feedback(spark, data_dir), n) or [""]


def run_results(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """One run's traces (default: the latest run) with their current feedback attached."""
    run = run_id or _latest(spark, data_dir, 1)[0]
    return ev.run_results(read_table(spark, data_dir, "traces"), _feedback(spark, data_dir), run)


def _runs_ab(spark: SparkSession, data_dir: str, run_a: str | None, run_b: str | None) -> tuple[str, str]:
    if run_a and run_b:
        return run_a, run_b
    latest = _latest(spark, data_dir, 2)
    return run_a or latest[-1], run_b or latest[0]


def run_compare(spark: SparkSession, data_dir: str, run_a: str | None = None,
                run_b: str | None = None) -> DataFrame:
    """Compare two runs (default: the previous run as A, the latest as B) per record and scorer."""
    a, b = _runs_ab(spark, data_dir, run_a, run_b)
    return ev.compare_runs(_feedback(spark, data_dir), a, b)


def run_compare_summary(spark: SparkSession, data_dir: str, run_a: str | None = None,
                        run_b: str | None = None) -> DataFrame:
    """Per scorer, how many records improved, regressed, stayed, went unjudged or are missing."""
    return ev.compare_summary(run_compare(spark, data_dir, run_a, run_b))


def scorer_pass_rate_by_customer(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """One run's pass rates (default: the latest run) per customer and scorer."""
    run = run_id or _latest(spark, data_dir, 1)[0]
    return ev.pass_rate_by_customer(read_table(spark, data_dir, "traces"), _feedback(spark, data_dir), run)


def current_dataset(spark: SparkSession, table: str = DATASET_TABLE) -> DataFrame:
    return spark.table(session.qualified(table))


RUN_COMPARE_SQL = """
WITH rv AS (
  SELECT run_id, record_id, scorer, passed FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, record_id, scorer
                                 ORDER BY created_at DESC, feedback_id DESC) AS rn FROM judge_feedback)
  WHERE rn = 1),
runs AS (SELECT run_id, row_number() OVER (ORDER BY min(created_at) DESC, run_id DESC) AS k
         FROM judge_feedback GROUP BY run_id),
a AS (SELECT * FROM rv WHERE run_id = (SELECT run_id FROM runs WHERE k = 2)),
b AS (SELECT * FROM rv WHERE run_id = (SELECT run_id FROM runs WHERE k = 1))
SELECT coalesce(a.record_id, b.record_id) AS record_id, coalesce(a.scorer, b.scorer) AS scorer,
       a.passed AS passed_a, b.passed AS passed_b,
       CASE WHEN a.record_id IS NULL THEN 'missing_a' WHEN b.record_id IS NULL THEN 'missing_b'
            WHEN a.passed IS NULL OR b.passed IS NULL THEN 'unjudged'
            WHEN NOT a.passed AND b.passed THEN 'improved' WHEN a.passed AND NOT b.passed THEN 'regressed'
            ELSE 'unchanged' END AS outcome
FROM a FULL OUTER JOIN b ON a.record_id = b.record_id AND a.scorer = b.scorer
"""

RUN_COMPARE_SUMMARY_SQL = f"""
SELECT scorer, count(*) FILTER (WHERE outcome = 'improved') AS improved,
       count(*) FILTER (WHERE outcome = 'regressed') AS regressed,
       count(*) FILTER (WHERE outcome = 'unchanged') AS unchanged,
       count(*) FILTER (WHERE outcome = 'unjudged') AS unjudged,
       count(*) FILTER (WHERE outcome = 'missing_a') AS missing_a,
       count(*) FILTER (WHERE outcome = 'missing_b') AS missing_b
FROM ({RUN_COMPARE_SQL}) GROUP BY scorer
"""

SCORER_PASS_RATE_BY_CUSTOMER_SQL = f"""
WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY min(created_at) DESC, run_id DESC) AS k
              FROM judge_feedback GROUP BY run_id),
v AS (SELECT * FROM ({_CURRENT_SQL}) WHERE run_id = (SELECT run_id FROM runs WHERE k = 1)),
t AS (SELECT DISTINCT trace_id, json_extract_string(inputs, '$.customer_name') AS customer_name FROM traces)
SELECT t.customer_name, v.scorer, count(*) FILTER (WHERE v.passed) AS passed,
       count(*) FILTER (WHERE NOT v.passed) AS failed,
       CASE WHEN count(v.passed) > 0 THEN (count(*) FILTER (WHERE v.passed)) / count(v.passed) END AS pass_rate
FROM v JOIN t ON t.trace_id = v.trace_id
GROUP BY t.customer_name, v.scorer
"""


def scorer_threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where word-based scores can replace a judge: thresholds fitted to verdicts and tested on the latest run."""
    return thresholds.fit_thresholds(read_table(spark, data_dir, "traces"), _feedback(spark, data_dir))


def run_compare_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scorer, how much better the latest run is than the one before, and how sure that is."""
    feedback = _feedback(spark, data_dir)
    runs = ev.latest_runs(feedback, 2)
    if len(runs) < 2:
        return spark.createDataFrame([], "scorer string, records bigint, difference double, low double, high double")
    return confidence.difference_interval(feedback, runs[1], runs[0])


def eval_dataset_daily_merge(spark: SparkSession, data_dir: str, table: str = "eval_dataset_daily", name: str = DEFAULT_TRACE_NAME) -> DataFrame:
    """Merge each day's exported traces into the stored evaluation dataset, and tell what each merge did."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("logged_at") / 86_400_000_000).cast("int"))
    found = (read_table(spark, data_dir, "traces").where((F.col("status") == "OK") & (tr.trace_name() == name))
             .select("trace_id", "inputs", "timestamp_ms", day.alias("batch_date")).dropDuplicates(["trace_id"]))
    session.checkpoint_root(spark)
    found = found.where(ev.canonical_json(F.col("inputs")).isNotNull()).checkpoint()
    upserts.create_dataset(spark, table)
    report, records = [], 0
    for row in found.select("batch_date").distinct().orderBy("batch_date").collect():
        merged = upserts.upsert(spark, table, found.where(F.col("batch_date") == row.batch_date))
        records += merged.inserted
        report.append((row.batch_date, merged.inserted, merged.replaced, merged.unchanged, records))
    return spark.createDataFrame(report, "batch_date date, inserted bigint, replaced bigint, unchanged bigint, records bigint")


def human_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluated emails that need a human reviewer, with the judges that are in doubt."""
    return ev.review_queue(read_table(spark, data_dir, "traces"), _feedback(spark, data_dir))


HUMAN_REVIEW_QUEUE_SQL = f"""
WITH turned AS (SELECT run_id, trace_id, scorer FROM judge_feedback GROUP BY ALL HAVING bool_or(passed) AND NOT bool_and(passed)),
doubts AS (SELECT run_id, trace_id, scorer, 'unjudged' AS kind FROM ({_CURRENT_SQL}) WHERE passed IS NULL
           UNION ALL SELECT *, 'reversed' FROM turned),
emails AS (SELECT DISTINCT trace_id, json_extract_string(outputs, '$.email') AS email FROM traces
           WHERE json_type(outputs, '$.email') = 'VARCHAR')
SELECT run_id, trace_id, email, coalesce(list(scorer ORDER BY scorer) FILTER (WHERE kind = 'unjudged'), []) AS unjudged,
       coalesce(list(scorer ORDER BY scorer) FILTER (WHERE kind = 'reversed'), []) AS reversed
FROM doubts JOIN emails USING (trace_id) GROUP BY run_id, trace_id, email
"""
