"""Email-assistant jobs over account records (`crm_accounts`) and application traces
(`traces`): retrieval, prompts, trace loading and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators import retrieval as rt
from lakeshore.operators import traces as tr
from lakeshore.sources.tables import read_table

DEFAULT_CUTOFF_MS = 1774224000000
DEFAULT_TRACE_NAME = "draft_followup_email"
TRACE_TABLE = "traces"

_REQUESTS_SQL = """
SELECT DISTINCT trace_id, json_extract_string(inputs, '$.customer_name') AS customer_name,
       json_extract_string(inputs, '$.user_instructions') AS user_instructions
FROM traces
"""


def _traces(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traces")


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crm_accounts")


def crm_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's three retrievable documents."""
    return rt.crm_documents(_accounts(spark, data_dir))


CRM_DOCUMENTS_SQL = """
SELECT customer_name, 0 AS doc_order, customer_name || '_meeting' AS doc_id, 'meeting_notes' AS doc_type,
       'Recent meeting: ' || recent_meeting AS page_content FROM crm_accounts
UNION ALL
SELECT customer_name, 1, customer_name || '_tickets', 'support_status',
       CASE WHEN support_tickets IS NULL OR len(support_tickets) = 0 THEN 'Support tickets: No open tickets'
            ELSE 'Support tickets: ' || array_to_string(support_tickets, ', ') END FROM crm_accounts
UNION ALL
SELECT customer_name, 2, customer_name || '_contact', 'contact_info',
       'Contact: ' || contact_name || ', Account Manager: ' || account_manager FROM crm_accounts
"""


def retrieve_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with its customer's documents (empty when the customer is unknown)."""
    got = rt.retrieve(rt.requests_from_traces(_traces(spark, data_dir)), _accounts(spark, data_dir))
    return got.select("trace_id", "customer_name", "documents", F.size("documents").cast("int").alias("n_documents"))


def context_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's retrieved texts joined into the model's context string."""
    got = rt.retrieve(rt.requests_from_traces(_traces(spark, data_dir)), _accounts(spark, data_dir))
    return got.select("trace_id", rt.context_text(F.col("documents")).alias("context"))


CONTEXT_ASSEMBLE_SQL = f"""
WITH r AS ({_REQUESTS_SQL})
SELECT r.trace_id,
       coalesce(concat_ws(chr(10), 'Recent meeting: ' || a.recent_meeting,
           CASE WHEN a.customer_name IS NULL THEN NULL
                WHEN a.support_tickets IS NULL OR len(a.support_tickets) = 0 THEN 'Support tickets: No open tickets'
                ELSE 'Support tickets: ' || array_to_string(a.support_tickets, ', ') END,
           'Contact: ' || a.contact_name || ', Account Manager: ' || a.account_manager), '') AS context
FROM r LEFT JOIN crm_accounts a ON a.customer_name = r.customer_name
"""


def email_prompt_render(spark: SparkSession, data_dir: str, system: str = rt.DEFAULT_SYSTEM,
                        template: str = rt.DEFAULT_USER_TEMPLATE) -> DataFrame:
    """The chat messages and token cap sent to the email model for each request."""
    got = rt.retrieve(rt.requests_from_traces(_traces(spark, data_dir)), _accounts(spark, data_dir))
    msgs = rt.render_messages(rt.context_text(F.col("documents")), F.col("user_instructions"), system, template)
    return got.select("trace_id", msgs.alias("messages"), F.lit(rt.MAX_TOKENS).alias("max_tokens"))


def unknown_customer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests naming no known account, with a near match differing only in case or padding."""
    return rt.unknown_customers(rt.requests_from_traces(_traces(spark, data_dir)), _accounts(spark, data_dir))


UNKNOWN_CUSTOMER_REQUESTS_SQL = f"""
WITH r AS ({_REQUESTS_SQL})
SELECT r.trace_id, r.customer_name,
       (SELECT min(a.customer_name) FROM crm_accounts a
        WHERE lower(trim(a.customer_name)) = lower(trim(r.customer_name))) AS near_match
FROM r
WHERE r.customer_name IS NULL
   OR NOT EXISTS (SELECT 1 FROM crm_accounts a WHERE a.customer_name = r.customer_name)
"""


def trace_search(spark: SparkSession, data_dir: str, cutoff_ms: int = DEFAULT_CUTOFF_MS,
                 name: str = DEFAULT_TRACE_NAME) -> DataFrame:
    """Successful traces of one application after a cutoff, newest first, ranked."""
    return tr.search_traces(_traces(spark, data_dir), cutoff_ms, name)


TRACE_SEARCH_SQL = f"""
SELECT row_number() OVER (ORDER BY timestamp_ms DESC, trace_id) AS rank, trace_id, timestamp_ms, run_id,
       inputs, outputs
FROM (SELECT DISTINCT trace_id, timestamp_ms, run_id, inputs, outputs FROM traces
      WHERE timestamp_ms > {DEFAULT_CUTOFF_MS} AND status = 'OK'
        AND element_at(tags, 'trace_name')[1] = '{DEFAULT_TRACE_NAME}')
"""


def trace_load(spark: SparkSession, data_dir: str, table: str = TRACE_TABLE, reset: bool = True) -> DataFrame:
    """Load exported traces into the day-partitioned trace table, each trace once."""
    if reset:
        session.drop_table(spark, table)
        session.overwrite_table(tr.with_day(tr.unique_traces(_traces(spark, data_dir))).limit(0), table,
                                partition_by=["day"])
    tr.merge_traces(_traces(spark, data_dir), table)
    spark.sql(f"REFRESH TABLE {session.qualified(table)}")
    cols = [c for c in _traces(spark, data_dir).columns] + ["day"]
    return spark.table(session.qualified(table)).select(*cols)


TRACE_LOAD_SQL = """
SELECT DISTINCT trace_id, run_id, timestamp_ms, duration_ms, status, inputs, outputs, error, tags, spans,
       logged_at, CAST(epoch_ms(timestamp_ms) AS DATE) AS day
FROM traces
"""


def trace_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles per UTC day and trace name of finished calls."""
    return tr.latency_percentiles(_traces(spark, data_dir))


def daily_distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact traces and estimated distinct customers per UTC day."""
    return tr.daily_customers(_traces(spark, data_dir))


def top_customers_by_traffic(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k customers with the most live requests each UTC day."""
    return tr.top_customers(_traces(spark, data_dir), k)


TOP_CUSTOMERS_BY_TRAFFIC_SQL = """
WITH t AS (SELECT DISTINCT trace_id, timestamp_ms, inputs FROM traces WHERE run_id IS NULL),
c AS (SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS day, json_extract_string(inputs, '$.customer_name') AS customer_name,
             count(*) AS traces
      FROM t WHERE json_extract_string(inputs, '$.customer_name') IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY traces DESC, customer_name) AS INTEGER) AS rank FROM c)
SELECT day, rank, customer_name, traces FROM r WHERE rank <= 10
"""


def trace_span_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per span with its parent link and depth in the call tree."""
    return tr.flatten_spans(_traces(spark, data_dir))


def retriever_context_from_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace, the documents its retriever span returned, as count and context text."""
    return tr.retriever_context(_traces(spark, data_dir))


def trace_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and unfinished calls per UTC day, status and error."""
    return tr.error_breakdown(_traces(spark, data_dir))


TRACE_ERROR_BREAKDOWN_SQL = """
WITH t AS (SELECT DISTINCT trace_id, timestamp_ms, status, error, inputs FROM traces WHERE status <> 'OK')
SELECT CAST(epoch_ms(timestamp_ms) AS DATE) AS day, status, error, count(*) AS calls,
       count(DISTINCT json_extract_string(inputs, '$.customer_name')) AS customers
FROM t GROUP BY ALL
"""


def trace_span_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """What share of a call's duration goes to retrieval and to the model, per UTC day and span name."""
    return tr.span_latency(_traces(spark, data_dir), read_table(spark, data_dir, "span_timings"))


TRACE_SPAN_LATENCY_SQL = """
WITH t AS (SELECT DISTINCT trace_id, CAST(epoch_ms(timestamp_ms) AS DATE) AS day, duration_ms, spans FROM traces WHERE duration_ms > 0),
s AS (SELECT trace_id, day, duration_ms, unnest(spans) AS s FROM t),
m AS (SELECT DISTINCT * FROM span_timings WHERE end_ms >= start_ms),
c AS (SELECT s.trace_id, day, s.s.name AS span_name, s.s.span_type AS span_type, duration_ms, sum(end_ms - start_ms) AS ms
      FROM s JOIN m ON m.trace_id = s.trace_id AND m.span_id = s.s.span_id
      WHERE s.s.span_type IN ('RETRIEVER', 'CHAT_MODEL') GROUP BY ALL)
SELECT day, span_name, span_type, count(*) AS calls, avg(ms) AS avg_span_ms, avg(ms / duration_ms) AS avg_share
FROM c GROUP BY ALL
"""
