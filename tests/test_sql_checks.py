"""Every job that has a plain-SQL statement of its result is compared with DuckDB running that
statement over the same Parquet tables, on the regular tables and on the odd tables (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck_rows
from lakeshore.plans import assistant_queries, document_jobs, evaluation_queries, row_security

CHECKS = [
    (row_security, "load_revenue_table", "LOAD_REVENUE_TABLE_SQL"),
    (row_security, "group_membership_flags", "GROUP_MEMBERSHIP_FLAGS_SQL"),
    (row_security, "visible_revenue_rows", "VISIBLE_REVENUE_ROWS_SQL"),
    (row_security, "visible_revenue_by_uf", "VISIBLE_REVENUE_BY_UF_SQL"),
    (row_security, "principal_visibility_summary", "PRINCIPAL_VISIBILITY_SUMMARY_SQL"),
    (row_security, "principal_grant_matrix", "PRINCIPAL_GRANT_MATRIX_SQL"),
    (row_security, "secured_revenue_view", "VISIBLE_REVENUE_ROWS_SQL"),
    (row_security, "revenue_table_diff", "REVENUE_TABLE_DIFF_SQL"),
    (row_security, "row_filter_bind_and_read", "ROW_FILTER_BIND_AND_READ_SQL"),
    (row_security, "row_filter_replace", "ROW_FILTER_REPLACE_SQL"),
    (row_security, "row_filter_drop", "ROW_FILTER_DROP_SQL"),
    (row_security, "policy_survives_overwrite", "POLICY_SURVIVES_OVERWRITE_SQL"),
    (row_security, "ungranted_revenue_audit", "UNGRANTED_REVENUE_AUDIT_SQL"),
    (row_security, "revenue_validation_quarantine", "REVENUE_VALIDATION_QUARANTINE_SQL"),
    (row_security, "membership_anomalies", "MEMBERSHIP_ANOMALIES_SQL"),
    (document_jobs, "doc_table_cells", "DOC_TABLE_CELLS_SQL"),
    (document_jobs, "doc_tables_markdown", "DOC_TABLES_MARKDOWN_SQL"),
    (document_jobs, "doc_table_inventory", "DOC_TABLE_INVENTORY_SQL"),
    (document_jobs, "duplicate_document_names", "DUPLICATE_DOCUMENT_NAMES_SQL"),
    (document_jobs, "tables_from_words", "TABLES_FROM_WORDS_SQL"),
    (document_jobs, "financial_prompt_render", "FINANCIAL_PROMPT_RENDER_SQL"),
    (assistant_queries, "crm_documents", "CRM_DOCUMENTS_SQL"),
    (assistant_queries, "context_assemble", "CONTEXT_ASSEMBLE_SQL"),
    (assistant_queries, "unknown_customer_requests", "UNKNOWN_CUSTOMER_REQUESTS_SQL"),
    (assistant_queries, "trace_search", "TRACE_SEARCH_SQL"),
    (assistant_queries, "top_customers_by_traffic", "TOP_CUSTOMERS_BY_TRAFFIC_SQL"),
    (assistant_queries, "trace_error_breakdown", "TRACE_ERROR_BREAKDOWN_SQL"),
    (assistant_queries, "trace_span_latency", "TRACE_SPAN_LATENCY_SQL"),
    (evaluation_queries, "human_review_queue", "HUMAN_REVIEW_QUEUE_SQL"),
    (evaluation_queries, "run_metrics", "RUN_METRICS_SQL"),
    (evaluation_queries, "run_compare", "RUN_COMPARE_SQL"),
    (evaluation_queries, "run_compare_summary", "RUN_COMPARE_SUMMARY_SQL"),
    (evaluation_queries, "scorer_pass_rate_by_customer", "SCORER_PASS_RATE_BY_CUSTOMER_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", CHECKS, ids=[c[1] for c in CHECKS])
def test_job_matches_sql(spark, folder, module, job, sql):
    data_dir = os.path.join(data_root(), folder)
    got = getattr(module, job)(spark, data_dir)
    assert_same_rows(got, duck_rows(getattr(module, sql), data_dir))
