"""Declared schemas of the raw tables this library reads.

Reading with a declared schema keeps types stable when files are added, and avoids an
inference pass over the data."""

from pyspark.sql import types as T

SPAN = T.StructType([
    T.StructField("span_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("span_type", T.StringType()),
    T.StructField("inputs", T.StringType()),
    T.StructField("outputs", T.StringType()),
])

SCHEMAS: dict[str, str | T.StructType] = {
    "revenue_entries": "entry_id bigint, uf string, date string, amount bigint, loaded_at timestamp",
    "row_grants": "group_name string, uf string",
    "group_members": "principal string, group_name string",
    "geo_features": "feature_id bigint, layer string, name string, wkt string, observed_at timestamp",
    "doc_files": ("path string, document string, length bigint, modified_at timestamp, "
                  "num_pages bigint, conversion_secs double, error string"),
    "doc_elements": ("path string, page int, position int, kind string, level int, text string, "
                     "table_index int"),
    "doc_cells": ("path string, page int, table_index int, row_no int, col_no int, "
                  "x0 double, y0 double, x1 double, y1 double"),
    "doc_words": ("path string, page int, word_id int, text string, "
                  "x0 double, y0 double, x1 double, y1 double"),
    "extraction_replies": ("reply_id bigint, path string, document string, model string, reply string, "
                           "replied_at timestamp"),
    "crm_accounts": ("customer_name string, contact_name string, recent_meeting string, "
                     "support_tickets array<string>, account_manager string"),
    "traces": T.StructType([
        T.StructField("trace_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("timestamp_ms", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("inputs", T.StringType()),
        T.StructField("outputs", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
        T.StructField("spans", T.ArrayType(SPAN)),
        T.StructField("logged_at", T.TimestampType()),
    ]),
    "span_timings": "timing_id bigint, trace_id string, span_id string, start_ms bigint, end_ms bigint",
    "judge_feedback": ("feedback_id bigint, run_id string, trace_id string, record_id string, "
                       "scorer string, passed boolean, rationale string, error string, created_at timestamp"),
}
