"""The document jobs join tables of any size, whose files tell little about it, without collecting one of them."""

from __future__ import annotations

from datetime import datetime

import pytest

from lakeshore import session
from lakeshore.plans import document_jobs
from lakeshore.sources.schemas import SCHEMAS

ROWS = {"doc_files": {"path": "/a", "document": "a", "length": 1, "modified_at": datetime(2026, 1, 1)},
        "doc_elements": {"path": "/a", "page": 1, "position": 0, "kind": "table", "table_index": 0},
        "doc_cells": {"path": "/a", "page": 1, "table_index": 0, "row_no": 0, "col_no": 0, "x0": 0.0, "y0": 0.0, "x1": 9.0, "y1": 9.0},
        "doc_words": {"path": "/a", "page": 1, "word_id": 0, "text": "w", "x0": 1.0, "y0": 1.0, "x1": 5.0, "y1": 5.0}}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    for name, row in ROWS.items():
        spark.createDataFrame([row], SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def assert_joins_shuffle(df, capsys):
    df.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_cell_texts(spark, folder, capsys):
    assert_joins_shuffle(document_jobs.doc_table_cells(spark, folder), capsys)


def test_table_inventory(spark, folder, capsys):
    assert_joins_shuffle(document_jobs.doc_table_inventory(spark, folder), capsys)


def test_tables_from_words(spark, folder, capsys):
    assert_joins_shuffle(document_jobs.tables_from_words(spark, folder), capsys)


def test_tables_markdown(spark, folder, capsys):
    assert_joins_shuffle(document_jobs.doc_tables_markdown(spark, folder), capsys)


def test_markdown(spark, folder, capsys):
    assert_joins_shuffle(document_jobs.doc_markdown(spark, folder), capsys)


def test_summary_prompts(spark, folder, capsys):
    assert_joins_shuffle(document_jobs.summary_prompt_render(spark, folder), capsys)


def test_financial_prompts(spark, folder, capsys):
    assert_joins_shuffle(document_jobs.financial_prompt_render(spark, folder), capsys)


def written_plans(monkeypatch, capsys) -> dict[str, str]:
    """Plans of the tables that a job writes from here on, by name."""
    plans, write = {}, session.overwrite_table

    def record(df, name, *rest):
        df.explain()
        plans[name] = capsys.readouterr().out
        return write(df, name, *rest)

    monkeypatch.setattr(session, "overwrite_table", record)
    return plans


def test_conversion_results(spark, folder, capsys, monkeypatch):
    plans = written_plans(monkeypatch, capsys)
    assert document_jobs.conversion_results(spark, folder, "large_results", batches=1).count() == 1
    assert len(plans) == 2 and all("SortMergeJoin" in p and "Broadcast" not in p for p in plans.values())
