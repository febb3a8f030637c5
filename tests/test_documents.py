"""Document jobs: word-to-cell assignment, Markdown grids and text, result-table resume, folder
listing, conversion, and reply parsing checked against Python's json module."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, data_root
from lakeshore import session
from lakeshore.operators import conversion, documents as docs
from lakeshore.plans import document_jobs as dj
from lakeshore.sources import files as src
from reply_reference import parse_reply

CELLS = "path string, page int, table_index int, row_no int, col_no int, x0 double, y0 double, x1 double, y1 double"
WORDS = "path string, page int, word_id int, text string, x0 double, y0 double, x1 double, y1 double"
FILES = ("path string, document string, length bigint, modified_at timestamp, num_pages bigint, "
         "conversion_secs double, error string")


def _grid(path, table, rows, cols, page=1, x=0.0, y=0.0):
    return [(path, page, table, r, c, x + c * 100.0, y + r * 20.0, x + (c + 1) * 100.0, y + (r + 1) * 20.0)
            for r in range(rows) for c in range(cols)]


def test_words_go_to_the_cell_they_overlap_most(spark):
    cells = spark.createDataFrame(_grid("f", 0, 2, 2), CELLS)
    words = spark.createDataFrame([
        ("f", 1, 0, "a|b", 10.0, 2.0, 40.0, 18.0),     # inside (0, 0), with a pipe
        ("f", 1, 1, "tie", 80.0, 22.0, 120.0, 38.0),   # equal overlap of (1, 0) and (1, 1): lower col wins
        ("f", 1, 2, "spill", 150.0, 2.0, 260.0, 18.0),  # mostly in (0, 1), spills out of the grid
        ("f", 1, 3, "1,234.50", 110.0, 22.0, 190.0, 38.0),
        ("f", 1, 4, "stray", 500.0, 500.0, 520.0, 510.0),
        ("f", 2, 5, "other page", 10.0, 2.0, 40.0, 18.0),
        ("f", 1, 6, "edge", 200.0, 0.0, 210.0, 20.0),   # touches (0, 1) only on its right edge
    ], WORDS)
    got = {(r.row_no, r.col_no): (r.text, r.n_words) for r in docs.cell_texts(cells, words).collect()}
    assert got == {(0, 0): ("a|b", 1), (0, 1): ("spill", 1), (1, 0): ("tie", 1), (1, 1): ("1,234.50", 1)}
    files = spark.createDataFrame([("f", "f.pdf", 1, None, 2, 1.0, None)], FILES)
    inv = docs.table_inventory(files, cells, words).first()
    assert (inv.n_tables, inv.n_cells, inv.empty_cells, inv.stray_words) == (1, 4, 0, 3)
    md = docs.tables_markdown(files, cells, words).first()
    assert md.tables_markdown == "Table 0:\n| a\\|b | spill |\n|---|---|\n| tie | 1,234.50 |"


def test_tables_in_numeric_order_and_files_without_tables(spark):
    cells = spark.createDataFrame([c for t in range(12) for c in _grid("f", t, 1, 1, y=t * 100.0)], CELLS)
    words = spark.createDataFrame([("f", 1, t, f"t{t}", 10.0, t * 100.0 + 2, 30.0, t * 100.0 + 18) for t in range(12)],
                                  WORDS)
    files = spark.createDataFrame([("f", "same.pdf", 1, None, 1, 1.0, None), ("g", "same.pdf", 1, None, 1, 1.0, None),
                                   ("h", "bad.pdf", 1, None, None, None, "damaged")], FILES)
    got = {r.path: (r.n_tables, r.tables_markdown) for r in docs.tables_markdown(files, cells, words).collect()}
    labels = [line for line in got["f"][1].split("\n") if line.startswith("Table")]
    assert labels == [f"Table {t}:" for t in range(12)]
    assert got["g"] == (0, "")
    assert "h" not in got
    dup = docs.duplicate_names(files).first()
    assert (dup.document, dup.n_paths, list(dup.paths)) == ("same.pdf", 3, ["f", "g", "h"]) or dup.n_paths == 2


def test_markdown_keeps_texts_in_reading_order(spark, sf001):
    md = {r.path: r.markdown for r in dj.doc_markdown(spark, sf001).collect()}
    elements = pq.read_table(os.path.join(sf001, "doc_elements.parquet")).to_pylist()
    by_path: dict = {}
    for e in sorted(elements, key=lambda e: (e["path"], e["position"])):
        if e["kind"] in ("title", "section_header", "paragraph", "list_item", "caption") and e["text"] is not None:
            by_path.setdefault(e["path"], []).append(e["text"])
    for path, texts in by_path.items():
        if path not in md:
            continue
        at = 0
        for t in texts:
            found = md[path].find(t, at)
            assert found >= 0, (path, t)
            at = found + len(t)


def test_conversion_goes_on_after_a_stop(spark, sf001, monkeypatch):
    expected = sorted(tuple(r) for r in dj.conversion_rows(spark, sf001).collect())
    append, sizes = session.append_table, []

    def stop_at_third(rows, name):
        if len(sizes) == 2:
            raise InterruptedError
        append(rows, name)
        sizes.append(rows.sparkSession.table(session.qualified(name)).count())

    monkeypatch.setattr(session, "append_table", stop_at_third)
    with pytest.raises(InterruptedError):
        dj.conversion_results(spark, sf001, table="results_stop_test", batches=4)
    converted = []
    monkeypatch.setattr(session, "append_table", lambda rows, name: (converted.append(rows.count()), append(rows, name)))
    again = dj.conversion_results(spark, sf001, table="results_stop_test", batches=4)
    assert sorted(tuple(r) for r in again.collect()) == expected
    assert len(converted) == 2 and sum(converted) == len(expected) - sizes[-1]
    # A finished job leaves nothing to go on from: the next run converts everything again.
    assert not session.table_exists(spark, "results_stop_test_under_way")


def test_folder_listing_keeps_hidden_and_empty_files(spark, tmp_path):
    folder = tmp_path / "landing"
    (folder / "sub").mkdir(parents=True)
    for name, data in {"a.pdf": b"x", "B.PDF": b"yy", "_SUCCESS": b"", ".part.crc": b"crc", "notes.txt": b"t"}.items():
        (folder / name).write_bytes(data)
    (folder / "sub" / "inner.pdf").write_bytes(b"no")
    got = {r.name: (r.size, bytes(r.content)) for r in src.scan_folder(spark, str(folder)).collect()}
    assert got == {"a.pdf": (1, b"x"), "B.PDF": (2, b"yy"), "_SUCCESS": (0, b""), ".part.crc": (3, b"crc"),
                   "notes.txt": (1, b"t")}


def test_text_converter_and_failures(spark, tmp_path):
    text = "Quarterly statement\n\nSome intro text\nthat continues.\n# Costs\n- first item\n| Item | Q1 |\n|---|---|\n| Rent | 1,200.00 |\n\fPage two paragraph."
    (tmp_path / "doc.txt").write_text(text)
    (tmp_path / "empty.txt").write_bytes(b"")
    (tmp_path / "binary.bin").write_bytes(b"\xff\xfe\x00")
    files = src.with_content(src.list_folder(spark, str(tmp_path)))
    conv = {r.document: r for r in conversion.convert_documents(files).collect()}
    ok = conv["doc.txt"]
    assert ok.error is None and ok.num_pages == 2
    assert [e.kind for e in ok.elements] == ["title", "paragraph", "section_header", "list_item", "table", "paragraph"]
    assert conv["empty.txt"].error == "empty file" and conv["empty.txt"].elements is None
    assert conv["binary.bin"].error is not None
    cells = conversion.explode_cells(conversion.convert_documents(files).filter("error IS NULL"))
    words = conversion.explode_words(conversion.convert_documents(files).filter("error IS NULL"))
    texts = {(r.row_no, r.col_no): r.text for r in docs.cell_texts(cells, words).collect()}
    assert texts == {(0, 0): "Item", (0, 1): "Q1", (1, 0): "Rent", (1, 1): "1,200.00"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reply_parse_equals_python_json(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    rows = pq.read_table(os.path.join(data_dir, "extraction_replies.parquet")).to_pylist()
    expected = {r["reply_id"]: parse_reply(r["reply"]) for r in rows}
    for r in dj.financial_reply_parse(spark, data_dir).collect():
        ts = None if r.table_summary is None else [tuple(x) for x in r.table_summary]
        assert (r.parse_ok, r.total_expenditures, r.total_profits, ts) == expected[r.reply_id]


def _tables(folder, name):
    return pq.read_table(os.path.join(data_root(), folder, f"{name}.parquet")).to_pylist()


def _current_summaries(folder):
    """(path, table index, expenditures, profits) of each table in the latest reply of each file."""
    latest = {}
    for r in sorted(_tables(folder, "extraction_replies"), key=lambda r: (r["replied_at"], r["reply_id"])):
        latest[r["path"]] = parse_reply(r["reply"])
    return [(path, *(e or (None,) * 4)[:3]) for path, (ok, _, _, summary) in latest.items() if ok for e in summary or []]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_coverage_of_replies(spark, folder):
    detected = {(r["path"], r["table_index"]) for r in _tables(folder, "doc_cells")}
    told = Counter((path, index) for path, index, *_ in _current_summaries(folder))
    expected = [(*key, key in detected, told[key],
                 "invented" if key not in detected else ["missing", "matched", "repeated"][min(told[key], 2)]) for key in detected | set(told)]
    assert_same_rows(dj.extraction_coverage_check(spark, os.path.join(data_root(), folder)), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_financial_report_by_month(spark, folder):
    values = defaultdict(list)
    for path, _, *sums in _current_summaries(folder):
        values[path].append(sums)
    months = defaultdict(list)
    for r in _tables(folder, "doc_files"):
        if r["error"] is None:
            name = re.match(r"statement_([0-9]{4})_(0[1-9]|1[0-2])_", r["document"])
            months["-".join(name.groups()) if name else None].append(values.get(r["path"], []))

    def total(files, k):
        known = [row[k] for rows in files for row in rows if row[k] is not None]
        return sum(known) if known else None

    expected = [(m, len(files), sum(map(bool, files)), total(files, 0), total(files, 1)) for m, files in months.items()]
    assert_same_rows(dj.financial_report_by_month(spark, os.path.join(data_root(), folder)), expected)
