"""Distributed document conversion.

`convert_documents` runs a converter over file bytes inside executor tasks (Arrow batches via
`mapInPandas`), one converter instance per task, timing each file and turning a failure into a
row with `error` set instead of failing the job. Each output row is one file with its ordered
elements, its words and its detected table cells as nested arrays; `explode_elements`,
`explode_words` and `explode_cells` give the flat tables the other document jobs read.

A converter is any object with `convert(name: str, data: bytes) -> dict` returning `pages`,
`elements` (page, kind, level, text, table_index), `words` (page, text, box) and `cells`
(page, table_index, row_no, col_no, box); it raises on a file it cannot read. `TextConverter`
is a small converter for UTF-8 text that needs no external library.
"""

from __future__ import annotations

import re
import time
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore import session

CONVERTED_DDL = (
    "path string, document string, num_pages bigint, conversion_secs double, error string, "
    "elements array<struct<page:int,position:int,kind:string,level:int,text:string,table_index:int>>, "
    "words array<struct<page:int,word_id:int,text:string,x0:double,y0:double,x1:double,y1:double>>, "
    "cells array<struct<page:int,table_index:int,row_no:int,col_no:int,x0:double,y0:double,x1:double,y1:double>>")

ConverterFactory = Callable[[], object]


class TextConverter:
    """Converts UTF-8 text. Form feeds separate pages; the first non-blank line is the title;
    lines starting with '#' are section headers (level = number of '#'); lines starting with
    '- ' or '* ' are list items; runs of lines starting with '|' are tables (one cell per '|'
    field, a '---' rule line skipped); other runs of non-blank lines are paragraphs. Words and
    cells of tables get boxes on a fixed grid (one line is 18 points high, a column 100 wide)."""

    LINE, COLUMN = 18.0, 100.0

    def convert(self, name: str, data: bytes) -> dict:
        if not data:
            raise ValueError("empty file")
        text = data.decode("utf-8")
        elements, words, cells = [], [], []
        titled = False
        table_index = 0
        pages = text.split("\f")
        for page_no, page in enumerate(pages, start=1):
            lines = page.split("\n")
            i = 0
            while i < len(lines):
                line = lines[i]
                if not line.strip():
                    i += 1
                    continue
                if line.lstrip().startswith("|"):
                    block = []
                    while i < len(lines) and lines[i].lstrip().startswith("|"):
                        block.append(lines[i])
                        i += 1
                    self._table(block, page_no, table_index, elements, words, cells)
                    table_index += 1
                    continue
                if not titled:
                    elements.append((page_no, "title", None, line.strip(), None))
                    titled = True
                elif line.startswith("#"):
                    level = len(line) - len(line.lstrip("#"))
                    elements.append((page_no, "section_header", level, line.lstrip("#").strip(), None))
                elif line.lstrip().startswith(("- ", "* ")):
                    elements.append((page_no, "list_item", None, line.lstrip()[2:], None))
                else:
                    para = [line]
                    while (i + 1 < len(lines) and lines[i + 1].strip()
                           and not lines[i + 1].lstrip().startswith(("|", "#", "- ", "* "))):
                        i += 1
                        para.append(lines[i])
                    elements.append((page_no, "paragraph", None, " ".join(p.strip() for p in para), None))
                i += 1
        return {"pages": len(pages),
                "elements": [{"page": p, "position": n, "kind": k, "level": lv, "text": t, "table_index": ti}
                             for n, (p, k, lv, t, ti) in enumerate(elements)],
                "words": words, "cells": cells}

    def _table(self, block, page, index, elements, words, cells) -> None:
        rows = [r for r in block if not re.fullmatch(r"\s*\|?[\s:|-]*-[\s:|-]*", r)]
        elements.append((page, "table", None, None, index))
        for row_no, row in enumerate(rows):
            fields = row.strip().strip("|").split("|")
            y0 = (row_no + 1) * self.LINE
            for col_no, field in enumerate(fields):
                x0 = col_no * self.COLUMN
                cells.append({"page": page, "table_index": index, "row_no": row_no, "col_no": col_no,
                              "x0": x0, "y0": y0, "x1": x0 + self.COLUMN, "y1": y0 + self.LINE})
                x = x0 + 2.0
                for token in field.split():
                    w = 6.0 * len(token)
                    words.append({"page": page, "word_id": len(words), "text": token,
                                  "x0": x, "y0": y0 + 2.0, "x1": x + w, "y1": y0 + self.LINE - 2.0})
                    x += w + 4.0


def _runner(factory: ConverterFactory):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        converter = factory()
        for pdf in batches:
            out = []
            for path, name, content in zip(pdf["path"], pdf["name"], pdf["content"]):
                start = time.perf_counter()
                try:
                    doc = converter.convert(name, bytes(content) if content is not None else b"")
                    out.append((path, name, doc["pages"], time.perf_counter() - start, None,
                                doc["elements"], doc["words"], doc["cells"]))
                except Exception as exc:
                    out.append((path, name, None, time.perf_counter() - start, f"{exc}", None, None, None))
            yield pd.DataFrame(out, columns=["path", "document", "num_pages", "conversion_secs", "error",
                                             "elements", "words", "cells"])
    return run


def convert_documents(files: DataFrame, factory: ConverterFactory = TextConverter) -> DataFrame:
    """Convert every file of `files` (path, name, content) in parallel; one row per file."""
    session.ship_library(files.sparkSession)
    return files.select("path", "name", "content").mapInPandas(_runner(factory), CONVERTED_DDL)


def explode_elements(converted: DataFrame) -> DataFrame:
    return converted.select("path", F.inline("elements"))


def explode_words(converted: DataFrame) -> DataFrame:
    return converted.select("path", F.inline("words"))


def explode_cells(converted: DataFrame) -> DataFrame:
    return converted.select("path", F.inline("cells"))


def listing(converted: DataFrame) -> DataFrame:
    """The per-file listing in the shape of the file table (path, document, num_pages,
    conversion_secs, error)."""
    return converted.select("path", "document", "num_pages", "conversion_secs", "error")
