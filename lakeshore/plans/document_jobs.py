"""Document jobs over the conversion outputs (`doc_files`, `doc_elements`, `doc_cells`,
`doc_words`) and the raw replies of the financial extraction model (`extraction_replies`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators import documents as docs
from lakeshore.operators import inference as inf
from lakeshore.operators import key_sentences, page_tables
from lakeshore.sources.tables import read_table

RESULTS_TABLE = "doc_conversion_results"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def duplicate_document_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names listed under more than one path."""
    return docs.duplicate_names(_t(spark, data_dir, "doc_files"))


DUPLICATE_DOCUMENT_NAMES_SQL = """
SELECT document, count(*) AS n_paths, list_sort(list(path)) AS paths
FROM doc_files GROUP BY document HAVING count(*) >= 2
"""


def doc_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detected table cell with the text of the words assigned to it."""
    return docs.cell_texts(_t(spark, data_dir, "doc_cells"), _t(spark, data_dir, "doc_words"))


# Brute force: every word against every cell of its page, best overlap per word.
_ASSIGNED_SQL = """
WITH pairs AS (
  SELECT w.path, w.page, w.word_id, w.text, c.table_index, c.row_no, c.col_no,
         (least(w.x1, c.x1) - greatest(w.x0, c.x0)) * (least(w.y1, c.y1) - greatest(w.y0, c.y0)) AS area
  FROM doc_words w JOIN doc_cells c ON c.path = w.path AND c.page = w.page
  WHERE least(w.x1, c.x1) > greatest(w.x0, c.x0) AND least(w.y1, c.y1) > greatest(w.y0, c.y0)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path, page, word_id
                               ORDER BY area DESC, table_index, row_no, col_no) AS rn FROM pairs)
SELECT * FROM ranked WHERE rn = 1
"""

DOC_TABLE_CELLS_SQL = f"""
WITH a AS ({_ASSIGNED_SQL})
SELECT c.path, c.page, c.table_index, c.row_no, c.col_no,
       coalesce(string_agg(a.text, ' ' ORDER BY a.word_id), '') AS text,
       CAST(count(a.word_id) AS INTEGER) AS n_words
FROM doc_cells c LEFT JOIN a ON a.path = c.path AND a.table_index = c.table_index
                           AND a.row_no = c.row_no AND a.col_no = c.col_no
GROUP BY c.path, c.page, c.table_index, c.row_no, c.col_no
"""


def doc_tables_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each converted file's tables as labelled Markdown grids in table order."""
    return docs.tables_markdown(_t(spark, data_dir, "doc_files"), _t(spark, data_dir, "doc_cells"),
                                _t(spark, data_dir, "doc_words"))


DOC_TABLES_MARKDOWN_SQL = f"""
WITH cells AS ({DOC_TABLE_CELLS_SQL}),
rows AS (
  SELECT path, table_index, row_no,
         '| ' || string_agg(replace(text, '|', '\\|'), ' | ' ORDER BY col_no) || ' |' AS line
  FROM cells GROUP BY path, table_index, row_no),
ncols AS (SELECT path, table_index, count(DISTINCT col_no) AS n FROM cells GROUP BY path, table_index),
grids AS (
  SELECT r.path, r.table_index,
         'Table ' || r.table_index || ':' || chr(10) ||
         string_agg(CASE WHEN r.row_no = (SELECT min(row_no) FROM rows r2
                                          WHERE r2.path = r.path AND r2.table_index = r.table_index)
                         THEN r.line || chr(10) || '|' || repeat('---|', n.n) ELSE r.line END,
                    chr(10) ORDER BY r.row_no) AS grid
  FROM rows r JOIN ncols n ON n.path = r.path AND n.table_index = r.table_index
  GROUP BY r.path, r.table_index)
SELECT f.path, f.document, CAST(count(g.table_index) AS INTEGER) AS n_tables,
       coalesce(string_agg(g.grid, chr(10) ORDER BY g.table_index), '') AS tables_markdown
FROM doc_files f LEFT JOIN grids g ON g.path = f.path
WHERE f.error IS NULL
GROUP BY f.path, f.document
"""


def doc_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each converted file's elements rendered as one Markdown text in reading order."""
    return docs.markdown(_t(spark, data_dir, "doc_files"), _t(spark, data_dir, "doc_elements"),
                         _t(spark, data_dir, "doc_cells"), _t(spark, data_dir, "doc_words"))


def conversion_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result rows (one per listed file) as a plan, without writing the table."""
    files, elements, cells, words = (_t(spark, data_dir, n) for n in ("doc_files", "doc_elements", "doc_cells",
                                                                      "doc_words"))
    return docs.conversion_results(files, docs.markdown(files, elements, cells, words),
                                   docs.tables_markdown(files, cells, words))


def conversion_results(spark: SparkSession, data_dir: str, table: str = RESULTS_TABLE, batches: int = 2) -> DataFrame:
    """Write the result table: one row per listed file with name, pages, Markdown, tables
    Markdown, seconds and error. Earlier contents are replaced once all files are done.

    Files are converted in batches, whose rows are kept in a table beside it until then. A run after a stop
    finds them there and takes only the files without a row, and those that have changed since. More `batches`
    lose less work at a stop, but each costs some seconds."""
    done, version = f"{table}_under_way", ["path", "length", "modified_at"]
    for batch in range(batches):
        files, elements, cells, words = (
            _t(spark, data_dir, name).where(F.pmod(F.xxhash64("path"), F.lit(batches)) == batch)
            for name in ("doc_files", "doc_elements", "doc_cells", "doc_words"))
        if session.table_exists(spark, done):
            files = docs.join_large(files, spark.table(session.qualified(done)).select(version), version, "left_anti")
            todo = files.select("path")
            if todo.isEmpty():
                continue
            elements, cells, words = (docs.join_large(df, todo, "path", "left_semi") for df in (elements, cells, words))
        rows = docs.conversion_results(files, docs.markdown(files, elements, cells, words), docs.tables_markdown(files, cells, words))
        session.append_table(docs.join_large(rows, files.select(version), "path"), done)
    current = docs.join_large(spark.table(session.qualified(done)), _t(spark, data_dir, "doc_files").select(version), version, "left_semi")
    session.overwrite_table(current.drop("length", "modified_at"), table)
    session.drop_table(spark, done)
    return spark.table(session.qualified(table))


def doc_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per converted file: tables, cells, empty cells and stray words."""
    return docs.table_inventory(_t(spark, data_dir, "doc_files"), _t(spark, data_dir, "doc_cells"),
                                _t(spark, data_dir, "doc_words"))


DOC_TABLE_INVENTORY_SQL = f"""
WITH cells AS ({DOC_TABLE_CELLS_SQL}),
pc AS (SELECT path, count(DISTINCT table_index) AS n_tables, count(*) AS n_cells,
              count(*) FILTER (WHERE n_words = 0) AS empty_cells FROM cells GROUP BY path),
matched AS (SELECT DISTINCT path, page, word_id FROM ({_ASSIGNED_SQL})),
st AS (SELECT w.path, count(*) AS stray_words FROM doc_words w
       WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.path = w.path AND m.page = w.page
                         AND m.word_id = w.word_id) GROUP BY w.path)
SELECT f.path, coalesce(pc.n_tables, 0) AS n_tables, coalesce(pc.n_cells, 0) AS n_cells,
       coalesce(pc.empty_cells, 0) AS empty_cells, coalesce(st.stray_words, 0) AS stray_words
FROM doc_files f LEFT JOIN pc ON pc.path = f.path LEFT JOIN st ON st.path = f.path
WHERE f.error IS NULL
"""


def summary_prompt_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summarisation prompt of every listed file (NULL for failed files)."""
    results = conversion_rows(spark, data_dir)
    return results.select("path", "document", inf.summary_prompt(F.col("full_markdown")).alias("prompt"))


def financial_prompt_render(spark: SparkSession, data_dir: str,
                            instruction: str = inf.FINANCIAL_INSTRUCTION) -> DataFrame:
    """The financial extraction prompt of every listed file (NULL for failed files)."""
    results = conversion_rows(spark, data_dir)
    return results.select("path", "document",
                          inf.financial_prompt(F.col("tables_markdown"), instruction).alias("prompt"))


FINANCIAL_PROMPT_RENDER_SQL = f"""
WITH t AS ({DOC_TABLES_MARKDOWN_SQL})
SELECT f.path, f.document,
       CASE WHEN f.error IS NULL THEN '{inf.FINANCIAL_INSTRUCTION.replace("'", "''")}' || t.tables_markdown END AS prompt
FROM doc_files f LEFT JOIN t ON t.path = f.path
"""


def financial_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw extraction reply parsed into typed totals and per-table summaries."""
    return inf.parsed_replies(_t(spark, data_dir, "extraction_replies"))


def financial_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per summarised table of each file's current reply."""
    current = inf.current_replies(_t(spark, data_dir, "extraction_replies"))
    return inf.table_rows(inf.parsed_replies(current))


def financial_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated totals against per-table sums for each file's current readable reply."""
    current = inf.current_replies(_t(spark, data_dir, "extraction_replies"))
    return inf.totals_check(inf.parsed_replies(current))


def financial_report_by_month(spark: SparkSession, data_dir: str, table: str = "financial_report") -> DataFrame:
    """Write the report of extracted expenditures and profits per statement month, replacing the last one."""
    report = inf.monthly_report(_t(spark, data_dir, "doc_files"), financial_table_rows(spark, data_dir))
    return spark.table(session.overwrite_table(report, table))


def extraction_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables that the extraction replies skip, invent or repeat."""
    return inf.table_coverage(_t(spark, data_dir, "doc_cells"), financial_table_rows(spark, data_dir))


def tables_from_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the tables that the white space between words shows, and whether cell detection agrees."""
    words = _t(spark, data_dir, "doc_words")
    found = page_tables.compare_with_cells(page_tables.tables_from_words(words), words, _t(spark, data_dir, "doc_cells"))
    return found.select("path", "page", "first_word", "table_no", "row_no", "col_no", "text", "agrees")


TABLES_FROM_WORDS_SQL = f"""
WITH w AS (SELECT * FROM doc_words WHERE x1 > x0 AND y1 > y0),
gaps AS (SELECT *, coalesce(y0 - max(y1) OVER (PARTITION BY path, page ORDER BY y0, word_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS gap FROM w),
lines AS (SELECT *, sum(CASE WHEN gap >= 12 THEN 1 ELSE 0 END) OVER d AS block, sum(CASE WHEN gap >= 3 THEN 1 ELSE 0 END) OVER d AS line
          FROM gaps WINDOW d AS (PARTITION BY path, page ORDER BY y0, word_id ROWS UNBOUNDED PRECEDING)),
spaces AS (SELECT *, coalesce(x0 - max(x1) OVER (PARTITION BY path, page, line ORDER BY x0, word_id
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS space FROM lines),
parts AS (SELECT *, sum(CASE WHEN space >= 5 THEN 1 ELSE 0 END) OVER (PARTITION BY path, page, line ORDER BY x0, word_id
                                                                       ROWS UNBOUNDED PRECEDING) AS part FROM spaces),
cells AS (SELECT path, page, block, line, part, min(x0) AS edge, list(word_id ORDER BY word_id) AS words,
                 string_agg(text, ' ' ORDER BY word_id) AS text FROM parts GROUP BY ALL),
tables AS (SELECT path, page, block, min(line) AS top, row_number() OVER (PARTITION BY path, page ORDER BY block) - 1 AS table_no
           FROM cells GROUP BY path, page, block HAVING count(DISTINCT line) > 1),
edges AS (SELECT c.*, t.top, t.table_no, coalesce(edge - lag(edge) OVER (PARTITION BY path, page, block ORDER BY edge) > 5, false) AS new
          FROM cells c JOIN tables t USING (path, page, block)),
detected AS (SELECT path, page, list(word_id ORDER BY word_id) AS words FROM ({_ASSIGNED_SQL}) GROUP BY path, page, table_index, row_no, col_no)
SELECT path, page, words[1] AS first_word, table_no, line - top AS row_no,
       sum(new::INT) OVER (PARTITION BY path, page, block ORDER BY edge) AS col_no, text,
       EXISTS (SELECT 1 FROM detected d WHERE d.path = e.path AND d.page = e.page AND d.words = e.words) AS agrees
FROM edges e
"""


def document_key_sentences(spark: SparkSession, data_dir: str, table: str = "doc_key_sentences", summary_table: str = "doc_key_summaries") -> DataFrame:
    """Score every sentence of the converted files by how central it is, and write a summary per file from the
    five best. The sentences and the summaries are each kept in a table."""
    scored = key_sentences.key_sentences(key_sentences.split_sentences(_t(spark, data_dir, "doc_elements")))
    found = spark.table(session.overwrite_table(scored, table))
    session.overwrite_table(key_sentences.summaries(found), summary_table)
    return found
