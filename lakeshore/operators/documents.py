"""Document conversion results as relational jobs.

A converter turns each file into ordered elements (titles, headers, paragraphs, list items,
captions, tables, page furniture), the words it read on table pages with their boxes, and the
detected table cells with theirs. Everything after conversion is done here with joins and
ordered aggregations, keyed by file path:

* words are assigned to table cells by box overlap (a grid join within each page, so words and
  cells are only compared when their boxes share a grid square);
* cell texts are assembled into Markdown grids, and grids into one labelled string per file;
* elements are rendered to one Markdown text per file in reading order;
* per-file results join the listing, and quality counts watch the table detection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Side of the square grid used to pair words with cells inside a page (page points).
PAGE_GRID = 64.0

CELL_KEY = ["path", "table_index", "row_no", "col_no"]


def converted_files(files: DataFrame) -> DataFrame:
    """Listed files whose conversion succeeded (no error)."""
    return files.filter(F.col("error").isNull())


def join_large(left: DataFrame, right: DataFrame, on: list[str] | str, how: str = "inner") -> DataFrame:
    """Join by shuffling both sides. Files of words and cells are often a hundredth of their rows in memory;
    going by file size, Spark would collect large tables and send them whole to every executor."""
    return left.join(right.hint("merge"), on, how)


def _grid_cells(x0: Column, y0: Column, x1: Column, y1: Column, size: float) -> Column:
    return F.flatten(F.transform(
        F.sequence(F.floor(x0 / size), F.floor(x1 / size)),
        lambda gx: F.transform(F.sequence(F.floor(y0 / size), F.floor(y1 / size)),
                               lambda gy: F.struct(gx.alias("gx"), gy.alias("gy")))))


def word_cell_overlaps(words: DataFrame, cells: DataFrame, grid: float = PAGE_GRID) -> DataFrame:
    """Every (word, cell) pair of the same path and page whose boxes overlap with positive
    area, with that area. Each pair appears once: it is kept only in the grid square holding
    the lower-left corner of the boxes' intersection."""
    w = (words.select("path", "page", "word_id", "text",
                      F.col("x0").alias("wx0"), F.col("y0").alias("wy0"),
                      F.col("x1").alias("wx1"), F.col("y1").alias("wy1"))
         .withColumn("_g", F.explode(_grid_cells(F.col("wx0"), F.col("wy0"), F.col("wx1"), F.col("wy1"), grid)))
         .select("*", F.col("_g.gx").alias("gx"), F.col("_g.gy").alias("gy")).drop("_g"))
    c = (cells.select("path", "page", "table_index", "row_no", "col_no", "x0", "y0", "x1", "y1")
         .withColumn("_g", F.explode(_grid_cells(F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1"), grid)))
         .select("*", F.col("_g.gx").alias("gx"), F.col("_g.gy").alias("gy")).drop("_g"))
    ix0, iy0 = F.greatest("wx0", "x0"), F.greatest("wy0", "y0")
    ix1, iy1 = F.least("wx1", "x1"), F.least("wy1", "y1")
    return (join_large(w, c, ["path", "page", "gx", "gy"])
            .filter((ix1 > ix0) & (iy1 > iy0))
            .filter((F.floor(ix0 / grid) == F.col("gx")) & (F.floor(iy0 / grid) == F.col("gy")))
            .select("path", "page", "word_id", "text", "table_index", "row_no", "col_no",
                    ((ix1 - ix0) * (iy1 - iy0)).alias("area")))


def assign_words(words: DataFrame, cells: DataFrame, grid: float = PAGE_GRID) -> DataFrame:
    """Each overlapping word with the one cell it overlaps most (ties to the smallest
    (table_index, row_no, col_no)). Words overlapping no cell are absent."""
    pairs = word_cell_overlaps(words, cells, grid)
    rank = F.struct(F.col("area"), -F.col("table_index"), -F.col("row_no"), -F.col("col_no"))
    best = F.max_by(F.struct("table_index", "row_no", "col_no"), rank)
    return (pairs.groupBy("path", "page", "word_id")
            .agg(F.first("text").alias("text"), best.alias("cell"))
            .select("path", "page", "word_id", "text", "cell.*"))


def cell_texts(cells: DataFrame, words: DataFrame, grid: float = PAGE_GRID) -> DataFrame:
    """One row per detected cell with its words' text in reading order (one space between),
    '' for an empty cell, and the number of words."""
    per_cell = (assign_words(words, cells, grid).groupBy(*CELL_KEY)
                .agg(F.array_sort(F.collect_list(F.struct("word_id", "text"))).alias("_w")))
    return (join_large(cells.select("path", "page", *CELL_KEY[1:]), per_cell, CELL_KEY, "left")
            .select("path", "page", "table_index", "row_no", "col_no",
                    F.coalesce(F.array_join(F.transform("_w", lambda x: x["text"]), " "), F.lit("")).alias("text"),
                    F.coalesce(F.size("_w"), F.lit(0)).cast("int").alias("n_words")))


def table_grids(texts: DataFrame) -> DataFrame:
    """One Markdown grid per (path, table_index): a line per row in row order, cells in column
    order as '| a | b |', '|' inside a cell escaped as '\\|', and a '|---|...' line after the
    header row (one '---|' per column)."""
    rows = (texts.groupBy("path", "table_index", "row_no")
            .agg(F.array_sort(F.collect_list(F.struct("col_no", F.replace(F.col("text"), F.lit("|"),
                                                                          F.lit("\\|")).alias("t")))).alias("_c"))
            .select("path", "table_index", "row_no",
                    F.concat(F.lit("| "), F.array_join(F.transform("_c", lambda c: c["t"]), " | "),
                             F.lit(" |")).alias("line"),
                    F.transform("_c", lambda c: c["col_no"]).alias("_cols")))
    tables = (rows.groupBy("path", "table_index")
              .agg(F.array_sort(F.collect_list(F.struct("row_no", "line"))).alias("_r"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("_cols")))).alias("n_cols")))
    lines = F.transform("_r", lambda r: r["line"])
    sep = F.concat(F.lit("|"), F.repeat(F.lit("---|"), F.col("n_cols")))
    body = F.concat(F.slice(lines, 1, 1), F.array(sep), F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1))))
    return tables.select("path", "table_index", F.array_join(body, "\n").alias("grid"))


def tables_markdown(files: DataFrame, cells: DataFrame, words: DataFrame,
                    grid: float = PAGE_GRID) -> DataFrame:
    """One row per converted file: every table as 'Table {i}:' and its grid, in numeric table
    order, joined by line feeds; '' and 0 for a file without tables."""
    grids = table_grids(cell_texts(cells, words, grid))
    per_file = (grids.groupBy("path")
                .agg(F.array_sort(F.collect_list(F.struct("table_index", "grid"))).alias("_t")))
    text = F.array_join(F.transform("_t", lambda t: F.concat(F.lit("Table "), t["table_index"].cast("string"),
                                                           F.lit(":\n"), t["grid"])), "\n")
    return (join_large(converted_files(files).select("path", "document"), per_file, "path", "left")
            .select("path", "document", F.coalesce(F.size("_t"), F.lit(0)).cast("int").alias("n_tables"),
                    F.coalesce(text, F.lit("")).alias("tables_markdown")))


def _render_element(grid: Column) -> Column:
    kind, text = F.col("kind"), F.col("text")
    level = F.coalesce(F.col("level"), F.lit(1))
    return (F.when(kind == "title", F.concat(F.lit("# "), text))
            .when(kind == "section_header", F.concat(F.repeat(F.lit("#"), level + 1), F.lit(" "), text))
            .when(kind == "list_item", F.concat(F.lit("- "), text))
            .when(kind.isin("paragraph", "caption"), text)
            .when(kind == "table", grid))


def markdown(files: DataFrame, elements: DataFrame, cells: DataFrame, words: DataFrame,
             grid: float = PAGE_GRID) -> DataFrame:
    """One Markdown text per converted file that has elements, in reading order. Titles and
    section headers become headings, list items bullets, paragraphs and captions stay as they
    are, tables become their grids at their place; page headers and footers are left out.
    Blocks are separated by a blank line."""
    grids = table_grids(cell_texts(cells, words, grid))
    el = join_large(join_large(elements, converted_files(files).select("path"), "path", "left_semi"), grids, ["path", "table_index"], "left")
    block = _render_element(F.col("grid"))
    return (el.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n_elements"),
                 F.array_sort(F.collect_list(F.when(block.isNotNull(), F.struct("position", block.alias("b")))))
                 .alias("_b"))
            .select("path", "n_elements", F.array_join(F.transform("_b", lambda b: b["b"]), "\n\n").alias("markdown")))


def conversion_results(files: DataFrame, markdown_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """One row per listed file: name, pages, Markdown and tables Markdown (NULL for failed
    files), conversion seconds and error."""
    texts = join_large(files, markdown_df.select("path", "markdown"), "path", "left")
    return (join_large(texts, tables_df.select("path", "tables_markdown"), "path", "left")
            .select("path", "document", "num_pages",
                    F.when(F.col("error").isNull(), F.col("markdown")).alias("full_markdown"),
                    F.when(F.col("error").isNull(), F.col("tables_markdown")).alias("tables_markdown"),
                    F.col("conversion_secs").alias("total_conversion_time_secs"), "error"))


def table_inventory(files: DataFrame, cells: DataFrame, words: DataFrame,
                    grid: float = PAGE_GRID) -> DataFrame:
    """Per converted file: tables, cells, cells with no word, and words overlapping no cell."""
    texts = cell_texts(cells, words, grid)
    per_cells = texts.groupBy("path").agg(
        F.count_distinct("table_index").alias("n_tables"), F.count(F.lit(1)).alias("n_cells"),
        F.count_if(F.col("n_words") == 0).alias("empty_cells"))
    matched = word_cell_overlaps(words, cells, grid).select("path", "page", "word_id").distinct()
    stray = (join_large(words, matched, ["path", "page", "word_id"], "left_anti")
             .groupBy("path").agg(F.count(F.lit(1)).alias("stray_words")))
    zero = F.lit(0).cast("bigint")
    return (join_large(join_large(converted_files(files).select("path"), per_cells, "path", "left"), stray, "path", "left")
            .select("path", *[F.coalesce(c, zero).alias(c) for c in
                              ("n_tables", "n_cells", "empty_cells", "stray_words")]))


def duplicate_names(files: DataFrame) -> DataFrame:
    """File names held by two or more listed paths, with the paths in code-point order."""
    return (files.groupBy("document")
            .agg(F.count(F.lit(1)).alias("n_paths"), F.array_sort(F.collect_list("path")).alias("paths"))
            .filter(F.col("n_paths") >= 2))
