"""Tables found from the white space between words on a page, by recursive cuts.

A page is cut along wide empty strips into blocks, each block along narrower ones into rows, and each row
from left to right into cells. A block with several rows is a table. Edges of its cells that lie close together
on the page form its columns. Every cut looks at one page only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators.documents import assign_words, join_large

BLOCK_GAP, ROW_GAP, CELL_GAP, COLUMN_GAP = 12, 3, 5, 5
PAGE = ["path", "page"]


def _gap(within: list[str], start: str, end: str) -> Column:
    """Empty space between a word and all those before it; null for the first."""
    return F.col(start) - F.max(end).over(Window.partitionBy(*within).orderBy(start, "word_id").rowsBetween(Window.unboundedPreceding, -1))


def _number(within: list[str], order: list[str], starts_new: Column) -> Column:
    """Counts from 0 how often something new has started."""
    return F.sum(starts_new.cast("int")).over(Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))


def tables_from_words(words: DataFrame) -> DataFrame:
    """Cells of the tables on each page: `path`, `page`, `first_word`, `table_no`, `row_no`, `col_no`, `text` and
    the cell's `words` (ids in rising order). Words without area don't count."""
    rows = words.where("x1 > x0 AND y1 > y0").withColumn("gap", _gap(PAGE, "y0", "y1"))
    down = ["y0", "word_id"]
    rows = rows.withColumns({"block": _number(PAGE, down, F.coalesce(F.col("gap") >= BLOCK_GAP, F.lit(False))),
                             "line": _number(PAGE, down, F.coalesce(F.col("gap") >= ROW_GAP, F.lit(False)))})
    rows = rows.withColumn("gap", _gap([*PAGE, "line"], "x0", "x1"))
    rows = rows.withColumn("cell", _number([*PAGE, "line"], ["x0", "word_id"], F.coalesce(F.col("gap") >= CELL_GAP, F.lit(False))))
    cells = rows.groupBy(*PAGE, "block", "line", "cell").agg(
        F.min("x0").alias("left"), F.array_sort(F.collect_list(F.struct("word_id", "text"))).alias("found"))
    block = Window.partitionBy(*PAGE, "block")
    cells = cells.withColumns({"top": F.min("line").over(block), "bottom": F.max("line").over(block)}).where("bottom > top")
    before = F.lag("left").over(block.orderBy("left", "line", "cell"))
    cells = cells.withColumn("new", F.coalesce(F.col("left") - before > COLUMN_GAP, F.lit(False)))
    return cells.select(
        *PAGE, F.col("found")[0]["word_id"].alias("first_word"),
        (F.dense_rank().over(Window.partitionBy(*PAGE).orderBy("block")) - 1).alias("table_no"), (F.col("line") - F.col("top")).cast("int").alias("row_no"),
        _number([*PAGE, "block"], ["left", "line", "cell"], F.col("new")).cast("int").alias("col_no"),
        F.array_join(F.col("found.text"), " ").alias("text"), F.col("found.word_id").alias("words"))


def compare_with_cells(found: DataFrame, words: DataFrame, cells: DataFrame) -> DataFrame:
    """Add `agrees`: whether one of the detected `cells` holds exactly the same words."""
    detected = (assign_words(words, cells).groupBy(*PAGE, "table_index", "row_no", "col_no")
                .agg(F.array_sort(F.collect_list("word_id")).alias("words")).select(*PAGE, "words").distinct().withColumn("agrees", F.lit(True)))
    return join_large(found, detected, [*PAGE, "words"], "left").withColumn("agrees", F.coalesce("agrees", F.lit(False)))
