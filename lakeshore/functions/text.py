"""Small Column helpers shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(col: Column) -> Column:
    """Trim leading and trailing white space of any kind (not only ASCII spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def sql_literal(value: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
