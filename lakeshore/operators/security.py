"""Group-based row security.

A principal belongs to groups (`group_members`); a policy (`row_grants`) lets a group see the
rows whose key column equals a granted value. A row is visible when any of the principal's
groups grants its key, so groups combine by OR; a NULL key or an ungranted value is never
visible, and there is no administrator bypass. Names match exactly: case and white space matter.

Two ways to apply a policy are offered:

* `visible_rows` resolves the principal's granted values and filters the table with them;
  few values become a literal `IN` list that reaches the Parquet scan, many become a semi join.
* A stored policy predicate (`define_policy_function`) bound to a table column
  (`set_row_filter`), applied on every `read_secured` call. The binding lives in its own
  append-only log table, so overwriting the secured table keeps it, and replacing it is a
  single append: there is no moment in which a read is served unfiltered.

This is a convenience for well-behaved readers, not a security boundary: anyone who can read
the table's files directly bypasses it.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore import session
from lakeshore.functions.text import sql_literal, strip_ws

# Up to this many granted values are applied as a literal IN list (pushed to the scan).
LITERAL_CODES_LIMIT = 1000

BINDINGS_TABLE = "row_filter_bindings"


def principal_groups(members: DataFrame, principal: str) -> DataFrame:
    """Distinct groups of one principal (exact match on the principal's name)."""
    return (members.filter(F.col("principal") == F.lit(principal))
            .select("group_name").distinct())


def membership_flags(grants: DataFrame, members: DataFrame, principal: str) -> DataFrame:
    """One row per policy group: is `principal` a member of it? Never NULL."""
    mine = principal_groups(members, principal).withColumn("is_member", F.lit(True))
    return (grants.select("group_name").distinct()
            .join(mine, "group_name", "left")
            .select("group_name", F.coalesce("is_member", F.lit(False)).alias("is_member")))


def granted_codes(grants: DataFrame, groups: DataFrame, column: str = "uf") -> DataFrame:
    """Distinct non-null values granted to any of `groups`."""
    return (grants.filter(F.col(column).isNotNull())
            .join(groups, "group_name", "left_semi")
            .select(column).distinct())


def visible_rows(df: DataFrame, grants: DataFrame, members: DataFrame, principal: str,
                 column: str = "uf", literal_limit: int = LITERAL_CODES_LIMIT) -> DataFrame:
    """Rows of `df` whose `column` is granted to some group of `principal`, each row once.

    The set of granted values is bounded by the policy, not by the data; when it is small it
    becomes a literal IN filter that Parquet can push down and Catalyst can fold, otherwise a
    left semi join keeps each row once however many groups grant it."""
    codes = granted_codes(grants, principal_groups(members, principal), column)
    found = [r[0] for r in codes.limit(literal_limit + 1).collect()]
    if len(found) <= literal_limit:
        return df.filter(F.col(column).isin(found))
    return df.join(codes, column, "left_semi")


def visible_totals_by_code(visible: DataFrame, column: str = "uf") -> DataFrame:
    """Row count and summed amount per key value of already-filtered rows."""
    return visible.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"),
                                       F.sum("amount").alias("amount_cents"))


def principal_visibility(df: DataFrame, grants: DataFrame, members: DataFrame,
                         column: str = "uf") -> DataFrame:
    """For every principal: policy groups held, rows visible and their summed amount.

    The data side is aggregated per key value first (partial aggregation, so a hot key costs
    nothing extra), and only those per-value totals meet the principal-to-value pairs."""
    pg = members.select("principal", "group_name").distinct()
    n_groups = (pg.join(grants.select("group_name").distinct(), "group_name", "left_semi")
                .groupBy("principal").agg(F.count(F.lit(1)).alias("n_groups")))
    pairs = (pg.join(grants.filter(F.col(column).isNotNull()).select("group_name", column).distinct(),
                     "group_name")
             .select("principal", column).distinct())
    per_code = (df.filter(F.col(column).isNotNull()).groupBy(column)
                .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    seen = (pairs.join(per_code, column)
            .groupBy("principal").agg(F.sum("n").alias("row_count"), F.sum("s").alias("amount_cents")))
    return (members.select("principal").distinct()
            .join(n_groups, "principal", "left")
            .join(seen, "principal", "left")
            .select("principal",
                    F.coalesce("n_groups", F.lit(0).cast("bigint")).alias("n_groups"),
                    F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
                    F.col("amount_cents").cast("bigint").alias("amount_cents")))


def grant_matrix(grants: DataFrame, members: DataFrame, column: str = "uf") -> DataFrame:
    """Each principal's effective values and the number of its groups granting each."""
    pg = members.select("principal", "group_name").distinct()
    gv = grants.filter(F.col(column).isNotNull()).select("group_name", column).distinct()
    return (pg.join(gv, "group_name")
            .groupBy("principal", column).agg(F.count(F.lit(1)).alias("via_groups")))


def ungranted_rows(df: DataFrame, grants: DataFrame, column: str = "uf") -> DataFrame:
    """Rows no group can ever see: NULL key, or a key no grant names exactly."""
    codes = grants.filter(F.col(column).isNotNull()).select(column).distinct()
    return (df.join(codes, column, "left_anti")
            .withColumn("reason", F.when(F.col(column).isNull(), "null_uf").otherwise("ungranted_uf")))


def membership_anomalies(grants: DataFrame, members: DataFrame) -> DataFrame:
    """Memberships of groups the policy does not name, with the policy group they likely meant
    (equal after trimming and upper-casing; the smallest such name)."""
    pg = members.select("principal", "group_name").distinct()
    policy = grants.select("group_name").distinct()
    guess = (policy.groupBy(F.upper(strip_ws(F.col("group_name"))).alias("_k"))
             .agg(F.min("group_name").alias("likely_group")))
    return (pg.join(policy, "group_name", "left_anti")
            .withColumn("_k", F.upper(strip_ws(F.col("group_name"))))
            .join(guess, "_k", "left")
            .select("principal", "group_name", "likely_group"))


def validate_bookings(df: DataFrame) -> DataFrame:
    """One row per booking id with `reasons` (failed checks in order uf, date, amount) and
    `is_valid`. Rows sharing an id are identical re-deliveries and collapse to one."""
    uf_bad = F.col("uf").isNull() | ~F.col("uf").rlike(r"\A[A-Z]{2}\z")
    date_bad = (F.col("date").isNull() | ~F.col("date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
                | F.try_to_date(F.col("date"), "yyyy-MM-dd").isNull())
    amount_bad = F.col("amount").isNull()
    reasons = F.array_compact(F.array(F.when(uf_bad, F.lit("uf")), F.when(date_bad, F.lit("date")),
                                      F.when(amount_bad, F.lit("amount"))))
    return (df.dropDuplicates(["entry_id"])
            .select("entry_id", "uf", "date", "amount", reasons.alias("reasons"))
            .withColumn("is_valid", F.size("reasons") == 0)
            .select("entry_id", "uf", "date", "amount", "is_valid", "reasons"))


def route_bookings(checked: DataFrame, clean_table: str, quarantine_table: str,
                   checked_table: str = "revenue_checked") -> DataFrame:
    """Write validated bookings once, split by validity, and expose the two halves as the clean
    and quarantine tables (the quarantine keeps the reasons). Returns the written rows."""
    spark = checked.sparkSession
    session.overwrite_table(checked, checked_table, partition_by=["is_valid"])
    base = session.current_location(spark, checked_table)
    for name, flag, cols in ((clean_table, "true", "entry_id, uf, date, amount"),
                             (quarantine_table, "false", "entry_id, uf, date, amount, reasons")):
        part = spark.read.parquet(base).filter(F.col("is_valid") == F.lit(flag == "true"))
        session.drop_table(spark, name)
        spark.catalog.createTable(session.qualified(name), path=f"{base}/is_valid={flag}",
                                  source="parquet", schema=part.select(*cols.split(", ")).schema)
    return (spark.table(session.qualified(checked_table))
            .select("entry_id", "uf", "date", "amount", F.col("is_valid").cast("boolean"), "reasons"))


# ---------------------------------------------------------------- stored policies


def define_policy_function(spark: SparkSession, name: str, grants: DataFrame,
                           column: str = "uf") -> str:
    """Store the policy as a named, replaceable SQL function `name(<column> STRING, groups
    ARRAY<STRING>) -> BOOLEAN`. The caller's groups are an argument, so one function serves
    every principal. The grants lie in the table `<name>_grants`, which the function looks up:
    in a filter Spark makes this a left semi join, so policies may have any size."""
    granted = session.overwrite_table(grants.select("group_name", column).where(f"{column} IS NOT NULL").distinct(), f"{name}_grants")
    fn = session.qualified(name)
    short = fn.split(".")[-1]
    spark.sql(f"CREATE OR REPLACE FUNCTION {fn}({column} STRING, groups ARRAY<STRING>) RETURNS BOOLEAN "
              f"RETURN EXISTS (SELECT 1 FROM {granted} g WHERE g.{column} = {short}.{column} AND array_contains({short}.groups, g.group_name))")
    return fn


_BINDING_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("function_name", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("active", T.BooleanType()),
    T.StructField("version", T.LongType()),
])


def _log_binding(spark: SparkSession, table: str, function: str | None, columns: list[str] | None,
                 active: bool) -> None:
    row = (session.qualified(table), function, columns, active, time.time_ns())
    session.append_table(spark.createDataFrame([row], _BINDING_SCHEMA), BINDINGS_TABLE)


def set_row_filter(spark: SparkSession, table: str, function: str, columns: list[str]) -> None:
    """Bind `function` to `table` on `columns`, replacing any earlier binding in one append."""
    _log_binding(spark, table, session.qualified(function), list(columns), True)
    _publish_filter(spark, table, session.qualified(function), columns)


def drop_row_filter(spark: SparkSession, table: str) -> None:
    """Remove the binding of `table`; dropping a missing binding does nothing."""
    if current_binding(spark, table) is not None:
        columns = current_binding(spark, table)[1]
        _log_binding(spark, table, None, None, False)
        _publish_filter(spark, table, None, columns)


def _filter_name(table: str) -> str:
    return f"{session.qualified(table)}_row_filter"


def _publish_filter(spark: SparkSession, table: str, function: str | None, columns: list[str]) -> None:
    """Let the views of `table` apply `function` from now on; without one they show all rows.

    If the function doesn't exist, views have none to apply and fail."""
    spark.sql(f"DROP FUNCTION IF EXISTS {_filter_name(table)}")
    if function is None or spark.catalog.functionExists(function):
        arguments = ", ".join(f"`{c}`" for c in columns)
        typed = ", ".join(f"`{c}` STRING" for c in columns)
        spark.sql(f"CREATE FUNCTION {_filter_name(table)}({typed}, groups ARRAY<STRING>) RETURNS BOOLEAN "
                  f"RETURN {f'{function}({arguments}, groups)' if function else 'true'}")


def create_secured_view(spark: SparkSession, view: str, table: str, members: str, principal: str) -> DataFrame:
    """A view of this session that shows `principal` the rows of `table` which the bound policy allows.

    `members` is a stored table of memberships. The view is kept as SQL text, so every SELECT on it looks up
    the table, the policy and the memberships anew. A SELECT fails if the bound function, or the column that it
    reads, is missing."""
    binding = current_binding(spark, table)
    if binding is None:
        raise RuntimeError(f"{table} has no row filter to make a view with")
    columns = ", ".join(f"`{c}`" for c in binding[1])
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM {session.qualified(table)}
        WHERE {_filter_name(table)}({columns}, (
            SELECT collect_set(group_name) FROM {session.qualified(members)} WHERE principal = {sql_literal(principal)}))""")
    return spark.table(view)


def current_binding(spark: SparkSession, table: str):
    """The table's binding in force as (function, columns), or None."""
    if not session.table_exists(spark, BINDINGS_TABLE):
        return None
    spark.sql(f"REFRESH TABLE {session.qualified(BINDINGS_TABLE)}")
    latest = (spark.table(session.qualified(BINDINGS_TABLE))
              .filter(F.col("table_name") == session.qualified(table))
              .orderBy(F.col("version").desc()).limit(1).collect())
    if not latest or not latest[0]["active"]:
        return None
    return latest[0]["function_name"], list(latest[0]["columns"])


def read_secured(spark: SparkSession, table: str, members: DataFrame, principal: str) -> DataFrame:
    """Read `table` as `principal`: the bound predicate is applied with the principal's groups.

    With no binding in force every row is returned. A missing binding log, or a binding whose function
    or columns are missing, raises instead of reading unfiltered."""
    if not session.table_exists(spark, BINDINGS_TABLE):
        raise RuntimeError(f"the log of row filters is missing, so {table} can't be read securely")
    spark.sql(f"REFRESH TABLE {session.qualified(table)}")
    df = spark.table(session.qualified(table))
    binding = current_binding(spark, table)
    if binding is None:
        return df
    function, columns = binding
    if not spark.catalog.functionExists(function):
        raise RuntimeError(f"row filter function {function} of {table} is missing")
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise RuntimeError(f"row filter columns {missing} of {table} are missing")
    groups = [r[0] for r in principal_groups(members, principal).collect()]
    groups_sql = "CAST(array(" + ", ".join(sql_literal(g) for g in sorted(groups)) + ") AS ARRAY<STRING>)"
    cols_sql = ", ".join(f"`{c}`" for c in columns)
    if len(columns) == 1 and session.table_exists(spark, f"{function}_grants"):
        # says the same as the function, in a form that can reach the scan
        df = visible_rows(df, spark.table(f"{function}_grants"), members, principal, columns[0])
    return df.filter(F.expr(f"{function}({cols_sql}, {groups_sql})"))
