"""Row-security jobs over revenue bookings, a grant policy and group memberships.

Each job takes the folder of raw tables and returns a DataFrame. The `*_SQL` constants state
the same results in plain SQL over the raw tables (registered as views under their names) and
are used by the tests as an independent check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators import security as sec
from lakeshore.operators import versions
from lakeshore.sources.tables import read_table

DEFAULT_PRINCIPAL = "analyst.two@corp.example"
REVENUE_TABLE = "revenue"
POLICY_FUNCTION = "uf_access_policy"
REVENUE_COLUMNS = ["entry_id", "uf", "date", "amount", "loaded_at"]


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "revenue_entries"), read_table(spark, data_dir, "row_grants"),
            read_table(spark, data_dir, "group_members"))


def load_revenue_table(spark: SparkSession, data_dir: str, table: str = REVENUE_TABLE) -> DataFrame:
    """Overwrite the managed revenue table (rows and schema) with the delivered bookings,
    values exactly as delivered. Loading the same input twice leaves the same table."""
    bookings = read_table(spark, data_dir, "revenue_entries").select(*REVENUE_COLUMNS)
    name = session.overwrite_table(bookings, table)
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)


LOAD_REVENUE_TABLE_SQL = "SELECT entry_id, uf, date, amount, loaded_at FROM revenue_entries"


def group_membership_flags(spark: SparkSession, data_dir: str,
                           principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    """For each group named in the policy: does `principal` belong to it?"""
    _, grants, members = _inputs(spark, data_dir)
    return sec.membership_flags(grants, members, principal)


GROUP_MEMBERSHIP_FLAGS_SQL = """
SELECT g.group_name,
       EXISTS (SELECT 1 FROM group_members m
               WHERE m.principal = 'analyst.two@corp.example' AND m.group_name = g.group_name) AS is_member
FROM (SELECT DISTINCT group_name FROM row_grants) g
"""


def visible_revenue_rows(spark: SparkSession, data_dir: str,
                         principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    """The bookings `principal` may see under the policy, each visible row once."""
    revenue, grants, members = _inputs(spark, data_dir)
    return sec.visible_rows(revenue.select(*REVENUE_COLUMNS), grants, members, principal)


VISIBLE_REVENUE_ROWS_SQL = """
SELECT e.entry_id, e.uf, e.date, e.amount, e.loaded_at
FROM revenue_entries e
WHERE e.uf IN (SELECT g.uf FROM row_grants g
               WHERE g.group_name IN (SELECT m.group_name FROM group_members m
                                      WHERE m.principal = 'analyst.two@corp.example'))
"""


def visible_revenue_by_uf(spark: SparkSession, data_dir: str,
                          principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    """Visible row count and amount per region code, the row-security summary query."""
    return sec.visible_totals_by_code(visible_revenue_rows(spark, data_dir, principal))


VISIBLE_REVENUE_BY_UF_SQL = f"""
SELECT uf, count(*) AS row_count, CAST(sum(amount) AS BIGINT) AS amount_cents
FROM ({VISIBLE_REVENUE_ROWS_SQL}) v
GROUP BY uf
"""


def principal_visibility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every principal: policy groups held, visible rows and visible money."""
    revenue, grants, members = _inputs(spark, data_dir)
    return sec.principal_visibility(revenue, grants, members)


PRINCIPAL_VISIBILITY_SUMMARY_SQL = """
WITH pg AS (SELECT DISTINCT principal, group_name FROM group_members),
     pu AS (SELECT DISTINCT pg.principal, g.uf FROM pg JOIN row_grants g ON g.group_name = pg.group_name
            WHERE g.uf IS NOT NULL),
     vis AS (SELECT pu.principal, count(*) AS row_count, CAST(sum(e.amount) AS BIGINT) AS amount_cents
             FROM pu JOIN revenue_entries e ON e.uf = pu.uf GROUP BY pu.principal),
     ng AS (SELECT principal, count(*) AS n_groups FROM pg
            WHERE group_name IN (SELECT group_name FROM row_grants) GROUP BY principal)
SELECT p.principal, coalesce(ng.n_groups, 0) AS n_groups, coalesce(vis.row_count, 0) AS row_count,
       vis.amount_cents
FROM (SELECT DISTINCT principal FROM group_members) p
LEFT JOIN ng ON ng.principal = p.principal
LEFT JOIN vis ON vis.principal = p.principal
"""


def principal_grant_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each principal's effective region codes and through how many of its groups."""
    _, grants, members = _inputs(spark, data_dir)
    return sec.grant_matrix(grants, members)


PRINCIPAL_GRANT_MATRIX_SQL = """
SELECT m.principal, g.uf, count(DISTINCT m.group_name) AS via_groups
FROM (SELECT DISTINCT principal, group_name FROM group_members) m
JOIN row_grants g ON g.group_name = m.group_name
WHERE g.uf IS NOT NULL
GROUP BY m.principal, g.uf
"""


def bind_policy(spark: SparkSession, grants: DataFrame, table: str = REVENUE_TABLE,
                function: str = POLICY_FUNCTION) -> str:
    """Store `grants` as the named predicate and bind it to the table's `uf` column."""
    fn = sec.define_policy_function(spark, function, grants)
    sec.set_row_filter(spark, table, fn, ["uf"])
    return fn


def row_filter_bind_and_read(spark: SparkSession, data_dir: str,
                             principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    """Load the revenue table, bind the policy to it and read it as `principal`."""
    _, grants, members = _inputs(spark, data_dir)
    load_revenue_table(spark, data_dir)
    bind_policy(spark, grants)
    return sec.read_secured(spark, REVENUE_TABLE, members, principal)


ROW_FILTER_BIND_AND_READ_SQL = VISIBLE_REVENUE_ROWS_SQL


def without_group(grants: DataFrame, group: str = "RLS_SUDESTE") -> DataFrame:
    """A policy variant: `grants` minus every grant of one group."""
    return grants.filter(F.col("group_name") != F.lit(group))


def row_filter_replace(spark: SparkSession, data_dir: str, principal: str = DEFAULT_PRINCIPAL,
                       new_grants: DataFrame | None = None) -> DataFrame:
    """Bind the policy, then swap it for `new_grants` (default: without RLS_SUDESTE) under the
    same function name in one step, and read as `principal`."""
    _, grants, members = _inputs(spark, data_dir)
    load_revenue_table(spark, data_dir)
    bind_policy(spark, grants)
    bind_policy(spark, without_group(grants) if new_grants is None else new_grants)
    return sec.read_secured(spark, REVENUE_TABLE, members, principal)


ROW_FILTER_REPLACE_SQL = """
SELECT e.entry_id, e.uf, e.date, e.amount, e.loaded_at
FROM revenue_entries e
WHERE e.uf IN (SELECT g.uf FROM row_grants g
               WHERE g.group_name <> 'RLS_SUDESTE'
                 AND g.group_name IN (SELECT m.group_name FROM group_members m
                                      WHERE m.principal = 'analyst.two@corp.example'))
"""


def row_filter_drop(spark: SparkSession, data_dir: str, principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    """Bind the policy, then drop the binding (twice: a missing binding is no error) and read."""
    _, grants, members = _inputs(spark, data_dir)
    load_revenue_table(spark, data_dir)
    bind_policy(spark, grants)
    sec.drop_row_filter(spark, REVENUE_TABLE)
    sec.drop_row_filter(spark, REVENUE_TABLE)
    return sec.read_secured(spark, REVENUE_TABLE, members, principal)


ROW_FILTER_DROP_SQL = "SELECT entry_id, uf, date, amount, loaded_at FROM revenue_entries"


def policy_survives_overwrite(spark: SparkSession, data_dir: str,
                              principal: str = DEFAULT_PRINCIPAL) -> DataFrame:
    """Bind the policy, reload the table over it, and read as `principal`: still filtered."""
    _, grants, members = _inputs(spark, data_dir)
    load_revenue_table(spark, data_dir)
    bind_policy(spark, grants)
    load_revenue_table(spark, data_dir)
    return sec.read_secured(spark, REVENUE_TABLE, members, principal)


POLICY_SURVIVES_OVERWRITE_SQL = VISIBLE_REVENUE_ROWS_SQL


def ungranted_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings no group can ever see, with the reason."""
    revenue, grants, _ = _inputs(spark, data_dir)
    return sec.ungranted_rows(revenue, grants).select("entry_id", "uf", "amount", "reason")


UNGRANTED_REVENUE_AUDIT_SQL = """
SELECT entry_id, uf, amount, CASE WHEN uf IS NULL THEN 'null_uf' ELSE 'ungranted_uf' END AS reason
FROM revenue_entries e
WHERE uf IS NULL OR NOT EXISTS (SELECT 1 FROM row_grants g WHERE g.uf = e.uf)
"""


def revenue_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bookings once per id and route them to the clean and quarantine tables."""
    revenue = read_table(spark, data_dir, "revenue_entries")
    return sec.route_bookings(sec.validate_bookings(revenue), "revenue_clean", "revenue_quarantine")


REVENUE_VALIDATION_QUARANTINE_SQL = r"""
WITH b AS (SELECT DISTINCT entry_id, uf, date, amount FROM revenue_entries),
     c AS (SELECT *, list_filter([
              CASE WHEN uf IS NULL OR NOT regexp_full_match(uf, '[A-Z]{2}') THEN 'uf' END,
              CASE WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        OR try_strptime(date, '%Y-%m-%d') IS NULL THEN 'date' END,
              CASE WHEN amount IS NULL THEN 'amount' END], lambda x: x IS NOT NULL) AS reasons
           FROM b)
SELECT entry_id, uf, date, amount, len(reasons) = 0 AS is_valid, reasons FROM c
"""


def membership_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memberships that grant nothing, with the policy group they likely meant."""
    _, grants, members = _inputs(spark, data_dir)
    return sec.membership_anomalies(grants, members)


MEMBERSHIP_ANOMALIES_SQL = """
SELECT DISTINCT m.principal, m.group_name,
       (SELECT min(g.group_name) FROM row_grants g
        WHERE upper(trim(g.group_name)) = upper(trim(m.group_name))) AS likely_group
FROM group_members m
WHERE m.group_name NOT IN (SELECT group_name FROM row_grants)
"""


def secured_revenue_view(spark: SparkSession, data_dir: str, principal: str = DEFAULT_PRINCIPAL, view: str = "my_revenue") -> DataFrame:
    """Load revenue, policy and memberships, and read the revenue in plain SQL through `principal`'s own view."""
    _, grants, members = _inputs(spark, data_dir)
    load_revenue_table(spark, data_dir)
    session.overwrite_table(members, "group_members")
    sec.set_row_filter(spark, REVENUE_TABLE, sec.define_policy_function(spark, POLICY_FUNCTION, grants), ["uf"])
    sec.create_secured_view(spark, view, REVENUE_TABLE, "group_members", principal)
    return spark.sql(f"SELECT {', '.join(REVENUE_COLUMNS)} FROM {view}")


def revenue_table_diff(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """What a cleaned reload changes: the bookings loaded before `cutoff` as they came, against all bookings
    with an amount and with their region codes repaired. Both are stored as tables and then compared."""
    bookings = read_table(spark, data_dir, "revenue_entries").select(*REVENUE_COLUMNS)
    before = session.overwrite_table(bookings.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp")), "revenue_before")
    repaired = bookings.where("amount IS NOT NULL").withColumn("uf", F.upper(F.trim("uf")))
    return versions.table_difference(spark.table(before), spark.table(session.overwrite_table(repaired, "revenue_after")))


REVENUE_TABLE_DIFF_SQL = """
SELECT entry_id, uf, date, amount, loaded_at, count(*) FILTER (WHERE side = 0) AS copies_before, count(*) FILTER (WHERE side = 1) AS copies_after
FROM (SELECT entry_id, uf, date, amount, loaded_at, 0 AS side FROM revenue_entries WHERE loaded_at < '2026-01-01 00:00:00+00'
      UNION ALL SELECT entry_id, upper(trim(uf)), date, amount, loaded_at, 1 FROM revenue_entries WHERE amount IS NOT NULL)
GROUP BY entry_id, uf, date, amount, loaded_at
HAVING count(*) FILTER (WHERE side = 0) <> count(*) FILTER (WHERE side = 1)
"""
