"""Row security: golden cases on a small table of bookings, odd rows, laws, and plan checks."""

from __future__ import annotations

import itertools
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeshore import session
from lakeshore.operators import security as sec

# made-up bookings: a refund, a region with one row, one with none
SALES = [(1, "PE", "2024-01-31", 4250), (2, "MG", "2024-02-01", -975), (3, "PE", "2024-02-29", 60),
         (4, "MG", "2024-05-17", 12000), (5, "AC", "2024-06-30", 7), (6, "PE", "2024-06-30", 333)]
GRANTS = [("G_A", "PE"), ("G_B", "MG"), ("G_C", "AC"), ("G_C", "TO")]
EXPECTED = {(): (0, None), ("G_A",): (3, 4643), ("G_B",): (2, 11025), ("G_C",): (1, 7),
            ("G_A", "G_B"): (5, 15668), ("G_A", "G_C"): (4, 4650), ("G_B", "G_C"): (3, 11032),
            ("G_A", "G_B", "G_C"): (6, 15675)}


@pytest.fixture(scope="module")
def tables(spark):
    sales = spark.createDataFrame(SALES, "entry_id bigint, uf string, date string, amount bigint")
    grants = spark.createDataFrame(GRANTS, "group_name string, uf string")
    members = spark.createDataFrame(
        [(f"p{len(g)}_{'_'.join(g)}", x) for g in EXPECTED for x in g], "principal string, group_name string")
    return sales, grants, members


def _principal(groups):
    return f"p{len(groups)}_{'_'.join(groups)}"


@pytest.mark.parametrize("groups", list(EXPECTED))
def test_every_group_subset(tables, groups):
    sales, grants, members = tables
    rows = sec.visible_rows(sales, grants, members, _principal(groups)).agg(
        F.count(F.lit(1)), F.sum("amount")).first()
    assert (rows[0], rows[1]) == EXPECTED[groups]


@pytest.mark.parametrize("literal_limit", [0, 1000])
def test_semi_join_and_literal_paths_agree(tables, literal_limit):
    sales, grants, members = tables
    got = sec.visible_rows(sales, grants, members, _principal(("G_A", "G_C")), literal_limit=literal_limit)
    assert sorted(r.entry_id for r in got.collect()) == [1, 3, 5, 6]


def test_odd_rows(spark):
    # made-up rows for the test: null key, ungranted key, padded key, repeated row
    sales = spark.createDataFrame([(1, "A", 1), (2, None, 2), (3, "Z", 3), (4, " A", 4), (1, "A", 1)],
                                  "entry_id bigint, uf string, amount bigint")
    grants = spark.createDataFrame([("G1", "A"), ("G2", "A"), ("G1", None), ("G1", "A")],
                                   "group_name string, uf string")
    members = spark.createDataFrame([("p", "G1"), ("p", "G2"), ("p", "G1"), ("q", "g1 ")],
                                    "principal string, group_name string")
    seen = sorted(r.entry_id for r in sec.visible_rows(sales, grants, members, "p").collect())
    assert seen == [1, 1]  # granted twice, delivered twice: kept twice, not four times
    assert sec.visible_rows(sales, grants, members, "q").count() == 0
    assert sec.visible_rows(sales, grants, members, "nobody").count() == 0
    audit = {(r.entry_id, r.reason) for r in sec.ungranted_rows(sales, grants).collect()}
    assert audit == {(2, "null_uf"), (3, "ungranted_uf"), (4, "ungranted_uf")}
    flags = {r.group_name: r.is_member for r in sec.membership_flags(grants, members, "q").collect()}
    assert flags == {"G1": False, "G2": False}
    anomalies = {(r.principal, r.group_name, r.likely_group) for r in sec.membership_anomalies(grants, members).collect()}
    assert anomalies == {("q", "g1 ", "G1")}


def test_adding_a_group_never_hides_a_row(tables):
    sales, grants, members = tables
    for small, large in itertools.combinations(EXPECTED, 2):
        if set(small) < set(large):
            a = {r.entry_id for r in sec.visible_rows(sales, grants, members, _principal(small)).collect()}
            b = {r.entry_id for r in sec.visible_rows(sales, grants, members, _principal(large)).collect()}
            assert a <= b


def _load(spark, table, rows):
    df = spark.createDataFrame(rows, "entry_id bigint, uf string, date string, amount bigint")
    session.overwrite_table(df, table)
    spark.sql(f"REFRESH TABLE {session.qualified(table)}")


def test_stored_policy_bind_replace_drop_and_overwrite(spark, tables):
    sales, grants, members = tables
    table = "sales_secured_test"
    _load(spark, table, SALES)
    fn = sec.define_policy_function(spark, "sales_policy_test", grants)
    sec.set_row_filter(spark, table, fn, ["uf"])

    def read(principal):
        return sorted(r.entry_id for r in sec.read_secured(spark, table, members, principal).collect())

    assert read(_principal(("G_B",))) == [2, 4]
    assert read(_principal(())) == []
    # replace under the same name: G_B now sees AC
    sec.define_policy_function(spark, "sales_policy_test",
                               spark.createDataFrame([("G_B", "AC")], "group_name string, uf string"))
    sec.set_row_filter(spark, table, fn, ["uf"])
    sec.set_row_filter(spark, table, fn, ["uf"])
    assert read(_principal(("G_B",))) == [5]
    # overwrite the table: the binding stays in force
    _load(spark, table, SALES + [(10, "AC", "2024-07-11", 1)])
    assert read(_principal(("G_B",))) == [5, 10]
    # drop (twice): every row again
    sec.drop_row_filter(spark, table)
    sec.drop_row_filter(spark, table)
    assert len(read(_principal(()))) == 7


def test_broken_binding_fails_closed(spark, tables):
    sales, grants, members = tables
    table = "sales_broken_test"
    _load(spark, table, SALES)
    sec.set_row_filter(spark, table, "lakeshore.no_such_policy", ["uf"])
    with pytest.raises(RuntimeError):
        sec.read_secured(spark, table, members, _principal(("G_A",)))
    fn = sec.define_policy_function(spark, "sales_policy_cols", grants)
    sec.set_row_filter(spark, table, fn, ["no_such_column"])
    with pytest.raises(RuntimeError):
        sec.read_secured(spark, table, members, _principal(("G_A",)))


def test_policy_filter_reaches_the_scan(spark, tables):
    sales, grants, members = tables
    table = "sales_plan_test"
    _load(spark, table, SALES)
    fn = sec.define_policy_function(spark, "sales_policy_plan", grants)
    sec.set_row_filter(spark, table, fn, ["uf"])
    plan = sec.read_secured(spark, table, members, _principal(("G_A",)))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(uf), EqualTo(uf,PE)]" in plan or "In(uf" in plan or "EqualTo(uf,PE)" in plan


def test_validation_marks_reasons_in_order(spark):
    # made-up bookings for the test: bad code, impossible day, missing amount, re-delivery
    df = spark.createDataFrame([(1, "SP", "2025-02-28", 5), (2, "sp", "2025-02-30", None), (3, "RJ", "28/02/2025", 1),
                                (1, "SP", "2025-02-28", 5), (4, None, None, None)],
                               "entry_id bigint, uf string, date string, amount bigint")
    got = {r.entry_id: (r.is_valid, list(r.reasons)) for r in sec.validate_bookings(df).collect()}
    assert got == {1: (True, []), 2: (False, ["uf", "date", "amount"]), 3: (False, ["date"]),
                   4: (False, ["uf", "date", "amount"])}


def test_many_grants_and_groups(spark, tables):
    sales, _, _ = tables
    table = "sales_many_test"
    _load(spark, table, SALES)
    ids = spark.range(1_500)
    grants = ids.select(F.concat(F.lit("G"), "id").alias("group_name"), F.when(F.col("id") == 1_499, "AC").otherwise(F.concat(F.lit("X"), "id")).alias("uf"))
    members = ids.select(F.lit("p").alias("principal"), F.concat(F.lit("G"), "id").alias("group_name"))
    sec.set_row_filter(spark, table, sec.define_policy_function(spark, "sales_policy_many", grants), ["uf"])
    assert [r.entry_id for r in sec.read_secured(spark, table, members, "p").collect()] == [5]


def test_a_reload_leaves_earlier_reads_whole(spark):
    _load(spark, "sales_reload_test", SALES)
    before = spark.table(session.qualified("sales_reload_test"))
    _load(spark, "sales_reload_test", SALES[:1])
    assert before.count() == len(SALES)
    assert spark.table(session.qualified("sales_reload_test")).count() == 1


def test_an_append_finds_a_table_that_the_catalog_lost(spark):
    _load(spark, "sales_lost_test", SALES)
    spark.sql(f"DROP TABLE {session.qualified('sales_lost_test')}")  # as after a restart without a stored catalog
    session.append_table(spark.createDataFrame(SALES[:2], "entry_id bigint, uf string, date string, amount bigint"), "sales_lost_test")
    assert spark.table(session.qualified("sales_lost_test")).count() == len(SALES) + 2
    session.drop_table(spark, "sales_lost_test")
    assert not session.table_exists(spark, "sales_lost_test")


def test_a_lost_binding_log_raises(spark, tables, monkeypatch):
    _load(spark, "sales_nolog_test", SALES)
    monkeypatch.setattr(sec, "BINDINGS_TABLE", "no_such_log")
    with pytest.raises(RuntimeError):
        sec.read_secured(spark, "sales_nolog_test", tables[2], "p")


def test_a_view_follows_table_policy_and_memberships(spark, tables):
    _, grants, members = tables
    table, view = "sales_view_test", "my_sales"
    _load(spark, table, SALES)
    session.overwrite_table(members, "sales_members")
    sec.set_row_filter(spark, table, sec.define_policy_function(spark, "sales_view_policy", grants), ["uf"])
    person = _principal(("G_B",))
    sec.create_secured_view(spark, view, table, "sales_members", person)
    ids = lambda: sorted(r.entry_id for r in spark.sql(f"SELECT entry_id FROM {view}").collect())
    expected = lambda g, m, rows: sorted(r.entry_id for r in sec.visible_rows(rows, g, m, person).collect())
    rows = spark.createDataFrame(SALES, "entry_id bigint, uf string, date string, amount bigint")
    assert ids() == expected(grants, members, rows) != []
    # a reloaded table, each row twice
    _load(spark, table, SALES * 2)
    assert ids() == expected(grants, members, rows.union(rows))
    _load(spark, table, SALES)
    # another policy
    other = spark.createDataFrame([("G_B", "SP"), ("G_NEW", "PE")], "group_name string, uf string")
    sec.set_row_filter(spark, table, sec.define_policy_function(spark, "sales_view_policy_2", other), ["uf"])
    assert ids() == expected(other, members, rows)
    # other memberships
    joined = members.union(spark.createDataFrame([(person, "G_NEW")], "principal string, group_name string"))
    session.overwrite_table(joined, "sales_members")
    assert ids() == expected(other, joined, rows) != expected(other, members, rows)
    # a principal without groups sees nothing
    sec.create_secured_view(spark, "no_sales", table, "sales_members", "nobody")
    assert spark.table("no_sales").count() == 0
    # a broken binding never shows unfiltered rows
    spark.sql("DROP FUNCTION lakeshore.sales_view_policy_2")
    with pytest.raises(AnalysisException):
        ids()
    sec.set_row_filter(spark, table, "lakeshore.no_such_policy", ["uf"])
    with pytest.raises(AnalysisException):
        ids()
    sec.drop_row_filter(spark, table)
    assert len(ids()) == len(SALES)


def test_a_large_policy_reads_in_seconds(spark):
    _load(spark, "sales_large_test", SALES)
    ids = spark.range(12_000)
    grants = ids.select(F.concat(F.lit("G"), "id").alias("group_name"), F.when(F.col("id") == 11_999, "AC").otherwise(F.concat(F.lit("X"), "id")).alias("uf"))
    members = ids.select(F.lit("p").alias("principal"), F.concat(F.lit("G"), "id").alias("group_name"))
    session.overwrite_table(members, "large_members")
    sec.set_row_filter(spark, "sales_large_test", sec.define_policy_function(spark, "sales_policy_large", grants), ["uf"])
    sec.create_secured_view(spark, "large_sales", "sales_large_test", "large_members", "p")
    start = time.monotonic()
    assert [r.entry_id for r in spark.table("large_sales").collect()] == [5]
    assert time.monotonic() - start < 20
