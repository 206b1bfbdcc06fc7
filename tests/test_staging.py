"""Staging reads: declared schemas, schema checks and the guard of dependent jobs."""

import os

import pytest
from pyspark.sql import functions as F

from dimforge.functions.translate import CodeBookError
from dimforge.plans import branch, loads
from dimforge.session import checked_broadcast, fresh_name, fresh_path
from dimforge.sources import staging


def test_schema_check_counts_rows_and_finds_nothing_missing(spark, medium_dir):
    rows = {r.table_name: r for r in staging.schema_check(spark, medium_dir).collect()}
    assert set(rows) == {"department", "ctp_investor", "cap_investor", "investor_property", "trading_account",
                         "investor_ex", "investor_edu", "code_book"}
    assert all(r.missing_columns == [] for r in rows.values())
    assert rows["department"].row_count == spark.read.parquet(f"{medium_dir}/department.parquet").count()


def test_missing_column_is_reported_and_stops_the_job(spark, small_dir):
    folder = fresh_path(spark, "staging-copy")
    for name in ["department", "code_book"]:
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "department":
            df = df.drop("departmentname").withColumn("extra", F.lit("x"))
        df.write.parquet(f"{folder}/{name}.parquet")
    got = {r.table_name: r.missing_columns
           for r in staging.schema_check(spark, folder, ["department", "code_book"]).collect()}
    assert got == {"department": ["departmentname"], "code_book": []}
    with pytest.raises(staging.MissingColumnsError, match="departmentname"):
        branch.branch_dimension(spark, folder, target="branch_guard_test")
    assert not spark.catalog.tableExists("branch_guard_test")


def test_declared_schema_keeps_values_exactly(spark, small_dir):
    df = staging.table_scan(spark, small_dir)
    assert [f.dataType.simpleString() for f in df.schema.fields][-1] == "timestamp"
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields[:-1])
    assert df.count() == spark.read.parquet(os.path.join(small_dir, "ctp_investor.parquet")).count()


def test_schema_check_matches_sql(spark, medium_dir, matches_sql):
    matches_sql(staging.schema_check(spark, medium_dir), staging.STAGING_SCHEMA_CHECK_SQL, medium_dir)


def test_sql_select_matches_sql(spark, small_dir, matches_sql):
    matches_sql(staging.sql_select(spark, small_dir), staging.SQL_SELECT_SQL, small_dir)
    query = "SELECT count(*) AS n FROM ctp_investor WHERE isactive = '1'"
    matches_sql(staging.sql_select(spark, small_dir, query, ["ctp_investor"]), query, small_dir)


def test_limit_rows_returns_stored_rows(spark, small_dir):
    stored = {tuple(row) for row in staging.read_staging(spark, small_dir, "department").collect()}
    rows = [tuple(row) for row in staging.limit_rows(spark, small_dir, n=7).collect()]
    assert len(rows) == 7 and set(rows) <= stored
    assert staging.limit_rows(spark, small_dir, n=0).count() == 0


@pytest.mark.parametrize("row", [("SQ63", "d", "1", None), ("SQ63", "d", "1", "other")])
def test_code_book_load_writes_a_valid_book_only(spark, small_dir, matches_sql, row):
    target, folder = fresh_name("book"), fresh_path(spark, "broken-book")
    matches_sql(loads.code_book_load(spark, small_dir, target), loads.CODE_BOOK_LOAD_SQL, small_dir)
    before = spark.table(target).count()
    spark.createDataFrame([("SQ63", "d", "1", "one"), row], "system string, domain string, code string, value string") \
         .write.parquet(f"{folder}/code_book.parquet")
    with pytest.raises(CodeBookError):
        loads.code_book_load(spark, folder, target)
    assert spark.table(target).count() == before


def test_only_small_tables_are_broadcast(spark):
    rows = spark.range(10)
    assert "broadcast" in checked_broadcast(rows)._jdf.queryExecution().toString()
    assert "broadcast" not in checked_broadcast(rows, max_bytes=20)._jdf.queryExecution().toString()
    assert checked_broadcast(rows.limit(0)).count() == 0
