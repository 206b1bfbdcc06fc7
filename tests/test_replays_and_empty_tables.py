"""Replayed batches, empty tables, missing columns and reports without needless lookups."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimforge.functions.translate import CodeBook
from dimforge.operators.quality import column_profile, key_whitespace
from dimforge.plans import branch, client, reports
from dimforge.plans.branch import ensure_target
from dimforge.session import fresh_name, fresh_path
from dimforge.sources import batches, catalog
from dimforge.sources.staging import Staging
from dimforge.streaming import captures


def _counted(spark, *rows):
    return spark.createDataFrame(rows, captures.COUNTED_SCHEMA)


def _counts(spark, table):
    return {tuple(row) for row in captures.capture_counts(spark, table).collect()}


def test_counts_survive_replays_failed_writes_and_folding(spark, monkeypatch):
    name = fresh_name("replayed_counts")
    table = captures.capture_count_table(spark, name).create("a")
    old, new = dt.date(2026, 10, 1), dt.date(2026, 12, 31)
    table.write(_counted(spark, (old, "b", "1", 1), (old, "b", "2", 1)), 0)
    second = _counted(spark, (old, "b", "3", 1), (new, None, "1", 2))
    with pytest.raises(Exception, match="stopped"):
        table.write(second.withColumn("captures", F.expr("CAST(raise_error('stopped') AS BIGINT)")), 1)
    assert _counts(spark, name) == {(old, "b", 2, 2)}
    for _ in range(2):
        table.write(second, 1)
        assert _counts(spark, name) == {(old, "b", 3, 3), (new, None, 2, 1)}
    monkeypatch.setattr(batches, "FOLD_EVERY", 2)
    for _ in range(2):
        table.write(_counted(spark, (old, "b", "1", 4)), 2)
        assert _counts(spark, name) == {(old, "b", 7, 3), (new, None, 2, 1)}
    assert [row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()] == ["batch=2"]


def test_a_second_checkpoint_cannot_fill_the_same_table(spark):
    name = fresh_name("one_checkpoint")
    captures.capture_count_table(spark, name).create("a").create("a")
    with pytest.raises(ValueError, match="checkpoint"):
        captures.capture_count_table(spark, name).create("b")


def test_profiles_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "investorid string, education string")
    assert [tuple(row) for row in key_whitespace(empty, "investorid").collect()] == [(0, 0, 0, 0, 0)]
    rows = column_profile(empty, empty.columns).collect()
    assert {tuple(row) for row in rows} == {(column, 0, 0, 0, 0, 0) for column in empty.columns}


def test_overwriting_a_partitioned_table_is_refused(spark):
    target = fresh_name("by_date")
    ensure_target(spark, target, partition_by=["ds_date"])
    with pytest.raises(ValueError, match="partitioned"):
        catalog.load(spark.table(target), target, "overwrite")


def test_daily_load_stops_when_a_column_is_missing(spark, small_dir):
    folder = fresh_path(spark, "without-name")
    spark.read.parquet(f"{small_dir}/department.parquet").drop("departmentname").write.parquet(
        f"{folder}/department.parquet")
    target = fresh_name("not_loaded")
    with pytest.raises(Exception, match="departmentname"):
        branch.branch_dimension_daily_load(spark, folder, target=target)
    assert not spark.catalog.tableExists(target)


def _lookups(df):
    """Lookups by a join and in a map."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan.count("__key_") + plan.count("element_at(map(")


def test_reports_look_up_only_the_codes_they_show(spark, small_dir):
    assert _lookups(reports.clients_per_branch(spark, small_dir)) == 0
    assert _lookups(reports.clients_per_province(spark, small_dir)) > 0
    staging = Staging(spark, small_dir)
    book = CodeBook(staging["code_book"])
    absent = {field[2] for field in client._code_fields()
              if (client.CODE_SYSTEM, client.DOMAIN_PREFIX + field[2]) not in book.domains}
    assert {"client_type", "profession", "nationality"} <= absent
    assert {field[0] for field in client._code_fields()} == set(client.TRANSLATED_COLUMNS)
