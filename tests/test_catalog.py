"""Conforming and loading into existing catalog tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from dimforge.session import fresh_name, fresh_path
from dimforge.sources import catalog

SCHEMA = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
                       T.StructField("n", T.IntegerType())])


@pytest.fixture
def target(spark):
    name = fresh_name("t")
    catalog.create_table(spark, name, SCHEMA, location=fresh_path(spark, f"tables/{name}"))
    catalog.load(spark.createDataFrame([("old", "old", 0)], SCHEMA), name, "append")
    return name


def rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).collect())


def test_overwrite_reorders_by_name(spark, target):
    catalog.load(spark.createDataFrame([("B", "A", 1)], "b string, a string, n int"), target)
    assert rows(spark, target) == [("A", "B", 1)]


def test_extra_dropped_missing_null(spark, target):
    catalog.load(spark.createDataFrame([("A", "x")], "a string, extra string"), target)
    assert rows(spark, target) == [("A", None, None)]


def test_append_keeps_old_rows(spark, target):
    df = spark.createDataFrame([("A",)], "a string")
    catalog.load(df, target, "append")
    catalog.load(df, target, "append")
    assert rows(spark, target) == [("A", None, None), ("A", None, None), ("old", "old", 0)]


def test_overwrite_with_no_rows_empties(spark, target):
    catalog.load(spark.createDataFrame([], "a string"), target)
    assert rows(spark, target) == []


def test_uncastable_type_is_an_error(spark, target):
    with pytest.raises(AnalysisException):
        catalog.load(spark.createDataFrame([("A", "B", "x")], "a string, b string, n string"), target)
    assert rows(spark, target) == [("old", "old", 0)]


def test_missing_target_is_an_error(spark):
    name = fresh_name("absent")
    with pytest.raises(catalog.TargetMissingError):
        catalog.load(spark.createDataFrame([("A",)], "a string"), name)
    assert not spark.catalog.tableExists(name)


def test_names_match_without_case(spark, target):
    catalog.load(spark.createDataFrame([("A",)], "A string"), target)
    assert rows(spark, target) == [("A", None, None)]


@pytest.mark.parametrize("mode", ["ignore", "error", "errorifexists", "OVERWRITE"])
def test_other_modes_rejected(spark, target, mode):
    with pytest.raises(ValueError):
        catalog.load(spark.createDataFrame([("A",)], "a string"), target, mode)
    assert rows(spark, target) == [("old", "old", 0)]


def test_conform_twice_equals_once(spark):
    df = spark.createDataFrame([("x", "A", 3)], "extra string, a string, n int")
    once = catalog.conform(df, SCHEMA)
    twice = catalog.conform(once, SCHEMA)
    assert once.schema == twice.schema == SCHEMA
    assert once.collect() == twice.collect()


def test_partition_scope_keeps_other_dates(spark):
    name = fresh_name("p")
    schema = T.StructType(SCHEMA.fields + [T.StructField("ds_date", T.StringType())])
    catalog.create_table(spark, name, schema, partition_by=["ds_date"],
                         location=fresh_path(spark, f"tables/{name}"))
    df = spark.createDataFrame([("A", "B", 1)], SCHEMA)
    catalog.load_partition(df, name, "ds_date", "20261230")
    catalog.load_partition(df.withColumn("a", F.lit("C")), name, "ds_date", "20261231")
    catalog.load_partition(df.withColumn("a", F.lit("D")), name, "ds_date", "20261230")
    assert sorted(tuple(r) for r in spark.table(name).select("a", "ds_date").collect()) == [
        ("C", "20261231"), ("D", "20261230")]
    with pytest.raises(ValueError):
        catalog.load_partition(df, name, "ds_date", "x' or '1")


def test_atomic_replace_survives_a_failed_run(spark, target):
    versions = fresh_path(spark, "versions")
    catalog.replace_atomically(spark.createDataFrame([("N", "N", 1)], SCHEMA), target, versions)
    assert rows(spark, target) == [("N", "N", 1)]
    failing = spark.range(100).repartition(4).select(
        F.when(F.spark_partition_id() == 2, F.raise_error(F.lit("stopped"))).otherwise("x").alias("a"))
    with pytest.raises(Exception):
        catalog.replace_atomically(failing, target, versions)
    assert rows(spark, target) == [("N", "N", 1)]
    catalog.replace_atomically(spark.createDataFrame([("M", "M", 2)], SCHEMA), target, versions)
    assert rows(spark, target) == [("M", "M", 2)]


def test_overwrite_twice_equals_once(spark, target):
    df = spark.createDataFrame([("A", "B", 1), ("A", "B", 1)], SCHEMA)
    catalog.load(df, target)
    once = rows(spark, target)
    catalog.load(df, target)
    assert rows(spark, target) == once == [("A", "B", 1), ("A", "B", 1)]
