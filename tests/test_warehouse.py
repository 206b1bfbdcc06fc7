"""The daily run loads all its targets or none."""

import glob
import os

import pytest

from dimforge.plans import warehouse
from dimforge.session import fresh_name, fresh_path
from dimforge.sources import catalog
from tests.compare import spark_rows

TARGETS = ["code_book", "branch", "client", "run_log"]


def _contents(spark, prefix):
    return [spark_rows(spark.table(f"{prefix}_{target}")) for target in TARGETS]


def _loads(spark, prefix):
    """Per target, the loads in the catalog and the folders on disk."""
    root = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    return [(spark.sql(f"SHOW PARTITIONS {prefix}_{target}_loads").count(),
             len(glob.glob(f"{root}/{prefix}_{target}_loads/ds_date=*/run=*"))) for target in warehouse.TARGETS]


def test_run_log_matches_sql_and_nothing_replaced_stays(spark, medium_dir, matches_sql):
    prefix = fresh_name("daily")
    matches_sql(warehouse.warehouse_daily_run(spark, medium_dir, prefix=prefix), warehouse.WAREHOUSE_RUN_LOG_SQL,
                medium_dir)
    assert _loads(spark, prefix) == [(1, 1), (2, 2), (2, 2)]
    before = _contents(spark, prefix)[:3]
    assert all(before) and before[0] == spark_rows(spark.read.parquet(f"{medium_dir}/code_book.parquet").distinct())
    warehouse.warehouse_daily_run(spark, medium_dir, ["20261231"], prefix)
    assert _contents(spark, prefix)[:3] == before and _loads(spark, prefix) == [(1, 1), (2, 2), (2, 2)]


@pytest.mark.parametrize("step, after", [("load", False), ("point_to", True)])
def test_a_stopped_run_changes_all_or_nothing(spark, small_dir, medium_dir, monkeypatch, step, after):
    """Stops as a killed process would: nothing that the run itself does afterwards can help."""
    prefix = fresh_name("daily")
    warehouse.warehouse_daily_run(spark, small_dir, ["20261230"], prefix)
    before, original, calls = _contents(spark, prefix), getattr(catalog, step), []

    def stop(*args):
        calls.append(args)
        last = step == "point_to" or len(calls) == 3
        if after or not last:
            original(*args)
        if last:
            raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(catalog, step, stop)
        warehouse.warehouse_daily_run(spark, medium_dir, ["20261230"], prefix)
    now = _contents(spark, prefix)
    if step == "point_to" and after:
        assert all(new != old for new, old in zip(now[1:], before[1:]) if old != new) and now[2] != before[2]
        assert {row[4] for row in now[3]} != {row[4] for row in before[3]}
    else:
        assert now == before
    warehouse.warehouse_daily_run(spark, small_dir, ["20261230"], prefix)
    assert _contents(spark, prefix)[:3] == before[:3] and _loads(spark, prefix) == [(1, 1)] * 3


def test_the_sources_are_joined_once_for_all_dates(spark, small_dir, monkeypatch):
    calls, original = [], warehouse.client_master_rows
    monkeypatch.setattr(warehouse, "client_master_rows", lambda *args: calls.append(args) or original(*args))
    prefix = fresh_name("daily")
    warehouse.warehouse_daily_run(spark, small_dir, prefix=prefix)
    assert len(calls) == 1
    per_date = spark.table(f"{prefix}_client").groupBy("ds_date").count().collect()
    assert len(per_date) == 2 and per_date[0]["count"] == per_date[1]["count"] > 0


def test_a_missing_column_stops_the_run(spark, small_dir):
    folder, prefix = fresh_path(spark, "without-education"), fresh_name("daily")
    for name in os.listdir(small_dir):
        rows = spark.read.parquet(f"{small_dir}/{name}")
        if name in {f"{table}.parquet" for table in [*warehouse.CLIENT_TABLES, "department", "code_book"]}:
            rows.drop("education").write.parquet(f"{folder}/{name}")
    with pytest.raises(Exception, match="education"):
        warehouse.warehouse_daily_run(spark, folder, prefix=prefix)
    assert _contents(spark, prefix) == [[], [], [], []]
