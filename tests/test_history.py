"""Capture history jobs against DuckDB forms, and merge properties on hand-made captures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimforge.operators.captures import as_latest_table, captures, latest_per_key
from dimforge.plans import history

JOBS = [
    (history.client_latest_capture, history.CLIENT_LATEST_CAPTURE_SQL),
    (history.client_master_upsert, history.CLIENT_MASTER_UPSERT_SQL),
    (history.client_history_scd2, history.CLIENT_HISTORY_SCD2_SQL),
    (history.client_snapshot_diff, history.CLIENT_SNAPSHOT_DIFF_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_history_job_matches_sql(spark, data_dir, matches_sql, job, sql, tables):
    tables_dir = f"{data_dir}/{tables}"
    matches_sql(job(spark, tables_dir), sql, tables_dir)


def _caps(spark, rows):
    schema = "investorid string, ods_load_ts timestamp, mobile string, email string, isactive string, risklevel string"
    return captures(spark.createDataFrame(rows, schema))


def test_latest_ignores_arrival_order_and_breaks_ties_by_raw_id(spark):
    t = dt.datetime
    rows = [("1", t(2026, 10, 2), "b", None, "1", "2"), (" 1", t(2026, 10, 2), "c", None, "1", "2"),
            ("1", t(2026, 10, 1), "a", None, "1", "2"), ("  ", t(2026, 10, 3), "x", None, None, None)]
    got = as_latest_table(latest_per_key(_caps(spark, rows))).collect()
    assert [(r.client_id, r.mobile) for r in got] == [("1", "b")]


def test_merge_is_idempotent_and_keeps_newer(spark):
    t = dt.datetime
    old = latest_per_key(_caps(spark, [("1", t(2026, 12, 5), "new", None, None, None),
                                       ("2", t(2026, 10, 1), "old2", None, None, None)]))
    upd = latest_per_key(_caps(spark, [("1", t(2026, 11, 1), "late", None, None, None),
                                       ("3", t(2026, 12, 2), "n3", None, None, None)]))
    once = latest_per_key(old.union(upd))
    twice = latest_per_key(once.union(upd))
    want = [("1", "new"), ("2", "old2"), ("3", "n3")]
    assert sorted((r.client_id, r.mobile) for r in once.collect()) == want
    assert sorted((r.client_id, r.mobile) for r in twice.collect()) == want


def test_versions_cross_bucket_boundaries(spark):
    from dimforge.operators.captures import versions
    t = dt.datetime
    rows = [("1", t(2026, 10, 1, 23), "a", None, "1", None), ("1", t(2026, 10, 2, 1), "a", None, "1", None),
            ("1", t(2026, 10, 2, 5), "b", None, "1", None), ("1", t(2026, 10, 5), "b", None, "1", None),
            ("1", t(2026, 10, 6), "a", None, "1", None), ("2", t(2026, 10, 3), None, None, None, None),
            ("2", t(2026, 10, 4), None, None, None, None)]
    got = sorted((r.client_id, r.mobile, r.valid_from, r.valid_to, r.is_current)
                 for r in versions(_caps(spark, rows)).collect())
    assert got == [("1", "a", t(2026, 10, 1, 23), t(2026, 10, 2, 5), False),
                   ("1", "a", t(2026, 10, 6), None, True),
                   ("1", "b", t(2026, 10, 2, 5), t(2026, 10, 6), False),
                   ("2", None, t(2026, 10, 3), None, True)]


def test_merging_twice_changes_nothing(spark, data_dir):
    from tests.compare import spark_rows

    once = spark_rows(history.client_master_upsert(spark, f"{data_dir}/odd", target="client_latest_twice"))
    assert spark_rows(history.client_master_upsert(spark, f"{data_dir}/odd", target="client_latest_twice")) == once


def test_frozen_periods_join_written_spans(spark, small_dir):
    files = history.frozen_period_overlap(spark, small_dir).inputFiles()
    assert any("client-versions" in file for file in files)
    assert not any("ctp_investor" in file or "investor_property" in file for file in files)
