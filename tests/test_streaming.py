"""Streaming jobs: final tables equal the batch answers, also across a stop and restart."""

import datetime as dt
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimforge.plans import history, streams
from dimforge.session import fresh_name, fresh_path
from dimforge.streaming import captures as stream_jobs


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_latest_capture_stream(spark, data_dir, matches_sql, tables):
    d = f"{data_dir}/{tables}"
    matches_sql(streams.client_capture_stream(spark, d), history.CLIENT_LATEST_CAPTURE_SQL, d)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_capture_counts_stream(spark, data_dir, matches_sql, tables):
    d = f"{data_dir}/{tables}"
    matches_sql(streams.capture_counts_stream(spark, d), streams.CAPTURE_COUNTS_SQL, d)


def _landing(spark, source):
    """Master captures written as eight landing files, one after another in stored order."""
    path = fresh_path(spark, "landing/ctp_investor")
    rows = spark.read.parquet(source).withColumn(
        "chunk", F.ntile(8).over(Window.orderBy(F.monotonically_increasing_id())))
    for i in range(1, 9):
        rows.where(F.col("chunk") == i).drop("chunk").coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.05)
    return path


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    # The odd table holds rows that arrive months after their day.
    return _landing(spark, f"{data_dir}/odd/ctp_investor.parquet")


def _stop_after(query, batches):
    deadline = time.time() + 120
    while time.time() < deadline:
        progress = query.lastProgress
        if progress and progress["batchId"] >= batches - 1:
            break
        time.sleep(0.2)
    query.stop()


def test_latest_stream_restarts_exactly_once(spark, data_dir, matches_sql, landing):
    table, checkpoint = fresh_name("latest"), fresh_path(spark, "checkpoints/latest")
    first = stream_jobs.start_latest_capture_stream(spark, landing, table, checkpoint, max_files_per_trigger=1,
                                                    available_now=False)
    _stop_after(first, 3)
    out = stream_jobs.run_latest_capture_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    matches_sql(out, history.CLIENT_LATEST_CAPTURE_SQL, f"{data_dir}/odd")
    again = stream_jobs.run_latest_capture_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    matches_sql(again, history.CLIENT_LATEST_CAPTURE_SQL, f"{data_dir}/odd")


def test_rows_stay_visible_to_a_reader_while_batches_are_folded(spark):
    rows = spark.range(3).select(F.lit(dt.date(2026, 12, 1)).alias("day"), F.lit("01").alias("branch_id"),
                                 F.col("id").cast("string").alias("client_id"), F.lit(1).cast("long").alias("captures"))
    table = stream_jobs.capture_count_table(spark, fresh_name("folded")).create()
    for batch in range(3):
        table.write(rows, batch)
        reader = table.rows()
        table.fold(batch)
        assert [row.captures for row in reader.collect()] == [batch + 1] * 3
        assert [row.captures for row in table.rows().collect()] == [batch + 1] * 3
    assert spark.sql(f"SHOW PARTITIONS {table.name}").count() == 1


def test_count_stream_restarts_exactly_once(spark, data_dir, matches_sql, landing):
    table, checkpoint = fresh_name("counts"), fresh_path(spark, "checkpoints/counts")
    first = stream_jobs.start_capture_count_stream(spark, landing, table, checkpoint, max_files_per_trigger=1,
                                                   available_now=False)
    _stop_after(first, 3)
    out = stream_jobs.run_capture_count_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
    matches_sql(out, streams.CAPTURE_COUNTS_SQL, f"{data_dir}/odd")
