"""Streaming jobs over the staged master captures.

Each run streams the staged ``ctp_investor`` file through the streaming jobs
with a new checkpoint and new sink tables, so runs never share state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.session import fresh_name, fresh_path
from dimforge.streaming.arrivals import overdue_clients, start_status_watch
from dimforge.streaming.captures import run_capture_count_stream, run_latest_capture_stream, staged_file_pattern


def client_capture_stream(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The keyed latest-capture table after streaming every staged capture."""
    return run_latest_capture_stream(spark, staged_file_pattern(staging_dir, "ctp_investor"),
                                     fresh_name("client_latest_stream"),
                                     fresh_path(spark, "checkpoints/client_capture_stream"))


def capture_counts_stream(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Captures and distinct clients per UTC day and branch after streaming every capture."""
    return run_capture_count_stream(spark, staged_file_pattern(staging_dir, "ctp_investor"),
                                    fresh_name("capture_counts"),
                                    fresh_path(spark, "checkpoints/capture_counts_stream"))


def status_arrival_stream(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Clients whose status is missing three days after their first capture, after streaming both tables."""
    table = fresh_name("status_arrivals")
    start_status_watch(spark, {name: staged_file_pattern(staging_dir, name) for name in ("ctp_investor", "investor_property")},
                       table, fresh_path(spark, "checkpoints/status_arrival_stream")).awaitTermination()
    return overdue_clients(spark, table)


STATUS_ARRIVAL_SQL = """
WITH arrived AS (
  SELECT trim(investorid, ' ') AS client_id, ods_load_ts AS capture_ts, NULL AS status_ts FROM ctp_investor
  UNION ALL SELECT trim(investorid, ' '), NULL, ods_load_ts FROM investor_property)
SELECT client_id, min(capture_ts) AS first_capture_ts, min(status_ts) AS first_status_ts
FROM arrived WHERE client_id <> '' GROUP BY client_id
HAVING coalesce(min(status_ts), (SELECT max(coalesce(capture_ts, status_ts)) FROM arrived))
       > min(capture_ts) + INTERVAL 72 HOURS
"""

# DuckDB form of the final day and branch counts.
CAPTURE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', ods_load_ts) AS DATE) AS day, trim(departmentid, ' ') AS branch_id,
       count(*) AS captures, count(DISTINCT trim(investorid, ' ')) AS clients
FROM ctp_investor GROUP BY 1, 2
"""
