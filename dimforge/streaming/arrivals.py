"""Clients whose status doesn't arrive in time after their first capture.

Master and status captures are read as one stream.  Every micro-batch stores, per
client, the first capture and the first status that it holds, in a partition of
its own.  The smallest of them over all batches is the current state, so rows may
come late by any span, repeat, or be ahead on one side: a late row corrects or
withdraws a report.  The stored batches also carry the latest capture time seen,
which is the clock that a missing status is measured by.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dimforge.functions.text import strip
from dimforge.sources.batches import BatchTable
from dimforge.sources.staging import staging_schema
from dimforge.streaming.captures import start_batches

ARRIVAL_COLUMNS = ["first_capture_ts", "first_status_ts", "latest_ts"]
ARRIVAL_SCHEMA = T.StructType([T.StructField("client_id", T.StringType(), True),
                               *[T.StructField(column, T.TimestampType(), True) for column in ARRIVAL_COLUMNS]])


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Per client the first capture and the first status, and the latest time of its rows."""
    return rows.groupBy("client_id").agg(F.min("first_capture_ts").alias("first_capture_ts"),
                                         F.min("first_status_ts").alias("first_status_ts"),
                                         F.max("latest_ts").alias("latest_ts"))


def arrival_table(spark: SparkSession, table: str) -> BatchTable:
    return BatchTable(spark, table, ARRIVAL_SCHEMA, first_arrivals)


def read_arrivals(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Master and status captures as one stream; ``sources`` names the folder or glob of each table."""
    streams = []
    for table, column in (("ctp_investor", "first_capture_ts"), ("investor_property", "first_status_ts")):
        reader = spark.readStream.schema(staging_schema(table))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        captured = F.col("ods_load_ts")
        streams.append(reader.parquet(sources[table]).select(
            strip("investorid").alias("client_id"),
            *[(captured if name in (column, "latest_ts") else F.lit(None).cast("timestamp")).alias(name)
              for name in ARRIVAL_COLUMNS]))
    return streams[0].union(streams[1])


def start_status_watch(spark: SparkSession, sources: dict[str, str], table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       processing_time: str = "0 seconds") -> StreamingQuery:
    """Start to watch both feeds, keeping the arrivals of every client in ``table``; returns the query."""
    arrivals = arrival_table(spark, table).create(checkpoint)
    return start_batches(read_arrivals(spark, sources, max_files_per_trigger), "append",
                         lambda rows, batch: arrivals.write(first_arrivals(rows), batch),
                         checkpoint, available_now, processing_time)


def overdue_clients(spark: SparkSession, table: str, allowed: dt.timedelta = dt.timedelta(hours=72)) -> DataFrame:
    """The reports as of now: clients whose status came more than ``allowed`` after their first capture, or not yet.

    A missing status is reported once the feeds have moved on by that span.
    Rows without a client id only move the clock.
    """
    arrivals = arrival_table(spark, table).rows()
    now = arrivals.agg(F.max("latest_ts")).first()[0]
    due = F.col("first_capture_ts") + F.lit(allowed)
    return (arrivals.where("client_id <> ''").where(F.coalesce("first_status_ts", F.lit(now)) > due)
            .select("client_id", "first_capture_ts", "first_status_ts"))
