"""Streaming jobs over master captures as they land.

Captures arrive as Parquet files in a landing folder: any file sizes, rows late
by any span, some stored twice.  Two jobs read them with Structured Streaming:

* ``run_latest_capture_stream`` keeps, per client, the capture latest in
  ``(ods_load_ts, raw id)`` order.  The maximum per client lives in Spark's state
  store, and every micro-batch writes the clients that it changed.

* ``run_capture_count_stream`` counts captures and distinct clients per UTC day
  and branch.  Every micro-batch counts its own rows per day window, branch and
  client.  Nothing has to wait for a window to close, so there is no watermark
  and no row comes too late.

Both write to a ``BatchTable``: a batch costs what its own rows cost, and a
replayed batch replaces itself.  A stopped query restarts from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dimforge.functions.text import strip
from dimforge.operators.captures import KEYED_SCHEMA, TRACKED_NAMES, as_latest_table, captures, latest_per_key
from dimforge.sources.batches import BatchTable
from dimforge.sources.staging import staging_schema

COUNT_KEYS = ["day", "branch_id", "client_id"]
COUNTED_SCHEMA = T.StructType([
    T.StructField("day", T.DateType(), True), T.StructField("branch_id", T.StringType(), True),
    T.StructField("client_id", T.StringType(), True), T.StructField("captures", T.LongType(), True)])


def staged_file_pattern(staging_dir: str, name: str) -> str:
    """A glob that matches exactly one staged table file, for use as a stream source."""
    return f"{staging_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_capture_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Master captures landing under ``source`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(staging_schema("ctp_investor"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_batches(stream: DataFrame, mode: str, store: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool, processing_time: str) -> StreamingQuery:
    """Start a query that passes every micro-batch and its number to ``store``."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(store)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()


def latest_capture_table(spark: SparkSession, table: str) -> BatchTable:
    return BatchTable(spark, table, KEYED_SCHEMA, latest_per_key)


def start_latest_capture_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                                max_files_per_trigger: int | None = None, available_now: bool = True,
                                processing_time: str = "0 seconds") -> StreamingQuery:
    """Start the latest-capture stream into the keyed ``table``; returns the query."""
    keyed = latest_capture_table(spark, table).create(checkpoint)
    changed = latest_per_key(captures(read_capture_stream(spark, source, max_files_per_trigger)))
    return start_batches(changed, "update", keyed.write, checkpoint, available_now, processing_time)


def run_latest_capture_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available under ``source`` and return the latest capture per client."""
    start_latest_capture_stream(spark, source, table, checkpoint, max_files_per_trigger).awaitTermination()
    return as_latest_table(latest_capture_table(spark, table).rows())


def count_captures(rows: DataFrame) -> DataFrame:
    """Captures per UTC day, branch and client."""
    day = F.window("ods_load_ts", "1 day").start
    micros_per_day = 86_400_000_000
    return (rows.groupBy(day.alias("start"), strip("departmentid").alias("branch_id"),
                         strip("investorid").alias("client_id"))
                .agg(F.count("*").alias("captures"))
                .withColumn("day", F.date_from_unix_date(F.floor(F.unix_micros("start") / micros_per_day).cast("int"))))


def _add_up(counted: DataFrame) -> DataFrame:
    return counted.groupBy(*COUNT_KEYS).agg(F.sum("captures").alias("captures"))


def capture_count_table(spark: SparkSession, table: str) -> BatchTable:
    return BatchTable(spark, table, COUNTED_SCHEMA, _add_up)


def capture_counts(spark: SparkSession, table: str) -> DataFrame:
    """Captures and distinct clients per day and branch, from what the stream has stored."""
    return (capture_count_table(spark, table).rows().groupBy("day", "branch_id")
            .agg(F.sum("captures").alias("captures"), F.count("client_id").alias("clients")))


def start_capture_count_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True,
                               processing_time: str = "0 seconds") -> StreamingQuery:
    """Start the windowed capture counts into ``table``; returns the query."""
    counted = capture_count_table(spark, table).create(checkpoint)
    return start_batches(read_capture_stream(spark, source, max_files_per_trigger), "append",
                         lambda rows, batch: counted.write(count_captures(rows), batch),
                         checkpoint, available_now, processing_time)


def run_capture_count_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume everything available under ``source`` and return the counts."""
    start_capture_count_stream(spark, source, table, checkpoint, max_files_per_trigger).awaitTermination()
    return capture_counts(spark, table)
