"""Operators over repeated captures of the same client.

A client is captured again whenever its data changes, rows may arrive late and
some are stored twice.  The key of a capture is its stripped client id; its
order is ``(ods_load_ts, raw id)`` - the capture time, with the raw id (binary,
that is code point, order) breaking ties between different spellings of the
same client.  Rows equal in both are copies.

``latest_per_key`` is an aggregate of ``max(struct(order, values))``, which
Spark combines map-side: a client captured millions of times contributes one
partial maximum per task, and the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.text import strip

# Tracked client values: stored column and the name used downstream.
TRACKED = [("mobile", "mobile"), ("email", "email"), ("isactive", "isactive"), ("risklevel", "risk_level")]
TRACKED_NAMES = [out for _, out in TRACKED]
LATEST_COLUMNS = ["client_id", *TRACKED_NAMES, "last_load_ts"]
# Keyed captures as stored: the raw id orders equal capture times.
KEYED_SCHEMA = T.StructType([T.StructField(c, T.TimestampType() if c == "load_ts" else T.StringType(), True)
                             for c in ["client_id", "load_ts", "source_id", *TRACKED_NAMES]])


def captures(master: DataFrame) -> DataFrame:
    """Master rows as keyed captures: key, order, and stripped tracked values.

    Rows whose stripped id is empty are skipped (they identify no client).
    """
    return (master.select(strip("investorid").alias("client_id"),
                          F.col("ods_load_ts").alias("load_ts"),
                          F.col("investorid").alias("source_id"),
                          *[strip(src).alias(out) for src, out in TRACKED])
                  .where(F.col("client_id") != ""))


def latest_per_key(caps: DataFrame) -> DataFrame:
    """The latest capture of every key, keeping the order columns for later merges."""
    return (caps.groupBy("client_id").agg(F.max(F.struct("load_ts", "source_id", *TRACKED_NAMES)).alias("v"))
                .select("client_id", "v.load_ts", "v.source_id", *[f"v.{n}" for n in TRACKED_NAMES]))


def as_latest_table(state: DataFrame) -> DataFrame:
    """The keyed client table's public columns."""
    return state.select("client_id", *TRACKED_NAMES, F.col("load_ts").alias("last_load_ts"))


def versions(caps: DataFrame, bucket: str = "day", names: list[str] = TRACKED_NAMES) -> DataFrame:
    """Validity intervals of the values in columns ``names`` per key (type 2 history).

    Exact copies are removed first.  A version starts at a key's first capture
    and at every capture whose tracked values differ from the previous
    capture's (NULL equal to NULL); it ends where the next version starts.

    The previous and next captures are found within ``(key, bucket)`` groups
    (``bucket`` truncates the capture time), and across bucket boundaries
    through a small table of each bucket's last capture and first version.
    A client captured a great many times is thus spread over its buckets
    instead of being ordered in one task.
    """
    vals = F.struct(*names)
    order = ["load_ts", "source_id"]
    d = (caps.dropDuplicates(["client_id", "load_ts", "source_id"])
             .withColumn("bucket", F.date_trunc(bucket, "load_ts")))
    in_bucket = Window.partitionBy("client_id", "bucket").orderBy(*order)
    by_bucket = Window.partitionBy("client_id").orderBy("bucket")

    d = d.withColumn("prev_in_bucket", F.lag(vals).over(in_bucket))
    last = (d.groupBy("client_id", "bucket").agg(F.max(F.struct(*order, vals.alias("v"))).alias("last"))
             .withColumn("prev_bucket_last", F.lag("last.v").over(by_bucket))
             .select("client_id", "bucket", "prev_bucket_last"))
    d = d.join(last, ["client_id", "bucket"])
    first_in_bucket = F.lag("load_ts").over(in_bucket).isNull()
    prev = F.when(first_in_bucket, F.col("prev_bucket_last")).otherwise(F.col("prev_in_bucket"))
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(prev[n])
    starts = d.withColumn("is_start", prev.isNull() | ~same).where(F.col("is_start"))

    starts = starts.withColumn("next_in_bucket", F.lead("load_ts").over(in_bucket))
    first = (starts.groupBy("client_id", "bucket").agg(F.min("load_ts").alias("first_start"))
                   .withColumn("next_bucket_first", F.lead("first_start").over(by_bucket))
                   .select("client_id", "bucket", "next_bucket_first"))
    starts = starts.join(first, ["client_id", "bucket"])
    return (starts.select("client_id", *names, F.col("load_ts").alias("valid_from"),
                          F.coalesce("next_in_bucket", "next_bucket_first").alias("valid_to"))
                  .withColumn("is_current", F.col("valid_to").isNull()))


def changed_columns(old: str, new: str) -> Column:
    """Names of tracked values that differ between two structs, NULL equal to NULL."""
    return F.array_compact(F.array(*[
        F.when(~F.col(f"{old}.{n}").eqNullSafe(F.col(f"{new}.{n}")), F.lit(n)) for n in TRACKED_NAMES]))
