"""Approximate profiles of the master captures, in bounded memory.

Each job aggregates one mergeable sketch per group, so its memory per task is
fixed whatever the number of rows or of distinct values, and partial sketches
are merged after the shuffle:

* distinct clients per branch: a HyperLogLog sketch (``hll_sketch_agg``);
* dominant city codes: a frequent-items sketch (``approx_top_k``);
* opening-date quartiles per broker: a quantile sketch (``percentile_approx``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.text import is_eight_digit_date, strip
from dimforge.sources.staging import read_staging


def approx_distinct_clients_by_branch(spark: SparkSession, staging_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-empty stripped client ids per stripped branch code.

    The HyperLogLog sketch keeps exact coupons while a group is small and
    switches to ``2 ** lg_config_k`` registers (about 1% relative error at
    the default) only when it grows, so small branches are counted exactly.
    """
    m = read_staging(spark, staging_dir, "ctp_investor")
    client = strip("investorid")
    sketches = (m.groupBy(strip("departmentid").alias("branch_id"))
                 .agg(F.hll_sketch_agg(F.when(client != "", client), lg_config_k).alias("sketch")))
    return sketches.select("branch_id", F.hll_sketch_estimate("sketch").cast("double").alias("approx_clients"))


def approx_city_heavy_hitters(spark: SparkSession, staging_dir: str, report_share: float = 0.01,
                              ignore_share: float = 0.005, max_items_tracked: int = 8192) -> DataFrame:
    """City codes held by a large share of master rows, with estimated row counts.

    The sketch tracks at most ``max_items_tracked`` items per task; its count
    error is a small fraction of all rows (a few per ten thousand at the
    default).  Codes are reported when their estimate reaches the midpoint of
    ``ignore_share`` and ``report_share`` of all rows, so every code at or
    above ``report_share`` is reported and none below ``ignore_share`` is.
    """
    m = read_staging(spark, staging_dir, "ctp_investor")
    top = math.ceil(1 / ignore_share)
    threshold = (report_share + ignore_share) / 2
    sketch = m.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(city, {top}, {max_items_tracked})").alias("items"))
    return (sketch.select("n", F.explode("items").alias("i"))
                  .where(F.col("i.item").isNotNull() & (F.col("i.count") >= F.col("n") * threshold))
                  .select(F.col("i.item").alias("city"), F.col("i.count").cast("bigint").alias("approx_rows")))


def approx_open_date_quartiles(spark: SparkSession, staging_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of eight-digit opening dates per stripped broker id.

    Dates are ranked as integers (``yyyyMMdd`` orders like the date) and the
    results turned back into eight-digit strings; each is one of the group's
    values, with rank error about ``1 / accuracy`` of the group's size.
    """
    m = read_staging(spark, staging_dir, "ctp_investor")
    d = strip("opendate")
    q = (m.where(is_eight_digit_date(d))
          .groupBy(strip("brokerid").alias("brokerid"))
          .agg(F.percentile_approx(d.cast("int"), [0.25, 0.5, 0.75], accuracy).alias("q")))
    return q.select("brokerid", *[F.lpad(F.col("q")[i].cast("string"), 8, "0").alias(name)
                                  for i, name in enumerate(["p25", "p50", "p75"])])
