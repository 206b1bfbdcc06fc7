"""Joins of time spans without a nested loop over a key's rows.

The spans of a key on either side don't overlap each other.  Two spans share a
moment exactly if one of them is open when the other starts, so it is enough to
find the last span that started by then.  That takes one order of all starts,
made within each key and day, so a key with very many spans is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_last_started(rows: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """Each of ``rows(key, start, row)`` with the last of ``spans(key, start, span)`` that started by its start.

    ``span`` is NULL where none had.  Of spans that start together, the greatest counts.
    """
    both = (rows.select(key, "start", "row", F.lit(True).alias("is_row"))
            .unionByName(spans.select(key, "start", "span"), allowMissingColumns=True)
            .withColumn("day", F.date_trunc("day", "start")))
    in_day = Window.partitionBy(key, "day").orderBy("start", F.col("is_row").asc_nulls_first(), "span")
    days_before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("span").isNotNull(), F.struct("start", "span")))
    days = (both.groupBy(key, "day").agg(last.alias("last"))
            .select(key, "day", F.last("last.span", ignorenulls=True).over(days_before).alias("earlier")))
    found = both.withColumn("same_day", F.last("span", ignorenulls=True).over(in_day)).where("is_row")
    return found.join(days, [key, "day"]).select(key, "start", "row", F.coalesce("same_day", "earlier").alias("span"))


def overlaps(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Pairs of a span from ``left`` and one from ``right`` of the same key that share a moment.

    Both have the columns ``key``, ``start``, ``end`` (NULL: open) and others;
    spans include their start but not their end.  Returns ``key`` and the structs
    ``left`` and ``right``.
    """
    sides = []
    for rows in (left, right):
        others = [column for column in rows.columns if column not in (key, "start", "end")]
        lasting = rows.where("end IS NULL OR end > start")
        sides.append(lasting.select(key, "start", F.struct("start", "end", *others).alias("row")))
    found = []
    for name, rows, other, spans in (("left", sides[0], "right", sides[1]), ("right", sides[1], "left", sides[0])):
        pairs = (with_last_started(rows, spans.withColumnRenamed("row", "span"), key)
                 .where("span IS NOT NULL AND (span.end IS NULL OR span.end > start)"))
        if name == "right":
            # Spans that start together were found from the left.
            pairs = pairs.where("span.start < start")
        found.append(pairs.select(key, F.col("row").alias(name), F.col("span").alias(other)).select(key, "left", "right"))
    return found[0].union(found[1])
