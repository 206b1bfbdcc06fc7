"""Reusable data-quality operators over staging tables.

Each operator is an aggregate or a semi/anti join, planned so that a hot key
(one branch or one repeated row holding a large share of all rows) never lands
whole in one task: counts are pre-aggregated map-side before the shuffle, and
distinct counts are planned by Spark as a two-level aggregate on
``(group, value)`` and then ``group``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.text import PROFILE_WHITESPACE, is_blank, is_padded, strip

# Unicode white space other than U+0020: tab, line feed, vertical tab, form
# feed, carriage return, next line, no-break space, ogham space mark, the
# en quad .. hair space range, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
OTHER_WHITESPACE = ("\t\n\u000b\u000c\r\u0085\u00a0\u1680"
                    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
                    "\u2028\u2029\u202f\u205f\u3000")
ALL_WHITESPACE = " " + OTHER_WHITESPACE


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def count_if(cond: Column) -> Column:
    """Rows that meet ``cond``; 0 for an empty table."""
    return F.count(F.when(cond, 1))


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct; NULL fields compare equal when grouping."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def repeated_keys(df: DataFrame, key: Column) -> DataFrame:
    """Keys held by two or more rows: ``key, rows, distinct_rows``.

    NULL keys are not reported.  ``distinct_rows`` counts distinct whole rows.
    """
    return (df.select(key.alias("key"), whole_row(df).alias("row"))
              .where(F.col("key").isNotNull())
              .groupBy("key")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("row").alias("distinct_rows"))
              .where(F.col("rows") >= 2))


def key_whitespace(df: DataFrame, key: str) -> DataFrame:
    """One row of key padding counts for a table."""
    k = F.col(key)
    other = f"[{OTHER_WHITESPACE}]"
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(k.isNull()).alias("null_keys"),
        count_if(k.isNotNull() & (strip(k) != k)).alias("space_padded"),
        count_if(k.isNotNull() & k.rlike(f"^{other}|{other}$")).alias("other_padded"),
        count_if(k.isNotNull() & is_blank(k, ALL_WHITESPACE)).alias("blank_keys"),
    )


def column_profile(df: DataFrame, columns: list[str], chars: str = PROFILE_WHITESPACE) -> DataFrame:
    """Per column: rows, NULLs, blanks, padded values and distinct values.

    The table is unpivoted to ``(column_name, value)`` so that one aggregate
    profiles every column; the exact distinct count is then a two-level
    aggregate keyed by ``(column_name, value)``, spread over all tasks.  An
    empty table has one row of zeros per column.
    """
    long = df.unpivot([], columns, "column_name", "value")
    v = F.col("value")
    found = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(v.isNull()).alias("nulls"),
        count_if(v.isNotNull() & is_blank(v, chars)).alias("blanks"),
        count_if(v.isNotNull() & is_padded(v, chars)).alias("padded"),
        F.count_distinct(v).alias("distinct_values"),
    )
    names = df.sparkSession.createDataFrame([(column,) for column in columns], "column_name string")
    return names.join(found, "column_name", "left").fillna(0)


def exact_repeats(df: DataFrame) -> DataFrame:
    """Whole rows stored two or more times, with their number of copies.

    Grouping by every column collapses copies map-side first, so a row copied
    millions of times costs one partial count per task.
    """
    return (df.groupBy(*[F.col(f"`{c}`") for c in df.columns])
              .agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))


def flag_exists(df: DataFrame, key: Column, other: DataFrame, other_key: Column, flag: str) -> DataFrame:
    """Add ``flag``: whether some ``other`` row has ``other_key`` equal to ``key``.

    ``other`` is reduced to its distinct keys first, so the left join never
    multiplies rows of ``df``.
    """
    keys = other.select(other_key.alias("__flag_key")).where(F.col("__flag_key").isNotNull()).distinct()
    return (df.join(keys.withColumn("__flag_hit", F.lit(True)), key == F.col("__flag_key"), "left")
              .withColumn(flag, F.coalesce(F.col("__flag_hit"), F.lit(False)))
              .drop("__flag_key", "__flag_hit"))


def sorted_distinct(c: Column) -> Column:
    """Distinct values of a group sorted by code point (binary string order)."""
    return F.array_sort(F.collect_set(c))
