"""Joining a master table to its required and optional sources on one key.

Every join uses the master's raw key, so the master is shuffled once and each
source once: after the first sort-merge join the output stays hash-partitioned
on the master key and the later joins reuse that partitioning.  Required
sources are joined first (inner joins shrink the row count early); the order
does not change the result because all joins share the master key.  Columns of
each table are prefixed with the table's short name, so same-named columns
stay apart.

NULL keys never match.  Spark infers ``IsNotNull`` on the join keys and drops
such rows before the shuffle.  A key holding a large share of the master (a
blank id, say) would put all its rows in one task of every join in the
chain, so such hot keys are found first with a bounded sketch and salted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.functions.text import strip


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """All columns of ``df`` renamed to ``<prefix>_<name>``."""
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}_{c}") for c in df.columns])


@dataclass
class Side:
    """A source joined to the master: its short name, rows, key and join kind."""

    name: str
    df: DataFrame
    key: str
    required: bool = False


# A key holding at least this many master rows is spread over salt buckets.
DEFAULT_HOT_KEY_ROWS = 2_000_000
DEFAULT_SALT_BUCKETS = 64
# Most keys the hot-key sketch reports (a bounded list).
MAX_HOT_KEYS = 1000


def hot_keys(df: DataFrame, key: str, min_rows: int, max_keys: int = MAX_HOT_KEYS) -> list[str]:
    """Keys holding at least ``min_rows`` rows, from one frequent-items sketch pass.

    The sketch reads only the key column and keeps bounded state per task; the
    answer holds at most ``max_keys`` keys.
    """
    items = (df.select(F.expr(f"approx_top_k(`{key}`, {max_keys}, {max(4 * max_keys, 8192)})").alias("top"))
               .select(F.explode("top").alias("i"))
               .where(F.col("i.item").isNotNull() & (F.col("i.count") >= min_rows))
               .select(F.col("i.item").cast("string").alias("k")))
    return [r.k for r in items.collect()]


def assemble(master: DataFrame, key: str, sides: list[Side], master_name: str = "m",
             hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
             salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Master rows joined to every side on ``master.key == side.key``.

    Required sides are inner-joined (master rows without a match vanish);
    optional sides are left-joined (unmatched master rows stay, with NULLs).
    Repeated keys multiply rows: a master row yields
    ``prod(required matches) * prod(max(1, optional matches))`` rows.

    Hot keys (at least ``hot_key_rows`` master rows, found by a sketch pass)
    are salted: their master rows are spread over ``salt_buckets`` buckets
    and the side rows of those keys are repeated once per bucket, so no task
    receives a whole hot key.  ``hot_key_rows=None`` skips the check.
    """
    hot = hot_keys(master, key, hot_key_rows) if hot_key_rows else []
    out = prefixed(master, master_name)
    master_key = F.col(f"{master_name}_{key}")
    salt_col = f"{master_name}__salt"
    if hot:
        is_hot = master_key.isin(hot)
        out = out.withColumn(salt_col, F.when(is_hot, F.floor(F.rand(7) * salt_buckets)).otherwise(0).cast("int"))
    for side in sorted(sides, key=lambda s: not s.required):
        side_df = prefixed(side.df, side.name)
        side_key = F.col(f"{side.name}_{side.key}")
        cond = master_key == side_key
        if hot:
            side_salt = f"{side.name}__salt"
            buckets = F.when(side_key.isin(hot), F.sequence(F.lit(0), F.lit(salt_buckets - 1))).otherwise(F.array(F.lit(0)))
            side_df = side_df.withColumn(side_salt, F.explode(buckets))
            cond = cond & (F.col(salt_col) == F.col(side_salt))
        out = out.join(side_df, cond, "inner" if side.required else "left")
        if hot:
            out = out.drop(f"{side.name}__salt")
    return out.drop(salt_col) if hot else out


def cleaned_side(df: DataFrame, key: str, values: list[str], key_name: str = "investorid") -> DataFrame:
    """A side table with its key and values stripped, the key renamed to ``key_name``."""
    return df.select(strip(key).alias(key_name), *[strip(v).alias(v) for v in values])


def home_currency(column: str, currency: str = "CNY") -> Column:
    """Whether a stored currency is the home currency; a missing one counts as home."""
    return F.coalesce(strip(column), F.lit(currency)) == F.lit(currency)


def home_currency_accounts(accounts: DataFrame, currency: str = "CNY") -> DataFrame:
    """Accounts in the home currency, a missing currency counting as home.

    The currency is stripped of U+0020 and compared case-sensitively, so
    ``' CNY '`` is kept while ``'cny'``, ``''`` and a value with other padding
    are dropped.  The filter runs before any join, so it never removes a
    master row.  The capture time is carried along; unused, it is pruned.
    """
    return (accounts
            .select(strip("accountid").alias("investorid"),
                    strip("password").alias("password"),
                    F.coalesce(strip("currencyid"), F.lit(currency)).alias("currencyid"),
                    "ods_load_ts")
            .where(F.col("currencyid") == F.lit(currency)))
