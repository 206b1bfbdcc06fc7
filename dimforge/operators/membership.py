"""Telling the rows of some keys from all others without shuffling them.

The keys are noted in words of 64 bits, three bits for each key.  The words are
bounded in number, so every task can have them.  They know all of the keys and
take a few others for keys; those others are listed once, from the keys alone,
which makes the answer exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.session import checked_broadcast, written

# Some 50 MB once broadcast.  More keys than bits cost time, never a wrong answer.
WORDS = 1 << 20


class KeySet:
    """The non-null ``keys`` of a one-column DataFrame, to be looked up in larger ones."""

    def __init__(self, keys: DataFrame, words: int = WORDS) -> None:
        self.size = words
        self.keys = keys.toDF("set_key")
        word, mask = self._place(F.col("set_key"))
        self.words = written(self.keys.groupBy(word.alias("set_word")).agg(F.bit_or(mask).alias("set_bits")), "key-words")

    def _place(self, key: Column) -> tuple[Column, Column]:
        """The word that notes a key, and the key's bits in it."""
        hashed = F.xxhash64(key)
        bits = [F.call_function("shiftleft", F.lit(1).cast("long"),
                                F.shiftrightunsigned(hashed, shift).bitwiseAND(F.lit(63)).cast("int"))
                for shift in (0, 6, 12)]
        return (F.pmod(F.shiftrightunsigned(hashed, 18), F.lit(self.size)),
                bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]))

    def likely(self, df: DataFrame, key: Column) -> DataFrame:
        """The rows of ``df`` whose ``key`` is in the set, and a few others."""
        word, mask = self._place(key)
        noted = (word == F.col("set_word")) & (F.col("set_bits").bitwiseAND(mask) == mask)
        return df.where(key.isNotNull()).join(F.broadcast(self.words), noted, "left_semi")

    def mistaken(self, keys: DataFrame) -> DataFrame:
        """Those of the one-column ``keys`` that ``likely`` keeps though they are not in the set."""
        found = self.likely(keys.toDF("other_key"), F.col("other_key")).distinct()
        others = found.join(self.keys, F.col("other_key") == F.col("set_key"), "left_anti")
        return checked_broadcast(written(others, "mistaken-keys"))

    def within(self, df: DataFrame, key: Column, mistaken: DataFrame) -> DataFrame:
        """The rows of ``df`` whose ``key`` is in the set; ``mistaken`` must cover the keys of ``df``."""
        return self.likely(df, key).join(mistaken, key == F.col("other_key"), "left_anti")

    def outside(self, df: DataFrame, key: Column, mistaken: DataFrame) -> DataFrame:
        """All other rows of ``df``, those without a key included."""
        word, mask = self._place(key)
        noted = key.isNotNull() & (F.col("set_bits").bitwiseAND(mask) == mask)
        return (df.join(F.broadcast(self.words), word == F.col("set_word"), "left")
                .join(mistaken, key == F.col("other_key"), "left")
                .where(~F.coalesce(noted, F.lit(False)) | F.col("other_key").isNotNull())
                .select(*[df[f"`{column}`"] for column in df.columns]))
