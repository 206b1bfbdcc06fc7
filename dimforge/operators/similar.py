"""Pairs of strings that differ in few characters, without comparing all pairs.

Strings that are one edit apart are joined on what they have in common.  If a
character is replaced, the same text stays when it is left out at the same place
of both; if one is inserted, the shorter string stays when it is left out.  Such
joins meet only pairs that are similar, however many strings end alike.

Longer strings may differ in several edits.  They still share most of their pairs
of neighbouring characters.  Ordered by how rare they are, one of the first few of
them must be shared, so these strings are joined on those only, and the candidates
are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.session import written

GRAM_CHARS = 2
# A gram is frequent if it makes up more than this part of all; there are at most as many of them.
FREQUENT_PART = 4096


def _with_rarest_grams(strings: DataFrame, column: str, chars_per_edit: int) -> DataFrame:
    """Strings with those of their grams that a similar string can't lack all of.

    An edit touches at most ``GRAM_CHARS`` grams, so of one gram more than the
    edits can touch, one stays.
    """
    grams = written(strings.select(column, F.explode(F.expr(
        f"transform(sequence(1, length({column}) - {GRAM_CHARS - 1}), i -> substring({column}, i, {GRAM_CHARS}))"))
        .alias("gram")), "grams")
    frequent = grams.groupBy("gram").agg(F.count("*").alias("times")).where(
        F.col("times") > F.lit(grams.count() / FREQUENT_PART))
    ordered = (grams.join(F.broadcast(frequent), "gram", "left").groupBy(column)
               .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "gram"))).alias("g")))
    # The longest partner has as many characters more as edits are allowed.
    edits = F.floor(F.length(column) / (chars_per_edit - 1)).cast("int")
    return ordered.select(column, F.array_distinct(F.slice("g.gram", F.lit(1), GRAM_CHARS * edits + 1)).alias("grams"))


def _one_edit_apart(strings: DataFrame, column: str) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct strings that one edit turns into each other."""
    shortened = strings.select(column, F.posexplode(F.expr(
        f"transform(sequence(1, length({column})), i -> concat(left({column}, i - 1), substring({column}, i + 1)))"))
        .alias("at", "rest"))
    a, b = (shortened.select(F.col(column).alias(side), "at", "rest") for side in ("a", "b"))
    # A string has as many rows here as characters, which Spark's estimates miss, so neither side may be broadcast.
    replaced = a.join(b.hint("merge"), ["at", "rest"]).where("a < b").select("a", "b")
    # Leaving out any character of a run gives the same text, so the last one stands for all.
    last_of_run = F.expr(f"substring({column}, at + 1, 1) <> substring({column}, at + 2, 1)")
    inserted = (shortened.where(last_of_run).select(F.col(column).alias("longer"), "rest")
                .join(strings.select(F.col(column).alias("rest")).hint("merge"), "rest")
                .select(F.least("longer", "rest").alias("a"), F.greatest("longer", "rest").alias("b")))
    return replaced.union(inserted)


def _some_edits_apart(strings: DataFrame, column: str, chars_per_edit: int) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, within the edits that the length of the longer string allows."""
    keyed = written(_with_rarest_grams(strings, column, chars_per_edit), "rarest-grams")
    sides = [keyed.select(F.col(column).alias(side), F.col("grams").alias(f"{side}_grams"), F.explode("grams").alias("gram"))
             for side in ("a", "b")]
    edits = f"greatest(length(a), length(b)) div {chars_per_edit}"
    return (sides[0].join(sides[1], "gram").where("a < b").where(f"abs(length(a) - length(b)) <= {edits}")
            # Each pair counts at the first gram that it shares.
            .where("array_intersect(a_grams, b_grams)[0] = gram")
            .where(f"levenshtein(a, b) <= {edits}").select("a", "b"))


def similar_pairs(strings: DataFrame, column: str, chars_per_edit: int = 10) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of different strings that few edits turn into each other.

    An edit inserts, deletes or replaces one character; one is allowed per
    ``chars_per_edit`` full characters of the longer string.
    """
    # Shorter ones have no partner for which an edit is allowed.
    long_enough = written(strings.select(column).where(F.length(column) >= chars_per_edit - 1).distinct(), "strings")
    longer = F.greatest(F.length("a"), F.length("b"))
    one_edit = _one_edit_apart(long_enough.where(F.length(column) < 2 * chars_per_edit), column)
    several = _some_edits_apart(long_enough.where(F.length(column) >= 2 * chars_per_edit - 2), column, chars_per_edit)
    return (one_edit.where(longer >= chars_per_edit)
            .union(several.where(longer >= 2 * chars_per_edit)))
