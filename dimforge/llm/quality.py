"""Quality rules whose thresholds follow the corpus.

Each text is measured with built-in column functions.  A quantile sketch per
language and source then tells what is usual there, and texts far outside of
it are dropped.  Sketches merge, so small sources borrow the one of their
language, and a large source is summarised where its rows lie.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import WHITE_SPACE, documents
from dimforge.session import written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
SYMBOLS = "#*$%&|<>"
# The range of a source counts as much as its language's at so many documents, and more with each further one.
EVEN_DOCUMENTS = 20
# The usual values are the closest half of all, so that junk in up to half of the texts doesn't widen them.
# A text is an outlier beyond them by so many times their distance, which counts
# as no less than the second expression: even sources lose nothing.
FENCE = 6.0
# Ranks that a sketch is read at, evenly spaced.
STEPS = 20
MEASURES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", "0.01"),
    "repeated_line_share": ("n_dup_lines / greatest(n_lines, 1)", "0.1"),
    # The mean of few words varies more.
    "word_length": ("word_chars / greatest(n_words, 1)", "greatest(0.25, 3.5 / sqrt(greatest(n_words, 1)))"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows that the text holds at least twice.

    Sorted by hash, equal windows are neighbours.  Their places are sorted
    again, and each adds the words that the place before doesn't cover.
    """
    n = WINDOW_WORDS

    def covered(places: Column) -> Column:
        shared = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.greatest(n - (b - a), F.lit(0)))
        return n * F.size(places) - F.aggregate(shared, F.lit(0), lambda total, x: total + x)

    def among(windows: Column) -> Column:
        def repeated(window: Column, i: Column) -> Column:
            before = (i > 0) & (F.get(windows, i - 1)["hash"] == window["hash"])
            return before | F.coalesce(F.get(windows, i + 1)["hash"] == window["hash"], F.lit(False))

        return _let(F.sort_array(F.transform(F.filter(windows, repeated), lambda window: window["place"])), covered)

    def compared(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("place")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(F.sort_array(placed), among))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - n),
                         lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(n))))
    return F.when(F.size(words) <= n, 0).otherwise(_let(hashes, compared))


def measured(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols and repeats for each row of ``docs(doc_id, text, lang, source)``."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id", "lang", "source",
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat"))).alias("w"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("kinds"))).alias("l"))
    return counted.select(
        "doc_id", "lang", "source", F.col("w.n_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.col("l.n") - F.col("l.kinds")).cast("long").alias("n_dup_lines"),
        F.col("w.n_repeat").cast("long").alias("n_repeat_words"), F.col("l.n").alias("n_lines"))


def _closest_half(sketch: Column) -> Column:
    """The ends ``low`` and ``high`` of the shortest range that holds half of a sketch's values."""
    ranks = F.array(*(F.lit(step / STEPS) for step in range(STEPS + 1)))

    def shortest(values: Column) -> Column:
        return F.array_min(F.zip_with(
            F.slice(values, 1, STEPS // 2 + 1), F.slice(values, STEPS // 2 + 1, STEPS // 2 + 1),
            lambda low, high: F.struct((high - low).alias("width"), low.alias("low"), high.alias("high"))))

    return _let(F.kll_sketch_get_quantile_double(sketch, ranks), shortest)


def usual_ranges(rows: DataFrame) -> DataFrame:
    """The usual values of each measure per language and source, from merged quantile sketches."""
    sketches = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(F.expr(value).cast("double")).alias(name) for name, (value, _) in MEASURES.items()))
    languages = sketches.groupBy(F.col("lang").alias("own")).agg(
        *(F.kll_merge_agg_double(name).alias(f"all_{name}") for name in MEASURES))
    both = sketches.join(languages, F.col("lang").eqNullSafe(F.col("own")))
    ranges = []
    own = F.col("n") / (F.col("n") + EVEN_DOCUMENTS)
    for name in MEASURES:
        source, language = _closest_half(F.col(name)), _closest_half(F.col(f"all_{name}"))
        ranges += [(own * source[end] + (1 - own) * language[end]).alias(f"{end}_{name}") for end in ("low", "high")]
    return both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *ranges)


def judge_quality(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text, lang, source)`` with its counts and whether it is kept.

    Texts with fewer than ``MIN_WORDS`` words, or with more than
    ``MAX_REPEATED_PERCENT`` of them in repeated windows, fail at once and
    don't shape the ranges.  The others are kept while every measure is within
    the range of their language and source; a missing language or source is a
    value like any other.  A missing text has no words.  Other columns are
    ignored, and an empty table gives no rows.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    rows = written(measured(docs).withColumn("base_failed", failed), "text-measures")
    usual = F.lit(True)
    for name, (value, least) in MEASURES.items():
        low, high = F.col(f"low_{name}"), F.col(f"high_{name}")
        reach = FENCE * F.greatest(high - low, F.expr(least).cast("double"))
        usual &= F.expr(value).between(low - reach, high + reach)
    ranges = usual_ranges(rows.where("NOT base_failed"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return rows.join(ranges, same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the quality of all documents."""
    return judge_quality(documents(spark, sf_dir))
