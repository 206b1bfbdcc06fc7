"""Prepare a corpus for training: from raw documents to packed sequences.

Every stage is a function ``(spark, docs, sf_dir)`` that works on all documents
which the stage before it kept.  ``run`` writes each stage's result to the
shared work area and reads it again, so a lost executor or a stopped run costs
one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import exact_dedup, language, packing, personal_data, simhash
from dimforge.llm.common import documents, ordered_rows, unused_name
from dimforge.session import written


# A text stays if its language is at least this likely, so no two languages can both be it.
MIN_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language can be told, and fill in where ``lang`` is missing.

    Missing texts and those without a letter go, and so do texts that look like
    several known languages or none.  Where no document is labelled, no language
    can be told, and every text with a letter stays.  An empty table stays empty.
    """
    trees = language.learn_languages(docs)
    if not trees.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Spark repeats deterministic functions wherever their result is used.
    predict = language.language_predictor(spark, trees).asNondeterministic()
    found = unused_name(docs, "found")
    told = docs.withColumn(found, predict("text")).where(
        (F.col(found)["lang_pred"] != language.UNDETERMINED) & (F.col(found)["score"] >= MIN_LANGUAGE_SCORE))
    return told.withColumn("lang", F.coalesce("lang", F.col(found)["lang_pred"])).select(docs.columns)


def _keep(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose numbers ``decide`` returns as ``doc_id``.

    ``decide`` gets a unique number as each row's id, so that repeated ids
    can't mix rows up.
    """
    row = unused_name(docs, "row")
    rows = ordered_rows(docs, row)
    kept = decide(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the longest as written, then the one with the smallest id.

    Missing texts count as empty and so as equal; repeated rows count as copies.  An empty table stays empty.
    """
    return _keep(docs, lambda rows: exact_dedup.exact_duplicates(rows).where("kept"))


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Missing texts count as empty; rows without an id come last.  An empty table stays empty.
    """
    return _keep(docs, lambda rows: simhash.near_duplicates(rows).where("doc_id = component_id"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask e-mail and IP addresses, card and phone numbers, and count the characters anew."""
    masked = docs.withColumn("text", personal_data.masked_texts()("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences; each piece comes with its token ids.

    A missing or empty text is an end mark alone.  Repeated rows are packed each.  An empty table gives no pieces.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", dissimilar_texts),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
