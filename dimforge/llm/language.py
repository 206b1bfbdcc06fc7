"""Language identification by prediction with partial matching.

For every language, byte contexts of up to three bytes form a tree of counts.
A byte costs what its longest known context says; a context that has not seen
the byte pays for an escape and asks the next shorter one.  After training the
counts are frozen, so the cost of a byte depends on nothing but the byte and
the three before it.  A text's language is the one that codes it shortest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import documents

# Bytes of context, and labelled documents that a language is learned from.
MAX_CONTEXT = 3
DOCUMENTS_PER_LANGUAGE = 400
# Bytes scored at a time, and bytes that the confidence of a long text rests on.
CHUNK_BYTES = 1 << 20
EVIDENCE_BYTES = 50
UNDETERMINED = "und"
PREDICTION = "lang_pred string, score double"


def _grams(text: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes up to each position after the padding, as one number."""
    grams = np.zeros(len(text) - MAX_CONTEXT, np.uint32)
    for back in range(size - 1, -1, -1):
        grams = grams << np.uint32(8) | text[MAX_CONTEXT - back:len(text) - back]
    return grams


def _padded(texts: list[bytes]) -> np.ndarray:
    """All texts in one array, each after line feeds as its first context."""
    pad = b"\n" * MAX_CONTEXT
    return np.frombuffer(pad + b"".join(text + pad for text in texts), np.uint8)


class ContextTrees:
    """Frozen context trees of several languages.

    ``grams[k]`` are the known byte strings of a k-byte context and the byte
    after it, sorted, and ``bits[k]`` their code lengths per language.
    ``contexts[k]`` and ``escapes[k]`` hold the contexts and what an escape
    from them costs; it costs nothing where a language lacks the context.
    """

    def __init__(self, texts: dict[str, list[bytes]]) -> None:
        self.languages = sorted(texts)
        self.grams, self.bits, self.contexts, self.escapes = [], [], [], []
        padded = [_padded([text.lower() for text in texts[language]]) for language in self.languages]
        for order in range(MAX_CONTEXT + 1) if padded else ():
            counted = [np.unique(_grams(text, order + 1), return_counts=True) for text in padded]
            known = np.arange(256, dtype=np.uint32) if not order else np.unique(np.concatenate([g for g, _ in counted]))
            counts = np.zeros((len(known), len(padded)))
            for i, (grams, n) in enumerate(counted):
                counts[np.searchsorted(known, grams), i] = n
            contexts, of = np.unique(known >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(padded)))
            np.add.at(total, of, counts)
            np.add.at(kinds, of, counts > 0)
            escapes = np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1))
            shorter = np.full((256, len(padded)), 8.0) if not order else \
                self._bits(known & np.uint32((1 << 8 * order) - 1), order - 1)
            seen = np.log2(np.maximum(total + kinds, 1)[of] / np.maximum(counts, 1))
            self.grams.append(known)
            self.bits.append(np.where(counts > 0, seen, escapes[of] + shorter).astype(np.float32))
            self.contexts.append(contexts)
            self.escapes.append(escapes.astype(np.float32))

    def _bits(self, grams: np.ndarray, order: int) -> np.ndarray:
        """The code length of each gram's last byte, one column per language."""
        at = np.minimum(np.searchsorted(self.grams[order], grams), len(self.grams[order]) - 1)
        bits = self.bits[order][at]
        new = np.flatnonzero(self.grams[order][at] != grams)
        if len(new):
            bits[new] = self._bits(grams[new] & np.uint32((1 << 8 * order) - 1), order - 1)
            context = grams[new] >> np.uint32(8)
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            known = self.contexts[order][at] == context
            bits[new[known]] += self.escapes[order][at[known]]
        return bits

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text, whatever its length."""
        result, first, size = np.zeros((len(texts), len(self.languages))), 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= CHUNK_BYTES or end == len(texts):
                result[first:end] = self._sums(texts[first:end])
                first, size = end, 0
        return result

    def _sums(self, texts: list[bytes]) -> np.ndarray:
        result = np.zeros((len(texts), len(self.languages)))
        sizes = np.array([len(text) for text in texts])
        text = _padded([text.lower() for text in texts])
        of = np.repeat(np.arange(len(texts)), sizes + MAX_CONTEXT)
        own = np.ones(len(of), bool)
        own[(np.cumsum(sizes + MAX_CONTEXT)[:, None] - np.arange(1, MAX_CONTEXT + 1)).ravel()] = False
        for at in range(0, len(of), CHUNK_BYTES):
            part = of[at:at + CHUNK_BYTES]
            bits = self._bits(_grams(text[at:at + len(part) + MAX_CONTEXT], MAX_CONTEXT + 1), MAX_CONTEXT)
            bits[~own[at:at + len(part)]] = 0
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            result[part[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.float64)
        return result

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """The language of each text, and how clearly it beats the others.

        The score is the language's share of the probability when every text
        counts as ``EVIDENCE_BYTES`` bytes at most, so that long texts in two
        languages don't look certain.
        """
        letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        if not self.languages or not letters.any():
            return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))],
                                              ["lang_pred", "score"])
        raw = texts.fill_null("").cast(pa.binary()).to_pylist()
        bits = self.code_lengths(raw)
        sizes = np.array([max(len(text), 1) for text in raw])
        bits *= (np.minimum(sizes, EVIDENCE_BYTES) / sizes)[:, None]
        score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        best = np.array(self.languages, object)[bits.argmin(axis=1)]
        return pa.StructArray.from_arrays([pa.array(np.where(letters, best, UNDETERMINED), pa.string()),
                                           pa.array(np.where(letters, score, 0.0))], ["lang_pred", "score"])


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, which training never sees; a missing id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_languages(docs: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> ContextTrees:
    """Context trees from a random sample of ``docs(doc_id, text, lang)`` that aren't held out.

    Each language gives about ``documents_per_language`` whole documents, or
    all that it has.  Rows without language or text teach nothing.
    """
    labelled = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, min(1.0, documents_per_language / count)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1 << 30)) / float(1 << 30)
    texts: dict[str, list[bytes]] = {}
    for row in labelled.where(draw < share).select("lang", "text").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"].encode())
    return ContextTrees(texts)


def language_predictor(spark: SparkSession, trees: ContextTrees):
    """A column function that gives ``(lang_pred, score)`` for a text column."""
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf(PREDICTION)
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame(dict(zip(("lang_pred", "score"), shared.value.predict(
                pa.array(part, pa.string(), from_pandas=True)).flatten())))

    return predict


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every row of ``docs(doc_id, text, lang)`` from its whole text.

    Texts that are missing or have no letter are ``und`` with score 0, and so
    is everything when no row is labelled.  Other columns are ignored.  An
    empty table gives no rows.
    """
    predict = language_predictor(docs.sparkSession, learn_languages(docs))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict("text").alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def identify_document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document."""
    return identify_languages(documents(spark, sf_dir))
