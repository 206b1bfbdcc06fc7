"""Main text of web pages, told apart by a linear-chain conditional random field.

Each leaf block of a page is main text or not.  A block's ancestors and the
look of its text speak for one or the other, and so does the label of the block
before it.  The weights are learned from pages whose main text is known; the
best labels of a page are found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.page_blocks import Block, Place, labelled_page, page_blocks

TRAINING_PAGES = 1000
TRAINING_STEPS = 200
STEP = 0.1
# Weight of the squared weights in the loss, per block.
PENALTY = 1e-5
_SENTENCE_END = re.compile(r"[.!?…。！？:;\"'”»)]$")


def _near_features(place: Place) -> list[str]:
    """The nearest marks with their distance, and the nearest name."""
    return [*(f"{i}{mark}" for i, mark in enumerate(place.near)), f"named {place.named}"]


def _text_features(block: Block) -> list[str]:
    size = len(block.text)
    return ["any", f"length {min(size.bit_length(), 10)}", f"linked {4 * block.linked // max(size, 1)}",
            f"sentence {bool(_SENTENCE_END.search(block.text))}", f"sign {'©' in block.text or '|' in block.text}"]


class BlockLabeller:
    """A trained field: weights of the features for main text, and of each pair of neighbours."""

    def __init__(self, pages: list[tuple[list[Block], list[bool]]]) -> None:
        self.numbers: dict[str, int] = {}
        pages = [page for page in pages if page[0]]
        length = max(len(blocks) for blocks, _ in pages)
        of, features = [], []
        labels = np.zeros((len(pages), length), int)
        there = np.zeros((len(pages), length), bool)
        for i, (blocks, main) in enumerate(pages):
            labels[i, :len(main)], there[i, :len(main)] = main, True
            for j, block in enumerate(blocks):
                for feature in [*block.place.marks(), *_near_features(block.place), *_text_features(block)]:
                    of.append(i * length + j)
                    features.append(self.numbers.setdefault(feature, len(self.numbers)))
        self._fit(np.array(of), np.array(features), labels, there)

    def _fit(self, of: np.ndarray, features: np.ndarray, labels: np.ndarray, there: np.ndarray) -> None:
        """Climb the likelihood of the labels with Adam; expectations come from forward and backward sums."""
        n, pairs = len(self.numbers), there[:, 1:]
        true_pairs = np.bincount((2 * labels[:, :-1] + labels[:, 1:])[pairs], minlength=4)
        weights, mean, spread = np.zeros((3, n + 4))
        for step in range(1, TRAINING_STEPS + 1):
            own = np.bincount(of, weights[features], there.size).reshape(there.shape)
            scores = np.stack([np.zeros_like(own), own], axis=2)
            moves = weights[n:].reshape(2, 2)
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for j in range(1, there.shape[1]):
                ahead[:, j] += np.logaddexp.reduce(ahead[:, j - 1, :, None] + moves, axis=1)
            last = there.shape[1] - 1
            for j in range(last - 1, -1, -1):
                coming = np.logaddexp.reduce(moves + (scores[:, j + 1] + behind[:, j + 1])[:, None, :], axis=2)
                behind[:, j] = np.where(there[:, j + 1, None], coming, 0)
            whole = np.logaddexp.reduce(ahead + behind, axis=2)
            main = np.exp(ahead[:, :, 1] + behind[:, :, 1] - whole)
            both = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - whole[:, 1:, None, None])
            slope = np.append(np.bincount(features, ((labels - main) * there).ravel()[of], n),
                              true_pairs - both[pairs].sum(axis=0).ravel()) / there.sum() - PENALTY * weights
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            weights += STEP * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        self.weights, self.moves = weights[:n].tolist() + [0.0], weights[n:].tolist()

    def _sum(self, features: Iterable[str]) -> float:
        return sum(self.weights[self.numbers.get(feature, -1)] for feature in features)

    def _place_score(self, place: Place) -> float:
        """The weight of a place's marks, which adds to that of the place around it."""
        todo = []
        while place.score is None and place.parent:
            todo.append(place)
            place = place.parent
        score = place.score or 0.0
        for place in reversed(todo):
            score = place.score = score + self._sum(place.fresh)
        return score

    def main_text(self, blocks: list[Block]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        (no_no, no_yes, yes_no, yes_yes), back = self.moves, []
        no = yes = 0.0
        for i, block in enumerate(blocks):
            own = self._place_score(block.place) + self._sum(_near_features(block.place)) + self._sum(_text_features(block))
            if i:
                back.append((yes + yes_no > no + no_no, yes + yes_yes > no + no_yes))
                no, yes = max(no + no_no, yes + yes_no), max(no + no_yes, yes + yes_yes)
            yes += own
        labels = [yes > no]
        for after_no, after_yes in reversed(back):
            labels.append(after_yes if labels[-1] else after_no)
        return labels[::-1] if blocks else []

    def extract(self, html: str) -> str:
        blocks = page_blocks(html)
        return "\n".join(block.text for block, main in zip(blocks, self.main_text(blocks)) if main)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages(page_id, url, html)`` with the main text of the whole page.

    Blocks are joined by line feeds, white space within a block becomes one
    space.  Missing and empty pages give an empty text.  Other columns are
    ignored, and an empty table gives no rows.
    """
    field = pages.sparkSession.sparkContext.broadcast(BlockLabeller([labelled_page(i) for i in range(TRAINING_PAGES)]))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [field.value.extract(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_pydict({
                "page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64())})

    whole = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return whole.mapInArrow(extracted, "page_id long, url string, text string, n_chars long")


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
