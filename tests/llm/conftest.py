"""Made-up documents with the oddities that the text operators must bear."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "row string, kept string, print string, text_sha256 int, bucket string")


def _prose(pick: random.Random, words: int) -> str:
    vocabulary = ["the", "of", "harbour", "Stone", "river,", "light.", "über", "café", "and", "evening", "a"]
    return " ".join(pick.choices(vocabulary, k=words))


def odd_texts() -> list[str | None]:
    """Copies, near copies, shared lines, empty, missing, short and long texts."""
    pick = random.Random(5)
    base = [_prose(pick, n) for n in (1, 2, 3, 40, 120, 400, 6000)]
    line = "A line that Many documents share."
    passage = _prose(random.Random(9), 60)
    return [None, "", " \t\n", "\n\n", *base, *base, base[4].replace(" ", "\n"), base[4] + " End", base[5][7:],
            *(f"{_prose(pick, 30)}\n  {line.upper()}\t\n{_prose(pick, 5)}\n{line}" for _ in range(5)),
            *(f"{_prose(pick, 20)} {passage} {_prose(pick, 20)}" for _ in range(4)), passage, "x" * 3000, "x" * 150,
            "12345", "日本語のテキスト", "###$$$ " * 80, "a\x1cb c"]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int, str | None]]:
    ids = list(range(10, 10 + len(odd_texts())))
    random.Random(1).shuffle(ids)
    return list(zip(ids, odd_texts()))


def _table(spark, rows):
    return spark.createDataFrame([(i, text, "en", None, None, "r", "k", "p", 1, "b") for i, text in rows],
                                 SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return _table(spark, odd_rows)


@pytest.fixture(scope="session")
def repeated_docs(spark):
    """Rows that repeat ids, with equal and with other texts, and rows without an id."""
    text = _prose(random.Random(3), 80)
    return _table(spark, [(1, text), (1, text), (1, text + " more"), (None, text), (None, text), (2, None), (2, "")])


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
