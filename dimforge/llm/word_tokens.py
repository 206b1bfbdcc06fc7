"""Token ids of whole texts, with the words already seen looked up."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

import numpy as np
from tokenizers import Tokenizer

# Words remembered per process, at some 200 bytes each.
KNOWN_WORDS = 600_000
WORDS_AT_A_TIME = 1000
# A full stop or comma that ends a word is a token of its own.
_STOP = re.compile(r"[.,](?<=[^\W_].)(?=\s)")
# White space as the tokenizer sees it; str.split() takes these four for white space too.
_WHITE = re.compile(r"[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


class WordTokenizer:
    """Encodes like a tokenizer file whose tokens never reach across white space.

    The file must lower-case its input and mark the ends of words with
    ``</w>``.  Ids come as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        return [b"".join(map(self.known.__getitem__, words)) for words in self._learned(texts)]

    def _learned(self, texts: list[str]) -> list[list[str]]:
        split = [self._words(text) for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = set().union(*split)
        letters, others = [], []
        for word in new:
            (letters if self._is_letters(word) else others).append(word)
        for at in range(0, len(letters), WORDS_AT_A_TIME):
            part = letters[at:at + WORDS_AT_A_TIME]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, "<u4")
            ends = 4 * np.flatnonzero(self.ends_word[ids]) + 4
            if len(ends) != len(part):
                # The tokenizer's tables hold fewer letters than Python's and part a word at the others.
                others += part
                continue
            raw = ids.tobytes()
            self.known.update(zip(part, [raw[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())], strict=True))
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        return split

    @staticmethod
    def _is_letters(word: str) -> bool:
        """Whether a word has only letters once normalised, which turns some letters into a letter and a mark."""
        return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())

    @staticmethod
    def _words(text: str) -> list[str]:
        """Parts of a text that encode alike wherever they stand.

        A capital sigma becomes another letter at the end of a word, special
        tokens are found before letters are lowered, and some letters merge with
        a mark only once they are lower-case, which the tokenizer doesn't do.
        """
        if "Σ" not in text and "<|" not in text:
            lower = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).lower()
            if unicodedata.is_normalized("NFC", lower):
                text = lower
        text = _STOP.sub(r" \g<0>", text)
        return [word for word in _WHITE.split(text) if word] if _SEPARATORS.search(text) else text.split()


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per process and file."""
    return WordTokenizer(path)
