"""Personal data in texts, disguised or not, with its place in the original.

Plain identifiers are found by their patterns.  Disguised ones are found in a
normalised copy of the text: a transducer rewrites look-alike letters, spelled
digits and the ways to write ``@`` and ``.`` out, and remembers which source
characters each rewritten part stands for.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.common import documents

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive parts and the look-behind keep long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NO_DIGITS = re.compile("[^0-9]+")

# Cyrillic and Greek letters, each followed by the Latin letter that it looks like.
_LOOK_ALIKES = ("аaеeоoрpсcуyхxіiјjѕsһhԁdԛqԝwАAВBЕEКKМMНHОOРPСCТTУYХXЅSІIЈJ"
                "οoνvαaιiρpυuΑAΒBΕEΖZΗHΙIΚKΜMΝNΟOΡPΤTΥYΧX")
# The digits from zero to nine in English, German, French and Spanish.
_DIGIT_WORDS = ("zero one two three four five six seven eight nine",
                "null eins zwei drei vier fünf sechs sieben acht neun",
                "zéro un deux trois quatre cinq six sept huit neuf",
                "cero uno dos tres cuatro cinco seis siete ocho nueve")
_SPELLED = {word: str(digit) for line in _DIGIT_WORDS for digit, word in enumerate(line.split())}
_SPELLED |= dict.fromkeys(("dot", "point", "punkt", "punto"), ".") | {"plus": "+"}

_WORD = "(?:" + "|".join(sorted(map(re.escape, _SPELLED), key=len, reverse=True)) + r")\b"
_GAP = r"[\s,-]{1,3}"
# Four or more spelled digits or signs in a row; figures may stand among the later ones.
_RUN = re.compile(rf"\b{_WORD}{_GAP}{_WORD}(?:{_GAP}(?:{_WORD}|[0-9]+)){{2,}}", re.IGNORECASE)
_RUN_PART = re.compile(r"[^\W\d]+|[0-9]+")
_BRACKETED = re.compile(r"[\[({<]\s*(?:(?P<at>at|arroba|arobase|@)|dot|point|punkt|punto|\.)\s*[\])}>]", re.IGNORECASE)
# The words for "@" and "." of a language; an "at" counts only where the dots near it are spelled as well.
_SIGNS = (("at", "(?:dot|punkt)"), ("arobase", "point"), ("arroba", "punto"))
_HOST = r"[A-Za-z0-9-]+(?:\s+{0}\s+[A-Za-z0-9-]+)*\s+{0}\s+[A-Za-z]{{2,}}\b"
_NAMED_HOSTS = "|".join(_HOST.format(dot) for _, dot in _SIGNS)
# An address has at most 64 characters before its "@", so at most 31 dots part them.
_NAME_CHARS, _NAME_DOTS = 64, 31
# "name@host dot end", "first dot last at host dot end"; a set of characters in front makes the search quick.
_WORDED = re.compile(rf"[@\s](?:(?<=@)(?:{_NAMED_HOSTS})|(?<=\s)(?:" + "|".join(
    rf"(?:{dot}\s+[A-Za-z0-9_+-]+\s+){{0,{_NAME_DOTS}}}{at}\s+{_HOST.format(dot)}"
    for at, dot in _SIGNS) + "))", re.IGNORECASE)
# "192 dot 168 dot 0 dot 1", from the last figure before the first sign.
_WORDED_FIGURES = re.compile(r"[0-9](?:\s+(?:dot|punkt|point|punto)\s+[0-9]{1,3}){3}\b", re.IGNORECASE)
# "name @ host.end", and "first.last at host.end", whose first part can't be a word of a sentence.  Code and
# web pages are written about in the same way, so hosts of pages, names of files and other endings don't count.
_END = r"(?:com|org|net|edu|gov|mil|info|biz|(?!py|rs|sh|md|cc)[a-z]{2})(?![\w-]|\.\w)"
_SPACED = re.compile(rf"\s(?:@|at)\s+(?!(?:www|docs?|api|wiki|blog|help)\.)(?:[a-z0-9-]+\.)+{_END}", re.IGNORECASE)
_COMPOUND = re.compile(r"[A-Za-z][0-9]*[._+][A-Za-z][A-Za-z0-9]*$")
_WORDED_PART = re.compile(r"\s(?:(?P<at>at|arobase|arroba|@)|dot|punkt|point|punto)\s", re.IGNORECASE)
# Figures with letters among them that look like 0 or 1.
_BLENDED = re.compile(r"(?<!\w)(?=[OoIl]*[0-9])(?=[0-9]*[OoIl])[0-9OoIl]+(?!\w)")
_BLENDED_PAIR = re.compile(r"[0-9](?:(?<=[OoIl].)|(?=[OoIl]))", re.DOTALL)
_BLENDED_PART = re.compile("([Oo])|[Il]")
# Dashes and spaces outside ASCII that part figures.
_PARTING = re.compile("(?<=[0-9])(?:([\u2010-\u2015\u2212])|[\u00a0\u2000-\u200a\u202f\u3000])(?=[0-9])")


def _look_alikes() -> dict[str, str]:
    """Characters outside Latin scripts that stand for ASCII ones; invisible ones stand for nothing."""
    found = {}
    for code in (*range(0x250, 0x3100), *range(0xFE00, 0x10000), *range(0x1D400, 0x1D800)):
        char = chr(code)
        plain = unicodedata.normalize("NFKC", char)
        if unicodedata.category(char) == "Cf":
            found[char] = ""
        elif unicodedata.decimal(char, None) is not None:
            found[char] = str(unicodedata.decimal(char))
        elif plain.isascii() and not plain.isspace():
            found[char] = plain
    return found | dict(zip(_LOOK_ALIKES[::2], _LOOK_ALIKES[1::2])) | {"\u00ad": ""}


_PLAIN = _look_alikes()
_ODD = re.compile("[\u00ad\u0250-\U0010ffff]")


def _has_spelled_digits(text: str) -> bool:
    """Whether two spelled digits follow each other, which is quicker to tell than where."""
    return b"\1\1" in bytes(map(_SPELLED.__contains__, text.lower().replace(",", " ").replace("-", " ").split()))


def _emails(text: str) -> Iterator[Span]:
    """Runs of local characters before an ``@`` and the host after it, in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        host = _DOMAIN.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(found: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))


def _is_card(found: str) -> bool:
    digits = _NO_DIGITS.sub("", found)
    return 13 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= len(_NO_DIGITS.sub("", found)) <= 15


def plain_spans(text: str) -> dict[str, list[Span]]:
    """The undisguised identifiers of each kind, from left to right."""
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    spans["email"] = list(_emails(text))
    if _DIGIT.search(text):
        for kind, pattern, holds in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
            spans[kind] = [match.span() for match in pattern.finditer(text) if holds(match.group())]
    return spans


def _with_spaces(text: str, start: int, end: int) -> Span:
    """The span and all white space around it."""
    while start and text[start - 1].isspace():
        start -= 1
    while end < len(text) and text[end].isspace():
        end += 1
    return start, end


def _rewrites(text: str) -> Iterator[tuple[int, int, str]]:
    """Source spans to rewrite, and what each of them stands for."""
    if not text.isascii():
        for match in _ODD.finditer(text):
            if match.group() in _PLAIN:
                yield *match.span(), _PLAIN[match.group()]
        for match in _PARTING.finditer(text):
            yield *match.span(), "-" if match[1] else " "
    for match in _BRACKETED.finditer(text):
        yield *_with_spaces(text, *match.span()), "@" if match["at"] else "."
    worded = [*_WORDED.finditer(text), *_WORDED_FIGURES.finditer(text)]
    for match in _SPACED.finditer(text):
        name_end, _ = _with_spaces(text, match.start(), match.start())
        if text[match.start() + 1] == "@" or _COMPOUND.search(text, max(name_end - _NAME_CHARS, 0), name_end):
            worded.append(match)
    for match in worded:
        for part in _WORDED_PART.finditer(text, *match.span()):
            yield *_with_spaces(text, *part.span()), "@" if part["at"] else "."
    for match in _BLENDED.finditer(text) if _BLENDED_PAIR.search(text) else ():
        for part in _BLENDED_PART.finditer(text, *match.span()):
            yield *part.span(), "0" if part[1] else "1"
    for match in _RUN.finditer(text) if _has_spelled_digits(text) else ():
        last = None
        for part in _RUN_PART.finditer(text, *match.span()):
            if last is not None:
                yield last, part.start(), ""
            if part.group().lower() in _SPELLED:
                yield *part.span(), _SPELLED[part.group().lower()]
            last = part.end()


class Normalised:
    """A text after its rewrites, which leads spans back to the source."""

    def __init__(self, text: str, rewrites: list[tuple[int, int, str]]) -> None:
        parts, size, at = [], 0, 0
        # Each entry: where a part starts here, its source span, and whether it was rewritten.
        self.parts: list[tuple[int, int, int, bool]] = []
        for start, end, plain in [*sorted(rewrites, key=lambda found: (found[0], -found[1])),
                                  (len(text), len(text), "")]:
            if start < at:
                continue
            for source, stop, part, new in ((at, start, text[at:start], False), (start, end, plain, True)):
                if stop > source:
                    self.parts.append((size, source, stop, new))
                    parts.append(part)
                    size += len(part)
            at = end
        self.text = "".join(parts)
        self.starts = [part[0] for part in self.parts]

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source span, and whether any part of it was rewritten."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        at, source, stop, new = self.parts[first]
        left = source if new else source + start - at
        at, source, stop, new = self.parts[last]
        right = stop if new else source + end - at
        return left, right, any(part[3] for part in self.parts[first:last + 1])


def disguised_spans(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Identifiers that only the normalised text shows whole, as spans of the source.

    A span may overlap plain ones that cover a part of it.
    """
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    rewrites = list(_rewrites(text))
    if not rewrites:
        return found
    normalised = Normalised(text, rewrites)
    for kind, spans in plain_spans(normalised.text).items():
        for start, end in spans:
            left, right, rewritten = normalised.source(start, end)
            if rewritten and not any(a <= left and right <= b for a, b in plain[kind]):
                found[kind].append((left, right))
    return found


def _listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(spans[kind]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py()
            plain = plain_spans(text)
            hidden = disguised_spans(text, plain)
            rows.append((*(len(plain[kind]) for kind in KINDS),
                         hashlib.sha256(_listed(plain).encode()).hexdigest(),
                         _listed({kind: plain[kind] + hidden[kind] for kind in KINDS}),
                         sum(map(len, hidden.values()))))
        columns = list(zip(*rows)) if rows else [[]] * 7
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(column, kind) for column, kind in zip(
                columns, [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]))],
            ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_disguised"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)`` with the identifiers of its whole text.

    The counts and ``base_sha256`` cover the plain identifiers, ``spans`` all
    of them, as ``kind:start:end`` in code points.  Missing and empty texts
    have none.  Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return texts.mapInArrow(_find, f"doc_id long, {counts}, base_sha256 string, spans string, n_disguised long")


def mask(text: str | None) -> str | None:
    """The text with every identifier replaced by its kind, as in ``[EMAIL]``; overlapping ones count as one."""
    if not text:
        return text
    plain = plain_spans(text)
    hidden = disguised_spans(text, plain)
    parts, at = [], 0
    for start, end, kind in sorted((*span, kind) for kind in KINDS for span in plain[kind] + hidden[kind]):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def masked_texts() -> Callable:
    """A column function that masks a text column; a missing text stays missing."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return masked


def find_document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the personal data in all documents."""
    return find_personal_data(documents(spark, sf_dir))
