"""Column expressions for cleaning and merging staging values.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  "Strip" always means removing U+0020 at both ends and nothing
else: tab, U+00A0 and U+3000 are data, and a blank value is a value, not NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# White space that counts as blank or padding in the data profiles: space, tab,
# no-break space and ideographic space.
PROFILE_WHITESPACE = " \t\u00a0\u3000"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: ColumnLike) -> Column:
    """Remove U+0020 from both ends; other white space stays."""
    return F.trim(_col(c))


def bare(c: ColumnLike) -> Column:
    """The value without any padding, as people and ids are compared; NULL if nothing is left."""
    return F.nullif(F.btrim(_col(c), F.lit(PROFILE_WHITESPACE)), F.lit(""))


def first_non_null(*cols: ColumnLike, default: str | None = None) -> Column:
    """First non-NULL value, exactly as stored, else ``default``."""
    parts = [_col(c).cast("string") for c in cols]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def pick(*cols: ColumnLike, default: str | None = None) -> Column:
    """First non-NULL stripped value in source priority, else ``default``.

    A blank value strips to '' and wins: only NULL falls through.  Every
    candidate is cast to string first, so ANSI type coercion cannot turn the
    merge numeric.
    """
    if all(isinstance(c, str) and c.isidentifier() for c in cols):
        # One parsed expression takes the driver far less time than a call per function.
        stripped = F.expr(f"coalesce({', '.join(f'trim(cast({c} AS string))' for c in cols)})")
        return stripped if default is None else F.coalesce(stripped, F.lit(default))
    return first_non_null(*[strip(_col(c).cast("string")) for c in cols], default=default)


def equals_then(test: ColumnLike, expected: str, value: ColumnLike, otherwise: str = "") -> Column:
    """``value`` when ``test`` equals ``expected`` exactly, else ``otherwise``.

    A NULL test is not equal, so it yields ``otherwise``.
    """
    return F.when(_col(test) == F.lit(expected), _col(value)).otherwise(F.lit(otherwise))


def classify(test: ColumnLike, cases: list[tuple[str, str]], default: str) -> Column:
    """First case whose code equals ``test`` wins; NULL falls through to ``default``."""
    expr = None
    for code, label in cases:
        cond = _col(test) == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def code_length(c: ColumnLike) -> Column:
    """Characters (not bytes) of the stripped code."""
    return F.char_length(strip(c))


def code_prefix(c: ColumnLike, n: int) -> Column:
    """First ``n`` characters of the stripped code; shorter codes come back whole."""
    return F.substring(strip(c), 1, n)


def is_blank(c: ColumnLike, chars: str = PROFILE_WHITESPACE) -> Column:
    """Non-NULL and empty or made only of the given white space."""
    return F.length(F.btrim(_col(c), F.lit(chars))) == 0


def is_padded(c: ColumnLike, chars: str = PROFILE_WHITESPACE) -> Column:
    """Non-blank value that begins or ends with one of the given characters."""
    return (~is_blank(c, chars)) & (F.btrim(_col(c), F.lit(chars)) != _col(c))


def is_eight_digit_date(c: ColumnLike) -> Column:
    """Exactly eight ASCII digits, the stored ``yyyyMMdd`` form."""
    return _col(c).rlike("^[0-9]{8}\\z")
