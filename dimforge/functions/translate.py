"""Code translation through the code book.

The code book is a table ``(system, domain, code, value)``.  Translation is an
exact, case-sensitive, single-step lookup: a hit gives the book's value, while
a miss, a NULL code or an unknown system or domain gives the input unchanged.
Translating once is not the same as translating twice, because some values are
themselves codes of the same domain.

Translation runs inside Spark.  A domain of few entries becomes a map in the
query, which needs no join at all.  Larger ones are a left join on ``(system,
domain, code)`` against the book, followed by ``coalesce(value, code)``: the book
is bounded, so it is broadcast once, every lookup joins the same relation, and
Spark reuses the exchange without a shuffle of the large side.  The book is
validated once (no NULL fields, one value per key) because a repeated key would
multiply rows in a join; exact repeated rows are dropped first.
"""

from __future__ import annotations

import json
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.session import MAX_BROADCAST_BYTES, row_bytes

BOOK_COLUMNS = ["system", "domain", "code", "value"]
# Domains of up to this many entries are looked up in a map; its entries are compared one after the other.
MAX_MAP_ENTRIES = 64


class CodeBookError(ValueError):
    """The code book has NULL fields or a key with two different values."""


def clean_code_book(book: DataFrame) -> DataFrame:
    """The book with exact repeated rows counted once."""
    return book.select(*BOOK_COLUMNS).distinct()


def code_book_problems(book: DataFrame) -> DataFrame:
    """One-row summary of the book: rows, distinct keys, rows with a NULL field and size in bytes."""
    clean = clean_code_book(book)
    any_null = F.lit(False)
    for c in BOOK_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("system"), F.col("domain"), F.col("code")).alias("keys"),
        F.sum(F.when(any_null, 1).otherwise(0)).alias("null_rows"),
        F.sum(row_bytes(*BOOK_COLUMNS)).alias("bytes"),
    )


class CodeBook:
    """A validated code book with its join and SQL forms.

    Building it runs one small aggregate over the book to validate it and to
    learn its size, which decides whether it is broadcast.
    """

    def __init__(self, book: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
                 max_map_entries: int = MAX_MAP_ENTRIES):
        summary = code_book_problems(book).first()
        if summary["null_rows"]:
            raise CodeBookError(f"code book has {summary['null_rows']} rows with a NULL field")
        if summary["rows"] != summary["keys"]:
            raise CodeBookError(
                f"code book has {summary['rows'] - summary['keys']} keys with conflicting values")
        self.clean = clean_code_book(book)
        self.max_map_entries = max_map_entries
        self.broadcastable = (summary["bytes"] or 0) <= max_broadcast_bytes

    def keyed(self) -> DataFrame:
        """The whole book keyed by ``struct(system, domain, code)``.

        Every translation joins this same relation, so Spark builds and
        broadcasts it once and reuses the exchange for all lookups.
        """
        part = self.clean.select(F.struct("system", "domain", "code").alias("book_key"), "value")
        return F.broadcast(part) if self.broadcastable else part

    @cached_property
    def domains(self) -> dict[tuple[str, str], int]:
        """The ``(system, domain)`` pairs that have any entry, with their number of entries."""
        return {(row["system"], row["domain"]): row["count"]
                for row in self.clean.groupBy("system", "domain").count().collect()}

    def maps(self, names: set[tuple[str, str]]) -> dict[tuple[str, str], dict[str, str]]:
        """The entries of those domains among ``names`` that are small enough for a map."""
        small = {name: {} for name in names if 0 < self.domains.get(name, 0) <= self.max_map_entries}
        if small:
            named = F.struct("system", "domain").isin([F.struct(F.lit(system), F.lit(domain)) for system, domain in small])
            for system, domain, code, value in self.clean.where(named).select(*BOOK_COLUMNS).collect():
                small[system, domain][code] = value
        return small

    def translate(self, df: DataFrame, specs: list[tuple[str, Column, str, str]]) -> DataFrame:
        """Add one translated column per ``(output, code expression, system, domain)``.

        Each spec is a lookup in a map or, for larger domains, one left join on
        ``(system, domain, code)`` against the shared book; rows are never added
        or dropped because a key has one value.
        A domain without entries needs no join: its codes stay as they are.  A
        NULL code finds no entry and stays NULL.
        """
        outputs = [out for out, _, _, _ in specs]
        keep = [c for c in df.columns if c not in outputs]
        df = df.select("*", *[expr.cast("string").alias(f"__code_{i}") for i, (_, expr, _, _) in enumerate(specs)])
        book, values = self.keyed(), []
        maps = self.maps({(system, domain) for _, _, system, domain in specs})
        for i, (out, _, system, domain) in enumerate(specs):
            values.append(F.col(f"__code_{i}").alias(out))
            if (system, domain) in maps:
                entries = F.from_json(F.lit(json.dumps(maps[system, domain])), "map<string, string>")
                values[-1] = F.coalesce(F.element_at(entries, F.col(f"__code_{i}")), f"__code_{i}").alias(out)
            elif (system, domain) in self.domains:
                probe = F.struct(F.lit(system).alias("system"), F.lit(domain).alias("domain"),
                                 F.col(f"__code_{i}").alias("code"))
                side = book.select(F.col("book_key").alias(f"__key_{i}"), F.col("value").alias(f"__value_{i}"))
                df = df.join(side, probe == F.col(f"__key_{i}"), "left")
                values[-1] = F.coalesce(f"__value_{i}", f"__code_{i}").alias(out)
        return df.select(*[F.col(f"`{c}`") for c in keep], *values)

    def register_sql_function(self, spark: SparkSession, name: str = "translate_code") -> str:
        """Make translation callable by name from SQL text: ``name(system, domain, code)``.

        The function is a SQL function over a view of the clean book, so Spark
        decorrelates each call into a broadcast join; no Python runs on the
        executors.
        """
        view = f"{name}_book"
        self.clean.createOrReplaceTempView(view)
        spark.sql(f"""
            CREATE OR REPLACE TEMPORARY FUNCTION {name}(sys STRING, dom STRING, c STRING)
            RETURNS STRING
            RETURN coalesce(
                (SELECT max(b.value) FROM {view} b
                 WHERE b.system = sys AND b.domain = dom AND b.code = c),
                c)
        """)
        return name
