"""Catalogue preparation: one row per book, its genre map and its dense code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomelab.sources.tables import BOOK_STRING_FIELDS

_BOOK_REST = [c for c in BOOK_STRING_FIELDS if c not in ("book_id", "title", "description")] + [
    "authors",
    "popular_shelves",
    "series",
    "similar_books",
]


def dedupe_books(books: DataFrame) -> DataFrame:
    """One complete input row per book_id: the smallest by (title, description, other fields).

    ``min`` over a struct is a declarative aggregate, so copies collapse map-side before
    the shuffle and the kept row is never a mix of two rows.
    """
    cols = [c for c in books.columns if c != "book_id"]
    order = ["title", "description"] + [c for c in _BOOK_REST if c in cols]
    order += [c for c in cols if c not in order]
    picked = books.groupBy("book_id").agg(F.min(F.struct(*order)).alias("_r"))
    return picked.select("book_id", *[F.col("_r." + c).alias(c) for c in books.columns if c != "book_id"])


def distinct_genres(genres: DataFrame) -> DataFrame:
    """One genre row per book_id (repeated rows for a book are exact copies)."""
    return genres.groupBy("book_id").agg(F.first("genres").alias("genres"))


def book_code_lookup(book_map: DataFrame) -> DataFrame:
    """book_map keyed by the string form of the numeric book id."""
    return book_map.select(F.col("book_id").cast("string").alias("_book_key"), "book_id_csv")


def book_key(col: str = "book_id"):
    """Normalise a string book id to the canonical decimal text of its number (null if not numeric)."""
    return F.col(col).try_cast("long").cast("string")


def book_catalog(books: DataFrame, genres: DataFrame, book_map: DataFrame) -> DataFrame:
    """Books (one row per id) with genre map and dense code; unmatched books stay."""
    base = dedupe_books(books)
    out = (
        base.join(distinct_genres(genres), "book_id", "left")
        .withColumn("_book_key", book_key())
        .join(book_code_lookup(book_map), "_book_key", "left")
        .drop("_book_key")
    )
    return out


DEDUPE_BOOKS_SQL = """
SELECT book_id, arg_min(title, (title, description)) AS title, arg_min(ratings_count, (title, description, ratings_count)) AS ratings_count
FROM books GROUP BY book_id
"""

BOOK_CATALOG_SQL = """
WITH b AS (SELECT book_id, min(title) AS title FROM books GROUP BY book_id),
g AS (SELECT book_id, any_value(genres) AS genres FROM genres GROUP BY book_id)
SELECT b.book_id, b.title, g.genres, m.book_id_csv
FROM b LEFT JOIN g USING (book_id)
LEFT JOIN book_map m ON m.book_id = TRY_CAST(b.book_id AS BIGINT)
"""
