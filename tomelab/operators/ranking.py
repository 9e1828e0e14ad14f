"""Global and per-user ranking: best books, active cohorts and top-n lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tomelab.operators.catalog import dedupe_books, distinct_genres


def top_books(stats: DataFrame, books: DataFrame, genres: DataFrame, n: int = 20, min_reviews: int = 50) -> DataFrame:
    """The n books with the best vote-weighted sentiment among those with enough reviews.

    ``orderBy(...).limit(n)`` becomes a TakeOrderedAndProject (per-partition top-n, then
    a merge of n rows per task), so no full sort happens.  Metadata is joined only for
    those n ids: the catalogue is semi-joined to a broadcast of at most n keys first.
    """
    best = (
        stats.where(F.col("review_count") >= min_reviews)
        .orderBy(F.col("weighted_compound_sentiment_score_avg").desc_nulls_last(), F.col("book_id").asc())
        .limit(n)
        .select("book_id", "review_count", "weighted_compound_sentiment_score_avg", "rating_mean")
    )
    keys = F.broadcast(best.select("book_id"))
    meta = dedupe_books(books.join(keys, "book_id", "left_semi").select("book_id", "title", "description", "authors", "language_code"))
    gen = distinct_genres(genres.join(keys, "book_id", "left_semi"))
    w = Window.orderBy(F.col("weighted_compound_sentiment_score_avg").desc_nulls_last(), F.col("book_id").asc())
    return (
        best.join(F.broadcast(meta), "book_id", "left")
        .join(F.broadcast(gen), "book_id", "left")
        .select(
            F.row_number().over(w).cast("int").alias("rank"),
            "book_id",
            "review_count",
            "weighted_compound_sentiment_score_avg",
            "rating_mean",
            "title",
            F.coalesce(F.col("authors"), F.array().cast("array<struct<author_id:string,role:string>>")).alias("authors"),
            "language_code",
            "genres",
        )
    )
