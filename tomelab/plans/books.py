"""Book-review jobs: sentiment, global ranking and catalogue preparation.

Each ``*_job(spark, tables_dir)`` reads the input tables under ``tables_dir`` and
returns the job's result DataFrame; stage outputs are written under the session's
shared checkpoint folder, keyed by input folder and parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomelab.operators import catalog, ranking, sentiment
from tomelab.session import stage_path
from tomelab.sources.sinks import materialize, write_table
from tomelab.sources.tables import load


def scored_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.score_review_sentiment(load(spark, tables_dir, "reviews"), load(spark, tables_dir, "lexicon"))


def book_stats_table(spark: SparkSession, tables_dir: str, overwrite: bool = False) -> DataFrame:
    """Per-book sentiment statistics, written once per input folder and reused."""
    path = stage_path(spark, "book_sentiment_stats", tables_dir)
    return materialize(sentiment.book_sentiment_stats(scored_reviews(spark, tables_dir)), path, overwrite)


def score_review_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_reviews(spark, tables_dir)


def book_sentiment_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-book sentiment statistics (written once, then shared with the ranking job)."""
    return book_stats_table(spark, tables_dir)


def global_top_books_job(spark: SparkSession, tables_dir: str, n: int = 20, min_reviews: int = 50) -> DataFrame:
    """Best n books by vote-weighted sentiment; writes the stats table and a JSON-lines report."""
    stats = book_stats_table(spark, tables_dir)
    top = ranking.top_books(stats, load(spark, tables_dir, "books"), load(spark, tables_dir, "genres"), n, min_reviews)
    write_table(top.coalesce(1), stage_path(spark, "global_top_books", tables_dir, n, min_reviews), "json")
    return top


def dedupe_books_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.dedupe_books(load(spark, tables_dir, "books")).select("book_id", "title", "ratings_count")


def book_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = catalog.book_catalog(load(spark, tables_dir, "books"), load(spark, tables_dir, "genres"), load(spark, tables_dir, "book_map"))
    return out.select("book_id", "title", "genres", "book_id_csv")
