"""How many rows and keys of a table find no partner in another one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_number(text: Column) -> Column:
    """The number that a text of digits 0-9 stands for; null for other text and beyond 64 bits."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def unmatched(rows: DataFrame, key: str, partners: DataFrame, partner_key: str, relation: str, match: Column | None = None) -> DataFrame:
    """One row on how many ``rows``, and how many different values of ``key``, have no equal ``partner_key``.

    ``match`` is what is compared when it isn't ``key`` itself.  Rows are counted per key
    before the join, so a frequent key is joined once.
    """
    counted = rows.groupBy(F.col(key).alias("key")).agg(F.count("*").alias("n"), F.first(F.col(key) if match is None else match).alias("match"))
    known = partners.select(F.col(partner_key).alias("match")).distinct().withColumn("found", F.lit(True))
    lost = F.col("found").isNull()
    totals = counted.join(known, "match", "left").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.when(lost, F.col("n"))), F.lit(0)).alias("n_unmatched"),
        F.count_if(lost).alias("n_keys_unmatched"),
    )
    return totals.select(F.lit(relation).alias("relation"), "*", F.try_divide(100.0 * F.col("n_unmatched"), F.col("n_rows")).alias("unmatched_pct"))


def join_coverage(reviews: DataFrame, books: DataFrame, genres: DataFrame, user_map: DataFrame, book_map: DataFrame) -> DataFrame:
    """Coverage of the five joins that recommendation jobs rely on; repeated rows of either side count once."""
    reviews = reviews.groupBy("review_id").agg(F.min(F.struct("user_id", "book_id")).alias("r")).select("r.*")
    catalogue = books.select("book_id").distinct()
    number = whole_number(F.col("book_id"))
    return (
        unmatched(reviews, "user_id", user_map, "user_id", "review_user")
        .union(unmatched(reviews, "book_id", catalogue, "book_id", "review_book"))
        .union(unmatched(reviews, "book_id", book_map, "book_id", "review_code", number))
        .union(unmatched(catalogue, "book_id", genres, "book_id", "book_genres"))
        .union(unmatched(catalogue, "book_id", book_map, "book_id", "book_code", number))
    )


def _coverage_sql(relation: str, left: str, partner: str, key: str, match: str, partner_key: str) -> str:
    lost = f"{match} NOT IN (SELECT {partner_key} FROM {partner}) OR {match} IS NULL"
    return f"""SELECT '{relation}' AS relation, count(*) AS n_rows, count(*) FILTER ({lost}) AS n_unmatched,
count(DISTINCT {key}) FILTER ({lost}) AS n_keys_unmatched, 100.0 * count(*) FILTER ({lost}) / nullif(count(*), 0) AS unmatched_pct FROM {left}"""


_NUMBER_SQL = "CASE WHEN regexp_full_match(book_id, '[0-9]+') THEN try_cast(book_id AS BIGINT) END"
JOIN_COVERAGE_SQL = "WITH r AS (SELECT DISTINCT review_id, user_id, book_id FROM reviews), b AS (SELECT DISTINCT book_id FROM books)\n" + "\nUNION ALL ".join([
    _coverage_sql("review_user", "r", "user_map", "user_id", "user_id", "user_id"),
    _coverage_sql("review_book", "r", "books", "book_id", "book_id", "book_id"),
    _coverage_sql("review_code", "r", "book_map", "book_id", _NUMBER_SQL, "book_id"),
    _coverage_sql("book_genres", "b", "genres", "book_id", "book_id", "book_id"),
    _coverage_sql("book_code", "b", "book_map", "book_id", _NUMBER_SQL, "book_id"),
])
