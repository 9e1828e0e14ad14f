"""Join coverage and the flagship ranking against DuckDB."""

from tests.oracle import assert_same, duck
from tomelab.operators import coverage, sentiment
from tomelab.plans import books, recommend


def test_join_coverage_matches_its_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same(recommend.join_coverage_job(spark, folder), duck(folder), coverage.JOIN_COVERAGE_SQL, ["relation"])


def test_book_ids_match_as_whole_numbers(spark):
    rows = spark.createDataFrame([("007",), ("7",), ("7 ",), ("٧",), ("99999999999999999999",), ("7",)], "book_id string")
    found = coverage.unmatched(rows, "book_id", spark.createDataFrame([(7,), (7,)], "code long"), "code", "x", coverage.whole_number(rows["book_id"]))
    assert tuple(found.first()) == ("x", 6, 3, 3, 50.0)
    assert tuple(coverage.unmatched(rows.limit(0), "book_id", rows, "book_id", "x").first()) == ("x", 0, 0, 0, None)


def test_the_ranking_matches_duckdb(spark, sf01):
    """The best books by weighted sentiment, computed by DuckDB from the raw reviews."""
    ranked = f"""SELECT row_number() OVER (ORDER BY weighted_compound_sentiment_score_avg DESC, book_id)::INT AS rank, book_id, review_count,
        weighted_compound_sentiment_score_avg, (SELECT min(title) FROM books b WHERE b.book_id = s.book_id) AS title
        FROM ({sentiment.BOOK_SENTIMENT_STATS_SQL}) s WHERE review_count >= 20 QUALIFY rank <= 15"""
    top = books.global_top_books_job(spark, sf01, n=15, min_reviews=20)
    assert assert_same(top, duck(sf01), ranked, ["rank"], ["rank", "book_id", "review_count", "weighted_compound_sentiment_score_avg", "title"]) == 15
