import pytest

from tests.oracle import assert_same, duck
from tomelab.operators import catalog, sentiment
from tomelab.plans import books


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_book_sentiment_stats_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    df = books.book_sentiment_stats_job(spark, d)
    n = assert_same(df, duck(d), sentiment.BOOK_SENTIMENT_STATS_SQL, ["book_id"])
    assert n > 0


def test_scored_reviews_match_sql(spark, sf01):
    df = books.score_review_sentiment_job(spark, sf01)
    assert_same(df, duck(sf01), sentiment.SCORED_REVIEWS_SQL, ["review_id"])


def test_sentiment_rules_on_made_up_rows(spark):
    # Made-up review texts and a made-up lexicon for the test.
    lex = spark.createDataFrame(
        [("good", 2.0, "word"), ("bad", -2.0, "word"), ("not", -0.74, "negation"), ("but", 0.0, "contrast")],
        "token string, valence double, kind string",
    )
    rows = [
        ("r1", "b", "u", 4, 0, "Good!"),
        ("r2", "b", "u", 4, 0, "not a very good"),
        ("r3", "b", "u", 4, 0, "not a very nice good"),
        ("r4", "b", "u", 4, 0, "good but bad"),
        ("r5", "b", "u", 4, 0, ""),
        ("r6", "b", "u", 4, 0, None),
        ("r7", "b", "u", 4, 0, "  GOOD...  \n"),
    ]
    reviews = spark.createDataFrame(rows, "review_id string, book_id string, user_id string, rating int, n_votes int, review_text string")
    got = {r.review_id: r.compound for r in sentiment.score_review_sentiment(reviews, lex).collect()}
    c = lambda s: s / (s * s + 15) ** 0.5
    assert set(got) == {"r1", "r2", "r3", "r4", "r5", "r7"}
    assert abs(got["r1"] - c(2.0)) < 1e-12
    assert abs(got["r2"] - c(2.0 * -0.74)) < 1e-12
    assert abs(got["r3"] - c(2.0)) < 1e-12
    assert abs(got["r4"] - c(0.5 * 2.0 + 1.5 * -2.0)) < 1e-12
    assert got["r5"] == 0.0
    assert abs(got["r7"] - got["r1"]) < 1e-15


def test_stats_golden(spark):
    scored = spark.createDataFrame(
        [("a", "b1", "u", 4, 9, 0.5), ("b", "b1", "u", 3, 4, 0.2)],
        "review_id string, book_id string, user_id string, rating int, n_votes int, compound double",
    )
    r = sentiment.book_sentiment_stats(scored).collect()[0]
    assert abs(r.compound_sentiment_score_mean - 0.35) < 1e-12
    assert abs(r.weighted_compound_sentiment_score_sum - 6.0) < 1e-12
    assert r.total_vote_sum == 15
    assert abs(r.rating_mean - 3.5) < 1e-12
    assert abs(r.weighted_compound_sentiment_score_avg - 0.4) < 1e-12


def test_dedupe_books_one_complete_row(spark, odd):
    from tomelab.sources.tables import load
    raw = load(spark, odd, "books")
    out = catalog.dedupe_books(raw)
    assert out.count() == raw.select("book_id").distinct().count()
    kept = out.select("book_id", "title", "ratings_count", "description")
    assert kept.join(raw.select("book_id", "title", "ratings_count", "description"), ["book_id", "title", "ratings_count", "description"], "left_anti").count() == 0
