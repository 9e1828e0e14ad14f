"""Review preparation and catalogue features against DuckDB statements of the same rules."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tomelab.operators import prep, recommend
from tomelab.plans import recommend as plans
from tomelab.sources.tables import load

CASES = [
    ("ingest_reviews_job", "INGEST_REVIEWS_SQL", ["review_id"]),
    ("coerce_types_job", "COERCE_TYPES_SQL", ["review_id"]),
    ("activity_filter_job", "ACTIVITY_FILTER_SQL", ["review_id"]),
    ("user_rating_stats_job", "USER_RATING_STATS_SQL", ["user_id"]),
    ("select_cohort_job", "SELECT_COHORT_SQL", ["user_id"]),
    ("seen_items_job", "SEEN_ITEMS_SQL", ["user_id", "book_id"]),
    ("unseen_candidates_job", "UNSEEN_CANDIDATES_SQL", ["user_id", "book_id"]),
    ("taste_history_job", "TASTE_HISTORY_SQL", ["user_id", "kind", "position"]),
    ("genre_weights_job", "GENRE_WEIGHTS_SQL", ["book_id"]),
    ("language_one_hot_job", "LANGUAGE_ONE_HOT_SQL", ["book_id"]),
    ("primary_authors_job", "PRIMARY_AUTHORS_SQL", ["book_id", "position"]),
    ("author_dense_ids_job", "AUTHOR_DENSE_IDS_SQL", ["author_id"]),
    ("author_code_lists_job", "AUTHOR_CODE_LISTS_SQL", ["book_id"]),
    ("book_content_table_job", "BOOK_CONTENT_TABLE_SQL", ["book_id"]),
    ("recommend_data_prep_job", "RECOMMEND_SPLITS_SQL", ["review_id"]),
    ("minmax_scale_job", "MINMAX_SCALE_SQL", ["book_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, which, job, sql, key):
    d = request.getfixturevalue(which)
    df = getattr(plans, job)(spark, d)
    cols = [c for c in df.columns if c != "read_at"]
    assert_same(df, duck(d), getattr(plans, sql), key, cols)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_temporal_split_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    df = plans.temporal_split_job(spark, d)
    assert_same(df, duck(d), plans.TEMPORAL_SPLIT_SQL, ["review_id"], ["review_id", "user_id", "book_id", "read_time", "split"])


def test_validate_reviews_matches_sql(spark, odd):
    df = plans.validate_reviews_job(spark, odd)
    cols = ["review_id", "user_id", "book_id", "reason"]
    assert_same(df, duck(odd), plans.VALIDATE_REVIEWS_SQL, cols, cols)


def test_data_profile_matches_sql(spark, odd):
    df = plans.data_profile_job(spark, odd)
    con = duck(odd)
    parts = []
    for c in load(spark, odd, "reviews").columns:
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
            f"100.0 * (count(*) - count({c})) / count(*) AS null_pct, count(DISTINCT {c}) AS n_distinct, "
            f"CAST(max({c}) AS VARCHAR) AS max_value FROM reviews"
        )
    assert_same(df, con, " UNION ALL ".join(parts), ["column_name"])


def test_split_sizes_follow_exact_cuts(spark):
    # Made-up readers with 1, 10 and 90 reviews and distinct read times.
    rows = []
    for user, n in (("a", 1), ("b", 10), ("c", 90)):
        for i in range(n):
            rows.append((f"{user}{i:03d}", user, "1", 3, f"2015-01-01T00:{i // 60:02d}:{i % 60:02d}"))
    df = spark.createDataFrame(rows, "review_id string, user_id string, book_id string, rating int, read_at string")
    got = {(r.user_id, r.split): r["count"] for r in prep.temporal_split(df).groupBy("user_id", "split").count().collect()}
    assert got == {("a", "test"): 1, ("b", "train"): 7, ("b", "valid"): 1, ("b", "test"): 2,
                   ("c", "train"): 63, ("c", "valid"): 13, ("c", "test"): 14}


def test_activity_filter_counts_before_filtering(spark):
    # Made-up reviews: user u has 10 ratings, but only 9 are on popular books; u must stay.
    rows = [(f"r{i}", "u", "pop", 4) for i in range(9)] + [("r9", "u", "rare", 4)]
    rows += [(f"s{i}", f"v{i}", "pop", 3) for i in range(16)]
    df = spark.createDataFrame(rows, "review_id string, user_id string, book_id string, rating int")
    out = prep.activity_filter(df)
    assert out.where("user_id = 'u'").count() == 9
    assert out.select("user_count").distinct().collect()[0][0] == 10


def test_year_scale_golden(spark):
    from tomelab.operators.features import year_scaled
    df = spark.createDataFrame([("1950",), ("2025",), ("1750",), ("",), ("19xx",)], "y string")
    got = [r[0] for r in df.select(year_scaled(F.col("y"))).collect()]
    assert got == [pytest.approx(150 / 223), 1.0, 0.0, 0.0, 0.0]


def test_written_stage_tables_are_not_prepared_again(spark, sf001, monkeypatch):
    stages = [plans.prepared_splits, plans.temporal_split_table, plans.author_ids_table, plans.feature_table]
    before = [stage(spark, sf001).count() for stage in stages]

    def again(*args, **kwargs):
        raise AssertionError("prepared again")

    for module, name in ((prep, "temporal_split"), (prep, "activity_filter"), (plans.features, "author_dense_ids"), (plans.features, "content_features")):
        monkeypatch.setattr(module, name, again)
    assert [stage(spark, sf001).count() for stage in stages] == before
