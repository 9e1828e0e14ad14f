"""Preparation jobs of the personalised recommender, each taking (spark, tables_dir).

Stage tables (splits, content table, feature table) are written once per input
folder under the session's shared checkpoint folder and read back, which cuts the
lineage and lets later jobs and task retries start from durable files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.operators import catalog, coverage, features, prep, recommend, sentiment
from tomelab.plans.books import book_stats_table
from tomelab.session import stage_path
from tomelab.sources import ingest
from tomelab.sources.sinks import write_table, written_once
from tomelab.sources.tables import load, table_path

SPLITS = ("train", "valid", "test")


def _reviews(spark, d):
    return load(spark, d, "reviews")


# ---------------------------------------------------------------- ingest and checks

def ingest_books_job(spark: SparkSession, tables_dir: str, overwrite: bool = False) -> DataFrame:
    out = ingest.ingest_books(spark, table_path(tables_dir, "books"), stage_path(spark, "books", tables_dir), overwrite=overwrite)
    return out.select("book_id", "title", "language_code", "publication_year", "authors", "popular_shelves", "similar_books")


def ingest_genres_job(spark: SparkSession, tables_dir: str, overwrite: bool = False) -> DataFrame:
    return ingest.ingest_genres(spark, table_path(tables_dir, "genres"), stage_path(spark, "genres", tables_dir), overwrite=overwrite)


def ingest_reviews_job(spark: SparkSession, tables_dir: str, with_text: bool = False, overwrite: bool = False) -> DataFrame:
    return ingest.ingest_reviews(
        spark,
        table_path(tables_dir, "reviews"),
        load(spark, tables_dir, "user_map"),
        load(spark, tables_dir, "book_map"),
        stage_path(spark, "reviews", tables_dir, with_text),
        with_text=with_text,
        overwrite=overwrite,
    )


def validate_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason per raw row; writes the quarantine and clean tables and the count per reason."""
    checked = prep.review_failure_reason(_reviews(spark, tables_dir))
    base = stage_path(spark, "validate_reviews", tables_dir)
    write_table(checked.where(F.col("reason").isNotNull()), base + "/quarantine")
    write_table(checked.where(F.col("reason").isNull()).drop("reason"), base + "/clean")
    write_table(checked.groupBy("reason").count(), base + "/reason_counts")
    return spark.read.parquet(base + "/quarantine").select("review_id", "user_id", "book_id", "reason").unionByName(
        spark.read.parquet(base + "/clean").select("review_id", "user_id", "book_id", F.lit(None).cast("string").alias("reason"))
    )


def coerce_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.coerce_times(_reviews(spark, tables_dir))


def data_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prep.data_profile(_reviews(spark, tables_dir))


def join_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reviews and books find no partner in the tables that the recommendation jobs join."""
    return coverage.join_coverage(*[load(spark, tables_dir, name) for name in ("reviews", "books", "genres", "user_map", "book_map")])


# ---------------------------------------------------------------- splits and cohort

def temporal_split_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All distinct reviews with their per-user time split, written once and reused."""
    path = stage_path(spark, "temporal_split", tables_dir)
    return written_once(spark, path, lambda: prep.temporal_split(_reviews(spark, tables_dir).drop("review_text")))


def temporal_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporal_split_table(spark, tables_dir).select("review_id", "user_id", "book_id", "read_time", "split")


def activity_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = prep.activity_filter(_reviews(spark, tables_dir).select("review_id", "user_id", "book_id", "rating"))
    return out.select("review_id", "user_id", "book_id", "rating", "user_count", "book_count")


def user_rating_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = temporal_split_table(spark, tables_dir).where(F.col("split") == "train")
    return prep.user_rating_stats(train)


def cohort_table(spark: SparkSession, tables_dir: str, min_count: int = 100, min_std: float = 1.25, n: int = 1000) -> DataFrame:
    return recommend.select_cohort(user_rating_stats_job(spark, tables_dir), min_count, min_std, n)


def select_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_table(spark, tables_dir)


def seen_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.seen_items(temporal_split_table(spark, tables_dir))


def unseen_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    splits = temporal_split_table(spark, tables_dir)
    train = prep.encode_reviews(
        splits.where(F.col("split") == "train").select("user_id", "book_id"),
        load(spark, tables_dir, "user_map"),
        load(spark, tables_dir, "book_map"),
    )
    return recommend.unseen_candidates(
        cohort_table(spark, tables_dir), recommend.candidate_books(train), recommend.seen_items(splits)
    )


def taste_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.taste_history(temporal_split_table(spark, tables_dir).where(F.col("split") == "train"))


# ---------------------------------------------------------------- catalogue features

def catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.book_catalog(load(spark, tables_dir, "books"), load(spark, tables_dir, "genres"), load(spark, tables_dir, "book_map"))


def genre_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.genre_weights(catalog_table(spark, tables_dir))


def language_one_hot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.language_one_hot(catalog_table(spark, tables_dir))


def primary_authors_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.primary_authors(catalog.dedupe_books(load(spark, tables_dir, "books").select("book_id", "title", "description", "authors")))


def primary_authors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return primary_authors_table(spark, tables_dir)


def author_ids_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = stage_path(spark, "author_dense_ids", tables_dir)
    return written_once(spark, path, lambda: features.author_dense_ids(primary_authors_table(spark, tables_dir)))


def author_dense_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_ids_table(spark, tables_dir)


def author_code_lists_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    books = load(spark, tables_dir, "books").select("book_id")
    return features.author_code_lists(books, primary_authors_table(spark, tables_dir), author_ids_table(spark, tables_dir))


def author_code_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_code_lists_table(spark, tables_dir)


def book_content_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.book_content_table(catalog_table(spark, tables_dir), book_stats_table(spark, tables_dir))


def book_content_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return book_content_table(spark, tables_dir)


# ---------------------------------------------------------------- the prepared splits

def prepare_splits(reviews: DataFrame, user_map: DataFrame, book_map: DataFrame, min_user: int = 10, min_item: int = 25) -> DataFrame:
    """Activity filter (counted on the unfiltered input), codes, then the per-user time split."""
    kept = prep.activity_filter(
        reviews.select("review_id", "user_id", "book_id", "rating", "n_votes", "read_at"), min_user, min_item
    ).drop("user_count", "book_count")
    split = prep.temporal_split(kept)
    coded = prep.encode_reviews(split, user_map, book_map)
    return coded.select("review_id", "user_id", "book_id", "rating", "n_votes", "user_id_csv", "book_id_csv", "split")


def prepared_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared reviews, written once as a table partitioned by split (train/valid/test)."""
    path = stage_path(spark, "recommend_splits", tables_dir)
    tables = [load(spark, tables_dir, name) for name in ("reviews", "user_map", "book_map")]
    return written_once(spark, path, lambda: prepare_splits(*tables), partition_by=["split"])


def recommend_data_prep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits, the book content table and a profile of missing codes, all written as tables."""
    splits = prepared_splits(spark, tables_dir)
    base = stage_path(spark, "recommend_data_prep", tables_dir)
    write_table(book_content_table(spark, tables_dir), base + "/book_content")
    write_table(prep.data_profile(splits, ["user_id_csv", "book_id_csv"]), base + "/code_profile")
    return splits.select("review_id", "user_id", "book_id", "rating", "n_votes", "user_id_csv", "book_id_csv", "split")


def train_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_splits(spark, tables_dir).where(F.col("split") == "train").select("book_id").distinct()


def minmax_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.minmax_scale(book_content_table(spark, tables_dir), train_books(spark, tables_dir))


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 content features and the author code list per book, written once."""
    def build() -> DataFrame:
        feats = features.content_features(book_content_table(spark, tables_dir), train_books(spark, tables_dir))
        return feats.join(author_code_lists_table(spark, tables_dir), "book_id", "left")

    return written_once(spark, stage_path(spark, "book_features", tables_dir), build)


def book_content_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_table(spark, tables_dir).select("book_id", "book_id_csv", *features.FEATURE_COLUMNS, "features", "author_codes")


def training_examples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = prepared_splits(spark, tables_dir).where(F.col("split") == "train")
    feats = feature_table(spark, tables_dir)
    return features.training_examples(train, feats, feats.select("book_id", "author_codes"))


def mainstream_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = prepared_splits(spark, tables_dir).where(F.col("split") == "train")
    scaled = features.minmax_scale(book_content_table(spark, tables_dir), train.select("book_id"))
    return recommend.mainstream_score(train, scaled, cohort_table(spark, tables_dir))


def quantile_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.quantile_segments(mainstream_score_job(spark, tables_dir))


# ---------------------------------------------------------------- the same results stated as DuckDB SQL (used by the tests)
# Each statement below restates one job over views named after the input tables, in
# plain SQL with window functions; tests compare the Spark jobs with them.

_READ_TIME = (
    "coalesce(CASE WHEN regexp_matches({c}, '^[A-Za-z]{{3}} ') THEN "
    "try_strptime(substr({c}, 5), '%b %d %H:%M:%S %z %Y')::TIMESTAMP END, "
    "try_strptime({c}, '%Y-%m-%dT%H:%M:%S'))"
)

DISTINCT_REVIEWS_SQL = "SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY review_id) = 1"

INGEST_REVIEWS_SQL = f"""
WITH r AS ({DISTINCT_REVIEWS_SQL})
SELECT r.review_id, r.user_id, r.book_id, r.rating, r.n_votes, r.read_at, u.user_id_csv, b.book_id_csv
FROM r LEFT JOIN user_map u USING (user_id) LEFT JOIN book_map b ON b.book_id = TRY_CAST(r.book_id AS BIGINT)
WHERE r.book_id IS NOT NULL
"""

VALIDATE_REVIEWS_SQL = f"""
SELECT review_id, user_id, book_id, CASE
  WHEN coalesce(user_id, '') = '' OR coalesce(book_id, '') = '' OR coalesce(review_id, '') = '' THEN 'null_id'
  WHEN rating IS NULL OR rating < 0 OR rating > 5 THEN 'bad_rating'
  WHEN n_votes IS NULL OR n_votes < 0 OR n_comments IS NULL OR n_comments < 0 THEN 'bad_votes'
  WHEN (CASE WHEN regexp_matches(date_added, '^[A-Za-z]{{3}} ')
        THEN try_strptime(substr(date_added, 5), '%b %d %H:%M:%S %z %Y') END) IS NULL THEN 'bad_date_added'
END AS reason
FROM reviews
"""

COERCE_TYPES_SQL = f"""
SELECT review_id, {_READ_TIME.format(c='read_at')} AS read_time, {_READ_TIME.format(c='date_added')} AS added_time
FROM ({DISTINCT_REVIEWS_SQL})
"""

TEMPORAL_SPLIT_SQL = f"""
WITH t AS (SELECT review_id, user_id, book_id, rating, n_votes, {_READ_TIME.format(c='read_at')} AS read_time
           FROM ({DISTINCT_REVIEWS_SQL})),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY read_time NULLS FIRST, review_id) - 1 AS pos,
             count(*) OVER (PARTITION BY user_id) AS n FROM t)
SELECT review_id, user_id, book_id, rating, n_votes, read_time,
       CASE WHEN pos < floor(n * 0.70) THEN 'train' WHEN pos < floor(n * 0.85) THEN 'valid' ELSE 'test' END AS split
FROM p
"""

ACTIVITY_FILTER_SQL = f"""
WITH r AS ({DISTINCT_REVIEWS_SQL}),
u AS (SELECT user_id, count(rating) AS user_count FROM r GROUP BY user_id),
b AS (SELECT book_id, count(rating) AS book_count FROM r GROUP BY book_id)
SELECT r.review_id, r.user_id, r.book_id, r.rating, u.user_count, b.book_count
FROM r JOIN u USING (user_id) JOIN b USING (book_id)
WHERE u.user_count >= 10 AND b.book_count >= 25
"""

USER_RATING_STATS_SQL = f"""
SELECT user_id, count(rating) AS n_ratings, avg(rating) AS rating_mean,
       CASE WHEN count(rating) >= 2 THEN stddev_samp(rating) END AS rating_std
FROM ({TEMPORAL_SPLIT_SQL}) WHERE split = 'train' GROUP BY user_id
"""


def select_cohort_sql(min_count: int = 100, min_std: float = 1.25, n: int = 1000) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, user_id) AS INT) AS rank, user_id, n_ratings, rating_std
FROM ({USER_RATING_STATS_SQL}) WHERE n_ratings >= {min_count} AND rating_std >= {min_std}
ORDER BY n_ratings DESC, user_id LIMIT {n}
"""


SELECT_COHORT_SQL = select_cohort_sql()

SEEN_ITEMS_SQL = f"SELECT DISTINCT user_id, book_id FROM ({TEMPORAL_SPLIT_SQL}) WHERE split IN ('train', 'test')"

UNSEEN_CANDIDATES_SQL = f"""
WITH c AS (SELECT DISTINCT s.book_id FROM ({TEMPORAL_SPLIT_SQL}) s
           JOIN book_map m ON m.book_id = TRY_CAST(s.book_id AS BIGINT) WHERE s.split = 'train')
SELECT u.user_id, c.book_id FROM ({SELECT_COHORT_SQL}) u CROSS JOIN c
WHERE NOT EXISTS (SELECT 1 FROM ({SEEN_ITEMS_SQL}) s WHERE s.user_id = u.user_id AND s.book_id = c.book_id)
"""

TASTE_HISTORY_SQL = f"""
WITH t AS (SELECT user_id, book_id, rating FROM ({TEMPORAL_SPLIT_SQL}) WHERE split = 'train' AND rating IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, book_id) AS position FROM t
      QUALIFY position <= 10),
m AS (SELECT user_id, min(rating) AS m FROM l GROUP BY user_id),
d AS (SELECT t.*, row_number() OVER (PARTITION BY t.user_id ORDER BY t.rating, t.book_id) AS position
      FROM t JOIN m USING (user_id) WHERE t.rating < m.m QUALIFY position <= 10)
SELECT user_id, 'liked' AS kind, CAST(position AS INT) AS position, book_id, rating FROM l
UNION ALL
SELECT user_id, 'disliked', CAST(position AS INT), book_id, rating FROM d
"""

DEDUPED_BOOKS_SQL = "SELECT * FROM books QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY title, description) = 1"

BOOK_CATALOG_SQL = f"""
WITH g AS (SELECT book_id, any_value(genres) AS genres FROM genres GROUP BY book_id)
SELECT b.book_id, b.title, b.language_code, b.publication_year, g.genres, m.book_id_csv
FROM ({DEDUPED_BOOKS_SQL}) b LEFT JOIN g USING (book_id)
LEFT JOIN book_map m ON m.book_id = TRY_CAST(b.book_id AS BIGINT)
"""

_GENRE_KEYS_SQL = [
    ("children", "genre_children"), ("comics, graphic", "genre_comics__graphic"),
    ("fantasy, paranormal", "genre_fantasy__paranormal"), ("fiction", "genre_fiction"),
    ("history, historical fiction, biography", "genre_history__historical_fiction__biography"),
    ("mystery, thriller, crime", "genre_mystery__thriller__crime"), ("non-fiction", "genre_non_fiction"),
    ("poetry", "genre_poetry"), ("romance", "genre_romance"), ("young-adult", "genre_young_adult"),
]
_GENRE_TOTAL = " + ".join(f"coalesce(genres['{k}'], 0)" for k, _ in _GENRE_KEYS_SQL)

GENRE_WEIGHTS_SQL = f"""
SELECT book_id, {", ".join(
    f"CASE WHEN ({_GENRE_TOTAL}) > 0 THEN coalesce(genres['{k}'], 0)::DOUBLE / ({_GENRE_TOTAL}) ELSE 0.0 END AS {c}"
    for k, c in _GENRE_KEYS_SQL)}
FROM ({BOOK_CATALOG_SQL})
"""

LANGUAGE_ONE_HOT_SQL = f"""
WITH c AS (SELECT book_id, trim(language_code) AS code FROM ({BOOK_CATALOG_SQL}))
SELECT book_id,
  CASE WHEN code IN ('eng', 'en-US', 'en-GB', 'en-CA', 'en-IN', 'en') THEN 1.0 ELSE 0.0 END AS lang_english,
  CASE WHEN code IN ('spa', 'es-MX') THEN 1.0 ELSE 0.0 END AS lang_spanish,
  CASE WHEN code = 'ger' THEN 1.0 ELSE 0.0 END AS lang_german,
  CASE WHEN code = 'fre' THEN 1.0 ELSE 0.0 END AS lang_french,
  CASE WHEN code IN ('por', 'pt-BR') THEN 1.0 ELSE 0.0 END AS lang_portuguese,
  CASE WHEN code IN ('eng', 'en-US', 'en-GB', 'en-CA', 'en-IN', 'en', 'spa', 'es-MX', 'ger', 'fre', 'por', 'pt-BR')
       THEN 0.0 ELSE 1.0 END AS lang_other
FROM c
"""

PRIMARY_AUTHORS_SQL = f"""
WITH e AS (SELECT book_id, CAST(generate_subscripts(authors, 1) - 1 AS INT) AS position, unnest(authors) AS a,
                  list_bool_or(list_transform(authors, lambda x: x.role = '')) AS has_primary
           FROM ({DEDUPED_BOOKS_SQL}))
SELECT book_id, position, a.author_id AS author_id FROM e
WHERE CASE WHEN coalesce(has_primary, false) THEN a.role = '' ELSE coalesce(a.author_id, '') <> '' END
"""

AUTHOR_DENSE_IDS_SQL = f"""
SELECT author_id, CAST(row_number() OVER (ORDER BY author_id) AS BIGINT) AS author_id_csv
FROM (SELECT DISTINCT author_id FROM ({PRIMARY_AUTHORS_SQL}) WHERE author_id IS NOT NULL)
"""

AUTHOR_CODE_LISTS_SQL = f"""
WITH l AS (SELECT p.book_id, list(d.author_id_csv ORDER BY p.position) AS codes
           FROM ({PRIMARY_AUTHORS_SQL}) p JOIN ({AUTHOR_DENSE_IDS_SQL}) d USING (author_id) GROUP BY p.book_id),
m AS (SELECT coalesce(max(len(codes)), 0) AS n FROM l),
b AS (SELECT DISTINCT book_id FROM books)
SELECT b.book_id, list_concat(coalesce(l.codes, []::BIGINT[]),
       list_transform(range(m.n - len(coalesce(l.codes, []::BIGINT[]))), lambda x: 0::BIGINT)) AS author_codes
FROM b LEFT JOIN l USING (book_id) CROSS JOIN m
"""

BOOK_CONTENT_TABLE_SQL = f"""
WITH s AS ({{stats}})
SELECT c.book_id, c.title, c.language_code, c.publication_year, c.genres, c.book_id_csv,
       s.weighted_compound_sentiment_score_avg, s.rating_mean, s.review_count
FROM ({BOOK_CATALOG_SQL}) c LEFT JOIN s USING (book_id)
""".replace("{stats}", sentiment.BOOK_SENTIMENT_STATS_SQL)

RECOMMEND_SPLITS_SQL = f"""
WITH r AS ({DISTINCT_REVIEWS_SQL}),
u AS (SELECT user_id, count(rating) AS uc FROM r GROUP BY user_id),
b AS (SELECT book_id, count(rating) AS bc FROM r GROUP BY book_id),
k AS (SELECT r.*, {_READ_TIME.format(c='r.read_at')} AS read_time FROM r JOIN u USING (user_id) JOIN b USING (book_id)
      WHERE u.uc >= 10 AND b.bc >= 25),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY read_time NULLS FIRST, review_id) - 1 AS pos,
             count(*) OVER (PARTITION BY user_id) AS n FROM k)
SELECT p.review_id, p.user_id, p.book_id, p.rating, p.n_votes, um.user_id_csv, bm.book_id_csv,
       CASE WHEN pos < floor(n * 0.70) THEN 'train' WHEN pos < floor(n * 0.85) THEN 'valid' ELSE 'test' END AS split
FROM p LEFT JOIN user_map um USING (user_id) LEFT JOIN book_map bm ON bm.book_id = TRY_CAST(p.book_id AS BIGINT)
"""


def _scaled_sql(col: str, name: str) -> str:
    return (
        f"CASE WHEN max_{name} > min_{name} THEN greatest(0.0, least(1.0, coalesce(({col} - min_{name}) / (max_{name} - min_{name}), 0.0)))"
        f" ELSE 0.0 END AS {name}"
    )


MINMAX_SCALE_SQL = f"""
WITH c AS ({BOOK_CONTENT_TABLE_SQL}),
tb AS (SELECT DISTINCT book_id FROM ({RECOMMEND_SPLITS_SQL}) WHERE split = 'train'),
bounds AS (SELECT min(weighted_compound_sentiment_score_avg) AS min_s, max(weighted_compound_sentiment_score_avg) AS max_s,
                  min(rating_mean) AS min_r, max(rating_mean) AS max_r,
                  min(review_count)::DOUBLE AS min_c, max(review_count)::DOUBLE AS max_c
           FROM c WHERE book_id IN (SELECT book_id FROM tb))
SELECT book_id,
       greatest(0.0, least(1.0, coalesce((TRY_CAST(publication_year AS INT) - 1800) / 223.0, 0.0))) AS year_scaled,
       {_scaled_sql('weighted_compound_sentiment_score_avg', 's').replace(' AS s', ' AS sentiment_scaled')},
       {_scaled_sql('rating_mean', 'r').replace(' AS r', ' AS rating_scaled')},
       {_scaled_sql('review_count', 'c').replace(' AS c', ' AS count_scaled')}
FROM c CROSS JOIN bounds
"""


def mainstream_score_sql(cohort_sql: str) -> str:
    return f"""
WITH t AS (SELECT * FROM ({RECOMMEND_SPLITS_SQL}) WHERE split = 'train'),
s AS ({MINMAX_SCALE_SQL})
SELECT t.user_id, avg(coalesce(s.count_scaled, 0.0)) AS mainstream, count(*) AS n_rows
FROM t LEFT JOIN s USING (book_id) WHERE t.user_id IN (SELECT user_id FROM ({cohort_sql}))
GROUP BY t.user_id
"""


def quantile_segments_sql(scores_sql: str) -> str:
    return f"""
WITH s AS ({scores_sql}),
q AS (SELECT quantile_cont(mainstream, 0.25) AS p25, quantile_cont(mainstream, 0.75) AS p75 FROM s)
SELECT user_id, 'niche' AS segment, mainstream FROM s, q WHERE mainstream <= p25
UNION ALL SELECT user_id, 'mainstream', mainstream FROM s, q WHERE mainstream >= p75
UNION ALL SELECT user_id, 'middle', mainstream FROM s, q WHERE mainstream > p25 AND mainstream < p75
"""
