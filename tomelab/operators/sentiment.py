"""Review sentiment: per-review compound scores and per-book sentiment statistics.

Scoring runs inside each row with higher-order functions over the token array, so it
is a pure map stage.  The lexicon is embedded in the plan as a literal map when it is
lexicon-sized; a larger one takes the explode-and-join path instead.  Repeated
deliveries of a review are removed *after* the text column is dropped, so the
de-duplicating shuffle moves only narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tomelab.functions import text as T
from tomelab.functions.common import collect_bounded

# Largest lexicon embedded in the plan as a literal map.
LEXICON_INLINE_MAX = 50_000

SCORED_COLUMNS = ["review_id", "book_id", "user_id", "rating", "n_votes", "compound"]


def _lexicon_parts(lexicon: DataFrame):
    rows = collect_bounded(
        lexicon.where(F.col("kind").isin("word", "negation", "contrast")).select(
            "token", "valence", "kind", T.token_bucket(F.col("token")).alias("bucket")
        ),
        LEXICON_INLINE_MAX,
        "lexicon",
    )
    words = {r.token: float(r.valence) for r in rows if r.kind == "word"}
    negations = sorted({r.token for r in rows if r.kind == "negation"})
    contrast = sorted({r.token for r in rows if r.kind == "contrast"})
    bucket_of = {r.token: int(r.bucket) for r in rows}
    return words, negations, contrast, bucket_of


def _lexicon_is_small(lexicon: DataFrame) -> bool:
    return lexicon.limit(LEXICON_INLINE_MAX + 1).count() <= LEXICON_INLINE_MAX


def score_review_sentiment(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per distinct review_id with non-null text and its compound score in [-1, 1]."""
    base = reviews.where(F.col("review_text").isNotNull()).select(
        "review_id", "book_id", "user_id", "rating", "n_votes", "review_text"
    )
    if _lexicon_is_small(lexicon):
        words, negations, contrast, bucket_of = _lexicon_parts(lexicon)
        scored = base.withColumn("compound", T.compound_score(F.col("review_text"), words, negations, contrast, bucket_of))
        return scored.select(*SCORED_COLUMNS).dropDuplicates(["review_id"])
    return _score_with_join(base, lexicon)


def _score_with_join(base: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Large-lexicon path: one row per token, windows per review for context, shuffle join."""
    distinct = base.dropDuplicates(["review_id"])
    kinds = lexicon.select(F.col("token").alias("t"), "kind", "valence")
    toks = distinct.select("review_id", F.posexplode(T.tokens(F.col("review_text"))).alias("pos", "t"))
    flags = kinds.where(F.col("kind").isin("negation", "contrast")).groupBy("t").agg(
        F.max((F.col("kind") == "negation").cast("int")).alias("is_neg"),
        F.max((F.col("kind") == "contrast").cast("int")).alias("is_contrast"),
    )
    tagged = toks.join(flags, "t", "left").fillna(0, ["is_neg", "is_contrast"])
    w = Window.partitionBy("review_id").orderBy("pos")
    ctx = tagged.select(
        "review_id", "pos", "t",
        F.greatest(*[F.coalesce(F.lag("is_neg", k).over(w), F.lit(0)) for k in (1, 2, 3)]).alias("negated"),
        F.max(F.when(F.col("is_contrast") == 1, F.col("pos"))).over(Window.partitionBy("review_id")).alias("last_c"),
    )
    words = kinds.where(F.col("kind") == "word").select("t", "valence")
    weight = (
        F.when(F.col("negated") == 1, F.lit(T.NEGATION_SCALAR)).otherwise(F.lit(1.0))
        * F.when(F.col("last_c").isNull() | (F.col("pos") == F.col("last_c")), F.lit(1.0))
        .when(F.col("pos") < F.col("last_c"), F.lit(T.BEFORE_CONTRAST))
        .otherwise(F.lit(T.AFTER_CONTRAST))
    )
    sums = ctx.join(words, "t").groupBy("review_id").agg(F.sum(F.col("valence") * weight).alias("s"))
    return (
        distinct.drop("review_text")
        .join(sums, "review_id", "left")
        .withColumn("compound", T.compound_from_sum(F.coalesce(F.col("s"), F.lit(0.0))))
        .select(*SCORED_COLUMNS)
    )


def book_sentiment_stats(scored: DataFrame) -> DataFrame:
    """Per-book sums and means of sentiment, vote-weighted sentiment, votes and ratings.

    A hot book is harmless here: the aggregate is partial (map-side) before the
    shuffle, so each task sends one row per book it saw.
    """
    vote = (F.col("n_votes") + F.lit(1)).cast("long")
    agg = scored.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum(vote).alias("total_vote_sum"),
        F.coalesce(F.sum(F.col("rating").cast("long")), F.lit(0).cast("long")).alias("rating_sum"),
        F.count("rating").alias("_n_rated"),
        F.sum("compound").alias("compound_sentiment_score_sum"),
        F.sum(F.col("compound") * vote).alias("weighted_compound_sentiment_score_sum"),
    )
    return agg.select(
        "book_id",
        "review_count",
        "total_vote_sum",
        "rating_sum",
        "compound_sentiment_score_sum",
        "weighted_compound_sentiment_score_sum",
        F.try_divide(F.col("rating_sum").cast("double"), F.col("_n_rated")).alias("rating_mean"),
        F.try_divide(F.col("compound_sentiment_score_sum"), F.col("review_count")).alias("compound_sentiment_score_mean"),
        F.try_divide(F.col("weighted_compound_sentiment_score_sum"), F.col("total_vote_sum")).alias(
            "weighted_compound_sentiment_score_avg"
        ),
    )


# DuckDB statement of the scoring rules over views ``reviews`` and ``lexicon``; it works
# token by token with window functions, independently of the in-row Spark expression.
SCORED_REVIEWS_SQL = r"""
WITH r AS (
  SELECT review_id, any_value(book_id) AS book_id, any_value(user_id) AS user_id,
         any_value(rating) AS rating, any_value(n_votes) AS n_votes, any_value(review_text) AS review_text
  FROM reviews WHERE review_text IS NOT NULL GROUP BY review_id),
tk AS (
  SELECT review_id, list_filter(list_transform(regexp_split_to_array(lower(review_text), '\s+'),
           lambda x: regexp_replace(x, '^[[:punct:]\pP]+|[[:punct:]\pP]+$', '', 'g')), lambda x: x <> '') AS toks
  FROM r),
pos AS (
  SELECT review_id, toks[i + 1] AS t, i
  FROM (SELECT review_id, toks, unnest(range(len(toks))) AS i FROM tk)),
tagged AS (
  SELECT p.review_id, p.i, w.valence,
         CASE WHEN n.token IS NOT NULL THEN 1 ELSE 0 END AS is_neg,
         CASE WHEN c.token IS NOT NULL THEN p.i END AS contrast_at
  FROM pos p
  LEFT JOIN (SELECT token, valence FROM lexicon WHERE kind = 'word') w ON w.token = p.t
  LEFT JOIN (SELECT token FROM lexicon WHERE kind = 'negation') n ON n.token = p.t
  LEFT JOIN (SELECT token FROM lexicon WHERE kind = 'contrast') c ON c.token = p.t),
ctx AS (
  SELECT review_id, i, valence,
         coalesce(max(is_neg) OVER (PARTITION BY review_id ORDER BY i ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0) AS negated,
         max(contrast_at) OVER (PARTITION BY review_id) AS last_contrast
  FROM tagged),
sums AS (
  SELECT review_id,
         sum(coalesce(valence, 0) * CASE WHEN negated = 1 THEN -0.74 ELSE 1 END
             * CASE WHEN last_contrast IS NULL OR i = last_contrast THEN 1
                    WHEN i < last_contrast THEN 0.5 ELSE 1.5 END) AS s
  FROM ctx GROUP BY review_id)
SELECT r.review_id, r.book_id, r.user_id, r.rating, r.n_votes,
       coalesce(s.s / sqrt(s.s * s.s + 15), 0) AS compound
FROM r LEFT JOIN sums s USING (review_id)
"""

BOOK_SENTIMENT_STATS_SQL = f"""
WITH scored AS ({SCORED_REVIEWS_SQL})
SELECT book_id,
       count(*)::BIGINT AS review_count,
       sum(n_votes + 1)::BIGINT AS total_vote_sum,
       coalesce(sum(rating), 0)::BIGINT AS rating_sum,
       sum(compound) AS compound_sentiment_score_sum,
       sum(compound * (n_votes + 1)) AS weighted_compound_sentiment_score_sum,
       sum(rating)::DOUBLE / nullif(count(rating), 0) AS rating_mean,
       sum(compound) / count(*) AS compound_sentiment_score_mean,
       sum(compound * (n_votes + 1)) / nullif(sum(n_votes + 1), 0) AS weighted_compound_sentiment_score_avg
FROM scored GROUP BY book_id
"""
