"""Review preparation: validation, typing, id codes, activity filtering and time splits.

All jobs here are narrow maps, partial aggregates or joins keyed by review, user or
book.  Two keys are known to be hot (one book holds about a tenth of the reviews and
one reader about 1.5%), so nothing here sends a whole user or book to one task:
counts are map-side combined, joins to per-key tables use a size-checked broadcast
(AQE skew splitting otherwise), and per-user positions use range partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomelab.functions.common import bounded_broadcast
from tomelab.functions.times import parse_review_time, parses_as_review_time
from tomelab.operators.catalog import book_key
from tomelab.operators.ordering import position_in_group

# Cut points of the per-user time split: train below floor(n*.70), valid below floor(n*.85).
TRAIN_CUT = 0.70
VALID_CUT = 0.85


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id (repeated review_id rows are redelivered copies)."""
    return reviews.dropDuplicates(["review_id"])


# ---------------------------------------------------------------- validation and types

REASONS = ["null_id", "bad_rating", "bad_votes", "bad_date_added"]


def review_failure_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check of a raw review row, NULL when it passes."""
    def missing(c):
        return F.col(c).isNull() | (F.col(c) == F.lit(""))

    reason = (
        F.when(missing("user_id") | missing("book_id") | missing("review_id"), F.lit("null_id"))
        .when(F.col("rating").isNull() | ~F.col("rating").between(0, 5), F.lit("bad_rating"))
        .when(
            F.col("n_votes").isNull() | (F.col("n_votes") < 0) | F.col("n_comments").isNull() | (F.col("n_comments") < 0),
            F.lit("bad_votes"),
        )
        .when(~parses_as_review_time("date_added"), F.lit("bad_date_added"))
    )
    return df.withColumn("reason", reason)


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """Every input row (repeats included) with its failure reason, NULL for clean rows."""
    return review_failure_reason(reviews).select("review_id", "user_id", "book_id", "reason")


def coerce_times(reviews: DataFrame) -> DataFrame:
    """One row per review_id with read_at and date_added parsed to instants (bad text -> NULL)."""
    return distinct_reviews(reviews.select("review_id", "read_at", "date_added")).select(
        "review_id",
        parse_review_time("read_at").alias("read_time"),
        parse_review_time("date_added").alias("added_time"),
    )


# ---------------------------------------------------------------- id codes

def encode_reviews(reviews: DataFrame, user_map: DataFrame, book_map: DataFrame) -> DataFrame:
    """Attach dense user and book codes; a miss (or a non-numeric book id) gives NULL.

    Both dictionaries are joined with a size-checked broadcast, so the hot book never
    lands in one shuffle partition; past the bound AQE's skew handling applies.
    """
    users = bounded_broadcast(user_map.select("user_id", "user_id_csv").dropDuplicates(["user_id"]))
    books = bounded_broadcast(
        book_map.select(F.col("book_id").cast("string").alias("_book_key"), "book_id_csv").dropDuplicates(["_book_key"])
    )
    return (
        reviews.withColumn("_book_key", book_key("book_id"))
        .join(users, "user_id", "left")
        .join(books, "_book_key", "left")
        .drop("_book_key")
    )


def ingest_reviews(reviews: DataFrame, user_map: DataFrame, book_map: DataFrame, with_text: bool = False) -> DataFrame:
    """Distinct reviews with a book id, their dense codes, read_at kept as text."""
    cols = ["review_id", "user_id", "book_id", "rating", "n_votes", "read_at"] + (["review_text"] if with_text else [])
    kept = distinct_reviews(reviews.where(F.col("book_id").isNotNull()).select(*cols))
    out = encode_reviews(kept, user_map, book_map)
    return out.select(*cols[:6], "user_id_csv", "book_id_csv", *cols[6:])


# ---------------------------------------------------------------- activity and splits

def _key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("rating").alias(name))


def activity_filter(reviews: DataFrame, min_user: int = 10, min_item: int = 25) -> DataFrame:
    """Reviews whose user and book both have enough non-null ratings, counted before filtering.

    One pass, not an iterated k-core.  Counts are partial aggregates (map-side
    combined, so the hot book costs one row per task) joined back with a bounded
    broadcast.  All input columns are kept, plus ``user_count`` and ``book_count``.
    """
    base = distinct_reviews(reviews)
    users = _key_counts(base, "user_id", "user_count").where(F.col("user_count") >= min_user)
    books = _key_counts(base, "book_id", "book_count").where(F.col("book_count") >= min_item)
    return base.join(bounded_broadcast(users), "user_id", "inner").join(bounded_broadcast(books), "book_id", "inner")


def exact_cut(n: Column, cut: float) -> Column:
    """floor(n * cut) in exact decimal arithmetic, so 90 * 0.70 is 63 (binary floating point gives 62)."""
    return F.floor(n.cast("decimal(20,0)") * F.lit(Decimal(repr(float(cut)))))


def split_label(pos: str = "_pos", size: str = "_n", train_cut: float = TRAIN_CUT, valid_cut: float = VALID_CUT):
    n = F.col(size)
    return (
        F.when(F.col(pos) < exact_cut(n, train_cut), F.lit("train"))
        .when(F.col(pos) < exact_cut(n, valid_cut), F.lit("valid"))
        .otherwise(F.lit("test"))
    )


def temporal_split(reviews: DataFrame, train_cut: float = TRAIN_CUT, valid_cut: float = VALID_CUT) -> DataFrame:
    """Per user, by read time (nulls first, ties by review_id): train, valid, test.

    Positions come from range partitioning on (user, time, id), so a very active
    reader spans several tasks instead of one window partition.
    """
    timed = distinct_reviews(reviews).withColumn("read_time", parse_review_time("read_at"))
    placed = position_in_group(
        timed, ["user_id"], [F.col("read_time").asc_nulls_first(), F.col("review_id").asc()]
    )
    return placed.withColumn("split", split_label("_pos", "_n", train_cut, valid_cut)).drop("_pos", "_n")


def user_rating_stats(train: DataFrame) -> DataFrame:
    """Per user: non-null rating count, mean and sample deviation (NULL below two ratings)."""
    return train.groupBy("user_id").agg(
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("rating_mean"),
        F.when(F.count("rating") >= 2, F.stddev_samp("rating")).alias("rating_std"),
    )


# ---------------------------------------------------------------- profiling

def data_profile(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows, nulls, distinct non-null values and maximum (as text) of each column, in one pass."""
    cols = columns or df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [
            F.count(F.col(c)).alias(f"_nn{i}"),
            F.count_distinct(F.col(c)).alias(f"_nd{i}"),
            F.max(F.col(c)).cast("string").alias(f"_mx{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_nn{i}").alias("_nn"),
            F.col(f"_nd{i}").alias("n_distinct"),
            F.col(f"_mx{i}").alias("max_value"),
        )
        for i, c in enumerate(cols)
    ]
    long = wide.select("_rows", F.explode(F.array(*rows)).alias("p"))
    return long.select(
        F.col("p.column_name").alias("column_name"),
        F.col("_rows").alias("n_rows"),
        (F.col("_rows") - F.col("p._nn")).alias("n_null"),
        F.try_divide(F.lit(100.0) * (F.col("_rows") - F.col("p._nn")), F.col("_rows")).alias("null_pct"),
        F.col("p.n_distinct").alias("n_distinct"),
        F.col("p.max_value").alias("max_value"),
    )
