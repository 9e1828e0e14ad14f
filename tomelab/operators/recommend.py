"""Cohorts, seen and unseen items, taste histories and segment statistics for recommenders.

Per-user top-k cuts use ``row_number() <= k`` windows, which Spark plans as a
WindowGroupLimit: each task keeps at most k rows per user before the shuffle, so a
very active reader sends k rows per task, not all of them.  The cohort is bounded by
its ``n`` parameter, which is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tomelab.functions.common import bounded_broadcast


def select_cohort(stats: DataFrame, min_count: int = 100, min_std: float = 1.25, n: int = 1000) -> DataFrame:
    """The n most active users whose rating deviation is at least ``min_std`` (bounds inclusive)."""
    order = [F.col("n_ratings").desc(), F.col("user_id").asc()]
    top = (
        stats.where((F.col("n_ratings") >= min_count) & (F.col("rating_std") >= min_std))
        .orderBy(*order)
        .limit(n)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "n_ratings", "rating_std"
    )


def seen_items(split_reviews: DataFrame, splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """Distinct (user_id, book_id) pairs rated in the named splits."""
    return split_reviews.where(F.col("split").isin(*splits)).select("user_id", "book_id").distinct()


def candidate_books(train: DataFrame) -> DataFrame:
    """Distinct rated books that carry a dense code."""
    return train.where(F.col("book_id_csv").isNotNull()).select("book_id").distinct()


def unseen_candidates(cohort: DataFrame, candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Every cohort user paired with every candidate book the user has not rated.

    The cohort is small by construction (at most its ``n``), so it is broadcast and each
    candidate partition expands locally; the cohort's own seen pairs are then removed
    with a (size-checked) broadcast anti join, so the pair table is never shuffled.
    """
    users = cohort.select("user_id").distinct()
    cohort_seen = seen.join(F.broadcast(users), "user_id", "left_semi")
    pairs = candidates.select("book_id").distinct().crossJoin(F.broadcast(users))
    return pairs.join(bounded_broadcast(cohort_seen), ["user_id", "book_id"], "left_anti").select("user_id", "book_id")


def taste_history(train: DataFrame, top: int = 10, bottom: int = 10) -> DataFrame:
    """Per user the ``top`` best-rated books, then the ``bottom`` worst strictly below the top list."""
    rated = train.where(F.col("rating").isNotNull()).select("user_id", "book_id", "rating")
    by_best = Window.partitionBy("user_id").orderBy(F.col("rating").desc(), F.col("book_id").asc())
    liked = rated.withColumn("position", F.row_number().over(by_best)).where(F.col("position") <= top)
    floor = liked.groupBy("user_id").agg(F.min("rating").alias("_m"))
    below = rated.join(floor, "user_id").where(F.col("rating") < F.col("_m")).drop("_m")
    by_worst = Window.partitionBy("user_id").orderBy(F.col("rating").asc(), F.col("book_id").asc())
    disliked = below.withColumn("position", F.row_number().over(by_worst)).where(F.col("position") <= bottom)
    cols = ["user_id", "kind", F.col("position").cast("int").alias("position"), "book_id", "rating"]
    return liked.withColumn("kind", F.lit("liked")).select(*cols).unionByName(
        disliked.withColumn("kind", F.lit("disliked")).select(*cols)
    )


def mainstream_score(train: DataFrame, scaled: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per cohort user: mean scaled review count of the books rated in training (repeats count)."""
    users = F.broadcast(cohort.select("user_id").distinct())
    rows = train.join(users, "user_id", "left_semi").select("user_id", "book_id")
    joined = rows.join(scaled.select("book_id", "count_scaled"), "book_id", "left")
    return joined.groupBy("user_id").agg(
        F.avg(F.coalesce(F.col("count_scaled"), F.lit(0.0))).alias("mainstream"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def quantile_segments(scores: DataFrame, value: str = "mainstream") -> DataFrame:
    """niche (<= p25), mainstream (>= p75) or middle; a user at p25 = p75 gets both end rows."""
    q = scores.agg(
        F.percentile(value, 0.25).alias("_p25"), F.percentile(value, 0.75).alias("_p75")
    )
    joined = scores.crossJoin(F.broadcast(q))
    v = F.col(value)
    lo, hi = F.col("_p25"), F.col("_p75")
    labels = F.filter(
        F.array(
            F.when(v <= lo, F.lit("niche")),
            F.when(v >= hi, F.lit("mainstream")),
            F.when((v > lo) & (v < hi), F.lit("middle")),
        ),
        lambda s: s.isNotNull(),
    )
    return joined.select("user_id", F.explode(labels).alias("segment"), F.col(value).alias("mainstream"))


def student_t_two_sided_p(t, df):
    """Two-sided p-value of Student's t via the regularised incomplete beta function (JVM side)."""
    x = df / (df + t * t)
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
        x, df / F.lit(2.0), F.lit(0.5),
    ).cast("double")


def paired_ttest(df: DataFrame, a: str, b: str, by: str | None = None) -> DataFrame:
    """Paired t-test of (b - a) per group of ``by`` and overall ('overall' row)."""
    d = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).withColumn("_d", F.col(b) - F.col(a))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(a).alias("a_mean"),
        F.avg(b).alias("b_mean"),
        F.avg("_d").alias("delta_mean"),
        F.stddev_samp("_d").alias("_sd"),
    ]
    overall = d.agg(*aggs).withColumn("group", F.lit("overall"))
    parts = overall
    if by:
        parts = d.groupBy(F.col(by).alias("group")).agg(*aggs).unionByName(overall)
    t = F.try_divide(F.col("delta_mean"), F.col("_sd") / F.sqrt(F.col("n").cast("double")))
    dof = (F.col("n") - F.lit(1)).cast("double")
    out = parts.withColumn("t_stat", t).withColumn(
        "p_value", F.when(F.col("t_stat").isNotNull() & (dof > 0), student_t_two_sided_p(F.col("t_stat"), dof))
    )
    stars = (
        F.when(F.col("p_value") < 0.001, F.lit("***"))
        .when(F.col("p_value") < 0.01, F.lit("**"))
        .when(F.col("p_value") < 0.05, F.lit("*"))
        .otherwise(F.lit(""))
    )
    return out.select("group", "n", "a_mean", "b_mean", "delta_mean", "t_stat", "p_value", stars.alias("significance"))


def rating_rmse(pred: DataFrame, prediction: str = "prediction", label: str = "rating") -> DataFrame:
    """Row-weighted RMSE (and half-MSE) over rows with both values."""
    e = F.col(prediction).cast("double") - F.col(label).cast("double")
    d = pred.where(F.col(prediction).isNotNull() & F.col(label).isNotNull())
    return d.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.sum(e * e) / (F.lit(2.0) * F.count(F.lit(1)))).alias("half_mse"),
    )


def recommendation_overlap(recs: DataFrame, model_a: str, model_b: str) -> tuple[DataFrame, DataFrame]:
    """Per user both models' ranked lists, the shared books and their count; and overall mean/min/max.

    ``recs`` is long form (model, user_id, rank, book_id, score).
    """
    lists = recs.groupBy("user_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.when(F.col("model") == model_a, F.struct("rank", "book_id")))),
            lambda s: s["book_id"],
        ).alias("list_a"),
        F.transform(
            F.sort_array(F.collect_list(F.when(F.col("model") == model_b, F.struct("rank", "book_id")))),
            lambda s: s["book_id"],
        ).alias("list_b"),
    )
    per_user = lists.withColumn("shared", F.array_intersect("list_a", "list_b")).withColumn(
        "n_shared", F.size("shared")
    )
    summary = per_user.agg(
        F.avg("n_shared").alias("mean_overlap"),
        F.min("n_shared").alias("min_overlap"),
        F.max("n_shared").alias("max_overlap"),
        F.count(F.lit(1)).alias("n_users"),
    )
    return per_user, summary


def _in_order(section: str, value: Column) -> Column:
    """The values of a reader's section, by position."""
    rows = F.sort_array(F.collect_list(F.when(F.col("section") == section, F.struct("position", value.alias("value")))))
    return F.transform(rows, lambda row: row["value"])


def reader_lists(report: DataFrame) -> DataFrame:
    """One row per reader of ``report(user_id, section, position, book_id, shared)``: both models' lists and the books they share."""
    return report.groupBy("user_id").agg(
        *[_in_order(s, F.col("book_id")).alias(s) for s in ("collaborative", "hybrid")],
        F.sort_array(F.collect_set(F.when(F.col("shared"), F.col("book_id")))).alias("shared"),
    )


def reader_prompts(report: DataFrame) -> DataFrame:
    """``(user_id, prompt)``: a reader's liked and disliked books with own ratings, and both lists, for a judge to compare."""
    authors = F.array_join(F.transform("authors", lambda a: a["author_id"]), ", ")
    book = F.concat("title", F.when(authors != "", F.concat(F.lit(" (authors "), authors, F.lit(")"))).otherwise(""))
    rated = F.concat(book, F.lit(": "), F.col("rating").cast("int").cast("string"), F.lit(" of 5"))
    parts = [("Liked", "liked", rated), ("Disliked", "disliked", rated), ("List A", "collaborative", book), ("List B", "hybrid", book)]
    texts = [F.concat(F.lit(f"{name}:\n- "), F.array_join(_in_order(section, value), "\n- ")) for name, section, value in parts]
    ask = F.lit("Rate from 1 to 10 how well each list suits this reader.")
    return report.groupBy("user_id").agg(F.concat_ws("\n\n", *texts, ask).alias("prompt"))
