"""Personalised recommendation, judging and segment significance jobs.

Candidate scoring never shuffles the user-book pairs: candidate books are joined to
their vectors (one row per book), crossed with the broadcast cohort (at most its
``n`` users, with their vectors), the cohort's seen pairs are removed with a
size-checked broadcast anti join, the tower scores Arrow batches, and the per-user
top-n is a ``row_number() <= n`` window (a WindowGroupLimit, so only n rows per user
and task are shuffled).
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.functions.common import bounded_broadcast
from tomelab.operators import catalog, features, judging, rating_model as RM, recommend, similar
from tomelab.plans import models, recommend as prep
from tomelab.session import stage_path
from tomelab.sources.sinks import materialize, write_table, written_once
from tomelab.sources.tables import load

TOP_N = 10


def cohort_codes(spark: SparkSession, d: str) -> DataFrame:
    cohort = prep.cohort_table(spark, d)
    return cohort.join(load(spark, d, "user_map").select("user_id", F.col("user_id_csv").alias("uid")), "user_id")


def candidate_books(spark: SparkSession, d: str) -> DataFrame:
    splits = prep.temporal_split_table(spark, d)
    train = splits.where(F.col("split") == "train").select("book_id").distinct()
    codes = load(spark, d, "book_map").select(F.col("book_id").cast("string").alias("_k"), F.col("book_id_csv").alias("bid"))
    return train.withColumn("_k", catalog.book_key()).join(codes, "_k").select("book_id", "bid")


def recommend_top_n(spark: SparkSession, d: str, kind: str, n: int = TOP_N) -> DataFrame:
    """(model, user_id, rank, book_id, score): the n best unseen candidates per cohort user."""
    folder = models.collaborative_model(spark, d) if kind == "cf" else models.hybrid_model(spark, d)
    users_v = spark.read.parquet(folder + "/user_vectors")
    books_v = spark.read.parquet(folder + "/book_vectors")
    authors_v = spark.read.parquet(folder + "/author_vectors") if kind == "hybrid" else None
    tower = models.load_tower(spark, folder)
    cohort = cohort_codes(spark, d)
    seen = recommend.seen_items(prep.temporal_split_table(spark, d)).join(F.broadcast(cohort.select("user_id")), "user_id", "left_semi")
    books = candidate_books(spark, d).withColumn("y", F.lit(None).cast("double")).withColumn("rid", F.col("book_id"))
    if kind == "hybrid":
        books = models.hybrid_rows(spark, d, books)
    side = books.join(books_v.select(F.col("id").alias("bid"), F.col("vec").alias("bvec")), "bid")
    if kind == "hybrid":
        side = side.join(RM.author_vectors_per_book(side.select("bid", "acodes").distinct(), authors_v), "bid", "left")
    users = cohort.join(users_v.select(F.col("id").alias("uid"), F.col("vec").alias("uvec")), "uid").select("user_id", "uid", "uvec")
    pairs = side.crossJoin(F.broadcast(users)).join(bounded_broadcast(seen), ["user_id", "book_id"], "left_anti")
    top = RM.best_per_user(pairs, tower, kind, n)
    return top.select(F.lit(kind).alias("model"), "user_id", F.col("rank").cast("int"), "book_id", F.col("prediction").alias("score"))


def model_recommendations(spark: SparkSession, d: str, kind: str, n: int = TOP_N) -> DataFrame:
    """One model's lists, written once; the other model need not be trained for them."""
    path = stage_path(spark, "recommendations", d, kind, n)
    return written_once(spark, path, lambda: recommend_top_n(spark, d, kind, n))


def recommendations_table(spark: SparkSession, d: str, n: int = TOP_N) -> DataFrame:
    return model_recommendations(spark, d, "cf", n).unionByName(model_recommendations(spark, d, "hybrid", n))


def recommend_top_n_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_recommendations(spark, tables_dir, "cf")


def recommendation_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort user both top-ten lists, the shared books and their count, with the overall
    mean, minimum and maximum count on every row (a one-row aggregate, broadcast back)."""
    per_user, summary = recommend.recommendation_overlap(recommendations_table(spark, tables_dir), "cf", "hybrid")
    per_user = materialize(per_user, stage_path(spark, "recommendation_overlap", tables_dir))
    overall = per_user.agg(
        F.avg("n_shared").alias("mean_overlap"), F.min("n_shared").alias("min_overlap"), F.max("n_shared").alias("max_overlap")
    )
    return per_user.join(F.broadcast(overall), how="cross").select(
        "user_id", F.col("list_a").alias("cf_books"), F.col("list_b").alias("hybrid_books"),
        F.col("shared").alias("shared_books"), "n_shared", "mean_overlap", "min_overlap", "max_overlap",
    )


def personalized_top_n_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both models' top ten per cohort user with titles and primary authors, and how many books the two lists share."""
    recs = recommendations_table(spark, tables_dir)
    shared = recommend.recommendation_overlap(recs, "cf", "hybrid")[0].select("user_id", "n_shared")
    return describe_books(recs, load(spark, tables_dir, "books")).join(shared, "user_id").select(
        "user_id", "model", "rank", "book_id", "title", "author_ids", "score", "n_shared"
    )


def describe_books(recs: DataFrame, books: DataFrame) -> DataFrame:
    """``recs`` with each book's ``title`` and ``author_ids`` (primary authors in source order, empty when none).

    Only the recommended books' records are grouped; a book missing from ``books`` has a null title.
    """
    wanted = bounded_broadcast(recs.select("book_id").distinct())
    records = catalog.dedupe_books(books.select("book_id", "title", "description", "authors").join(wanted, "book_id", "left_semi"))
    in_order = F.sort_array(F.collect_list(F.struct("position", "author_id")))
    authors = features.primary_authors(records).groupBy("book_id").agg(in_order["author_id"].alias("author_ids"))
    described = recs.join(records.select("book_id", "title"), "book_id", "left").join(authors, "book_id", "left")
    return described.withColumn("author_ids", F.coalesce("author_ids", F.array().cast("array<string>")))


def best_known_titles(books: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(book_id, title, authors)`` from one catalogue row per wanted book; ``Unknown`` and no authors without a title or row."""
    records = catalog.dedupe_books(books.select("book_id", "title", "description", "authors").join(wanted.select("book_id").distinct(), "book_id", "left_semi"))
    no_authors = F.array().cast("array<struct<author_id:string,role:string>>")
    return wanted.select("book_id").distinct().join(records, "book_id", "left").select(
        "book_id", F.coalesce(F.nullif("title", F.lit("")), F.lit("Unknown")).alias("title"), F.coalesce("authors", no_authors).alias("authors")
    )


def nearest_books_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per rated training book the ``k`` books closest to it in the collaborative model's vectors, with titles."""
    folder = stage_path(spark, "nearest_books", tables_dir, k)
    rated = prep.prepared_splits(spark, tables_dir).where(
        (F.col("split") == "train") & F.col("rating").isNotNull() & F.col("book_id_csv").isNotNull()
    ).select("book_id", F.col("book_id_csv").alias("id")).distinct()
    learned = spark.read.parquet(models.collaborative_model(spark, tables_dir) + "/book_vectors")
    vectors = materialize(rated.join(learned, "id").select(F.col("book_id").alias("id"), "vec"), folder + "/vectors")
    found = materialize(similar.nearest_by_cosine(vectors, k, folder), folder + "/neighbours")
    titles = best_known_titles(load(spark, tables_dir, "books"), found.select(F.col("neighbour_id").alias("book_id")))
    return found.join(titles.select(F.col("book_id").alias("neighbour_id"), "title"), "neighbour_id").select(
        F.col("id").alias("book_id"), "rank", "neighbour_id", "similarity", "title"
    )


def reader_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort reader, liked and disliked books and both models' lists, with titles and authors.

    Also writes one JSON line per reader with both lists and the books they share, and a
    table of judge prompts that show titles, authors and the reader's own ratings.
    """
    cohort = cohort_codes(spark, tables_dir).select("user_id")
    taste = recommend.taste_history(
        prep.temporal_split_table(spark, tables_dir).where(F.col("split") == "train").join(F.broadcast(cohort), "user_id", "left_semi")
    ).select("user_id", F.col("kind").alias("section"), "position", "book_id", F.col("rating").cast("double").alias("rating"))
    section = F.when(F.col("model") == "cf", "collaborative").otherwise("hybrid")
    lists = recommendations_table(spark, tables_dir).select(
        "user_id", section.alias("section"), F.col("rank").alias("position"), "book_id", F.col("score").cast("double").alias("rating")
    )
    both = lists.groupBy("user_id", "book_id").agg((F.count_distinct("section") == 2).alias("shared"))
    rows = taste.withColumn("shared", F.lit(None).cast("boolean")).unionByName(lists.join(both, ["user_id", "book_id"]))
    base = stage_path(spark, "reader_report", tables_dir)
    report = materialize(rows.join(best_known_titles(load(spark, tables_dir, "books"), rows), "book_id").select(
        "user_id", "section", "position", "book_id", "rating", "title", "authors", "shared"
    ), base + "/rows")
    write_table(recommend.reader_lists(report), base + "/readers", "json")
    write_table(recommend.reader_prompts(report), base + "/prompts")
    return report


def pool_author_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book, the mean of its authors' hybrid-model vectors (code 0 skipped), zeros when none."""
    folder = models.hybrid_model(spark, tables_dir)
    authors = spark.read.parquet(folder + "/author_vectors")
    lists = prep.feature_table(spark, tables_dir).select("book_id", "author_codes")
    codes = lists.select("book_id", F.explode("author_codes").alias("id")).where(F.col("id") != 0)
    pooled = codes.join(authors, "id").groupBy("book_id").agg(Summarizer.mean(array_to_vector("vec")).alias("m"))
    out = lists.select("book_id").join(pooled, "book_id", "left")
    zeros = F.array_repeat(F.lit(0.0), RM.DIM)
    pooled_values = F.when(F.col("m").isNotNull(), vector_to_array("m"))
    return out.select("book_id", F.coalesce(pooled_values, zeros).alias("pooled"))


# ---------------------------------------------------------------- judging

def _titles(spark: SparkSession, d: str) -> DataFrame:
    return catalog.dedupe_books(load(spark, d, "books").select("book_id", "title", "description")).select("book_id", "title")


def judge_prompts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort user: liked and disliked titles, both models' lists and the prompt text."""
    titles = _titles(spark, tables_dir)
    genres = features.genre_weights(prep.catalog_table(spark, tables_dir))
    profile = F.array(*[F.col(c) for c in features.GENRE_COLUMNS])
    gen = genres.select("book_id", profile.alias("_g"))
    cohort = cohort_codes(spark, tables_dir).select("user_id")
    taste = recommend.taste_history(
        prep.temporal_split_table(spark, tables_dir).where(F.col("split") == "train").join(F.broadcast(cohort), "user_id", "left_semi")
    )
    recs = recommendations_table(spark, tables_dir)

    def ordered(df, key_col, where, name, prof):
        part = df.where(where).join(titles, "book_id", "left").join(gen, "book_id", "left")
        return part.groupBy("user_id").agg(
            F.transform(F.sort_array(F.collect_list(F.struct(key_col, F.coalesce("title", F.lit("Unknown")).alias("t")))), lambda s: s["t"]).alias(name),
            F.array(*[F.avg(F.coalesce(F.col("_g")[i], F.lit(0.0))) for i in range(len(features.GENRE_COLUMNS))]).alias(prof),
        )

    liked = ordered(taste, "position", F.col("kind") == "liked", "liked", "liked_profile")
    disliked = ordered(taste, "position", F.col("kind") == "disliked", "disliked", "_dp").drop("_dp")
    cf = ordered(recs, "rank", F.col("model") == "cf", "cf_titles", "cf_profile")
    hy = ordered(recs, "rank", F.col("model") == "hybrid", "hybrid_titles", "hybrid_profile")
    empty = F.array().cast("array<string>")
    lists = cohort.join(liked, "user_id", "left").join(disliked, "user_id", "left").join(cf, "user_id", "left").join(hy, "user_id", "left")
    lists = lists.select(
        "user_id", *[F.coalesce(F.col(c), empty).alias(c) for c in ("liked", "disliked", "cf_titles", "hybrid_titles")],
        "liked_profile", "cf_profile", "hybrid_profile",
    )
    return judging.build_prompts(lists)


def judgments_table(spark: SparkSession, tables_dir: str, scorer=judging.genre_overlap_scorer) -> DataFrame:
    """Scorer replies per prompt, stored once for each scorer."""
    path = stage_path(spark, "judgments", tables_dir, scorer.__module__, scorer.__qualname__)
    return written_once(spark, path, lambda: judging.parse_judgments(judging.call_scorer(judge_prompts_job(spark, tables_dir), scorer)))


def parse_judgments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgments_table(spark, tables_dir).select("user_id", "reply", "cf_relevance", "hybrid_relevance")


def judge_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judging.judge_summary(judgments_table(spark, tables_dir))


def judge_recommendations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = judge_summary_job(spark, tables_dir)
    write_table(summary, stage_path(spark, "judge_summary", tables_dir), overwrite=True)
    return parse_judgments_job(spark, tables_dir)


def segment_significance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Niche and mainstream users (quartiles of mainstream score among judged users) and overall:
    paired t-test of hybrid minus collaborative relevance."""
    judged = judgments_table(spark, tables_dir).where(F.col("cf_relevance").isNotNull() & F.col("hybrid_relevance").isNotNull())
    scores = prep.mainstream_score_job(spark, tables_dir).join(judged.select("user_id"), "user_id", "left_semi")
    segs = recommend.quantile_segments(scores).where(F.col("segment") != "middle")
    rows = judged.select("user_id", "cf_relevance", "hybrid_relevance")
    by_seg = rows.join(segs.select("user_id", "segment"), "user_id")
    per = recommend.paired_ttest(by_seg, "cf_relevance", "hybrid_relevance", "segment").where(F.col("group") != "overall")
    overall = recommend.paired_ttest(rows, "cf_relevance", "hybrid_relevance")
    return per.unionByName(overall).withColumnRenamed("a_mean", "cf_mean").withColumnRenamed("b_mean", "hybrid_mean")


def paired_ttest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_significance_job(spark, tables_dir)
