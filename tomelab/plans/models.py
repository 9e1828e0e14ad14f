"""Training, saving and scoring of the two neural rating models.

``fit_rating_model`` runs the epoch loop of ``operators.rating_model``: per epoch one
local-training pass, a per-id average of the updated vectors, a row-weighted average
of the towers and a validation score.  Vectors and tower of every epoch are
written under the run folder, so a lost executor never loses an epoch; only those of
the newest and of the best validation epoch stay there.  The per-epoch history is
saved as a table.
"""

from __future__ import annotations

import uuid
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.operators import rating_model as RM
from tomelab.plans import recommend as prep_plans
from tomelab.session import stage_path, table_done
from tomelab.sources.sinks import remove_own_folder, write_table

MAX_EPOCHS = 50
LEARNING_RATE = 3e-3
BATCH_SIZE = 256
PLATEAU_PATIENCE = 3
STOP_PATIENCE = 7
# Ratings whose blocks may share a task, and with it one copy of each vector.
ROWS_PER_TASK = 1_000_000
# Ratings for which vectors are exchanged in one more part, so that a part stays small.
ROWS_PER_SHARD = 100_000


def rating_rows(split_rows: DataFrame) -> DataFrame:
    """(rid, uid, bid, y) of rated rows that carry both codes."""
    return split_rows.where(
        F.col("user_id_csv").isNotNull() & F.col("book_id_csv").isNotNull() & F.col("rating").isNotNull()
    ).select(
        F.col("review_id").alias("rid"), F.col("user_id_csv").alias("uid"),
        F.col("book_id_csv").alias("bid"), F.col("rating").cast("double").alias("y"),
    )


def _save(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path, overwrite=True)
    return df.sparkSession.read.parquet(path)


def fit_rating_model(
    spark: SparkSession, train: DataFrame, valid: DataFrame, run_dir: str, kind: str = "cf",
    users: DataFrame | None = None, books: DataFrame | None = None, authors: DataFrame | None = None,
    tower: RM.Tower | None = None, epochs: int = MAX_EPOCHS, lr: float = LEARNING_RATE,
    batch_size: int = BATCH_SIZE, freeze_vectors: bool = False, plateau: int = PLATEAU_PATIENCE,
    stop: int = STOP_PATIENCE, phase: int = 0, seed: int = 0,
):
    """Train and return (history rows, best state dict).  ``train``/``valid`` hold rid, uid, bid, y (and acodes, feats for hybrid)."""
    train, valid = train.cache(), valid.cache()
    ids_u = train.select(F.col("uid").alias("id")).union(valid.select(F.col("uid").alias("id"))).distinct()
    ids_b = train.select(F.col("bid").alias("id")).union(valid.select(F.col("bid").alias("id"))).distinct()
    if users is None:
        users = _save(RM.init_vectors(ids_u, seed * 10 + 1), run_dir + "/init/users")
    if books is None:
        books = _save(RM.init_vectors(ids_b, seed * 10 + 2), run_dir + "/init/books")
    if kind == "hybrid" and authors is None:
        codes = train.select(F.explode("acodes").alias("id")).where(F.col("id") != 0).distinct()
        authors = _save(RM.init_vectors(codes, seed * 10 + 3), run_dir + "/init/authors")
    if tower is None:
        tower = RM.Tower.init(RM.input_width(kind), seed)
        mean = train.agg(F.avg("y")).collect()[0][0] or 0.0
        tower.b2[:] = mean
    n_rows = train.count()
    n_blocks = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), n_rows // (batch_size * 8)))
    rows_per_block = max(batch_size * 8, -(-n_rows // n_blocks))
    tasks = min(n_blocks, max(spark.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK)))
    shards = min(n_blocks, max(tasks, n_rows // ROWS_PER_SHARD))
    blocks = _save(RM.rating_blocks(train, valid, kind, n_blocks, rows_per_block), f"{run_dir}/p{phase}/blocks").withColumn(
        "task", F.pmod("block", F.lit(tasks)).cast("int")).repartitionById(tasks, "task").cache()
    wanted = RM.requests(RM.shared_ids(blocks), shards).repartition(shards, "kind", "shard").cache()
    train.unpersist()
    valid.unpersist()
    start = {"user": users, "book": books} | ({"author": authors} if kind == "hybrid" else {})
    vectors = reduce(DataFrame.unionByName, [RM.packed_vectors(table, name, shards) for name, table in start.items()])
    delivered = RM.answered(vectors, wanted).repartitionById(tasks, "block").cache()
    history, best, since_best, kept = [], None, 0, {}
    own_dir = f"{run_dir}/p{phase}/epochs-{uuid.uuid4().hex}"
    for epoch in range(epochs):
        updates = RM.epoch_updates(blocks, delivered, tower, kind, lr, batch_size, epoch + 1000 * phase, freeze_vectors, shards)
        kept[epoch] = f"{own_dir}/{epoch}"
        vectors = _save(RM.average_updates(updates), kept[epoch])
        delivered.unpersist()
        parts = sorted(vectors.where(F.col("kind") == "tower").collect(), key=lambda part: part["shard"])  # one tower in all
        tower = RM.Tower.from_flat(np.concatenate([np.frombuffer(part["vecs"]) for part in parts]), RM.input_width(kind))
        train_rmse = float(np.sqrt(parts[0]["sse"] / parts[0]["n"]))
        delivered = RM.answered(vectors, wanted).repartitionById(tasks, "block").cache()
        valid_rmse = RM.held_error(blocks, delivered, tower, kind)
        history.append((phase, epoch, train_rmse, valid_rmse, lr))
        if best is None or valid_rmse < best["valid_rmse"]:
            best = {"valid_rmse": valid_rmse, "epoch": epoch, "phase": phase, "tower": tower, "vectors": vectors}
            since_best = 0
        else:
            since_best += 1
            if since_best % plateau == 0:
                lr /= 2
            if since_best >= stop:
                break
        for old in kept.keys() - {epoch, best["epoch"]}:
            remove_own_folder(spark, kept.pop(old))
    delivered.unpersist()
    wanted.unpersist()
    blocks.unpersist()
    trained = best.pop("vectors")
    for name, table in start.items():
        new = RM.unpacked_vectors(trained, name)
        best[name + "s"] = new.unionByName(table.join(new.select("id"), "id", "left_anti"))
    return history, best


def save_model(spark: SparkSession, best: dict, history: list, folder: str, kind: str) -> None:
    """Write the best weights (vector tables, tower) and the per-epoch history."""
    write_table(best["users"], folder + "/user_vectors", overwrite=True)
    write_table(best["books"], folder + "/book_vectors", overwrite=True)
    if best.get("authors") is not None:
        write_table(best["authors"], folder + "/author_vectors", overwrite=True)
    t = best["tower"]
    write_table(spark.createDataFrame(
        [("w1", list(t.w1.shape), t.w1.ravel().tolist()), ("b1", list(t.b1.shape), t.b1.tolist()),
         ("w2", list(t.w2.shape), t.w2.ravel().tolist()), ("b2", list(t.b2.shape), t.b2.tolist())],
        "name string, shape array<int>, values array<double>",
    ), folder + "/tower", overwrite=True)
    write_table(spark.createDataFrame(history, "phase int, epoch int, train_rmse double, valid_rmse double, learning_rate double"),
                folder + "/history", overwrite=True)


def load_tower(spark: SparkSession, folder: str) -> RM.Tower:
    parts = {r["name"]: np.asarray(r["values"]).reshape(r["shape"]) for r in spark.read.parquet(folder + "/tower").collect()}
    return RM.Tower(parts["w1"], parts["b1"], parts["w2"], parts["b2"])


# ---------------------------------------------------------------- the two models on the prepared splits

def _splits(spark, d):
    s = prep_plans.prepared_splits(spark, d)
    return rating_rows(s.where(F.col("split") == "train")), rating_rows(s.where(F.col("split") == "valid"))


def collaborative_model(spark: SparkSession, tables_dir: str) -> str:
    """Train (once per input folder and code) and return the folder of the saved model."""
    folder = stage_path(spark, "collaborative_model", tables_dir)
    if not table_done(spark, folder + "/history"):
        train, valid = _splits(spark, tables_dir)
        history, best = fit_rating_model(spark, train, valid, folder + "/run", "cf")
        save_model(spark, best, history, folder, "cf")
    return folder


def fit_collaborative_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = collaborative_model(spark, tables_dir)
    return spark.read.parquet(folder + "/history").select("epoch", "train_rmse", "valid_rmse", "learning_rate")


def hybrid_rows(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    feats = prep_plans.feature_table(spark, tables_dir).select(
        F.col("book_id_csv").alias("bid"), F.col("features").alias("feats"), F.col("author_codes").alias("acodes")
    ).where(F.col("bid").isNotNull()).dropDuplicates(["bid"])
    return rows.join(feats, "bid", "left").withColumn(
        "acodes", F.coalesce(F.col("acodes"), F.array().cast("array<bigint>"))
    )


def hybrid_model(spark: SparkSession, tables_dir: str, frozen_epochs: int = 5) -> str:
    folder = stage_path(spark, "hybrid_model", tables_dir)
    if table_done(spark, folder + "/history"):
        return folder
    cf = collaborative_model(spark, tables_dir)
    train, valid = _splits(spark, tables_dir)
    train, valid = hybrid_rows(spark, tables_dir, train), hybrid_rows(spark, tables_dir, valid)
    users, books = spark.read.parquet(cf + "/user_vectors"), spark.read.parquet(cf + "/book_vectors")
    h1, best1 = fit_rating_model(spark, train, valid, folder + "/run", "hybrid", users=users, books=books,
                                 epochs=frozen_epochs, freeze_vectors=True, phase=1, stop=frozen_epochs + 1)
    h2, best2 = fit_rating_model(spark, train, valid, folder + "/run", "hybrid", users=best1["users"], books=best1["books"],
                                 authors=best1["authors"], tower=best1["tower"], lr=LEARNING_RATE / 10, phase=2)
    best = best1 if best1["valid_rmse"] <= best2["valid_rmse"] else best2
    save_model(spark, best, h1 + h2, folder, "hybrid")
    return folder


def fit_hybrid_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = hybrid_model(spark, tables_dir)
    return spark.read.parquet(folder + "/history").select("phase", "epoch", "train_rmse", "valid_rmse")


def export_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collaborative model's learned vectors as one long table (kind, id, vector)."""
    folder = collaborative_model(spark, tables_dir)
    u = spark.read.parquet(folder + "/user_vectors").select(F.lit("user").alias("kind"), "id", F.col("vec").alias("vector"))
    b = spark.read.parquet(folder + "/book_vectors").select(F.lit("book").alias("kind"), "id", F.col("vec").alias("vector"))
    return u.unionByName(b)


def predict_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collaborative-model predictions (dropout off) for the test split."""
    folder = collaborative_model(spark, tables_dir)
    s = prep_plans.prepared_splits(spark, tables_dir)
    test = rating_rows(s.where(F.col("split") == "test"))
    users, books = spark.read.parquet(folder + "/user_vectors"), spark.read.parquet(folder + "/book_vectors")
    pred = RM.score(RM.attach(test, users, books, None), load_tower(spark, folder), "cf")
    return pred.select(F.col("uid").alias("user_id_csv"), F.col("bid").alias("book_id_csv"),
                       F.col("y").alias("rating"), "prediction")


def rating_rmse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tomelab.operators.recommend import rating_rmse
    return rating_rmse(predict_ratings_job(spark, tables_dir), "prediction", "rating")
