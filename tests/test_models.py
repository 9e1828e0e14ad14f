"""Rating models, top-n scoring, judgments and significance tests."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tomelab.operators import rating_model as RM, recommend
from tomelab.plans import personalize


def test_tower_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    t = RM.Tower.init(12, seed=1)
    x = rng.normal(size=(5, 12))
    y = rng.normal(size=5)

    def loss(tt):
        p, _ = RM.forward(tt, x, None)
        return ((p - y) ** 2).mean()

    p, cache = RM.forward(t, x, None)
    (gw1, gb1, gw2, gb2), dx = RM.backward(t, cache, 2 * (p - y) / len(y))
    eps = 1e-6
    for arr, g in ((t.w1, gw1), (t.b1, gb1), (t.w2, gw2), (t.b2, gb2)):
        for idx in list(np.ndindex(arr.shape))[:6]:
            old = arr[idx]
            arr[idx] = old + eps
            up = loss(t)
            arr[idx] = old - eps
            down = loss(t)
            arr[idx] = old
            assert abs((up - down) / (2 * eps) - g[idx]) < 1e-6
    xp = x.copy()
    xp[0, 3] += eps
    p2, _ = RM.forward(t, xp, None)
    assert abs((((p2 - y) ** 2).mean() - loss(t)) / eps - dx[0, 3]) < 1e-4


def test_collaborative_model_beats_the_mean_on_planted_data(spark, tmp_path):
    # Made-up ratings from a planted rank-2 taste model plus noise.
    rng = np.random.default_rng(4)
    u, b = rng.normal(size=(60, 2)), rng.normal(size=(40, 2))
    rows = []
    for i in range(60):
        for j in rng.choice(40, 25, replace=False):
            rows.append((f"{i}-{j}", i, int(j), float(np.clip(3 + 1.2 * u[i] @ b[j] + rng.normal(0, 0.3), 1, 5))))
    df = spark.createDataFrame(rows, "rid string, uid long, bid long, y double")
    train = df.where(F.pmod(F.xxhash64("rid"), F.lit(5)) != 0)
    valid = df.where(F.pmod(F.xxhash64("rid"), F.lit(5)) == 0)
    from tomelab.plans.models import fit_rating_model
    history, best = fit_rating_model(spark, train, valid, str(tmp_path / "run"), "cf", epochs=12, batch_size=64)
    mean = train.agg(F.avg("y")).collect()[0][0]
    base = valid.agg(F.sqrt(F.avg((F.col("y") - mean) ** 2))).collect()[0][0]
    assert best["valid_rmse"] < base
    assert history[-1][2] < history[0][2]


def test_training_leaves_only_the_newest_and_the_best_epoch(spark, tmp_path):
    # Made-up ratings.
    rows = [(f"{i}-{j}", i, j, float(1 + (i * j) % 5)) for i in range(30) for j in range(12)]
    df = spark.createDataFrame(rows, "rid string, uid long, bid long, y double")
    older = tmp_path / "run" / "p0" / "e0"
    older.mkdir(parents=True)
    from tomelab.plans.models import fit_rating_model
    history, best = fit_rating_model(spark, df.where("bid > 2"), df.where("bid <= 2"), str(tmp_path / "run"), "cf", epochs=5, batch_size=64)
    written = {int(p.name) for p in (tmp_path / "run" / "p0").glob("epochs-*/*")}
    assert len(history) == 5 and written == {best["epoch"], 4}
    assert best["users"].count() == 30 and best["books"].count() == 12
    assert older.is_dir()


def test_unseen_candidates_and_top_n_rules(spark):
    # Made-up cohort, candidates and seen pairs.
    cohort = spark.createDataFrame([(1, "u1"), (2, "u2")], "rank int, user_id string")
    cands = spark.createDataFrame([("a",), ("b",), ("c",)], "book_id string")
    seen = spark.createDataFrame([("u1", "a"), ("u2", "c"), ("u3", "b")], "user_id string, book_id string")
    got = sorted(tuple(r) for r in recommend.unseen_candidates(cohort, cands, seen).collect())
    assert got == [("u1", "b"), ("u1", "c"), ("u2", "a"), ("u2", "b")]


def test_paired_ttest_golden_p_value(spark):
    # 250 made-up paired scores whose differences have t = -2.5072 exactly.
    d = np.array([1.0, -1.0] * 125)
    d = d - d.mean()
    target_mean = -2.5072 * d.std(ddof=1) / np.sqrt(250)
    diffs = d + target_mean
    df = spark.createDataFrame([(0.0, float(x)) for x in diffs], "a double, b double")
    r = recommend.paired_ttest(df, "a", "b").collect()[0]
    assert abs(r.t_stat + 2.5072) < 1e-9
    assert abs(r.p_value - 0.0128) < 5e-5 and r.significance == "*"


def test_best_per_user_ranks_by_fixed_weights(spark):
    # Made-up vectors; the tower passes on a book vector's first value.
    tower = RM.Tower(np.zeros((2 * RM.DIM, RM.HIDDEN)), np.zeros(RM.HIDDEN), np.zeros((RM.HIDDEN, 1)), np.zeros(1))
    tower.w1[RM.DIM, 0] = tower.w2[0, 0] = 1.0
    values = {"a": 2.0, "b": 5.0, "c": 5.0, "d": 1.0}
    rows = [
        (f"u{u}", u, book, at, None, [0.0] * RM.DIM, [value] + [0.0] * (RM.DIM - 1))
        for u in (1, 2) for at, (book, value) in enumerate(values.items()) if (u, book) != (2, "b")
    ]
    pairs = spark.createDataFrame(rows, "user_id string, uid long, book_id string, bid long, y double, uvec array<double>, bvec array<double>")
    top = RM.best_per_user(pairs, tower, "cf", 2)
    got = sorted((r.user_id, r.rank, r.book_id, r.prediction) for r in top.collect())
    assert got == [("u1", 1, "b", 5.0), ("u1", 2, "c", 5.0), ("u2", 1, "c", 5.0), ("u2", 2, "a", 2.0)]
    assert "WindowGroupLimit" in top._jdf.queryExecution().toString()


def test_recommended_books_carry_titles_and_authors(spark):
    # Made-up catalogue records.
    recs = spark.createDataFrame([("u", 1, "a"), ("u", 2, "b"), ("u", 3, "gone")], "user_id string, rank int, book_id string")
    books = spark.createDataFrame(
        [("a", "First", "", [("9", ""), ("2", ""), ("3", "Editor")]), ("a", "First", "", [("9", ""), ("2", ""), ("3", "Editor")]), ("b", "Second", "", [])],
        "book_id string, title string, description string, authors array<struct<author_id: string, role: string>>",
    )
    got = {r.book_id: (r.title, r.author_ids) for r in personalize.describe_books(recs, books).collect()}
    assert got == {"a": ("First", ["9", "2"]), "b": ("Second", []), "gone": (None, [])}


def test_an_author_without_a_vector_is_skipped():
    zeros, known = np.zeros(RM.DIM, np.float32), np.full(RM.DIM, 0.5, np.float32)
    rows = pd.DataFrame({
        "uid": [1, 1, 1], "bid": [1, 2, 3], "uvec": [zeros] * 3, "bvec": [zeros] * 3, "y": [3.0] * 3, "feats": [np.zeros(RM.N_FEATURES)] * 3,
        "acodes": [[7, 8], [8], []], "avecs": [[known, None], [None], []],
    })
    batch = RM.make_batch(rows, "hybrid")
    _, _, _, pooled = RM.model_input(batch, np.arange(3), "hybrid")
    assert np.array_equal(pooled, np.stack([known, zeros, zeros]))
    assert np.isfinite(RM.predict_rows(batch, RM.Tower.init(RM.input_width("hybrid")), "hybrid")).all()


def test_a_block_gets_each_vector_once_however_many_ratings_use_it(spark):
    ratings = spark.range(600).select(
        F.col("id").cast("string").alias("rid"), (F.col("id") % 20).alias("uid"), (F.col("id") % 3).alias("bid"), F.lit(3.0).alias("y"))
    blocks = RM.rating_blocks(ratings.where("rid != '7'"), ratings.where("rid = '7'"), "cf", 4, 600).cache()
    vectors = [RM.packed_vectors(RM.init_vectors(spark.range(n), n), kind, 4) for kind, n in (("user", 20), ("book", 3))]
    sent = RM.deliver(vectors[0].union(vectors[1]), blocks, 4).collect()
    got = sorted((r.block, r.kind, int(i)) for r in sent for i in np.frombuffer(r.ids, np.int64))
    held = sorted((b.block, kind, int(i)) for b in blocks.collect() for kind in ("user", "book") for i in np.frombuffer(b[kind], np.int64))
    assert got == held and sum(kind == "user" for _, kind, _ in got) == 20
    assert sum(len(b.y) // 8 for b in blocks.collect()) == 600


def test_vectors_are_averaged_by_rows_and_kept_without_rows(spark):
    def update(ids, values, weights):
        vecs = np.repeat(np.array(values, np.float32)[:, None], RM.DIM, 1)
        return "book", 0, np.array(ids, np.int64).tobytes(), vecs.tobytes(), np.array(weights, float).tobytes(), 0, 0.0

    updates = spark.createDataFrame([update([1, 2], [1.0, 7.0], [1, 0]), update([1], [5.0], [3])],
                                    "kind string, shard long, ids binary, vecs binary, weights binary, n long, sse double")
    got = {r.id: set(r.vec) for r in RM.unpacked_vectors(RM.average_updates(updates), "book").collect()}
    assert got == {1: {4.0}, 2: {7.0}}


def test_blocks_of_one_task_share_a_vector_and_send_back_one_mean(spark):
    ratings = spark.range(600).select(
        F.col("id").cast("string").alias("rid"), (F.col("id") % 20).alias("uid"), (F.col("id") % 3).alias("bid"), F.lit(3.0).alias("y"))
    blocks = RM.rating_blocks(ratings, ratings.limit(0), "cf", 4, 600).withColumn("task", F.lit(0).cast("long")).cache()
    vectors = [RM.packed_vectors(RM.init_vectors(spark.range(n), n), kind, 4) for kind, n in (("user", 20), ("book", 3))]
    sent = RM.deliver(vectors[0].union(vectors[1]), RM.shared_ids(blocks), 4).cache()
    assert sorted(int(i) for r in sent.where("kind = 'book'").collect() for i in np.frombuffer(r.ids, np.int64)) == [0, 1, 2]

    tower = RM.Tower.init(RM.input_width("cf"))
    together = RM.epoch_updates(blocks, sent, tower, "cf", 1e-2, 16, 0, False, 4)
    assert sorted(int(i) for r in together.where("kind = 'book'").collect() for i in np.frombuffer(r.ids, np.int64)) == [0, 1, 2]
    apart = blocks.withColumn("task", F.col("block"))
    alone = RM.epoch_updates(apart, RM.deliver(vectors[0].union(vectors[1]), RM.shared_ids(apart), 4), tower, "cf", 1e-2, 16, 0, False, 4)
    one, other = ({r.id: r.vec for r in RM.unpacked_vectors(RM.average_updates(u), "book").collect()} for u in (together, alone))
    assert one.keys() == other.keys() and all(np.allclose(one[i], other[i], atol=1e-6) for i in one)


def test_requests_for_vectors_are_answered_anew_each_epoch(spark):
    ratings = spark.range(600).select(
        F.col("id").cast("string").alias("rid"), (F.col("id") % 20).alias("uid"), (F.col("id") % 3).alias("bid"), F.lit(3.0).alias("y"))
    blocks = RM.rating_blocks(ratings, ratings.limit(0), "cf", 4, 600).cache()
    wanted = RM.requests(blocks, 4).repartition(4, "kind", "shard").cache()
    for seed in (1, 2):
        vectors = RM.packed_vectors(RM.init_vectors(spark.range(20), seed), "user", 4).cache()
        sent = RM.answered(vectors, wanted)
        assert "MapInPandas" not in sent._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
        current = {r.id: r.vec for r in RM.unpacked_vectors(vectors, "user").collect()}
        got = {r.id: r.vec for r in RM.unpacked_vectors(sent, "user").collect()}
        assert got == current
