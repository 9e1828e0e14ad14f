"""Classical ML jobs against NumPy brute force and DuckDB statements."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tomelab.operators import linear, vectors
from tomelab.plans import classical as plans
from tomelab.sources import readers
from tomelab.sources.tables import load


def _photo_arrays(d, split, labelled=False):
    con = duck(d)
    cond = "AND label IS NOT NULL" if labelled else ""
    rows = con.execute(
        f"SELECT image_id, label, pixels FROM images WHERE collection = 'photos' AND split = '{split}' "
        f"AND height = 32 AND width = 32 AND channels = 3 {cond} ORDER BY image_id"
    ).fetchall()
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[1] if r[1] is not None else -1 for r in rows])
    x = np.array([np.frombuffer(r[2], dtype=np.uint8).astype(float) for r in rows]).reshape(len(rows), -1)
    return ids, labels, x


def test_assign_folds_matches_sql(spark, sf01):
    sql = """
    WITH o AS (SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS p, count(*) OVER () AS n FROM images WHERE split = 'train'),
    q AS (SELECT *, n // 5 AS q, n % 5 AS r FROM o)
    SELECT image_id, CAST(CASE WHEN p < r * (q + 1) THEN p // (q + 1) ELSE r + (p - r * (q + 1)) // q END AS INT) AS fold FROM q
    """
    assert_same(plans.assign_folds_job(spark, sf01), duck(sf01), sql, ["image_id"])


def test_upsample_minority_matches_sql(spark, sf01):
    sql = """
    WITH p AS (SELECT * FROM points WHERE source = 'imbalanced' AND split = 'train'),
    m AS (SELECT CASE WHEN count(*) FILTER (WHERE y = 1) < count(*) FILTER (WHERE y = 0) THEN 1.0 ELSE 0.0 END AS mi FROM p)
    SELECT point_id, CAST(c.range AS INT) AS copy, y AS label FROM p, m, range(10) c WHERE p.y = m.mi
    UNION ALL SELECT point_id, 0, y FROM p, m WHERE p.y <> m.mi
    """
    assert_same(plans.upsample_minority_job(spark, sf01), duck(sf01), sql, ["point_id", "copy"])


def test_log_loss_matches_sql(spark, sf01):
    sql = """
    SELECT source, split, count(*) AS n,
           -avg(y * ln(1 / (1 + exp(-(x_1 - x_2))) + 1e-5) + (1 - y) * ln(1 - 1 / (1 + exp(-(x_1 - x_2))) + 1e-5)) AS loss
    FROM points WHERE x_1 IS NOT NULL AND x_2 IS NOT NULL GROUP BY source, split
    """
    assert_same(plans.log_loss_job(spark, sf01), duck(sf01), sql, ["source", "split"])


@pytest.mark.parametrize("mode", ["center", "zscore", "global"])
def test_standardize_matches_numpy(spark, sf01, mode):
    rows = duck(sf01).execute("SELECT row_id, split, x FROM wide_rows ORDER BY row_id").fetchall()
    x = np.array([r[2] for r in rows])
    tr = x[[r[1] == "train" for r in rows]]
    if mode == "center":
        exp = x - tr.mean(0)
    elif mode == "zscore":
        sd = tr.std(0)
        exp = np.where(sd > 0, (x - tr.mean(0)) / np.where(sd > 0, sd, 1), x - tr.mean(0))
    else:
        exp = (x - tr.mean()) / tr.std()
    got = {r.row_id: r.features for r in plans.standardize_features_job(spark, sf01, mode).collect()}
    assert np.allclose(np.array([got[r[0]] for r in rows]), exp, atol=1e-9)


def test_least_squares_and_ridge_match_numpy(spark, sf01):
    con = duck(sf01)
    tr = con.execute("SELECT x, y FROM wide_rows WHERE split = 'train' ORDER BY row_id").fetchall()
    va = con.execute("SELECT x, y FROM wide_rows WHERE split = 'valid' ORDER BY row_id").fetchall()
    x, y = np.array([r[0] for r in tr]), np.array([r[1] for r in tr])
    xv, yv = np.array([r[0] for r in va]), np.array([r[1] for r in va])
    theta = np.linalg.pinv(x) @ y
    got = np.array([r.coefficient for r in plans.least_squares_fit_job(spark, sf01).orderBy("index").collect()])
    assert np.allclose(got, theta, atol=1e-6)
    path = {r["lambda"]: r for r in plans.ridge_path_job(spark, sf01).collect()}
    for lam in linear.LAMBDAS:
        th = np.linalg.pinv(x) @ y if lam == 0 else np.linalg.solve(x.T @ x + lam * np.eye(x.shape[1]), x.T @ y)
        assert abs(path[lam].valid_loss - ((xv @ th - yv) ** 2).sum() / (2 * len(yv))) < 1e-6 * max(1, path[lam].valid_loss)
        assert abs(path[lam].theta_norm - np.linalg.norm(th)) < 1e-6 * max(1, np.linalg.norm(th))


def test_nearly_collinear_columns_fit_like_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 4))
    x[:, 3] = x[:, 0] + 1e-7 * rng.normal(size=500)
    y = x @ np.array([1.0, -2.0, 0.5, 3.0]) + 1e-9 * rng.normal(size=500)
    rows = spark.createDataFrame([(a.tolist(), float(b), i % 2) for i, (a, b) in enumerate(zip(x, y))], "x array<double>, y double, half int").repartition(7)
    factor = linear.triangular_factors(rows, "x", "y")
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    assert factor["n"] == 500 and np.allclose(linear.ridge_solve(factor, 0.0), expected, atol=1e-4)
    assert np.isclose(linear.half_mse(factor, np.ones(4)), ((x.sum(axis=1) - y) ** 2).mean() / 2)
    halves = linear.triangular_factors(rows, "x", "y", group="half")
    assert np.allclose(linear.ridge_solve(linear.joined_factors(halves[0], halves[1]), 0.0), expected, atol=1e-4)
    assert linear.triangular_factors(rows.limit(0), "x", "y") is None


def test_softmax_grid_marks_one_best_setting(spark):
    grid = plans.softmax_grid_search_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).toPandas()
    assert list(zip(grid.learning_rate, grid.reg)) == [(1e-7, 25000.0), (1e-7, 10000.0), (1e-6, 25000.0), (1e-6, 10000.0)]
    assert grid.best.sum() == 1 and grid.best.argmax() == grid.val_accuracy.argmax()
    assert grid.val_accuracy.max() >= 0.365 and (grid.test_accuracy.notna() == grid.best).all()


def test_knn_join_and_classify_match_brute_force(spark, sf01):
    qi, ql, qx = _photo_arrays(sf01, "val")
    ci, cl, cx = _photo_arrays(sf01, "train")
    dist = np.sqrt(((qx[:, None, :] - cx[None, :, :]) ** 2).sum(-1))
    got = plans.knn_join_job(spark, sf01, k=5).collect()
    for qn, qid in enumerate(qi):
        order = sorted(range(len(ci)), key=lambda j: (dist[qn, j], ci[j]))[:5]
        mine = sorted((r.rank, r.corpus_id, r.distance) for r in got if r.query_id == qid)
        assert [m[1] for m in mine] == [ci[j] for j in order]
        assert np.allclose([m[2] for m in mine], [dist[qn, j] for j in order])
    allpairs = plans.pairwise_l2_job(spark, sf01)
    assert allpairs.count() == len(qi) * len(ci)


def test_cross_validate_knn_matches_brute_force(spark, sf01):
    ids, labels, x = _photo_arrays(sf01, "train", labelled=True)
    n = len(ids)
    q, r = divmod(n, 5)
    fold = np.array([p // (q + 1) if p < r * (q + 1) else r + (p - r * (q + 1)) // q for p in range(n)])
    dist = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    got = {(row.k, row.fold): row for row in plans.cross_validate_knn_job(spark, sf01, ks=(1, 3, 5)).collect()}
    for k in (1, 3, 5):
        accs = []
        for f in range(5):
            correct = []
            for i in np.where(fold == f)[0]:
                others = [j for j in range(n) if fold[j] != f]
                near = sorted(others, key=lambda j: (dist[i, j], ids[j]))[:k]
                vals, counts = np.unique(labels[near], return_counts=True)
                correct.append(vals[np.argmax(counts)] == labels[i])
            accs.append(np.mean(correct))
            assert abs(got[(k, f)].accuracy - accs[-1]) < 1e-12
        assert abs(got[(k, -1)].accuracy - np.mean(accs)) < 1e-12
        assert abs(got[(k, -1)].accuracy_std - np.std(accs)) < 1e-12


def test_kmeans_matches_numpy(spark, sf01):
    rows = duck(sf01).execute(
        "SELECT point_id, x_1, x_2 FROM points WHERE source = 'ds1' AND x_1 IS NOT NULL AND x_2 IS NOT NULL ORDER BY point_id"
    ).fetchall()
    x = np.array([[r[1], r[2]] for r in rows])
    c = x[:16].copy()
    for _ in range(30):
        lab = np.argmin(((x[:, None] - c[None]) ** 2).sum(-1), axis=1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(16)])
        if np.array_equal(new, c):
            break
        c = new
    got = {r.point_id: r.cluster for r in plans.kmeans_clusters_job(spark, sf01).collect()}
    assert [got[r[0]] for r in rows] == lab.tolist()


def test_normalisations_match_numpy(spark, sf01):
    rows = duck(sf01).execute("SELECT row_id, x FROM wide_rows WHERE split = 'train' ORDER BY row_id").fetchall()
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    got = {r.row_id: r.features for r in plans.batch_normalize_job(spark, sf01).collect()}
    for b in range(8):
        sel = ids % 8 == b
        if sel.any():
            xb = x[sel]
            exp = (xb - xb.mean(0)) / np.sqrt(xb.var(0) + 1e-5)
            assert np.allclose(np.array([got[i] for i in ids[sel]]), exp, atol=1e-9)
    wide = load(spark, sf01, "wide_rows").select("row_id", F.col("x").alias("f"))
    for g in (1, 4):
        out = {r.row_id: r.f for r in vectors.group_normalize(wide, "f", g).collect()}
        for i, xi in zip(ids, x):
            parts = xi.reshape(g, -1)
            exp = ((parts - parts.mean(1, keepdims=True)) / np.sqrt(parts.var(1, keepdims=True) + 1e-5)).ravel()
            assert np.allclose(out[i], exp, atol=1e-9)


def test_softmax_golden_has_no_overflow(spark):
    df = spark.createDataFrame([([10000.0, 10010.0, 10.0],)], "s array<double>")
    p = df.select(vectors.softmax(F.col("s"))).collect()[0][0]
    assert all(np.isfinite(p)) and abs(sum(p) - 1) < 1e-12 and p[1] > p[0] > p[2]


def test_logistic_newton_matches_numpy(spark, sf01):
    rows = duck(sf01).execute(
        "SELECT x_1, x_2, y FROM points WHERE source = 'ds2' AND split = 'train' AND x_1 IS NOT NULL AND x_2 IS NOT NULL"
    ).fetchall()
    x = np.array([[1.0, r[0], r[1]] for r in rows])
    y = np.array([r[2] for r in rows])
    pts = spark.createDataFrame([(1.0, r[0], r[1], r[2]) for r in rows], "one double, x_1 double, x_2 double, y double")
    theta, it, status = linear.logistic_newton(pts, ["one", "x_1", "x_2"], "y", max_iter=50)
    want, steps = np.zeros(3), 0
    while steps < 50:
        p = 1 / (1 + np.exp(-x @ want))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (p - y))
        steps += 1
        if np.abs(step).sum() < 1e-5:
            break
        want -= step
    assert (it, status) == (steps, "converged")
    assert np.allclose(theta, want, rtol=1e-6, atol=1e-6)
    theta, _, status = linear.logistic_newton(pts.where("y > 5"), ["one", "x_1", "x_2"], "y")
    assert status == "singular" and not theta.any()


def test_newton_job_scores_every_test_point(spark, sf01):
    got = {r.point_id: r.probability for r in plans.logistic_newton_job(spark, sf01).collect()}
    ids = duck(sf01).execute(
        "SELECT point_id FROM points WHERE source = 'ds1' AND split = 'test' AND x_1 IS NOT NULL AND x_2 IS NOT NULL"
    ).fetchall()
    assert set(got) == {i for i, in ids} and all(0 <= p <= 1 for p in got.values())


def test_step_trace_law_on_separable_data(spark, sf01):
    rows = {(r.source, r.rate): r for r in plans.logistic_step_trace_job(spark, sf01, max_iter=2000).collect()}
    assert rows[("stability_b", 0.1)].status != "converged"


def test_batch_norm_running_statistics_follow_batch_order(spark):
    # Made-up rows in three batches with non-consecutive batch ids.
    rng = np.random.default_rng(3)
    rows, data = [], {}
    for b in (42, 3, 10):
        xb = rng.normal(size=(5, 4))
        data[b] = xb
        rows += [(b, r.tolist()) for r in xb]
    df = spark.createDataFrame(rows, "batch int, f array<double>")
    _, running = vectors.batch_normalize(df, "f", "batch")
    got = {r.position: (r.running_mean, r.running_var) for r in running.collect()}
    mean, var = np.zeros(4), np.zeros(4)
    for b in sorted(data):
        mean = 0.9 * mean + 0.1 * data[b].mean(0)
        var = 0.9 * var + 0.1 * data[b].var(0)
    assert np.allclose([got[i][0] for i in range(4)], mean) and np.allclose([got[i][1] for i in range(4)], var)


def test_gradient_ascent_is_the_same_in_one_task_and_in_several(spark):
    rng = np.random.default_rng(3)
    rows = [("a" if i % 3 else "b", [1.0, float(u), float(v)], 1.0 if u + rng.normal() > 0 else -1.0) for i, (u, v) in enumerate(rng.normal(size=(300, 2)))]
    points = spark.createDataFrame(rows, "source string, x array<double>, y double")

    def fitted(steps, task_rows):
        return {(r.source, r.rate): r for r in linear.logistic_traces(points, [0.01, 1e308], steps, tol=1e-9, task_rows=task_rows).collect()}

    one = fitted(3000, 1000)
    assert len(one) == 4
    for (source, rate), r in one.items():
        x, y = np.array([x for s, x, _ in rows if s == source]), np.array([y for s, _, y in rows if s == source])
        theta, steps = np.zeros(3), 0
        while rate < 1 and steps < 3000:  # the same ascent, step by step
            move = rate * x.T @ (y / (1 + np.exp(y * (x @ theta))))
            theta, steps = theta + move, steps + 1
            if np.linalg.norm(move) < 1e-9:
                break
        assert r.status == ("converged" if rate < 1 else "diverged")
        assert rate > 1 or (abs(r.loss - np.logaddexp(0, -y * (x @ theta)).mean()) < 1e-9 and abs(r.iterations - steps) <= 2)
    several, few = fitted(3, 100), fitted(3, 1000)
    for fit, r in few.items():
        assert (several[fit].status, several[fit].iterations) == (r.status, r.iterations)
        assert several[fit].loss == pytest.approx(r.loss, rel=1e-12, nan_ok=True)
    assert linear.logistic_traces(points.limit(0), [0.1]).count() == 0


def test_an_absent_class_has_no_recall(spark):
    rows = spark.createDataFrame([(1.0, 1.0), (0.0, 1.0)], "prediction double, label double")
    assert tuple(plans._recalls(rows, "x").first()) == ("x", 0.5, None, 0.5, None)


def test_neighbour_accuracy_and_errors(spark, sf01):
    rows = {r.k: r for r in plans.knn_accuracy_by_k_job(spark, sf01).collect()}
    (best,) = [r for r in rows.values() if r.chosen]
    assert list(sorted(rows)) == sorted(plans.KNN_KS) and best.cv_accuracy >= max(r.cv_accuracy for r in rows.values()) - 1e-9
    tested = plans.knn_predictions(spark, sf01, best.k, ("test",)).where("label is not null").collect()
    assert (best.n_test, best.n_correct) == (len(tested), sum(r.predicted == r.label for r in tested))
    assert all(r.n_test is None for r in rows.values() if not r.chosen)
    wrong = [r for r in plans.knn_predictions(spark, sf01, 1, ("val", "test")).collect() if None not in (r.label, r.predicted) and r.predicted != r.label]
    drawn = plans.misclassified_examples_job(spark, sf01, n=3).collect()
    for r in drawn:
        same = [w for w in wrong if w.predicted == r.predicted]
        assert r.n_errors == len(same) and (r.image_id, r.label) in {(w.image_id, w.label) for w in same} and r["rank"] <= min(3, len(same))
    assert len(drawn) == sum(min(3, sum(w.predicted == p for w in wrong)) for p in {w.predicted for w in wrong})


def test_multiclass_log_loss_matches_numpy(spark, sf01):
    want = {}
    for r in spark.read.parquet(f"{sf01}/images.parquet").collect():
        if r.label is not None and 0 <= r.label <= 9 and r.pixels:
            scores = np.array([100.0 * r.pixels[k * (len(r.pixels) // 10)] for k in range(10)])
            loss = scores.max() + np.log(np.exp(scores - scores.max()).sum()) - scores[r.label]
            want.setdefault((r["collection"], r["split"]), []).append(loss)
    got = {(r["collection"], r["split"]): r for r in plans.multiclass_log_loss_job(spark, sf01).collect()}
    assert got.keys() == want.keys()
    assert all(got[k].n == len(v) and abs(got[k].loss - np.mean(v)) <= 1e-9 * max(1, np.mean(v)) for k, v in want.items())
