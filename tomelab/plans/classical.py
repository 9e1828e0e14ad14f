"""Classical machine-learning jobs over the points, wide-row and image tables.

Each ``*_job(spark, tables_dir)`` reads its input tables from ``tables_dir`` and
returns one result DataFrame.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.functions.common import collect_bounded
from tomelab.operators import linear, neighbors, sampling, vectors
from tomelab.operators.images import same_size_photos
from tomelab.session import stage_path
from tomelab.sources import readers
from tomelab.sources.sinks import write_table
from tomelab.sources.tables import load

KNN_KS = (1, 3, 5, 8, 10, 12, 15, 20, 50, 100)


def _points(spark, d):
    return load(spark, d, "points")


def _wide(spark, d):
    return load(spark, d, "wide_rows")


def _images(spark, d):
    return load(spark, d, "images")


def _photos(spark, d, split: str | None = None, labelled: bool = False, square: bool = True) -> DataFrame:
    """Colour photos as (image_id, shape, label, split, pixels as stored bytes), only 32x32 ones if ``square``."""
    img = _images(spark, d).where(F.col("collection") == "photos")
    if split:
        img = img.where(F.col("split") == split)
    if labelled:
        img = img.where(F.col("label").isNotNull())
    if square:
        img = img.where((F.col("height") == 32) & (F.col("width") == 32) & (F.col("channels") == 3))
    return img.select(
        "image_id", "label", "split",
        F.concat_ws("x", "height", "width", "channels").alias("shape"),
        "pixels",
    )


# ---------------------------------------------------------------- readers

def read_labeled_points_job(spark: SparkSession, tables_dir: str, source: str = "ds1", split: str = "train") -> DataFrame:
    return readers.read_labeled_points(_points(spark, tables_dir), source, split)


def read_wide_vectors_job(spark: SparkSession, tables_dir: str, split: str = "train") -> DataFrame:
    return readers.read_wide_vectors(_wide(spark, tables_dir), split)


def read_digit_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_digit_matrix(_images(spark, tables_dir))


def read_image_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.read_image_batches(_images(spark, tables_dir))


def caption_dataset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readers.caption_dataset(load(spark, tables_dir, "captions"), _images(spark, tables_dir))


# ---------------------------------------------------------------- sampling

def assign_folds_job(spark: SparkSession, tables_dir: str, split: str = "train", k: int = 5) -> DataFrame:
    return sampling.assign_folds(_images(spark, tables_dir).where(F.col("split") == split), "image_id", k)


def holdout_split_job(spark: SparkSession, tables_dir: str, fractions=(0.6, 0.2, 0.2), seed: int | None = None) -> DataFrame:
    img = _images(spark, tables_dir)
    n = img.count()
    sizes = tuple(int(math.floor(n * f)) for f in fractions)
    return sampling.holdout_split(img, "image_id", sizes, seed)


def sample_rows_job(spark: SparkSession, tables_dir: str, n: int = 100, replace: bool = False, seed: int = 0) -> DataFrame:
    return sampling.sample_rows(_images(spark, tables_dir), "image_id", n, replace, seed)


def sample_per_class_job(spark: SparkSession, tables_dir: str, n: int = 7, seed: int = 0) -> DataFrame:
    return sampling.sample_per_class(_images(spark, tables_dir), "image_id", "label", n, seed)


def upsample_minority_job(spark: SparkSession, tables_dir: str, source: str = "imbalanced", split: str = "train") -> DataFrame:
    pts = _points(spark, tables_dir).where((F.col("source") == source) & (F.col("split") == split))
    return sampling.upsample_minority(pts.withColumnRenamed("y", "label"), "point_id").select("point_id", F.col("copy").cast("int"), "label")


# ---------------------------------------------------------------- vectors and metrics

def log_loss_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _points(spark, tables_dir).where(F.col("x_1").isNotNull() & F.col("x_2").isNotNull())
    p = vectors.sigmoid(F.col("x_1") - F.col("x_2"))
    return vectors.binary_log_loss(pts, p, F.col("y"), ["source", "split"])


def standardize_features_job(spark: SparkSession, tables_dir: str, mode: str = "center") -> DataFrame:
    wide = _wide(spark, tables_dir).select("row_id", "split", F.col("x").alias("features"))
    out = vectors.standardize_features(wide, "features", wide.where(F.col("split") == "train"), mode)
    return out.select("row_id", "features")


def design_matrix_job(spark: SparkSession, tables_dir: str, intercept: str = "first") -> DataFrame:
    digits = readers.read_digit_matrix(_images(spark, tables_dir))
    return vectors.design_matrix(digits, "pixels", "label", intercept).select("image_id", "features", "onehot")


def class_probabilities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    digits = readers.read_digit_matrix(_images(spark, tables_dir))
    scores = F.transform(F.slice("pixels", 1, 10), lambda v: v * F.lit(100.0))
    return digits.select("image_id", vectors.softmax(scores).alias("probs"))


def batch_normalize_job(spark: SparkSession, tables_dir: str, batches: int = 8) -> DataFrame:
    train = _wide(spark, tables_dir).where(F.col("split") == "train").select(
        "row_id", F.pmod(F.col("row_id"), F.lit(batches)).cast("int").alias("batch"), F.col("x").alias("features")
    )
    rows, running = vectors.batch_normalize(train, "features", "batch")
    write_table(running, stage_path(spark, "batch_norm_running", tables_dir, batches))
    return rows.select("row_id", "batch", "features")


def group_normalize_job(spark: SparkSession, tables_dir: str, groups: int = 1) -> DataFrame:
    wide = _wide(spark, tables_dir).select("row_id", F.col("x").alias("features"))
    return vectors.group_normalize(wide, "features", groups)


# ---------------------------------------------------------------- regression

def _wide_factor(spark, d, split):
    return linear.triangular_factors(_wide(spark, d).where(F.col("split") == split), "x", "y")


def least_squares_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    theta = linear.ridge_solve(_wide_factor(spark, tables_dir, "train"), 0.0)
    return linear.coefficients_frame(spark, theta)


def ridge_path_job(spark: SparkSession, tables_dir: str, lambdas=linear.LAMBDAS) -> DataFrame:
    train, valid = _wide_factor(spark, tables_dir, "train"), _wide_factor(spark, tables_dir, "valid")
    rows = []
    for lam in lambdas:
        theta = linear.ridge_solve(train, lam)
        rows.append((float(lam), linear.half_mse(valid, theta), float(np.linalg.norm(theta))))
    return spark.createDataFrame(rows, "lambda double, valid_loss double, theta_norm double")


def sample_size_curve_job(spark: SparkSession, tables_dir: str, sizes=tuple(range(200, 801, 50)), lambdas=linear.LAMBDAS) -> DataFrame:
    """Nested training sets (first k rows by row_id): one triangular factor per size bucket, then merged from the smallest on."""
    from tomelab.operators.ordering import position_in_group

    wide = _wide(spark, tables_dir)
    train = wide.where(F.col("split") == "train")
    n_train = train.count()
    capped = sorted({min(s, n_train) for s in sizes})
    placed = position_in_group(train.select("row_id", "x", "y"), [], [F.col("row_id").asc()])
    bucket = F.lit(len(capped))
    for i in reversed(range(len(capped))):
        bucket = F.when(F.col("_pos") < capped[i], F.lit(i)).otherwise(bucket)
    factors = linear.triangular_factors(placed.withColumn("_b", bucket.cast("long")), "x", "y", group="_b")
    valid = linear.triangular_factors(wide.where(F.col("split") == "valid"), "x", "y")
    rows = []
    acc = None
    for i, size in enumerate(capped):
        bucket_factor = factors.get(i)
        if bucket_factor is not None:
            acc = bucket_factor if acc is None else linear.joined_factors(acc, bucket_factor)
        if acc is None:
            continue
        for lam in lambdas:
            rows.append((int(size), float(lam), linear.half_mse(valid, linear.ridge_solve(acc, lam))))
    return spark.createDataFrame(rows, "size int, lambda double, valid_loss double")


def pca_projection_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Centre by the train mean, fit MLlib PCA on centred train rows, project every row."""
    wide = _wide(spark, tables_dir).select("row_id", "split", F.col("x").alias("features"))
    centred = vectors.standardize_features(wide, "features", wide.where(F.col("split") == "train"), "center")
    vec = centred.withColumn("v", array_to_vector("features"))
    model = PCA(k=k, inputCol="v", outputCol="p").fit(vec.where(F.col("split") == "train"))
    return model.transform(vec).select("row_id", vector_to_array("p").alias("projection"))


# ---------------------------------------------------------------- logistic models

def logistic_newton_job(spark: SparkSession, tables_dir: str, source: str = "ds1") -> DataFrame:
    pts = _points(spark, tables_dir).where(
        (F.col("source") == source) & F.col("x_1").isNotNull() & F.col("x_2").isNotNull()
    ).withColumn("one", F.lit(1.0))
    theta, iterations, status = linear.logistic_newton(pts.where(F.col("split") == "train"), ["one", "x_1", "x_2"], "y")
    fit = spark.createDataFrame([(source, theta.tolist(), iterations, status)], "source string, theta array<double>, iterations long, status string")
    write_table(fit, stage_path(spark, "logistic_newton_fit", tables_dir, source), overwrite=True)
    z = sum((F.lit(float(t)) * F.col(c) for t, c in zip(theta, ("one", "x_1", "x_2"))), F.lit(0.0))
    return pts.where(F.col("split") == "test").select("point_id", vectors.sigmoid(z).alias("probability"), F.col("y").alias("label"))


def logistic_step_trace_job(spark: SparkSession, tables_dir: str, rates=(0.1, 10.0), max_iter: int = 100_000) -> DataFrame:
    """Gradient-ascent fits per (dataset, rate).

    All fits run in one barrier stage, whose tasks share the rows and exchange gradients.
    """
    pts = _points(spark, tables_dir).where(
        F.col("source").isin("stability_a", "stability_b") & (F.col("split") == "train")
        & F.col("x_1").isNotNull() & F.col("x_2").isNotNull()
    ).select("source", F.array(F.lit(1.0), "x_1", "x_2").alias("x"), F.when(F.col("y") == 0, F.lit(-1.0)).otherwise(F.col("y")).alias("y"))
    return linear.logistic_traces(pts, list(rates), max_iter)


def _recalls(pred: DataFrame, variant: str) -> DataFrame:
    """Accuracy and recalls; a class without rows has a null recall, and so has their mean."""
    ok = (F.col("prediction") == F.col("label")).cast("double")
    return pred.agg(
        F.avg(ok).alias("accuracy"),
        F.avg(F.when(F.col("label") == 0, ok)).alias("recall_0"),
        F.avg(F.when(F.col("label") == 1, ok)).alias("recall_1"),
    ).select(F.lit(variant).alias("variant"), "accuracy", "recall_0", "recall_1",
             ((F.col("recall_0") + F.col("recall_1")) / 2).alias("balanced_accuracy"))


def imbalanced_logistic_job(spark: SparkSession, tables_dir: str, kappa: float = 0.1) -> DataFrame:
    """L2 logistic (C = 1, intercept not penalised) with and without minority upsampling.

    MLlib minimises mean log-loss + regParam/2 ||w||^2, which equals the C = 1 objective
    scaled by 1/n when regParam = 1/n, n being the training rows of that variant.
    """
    pts = _points(spark, tables_dir).where(
        (F.col("source") == "imbalanced") & F.col("x_1").isNotNull() & F.col("x_2").isNotNull()
    ).select("point_id", "split", F.array("x_1", "x_2").alias("f"), F.col("y").alias("label"))
    pts = pts.withColumn("features", array_to_vector("f"))
    train, valid = pts.where(F.col("split") == "train"), pts.where(F.col("split") == "valid")
    up = sampling.upsample_minority(train, "point_id", "label", kappa)
    out = None
    for variant, data in (("plain", train), ("upsampled", up)):
        n = data.count()
        lr = LogisticRegression(regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
                                fitIntercept=True, maxIter=200, tol=1e-10, threshold=0.5)
        res = _recalls(lr.fit(data).transform(valid), variant)
        out = res if out is None else out.unionByName(res)
    return out


def softmax_classifier_job(spark: SparkSession, tables_dir: str, reg: float = 1e-5, iters: int = 100) -> DataFrame:
    """Linear softmax classifier with L2 (reg * sum W^2) on centred pixels plus a constant 1.

    MLlib's multinomial logistic regression minimises mean cross-entropy +
    regParam/2 ||W||^2, so regParam = 2 * reg gives the same objective.
    """
    photos = same_size_photos(_images(spark, tables_dir)).where(F.col("label").isNotNull() & F.col("split").isin("train", "val", "test"))
    scaled = photos.withColumn("pixels", F.transform(readers.pixel_values(), lambda v: v / F.lit(255.0)))
    centred = vectors.standardize_features(scaled, "pixels", scaled.where(F.col("split") == "train"), "center")
    data = centred.withColumn("features", array_to_vector(F.concat("pixels", F.array(F.lit(1.0)))))
    lr = LogisticRegression(family="multinomial", regParam=2 * reg, elasticNetParam=0.0, standardization=False,
                            fitIntercept=False, maxIter=iters)
    model = lr.fit(data.where(F.col("split") == "train"))
    history = model.summary.objectiveHistory
    write_table(spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, loss double"),
                stage_path(spark, "softmax_history", tables_dir, reg, iters), overwrite=True)
    pred = model.transform(data)
    return pred.groupBy("split").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))


SOFTMAX_RATES = (1e-7, 1e-6)
SOFTMAX_PENALTIES = (25_000.0, 10_000.0)
SOFTMAX_GRID = "learning_rate double, reg double, train_accuracy double, val_accuracy double, best boolean, test_accuracy double"


def softmax_grid_search_job(spark: SparkSession, tables_dir: str, rates=SOFTMAX_RATES, penalties=SOFTMAX_PENALTIES) -> DataFrame:
    """Accuracy of the linear softmax classifier per learning rate and penalty; the best by validation is saved and tested.

    The loss is convex, and with such penalties gradient steps of any of these rates end at
    its one minimum. Each penalty is therefore fitted once, to that minimum, for all rates.
    """
    photos = same_size_photos(_images(spark, tables_dir)).where(F.col("label").isNotNull() & F.col("split").isin("train", "val", "test"))
    raw = photos.select("split", "label", readers.pixel_values().alias("pixels"))
    centred = vectors.standardize_features(raw, "pixels", raw.where(F.col("split") == "train"), "center")
    data = centred.select("split", "label", array_to_vector(F.concat("pixels", F.array(F.lit(1.0)))).alias("features")).cache()
    models, accuracy = {}, {}
    for reg in penalties:
        fitted = LogisticRegression(family="multinomial", regParam=2 * reg, elasticNetParam=0.0, standardization=False, fitIntercept=False,
                                    maxIter=200, tol=1e-9).fit(data.where(F.col("split") == "train"))
        right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
        models[reg], accuracy[reg] = fitted, {r["split"]: r["accuracy"] for r in fitted.transform(data).groupBy("split").agg(right.alias("accuracy")).collect()}
    data.unpersist()
    grid = [(rate, reg) for rate in rates for reg in penalties]
    best = max(range(len(grid)), key=lambda i: (accuracy[grid[i][1]].get("val", -1.0), -i))
    weights = models[grid[best][1]].coefficientMatrix.toArray()
    write_table(spark.createDataFrame([(c, row.tolist()) for c, row in enumerate(weights)], "label int, weights array<double>"),
                stage_path(spark, "softmax_grid_search", tables_dir, rates, penalties), overwrite=True)
    return spark.createDataFrame([
        (float(rate), float(reg), accuracy[reg].get("train"), accuracy[reg].get("val"), i == best, accuracy[reg].get("test") if i == best else None)
        for i, (rate, reg) in enumerate(grid)
    ], SOFTMAX_GRID)


# ---------------------------------------------------------------- neighbours

KNN_ACCURACY = "k int, cv_accuracy double, chosen boolean, n_test long, n_correct long, test_accuracy double"


def _knn_sides(spark, d, labelled_corpus=False):
    q = _photos(spark, d, "val").select(F.col("image_id").alias("qid"), F.col("pixels").alias("qvec"), "shape", F.col("label").alias("qlabel"))
    c = _photos(spark, d, "train", labelled=labelled_corpus).select(
        F.col("image_id").alias("cid"), F.col("pixels").alias("cvec"), "shape", F.col("label").alias("clabel")
    )
    return q, c


def pairwise_l2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    q, c = _knn_sides(spark, tables_dir)
    pairs = neighbors.block_knn(q.drop("qlabel"), c.drop("clabel"), None, shape_col="shape")
    return pairs.select(F.col("qid").alias("query_id"), F.col("cid").alias("corpus_id"), "distance")


def knn_join_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    q, c = _knn_sides(spark, tables_dir)
    top = neighbors.block_knn(q.drop("qlabel"), c.drop("clabel"), k, shape_col="shape")
    return top.select(F.col("qid").alias("query_id"), F.col("rank").cast("int"), F.col("cid").alias("corpus_id"), "distance")


def knn_predictions(spark: SparkSession, tables_dir: str, k: int = 1, splits: tuple[str, ...] = ("val",)) -> DataFrame:
    """Every photo of the splits (any shape) with the majority label of its k nearest same-shape train photos."""
    q = _photos(spark, tables_dir, square=False).where(F.col("split").isin(*splits)).select(
        F.col("image_id").alias("qid"), F.col("pixels").alias("qvec"), "shape", "label"
    )
    c = _photos(spark, tables_dir, "train", labelled=True, square=False).select(
        F.col("image_id").alias("cid"), F.col("pixels").alias("cvec"), "shape", F.col("label").alias("clabel")
    )
    top = neighbors.block_knn(q.drop("label"), c, k, shape_col="shape")
    voted = neighbors.vote(top, [k])
    return q.select(F.col("qid").alias("image_id"), "label").join(
        voted.select(F.col("qid").alias("image_id"), F.col("predicted").cast("int")), "image_id", "left"
    ).select("image_id", "predicted", "label")


def knn_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return knn_predictions(spark, tables_dir, 1)


def classification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vectors.classification_report(knn_predictions(spark, tables_dir, 1))


def cross_validate_knn_job(spark: SparkSession, tables_dir: str, ks=KNN_KS, folds: int = 5) -> DataFrame:
    """One blocked k-NN at the largest k with same-fold pairs excluded, reused for every k."""
    photos = _photos(spark, tables_dir, "train", labelled=True)
    fold = sampling.assign_folds(photos, "image_id", folds)
    rows = photos.join(fold, "image_id")
    q = rows.select(F.col("image_id").alias("qid"), F.col("pixels").alias("qvec"), "shape", F.col("fold").alias("q_fold"))
    c = rows.select(F.col("image_id").alias("cid"), F.col("pixels").alias("cvec"), "shape",
                    F.col("label").alias("clabel"), F.col("fold").alias("c_fold"))
    top = neighbors.block_knn(q, c, max(ks), shape_col="shape", exclude_same="fold")
    voted = neighbors.vote(top, list(ks))
    truth = rows.select(F.col("image_id").alias("qid"), "label", "fold")
    grid = truth.crossJoin(spark.createDataFrame([(k,) for k in ks], "k int"))
    scored = grid.join(voted, ["qid", "k"], "left")
    per = scored.groupBy("k", "fold").agg(
        F.avg(F.coalesce((F.col("predicted") == F.col("label")).cast("double"), F.lit(0.0))).alias("accuracy")
    )
    summary = per.groupBy("k").agg(F.avg("accuracy").alias("accuracy"), F.stddev_pop("accuracy").alias("accuracy_std"))
    return per.select(F.col("k").cast("int"), F.col("fold").cast("int"), "accuracy", F.lit(None).cast("double").alias("accuracy_std")).unionByName(
        summary.select(F.col("k").cast("int"), F.lit(-1).alias("fold"), "accuracy", "accuracy_std")
    )


def knn_accuracy_by_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy per k, and the test accuracy at the best k; equal accuracies go to the smallest k."""
    folds = cross_validate_knn_job(spark, tables_dir).where(F.col("fold") == -1).select("k", F.col("accuracy").alias("cv_accuracy"))
    rows = sorted(map(tuple, folds.collect()))  # one row per k
    if not rows:
        return spark.createDataFrame([], KNN_ACCURACY)
    best = min(k for k, accuracy in rows if accuracy >= max(a for _, a in rows) - 1e-9)
    tested = knn_predictions(spark, tables_dir, best, ("test",)).where(F.col("label").isNotNull())
    n, right = tested.agg(F.count("*"), F.count_if(F.col("predicted") == F.col("label"))).first()
    found = (n, right, right / n if n else None)
    return spark.createDataFrame([(k, accuracy, k == best, *(found if k == best else (None,) * 3)) for k, accuracy in rows], KNN_ACCURACY)


def misclassified_examples_job(spark: SparkSession, tables_dir: str, n: int = 8, seed: int = 0) -> DataFrame:
    """Per predicted class, ``n`` wrongly classified val and test photos in seeded order, and how many there are."""
    wrong = knn_predictions(spark, tables_dir, 1, ("val", "test")).where(F.col("predicted") != F.col("label"))
    drawn = sampling.sample_per_class(wrong, "image_id", "predicted", n, seed).withColumnRenamed("label", "predicted")
    counts = wrong.groupBy("predicted").agg(F.count("*").alias("n_errors"))
    return drawn.join(wrong.select("image_id", "label"), "image_id").join(counts, "predicted").select(
        "predicted", "rank", "image_id", "label", "n_errors"
    )


def multiclass_log_loss_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-entropy per collection and split, with ten bytes spread over an image's pixels as its class scores."""
    step = F.floor(F.octet_length("pixels") / 10)
    byte = [F.conv(F.hex(F.substring("pixels", step.cast("int") * k + 1, F.lit(1))), 16, 10).cast("double") for k in range(10)]
    scored = _images(spark, tables_dir).where(F.col("label").between(0, 9) & (F.octet_length("pixels") > 0)).select(
        "collection", "split", "label", F.array(*[100 * b for b in byte]).alias("scores")
    )
    return vectors.cross_entropy(scored, "scores", "label", ["collection", "split"])


def kmeans_clusters_job(spark: SparkSession, tables_dir: str, source: str = "ds1", k: int = 16, max_iter: int = 30) -> DataFrame:
    pts = _points(spark, tables_dir).where(
        (F.col("source") == source) & F.col("x_1").isNotNull() & F.col("x_2").isNotNull()
    ).select("point_id", F.array("x_1", "x_2").alias("f"))
    start = collect_bounded(pts.orderBy("point_id").limit(k), k, "start rows")
    init = np.array([r["f"] for r in start], dtype=float)
    used, _, _ = neighbors.kmeans_fit(pts, "f", 2, init, max_iter)
    cents = [F.array(*[F.lit(float(v)) for v in c]) for c in used]
    d2 = F.array(*[F.aggregate(F.zip_with("f", c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x) for c in cents])
    return pts.select("point_id", vectors.first_argmax(F.transform(d2, lambda x: -x)).alias("cluster"))
