"""Linear models fitted over distributed rows.

Least squares and ridge need only a triangular factor of the rows, from a tree of QR
factorisations; the d x d solve runs on the driver (model-sized).  Logistic models take
one aggregate per Newton or gradient step; MLlib is used where its objective is exactly
the one wanted.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomelab.functions.common import collect_bounded

LAMBDAS = (0.0, 0.125, 0.25, 0.5, 1.0, 2.0, 4.0, 8.0)
# Tasks that merge the triangular factors of all tasks before a last one does.
MERGE_TASKS = 16
# Rows that a task of a distributed gradient ascent keeps in memory.
TRACE_TASK_ROWS = 1_000_000
_TRACE = "source string, rate double, iterations long, loss double, status string"


def _folded(rows: DataFrame) -> DataFrame:
    """Per task and group, the few rows of a triangular factor that stand for all rows in any least-squares fit."""

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors: dict[int, np.ndarray] = {}
        counts: dict[int, int] = {}
        for batch in batches:
            for key, part in batch.groupby("grp"):
                block = np.stack(part["row"].to_numpy()).astype(np.float64)
                if key in factors:
                    block = np.concatenate([factors[key], block])
                factors[key] = np.linalg.qr(block, mode="r") if len(block) > block.shape[1] else block
                counts[key] = counts.get(key, 0) + int(part["n"].sum())
        for key, factor in factors.items():
            yield pd.DataFrame({"grp": key, "row": list(factor), "n": [counts[key]] + [0] * (len(factor) - 1)})

    return rows.mapInPandas(fold, "grp long, row array<double>, n long")


def triangular_factors(df: DataFrame, features: str, target: str, group: str | None = None) -> dict:
    """What least-squares fits need of the rows [X y]: {group: {"r": triangular factor, "n": rows}}, or one such entry without ``group``.

    QR factorisations form a tree: every task folds its rows, ``MERGE_TASKS`` tasks fold
    those factors, and one folds the rest, never holding more than a factor and a batch.
    Unlike X'X, the factors keep the condition number of X.
    """
    key = F.col(group).cast("long") if group else F.lit(0).cast("long")
    leaves = _folded(df.select(key.alias("grp"), F.concat(features, F.array(target)).cast("array<double>").alias("row"), F.lit(1).cast("long").alias("n")))
    root = _folded(_folded(leaves.repartition(MERGE_TASKS)).repartition(1))
    out: dict = {}
    for row in root.collect():
        entry = out.setdefault(row["grp"], {"r": [], "n": 0})
        entry["r"].append(row["row"])
        entry["n"] += row["n"]
    for entry in out.values():
        entry["r"] = np.array(entry["r"])
    return out if group else out.get(0)


def joined_factors(a: dict, b: dict) -> dict:
    """The factor of the rows of both."""
    return {"r": np.linalg.qr(np.concatenate([a["r"], b["r"]]), mode="r"), "n": a["n"] + b["n"]}


def ridge_solve(rows: dict, lam: float) -> np.ndarray:
    """The minimiser of ||X theta - y||^2 + lam ||theta||^2, that of least norm where several are equal."""
    x, y = rows["r"][:, :-1], rows["r"][:, -1]
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    # Smaller singular values are rounding noise of a matrix that lacks full rank.
    real = s > np.finfo(float).eps * max(rows["n"], x.shape[1]) * s.max(initial=0.0)
    return vt[real].T @ (s[real] / (s[real] ** 2 + lam) * (u[:, real].T @ y))


def half_mse(rows: dict, theta: np.ndarray) -> float:
    """sum (x.theta - y)^2 / (2m) over the scored rows."""
    errors = rows["r"] @ np.append(theta, -1.0)
    return float(errors @ errors / (2 * rows["n"]))


def coefficients_frame(spark, theta: np.ndarray) -> DataFrame:
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(theta)], "index int, coefficient double")


def logistic_newton(df: DataFrame, features: list[str], label: str, eps: float = 1e-5, max_iter: int = 1000):
    """Unregularised logistic regression by Newton steps on the mean log-loss, from zero.

    Each step is one aggregate of the gradient and Hessian entries (built-in
    expressions).  Returns (theta, iterations, status); without rows, zeros and 'singular'.
    """
    d = len(features)
    theta = np.zeros(d)
    status = "max_iter"
    it = 0
    cols = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    while it < max_iter:
        z = sum((F.lit(float(theta[j])) * cols[j] for j in range(d)), F.lit(0.0))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        aggs = [F.avg((p - y) * cols[j]).alias(f"g{j}") for j in range(d)]
        aggs += [F.avg(p * (F.lit(1.0) - p) * cols[i] * cols[j]).alias(f"h{i}_{j}") for i in range(d) for j in range(i, d)]
        r = df.agg(*aggs).collect()[0]
        g = np.array([r[f"g{j}"] for j in range(d)], dtype=float)
        h = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                h[i, j] = h[j, i] = r[f"h{i}_{j}"]
        it += 1
        try:
            step = np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            status = "singular"
            break
        if not np.all(np.isfinite(step)):
            status = "singular"
            break
        if np.abs(step).sum() < eps:
            status = "converged"
            break
        theta = theta - step
    return theta, it, status


def logistic_traces(points: DataFrame, rates: list[float], max_iter: int = 100_000, tol: float = 1e-15, task_rows: int = TRACE_TASK_ROWS) -> DataFrame:
    """``(source, rate, iterations, loss, status)``: gradient ascent from zero on each source of ``points(source, x, y)``, at each rate.

    ``x`` is an array of features and ``y`` is 1 or -1.  Every step adds rate times the summed
    gradient of the log-likelihood.  A fit ends as ``converged`` when a step is shorter than
    ``tol``, as ``diverged`` on values that aren't finite, else as ``not_converged`` after
    ``max_iter`` steps.  All fits run side by side in one job: each task keeps its share of the
    rows, at most about ``task_rows``, and the tasks of the barrier stage exchange gradient sums
    between steps, so a step costs no Spark job.  An exchange takes about a second, as Spark
    looks for the others' answers once a second; a single task needs none.
    """
    sources = [r[0] for r in collect_bounded(points.select("source").distinct(), 1000, "the list of sources")]
    fits = sorted((source, float(rate)) for source in sources for rate in rates)
    if not fits:
        return points.sparkSession.createDataFrame([], _TRACE)
    width = points.select(F.size("x")).first()[0]
    parts = max(1, math.ceil(points.count() / task_rows))

    def ascend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = BarrierTaskContext.get()
        batches = [batch for batch in batches if len(batch)]
        rows = pd.concat(batches) if batches else pd.DataFrame({"source": [], "x": [], "y": []})
        own = {source: (np.stack(part["x"]), part["y"].to_numpy(float)) for source, part in rows.groupby("source")}

        def summed(values: dict) -> dict:
            """Add up every fit's values over all tasks, in the same order everywhere."""
            if parts == 1:
                return values
            told = [json.loads(message) for message in task.allGather(json.dumps([[at, np.asarray(v).tolist()] for at, v in values.items()]))]
            sums: dict = {}
            for at, value in (pair for message in told for pair in message):
                sums[at] = sums.get(at, 0.0) + np.asarray(value)
            return sums

        sizes = summed({at: float(len(own[source][1])) for at, (source, _) in enumerate(fits) if source in own})
        thetas, ended = [np.zeros(width) for _ in fits], {}
        with np.errstate(all="ignore"):
            for step in range(1, max_iter + 1):
                gradients = {}
                for at, (source, _) in enumerate(fits):
                    if at not in ended and source in own:
                        x, y = own[source]
                        gradients[at] = x.T @ (y / (1.0 + np.exp(y * (x @ thetas[at]))))
                for at, gradient in summed(gradients).items():
                    move = fits[at][1] * gradient
                    if np.isfinite(move).all():
                        thetas[at] = thetas[at] + move
                    if not np.isfinite(move).all() or not np.isfinite(thetas[at]).all():
                        ended[at] = step, "diverged"
                    elif np.linalg.norm(move) < tol:
                        ended[at] = step, "converged"
                if len(ended) == len(fits):
                    break
            losses = summed({
                at: float(np.logaddexp(0.0, -own[source][1] * (own[source][0] @ thetas[at])).sum())
                for at, (source, _) in enumerate(fits) if source in own
            })
        if task.partitionId() == 0:
            steps, states = zip(*[ended.get(at, (max_iter, "not_converged")) for at in range(len(fits))])
            yield pd.DataFrame(fits, columns=["source", "rate"]).assign(
                iterations=steps, loss=[losses[at] / sizes[at] for at in range(len(fits))], status=states
            )

    return points.select("source", "x", "y").repartition(parts).mapInPandas(ascend, _TRACE, barrier=True)

