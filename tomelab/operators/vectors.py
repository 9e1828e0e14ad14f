"""Feature-vector transforms, normalisations and evaluation metrics over array columns.

Per-position statistics (means, deviations) are one partial aggregate over
(position, value) pairs, gathered into a single row of arrays and joined back as a
broadcast one-row table; the per-row work is higher-order array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomelab.functions.common import bounded_broadcast
from tomelab.operators.ordering import position_in_group

EPS = 1e-5
LOG_GUARD = 1e-5


def position_stats(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """One row: arrays of per-position mean and population deviation of array column ``col``."""
    long = df.select(F.posexplode(col).alias("_p", "_v"))
    per = long.groupBy("_p").agg(F.avg("_v").alias("_m"), F.stddev_pop("_v").alias("_s"), F.var_pop("_v").alias("_var"))
    ordered = per.agg(F.sort_array(F.collect_list(F.struct("_p", "_m", "_s", "_var"))).alias("_st"))
    return ordered.select(
        F.transform("_st", lambda s: s["_m"]).alias(prefix + "mean"),
        F.transform("_st", lambda s: s["_s"]).alias(prefix + "std"),
        F.transform("_st", lambda s: s["_var"]).alias(prefix + "var"),
    )


def standardize_features(df: DataFrame, col: str, fit_on: DataFrame, mode: str = "center") -> DataFrame:
    """center: x - mean; zscore: (x - mean)/std (std 0 leaves the centred value); global: one mean and std."""
    if mode == "global":
        st = fit_on.select(F.explode(col).alias("_v")).agg(F.avg("_v").alias("_gm"), F.stddev_pop("_v").alias("_gs"))
        j = df.crossJoin(F.broadcast(st))
        out = F.transform(col, lambda v: F.try_divide(v - F.col("_gm"), F.col("_gs")))
        return j.withColumn(col, out).drop("_gm", "_gs")
    st = position_stats(fit_on, col)
    j = df.crossJoin(F.broadcast(st))
    if mode == "center":
        out = F.transform(col, lambda v, i: v - F.col("mean")[i])
    elif mode == "zscore":
        out = F.transform(
            col,
            lambda v, i: F.when(F.col("std")[i] > 0, (v - F.col("mean")[i]) / F.col("std")[i]).otherwise(v - F.col("mean")[i]),
        )
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return j.withColumn(col, out).drop("mean", "std", "var")


def design_matrix(df: DataFrame, col: str, label_col: str = "label", intercept: str = "first", classes: int = 10) -> DataFrame:
    """Add a constant 1.0 (first or last) to the features and a one-hot vector of the label."""
    one = F.array(F.lit(1.0))
    feats = F.concat(one, F.col(col)) if intercept == "first" else F.concat(F.col(col), one)
    onehot = F.transform(
        F.sequence(F.lit(0), F.lit(classes - 1)),
        lambda k: F.when(F.col(label_col) == k, F.lit(1.0)).otherwise(F.lit(0.0)),
    )
    return df.withColumn("features", feats).withColumn("onehot", onehot)


def softmax(scores: Column) -> Column:
    """Max-shifted softmax of a score array: finite for any finite scores."""
    m = F.array_max(scores)
    e = F.transform(scores, lambda s: F.exp(s - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def sigmoid(z: Column) -> Column:
    """Logistic function evaluated on the side that cannot overflow."""
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).otherwise(F.exp(z) / (F.lit(1.0) + F.exp(z)))


def binary_log_loss(df: DataFrame, prob: Column, label: Column, by: list[str]) -> DataFrame:
    """-mean(y log(p + 1e-5) + (1 - y) log(1 - p + 1e-5)) per group."""
    g = F.lit(LOG_GUARD)
    term = label * F.log(prob + g) + (F.lit(1.0) - label) * F.log(F.lit(1.0) - prob + g)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), (-F.avg(term)).alias("loss"))


def cross_entropy(df: DataFrame, scores: str, label: str, by: list[str] | None = None) -> DataFrame:
    """Mean multiclass cross-entropy of score vectors (log-sum-exp, max-shifted), in all or per group."""
    m = F.array_max(scores)
    lse = m + F.log(F.aggregate(F.transform(scores, lambda s: F.exp(s - m)), F.lit(0.0), lambda a, x: a + x))
    return df.groupBy(*by or []).agg(F.count(F.lit(1)).alias("n"), F.avg(lse - F.col(scores)[F.col(label)]).alias("loss"))


def first_argmax(arr: Column) -> Column:
    """0-based index of the first maximum of an array."""
    return (F.array_position(arr, F.array_max(arr)) - F.lit(1)).cast("int")


def classification_report(pred: DataFrame, predicted: str = "predicted", label: str = "label") -> DataFrame:
    """Per label present: n and recall; plus accuracy and balanced accuracy on every row.

    A row without a prediction counts as wrong.
    """
    right = F.coalesce((F.col(predicted) == F.col(label)).cast("double"), F.lit(0.0))
    d = pred.where(F.col(label).isNotNull())
    per = d.groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(right).alias("recall"),
    )
    overall = d.agg(F.avg(right).alias("accuracy")).crossJoin(
        per.agg(F.avg("recall").alias("balanced_accuracy"))
    )
    return per.crossJoin(F.broadcast(overall)).select("label", "n", "recall", "accuracy", "balanced_accuracy")


def batch_normalize(df: DataFrame, col: str, batch_col: str, gamma: float = 1.0, beta: float = 0.0, eps: float = EPS, momentum: float = 0.9):
    """Normalise per batch and position; return (rows, running statistics after the batches in order)."""
    long = df.select(batch_col, F.posexplode(col).alias("_p", "_v"))
    per = long.groupBy(batch_col, "_p").agg(F.avg("_v").alias("_m"), F.var_pop("_v").alias("_var"))
    stats = per.groupBy(batch_col).agg(F.sort_array(F.collect_list(F.struct("_p", "_m", "_var"))).alias("_st")).select(
        batch_col,
        F.transform("_st", lambda s: s["_m"]).alias("_mean"),
        F.transform("_st", lambda s: s["_var"]).alias("_var"),
    )
    j = df.join(bounded_broadcast(stats), batch_col)
    out = F.transform(
        col, lambda v, i: F.lit(gamma) * (v - F.col("_mean")[i]) / F.sqrt(F.col("_var")[i] + F.lit(eps)) + F.lit(beta)
    )
    rows = j.withColumn(col, out).drop("_mean", "_var")
    # running = sum over batches b (in order, B batches) of (1-m) m^(B-1-b) * batch value.
    # Batch order comes from the range-partitioned global index, not a single-task window.
    ranked = position_in_group(stats, [], [F.col(batch_col)]).withColumnRenamed("_pos", "_rank").withColumnRenamed("_n", "_nb")
    weighted = ranked.select(
        F.posexplode("_mean").alias("position", "_m"),
        "_var",
        (F.lit(1 - momentum) * F.pow(F.lit(momentum), F.col("_nb") - 1 - F.col("_rank"))).alias("_w"),
    ).select("position", (F.col("_w") * F.col("_m")).alias("_wm"), (F.col("_w") * F.col("_var")[F.col("position")]).alias("_wv"))
    running = weighted.groupBy("position").agg(F.sum("_wm").alias("running_mean"), F.sum("_wv").alias("running_var"))
    return rows, running


def group_normalize(df: DataFrame, col: str, groups: int = 1, eps: float = EPS) -> DataFrame:
    """Within each row, normalise each of ``groups`` contiguous slices by its mean and population variance."""
    n = F.size(col)
    g = F.floor(n / F.lit(groups))

    # Per-group statistics are computed once per group, then indexed per value.
    means = F.transform(
        F.sequence(F.lit(0), F.lit(groups - 1)),
        lambda k: F.aggregate(F.slice(col, (k * g + F.lit(1)).cast("int"), g.cast("int")), F.lit(0.0), lambda a, x: a + x) / g,
    )
    with_means = df.withColumn("_gm", means)
    variances = F.transform(
        F.sequence(F.lit(0), F.lit(groups - 1)),
        lambda k: F.aggregate(
            F.slice(col, (k * g + F.lit(1)).cast("int"), g.cast("int")),
            F.lit(0.0),
            lambda a, x: a + (x - F.col("_gm")[k]) * (x - F.col("_gm")[k]),
        ) / g,
    )
    with_vars = with_means.withColumn("_gv", variances)
    out = F.transform(
        col,
        lambda v, i: (v - F.col("_gm")[F.floor(i / g).cast("int")]) / F.sqrt(F.col("_gv")[F.floor(i / g).cast("int")] + F.lit(eps)),
    )
    return with_vars.withColumn(col, out).drop("_gm", "_gv")
