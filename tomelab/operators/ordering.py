"""Positions within groups and global row indexes without single-task groups.

A window partitioned by a hot key sends that key's rows to one task.  Here rows are
range-partitioned on (group, order) so a hot group spans many tasks; each task numbers
its rows locally (``monotonically_increasing_id`` after a sort within the partition),
and a small per-(task, group) count table supplies the offsets of earlier tasks.
The tagged rows are written once to the checkpoint folder, which fixes the ids even
if an executor is lost and a stage has to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tomelab.session import ensure_checkpoint_dir


def _as_sort(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def position_in_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    pos_col: str = "_pos",
    size_col: str = "_n",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group and the group size.

    ``order_cols`` must make the order total (end with a unique key).  With no group
    columns this is a global row index over the whole table.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(g).asc_nulls_first() for g in group_cols] + [_as_sort(c) for c in order_cols]
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    # Range bounds come from sampling, and the order of rows after a shuffle is not
    # fixed, so two evaluations of ``ranged`` may cut different ranges.  The tagged
    # rows are therefore checkpointed (reliably, into the shared checkpoint folder)
    # before being read twice: once for the per-task counts, once for the positions.
    ensure_checkpoint_dir(spark)
    tagged = (
        ranged.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
        .checkpoint(eager=True)
    )
    keys = ["_part"] + group_cols
    stats = tagged.groupBy(*keys).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    if group_cols:
        by_part = Window.partitionBy(*group_cols).orderBy("_part")
        whole = Window.partitionBy(*group_cols)
    else:
        by_part = Window.orderBy("_part")
        whole = Window.partitionBy()
    stats = stats.select(
        *keys,
        "_first",
        F.coalesce(F.sum("_cnt").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(whole).alias(size_col),
    )
    joined = tagged.alias("t").join(
        stats.alias("s"), [F.col("t." + k).eqNullSafe(F.col("s." + k)) for k in keys], "inner"
    )
    out_cols = [F.col("t." + c) for c in df.columns]
    return joined.select(
        *out_cols,
        (F.col("t._mid") - F.col("s._first") + F.col("s._before")).alias(pos_col),
        F.col("s." + size_col).alias(size_col),
    )
