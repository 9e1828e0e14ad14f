"""Small shared helpers: bounded broadcasts, seeded hashes, safe arithmetic."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound under which a side table is shipped whole to every task.  Above it the
# join falls back to a shuffle join (and AQE may still broadcast by measured size).
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast-hint ``df`` only when a count proves it holds at most ``max_rows`` rows."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def rows_at_a_time(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside hand their Python tasks at most ``rows`` rows at once, which bounds memory when rows are wide."""
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS, before)


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a table that is model-sized by construction, refusing if it is not."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to bring it to the driver")
    return rows


def seeded_hash(seed: object, col: str | Column) -> Column:
    """A 64-bit hash of a seed and a key, stable across runs and partitionings."""
    c = F.col(col) if isinstance(col, str) else col
    return F.xxhash64(F.lit(str(seed)), c.cast("string"))


def safe_div(num: Column, den: Column) -> Column:
    """Division that yields NULL (not an error) for a zero or NULL denominator."""
    return F.try_divide(num, den)
