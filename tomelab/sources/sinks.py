"""Writing stage outputs: Parquet tables and JSON-lines reports, keeping existing output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.session import table_done


def write_table(df: DataFrame, path: str, fmt: str = "parquet", overwrite: bool = False, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` to ``path`` unless a committed table is already there.

    Returns True when it wrote.  ``overwrite=True`` always rewrites (replacing what is
    there); otherwise an existing folder that is not a committed table is left alone
    and the write fails.  JSON output keeps null fields (``ignoreNullFields=false``) so
    every record has the same keys.
    """
    spark = df.sparkSession
    if not overwrite and table_done(spark, path):
        return False
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    elif fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)
    return True


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def materialize(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write ``df`` as Parquet (unless already committed) and return the written table.

    Reading the table back cuts the lineage, so later stages and task retries start
    from durable files in the shared folder rather than recomputing upstream stages.
    """
    write_table(df, path, "parquet", overwrite=overwrite)
    return df.sparkSession.read.parquet(path)


def written_once(spark: SparkSession, path: str, build: Callable[[], DataFrame], partition_by: list[str] | None = None) -> DataFrame:
    """The table at ``path``; ``build`` is called, and its result written, only when no committed table is there.

    Building a DataFrame may already run jobs, such as counts and checkpoints.
    """
    if not table_done(spark, path):
        write_table(build(), path, partition_by=partition_by)
    return spark.read.parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a table that the calling job wrote itself in this run, to a folder with a name of its own."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The result written by the newest micro-batch under ``folder`` (``batch=<id>`` subfolders)."""
    written = spark.read.parquet(folder)
    newest = written.agg(F.max("batch").alias("_last"))
    return written.join(F.broadcast(newest), F.col("batch") == F.col("_last")).drop("batch", "_last")
