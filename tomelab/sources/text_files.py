"""Readers and writers of plain-text data files: id dictionaries, labelled and vector CSVs,
and headerless matrix files paired by line.

All reads are Spark CSV/text scans (split across tasks); numbers are parsed with
``try_cast``-style expressions so a bad value becomes NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.operators.ordering import position_in_group


def read_id_map(spark: SparkSession, path: str, key_col: str, code_col: str) -> DataFrame:
    """A headed two-column id dictionary as (key string, code long), whatever the column order."""
    raw = spark.read.option("header", "true").csv(path)
    return raw.select(F.col(key_col).cast("string").alias(key_col), F.col(code_col).try_cast("long").alias(code_col))


def write_id_map(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write an id dictionary as headed CSV with ``columns`` in the given order (``path`` must not exist)."""
    df.select(*columns).write.mode("errorifexists").option("header", "true").csv(path)


def read_labeled_csv(spark: SparkSession, path: str, label: str = "y") -> DataFrame:
    """Headed CSV: columns whose name starts with ``x`` are the features (in header order),
    ``label`` (``y`` or ``t``) is the label.  Returns (features array<double>, label double)."""
    if label not in ("y", "t"):
        raise ValueError(f"label must be 'y' or 't', not {label!r}")
    raw = spark.read.option("header", "true").csv(path)
    xs = [c for c in raw.columns if c.startswith("x")]
    return raw.select(
        F.array(*[F.col(c).try_cast("double") for c in xs]).alias("features"),
        F.col(label).try_cast("double").alias("label"),
    )


def parse_vector(text_col: str) -> Column:
    """``[ 0.5 1e-3\\n 2. ]`` style text to array<double>: brackets dropped, split on white space."""
    inner = F.trim(F.regexp_replace(F.col(text_col), r"[\[\]]", " "))
    parts = F.filter(F.split(inner, r"\s+"), lambda s: s != F.lit(""))
    return F.transform(parts, lambda s: s.try_cast("double"))


def read_vector_csv(spark: SparkSession, path: str, label: str = "y") -> DataFrame:
    """Headed CSV whose ``x`` field is a quoted, bracketed, space-separated vector that may
    span lines; returns (features array<double>, label double)."""
    raw = spark.read.option("header", "true").option("multiLine", "true").option("quote", '"').csv(path)
    return raw.select(parse_vector("x").alias("features"), F.col(label).try_cast("double").alias("label"))


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Non-empty lines of the files under ``path`` with their global 0-based line number
    (files in name order, lines in file order)."""
    lines = spark.read.text(path).select(
        F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_mid"), "value"
    ).where(F.trim("value") != "")
    placed = position_in_group(lines, [], [F.col("_file"), F.col("_mid")])
    return placed.select(F.col("_pos").alias("line"), "value")


def read_matrix_csv(spark: SparkSession, features_path: str, labels_path: str) -> DataFrame:
    """Two headerless files paired by line number: comma-separated features and one label per line.

    Returns (line, features array<double>, label double); a line present in only one
    file keeps NULL for the other side.
    """
    feats = _numbered_lines(spark, features_path).select(
        "line", F.transform(F.split("value", ","), lambda s: F.trim(s).try_cast("double")).alias("features")
    )
    labels = _numbered_lines(spark, labels_path).select("line", F.trim("value").try_cast("double").alias("label"))
    return feats.join(labels, "line", "full_outer")
