"""Raw records to typed Parquet tables: books, genre counts and reviews.

Raw catalogue and review dumps arrive as JSON lines (or Parquet) whose numeric-looking
fields are mixed text.  Reading them with the fixed schemas of ``tables.SCHEMAS`` (no
inference) forces those fields to strings and keeps nested lists intact.  Each
ingest writes one Parquet table and leaves an existing committed table alone unless
``overwrite`` is set, so a rerun of a pipeline skips finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.operators import prep
from tomelab.session import path_exists
from tomelab.sources.sinks import write_table
from tomelab.sources.tables import SCHEMAS

LIST_COLUMNS = ["authors", "popular_shelves", "series", "similar_books"]


def read_raw(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw records of table ``name`` with its explicit schema (JSON lines or Parquet)."""
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(path)


def _ingest(spark: SparkSession, df_fn, out: str, overwrite: bool) -> DataFrame:
    """Write the table, unless something is at ``out`` already and ``overwrite`` isn't asked for."""
    if overwrite or not path_exists(spark, out):
        write_table(df_fn(), out, "parquet", overwrite=overwrite)
    return spark.read.parquet(out)


def clean_books(raw: DataFrame) -> DataFrame:
    """Books as given, with every null list replaced by an empty list of the same type."""
    fields = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select(
        *[
            F.coalesce(F.col(c), F.array().cast(fields[c])).alias(c) if c in LIST_COLUMNS else F.col(c)
            for c in raw.columns
        ]
    )


def ingest_books(spark: SparkSession, src: str, out: str, fmt: str = "parquet", overwrite: bool = False) -> DataFrame:
    """Raw catalogue records to a Parquet book table; repeated rows are kept."""
    return _ingest(spark, lambda: clean_books(read_raw(spark, src, "books", fmt)), out, overwrite)


def ingest_genres(spark: SparkSession, src: str, out: str, fmt: str = "parquet", overwrite: bool = False) -> DataFrame:
    """Genre-count records to a Parquet table with a map column; keys kept verbatim."""
    return _ingest(spark, lambda: read_raw(spark, src, "genres", fmt), out, overwrite)


def ingest_reviews(
    spark: SparkSession,
    src: str,
    user_map: DataFrame,
    book_map: DataFrame,
    out: str,
    fmt: str = "parquet",
    with_text: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Raw reviews to a deduplicated Parquet table with dense user and book codes."""
    return _ingest(
        spark,
        lambda: prep.ingest_reviews(read_raw(spark, src, "reviews", fmt), user_map, book_map, with_text),
        out,
        overwrite,
    )
