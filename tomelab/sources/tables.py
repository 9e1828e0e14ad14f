"""Explicit schemas of the input tables and a loader that applies them.

Reading with a fixed schema (never inference) keeps types stable across files and
lets the Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_AUTHOR = T.StructType([T.StructField("author_id", T.StringType()), T.StructField("role", T.StringType())])
_SHELF = T.StructType([T.StructField("count", T.StringType()), T.StructField("name", T.StringType())])

BOOK_STRING_FIELDS = [
    "book_id", "work_id", "title", "title_without_series", "description", "language_code",
    "country_code", "publication_year", "publication_month", "publication_day", "publisher",
    "format", "num_pages", "edition_information", "is_ebook", "isbn", "isbn13", "asin",
    "kindle_asin", "average_rating", "ratings_count", "text_reviews_count", "link", "url", "image_url",
]

SCHEMAS: dict[str, T.StructType] = {
    "reviews": T.StructType(
        [T.StructField(c, T.StringType()) for c in ("user_id", "book_id", "review_id")]
        + [T.StructField("rating", T.IntegerType()), T.StructField("review_text", T.StringType())]
        + [T.StructField(c, T.StringType()) for c in ("date_added", "date_updated", "read_at", "started_at")]
        + [T.StructField("n_votes", T.IntegerType()), T.StructField("n_comments", T.IntegerType())]
    ),
    "books": T.StructType(
        [T.StructField(c, T.StringType()) for c in BOOK_STRING_FIELDS]
        + [
            T.StructField("authors", T.ArrayType(_AUTHOR)),
            T.StructField("popular_shelves", T.ArrayType(_SHELF)),
            T.StructField("series", T.ArrayType(T.StringType())),
            T.StructField("similar_books", T.ArrayType(T.StringType())),
        ]
    ),
    "genres": T.StructType(
        [T.StructField("book_id", T.StringType()), T.StructField("genres", T.MapType(T.StringType(), T.IntegerType()))]
    ),
    "user_map": T.StructType([T.StructField("user_id_csv", T.LongType()), T.StructField("user_id", T.StringType())]),
    "book_map": T.StructType([T.StructField("book_id_csv", T.LongType()), T.StructField("book_id", T.LongType())]),
    "lexicon": T.StructType(
        [T.StructField("token", T.StringType()), T.StructField("valence", T.DoubleType()), T.StructField("kind", T.StringType())]
    ),
    "points": T.StructType(
        [T.StructField("point_id", T.LongType()), T.StructField("source", T.StringType()), T.StructField("split", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in ("x_1", "x_2", "y")]
    ),
    "wide_rows": T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("split", T.StringType()),
            T.StructField("x", T.ArrayType(T.DoubleType())),
            T.StructField("y", T.DoubleType()),
        ]
    ),
    "images": T.StructType(
        [
            T.StructField("image_id", T.LongType()),
            T.StructField("collection", T.StringType()),
            T.StructField("split", T.StringType()),
            T.StructField("label", T.IntegerType()),
            T.StructField("height", T.IntegerType()),
            T.StructField("width", T.IntegerType()),
            T.StructField("channels", T.IntegerType()),
            T.StructField("pixels", T.BinaryType()),
            T.StructField("url", T.StringType()),
        ]
    ),
    "captions": T.StructType(
        [
            T.StructField("caption_id", T.LongType()),
            T.StructField("image_id", T.LongType()),
            T.StructField("split", T.StringType()),
            T.StructField("tokens", T.ArrayType(T.IntegerType())),
        ]
    ),
    "vocab": T.StructType([T.StructField("token_id", T.IntegerType()), T.StructField("word", T.StringType())]),
    "transitions": T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("ts", T.TimestampNTZType()),
        ]
        + [T.StructField(c, T.DoubleType()) for c in ("x", "x_dot", "theta", "theta_dot")]
        + [T.StructField("action", T.IntegerType()), T.StructField("failed", T.BooleanType())]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``tables_dir`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
