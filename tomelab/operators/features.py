"""Book content features: genre shares, language one-hot, scaled statistics, author codes.

Everything per book is a column expression over one row (map lookups, array
filters), so the feature table is a single map stage over the catalogue.  Fitted
bounds (min/max over training books) are one tiny aggregate joined back as a
single-row table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomelab.functions.common import bounded_broadcast
from tomelab.operators.ordering import position_in_group

# The ten genre keys of the genre-count maps, matched exactly (case and spaces matter).
GENRE_KEYS = [
    "children",
    "comics, graphic",
    "fantasy, paranormal",
    "fiction",
    "history, historical fiction, biography",
    "mystery, thriller, crime",
    "non-fiction",
    "poetry",
    "romance",
    "young-adult",
]

# Trimmed language codes (case-sensitive) of the five named languages; anything else is "other".
LANGUAGE_CODES = {
    "english": ["eng", "en-US", "en-GB", "en-CA", "en-IN", "en"],
    "spanish": ["spa", "es-MX"],
    "german": ["ger"],
    "french": ["fre"],
    "portuguese": ["por", "pt-BR"],
}
LANGUAGES = list(LANGUAGE_CODES) + ["other"]

# Fixed bounds of the publication-year scale.
YEAR_MIN = 1800
YEAR_MAX = 2023


def genre_column(key: str) -> str:
    return "genre_" + re.sub(r"[^A-Za-z]", "_", key)


GENRE_COLUMNS = [genre_column(k) for k in GENRE_KEYS]
LANGUAGE_COLUMNS = ["lang_" + lang for lang in LANGUAGES]
SCALED_COLUMNS = ["year_scaled", "sentiment_scaled", "rating_scaled", "count_scaled"]
FEATURE_COLUMNS = GENRE_COLUMNS + LANGUAGE_COLUMNS + SCALED_COLUMNS


def genre_share_columns(genres: Column, keys: list[str] = GENRE_KEYS) -> list[Column]:
    counts = [F.coalesce(F.try_element_at(genres, F.lit(k)).cast("double"), F.lit(0.0)) for k in keys]
    total = sum(counts[1:], counts[0])
    return [
        F.when(total > 0, c / total).otherwise(F.lit(0.0)).alias(genre_column(k)) for k, c in zip(keys, counts)
    ]


def genre_weights(catalog: DataFrame, keys: list[str] = GENRE_KEYS) -> DataFrame:
    """Per book, each fixed genre's share of the fixed genres' total count (zeros if none)."""
    return catalog.select("book_id", *genre_share_columns(F.col("genres"), keys))


def language_columns(code: Column, mapping: dict[str, list[str]] = LANGUAGE_CODES) -> list[Column]:
    trimmed = F.trim(code)
    known = [trimmed.isin(*codes) for codes in mapping.values()]
    out = [F.when(k, F.lit(1.0)).otherwise(F.lit(0.0)).alias("lang_" + lang) for lang, k in zip(mapping, known)]
    any_known = known[0]
    for k in known[1:]:
        any_known = any_known | k
    out.append(F.when(F.coalesce(any_known, F.lit(False)), F.lit(0.0)).otherwise(F.lit(1.0)).alias("lang_other"))
    return out


def language_one_hot(catalog: DataFrame, mapping: dict[str, list[str]] = LANGUAGE_CODES) -> DataFrame:
    """Six 0/1 columns per book: five named languages and other."""
    return catalog.select("book_id", *language_columns(F.col("language_code"), mapping))


def primary_authors(books: DataFrame) -> DataFrame:
    """(book_id, position, author_id) of each book's primary authors, in source order.

    Primary means role exactly ''.  A book with none falls back to every entry with a
    non-empty author_id.  The choice is made inside the row, then one posexplode.
    """
    has_primary = F.exists("authors", lambda a: a["role"] == F.lit(""))
    exploded = books.select(
        "book_id", has_primary.alias("_has"), F.posexplode("authors").alias("position", "a")
    )
    keep = F.when(F.col("_has"), F.col("a.role") == F.lit("")).otherwise(
        F.col("a.author_id").isNotNull() & (F.col("a.author_id") != F.lit(""))
    )
    return exploded.where(F.coalesce(keep, F.lit(False))).select(
        "book_id", F.col("position").cast("int").alias("position"), F.col("a.author_id").alias("author_id")
    )


def author_dense_ids(authors: DataFrame) -> DataFrame:
    """Distinct author ids numbered 1, 2, ... in string order (0 stays free for padding)."""
    ids = authors.where(F.col("author_id").isNotNull()).select("author_id").distinct()
    placed = position_in_group(ids, [], [F.col("author_id").asc()])
    return placed.select("author_id", (F.col("_pos") + F.lit(1)).cast("long").alias("author_id_csv"))


def author_code_lists(book_ids: DataFrame, authors: DataFrame, codes: DataFrame) -> DataFrame:
    """Per book, primary-author codes by position, zero-padded to the longest list overall."""
    coded = authors.join(bounded_broadcast(codes), "author_id", "inner")
    lists = coded.groupBy("book_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", "author_id_csv"))), lambda s: s["author_id_csv"]
        ).alias("_codes")
    )
    longest = lists.agg(F.coalesce(F.max(F.size("_codes")), F.lit(0)).alias("_len"))
    joined = book_ids.select("book_id").distinct().join(lists, "book_id", "left").crossJoin(F.broadcast(longest))
    codes_or_empty = F.coalesce(F.col("_codes"), F.array().cast("array<bigint>"))
    padding = F.array_repeat(F.lit(0).cast("long"), F.col("_len") - F.size(codes_or_empty))
    return joined.select("book_id", F.concat(codes_or_empty, padding).alias("author_codes"))


def clip01(x: Column) -> Column:
    """Clip to [0, 1] with NULL mapped to 0 first (greatest/least would turn NULL into 1)."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(x, F.lit(0.0))))


def year_scaled(year_text: Column) -> Column:
    year = year_text.try_cast("int").cast("double")
    return clip01((year - F.lit(float(YEAR_MIN))) / F.lit(float(YEAR_MAX - YEAR_MIN)))


def minmax_scale(content: DataFrame, train_books: DataFrame) -> DataFrame:
    """Scale year (fixed bounds) and sentiment, rating mean and review count (bounds fitted on training books)."""
    stats = {
        "sentiment_scaled": "weighted_compound_sentiment_score_avg",
        "rating_scaled": "rating_mean",
        "count_scaled": "review_count",
    }
    fitted = content.join(train_books.select("book_id").distinct(), "book_id", "left_semi")
    bounds = fitted.agg(
        *[F.min(F.col(src).cast("double")).alias(f"_min_{dst}") for dst, src in stats.items()],
        *[F.max(F.col(src).cast("double")).alias(f"_max_{dst}") for dst, src in stats.items()],
    )
    joined = content.crossJoin(F.broadcast(bounds))

    def scaled(dst: str, src: str) -> Column:
        lo, hi = F.col(f"_min_{dst}"), F.col(f"_max_{dst}")
        x = F.col(src).cast("double")
        return F.when(hi > lo, clip01((x - lo) / (hi - lo))).otherwise(F.lit(0.0)).alias(dst)

    return joined.select(
        "book_id",
        year_scaled(F.col("publication_year")).alias("year_scaled"),
        *[F.coalesce(scaled(d, s), F.lit(0.0)).alias(d) for d, s in stats.items()],
    )


def book_content_table(catalog: DataFrame, stats: DataFrame) -> DataFrame:
    """Catalogue rows with weighted sentiment, mean rating and review count (NULL when unscored)."""
    s = stats.select("book_id", "weighted_compound_sentiment_score_avg", "rating_mean", "review_count")
    return catalog.select("book_id", "title", "language_code", "publication_year", "genres", "book_id_csv").join(
        s, "book_id", "left"
    )


def content_features(content: DataFrame, train_books: DataFrame) -> DataFrame:
    """The 20 named content features per book plus the same values as one array, in feature order."""
    scaled = minmax_scale(content, train_books)
    base = content.select(
        "book_id", "book_id_csv", *genre_share_columns(F.col("genres")), *language_columns(F.col("language_code"))
    )
    out = base.join(scaled, "book_id", "left")
    return out.withColumn("features", F.array(*[F.col(c) for c in FEATURE_COLUMNS]))


def training_examples(train: DataFrame, features: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Each training rating with its book's feature vector and author codes (empty if none)."""
    f = features.select("book_id", "features")
    a = code_lists.select("book_id", "author_codes")
    return (
        train.select("review_id", "book_id", "user_id_csv", "book_id_csv", "rating")
        .join(f, "book_id", "left")
        .join(a, "book_id", "left")
        .select(
            "review_id",
            "user_id_csv",
            "book_id_csv",
            "rating",
            "features",
            F.coalesce(F.col("author_codes"), F.array().cast("array<bigint>")).alias("author_codes"),
        )
    )
