"""Quality rules from tokeniser fertility: how well a public vocabulary fits a document.

Text that a vocabulary was made for needs few tokens per character, no single-byte
tokens and a varied mix of tokens.  Symbol junk, shouting, repeated words and broken
encodings stand out in at least one of these.  What is usual differs by language, so
every language gets its own bands, fitted on all of its documents.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.llm.tasks import map_columns, read_table, write_stage
from tomelab.llm.tokens import piece_tokens, read_vocabulary, vocabulary_path

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class Band(NamedTuple):
    """How far beyond the quartiles a measure may lie: ``reach`` quartile distances, at least ``least``.

    Ratios of short texts scatter more: a text of ``short_tokens`` tokens gets a band
    sqrt(2) times as wide as a very long one.
    """

    reach: float
    least: float
    short_tokens: int


#: Chosen on one half of a labelled corpus, where rejecting all good documents counted ten times as much as keeping all bad ones.
#: On the other half they keep 99 % of the good documents and 19 % of the bad ones that pass the base rules.
BANDS = {"chars_per_token": Band(1.5, 0.05, 800), "byte_share": Band(0.75, 0.02, 0), "token_entropy": Band(0.75, 0.25, 400)}

_MEASURES = (
    "doc_id long, language string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, token_entropy double"
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which the text holds at least twice."""
    n = len(words)
    if n < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    _, pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)
    _, where, times = np.unique(pairs[:-1] * len(numbers) + codes[2:], return_inverse=True, return_counts=True)
    at = np.flatnonzero(times[where] > 1)
    inside = np.zeros(n, bool)
    for shift in range(3):
        inside[at + shift] = True
    return int(inside.sum())


def script_of(text: str) -> str:
    """The writing system of most letters, such as LATIN; ``none`` without letters."""
    scripts: Counter = Counter()
    for char, times in Counter(text).items():
        if char.isalpha():
            scripts[unicodedata.name(char, "UNKNOWN").split(" ")[0]] += times
    return min(scripts, key=lambda s: (-scripts[s], s)) if scripts else "none"


def _measure(model: bytes):
    tokens, single_byte = piece_tokens(model)

    def run(doc_ids, texts, languages):
        rows = []
        for doc_id, text, language, ids in zip(doc_ids, texts, languages, tokens.texts(texts)):
            text = text or b""
            words, whole = text.split(), text.decode("utf-8", "replace")
            lines = [line for line in text.split(b"\n") if line.strip()]
            chars = len(whole) - sum(whole.count(c) for c in " \t\n\v\f\r")
            found = np.frombuffer(ids, "<u4")
            n = len(found)
            share = np.unique(found, return_counts=True)[1] / n if n else None
            rows.append((
                doc_id, language.decode() if language else script_of(whole), len(words), chars,
                sum(text.count(SYMBOLS[i:i + 1]) for i in range(len(SYMBOLS))), len(lines) - len(set(lines)),
                repeated_words(words), n, chars / n if n else None,
                float(single_byte[found].mean()) if n else None, float(-(share * np.log2(share)).sum()) if n else None,
            ))
        names = [column.split(" ")[0] for column in _MEASURES.split(", ")]
        return dict(zip(names, map(list, zip(*rows))))

    return run


def measure_fertility(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Word counts, repetition and vocabulary fit of every document's whole text.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; other columns are left out.
    ``vocabulary`` is the path of a SentencePiece model with byte fallback.  A null or
    blank text has zero counts and null ratios.  Without a language, the text's script
    stands in for it.  Repeated rows are measured one by one.
    """
    model = read_vocabulary(vocabulary or vocabulary_path("piece_bpe_32k.model"))
    columns = documents.select("doc_id", "text", F.col("lang").cast("string"))
    return map_columns(columns, partial(_measure, model), _MEASURES)


def base_failed() -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def fit_bands(measured: DataFrame) -> DataFrame:
    """Per language and measure, the quartiles and how far beyond them long texts may lie.

    All documents that pass the base rules count.  One row per language.
    """
    quartiles = measured.filter(~F.col("base_failed")).groupBy("language").agg(
        *[F.percentile_approx(m, [0.25, 0.75], 10000).alias(m) for m in BANDS]
    )
    bands = []
    for m, band in BANDS.items():
        low, high = F.col(m)[0], F.col(m)[1]
        beyond = F.greatest(F.lit(band.reach) * (high - low), F.lit(band.least))
        bands += [low.alias(f"{m}_low"), high.alias(f"{m}_high"), beyond.alias(f"{m}_beyond")]
    return quartiles.select(F.col("language").alias("band_language"), *bands)


def judge_quality(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``.

    A document is kept when it passes the base rules and each measure lies in its
    language's band.  An empty table gives an empty result.
    """
    measured = write_stage(measure_fertility(documents, vocabulary).withColumn("base_failed", base_failed()), "fertility")
    fits = F.lit(True)
    for m, band in BANDS.items():
        beyond = F.col(f"{m}_beyond") * F.sqrt(1 + band.short_tokens / F.nullif("n_tokens", F.lit(0)))
        fits &= F.col(m).between(F.col(f"{m}_low") - beyond, F.col(f"{m}_high") + beyond)
    bands = write_stage(fit_bands(measured), "fertility-bands")  # its size is known, so Spark needn't shuffle documents by language
    judged = measured.join(bands, F.col("language") == F.col("band_language"), "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False))).select(
        *measured.columns, "kept"
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fertility measures and the keep-or-reject verdict for every row of ``documents``."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])
