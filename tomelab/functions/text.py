"""Text expressions: tokenising review text and scoring it against a lexicon, in-row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation stripped from both ends of each white-space separated token (ASCII
# punctuation plus every Unicode punctuation character; emoji and letters are kept),
# written as one pattern over the whole text: punctuation runs that start or end a token.
TOKEN_EDGE_PUNCTUATION = r"(?<!\S)[\p{Punct}\p{P}]+|[\p{Punct}\p{P}]+(?!\S)"
# Number of hash buckets the lexicon is split into for in-row lookups.
LEXICON_BUCKETS = 256

# Compound normalisation constant of the lexicon method (Hutto and Gilbert, 2014).
COMPOUND_ALPHA = 15.0
# Multiplier applied to a word preceded (within three tokens) by a negation.
NEGATION_SCALAR = -0.74
# Weights of contributions before and after the last contrast token ("but").
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5


def tokens(text: Column) -> Column:
    """Lower-case, split on white space, strip edge punctuation, drop empty tokens.

    Edge punctuation is removed by one regular expression over the whole text (not one
    per token), which gives the same tokens as stripping each token separately.
    """
    cleaned = F.regexp_replace(F.lower(text), TOKEN_EDGE_PUNCTUATION, "")
    return F.filter(F.split(cleaned, r"\s+"), lambda t: t != F.lit(""))


def token_bucket(t: Column, buckets: int = LEXICON_BUCKETS) -> Column:
    """0-based hash bucket of a token; the lexicon is split with the same expression."""
    return F.pmod(F.xxhash64(t), F.lit(buckets))


def bucketed_map(entries: dict[str, object], bucket_of: dict[str, int], value_type: str, buckets: int = LEXICON_BUCKETS) -> Column:
    """An array of ``buckets`` literal maps; ``entries[k]`` sits in map ``bucket_of[k]``.

    Spark looks up a literal map by scanning its keys, so one map of the whole lexicon
    costs a scan per token; split by hash, each lookup scans about one key.
    """
    per: list[list] = [[] for _ in range(buckets)]
    for k in sorted(entries):
        per[bucket_of[k]].append(k)
    maps = [
        F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(entries[k]))]).cast(f"map<string,{value_type}>")
        if keys else F.create_map().cast(f"map<string,{value_type}>")
        for keys in per
    ]
    return F.array(*maps)


def bucket_lookup(table: Column, t: Column, buckets: int = LEXICON_BUCKETS) -> Column:
    return F.element_at(table, (token_bucket(t, buckets) + F.lit(1)).cast("int"))[t]


def string_array(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def compound_from_sum(s: Column) -> Column:
    """Map a raw valence sum to [-1, 1]: s / sqrt(s^2 + alpha); 0 stays 0."""
    return s / F.sqrt(s * s + F.lit(COMPOUND_ALPHA))


def compound_score(text: Column, words: dict[str, float], negations: list[str], contrast: list[str],
                   bucket_of: dict[str, int]) -> Column:
    """Compound sentiment of a text in one left-to-right pass over its tokens.

    The fold keeps the negation flags of the last three tokens, the sum settled before
    the latest contrast token and the sum pending after it, so the whole score is
    O(tokens) inside the row: no explode, no shuffle.  ``words`` and ``negations`` are
    embedded in the plan as hash-bucketed map literals (``bucket_of`` gives each token's
    ``token_bucket``) and must be lexicon-sized (the caller checks the bound).
    """
    wtable = bucketed_map({k: float(v) for k, v in words.items()}, bucket_of, "double")
    ntable = bucketed_map({k: True for k in negations}, bucket_of, "boolean")
    carr = string_array(contrast)
    zero = F.lit(0.0)
    init = F.struct(
        zero.alias("settled"), zero.alias("pending"), F.lit(False).alias("seen"),
        F.lit(False).alias("p1"), F.lit(False).alias("p2"), F.lit(False).alias("p3"),
    )

    def step(acc: Column, t: Column) -> Column:
        is_contrast = F.array_contains(carr, t)
        negated = acc["p1"] | acc["p2"] | acc["p3"]
        contrib = F.coalesce(bucket_lookup(wtable, t), zero) * F.when(negated, F.lit(NEGATION_SCALAR)).otherwise(F.lit(1.0))
        return F.struct(
            F.when(is_contrast, acc["settled"] + acc["pending"]).otherwise(acc["settled"]).alias("settled"),
            F.when(is_contrast, zero).otherwise(acc["pending"] + contrib).alias("pending"),
            (acc["seen"] | is_contrast).alias("seen"),
            F.coalesce(bucket_lookup(ntable, t), F.lit(False)).alias("p1"),
            acc["p1"].alias("p2"),
            acc["p2"].alias("p3"),
        )

    def finish(acc: Column) -> Column:
        s = F.when(
            acc["seen"], F.lit(BEFORE_CONTRAST) * acc["settled"] + F.lit(AFTER_CONTRAST) * acc["pending"]
        ).otherwise(acc["pending"])
        return compound_from_sum(s)

    return F.aggregate(tokens(text), init, step, finish)
