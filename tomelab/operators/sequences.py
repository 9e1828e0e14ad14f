"""Caption token sequences: decoding, shifted training pairs, a bigram baseline and a tanh RNN.

The vocabulary is a bounded lookup table, embedded in the plan as a literal map
(size-checked), so decoding is a per-row array expression with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tomelab.functions.common import collect_bounded

NULL_WORD, START_WORD, END_WORD, UNK_WORD = "<NULL>", "<START>", "<END>", "<UNK>"
VOCAB_INLINE_MAX = 200_000


def vocab_map(vocab: DataFrame) -> tuple[Column, dict[str, int]]:
    rows = collect_bounded(vocab.select("token_id", "word"), VOCAB_INLINE_MAX, "vocabulary")
    words = {int(r.token_id): r.word for r in rows}
    m = F.create_map(*[x for k in sorted(words) for x in (F.lit(k), F.lit(words[k]))])
    ids = {w: k for k, w in words.items()}
    return m, ids


def decode_tokens(tokens: Column, words: Column, null_id: int = 0, end_id: int = 2) -> Column:
    """Words joined by spaces: NULL ids skipped, the first END kept and nothing after it."""
    end_at = F.array_position(tokens, F.lit(end_id))
    upto = F.when(end_at > 0, F.slice(tokens, 1, end_at.cast("int"))).otherwise(tokens)
    kept = F.filter(upto, lambda t: t != F.lit(null_id))
    return F.array_join(F.transform(kept, lambda t: F.coalesce(words[t], F.lit(UNK_WORD))), " ")


def decode_captions(captions: DataFrame, vocab: DataFrame) -> DataFrame:
    words, ids = vocab_map(vocab)
    return captions.select(
        "caption_id", decode_tokens(F.col("tokens"), words, ids.get(NULL_WORD, 0), ids.get(END_WORD, 2)).alias("text")
    )


def next_token_pairs(captions: DataFrame, null_id: int = 0) -> DataFrame:
    """input = tokens[0..T-2], target = tokens[1..T-1], mask = target != NULL."""
    n = F.size("tokens")
    target = F.slice("tokens", 2, n - 1)
    return captions.select(
        "caption_id",
        F.slice("tokens", 1, n - 1).alias("input"),
        target.alias("target"),
        F.transform(target, lambda t: t != F.lit(null_id)).alias("mask"),
    )


def bigram_counts(pairs: DataFrame) -> DataFrame:
    """(prev, next, n) over unmasked positions of (input, target, mask) rows."""
    z = pairs.select(F.explode(F.arrays_zip("input", "target", "mask")).alias("z")).where(F.col("z.mask"))
    return z.groupBy(F.col("z.input").alias("prev"), F.col("z.target").alias("next")).count()


def sequence_loss(pairs: DataFrame, counts: DataFrame, vocab_size: int) -> DataFrame:
    """Cross-entropy of an add-one bigram model summed over unmasked targets, per sequence count.

    Returns one row: (n_sequences, n_tokens, loss) with loss = total / n_sequences.
    """
    totals = counts.groupBy("prev").agg(F.sum("count").alias("_tot"))
    z = pairs.select("caption_id", F.explode(F.arrays_zip("input", "target", "mask")).alias("z")).where(F.col("z.mask"))
    scored = (
        z.select("caption_id", F.col("z.input").alias("prev"), F.col("z.target").alias("next"))
        .join(counts, ["prev", "next"], "left")
        .join(totals, "prev", "left")
    )
    nll = -F.log((F.coalesce(F.col("count"), F.lit(0)) + F.lit(1)) / (F.coalesce(F.col("_tot"), F.lit(0)) + F.lit(vocab_size)))
    n_seq = pairs.agg(F.count(F.lit(1)).alias("n_sequences"))
    tot = scored.agg(F.count(F.lit(1)).alias("n_tokens"), F.sum(nll).alias("_sum"))
    return n_seq.crossJoin(tot).select(
        "n_sequences", "n_tokens", F.try_divide(F.coalesce(F.col("_sum"), F.lit(0.0)), F.col("n_sequences")).alias("loss")
    )


def rnn_weights(vocab_size: int, word_dim: int = 16, hidden: int = 16, seed: int = 0) -> dict[str, np.ndarray]:
    """Small seeded weights of a tanh RNN cell and a word-vector table."""
    rng = np.random.default_rng(seed)
    return {
        "embed": rng.normal(0, 1.0, (vocab_size, word_dim)),
        "wx": rng.normal(0, 1.0 / np.sqrt(word_dim), (word_dim, hidden)),
        "wh": rng.normal(0, 1.0 / np.sqrt(hidden), (hidden, hidden)),
        "b": np.zeros(hidden),
    }


def rnn_states(tokens: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """h_t = tanh(x_t Wx + h_{t-1} Wh + b) from h_0 = 0, for every token of one sequence."""
    h = np.zeros(w["wh"].shape[0])
    out = []
    for t in tokens:
        h = np.tanh(w["embed"][int(t)] @ w["wx"] + h @ w["wh"] + w["b"])
        out.append(h)
    return np.array(out)


def encode_sequences(captions: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """Hidden state at every step of every caption (weights are broadcast with the function)."""

    @pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
    def encode(tok: pd.Series) -> pd.Series:
        return pd.Series([[s for s in rnn_states(np.asarray(t), weights)] for t in tok])

    return captions.select("caption_id", encode("tokens").alias("hidden"))
