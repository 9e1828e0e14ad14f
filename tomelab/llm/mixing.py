"""Mix documents to target domain weights by soft membership.

A classifier trained on a table of labelled documents gives every document its
probability of belonging to each domain, so a document counts in part for several domains.
Projected gradient steps then fit a rate, zero or more copies, for each document such that
the expected tokens of each domain match their targets.
"""

from __future__ import annotations

import zlib
from array import array
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.llm.tasks import map_columns, read_table, write_stage
from tomelab.llm.tokens import WordTokens, decoded, kept_in_worker, read_vocabulary, vocabulary_path

#: Domains of the labelled documents, and the share of training tokens that each should have.
TARGETS = {"clean": 0.97, "low_quality": 0.03, "toxic": 0.0}

#: At most this many labelled documents train the classifier, those with the smallest hashed ids.
TRAINING_DOCUMENTS = 8000
#: Hashed word features, the share of training documents a feature must be in, and passes over them.
FEATURES = 1 << 16
LEAST_SHARE = 0.0025
PASSES = 4
RATE = 0.05

#: Gradient steps at most, and the relative change of the totals at which they end.
STEPS = 60
TOLERANCE = 1e-4

_PUNCTUATION = b".,!?;:*$%&#|\"()"


def _word_features(word: bytes) -> tuple[int, int]:
    """A word's two features: its letters in lower case, and its writing, capitals and punctuation behind."""
    writing = (b"\0A" if len(word) > 3 and word.isupper() else b"\0a") + word[len(word.rstrip(_PUNCTUATION)):]
    return zlib.crc32(word.lower().strip(_PUNCTUATION)) % FEATURES, zlib.crc32(writing) % FEATURES


def _described_words(vocabulary: bytes) -> WordTokens:
    """Remembers three numbers for each word: its two features and how many tokens it has."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)

    def describe(words: list[bytes]) -> list[bytes]:
        return [
            array("I", (*_word_features(word), len(ids))).tobytes()
            for word, ids in zip(words, pieces.encode(decoded(words), num_threads=1))
        ]

    return WordTokens(describe)


def text_features(texts: list[bytes | None], vocabulary: bytes) -> list[tuple[np.ndarray, int]]:
    """The distinct features of each text, in order, and its number of tokens."""
    words = kept_in_worker(("mixing", vocabulary), lambda: _described_words(vocabulary))
    rows = [np.frombuffer(t, "<u4").reshape(-1, 3) for t in words.texts(texts)]
    return [(np.unique(r[:, :2]).astype(np.int64), int(r[:, 2].sum())) for r in rows]


def _training_rows(vocabulary: bytes):
    return lambda texts, domains: {"features": [f.tolist() for f, _ in text_features(texts, vocabulary)], "domain": domains}


def fit_classifier(documents: DataFrame, labels: DataFrame, domains: int, vocabulary: bytes) -> np.ndarray:
    """Weights of a softmax regression, one row per domain; the last column holds the intercepts.

    ``labels`` has ``doc_id`` and ``domain``, a number below ``domains``.  Rows without a
    domain or a document don't count.  Without any labelled row all domains are equally likely.
    """
    chosen = labels.filter(F.col("domain").isNotNull()).select(F.col("doc_id").alias("labelled"), "domain")
    chosen = chosen.orderBy(F.xxhash64("labelled"), "labelled").limit(TRAINING_DOCUMENTS)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    rows = map_columns(texts.select("text", "domain"), partial(_training_rows, vocabulary), "features array<int>, domain int").collect()
    weights = np.zeros((domains, FEATURES + 1))
    if not rows:
        return weights
    order = np.random.default_rng(0).permutation(len(rows))
    rows = sorted(((r.domain, r.features) for r in rows))
    counts = np.bincount(np.concatenate([np.array(f, np.int64) for _, f in rows]), minlength=FEATURES)
    common = counts >= max(2, LEAST_SHARE * len(rows))
    features = [np.append((a := np.array(f, np.int64))[common[a]], FEATURES) for _, f in rows]
    squares = np.full_like(weights, 1e-8)
    shares = np.bincount([d for d, _ in rows], minlength=domains) + 1.0
    weights[:, FEATURES] = np.log(shares / shares.sum())
    for _ in range(PASSES):
        for at in order:
            f = features[at]
            error = _softmax(weights[:, f].sum(1))
            error[rows[at][0]] -= 1
            squares[:, f] += error[:, None] ** 2
            weights[:, f] -= RATE * error[:, None] / np.sqrt(squares[:, f])
    return weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max())
    return powers / powers.sum()


def _posteriors(weights: np.ndarray, vocabulary: bytes):
    columns = np.ascontiguousarray(weights.T)

    def run(ids, texts):
        found = text_features(texts, vocabulary)
        scores = [_softmax(columns[f].sum(0) + columns[FEATURES]) for f, _ in found]
        return {"doc_id": ids, "n_tokens": [n for _, n in found], "posterior": [s.tolist() for s in scores]}

    return run


def rates_after(posterior: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Each document's rate after the given gradient steps from a rate of one, never below zero."""
    rates = np.ones(len(posterior))
    for step in steps:
        rates = np.maximum(rates - posterior @ step, 0)
    return rates


def _totals(steps: list[np.ndarray]):
    """Adds up, over a task's rows, the expected tokens per domain and how the domains overlap."""

    def run(tokens, posteriors):
        p, n = np.array(posteriors, float), np.array(tokens, float)
        totals = (n * rates_after(p, steps)) @ p
        return {"totals": [[*totals.tolist(), *((p.T * n) @ p).ravel().tolist()]]}

    return run


def _summed(members: DataFrame, steps: list[np.ndarray], domains: int) -> tuple[np.ndarray, np.ndarray]:
    parts = map_columns(members.select("n_tokens", "posterior"), partial(_totals, steps), "totals array<double>")
    sums = parts.agg(*[F.sum(F.col("totals")[i]) for i in range(domains + domains**2)]).first()
    values = np.array([v or 0.0 for v in sums])
    return values[:domains], values[domains:].reshape(domains, domains)


def fit_rates(members: DataFrame, targets: np.ndarray) -> list[np.ndarray]:
    """Gradient steps that bring the expected tokens per domain of ``members(n_tokens, posterior)`` to ``targets``.

    The least squares problem is scaled by how the domains overlap, which makes a step
    length of one safe.  A document's rate follows from its probabilities and the steps so
    far, so a step needs one pass that adds up a few numbers, and nothing is kept per
    document.  Ends when the totals stop changing, also where the targets can't be met.
    """
    steps: list[np.ndarray] = []
    before = None
    for _ in range(STEPS):
        totals, overlap = _summed(members, steps, len(targets))
        scale = max(totals.sum(), targets.sum(), 1.0)
        if np.abs(totals - targets).max() <= TOLERANCE * scale or (
            before is not None and np.abs(totals - before).max() <= TOLERANCE * scale
        ):
            break
        before = totals
        steps.append(np.linalg.pinv(overlap + 1e-6 * np.trace(overlap) * np.eye(len(targets))) @ (totals - targets))
    return steps


def mix_documents(
    documents: DataFrame, labels: DataFrame, targets: list[float], vocabulary: str | None = None, key: str = "doc_id"
) -> DataFrame:
    """``(doc_id, n_tokens, posterior, rate)`` for every row of ``documents``.

    ``targets`` holds the wanted share of each domain in the whole number of tokens, which
    stays as it is.  ``rate`` is the expected number of copies.  A null or blank text has no
    tokens and is judged by how common the domains are.  Repeated rows are rated one by one.
    ``key`` names the column that the result has as ``doc_id``; labels always go by doc_id.
    """
    model = read_vocabulary(vocabulary or vocabulary_path("piece_bpe_32k.model"))
    weights = fit_classifier(documents, labels, len(targets), model)
    members = write_stage(
        map_columns(documents.select(F.col(key).alias("doc_id"), "text"), partial(_posteriors, weights, model), "doc_id long, n_tokens long, posterior array<double>"),
        "domain-posteriors",
    )
    total = members.agg(F.sum("n_tokens")).first()[0] or 0
    steps = fit_rates(members, total * np.array(targets) / sum(targets))

    def rate():
        return lambda ids, tokens, posteriors: {
            "doc_id": ids, "n_tokens": tokens, "posterior": posteriors, "rate": rates_after(np.array(posteriors), steps).tolist()
        }

    return map_columns(members, rate, "doc_id long, n_tokens long, posterior array<double>, rate double")


def label_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)`` with the place in ``TARGETS`` of each labelled document's domain."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 0)
    return labels.select("doc_id", domain.alias("domain"))


def copies(rate: Column, key: Column) -> Column:
    """A whole number of copies whose mean over many keys is the rate; equal keys get equal luck."""
    luck = F.pmod(F.xxhash64(F.lit("copies"), key), F.lit(1 << 20)) / float(1 << 20)
    return F.floor(rate + luck)


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain probabilities, mixing rate and number of copies for every row of ``documents``."""
    labels = label_domains(read_table(spark, tables_dir, "labels"))
    mixed = mix_documents(read_table(spark, tables_dir, "documents"), labels, list(TARGETS.values()))
    chances = [F.round(F.col("posterior")[at], 6).alias(f"p_{name}") for at, name in enumerate(TARGETS)]
    return mixed.select("doc_id", "n_tokens", *chances, "rate", copies(F.col("rate"), F.col("doc_id")).alias("copies"))
