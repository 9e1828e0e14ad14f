"""Score documents by a linear model on naive Bayes features (NBSVM).

A document is described by which n-grams it holds: single words and pairs, and, so that
junk of unseen words stands out, the same of how words are written.  Each n-gram counts by
the logarithm of how much more common it is in good than in bad training documents.  On
these a linear model with hinge loss is fitted by dual coordinate descent, and its margin is
turned into a probability on training documents set aside.
"""

from __future__ import annotations

import zlib
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.llm.tasks import map_columns, read_table

#: At most this many labelled documents train the model, those with the smallest hashed ids.
TRAINING_DOCUMENTS = 8000
#: Bits of a hashed n-gram; documents of each kind added to an n-gram's count; training documents an n-gram must be in.
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
SMOOTHING = 1.0
LEAST_DOCUMENTS = 3
#: Cost of an error against the size of the weights, and passes over the documents.
COST = 1.0
PASSES = 30
#: Ways to write words that a task remembers at a time.
FORMS_KEPT = 100_000

_FORMS = bytes.maketrans(bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(48, 58)) + bytes(range(128, 256)), b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128)


def _form(word: bytes) -> int:
    """A number for how a word is written: runs of capitals, small letters, digits and each other character, long or short."""
    runs = [word[at:at + 1] for at in range(len(word)) if not at or word[at] != word[at - 1]]
    return zlib.crc32(b"".join(runs) + (b" long" if len(word) > 20 else b""))


class NgramReader:
    """Reads texts as sets of hashed n-grams."""

    def __init__(self) -> None:
        self._forms: dict[bytes, int] = {}

    def ngrams(self, text: bytes | None) -> np.ndarray:
        """The distinct n-grams of a text, in order; none for a null or blank one."""
        words, written = (text or b"").lower().split(), (text or b"").translate(_FORMS).split()
        if not words:
            return np.zeros(0, np.int64)
        forms = self._forms
        if len(forms) > FORMS_KEPT:
            forms.clear()
        for new in set(written).difference(forms):
            forms[new] = _form(new)
        word = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
        form = np.fromiter(map(forms.__getitem__, written), np.int64, len(words))
        again = np.append(0, word[1:] == word[:-1])  # junk often says one word over and over
        form = form * 2 + again
        found = [word, word[:-1] * 31 + word[1:] + 7, form * 5 + 1, (form[:-1] * 31 + form[1:]) * 5 + 2, (form[:-2] * 961 + form[1:-1] * 31 + form[2:]) * 5 + 3]
        mixed = np.concatenate(found).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return np.unique(mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


class Scorer(NamedTuple):
    """Weights per n-gram, with the intercept last, and the slope and offset that turn a margin into log-odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, ngrams: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngrams) + self.offset, -50, 50))))

    def margin(self, ngrams: np.ndarray) -> float:
        return float(self.weights[ngrams].sum() / np.sqrt(max(len(ngrams), 1)) + self.weights[-1])


def log_count_ratios(documents: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per n-gram, how much more common it is in good documents, as a logarithm; 0 for rare ones."""
    counts = np.zeros((2, FEATURES))
    for ngrams, kind in zip(documents, good.astype(int)):
        counts[kind, ngrams] += 1
    shares = (counts + SMOOTHING) / (np.bincount(good.astype(int), minlength=2)[:, None] + 2 * SMOOTHING)
    return np.where(counts.sum(0) >= LEAST_DOCUMENTS, np.log(shares[1] / shares[0]), 0.0)


def fit_hinge(documents: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of the linear model that has the least squared weights and hinge losses, by dual coordinate descent.

    Each step solves one document's dual variable exactly and shifts the weights with it.
    Bad and good documents weigh equally in all.
    """
    signs = np.where(good, 1.0, -1.0)
    most = COST * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    values = [ratios[ngrams] / np.sqrt(max(len(ngrams), 1)) for ngrams in documents]
    norms = np.array([v @ v + 1 for v in values])
    weights, duals, rng = np.zeros(FEATURES + 1), np.zeros(len(good)), np.random.default_rng(0)
    for _ in range(PASSES):
        moved = 0.0
        for at in rng.permutation(len(good)):
            ngrams, value = documents[at], values[at]
            slack = signs[at] * (weights[ngrams] @ value + weights[-1]) - 1
            dual = min(max(duals[at] - slack / norms[at], 0.0), most[at])
            step = (dual - duals[at]) * signs[at]
            if step:
                weights[ngrams] += step * value
                weights[-1] += step
                moved = max(moved, abs(step))
                duals[at] = dual
        if moved < 1e-4:
            break
    return np.append(weights[:-1] * ratios, weights[-1])


def fit_scorer(documents: list[np.ndarray], good: np.ndarray) -> Scorer:
    """Fit on four documents of five, then fit the log-odds of the margin on the fifth.

    With documents of one kind only, every score is that kind's share; without any, one half.
    """
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        return Scorer(np.zeros(FEATURES + 1), 1.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1))))
    aside = np.zeros(len(good), bool)
    for kind in (good, ~good):
        aside[np.flatnonzero(kind)[4::5]] = True
    used = [d for d, out in zip(documents, aside) if not out]
    scorer = Scorer(fit_hinge(used, good[~aside], log_count_ratios(used, good[~aside])), 1.0, 0.0)
    margins, kinds = np.array([scorer.margin(d) for d, out in zip(documents, aside) if out]), good[aside]
    return scorer._replace(**_log_odds(margins, kinds))


def _log_odds(margins: np.ndarray, good: np.ndarray) -> dict[str, float]:
    """Slope and offset of a logistic regression on the margin alone, with smoothed targets."""
    slope, offset = 1.0, 0.0
    if good.all() or not good.any():
        return {"slope": slope, "offset": offset}
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    design = np.stack([margins, np.ones(len(margins))], 1)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ [slope, offset], -50, 50)))
        curve = (design.T * (chance * (1 - chance))) @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (target - chance) - 1e-3 * np.array([slope - 1, offset]))
        slope, offset = slope + step[0], offset + step[1]
        if np.abs(step).max() < 1e-8:
            break
    return {"slope": float(slope), "offset": float(offset)}


def _described():
    reader = NgramReader()
    return lambda texts, good: {"ngrams": [reader.ngrams(t).astype("<i4").tobytes() for t in texts], "good": good}


def train_scorer(documents: DataFrame, labels: DataFrame) -> Scorer:
    """Train on the rows of ``documents(doc_id, text)`` that ``labels(doc_id, good)`` marks true or false.

    Only ``TRAINING_DOCUMENTS`` labelled ids are used, each once.  Labels without a document
    and null labels don't count.
    """
    chosen = labels.filter("good is not null and doc_id is not null").groupBy(F.col("doc_id").alias("labelled")).agg(F.min("good").alias("good"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "labelled").limit(TRAINING_DOCUMENTS)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
    once = texts.groupBy("doc_id").agg(F.min(F.struct("text", "good")).alias("row")).select("row.text", "row.good")
    rows = sorted(map(tuple, map_columns(once, _described, "ngrams binary, good boolean").collect()))
    return fit_scorer([np.frombuffer(ngrams, "<i4") for ngrams, _ in rows], np.array([good for _, good in rows], bool))


def _scores(scorer: Scorer):
    reader = NgramReader()
    return lambda ids, texts: {"doc_id": ids, "score": [scorer.score(reader.ngrams(t)) for t in texts]}


def score_documents(documents: DataFrame, scorer: Scorer) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents``: the chance, from 0 to 1, that its text is good.

    A null or blank text has no n-grams and gets the intercept's score.  Repeated rows are
    scored one by one; other columns are neither read nor returned.
    """
    return map_columns(documents.select("doc_id", "text"), partial(_scores, scorer), "doc_id long, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``; a third of the ids, by hash, never trains the model."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scorer = train_scorer(documents, labels.filter(~held_out).select("doc_id", (F.col("quality") == 1).alias("good")))
    return score_documents(documents, scorer).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
