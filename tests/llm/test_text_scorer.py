"""The text scorer on held-out documents and against a plain solver, on rows made up for these tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from tomelab.llm import text_scorer


def test_hinge_fit_reaches_the_least_loss(monkeypatch):
    monkeypatch.setattr(text_scorer, "PASSES", 2000)
    rng = np.random.default_rng(1)
    documents = [np.unique(rng.integers(0, 12, 5)) for _ in range(60)]
    good = np.array([(3 in d) ^ (rng.random() < 0.15) for d in documents])
    ratios = np.ones(text_scorer.FEATURES)
    fitted = text_scorer.fit_hinge(documents, good, ratios)
    rows = np.zeros((60, 13))
    for row, d in zip(rows, documents):
        row[d], row[12] = 1 / np.sqrt(len(d)), 1
    signs, cost = np.where(good, 1, -1), 60 / (2 * np.where(good, good.sum(), (~good).sum()))

    def loss(w):
        return w @ w / 2 + (cost * np.maximum(0, 1 - signs * (rows @ w))).sum()

    least = loss(np.append(fitted[:12], fitted[-1]))
    slow = np.zeros(13)
    for step in range(1, 60_000):  # subgradient steps on the same loss
        wrong = signs * (rows @ slow) < 1
        slow -= (slow - (cost * signs * wrong) @ rows) / step
    assert least <= loss(slow) + 1e-3 and least >= loss(slow) * 0.98


def test_held_out_labels_are_predicted(spark, sf01):
    documents, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    scored = text_scorer.quality_scores(spark, sf01)
    assert scored.count() == documents.count() and scored.filter("score is null or score < 0 or score > 1").count() == 0
    right = scored.join(labels, "doc_id").filter("held_out").groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*"))
    shares = {r[0]: r[1] for r in right.collect()}
    assert shares[0] >= 0.9 and shares[1] >= 0.97


def test_odd_rows_and_labels(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["river", "stone", "market"], k=30)) + (" ###" if i % 2 else "") for i in range(60)]
    rows = [(i, t, 0.0) for i, t in enumerate(texts)] + [(None, None, 0.0), (70, "", 0.0), (71, "word " * 50_000, 0.0), (1, texts[1], 0.0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(60)] + [(1, False), (None, True), (70, None), (999, True)], "doc_id long, good boolean")
    scorer = text_scorer.train_scorer(table, labels)
    got = [tuple(r) for r in text_scorer.score_documents(table, scorer).collect()]
    assert len(got) == len(rows) and all(0 <= s <= 1 for _, s in got)
    assert all((s >= 0.5) == (i % 2 == 0) for i, s in got if i is not None and i < 60)
    only_good = text_scorer.train_scorer(table, labels.filter("good"))
    unlabelled = text_scorer.train_scorer(table, labels.filter("good is null"))
    assert only_good.score(np.array([3])) > 0.9 and unlabelled.score(np.array([3])) == 0.5
    assert text_scorer.score_documents(table.limit(0), scorer).count() == 0
