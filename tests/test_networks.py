"""Image classifiers: layer gradients, update rules, averaged training, resume and parameter tables."""

import os
from dataclasses import replace

import numpy as np
import pytest
from tomelab.operators import images as I


def _numeric_grad(f, arr, idx, eps=1e-6):
    old = arr[idx]
    arr[idx] = old + eps
    up = f()
    arr[idx] = old - eps
    down = f()
    arr[idx] = old
    return (up - down) / (2 * eps)


def _made_up_rows(spark, n=50, d=12, seed=0):
    # Made-up feature vectors with arbitrary labels: only memorisation can fit them.
    rng = np.random.default_rng(seed)
    rows = [(i, "train", rng.normal(size=d).tolist(), int(rng.integers(0, 10))) for i in range(n)]
    return spark.createDataFrame(rows, "row_id long, split string, x array<double>, y int")


def test_caption_model_gradients_match_finite_differences():
    from tomelab.operators.captioner import CaptionModel

    m = CaptionModel(feature_dim=5, vocab_size=9, seq_len=6, word_dim=4, hidden=3)
    p = m.init_params(4)
    p["W_embed"] = np.random.default_rng(1).normal(size=p["W_embed"].shape)
    # Made-up token rows: START first, a padding position in the middle and at the end.
    tokens = np.array([[1, 4, 0, 7, 2, 0], [1, 3, 5, 8, 6, 2]], dtype=float)
    x = np.hstack([np.random.default_rng(2).normal(size=(2, 5)), tokens])

    def loss():
        return m.loss_and_grads(p, x, None)[0]

    _, grads, _ = m.loss_and_grads(p, x, None)
    for name, g in grads.items():
        for idx in list(np.ndindex(p[name].shape))[:8]:
            assert abs(_numeric_grad(loss, p[name], idx) - g[idx]) < 1e-6, name
    total, _ = m.eval_sums(p, x, None)
    assert abs(total / 2 - loss()) < 1e-12


class CountsRows:
    """Counts the rows of each evaluation batch as its loss, squared, so that the sum tells how they came."""

    def eval_sums(self, p, x, y):
        return float(len(x) ** 2), 0.0

    def penalty(self, p):
        return 0.0
