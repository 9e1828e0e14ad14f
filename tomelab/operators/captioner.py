"""An image-conditioned recurrent caption model, trained with the averaged-epoch loop.

The image feature vector is projected to the first hidden state; each input token
is looked up in a word-vector table and fed to a tanh cell
``h_t = tanh(x_t Wx + h_{t-1} Wh + b)``; hidden states are scored over the vocabulary.
Training uses teacher forcing: inputs are a caption's tokens without the last,
targets the tokens without the first, and the loss is the cross-entropy summed over
targets that are not padding, divided by the number of captions.

Rows reach the model as one vector ``x = [image features..., token ids...]`` so the
generic loop in ``operators.training`` can shuffle, batch and average it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NULL, START, END = 0, 1, 2


@dataclass(frozen=True)
class CaptionModel:
    feature_dim: int
    vocab_size: int
    seq_len: int = 17
    word_dim: int = 128
    hidden: int = 128

    def split(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, : self.feature_dim], x[:, self.feature_dim :].astype(np.int64)

    def init_params(self, seed: int = 0) -> dict[str, np.ndarray]:
        rng = np.random.default_rng(seed)
        d, v, w, h = self.feature_dim, self.vocab_size, self.word_dim, self.hidden
        return {
            "W_proj": rng.normal(0, 1 / np.sqrt(d), (d, h)), "b_proj": np.zeros(h),
            "W_embed": rng.normal(0, 0.01, (v, w)),
            "Wx": rng.normal(0, 1 / np.sqrt(w), (w, h)), "Wh": rng.normal(0, 1 / np.sqrt(h), (h, h)), "b": np.zeros(h),
            "W_vocab": rng.normal(0, 1 / np.sqrt(h), (h, v)), "b_vocab": np.zeros(v),
        }

    def penalty(self, p: dict) -> float:
        return 0.0

    # ------------------------------------------------------------ forward and backward

    def _forward(self, p: dict, feats: np.ndarray, tokens: np.ndarray):
        inp, tgt = tokens[:, :-1], tokens[:, 1:]
        h0 = feats @ p["W_proj"] + p["b_proj"]
        x = p["W_embed"][inp]  # N, T, W
        n, t = inp.shape
        hs = np.empty((n, t, self.hidden))
        h = h0
        for i in range(t):
            h = np.tanh(x[:, i] @ p["Wx"] + h @ p["Wh"] + p["b"])
            hs[:, i] = h
        mask = tgt != NULL
        scores = hs[mask] @ p["W_vocab"] + p["b_vocab"]  # one row per target that isn't padding
        return scores, (inp, tgt[mask], mask, h0, x, hs)

    @staticmethod
    def _cross_entropy(scores: np.ndarray, tgt: np.ndarray) -> tuple[float, np.ndarray]:
        """Summed loss and the probabilities of every word."""
        shifted = scores - scores.max(axis=1, keepdims=True)
        picked = shifted[np.arange(len(tgt)), tgt]
        probs = np.exp(shifted, out=shifted)
        total = probs.sum(axis=1, keepdims=True)
        return float(np.log(total).sum() - picked.sum()), np.divide(probs, total, out=probs)

    def loss_and_grads(self, p: dict, x: np.ndarray, y: np.ndarray, rng=None):
        feats, tokens = self.split(x)
        n = len(x)
        scores, (inp, tgt, mask, h0, xe, hs) = self._forward(p, feats, tokens)
        total, dscores = self._cross_entropy(scores, tgt)
        dscores[np.arange(len(tgt)), tgt] -= 1.0
        dscores /= n
        g = {"W_vocab": hs[mask].T @ dscores, "b_vocab": dscores.sum(axis=0)}
        dhs = np.zeros_like(hs)
        dhs[mask] = dscores @ p["W_vocab"].T
        g["Wx"], g["Wh"], g["b"] = np.zeros_like(p["Wx"]), np.zeros_like(p["Wh"]), np.zeros_like(p["b"])
        dxe = np.zeros_like(xe)
        dh_next = np.zeros_like(h0)
        for i in range(inp.shape[1] - 1, -1, -1):
            h_prev = hs[:, i - 1] if i > 0 else h0
            da = (dhs[:, i] + dh_next) * (1.0 - hs[:, i] ** 2)
            g["Wx"] += xe[:, i].T @ da
            g["Wh"] += h_prev.T @ da
            g["b"] += da.sum(axis=0)
            dxe[:, i] = da @ p["Wx"].T
            dh_next = da @ p["Wh"].T
        g["W_proj"], g["b_proj"] = feats.T @ dh_next, dh_next.sum(axis=0)
        g["W_embed"] = np.zeros_like(p["W_embed"])
        np.add.at(g["W_embed"], inp.ravel(), dxe.reshape(-1, self.word_dim))
        return total / n, g, None

    def eval_sums(self, p: dict, x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
        """Summed per-caption loss and the number of correctly predicted (unmasked) next tokens."""
        feats, tokens = self.split(x)
        scores, (_, tgt, *_) = self._forward(p, feats, tokens)
        return self._cross_entropy(scores, tgt)[0], float((scores.argmax(axis=1) == tgt).sum())

    def generate(self, p: dict, feats: np.ndarray, max_length: int = 30) -> np.ndarray:
        """Greedy decoding from START for ``max_length`` steps (trimming after END is left to decoding)."""
        h = feats @ p["W_proj"] + p["b_proj"]
        word = np.full(len(feats), START)
        out = np.empty((len(feats), max_length), dtype=np.int64)
        for i in range(max_length):
            h = np.tanh(p["W_embed"][word] @ p["Wx"] + h @ p["Wh"] + p["b"])
            word = (h @ p["W_vocab"] + p["b_vocab"]).argmax(axis=1)
            out[:, i] = word
        return out

