"""Caption jobs against DuckDB and NumPy."""

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from tomelab.operators import captioner as C
from tomelab.operators import sequences as S
from tomelab.plans import captions as plans
from tomelab.sources.tables import load


def test_decode_matches_sql(spark, sf01):
    assert_same(plans.decode_captions_job(spark, sf01), duck(sf01), plans.DECODE_CAPTIONS_SQL, ["caption_id"])


def test_decode_rules_on_made_up_tokens(spark):
    # Made-up vocabulary and captions: NULL in the middle, no END, an unknown id.
    vocab = spark.createDataFrame([(0, "<NULL>"), (1, "<START>"), (2, "<END>"), (3, "<UNK>"), (4, "a"), (5, "cat")], "token_id int, word string")
    caps = spark.createDataFrame([(1, [1, 4, 0, 5, 2, 4, 0]), (2, [1, 5, 4]), (3, [1, 99, 2])], "caption_id long, tokens array<int>")
    got = {r.caption_id: r.text for r in S.decode_captions(caps, vocab).collect()}
    assert got == {1: "<START> a cat <END>", 2: "<START> cat a", 3: "<START> <UNK> <END>"}


def test_pairs_and_rnn_states(spark, sf01):
    caps = load(spark, sf01, "captions")
    rows = {r.caption_id: r for r in plans.next_token_pairs_job(spark, sf01).collect()}
    for r in caps.collect():
        p = rows[r.caption_id]
        assert list(p.input) == list(r.tokens[:-1]) and list(p.target) == list(r.tokens[1:])
        assert list(p.mask) == [t != 0 for t in r.tokens[1:]]
    w = S.rnn_weights(1000)
    enc = {r.caption_id: np.array(r.hidden) for r in plans.encode_sequences_job(spark, sf01).collect()}
    for r in caps.limit(5).collect():
        h = np.zeros(16)
        for t, tok in enumerate(r.tokens):
            h = np.tanh(w["embed"][tok] @ w["wx"] + h @ w["wh"])
            assert np.allclose(enc[r.caption_id][t], h)


def test_sequence_loss_matches_numpy(spark, sf01):
    caps = duck(sf01).execute("SELECT split, tokens FROM captions").fetchall()
    counts = {}
    for split, toks in caps:
        if split == "train":
            for a, b in zip(toks[:-1], toks[1:]):
                if b != 0:
                    counts[(a, b)] = counts.get((a, b), 0) + 1
    prev = {}
    for (a, _), n in counts.items():
        prev[a] = prev.get(a, 0) + n
    got = {r.split: r for r in plans.sequence_loss_job(spark, sf01).collect()}
    for split in got:
        seqs = [t for s, t in caps if s == split]
        total = sum(-np.log((counts.get((a, b), 0) + 1) / (prev.get(a, 0) + 1000)) for t in seqs for a, b in zip(t[:-1], t[1:]) if b != 0)
        assert abs(got[split].loss - total / len(seqs)) < 1e-9


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_caption_token_baseline_matches_sql(spark, which, request):
    d = request.getfixturevalue(which)
    assert_same(plans.caption_token_baseline_job(spark, d), duck(d), plans.CAPTION_TOKEN_BASELINE_SQL, ["split"])


def test_padding_is_not_scored():
    model = C.CaptionModel(feature_dim=2, vocab_size=7, seq_len=6, word_dim=3, hidden=4)
    tokens = np.array([[1, 3, 2, 0, 0, 0], [1, 4, 5, 6, 2, 0]])
    scores, _ = model._forward(model.init_params(), np.ones((2, 2)), tokens)
    assert scores.shape == (6, 7)
