"""Streaming jobs equal their batch versions across file splits, late files and restarts."""

import os

import numpy as np
import pyarrow.parquet as pq

from tests.oracle import assert_same, duck
from tomelab.operators import sentiment
from tomelab.sources.tables import load
from tomelab.streaming import sentiment as stream_sentiment


def _split_files(src, folder, prefix, parts, seed, repeat_fraction=0.05):
    """Write the rows of ``src`` as ``parts`` shuffled files, re-sending some rows in later files."""
    table = pq.read_table(src)
    rng = np.random.default_rng(seed)
    order = rng.permutation(table.num_rows)
    chunks = np.array_split(order, parts)
    names = []
    for i, chunk in enumerate(chunks):
        idx = chunk
        if i > 0:
            again = rng.choice(order, size=max(1, int(repeat_fraction * len(chunk))), replace=False)
            idx = np.concatenate([chunk, again])
        name = os.path.join(folder, f"{prefix}_{i:02d}.parquet")
        pq.write_table(table.take(idx), name)
        names.append(name)
    return names


def test_book_sentiment_stream_equals_batch(spark, sf01, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    staged = tmp_path / "staged"
    staged.mkdir()
    names = _split_files(os.path.join(sf01, "reviews.parquet"), str(staged), "reviews", 4, seed=5)
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    lex = load(spark, sf01, "lexicon")
    for n in names[:2]:
        os.rename(n, src / os.path.basename(n))
    stream_sentiment.run_book_sentiment_stream(spark, str(src), lex, result, ckpt, max_files=1)
    for n in names[2:]:
        os.rename(n, src / os.path.basename(n))
    got = stream_sentiment.run_book_sentiment_stream(spark, str(src), lex, result, ckpt, max_files=1)
    cols = stream_sentiment.RESULT_COLUMNS
    assert_same(got, duck(sf01), sentiment.BOOK_SENTIMENT_STATS_SQL, ["book_id"], cols)
