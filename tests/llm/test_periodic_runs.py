"""Runs of repeated words against a search of every period, on texts made up for these tests."""

import random

import numpy as np

from tomelab.llm import periodic_runs


def every_run(words):
    """Start, length and period of the longest stretches of every period that no smaller period explains."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)]
        for start in (i for i, s in enumerate(same) if s and (i == 0 or not same[i - 1])):
            end = next((i for i in range(start, len(same)) if not same[i]), len(same)) + period
            part = words[start:end]
            smaller = any(part[q:] == part[:-q] for q in range(1, period))
            if len(part) >= max(6, 4 * period) and not smaller:
                found.add((start, len(part), period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = random.Random(1)
    for _ in range(1500):
        words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 50))]
        if len(words) > 10 and rng.random() < 0.6:
            start, period = rng.randrange(len(words)), rng.randint(1, 6)
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        yield words + [b"%d" % rng.randrange(8) for _ in range(rng.choice([0, 15]))]


def test_runs_match_a_search_of_every_period():
    for words in made_up_texts():
        assert [tuple(r) for r in periodic_runs.runs_of_words(words).tolist()] == every_run(words)


def test_common_prefixes_match_comparison():
    rng = np.random.default_rng(2)
    symbols = rng.integers(1, 3, 80)
    common = periodic_runs.CommonPrefixes(symbols)
    a, b = np.nonzero(~np.eye(81, dtype=bool))
    text = symbols.tolist()
    want = [next((k for k in range(80) if text[i + k:i + k + 1] != text[j + k:j + k + 1] or max(i, j) + k >= 80), 80) for i, j in zip(a, b)]
    assert common(a, b).tolist() == want


def test_collapsed_texts(spark):
    long = [str(i) for i in range(30_000)]
    texts = ["so so so so so so what", "a b a b\na\tb a b a, b", None, "", " \n", "one", " ".join([*long, *["x", "y", "z"] * 5000]), "no no no no no"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, texts[0], "x")]
    got = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    found = {r.doc_id: (r.text, [tuple(x) for x in r.runs]) for r in got}
    assert len(got) == len(rows) and found[0] == found[None] == ("so what", [(0, 6, 1)])
    assert found[1] == ("a b a, b", [(0, 8, 2)])
    assert found[2] == found[3] == found[4] == ("", []) and found[5] == ("one", []) and found[7] == (texts[7], [])
    assert found[6] == (" ".join([*long, "x", "y", "z"]), [(30_000, 15_000, 3)])
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
