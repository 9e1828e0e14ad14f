"""Collocations against counting every phrase, on texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict

from tomelab.functions.common import ARROW_ROWS
from tomelab.llm import collocations

DOCS = "doc_id long, text string, lang string, phrase string"


def every_collocation(rows, least, most):
    times, n = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            times[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, counts in times.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= phrases[p[i:i + k]]}
        scored = []
        for p in phrases.keys() - inner:
            score, cut = min((1000 * phrases[p] * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -phrases[p], " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        found += [(lang, rank, p.decode(), -a, left, right, n[lang], -s) for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(found)


def test_collocations_match_counting_every_phrase(spark, monkeypatch):
    rng = random.Random(4)
    words = ["river", "of", "the", "Stone", "ñandú", "a.b", "%%", "x y", "old", "market"]
    rows = [(i, " ".join(rng.choices(words, [9, 9, 9, 5, 3, 1, 2, 2, 1, 1], k=rng.randint(0, 60))), rng.choice(["en", "en", "de", None]), "x") for i in range(400)]
    rows += [(900, None, "en", "x"), (901, "", "fr", "x"), (902, " \n\t.", None, "x"), (None, "of the old market, of the old market", "en", "x")]
    rows += [(7, "the same old river market again", "de", "x")] * 40 + [(903, "left, right! " * 3000, "en", "x")]
    table = spark.createDataFrame(rows, DOCS)
    want = every_collocation(rows, 20, 50)
    for volume in (10_000_000, 4_000, 300):  # one shard per language, several, and so many that a single occurrence counts
        monkeypatch.setattr(collocations, "SHARD_BYTES", volume)
        assert sorted(map(tuple, collocations.top_collocations(table, 20, 50).collect())) == want
    assert any(r[0] == "und" for r in want) and max(Counter(r[0] for r in want).values()) == 50


def test_a_full_bitmap_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MOST_BITS", 1 << 10)
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{min(rng.randrange(60), rng.randrange(60))}" for _ in range(80)), "en", "x") for i in range(120)]
    got = collocations.top_collocations(spark.createDataFrame(rows, DOCS), 8, 500)
    assert sorted(map(tuple, got.collect())) == every_collocation(rows, 8, 500)


def test_no_documents_have_no_collocations(spark):
    assert collocations.top_collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_tasks_hold_one_shard_at_a_time(spark, monkeypatch):
    rows_at_once, write = {}, collocations.write_stage

    def noted(df, name):
        rows_at_once[name] = int(spark.conf.get(ARROW_ROWS))
        return write(df, name)

    before = int(spark.conf.get(ARROW_ROWS))
    monkeypatch.setattr(collocations, "write_stage", noted)
    collocations.frequent_phrases(spark.createDataFrame([(1, "old river, old river", "en", "x")], DOCS), 2)
    assert rows_at_once["phrase-candidates"] == rows_at_once["frequent-phrases"] == 1
    assert int(spark.conf.get(ARROW_ROWS)) == before
