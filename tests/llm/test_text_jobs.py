"""Text jobs against brute force, exact round trips and held-out rows, on small rows made up for these tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tomelab.llm import fertility, host_paths, line_templates, mixing, packing, preferences, secret_scan, sharding, simhash, topk
from tomelab.llm.components import connected_components
from tomelab.llm.tokens import vocabulary_path

DOCS = "doc_id long, text string, lang string, source string"
WORDS = "river stone window garden letter summer travel market silver people morning answer picture number winter".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(60, 400)) for _ in range(60)]
    texts += [texts[0], texts[0] + " end", None, "", "   \n\t", "one", prose(rng, 9000), "zu " * 80, texts[3] + "\n" + texts[4]]
    return spark.createDataFrame([(i, t, "en" if i % 5 else None, "a") for i, t in enumerate(texts)], DOCS)


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_words_match_counting_windows():
    rng = random.Random(2)
    for n in (0, 2, 3, 4, 30, 300):
        words = [rng.choice([b"a", b"b", b"c", b"d", b"e"]) for _ in range(n)]
        windows = [tuple(words[i:i + 3]) for i in range(n - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert fertility.repeated_words(words) == len(inside)


def test_quality_rules_keep_prose_and_reject_repetition(spark, docs):
    got = {r.doc_id: r for r in fertility.judge_quality(docs).collect()}
    assert len(got) == docs.count()
    assert all(got[i].kept for i in range(60))
    assert not any(got[i].kept for i in (62, 63, 64, 65, 67))
    assert fertility.judge_quality(empty(spark)).count() == 0


def test_quality_rules_tell_labelled_documents_apart(spark, sf01):
    judged = fertility.judge_quality(spark.read.parquet(f"{sf01}/documents.parquet")).filter("not base_failed")
    kept = judged.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    shares = dict(kept.collect())
    assert shares[0] <= 0.3 and shares[1] >= 0.97


def test_fingerprints_and_components_match_brute_force(spark, docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    for r in docs.collect():
        words = (r.text or "").lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert rows[r.doc_id].fp % (1 << 64) == want
    component = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if bin((rows[a].fp ^ rows[b].fp) % (1 << 64)).count("1") <= 2:
                    component[a] = component[b] = min(component[a], component[b])
        if all(rows[i].component_id == component[i] for i in rows):
            break
    assert {i: r.component_id for i, r in rows.items()} == component
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_crowded_buckets_link_every_near_pair(spark):
    rng = random.Random(3)
    prints = {0}
    while len(prints) < 300:  # a cluster that shares whole groups of bits
        prints.add(rng.choice(sorted(prints)) ^ (1 << rng.randrange(24)) ^ (1 << rng.randrange(24)))
    rows = list(enumerate(sorted(prints)))
    links = simhash.link_fingerprints(spark.createDataFrame(rows, "node long, fp long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert set(found.values()) == {0} and len(found) == len(rows)


def test_limits_cover_the_distance_at_least_cost():
    costs = np.array([[0, 9, 50, 90], [0, 1, 2, 3], [0, 8, 60, 99.0]])
    assert simhash.allocate_limits(costs, 2) == [-1, 2, -1]


def test_packing_round_trip(spark, docs):
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    rows = packing.pack_documents(docs, capacity=512).collect()
    for r in docs.collect():
        own = sorted((p for p in rows if p.doc_id == r.doc_id), key=lambda p: p.piece)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert all(p.length == 512 for p in own[:-1]) and all(p.ids_crc32 == zlib.crc32(p.ids) for p in own)
    for sequence in {p.sequence_id for p in rows}:
        at = 0
        for p in sorted((p for p in rows if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 512
    assert packing.pack_documents(empty(spark)).count() == 0


def test_local_search_empties_sequences():
    lengths = np.random.default_rng(1).integers(1000, 2000, 1000)
    before, after = packing.best_fit(lengths, 4096), packing.pack_lengths(lengths)
    assert after.max() < before.max() and np.bincount(after, weights=lengths).max() <= 4096


def test_shards_grow_only_into_the_new_one(spark):
    rows = sharding.shard_documents(spark.range(5000).withColumnRenamed("id", "doc_id"), 100)
    slots = sharding.number_slots(rows, "shard", "doc_id").collect()
    assert all(r.grown_shard in (r.shard, 100) for r in slots) and 10 < sum(r.grown_shard == 100 for r in slots) < 100
    for shard in range(100):
        own = sorted(r.slot for r in slots if r.shard == shard)
        assert own == list(range(len(own))) and 20 < len(own) < 90


def test_search_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (300, 5)).astype(float)
    vectors[100:140] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, values array<double>")
    got = topk.highest_products(table.filter("id % 20 = 0"), table, 7).collect()
    for query in range(0, 300, 20):
        scores = vectors @ vectors[query]
        want = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:7]
        assert [r.id for r in sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)] == want


def test_preferences_share_the_prompt(spark):
    said = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", None)]  # made-up chat turns
    rows = [(1, side, *t) for side in ("chosen", "rejected") for t in said]
    rows += [(1, "chosen", 3, "assistant", "Good"), (1, "rejected", 3, "assistant", "Bad one"), (2, "chosen", 0, "user", "Alone")]
    got = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()}
    assert got[1].prompt.count("<|end|>") == 3 and "Hello" in got[1].prompt
    (span,) = got[1].rejected_learned
    assert got[1].rejected[span.start:span.end] == "Bad one<|end|>\n"
    assert (got[2].prompt, got[2].rejected) == ("", "") and "Alone" in got[2].chosen


def test_recurring_templates_stay_in_the_first_document(spark):
    line = "Visit our shop at market square number {} for silver letters and stones today"
    texts = [f"own words here {i} times\n{line.format(i)}\nlast {WORDS[i]}" for i in range(5)]
    texts += ["a fine\n" + line.format("twelve"), None, ""]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, lines string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(rows).collect()}
    assert got[0] == texts[0] and got[5] == "a fine" and got[6] is None and got[7] == ""
    assert all("Visit" not in got[i] and WORDS[i] in got[i] for i in range(1, 5))


def test_templates_that_share_a_leaf_are_told_apart(spark):
    rng = random.Random(8)
    kinds = [[f"{w}{kind}" for w in rng.choices(WORDS, k=21)] for kind in "abc"]
    texts = [" ".join(["we", "now", "offer", "you", *kind[:9], name, *kind[10:]]) for kind in kinds for name in ("Anna", "Otto")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(rows).collect()}
    assert got == {i: "" if i % 2 else t for i, t in enumerate(texts)}


def test_many_templates_in_a_leaf_are_told_apart_like_few(spark):
    rng = random.Random(9)
    kinds = [[f"{w}{kind}" for w in rng.choices(WORDS, k=12)] for kind in "abcdefghijklmnopqrstuvwxy"]
    texts = [" ".join(["we", "now", "offer", "you", *kind[:6], name, *kind[6:]]) for kind in kinds for name in ("Anna", "Otto")]
    for some in (texts[:8], texts):
        rows = spark.createDataFrame(list(enumerate(some)), "doc_id long, text string")
        got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(rows).collect()}
        assert got == {i: "" if i % 2 else t for i, t in enumerate(some)}


def test_copies_and_shared_passages_go_whole(spark):
    copied = "Dear all\n\nthe river market opens again in the summer morning\nBest wishes\nAnna"
    listed = "milk\nbread\nsalt\nold cheese\nred wine"
    texts = [copied, copied, f"first own words\n{listed}\nBest wishes", f"{listed}\nother own words\nBest wishes\nOtto"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1, copied), (None, copied), (None, "Anna\nsaid so"), (1, "Anna\nwas here")]
    got = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"), "dropped").collect()
    left = sorted((-1 if r.doc_id is None else r.doc_id, r.text.strip(), r.dropped) for r in got)
    assert left == [
        (-1, "", 4), (-1, "Anna\nsaid so", 0), (0, copied, 0), (1, "", 4), (1, "", 4), (1, "Anna\nwas here", 0),
        (2, texts[2], 0), (3, "other own words\nBest wishes\nOtto", 5),
    ]


def test_viterbi_equals_stepwise_decoding():
    rng = np.random.default_rng(5)
    for n in (1, 2, 7, 90, 500):
        scores, links = rng.normal(size=(n, 3)), rng.normal(size=(3, 3))
        links[0, 2] = -1e4
        starts = np.unique(np.append(0, rng.integers(0, n, n // 9)))
        want = []
        for begin, end in zip(starts, [*starts[1:], n]):
            best, back = scores[begin] + [0, 0, -1e4], []
            for at in range(begin + 1, end):
                ways = best[:, None] + links
                back.append(ways.argmax(0))
                best = ways.max(0) + scores[at]
            path = [int(best.argmax())]
            for step in reversed(back):
                path.append(int(step[path[-1]]))
            want += path[::-1]
        assert secret_scan.viterbi(scores, links, starts).tolist() == want


def test_field_finds_held_out_secrets(spark):
    rng = random.Random(6)  # all credentials here are made up

    def secret():
        return "".join(rng.choice("0123456789abcdef") for _ in range(18))

    texts = [f"{prose(rng, 20)} password={secret()} {prose(rng, 20)} 12 {prose(rng, 5)} 1999" for _ in range(150)]
    model = secret_scan.train_field(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    held_out = [f"{prose(rng, 10)} passphrase={secret()} {prose(rng, 10)} 2004" for _ in range(40)]
    rows = secret_scan.find_secrets(spark.createDataFrame([*enumerate(held_out), (98, None), (99, "")], "doc_id long, text string"), model).collect()
    hits = sum(len(r.spans) == 1 and held_out[r.doc_id][r.spans[0].start - 11:r.spans[0].start] == "passphrase=" for r in rows if r.doc_id < 98)
    assert hits >= 36 and not any(r.spans for r in rows if r.doc_id >= 98)


def test_field_learns_from_rare_secrets(spark, monkeypatch):
    rng = random.Random(10)  # all credentials here are made up

    def text(name):
        return f"{prose(rng, 20)} {name}={''.join(rng.choices('0123456789abcdef', k=18))} {prose(rng, 20)} 1999"

    monkeypatch.setattr(secret_scan, "TRAINING_DOCUMENTS", 30)
    texts = [text("password") if i % 200 == 0 else f"{prose(rng, 40)} 12" for i in range(6000)]
    model = secret_scan.train_field(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert sum(map(bool, secret_scan.Tagger(model).spans([text("passphrase") for _ in range(40)]))) >= 36


def test_pages_are_read_at_their_hosts_path(spark):
    page = '<nav>Menu</nav><div class="wrap"><div class="post-{i} main"><h2>Title &amp; {i}</h2><p>Some <b>text</b> here<br>now<p>More text {i}</div><div class="comments"><p>A long remark by a reader, longer than all</div></div><footer>End'
    rows = [(i, "http://www.a.example/x", page.format(i=i)) for i in range(4)] + [(8, None, None), (9, "http://b.example", "plain")]
    got = {r.page_id: r.text for r in host_paths.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[2] == "Title & 2 Some text here now More text 2" and got[8] == "" and got[9] == "plain"


def test_rates_meet_the_targets(spark):
    rng = np.random.default_rng(7)
    p = rng.dirichlet([2, 1, 1], 500)
    members = spark.createDataFrame([(int(n), row.tolist()) for n, row in zip(rng.integers(1, 900, 500), p)], "n_tokens long, posterior array<double>")
    tokens = np.array([r.n_tokens for r in members.collect()])
    targets = tokens.sum() * np.array([0.6, 0.3, 0.1])
    rates = mixing.rates_after(p, mixing.fit_rates(members, targets))
    assert (rates >= 0).all() and np.abs((tokens * rates) @ p - targets).max() < 0.001 * tokens.sum()


def test_stages_take_repeated_and_null_ids(spark, tmp_path):
    rng = random.Random(9)
    texts = [prose(rng, 200) for _ in range(40)]
    rows = [(i if i < 30 else None, t, "en", "a") for i, t in enumerate(texts)] + [(3, texts[3], "en", "a")] * 4 + [(4, prose(rng, 200), "en", "a")]
    table = spark.createDataFrame(rows, DOCS).withColumn("n_chars", F.length("text").cast("long"))

    spark.range(30).selectExpr("id as doc_id", "1 as quality", "0 as toxic").write.parquet(f"{tmp_path}/labels.parquet")

    def counted(stage):
        return Counter((r.doc_id, r.text) for r in stage(spark, table, str(tmp_path)).collect())

    every = Counter((r[0], r[1]) for r in rows)
    assert counted(corpus_pipeline.keep_good_documents) == every
    assert counted(corpus_pipeline.drop_boilerplate_lines) == every
    assert counted(corpus_pipeline.drop_near_duplicates) == Counter(set(every))
    mixed = counted(corpus_pipeline.mix_domains)
    assert mixed[3, texts[3]] in (0, 5, 10) and 30 <= sum(mixed.values()) <= 60 and any(i is None for i, _ in mixed)
    packed = Counter(r.doc_id for r in corpus_pipeline.pack_sequences(spark, table, str(tmp_path)).collect())
    assert packed == Counter(r[0] for r in rows)


def main_text(source):
    page = host_paths.parse_page(source)
    return host_paths.text_at(page, {host_paths.best_container(page)[0]})


def test_pages_keep_all_of_their_main_text():
    body = "<p>" + "long text " * 40 + "</p>"
    text = ("long text " * 40).strip()
    menu = '<div class="menu">Home</div>'
    assert main_text(f"<div class=post><h1>Title</h1><p>Intro</p><div class=text>{body}</div></div>") == f"Title Intro {text}"
    assert main_text(f"<div class=post>{menu}<div><h1>Title</h1></div><div class=text>{body}</div></div>") == f"Title {text}"
    assert main_text(f"<form id=f>{menu}<div><h1>Title</h1>{body}</div><form>Name <input></form></form>") == f"Title {text}"
    assert main_text(f'<div class="has-sidebar"><h1>Title</h1>{body}<div class="sidebar">Other news</div></div>') == f"Title {text}"
    assert main_text(f"<div><div>Site</div><article><header><h1>Title</h1></header>{body}</article></div>") == f"Title {text}"
    assert main_text(f"<header><h1>Site</h1></header><div>{body}</div><div class=comments>{body}{body}</div>") == text
    assert main_text("<b>odd" + "<div>" * 3000 + "deep") == "odd deep" and main_text("") == ""


def test_common_short_lines_stay(spark):
    code = "for {0} in {0}s:\n{{\nread {0}\n}}\n\nif {0}\n{{\nstop {0}\n}}\nend"
    texts = [code.format(f"{w}{k}") for w in WORDS for k in "ab"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_templates.drop_recurring_lines(rows).collect()} == dict(enumerate(texts))


def test_null_and_repeated_ids(spark):
    rng = np.random.default_rng(11)
    vectors = [(i % 50, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(100)]
    table = spark.createDataFrame(vectors, "id long, values array<double>")
    few = topk.highest_products(table, table, 5).collect()
    assert len(few) == 250 and len({(r.query_id, r.rank) for r in few}) == 250
    texts = ["stone river summer market", "Stone river summer market", "letters", None]
    rows = [(None, texts[0]), (7, texts[1]), (9, texts[2]), (None, texts[3]), (None, None)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, (r.component_id for r in got))) == ["7", "7", "9", "None", "None"]
    turns = spark.createDataFrame([(None, "chosen", 0, "user", "Hi"), (1, "chosen", 0, "user", "Hi")], "pair_id long, side string, turn long, role string, text string")  # made-up chat turns
    assert [r.pair_id for r in preferences.format_preferences(turns).collect()] == [1]
    assert preferences.format_preferences(turns.limit(0)).count() == 0
    same = spark.createDataFrame([(None, "a", 1)] * 30, "doc_id long, text string, block int")
    slots = sharding.number_slots(sharding.shard_documents(same, 4), "shard", "doc_id").collect()
    assert sorted(r.slot for r in slots) == list(range(30))


def test_tokens_equal_the_tokenizers(docs):
    from tomelab.llm.tokens import read_vocabulary, word_end_tokens

    path = vocabulary_path("word_bpe_49k.json")
    tokenizer, words = Tokenizer.from_file(path), word_end_tokens(read_vocabulary(path))
    texts = ["İ. İ, İstanbul!", "é, É. é, don't. we'LL, it's! 3, a3. %% a.b. ΑΣ. ß! ×. a×, ÀB,", "Å. K. ŉ. ?! end.\nNew,\tline; a . b ., c", "x\u00a0y. e\u0301. q\u0307,"]
    for text, ids in zip(texts, words.texts([t.encode() for t in texts])):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
