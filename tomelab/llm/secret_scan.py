"""Find secrets in text: fixed patterns, and a linear-chain conditional random field for what they miss.

The field tags tokens as the beginning of a secret, its inside, or neither.  It sees each
token's shape, the tokens around it and how the whole text is written, and learns from
tokens that the patterns cover in a bounded number of documents, found in the whole table.  The most likely tags
of whole texts are found by Viterbi decoding.
"""

from __future__ import annotations

import math
import pickle
import re
from collections import Counter
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.llm.tasks import map_columns, read_table
from tomelab.llm.tokens import WORDS_KEPT, kept_in_worker

#: The fixed patterns, by kind, with the least length of the group that decides whether a match counts.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
#: The same for runs that can only match as a whole, which reads long texts faster.
_LONG_HEX = re.compile(r"[0-9a-f]{24,}")

#: What Spark looks for to find texts with a match; it may also find a few more.
_LIKELY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""

#: At most this many texts with a pattern's match, and as many of all texts, train the field: those with the smallest hashes.
TRAINING_DOCUMENTS = 2000
#: Tokens of a training sequence, and gradient steps.
WINDOW = 24
STEPS = 120

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
#: A secret never continues after a token outside of one.
_FORBIDDEN = -1e4
#: Places, seen from a token, whose tokens count: itself, two before and one behind.
PLACES = (0, -1, -2, 1)

_TOKEN = re.compile(r"[\w+/-]+|[^\w\s]")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of every match of the fixed patterns, by start, then in the order of the kinds."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        for m in (_LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(m[group]) >= least:
                found.append((m.start(), order, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def token_features(token: str, cues: frozenset[str]) -> tuple[str, ...]:
    """What the field sees of a token: its length, its mix of characters, how varied they are, and known cue words."""
    if len(token) == 1 and not token.isalnum():
        return ("mark", f"mark {token}" if token in "=:\"'.,@" else "other mark")
    letters, digits = sum(c.isalpha() for c in token), sum(c.isdigit() for c in token)
    mix = ("a" if letters else "") + ("9" if digits else "")
    case = "upper" if token.isupper() else "lower" if token.islower() else "title" if token[1:].islower() else "mixed"
    found = [f"mix {mix}", f"mix {mix} {case} {min(len(token) // 4, 8)}"]
    if digits and letters:
        turns = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))
        varied = -sum(n / len(token) * math.log2(n / len(token)) for n in Counter(token).values())
        found += [f"turns {min(turns, 6)}", f"varied {int(varied)}"]
    if token.lower() in cues:
        found.append(f"cue {token.lower()}")
    return tuple(found)


class TokenClasses:
    """Numbers the distinct sets of features that tokens have, and remembers each word's tokens as such numbers."""

    def __init__(self, cues: frozenset[str]):
        self.cues, self.features = cues, [()]  # class 0 stands before and behind a text
        self._numbers: dict[tuple[str, ...], int] = {(): 0}
        self._words: dict[str, bytes] = {}

    def of_token(self, token: str) -> int:
        features = token_features(token, self.cues)
        if features not in self._numbers:
            self._numbers[features] = len(self.features)
            self.features.append(features)
        return self._numbers[features]

    def of_text(self, text: str) -> np.ndarray:
        words, known = text.split(), self._words
        if len(known) > WORDS_KEPT // 2:
            known.clear()
        for word in set(words).difference(known):
            known[word] = np.array([self.of_token(t) for t in _TOKEN.findall(word)], "<i4").tobytes()
        return np.frombuffer(b"".join(map(known.__getitem__, words)), "<i4")


def file_features(classes: np.ndarray, marks: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """How a text is written: the shares of marks and of tokens with digits, on a scale that grows by octaves."""
    if not len(classes):
        return np.zeros(2)
    times = np.bincount(classes, minlength=len(marks)) / len(classes)
    return np.log2(1 + 64 * np.array([times @ marks, times @ digits])) / 6


class Model:
    """Weights of the field: per place and feature, per file feature, and between neighbouring tags."""

    def __init__(self, cues: frozenset[str], features: dict[str, int]):
        self.cues, self.features = cues, features
        self.places = np.zeros((len(PLACES), len(features), 3))
        self.file = np.zeros((2, 3))
        self.links = np.zeros((3, 3))
        self.links[OUTSIDE, INSIDE] = _FORBIDDEN

    def class_scores(self, classes: TokenClasses, first: int = 0) -> np.ndarray:
        """Scores of each class from ``first`` on, by place and tag."""
        scores = np.zeros((len(PLACES), len(classes.features) - first, 3))
        for at, names in enumerate(classes.features[first:]):
            own = [self.features[n] for n in names if n in self.features]
            scores[:, at] = self.places[:, own].sum(1)
        return scores


def _around(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class at each place around each token, 0 beyond the ends of its text; texts begin at ``starts``."""
    n = len(classes)
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, n)))
    found = np.zeros((len(PLACES), n), np.int64)
    for row, place in enumerate(PLACES):
        at = np.arange(n) + place
        inside = (at >= 0) & (at < n)
        inside[inside] = text[at[inside]] == text[inside]
        found[row, inside] = classes[at[inside]]
    return found


def viterbi(scores: np.ndarray, links: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The best tags of all texts in a row, given each token's tag scores and the positions where texts start.

    The row is folded into blocks that are decoded side by side: first how each block leads
    from any tag before it to any at its end, then the best way through all blocks, then the
    tags within.  The result is that of decoding token by token.
    """
    n = len(scores)
    if not n:
        return np.zeros(0, np.int8)
    width = math.isqrt(n) + 1
    blocks = -(-n // width)
    steps = np.broadcast_to(links, (blocks * width, 3, 3)).copy()
    steps[starts] = np.array([0.0, 0.0, _FORBIDDEN])
    steps[:n] += scores[:, None]
    steps[n:] = np.where(np.eye(3, dtype=bool), 0.0, 2 * _FORBIDDEN)
    steps = np.ascontiguousarray(steps.reshape(blocks, width, 3, 3).transpose(1, 2, 3, 0))  # place, from, to, block

    through = np.where(np.eye(3, dtype=bool), 0.0, -np.inf)[:, :, None] + np.zeros(blocks)
    for step in steps:
        through = _highest([through[:, via, None] + step[via] for via in range(3)])
    entering = np.zeros((3, blocks))
    for block in range(1, blocks):
        entering[:, block] = (entering[:, block - 1, None] + through[:, :, block - 1]).max(0)

    best, back = entering, np.zeros((width, 3, blocks), np.int8)
    for at, step in enumerate(steps):
        ways = [best[via] + step[via] for via in range(3)]
        best = _highest(ways)
        back[at] = np.where(ways[0] == best, 0, np.where(ways[1] == best, 1, 2))
    tags = np.zeros((width, 3, blocks), np.int8)  # for each tag at a block's end
    tag = np.repeat(np.arange(3, dtype=np.int8)[:, None], blocks, axis=1)
    for at in range(width - 1, -1, -1):
        tags[at] = tag
        tag = np.choose(tag, back[at])
    ends = np.zeros(blocks, np.int64)
    ends[-1] = best[:, -1].argmax()
    for block in range(blocks - 1, 0, -1):
        ends[block - 1] = tag[ends[block], block]
    return tags[:, ends, np.arange(blocks)].T.reshape(-1)[:n]


def _highest(ways: list[np.ndarray]) -> np.ndarray:
    return np.maximum(np.maximum(ways[0], ways[1]), ways[2])


def fit_field(sequences: list[tuple[list[str], list[int], list[float]]]) -> Model:
    """Fit the field to sequences of tokens, tags and file features, by the gradient of their likelihood."""
    pairs = {
        (t.lower(), tokens[at]) for tokens, tags, _ in sequences for at, tag in enumerate(tags) if tag == BEGIN
        for t in tokens[max(0, at - 4):at] if t.isalpha()
    }
    before = Counter(t for t, _ in pairs)
    common = Counter(t.lower() for tokens, tags, _ in sequences for t, tag in zip(tokens, tags) if tag == OUTSIDE and t.isalpha())
    cues = frozenset(t for t, n in before.items() if n >= 5 and 2 * n > common[t])
    classes = TokenClasses(cues)
    rows = [np.array([classes.of_token(t) for t in tokens]) for tokens, _, _ in sequences]
    names = sorted({n for names in classes.features for n in names})
    model = Model(cues, {n: at for at, n in enumerate(names)})
    n, longest = len(rows), max(map(len, rows), default=0)
    if not longest:
        return model
    starts = np.cumsum([0, *map(len, rows[:-1])])
    around = _around(np.concatenate(rows), starts)
    at_row = np.repeat(np.arange(n), [len(r) for r in rows])
    at_place = np.arange(len(at_row)) - starts[at_row]
    wanted = np.concatenate([tags for _, tags, _ in sequences]).astype(int)
    file = np.array([f for _, _, f in sequences])[at_row]
    has = np.zeros((len(classes.features), len(names)))
    for at, own in enumerate(classes.features):
        has[at, [model.features[name] for name in own]] = 1
    inside = np.zeros((n, longest), bool)
    inside[at_row, at_place] = True
    follows = at_place > 0
    true_links = np.zeros((3, 3))
    np.add.at(true_links, (wanted[:-1][follows[1:]], wanted[1:][follows[1:]]), 1)
    weights = [model.places, model.file, model.links]
    squares = [np.full_like(w, 1e-6) for w in weights]
    for _ in range(STEPS):
        scores = np.zeros((n, longest, 3))
        emitted = sum((has @ model.places[p])[around[p]] for p in range(len(PLACES))) + file @ model.file
        scores[at_row, at_place] = emitted
        scores[:, 0, INSIDE] = _FORBIDDEN
        peaks = scores.max(2, keepdims=True)
        emits, moves = np.exp(scores - peaks), np.exp(model.links)
        ahead, behind = np.zeros_like(scores), np.ones_like(scores)
        ahead[:, 0] = emits[:, 0] / emits[:, 0].sum(1, keepdims=True)
        for at in range(1, longest):
            step = (ahead[:, at - 1] @ moves) * emits[:, at]
            ahead[:, at] = np.where(inside[:, at, None], step / step.sum(1, keepdims=True), ahead[:, at - 1])
        for at in range(longest - 2, -1, -1):
            step = (behind[:, at + 1] * emits[:, at + 1]) @ moves.T
            behind[:, at] = np.where(inside[:, at + 1, None], step / step.sum(1, keepdims=True), 1)
        chance = ahead * behind
        chance = (chance / chance.sum(2, keepdims=True))[at_row, at_place]
        pairs = ahead[:, :-1, :, None] * moves * (emits * behind)[:, 1:, None]
        pairs /= pairs.sum((2, 3), keepdims=True)
        error = chance
        error[np.arange(len(wanted)), wanted] -= 1
        slopes = [
            np.stack([has.T @ _summed(around[p], error, len(has)) for p in range(len(PLACES))]),
            file.T @ error, (pairs * inside[:, 1:, None, None]).sum((0, 1)) - true_links,
        ]
        for weight, square, slope in zip(weights, squares, slopes):
            slope = slope / n + 1e-4 * np.where(weight > _FORBIDDEN / 2, weight, 0)
            square += slope**2
            weight -= 0.5 * slope / np.sqrt(square)
        model.links[OUTSIDE, INSIDE] = _FORBIDDEN
    return model


def _summed(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(groups, values[:, tag], size) for tag in range(3)], axis=1)


def _flags(classes: TokenClasses) -> tuple[np.ndarray, np.ndarray]:
    """Which classes are marks, and which hold digits."""
    names = [" ".join(f) for f in classes.features]
    return np.array([n.startswith("mark") for n in names], float), np.array([bool(re.match(r"mix \w*9", n)) for n in names], float)


def training_sequences(text: str, classes: TokenClasses) -> list[tuple[list[str], list[int], list[float]]]:
    """Stretches of a text around pattern matches, other tokens with digits, and its beginning, with their tags."""
    spans = []
    for start, end, kind in pattern_spans(text):
        m = PATTERNS[kind][0].match(text, start)
        spans.append((m.start(PATTERNS[kind][1]), end))
    tokens = list(_TOKEN.finditer(text))
    tags, at = [OUTSIDE] * len(tokens), 0
    for start, end in sorted(spans):
        while at < len(tokens) and tokens[at].end() <= start:
            at += 1
        first = at
        while at < len(tokens) and tokens[at].start() < end:
            tags[at] = INSIDE if at > first else BEGIN
            at += 1
    written = file_features(classes.of_text(text), *_flags(classes)).tolist()
    centers = [at for at, tag in enumerate(tags) if tag == BEGIN]
    centers += [at for at, t in enumerate(tokens) if tags[at] == OUTSIDE and any(c.isdigit() for c in t[0])][:4] + [WINDOW // 2]
    found = []
    for center in centers:
        begin = max(0, center - WINDOW // 2)
        while begin and tags[begin] == INSIDE:
            begin -= 1
        part = slice(begin, begin + WINDOW)
        if tokens[part]:
            found.append(([t[0] for t in tokens[part]], tags[part], written))
    return found


def _examples():
    classes = TokenClasses(frozenset())

    def run(texts):
        found = [s for t in texts for s in training_sequences((t or b"").decode("utf-8", "replace"), classes)]
        return {"tokens": [s[0] for s in found], "tags": [s[1] for s in found], "written": [s[2] for s in found]}

    return run


def train_field(documents: DataFrame) -> Model:
    """The field fitted to a bounded sample of ``documents``, for which the whole table is searched for matches of the patterns."""
    texts = documents.select("text", F.xxhash64("text").alias("version"))

    def smallest(rows: DataFrame) -> DataFrame:
        return rows.select("version").distinct().orderBy("version").limit(TRAINING_DOCUMENTS)

    chosen = smallest(texts.filter(F.col("text").rlike(_LIKELY))).union(smallest(texts))
    sample = texts.join(F.broadcast(chosen), "version", "left_semi").dropDuplicates(["version"])
    rows = map_columns(sample.select("text"), _examples, "tokens array<string>, tags array<int>, written array<double>").collect()
    return fit_field(sorted((r.tokens, r.tags, r.written) for r in rows))


class Tagger:
    """Finds the secrets that the field sees in whole texts."""

    def __init__(self, model: Model):
        self.model, self.classes = model, TokenClasses(model.cues)
        self._scores = np.zeros((len(PLACES), 0, 3))
        self._marks, self._digits = np.zeros(0), np.zeros(0)

    def spans(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        rows = [self.classes.of_text(t) for t in texts]
        if self._scores.shape[1] < len(self.classes.features):
            self._scores = self.model.class_scores(self.classes)
            self._marks, self._digits = _flags(self.classes)
        lengths = np.array([len(r) for r in rows])
        full = np.flatnonzero(lengths)
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        if not len(full):
            return found
        starts = np.cumsum(lengths[full]) - lengths[full]
        around = _around(np.concatenate([rows[at] for at in full]), starts)
        written = np.array([file_features(rows[at], self._marks, self._digits) for at in full]) @ self.model.file
        scores = sum(self._scores[p][around[p]] for p in range(len(PLACES))) + np.repeat(written, lengths[full], axis=0)
        # A tagged token brings at most this much more than one outside; without any gain the best tags are all outside.
        gain = np.maximum(scores[:, BEGIN], scores[:, INSIDE]) - scores[:, OUTSIDE]
        gain += 2 * (self.model.links.max() - self.model.links[OUTSIDE, OUTSIDE])
        open_texts = np.maximum.reduceat(gain, starts) > 0
        full, scores = full[open_texts], scores[np.repeat(open_texts, lengths[full])]
        starts = np.cumsum(lengths[full]) - lengths[full]
        tags = viterbi(scores, self.model.links, starts)
        for at, own in zip(full, np.split(tags, starts[1:])):
            if own.any():
                for token, tag in zip(_TOKEN.finditer(texts[at]), own):
                    if tag == BEGIN:
                        found[at].append((token.start(), token.end()))
                    elif tag == INSIDE:
                        found[at][-1] = (found[at][-1][0], token.end())
        return found


def _scan(model: bytes):
    tagger = kept_in_worker(("tagger", model), lambda: Tagger(pickle.loads(model)))

    def run(ids, texts):
        texts = [(t or b"").decode("utf-8", "replace") for t in texts]
        spans = []
        for text, tagged in zip(texts, tagger.spans(texts)):
            fixed = pattern_spans(text)
            added = [(a, b, "tagged") for a, b in tagged if not any(a < end and start < b for start, end, _ in fixed)]
            kinds = [*PATTERNS, "tagged"]
            both = sorted(fixed + added, key=lambda s: (s[0], kinds.index(s[2])))
            spans.append([{"kind": kind, "start": start, "end": end} for start, end, kind in both])
        return {"doc_id": ids, "spans": spans}

    return run


def find_secrets(documents: DataFrame, model: Model | None = None) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``documents``: kind, start and end (exclusive) of each secret, in characters.

    Kinds are those of the patterns, and ``tagged`` for what only the field finds; a tagged
    span never overlaps a pattern's.  Without ``model`` the field is trained on
    ``documents``.  Null, empty and clean texts have no spans.
    """
    model = model or train_field(documents)
    return map_columns(
        documents.select("doc_id", "text"), partial(_scan, pickle.dumps(model)), "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every row of ``documents`` holds, and where."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "tagged")
    counts = [number(kind) for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
