"""Find and collapse stretches in which a document says the same words over and over.

A run is a stretch of words that repeats with a period and can't be made longer.  Every
run contains its Lyndon root, the least of its rotations in one of two opposite word
orders, and that root is the longest Lyndon word at its place.  So each place gives at most
two candidates, which are extended to both sides by longest common extensions.  Suffix
trees of the document and of its reversal answer these: an extension is as long as the
lowest node that the tree's tour passes between two leaves is deep.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tomelab.llm.tasks import map_columns

#: A run has at least so many words and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4


def suffix_tree(symbols: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
    """Ukkonen's tree of a sequence whose last symbol occurs once.

    Returns the children, keyed by ``node * width + first symbol``, the start and end of each
    node's label in the sequence, and the width.  The root is node 0.
    """
    size, width = len(symbols), max(symbols) + 1
    children: dict[int, int] = {}
    start, stop, link = [0], [0], [0]
    node = edge = length = waiting = 0
    for at, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = at
            key = node * width + symbols[edge]
            child = children.get(key)
            if child is None:
                children[key] = len(start)
                start.append(at)
                stop.append(size)
                link.append(0)
                after = node
            else:
                begin = start[child]
                reach = min(stop[child], at + 1) - begin
                if length >= reach:
                    edge, length, node = edge + reach, length - reach, child
                    continue
                if symbols[begin + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                after = len(start)
                start += (begin, at)
                stop += (begin + length, size)
                link += (0, 0)
                children[key] = after
                children[after * width + symbol] = after + 1
                start[child] = begin + length
                children[after * width + symbols[begin + length]] = child
            if unlinked:
                link[unlinked] = after
            unlinked = after
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return children, start, stop, width


class CommonPrefixes:
    """How far the suffixes of a sequence of symbols above 0 agree, answered in constant time for any two.

    ``rank`` holds each suffix's place in their order; the empty suffix comes first.
    """

    def __init__(self, symbols: np.ndarray):
        leaves, lowest = self._tour(*suffix_tree([*symbols.tolist(), 0]))
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self._lowest = [lowest]
        while len(self._lowest[-1]) > 1 << len(self._lowest) - 1:
            below, step = self._lowest[-1], 1 << len(self._lowest) - 1
            self._lowest.append(np.minimum(below[:-step], below[step:]))

    @staticmethod
    def _tour(children: dict[int, int], start: list[int], stop: list[int], width: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffix of each leaf in tour order, and the least depth passed since the leaf before."""
        keys = np.fromiter(children, np.int64, len(children))
        nodes = np.fromiter(children.values(), np.int64, len(children))
        order = np.argsort(-keys)
        nodes = nodes[order].tolist()  # a node's children stand together, the last symbol first, as a stack needs them
        parents = keys[order] // width
        first = np.searchsorted(-parents, -np.arange(len(start))).tolist()
        end = np.searchsorted(-parents, -np.arange(len(start)), "right").tolist()
        size = max(stop)
        depth = [0] * len(start)
        leaves, lowest, least = [], [], size
        stack = [(child, 0) for child in nodes[first[0]:end[0]]]
        while stack:
            node, above = stack.pop()
            if above < least:
                least = above
            deep = above + stop[node] - start[node]
            if first[node] == end[node]:
                leaves.append(size - deep)
                lowest.append(least)
                least = size
            else:
                stack += [(child, deep) for child in nodes[first[node]:end[node]]]
        return np.array(leaves), np.array(lowest, np.int32)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of the suffixes at ``a`` and at ``b``, place by place; the two differ everywhere."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for at in np.unique(level):
            here = level == at
            row = self._lowest[at]
            found[here] = np.minimum(row[low[here]], row[high[here] - (1 << at)])
        return found


def _next_lower(values: list[int]) -> list[int]:
    """For each place the next one with a lower value, or the length."""
    found, waiting = [len(values)] * len(values), []
    for at, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            found[waiting.pop()] = at
        waiting.append(at)
    return found


def all_runs(symbols: np.ndarray) -> np.ndarray:
    """Start, length and period of every run of a sequence of symbols above 0, by start and period."""
    n = len(symbols)
    ahead, behind = CommonPrefixes(symbols), CommonPrefixes(symbols[::-1])
    places = np.arange(n + 1)
    found = []
    for rank in (ahead.rank, -ahead.rank):
        lower = np.array(_next_lower(rank.tolist()))
        start = places[lower < n]
        period = lower[start] - start
        begin = start - behind(n - start, n - start - period)
        length = start + period + ahead(start, start + period) - begin
        enough = (length >= LEAST_WORDS) & (length >= LEAST_PERIODS * period)
        found.append(np.stack([begin, length, period], 1)[enough])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repetitive_stretches(ids: np.ndarray) -> np.ndarray:
    """The places, in order, of stretches in which every word occurs often enough for a run.

    Each word of a run occurs in it once a period or more, so a rarer word parts the text, and
    then counts are taken anew within the parts.  No run is lost or shortened.
    """
    places, part = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    while len(places):
        _, word, times = np.unique(part * (int(ids.max()) + 1) + ids[places], return_inverse=True, return_counts=True)
        often = times[word] >= LEAST_PERIODS
        places, part = places[often], part[often]
        apart = np.ones(len(places), bool)
        apart[1:] = (np.diff(places) > 1) | (np.diff(part) > 0)
        part = np.cumsum(apart)
        long = np.bincount(part)[part] >= LEAST_WORDS
        if often.all() and long.all():
            break
        places, part = places[long], part[long]
    return places


def runs_of_words(words: list[bytes]) -> np.ndarray:
    """Start, length and period, in words, of every run of a text."""
    none = np.zeros((0, 3), np.int64)
    if len(words) < LEAST_WORDS:
        return none
    known = {word: at for at, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    often = np.bincount(ids)[ids] >= LEAST_PERIODS
    if not often.any() or np.diff(np.flatnonzero(~np.concatenate([[False], often, [False]]))).max() <= LEAST_WORDS:
        return none
    places = repetitive_stretches(ids)
    if not len(places):
        return none
    gaps = np.flatnonzero(np.diff(places) > 1) + 1
    _, symbols = np.unique(ids[places], return_inverse=True)
    joined = np.insert(symbols + 1, gaps, np.arange(len(gaps)) + symbols.max() + 2)  # a word of its own between two stretches
    runs = all_runs(joined)
    if len(runs):
        runs[:, 0] = np.insert(places, gaps, -1)[runs[:, 0]]
    return runs


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that lie in a run behind its first period, joined by one space."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[at] for at in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def _find():
    def run(ids, texts):
        split = [(text or b"").split() for text in texts]
        runs = [runs_of_words(words) for words in split]
        return {
            "doc_id": ids, "runs": [[dict(zip(("start", "length", "period"), r)) for r in found.tolist()] for found in runs],
            "text": [collapse(*pair).decode("utf-8", "replace") for pair in zip(split, runs)],
        }

    return run


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``(doc_id, runs, text)`` for every row of ``documents(doc_id, text)``.

    ``runs`` lists ``start``, ``length`` and ``period`` in words, counted from 0, by start and
    period.  A run has at least 6 words and 4 periods.  ``text`` has each run's first period
    only, with one space between words.  Words are separated by ASCII white space.  A null
    or blank text has no runs and becomes empty.  Repeated rows come back repeated; other
    columns are left out.
    """
    return map_columns(
        documents.select("doc_id", "text"), _find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"
    )
