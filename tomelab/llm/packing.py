"""Pack tokenised documents into as few training sequences of a fixed length as possible.

Documents become pieces no longer than a sequence.  Spark deals the pieces into groups of
a fixed text volume; within each, best fit places the longest pieces first, and a local
search then swaps and moves pieces between unfilled sequences until some are empty.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.llm.tasks import map_columns, read_table
from tomelab.llm.tokens import read_vocabulary, vocabulary_path, word_end_tokens

CAPACITY = 4096
END_TOKEN = 1
#: Text bytes whose pieces are packed together; a group's pieces fit in a task's memory with their ids.
GROUP_BYTES = 24_000_000
#: Steps of local search in a group after which its placement stands; each step raises the sum of squared fills.
STEPS = 3000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
_PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, {ids}sequence_id long, offset long"


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece when pieces go, longest first, where they leave the least room."""
    by_room: dict[int, list[int]] = {}
    rooms, placed, made = 0, np.zeros(len(lengths), np.int64), 0
    for at in np.argsort(-lengths, kind="stable"):
        length = int(lengths[at])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence, made = capacity, made, made + 1
        placed[at] = sequence
        left = room - length
        if left:
            if not by_room.setdefault(left, []):
                rooms |= 1 << left
            by_room[left].append(sequence)
    return placed


def _exchange(lengths: np.ndarray, placed: np.ndarray, fill: np.ndarray, capacity: int, donor: int) -> bool:
    """Move pieces out of ``donor`` so that a fuller sequence grows most: a move, else one for one, else two for one."""
    own = np.flatnonzero(placed == donor)
    room = np.where((fill > 0) & (fill < capacity), capacity - fill, -1)
    room[donor] = -1
    others = np.flatnonzero(room[placed] > 0)
    for at in own[np.argsort(-lengths[own], kind="stable")]:
        fits = np.flatnonzero(room >= lengths[at])
        if len(fits):
            to = fits[np.argmin(room[fits])]
            if fill[to] + lengths[at] > fill[donor]:
                _move(lengths, placed, fill, [at], to)
                return True
    gives = [[at] for at in own] + [[a, b] for i, a in enumerate(own) for b in own[i + 1:]]
    for give in gives:
        total = lengths[give].sum()
        gain = total - lengths[others]
        allowed = (gain > 0) & (gain <= room[placed[others]]) & (fill[placed[others]] + gain > fill[donor])
        if allowed.any():
            back = others[np.argmax(np.where(allowed, gain, 0))]
            to = placed[back]
            _move(lengths, placed, fill, [back], donor)
            _move(lengths, placed, fill, give, to)
            return True
    return False


def _move(lengths, placed, fill, pieces, to) -> None:
    for at in pieces:
        fill[placed[at]] -= lengths[at]
        fill[to] += lengths[at]
        placed[at] = to


def empty_sequences(lengths: np.ndarray, placed: np.ndarray, capacity: int) -> np.ndarray:
    """Local search on a placement: every step raises the sum of squared fills, until no sequence can be emptied.

    Sequences are emptied from the least filled on.  The search ends at the fewest
    sequences that the total length allows, or when a round over all of them empties none.
    """
    placed = placed.copy()
    fill = np.bincount(placed, weights=lengths).astype(np.int64)
    fewest, steps, emptied = -(-int(lengths.sum()) // capacity), STEPS, True
    while emptied:
        emptied = False
        for donor in np.argsort(fill, kind="stable"):
            if steps <= 0 or (fill > 0).sum() <= fewest:
                return np.unique(placed, return_inverse=True)[1]
            if not 0 < fill[donor] < capacity:
                continue
            steps -= 1
            while fill[donor] and steps > 0 and _exchange(lengths, placed, fill, capacity, donor):
                steps -= 1
            emptied |= not fill[donor]
    return np.unique(placed, return_inverse=True)[1]


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The sequence, counted from 0, of each piece of the given length (1 to ``capacity``)."""
    lengths = np.asarray(lengths, np.int64)
    return empty_sequences(lengths, best_fit(lengths, capacity), capacity) if len(lengths) else np.zeros(0, np.int64)


def _cut(model: bytes, capacity: int, keep_ids: bool):
    tokens = word_end_tokens(model)
    end = np.array([END_TOKEN], "<u4").tobytes()

    def run(doc_ids, texts):
        out = {name.split(" ")[0]: [] for name in _PIECES.split(", ")}
        for doc_id, ids in zip(doc_ids, tokens.texts(texts)):
            ids += end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start:start + 4 * capacity]
                row = (doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None)
                for values, value in zip(out.values(), row):
                    values.append(value)
        return out

    return run


def _place(capacity: int, table: pa.Table) -> pa.Table:
    order = [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    table = table.sort_by(order)
    lengths = table["length"].to_numpy()
    sequence = pack_lengths(lengths, capacity)
    by = np.argsort(sequence, kind="stable")
    ends = np.cumsum(lengths[by])
    firsts = np.flatnonzero(np.diff(sequence[by], prepend=-1))
    before = np.repeat(ends[firsts] - lengths[by][firsts], np.diff(np.append(firsts, len(by))))
    offset = np.empty(len(by), np.int64)
    offset[by] = ends - lengths[by] - before
    group = int(table["group"][0].as_py())
    return table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence + (group << 32))).append_column(
        "offset", pa.array(offset)
    )


def pack_documents(
    documents: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, keep_ids: bool = True
) -> DataFrame:
    """One row per piece of ``documents(doc_id, text)``, with its sequence and its offset there.

    A document is its text's token ids and an end token, so a null or empty text is one
    token long.  Documents longer than ``capacity`` are cut into pieces of that length and
    a shorter last one.  Offsets leave no gap within a sequence.  Repeated rows and ids, null
    ones too, are packed each for itself.  With ``keep_ids``, ``ids`` holds the piece's token ids as
    little-endian 32-bit numbers.
    """
    model = read_vocabulary(vocabulary or vocabulary_path("word_bpe_49k.json"))
    texts = documents.select("doc_id", "text")
    volume = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    pieces = map_columns(texts, partial(_cut, model, capacity, keep_ids), _PIECES)
    groups = -(-volume // GROUP_BYTES) or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    if not keep_ids:
        dealt = dealt.drop("ids")

    def place(table: pa.Table) -> pa.Table:
        return _place(capacity, table)

    return dealt.groupBy("group").applyInArrow(place, _PACKED.format(ids="ids binary, " if keep_ids else ""))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every row of ``documents`` with its place in the packed sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"), keep_ids=False)
