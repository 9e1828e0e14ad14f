"""Most similar vectors by an index of cells, so that a large table isn't compared with itself as a whole.

Cell centres are fitted on a bounded sample, and every vector belongs to the cell of its
nearest centre.  A cell's vectors are compared with those of the cells whose centres lie
closest.  How many cells that takes is measured, not guessed: the true nearest vectors of
some sampled ones are found by comparing these with the whole table, and just so many cells
are visited that the wanted share of them would be met.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomelab.sources.sinks import materialize

#: Vectors that the cell centres are fitted on, and those whose true neighbours are looked up; the smallest hashed ids.
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 500
#: Vectors of a cell on average, cells at most, and vectors of a block, which a task holds two of.
CELL_ROWS = 300
MOST_CELLS = 1024
BLOCK_ROWS = 4096


def unit_rows(vectors) -> np.ndarray:
    """The vectors as rows of length 1; zero vectors stay zero."""
    rows = np.stack([np.asarray(v, float) for v in vectors])
    sizes = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(sizes > 0, sizes, 1.0)


def fit_centres(rows: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``cells`` groups of unit rows, each row in the group of the centre at the smallest angle."""
    centres = rows[:cells].copy()
    for _ in range(rounds):
        home = (rows @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 0, sums / np.where(sizes > 0, sizes, 1.0), centres)
    return centres


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the ``k`` highest scores per row above minus infinity; ties go to the first column."""
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1, None] if scores.shape[1] > k else -np.inf
    rows, columns = np.nonzero((scores >= least) & (scores > -np.inf))
    found = scores[rows, columns]
    order = np.lexsort((columns, -found, rows))
    rows, columns, found = rows[order], columns[order], found[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[kept], columns[kept], found[kept]


def cells_to_visit(vectors: DataFrame, sample: pd.DataFrame, centres: np.ndarray, k: int, recall: float) -> int:
    """How many cells, nearest first, hold the share ``recall`` of the sampled vectors' true nearest ones."""
    queries, ids = unit_rows(sample["vec"]), sample["id"].to_numpy()
    distance_rank = np.argsort(np.argsort(-(centres @ centres.T), axis=1, kind="stable"), axis=1)
    ranks = distance_rank[(queries @ centres.T).argmax(1)]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = unit_rows(batch["vec"])
            scores = queries @ rows.T
            scores[ids[:, None] == batch["id"].to_numpy()[None, :]] = -np.inf
            query, column, found = best_columns(scores, k)
            cell = (rows @ centres.T).argmax(1)
            yield pd.DataFrame({"query": query, "score": found, "visit": ranks[query, cell[column]]})

    order = Window.partitionBy("query").orderBy(F.desc("score"), "visit")
    nearest = vectors.mapInPandas(compare, "query int, score double, visit int").withColumn("rank", F.row_number().over(order))
    visits = nearest.filter(F.col("rank") <= k).groupBy("visit").count().orderBy("visit").collect()  # a row per cell at most
    met = np.cumsum([row["count"] for row in visits])
    return visits[int(np.searchsorted(met, recall * met[-1]))]["visit"] + 1 if visits else 1


def _blocks(vectors: DataFrame, centres: np.ndarray, folder: str) -> DataFrame:
    """``(cell, part, ids, rows)``: each cell's unit vectors in blocks of bounded size, in the order of their ids."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = unit_rows(batch["vec"])
            yield pd.DataFrame({"cell": (rows @ centres.T).argmax(1), "id": batch["id"], "row": [r.tobytes() for r in rows]})

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        return pd.DataFrame({"cell": group["cell"][:1], "part": group["part"][:1], "ids": [group["id"].tolist()], "rows": [b"".join(group["row"])]})

    placed = materialize(vectors.mapInPandas(place, "cell int, id string, row binary"), folder + "/placed")
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    dealt = placed.join(F.broadcast(parts), "cell").select("cell", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id", "row")
    packed = dealt.groupBy("cell", "part").applyInPandas(pack, "cell int, part long, ids array<string>, rows binary")
    return materialize(packed, folder + "/blocks")


def nearest_by_cosine(vectors: DataFrame, k: int, folder: str, recall: float = 0.98) -> DataFrame:
    """``(id, rank, neighbour_id, similarity)``: the ``k`` vectors at the smallest angle to each of ``vectors(id, vec)``.

    Ids are distinct strings; an id is never its own neighbour.  Similarity is the cosine, 0
    where a vector is all zeros; ties go to the smaller id.  About the share ``recall`` of the
    true nearest vectors is found; with few vectors there is one cell, and all are.  The
    index is written below ``folder``.
    """
    n = vectors.count()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "id string, rank int, neighbour_id string, similarity double")
    centres = fit_centres(unit_rows(sample["vec"]), max(1, min(MOST_CELLS, n // CELL_ROWS)))
    visits = cells_to_visit(vectors, sample[:SAMPLE_QUERIES], centres, k, recall)
    order = np.argsort(-(centres @ centres.T), axis=1, kind="stable")[:, :visits]
    close = vectors.sparkSession.createDataFrame(pd.DataFrame({"cell": range(len(order)), "others": order.tolist()}), "cell int, others array<int>")
    blocks = _blocks(vectors, centres, folder)
    own = blocks.join(F.broadcast(close), "cell").select(
        F.explode("others").alias("other"), F.col("cell").alias("own_cell"), F.col("part").alias("own_part"),
        F.col("ids").alias("own_ids"), F.col("rows").alias("own_rows"),
    )
    pairs = own.join(blocks, F.col("other") == F.col("cell"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                queries, rows = (np.frombuffer(b).reshape(len(i), -1) for i, b in ((pair.own_ids, pair.own_rows), (pair.ids, pair.rows)))
                scores = np.round(queries @ rows.T, 12)
                if (pair.own_cell, pair.own_part) == (pair.cell, pair.part):
                    np.fill_diagonal(scores, -np.inf)
                query, column, found = best_columns(scores, k)
                yield pd.DataFrame({"id": np.asarray(pair.own_ids)[query], "neighbour_id": np.asarray(pair.ids)[column], "similarity": found})

    best = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour_id"))
    found = pairs.mapInPandas(compare, "id string, neighbour_id string, similarity double").withColumn("rank", best)
    return found.filter(F.col("rank") <= k).select("id", "rank", "neighbour_id", "similarity")
