"""Exact search for the highest inner products, by tiled matrix products.

Vectors are packed into shards.  Each block of queries meets each shard in one matrix
product, from which only the best candidates per query are kept; these short lists are
then merged in a tree until one list per query is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.llm.tasks import read_table

#: Vectors of a shard and queries of a block, on average: a tile has 8 million scores.
SHARD_ROWS = 8192
BLOCK_ROWS = 1024
#: Lists that one merge takes together.
FAN_IN = 16


def _packed(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """``(name, ids, values)`` with about ``rows`` vectors in a row, ordered by id, and the number of such rows."""
    count = -(-vectors.count() // rows) or 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        lists = table["values"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        values = np.zeros((len(sizes), int(sizes.max())))
        values[np.arange(values.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
        return pa.table({
            name: pa.array([table[name][0].as_py()], pa.int64()),
            "ids": pa.array([table["id"].to_numpy().astype("<i8").tobytes()], pa.binary()),
            "values": pa.array([values.astype("<f8").tobytes()], pa.binary()),
        })

    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(count)).alias(name), "id", "values")
    return dealt.groupBy(name).applyInArrow(pack, f"{name} long, ids binary, values binary"), count


def best_of_tile(query_ids, queries, ids, vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per query the ``k`` highest inner products with other ids, ties to the smaller id: query row, id and score."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    whole = width and np.array_equal(queries, np.rint(queries)) and np.array_equal(vectors, np.rint(vectors))
    if whole and np.abs(queries).max() * np.abs(vectors).max() * width < 1 << 24:  # single precision is exact
        queries, vectors = queries.astype(np.float32), vectors.astype(np.float32)
    scores = queries @ vectors.T
    own = np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, "right")
    for row in np.flatnonzero(own[0] < own[1]):
        scores[row, own[0][row]:own[1][row]] = -np.inf
    if len(ids) > k:
        least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]
        rows, at = np.nonzero((scores >= least) & (scores > -np.inf))
    else:
        rows, at = np.nonzero(scores > -np.inf)
    found = scores[rows, at].astype(float)
    order = np.lexsort((at, -found, rows))
    rows, at, found = rows[order], at[order], found[order]
    rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[rank < k], ids[at[rank < k]], found[rank < k]


def highest_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, id, score)``: for each query the ``k`` rows of ``vectors`` with the highest inner product.

    Both tables have ``id`` (long) and ``values`` (array of double, without nulls).  Rows
    with the query's own id are left out; an id that several queries share is searched once,
    with the least of their vectors; ties go to the smaller id; with fewer than ``k``
    other rows all of them return.  A shorter vector counts as padded with zeros.  Scores
    of whole numbers are exact below 2^53.
    """
    shards, n_shards = _packed(vectors, SHARD_ROWS, "shard")
    blocks, _ = _packed(queries.groupBy("id").agg(F.min("values").alias("values")), BLOCK_ROWS, "block")
    everywhere = blocks.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long"))).alias("shard"),
        F.col("ids").alias("query_ids"), F.col("values").alias("queries"),
    )

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, *packed in zip(*(batch.column(i) for i in range(5))):
                (query_ids, queries), (ids, values) = (
                    (np.frombuffer(a.as_buffer(), "<i8"), np.frombuffer(b.as_buffer(), "<f8")) for a, b in (packed[:2], packed[2:])
                )
                rows, best, scores = best_of_tile(
                    query_ids, queries.reshape(len(query_ids), -1), ids, values.reshape(len(ids), -1), k
                )
                starts = np.flatnonzero(np.diff(rows, prepend=-1))
                pairs = pa.StructArray.from_arrays([pa.array(-scores), pa.array(best)], ["below", "id"])
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)), pa.int32()), pairs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[rows[starts]]), pa.array(np.full(len(starts), shard.as_py())), lists], ["query_id", "part", "best"]
                )

    tiles = everywhere.join(shards, "shard").select("shard", "query_ids", "queries", "ids", "values")
    lists = tiles.mapInArrow(multiply, "query_id long, part long, best array<struct<below: double, id: long>>")
    while n_shards > 1:
        n_shards = -(-n_shards // FAN_IN)
        lists = lists.groupBy("query_id", F.floor(F.col("part") / FAN_IN).alias("part")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        )
    ranked = lists.select("query_id", F.posexplode("best").alias("at", "found"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("id"), (-F.col("found.below")).alias("score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 rows of ``embeddings`` most similar to every twentieth one, after scaling components to whole numbers.

    Vectors that are null or hold a null, infinite or undefined component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, tables_dir, "embeddings").filter(finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double")).alias("values")
    )
    found = highest_products(vectors.filter(F.col("id") % 20 == 0), vectors, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.expr("try_cast(score as bigint)").alias("score"))
