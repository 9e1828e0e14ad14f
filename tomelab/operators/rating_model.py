"""Neural rating models (collaborative and hybrid) trained as Spark jobs.

Parameters are split by size:

* user, book and author vectors grow with the data, so they live in DataFrames
  ``(id, vec array<float>)`` written to the shared checkpoint folder every epoch;
* the tower (input -> 64 ReLU units with dropout -> 1 output) is small and is
  broadcast to the tasks with each epoch's function.

An epoch is one round of local training with model averaging (Zinkevich et al.,
2010).  Ratings are dealt to blocks by user once, and a block's task runs mini-batch
Adam over its own rows on local copies of the tower and of the vectors it touches.
Only those vectors travel between epochs, one copy per task however many ratings and
blocks of the task use it: the copies are averaged per id, weighted by rows, first within
the task and then over all, and sent back to the tasks that hold the id
(``average_updates``, ``deliver``).

Inputs per rating: collaborative ``[u, b]``; hybrid ``[u, b, u*b, mean author
vector (code 0 skipped, zeros if none), 20 content features]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

DIM = 64
HIDDEN = 64
DROPOUT = 0.35
INIT_STD = 0.01
N_FEATURES = 20


def input_width(kind: str) -> int:
    return 2 * DIM if kind == "cf" else 4 * DIM + N_FEATURES


@dataclass
class Tower:
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray

    @staticmethod
    def init(n_in: int, seed: int = 0) -> "Tower":
        rng = np.random.default_rng(seed)
        a1, a2 = 1 / np.sqrt(n_in), 1 / np.sqrt(HIDDEN)
        return Tower(rng.uniform(-a1, a1, (n_in, HIDDEN)), rng.uniform(-a1, a1, HIDDEN),
                     rng.uniform(-a2, a2, (HIDDEN, 1)), rng.uniform(-a2, a2, 1))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.w1.ravel(), self.b1, self.w2.ravel(), self.b2])

    @staticmethod
    def from_flat(v: np.ndarray, n_in: int) -> "Tower":
        i = 0
        w1 = v[i : i + n_in * HIDDEN].reshape(n_in, HIDDEN); i += n_in * HIDDEN
        b1 = v[i : i + HIDDEN]; i += HIDDEN
        w2 = v[i : i + HIDDEN].reshape(HIDDEN, 1); i += HIDDEN
        return Tower(w1, b1, w2, v[i : i + 1])


def forward(t: Tower, x: np.ndarray, rng: np.random.Generator | None):
    """Prediction and cache; dropout (inverted, rate DROPOUT) only when ``rng`` is given."""
    z = x @ t.w1 + t.b1
    h = np.maximum(z, 0.0)
    mask = None
    if rng is not None:
        mask = (rng.random(h.shape) >= DROPOUT) / (1.0 - DROPOUT)
        h = h * mask
    return (h @ t.w2 + t.b2)[:, 0], (x, z, h, mask)


def backward(t: Tower, cache, dpred: np.ndarray):
    x, z, h, mask = cache
    g_w2 = h.T @ dpred[:, None]
    g_b2 = np.array([dpred.sum()])
    dh = dpred[:, None] @ t.w2.T
    if mask is not None:
        dh = dh * mask
    dz = dh * (z > 0)
    return (x.T @ dz, dz.sum(0), g_w2, g_b2), dz @ t.w1.T


class Adam:
    """Adam (beta .9/.999, eps 1e-8 outside the root) over a list of arrays."""

    def __init__(self, params: list[np.ndarray]):
        self.m = [np.zeros_like(p) for p in params]
        self.v = [np.zeros_like(p) for p in params]
        self.t = 0

    def step(self, params: list[np.ndarray], grads: list[np.ndarray], lr: float, rows: list | None = None) -> None:
        self.t += 1
        c1, c2 = 1 - 0.9 ** self.t, 1 - 0.999 ** self.t
        for k, (p, g) in enumerate(zip(params, grads)):
            if g is None:
                continue
            at = slice(None) if rows is None or rows[k] is None else rows[k]
            m, v = self.m[k][at] * 0.9, self.v[k][at] * 0.999
            m += 0.1 * g
            v += 0.001 * g * g
            self.m[k][at], self.v[k][at] = m, v
            m /= c1
            m *= lr
            v /= c2
            np.sqrt(v, out=v)
            v += 1e-8
            m /= v
            p[at] -= m


@dataclass
class Batch:
    """Rows of one task with local indexes into local copies of the vectors they use.

    ``info`` leads from a row to its book's content features and to its ``links``, the
    places of the book's authors in ``a``; place 0 is no author, and its vector is zero.
    """
    y: np.ndarray
    u_idx: np.ndarray
    b_idx: np.ndarray
    u: np.ndarray
    b: np.ndarray
    info: np.ndarray | None = None
    links: np.ndarray | None = None
    a: np.ndarray | None = None
    feats: np.ndarray | None = None


def _local_table(ids: np.ndarray, vecs: list) -> tuple[np.ndarray, np.ndarray]:
    uniq, first, inv = np.unique(ids, return_index=True, return_inverse=True)
    table = np.stack([np.asarray(vecs[i], dtype=np.float64) for i in first]) if len(uniq) else np.zeros((0, DIM))
    return table, inv


def _link_table(code_lists, authors: np.ndarray) -> np.ndarray:
    """Per list, the places from 1 of its codes in the sorted ``authors``, padded with 0; codes that aren't there are left out."""
    places = [[] if codes is None else [int(p) + 1 for c, p in zip(codes, np.searchsorted(authors, codes)) if p < len(authors) and authors[p] == c]
              for codes in code_lists]
    links = np.zeros((len(places), max(map(len, places), default=0)), dtype=np.int32)
    for row, found in zip(links, places):
        row[: len(found)] = found
    return links


def _feature_rows(feats) -> np.ndarray:
    return np.stack([np.nan_to_num(np.asarray(f if f is not None else np.zeros(N_FEATURES), dtype=np.float64)) for f in feats])


def make_batch(pdf: pd.DataFrame, kind: str) -> Batch:
    u, u_idx = _local_table(pdf["uid"].to_numpy(), list(pdf["uvec"]))
    b, b_idx = _local_table(pdf["bid"].to_numpy(), list(pdf["bvec"]))
    batch = Batch(pdf["y"].to_numpy(dtype=np.float64), u_idx, b_idx, u, b)
    if kind == "hybrid":
        _, first, batch.info = np.unique(pdf["bid"].to_numpy(), return_index=True, return_inverse=True)
        books = pdf.iloc[first]
        vecs = {}
        for cl, vl in zip(books["acodes"], books["avecs"]):
            for c, v in zip(cl if cl is not None else [], vl if vl is not None else []):
                if c != 0 and v is not None:  # an author that training never saw has no vector
                    vecs[c] = np.asarray(v, dtype=np.float64)
        authors = np.array(sorted(vecs), dtype=np.int64)
        batch.a = np.stack([np.zeros(DIM), *(vecs[c] for c in authors)])
        batch.links = _link_table(books["acodes"], authors)
        batch.feats = _feature_rows(books["feats"])
    return batch


def model_input(bt: Batch, rows: np.ndarray, kind: str):
    u, b = bt.u[bt.u_idx[rows]], bt.b[bt.b_idx[rows]]
    if kind == "cf":
        return np.hstack([u, b]), u, b, None
    info = bt.info[rows]
    links = bt.links[info]
    pooled = bt.a[links].sum(1) / np.maximum((links > 0).sum(1), 1)[:, None]
    return np.hstack([u, b, u * b, pooled, bt.feats[info]]), u, b, pooled


def _sums_by(idx: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct indexes and the sum of the rows of ``values`` at each."""
    order = np.argsort(idx, kind="stable")
    found, starts = np.unique(idx[order], return_index=True)
    return found, np.add.reduceat(values[order], starts, axis=0)


def train_rows(bt: Batch, tower: Tower, kind: str, lr: float, batch_size: int, seed: int,
               freeze_vectors: bool = False, rows: np.ndarray | None = None) -> tuple[Tower, float, int]:
    """Mini-batch Adam on squared error over ``rows`` (all when not given); returns the tower, SSE and rows."""
    rng = np.random.default_rng(seed)
    params = [tower.w1, tower.b1, tower.w2, tower.b2, bt.u, bt.b] + ([bt.a] if kind == "hybrid" else [])
    opt = Adam(params)
    order = rng.permutation(np.arange(len(bt.y)) if rows is None else rows)
    sse = 0.0
    for s in range(0, len(order), batch_size):
        rows = order[s : s + batch_size]
        x, u, b, _ = model_input(bt, rows, kind)
        pred, cache = forward(tower, x, rng)
        err = pred - bt.y[rows]
        sse += float((err * err).sum())
        tower_grads, dx = backward(tower, cache, 2.0 * err / len(rows))
        du, db = dx[:, :DIM], dx[:, DIM : 2 * DIM]
        grads, idx = [*tower_grads, None, None, None], [None] * 7
        if kind == "hybrid":
            dprod = dx[:, 2 * DIM : 3 * DIM]
            du = du + dprod * b
            db = db + dprod * u
            links = bt.links[bt.info[rows]]
            row, place = np.nonzero(links)
            if len(row):
                share = dx[:, 3 * DIM : 4 * DIM] / np.maximum((links > 0).sum(1), 1)[:, None]
                idx[6], grads[6] = _sums_by(links[row, place], share[row])
        if not freeze_vectors:
            idx[4], grads[4] = _sums_by(bt.u_idx[rows], du)
            idx[5], grads[5] = _sums_by(bt.b_idx[rows], db)
        opt.step(params, grads, lr, idx)
    return tower, sse, len(order)


def predict_rows(bt: Batch, tower: Tower, kind: str) -> np.ndarray:
    rows = np.arange(len(bt.y))
    x, _, _, _ = model_input(bt, rows, kind)
    return forward(tower, x, None)[0]


# ---------------------------------------------------------------- Spark orchestration

VEC_SCHEMA = "id long, vec array<float>"


def init_vectors(ids: DataFrame, seed: int) -> DataFrame:
    """N(0, 0.01^2) vectors per id, drawn from a seed and the id (same on any partitioning)."""
    def gen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            vecs = [np.random.default_rng([seed, int(i)]).normal(0, INIT_STD, DIM).astype(np.float32) for i in b["id"]]
            yield pd.DataFrame({"id": b["id"], "vec": vecs})

    return ids.mapInPandas(gen, VEC_SCHEMA)


def attach(rows: DataFrame, users: DataFrame, books: DataFrame, authors: DataFrame | None) -> DataFrame:
    """Join each rating row to its current user and book vectors (and author vectors by code)."""
    out = rows.join(users.select(F.col("id").alias("uid"), F.col("vec").alias("uvec")), "uid").join(
        books.select(F.col("id").alias("bid"), F.col("vec").alias("bvec")), "bid"
    )
    if authors is None:
        return out
    return out.join(author_vectors_per_book(out.select("bid", "acodes").distinct(), authors), "bid", "left")


def author_vectors_per_book(codes: DataFrame, authors: DataFrame) -> DataFrame:
    """(bid, avecs): each book's author vectors in list order (NULL for unknown codes)."""
    return (
        codes.select("bid", F.posexplode("acodes").alias("p", "code"))
        .join(authors.select(F.col("id").alias("code"), "vec"), "code", "left")
        .groupBy("bid")
        .agg(F.sort_array(F.collect_list(F.struct("p", "code", "vec"))).alias("_a"))
        .select("bid", F.transform("_a", lambda s: s["vec"]).alias("avecs"))
    )


# ---------------------------------------------------------------- blocks of ratings

KINDS = ("user", "book", "author")
BLOCK_SCHEMA = ("block long, user binary, book binary, author binary, u_idx binary, b_idx binary, y binary, held binary, "
                "links binary, feats binary")
VECTORS_SCHEMA = "kind string, shard long, ids binary, vecs binary, n long, sse double"


def _ids(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, dtype=np.int64)


def _vectors(stored: bytes) -> np.ndarray:
    return np.frombuffer(stored, dtype=np.float32).reshape(-1, DIM)


def rating_blocks(train: DataFrame, valid: DataFrame, kind: str, blocks: int, rows_per_block: int) -> DataFrame:
    """One packed row per block: its ratings (``held`` ones are for validation) and the ids of the vectors they use.

    A user's rows share a block; a user with more rows than a block should have is split
    over as many as that takes.
    """
    rows = train.withColumn("held", F.lit(False)).unionByName(valid.withColumn("held", F.lit(True)))
    per_user = train.groupBy("uid").agg(F.ceil(F.count("*") / rows_per_block).alias("spread"))
    part = F.pmod(F.xxhash64("rid"), F.coalesce("spread", F.lit(1)))
    dealt = rows.join(per_user, "uid", "left").withColumn("block", F.pmod(F.xxhash64("uid", part), F.lit(blocks))).drop("spread", "rid")

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        users, u_idx = np.unique(pdf["uid"].to_numpy(), return_inverse=True)
        books, first, b_idx = np.unique(pdf["bid"].to_numpy(), return_index=True, return_inverse=True)
        authors, links, feats = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0)
        if kind == "hybrid":
            codes = pdf["acodes"].iloc[first]
            authors = np.unique(np.concatenate([np.zeros(1, np.int64), *codes]).astype(np.int64))
            authors = authors[authors != 0]
            links, feats = _link_table(codes, authors), _feature_rows(pdf["feats"].iloc[first])
        arrays = (users.astype(np.int64), books.astype(np.int64), authors, u_idx.astype(np.int32), b_idx.astype(np.int32),
                  pdf["y"].to_numpy(np.float64), pdf["held"].to_numpy(bool), links, feats)
        return pd.DataFrame([(pdf["block"].iloc[0], *(a.tobytes() for a in arrays))], columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

    return dealt.groupBy("block").applyInPandas(pack, BLOCK_SCHEMA)


def packed_vectors(vectors: DataFrame, kind: str, shards: int) -> DataFrame:
    """``vectors(id, vec)`` as few rows with many vectors each, dealt to shards by id."""
    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        vecs = np.stack(pdf["vec"].to_numpy()).astype(np.float32)
        return pd.DataFrame({"kind": kind, "shard": pdf["shard"][:1], "ids": [pdf["id"].to_numpy(np.int64).tobytes()], "vecs": [vecs.tobytes()], "n": 0, "sse": 0.0})

    return vectors.withColumn("shard", F.pmod("id", F.lit(shards))).groupBy("shard").applyInPandas(pack, VECTORS_SCHEMA)


def unpacked_vectors(packed: DataFrame, kind: str) -> DataFrame:
    """``(id, vec)`` rows of one kind."""
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, vecs in zip(batch["ids"], batch["vecs"]):
                yield pd.DataFrame({"id": _ids(ids), "vec": list(_vectors(vecs))})

    return packed.where(F.col("kind") == kind).select("ids", "vecs").mapInPandas(unpack, VEC_SCHEMA)


def shared_ids(blocks: DataFrame) -> DataFrame:
    """One row per ``task``, named ``block`` as for ``deliver``, with the ids of the vectors that the task's blocks use, each once."""
    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        merged = [np.unique(np.concatenate([_ids(ids) for ids in pdf[kind]])).tobytes() for kind in KINDS]
        return pd.DataFrame([(pdf["task"].iloc[0], *merged)], columns=["block", *KINDS])

    return blocks.select("task", *KINDS).groupBy("task").applyInPandas(merge, "block long, user binary, book binary, author binary")


def requests(blocks: DataFrame, shards: int) -> DataFrame:
    """``(kind, shard, block, ids)``: which vectors every block needs from each shard; the same in all epochs."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                for kind in KINDS:
                    ids = _ids(getattr(row, kind))
                    wanted = [(kind, shard, row.block, ids[ids % shards == shard].tobytes()) for shard in np.unique(ids % shards)]
                    yield pd.DataFrame(wanted, columns=["kind", "shard", "block", "ids"])

    return blocks.select("block", *KINDS).mapInPandas(ask, "kind string, shard long, block long, ids binary")


def deliver(vectors: DataFrame, blocks: DataFrame, shards: int) -> DataFrame:
    """``(block, kind, ids, vecs)``: to every block the current vectors of the ids that it holds."""
    return answered(vectors, requests(blocks, shards))


def answered(vectors: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(block, kind, ids, vecs)``: the current vectors that the ``requests`` ask for."""
    def send(have: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        sent = []
        if len(have) and len(wanted):
            ids, vecs = np.concatenate([_ids(i) for i in have["ids"]]), np.concatenate([_vectors(v) for v in have["vecs"]])
            order = np.argsort(ids)
            ids, vecs = ids[order], vecs[order]
            for block, some in zip(wanted["block"], wanted["ids"]):
                some = _ids(some)
                at = np.minimum(np.searchsorted(ids, some), len(ids) - 1)
                known = ids[at] == some
                sent.append((block, have["kind"].iloc[0], some[known].tobytes(), vecs[at[known]].tobytes()))
        return pd.DataFrame(sent, columns=["block", "kind", "ids", "vecs"])

    kept = vectors.where(F.col("kind").isin(*KINDS)).select("kind", "shard", "ids", "vecs")
    return kept.groupBy("kind", "shard").cogroup(wanted.groupBy("kind", "shard")).applyInPandas(send, "block int, kind string, ids binary, vecs binary")


def _block_batch(block, delivered: pd.DataFrame) -> Batch:
    """The block's rows with the delivered vectors; an id without one has zeros, and no book links to such an author."""
    tables = {}
    for kind in KINDS:
        ids = _ids(getattr(block, kind))
        tables[kind], known = np.zeros((len(ids), DIM)), np.zeros(len(ids), bool)
        for row in delivered[delivered["kind"] == kind].itertuples():
            sent = _ids(row.ids)
            at = np.minimum(np.searchsorted(ids, sent), max(len(ids) - 1, 0))
            own = ids[at] == sent if len(ids) else np.zeros(len(sent), bool)
            tables[kind][at[own]], known[at[own]] = _vectors(row.vecs)[own], True
    u_idx, b_idx = (np.frombuffer(i, dtype=np.int32) for i in (block.u_idx, block.b_idx))
    batch = Batch(np.frombuffer(block.y), u_idx, b_idx, tables["user"], tables["book"])
    if block.feats:
        links = np.frombuffer(block.links, dtype=np.int32).reshape(len(tables["book"]), -1)
        batch.info, batch.a = b_idx, np.concatenate([np.zeros((1, DIM)), tables["author"]])
        batch.links = np.where(np.concatenate([[False], known])[links], links, 0)
        batch.feats = np.frombuffer(block.feats).reshape(-1, N_FEATURES)
    return batch


def _averaged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of parts ``(ids, vectors, weights)`` the distinct ids, their weighted mean vectors and their summed weights; ids without weight stay as they are."""
    ids, vecs, weights = (np.concatenate(column) for column in zip(*parts))
    _, total = _sums_by(ids, weights)
    shares = np.where(total[np.unique(ids, return_inverse=True)[1]] > 0, weights, 1.0)
    ids, sums = _sums_by(ids, np.column_stack([vecs * shares[:, None], shares]))
    return ids, (sums[:, :-1] / sums[:, -1:]).astype(np.float32), total


def epoch_updates(blocks: DataFrame, delivered: DataFrame, tower: Tower, kind: str, lr: float, batch_size: int, epoch: int,
                  freeze_vectors: bool, shards: int) -> DataFrame:
    """One pass of local training: each task's vectors and tower, averaged over its blocks, with the number of rows behind them as ``weights``."""
    flat, n_in = tower.flat(), tower.w1.shape[0]

    def run(own_blocks: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        parts, towers, n_rows, errors = {}, np.zeros(len(flat)), 0, 0.0
        for one in own_blocks.itertuples():
            bt, own = _block_batch(one, vectors), np.flatnonzero(~np.frombuffer(one.held, dtype=bool))
            t, sse, n = train_rows(bt, Tower.from_flat(flat.copy(), n_in), kind, lr, batch_size, [epoch, int(one.block)], freeze_vectors, own)
            towers, n_rows, errors = towers + t.flat() * n, n_rows + n, errors + sse
            tables = [("user", bt.u, np.bincount(bt.u_idx[own], minlength=len(bt.u))), ("book", bt.b, np.bincount(bt.b_idx[own], minlength=len(bt.b)))]
            if kind == "hybrid":
                tables.append(("author", bt.a[1:], np.isin(np.arange(1, len(bt.a)), bt.links[np.unique(bt.b_idx[own])])))
            for name, table, weights in tables:
                known = weights > 0 if name == "author" else np.ones(len(table), bool)
                if known.any():
                    parts.setdefault(name, []).append((_ids(getattr(one, name))[known], table[known].astype(np.float32), weights[known].astype(np.float64)))
        out = []
        for name, some in parts.items():
            ids, vecs, weights = _averaged(some)
            for shard in np.unique(ids % shards):
                at = ids % shards == shard
                out.append((name, shard, ids[at].tobytes(), vecs[at].tobytes(), weights[at].tobytes(), 0, 0.0))
        for shard, part in enumerate(np.array_split(towers / max(n_rows, 1), shards)):
            out.append(("tower", shard, b"", part.tobytes(), b"", n_rows, errors))
        return pd.DataFrame(out, columns=["kind", "shard", "ids", "vecs", "weights", "n", "sse"])

    return blocks.groupBy("task").cogroup(delivered.groupBy("block")).applyInPandas(
        run, "kind string, shard long, ids binary, vecs binary, weights binary, n long, sse double")


def average_updates(updates: DataFrame) -> DataFrame:
    """The tasks' vectors averaged per id and their towers as a whole, weighted by rows; ids without training rows stay as they are."""
    def average(pdf: pd.DataFrame) -> pd.DataFrame:
        kind, n = pdf["kind"].iloc[0], int(pdf["n"].sum())
        if kind == "tower":
            ids, vecs = b"", (sum(np.frombuffer(v) * w for v, w in zip(pdf["vecs"], pdf["n"])) / max(n, 1)).tobytes()
        else:
            ids, vecs, _ = _averaged([(_ids(i), _vectors(v), np.frombuffer(w)) for i, v, w in zip(pdf["ids"], pdf["vecs"], pdf["weights"])])
            ids, vecs = ids.tobytes(), vecs.tobytes()
        return pd.DataFrame([(kind, pdf["shard"].iloc[0], ids, vecs, n, pdf["sse"].sum())], columns=["kind", "shard", "ids", "vecs", "n", "sse"])

    return updates.groupBy("kind", "shard").applyInPandas(average, VECTORS_SCHEMA)


def held_error(blocks: DataFrame, delivered: DataFrame, tower: Tower, kind: str) -> float:
    """Root mean squared error over the blocks' validation rows, with dropout off; NaN without such rows."""
    flat, n_in = tower.flat(), tower.w1.shape[0]

    def run(block: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        for one in block.itertuples():
            bt, held = _block_batch(one, vectors), np.flatnonzero(np.frombuffer(one.held, dtype=bool))
            t = Tower.from_flat(flat, n_in)
            for rows in np.array_split(held, len(held) // 4096 + 1):
                error = forward(t, model_input(bt, rows, kind)[0], None)[0] - bt.y[rows]
                out.append((len(rows), float(error @ error)))
        return pd.DataFrame(out, columns=["n", "sse"])

    sums = blocks.groupBy("task").cogroup(delivered.groupBy("block")).applyInPandas(run, "n long, sse double")
    n, sse = sums.agg(F.sum("n"), F.sum("sse")).first()
    return float(np.sqrt(sse / n)) if n else float("nan")


def score(rows: DataFrame, tower: Tower, kind: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(uid, bid, y, prediction) and the columns in ``keep``, with dropout off; the tower travels with the function."""
    kept = "".join(f", {c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    flat = tower.flat()
    n_in = tower.w1.shape[0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        t = Tower.from_flat(flat, n_in)
        for pdf in batches:
            if pdf.empty:
                continue
            bt = make_batch(pdf, kind)
            yield pd.DataFrame({"uid": pdf["uid"], "bid": pdf["bid"], "y": pdf["y"], "prediction": predict_rows(bt, t, kind),
                                **{c: pdf[c] for c in keep}})

    return rows.mapInPandas(run, "uid long, bid long, y double, prediction double" + kept)


def best_per_user(pairs: DataFrame, tower: Tower, kind: str, n: int) -> DataFrame:
    """The ``n`` highest predictions per ``user_id`` among ``pairs``, ranked from 1; ties go to the smaller ``book_id``.

    The cut comes right after scoring, so each task shuffles at most ``n`` rows per user.
    """
    by_score = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), F.col("book_id").asc())
    scored = score(pairs, tower, kind, keep=("user_id", "book_id"))
    return scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= n)
