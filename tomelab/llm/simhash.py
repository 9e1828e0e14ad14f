"""Near-duplicate documents by SimHash fingerprints, joined by the general pigeonhole principle.

Two 64-bit fingerprints that differ in at most t bits must, for any split of the bits into
m parts with limits whose sum is t - m + 1, differ within the limit in some part.  Parts
group bits that vary together; the limits, which may leave a part out, are those that
promise the fewest candidates on this table.  Candidates are then checked on all bits.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tomelab.llm.components import connected_components
from tomelab.llm.tasks import map_columns, read_table, write_stage

BITS = 64
SEED = 42
#: Fingerprints in one bucket up to which all its pairs are compared; fuller buckets are linked through shared neighbours.
PAIRED_BUCKET = 64


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 4096):
        block = hashes[start:start + 4096]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle_words: int):
    return lambda ids, texts: {"doc_id": ids, "fp": [fingerprint(t, shingle_words) for t in texts]}


def _count_bits():
    """Adds up, over a task's rows, how often each pair of bits is set together."""

    def run(fps):
        words = np.array(fps, "<i8")
        bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        return {"n": [len(fps)], "together": [(bits.T @ bits).astype(np.int64).ravel().tolist()]}

    return run


def bit_statistics(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each pair of bits, in how many both are set."""
    parts = map_columns(fingerprints.select("fp"), _count_bits, "n long, together array<long>")
    sums = parts.select("n", F.posexplode("together").alias("at", "times")).groupBy("at").agg(F.sum("times"), F.sum("n")).collect()
    together = np.zeros(BITS * BITS)
    for at, times, _ in sums:
        together[at] = times
    return (sums[0][2] if sums else 0), together.reshape(BITS, BITS)


def group_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of nearly equal size, each growing by the bit that varies most with it."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        group = [free.pop(0)]
        while len(group) < (BITS - sum(map(len, groups))) // (parts - k):
            best = max(free, key=lambda b: (related[b, group].sum(), -b))
            free.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    """The signed 64-bit number with the given bits set."""
    number = sum(1 << b for b in bits)
    return number - (1 << BITS) if number >> (BITS - 1) else number


def _masks(bits: list[int], radius: int) -> Column:
    """An array of the numbers with at most ``radius`` of the given bits set."""
    return F.array(*[F.lit(_signed(c)).cast("long") for r in range(radius + 1) for c in combinations(bits, r)])


def _buckets(fingerprints: DataFrame, groups: list[list[int]], used: list[int]) -> DataFrame:
    """One row per fingerprint and used group: the group's bits of the fingerprint name the bucket."""
    keys = [F.struct(F.lit(g).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(groups[g]))).alias("value")) for g in used]
    return fingerprints.select("node", "fp", F.explode(F.array(*keys)).alias("key")).select("node", "fp", "key.part", "key.value")


def estimate_candidates(fingerprints: DataFrame, groups: list[list[int]], n: int, together: np.ndarray, max_distance: int) -> np.ndarray:
    """Expected candidate pairs of each group for the limits -1 (left out), 0, ... ``max_distance``.

    Pairs that agree on a whole group are counted; how many more come with one further
    differing bit follows from how often single bits differ.
    """
    shares = np.diag(together) / max(n, 1)
    costs = np.zeros((len(groups), max_distance + 2))
    sizes = _buckets(fingerprints, groups, list(range(len(groups)))).groupBy("part", "value").count()
    equal = dict(sizes.groupBy("part").agg(F.sum(F.col("count").cast("double") * F.col("count"))).collect())
    for g, bits in enumerate(groups):
        odds = [1.0] + [0.0] * max_distance
        for b in bits:
            differ = 2 * shares[b] * (1 - shares[b])
            ratio = differ / max(1 - differ, 1e-9)
            odds = [odds[r] + (ratio * odds[r - 1] if r else 0) for r in range(max_distance + 1)]
        costs[g, 1:] = equal.get(g, 0.0) * np.cumsum(odds)
    return costs


def allocate_limits(costs: np.ndarray, max_distance: int) -> list[int]:
    """The limits per group, -1 for one left out, with the least expected candidates.

    Each group takes ``limit + 1`` units of ``max_distance + 1`` in all, the fewest that
    still find every pair; dynamic programming over groups and units picks the split.
    """
    units = max_distance + 1
    best = {0: (0.0, [])}
    for row in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, limits) in best.items():
            for more in range(units - used + 1):
                option = (cost + row[more], [*limits, more - 1])
                if used + more not in reached or option < reached[used + more]:
                    reached[used + more] = option
        best = reached
    return best[units][1]


def link_fingerprints(fingerprints: DataFrame, max_distance: int = 2, parts: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect every two of ``fingerprints(node, fp)`` with at most ``max_distance`` differing bits.

    The fingerprints are distinct.  Pairs in buckets of moderate size are compared.  In
    fuller buckets, where pairs would grow with the square, fingerprints are linked through
    the numbers half the distance away that they share: at most 65 fingerprints share one
    when the distance is 2, and each is linked to the smallest node among them.  Links are
    then fewer than the near pairs, yet connect the same fingerprints.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even")
    n, together = bit_statistics(fingerprints)
    groups = group_bits(n, together, parts)
    limits = allocate_limits(estimate_candidates(fingerprints, groups, n, together, max_distance), max_distance)
    used = [g for g, limit in enumerate(limits) if limit >= 0]
    buckets = _buckets(fingerprints, groups, used)
    sizes = buckets.groupBy("part", "value").agg((F.count("*") > PAIRED_BUCKET).alias("full"), F.count("*").alias("size")).filter("size > 1 or part in (%s)" % ",".join(str(g) for g in [-1, *used] if g < 0 or limits[g] > 0))
    sized = write_stage(buckets.join(sizes, ["part", "value"]), "buckets")

    masks = F.element_at(F.create_map(*[x for g in used for x in (F.lit(g), _masks(groups[g], limits[g]))]), F.col("part"))
    probes = sized.select("part", F.explode(masks).alias("mask"), "value", F.col("node").alias("a"), F.col("fp").alias("fp_a"), F.col("full").alias("full_a"))
    probes = probes.withColumn("value", F.col("value").bitwiseXOR(F.col("mask")))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("fp_a"))) <= max_distance
    pairs = probes.join(sized, ["part", "value"]).filter((F.col("a") < F.col("node")) & near & ~(F.col("full") & F.col("full_a")))

    crowded = sized.filter("full").select("node", "fp").distinct()
    shared = crowded.select("node", F.explode(_masks(list(range(BITS)), max_distance // 2)).alias("mask"), "fp").select(
        "node", F.col("fp").bitwiseXOR(F.col("mask")).alias("between")
    )
    least = F.min("node").over(Window.partitionBy("between"))
    return pairs.select("a", F.col("node").alias("b")).union(
        shared.select(F.col("node").alias("a"), least.alias("b")).filter("a <> b")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``documents``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and
    ``component_id`` is the smallest doc_id that links lead to, null where all are null.  A
    null or blank text has fingerprint zero.  Equal fingerprints count once in the search, so copies cost nothing;
    repeated rows come back repeated.  An empty table gives an empty result.
    """
    prints = write_stage(
        map_columns(documents.select("doc_id", "text"), partial(_fingerprints, shingle_words), "doc_id long, fp long"),
        "fingerprints",
    )
    distinct = write_stage(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    reached = connected_components(link_fingerprints(distinct.select(F.col("fp").alias("node"), "fp"), max_distance))
    placed = write_stage(distinct.join(reached, distinct["fp"] == reached["node"], "left").select("fp", "least", F.coalesce("component", "fp").alias("component")), "fingerprint-components")
    classes = placed.join(placed.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("fp", "component_id")
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every row of ``documents``."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
