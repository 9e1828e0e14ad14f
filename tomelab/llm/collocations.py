"""Mine phrases whose words keep company, by partitioned frequent-phrase counting.

Spark deals each language's text into shards that fit in a task.  A phrase with enough
occurrences in all is frequent in some shard at that shard's share of the limit, so each
shard is mined completely at its lowered limit; the phrases found are the candidates, which
all shards then count exactly.  Words and pairs go first: longer phrases are mined only
where all their pairs are frequent.  Candidates reach the shards as a bitmap of bounded size;
a phrase let through by chance is counted like any other and goes for want of occurrences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tomelab.functions.common import rows_at_a_time
from tomelab.llm.tasks import read_table, write_stage

#: Text bytes of a shard, on average; a task holds one shard at a time.
SHARD_BYTES = 8_000_000
#: Bits of the largest candidate bitmap (16 MB), and bits per candidate in smaller ones.
MOST_BITS = 1 << 27
BITS_EACH = 32

#: Capitals become small letters, and what parts phrases a line break.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
_ODD = 0x9E3779B97F4A7C15


class Bitmap:
    """A set of hashes that may also seem to hold others."""

    def __init__(self, hashes: DataFrame):
        """``hashes`` has one column, ``hash``; at most ``MOST_BITS`` bits reach the driver."""
        wanted = hashes.count() * BITS_EACH
        bits = min(MOST_BITS.bit_length() - 1, max(10, wanted.bit_length()))
        at = f"shiftrightunsigned(hash, {64 - bits})"
        cells = hashes.selectExpr(f"{at} div 64 as cell", f"shiftleft(1L, cast({at} % 64 as int)) as bit")
        found = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
        self._shift = np.uint64(64 - bits)
        self._cells = np.zeros(1 << bits - 6, np.int64)
        self._cells[found["cell"].to_numpy()] = found["bits"].to_numpy()

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> self._shift
        return self._cells.view(np.uint64)[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1


def _pack(table: pa.Table) -> pa.Table:
    """Turn a shard's texts into numbers: its distinct words, their hashes and the text as word numbers, 0 where phrases end."""
    lang = table["lang"][0].as_py()
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[b"."]
    parts = []
    for text in table["text"].cast(pa.large_binary()):
        tokens = (text.as_py() or b"").translate(_PLAIN).replace(b"\n", b" . ").split()
        parts.append(np.fromiter(map(numbers.__getitem__, tokens), np.int32, len(tokens)))
        parts.append(np.zeros(1, np.int32))
    ids = np.concatenate(parts)
    seed = xxhash.xxh64_intdigest(lang.encode())
    hashes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in numbers), np.uint64, len(numbers))
    return pa.table({
        "lang": [lang], "volume": pa.array([pc.sum(table["volume"]).as_py()], pa.int64()), "n_words": pa.array([int((ids > 0).sum())], pa.int64()),
        "words": [b" ".join(numbers)], "hashes": [hashes.tobytes()], "ids": [ids.tobytes()],
    })


def _shards(documents: DataFrame) -> DataFrame:
    """The packed shards, each of one language, with the language's ``total`` volume."""
    volume = (F.octet_length("text") + 1).alias("volume")
    texts = documents.filter("text is not null").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text", volume, F.xxhash64("doc_id", "text").alias("deal"))
    totals = write_stage(texts.groupBy("lang").agg(F.sum("volume").alias("total")), "language-volumes")
    dealt = texts.join(totals, "lang").withColumn("shard", F.pmod("deal", F.ceil(F.col("total") / SHARD_BYTES)))
    packed = dealt.select("lang", "shard", "text", "volume").groupBy("lang", "shard").applyInArrow(
        _pack, "lang string, volume long, n_words long, words binary, hashes binary, ids binary"
    )
    return write_stage(packed, "phrase-shards")


class _Shard:
    """A packed shard inside a task."""

    def __init__(self, words: pa.Scalar, hashes: pa.Scalar, ids: pa.Scalar):
        self._words = words
        self._hashes = np.frombuffer(hashes.as_buffer(), np.uint64)
        self._ids = np.frombuffer(ids.as_buffer(), np.int32)

    def phrases(self, longest: int, keep: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, places and hashes of the phrases that ``keep`` lets pass, shortest first.

        A phrase is looked at only when the two phrases that lack its first or last word have passed.
        """
        places = np.flatnonzero(self._ids).astype(np.int32)
        found = self._hashes[self._ids[places]]
        for length in range(1, longest + 1):
            kept = keep(length, found)
            places, found = places[kept], found[kept]
            yield length, places, found
            passed = np.zeros(len(self._ids) + 1, bool)
            passed[places] = True
            longer = passed[places + 1]
            places = places[longer]
            found = found[longer] * np.uint64(_ODD) + self._hashes[self._ids[places + length]]

    def texts(self, places: np.ndarray, length: int) -> list[str]:
        words = self._words.as_py().split(b" ")
        return [b" ".join([words[i] for i in self._ids[at:at + length]]).decode("utf-8", "replace") for at in places]


def _each_shard(shards: DataFrame, extra: list[str], task: Callable[..., Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                values = [column[row] for column in batch.columns]
                yield from task(_Shard(*values[:3]), *[v.as_py() for v in values[3:]])

    return shards.select("words", "hashes", "ids", *extra).mapInArrow(run, schema)


def _candidates(shards: DataFrame, lengths: range, least: int, known: Bitmap | None) -> DataFrame:
    """``(hash)`` of the phrases that may occur ``least`` times in all.

    A shard reports what reaches its share of ``least``; what it doesn't report occurs at most
    ``hidden`` times there.  Reports and what may be hidden elsewhere must reach ``least``.
    """
    share = shards.withColumn("hidden", F.ceil(least * F.col("volume") / F.col("total")) - 1)
    hidden = write_stage(share.groupBy("lang").agg(F.sum("hidden").alias("all_hidden")), "hidden-occurrences")
    known = known and shards.sparkSession.sparkContext.broadcast(known)

    def mine(shard: _Shard, hidden: int, all_hidden: int) -> Iterator[pa.RecordBatch]:
        counted = {}

        def keep(length: int, hashes: np.ndarray) -> np.ndarray:
            if length < lengths.start:
                return known.value.has(hashes)
            distinct, times = np.unique(hashes, return_counts=True)
            often = times > hidden
            distinct, times = counted[length] = distinct[often], times[often]
            if not len(distinct):
                return np.zeros(len(hashes), bool)
            return distinct[np.minimum(np.searchsorted(distinct, hashes), len(distinct) - 1)] == hashes

        for length, *_ in shard.phrases(lengths.stop - 1, keep):
            if length in lengths:
                hashes, times = counted.pop(length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(times), pa.array(np.full(len(times), hidden)), pa.array(np.full(len(times), all_hidden))],
                    ["hash", "times", "hidden", "all_hidden"],
                )

    found = _each_shard(share.join(hidden, "lang"), ["hidden", "all_hidden"], mine, "hash long, times long, hidden long, all_hidden long")
    return found.groupBy("hash").agg(F.sum(F.col("times") - F.col("hidden")).alias("above"), F.max("all_hidden").alias("all_hidden")).filter(
        F.col("above") + F.col("all_hidden") >= least
    ).select("hash")


def _counted(shards: DataFrame, lengths: range, least: int, known: Bitmap | None, candidates: Bitmap) -> DataFrame:
    """``(lang, phrase, size, hash, times)`` of the candidates that do occur ``least`` times."""
    filters = shards.sparkSession.sparkContext.broadcast((known, candidates))

    def count(shard: _Shard, lang: str) -> Iterator[pa.RecordBatch]:
        known, candidates = filters.value
        for length, places, hashes in shard.phrases(lengths.stop - 1, lambda size, h: (known if size < lengths.start else candidates).has(h)):
            if length in lengths and len(places):
                distinct, first, times = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(times)), pa.array(shard.texts(places[first], length)), pa.array(np.full(len(times), length, np.int32)),
                    pa.array(distinct.view(np.int64)), pa.array(times),
                ], ["lang", "phrase", "size", "hash", "times"])

    found = _each_shard(shards, ["lang"], count, "lang string, phrase string, size int, hash long, times long")
    return found.groupBy("lang", "phrase", "size", "hash").agg(F.sum("times").alias("times")).filter(F.col("times") >= least)


def frequent_phrases(documents: DataFrame, least: int, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, size, times)`` of every phrase with ``least`` occurrences or more, and ``(lang, n)``, all words per language.

    Words are parted by blanks and tabs, phrases also by ``.,;:!?`` and line breaks; ASCII
    capitals count as small letters.  Occurrences may overlap.  Null texts count as empty, a
    null ``lang`` as ``und``; repeated rows count as often as they occur.
    """
    shards = _shards(documents)
    totals = shards.groupBy("lang").agg(F.sum("n_words").alias("n"), F.sum("volume").alias("total"))
    totals = write_stage(totals, "language-words")
    shards = shards.join(totals.select("lang", "total"), "lang")
    known, found = None, None
    for lengths in (range(1, 3), range(3, longest + 1)):
        with rows_at_a_time(documents.sparkSession, 1):  # a row is a whole shard
            hashes = write_stage(_candidates(shards, lengths, least, known), "phrase-candidates")
        candidates = Bitmap(hashes)
        with rows_at_a_time(documents.sparkSession, 1):
            counted = write_stage(_counted(shards, lengths, least, known, candidates), "frequent-phrases")
        found = counted if found is None else found.union(counted)
        known = Bitmap(counted.select("hash")) if known is None else known
    return found.drop("hash"), totals.select("lang", "n")


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Score phrases of two words or more by how much likelier they are than their two parts meeting by chance.

    Takes what ``frequent_phrases`` returns.  The score is ``1000 * a * n / (l * r)``, rounded
    down, at the cut that gives the lowest one, with ``a``, ``l`` and ``r`` the occurrences of the
    phrase and its parts; ties go to the shortest first part.  A phrase that a longer one
    always surrounds is left out.
    """
    several = phrases.filter("size > 1").withColumnRenamed("times", "a")
    cuts = several.select("lang", "phrase", "a", F.split("phrase", " ").alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    parts = cuts.select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("rest"),
    )
    times = phrases.select("lang", "phrase", "times")
    both = parts.join(times.toDF("lang", "first", "l"), ["lang", "first"]).join(times.toDF("lang", "rest", "r"), ["lang", "rest"]).join(words, "lang")
    wide = {name: F.col(name).cast("decimal(19,0)") for name in "anlr"}
    both = both.select("*", (F.lit(1000).cast("decimal(4,0)") * wide["a"]).cast("decimal(19,0)").alias("grown"), (wide["l"] * wide["r"]).alias("chance"), wide["n"].alias("all"))
    scored = both.withColumn("score", F.expr("cast(grown * all as decimal(38,0)) div chance"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")).select("lang", "phrase", "best.*")
    longer = several.filter("size > 2").select("lang", F.split("phrase", " ").alias("words"), "a")
    inner = [F.array_join(F.slice("words", F.lit(start), F.size("words") - 1), " ") for start in (1, 2)]
    around = longer.select("lang", F.explode(F.array(*inner)).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    return best.join(around, ["lang", "phrase"], "left").filter("around is null or around < a").select("lang", "phrase", "a", "l", "r", "n", "score")


def top_collocations(documents: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``most`` highest-scoring phrases of two to five words.

    Ties go to the more frequent phrase, then to the first in byte order.  A language without
    phrases of ``least`` occurrences has no rows.
    """
    scored = score_phrases(*frequent_phrases(documents, least))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    ranked = scored.withColumn("rank", some).filter(F.col("rank") <= most).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return ranked.filter(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language in ``documents``."""
    return top_collocations(read_table(spark, tables_dir, "documents"))
