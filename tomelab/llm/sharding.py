"""Sharding by jump consistent hashing, in DataFrame expressions alone.

A key's shard among n is found by jumping: from shard b the next jump leads to
floor((b + 1) / r), where r is a random number in (0, 1] that key and b decide; the last
jump below n counts.  The shard depends on the key and n only, no table of shards is kept,
and when one more shard is added, a key stays where it is or moves to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tomelab.llm.tasks import read_table

#: Jumps taken before asking whether a key needs more; the expected number is the logarithm of the shard count.
FIRST_JUMPS = 64
#: Rows that one task numbers at a time.
ROWS_PER_BLOCK = 100_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key.  Equal keys share a shard, and so do all null keys."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(float(1 << 31))
        target = F.least(F.floor((state["next"] + 1) / draw), F.lit(shards))
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), target.cast("long").alias("next"))).otherwise(state)

    def jumps(start: Column, most: Column) -> Column:
        return F.aggregate(most, start, jump)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    state = jumps(start, F.sequence(F.lit(1), F.lit(min(shards, FIRST_JUMPS))))
    if shards > FIRST_JUMPS:
        rest = F.when(state["next"] < shards, F.sequence(F.lit(1), F.lit(shards))).otherwise(F.array().cast("array<int>"))
        state = jumps(state, rest)
    return state["shard"].cast("int")


def number_slots(rows: DataFrame, shard: str, key: str) -> DataFrame:
    """Add ``slot``: each shard's rows numbered without a gap from 0, in blocks that hash buckets of the rows form.

    A shard's rows are never sorted in one task: blocks are counted first, and each block
    numbers its rows from the sum of the blocks before it.
    """
    blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    dealt = rows.withColumn("slot_block", F.pmod(F.xxhash64(F.lit("slot"), *rows.columns), F.lit(blocks)))
    sizes = dealt.groupBy(F.col(shard).alias("slot_block_shard"), F.col("slot_block").alias("slot_block_at")).count()
    before = F.sum("count").over(Window.partitionBy("slot_block_shard").orderBy("slot_block_at")) - F.col("count")
    starts = sizes.select("slot_block_shard", "slot_block_at", before.alias("slot_start"))
    within = F.row_number().over(Window.partitionBy(shard, "slot_block").orderBy(key)) - 1
    return (
        dealt.withColumn("slot", within)
        .join(starts, (F.col(shard) == F.col("slot_block_shard")) & (F.col("slot_block") == F.col("slot_block_at")))
        .withColumn("slot", F.col("slot") + F.col("slot_start"))
        .drop("slot_block", "slot_block_shard", "slot_block_at", "slot_start")
    )


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """``documents`` with ``shard`` and, for the day one more shard is added, ``grown_shard``; by ``doc_id``.

    Row-local: nothing is shuffled.  Columns of these names are replaced.
    """
    return documents.withColumns({
        "shard": jump_shard(F.col("doc_id"), shards), "grown_shard": jump_shard(F.col("doc_id"), shards + 1)
    })


def write_shards(documents: DataFrame, shards: int, path: str) -> None:
    """Write ``documents`` below the new folder ``path``, one subfolder ``shard=n`` each, from many tasks per shard."""
    shard_documents(documents, shards).drop("grown_shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard, slot and size of every row of ``documents`` for eight shards, and its shard among nine."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return number_slots(shard_documents(sized, 8), "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard"
    )
