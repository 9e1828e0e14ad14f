"""From raw documents to packed training sequences, in stages that are each written and read again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.llm.fertility import judge_quality
from tomelab.llm.line_templates import drop_recurring_lines
from tomelab.llm.mixing import TARGETS, copies, label_domains, mix_documents
from tomelab.llm.packing import pack_documents
from tomelab.llm.simhash import near_duplicates
from tomelab.llm.tasks import read_table, write_stage


def row_name() -> Column:
    """Names a row by what is in it, as ids may repeat or be null; only equal rows share a name."""
    return F.xxhash64("doc_id", "text", "lang")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    kept = judge_quality(docs.withColumn("doc_id", row_name())).filter("kept").select(F.col("doc_id").alias("row"))
    return docs.withColumn("row", row_name()).join(kept, "row", "left_semi").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier document holds; those of which nothing is left are the copies' husks and go."""
    cleaned = drop_recurring_lines(docs, count_as="dropped_lines")
    left = cleaned.filter((F.col("dropped_lines") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row, one with the smallest id, of each group of near duplicates."""
    rows = docs.withColumn("row", row_name())
    groups = near_duplicates(docs.withColumn("doc_id", row_name()), shingle_words=3, max_distance=2).select(F.col("doc_id").alias("row"), "component_id")
    first = rows.select("row", "doc_id").distinct().join(groups.distinct(), "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    )
    return rows.dropDuplicates(["row"]).join(first.select("first.row"), "row", "left_semi").select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as many times as brings the domains to their target weights."""
    labels = label_domains(read_table(spark, tables_dir, "labels"))
    rows = docs.withColumn("row", row_name())
    rates = mix_documents(rows, labels, list(TARGETS.values()), key="row").select(F.col("doc_id").alias("row"), "rate").dropDuplicates(["row"])
    times = rows.join(rates, "row").withColumn("copies", copies(F.col("rate"), F.coalesce("doc_id", "row"))).filter("copies > 0")
    return times.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, placed in sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("domain mixing", mix_domains),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each starting from what the one before has written."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_stage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
