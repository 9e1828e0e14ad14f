"""Per-book sentiment statistics kept current as review files arrive.

A file stream of raw reviews is scored in-row (the lexicon is static and embedded in
the plan), redelivered reviews are dropped by a streaming de-duplication on
review_id, and a streaming aggregation keeps the per-book sums.  Both state stores
live in the checkpoint, so a restart resumes from the last committed batch and no
review is counted twice.  Each batch rewrites the (book-sized) result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomelab.operators import sentiment
from tomelab.sources.sinks import latest_batch
from tomelab.sources.tables import SCHEMAS

RESULT_COLUMNS = [
    "book_id", "review_count", "total_vote_sum", "rating_sum", "compound_sentiment_score_sum",
    "weighted_compound_sentiment_score_sum", "weighted_compound_sentiment_score_avg",
]


def review_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["reviews"]).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def run_book_sentiment_stream(
    spark: SparkSession, folder: str, lexicon: DataFrame, result_path: str, checkpoint: str,
    glob: str = "*.parquet", max_files: int | None = None,
) -> DataFrame:
    """Process every file now in ``folder`` (resuming from ``checkpoint``) and return the result table."""
    scored = sentiment.score_review_sentiment(review_stream(spark, folder, glob, max_files), lexicon)
    stats = sentiment.book_sentiment_stats(scored).select(*RESULT_COLUMNS)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch writes the complete result into its own folder; a retried batch
        # rewrites only that folder, and earlier results are never replaced.
        batch.write.mode("overwrite").parquet(f"{result_path}/batch={batch_id}")

    query = (
        stats.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_batch(spark, result_path)

