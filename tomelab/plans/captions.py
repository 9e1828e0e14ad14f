"""Caption jobs over the ``captions`` and ``vocab`` tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.operators import captioner as C
from tomelab.operators import images as I
from tomelab.operators import sequences as S
from tomelab.operators import training as TR
from tomelab.session import stage_path, table_done
from tomelab.sources.sinks import materialize, write_table
from tomelab.sources.tables import load

CAPTION_FIT = TR.FitConfig(rule="adam", lr=1e-3, batch_size=25, epochs=25, keep_best=False, save_every=5)
MAX_CAPTION_LENGTH = 30


def decode_captions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.decode_captions(load(spark, tables_dir, "captions"), load(spark, tables_dir, "vocab"))


def next_token_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.next_token_pairs(load(spark, tables_dir, "captions"))


def sequence_loss_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split, the add-one bigram model of the train captions scored as summed token loss per sequence."""
    caps = load(spark, tables_dir, "captions")
    pairs = S.next_token_pairs(caps.select("caption_id", "split", "tokens")).join(caps.select("caption_id", "split"), "caption_id")
    counts = S.bigram_counts(pairs.where(F.col("split") == "train"))
    v = load(spark, tables_dir, "vocab").count()
    out = None
    for split in [r[0] for r in caps.select("split").distinct().collect()]:
        part = S.sequence_loss(pairs.where(F.col("split") == split), counts, v).withColumn("split", F.lit(split))
        out = part if out is None else out.unionByName(part)
    return out.select("split", "n_sequences", "n_tokens", "loss")


def encode_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    v = load(spark, tables_dir, "vocab").count()
    return S.encode_sequences(load(spark, tables_dir, "captions"), S.rnn_weights(v))


def _photo_features(im: np.ndarray) -> np.ndarray:
    """HOG and hue histogram of a photo, resized and centre-cropped to 32x32 first when it is not."""
    if im.shape[:2] != (32, 32):
        im = I.resize_crop_chw(im, 32).transpose(1, 2, 0)
    return I.image_features(im)


def photo_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(image_id, features) of every photo, written once."""
    photos = load(spark, tables_dir, "images").where(F.col("collection") == "photos")
    feats = photos.select("image_id", I.image_udf(_photo_features)(*I.image_cols()).alias("features"))
    return materialize(feats, stage_path(spark, "caption_image_features", tables_dir))


def caption_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captions with their photo's feature vector, packed as x = [features, token ids]."""
    caps = load(spark, tables_dir, "captions")
    feats = photo_feature_table(spark, tables_dir)
    return caps.join(feats, "image_id").select(
        F.col("caption_id").alias("row_id"), "split",
        F.concat("features", F.transform("tokens", lambda t: t.cast("double"))).alias("x"),
        F.lit(0).alias("y"),
    )


def caption_model(spark: SparkSession, tables_dir: str) -> tuple[str, C.CaptionModel, dict, DataFrame]:
    """Train the caption model once per input folder and code; return (folder, model, parameters, history)."""
    rows = caption_rows(spark, tables_dir).cache()
    first = rows.select("x").first()
    seq_len = load(spark, tables_dir, "captions").select(F.max(F.size("tokens"))).first()[0]
    vocab = load(spark, tables_dir, "vocab").agg(F.max("token_id")).first()[0] + 1
    model = C.CaptionModel(feature_dim=len(first["x"]) - seq_len, vocab_size=vocab, seq_len=seq_len)
    folder = stage_path(spark, "caption_model", tables_dir, model, CAPTION_FIT)
    if not table_done(spark, folder + "/history"):
        params, history = TR.fit(spark, rows.where(F.col("split") == "train"),
                                 rows.where(F.col("split").isin("train", "val")), model, CAPTION_FIT, folder + "/run")
        TR.save_params(spark, params, folder + "/model")
        write_table(history.select("epoch", "split", "loss"), folder + "/history", overwrite=True)
    rows.unpersist()
    return folder, model, TR.load_params(spark, folder + "/model"), spark.read.parquet(folder + "/history")


def fit_captioner_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teacher-forced training of the caption model; loss per caption for each epoch and split."""
    return caption_model(spark, tables_dir)[3]


def unigram_caption_loss(captions: DataFrame) -> DataFrame:
    """One row (n_captions, n_tokens, loss): the loss per caption of predicting every
    non-padding target token from those targets' own frequencies."""
    tgt = captions.select(F.posexplode("tokens").alias("pos", "tok")).where((F.col("pos") > 0) & (F.col("tok") != C.NULL))
    counts = tgt.groupBy("tok").agg(F.count(F.lit(1)).cast("double").alias("c"))
    total = counts.agg(F.sum("c").alias("t"))
    nll = counts.join(F.broadcast(total), how="cross").groupBy("t").agg(
        F.sum(-F.col("c") * F.log(F.col("c") / F.col("t"))).alias("nll")
    )
    n = captions.agg(F.count(F.lit(1)).alias("n_captions"))
    return nll.join(n, how="cross").select(
        "n_captions", F.col("t").cast("long").alias("n_tokens"), (F.col("nll") / F.col("n_captions")).alias("loss")
    )


def caption_token_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar a caption model must beat: train-split loss per caption of token-frequency predictions."""
    train = load(spark, tables_dir, "captions").where(F.col("split") == "train")
    return unigram_caption_loss(train).select(F.lit("train").alias("split"), "*")


def generate_captions_job(spark: SparkSession, tables_dir: str, max_length: int = MAX_CAPTION_LENGTH) -> DataFrame:
    """Greedy captions of every photo from its features, as token ids and decoded text."""
    _, model, params, _ = caption_model(spark, tables_dir)
    bc = spark.sparkContext.broadcast(params)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            feats = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            toks = model.generate(p, feats, max_length)
            yield pd.DataFrame({"image_id": pdf["image_id"].to_numpy(), "tokens": list(toks.astype(np.int32))})

    gen = photo_feature_table(spark, tables_dir).mapInPandas(run, "image_id long, tokens array<int>")
    words, ids = S.vocab_map(load(spark, tables_dir, "vocab"))
    text = S.decode_tokens(F.col("tokens"), words, ids.get(S.NULL_WORD, 0), ids.get(S.END_WORD, 2))
    return gen.select("image_id", "tokens", text.alias("caption"))


DECODE_CAPTIONS_SQL = """
WITH t AS (SELECT caption_id, tokens, list_position(tokens, 2) AS e FROM captions),
u AS (SELECT caption_id, unnest(CASE WHEN e IS NOT NULL AND e > 0 THEN tokens[1:e] ELSE tokens END) AS tok,
             generate_subscripts(CASE WHEN e IS NOT NULL AND e > 0 THEN tokens[1:e] ELSE tokens END, 1) AS pos FROM t)
SELECT u.caption_id, coalesce(string_agg(coalesce(v.word, '<UNK>'), ' ' ORDER BY pos) FILTER (WHERE tok <> 0), '') AS text
FROM u LEFT JOIN vocab v ON v.token_id = u.tok GROUP BY u.caption_id
"""


CAPTION_TOKEN_BASELINE_SQL = """
WITH c AS (SELECT caption_id, tokens FROM captions WHERE split = 'train'),
t AS (SELECT unnest(tokens[2:]) AS tok FROM c),
k AS (SELECT tok, count(*)::DOUBLE AS n FROM t WHERE tok <> 0 GROUP BY tok),
s AS (SELECT sum(n) AS total FROM k)
SELECT 'train' AS split, (SELECT count(*) FROM c) AS n_captions, CAST(s.total AS BIGINT) AS n_tokens,
       sum(-k.n * ln(k.n / s.total)) / (SELECT count(*) FROM c) AS loss
FROM k, s GROUP BY s.total
"""
