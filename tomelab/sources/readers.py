"""Readers of the labelled-point, wide-vector, image and caption tables as feature rows.

Pixels are stored as bytes; they are decoded to 0-255 values by column expressions, so
an image's numbers take memory for one row at a time and never pass through Python.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tomelab.functions.common import bounded_broadcast


def pixel_values(col: str = "pixels", as_type: str = "double"):
    """Each byte of a binary column as a number from 0 to 255; in ISO-8859-1 every byte is the letter of that code."""
    letters = F.split(F.decode(F.col(col), "ISO-8859-1"), "")
    values = F.transform(letters, lambda letter: F.ascii(letter).cast(as_type))
    no_values = F.array().cast(f"array<{as_type}>")
    return F.when(F.octet_length(col) > 0, values).when(F.col(col).isNotNull(), no_values)


def read_labeled_points(points: DataFrame, source: str = "ds1", split: str = "train") -> DataFrame:
    """(point_id, features [x_1, x_2], label) of one dataset and split; nulls stay in place."""
    return points.where((F.col("source") == source) & (F.col("split") == split)).select(
        "point_id", F.array("x_1", "x_2").alias("features"), F.col("y").alias("label")
    )


def read_wide_vectors(wide: DataFrame, split: str = "train") -> DataFrame:
    return wide.where(F.col("split") == split).select("row_id", F.col("x").alias("features"), F.col("y").alias("target"))


def read_digit_matrix(images: DataFrame) -> DataFrame:
    """Grey digit images as 784-value pixel rows (0-255 doubles) with label and split."""
    return images.where(F.col("collection") == "digits").select(
        "image_id", pixel_values().alias("pixels"), "label", "split"
    )


def read_image_batches(images: DataFrame) -> DataFrame:
    """Colour photos as (height, width, channels, float pixels in stored HWC order)."""
    return images.where(F.col("collection") == "photos").select(
        "image_id", "height", "width", "channels", pixel_values(as_type="float").alias("pixels"), "label", "split"
    )


def caption_dataset(captions: DataFrame, images: DataFrame) -> DataFrame:
    """Each caption with its image's url and pixel vector; captions without an image are dropped."""
    imgs = images.select("image_id", "url", pixel_values(as_type="float").alias("pixels"))
    return captions.join(imgs, "image_id", "inner").select(
        "caption_id", "image_id", "split", "tokens", "url", "pixels"
    )


# ---------------------------------------------------------------- labelled text messages

def label_messages(df: DataFrame, label_col: str = "label", text_col: str = "message", positive: str = "spam") -> DataFrame:
    """0/1 labels from label strings: 1 for ``positive`` (case and surrounding spaces ignored), else 0."""
    is_pos = F.lower(F.trim(F.col(label_col))) == F.lit(positive.lower())
    return df.select(F.when(is_pos, 1).otherwise(0).alias("label"), F.col(text_col).alias("text"))


def read_labeled_messages(spark, path: str, positive: str = "spam") -> DataFrame:
    """Read tab-separated ``label<TAB>message`` files (no header) as (label 0/1, text).

    Messages may be quoted and span lines; every file under ``path`` is read in
    parallel.  Lines without a label field carry no pair and are skipped.
    """
    raw = (
        spark.read.option("sep", "\t").option("header", "false").option("multiLine", "true")
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .schema("label string, message string").csv(path)
    )
    # A tab-separated field is always text: an empty field is an empty message.
    raw = raw.where(F.col("label").isNotNull()).withColumn("message", F.coalesce(F.col("message"), F.lit("")))
    return label_messages(raw, "label", "message", positive)


# ---------------------------------------------------------------- image folders

@pandas_udf(T.BinaryType())
def _to_rgb(data: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
    """Decoded image bytes (BGR or BGRA or grey, row-major) to RGB, HWC bytes."""
    out = []
    for b, hh, ww, cc in zip(data, h, w, c):
        if b is None:
            out.append(None)
            continue
        a = np.frombuffer(b, dtype=np.uint8).reshape(int(hh), int(ww), int(cc))
        rgb = np.repeat(a, 3, axis=2) if cc == 1 else a[:, :, 2::-1]
        out.append(np.ascontiguousarray(rgb).tobytes())
    return pd.Series(out)


def read_class_list(spark, path: str) -> DataFrame:
    """(class_key, class_id, names): one class per line, id = line number from 0.

    A line is ``key`` or ``key<TAB>name, other name``; names are split on commas.
    """
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("_o"), F.col("value"))
    parts = F.split(F.col("value"), "\t", 2)
    names = F.when(F.size(parts) > 1, F.transform(F.split(parts[1], ","), lambda s: F.trim(s))).otherwise(F.array())
    # A class list is one small file; its line order is the class numbering.
    ordered = lines.select(F.trim(parts[0]).alias("class_key"), names.alias("names"), "_o")
    w = Window.orderBy("_o")
    return ordered.where(F.col("class_key") != "").select(
        "class_key", (F.row_number().over(w) - 1).alias("class_id"), "names"
    )


def read_image_folder(spark, root: str, classes: str, annotations: str | None = None) -> DataFrame:
    """Images under ``root`` labelled by their parent folder name or by an annotation file.

    ``classes`` is the class-list file (see ``read_class_list``).  ``annotations``, when
    given, is a tab-separated ``file name<TAB>class key`` file and takes precedence over
    folder names; images whose key is not in the class list get a null label (e.g. an
    unlabelled test folder).  Returns (path, file_name, class_key, label, names, height,
    width, channels = 3, pixels as RGB HWC bytes); grey images are repeated to three
    channels.  Files that are not decodable images are skipped.
    """
    img = spark.read.format("image").option("recursiveFileLookup", "true").option("dropInvalid", "true").load(root)
    origin = F.col("image.origin")
    files = img.select(
        origin.alias("path"),
        F.regexp_extract(origin, r"([^/]+)$", 1).alias("file_name"),
        F.regexp_extract(origin, r"([^/]+)/[^/]+$", 1).alias("folder"),
        F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        _to_rgb(F.col("image.data"), F.col("image.height"), F.col("image.width"), F.col("image.nChannels")).alias("pixels"),
    )
    key = F.col("folder")
    if annotations:
        ann = spark.read.option("sep", "\t").schema("file_name string, ann_key string").csv(annotations)
        files = files.join(bounded_broadcast(ann.dropDuplicates(["file_name"])), "file_name", "left")
        key = F.coalesce(F.col("ann_key"), F.col("folder"))
    cls = bounded_broadcast(read_class_list(spark, classes))
    labelled = files.withColumn("class_key", key).join(cls, "class_key", "left")
    return labelled.select(
        "path", "file_name", "class_key", F.col("class_id").cast("int").alias("label"),
        F.coalesce(F.col("names"), F.array().cast("array<string>")).alias("names"),
        "height", "width", F.lit(3).alias("channels"), "pixels",
    )
