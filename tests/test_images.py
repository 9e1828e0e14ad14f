"""Image jobs against per-pixel loops, known values and round trips."""

import colorsys

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tomelab.operators import images as I
from tomelab.sources.readers import pixel_values
from tomelab.sources.tables import load


def _photos(d):
    rows = duck(d).execute(
        "SELECT image_id, height, width, channels, pixels FROM images WHERE collection = 'photos' ORDER BY image_id"
    ).fetchall()
    return {r[0]: np.frombuffer(r[4], dtype=np.uint8).astype(float).reshape(r[1], r[2], r[3]) for r in rows}


def _hog_loops(g):
    h, w = g.shape
    out = []
    for j in range(w // 8):
        for i in range(h // 8):
            cellv = [0.0] * 9
            for r in range(i * 8, i * 8 + 8):
                for c in range(j * 8, j * 8 + 8):
                    gx = g[r, c + 1] - g[r, c] if c + 1 < w else 0.0
                    gy = g[r + 1, c] - g[r, c] if r + 1 < h else 0.0
                    a = np.degrees(np.arctan2(gy, gx + 1e-15)) + 90
                    for b in range(9):
                        if 20 * b <= a < 20 * b + 20 and a > 0:
                            cellv[b] += np.hypot(gx, gy)
            out += [v / 64 for v in cellv]
    return np.array(out)


def test_conv_and_pool_golden_values():
    x = np.linspace(-0.1, 0.5, 2 * 3 * 4 * 4).reshape(2, 3, 4, 4)
    w = np.linspace(-0.2, 0.3, 3 * 3 * 4 * 4).reshape(3, 3, 4, 4)
    b = np.linspace(-0.1, 0.2, 3)
    out = I.conv2d(x[0], w, b, stride=2, pad=1)
    assert np.allclose(out[0, 0], [-0.08759809, -0.10987781], atol=1e-8)
    xp = np.linspace(-0.3, 0.4, 2 * 3 * 4 * 4).reshape(2, 3, 4, 4)
    assert np.allclose(I.max_pool(xp[0])[0, 0], [-0.26315789, -0.24842105], atol=1e-8)


def test_normalize_round_trip_is_exact(spark, sf01):
    photos = load(spark, sf01, "images").where("collection = 'photos'").withColumn("pixels", pixel_values())
    back = photos.select("pixels", I.denormalize_values(I.normalize_values(F.col("pixels"))).alias("back"))
    for r in back.collect():
        assert list(r.back) == list(r.pixels)


def test_photos_of_other_sizes_are_resized(spark):
    rng = np.random.default_rng(5)
    square, wide = rng.integers(0, 256, (32, 32, 3), np.uint8), rng.integers(0, 256, (24, 40, 3), np.uint8)
    rows = [(1, "photos", 32, 32, 3, square.tobytes()), (2, "photos", 24, 40, 3, wide.tobytes()), (3, "digits", 32, 32, 1, bytes(1024))]
    table = spark.createDataFrame(rows, "image_id long, collection string, height int, width int, channels int, pixels binary")
    got = {r.image_id: r for r in I.same_size_photos(table).collect()}
    assert got.keys() == {1, 2} and bytes(got[1].pixels) == square.tobytes() and (got[2].height, got[2].width) == (32, 32)
    resized = np.frombuffer(bytes(got[2].pixels), np.uint8).reshape(32, 32, 3)
    assert np.array_equal(resized.transpose(2, 0, 1), I.resize_crop_chw(wide))


def test_decoding_pixels_needs_no_python_task(spark):
    every_byte = bytes(range(256))
    stored = spark.createDataFrame([(1, every_byte), (2, b""), (3, None)], "image_id int, pixels binary")
    decoded = stored.select("image_id", pixel_values().alias("values"))
    assert "Python" not in decoded._jdf.queryExecution().executedPlan().toString()
    assert {r.image_id: r["values"] for r in decoded.collect()} == {1: [float(b) for b in every_byte], 2: [], 3: None}


def test_results_of_images_leave_in_small_parts():
    n = 2 * I.IMAGES_AT_A_TIME + 3
    columns = pd.Series([bytes([i % 256] * 4) for i in range(n)]), pd.Series([2] * n), pd.Series([2] * n), pd.Series([1] * n)
    parts = list(I.image_udf(lambda im: im.ravel()).func(iter([columns])))
    assert max(map(len, parts)) == I.IMAGES_AT_A_TIME
    assert [values[0] for part in parts for values in part] == [i % 256 for i in range(n)]
