"""Image features and transforms over the image table, one image per row.

Every job here is a narrow map: images are independent, so nothing shuffles.  Simple
per-pixel arithmetic (grey values, normalisation) uses built-in array expressions;
descriptors that need 2-D neighbourhoods (gradients, convolution, pooling,
histograms) run NumPy on each image inside an Arrow-batched ``pandas_udf`` that
decodes the stored bytes directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Grey weights of red, green and blue (blue's weight is .144 here, as in the original descriptor code).
GREY_WEIGHTS = (0.299, 0.587, 0.144)
# Per-channel RGB mean and deviation of the usual image-network normalisation.
NORM_MEAN = (0.485, 0.456, 0.406)
NORM_STD = (0.229, 0.224, 0.225)
# Blur preset: one 3x3 kernel per channel (applied to that channel only).
BLUR_KERNEL = ((1, 2, 1), (2, 188, 2), (1, 2, 1))
BLUR_SCALE = 200.0

DOUBLES = T.ArrayType(T.DoubleType())
# Images whose results a task holds at a time: they can take far more memory than the stored bytes.
IMAGES_AT_A_TIME = 128


def decode(b: bytes, h: int, w: int, c: int) -> np.ndarray:
    """Stored bytes to an (h, w, c) array of 0-255 doubles (row-major, channel last)."""
    return np.frombuffer(b, dtype=np.uint8).astype(np.float64).reshape(h, w, c)


def image_udf(fn, return_type=DOUBLES):
    """Wrap ``fn(image (h, w, c)) -> value`` as a pandas UDF over (pixels, height, width, channels)."""

    @pandas_udf(return_type)
    def apply(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in batches:
            stored = list(zip(*columns))
            for start in range(0, len(stored), IMAGES_AT_A_TIME):
                part = stored[start : start + IMAGES_AT_A_TIME]
                yield pd.Series([None if b is None else fn(decode(b, int(h), int(w), int(c))) for b, h, w, c in part], dtype=object)

    return apply


def image_cols() -> list[Column]:
    return [F.col("pixels"), F.col("height"), F.col("width"), F.col("channels")]


# ---------------------------------------------------------------- grey values (JVM expressions)

def grey_values(pixels: Column, h: Column, w: Column, c: Column, weights=GREY_WEIGHTS) -> Column:
    """Row-major grey values: weighted sum of r, g, b; single-channel input passes through."""
    rgb = F.transform(
        F.sequence(F.lit(0), h * w - F.lit(1)),
        lambda i: pixels[i * 3] * F.lit(weights[0]) + pixels[i * 3 + 1] * F.lit(weights[1]) + pixels[i * 3 + 2] * F.lit(weights[2]),
    )
    return F.when(c == 1, pixels).otherwise(rgb)


def grayscale(images: DataFrame, weights=GREY_WEIGHTS) -> DataFrame:
    """(image_id, height, width, grey) from decoded pixels (array<double> column ``pixels``)."""
    return images.select(
        "image_id", "height", "width",
        grey_values(F.col("pixels"), F.col("height"), F.col("width"), F.col("channels"), weights).alias("grey"),
    )


# ---------------------------------------------------------------- descriptors (NumPy per image)

def _grey(img: np.ndarray, weights=GREY_WEIGHTS) -> np.ndarray:
    if img.shape[2] == 1:
        return img[:, :, 0]
    return img[:, :, 0] * weights[0] + img[:, :, 1] * weights[1] + img[:, :, 2] * weights[2]


def hog(grey: np.ndarray, cell: int = 8, bins: int = 9) -> np.ndarray:
    """Oriented-gradient histogram per cell: forward differences, unsigned angles in 20-degree bins."""
    gx = np.zeros_like(grey)
    gy = np.zeros_like(grey)
    gx[:, :-1] = np.diff(grey, axis=1)
    gy[:-1, :] = np.diff(grey, axis=0)
    mag = np.sqrt(gx ** 2 + gy ** 2)
    ang = np.degrees(np.arctan2(gy, gx + 1e-15)) + 90.0
    nr, nc = grey.shape[0] // cell, grey.shape[1] // cell
    width = 180.0 / bins
    out = np.zeros((nc, nr, bins))
    for b in range(bins):
        inside = (ang >= width * b) & (ang < width * (b + 1)) & (ang > 0)
        m = np.where(inside, mag, 0.0)[: nr * cell, : nc * cell]
        sums = m.reshape(nr, cell, nc, cell).sum(axis=(1, 3)) / (cell * cell)
        out[:, :, b] = sums.T
    return out.ravel()


def hue(img: np.ndarray) -> np.ndarray:
    """Standard RGB-to-HSV hue in [0, 1) per pixel (0 where the pixel is grey)."""
    x = img / 255.0
    r, g, b = x[..., 0], x[..., 1], x[..., 2]
    mx, mn = x.max(-1), x.min(-1)
    delta = mx - mn
    h = np.zeros_like(mx)
    pos = delta > 0
    safe = np.where(pos, delta, 1.0)
    h = np.where(pos & (r == mx), (g - b) / safe, h)
    h = np.where(pos & (g == mx), 2.0 + (b - r) / safe, h)
    h = np.where(pos & (b == mx), 4.0 + (r - g) / safe, h)
    return (h / 6.0) % 1.0


def _shares(values: np.ndarray, bins: int, lo: float, hi: float) -> np.ndarray:
    counts, _ = np.histogram(values.ravel(), bins=bins, range=(lo, hi))
    return counts / max(values.size, 1)


def hue_histogram(img: np.ndarray, bins: int = 10) -> np.ndarray:
    """Shares of pixels per hue bin over [0, 255].

    Integer pixels often give hues exactly on a bin edge (a fifth of the circle is
    51.0); the scaled hue is rounded to 9 decimals so rounding noise of the division
    cannot move such a pixel into the bin below.
    """
    return _shares(np.round(hue(img) * 255.0, 9), bins, 0.0, 255.0)


def channel_histogram(img: np.ndarray, bins: int = 10) -> np.ndarray:
    """Colour: per-channel shares (3 x bins).  Grey: density = share / bin width."""
    if img.shape[2] == 1:
        return _shares(img[..., 0], bins, 0.0, 255.0) / (255.0 / bins)
    return np.concatenate([_shares(img[..., k], bins, 0.0, 255.0) for k in range(3)])


def joint_histogram(img: np.ndarray, bins: int = 5) -> np.ndarray:
    """3-D colour density with edges spanning this image's own channel ranges."""
    hist, _ = np.histogramdd(img.reshape(-1, 3), bins=bins, density=True)
    return hist.ravel()


def pyramid_histogram(img: np.ndarray, levels: int = 3, bins: int = 4) -> np.ndarray:
    """Joint histograms over 1x1, 2x2, ... tiles (rows and columns split as evenly as possible)."""
    parts = []
    for level in range(1, levels + 1):
        for rows in np.array_split(np.arange(img.shape[0]), level):
            for cols in np.array_split(np.arange(img.shape[1]), level):
                parts.append(joint_histogram(img[np.ix_(rows, cols)], bins))
    return np.concatenate(parts)


def image_features(img: np.ndarray) -> np.ndarray:
    """HOG of the grey image followed by the hue histogram."""
    return np.concatenate([hog(_grey(img)), hue_histogram(img)])


def blur_filters(channels: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """One blur kernel per channel, applied to that channel only; zero bias."""
    k = np.array(BLUR_KERNEL, dtype=np.float64) / BLUR_SCALE
    w = np.zeros((channels, channels, 3, 3))
    for c in range(channels):
        w[c, c] = k
    return w, np.zeros(channels)


def conv2d(img_chw: np.ndarray, w: np.ndarray, b: np.ndarray, stride: int = 1, pad: int = 1) -> np.ndarray:
    """Zero-padded cross-correlation: out[f, i, j] = b[f] + sum x[c, i*s+u, j*s+v] w[f, c, u, v]."""
    c, h, wd = img_chw.shape
    f, _, hh, ww = w.shape
    x = np.pad(img_chw, ((0, 0), (pad, pad), (pad, pad)))
    oh, ow = (h + 2 * pad - hh) // stride + 1, (wd + 2 * pad - ww) // stride + 1
    out = np.empty((f, oh, ow))
    for i in range(oh):
        for j in range(ow):
            patch = x[:, i * stride : i * stride + hh, j * stride : j * stride + ww]
            out[:, i, j] = np.tensordot(w, patch, axes=([1, 2, 3], [0, 1, 2])) + b
    return out


def max_pool(img_chw: np.ndarray, size: int = 2, stride: int = 2) -> np.ndarray:
    c, h, w = img_chw.shape
    oh, ow = (h - size) // stride + 1, (w - size) // stride + 1
    out = np.empty((c, oh, ow))
    for i in range(oh):
        for j in range(ow):
            out[:, i, j] = img_chw[:, i * stride : i * stride + size, j * stride : j * stride + size].max(axis=(1, 2))
    return out


def resize_crop_chw(img: np.ndarray, size: int = 32) -> np.ndarray:
    """Nearest-neighbour resize so the short side is ``size`` (aspect kept), centre crop, channel-first."""
    h, w = img.shape[:2]
    scale = size / min(h, w)
    nh, nw = max(size, int(round(h * scale))), max(size, int(round(w * scale)))
    rows = np.minimum((np.arange(nh) / scale).astype(int), h - 1)
    cols = np.minimum((np.arange(nw) / scale).astype(int), w - 1)
    big = img[rows][:, cols]
    top, left = (nh - size) // 2, (nw - size) // 2
    return big[top : top + size, left : left + size].transpose(2, 0, 1)


# ---------------------------------------------------------------- normalisation (JVM expressions)

def normalize_values(pixels: Column, mean=NORM_MEAN, std=NORM_STD) -> Column:
    """(x/255 - mean_c)/std_c in stored HWC order (channel = index mod 3)."""
    m = F.array(*[F.lit(v) for v in mean])
    s = F.array(*[F.lit(v) for v in std])
    return F.transform(pixels, lambda x, i: (x / F.lit(255.0) - m[i % 3]) / s[i % 3])


def denormalize_values(values: Column, mean=NORM_MEAN, std=NORM_STD) -> Column:
    """Back to 8-bit pixels: (v*std + mean)*255, clipped to [0, 255], truncated toward zero.

    The product is rounded to 9 decimals before truncating, so the rounding error of
    the forward and inverse arithmetic cannot turn an exact integer into the one below.
    """
    m = F.array(*[F.lit(v) for v in mean])
    s = F.array(*[F.lit(v) for v in std])
    return F.transform(
        values,
        lambda v, i: F.floor(F.greatest(F.lit(0.0), F.least(F.lit(255.0), F.round((v * s[i % 3] + m[i % 3]) * F.lit(255.0), 9)))).cast("double"),
    )


def same_size_photos(images: DataFrame, size: int = 32) -> DataFrame:
    """The colour photos of ``images``, those of other sizes resized and cropped to ``size`` x ``size``; the columns stay."""
    photos = images.where((F.col("collection") == "photos") & (F.col("channels") == 3))
    fits = (F.col("height") == size) & (F.col("width") == size)

    @pandas_udf("binary")
    def resized(pix: pd.Series, h: pd.Series, w: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series([
            resize_crop_chw(decode(b, int(hh), int(ww), int(cc)), size).transpose(1, 2, 0).astype(np.uint8).tobytes()
            for b, hh, ww, cc in zip(pix, h, w, c)
        ], dtype=object)

    others = photos.where(~fits & (F.col("height") > 0) & (F.col("width") > 0))
    return photos.where(fits).unionByName(others.withColumns({
        "pixels": resized(*image_cols()), "height": F.lit(size), "width": F.lit(size)
    }))
