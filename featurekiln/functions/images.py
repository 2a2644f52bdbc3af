"""Image expressions for parsing JPEG headers and resizing decoded images."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# JPEG markers: start/end of image (SOI/EOI), start of scan (SOS), start of frame (SOF) and those with no length field.
IMAGE_START = b"\xff\xd8"
IMAGE_END = b"\xff\xd9"
SCAN_START = 0xDA
SOF_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
STANDALONE_MARKERS = frozenset(range(0xD0, 0xD9)) | {0x01}
MARKER_PATTERN = re.compile(rb"\xff+([^\x00\xff])")


def _read_frame_header(data: bytes | None) -> tuple[int | None, int | None, bool]:
    """Return the width, height and whether an EOI marker follows. Parse by segment to skip embedded thumbnails."""
    offset = len(IMAGE_START)
    while (
        data
        and data.startswith(IMAGE_START)
        and (marker := MARKER_PATTERN.match(data, offset))
    ):
        code, offset = marker[1][0], marker.end()
        if code in (SCAN_START, IMAGE_END[1]):
            break
        if code in SOF_MARKERS:
            height, width = (
                int.from_bytes(data[offset + pos : offset + pos + 2], "big")
                for pos in (3, 5)
            )
            if offset + 7 <= len(data) and width and height:
                return width, height, IMAGE_END in data[offset:]
            break
        if code not in STANDALONE_MARKERS:
            offset += int.from_bytes(data[offset : offset + 2], "big")
    return None, None, False


def parse_jpeg_header(data: Column | str) -> Column:
    """Parse JPEG bytes into a struct of ``width``, ``height`` and ``is_whole``. Dimensions are null for other data."""

    def parse_batch(images: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_read_frame_header, images),
            columns=["width", "height", "is_whole"],
            dtype=object,
        )

    # Marked non-deterministic only to stop Spark from evaluating the UDF twice when filtering on its result.
    return pandas_udf(
        parse_batch, "width int, height int, is_whole boolean"
    ).asNondeterministic()(data)


def _bilinear_weights(old: int, new: int) -> np.ndarray:
    """Return bilinear resampling weights. The filter widens when downsampling so that every input pixel contributes."""
    scale = old / new
    distances = np.abs((np.arange(new)[:, None] + 0.5) * scale - (np.arange(old) + 0.5))
    weights = np.maximum(1 - distances / max(scale, 1), 0)
    return weights / weights.sum(axis=1, keepdims=True)


def to_rgb_channels(width: int, height: int, data: bytes) -> np.ndarray:
    """Convert Spark's BGR or BGRA image bytes to a channels-first RGB array. Grayscale images have one channel."""
    return (
        np.frombuffer(data, np.uint8)
        .reshape(height, width, -1)
        .transpose(2, 0, 1)[:3][::-1]
    )


def _resize(
    width: int, height: int, data: bytes, shorter_side: int, weights_fn: Callable
) -> tuple[int, int, bytes, float]:
    new_width, new_height = (
        side * shorter_side // min(width, height) for side in (width, height)
    )
    resampled = (
        weights_fn(height, new_height)
        @ to_rgb_channels(width, height, data)
        @ weights_fn(width, new_width).T
    )
    rgb = np.broadcast_to(
        np.rint(resampled).astype(np.uint8).transpose(1, 2, 0),
        (new_height, new_width, 3),
    )
    return new_width, new_height, rgb.tobytes(), rgb.mean()


def resized(image: Column, shorter_side: int) -> Column:
    """Resize a decoded image so that its shorter side has the given length, without cropping.

    Return a struct of ``width``, ``height``, row-major ``rgb`` bytes and ``mean_level`` (mean pixel intensity).
    """

    def resize_batch(
        widths: pd.Series, heights: pd.Series, pixels: pd.Series
    ) -> pd.DataFrame:
        weights_fn = lru_cache(_bilinear_weights)
        rows = [
            _resize(int(w), int(h), data, shorter_side, weights_fn)
            for w, h, data in zip(widths, heights, pixels)
        ]
        return pd.DataFrame(rows, columns=["width", "height", "rgb", "mean_level"])

    resize_udf = pandas_udf(
        resize_batch, "width int, height int, rgb binary, mean_level double"
    )
    return resize_udf(image["width"], image["height"], image["data"])
