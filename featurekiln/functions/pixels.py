"""Convert decoded images to normalized square arrays for model input, with random augmentation for training."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, floor, transform

from featurekiln.functions.arrays import as_vector
from featurekiln.functions.images import to_rgb_channels

# ImageNet RGB channel means and standard deviations, for pixel values in [0, 1].
CHANNEL_MEANS = (0.485, 0.456, 0.406)
CHANNEL_DEVIATIONS = (0.229, 0.224, 0.225)
ROTATION_CHANCE = 0.75
MAX_DEGREES = 10
MAX_LIGHTING_CHANGE = 0.05
# An Arrow batch can hold thousands of images, so process it in chunks to limit memory usage.
IMAGE_BATCH_SIZE = 128


def _area_weights(old: int, new: int) -> np.ndarray:
    """Return area resampling weights: the fraction of each output pixel covered by each input pixel."""
    edges = np.arange(new + 1)[:, None] * old / new
    return np.diff((edges - np.arange(old)).clip(0, 1), axis=0) * new / old


def _scale(
    channels: np.ndarray,
    shorter_side: int,
    weights_fn: Callable[[int, int], np.ndarray],
) -> np.ndarray:
    row_weights, col_weights = (
        weights_fn(side, side * shorter_side // min(channels.shape[1:]))
        for side in channels.shape[1:]
    )
    return row_weights @ channels @ col_weights.T


def _rotate(channels: np.ndarray, degrees: float) -> np.ndarray:
    """Rotate an image around its center using bilinear interpolation and symmetric padding."""
    shape = np.array(channels.shape[1:])[:, None, None]
    cos = np.cos(np.radians(degrees))
    sin = np.sin(np.radians(degrees))
    center = (shape - 1) / 2
    source_coords = (
        np.tensordot(
            [[cos, -sin], [sin, cos]], np.indices(channels.shape[1:]) - center, 1
        )
        + center
    )
    rotated = np.zeros_like(channels)
    for corner in np.ndindex(2, 2):
        neighbor_coords = (
            np.floor(source_coords).astype(int) + np.array(corner)[:, None, None]
        )
        rows, columns = np.minimum(
            neighbor_coords % (2 * shape), ~neighbor_coords % (2 * shape)
        )
        rotated += (1 - np.abs(source_coords - neighbor_coords)).prod(
            axis=0
        ) * channels[:, rows, columns]
    return rotated


def _augment(channels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    if rng.random() < ROTATION_CHANCE:
        channels = _rotate(channels, rng.uniform(-MAX_DEGREES, MAX_DEGREES))
    brightness, contrast = rng.uniform(-MAX_LIGHTING_CHANGE, MAX_LIGHTING_CHANGE, 2)
    return (channels + brightness + contrast * (channels - channels.mean())).clip(0, 1)


def _resize_and_crop(
    channels: np.ndarray, size: int, seed: int | None, weights_fn: Callable
) -> np.ndarray:
    if seed is None:
        scaled = _scale(channels, size, weights_fn)
        top, left = ((length - size + 1) // 2 for length in scaled.shape[1:])
    else:
        rng = np.random.default_rng(seed % 2**64)
        scaled = _augment(_scale(channels, size + rng.integers(2), weights_fn), rng)
        top, left = (rng.integers(length - size + 1) for length in scaled.shape[1:])
    return scaled[:, top : top + size, left : left + size]


def preprocess_image(image: Column, size: int, seed: Column) -> Column:
    """Resize, square-crop and normalize a decoded image into a flat array in channel, row, column (CHW) order.

    The shorter side is resized to ``size`` by area averaging. A null ``seed`` gives a center crop. Otherwise the
    seed determines a slight zoom, rotation, brightness and contrast jitter, and the crop position.
    """
    means, stds = (
        np.array(values)[:, None, None]
        for values in (CHANNEL_MEANS, CHANNEL_DEVIATIONS)
    )

    def preprocess_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        weights_fn = lru_cache(_area_weights)
        for images, seeds in batches:
            for start in range(0, len(images), IMAGE_BATCH_SIZE):
                image_chunk, seed_chunk = (
                    column.slice(start, IMAGE_BATCH_SIZE).to_pylist()
                    for column in (images, seeds)
                )
                rgb_images = (
                    to_rgb_channels(img["width"], img["height"], img["data"]) / 255
                    for img in image_chunk
                )
                crops = (
                    _resize_and_crop(channels, size, img_seed, weights_fn)
                    for channels, img_seed in zip(rgb_images, seed_chunk)
                )
                arrays = [
                    ((crop - means) / stds).astype(np.float32).ravel() for crop in crops
                ]
                yield pa.array(arrays, pa.list_(pa.float32()))

    return arrow_udf(preprocess_batches, "array<float>")(image, seed.cast("bigint"))


def denormalize_pixels(pixels: Column | str) -> Column:
    """Convert ``preprocess_image`` output back to pixel values in [0, 1], for inspecting model inputs."""

    def denormalize_value(value: Column, index: Column) -> Column:
        channel = floor(index * len(CHANNEL_MEANS) / F.size(pixels)).cast("int")
        return (
            value * as_vector(CHANNEL_DEVIATIONS)[channel]
            + as_vector(CHANNEL_MEANS)[channel]
        )

    return transform(pixels, denormalize_value)
