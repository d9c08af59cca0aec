"""NumPy operations on a single image. Results are exact integers, reproducible across machines."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MIN_SIDE = 16
"""Minimum image width and height, in pixels, required for analysis."""

# BGR weights for grayscale conversion, in thousandths.
GRAY_WEIGHTS = (114, 587, 299)

_WEIGHT_TOTAL = 4096
_MATMUL_BLOCK_ROWS = 64


def as_colour_array(data: bytes, width: int, height: int) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(height, width, 3)


def as_gray_array(data: bytes, width: int, height: int) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(height, width)


def resize(image: np.ndarray, fx: float, fy: float) -> np.ndarray:
    """Resize by bilinear interpolation between pixel centres. Output sizes round half to even."""
    if fx == fy == 1:
        return image
    height = max(round(image.shape[0] * fy), 1)
    width = max(round(image.shape[1] * fx), 1)
    if fx == fy == 0.5:
        return (
            _sum_adjacent_pairs(_sum_adjacent_pairs(image, 0, height), 1, width) + 2
            >> 2
        ).astype(np.uint8)
    resized = _interpolate(_interpolate(image, fy, height).swapaxes(0, 1), fx, width)
    return (resized.swapaxes(0, 1) + 0.5).astype(np.uint8, order="C")


def _sum_adjacent_pairs(image: np.ndarray, axis: int, num_pairs: int) -> np.ndarray:
    even_idx = np.arange(0, 2 * num_pairs, 2)
    return np.add(
        image.take(even_idx, axis),
        image.take(even_idx + 1, axis, mode="clip"),
        dtype="u2",
    )


def _interpolate(image: np.ndarray, scale: float, num_rows: int) -> np.ndarray:
    position = np.clip((np.arange(num_rows) + 0.5) / scale - 0.5, 0, len(image) - 1)
    floor_idx = position.astype(int)
    weight = (position - floor_idx)[:, None, None]
    return (
        image[floor_idx] * (1 - weight)
        + image.take(floor_idx + 1, 0, mode="clip") * weight
    )


def to_gray(image: np.ndarray) -> np.ndarray:
    weighted = image.reshape(-1, 3).astype(np.float32) @ np.array(
        GRAY_WEIGHTS, np.float32
    )
    return (
        ((weighted.astype(np.int32) + 500) // 1000)
        .astype(np.uint8)
        .reshape(image.shape[:2])
    )


def gaussian_weights(size: int, sigma: float = 0) -> np.ndarray:
    """Return an odd-sized integer kernel summing to 4096. If 0, sigma is derived from the size."""
    radius = size // 2
    sigma = sigma or 0.3 * (radius - 1) + 0.8
    gaussian = np.exp(-((np.arange(size) - radius) ** 2) / (2 * sigma**2))
    weights = np.rint(gaussian / gaussian.sum() * _WEIGHT_TOTAL)
    weights[radius] += _WEIGHT_TOTAL - weights.sum()
    return weights


class GaussianBlur:
    """A separable Gaussian blur with reflected borders, rounded only once at the end.

    Each axis is convolved by multiplying with band matrices, which is several times faster than
    summing shifted copies. The sums are exact in float64, and each block fits in the CPU cache.
    """

    def __init__(self, size: int, sigma: float = 0):
        self._weights = gaussian_weights(size, sigma) / _WEIGHT_TOTAL
        self._bands_by_length: dict[int, list[tuple[slice, np.ndarray]]] = {}

    def __call__(self, gray: np.ndarray) -> np.ndarray:
        for length in set(gray.shape) - self._bands_by_length.keys():
            self._bands_by_length[length] = self._bands(length)
        row_bands, col_bands = (self._bands_by_length[length] for length in gray.shape)
        blocks = []
        for rows, row_band in row_bands:
            block = row_band @ gray[rows].astype(float)
            block = np.concatenate(
                [block[:, columns] @ band.T for columns, band in col_bands], axis=1
            )
            blocks.append((block + 0.5).astype(np.uint8))
        return np.concatenate(blocks)

    def _bands(self, length: int) -> list[tuple[slice, np.ndarray]]:
        """Return the input slice and band matrix of weights for each block of output positions."""
        size = len(self._weights)
        input_idx = sliding_window_view(
            np.pad(np.arange(length), size // 2, "reflect"), size
        )
        bands = []
        for block in np.split(
            input_idx, range(_MATMUL_BLOCK_ROWS, length, _MATMUL_BLOCK_ROWS)
        ):
            low, high = block.min(), block.max() + 1
            band = np.zeros((len(block), high - low))
            np.add.at(
                band, (np.arange(len(block))[:, None], block - low), self._weights
            )
            bands.append((slice(low, high), band))
        return bands


def abs_difference(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(left, right) - np.minimum(left, right)


def cell_sums(image: np.ndarray, cell_size: int) -> np.ndarray:
    """Sum pixels over a grid of square cells. Right and bottom edge cells may be smaller."""
    row_sums = np.add.reduceat(
        image, range(0, image.shape[0], cell_size), axis=0, dtype=np.int32
    )
    return np.add.reduceat(
        row_sums, range(0, image.shape[1], cell_size), axis=1, dtype=np.int32
    )
