"""Find the outermost connected regions of a binary mask and draw their bounding boxes."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from stillwatch.functions.graph import connected_component_labels

REGION_TYPE = "struct<x: int, y: int, w: int, h: int, area: double>"


class Region(NamedTuple):
    """A region's bounding box and contour area, measured through its boundary pixel centres."""

    x: int
    y: int
    w: int
    h: int
    area: float


def find_regions(mask: np.ndarray) -> list[Region]:
    """Return the 8-connected regions of a mask, with holes filled, sorted by (y, x, w, h)."""
    if not mask.any():
        return []
    stride = mask.shape[1] + 2
    padded = np.zeros((mask.shape[0] + 2, stride), bool)
    padded[1:-1, 1:-1] = mask
    starts, ends = _fill_holes(*_runs(padded), stride)

    upper, lower = _find_overlapping_ranges(
        starts + stride - 1, ends + stride + 1, starts, ends
    )
    root_runs, labels = np.unique(
        connected_component_labels(len(starts), upper, lower), return_inverse=True
    )

    # Touching runs in adjacent rows form a trapezium. Its area is one per fully set 2 x 2 pixel
    # block, plus a half on each side where one run extends past the other.
    start = starts[upper] + stride
    end = ends[upper] + stride
    overlap = np.minimum(end, ends[lower]) - np.maximum(start, starts[lower])
    pair_areas = (
        overlap - 1 + 0.5 * (start != starts[lower]) + 0.5 * (end != ends[lower])
    )
    areas = np.bincount(
        labels[upper], np.where(overlap > 0, pair_areas, 0), len(root_runs)
    )

    rows = starts // stride
    bounds = np.full((len(root_runs), 3), -stride)
    np.maximum.at(
        bounds, labels, np.column_stack([-(starts % stride), ends % stride, rows])
    )
    left = -bounds[:, 0]
    right = bounds[:, 1]
    top = rows[root_runs]
    bottom = bounds[:, 2]
    boxes = np.column_stack([left - 1, top - 1, right - left, bottom - top + 1])
    regions = (
        Region(*box, float(area))
        for box, area in zip(boxes.tolist(), areas, strict=True)
    )
    return sorted(regions, key=lambda r: (r.y, r.x, r.w, r.h))


def _runs(padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of horizontal foreground runs in the flattened mask."""
    flat = padded.ravel()
    transitions = np.flatnonzero(flat[1:] != flat[:-1]) + 1
    return transitions[::2], transitions[1::2]


def _fill_holes(
    starts: np.ndarray, ends: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fill holes by merging runs across each gap that is not connected to the border."""
    gap_starts = np.append(0, ends)
    gap_ends = np.append(starts, ends[-1] + stride + 1)
    # A gap that wraps to the next row crosses the mask's padding, so it touches the border.
    touches_border = gap_starts // stride != gap_ends // stride
    if touches_border.all():
        return starts, ends
    edges = _find_overlapping_ranges(
        gap_starts + stride, gap_ends + stride, gap_starts, gap_ends
    )
    labels = connected_component_labels(len(gap_starts), *edges)
    is_exterior = np.bincount(labels, touches_border)[labels] > 0
    return starts[is_exterior[:-1]], ends[is_exterior[1:]]


def _find_overlapping_ranges(
    starts: np.ndarray,
    ends: np.ndarray,
    other_starts: np.ndarray,
    other_ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of overlapping half-open ranges.

    The ``other_*`` ranges must be sorted and disjoint.
    """
    first_match = np.searchsorted(other_ends, starts, "right")
    counts = np.searchsorted(other_starts, ends, "left") - first_match
    range_idx = np.repeat(np.arange(len(starts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (first_match - counts.cumsum() + counts)[range_idx],
    )


def box_outline_mask(
    shape: tuple[int, int], regions: Iterable[Region], thickness: int
) -> np.ndarray:
    """Return a mask of box outlines from (x, y) to (x + w, y + h). Thickness extends inwards."""
    mask = np.zeros(shape, bool)
    for x, y, w, h, _ in regions:
        outline = np.ones((h + 1, w + 1), bool)
        outline[thickness:-thickness, thickness:-thickness] = False
        visible = mask[y : y + h + 1, x : x + w + 1]
        visible |= outline[: visible.shape[0], : visible.shape[1]]
    return mask
