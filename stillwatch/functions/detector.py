"""Motion detector configuration and per-frame measures.

Serialising pixel data is expensive, so a job declares all the measures it needs and computes them
in a single Python UDF call. Intermediate steps are lazy and run only if a measure needs them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from stillwatch.functions.columns import arrow_batched_udf
from stillwatch.functions.pixels import (
    GaussianBlur,
    as_colour_array,
    as_gray_array,
    abs_difference,
    to_gray,
)
from stillwatch.functions.regions import REGION_TYPE, Region, find_regions


@dataclass(frozen=True)
class Detector:
    """Parameters for motion detection by background subtraction."""

    blur_size: int = 21
    sigma: float = 0
    threshold: int = 25
    """A pixel has changed if it differs from the background by more than this."""
    min_area: float = 500
    """A region gets a box if its area is above this. Smaller regions still count as motion."""

    def __post_init__(self) -> None:
        if self.blur_size < 1 or self.blur_size % 2 == 0:
            raise ValueError(
                f"the blur size must be odd and positive, not {self.blur_size}"
            )
        if not 0 <= self.threshold <= 255:
            raise ValueError(
                f"the threshold must be from 0 to 255, not {self.threshold}"
            )

    @cached_property
    def blur(self) -> GaussianBlur:
        return GaussianBlur(self.blur_size, self.sigma)


DEFAULT_DETECTOR = Detector()


@dataclass
class Frame:
    """A colour image with lazily computed, cached results for each detection step."""

    detector: Detector
    image: np.ndarray
    background: np.ndarray | None = None

    @cached_property
    def gray(self) -> np.ndarray:
        return to_gray(self.image)

    @cached_property
    def smooth(self) -> np.ndarray:
        return self.detector.blur(self.gray)

    @cached_property
    def diff(self) -> np.ndarray:
        if self.background is None:
            raise ValueError("attach a background to the frames before comparing them")
        return abs_difference(self.smooth, self.background)

    @cached_property
    def mask(self) -> np.ndarray:
        return self.diff > self.detector.threshold

    @cached_property
    def regions(self) -> list[Region]:
        return find_regions(self.mask)

    @cached_property
    def light_shift(self) -> float:
        """Median brightness offset from the background, in gray levels (positive if brighter)."""
        return float(np.median(self.smooth.astype(np.int16) - self.background))

    @cached_property
    def relit_change(self) -> np.ndarray:
        """Signed difference from the background, corrected for the global brightness shift."""
        return self.smooth - (self.background + self.light_shift)


class Measure(NamedTuple):
    """A per-frame value, defined by its Spark return type and the function that computes it."""

    returns: str
    of: Callable[[Frame], object]


MEASURES = {
    "gray": Measure("binary", lambda frame: frame.gray.tobytes()),
    "gray_sum": Measure("bigint", lambda frame: int(frame.gray.sum())),
    "smooth": Measure("binary", lambda frame: frame.smooth.tobytes()),
    "smooth_sum": Measure("bigint", lambda frame: int(frame.smooth.sum())),
    "diff": Measure("binary", lambda frame: frame.diff.tobytes()),
    "diff_sum": Measure("bigint", lambda frame: int(frame.diff.sum())),
    "diff_max": Measure("int", lambda frame: int(frame.diff.max())),
    "mask": Measure("binary", lambda frame: (frame.mask * np.uint8(255)).tobytes()),
    "changed_pixels": Measure("bigint", lambda frame: np.count_nonzero(frame.mask)),
    "regions": Measure(f"array<{REGION_TYPE}>", lambda frame: frame.regions),
}


def make_measures_udf(
    measures: Mapping[str, Measure], detector: Detector
) -> Callable[..., Column]:
    """Build a UDF mapping pixels, width, height and optional background to a struct of measures."""

    def measure_frame(
        pixels: bytes, width: int, height: int, background: bytes | None = None
    ):
        background_array = (
            None if background is None else as_gray_array(background, width, height)
        )
        frame = Frame(
            detector, as_colour_array(pixels, width, height), background_array
        )
        return tuple(measure.of(frame) for measure in measures.values())

    fields = ", ".join(
        f"{name}: {measure.returns}" for name, measure in measures.items()
    )
    return arrow_batched_udf(measure_frame, f"struct<{fields}>")
