"""Readers for the supported video formats."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from stillwatch.functions.columns import arrow_batched_udf, byte_slices, evaluate_once
from stillwatch.functions.jpeg import decode_jpeg
from stillwatch.functions.pixels import MIN_SIDE
from stillwatch.runtime import apply_defaults
from stillwatch.sources.filesystem import open_in_task
from stillwatch.sources.mp4 import read_index
from stillwatch.sources.watching import watch_files

PROBE_TYPE = (
    "struct<width: int, height: int, frame_count: bigint, frames_present: bigint, "
    "frame_rate: double>"
)

# Layout of an uncompressed AVI file, and byte offsets of its little-endian 32-bit header fields.
HEADER_BYTES = 224
CHUNK_HEADER_BYTES = 8
HEADER_FIELDS = {"declared": 48, "width": 64, "height": 68, "scale": 128, "rate": 132}

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FRAME_TYPE = pa.struct(
    {"frame_id": pa.int64(), "elapsed": pa.int64(), "pixels": pa.binary()}
)
_MP4_FRAME_TYPE = pa.struct(
    dict.fromkeys(["frame_id", "elapsed", "offset", "size", "next"], pa.int64())
)


class VideoReader:
    """Base class for video format readers. Assumes a constant frame rate unless overridden."""

    reads_files = True
    """Whether any task can read arbitrary frames given only the video's ``location``."""

    def probe(self, videos: DataFrame) -> DataFrame:
        """Add the `PROBE_TYPE` metadata columns, which are all null for unreadable videos."""
        raise NotImplementedError

    def pieces(self, probed_df: DataFrame, frames_per_split: int) -> DataFrame:
        """Return one row per split of up to ``frames_per_split`` frames, listed in ``frames``.

        Splits cover the video's ``frames_present``. Each array element holds the ``frame_id``,
        its ``elapsed`` time in microseconds, and that of the ``next`` frame, if any. A video with
        no frames produces one row with a null array.
        """

        def elapsed_sql(frame_id: str) -> str:
            return f"floor(try_divide(({frame_id}) * 1e6, frame_rate) + 0.5)"

        split_starts = (
            f"sequence(0L, greatest(frames_present - 1, 0), {frames_per_split})"
        )
        frame_ids = f"sequence(piece_start, least(piece_start + {frames_per_split}, frames_present) - 1)"
        next_elapsed = f"if(k + 1 < frames_present, {elapsed_sql('k + 1')}, NULL)"
        frame = f"struct(k AS frame_id, {elapsed_sql('k')} AS elapsed, {next_elapsed} AS next)"
        frames = f"if(frames_present > 0, transform({frame_ids}, k -> {frame}), NULL) AS frames"
        splits_df = probed_df.selectExpr("*", f"explode({split_starts}) AS piece_start")
        return splits_df.selectExpr(*probed_df.columns, frames)

    def read(self, splits_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Explode ``frames`` into one row per frame with ``frame_id``, ``elapsed`` and ``pixels``.

        A null array produces one row with nulls in those columns.
        """
        raise NotImplementedError


class EmbeddedAvi(VideoReader):
    """Reader for uncompressed AVI in the ``file_bytes`` column, parsed inside the JVM."""

    reads_files = False

    def probe(self, videos: DataFrame) -> DataFrame:
        header = f"substr(file_bytes, 1, {HEADER_BYTES})"
        size = "octet_length(file_bytes)"
        return _probe_avi(videos, F.expr(f"struct({header} AS header, {size} AS size)"))

    def read(self, splits_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        frame_size = "3L * width * height"
        offset = f"{HEADER_BYTES + CHUNK_HEADER_BYTES} + k * ({CHUNK_HEADER_BYTES} + {frame_size})"
        pixels = byte_slices(
            "file_bytes", f"transform(frames.frame_id, k -> {offset})", frame_size
        )
        frames = F.arrays_zip("frames.frame_id", "frames.elapsed", pixels)
        return splits_df.select(
            *keep_columns, F.inline_outer(frames).alias("frame_id", "elapsed", "pixels")
        )


class AviFiles(VideoReader):
    """Reader for uncompressed AVI files at ``location``. Fetches only the required byte ranges."""

    def probe(self, videos: DataFrame) -> DataFrame:
        read_header_udf = arrow_batched_udf(
            _avi_header, "struct<header: binary, size: bigint>"
        )
        return _probe_avi(videos, read_header_udf("location"))

    def read(self, splits_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        return _read_files(splits_df, keep_columns, _read_avi_frames)


class Mp4Files(VideoReader):
    """Reader for MP4 files at ``location``.

    Metadata and timestamps are available for any codec, but only Motion JPEG can be decoded.
    Frames that do not decode to the declared dimensions have null pixels.
    """

    def probe(self, videos: DataFrame) -> DataFrame:
        return _probe_files(videos, _probe_mp4)

    def pieces(self, probed_df: DataFrame, frames_per_split: int) -> DataFrame:
        """Plan splits with frame offsets and sizes, so that they can be read without the index."""

        def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                videos = batch.select(["location", "frames_present"]).to_pylist()
                for row_idx, video in enumerate(videos):
                    for frames in _plan_mp4_splits(video, frames_per_split):
                        yield batch.slice(row_idx, 1).append_column("frames", frames)

        frames_type = from_arrow_type(pa.list_(_MP4_FRAME_TYPE))
        return probed_df.mapInArrow(
            plan_splits, StructType(list(probed_df.schema)).add("frames", frames_type)
        )

    def read(self, splits_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        encoded_df = _read_files(splits_df, keep_columns, _read_mp4_payloads)
        valid_pixels = "if(picture.width = width AND picture.height = height, picture.pixels, NULL)"
        decoded_df = encoded_df.withColumn(
            "picture", evaluate_once(decode_jpeg(splits_df.sparkSession, "pixels"))
        )
        return decoded_df.withColumn("pixels", F.expr(valid_pixels)).drop("picture")


class OpenCvFiles(VideoReader):
    """Reader for files at ``location`` in any format OpenCV supports, such as H.264 in MP4.

    Executors need the ``video`` extra and access to the files through local or mounted paths.
    """

    def probe(self, videos: DataFrame) -> DataFrame:
        return _probe_files(videos, probe_with_opencv)

    def read(self, splits_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        return _read_files(splits_df, keep_columns, frames_with_opencv)


VIDEO_READERS: dict[str, VideoReader] = {
    "table": EmbeddedAvi(),
    "avi": AviFiles(),
    "mp4": Mp4Files(),
    "opencv": OpenCvFiles(),
}


def list_video_files(
    spark: SparkSession, folder: str, watch: bool = False
) -> DataFrame:
    """List the videos in a directory with one subdirectory per camera, without opening them.

    ``video_id`` is a hash of the path and ``start_ts`` is the file's modification time. If more
    accurate values are available, build a DataFrame with the same columns instead. With
    ``watch``, the result is a streaming DataFrame that also picks up new files.
    """
    apply_defaults(spark)
    if watch:
        files_df = watch_files(spark, folder, _FILE_LISTING_SCHEMA, "binaryFile")
    else:
        files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "xxhash64(path) AS video_id",
        "split_part(path, '/', -2) AS camera_id",
        "path AS file_path",
        "modificationTime AS start_ts",
        "path AS location",
    )


def _probe_avi(videos: DataFrame, file_info: Column) -> DataFrame:
    def uint32_le_sql(offset: int) -> str:
        big_endian_bytes = ", ".join(
            f"substr(file.header, {offset + i}, 1)" for i in (4, 3, 2, 1)
        )
        return f"bigint(conv(hex(concat({big_endian_bytes})), 16, 10))"

    fields = ", ".join(
        f"{uint32_le_sql(offset)} AS {name}" for name, offset in HEADER_FIELDS.items()
    )
    is_avi = f"""file.size >= {HEADER_BYTES} AND substr(file.header, 1, 4) = binary('RIFF')
                 AND substr(file.header, 9, 4) = binary('AVI ')"""
    chunk_bytes = f"{CHUNK_HEADER_BYTES} + 3D * avi.width * avi.height"
    probe_sql = f"""
        CASE WHEN least(avi.width, avi.height) >= {MIN_SIDE} THEN try_cast(struct(
            avi.width, avi.height, avi.declared,
            least(avi.declared, floor((file.size - {HEADER_BYTES}) / ({chunk_bytes}))),
            try_divide(avi.rate, avi.scale)) AS {PROBE_TYPE}) END"""
    return (
        videos.withColumn("file", evaluate_once(file_info))
        .withColumn(
            "avi",
            evaluate_once(F.expr(f"CASE WHEN {is_avi} THEN struct({fields}) END")),
        )
        .selectExpr(*videos.columns, f"inline(array({probe_sql}))")
    )


def _probe_files(videos: DataFrame, probe: Callable[[str], tuple | None]) -> DataFrame:
    return videos.select(
        "*", F.inline(F.array(arrow_batched_udf(probe, PROBE_TYPE)("location")))
    )


def _read_files(
    splits_df: DataFrame,
    keep_columns: Sequence[str],
    read_frames: Callable[[dict], Iterator[bytes | None]],
) -> DataFrame:
    """Read frames in Arrow batches of about 1 MiB to bound memory use regardless of split size."""

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, video in enumerate(batch["video"]):
                video, rows = video.as_py(), [(None, None, None)]
                if video["frame_ids"]:
                    elapsed_times = (frame["elapsed"] for frame in video["frames"])
                    rows = zip(video["frame_ids"], elapsed_times, read_frames(video))
                batch_size = 1 + 2**20 // (
                    3 * (video["width"] or 1) * (video["height"] or 1)
                )
                for chunk in batched(rows, batch_size):
                    passthrough = batch.select(keep_columns).take(
                        [row_idx] * len(chunk)
                    )
                    frame_arrays = (
                        pa.array(values, field.type)
                        for values, field in zip(zip(*chunk), _FRAME_TYPE)
                    )
                    yield pa.record_batch(
                        [*passthrough.columns, *frame_arrays],
                        [*keep_columns, *_FRAME_TYPE.names],
                    )

    frame_ids = F.col("frames.frame_id").alias("frame_ids")
    video_struct = F.struct("location", "width", "height", "frames", frame_ids).alias(
        "video"
    )
    schema = StructType(
        [*splits_df.select(*keep_columns).schema, *from_arrow_type(_FRAME_TYPE)]
    )
    return splits_df.select(*keep_columns, video_struct).mapInArrow(read_splits, schema)


def _avi_header(location: str) -> tuple[bytes, int] | None:
    try:
        with open_in_task(location) as file:
            return file.read(HEADER_BYTES), file.size()
    except FileNotFoundError:
        return None


def _read_avi_frames(video: dict) -> Iterator[bytes]:
    frame_size = 3 * video["width"] * video["height"]
    with open_in_task(video["location"]) as file:
        for frame_id in video["frame_ids"]:
            chunk_offset = HEADER_BYTES + frame_id * (CHUNK_HEADER_BYTES + frame_size)
            yield file.read_at(frame_size, chunk_offset + CHUNK_HEADER_BYTES)


def _probe_mp4(location: str) -> tuple | None:
    try:
        with open_in_task(location) as file:
            index = read_index(file)
    except FileNotFoundError:
        return None
    if not index or min(index.width, index.height) < MIN_SIDE:
        return None
    return (
        index.width,
        index.height,
        index.frame_count,
        index.frames_present,
        index.frame_rate,
    )


def _plan_mp4_splits(video: dict, frames_per_split: int) -> Iterator[pa.Array]:
    """Yield a single-row Arrow list array of frame metadata for each split."""
    if not (frames_present := video["frames_present"]):
        yield pa.nulls(1, pa.list_(_MP4_FRAME_TYPE))
        return
    with open_in_task(video["location"]) as file:
        index = read_index(file)
    for start in range(0, frames_present, frames_per_split):
        count = min(frames_per_split, frames_present - start)
        frames_with_lookahead = index.frames(start, count + 1)
        next_elapsed = pa.array(
            [*frames_with_lookahead["elapsed"][1:].tolist(), None][:count], pa.int64()
        )
        fields = [
            *(values[:count] for values in frames_with_lookahead.values()),
            next_elapsed,
        ]
        yield pa.ListArray.from_arrays(
            [0, count], pa.StructArray.from_arrays(fields, type=_MP4_FRAME_TYPE)
        )


def _read_mp4_payloads(video: dict) -> Iterator[bytes]:
    with open_in_task(video["location"]) as file:
        for frame in video["frames"]:
            yield file.read_at(frame["size"], frame["offset"])


@contextmanager
def _open_video_capture(location: str) -> Iterator[tuple[Any, Any]]:
    try:
        import cv2
    except ImportError as exc:
        raise ImportError(
            "this reader needs stillwatch[video] on the executors"
        ) from exc
    capture = cv2.VideoCapture(location.removeprefix("file:"))
    try:
        yield cv2, capture
    finally:
        capture.release()


def probe_with_opencv(location: str) -> tuple | None:
    with _open_video_capture(location) as (cv2, capture):
        properties = (
            cv2.CAP_PROP_FRAME_WIDTH,
            cv2.CAP_PROP_FRAME_HEIGHT,
            cv2.CAP_PROP_FRAME_COUNT,
        )
        width, height, count = (max(int(capture.get(prop)), 0) for prop in properties)
        if min(width, height) < MIN_SIDE:
            return None
        return width, height, count, count, capture.get(cv2.CAP_PROP_FPS)


def frames_with_opencv(video: dict) -> Iterator[bytes | None]:
    """Yield the requested frames, seeking only once as each seek decodes from the last keyframe."""
    with _open_video_capture(video["location"]) as (cv2, capture):
        position = video["frame_ids"][0]
        capture.set(cv2.CAP_PROP_POS_FRAMES, position)
        for frame_id in video["frame_ids"]:
            grabbed = all(capture.grab() for _ in range(position, frame_id + 1))
            position = frame_id + 1
            decoded, image = capture.retrieve() if grabbed else (False, None)
            yield image.tobytes() if decoded else None
