"""Naive row-by-row and pixel-by-pixel reference implementations of the library's logic."""

import base64
import hashlib
import json
import re
import struct
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from functools import cache

import numpy as np

from tests.support import read_table_rows

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Symmetric 21-tap blur kernel: the weights from edge to centre, then mirrored.
BLUR_WEIGHTS = [8, 17, 34, 63, 108, 169, 244, 324, 398, 449, 468]
BLUR_WEIGHTS += BLUR_WEIGHTS[-2::-1]

ORTHOGONAL_OFFSETS = [(0, 1), (1, 0), (0, -1), (-1, 0)]
DIAGONAL_OFFSETS = [(1, 1), (1, -1), (-1, 1), (-1, -1)]


def digest(data):
    return hashlib.sha256(
        data if isinstance(data, bytes) else as_bytes(data)
    ).hexdigest()


def as_bytes(image):
    return image.astype(np.uint8).tobytes()


def epoch_second(row):
    return (row["ts"] - EPOCH) // timedelta(seconds=1)


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return list(groups.values())


def sample_latest(frames, *tiebreakers, key="camera_id"):
    """Return the latest frame for each key and second, in time order."""
    sorted_frames = sorted(
        (f for f in frames if f["ts"]),
        key=lambda f: [f[name] for name in ("ts", *tiebreakers)],
    )
    return list(
        {(frame[key], epoch_second(frame)): frame for frame in sorted_frames}.values()
    )


def capped_groups(samples, gap=60, limit=120):
    groups = []
    for camera_samples in group_rows(
        [s for s in samples if s["movement"]], "camera_id"
    ):
        groups.append([camera_samples[0]])
        for sample in camera_samples[1:]:
            first = epoch_second(groups[-1][0])
            last = epoch_second(groups[-1][-1])
            if epoch_second(sample) >= min(last + gap, first + limit):
                groups.append([])
            groups[-1].append(sample)
    return groups


def capped_sessions(samples, gap=60, limit=120):
    sessions = []
    for group in capped_groups(samples, gap, limit):
        first = epoch_second(group[0])
        last = epoch_second(group[-1])
        sessions.append(
            {
                "camera_id": group[0]["camera_id"],
                "start_time": group[0]["ts"].replace(microsecond=0),
                "end_time": group[-1]["ts"].replace(microsecond=0),
                "duration": last - first,
                "events_processed": len(group),
                "reason": (
                    "Max Duration" if first + limit < last + gap else "Inactivity"
                ),
            }
        )
    return sessions


def run_sessions(samples, timeout=30, keys=("camera_id",)):
    sessions = []
    for group in group_rows(samples, *keys):
        run = []
        for sample in [*group, None]:
            timed_out = run and (
                not sample or epoch_second(sample) - epoch_second(run[-1]) >= timeout
            )
            if run and (timed_out or not sample["movement"]):
                sessions.append(
                    {
                        **{key: run[0][key] for key in keys},
                        "start_time": run[0]["ts"],
                        "end_time": run[-1]["ts"],
                        "duration": (run[-1]["ts"] - run[0]["ts"]).total_seconds(),
                        "events_processed": len(run),
                        "reason": "Inactivity" if timed_out else "Movement Stopped",
                    }
                )
                run = []
            if sample and sample["movement"]:
                run.append(sample)
    return sessions


def connected_components(nodes, edges):
    """Return the connected components as lists of nodes, given undirected edges as node pairs."""
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(neighbours[node])
            unvisited -= discovered
            component.extend(discovered)
        components.append(component)
    return components


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_record(record):
    """Return the record with its parsed message fields, or with an ``error`` code if malformed."""
    key = record["msg_key"]
    value = record["msg_value"]
    if not value:
        return record | {"error": "empty"}
    try:
        camera_id = "video" if key is None else key.decode()
        message = json.loads(value.decode(), parse_constant=_reject_json_constant)
    except UnicodeDecodeError:
        return record | {"error": "bad_utf8"}
    except ValueError:
        message = None
    if not isinstance(message, dict):
        return record | {"error": "bad_json"}
    fields = [
        message.get(name)
        for name in ("timestamp", "frame_id", "frame_rate", "frame_bytes")
    ]
    timestamp, frame_id, frame_rate, frame_base64 = fields
    if None in fields:
        return record | {"error": "missing_field"}
    has_numeric_types = {type(timestamp), type(frame_rate)} <= {int, float} and type(
        frame_id
    ) is int
    if not (
        has_numeric_types
        and type(frame_base64) is str
        and 0 <= timestamp <= 4e9
        and -(2**63) <= frame_id < 2**63
    ):
        return record | {"error": "bad_field"}
    if len(frame_base64) % 4 or not re.fullmatch("[A-Za-z0-9+/]*={0,2}", frame_base64):
        return record | {"error": "bad_base64"}
    movement = message.get("movement")
    return record | {
        "error": None,
        "camera_id": camera_id,
        "ts": EPOCH + timedelta(microseconds=round(Fraction(timestamp) * 10**6)),
        "frame_id": frame_id,
        "frame_rate": float(frame_rate),
        "payload": base64.b64decode(frame_base64),
        "movement": None if movement is None else bool(movement),
    }


def message_samples(data_dir):
    parsed = map(parse_record, read_table_rows(data_dir, "frame_messages"))
    frames = [message for message in parsed if not message["error"]]
    return sample_latest(frames, "frame_id", "partition_no", "log_offset")


def parse_image(row, channels=3):
    """Return a row's pixels as an array, or None if the image is invalid."""
    width, height, pixels = (
        row.get(name) or 0 for name in ("width", "height", "pixels")
    )
    if (
        min(width, height) < 16
        or not pixels
        or len(pixels) != channels * width * height
    ):
        return None
    return (
        np.frombuffer(pixels, np.uint8)
        .astype(int)
        .reshape(height, width, channels)
        .squeeze()
    )


def downscale_by_half(image):
    height = round(image.shape[0] / 2)
    width = round(image.shape[1] / 2)
    padded = np.pad(image, [(0, 1), (0, 1), (0, 0)], "edge")[: 2 * height, : 2 * width]
    return (sum(padded[y::2, x::2] for y in (0, 1) for x in (0, 1)) + 2) // 4


def gray(image):
    return (
        114 * image[..., 0] + 587 * image[..., 1] + 299 * image[..., 2] + 500
    ) // 1000


def smooth(image):
    height, width = image.shape[:2]
    padded = np.pad(gray(image), 10, "reflect")
    vertical_pass = sum(
        weight * padded[y : y + height] for y, weight in enumerate(BLUR_WEIGHTS)
    )
    total = sum(
        weight * vertical_pass[:, x : x + width]
        for x, weight in enumerate(BLUR_WEIGHTS)
    )
    return (total + 2**23) // 2**24


def _pixel_components(mask, offsets):
    pixels = set(map(tuple, np.argwhere(mask).tolist()))
    edges = (((y, x), (y + dy, x + dx)) for y, x in pixels for dy, dx in offsets)
    return connected_components(pixels, edges)


def regions(mask):
    """Return (x, y, w, h, area) for each region, sorted top to bottom, then left to right."""
    if not mask.any():
        return []
    filled = np.ones_like(np.pad(mask, 1))
    exterior = next(
        c
        for c in _pixel_components(~np.pad(mask, 1), ORTHOGONAL_OFFSETS)
        if (0, 0) in c
    )
    filled[tuple(zip(*exterior))] = False
    boxes = []
    for component in _pixel_components(
        filled[1:-1, 1:-1], ORTHOGONAL_OFFSETS + DIAGONAL_OFFSETS
    ):
        ys, xs = zip(*component)
        region_mask = np.zeros(mask.shape, int)
        region_mask[ys, xs] = 1
        corner_counts = (
            region_mask[1:, 1:]
            + region_mask[1:, :-1]
            + region_mask[:-1, 1:]
            + region_mask[:-1, :-1]
        )
        area = float((corner_counts == 4).sum() + (corner_counts == 3).sum() / 2)
        boxes.append(
            (min(xs), min(ys), max(xs) - min(xs) + 1, max(ys) - min(ys) + 1, area)
        )
    return sorted(boxes, key=lambda box: (box[1], box[0], box[2], box[3]))


def run_detector(frames, data_dir):
    """Yield each frame with its ``status`` and, if 'ok', the output of every detector stage."""
    backgrounds = {
        row["camera_id"]: row for row in read_table_rows(data_dir, "backgrounds")
    }
    for frame in frames:
        image = parse_image(frame)
        background_row = backgrounds.get(frame["camera_id"])
        background = parse_image(background_row or {}, channels=1)
        error_checks = {
            "bad_image": image is None,
            "no_background": background_row is None,
            "bad_background": background is None,
            "wrong_size": np.shape(image)[:2] != np.shape(background),
        }
        status = next((error for error, failed in error_checks.items() if failed), "ok")
        result = {"status": status, "changed_pixels": None, "movement": None}
        if status == "ok":
            smoothed = smooth(image)
            diff = abs(smoothed - background)
            changed_pixels = int((diff > 25).sum())
            result |= {
                "image": image,
                "background": background,
                "smooth": smoothed,
                "diff": diff,
            }
            result |= {"changed_pixels": changed_pixels, "movement": changed_pixels > 0}
        yield frame | result


@cache
def matched_images(data_dir):
    images = run_detector(read_table_rows(data_dir, "frame_images"), data_dir)
    return [
        row | {"regions": regions(row["diff"] > 25)}
        for row in images
        if row["status"] == "ok"
    ]


def image_samples(data_dir):
    return sample_latest(matched_images(data_dir), "frame_id", "image_id")


def video_frames(video):
    """Yield the frames actually present in a row of the videos table."""
    data = video["file_bytes"] or b""
    if len(data) < 224 or data[:4] != b"RIFF" or data[8:12] != b"AVI ":
        return
    declared_frames, width, height, scale, rate = (
        struct.unpack_from("<I", data, offset)[0] for offset in (48, 64, 68, 128, 132)
    )
    frame_size = 3 * width * height
    for frame_id in range(
        min(declared_frames, (len(data) - 224) // (8 + frame_size))
        * (min(width, height) >= 16)
    ):
        has_timing = video["start_ts"] and scale and rate
        elapsed = has_timing and timedelta(
            microseconds=round(Fraction(frame_id * scale * 10**6, rate))
        )
        yield {
            "video_id": video["video_id"],
            "frame_id": frame_id,
            "camera_id": video["camera_id"],
            "ts": video["start_ts"] + elapsed if has_timing else None,
            "frame_rate": rate / scale if scale else None,
            "width": width,
            "height": height,
            "pixels": data[232 + frame_id * (8 + frame_size) :][:frame_size],
        }


def all_video_frames(data_dir):
    return [
        frame
        for video in read_table_rows(data_dir, "videos")
        for frame in video_frames(video)
    ]
