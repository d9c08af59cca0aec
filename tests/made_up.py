"""Synthetic test data, including malformed records. None of it comes from a real camera."""

import base64
import json
import random
import struct

import numpy as np

from stillwatch.operators.frames import compress_frames
from tests.brute_force import as_bytes, smooth
from tests.support import BASE_TIME, at, create_df, collect_rows

SECONDS_PER_WEEK = 7 * 86_400
CAMERA_IDS = ["busy", "gate", "Gate", "tür 東", "", "stray"]


def make_log_entry(entry_id, seconds, movement=True, camera_id="gate", **fields):
    """Build a frame log row with no arrival delay, unless overridden by `fields`."""
    row = {
        "entry_id": entry_id,
        "camera_id": camera_id,
        "frame_id": entry_id,
        "ts": at(seconds),
    }
    return row | {"movement": movement, "arrived_at": at(seconds or 0)} | fields


def message(seconds, payload=b"abc", frame_id=0, **fields):
    content = {
        "timestamp": round(BASE_TIME.timestamp() + seconds, 6),
        "frame_id": frame_id,
        "frame_rate": 25.0,
        "frame_bytes": base64.b64encode(payload).decode(),
    }
    return json.dumps(content | fields).encode()


def make_topic_record(offset, value, key=b"gate", partition=0, appended=0):
    metadata = {
        "log_offset": offset,
        "partition_no": partition,
        "appended_at": at(appended),
    }
    return metadata | {"msg_key": key, "msg_value": value}


def make_test_image(width=64, height=48, blocks=(), light=0):
    """Build a colour gradient image with bright rectangles given as (x, y, w, h)."""
    y, x = np.mgrid[:height, :width]
    image = np.stack([60 + x // 4, 70 + y // 4, 80 + (x + y) // 8], axis=-1) + light
    for left, top, w, h in blocks:
        image[top : top + h, left : left + w] = (250, 240, 230)
    return image


def make_image_row(image, **fields):
    size = {"width": image.shape[1], "height": image.shape[0]}
    return size | {"pixels": as_bytes(image)} | fields


def encode_jpegs(spark, images):
    rows = [
        make_image_row(image, image_id=image_id)
        for image_id, image in enumerate(images)
    ]
    compressed_df = compress_frames(create_df(spark, rows, "frame_images")).orderBy(
        "image_id"
    )
    return [row["payload"] for row in collect_rows(compressed_df)]


def avi(images, rate=1, scale=1, declared=None, size=None):
    header = bytearray(b"RIFF\0\0\0\0AVI ".ljust(224, b"\0"))
    struct.pack_into("<I", header, 48, len(images) if declared is None else declared)
    struct.pack_into("<II", header, 64, *(size or images[0].shape[1::-1]))
    struct.pack_into("<II", header, 128, scale, rate)
    return bytes(header) + b"".join(
        b"00db\0\0\0\0" + as_bytes(image) for image in images
    )


def _make_mp4_box(box_type, *parts):
    return struct.pack(">I4s", 8 + sum(map(len, parts)), box_type) + b"".join(parts)


def _table(box_type, *values):
    return _make_mp4_box(box_type, struct.pack(f">{len(values) + 1}I", 0, *values))


def _make_mp4_header(timescale, *tables):
    def make_track(handler, *parts):
        return _make_mp4_box(
            b"trak",
            _make_mp4_box(b"mdia", _make_mp4_box(b"hdlr", bytes(8), handler), *parts),
        )

    sample_entry = _make_mp4_box(
        b"jpeg", bytes(24), struct.pack(">HH", 64, 48), bytes(50)
    )
    sample_table = _make_mp4_box(
        b"stbl", _make_mp4_box(b"stsd", struct.pack(">II", 0, 1), sample_entry), *tables
    )
    video_track = make_track(
        b"vide",
        _table(b"mdhd", 0, 0, timescale, 0),
        _make_mp4_box(b"minf", sample_table),
    )
    return _make_mp4_box(b"ftyp", b"isom") + _make_mp4_box(
        b"moov", make_track(b"soun"), video_track
    )


def mp4(payloads, wide=False):
    """Build an MP4 of eight 64 x 48 frames at 12.5 fps, in chunks of 3, 3 and 2, after an audio track."""

    def make_header(offsets):
        return _make_mp4_header(
            1_000,
            _table(b"stts", 2, 5, 80, 3, 80),
            _table(b"stsc", 2, 1, 3, 1, 3, 2, 1),
            _table(b"stsz", 0, 8, *map(len, payloads)),
            (
                _make_mp4_box(b"co64", struct.pack(">4Q", 3, *offsets))
                if wide
                else _table(b"stco", 3, *offsets)
            ),
        )

    chunks = [b"sound" + b"".join(payloads[first : first + 3]) for first in (0, 3, 6)]
    start = len(make_header([0, 0, 0])) + len(_make_mp4_box(b"mdat", b"sound"))
    return make_header(
        [start + sum(map(len, chunks[:n])) for n in range(3)]
    ) + _make_mp4_box(b"mdat", *chunks)


def make_uniform_mp4_header(frame_count):
    """Build an MP4 header for 10-byte frames. The first two last 1/3 s each, the rest 5/3 s."""

    def make_header(offset):
        time_to_sample = _table(b"stts", 2, 2, 1, frame_count - 2, 5)
        sample_to_chunk = _table(b"stsc", 1, 1, frame_count, 1)
        return _make_mp4_header(
            3,
            time_to_sample,
            sample_to_chunk,
            _table(b"stsz", 10, frame_count),
            _table(b"stco", 1, offset),
        )

    return make_header(len(make_header(0)))


def video(video_id, content, camera_id="gate", start=0):
    identifiers = {
        "video_id": video_id,
        "camera_id": camera_id,
        "file_path": f"clip-{video_id % 9}.avi",
    }
    return identifiers | {"start_ts": at(start), "file_bytes": content}


def make_edge_case_tables(spark):
    rng = random.Random(7)
    images = _make_edge_case_images(rng)
    labels = ["nothing", "person", "vehicle", "Vehicle", None]
    return {
        "frame_log": _make_edge_case_log(rng),
        "frame_messages": _make_edge_case_records(spark, rng),
        "frame_images": images,
        "frame_labels": [
            (image_id, rng.choice(labels)) for image_id in range(3, len(images) + 9, 2)
        ],
        "backgrounds": _make_edge_case_backgrounds(),
        "videos": _make_edge_case_videos(),
        "cameras": [
            ("busy", 1, "Yard", ["gate", "gate", "busy", None, "stray"]),
            ("gate", 1, None, ["Gate", "nowhere"]),
            ("Gate", 1, "Yard", None),
            ("tür 東", None, "Hall", ["", "busy"]),
            ("", 2**40, "", []),
            ("unplugged", 3, "Cellar", ["busy"]),
        ],
    }


def _make_edge_case_log(rng):
    """Hours of unbroken motion across the end of a week, and cameras with every kind of fault."""
    rows = []
    for camera_id in CAMERA_IDS:
        is_busy = camera_id == "busy"
        intervals = (
            [0.4, 1, 7, 20] if is_busy else [0, 0.3, 1, 1, 1, 2, 5, 29, 30, 59, 60, 61]
        )
        seconds = SECONDS_PER_WEEK - 4_000.0
        frame_id = 0
        is_moving = True
        for _ in range(1_500 if is_busy else 450):
            seconds += rng.choice(intervals)
            frame_id = 0 if rng.random() < 0.02 else frame_id + rng.choice([1, 1, 1, 3])
            is_moving = is_busy or is_moving != (rng.random() < 0.2)
            for attempt in range(1 + (rng.random() < 0.05)):
                delay = rng.choice([0] * 30 + [2, 40, 9 * 86_400]) - 3_600 * (
                    camera_id == "stray"
                )
                movement = rng.choice(
                    [is_moving] * 40 + [None] + [not is_moving] * 20 * attempt
                )
                fields = {
                    "frame_id": frame_id,
                    "arrived_at": at(int(seconds + delay) // 5 * 5),
                    "frame_rate": rng.choice([None, 0.0, 12.5]) if camera_id else None,
                    "payload_bytes": rng.choice(
                        [None, 0, *[9_000 + 400 * is_moving] * 20]
                    ),
                }
                event_seconds = None if rng.random() < 0.01 else seconds
                copies = rng.choice([1, 1, 1, 2])
                rows += [
                    make_log_entry(
                        len(rows), event_seconds, movement, camera_id, **fields
                    )
                ] * copies
    rows += [
        make_log_entry(-1, None, camera_id="timeless"),
        make_log_entry(-2, 5, False, camera_id="still"),
    ]
    rng.shuffle(rows)
    return rows


def _make_edge_case_records(spark, rng):
    background_jpeg, car_jpeg, small_jpeg = encode_jpegs(
        spark,
        [
            make_test_image(),
            make_test_image(blocks=[(9, 9, 30, 20)]),
            make_test_image(32, 20),
        ],
    )
    payloads = (
        [background_jpeg] * 6
        + [car_jpeg] * 12
        + [small_jpeg, car_jpeg[:-9], b"", b"\xff\xd8 no picture \xff\xd9"]
    )
    flags = [
        {"movement": value} for value in (1, 1, 1, True, "yes", 0, False, "", None)
    ] + [{}]
    malformed_values = [
        None,
        b"",
        b"\xff",
        b"{oops",
        b"[]",
        message(1e10),
        message(1, frame_bytes="a!"),
    ]
    rows = [
        make_topic_record(offset, value, partition=9)
        for offset, value in enumerate(malformed_values)
    ]
    for partition, key in enumerate(
        [None, *(camera_id.encode() for camera_id in CAMERA_IDS)]
    ):
        seconds, payload = 86_000.0, car_jpeg
        for frame_id in range(120):
            seconds += rng.choice([0, 0.25, 1, 1, 1, 3, 3, 29, 30, 60])
            payload = rng.choice(payloads) if rng.random() < 0.4 else payload
            for _ in range(1 + (rng.random() < 0.1)):
                value = message(seconds, payload, frame_id, **rng.choice(flags))
                appended = seconds + rng.choice([0, 0, 0, 0, 90, 900])
                rows.append(
                    make_topic_record(
                        2**31 + 3 * len(rows), value, key, partition % 3, appended
                    )
                )
    rng.shuffle(rows)
    return rows


def _make_edge_case_images(rng):
    ring_blocks = [
        (8, 4, 50, 5),
        (8, 38, 50, 5),
        (8, 4, 5, 39),
        (53, 4, 5, 39),
        (29, 20, 8, 8),
    ]
    rows = []
    for camera_id in CAMERA_IDS:
        seconds = 3_500.0
        size = (75, 45) if camera_id == "busy" else (64, 48)
        for frame_id in range(90 if camera_id == "busy" else 25):
            seconds += rng.choice([0, 0.5, 1, 1, 2, 5, 29, 30])
            moving_blocks = [(frame_id % 50, 8, 26, 22), (rng.randrange(60), 38, 7, 7)]
            blocks = rng.choice(
                [[], ring_blocks, moving_blocks, moving_blocks, moving_blocks[1:]]
            )
            image = make_test_image(*size, blocks, light=60 * (frame_id % 20 > 13))
            faults = [
                {"pixels": None},
                {"pixels": b"cut"},
                {"width": None},
                {"ts": None},
            ]
            fault = rng.choice(
                [
                    *faults,
                    make_image_row(make_test_image(17, 16)),
                    make_image_row(make_test_image(15, 20)),
                ]
            )
            row = make_image_row(
                image, camera_id=camera_id, frame_id=frame_id // 2, ts=at(seconds)
            )
            rows.append(
                row | {"image_id": len(rows)} | (fault if rng.random() < 0.15 else {})
            )
    return rows


def _make_edge_case_backgrounds():
    base_row = make_image_row(smooth(make_test_image()), taken_at=at(50))
    return [
        make_image_row(
            smooth(make_test_image(75, 45)), camera_id="busy", taken_at=at(0)
        ),
        base_row | {"camera_id": "gate"},
        base_row | {"camera_id": "video", "taken_at": None},
        base_row | {"camera_id": ""},
        base_row | {"camera_id": "Gate", "width": 48, "height": 64},
        base_row | {"camera_id": "tür 東", "pixels": b"cut"},
        base_row | {"camera_id": "unplugged", "pixels": None},
    ]


def _make_edge_case_videos():
    images = [
        make_test_image(70, 45, [(9, 9, 30, 20)] * (k % 7 > 2)) for k in range(20)
    ]
    return [
        video(1, avi(images, 5, 2), "busy", 3_595.7),
        video(2, avi(images, 5, 2), "busy", 3_595.7),
        video(3, avi(images * 2, 30_000, 1_001), "gate", 50),
        video(4, avi(images, 1, 30)[:-100], "tür 東", 20),
        video(5, avi(images, declared=6), "stray"),
        video(6, avi(images, rate=0), "video"),
        video(7, avi(images, scale=0), "", 70),
        video(8, avi(images), start=None),
        video(9, avi([], declared=3, size=(64, 48)), start=900),
        video(10, avi([make_test_image(15, 20)])),
        video(11, avi([], declared=2**32 - 1, size=(2**31 - 1, 2**31 - 1))),
        video(12, b"no video " * 40),
        video(13, avi(images)[:223]),
        video(14, None),
    ]
