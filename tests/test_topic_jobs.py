"""Tests for jobs that consume the frame topic: results, auxiliary tables and idempotent reruns."""

import base64
from collections import Counter
from datetime import date
from functools import cache

import pytest

from stillwatch.jobs.clips import export_clips
from stillwatch.jobs.consumer import TopicConsumer
from stillwatch.operators.frames import compress_frames, decode_frames
from stillwatch.plans import live, topic, tuning
from stillwatch.sources.store import load
from tests import brute_force, made_up
from tests.brute_force import digest, group_rows, message_samples, parse_record
from tests.made_up import message, make_topic_record
from tests.support import (
    assert_same_rows,
    create_df,
    select_fields,
    collect_rows,
    read_table_rows,
)

SECONDS_PER_DAY = 86_400


def decoded(spark, payloads):
    payloads_df = create_df(
        spark, list(enumerate(payloads)), "number int, payload binary"
    )
    return collect_rows(
        decode_frames(payloads_df).orderBy("number").select("width", "height", "pixels")
    )


@cache
def pictured_samples(spark, data_dir):
    samples = message_samples(data_dir)
    images = decoded(spark, [sample["payload"] for sample in samples])
    return [s | image | {"flag": s["movement"]} for s, image in zip(samples, images)]


def compute_expected_detections(spark, data_dir):
    return list(brute_force.run_detector(pictured_samples(spark, data_dir), data_dir))


def assert_auxiliary_tables(spark, data_dir, output_dir, samples, sessions):
    parsed_records = map(parse_record, read_table_rows(data_dir, "frame_messages"))
    assert_same_rows(
        load(spark, f"{output_dir}/rejects"),
        [row for row in parsed_records if row["error"]],
    )
    durations = [int(session["duration"]) for session in sessions]
    motion_count = sum(bool(sample["movement"]) for sample in samples)
    expected = {
        "events_received": motion_count,
        "events_processed": motion_count,
        "sessions_processed": len(sessions),
        "duration_count": len(sessions),
        "duration_sum": sum(durations),
        "duration_min": min(durations),
        "duration_max": max(durations),
        "duration_mean": sum(durations) / len(sessions),
    }
    assert_same_rows(load(spark, f"{output_dir}/metrics").select(*expected), [expected])


def test_decodes_only_valid_jpegs(spark):
    image = made_up.make_test_image(blocks=[(9, 9, 30, 20)])
    (jpeg,) = made_up.encode_jpegs(spark, [image])
    # Deliberately corrupt payloads, placed between two valid ones.
    corrupt_payloads = [
        None,
        b"",
        jpeg[:-1],
        jpeg[2:],
        jpeg[:40] + jpeg[-2:],
        b"\xff\xd8\xff\xd9",
    ]
    first, *corrupt_rows, last = decoded(spark, [jpeg, *corrupt_payloads, jpeg])
    assert first == last
    assert abs(brute_force.parse_image(first) - image).mean() < 2
    assert [row["pixels"] for row in corrupt_rows] == [None] * len(corrupt_payloads)


def test_decodes_large_image_but_rejects_truncated_copy(spark):
    pixels_expr = "cast(repeat('a', int(id) + 3 * 8200 * 8200) AS binary) AS pixels"
    image_df = spark.range(1, numPartitions=1).selectExpr(
        "8200 AS width", "8200 AS height", pixels_expr
    )
    large_jpeg = compress_frames(image_df).select("payload").first().payload
    payloads_df = create_df(
        spark, [(large_jpeg,), (large_jpeg[:2000] + large_jpeg[-2:],)], "payload binary"
    )
    sizes = decode_frames(payloads_df).selectExpr("length(pixels)").collect()
    assert sizes == [(3 * 8200 * 8200,), (None,)]


def test_motion_flag_job_is_idempotent(spark, odd_fleet, tmp_path):
    first_run, second_run = (
        collect_rows(topic.topic_capped_sessions(spark, odd_fleet, tmp_path))
        for _ in "12"
    )
    assert_same_rows(second_run, first_run)
    assert_same_rows(load(spark, f"{tmp_path}/sessions"), first_run)
    assert load(spark, f"{tmp_path}/session_log").count() == len(first_run)
    assert_auxiliary_tables(
        spark, odd_fleet, tmp_path, message_samples(odd_fleet), first_run
    )


@pytest.mark.parametrize(
    "plan", [topic.topic_pixel_run_sessions, live.stream_topic_pixel_run_sessions]
)
def test_detector_job(spark, data_dir, odd_fleet, tmp_path, request, plan):
    if data_dir == odd_fleet:
        request.getfixturevalue("no_broadcasts")
    detections = compute_expected_detections(spark, data_dir)
    samples = [sample for sample in detections if sample["status"] == "ok"]
    sessions_df = plan(spark, data_dir, str(tmp_path))
    expected = brute_force.run_sessions(samples)
    assert_same_rows(sessions_df.drop("session_id"), expected)
    assert sessions_df.select("session_id").distinct().count() == len(expected)
    assert_auxiliary_tables(spark, data_dir, tmp_path, samples, expected)
    skipped_rows = collect_rows(load(spark, f"{tmp_path}/skipped"))
    skipped_keys = {
        (row["camera_id"], row["ts"], row["reason"]) for row in skipped_rows
    }
    assert skipped_keys >= {
        (s["camera_id"], s["ts"], s["status"])
        for s in detections
        if s["status"] != "ok"
    }


def test_flag_detector_agreement(spark, data_dir):
    categories = {
        (True, True): "both_moving",
        (True, False): "flag_only",
        (False, True): "detector_only",
        (False, False): "both_still",
        (None, True): "unflagged",
        (None, False): "unflagged",
    }
    expected = []
    for camera_rows in group_rows(
        compute_expected_detections(spark, data_dir), "camera_id"
    ):
        counts = Counter(
            categories.get((s["flag"], s["movement"]), "skipped") for s in camera_rows
        )
        expected.append(
            select_fields(camera_rows[0], "camera_id")
            | select_fields(counts, "skipped", *categories.values())
        )
    assert_same_rows(tuning.flag_detector_agreement(spark, data_dir), expected)


def test_detector_mostly_agrees_with_motion_flags(spark, fleet):
    totals_df = tuning.flag_detector_agreement(spark, fleet).selectExpr(
        "sum(both_moving + both_still)", "sum(flag_only + detector_only)"
    )
    match_count, mismatch_count = totals_df.first()
    assert match_count > 3 * mismatch_count


def test_decode_pictures(spark, data_dir):
    expected = []
    for sample in pictured_samples(spark, data_dir):
        pixels = sample["pixels"]
        channel_sums = [pixels and sum(pixels[channel::3]) for channel in range(3)]
        expected.append(
            select_fields(sample, "camera_id", "ts", "frame_id", "width", "height")
            | dict(
                zip(
                    ["decoded", "blue_sum", "green_sum", "red_sum"],
                    [bool(pixels), *channel_sums],
                )
            )
        )
    assert_same_rows(topic.decode_pictures(spark, data_dir), expected)


def test_republished_messages_match_samples(spark, data_dir):
    frame_columns = ("camera_id", "ts", "frame_id", "frame_rate", "payload", "movement")
    actual = []
    for row in collect_rows(topic.republish_sampled_messages(spark, data_dir)):
        parsed = parse_record(
            make_topic_record(0, row["msg_value"].encode(), row["camera_id"].encode())
        )
        assert row["base64_sha256"] == digest(base64.b64encode(parsed["payload"]))
        assert select_fields(row, "ts", "frame_id") == select_fields(
            parsed, "ts", "frame_id"
        )
        assert ('"movement"' in row["msg_value"]) == (parsed["movement"] is not None)
        actual.append(select_fields(parsed, *frame_columns))
    assert_same_rows(
        actual,
        [select_fields(sample, *frame_columns) for sample in message_samples(data_dir)],
    )


def test_clip_export_is_idempotent(spark, data_dir, tmp_path):
    output_dir = tmp_path / "clips for 東 100%"
    expected = []
    for group in brute_force.capped_groups(message_samples(data_dir)):
        payloads = (sample["payload"] for sample in group)
        jpegs = [p for p in payloads if p[:2] == b"\xff\xd8" and p[-2:] == b"\xff\xd9"]
        expected.append(
            select_fields(
                brute_force.capped_sessions(group)[0],
                "camera_id",
                "start_time",
                "end_time",
            )
            | {"pictures": len(jpegs), "skipped": len(group) - len(jpegs)}
            | {
                "clip_bytes": sum(map(len, jpegs)),
                "clip_sha256": digest(b"".join(jpegs)),
            }
        )
    for _ in range(2):
        index_df = topic.export_session_clips(spark, data_dir, str(output_dir))
        assert_same_rows(index_df.drop("file_name"), expected)
        clip_digests = get_run_clip_digests(output_dir, index_df)
        assert clip_digests == {
            row["file_name"]: row["clip_sha256"] for row in collect_rows(index_df)
        }
        assert len(clip_digests) == len(expected)


def get_run_clip_digests(output_dir, index_df):
    (run_id,) = {row["file_name"].split("/")[0] for row in collect_rows(index_df)}
    files = (output_dir / "clips" / run_id).iterdir()
    return {f"{run_id}/{file.name}": digest(file.read_bytes()) for file in files}


def test_late_frame_shifting_session_start_does_not_duplicate_clip(spark, tmp_path):
    rows = [
        make_topic_record(0, message(10, movement=1)),
        make_topic_record(1, message(5, movement=1)),
    ]
    for count in (1, 2):
        index_df = export_clips(
            create_df(spark, rows[:count], "frame_messages"), str(tmp_path)
        )
        assert list(get_run_clip_digests(tmp_path, index_df)) == [
            index_df.first().file_name
        ]


def test_topic_motion_boxes(spark, data_dir, tmp_path):
    expected = []
    detections = compute_expected_detections(spark, data_dir)
    for sample in (sample for sample in detections if sample["status"] == "ok"):
        large_regions = [
            r for r in brute_force.regions(sample["diff"] > 25) if r[-1] > 500
        ]
        boxes = ";".join(f"{x},{y},{w},{h}" for x, y, w, h, _ in large_regions)
        frame = select_fields(sample, "camera_id", "ts", "frame_id", "changed_pixels")
        expected.append(frame | {"box_count": len(large_regions), "boxes": boxes})
    assert_same_rows(topic.topic_motion_boxes(spark, data_dir, str(tmp_path)), expected)

    assert load(spark, f"{tmp_path}/skipped").count() == len(detections) - len(expected)
    boxes = collect_rows(load(spark, f"{tmp_path}/boxes"))
    annotated_frames = {
        (row["camera_id"], row["ts"]): row
        for row in collect_rows(load(spark, f"{tmp_path}/pictures"))
    }
    assert len(boxes) == sum(row["box_count"] for row in expected)
    assert len(annotated_frames) == sum(row["box_count"] > 0 for row in expected)
    for box in boxes:
        image = brute_force.parse_image(annotated_frames[box["camera_id"], box["ts"]])
        assert image[box["y"], box["x"]].tolist() == [0, 255, 0]


def test_consumer_processes_records_exactly_once(spark, tmp_path, monkeypatch):
    append_times = {
        0: 5,
        4: SECONDS_PER_DAY + 5,
        5: 7,
        9: SECONDS_PER_DAY + 9,
        12: 2 * SECONDS_PER_DAY,
    }
    rows = [
        make_topic_record(offset, message(0), appended=time)
        for offset, time in append_times.items()
    ]
    records_df = create_df(spark, rows, "frame_messages")
    days = [date(2025, 3, day) for day in (3, 4, 5)]

    failing_consumer = TopicConsumer(spark, str(tmp_path))
    monkeypatch.setattr(failing_consumer.positions, "write", None)
    with pytest.raises(TypeError):
        failing_consumer.read_until(records_df, days[0])

    consumer = TopicConsumer(spark, str(tmp_path))
    for day in (days[1], days[1], days[0], days[2]):
        consumer.read_until(records_df, day)
    consumed_df = consumer.records.read().select("log_offset", "read_date")
    assert dict(consumed_df.collect()) == {
        0: days[0],
        4: days[0],
        5: days[0],
        9: days[1],
        12: days[2],
    }
    assert consumed_df.count() == len(rows)
    assert consumer.positions.read().collect() == [(0, 12)]
