"""Tests for the video jobs, reading videos from table rows and from files."""

import json
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stillwatch.jobs.footage import FramePublisher, backfill_sessions, catalog_videos
from stillwatch.operators.footage import extract_frames, probe_videos
from stillwatch.operators.frames import decode_frames
from stillwatch.operators.messages import decode_messages
from stillwatch.plans import backgrounds, footage, footage_sql
from stillwatch.sources import videos
from stillwatch.sources.mp4 import read_index
from stillwatch.sources.store import load
from stillwatch.sources.tables import read_table, watch_as
from stillwatch.streaming.topic import publish_job
from tests import brute_force, made_up
from tests.brute_force import (
    all_video_frames,
    digest,
    downscale_by_half,
    parse_image,
    smooth,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    select_fields,
    collect_rows,
    read_table_rows,
    write_tables,
)

FRAME_COLUMNS = ("video_id", "frame_id", "camera_id", "ts", "frame_rate")


@pytest.fixture(scope="module")
def video_files(spark, odd_fleet, tmp_path_factory):
    video_dir = tmp_path_factory.mktemp("footage")
    rows = read_table_rows(odd_fleet, "videos")
    for row in rows:
        video_path = video_dir / f"tür {row['video_id']}%.avi"
        row["location"] = str(video_path)
        if row["file_bytes"] is not None:
            video_path.write_bytes(row["file_bytes"])
    schema = "video_id bigint, camera_id string, file_path string, start_ts timestamp"
    return create_df(spark, rows, f"{schema}, location string")


def load_timestamped_frames(data_dir):
    return [frame for frame in all_video_frames(data_dir) if frame["ts"]]


def compute_background(frame):
    return smooth(downscale_by_half(parse_image(frame)))


def compute_expected_sessions(data_dir):
    frames = load_timestamped_frames(data_dir)
    background_by_video = {
        f["video_id"]: compute_background(f) for f in frames if f["frame_id"] == 0
    }
    samples = [
        sample
        | {
            "movement": abs(
                compute_background(sample) - background_by_video[sample["video_id"]]
            ).max()
            > 25
        }
        for sample in brute_force.sample_latest(frames, "frame_id", key="video_id")
    ]
    return brute_force.run_sessions(samples, keys=("video_id", "camera_id"))


def test_extract_video_frames(spark, data_dir, tmp_path):
    expected = [
        select_fields(frame, *FRAME_COLUMNS, "width", "height")
        | {"pixel_sha256": digest(frame["pixels"])}
        for frame in all_video_frames(data_dir)
    ]
    assert_same_rows(
        footage.extract_video_frames(spark, data_dir, str(tmp_path)), expected
    )
    unreadable_df = (
        load(spark, f"{tmp_path}/frames")
        .filter("status = 'unreadable'")
        .select("video_id")
    )
    unreadable_sql = (
        f"SELECT video_id FROM ({footage_sql.VIDEO_CATALOG_SQL}) WHERE width IS NULL"
    )
    assert_matches_sql(unreadable_df, unreadable_sql, data_dir)


def test_catalog_from_files_matches_reference_sql(odd_fleet, video_files, tmp_path):
    catalog_df = catalog_videos(video_files, str(tmp_path), videos.AviFiles())
    assert_matches_sql(catalog_df, footage_sql.VIDEO_CATALOG_SQL, odd_fleet)


def test_chunked_file_reads_match_reference_frames(odd_fleet, video_files):
    reader = videos.AviFiles()
    frames_df = extract_frames(
        probe_videos(video_files, reader), reader, piece_frames=3
    )
    extracted_df = frames_df.filter("frame_id IS NOT NULL").select(
        *FRAME_COLUMNS, "width", "height", "pixels"
    )
    assert_same_rows(extracted_df, all_video_frames(odd_fleet))
    assert frames_df.select("video_id").distinct().count() == video_files.count()


def test_video_motion_sessions(spark, data_dir):
    assert_same_rows(
        footage.video_motion_sessions(spark, data_dir),
        compute_expected_sessions(data_dir),
    )


def test_backfill_from_files_quarantines_invalid_videos(
    spark, odd_fleet, video_files, tmp_path
):
    sessions_df = backfill_sessions(video_files, str(tmp_path), videos.AviFiles())
    assert_same_rows(sessions_df, compute_expected_sessions(odd_fleet))
    reasons = dict(
        load(spark, f"{tmp_path}/set_aside").select("video_id", "reason").collect()
    )
    unreadable = dict.fromkeys([10, 12, 13, 14], "unreadable")
    assert reasons == {6: "no_rate", 7: "no_rate", 8: "no_start"} | unreadable


def test_publish_video_frames_is_idempotent(spark, data_dir, tmp_path):
    frames = load_timestamped_frames(data_dir)
    downscaled = {
        (f["video_id"], f["frame_id"]): downscale_by_half(parse_image(f))
        for f in frames
    }
    footage.publish_video_frames(spark, data_dir, str(tmp_path))
    published = collect_rows(
        footage.publish_video_frames(spark, data_dir, str(tmp_path))
    )
    assert_same_rows(
        [select_fields(row, *FRAME_COLUMNS) for row in published],
        [select_fields(f, *FRAME_COLUMNS) for f in frames],
    )
    for row in published:
        fields = json.loads(row["msg_value"])
        assert list(fields) == ["timestamp", "frame_id", "frame_rate", "frame_bytes"]
        assert (row["height"], row["width"], 3) == downscaled[
            row["video_id"], row["frame_id"]
        ].shape

    for row in collect_rows(
        decode_frames(decode_messages(load(spark, f"{tmp_path}/topic")))
    ):
        assert (
            abs(parse_image(row) - downscaled[row["video_id"], row["frame_id"]]).mean()
            <= 4
        )
    saved_backgrounds = collect_rows(load(spark, f"{tmp_path}/backgrounds"))
    assert sorted(
        (row["video_id"], digest(row["pixels"])) for row in saved_backgrounds
    ) == sorted(
        (f["video_id"], digest(compute_background(f)))
        for f in frames
        if f["frame_id"] == 0
    )


def test_oversize_frames_are_quarantined(spark, odd_fleet, tmp_path):
    publisher = FramePublisher(spark, str(tmp_path), max_message_bytes=1_300)
    publisher.publish_new(read_table(spark, odd_fleet, "videos"))
    records = collect_rows(publisher.topic.read())
    oversize_count = publisher.set_aside.read().filter("reason = 'oversize'").count()
    assert max(len(row["msg_value"]) for row in records) <= 1_300
    assert 0 < oversize_count == len(load_timestamped_frames(odd_fleet)) - len(records)


def test_publishing_resumes_after_failed_send(spark, odd_fleet, tmp_path):
    def failing_send(records):
        raise ConnectionError

    videos_df = read_table(spark, odd_fleet, "videos")
    sent_counts = []
    with pytest.raises(ConnectionError):
        FramePublisher(spark, str(tmp_path), send=failing_send).publish_new(
            videos_df.filter("video_id < 3")
        )
    publisher = FramePublisher(
        spark, str(tmp_path), send=lambda records: sent_counts.append(records.count())
    )
    publisher.publish_new(videos_df)
    assert (
        sum(sent_counts)
        == publisher.topic.read().count()
        == len(load_timestamped_frames(odd_fleet))
    )
    assert publisher.videos.read().count() == videos_df.count()


def test_refresh_backgrounds_upserts_idempotently(spark, data_dir, tmp_path):
    merged = {
        b["camera_id"]: b | {"action": "kept"}
        for b in read_table_rows(data_dir, "backgrounds")
    }
    first_frames = [
        frame | {"taken_at": video["start_ts"]}
        for video in read_table_rows(data_dir, "videos")
        for frame in brute_force.video_frames(video)
        if video["start_ts"] and frame["frame_id"] == 0
    ]
    for camera_frames in brute_force.group_rows(first_frames, "camera_id"):
        latest = max(
            camera_frames, key=lambda frame: (frame["taken_at"], frame["video_id"])
        )
        existing = merged.get(latest["camera_id"], {})
        is_up_to_date = (
            existing.get("taken_at") and existing["taken_at"] >= latest["taken_at"]
        )
        if parse_image(existing, channels=1) is None or not is_up_to_date:
            action = "updated" if existing else "inserted"
            merged[latest["camera_id"]] = latest | made_up.make_image_row(
                compute_background(latest), action=action
            )
    expected = [
        select_fields(row, "camera_id", "action", "taken_at", "width", "height")
        | {"pixel_sha256": None if row["pixels"] is None else digest(row["pixels"])}
        for row in merged.values()
    ]
    assert_same_rows(
        backgrounds.refresh_backgrounds(spark, data_dir, str(tmp_path)), expected
    )
    unchanged = [row | {"action": "kept"} for row in expected]
    assert_same_rows(
        backgrounds.refresh_backgrounds(spark, data_dir, str(tmp_path)), unchanged
    )


def test_handles_valid_truncated_and_corrupt_mp4_files(spark, tmp_path):
    images = [made_up.make_test_image(blocks=[(3 * k, 9, 20, 20)]) for k in range(8)]
    jpegs = made_up.encode_jpegs(spark, images)
    files = {
        "whole": made_up.mp4(jpegs),
        "wide offsets": made_up.mp4(jpegs, wide=True),
        "cut off": made_up.mp4(jpegs)[:-5],
        "other codec": made_up.mp4([b"no picture"] * 8),
        "no index": made_up.mp4(jpegs)[:150],
        "no video": b"no video " * 40,
    }
    for camera_id, content in files.items():
        (tmp_path / "in" / camera_id).mkdir(parents=True)
        (tmp_path / "in" / camera_id / "clip.mp4").write_bytes(content)
    files_df = videos.list_video_files(spark, f"{tmp_path}/in")
    reader = videos.Mp4Files()

    catalog_df = catalog_videos(files_df, str(tmp_path), reader)
    assert {
        row.camera_id: (row.status, row.frames_present) for row in catalog_df.collect()
    } == {
        **dict.fromkeys(["whole", "wide offsets", "other codec"], ("ok", 8)),
        **dict.fromkeys(["no index", "no video"], ("unreadable", None)),
        "cut off": ("truncated", 7),
    }
    assert catalog_df.dropna().select(
        "frame_rate", "duration"
    ).distinct().collect() == [(12.5, 0.64)]

    frames = extract_frames(probe_videos(files_df, reader), reader, piece_frames=3)
    frames = collect_rows(frames.filter("pixels IS NOT NULL"))
    assert len(frames) == 8 + 8 + 7
    assert all(
        abs(parse_image(frame) - images[frame["frame_id"]]).mean() < 2
        for frame in frames
    )

    publisher = FramePublisher(spark, str(tmp_path), reader)
    publisher.publish_new(files_df)
    assert publisher.topic.read().count() == len(frames)
    reason_counts_df = publisher.set_aside.read().groupBy("reason").count()
    assert dict(reason_counts_df.collect()) == {"undecodable": 8, "unreadable": 2}


def test_uploaded_mp4_files_are_split_using_container_index(spark, fleet, tmp_path):
    uploads = [row for row in read_table_rows(fleet, "mp4_videos") if row["file_bytes"]]
    for row in uploads:
        row["location"] = str(tmp_path / f"{row['video_id']}.mp4")
        Path(row["location"]).write_bytes(row["file_bytes"])
    reader = videos.Mp4Files()
    files_df = create_df(
        spark, uploads, "video_id bigint, start_ts timestamp, location string"
    )
    probed_df = probe_videos(files_df, reader)
    frames = collect_rows(
        extract_frames(probed_df, reader, piece_frames=7).filter("frame_id IS NOT NULL")
    )
    for video_frames in brute_force.group_rows(frames, "video_id"):
        content = next(
            row["file_bytes"]
            for row in uploads
            if row["video_id"] == video_frames[0]["video_id"]
        )
        assert sorted(frame["frame_id"] for frame in video_frames) == list(
            range(video_frames[0]["frames_present"])
        )
        if b"jpeg" in content and video_frames[0]["status"] == "ok":
            assert len(video_frames) == content.count(b"\xff\xd8\xff")
            assert (
                sum(frame["pixels"] is not None for frame in video_frames)
                > len(video_frames) / 2
            )
    timestamped_frames = [frame for frame in frames if frame["ts"]]
    samples_df = extract_frames(probed_df, reader, sampled=True, piece_frames=7).filter(
        "ts IS NOT NULL"
    )
    assert_same_rows(
        samples_df,
        brute_force.sample_latest(timestamped_frames, "frame_id", key="video_id"),
    )


def test_huge_variable_frame_rate_mp4_index_is_not_materialized():
    frame_count = 10**9
    index = read_index(
        pa.BufferReader(made_up.make_uniform_mp4_header(frame_count) + bytes(5_000))
    )
    assert (index.frame_count, index.frames_present) == (frame_count, 500)
    frames = index.frames(1, 3)
    assert frames["elapsed"].tolist() == [333_333, 666_667, 2_333_333]
    assert np.diff(frames["offset"]).tolist() == frames["size"][1:].tolist() == [10, 10]


def test_long_inline_video_is_split_across_partitions(spark):
    images = [
        made_up.make_test_image(640, 480, light=brightness) % 256
        for brightness in range(40)
    ]
    video_df = create_df(spark, [made_up.video(1, made_up.avi(images))], "videos")
    frames = collect_rows(
        extract_frames(probe_videos(video_df)).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert len({frame["task"] for frame in frames}) > 1
    assert len(frames) == 40 and all(
        (parse_image(f) == images[f["frame_id"]]).all() for f in frames
    )


def test_stream_skips_videos_already_published_by_batch_run(spark, tmp_path):
    def upload_video(video_id):
        rows = [made_up.video(video_id, made_up.avi([made_up.make_test_image()] * 2))]
        write_tables(tmp_path / "in" / str(video_id), videos=rows)

    upload_video(1)
    publisher = FramePublisher(spark, f"{tmp_path}/out")
    publisher.publish_new(read_table(spark, f"{tmp_path}/in/1", "videos"))
    upload_video(2)
    publish_job(
        watch_as(spark, f"{tmp_path}/in", "videos"), f"{tmp_path}/out"
    ).catch_up()
    assert sorted(row.video_id for row in publisher.topic.read().collect()) == [
        1,
        1,
        2,
        2,
    ]
    assert not list((tmp_path / "out").rglob("outcome=record"))


class FakeVideoCapture:
    """Fake ``cv2.VideoCapture`` that returns five frames for any path except ``/broken.mp4``."""

    def __init__(self, path):
        valid_properties = {"width": 64.0, "height": 48.0, "count": 5.0, "rate": 12.5}
        self.properties = {} if path == "/broken.mp4" else valid_properties

    def get(self, name):
        return self.properties.get(name, 0.0)

    def set(self, name, value):
        self.properties[name] = value

    def grab(self):
        self.properties["position"] += 1
        return self.properties["position"] <= self.get("count")

    def retrieve(self):
        return True, memoryview(bytes([self.properties["position"] - 1]))

    def release(self):
        self.properties = None


def test_opencv_reader_probes_and_seeks(monkeypatch):
    fake_cv2 = SimpleNamespace(
        VideoCapture=FakeVideoCapture,
        CAP_PROP_FRAME_WIDTH="width",
        CAP_PROP_FRAME_HEIGHT="height",
        CAP_PROP_FRAME_COUNT="count",
        CAP_PROP_FPS="rate",
        CAP_PROP_POS_FRAMES="position",
    )
    monkeypatch.setitem(sys.modules, "cv2", fake_cv2)
    assert videos.probe_with_opencv("file:/clip.mp4") == (64, 48, 5, 5, 12.5)
    assert videos.probe_with_opencv("file:/broken.mp4") is None
    frames = videos.frames_with_opencv(
        {"location": "/clip.mp4", "frame_ids": [1, 2, 4, 7]}
    )
    assert list(frames) == [b"\1", b"\2", b"\4", None]
