"""End-to-end CLI tests, from video files to printed sessions."""

import os

import pytest

from stillwatch.cli import main
from stillwatch.sources.store import load
from tests import made_up
from tests.support import BASE_TIME


def run(command):
    main(command.split())


@pytest.fixture(scope="module")
def footage(tmp_path_factory):
    """Return a directory containing a 2 fps video with a vehicle in seconds 3 to 5."""
    video_dir = tmp_path_factory.mktemp("footage")
    video_path = video_dir / "gate" / "morning.avi"
    video_path.parent.mkdir()
    images = [
        made_up.make_test_image(128, 96, [(20, 20, 60, 40)] * (6 <= k < 12))
        for k in range(20)
    ]
    video_path.write_bytes(made_up.avi(images, rate=2))
    os.utime(video_path, (0, BASE_TIME.timestamp()))
    return video_dir


@pytest.mark.parametrize("mode", ["", "--stream finish"])
def test_publish_and_detect_print_sessions(spark, footage, tmp_path, capsys, mode):
    run(f"publish --videos {footage} --reader avi --output {tmp_path}/sent {mode}")
    input_args = (
        f"--input {tmp_path}/sent/topic --backgrounds {tmp_path}/sent/backgrounds"
    )
    run(f"detect {input_args} --output {tmp_path}/seen --print {mode}")
    sessions_df = load(spark, f"{tmp_path}/seen/sessions")
    assert sessions_df.select(
        "camera_id", "duration", "events_processed"
    ).collect() == [("gate", 2, 3)]
    assert capsys.readouterr().out.count("End session since movement stopped.") == 1


def test_catalog_and_backfill(spark, footage, tmp_path):
    common_args = f"--videos {footage} --reader avi --output {tmp_path}"
    run(f"catalog {common_args}")
    assert load(spark, f"{tmp_path}/catalog").select(
        "status", "duration"
    ).collect() == [("ok", 10)]
    for threshold, expected_count in ((25, 1), (250, 0)):
        run(f"backfill {common_args} --threshold {threshold}")
        assert load(spark, f"{tmp_path}/sessions").count() == expected_count


def test_flags_job_applies_gap_and_max_duration(spark, odd_fleet, tmp_path, capsys):
    input_args = f"--input {odd_fleet}/frame_messages.parquet"
    run(f"flags {input_args} --output {tmp_path} --gap 5 --max-duration 10 --print")
    assert (
        load(spark, f"{tmp_path}/sessions").selectExpr("max(duration)").first()[0] == 9
    )
    stdout = capsys.readouterr().out
    assert "no movement detected for 5 seconds" in stdout
    assert "max duration of 10 seconds" in stdout


def test_empty_stream_reports_zero_metrics(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    run(f"flags --input {tmp_path}/topic --output {tmp_path}/out --stream catch-up")
    assert load(spark, f"{tmp_path}/out/metrics").first().sessions_processed == 0


def test_archive_and_prune_with_directory_source(spark, footage, tmp_path):
    run(f"publish --videos {footage} --reader avi --output {tmp_path}/sent")
    run(f"archive --input {tmp_path}/sent/topic --output {tmp_path}/kept")
    assert load(spark, f"{tmp_path}/kept/archive").count() == 20
    run(f"prune --before 2030-01-01 --output {tmp_path}/kept")
    assert load(spark, f"{tmp_path}/kept/archive").count() == 20


def test_boxes_and_monitor_consume_topic(spark, footage, tmp_path):
    run(f"publish --videos {footage} --reader avi --output {tmp_path}")
    run(
        f"boxes --input {tmp_path}/topic --backgrounds {tmp_path}/backgrounds --output {tmp_path}"
    )
    assert load(spark, f"{tmp_path}/pictures").count() == 3
    run(
        f"monitor --input {tmp_path}/topic --output {tmp_path}/live --batch-bytes 1000000"
    )
    assert load(spark, f"{tmp_path}/live/counters").first().messages == 20


def test_report_runs_plan_by_name(spark, odd_fleet, tmp_path):
    run(f"report backgrounds.background_audit --data {odd_fleet} --output {tmp_path}")
    assert (
        load(spark, f"{tmp_path}/result").filter("background = 'damaged'").count() == 2
    )


@pytest.mark.parametrize(
    "line",
    ["report history.unheard_of --data x", "flags --kafka broker:9092 --output x"],
)
def test_rejects_invalid_arguments_before_spark_starts(line):
    with pytest.raises(SystemExit):
        run(line)
