"""Tests for the ML models, evaluated by their accuracy on held-out data."""

import shutil
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from stillwatch.plans import history_sql, models
from stillwatch.sources.store import load
from tests import made_up
from tests.brute_force import group_rows, matched_images, smooth
from tests.support import (
    assert_matches_sql,
    at,
    collect_rows,
    read_table_rows,
    write_tables,
)

LABELS = ("nothing", "person", "vehicle")


def compute_recall_by_class(rows, label_col):
    return {
        class_rows[0][label_col]: mean(
            row["predicted"] == row[label_col] for row in class_rows
        )
        for class_rows in group_rows(rows, label_col)
    }


def read_reported_recall(spark, output_dir):
    return dict(load(spark, f"{output_dir}/report").select("class", "recall").collect())


def test_frame_content_accuracy_on_held_out_images(spark, large_fleet, tmp_path):
    rows = collect_rows(models.learn_frame_content(spark, large_fleet, str(tmp_path)))
    held_out = [row for row in rows if not row["trained_on"] and row["seen"] in LABELS]
    accuracy = mean(row["predicted"] == row["seen"] for row in held_out)
    assert len(held_out) >= 200
    assert accuracy >= 0.9
    assert mean(compute_recall_by_class(held_out, "seen").values()) >= 0.8
    assert read_reported_recall(spark, tmp_path) == pytest.approx(
        compute_recall_by_class(held_out, "seen") | {None: accuracy}
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, fleet, tmp_path):
    for table_name in ("frame_images", "backgrounds"):
        shutil.copyfile(
            f"{fleet}/{table_name}.parquet", tmp_path / f"{table_name}.parquet"
        )
    baseline = {
        row["image_id"]: row
        for row in collect_rows(models.learn_frame_content(spark, fleet))
    }
    assert baseline.keys() == {image["image_id"] for image in matched_images(fleet)}
    train_labels = [
        (image_id, row["seen"])
        for image_id, row in baseline.items()
        if row["trained_on"]
    ]
    held_out_images = (
        i for i in matched_images(fleet) if i["ts"] and i["ts"] >= models.TRAIN_BEFORE
    )
    write_tables(
        tmp_path,
        frame_labels=train_labels
        + [(i["image_id"], "person") for i in held_out_images],
    )
    for row in collect_rows(models.learn_frame_content(spark, str(tmp_path))):
        assert row["predicted"] == baseline[row["image_id"]]["predicted"]
        assert row["confidence"] == pytest.approx(
            baseline[row["image_id"]]["confidence"]
        )


def test_flag_imputation_recall_on_held_out_samples(spark, large_fleet, tmp_path):
    rows = collect_rows(models.learn_missing_flags(spark, large_fleet, str(tmp_path)))
    recall_by_flag = compute_recall_by_class(
        [row for row in rows if row["movement"] is not None], "movement"
    )
    assert mean(recall_by_flag.values()) >= 0.85
    assert read_reported_recall(spark, tmp_path)[True] == pytest.approx(
        recall_by_flag[True]
    )
    assert all(row["predicted"] == (row["probability"] >= 0.5) for row in rows)


def test_flag_predictions_cover_exactly_non_training_samples_with_payload_size(
    spark, data_dir
):
    predictions_df = models.learn_missing_flags(spark, data_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    sql = f"""
        SELECT camera_id, ts, movement FROM ({history_sql.LOG_SAMPLES_SQL})
        WHERE payload_bytes IS NOT NULL AND (movement IS NULL OR ts >= '{models.TRAIN_BEFORE}')"""
    assert_matches_sql(
        predictions_df.select("camera_id", "ts", "movement"), sql, data_dir
    )


def test_held_out_flags_do_not_leak_into_predictions(spark, fleet, tmp_path):
    relabelled_rows = [
        (
            row | {"movement": True}
            if row["ts"] and row["ts"] >= models.TRAIN_BEFORE
            else row
        )
        for row in read_table_rows(fleet, "frame_log")
    ]
    before, after = (
        models.learn_missing_flags(spark, input_dir)
        .orderBy("camera_id", "ts")
        .toArrow()
        for input_dir in (fleet, write_tables(tmp_path, frame_log=relabelled_rows))
    )
    assert np.allclose(before["probability"], after["probability"], atol=1e-9)


def test_empty_training_set_predicts_default_class(spark, odd_fleet):
    content_df = models.learn_frame_content(spark, odd_fleet, train_before=at(0))
    assert content_df.select("predicted").distinct().collect() == [("nothing",)]
    flags_df = models.learn_missing_flags(spark, odd_fleet, train_before=at(0))
    assert flags_df.select("probability", "predicted").distinct().collect() == [
        (0, False)
    ]


def test_single_class_training_set_predicts_that_class(spark, odd_fleet):
    flags_df = models.learn_missing_flags(spark, odd_fleet, train_before=at(10))
    assert flags_df.select("predicted").distinct().collect() == [(False,)]


def test_detected_objects_match_held_out_labels(spark, large_fleet):
    detections = collect_rows(models.object_detection(spark, large_fleet))
    detections.sort(key=lambda box: LABELS.index(box["object_class"]))
    predictions = {box["image_id"]: box["object_class"] for box in detections}
    labels = {
        row["image_id"]: row["seen"]
        for row in read_table_rows(large_fleet, "frame_labels")
    }
    images = models.matched_images(spark, large_fleet).select(
        "image_id", "ts", "width", "height"
    )
    images = {row["image_id"]: row for row in collect_rows(images)}
    held_out_ids = [
        image_id
        for image_id, row in images.items()
        if row["ts"] and row["ts"] >= models.TRAIN_BEFORE
    ]
    assert (
        mean(
            predictions.get(image_id, "nothing") == labels[image_id]
            for image_id in held_out_ids
            if labels.get(image_id)
        )
        > 0.85
    )
    for box in detections:
        assert 0 <= box["x"] < box["x"] + box["w"] <= images[box["image_id"]]["width"]
        assert 0 <= box["y"] < box["y"] + box["h"] <= images[box["image_id"]]["height"]


def overlap(a, b):
    overlap_width = min(a["x"] + a["w"], b["x"] + b["w"]) - max(a["x"], b["x"])
    overlap_height = min(a["y"] + a["h"], b["y"] + b["h"]) - max(a["y"], b["y"])
    intersection = max(overlap_width, 0) * max(overlap_height, 0)
    return intersection / (a["w"] * a["h"] + b["w"] * b["h"] - intersection)


def test_detected_boxes_match_held_out_ground_truth(spark, large_fleet, tmp_path):
    detections = collect_rows(
        models.object_detection(spark, large_fleet, str(tmp_path))
    )
    held_out = models.matched_images(spark, large_fleet).where(
        F.col("ts") >= models.TRAIN_BEFORE
    )
    held_out = {row["image_id"] for row in collect_rows(held_out.select("image_id"))}
    ground_truth = {
        row["image_id"]: row["boxes"]
        for row in read_table_rows(large_fleet, "frame_boxes")
    }
    ground_truth = {
        image_id: boxes
        for image_id, boxes in ground_truth.items()
        if image_id in held_out and boxes is not None
    }
    is_true_positive = [
        any(
            overlap(box, true_box) >= 0.5 and true_box["seen"] == box["object_class"]
            for true_box in ground_truth[image_id]
        )
        for box in detections
        if (image_id := box["image_id"]) in ground_truth
    ]
    assert mean(is_true_positive) > 0.85 and sum(is_true_positive) > 0.75 * sum(
        map(len, ground_truth.values())
    )

    expected_boxes = [(30, 20, 24, 16), (5, 8, 7, 16)]
    unlabelled_dir = write_tables(
        tmp_path / "unlabelled",
        frame_images=[
            made_up.make_image_row(
                made_up.make_test_image(blocks=expected_boxes), camera_id="gate"
            )
        ],
        backgrounds=[
            made_up.make_image_row(smooth(made_up.make_test_image()), camera_id="gate")
        ],
    )
    (model_path,) = (tmp_path / "models").iterdir()
    boxes_df = models.object_detection(
        spark, unlabelled_dir, saved_model=str(model_path)
    )
    box_by_class = {
        row.object_class: (row.x, row.y, row.w, row.h) for row in boxes_df.collect()
    }
    assert box_by_class == {"vehicle": expected_boxes[0], "person": expected_boxes[1]}


def test_detection_warns_without_model_or_labelled_boxes(spark, empty_fleet, caplog):
    assert models.object_detection(spark, empty_fleet).count() == 0
    assert "no object can be found" in caplog.text


def test_object_is_anomalous_only_for_camera_where_it_is_rare(spark, tmp_path):
    car_blocks = [(44, 26, 20, 20)]
    scenes = [
        ("road", made_up.make_test_image(blocks=car_blocks * (n % 2)))
        for n in range(20)
    ]
    scenes += [("lawn", made_up.make_test_image(light=5 * n)) for n in range(19)]
    scenes += [("lawn", made_up.make_test_image(blocks=car_blocks))]
    background = smooth(made_up.make_test_image())
    write_tables(
        tmp_path,
        frame_images=[
            made_up.make_image_row(image, image_id=image_id, camera_id=camera_id)
            for image_id, (camera_id, image) in enumerate(scenes)
        ],
        backgrounds=[
            made_up.make_image_row(background, camera_id=camera_id)
            for camera_id in ("road", "lawn")
        ],
    )
    (anomaly,) = collect_rows(
        models.learn_scene_anomalies(spark, str(tmp_path)).where("unusual")
    )
    assert anomaly["image_id"] == len(scenes) - 1
    assert anomaly["cell_x"] >= 4 and anomaly["cell_y"] >= 2


def test_camera_features_match_reference_sql(spark, data_dir):
    sql = f"""
        SELECT camera_id, moving / samples AS moving_share, runs / samples AS session_share,
               ln(1 + duration) AS log_duration
        FROM (SELECT camera_id, count(*) AS samples, count(*) FILTER (moving) AS moving
              FROM ({history_sql.LOG_SAMPLES_SQL}) GROUP BY camera_id)
        JOIN (SELECT camera_id, count(*) AS runs, avg(duration) AS duration
              FROM ({history_sql.RUN_SESSIONS_SQL}) GROUP BY camera_id) USING (camera_id)"""
    assert_matches_sql(
        models.cluster_cameras(spark, data_dir).drop("cluster"), sql, data_dir
    )


@pytest.mark.parametrize("size", ["fleet", "large_fleet"])
def test_clusters_are_compact_and_converged(spark, request, size):
    cameras_pdf = models.cluster_cameras(
        spark, request.getfixturevalue(size)
    ).toPandas()
    features = cameras_pdf[["moving_share", "session_share", "log_duration"]]
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(cameras_pdf["cluster"]).mean().to_numpy()
    sq_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(features)), cameras_pdf["cluster"]
    ]
    assert len(centroids) == 4
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12) >= 0.99
    assert assigned_sq_distances.sum() <= 0.5 * (features**2).to_numpy().sum()
