"""Test the archived-image plans against a per-image reference implementation."""

from itertools import groupby, pairwise

import numpy as np
import pytest

from stillwatch.functions.detector import Detector
from stillwatch.operators import backgrounds as background_operators
from stillwatch.operators import detection, frames
from stillwatch.plans import archive, backgrounds, live, tuning
from stillwatch.sources.backgrounds import load_backgrounds
from stillwatch.sources.store import load
from stillwatch.sources.tables import read_table
from tests import brute_force, made_up
from tests.brute_force import (
    digest,
    group_rows,
    image_samples,
    matched_images,
    epoch_second,
)
from tests.support import (
    assert_same_rows,
    create_df,
    select_fields,
    collect_rows,
    read_table_rows,
)


def load_valid_images(data_dir):
    rows = read_table_rows(data_dir, "frame_images")
    images = (row | {"image": brute_force.parse_image(row)} for row in rows)
    return [row for row in images if row["image"] is not None]


def compute_checksums(image, prefix="pixel"):
    return {f"{prefix}_sum": int(image.sum()), f"{prefix}_sha256": digest(image)}


def get_dimensions(image):
    return {"width": image.shape[1], "height": image.shape[0]}


def read_stored_digests(spark, path, column):
    return {
        row["image_id"]: digest(row[column])
        for row in collect_rows(load(spark, str(path)))
    }


def get_large_boxes(row):
    return [region[:4] for region in row["regions"] if region[4] > 500]


def test_resize_frames(spark, data_dir, tmp_path):
    resized = {
        row["image_id"]: brute_force.downscale_by_half(row["image"])
        for row in load_valid_images(data_dir)
    }
    expected = [
        {"image_id": image_id} | get_dimensions(image) | compute_checksums(image)
        for image_id, image in resized.items()
    ]
    assert_same_rows(archive.resize_frames(spark, data_dir, str(tmp_path)), expected)
    stored_digests = read_stored_digests(spark, tmp_path / "halved", "pixels")
    assert stored_digests == {
        image_id: digest(image) for image_id, image in resized.items()
    }


def test_smooth_frames(spark, data_dir):
    expected = [
        select_fields(row, "image_id")
        | compute_checksums(brute_force.gray(row["image"]), "gray")
        | compute_checksums(brute_force.smooth(row["image"]), "smooth")
        for row in load_valid_images(data_dir)
    ]
    assert_same_rows(archive.smooth_frames(spark, data_dir), expected)


def test_compressed_frames_round_trip_through_spark_image_source(
    spark, data_dir, tmp_path
):
    originals = {row["image_id"]: row for row in load_valid_images(data_dir)}
    for row in collect_rows(archive.compress_frames(spark, data_dir)):
        assert row["jpeg_bytes"] == len(row["jpeg"])
        assert row["raw_bytes"] == len(originals[row["image_id"]]["pixels"])
        (tmp_path / str(row["image_id"])).write_bytes(row["jpeg"])
    for decoded_row in collect_rows(
        spark.read.format("image").load(str(tmp_path)).select("image.*")
    ):
        original = originals.pop(int(decoded_row["origin"].rpartition("/")[2]))
        image = brute_force.parse_image(decoded_row | {"pixels": decoded_row["data"]})
        assert abs(image - original["image"]).mean() <= 4
    assert not originals


def test_motion_masks(spark, data_dir, tmp_path):
    expected = [
        select_fields(row, "image_id", "changed_pixels")
        | compute_checksums(row["diff"], "diff")
        | {
            "diff_max": int(row["diff"].max()),
            "mask_sha256": digest(255 * (row["diff"] > 25)),
        }
        for row in matched_images(data_dir)
    ]
    assert_same_rows(archive.motion_masks(spark, data_dir, str(tmp_path)), expected)
    stored_digests = read_stored_digests(spark, tmp_path / "masks", "mask")
    assert stored_digests == {row["image_id"]: row["mask_sha256"] for row in expected}


def test_motion_regions(spark, data_dir):
    expected = [
        {"image_id": row["image_id"], "region_no": region_no, "large": region[4] > 500}
        | dict(zip(["x", "y", "w", "h", "area"], region))
        for row in matched_images(data_dir)
        for region_no, region in enumerate(row["regions"], 1)
    ]
    assert_same_rows(archive.motion_regions(spark, data_dir), expected)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_detect_motion(spark, data_dir, tmp_path, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    expected = [
        select_fields(row, "image_id", "camera_id", "ts", "changed_pixels", "movement")
        | {"box_count": len(get_large_boxes(row))}
        | {"boxes": ";".join(",".join(map(str, box)) for box in get_large_boxes(row))}
        for row in matched_images(data_dir)
    ]
    assert_same_rows(archive.detect_motion(spark, data_dir, str(tmp_path)), expected)
    assert load(spark, f"{tmp_path}/boxes").count() == sum(
        row["box_count"] for row in expected
    )
    detections = brute_force.run_detector(
        read_table_rows(data_dir, "frame_images"), data_dir
    )
    assert_same_rows(
        load(spark, f"{tmp_path}/set_aside").select("image_id", "reason"),
        [
            {"image_id": row["image_id"], "reason": row["status"]}
            for row in detections
            if row["status"] != "ok"
        ],
    )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_stream_detect_motion(spark, data_dir, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    detections = brute_force.run_detector(
        read_table_rows(data_dir, "frame_images"), data_dir
    )
    columns = ("image_id", "camera_id", "status", "changed_pixels", "movement")
    expected = [select_fields(row, *columns) for row in detections]
    assert_same_rows(live.stream_detect_motion(spark, data_dir), expected)


def test_annotate_frames(spark, data_dir):
    expected = []
    for row in matched_images(data_dir):
        border_pixels = {
            (pixel_y, pixel_x)
            for x, y, w, h in get_large_boxes(row)
            for pixel_y in range(y, min(y + h + 1, row["height"]))
            for pixel_x in range(x, min(x + w + 1, row["width"]))
            if min(pixel_y - y, y + h - pixel_y, pixel_x - x, x + w - pixel_x) < 2
        }
        image = row["image"].copy()
        for pixel in border_pixels:
            image[pixel] = (0, 255, 0)
        counts = {
            "box_count": len(get_large_boxes(row)),
            "painted_pixels": len(border_pixels),
        }
        expected.append(
            select_fields(row, "image_id") | counts | {"pixel_sha256": digest(image)}
        )
    assert_same_rows(archive.annotate_frames(spark, data_dir), expected)


def test_pixel_capped_sessions(spark, data_dir):
    expected = brute_force.capped_sessions(image_samples(data_dir))
    assert_same_rows(archive.pixel_capped_sessions(spark, data_dir), expected)


def test_session_key_frames(spark, data_dir, tmp_path):
    expected, expected_digests = [], {}
    for session in brute_force.capped_groups(image_samples(data_dir)):
        key_frame = max(session, key=lambda sample: sample["changed_pixels"])
        expected_digests[key_frame["image_id"]] = digest(key_frame["pixels"])
        expected.append(
            select_fields(key_frame, "camera_id", "image_id", "ts", "changed_pixels")
            | {"start_time": session[0]["ts"].replace(microsecond=0)}
            | {
                "mean_changed_pixels": sum(s["changed_pixels"] for s in session)
                / len(session)
            }
        )
    assert_same_rows(
        archive.session_key_frames(spark, data_dir, str(tmp_path)), expected
    )
    assert (
        read_stored_digests(spark, tmp_path / "key_frames", "pixels")
        == expected_digests
    )


def test_motion_heatmap(spark, data_dir):
    expected = []
    for camera_rows in group_rows(matched_images(data_dir), "camera_id"):
        masks = np.stack([row["diff"] > 25 for row in camera_rows])
        for y in range(0, masks.shape[1], 8):
            for x in range(0, masks.shape[2], 8):
                cell = masks[:, y : y + 8, x : x + 8]
                expected.append(
                    {
                        "camera_id": camera_rows[0]["camera_id"],
                        "cell_x": x // 8,
                        "cell_y": y // 8,
                        "images": len(camera_rows),
                        "changed_images": int(cell.any(axis=(1, 2)).sum()),
                        "changed_pixels": int(cell.sum()),
                        "heat": float(cell.mean()),
                    }
                )
    assert_same_rows(archive.motion_heatmap(spark, data_dir), expected)


def test_region_tracks(spark, data_dir):
    def boxes_overlap(a, b):
        return all(
            max(a[i], b[i]) < min(a[i] + a[i + 2], b[i] + b[i + 2]) for i in (0, 1)
        )

    def get_region_nodes(sample):
        numbered_regions = enumerate(sample["regions"], 1)
        return [
            (sample["ts"], region_no, sample["image_id"], region)
            for region_no, region in numbered_regions
        ]

    expected = []
    for camera_samples in group_rows(image_samples(data_dir), "camera_id"):
        edges = [
            (src, dst)
            for previous, current in pairwise(camera_samples)
            for src in get_region_nodes(previous)
            for dst in get_region_nodes(current)
            if epoch_second(current) - epoch_second(previous) < 30
            and boxes_overlap(src[3], dst[3])
        ]
        for track in brute_force.connected_components(
            [node for s in camera_samples for node in get_region_nodes(s)], edges
        ):
            start_time, region_no, image_id, _ = min(track)
            expected.append(
                {
                    "image_id": image_id,
                    "region_no": region_no,
                    "camera_id": camera_samples[0]["camera_id"],
                    "start_time": start_time,
                    "end_time": max(track)[0],
                    "samples": len({node[2] for node in track}),
                    "regions": len(track),
                    "max_area": max(node[3][4] for node in track),
                }
            )
    assert_same_rows(archive.region_tracks(spark, data_dir), expected)


def test_threshold_sweep(spark, data_dir):
    labels = {
        row["image_id"]: row["seen"]
        for row in read_table_rows(data_dir, "frame_labels")
    }
    expected = []
    for camera_rows in group_rows(matched_images(data_dir), "camera_id"):
        for threshold in (10, 15, 20, 25, 30, 40, 50):
            outcomes = [
                (row["diff"].max() > threshold, labels.get(row["image_id"]))
                for row in camera_rows
            ]
            expected.append(
                {
                    "camera_id": camera_rows[0]["camera_id"],
                    "threshold": threshold,
                    "images": len(camera_rows),
                    "moving": int(sum(has_motion for has_motion, _ in outcomes)),
                    "labelled": sum(
                        label in ("nothing", "person", "vehicle")
                        for _, label in outcomes
                    ),
                    "false_alarms": outcomes.count((True, "nothing")),
                    "misses": outcomes.count((False, "person"))
                    + outcomes.count((False, "vehicle")),
                }
            )
    assert_same_rows(tuning.threshold_sweep(spark, data_dir), expected)


def test_jpeg_quality_sweep(spark, data_dir):
    baseline_movement = {
        row["image_id"]: row["movement"] for row in matched_images(data_dir)
    }
    matched_df = create_df(spark, matched_images(data_dir), "frame_images")
    expected = []
    for quality in (5, 95):
        decoded_rows = collect_rows(
            frames.decode_frames(frames.compress_frames(matched_df, quality))
        )
        detections = brute_force.run_detector(decoded_rows, data_dir)
        outcomes = [
            (baseline_movement[row["image_id"]], row["movement"]) for row in detections
        ]
        expected.append(
            {
                "quality": quality,
                "images": len(baseline_movement),
                "raw_bytes": sum(len(row["pixels"]) for row in decoded_rows),
                "jpeg_bytes": sum(len(row["payload"]) for row in decoded_rows),
                "lost_motion": outcomes.count((True, False)),
                "false_motion": outcomes.count((False, True)),
            }
        )
    assert expected[0]["jpeg_bytes"] < expected[1]["jpeg_bytes"]
    assert_same_rows(tuning.jpeg_quality_sweep(spark, data_dir, (5, 95)), expected)


def test_build_backgrounds(spark, data_dir):
    expected = []
    for camera_rows in group_rows(
        [row for row in load_valid_images(data_dir) if row["ts"]], "camera_id"
    ):
        earliest = min(
            camera_rows, key=lambda row: (row["ts"], row["frame_id"], row["image_id"])
        )
        metadata = select_fields(
            earliest, "camera_id", "image_id", "ts", "width", "height"
        )
        expected.append(
            metadata | compute_checksums(brute_force.smooth(earliest["image"]))
        )
    assert_same_rows(backgrounds.build_backgrounds(spark, data_dir), expected)


def test_loads_backgrounds_from_image_files(spark, tmp_path):
    background = brute_force.smooth(made_up.make_test_image())
    (jpeg,) = made_up.encode_jpegs(spark, [np.dstack([background] * 3)])
    (tmp_path / "lane 2.jpg").write_bytes(jpeg)
    (loaded,) = collect_rows(load_backgrounds(spark, f"{tmp_path}/*.jpg"))
    assert loaded["camera_id"] == "lane 2"
    assert abs(brute_force.parse_image(loaded, channels=1) - background).max() <= 2


def compute_lower_median(images):
    return np.sort([brute_force.smooth(image) for image in images], axis=0)[
        (len(images) - 1) // 2
    ]


def test_median_backgrounds(spark, data_dir):
    expected = [
        select_fields(view_rows[0], *frames.VIEW_KEYS)
        | {"images": len(view_rows)}
        | compute_checksums(compute_lower_median([row["image"] for row in view_rows]))
        for view_rows in group_rows(load_valid_images(data_dir), *frames.VIEW_KEYS)
    ]
    assert_same_rows(backgrounds.median_backgrounds(spark, data_dir), expected)


@pytest.mark.parametrize("rows_per_lane", [10, 10_000])
def test_median_of_skewed_camera_is_independent_of_bucket_count(spark, rows_per_lane):
    rng = np.random.default_rng(3)
    images = [
        made_up.make_test_image(40, 30, light=light)
        for light in rng.integers(0, 150, 1_100)
    ]
    rows = [
        made_up.make_image_row(image, image_id=i, camera_id="busy")
        for i, image in enumerate(images)
    ]
    images_df = create_df(spark, rows, "frame_images")
    (background,) = collect_rows(
        background_operators.compute_median_backgrounds(
            images_df, rows_per_lane=rows_per_lane
        )
    )
    assert (background["images"], digest(background["pixels"])) == (
        1_100,
        digest(compute_lower_median(images)),
    )


def test_scene_changes(spark, data_dir):
    def changed_fraction(sample):
        return sample["changed_pixels"] / sample["diff"].size

    expected = []
    for camera_samples in group_rows(image_samples(data_dir), "camera_id"):
        runs = (
            list(run)
            for is_mostly_changed, run in groupby(
                camera_samples, lambda s: changed_fraction(s) > 0.5
            )
            if is_mostly_changed
        )
        expected += [
            {
                "camera_id": run[0]["camera_id"],
                "start_time": run[0]["ts"],
                "end_time": run[-1]["ts"],
                "samples": len(run),
                "mean_share": sum(map(changed_fraction, run)) / len(run),
            }
            for run in runs
            if len(run) >= 3
        ]
    assert_same_rows(backgrounds.scene_changes(spark, data_dir), expected)


def test_adaptive_background_motion(spark, data_dir):
    expected = []
    for camera_samples in group_rows(image_samples(data_dir), "camera_id"):
        background = camera_samples[0]["background"]
        for sample in camera_samples:
            changed_pixels = int((abs(sample["smooth"] - background) > 25).sum())
            background = (7 * background + sample["smooth"] + 4) // 8
            expected.append(
                select_fields(sample, "image_id", "camera_id", "ts")
                | {"changed_pixels": changed_pixels, "movement": changed_pixels > 0}
                | {"background_sum": int(background.sum())}
            )
    assert_same_rows(backgrounds.adaptive_background_motion(spark, data_dir), expected)


def test_individual_stages_match_reference_detector(spark, odd_fleet):
    matched_df = archive.matched_images(spark, odd_fleet)
    stages = {
        "gray": (frames.gray_frames, lambda row: brute_force.gray(row["image"])),
        "smooth": (frames.blur_frames, lambda row: row["smooth"]),
        "diff": (detection.diff_frames, lambda row: row["diff"]),
        "mask": (detection.mask_frames, lambda row: 255 * (row["diff"] > 25)),
    }
    for column, (operator, reference_fn) in stages.items():
        actual = {
            row["image_id"]: digest(row[column])
            for row in collect_rows(operator(matched_df))
        }
        assert actual == {
            row["image_id"]: digest(reference_fn(row))
            for row in matched_images(odd_fleet)
        }


def test_detector_applies_custom_threshold_and_min_area(spark, odd_fleet):
    images_df, background_lookup = archive.load_images_and_backgrounds(spark, odd_fleet)
    detections_df = detection.detect_motion(
        images_df, background_lookup, Detector(threshold=90, min_area=50)
    )
    actual = {
        row["image_id"]: len(row["regions"])
        for row in collect_rows(detections_df.filter("movement"))
    }
    masks = {row["image_id"]: row["diff"] > 90 for row in matched_images(odd_fleet)}
    areas_by_image = {
        image_id: [r[4] for r in brute_force.regions(mask)]
        for image_id, mask in masks.items()
        if mask.any()
    }
    assert actual == {
        image_id: sum(area > 50 for area in areas)
        for image_id, areas in areas_by_image.items()
    }


def test_flag_motion_raises_without_background(spark, odd_fleet):
    images_df = frames.filter_valid_frames(read_table(spark, odd_fleet, "frame_images"))
    with pytest.raises(Exception, match="attach a background"):
        detection.flag_motion(images_df).collect()
