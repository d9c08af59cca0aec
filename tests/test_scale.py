"""Scalability tests covering shuffles, broadcasts, column pruning and partitioning."""

import random
import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from stillwatch.operators import backgrounds as background_operators
from stillwatch.operators import components, footage
from stillwatch.operators.components import with_component
from stillwatch.operators.detection import build_background_lookup, judge_frames
from stillwatch.operators.joins import Lookup
from stillwatch.operators.messages import sample_with_rejects, with_camera_key
from stillwatch.operators.neighbours import join_pairs_by_bucket
from stillwatch.plans import activity, archive, backgrounds, history, topic, tuning
from stillwatch.runtime import materialize, session_settings
from stillwatch.sources.tables import read_table
from tests.brute_force import connected_components, group_rows, smooth
from tests.made_up import make_image_row, make_topic_record, make_test_image
from tests.support import at, create_df, get_physical_plan, collect_rows


def get_plan_nodes(df, name_pattern):
    """Return the description of each physical plan node whose name matches ``name_pattern``."""
    return re.findall(
        rf"^\(\d+\) {name_pattern}.*?\n\n",
        get_physical_plan(df),
        re.MULTILINE | re.DOTALL,
    )


@pytest.mark.parametrize(
    "plan", [history.capped_sessions, history.run_sessions, topic.frame_descriptions]
)
def test_flag_plans_avoid_python_udfs_and_aggregate_before_shuffle(spark, fleet, plan):
    df = plan(spark, fleet)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(df)
    )
    assert "partial_max" in get_plan_nodes(df, "SortAggregate")[0]
    assert "hashpartitioning(window_start" in get_plan_nodes(df, "Exchange")[0]


def test_session_scans_prune_columns_and_push_down_filters(spark, fleet):
    for scan in get_plan_nodes(history.capped_sessions(spark, fleet), "Scan parquet"):
        assert "IsNotNull(ts)" in scan
        assert not re.search("arrived_at|payload_bytes|frame_rate", scan)


@pytest.mark.parametrize(
    "plan",
    [
        history.capped_sessions,
        history.duration_stats,
        history.session_descriptions,
        activity.hourly_occupancy,
        tuning.session_limit_sweep,
        archive.pixel_capped_sessions,
    ],
)
def test_reused_frames_are_sampled_once(spark, fleet, plan):
    df = plan(spark, fleet)
    df.collect()
    executed_plan = get_physical_plan(df, "simple").partition("== Initial Plan ==")[0]
    assert executed_plan.count("partial_max(struct(ts") == 1


def test_json_parsing_and_jpeg_decoding_run_once(spark, fleet):
    plan = get_physical_plan(tuning.flag_detector_agreement(spark, fleet))
    assert plan.count("from_json(") == 1
    assert plan.count("stillwatch_jpeg_decode(") == 1


def test_detection_uses_one_python_udf_pass_and_no_shuffle(spark, fleet):
    df = archive.motion_regions(spark, fleet)
    assert len(get_plan_nodes(df, "ArrowEvalPython")) == 1
    assert not get_plan_nodes(df, "Exchange")


def test_only_long_videos_are_shuffled_and_udf_receives_downscaled_background(
    spark, fleet
):
    df = footage.detect_video_motion(read_table(spark, fleet, "videos"))
    (exchange,) = get_plan_nodes(df, "Exchange")
    assert "frame_id" in exchange.partition("hashpartitioning")[2]
    detection_nodes = [
        node for node in get_plan_nodes(df, "ArrowEvalPython") if "moves(" in node
    ]
    assert detection_nodes and all(
        "background" in node and "opening" not in node for node in detection_nodes
    )


@pytest.mark.parametrize(
    "plan",
    [
        archive.pixel_capped_sessions,
        backgrounds.scene_changes,
        backgrounds.adaptive_background_motion,
    ],
)
def test_sampling_does_not_sort_or_shuffle_colour_pixels(spark, fleet, plan):
    sort_and_exchange_nodes = get_plan_nodes(plan(spark, fleet), "(?:Sort|Exchange)")
    assert sort_and_exchange_nodes and not any(
        re.search(r"\bpixels#", node) for node in sort_and_exchange_nodes
    )


@pytest.mark.parametrize("plan", [archive.session_key_frames, archive.region_tracks])
def test_intermediate_tables_do_not_store_or_shuffle_pixels(
    spark, fleet, plan, monkeypatch
):
    def check_and_materialize(df):
        assert "pixels" not in df.columns
        assert not any(
            re.search(r"\bpixels#", node)
            for node in get_plan_nodes(df, "(?:Sort|Exchange)")
        )
        return materialize(df)

    for module in (archive, components):
        monkeypatch.setattr(module, "materialize", check_and_materialize)
    assert plan(spark, fleet).count()


def test_rejected_records_bypass_background_join_and_are_parsed_once(
    spark, fleet, no_broadcasts
):
    records_df = create_df(
        spark, [make_topic_record(n, b"{oops") for n in range(4_000)], "frame_messages"
    )
    records_df = records_df.union(read_table(spark, fleet, "frame_messages"))
    lookup = build_background_lookup(
        read_table(spark, fleet, "backgrounds"), with_camera_key(records_df)
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sampled_df = sample_with_rejects(
            records_df, "payload", then=partial(judge_frames, backgrounds=lookup)
        )
        assert get_physical_plan(sampled_df).count("from_json(") == 1
        rows = sampled_df.select("reject.error", F.spark_partition_id()).collect()
    rejects_per_partition = Counter(
        partition_id for error, partition_id in rows if error
    ).values()
    assert sum(rejects_per_partition) > 4_000 and max(rejects_per_partition) < 1_000


def test_adaptive_background_parallelizes_hot_camera_with_small_images(
    spark, monkeypatch
):
    brightness_levels = [n % 90 for n in range(2_000)]
    images = [
        make_image_row(make_test_image(light=brightness), camera_id="busy")
        for brightness in brightness_levels
    ]
    rows = [
        row | {"image_id": n, "frame_id": n, "ts": at(n / 2)}
        for n, row in enumerate(images)
    ]
    background, captured_dfs, original_fold_slices = (
        smooth(make_test_image()),
        [],
        background_operators.fold_slices,
    )
    backgrounds_df = create_df(
        spark, [make_image_row(background, camera_id="busy")], "backgrounds"
    )

    def spy_fold_slices(*args):
        captured_dfs.append(original_fold_slices(*args))
        return captured_dfs[0]

    monkeypatch.setattr(background_operators, "fold_slices", spy_fold_slices)
    result_df = background_operators.detect_motion_adaptive(
        create_df(spark, rows, "frame_images"), backgrounds_df
    )
    smoothed_images = {
        brightness: smooth(make_test_image(light=brightness))
        for brightness in set(brightness_levels)
    }
    expected_sums = [
        (background := (7 * background + smoothed_images[brightness] + 4) // 8).sum()
        for brightness in brightness_levels[1::2]
    ]
    assert [
        row["background_sum"] for row in collect_rows(result_df.orderBy("ts"))
    ] == expected_sums
    assert captured_dfs[0].select(F.spark_partition_id()).distinct().count() >= 7


def test_top_n_per_site_is_limited_before_shuffle(spark, fleet):
    assert (
        "Partial"
        in get_plan_nodes(activity.longest_sessions(spark, fleet), "WindowGroupLimit")[
            0
        ]
    )


def test_large_backgrounds_are_not_broadcast_despite_small_file_size(spark, fleet):
    with session_settings(spark, {"spark.stillwatch.broadcastLimitBytes": "200000"}):
        joins = get_plan_nodes(archive.motion_regions(spark, fleet), r"\w+Join")
    assert any("SortMergeJoin" in join and "lane" in join for join in joins)


@pytest.mark.parametrize("hot", ["'hot'", "NULL"])
def test_skewed_join_key_is_spread_across_partitions(spark, no_broadcasts, hot):
    facts_df = spark.range(300_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot}, string(id % 999)) AS key"
    )
    lookup = Lookup(
        facts_df.select("key").distinct().withColumn("twice", F.col("key")), "key"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup.join(facts_df, "left").where("key <=> twice")
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 60_000


def test_neighbour_join_avoids_row_explosion_for_hot_camera(spark):
    """Joining every bucket of the hot camera to every neighbour would produce four billion rows."""
    busy_df = spark.range(200_000).selectExpr("'busy' AS camera_id", "id AS bucket")
    quiet_df = spark.range(20_000).selectExpr(
        "string(id) AS camera_id", "20 * id AS bucket"
    )
    pairs_df = quiet_df.selectExpr("'busy' AS camera_id", "camera_id AS neighbour_id")
    joined_df = join_pairs_by_bucket(busy_df.union(quiet_df), pairs_df)
    assert (
        joined_df.where(
            "own.camera_id = 'busy' AND other.camera_id = neighbour_id"
        ).count()
        == 10_000
    )


def test_connected_components_on_long_chains_hubs_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(3_000)]
    edges += [(4_000, node) for node in range(4_001, 5_000)]
    edges += [
        (rng.randrange(5_000, 7_000), rng.randrange(5_000, 7_000)) for _ in range(1_200)
    ]
    rng.shuffle(edges)
    nodes_df = spark.range(7_000).selectExpr("id AS node")
    edges_df = create_df(spark, edges, "a bigint, b bigint").repartition(8)
    actual_components = group_rows(
        collect_rows(with_component(nodes_df, edges_df, chunk_links=700)), "component"
    )
    assert sorted(
        sorted(row["node"] for row in group) for group in actual_components
    ) == sorted(map(sorted, connected_components(range(7_000), edges)))


def test_parquet_batch_size_is_reduced_only_for_image_tables(spark, fleet):
    session = spark.newSession()
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    read_table(session, fleet, "frame_log")
    assert session.conf.get(config_key) == "4096"
    read_table(session, fleet, "frame_images")
    assert session.conf.get(config_key) == "64"
