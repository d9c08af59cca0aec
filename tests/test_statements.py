"""Check that each job with a reference SQL query returns the same rows and types as that query."""

import pytest

from stillwatch.plans import (
    activity,
    activity_sql,
    backgrounds,
    backgrounds_sql,
    footage,
    footage_sql,
    health,
    health_sql,
    history,
    history_sql,
    live,
    live_sql,
    topic,
    topic_sql,
    tuning,
    tuning_sql,
)
from tests.support import assert_matches_sql

BATCH_JOB_SQL = {
    history.sample_latest: history_sql.SAMPLE_LATEST_SQL,
    history.capped_sessions: history_sql.CAPPED_SESSIONS_SQL,
    history.run_sessions: history_sql.RUN_SESSIONS_SQL,
    history.gap_sessions: history_sql.GAP_SESSIONS_SQL,
    history.upsert_sessions: history_sql.UPSERT_SESSIONS_SQL,
    history.session_frames: history_sql.SESSION_FRAMES_SQL,
    history.session_rule_comparison: history_sql.SESSION_RULE_COMPARISON_SQL,
    history.session_counters: history_sql.SESSION_COUNTERS_SQL,
    history.duration_stats: history_sql.DURATION_STATS_SQL,
    topic.decode_messages: topic_sql.DECODE_MESSAGES_SQL,
    topic.message_rejects: topic_sql.MESSAGE_REJECTS_SQL,
    topic.frame_descriptions: topic_sql.FRAME_DESCRIPTIONS_SQL,
    topic.topic_capped_sessions: topic_sql.TOPIC_CAPPED_SESSIONS_SQL,
    topic.topic_resumed_reads: topic_sql.TOPIC_RESUMED_READS_SQL,
    topic.prune_frame_archive: topic_sql.PRUNED_ARCHIVE_SQL,
    footage.video_catalog: footage_sql.VIDEO_CATALOG_SQL,
    footage.duplicate_uploads: footage_sql.DUPLICATE_UPLOADS_SQL,
    backgrounds.background_audit: backgrounds_sql.BACKGROUND_AUDIT_SQL,
    tuning.sampling_loss: tuning_sql.SAMPLING_LOSS_SQL,
    tuning.session_limit_sweep: tuning_sql.SESSION_LIMIT_SWEEP_SQL,
    tuning.lateness_profile: tuning_sql.LATENESS_PROFILE_SQL,
    health.producer_runs: health_sql.PRODUCER_RUNS_SQL,
    health.camera_silences: health_sql.CAMERA_SILENCES_SQL,
    health.frozen_feeds: health_sql.FROZEN_FEEDS_SQL,
    activity.hourly_occupancy: activity_sql.HOURLY_OCCUPANCY_SQL,
    activity.site_activity_rollup: activity_sql.SITE_ACTIVITY_ROLLUP_SQL,
    activity.longest_sessions: activity_sql.LONGEST_SESSIONS_SQL,
    activity.site_peak_concurrency: activity_sql.SITE_PEAK_CONCURRENCY_SQL,
    activity.camera_handoffs: activity_sql.CAMERA_HANDOFFS_SQL,
    activity.motion_incidents: activity_sql.MOTION_INCIDENTS_SQL,
    activity.unusual_sessions: activity_sql.UNUSUAL_SESSIONS_SQL,
}

STREAMING_JOB_SQL = {
    live.stream_topic_capped_sessions: topic_sql.TOPIC_CAPPED_SESSIONS_SQL,
    live.stream_topic_live_counters: live_sql.LIVE_COUNTERS_SQL,
    live.stream_frame_archive: live_sql.FRAME_ARCHIVE_SQL,
    live.stream_publish_video_frames: live_sql.PUBLISHED_VIDEOS_SQL,
    live.stream_sample_latest: live_sql.FINAL_SAMPLES_SQL,
    live.stream_capped_sessions: history_sql.CAPPED_SESSIONS_SQL,
    live.stream_run_sessions: history_sql.RUN_SESSIONS_SQL,
    live.stream_gap_sessions: history_sql.GAP_SESSIONS_SQL,
    live.stream_motion_alerts: live_sql.MOTION_ALERTS_SQL,
    live.stream_camera_status: live_sql.CAMERA_STATUS_SQL,
    live.stream_session_metrics: live_sql.SESSION_METRICS_SQL,
    live.stream_site_activity: live_sql.SITE_ACTIVITY_SQL,
    live.stream_confirmed_motion: live_sql.CONFIRMED_MOTION_SQL,
    live.stream_late_frames: live_sql.LATE_FRAMES_SQL,
    live.stream_on_time_sessions: live_sql.ON_TIME_SESSIONS_SQL,
}

JOBS_WITH_LOOKUPS = [
    activity.longest_sessions,
    activity.camera_handoffs,
    activity.motion_incidents,
    activity.unusual_sessions,
    topic.topic_resumed_reads,
    live.stream_late_frames,
]


@pytest.mark.parametrize("plan", BATCH_JOB_SQL)
def test_batch_job_matches_sql(spark, data_dir, plan):
    assert_matches_sql(plan(spark, data_dir), BATCH_JOB_SQL[plan], data_dir)


@pytest.mark.parametrize("plan", STREAMING_JOB_SQL)
def test_streaming_job_matches_sql(spark, odd_fleet, plan):
    assert_matches_sql(plan(spark, odd_fleet), STREAMING_JOB_SQL[plan], odd_fleet)


@pytest.mark.parametrize("plan", JOBS_WITH_LOOKUPS)
def test_job_matches_sql_without_broadcast_joins(spark, odd_fleet, no_broadcasts, plan):
    assert_matches_sql(
        plan(spark, odd_fleet), (BATCH_JOB_SQL | STREAMING_JOB_SQL)[plan], odd_fleet
    )
