"""Motion analytics for fleets of fixed cameras."""

from __future__ import annotations

import importlib
import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stillwatch.functions.detector import DEFAULT_DETECTOR, Detector
from stillwatch.jobs.archive import FrameArchive
from stillwatch.jobs.boxes import detect_motion_boxes
from stillwatch.jobs.footage import FramePublisher, backfill_sessions, catalog_videos
from stillwatch.jobs.sessions import sessionize_by_detector, sessionize_by_flags
from stillwatch.operators.descriptions import (
    describe_capped_sessions,
    describe_run_sessions,
)
from stillwatch.operators.sessions import GAP, MAX_DURATION, TIMEOUT
from stillwatch.runtime import apply_defaults, session_settings
from stillwatch.sources.backgrounds import load_backgrounds
from stillwatch.sources.kafka import BATCH_RECORDS, KafkaTopic
from stillwatch.sources.sinks import print_descriptions
from stillwatch.sources.store import save
from stillwatch.sources.tables import read_as, watch_as
from stillwatch.sources.videos import VIDEO_READERS, list_video_files
from stillwatch.sources.watching import BATCH_BYTES_SETTING
from stillwatch.streaming import topic
from stillwatch.streaming.job import LiveJob
from stillwatch.streaming.monitor import counters_job


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "kafka", None) and not args.topic:
        parser.error("--kafka needs --topic")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stillwatch").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("stillwatch").config(
        "spark.ui.enabled", args.ui
    )
    spark = builder.getOrCreate()
    apply_defaults(spark)
    bound = {BATCH_BYTES_SETTING: str(args.batch_bytes)} if args.batch_bytes else {}
    with session_settings(spark, bound):
        args.command(spark, args)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Turn videos into frame messages, and save a background from each."""
    reader = VIDEO_READERS[args.reader]
    send = KafkaTopic(args.kafka, args.topic).send if args.kafka else None
    if args.stream:
        _run_streaming_job(
            topic.publish_job(
                _load_video_files(spark, args), args.output, reader, send
            ),
            args,
        )
    else:
        FramePublisher(spark, args.output, reader, send).publish_new(
            _load_video_files(spark, args)
        )


def catalog(spark: SparkSession, args: Namespace) -> None:
    """List each video's frame rate, frame count, duration and state of repair."""
    catalog_videos(
        _load_video_files(spark, args), args.output, VIDEO_READERS[args.reader]
    ).show()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Find sessions of unbroken motion straight in stored videos."""
    reader = VIDEO_READERS[args.reader]
    detector = Detector(threshold=args.threshold)
    backfill_sessions(
        _load_video_files(spark, args), args.output, reader, detector, args.timeout
    ).show()


def flags(spark: SparkSession, args: Namespace) -> None:
    """Group the senders' motion flags into sessions of limited length."""
    limits = {"gap": args.gap, "max_duration": args.max_duration}
    records = _read_frame_messages(spark, args)
    describe = partial(describe_capped_sessions, **limits)
    if args.stream:
        _run_session_stream(
            partial(topic.flag_sessions_job, records, **limits), describe, args
        )
    else:
        _output_descriptions(
            describe(sessionize_by_flags(records, args.output, **limits)), args
        )


def detect(spark: SparkSession, args: Namespace) -> None:
    """Find motion in the pictures, and group it into sessions of unbroken motion."""
    settings = {"detector": Detector(threshold=args.threshold), "timeout": args.timeout}
    records = _read_frame_messages(spark, args)
    describe = partial(describe_run_sessions, timeout=args.timeout)
    stored = load_backgrounds(spark, args.backgrounds)
    if args.stream:
        build = partial(topic.detector_sessions_job, records, stored, **settings)
        _run_session_stream(build, describe, args)
    else:
        _output_descriptions(
            describe(sessionize_by_detector(records, stored, args.output, **settings)),
            args,
        )


def boxes(spark: SparkSession, args: Namespace) -> None:
    """Store a box around each large moving region, and the pictures with those drawn in."""
    stored = load_backgrounds(spark, args.backgrounds)
    detector = Detector(threshold=args.threshold)
    detect_motion_boxes(
        _read_frame_messages(spark, args), stored, args.output, detector
    ).show()


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep each camera's messages, late messages and closed sessions counted."""
    _run_streaming_job(
        counters_job(
            _read_frame_messages(spark, args), args.output, args.gap, args.max_duration
        ),
        args,
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Keep each frame of the topic once, in an archive laid out by date."""
    _run_streaming_job(
        topic.archive_job(_read_frame_messages(spark, args), args.output), args
    )


def prune(spark: SparkSession, args: Namespace) -> None:
    """Delete from an archive the still frames of past days that lie in no session."""
    FrameArchive(spark, args.output).prune(
        args.before, args.gap, args.max_duration
    ).show()


def report(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made plans over a folder of tables."""
    writes = "output" in inspect.signature(args.plan).parameters
    result = args.plan(spark, args.data, **({"output": args.output} if writes else {}))
    (save(result, f"{args.output}/result") if args.output else result).show()


def _load_video_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.reader == "table":
        return (watch_as if args.stream else read_as)(spark, args.videos, "videos")
    return list_video_files(spark, args.videos, watch=bool(args.stream))


def _read_frame_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        source = KafkaTopic(args.kafka, args.topic, args.group)
        if args.stream:
            return source.stream(spark, batch_records=args.batch_records)
        return source.snapshot(spark)
    return (watch_as if args.stream else read_as)(spark, args.input, "frame_messages")


def _run_streaming_job(job: LiveJob, args: Namespace) -> None:
    follow = partial(job.run, args.seconds)
    {"follow": follow, "catch-up": job.catch_up, "finish": job.finish}[args.stream]()


def _run_session_stream(
    build: Callable[..., LiveJob], describe: Callable, args: Namespace
) -> None:
    def announce(closed: DataFrame) -> None:
        _output_descriptions(describe(closed), args)

    job = build(output=args.output, lateness=args.lateness, announce=announce)
    _run_streaming_job(job, args)
    topic.report_sessions(job)


def _output_descriptions(described: DataFrame, args: Namespace) -> None:
    if args.print:
        print_descriptions(described)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stillwatch", description=__doc__)
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page during the job"
    )
    parser.set_defaults(stream=None, batch_bytes=None)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *option_groups: Callable) -> ArgumentParser:
        sub = commands.add_parser(command.__name__, help=command.__doc__)
        sub.description = command.__doc__
        sub.set_defaults(command=command)
        sub.add_argument(
            "--output", required=command is not report, help="folder for the tables"
        )
        for add_options in option_groups:
            add_options(sub)
        return sub

    add(publish, _video_options, _stream_options, _broker_options)
    add(catalog, _video_options)
    add(backfill, _video_options, _run_options)
    add(flags, _topic_options, _stream_options, _session_options, _capped_options)
    add(
        detect,
        _topic_options,
        _stream_options,
        _session_options,
        _run_options,
        _view_options,
    )
    add(boxes, _topic_options, _detector_options, _view_options)
    add(monitor, _topic_options, _stream_options, _capped_options).set_defaults(
        stream="catch-up"
    )
    add(archive, _topic_options, _stream_options).set_defaults(stream="catch-up")
    pruning = add(prune, _capped_options)
    pruning.add_argument(
        "--before", type=date.fromisoformat, required=True, help="first day to spare"
    )
    reporting = add(report)
    reporting.add_argument("plan", type=_plan, help="such as history.capped_sessions")
    reporting.add_argument("--data", required=True, help="folder of input tables")
    return parser


def _video_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--videos", required=True, help="Parquet table, or folder of video files"
    )
    parser.add_argument(
        "--reader", choices=VIDEO_READERS, default="table", help="their form"
    )


def _broker_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="also send the records to these brokers"
    )
    parser.add_argument("--topic", help="name of the Kafka topic")


def _topic_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--input", help="Parquet records; a folder if they are streamed"
    )
    source.add_argument("--kafka", metavar="SERVERS", help="brokers to read from")
    parser.add_argument("--topic", help="name of the Kafka topic")
    parser.add_argument("--group", help="Kafka consumer group")


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stream",
        choices=["follow", "catch-up", "finish"],
        help="run as a stream that keeps going, stops when it has caught up, or then ends for good",
    )
    parser.add_argument("--seconds", type=float, help="stop following after this long")
    parser.add_argument(
        "--batch-bytes", type=int, help="most bytes of files in a micro-batch"
    )
    parser.add_argument(
        "--batch-records",
        type=int,
        default=BATCH_RECORDS,
        help="most Kafka records in one",
    )


def _session_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--lateness", type=int, default=0, help="seconds that a stream waits"
    )
    parser.add_argument(
        "--print", action="store_true", help="print a sentence for each session"
    )


def _capped_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--gap", type=int, default=GAP, help="seconds without motion that close"
    )
    parser.add_argument(
        "--max-duration", type=int, default=MAX_DURATION, help="limit in seconds"
    )


def _view_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--backgrounds", required=True, help="a table, or <camera>.jpg files"
    )


def _detector_options(parser: ArgumentParser) -> None:
    threshold = DEFAULT_DETECTOR.threshold
    parser.add_argument(
        "--threshold", type=int, default=threshold, help="gray levels of change"
    )


def _run_options(parser: ArgumentParser) -> None:
    _detector_options(parser)
    parser.add_argument(
        "--timeout", type=int, default=TIMEOUT, help="silent seconds that close"
    )


def _plan(name: str) -> Callable[..., DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"stillwatch.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise ArgumentTypeError(f"stillwatch.plans has no {name}") from None
