"""Tests for the wire format. All messages are synthetic, and many are deliberately malformed."""

import random
from decimal import Decimal

import pytest

from stillwatch.functions.text import format_plain_decimal
from stillwatch.operators import messages
from stillwatch.sources.kafka import KafkaTopic, to_topic_records
from stillwatch.sources.tables import SCHEMAS
from tests.brute_force import parse_record
from tests.made_up import message, make_topic_record
from tests.support import assert_same_rows, at, create_df, select_fields, collect_rows

FRAME_COLUMNS = ("camera_id", "ts", "frame_id", "frame_rate", "payload", "movement")


def make_raw_message(**texts):
    """Build a message with the given field values inserted as raw JSON text. None omits a field."""
    defaults = {
        "timestamp": "1704067200.5",
        "frame_id": "7",
        "frame_rate": "25",
        "frame_bytes": '""',
    }
    fields = (
        f'"{name}": {text}'
        for name, text in (defaults | texts).items()
        if text is not None
    )
    return f"{{{', '.join(fields)}}}".encode()


JSON_FLAG_LITERALS = '1 0 -0 0.0 -0.0 0e3 0.5 true false null "" "0" "false" "null" [] [0] {} {"a":0}'.split()

MESSAGE_VALUES = {
    None: [
        *(make_raw_message(movement=flag) for flag in JSON_FLAG_LITERALS),
        *(
            make_raw_message(timestamp=t)
            for t in ("0", "4e9", "1.7434E9", "1743547392.8174826", "1e-9")
        ),
        *(
            make_raw_message(frame_id=str(number))
            for number in (-1, 2**63 - 1, -(2**63))
        ),
        *(
            make_raw_message(frame_rate=rate)
            for rate in ("0", "-1", "29.97002997002997", "1e30", "1" * 45)
        ),
        *(
            make_raw_message(frame_bytes=f'"{text}"')
            for text in ("YQ==", "YWI=", "YWJj", r"\/\/8=", "YR==")
        ),
        make_raw_message(
            extra='{"timestamp": "x", "deep": [1, {"a": 1, "a": 2}]}', note='"trüb ☂"'
        ),
        make_raw_message(Timestamp='"other field"'),
        make_raw_message(movement='{"a":1,"a":2}', seal="[1]"),
        b" \r\n\t" + make_raw_message() + b"\n ",
        b'{"frame_id": "overridden", ' + make_raw_message()[1:],
    ],
    "empty": [None, b""],
    "bad_utf8": [
        b"\xff",
        b"\xff\xfe" + make_raw_message(),
        make_raw_message(note='"ü"').replace(b"\xbc", b""),
    ],
    "bad_json": [
        *(text.encode() for text in (" ", "{oops", "[]", '"ping"', '""', "null", "5")),
        *(
            make_raw_message() + suffix
            for suffix in (b" x", b"}", b",", b"]", b"{}", b",{}")
        ),
        make_raw_message() + b',{"frame_id":1}]',
        make_raw_message() + b"]}",
        *(
            make_raw_message() + suffix
            for suffix in (b'],"x":[1', b'],"whole":true} junk', b",{}]} junk")
        ),
        b'{}],"items":[{},' + make_raw_message(),
        *(
            make_raw_message(frame_rate=rate)
            for rate in ("NaN", "Infinity", "025", "+1", ".5", "1.")
        ),
        *(make_raw_message(extra=text) for text in ("NaN", "[1,]", '"a\nb"', r'"\x"')),
        make_raw_message()[:-1],
        make_raw_message()[:-1] + b",}",
        make_raw_message().replace(b'"', b"'"),
        b"[" + make_raw_message() + b"]",
        b"\xef\xbb\xbf" + make_raw_message(),
    ],
    "missing_field": [
        b"{}",
        *(
            make_raw_message(**{name: text})
            for name in messages.REQUIRED_FIELDS
            for text in (None, "null")
        ),
        make_raw_message(timestamp=None, Timestamp="5"),
        make_raw_message(timestamp='"mistyped"', frame_id=None),
    ],
    "bad_field": [
        *(
            make_raw_message(timestamp=t)
            for t in ('"5"', "-0.5", "4000000000.001", "1743547026749", "true")
        ),
        *(
            make_raw_message(frame_id=text)
            for text in ("1.5", "1.0", "1e2", '"1"', "false", str(2**63))
        ),
        *(make_raw_message(frame_rate=text) for text in ('"25"', "[25]", '""', "true")),
        *(make_raw_message(frame_bytes=text) for text in ("1234", "true", "[]", "{}")),
    ],
    "bad_base64": [
        make_raw_message(frame_bytes=f'"{text}"')
        for text in (
            "a!",
            "YQ",
            "YWI",
            "YQ=",
            "Y===",
            "====",
            "YQ==YQ==",
            "YQ  ",
            "YW-_",
            "YWJü",
        )
        + (r"YWJj\n", "    ", "YW Jj   ", "YQ==    ")
    ],
}

RECORDS = [
    make_topic_record(0, value) | {"error": error}
    for error in MESSAGE_VALUES
    for value in MESSAGE_VALUES[error]
]
RECORDS += [
    make_topic_record(0, make_raw_message(), key) | {"error": None}
    for key in (None, b"", "東 門".encode())
]
RECORDS += [make_topic_record(0, make_raw_message(), b"\xc3") | {"error": "bad_utf8"}]
RECORDS = [row | {"log_offset": offset} for offset, row in enumerate(RECORDS)]


@pytest.fixture(scope="module")
def records(spark):
    return create_df(spark, RECORDS, "frame_messages")


def test_malformed_messages_are_flagged_with_first_error(records):
    flagged_rows = collect_rows(
        messages.decode_messages(records, "flag").orderBy("log_offset")
    )
    assert [select_fields(row, "msg_value", "error") for row in flagged_rows] == [
        select_fields(row, "msg_value", "error") for row in RECORDS
    ]


def test_valid_messages_match_reference_parser(records):
    columns = ("log_offset", *FRAME_COLUMNS)
    expected = [
        select_fields(parse_record(row), *columns)
        for row in RECORDS
        if not row["error"]
    ]
    assert_same_rows(
        messages.decode_messages(records, "skip").select(*columns), expected
    )


def test_fuzzed_messages_match_reference_parser(spark):
    rng, rows = random.Random(1), []
    valid_message = make_raw_message(
        frame_bytes='"YWJjZA=="', movement='[1, {"a": "b"}]', note='{"x": [true, "y"]}'
    )
    for offset in range(20_000):
        value = bytearray(valid_message)
        for _ in range(rng.choice([1, 1, 2, 3])):
            position = rng.randrange(len(value))
            replacement = rng.choices(
                b'{}[]",:\\ \n\0019.eE-+=aA\xff', k=rng.choice([0, 1, 1])
            )
            value[position : position + rng.choice([0, 1, 1, 4])] = replacement
        rows.append(make_topic_record(offset, bytes(value)))
    flagged_df = messages.decode_messages(
        create_df(spark, rows, "frame_messages"), "flag"
    )
    for actual, row in zip(
        collect_rows(flagged_df.orderBy("log_offset")), rows, strict=True
    ):
        expected = parse_record(row)
        columns = ("msg_value", "error", *(() if expected["error"] else FRAME_COLUMNS))
        assert select_fields(actual, *columns) == select_fields(expected, *columns)


def test_large_message_decodes_without_error(spark):
    large_message_df = create_df(
        spark, [make_topic_record(0, message(0, bytes(16_000_000)))], "frame_messages"
    )
    decoded_df = messages.decode_messages(large_message_df, "flag").selectExpr(
        "error", "length(payload)"
    )
    assert decoded_df.collect() == [(None, 16_000_000)]


def test_strict_mode_error_includes_partition_and_offset(spark):
    rows = [
        make_topic_record(1, message(0)),
        make_topic_record(2, b"{oops", partition=3),
    ]
    decoded_df = messages.decode_messages(create_df(spark, rows, "frame_messages"))
    with pytest.raises(Exception, match='"bad_json","partition_no":3,"log_offset":2'):
        decoded_df.select("camera_id").collect()


def test_sampling_preserves_rejected_records_with_raw_bytes(records):
    rejected_df = messages.sifted_rejects(
        messages.sample_with_rejects(records, "movement")
    )
    assert_same_rows(rejected_df, [row for row in RECORDS if row["error"]])


def test_encode_decode_round_trip_is_lossless(spark):
    frames = [
        ("gate", at(0.000001), 0, 29.97002997002997, bytes(range(256)) * 3, True),
        ("東 門", at(86_399.999999), 2**63 - 1, 1e-9, b"", False),
        ("", at(5), -1, 0.0, b"a", None),
    ]
    schema = (
        "camera_id string, ts timestamp, frame_id bigint, frame_rate double, payload binary, "
        "movement boolean"
    )
    encoded_df = messages.encode_messages(create_df(spark, frames, schema))
    encoded_df = encoded_df.select("msg_key", "msg_value")
    expected = [dict(zip(FRAME_COLUMNS, frame)) for frame in frames]
    assert_same_rows(
        messages.decode_messages(encoded_df).select(*FRAME_COLUMNS), expected
    )
    assert_same_rows(
        [
            select_fields(parse_record(row), *FRAME_COLUMNS)
            for row in collect_rows(encoded_df)
        ],
        expected,
    )


def test_format_plain_decimal_uses_shortest_form_without_exponent(spark):
    numbers = [
        0.0,
        25.0,
        -0.1,
        1e7,
        1743379200.5,
        1743547392.817482,
        1e-7,
        2e23,
        -1.25e-5,
        1e300,
    ]
    df = create_df(spark, [(number,) for number in numbers], "x double")
    actual = [row[0] for row in df.select(format_plain_decimal("x")).collect()]
    expected = (format(Decimal(repr(number)), "f") for number in numbers)
    assert actual == [text if "." in text else f"{text}.0" for text in expected]


def test_kafka_options():
    topic = KafkaTopic(
        "broker:9092", "frames", "watchers", {"maxRecordsPerPartition": "5"}
    )
    assert topic.read_options("earliest") == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "watchers",
        "subscribe": "frames",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "5",
    }
    assert topic.stream_options("earliest", 700)["maxOffsetsPerTrigger"] == "700"
    assert (
        int(topic.write_options()["kafka.max.request.size"])
        > messages.MAX_MESSAGE_BYTES
    )


def test_kafka_rows_map_to_topic_record_schema(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = to_topic_records(
        create_df(spark, [(b"gate", b"{}", 2, 9, at(0))], schema)
    )
    assert records_df.schema == create_df(spark, [], SCHEMAS["frame_messages"]).schema
    assert_same_rows(records_df, [make_topic_record(9, b"{}", partition=2)])
