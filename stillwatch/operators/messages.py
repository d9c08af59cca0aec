"""The wire format of frames: a camera id as the key and a JSON object as the value.

Only built-in expressions are used, so everything runs in the JVM and supports streaming.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwatch.functions.columns import evaluate_once
from stillwatch.functions.text import base64_unchunked
from stillwatch.functions.times import epoch_seconds
from stillwatch.operators.sampling import (
    MESSAGE_TIEBREAKERS,
    assign_windows,
    latest_per_group,
    sample_latest,
    with_event_time,
)
from stillwatch.runtime import apply_defaults

DEFAULT_CAMERA = "video"
MAX_MESSAGE_BYTES = 5_242_880
MAX_TIMESTAMP = 4e9

REQUIRED_FIELDS = ("timestamp", "frame_id", "frame_rate", "frame_bytes")
RECORD_COLUMNS = ("partition_no", "log_offset", "appended_at", "msg_key", "msg_value")

# Variants preserve each field's JSON type, which a typed schema would coerce silently.
_MESSAGE_TYPE = ", ".join(f"{name}: variant" for name in (*REQUIRED_FIELDS, "movement"))
_VARIANT_DEFAULTS = {"spark.sql.variant.allowDuplicateKeys": "true"}
_STANDARD_JSON = f"""
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{2**31 - 1}'"""

# Spark ignores trailing content after the first JSON value, so wrap the value in an array between
# two sentinels. They contain the value's hash, so a value that escapes the array cannot forge them.
_SENTINEL_SQL = """'{"seal":"', seal, '"}'"""
_ENVELOPE_SQL = f"""
    CASE WHEN is_valid_utf8(string(msg_value)) THEN from_json(
        concat('{{"items":[', {_SENTINEL_SQL}, ',', string(msg_value), ',', {_SENTINEL_SQL}, ']}}'),
        'items array<struct<seal: string, {_MESSAGE_TYPE}>>, damage string',
        map('columnNameOfCorruptRecord', 'damage', {_STANDARD_JSON})) END"""
_MESSAGE_SQL = """
    CASE WHEN envelope.damage IS NULL AND size(envelope.items) = 3
              AND get(envelope.items, 0).seal = seal AND get(envelope.items, 2).seal = seal
    THEN envelope.items[1] END"""

_NUMERIC_TYPES_SQL = "('BIGINT', 'DECIMAL', 'DOUBLE')"

# The base64 decoder tolerates whitespace and missing padding; comparing lengths detects either.
_BASE64_PADDING_SQL = (
    "CASE WHEN encoded LIKE '%==' THEN 2 WHEN encoded LIKE '%=' THEN 1 ELSE 0 END"
)
_ERROR_SQL = f"""
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
         WHEN NOT is_valid_utf8(string(msg_key)) THEN 'bad_utf8'
         WHEN message IS NULL THEN if(is_valid_utf8(string(msg_value)), 'bad_json', 'bad_utf8')
         WHEN 'VOID' IN (kinds.timestamp, kinds.frame_id, kinds.frame_rate, kinds.frame_bytes)
              THEN 'missing_field'
         WHEN kinds.timestamp NOT IN {_NUMERIC_TYPES_SQL} OR kinds.frame_rate NOT IN {_NUMERIC_TYPES_SQL}
              OR kinds.frame_id != 'BIGINT' OR kinds.frame_bytes != 'STRING'
              OR try_cast(message.timestamp AS double) NOT BETWEEN 0 AND {MAX_TIMESTAMP}
              THEN 'bad_field'
         WHEN payload IS NULL
              OR 3L * octet_length(encoded) != 4L * (octet_length(payload) + {_BASE64_PADDING_SQL})
              THEN 'bad_base64' END"""

_MOVEMENT_SQL = """
    CASE WHEN flag = 'null' THEN NULL
         ELSE flag NOT IN ('false', '0', '0.0', '-0.0', '""', '[]', '{}') END"""


def with_camera_key(records: DataFrame, default: str = DEFAULT_CAMERA) -> DataFrame:
    """Add ``camera_id``: the record key as a string, or ``default`` if the key is null."""
    key = F.expr("make_valid_utf8(string(msg_key))")
    return records.withColumn("camera_id", F.coalesce(key, F.lit(default)))


def decode_messages(
    records: DataFrame, on_error: Literal["fail", "skip", "flag"] = "fail"
) -> DataFrame:
    """Validate and parse records of ``msg_key`` and ``msg_value``.

    Adds ``camera_id``, ``ts``, ``timestamp`` (epoch seconds as sent), ``frame_id``,
    ``frame_rate``, ``payload`` and ``movement``. The movement flag may be any JSON value: false,
    zero and empty values mean no motion, and a missing flag stays null.

    Depending on ``on_error``, a malformed record fails the job, is skipped, or is flagged.
    Flagging adds ``error``, the first match among 'empty', 'bad_utf8', 'bad_json',
    'missing_field', 'bad_field' and 'bad_base64'. Flagged records keep any fields that parsed.
    """
    if on_error not in ("fail", "skip", "flag"):
        raise ValueError(f"on_error must be 'fail', 'skip' or 'flag', not {on_error!r}")
    apply_defaults(records.sparkSession, _VARIANT_DEFAULTS)
    type_exprs = (
        f"substring_index(coalesce(schema_of_variant(message.{name}), 'VOID'), '(', 1) AS {name}"
        for name in REQUIRED_FIELDS
    )
    # Each step gets its own column so that expensive expressions are evaluated once per record.
    steps = {
        "seal": "sha1(msg_value)",
        "envelope": _ENVELOPE_SQL,
        "message": _MESSAGE_SQL,
        "kinds": f"struct({', '.join(type_exprs)})",
        "encoded": "try_cast(message.frame_bytes AS string)",
        "payload": "try_to_binary(encoded, 'base64')",
        "error": _ERROR_SQL,
    }
    parsed = records
    for name, expression in steps.items():
        parsed = parsed.withColumn(name, evaluate_once(F.expr(expression)))
    extracted = parsed.withColumn(
        "flag", F.expr("to_json(message.movement)")
    ).selectExpr(
        *records.columns,
        "try_cast(message.timestamp AS double) AS timestamp",
        "try_cast(message.frame_id AS bigint) AS frame_id",
        "try_cast(message.frame_rate AS double) AS frame_rate",
        "payload",
        f"{_MOVEMENT_SQL} AS movement",
        "error",
    )
    messages = with_event_time(with_camera_key(extracted))
    if on_error == "flag":
        return messages
    if on_error == "skip":
        return messages.filter("error IS NULL").drop("error")
    offset_columns = [
        name for name in ("partition_no", "log_offset") if name in records.columns
    ]
    error_message = F.concat(
        F.lit("malformed frame message "), F.to_json(F.struct("error", *offset_columns))
    )
    return messages.filter(
        F.assert_true(F.isnull("error"), error_message).isNull()
    ).drop("error")


def with_unvalidated_event_time(records: DataFrame) -> DataFrame:
    """Add ``ts`` from each message's timestamp, without parsing or validating the other fields."""
    parsed = F.expr(
        f"from_json(string(msg_value), 'timestamp double', map({_STANDARD_JSON}))"
    )
    timestamped = records.withColumn("timestamp", evaluate_once(parsed["timestamp"]))
    return with_event_time(
        timestamped.filter(F.col("timestamp").between(0, MAX_TIMESTAMP))
    )


def rejected_records(messages: DataFrame) -> DataFrame:
    """Return the original record and ``error`` of each message flagged as malformed."""
    return messages.filter("error IS NOT NULL").selectExpr(*RECORD_COLUMNS, "error")


def sample_messages(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest valid message for each camera and second.

    ``columns`` are SQL expressions over the output of `decode_messages`. Other non-key columns
    are pruned before the shuffle.
    """
    frames = decode_messages(records, "skip").selectExpr(
        "camera_id", "ts", *MESSAGE_TIEBREAKERS, *columns
    )
    return sample_latest(frames, MESSAGE_TIEBREAKERS)


def sample_with_rejects(
    records: DataFrame,
    *columns: str,
    then: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the `sample_messages` output and the malformed records in one pass over the topic.

    Each malformed record forms its own group, keyed by the ``reject`` struct, which is null for
    samples. Materialize the small result, then split it with `filter_valid_samples` and
    `sifted_rejects`.

    ``then`` is an optional transformation for the samples. Rejects bypass it, because their null
    camera id would skew a join into one task. Both branches reuse the same shuffle, so nothing is
    parsed twice.
    """
    sample_columns = ("camera_id", "ts", *MESSAGE_TIEBREAKERS, *columns)
    decoded = decode_messages(records, "flag").selectExpr(
        *(f"if(error IS NULL, {name}, NULL) AS {name}" for name in sample_columns),
        f"if(error IS NULL, NULL, struct({', '.join(RECORD_COLUMNS)}, error)) AS reject",
    )
    group_keys = ["window_start", "camera_id", "reject"]
    combined = latest_per_group(
        assign_windows(decoded), group_keys, MESSAGE_TIEBREAKERS
    ).drop("window_start")
    if then is None:
        return combined
    rejects = combined.filter("ts IS NULL").select("reject")
    return then(filter_valid_samples(combined)).unionByName(
        rejects, allowMissingColumns=True
    )


def filter_valid_samples(sifted: DataFrame) -> DataFrame:
    return sifted.filter("ts IS NOT NULL").drop("reject")


def sifted_rejects(sifted: DataFrame) -> DataFrame:
    return sifted.filter("ts IS NULL").select("reject.*")


def encode_messages(frames: DataFrame) -> DataFrame:
    """Add ``msg_key`` and ``msg_value`` to frames with a ``payload``.

    The message includes a ``movement`` field only if the frame has a non-null movement flag.
    """
    fields = [
        epoch_seconds("ts").alias("timestamp"),
        "frame_id",
        "frame_rate",
        base64_unchunked("payload").alias("frame_bytes"),
        *(["movement"] if "movement" in frames.columns else []),
    ]
    json_value = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    keyed = frames.withColumn("msg_key", F.expr("binary(camera_id)"))
    return keyed.withColumn("msg_value", evaluate_once(json_value.cast("binary")))
