"""Kafka source and sink for the frame topic. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from stillwatch.operators.messages import MAX_MESSAGE_BYTES
from stillwatch.runtime import apply_defaults

BATCH_RECORDS = 1_000_000
"""Maximum number of records per micro-batch. The rest are deferred to later batches."""

# A produce request includes the key and record framing in addition to the value.
_REQUEST_OVERHEAD_BYTES = 1_024


@dataclass(frozen=True)
class KafkaTopic:
    """Connection settings for a topic. ``options`` are passed to the connector as overrides."""

    servers: str
    name: str
    group_id: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self,
        spark: SparkSession,
        starting_offsets: str = "earliest",
        batch_records: int = BATCH_RECORDS,
    ) -> DataFrame:
        """Read the topic as a stream. Checkpointed offsets override ``starting_offsets``."""
        apply_defaults(spark)
        options = self.stream_options(starting_offsets, batch_records)
        return to_topic_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def snapshot(
        self,
        spark: SparkSession,
        starting_offsets: str = "earliest",
        ending_offsets: str = "latest",
    ) -> DataFrame:
        """Read an offset range as a batch, by default all records currently in the topic."""
        apply_defaults(spark)
        options = {
            "endingOffsets": ending_offsets,
            **self.read_options(starting_offsets),
        }
        return to_topic_records(spark.read.format("kafka").options(**options).load())

    def send(self, records: DataFrame) -> None:
        """Publish ``msg_key`` and ``msg_value`` at least once. A failed send fails its task."""
        messages_df = records.selectExpr("msg_key AS key", "msg_value AS value")
        messages_df.write.format("kafka").options(**self.write_options()).mode(
            "append"
        ).save()

    def read_options(self, starting_offsets: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            # A camera's records share one Kafka partition, so split large partitions across tasks.
            "maxRecordsPerPartition": "20000",
            **({"kafka.group.id": self.group_id} if self.group_id else {}),
            **self.options,
        }

    def stream_options(
        self, starting_offsets: str, batch_records: int
    ) -> dict[str, str]:
        return {
            "maxOffsetsPerTrigger": str(batch_records),
            **self.read_options(starting_offsets),
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.max.request.size": str(MAX_MESSAGE_BYTES + _REQUEST_OVERHEAD_BYTES),
            **self.options,
        }


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the schema of a stored topic."""
    return kafka_df.selectExpr(
        "offset AS log_offset",
        "partition AS partition_no",
        "timestamp AS appended_at",
        "key AS msg_key",
        "value AS msg_value",
    )
