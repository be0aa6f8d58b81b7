"""Kafka and folder-backed topic stores. Both return ``arrival_seq, received_at, payload`` rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.key_ranges import KeyRange
from tallyhouse.schemas import MESSAGE_SCHEMA, TIME
from tallyhouse.scratch import observe_row_count
from tallyhouse.session import static_partition_count
from tallyhouse.sources.catalog import conform_to_schema
from tallyhouse.sources.folders import make_folder

# A Kafka message's arrival_seq packs the offset into this many low bits and the partition into the high bits.
_OFFSET_BITS = 48
_ORDER_HEADERS = ("arrival_rank", "arrival_seq")


class TopicStore(Protocol):
    """Interface for publishing to and reading from named topics."""

    def publish(self, topic: str, messages: DataFrame) -> int:
        """Publish each row's ``payload``, ordered by ``arrival_seq`` if present, and return the message count.

        Blocks until all messages are written.
        """

    def read(self, topic: str) -> DataFrame:
        """Read all messages currently in the topic as a batch DataFrame."""

    def read_stream(self, topic: str) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""


@dataclass(frozen=True)
class FolderTopicStore:
    """Topic store backed by Parquet folders under ``root``, for landing zones, replays and tests."""

    spark: SparkSession
    root: str
    max_files_per_batch: int | None = None

    def publish(self, topic: str, messages: DataFrame) -> int:
        if "arrival_seq" not in messages.columns:
            make_folder(self.spark, self._folder(topic))
            max_seq = (
                self.read(topic).agg(F.zeroifnull(F.max("arrival_seq"))).first()[0]
            )
            num_partitions = static_partition_count(self.spark)
            messages = messages.coalesce(num_partitions).withColumn(
                "arrival_seq", KeyRange(max_seq + 1).numbering(num_partitions)
            )
        messages, observation = observe_row_count(
            conform_to_schema(
                messages.withColumn("received_at", F.localtimestamp()), MESSAGE_SCHEMA
            )
        )
        messages.write.mode("append").parquet(self._folder(topic))
        return observation.get["rows"]

    def read(self, topic: str) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self._folder(topic))

    def read_stream(self, topic: str) -> DataFrame:
        rate_limit = (
            {"maxFilesPerTrigger": self.max_files_per_batch}
            if self.max_files_per_batch
            else {}
        )
        return (
            self.spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**rate_limit)
            .parquet(self._folder(topic))
        )

    def _folder(self, topic: str) -> str:
        return f"{self.root}/{topic}"


@dataclass(frozen=True)
class KafkaTopicStore:
    """Topic store backed by a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    bootstrap_servers: str
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, topic: str, messages: DataFrame) -> int:
        records, observation = observe_row_count(to_kafka_records(messages))
        records.write.format("kafka").options(topic=topic, **self._connection()).save()
        return observation.get["rows"]

    def read(self, topic: str) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self._subscription(topic)).load()
        )

    def read_stream(self, topic: str) -> DataFrame:
        rate_limit = (
            {"maxOffsetsPerTrigger": self.max_messages_per_batch}
            if self.max_messages_per_batch
            else {}
        )
        reader = self.spark.readStream.format("kafka").options(
            **self._subscription(topic), **rate_limit
        )
        return from_kafka_records(reader.load())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def _subscription(self, topic: str) -> dict[str, str]:
        return {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self._connection(),
        }


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed records for Spark's Kafka sink.

    Kafka does not guarantee ordering across partitions, so messages with an ``arrival_seq`` get two headers: that
    sequence number and ``arrival_rank``, a publish timestamp shared by all of them. The timestamp is forced to an odd
    number of microseconds so it never ties with Kafka's millisecond timestamps.
    """
    value = F.col("payload").alias("value")
    if "arrival_seq" not in messages.columns:
        return messages.select(value)
    headers = [
        F.expr(f"named_struct('key', '{name}', 'value', binary(string({name})))")
        for name in _ORDER_HEADERS
    ]
    timestamped = messages.withColumn(
        "arrival_rank", F.unix_micros(F.now()).bitwiseOR(1)
    )
    return timestamped.select(value, F.array(*headers).alias("headers"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, with sort keys based on timestamp, partition and offset.

    Records with ordering headers use the header timestamp instead. Their sequence numbers only break ties among
    records that share that timestamp.
    """
    header_rank, header_seq = (
        F.expr(
            f"try_cast(string(get(filter(headers, h -> h.key = '{name}'), 0).value) AS bigint)"
        )
        for name in _ORDER_HEADERS
    )
    has_order_headers = header_rank.isNotNull() & header_seq.isNotNull()
    offset_seq = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        F.when(has_order_headers, header_seq)
        .otherwise(offset_seq)
        .alias("arrival_seq"),
        F.col("timestamp").cast(TIME).alias("received_at"),
        F.col("value").cast("string").alias("payload"),
        F.when(has_order_headers, header_rank)
        .otherwise(F.unix_micros("timestamp"))
        .alias("arrival_rank"),
        F.lit("kafka").alias("source"),
    )
