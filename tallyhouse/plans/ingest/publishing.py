"""Publish transactions and user activities to their topics."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.parallel import run_in_parallel
from tallyhouse.registry import query
from tallyhouse.schemas import ACTIVITY, AMOUNT, TRANSACTION, RecordSchema
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sources.messages import encode
from tallyhouse.sources.tables import read_tables
from tallyhouse.sources.topics import FolderTopicStore, TopicStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EventTopics:
    """Destination topics for transaction and activity events."""

    topics: TopicStore
    transactions: str = "transactions"
    activities: str = "activities"

    def publish(self, transactions: DataFrame, activities: DataFrame) -> dict[str, int]:
        """Publish each row as a JSON message without validation, and return the message count per topic.

        Row order is preserved if an ``arrival_seq`` column is present.
        """
        counts = run_in_parallel(
            transactions.sparkSession,
            lambda: self.topics.publish(
                self.transactions, _encode_messages(transactions, TRANSACTION)
            ),
            lambda: self.topics.publish(
                self.activities, _encode_messages(activities, ACTIVITY)
            ),
        )
        counts_by_topic = dict(zip((self.transactions, self.activities), counts))
        logger.info("Published %s", counts_by_topic)
        return counts_by_topic

    def inspect(self) -> DataFrame:
        """Return all messages from both topics, with their main fields parsed as a consumer would parse them."""
        return self._inspect(self.transactions, TRANSACTION, "transaction_time").union(
            self._inspect(self.activities, ACTIVITY, "activity_time")
        )

    def _inspect(
        self, topic: str, record_schema: RecordSchema, time_col: str
    ) -> DataFrame:
        parsed = self.topics.read(topic).withColumn(
            "sent", F.from_json("payload", record_schema.schema())
        )
        return parsed.select("payload", "sent.*").select(
            F.lit(topic).alias("topic"),
            F.col(record_schema.key).alias("record_id"),
            "user_id",
            F.col(time_col).alias("event_time"),
            (
                F.col("amount")
                if "amount" in record_schema.names
                else F.lit(None).cast(AMOUNT)
            ).alias("amount"),
            F.expr(
                " + ".join(f"int({name} IS NULL)" for name in record_schema.names)
            ).alias("null_fields"),
            "payload",
        )


def _encode_messages(df: DataFrame, record_schema: RecordSchema) -> DataFrame:
    order_cols = [name for name in df.columns if name == "arrival_seq"]
    return record_schema.backfill(df).select(*order_cols, encode(record_schema))


@query
def publish_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed and the user activities as JSON messages, and read both topics back."""
    event_topics = EventTopics(
        FolderTopicStore(spark, create_scratch_folder(spark, "topics").path)
    )
    event_topics.publish(
        *read_tables(spark, data_dir, "transaction_feed", "user_activities")
    )
    return event_topics.inspect()
