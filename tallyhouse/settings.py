"""Deployment settings, with factory methods for the configured topics, warehouse and database."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from tallyhouse.functions.rules import DEFAULT_RULE, FlagRule
from tallyhouse.plans.ingest.publishing import EventTopics
from tallyhouse.plans.warehouse.star import Warehouse
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.database import Database
from tallyhouse.sources.topics import FolderTopicStore, KafkaTopicStore


@dataclass(frozen=True)
class Settings:
    """Deployment settings. Topics use Kafka if ``kafka_servers`` is set, and ``topics_folder`` otherwise."""

    kafka_servers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    topics_folder: str | None = None
    transaction_topic: str = "transactions"
    activity_topic: str = "activities"
    schema: str = "dw"
    schema_location: str | None = None
    fact_buckets: int | None = None
    views_join_times: bool = True
    batch_size: int = 0
    general_limit: int = DEFAULT_RULE.general_limit
    international_limit: int = DEFAULT_RULE.international_limit
    database_url: str | None = None
    database_properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def read(cls, path: str | None, **overrides: object) -> Settings:
        """Load settings from an optional JSON file, then apply any ``overrides`` that are not None."""
        file_settings = json.loads(Path(path).read_text("utf-8")) if path else {}
        return cls(
            **file_settings
            | {name: value for name, value in overrides.items() if value is not None}
        )

    def events(self, spark: SparkSession) -> EventTopics:
        if self.kafka_servers:
            topic_store = KafkaTopicStore(
                spark, self.kafka_servers, self.batch_size, self.kafka_options
            )
        elif self.topics_folder:
            topic_store = FolderTopicStore(spark, self.topics_folder)
        else:
            raise ValueError("Set kafka_servers or topics_folder")
        return EventTopics(topic_store, self.transaction_topic, self.activity_topic)

    def namespace(self, spark: SparkSession) -> Namespace:
        return Namespace(spark, self.schema, self.schema_location, self.fact_buckets)

    def flag_rule(self) -> FlagRule:
        return FlagRule(self.general_limit, self.international_limit)

    def warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(self.namespace(spark), self.flag_rule())

    def database(self, spark: SparkSession) -> Database:
        if not self.database_url:
            raise ValueError("Set database_url")
        return Database(spark, self.database_url, self.schema, self.database_properties)
