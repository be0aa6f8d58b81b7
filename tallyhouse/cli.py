"""Run Tallyhouse jobs from a shell or a scheduler. Exits with a non-zero code on any failure."""

from __future__ import annotations

import argparse
import inspect
import logging
import secrets
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.arrivals import MESSAGES
from tallyhouse.plans.ingest.activities import load_activities
from tallyhouse.plans.ingest.backlog import load_with_batch_limit
from tallyhouse.plans.ingest.hourly import load_hourly_batches
from tallyhouse.plans.ingest.refresh import refresh
from tallyhouse.plans.ingest.repairs import replay_repairs
from tallyhouse.plans.reports.views import publish_views
from tallyhouse.plans.warehouse.erasure import (
    closed_account_ids,
    erase_users,
    get_pii_tables,
)
from tallyhouse.plans.warehouse.export import export_star, upsert_into_database
from tallyhouse.registry import all_queries
from tallyhouse.schemas import MESSAGE_SCHEMA
from tallyhouse.session import build_session, static_partition_count
from tallyhouse.settings import Settings
from tallyhouse.sources.dumps import read_dump, write_dump
from tallyhouse.sources.synthetic import generate_activities, generate_transactions
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.streaming.jobs import MONITORS, MonitorConfig
from tallyhouse.streaming.warehouse import start_warehouse_load

Command = Callable[[SparkSession, Settings, Arguments], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Named queries write only temporary tables, so they run without the metastore."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings = Settings.read(
        arguments.settings,
        schema=arguments.schema,
        topics_folder=arguments.topics_folder,
    )
    spark = SparkSession.getActiveSession() or build_session(
        metastore=arguments.command is not _run_query
    )
    arguments.command(spark, settings, arguments)


def _publish(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Publish recorded or synthetic events to the transaction and activity topics."""
    settings.events(spark).publish(*_generate_events(spark, arguments))


def _adopt(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Bootstrap a new warehouse from existing fact, time and user tables."""
    facts, times, users = read_tables(
        spark, arguments.data, "stored_transactions", "stored_times", "stored_users"
    )
    settings.warehouse(spark).adopt(facts, times).users.adopt(users)


def _load_transactions(
    spark: SparkSession, settings: Settings, arguments: Arguments
) -> None:
    """Load transaction messages into the warehouse."""
    messages = _read_messages(spark, settings, arguments, settings.transaction_topic)
    load_with_batch_limit(
        settings.warehouse(spark),
        messages,
        settings.batch_size,
        arguments.run_time,
        arguments.strict,
    )


def _load_hourly(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Load transaction messages in hourly batches. An invalid message fails its whole batch."""
    runs = load_hourly_batches(
        settings.warehouse(spark),
        _read_messages(spark, settings, arguments, settings.transaction_topic),
    )
    if failed_count := runs.filter("NOT succeeded").count():
        raise SystemExit(
            f"{failed_count} hourly runs have failed; see {settings.schema}.load_runs"
        )


def _replay_quarantined(
    spark: SparkSession, settings: Settings, arguments: Arguments
) -> None:
    """Replay quarantined transactions that their producers have repaired."""
    repairs = read_table(spark, arguments.data, "repaired_messages")
    replay_repairs(
        settings.warehouse(spark),
        repairs,
        arguments.run_time or datetime.now(),
        arguments.of,
    )


def _dump(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Write transaction messages to JSON Lines files in arrival order."""
    messages = _read_messages(spark, settings, arguments, settings.transaction_topic)
    write_dump(messages, arguments.output, static_partition_count(spark))


def _load_activities(
    spark: SparkSession, settings: Settings, arguments: Arguments
) -> None:
    """Load user activity messages into the activity table."""
    load_activities(
        settings.namespace(spark),
        _read_messages(spark, settings, arguments, settings.activity_topic),
    )


def _load_users(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Update the user dimension from profile changes and logins."""
    changes, activities = read_tables(
        spark, arguments.data, "user_changes", "user_activities"
    )
    settings.warehouse(spark).users.refresh(
        changes, activities, arguments.run_time or datetime.now()
    )


def _load_database(
    spark: SparkSession, settings: Settings, arguments: Arguments
) -> None:
    """Upsert the stored transactions, then the transaction feed, directly into the relational database."""
    upsert_into_database(spark, arguments.data, settings.database(spark))


def _stream(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Incrementally load messages published to the transaction topic since the last run."""
    messages = settings.events(spark).topics.read_stream(settings.transaction_topic)
    start_warehouse_load(
        settings.warehouse(spark), messages, arguments.every, settings.batch_size
    ).awaitTermination()


def _run_monitor(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Run a streaming report or alert on typed event files as they arrive in the input directories."""
    config = MonitorConfig(
        settings.namespace(spark), arguments.data, settings.flag_rule(), arguments.every
    )
    MONITORS[arguments.name](config).awaitTermination()


def _create_views(
    spark: SparkSession, settings: Settings, arguments: Arguments
) -> None:
    """Create or replace the six report views."""
    publish_views(settings.warehouse(spark), settings.views_join_times)


def _refresh(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Publish events, load the warehouse and publish the views, retrying a failed stage once."""
    events = settings.events(spark)
    warehouse = settings.warehouse(spark)
    refresh(
        events,
        warehouse,
        *_generate_events(spark, arguments),
        settings.views_join_times,
        settings.batch_size,
    )


def _export(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Export new and changed fact and dimension rows to the relational database."""
    export_star(settings.database(spark), settings.warehouse(spark), arguments.since)


def _compact(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Compact the fact and dimension tables and print their unreferenced directories. Stop load jobs first."""
    warehouse = settings.warehouse(spark)
    for table in (warehouse.facts, warehouse.times, warehouse.users):
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _erase_closed_accounts(
    spark: SparkSession, settings: Settings, arguments: Arguments
) -> None:
    """Erase PII for closed accounts and print the superseded directories, which must then be deleted."""
    warehouse = settings.warehouse(spark)
    pii_tables = get_pii_tables(warehouse)
    erase_users(pii_tables, closed_account_ids(warehouse.users.read()))
    for table in pii_tables.values():
        for folder in table.unused_folders():
            print(folder)


def _run_query(spark: SparkSession, settings: Settings, arguments: Arguments) -> None:
    """Run a named query on a directory of input tables."""
    query_fn = all_queries()[arguments.name]
    query_params = inspect.signature(query_fn).parameters
    if arguments.cutoff and "cutoff" not in query_params:
        raise SystemExit(f"{arguments.name} takes no --cutoff")
    options = {"cutoff": arguments.cutoff, "rule": settings.flag_rule()}
    result = query_fn(
        spark,
        arguments.data,
        **{name: options[name] for name in query_params if options.get(name)},
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _generate_events(spark: SparkSession, arguments: Arguments) -> list[DataFrame]:
    if arguments.data:
        return read_tables(spark, arguments.data, "transaction_feed", "user_activities")
    now = datetime.now()
    return [
        generate_transactions(spark, arguments.transactions, now, arguments.seed),
        generate_activities(spark, arguments.activities, now, arguments.seed),
    ]


def _read_messages(
    spark: SparkSession, settings: Settings, arguments: Arguments, topic: str
) -> DataFrame:
    if arguments.dump:
        return read_dump(spark, arguments.dump)
    if arguments.source:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(arguments.source)
    return settings.events(spark).topics.read(topic)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--settings", help="a JSON file of settings")
    parser.add_argument(
        "--schema", help="the warehouse schema, in place of the one in the settings"
    )
    parser.add_argument(
        "--topics-folder",
        help="the folder of topics, in place of the one in the settings",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    for command in (add_command("publish", _publish), add_command("refresh", _refresh)):
        command.add_argument(
            "--data",
            help="a folder of input tables to take events from, instead of making them up",
        )
        command.add_argument(
            "--transactions",
            type=int,
            default=1_000,
            help="how many transactions to make up",
        )
        command.add_argument(
            "--activities",
            type=int,
            default=2_000,
            help="how many activities to make up",
        )
        command.add_argument(
            "--seed",
            type=int,
            default=secrets.randbits(63),
            help="equal seeds give equal ids",
        )

    load = add_command("load", _load_transactions)
    load_users = add_command("load-users", _load_users)
    load.add_argument(
        "--strict",
        action="store_true",
        help="fail on an invalid message instead of quarantining it",
    )
    replay = add_command("replay", _replay_quarantined)
    dump = add_command("dump", _dump)
    replay.add_argument(
        "--of",
        default=MESSAGES,
        help="the repaired messages' source, as the quarantine names it",
    )
    dump.add_argument(
        "--output", required=True, help="a new folder to write the files to"
    )
    for command in (
        load,
        add_command("load-hourly", _load_hourly),
        add_command("load-activities", _load_activities),
        dump,
    ):
        source_group = command.add_mutually_exclusive_group()
        source_group.add_argument(
            "--source", help="a Parquet table of messages to read, instead of the topic"
        )
        source_group.add_argument(
            "--dump", help="a folder of JSON Lines files to read, instead of the topic"
        )
    for command in (load, load_users, replay):
        command.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            help="the time to stamp rows with",
        )

    stream = add_command("stream", _stream)
    monitor = add_command("monitor", _run_monitor)
    query = add_command("query", _run_query)
    monitor.add_argument(
        "name", choices=MONITORS, metavar="NAME", help="one of the monitors below"
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of the queries below"
    )
    for command, jobs in ((monitor, MONITORS), (query, all_queries())):
        command.formatter_class = argparse.RawDescriptionHelpFormatter
        command.epilog = "\n".join(
            f"{name}\n    {job.__doc__}" for name, job in jobs.items()
        )
    query.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        help="for a model, the time up to which it learns",
    )
    query.add_argument(
        "--output",
        help="a new folder to write the result to, instead of showing its first rows",
    )
    for command in (stream, monitor):
        command.add_argument(
            "--every",
            help="keep running, with this trigger interval, such as '1 minute'",
        )
    for command in (
        add_command("adopt", _adopt),
        add_command("load-database", _load_database),
        load_users,
        replay,
        monitor,
        query,
    ):
        command.add_argument("--data", required=True, help="the folder of input tables")

    add_command("views", _create_views)
    add_command("compact", _compact)
    add_command("erase", _erase_closed_accounts)
    add_command("export", _export).add_argument(
        "--since", type=datetime.fromisoformat, help="only rows loaded from then on"
    )
    return parser
