"""Incrementally maintained summary tables, with retraction of earlier values when facts are corrected."""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rules import is_completed, reporting_category
from tallyhouse.operators.batches import split_by_range
from tallyhouse.operators.joins import join_summary
from tallyhouse.operators.keyed import (
    is_newer,
    filter_by_batch_keys,
    apply_upsert,
    with_stored_record,
)
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.warehouse.upserts import current_versions
from tallyhouse.registry import query
from tallyhouse.schemas import INTEGER, TRANSACTION, columns
from tallyhouse.scratch import materialize, materialize_with_metrics, scratch_scope
from tallyhouse.sources.catalog import Namespace
from tallyhouse.sources.keyed_table import StagedChange, KeyedTable
from tallyhouse.sources.tables import read_tables


@dataclass(frozen=True)
class SummarySpec:
    """The definition of a grouped aggregation over transactions.

    ``contributions`` returns one row per included transaction, with its grouping ``keys`` and its value for every
    sum, min (``least``) and max (``greatest``) column, all non-null. It may read only the columns in ``fields``.
    """

    name: str
    fields: tuple[str, ...]
    contributions: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    count: str
    sums: tuple[str, ...]
    least: tuple[str, ...] = ()
    greatest: tuple[str, ...] = ()

    @property
    def totals(self) -> tuple[str, ...]:
        return (self.count, *self.sums)

    @property
    def extremes(self) -> tuple[str, ...]:
        return (*self.least, *self.greatest)

    def rows_of(self, transactions: DataFrame) -> DataFrame:
        """Return one partial aggregate row, with a count of 1, for each included transaction."""
        contributions = self.contributions(transactions)
        measures = [name for name in contributions.columns if name not in self.keys]
        return contributions.select(*self.keys, F.lit(1).alias(self.count), *measures)


class IncrementalSummary:
    """An incrementally maintained aggregate, exposed as the view ``<name>``.

    ``<name>_groups`` stores the aggregates and ``<name>_facts`` stores the current version of every transaction.

    A batch adds the contributions of its new versions and retracts those of the versions they replace, so it
    shuffles and writes only the affected rows and groups. A min or max cannot be retracted by subtraction, so each
    group keeps a sorted buffer of up to ``reserve`` smallest or largest values and falls back to the next one. A
    group is recomputed from the facts only if its buffer is exhausted while it still has transactions.
    """

    def __init__(self, namespace: Namespace, spec: SummarySpec, reserve: int = 32):
        self.namespace = namespace
        self.definition = spec
        self._reserve = reserve
        field_types = {
            f.name: f.type
            for f in TRANSACTION.fields
            if f.name in (TRANSACTION.key, *spec.fields)
        }
        facts_schema = columns(**field_types, arrival_seq=INTEGER)
        self.facts = KeyedTable(
            namespace,
            f"{spec.name}_facts",
            facts_schema,
            [TRANSACTION.key],
            bucketed=True,
        )
        rows = spec.rows_of(self.facts.read())
        self._groups = KeyedTable(
            namespace, f"{spec.name}_groups", self._from_scratch(rows).schema, spec.keys
        )
        select_list = ", ".join(
            f"{name}[0] AS {name}" if name in spec.extremes else name
            for name in rows.columns
        )
        view_name = namespace.qualify(spec.name)
        namespace.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view_name} AS SELECT {select_list} FROM {self._groups.name}"
        )

    def read(self) -> DataFrame:
        return self.namespace.read(self.definition.name)

    def start_from(self, transactions: DataFrame) -> IncrementalSummary:
        """Seed the summary from existing facts. This is a no-op if it is already initialized."""
        run_in_parallel(
            self.namespace.spark,
            lambda: self.facts.seed(
                transactions.withColumn("arrival_seq", F.lit(None))
            ),
            lambda: self._groups.seed(
                self._from_scratch(self.definition.rows_of(transactions))
            ),
        )
        return self

    def apply(self, feed: DataFrame, batch_id: int) -> None:
        """Apply a batch of the feed. Batch IDs must increase, and replaying a batch is a no-op."""
        with scratch_scope():
            with_stored = with_stored_record(
                current_versions(feed, *self.definition.fields),
                self.facts.read(),
                self.facts.key,
            )
            changes = materialize(with_stored.filter(is_newer(["arrival_seq"])))
            staged_groups, staged_facts = run_in_parallel(
                self.namespace.spark,
                lambda: self._prepare_groups(changes, batch_id),
                lambda: self.facts.prepare(changes, batch_id=batch_id),
            )
        # Commit the groups first so that a retry after a crash between the commits still detects the same fact changes.
        self._groups.commit(staged_groups)
        self.facts.commit(staged_facts)

    def _prepare_groups(self, changes: DataFrame, batch_id: int) -> StagedChange | None:
        spec = self.definition
        added, removed = map(
            spec.rows_of,
            (changes, changes.filter("stored IS NOT NULL").select("stored.*")),
        )
        deltas = added.withColumn("sign", F.lit(1)).union(
            removed.withColumn("sign", F.lit(-1))
        )
        is_empty = F.col(spec.count) == 0
        is_stale = ~is_empty & reduce(
            operator.or_, (F.size(name) == 0 for name in spec.extremes), F.lit(False)
        )
        groups, metrics = materialize_with_metrics(
            self._merged(
                deltas, filter_by_batch_keys(self._groups.read(), deltas, spec.keys)
            ),
            stale=F.count_if(is_stale),
        )
        upserts = groups.filter(~is_empty & ~is_stale)
        if metrics["stale"]:
            upserts = upserts.unionByName(
                self._recompute(groups.filter(is_stale), changes)
            )
        return self._groups.prepare(
            upserts, delete=groups.filter(is_empty), batch_id=batch_id
        )

    def _recompute(self, stale_groups: DataFrame, changes: DataFrame) -> DataFrame:
        spec = self.definition
        current_rows = spec.rows_of(
            apply_upsert(self.facts.read(), changes, self.facts.key)
        )
        return self._from_scratch(
            join_summary(
                current_rows, materialize(stale_groups.select(*spec.keys)), spec.keys
            )
        )

    def _from_scratch(self, rows: DataFrame) -> DataFrame:
        spec = self.definition
        buffers = {name: F.col(name)["added"] for name in spec.extremes}
        return self._net(rows.withColumn("sign", F.lit(1))).withColumns(buffers)

    def _net(self, deltas: DataFrame) -> DataFrame:
        """Aggregate deltas per group into net totals and the top-k ``added`` and ``removed`` values per min or max."""
        spec, keys = self.definition, self.definition.keys
        rows = deltas.select(*keys, "sign", *spec.totals)
        measures = [
            F.sum(F.expr(f"if(sign > 0, {name}, -{name})")).alias(name)
            for name in spec.totals
        ]
        for name in spec.extremes:
            rank_window = Window.partitionBy(*keys, "sign").orderBy(
                name if name in spec.least else F.desc(name)
            )
            # Spark also applies this rank limit before the shuffle, so large groups do not cause skew.
            ranked = deltas.select(
                *keys, "sign", name, F.row_number().over(rank_window).alias("rank")
            )
            rows = rows.unionByName(
                ranked.filter(F.col("rank") <= self._reserve).drop("rank"),
                allowMissingColumns=True,
            )
            values_by_sign = (
                F.collect_list(F.when(F.col("sign") == sign, F.col(name)))
                for sign in (1, -1)
            )
            added, removed = (
                F.sort_array(values, asc=name in spec.least)
                for values in values_by_sign
            )
            measures.append(
                F.struct(added.alias("added"), removed.alias("removed")).alias(name)
            )
        return rows.groupBy(*keys).agg(*measures)

    def _merged(self, deltas: DataFrame, stored_groups: DataFrame) -> DataFrame:
        spec = self.definition
        stored_state = stored_groups.select(
            *spec.keys, F.struct(*spec.totals, *spec.extremes).alias("stored")
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"stored.{name}") for name in spec.totals
        }
        buffers = {name: self._next_reserve(name) for name in spec.extremes}
        return (
            self._net(deltas)
            .join(stored_state, list(spec.keys), "left")
            .withColumns(totals | buffers)
            .drop("stored")
        )

    def _next_reserve(self, name: str) -> Column:
        """Return the updated buffer for the min or max column ``name``.

        The buffer must remain a prefix of the group's sorted values, so values beyond its last element are added
        only if it already holds the whole group.
        """
        is_min = name in self.definition.least
        old_buffer = F.col(f"stored.{name}")
        has_all_values = old_buffer.isNull() | (
            F.size(old_buffer) == F.col(f"stored.{self.definition.count}")
        )
        is_within_bound = operator.le if is_min else operator.ge
        added = F.filter(
            F.col(name)["added"],
            lambda value: has_all_values
            | is_within_bound(value, F.element_at(old_buffer, -1)),
        )

        def remove_first_occurrence(values: Column, value: Column) -> Column:
            return F.filter(
                values, lambda _, index: index != F.array_position(values, value) - 1
            )

        remaining = F.aggregate(
            F.col(name)["removed"],
            F.coalesce(old_buffer, F.array()),
            remove_first_occurrence,
        )
        return F.slice(
            F.sort_array(F.concat(remaining, added), asc=is_min), 1, self._reserve
        )


def _category_contributions(transactions: DataFrame) -> DataFrame:
    return transactions.filter(is_completed()).select(
        F.year("transaction_time").alias("year"),
        F.month("transaction_time").alias("month"),
        reporting_category(),
        *(
            F.col("amount").alias(name)
            for name in ("total_amount", "min_amount", "max_amount")
        ),
    )


CATEGORY_REPORT = SummarySpec(
    "category_report",
    fields=("status", "transaction_time", "category", "amount"),
    contributions=_category_contributions,
    keys=("year", "month", "category"),
    count="num_transactions",
    sums=("total_amount",),
    least=("min_amount",),
    greatest=("max_amount",),
)


@query
def refresh_category_report(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Materialize the monthly category report and refresh it incrementally as batches upsert transactions."""
    transactions, feed = read_tables(
        spark, data_dir, "stored_transactions", "transaction_feed"
    )
    report = IncrementalSummary(Namespace.scratch(spark), CATEGORY_REPORT).start_from(
        transactions
    )
    for batch_id, batch in enumerate(
        split_by_range(feed, F.col("arrival_seq"), batches)
    ):
        report.apply(batch, batch_id)
    return report.read()
