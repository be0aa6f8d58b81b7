"""Spending hotspots: connected components of high-traffic grid cells in the geographic report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.graph import connected_components
from tallyhouse.plans.reports.views import GEOGRAPHIC_DISTRIBUTION
from tallyhouse.registry import query
from tallyhouse.schemas import TOTAL
from tallyhouse.scratch import materialize_with_metrics
from tallyhouse.sources.tables import read_table

# Cell IDs are row-major. The row width exceeds the longitude column's range, so offsets never wrap into another row.
_GRID_ROW_WIDTH = 100_000
# East and the three northern neighbours. Edges are undirected, so the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = (1, _GRID_ROW_WIDTH - 1, _GRID_ROW_WIDTH, _GRID_ROW_WIDTH + 1)


def merge_hotspot_cells(cells: DataFrame) -> DataFrame:
    """Merge adjacent cells (including diagonals) with at least the mean transaction count into one row per hotspot.

    Each hotspot is identified by its southernmost cell, with ties broken by the westernmost.
    """
    nodes_df = cells.withColumn(
        "node", F.expr(f"bigint(10 * (lat_rounded * {_GRID_ROW_WIDTH} + lng_rounded))")
    )
    cells, metrics = materialize_with_metrics(
        nodes_df, cells=F.count("*"), transactions=F.sum("num_transactions")
    )
    dense_cells_df = cells.filter(
        F.col("num_transactions") * metrics["cells"] >= F.lit(metrics["transactions"])
    )

    neighbours_df = dense_cells_df.select(
        F.col("node").alias("a"),
        F.explode(F.lit(list(_NEIGHBOUR_OFFSETS))).alias("step"),
    )
    edges_df = neighbours_df.selectExpr("a", "a + step AS b").join(
        dense_cells_df.selectExpr("node AS b"), "b", "left_semi"
    )
    hotspots_df = (
        dense_cells_df.join(connected_components(edges_df), "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(
            F.min_by("lat_rounded", "node").alias("anchor_lat"),
            F.min_by("lng_rounded", "node").alias("anchor_lng"),
            F.count("*").alias("cells"),
            F.sum("num_transactions").alias("num_transactions"),
            F.sum("total_amount").cast(TOTAL).alias("total_amount"),
        )
    )
    return hotspots_df.select(
        "anchor_lat", "anchor_lng", "cells", "num_transactions", "total_amount"
    )


@query
def geographic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-traffic cells of the geographic report into spending hotspots."""
    return merge_hotspot_cells(
        GEOGRAPHIC_DISTRIBUTION.over(read_table(spark, data_dir, "stored_transactions"))
    )
