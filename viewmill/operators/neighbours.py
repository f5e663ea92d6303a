"""Exact nearest-neighbour search for low-dimensional data, without an all-pairs comparison."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.operators.kd_cells import KDPartitioner, CellSearch
from viewmill.operators.ranking import ascending, top_per_group
from viewmill.sources.scratch import materialise

_MIN_CELL_SIZE = 256
_MAX_CELL_SIZE = 50_000
_MAX_CELLS = 2**15
_SAMPLE_PER_CELL = 32
_SEED = 11


def _plan_cells(points: DataFrame, axes: list[str], k: int) -> KDPartitioner:
    """Build a k-d partitioner from a sample of up to roughly one million points."""
    num_points = points.count()
    cells_for_parallelism = min(
        num_points // _MIN_CELL_SIZE,
        2 * points.sparkSession.sparkContext.defaultParallelism,
    )
    num_cells = min(
        max(cells_for_parallelism, num_points // _MAX_CELL_SIZE), _MAX_CELLS
    )
    if num_cells < 2:
        return KDPartitioner(np.empty((0, len(axes))), 1, k)
    sample = (
        points.select(axes)
        .sample(num_cells * _SAMPLE_PER_CELL / num_points, _SEED)
        .toArrow()
    )
    return KDPartitioner(sample.to_pandas().to_numpy(), num_cells, k)


def _find_knn_per_location(
    points: DataFrame, key: str, axes: list[str], k: int
) -> DataFrame:
    """Find the ``k`` nearest points to each distinct location, as a sorted array named ``nearest``.

    Each location first uses its own cell to find a radius guaranteed to contain ``k`` points.
    Only the cells within that radius are then searched, and their results are merged.
    """
    partitioner = _plan_cells(points, axes, k)
    location_schema = ", ".join(f"{axis} double" for axis in axes)

    @F.pandas_udf("bigint")
    def assign_cell(coordinates: pd.DataFrame) -> pd.Series:
        return pd.Series(partitioner.home(coordinates.to_numpy()))

    def route_queries(cell_points: pd.DataFrame) -> pd.DataFrame:
        locations = cell_points.loc[cell_points["position"] == 1, axes]
        radii = CellSearch(cell_points[axes].to_numpy(), k).radii(locations.to_numpy())
        query_idx, cell_ids = partitioner.reach(locations.to_numpy(), radii)
        return locations.iloc[query_idx].assign(radius=radii[query_idx], cell=cell_ids)

    def search_cell(
        cell_queries: pd.DataFrame, cell_points: pd.DataFrame
    ) -> pd.DataFrame:
        cell_points = cell_points.sort_values(key)
        query_idx, point_idx, distances = CellSearch(
            cell_points[axes].to_numpy(), k
        ).nearest(cell_queries[axes].to_numpy(), cell_queries["radius"].to_numpy())
        return cell_queries.iloc[query_idx][axes].assign(
            distance=distances, peer_id=cell_points[key].to_numpy()[point_idx]
        )

    partitioned = materialise(points.withColumn("cell", assign_cell(F.struct(*axes))))
    queries = partitioned.groupBy("cell").applyInPandas(
        route_queries, f"{location_schema}, radius double, cell bigint"
    )
    candidates = (
        queries.groupBy("cell")
        .cogroup(partitioned.select("cell", key, *axes).groupBy("cell"))
        .applyInPandas(
            search_cell, f"{location_schema}, distance double, peer_id bigint"
        )
    )
    # The collected list is bounded: each location has at most k candidates per searched cell.
    top_k = F.slice(F.sort_array(F.collect_list(F.struct("distance", "peer_id"))), 1, k)
    return candidates.repartition(*axes).groupBy(*axes).agg(top_k.alias("nearest"))


def nearest_neighbours(
    points: DataFrame, key: str, axes: Sequence[str], n: int
) -> DataFrame:
    """Find the ``n`` nearest other points to each point, with ``position``, ``peer_id`` and ``distance``.

    Distances are Euclidean, and ties go to the lower key. Among points with identical coordinates,
    only the first ``n + 1`` can be neighbours, so each distinct location is searched once.
    ``points`` is read twice, so it should be materialised or cheap to recompute.
    """
    axes = list(axes)
    points = points.select(key, *axes)
    candidates = materialise(top_per_group(points, axes, ascending(key), n + 1))
    nearest = materialise(_find_knn_per_location(candidates, key, axes, n + 1))
    neighbours = F.slice(
        F.filter("nearest", lambda neighbour: neighbour["peer_id"] != F.col(key)), 1, n
    )
    return (
        points.join(nearest, axes)
        .select(key, F.posexplode(neighbours).alias("index", "peer"))
        .select(
            key, (F.col("index") + 1).alias("position"), "peer.peer_id", "peer.distance"
        )
    )
