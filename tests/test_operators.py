"""Validate the distributed operators against brute-force results on skewed inputs."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.tables import day, create_df, collect_sorted_rows, make_snapshot_row
from viewmill.operators.components import connected_components
from viewmill.operators.distribution import (
    exact_quantiles,
    magnitude_bucket,
    with_ranks,
)
from viewmill.operators.kd_cells import CellSearch
from viewmill.operators.neighbours import nearest_neighbours
from viewmill.operators.ranking import ascending, descending, top_with_total
from viewmill.operators.skew import with_salt, with_group_aggregates
from viewmill.operators.snapshots import filter_date_range, latest_common_date
from viewmill.schemas import DIM_TABLE, FACT_TABLE


@pytest.fixture(scope="module")
def values() -> list[dict]:
    """Return skewed rows: half share one group and a third share one value. Other values span many magnitudes."""
    rng = random.Random(3)

    def sample_value() -> float:
        log_uniform = rng.choice([-1, 1, 1]) * 10 ** rng.uniform(-8, 12)
        return rng.choice(
            [7.0, 7.0, 0.0, 1 + rng.random() * 1e-6, log_uniform, log_uniform]
        )

    rows = [
        {"id": n, "g": rng.choice(["hot", "hot", "b", "c"]), "v": sample_value()}
        for n in range(1500)
    ]
    return [*rows, {"id": -1, "g": "single", "v": 2.5}]


def _create_partitioned_df(spark, rows):
    return create_df(spark, "id bigint, g string, v double", rows).repartition(5)


def _group_values(rows) -> dict[str, list[float]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row["g"]].append(row["v"])
    return groups


def test_magnitude_buckets_are_monotonic(spark):
    extremes = [5e-324, 1e-300, 0.999, 1.0, 1.001, 2.0**53, 1.7e308]
    rows = [{"v": v} for v in [0.0, *extremes, *(-v for v in extremes)]]
    buckets = [
        bucket
        for _, bucket in collect_sorted_rows(
            _create_partitioned_df(spark, rows).select(
                "v", magnitude_bucket(F.col("v"))
            )
        )
    ]
    assert buckets == sorted(set(buckets))


def test_ranks_count_rows_below_tied_and_above(spark, values):
    groups = {name: np.array(group) for name, group in _group_values(values).items()}
    expected = [
        (
            row["id"],
            *(
                int(mask.sum())
                for mask in (
                    group_values < row["v"],
                    group_values == row["v"],
                    group_values > row["v"],
                )
            ),
        )
        for row in values
        for group_values in [groups[row["g"]]]
    ]
    ranked_df = with_ranks(
        _create_partitioned_df(spark, values), ["g"], "v", spread_by="id"
    )
    assert collect_sorted_rows(ranked_df, "id", "below", "tied", "above") == sorted(
        expected
    )


def test_quantiles_are_exact_and_include_null_group(spark, values):
    rows = [{**row, "g": None if row["g"] == "c" else row["g"]} for row in values]
    quantiles = {"least": 0.0, "lower": 0.1, "median": 0.5, "p95": 0.95, "most": 1.0}
    result_df = exact_quantiles(
        _create_partitioned_df(spark, rows), ["g"], "v", quantiles, {"ones": F.lit(1)}
    )
    expected = [
        (
            name,
            len(group),
            *np.quantile(group, list(quantiles.values())).tolist(),
            len(group),
        )
        for name, group in _group_values(rows).items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_top_n_rows_include_full_group_total(spark, values):
    result_df = top_with_total(
        _create_partitioned_df(spark, values),
        ["g"],
        [*descending("v"), *ascending("id")],
        3,
        "id",
        "id",
    )
    expected = []
    for name in _group_values(values):
        group = sorted(
            (row for row in values if row["g"] == name),
            key=lambda row: (-row["v"], row["id"]),
        )
        expected += [
            (name, n, row["id"], sum(r["id"] for r in group))
            for n, row in enumerate(group[:3], 1)
        ]
    assert collect_sorted_rows(
        result_df, "g", "position", "id", "group_total"
    ) == sorted(expected)


def test_group_aggregates_are_added_to_every_row(spark, values):
    aggregates = {"least": (F.min, F.col("v")), "size": (F.sum, F.lit(1))}
    result_df = with_group_aggregates(
        _create_partitioned_df(spark, values), ["g"], aggregates, spread_by="id"
    )
    groups = _group_values(values)
    expected = [
        (row["id"], min(groups[row["g"]]), len(groups[row["g"]])) for row in values
    ]
    assert collect_sorted_rows(result_df, "id", "least", "size") == sorted(expected)


def test_salting_splits_hot_key_into_small_groups(spark, values):
    salted_counts_df = (
        with_salt(_create_partitioned_df(spark, values), "id")
        .groupBy("g", "_salt")
        .count()
    )
    assert salted_counts_df.agg(F.max("count")).first()[0] < len(values) / 25


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(1000, 1060), 60)
    components = [
        list(range(150)),
        shuffled_nodes,
        list(range(2000, 2100)),
        [-3, -2, -1],
    ]
    edges = [
        *zip(components[0], components[0][1:]),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
    ]
    edges += [(2099, leaf) for leaf in components[2]] + [
        (-3, -2),
        (-2, -1),
        (-1, -3),
        (-2, -3),
        (9999, 9999),
    ]
    labels_df = connected_components(
        create_df(spark, "a bigint, b bigint", [{"a": a, "b": b} for a, b in edges])
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(labels_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        sorted(nodes) for nodes in components
    )


def _brute_force_neighbours(
    points: np.ndarray, query: np.ndarray
) -> list[tuple[float, int]]:
    return sorted(
        zip(np.sqrt(((points - query) ** 2).sum(axis=1)).tolist(), range(len(points)))
    )


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=st.integers(0, 10_000),
    size=st.integers(1, 700),
    levels=st.sampled_from([2, 5, 1000]),
)
def test_cell_search_is_exact_on_coarse_grid(seed, size, levels):
    rng = np.random.default_rng(seed)
    points = rng.integers(0, levels, (size, 3)) * 1.0
    queries = rng.integers(-2, levels + 2, (20, 3)) * 1.0
    query_indices, neighbour_indices, distances = CellSearch(points, 4).nearest(
        queries, np.full(len(queries), np.inf)
    )
    for i, query in enumerate(queries):
        assert (
            list(
                zip(
                    distances[query_indices == i], neighbour_indices[query_indices == i]
                )
            )
            == _brute_force_neighbours(points, query)[:4]
        )


@pytest.mark.parametrize("size", [1, 4, 3000])
def test_neighbours_are_exact_across_cells_and_with_duplicate_points(spark, size):
    rng = np.random.default_rng(size)
    points = rng.normal(size=(size, 3)) * rng.choice([0.01, 1, 1, 50], (size, 1))
    points[: size // 3] = points[0]
    rows = [
        {"id": n, "x": x, "y": y, "z": z} for n, (x, y, z) in enumerate(points.tolist())
    ]
    result_df = nearest_neighbours(
        create_df(spark, "id bigint, x double, y double, z double", rows),
        "id",
        "xyz",
        5,
    )
    expected = []
    for n, point in enumerate(points):
        neighbours = [
            (peer_id, distance)
            for distance, peer_id in _brute_force_neighbours(points, point)[:6]
            if peer_id != n
        ]
        expected += [
            (n, position, *neighbour)
            for position, neighbour in enumerate(neighbours[:5], 1)
        ]
    assert_same_rows(result_df.collect(), expected)


def test_latest_common_date_is_latest_date_in_both_tables(spark):
    def create_snapshot_df(table_name, dates):
        return create_df(
            spark, table_name, [make_snapshot_row(date, 1) for date in dates]
        )

    assert latest_common_date(
        create_snapshot_df(DIM_TABLE, [1, 2, 4]),
        create_snapshot_df(FACT_TABLE, [1, 2, 3, 5]),
    ) == day(2)
    assert (
        latest_common_date(
            create_snapshot_df(DIM_TABLE, [1]), create_snapshot_df(FACT_TABLE, [2])
        )
        is None
    )


@pytest.mark.parametrize(("days", "first"), [(7, 34), (30, 11), (None, 0)])
def test_date_range_bounds_are_inclusive(spark, days, first):
    fact_df = create_df(
        spark, FACT_TABLE, [make_snapshot_row(date, 1) for date in range(43)]
    )
    filtered_dates = collect_sorted_rows(
        filter_date_range(fact_df, days, day(40)), "execution_date"
    )
    assert filtered_dates == [(day(date),) for date in range(first, 41)]
