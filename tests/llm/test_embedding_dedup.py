from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tests.llm.corpus import (
    compute_expected_components,
    table,
    with_conflicting_columns,
)
from viewmill.llm.embedding_dedup import (
    _route_queries_to_shards,
    group_similar_embeddings,
)
from viewmill.llm.hnsw import Graph, RangeSearch

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_with_duplicates(count: int) -> np.ndarray:
    """Generate random vectors with exact duplicates, near-threshold pairs and a dense near-duplicate cluster."""
    rng = np.random.default_rng(5)
    base = normalize_vectors(rng.normal(size=(count, 32)))
    near_threshold = base[:150] + rng.normal(size=(150, 32)) * rng.uniform(
        0.02, 0.045, size=(150, 1)
    )
    dense_cluster = base[200] + rng.normal(size=(300, 32)) * 0.024
    return rng.permutation(
        np.vstack([base, near_threshold, dense_cluster, base[140:160], base[150:155]])
    ).astype(np.float32)


@pytest.mark.parametrize("shard_size", [16384, 400, 90])
def test_edges_and_components_match_brute_force(spark, shard_size):
    vectors = generate_vectors_with_duplicates(1500)
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    embeddings_df = table(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    actual = (
        group_similar_embeddings(embeddings_df, shard_size=shard_size)
        .orderBy("vec_id")
        .toPandas()
    )

    unit_vectors = normalize_vectors(vectors.astype(float))
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    assert (
        actual.n_links <= adjacency.sum(axis=1)
    ).all() and actual.n_links.sum() >= 0.99 * adjacency.sum()
    expected_components = np.array(
        list(
            compute_expected_components(
                range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
            ).values()
        )
    )
    assert (actual.component_id == expected_components).mean() > 0.995 and (
        expected_components[actual.component_id] == expected_components
    ).all()
    assert (
        actual.kept == (actual.vec_id == actual.component_id)
    ).all() and actual.audited_recall.min() >= 0.99


def test_routing_covers_each_graph_and_shard_pair_once_with_balanced_load(spark):
    shard_counts = (1, 2, 3, 4, 7, 16)
    rows = [
        (shard, n_shards, shard, n_shards, n_shards, [1.0], [0])
        for n_shards in shard_counts
        for shard in range(n_shards)
    ]
    schema = "node long, family long, shard long, shards long, copies long, vector array<float>, links array<int>"
    routed_rows = _route_queries_to_shards(table(spark, schema, rows)).collect()
    graph_assignments = [(row.graph, row.node) for row in routed_rows if row.links]
    shard_by_graph = dict(graph_assignments)
    assert len(graph_assignments) == len(shard_by_graph) == sum(shard_counts)
    for n_shards in shard_counts:
        shard_pairs = [
            (shard_by_graph[row.graph], row.node)
            for row in routed_rows
            if row.copies == n_shards
        ]
        assert sorted(tuple(sorted(pair)) for pair in shard_pairs) == list(
            combinations_with_replacement(range(n_shards), 2)
        )
        shard_loads = Counter(shard for shard, _ in shard_pairs).values()
        assert max(shard_loads) - min(shard_loads) <= 1


def test_chain_forms_one_component_across_shards_and_arrow_batches(spark):
    angles = np.concatenate([np.arange(20) * 0.15, 3.5 + np.arange(10) * 0.15])
    rows = [
        (n, [float(np.cos(angle)), float(np.sin(angle))], 1)
        for n, angle in enumerate(angles)
    ]
    chains_df = table(spark, "vec_id long, embedding array<double>, label int", rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        actual = (
            group_similar_embeddings(chains_df, shard_size=4)
            .orderBy("vec_id")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [row.component_id for row in actual] == [0] * 20 + [20] * 10
    assert [row.n_links for row in actual] == [1, *[2] * 18, 1, 1, *[2] * 8, 1]


def test_recall_increases_with_beam_width_and_reaches_one():
    vectors = normalize_vectors(np.random.default_rng(1).normal(size=(3000, 64)))
    graph = Graph.build(vectors)
    assert [len(layer) for layer in graph.layers] == [3000, 250, 20, 1]
    search = RangeSearch(vectors, graph.layers, 0.98)
    narrow_recall, wide_recall, exhaustive_recall = (
        search.recall(search.probes(200), beam_width) for beam_width in (1, 64, 3000)
    )
    assert narrow_recall < 0.9 and wide_recall > 0.97 and exhaustive_recall == 1


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    rows += [
        (30, [1e-30, 0.0], 1),
        (31, [3e38, 1e37], 1),
        (31, [3e38, 1e37], 1),
        (None, [2.0, 0.0], 1),
    ]
    result_rows = group_similar_embeddings(
        with_conflicting_columns(
            table(spark, EMBEDDINGS_SCHEMA, rows), "node", "N_LINKS"
        )
    ).collect()
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows[:16]]
    expected_group = [
        (30, 3, 30, True),
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    actual = [
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in result_rows
    ]
    assert sorted(actual, key=str) == sorted(
        expected_singletons + expected_group, key=str
    )
    assert {row.node for row in result_rows} == {"mine"}


def test_empty_input_returns_no_groups(spark):
    assert group_similar_embeddings(table(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
