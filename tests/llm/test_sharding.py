import random
import zlib
from itertools import combinations

from tests.llm.corpus import (
    assert_native_plan,
    documents,
    table,
    with_conflicting_columns,
)
from viewmill.llm.queries import document_shards, read_corpus_table
from viewmill.llm.sharding import assign_shards, build_star_edges

EDGES_SCHEMA = "a long, b long"


def assert_shards_balanced(assignments: list, n_shards: int = 8) -> None:
    slots = [
        sorted(row.slot for row in assignments if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert (
        sum(map(len, slots)) == len(assignments)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_duplicate_sample_texts_share_a_shard(spark, sample_dir, capsys):
    shards = document_shards(spark, sample_dir)
    assert_native_plan(shards, capsys)
    assignments = shards.join(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert_shards_balanced(assignments)
    assert (
        len({(row.text, row.shard) for row in assignments})
        == len({row.text for row in assignments})
        < len(assignments)
    )
    for row in assignments:
        assert (row.size, row.text_crc32) == (
            len(row.text.encode()) + 1,
            zlib.crc32(row.text.encode()),
        )


def test_label_propagation_cuts_fewer_edges_than_random_without_spare_capacity(spark):
    rng = random.Random(0)
    edges = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(400) for _ in range(3)
    ]
    docs = documents(spark, [(n,) for n in range(400)])
    edges_df = table(spark, EDGES_SCHEMA, edges)

    def count_cut_edges(steps: int) -> int:
        assignments = assign_shards(docs, edges_df, shards=4, steps=steps).collect()
        assert_shards_balanced(assignments, 4)
        shard_by_id = {row.doc_id: row.shard for row in assignments}
        return sum(shard_by_id[a] != shard_by_id[b] for a, b in edges)

    assert count_cut_edges(6) < 0.4 * count_cut_edges(0)


def test_groups_that_exactly_fill_shards_are_rarely_split(spark):
    docs = documents(spark, [(n, f"text {n % 400}") for n in range(4000)])
    assignments = assign_shards(docs, build_star_edges(docs, "text")).collect()
    assert_shards_balanced(assignments)
    assert len({(row.text, row.shard) for row in assignments}) <= 403


def test_finds_minimum_bisection_of_small_graph(spark):
    edges = [
        *combinations(range(0, 12, 2), 2),
        *combinations(range(1, 12, 2), 2),
        (0, 1),
        (4, 9),
    ]

    def count_cut_edges(partition) -> int:
        return sum((a in partition) != (b in partition) for a, b in edges)

    assignments = assign_shards(
        documents(spark, [(n,) for n in range(12)]),
        table(spark, EDGES_SCHEMA, edges),
        shards=2,
    ).collect()
    assert_shards_balanced(assignments, 2)
    assert count_cut_edges({row.doc_id for row in assignments if row.shard}) == min(
        map(count_cut_edges, combinations(range(12), 6))
    )


def test_skewed_group_fills_shard_without_exceeding_capacity(spark):
    docs = documents(
        spark, [(n, "copy" if n % 3 == 0 else f"text {n}") for n in range(243)]
    )
    assignments, repartitioned = (
        assign_shards(df, build_star_edges(df, "text"), steps=2).collect()
        for df in (docs, docs.repartition(3))
    )
    assert_shards_balanced(assignments)
    group_shard = next(row.shard for row in assignments if row.doc_id == 0)
    assert {row.text for row in assignments if row.shard == group_shard} == {
        "copy"
    } and sorted(assignments) == sorted(repartitioned)


def test_assigns_every_row_with_edge_case_inputs(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 10**6),
        (3, "x" * 10**6),
        (None, "a"),
        (None, "a"),
        (4, "b"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "SHARD", "draw", "offset")
    edges_df = table(
        spark, EDGES_SCHEMA, [(1, 1), (1, None), (2, 4), (4, 2), (3, 1), (1, 99)]
    )
    assignments = assign_shards(docs, edges_df, shards=2).collect()
    assert_shards_balanced(assignments, 2)
    assert (
        len(assignments) == 7
        and len({row.shard for row in assignments if row.doc_id in (2, 4)}) == 1
    )
    assert {row.draw for row in assignments} == {"mine"}
    assert assign_shards(documents(spark, []), edges_df).collect() == []
