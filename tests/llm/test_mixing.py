from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_native_plan,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from viewmill.llm.mixing import (
    assign_cyclic_weights,
    measured,
    mix_documents,
    expand_mix_plan,
    plan_mix,
    compute_source_quotas,
)
from viewmill.llm.queries import source_mix

WEIGHTS_SCHEMA = "source string, weight double"


def test_quotas_match_sequential_block_allocation(spark):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 23.0, "e": 1.7}
    sizes = table(
        spark, "source string, size long", [(source, 100_000) for source in weights]
    )
    quotas = sorted(
        compute_source_quotas(
            sizes, table(spark, WEIGHTS_SCHEMA, weights.items()), shards=4, block_size=5
        ).collect()
    )
    assert {row.block for row in quotas} == {5}
    block_counts = [0] * len(quotas)
    counts_at_shard_ends = []
    for block in range(1, 100_001):
        block_counts[
            max(
                range(len(quotas)),
                key=lambda n: quotas[n].target / (2 * block_counts[n] + 1),
            )
        ] += 1
        if block % 25_000 == 0:
            counts_at_shard_ends.append(tuple(block_counts))
    assert list(zip(*(row.seats for row in quotas))) == counts_at_shard_ends


def test_redistributes_excess_quota_from_capped_sources(spark, capsys):
    # "B" < "a" < "z" < "é" < null get weights 5, 2, 1, 5, 2. "B" is capped first; its excess pushes "é" to its cap.
    sizes = {"B": 10, "a": 5000, "z": 3000, "é": 1400, None: 590}
    rows = [
        (n, "w " * 10, None, source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    docs = documents(spark, [(n, *row[1:]) for n, row in enumerate(rows)])
    plan = plan_mix(measured(docs), assign_cyclic_weights(docs, (5, 2, 1)))
    assert_native_plan(plan, capsys)
    plan_pdf = plan.toPandas().fillna({"source": "null"})
    totals = plan_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "source_size": "max"}
    )
    assert totals.target.to_dict() == pytest.approx(
        {"B": 30, "a": 8000 / 3, "z": 4000 / 3, "é": 4200, "null": 1770}
    )
    assert (totals.taken - totals.target).abs().max() <= 1 and (
        plan_pdf.taken <= 3 * plan_pdf["size"]
    ).all()
    assert (
        plan_pdf.groupby("source").taken.agg(lambda tokens: tokens.max() - tokens.min())
        <= 10
    ).all()

    mix_pdf = expand_mix_plan(
        plan_mix(measured(docs), assign_cyclic_weights(docs, (5, 2, 1)), block_size=1)
    ).toPandas()
    assert mix_pdf.groupby("shard")["size"].sum().to_list() == pytest.approx(
        [1250] * 8, abs=50
    )
    assert not mix_pdf.duplicated(["doc_id", "epoch"]).any()


def test_plan_matches_sequential_sampling_and_tiny_source_does_not_shrink_blocks(spark):
    rows = [
        (n, generate_text(n, 5 + n % 30), None, "abbc"[n % 4]) for n in range(400)
    ] + [(400, "just five words in all")]
    docs = measured(documents(spark, rows))
    options = {
        "weights": assign_cyclic_weights(docs, (5, 1, 2)),
        "shards": 4,
        "block_size": 100,
    }
    quotas = compute_source_quotas(docs, **options).collect()
    plan = plan_mix(docs, **options).orderBy("draw").collect()
    assert {quota.block for quota in quotas} == {100} and [
        row.taken for row in plan if row.source is None
    ] == [15]
    for quota in quotas:
        source_rows, offset, expected = (
            [row for row in plan if (row.source or "") == quota.key[1:]],
            0,
            [],
        )
        for epoch in range(3):
            for row in source_rows:
                if tokens := min(row.size, int(quota.target + 0.5) - offset):
                    expected.append(
                        (
                            row.doc_id,
                            epoch,
                            sum(
                                offset // 100 >= boundary
                                for boundary in quota.seats[:-1]
                            ),
                            tokens,
                        )
                    )
                    offset += tokens
        assert sorted(
            (row.doc_id, *use) for row in source_rows for use in row.uses
        ) == sorted(expected)


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(n, 5 + n % 20), None, "big" if n % 3 else f"s{n % 4}")
            for n in range(300)
        ],
    )

    def get_sampled_tokens(df, seed: int) -> dict:
        return dict(
            plan_mix(measured(df, seed), assign_cyclic_weights(df, (1, 2)))
            .select("doc_id", "taken")
            .collect()
        )

    assert (
        get_sampled_tokens(docs, 0)
        == get_sampled_tokens(docs.repartition(5), 0)
        != get_sampled_tokens(docs, 1)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "a"),
        (2, " ", None, "empty"),
        (3, "x y", None, "a"),
        (3, "x y", None, "a"),
    ]
    rows += [(None, "x y", None, "a"), (4, "x " * 200_000, None, "unweighted")]
    docs = with_conflicting_columns(
        documents(spark, rows), "key", "offset", "SIZE", "taken", "band"
    )
    weights = table(
        spark,
        WEIGHTS_SCHEMA,
        [
            ("a", 1.0),
            ("a", None),
            ("empty", 9.0),
            ("absent", 5.0),
            ("unweighted", -1.0),
        ],
    )
    plan = plan_mix(measured(docs), weights).collect()
    assert sorted(
        (row.doc_id or 0, row.size, row.target, row.taken, row.key) for row in plan
    ) == [
        (doc_id, size, target, sampled_tokens, "mine")
        for doc_id, size, target, sampled_tokens in [
            (0, 2, 18, 6),
            (1, 0, 18, 0),
            (2, 0, 0, 0),
            (3, 2, 18, 6),
            (3, 2, 18, 6),
            (4, 200_000, 0, 0),
        ]
    ]
    for empty_docs in (documents(spark, []), documents(spark, [(1, None)])):
        assert (
            expand_mix_plan(
                plan_mix(measured(empty_docs), assign_cyclic_weights(empty_docs, (1,)))
            ).collect()
            == []
        )


def test_sample_source_totals_are_within_tolerance_of_targets(spark, sample_dir):
    mix_pdf = source_mix(spark, sample_dir).toPandas()
    totals = mix_pdf.groupby("source").agg(
        {"size": "sum", "target": "max", "taken": "sum"}
    )
    assert totals.target.sum() == pytest.approx(totals["size"].sum())
    assert totals.taken.to_list() == pytest.approx(totals.target.to_list(), rel=1e-3)


def test_mix_documents_matches_expanded_plan_when_cutoff_splits_duplicates(
    spark, capsys
):
    rows = [
        (n, generate_text(n, 5 + n % 30), None, ("a", "b", "b", None)[n % 4])
        for n in range(200)
    ]
    rows += [(300, generate_text(1, 20), None, "c")] * 70 + [
        (301, None, None, "a"),
        (302, " \n", None, "d"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "key", "cut", "most", "less"
    )
    weights = assign_cyclic_weights(docs, (5, 2, 1))
    mix = mix_documents(docs, weights)
    assert_native_plan(mix, capsys)
    row_counts = Counter(mix.collect())
    planned_rows = expand_mix_plan(plan_mix(measured(docs), weights)).collect()
    n_columns = len(docs.columns)
    assert row_counts == Counter(row[:n_columns] for row in planned_rows)
    assert (
        mix.columns == docs.columns
        and sum(n for row, n in row_counts.items() if row.doc_id == 300) % 70
    )
