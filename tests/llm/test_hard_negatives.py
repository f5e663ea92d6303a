"""Tests for hard negative mining, using a brute-force reference that scores and sorts every row per anchor."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table, with_conflicting_columns
from viewmill.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    pack_keys,
    stream_triplets,
)

EMBEDDINGS_SCHEMA = "vec_id long, label int, embedding array<double>"


def brute_force_triplets(
    rows: list[tuple], anchor_stride: int, mining: MiningConfig = MiningConfig()
) -> list[tuple]:
    valid_rows = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id, anchor_label, anchor_vector in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        ranked = sorted(
            (
                -sum(map(int.__mul__, anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, label, vector in valid_rows
            if vec_id != anchor_id
        )
        negatives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in ranked
            if not same_label
        ]
        for positive_id, positive_score in [
            (vec_id, -negated_score)
            for negated_score, vec_id, same_label in ranked
            if same_label
        ][: mining.positives]:
            hard_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if mining.low_percent * positive_score
                <= 100 * score
                <= mining.high_percent * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, i + 1, vec_id, positive_score, score)
                for i, (vec_id, score) in enumerate(hard_negatives[: mining.negatives])
            ]
    return sorted(triplets)


def collect_mined_triplets(
    spark, rows: list[tuple], anchor_stride: int, **options
) -> list[tuple]:
    embeddings_df = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows),
        "anchor",
        "vector",
        "tile",
        "score",
        "rank",
    )
    return sorted(
        map(
            tuple,
            mine_hard_negatives(
                embeddings_df, F.col("vec_id") % anchor_stride == 0, **options
            ).collect(),
        )
    )


@pytest.mark.parametrize(
    ("block_numbers", "mining"),
    [(2**20, MiningConfig()), (400, MiningConfig(2, 4, 0, 100))],
)
def test_matches_brute_force_with_ties_label_skew_and_duplicates(
    spark, block_numbers, mining
):
    rng = random.Random(block_numbers)

    def generate_vector() -> list[float]:
        return (
            [2 / 256] * 4
            if rng.random() < 0.3
            else [rng.uniform(-3, 4) / 256 for _ in range(4)]
        )

    rows = [
        (n, rng.choice([0, 0, 0, 1, 2, n]), generate_vector()) for n in range(-200, 200)
    ]
    expected = brute_force_triplets(rows, 5, mining)
    assert (
        len(expected) > 400
        and collect_mined_triplets(
            spark, rows, 5, mining=mining, block_numbers=block_numbers
        )
        == expected
    )


def test_handles_edge_case_rows_and_scores_beyond_double_precision(spark):
    rows = [
        *((n, n % 2, [4e6 - 3e5 * n + 1 / 256, 3 / 256]) for n in range(8)),
        *[
            (10, 2, [0.0, 0.0]),
            (11, 3, []),
            (12, 2, [0.5]),
            (13, 3, [0.4, 0.1, 9.0]),
            (14, 4, [1.0]),
            (15, 4, [-1.0]),
        ],
        *[
            (20, None, [1.0]),
            (21, 1, None),
            (22, 1, [None, 1.0]),
            (23, 1, [math.nan]),
            (24, 1, [-math.inf]),
        ],
        *[(None, 1, [1.0]), (2**63 - 1, 2, [0.45]), (-(2**63), 3, [0.3])],
    ]
    excluded_rows = [
        (12, 2, [0.5]),
        (12, 1, [0.9]),
        (30, 1, [1e30]),
        (31, 0, [8e6, 8e6]),
    ]
    assert collect_mined_triplets(
        spark, rows + excluded_rows, 1
    ) == brute_force_triplets(rows, 1)


def test_no_rows_or_anchors_returns_empty_and_invalid_window_raises(spark):
    assert (
        collect_mined_triplets(spark, [], 1)
        == collect_mined_triplets(
            spark, [(1, 0, [1.0]), (2, 0, [1.0]), (3, 1, [0.7])], 50
        )
        == []
    )
    with pytest.raises(ValueError, match="window"):
        MiningConfig(high_percent=120)


def test_streams_triplets_from_sorted_keys_with_inclusive_window_bounds():
    positives = [(100, 9), (0, 8), (-5, 7)]
    negatives = [(96, 1), (95, 3), (95, -2), (50, 4), (49, 5), (0, 6), (-4, 10)]
    pairs = [
        (-1, score, (score, vec_id) in negatives, vec_id)
        for score, vec_id in negatives + positives
    ]
    keys = sorted(pack_keys(*map(pa.array, zip(*pairs))).to_pylist())
    assert list(stream_triplets(iter(keys), MiningConfig(negatives=4))) == [
        (-1, 9, 1, -2, 100, 95),
        (-1, 9, 2, 3, 100, 95),
        (-1, 9, 3, 4, 100, 50),
        (-1, 8, 1, 6, 0, 0),
    ]
