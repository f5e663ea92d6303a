"""Hard negative mining for contrastive training, using a secondary sort of pair scores.

A hard negative has a different label from the anchor and scores just below one of its positives: within
that positive's score *window*. Anchor blocks are crossed with row blocks to form tiles. Each scored pair
is packed into a key of anchor, descending score and id; the keys are partitioned by anchor and sorted,
and a single scan opens a window at each positive and fills it with the negatives that follow.

Each tile emits only the pairs that can affect the result: its local top positives, and its local top
negatives in each window. A first pass over same-label pairs computes the window bounds for the tiles.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.llm.batches import positions_within_runs
from viewmill.llm.steps import written_steps
from viewmill.operators.ranking import descending, first_per_key, top_per_group
from viewmill.sources.scratch import materialise

# Keys are compared bytewise, so integers are big-endian and offset to be unsigned. Positives sort first
# on tied scores, since a window may include its own positive's score.
_SORT_KEY_DTYPE = np.dtype(
    [("anchor", ">u8"), ("score", ">u8"), ("negative", "?"), ("id", ">u8")]
)
_KEY_FORMAT, _OFFSET = ">QQ?Q", 2**63
_NO_SCORE = np.iinfo(np.int64).min
# Squared norms below which inner products are exact in doubles and fit in 64 bits, respectively.
_EXACT_IN_DOUBLES, _FITS = 2.0**52, 2.0**62
_SCORE_BATCH_SIZE = 2**19

_PAIRS_SCHEMA = "vec_id long, score long, other long"
_TRIPLETS_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and window bounds as percentages of the positive's score."""

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent < self.high_percent <= 100
        ):
            raise ValueError(
                f"counts must be positive, and the window must lie between 0 and 100 percent: {self}"
            )

    def window(self, score: int) -> tuple[int, int]:
        """Return the inclusive score range for a positive's negatives. The range is empty if ``score`` is below 0."""
        return -(-self.low_percent * score // 100), self.high_percent * score // 100


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Quantize vectors to integers, drop invalid rows and deduplicate by id."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < math.sqrt(_FITS), F.floor(scaled).cast("int"))

    vector = F.transform("embedding", quantize).alias("vector")
    rows = embeddings.select(
        F.col("vec_id").cast("long"), "label", vector, is_anchor.alias("anchor")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_rows = rows.filter(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & (squared_norm < _FITS)
    )
    return first_per_key(
        valid_rows, ["vec_id"], descending("label", "vector", "anchor")
    )


class _Tile:
    """A block of anchors paired with a block of candidate rows, with the rows sorted by id."""

    def __init__(self, anchors: pa.Table, rows: pa.Table):
        combined = pa.concat_tables(
            [
                anchors.select(rows.column_names).cast(rows.schema),
                rows.sort_by("vec_id"),
            ]
        )
        vectors = combined["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(combined), lengths.max(initial=0)))
        matrix[
            np.repeat(np.arange(len(combined)), lengths), positions_within_runs(lengths)
        ] = vectors.flatten().to_numpy()
        if np.einsum("ij,ij->i", matrix, matrix).max(initial=0) >= _EXACT_IN_DOUBLES:
            matrix = matrix.astype(np.int64)
        self.vectors = matrix
        self.ids = combined["vec_id"].to_numpy()
        self.labels = (
            combined["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        self.anchors, self.rows = np.split(np.arange(len(combined)), [len(anchors)])

    def scored(
        self, anchors: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of anchors with their scores against all ``rows``."""
        columns = self.vectors[rows].T
        batch_size = 1 + _SCORE_BATCH_SIZE // max(len(rows), 1)
        for start in range(0, len(anchors) if len(rows) else 0, batch_size):
            batch = anchors[start : start + batch_size]
            yield batch, (self.vectors[batch] @ columns).astype(np.int64)

    def first(
        self, anchors: np.ndarray, rows: np.ndarray, scores: np.ndarray, n: int
    ) -> Iterator[np.ndarray]:
        """Yield each anchor's top ``n`` unmasked rows as (anchor id, score, row id). Modifies ``scores`` in place."""
        for _ in range(n):
            best = np.arange(len(anchors)), scores.argmax(axis=1)
            yield np.stack([self.ids[anchors], scores[best], self.ids[rows[best[1]]]])[
                :, scores[best] != _NO_SCORE
            ]
            scores[best] = _NO_SCORE


def _build_pair_table(pair_batches: list[np.ndarray]) -> pa.Table:
    pairs = np.unique(np.hstack([np.empty((3, 0), np.int64), *pair_batches]), axis=1)
    return pa.table(dict(zip(("vec_id", "score", "other"), pairs)))


def _find_tile_positives(
    anchors: pa.Table, rows: pa.Table, mining: MiningConfig
) -> pa.Table:
    tile, pair_batches = _Tile(anchors, rows), []
    for label in np.unique(tile.labels[tile.anchors]):
        label_anchors, label_rows = (
            indices[tile.labels[indices] == label]
            for indices in (tile.anchors, tile.rows)
        )
        for batch, scores in tile.scored(label_anchors, label_rows):
            scores[tile.ids[batch, None] == tile.ids[label_rows]] = _NO_SCORE
            pair_batches += tile.first(batch, label_rows, scores, mining.positives)
    return _build_pair_table(pair_batches)


def _find_tile_negatives(
    anchors: pa.Table, rows: pa.Table, mining: MiningConfig
) -> pa.Table:
    tile, pair_batches = _Tile(anchors, rows), []
    padded = (
        values + [-1] * (mining.positives - len(values))
        for values in anchors["positive_scores"].to_pylist()
    )
    windows = np.array(
        [[mining.window(score) for score in values] for values in padded], np.int64
    )
    for batch, scores in tile.scored(tile.anchors, tile.rows):
        scores[tile.labels[batch, None] == tile.labels[tile.rows]] = _NO_SCORE
        for min_score, max_score in windows[batch].transpose(1, 2, 0)[..., None]:
            window_scores = np.where(
                (min_score <= scores) & (scores <= max_score), scores, _NO_SCORE
            )
            pair_batches += tile.first(
                batch, tile.rows, window_scores, mining.negatives
            )
    return _build_pair_table(pair_batches)


def pack_keys(
    anchor: pa.Array, score: pa.Array, negative: pa.Array, other: pa.Array
) -> pa.Array:
    """Encode pairs as binary keys that sort by anchor, descending score, positives first, then id."""
    keys = np.empty(len(anchor), _SORT_KEY_DTYPE)
    for name, values in {
        "anchor": anchor.to_numpy(),
        "score": -score.to_numpy(),
        "id": other.to_numpy(),
    }.items():
        keys[name] = values.view(np.uint64) + np.uint64(_OFFSET)
    keys["negative"] = negative.to_numpy(zero_copy_only=False)
    return pa.Array.from_buffers(
        pa.binary(keys.itemsize), len(keys), [None, pa.py_buffer(keys)]
    ).cast(pa.binary())


def stream_triplets(keys: Iterable[bytes], mining: MiningConfig) -> Iterator[tuple]:
    """Yield triplets from sorted keys, keeping only the current anchor's windows in memory."""
    for anchor, pairs in groupby(
        map(partial(struct.unpack, _KEY_FORMAT), keys), itemgetter(0)
    ):
        window_counts: dict[tuple, int] = {}
        for _, inverted_score, is_negative, other in pairs:
            score = _OFFSET - inverted_score
            if not is_negative:
                if len(window_counts) < mining.positives:
                    window_counts[other - _OFFSET, score, *mining.window(score)] = 0
                continue
            for window, count in window_counts.items():
                positive_id, positive_score, min_score, max_score = window
                if count < mining.negatives and min_score <= score <= max_score:
                    window_counts[window] = count + 1
                    yield anchor - _OFFSET, positive_id, count + 1, other - _OFFSET, positive_score, score


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    scale: int = 256,
    block_numbers: int = 2**20,
) -> DataFrame:
    """Return the top negatives in the score window of each (anchor, positive) pair, with their ``rank``.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``, and ``is_anchor`` is a predicate on them.
    Each component x is quantized to ``floor(scale * x)``, and a score is the exact inner product with the
    anchor. Rows are ranked by descending score, then ascending id. An anchor's positives are the top other
    rows with its label; a positive scoring below 0 has an empty window. A block holds about
    ``block_numbers`` components regardless of labels, and block size never affects the result.

    Rows are dropped if their id, label, vector or any component is null, if a component is not finite, or
    if the norm is large enough to overflow the scores. Duplicate ids are resolved by keeping the greatest
    row by label and vector. Shorter vectors are zero-padded. Other columns are ignored, and empty input
    gives empty output.
    """
    spark = embeddings.sparkSession
    with written_steps(spark) as store:
        rows = store(_prepare_embeddings(embeddings, is_anchor, scale))
        values_per_row = F.size("vector") + mining.positives * mining.negatives
        sizes = rows.agg(
            F.sum(F.when(F.col("anchor"), values_per_row)), F.sum(values_per_row)
        ).first()
        anchor_blocks, row_blocks = (1 + (size or 0) // block_numbers for size in sizes)
        row_blocks = max(
            row_blocks, spark.sparkContext.defaultParallelism // anchor_blocks
        )

        def assign_tiles(
            df: DataFrame,
            num_blocks: int,
            num_other_blocks: int,
            strides: tuple[int, int],
        ) -> DataFrame:
            block = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))
            replicated = df.drop("anchor").withColumn(
                "tile", F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
            )
            return replicated.withColumn(
                "tile", block * strides[0] + F.col("tile").cast("long") * strides[1]
            )

        def apply_per_tile(anchors: DataFrame, find_pairs) -> DataFrame:
            tiles = assign_tiles(
                anchors, anchor_blocks, row_blocks, (row_blocks, 1)
            ).groupBy("tile")
            tiles = tiles.cogroup(
                assign_tiles(rows, row_blocks, anchor_blocks, (1, row_blocks)).groupBy(
                    "tile"
                )
            )
            return tiles.applyInArrow(
                lambda left, right: find_pairs(left, right, mining), _PAIRS_SCHEMA
            )

        anchors = store(rows.filter("anchor"))
        positives = store(apply_per_tile(anchors, _find_tile_positives))
        top_positives = top_per_group(
            positives, ["vec_id"], descending("score"), mining.positives
        )
        windows = top_positives.groupBy("vec_id").agg(
            F.collect_list("score").alias("positive_scores")
        )
        negatives = store(
            apply_per_tile(anchors.join(windows, "vec_id"), _find_tile_negatives)
        )

        pairs = positives.withColumn("negative", F.lit(False)).union(
            negatives.withColumn("negative", F.lit(True))
        )
        keys = pairs.select(
            F.arrow_udf(pack_keys, "binary")("vec_id", "score", "negative", "other")
        )
        sorted_rdd = keys.rdd.map(
            lambda row: (bytes(row[0]), None)
        ).repartitionAndSortWithinPartitions(
            max(keys.rdd.getNumPartitions(), 1),
            partitionFunc=lambda key: zlib.crc32(key[:8]),
        )
        triplets = sorted_rdd.keys().mapPartitions(
            partial(stream_triplets, mining=mining)
        )
        return materialise(
            spark.createDataFrame(triplets, _TRIPLETS_SCHEMA, verifySchema=False)
        )
