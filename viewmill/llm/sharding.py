"""Even shards that keep linked documents together, by balanced label propagation.

Linked documents start out dealt at random. In each step they ask to move to the shard that holds
most of their neighbours, and the best moves are granted under quotas that no shard can outgrow
(Ugander and Backstrom, WSDM 2013). Full shards would allow only swaps, so the quotas have some slack
at first. What exceeds a shard is then moved out, neighbours together, and propagation goes on without
slack. Documents without links fill what room is left. Only built-in functions are used.
"""

import logging
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.llm.columns import pack_columns, unpack_columns
from viewmill.llm.ordering import with_cumulative_offset
from viewmill.llm.steps import Store, written_steps
from viewmill.sources.scratch import materialise

log = logging.getLogger(__name__)

# The followers of a node with more links than this are not kept in a row, since one task would sort them.
_MAX_ROW_BYTES = 4096


def build_star_edges(rows: DataFrame, group: str) -> DataFrame:
    """Links ``(a, b)`` from each row to the least ``doc_id`` of its group: a star, not all pairs. Null is no group."""
    hubs = (
        rows.groupBy(group)
        .agg(F.min("doc_id").alias("b"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    return (
        rows.select(group, F.col("doc_id").alias("a"))
        .join(materialise(hubs), group)
        .select("a", "b")
    )


def _build_symmetric_edges(
    rows: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Each link once in either direction, where both ends name exactly one row."""
    ids = store(rows.groupBy("doc_id").count().filter(F.col("count") == 1))
    pairs = links.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    pairs = pairs.distinct()
    for end in "ab":
        pairs = pairs.join(ids.select(F.col("doc_id").alias(end)), end, "left_semi")
    ways = (
        F.struct(F.col(one).alias("doc_id"), F.col(other).alias("other"))
        for one, other in ("ab", "ba")
    )
    return pairs.select(F.inline(F.array(*ways)))


def _propose_moves(labels: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Each node with the ``gain`` and the ``target`` of its best move, whether any would gain, and its ``cut`` links.

    Two neighbours that moved at once would only trade places. So a node moves only towards a
    neighbour of higher rank. Hubs rank highest in even steps and lowest in odd ones.
    """
    sign = -1 if step % 2 else 1
    rank = sign * (F.col("degree") + F.col("draw") / 2.0**65)
    neighbours = labels.select(
        F.col("doc_id").alias("other"), "shard", rank.alias("rank")
    )
    options = (
        edges.join(neighbours, "other")
        .groupBy("doc_id", "shard")
        .agg(F.count("*").alias("votes"), F.max("rank").alias("rank"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("votes", "rank", "shard")).alias("options"))
    )
    home = F.array_max(F.filter("options", lambda one: one["shard"] == F.col("shard")))
    at_home = F.coalesce(home["votes"], F.lit(0))
    better = F.filter("options", lambda one: one["votes"] > F.col("at_home"))
    best = F.array_max(F.filter("better", lambda one: one["rank"] > rank))
    return (
        labels.join(options, "doc_id")
        .withColumn("at_home", at_home)
        .withColumn("better", better)
        .select(
            *labels.columns,
            (F.size("better") > 0).alias("restless"),
            (F.col("degree") - F.col("at_home")).alias("cut"),
            best["shard"].alias("target"),
            (best["votes"] - F.col("at_home")).alias("gain"),
        )
    )


def _compute_move_quotas(wishes: DataFrame, capacity: Column) -> DataFrame:
    """How many may move from each shard to each target: as many as come back, and more while there is room."""
    flows = wishes.groupBy("shard", "target").agg(F.count("*").alias("wanted"))
    loads = flows.groupBy(F.col("shard").alias("target")).agg(
        F.sum("wanted").alias("load")
    )
    both_ways = Window.partitionBy(
        F.least("shard", "target"), F.greatest("shard", "target")
    )
    swaps = F.when(
        F.count("*").over(both_ways) == 2, F.min("wanted").over(both_ways)
    ).otherwise(0)
    excess = F.col("wanted") - F.col("swaps")
    claimed = F.sum(excess).over(Window.partitionBy("target").orderBy("shard")) - excess
    room = capacity[F.col("target")] - F.coalesce("load", F.lit(0)) - claimed
    return (
        flows.filter(F.col("target").isNotNull())
        .withColumn("swaps", swaps)
        .join(loads, "target", "left")
        .select(
            "shard",
            "target",
            (F.col("swaps") + F.greatest(room, F.lit(0))).alias("quota"),
        )
    )


def _apply_moves(wishes: DataFrame, capacity: Column) -> DataFrame:
    """The labels after the moves that the quotas allow, those of about the greatest gain first."""
    movers = wishes.filter(F.col("target").isNotNull()).withColumn(
        "grade", -F.floor(F.log2("gain"))
    )
    queued = with_cumulative_offset(
        movers, ["shard", "target"], "draw", F.lit(1), first_by=["grade"]
    )
    # There is at most one quota for each pair of shards.
    granted = queued.join(
        F.broadcast(_compute_move_quotas(wishes, capacity)), ["shard", "target"]
    )
    shard = F.when(F.col("offset") < F.col("quota"), F.col("target")).otherwise(
        F.col("shard")
    )
    own = ("doc_id", "degree", "draw")
    staying = wishes.filter(F.col("target").isNull()).select(*own, "shard")
    return granted.select(*own, shard.alias("shard")).union(staying)


def _to_long_array(numbers: list[int]) -> Column:
    return F.array(*(F.lit(number).cast("long") for number in numbers))


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    capacities: list[int],
    steps: int | None,
    store: Store,
) -> DataFrame:
    """The labels with the least cut, once no move gains or an even and an odd step have not lowered it."""
    best, least_cut, reached_at = labels, None, 0
    for step in count():
        wishes = store(_propose_moves(labels, edges, step))
        cut, restless = wishes.agg(
            F.zeroifnull(F.sum("cut")), F.max("restless")
        ).first()
        if least_cut is None or cut < least_cut:
            best, least_cut, reached_at = labels, cut, step
        if not restless or step in (steps, reached_at + 2):
            log.info("%d links cross shards after %d steps", least_cut // 2, step)
            return best
        labels = store(_apply_moves(wishes, _to_long_array(capacities)))


def _cumulative_free_capacity(capacities: list[int], loads: dict[int, int]) -> Column:
    """Where each shard's free places end, if those of all shards are put in one row."""
    return _to_long_array(
        list(
            accumulate(
                max(size - loads.get(shard, 0), 0)
                for shard, size in enumerate(capacities)
            )
        )
    )


def _rebalance_shards(
    labels: DataFrame,
    edges: DataFrame,
    capacities: list[int],
    loads: dict,
    store: Store,
) -> DataFrame:
    """Move what exceeds each shard to those with room. Nodes that follow the same leader stand in a row."""
    standing = F.struct("degree", "draw").alias("standing")
    neighbours = edges.join(
        labels.select(F.col("doc_id").alias("other"), standing), "other"
    )
    led = labels.join(
        neighbours.groupBy("doc_id").agg(F.max("standing").alias("leader")), "doc_id"
    )
    leader = F.greatest("leader", standing)
    in_row = F.shiftleft(F.shiftright(leader["draw"], 32), 32) + F.pmod(
        "draw", F.lit(2**32)
    )
    place = (
        F.when(leader["degree"] <= _MAX_ROW_BYTES, in_row)
        .otherwise(F.col("draw"))
        .alias("place")
    )
    ranked = with_cumulative_offset(
        store(led.select(*labels.columns, place)), ["shard"], "place", F.lit(1)
    )

    excesses = (
        max(loads.get(shard, 0) - size, 0) for shard, size in enumerate(capacities)
    )
    beyond = F.col("offset") - _to_long_array(capacities)[F.col("shard")]
    turn = beyond + _to_long_array([0, *accumulate(excesses)])[F.col("shard")]
    refuge = F.size(
        F.filter(_cumulative_free_capacity(capacities, loads), lambda end: end <= turn)
    )
    return store(
        ranked.withColumn(
            "shard", F.when(beyond >= 0, refuge).otherwise(F.col("shard"))
        )[labels.columns]
    )


def _count_rows_per_shard(labels: DataFrame) -> dict[int, int]:
    return dict(labels.groupBy("shard").count().collect())


def assign_shards(
    rows: DataFrame,
    links: DataFrame,
    shards: int = 8,
    slack: float = 0.5,
    steps: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a ``shard`` and a ``slot`` in it, gapless from 0, so that few ``links`` (a, b) cross shards.

    The shards' row counts are at most one apart, even where that splits a large group; only on the way
    may they be larger, by the share ``slack``. Propagation goes on until the cut no longer falls, unless
    the caller limits its ``steps``, and the cut is logged. Reruns agree.

    Every row is placed. One with a null or repeated ``doc_id`` counts as unlinked, and links that
    are null, repeated, loops or lead to no row are ignored. Ties are broken by a seeded hash. Other
    columns pass through, unless a result has their name; they are shuffled, so leave out what can
    be joined later. An empty table gives an empty one.
    """
    total = rows.count()
    capacities = [total // shards + (shard < total % shards) for shard in range(shards)]
    with written_steps(rows.sparkSession) as store:
        edges = store(_build_symmetric_edges(rows, links, store))
        nodes = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
        nodes = nodes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        dealt = with_cumulative_offset(nodes, [], "draw", F.lit(1))
        labels = store(
            dealt.select(
                "doc_id",
                "degree",
                "draw",
                (F.col("offset") % shards).cast("int").alias("shard"),
            )
        )
        labels = _propagate_labels(
            labels,
            edges,
            [round(size * (1 + slack)) for size in capacities],
            steps,
            store,
        )
        loads = _count_rows_per_shard(labels)
        if any(load > capacities[shard] for shard, load in loads.items()):
            labels = _propagate_labels(
                _rebalance_shards(labels, edges, capacities, loads, store),
                edges,
                capacities,
                steps,
                store,
            )
        labels = materialise(labels.select("doc_id", "shard"))

    room_ends = _cumulative_free_capacity(capacities, _count_rows_per_shard(labels))
    placed = (
        pack_columns(rows, doc_id="doc_id")
        .join(labels, "doc_id", "left")
        .fillna(-1, ["shard"])
    )
    placed = placed.withColumn("draw", F.xxhash64(F.lit(seed), F.to_json("row")))
    ranked = with_cumulative_offset(placed, ["shard"], "draw", F.lit(1))
    linked = F.col("shard") >= 0
    filled = F.size(F.filter(room_ends, lambda end: end <= F.col("offset")))
    return unpack_columns(
        ranked,
        shard=F.when(linked, F.col("shard")).otherwise(filled),
        slot=F.col("offset")
        + F.when(linked, 0).otherwise(
            _to_long_array(capacities)[filled] - room_ends[filled]
        ),
    )
