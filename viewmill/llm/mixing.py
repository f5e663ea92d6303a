"""Mixing sources to target weights, by Sainte-Laguë apportionment of equal blocks of tokens.

The mix is a row of blocks, cut into shards. Each block goes to the source with the highest quotient
``target / (2 * blocks so far + 1)``, so every shard gets a whole number of blocks from each source
and mirrors the mix. A source fills its blocks from its documents in a seeded order, starting over
for each further epoch. Its last block is a partial one that ends at its target, so a source smaller
than a block is served too. Only built-in functions are used. The steps that see all sources at once
work on a few rows per source, never on documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.llm.columns import (
    ROW_COLUMN,
    WORD_PATTERN,
    pack_columns,
    unpack_columns,
    with_struct_fields,
    word_count,
)
from viewmill.llm.ordering import with_cumulative_offset
from viewmill.sources.scratch import materialise


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def measured(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size``, the words of ``text`` (0 for null), and ``draw``, the row's place in the seeded order."""
    return with_struct_fields(
        docs,
        F.struct(word_count("text").alias("size"), _sampling_hash(seed).alias("draw")),
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A ``weight`` for each ``source``: those of the cycle in turn, by code point and with null last."""
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", weights[turn % len(cycle)])
    )


def _source_join_key() -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def _compute_token_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Share the tokens by weight. What exceeds a source's cap goes to the others, again by weight."""
    weight = F.col("weight")
    cap = F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(0)
    order = Window.orderBy(F.try_divide(cap, weight), "key")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped_before = (
        F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - cap
    )
    weight_left = (
        F.sum(weight).over(
            order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - weight
    )
    # The tokens per unit of weight if just the sources before this one were capped. The greatest is the true one.
    level = F.try_divide(
        share * F.sum("source_size").over(whole) - capped_before,
        F.sum(weight).over(whole) - weight_left,
    )
    levels = sources.withColumn("level", F.when(weight > 0, level))
    target = F.least(
        cap.cast("double"), weight * F.coalesce(F.max("level").over(whole), F.lit(0.0))
    )
    return levels.select("key", "source_size", target.alias("target"))


def _allocate_blocks_to_shards(
    targets: DataFrame, shards: int, block_size: int
) -> DataFrame:
    """Add ``block``, its size in tokens, and ``seats``: the source's blocks up to the end of each shard.

    A source's seats among ``house`` blocks lie within known bounds, so only the few quotients
    between those are ranked, whatever the number of blocks.
    """
    everyone = Window.partitionBy()
    total = F.sum("target").over(everyone)
    sized = targets.withColumns(
        {
            "block": F.lit(block_size).cast("long"),
            "part": F.coalesce(F.try_divide("target", total), F.lit(0.0)),
            "total": total,
            "leeway": F.count("*").over(everyone) / 2 + 1,
        }
    ).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    house = F.round(
        F.col("total") / F.col("block") * (F.col("shard") + 1) / shards
    ).cast("long")
    least = F.greatest(
        F.lit(0), F.floor(F.col("part") * (house - F.col("leeway")) + 0.5)
    )
    most = F.floor(F.col("part") * (house + F.col("leeway")) + 0.5) + 1
    shard = Window.partitionBy("shard")
    open_seats = sized.withColumns(
        {"least": least, "vacant": house - F.sum(least).over(shard)}
    ).withColumn("seat", F.explode(F.sequence(least + 1, most)))
    quotient = F.col("target") / (2 * F.col("seat") - 1)
    won = F.row_number().over(shard.orderBy(quotient.desc(), "key")) <= F.col("vacant")
    own = ("key", "source_size", "target", "block")
    return (
        open_seats.withColumn("won", won)
        .groupBy(*own, "shard")
        .agg((F.max("least") + F.count_if("won")).alias("seats"))
        .groupBy(*own)
        .agg(F.sort_array(F.collect_list("seats")).alias("seats"))
    )


def compute_source_quotas(
    rows: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int = 8,
    block_size: int = 2048,
) -> DataFrame:
    """Per source ``key``: its ``source_size`` and ``target``, the ``block`` size and its ``seats``."""
    sizes = rows.select(
        _source_join_key(), F.greatest("size", F.lit(0)), F.lit(0.0)
    ).toDF("key", "size", "weight")
    given = weights.select(
        _source_join_key(),
        F.lit(None),
        F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)),
    )
    sources = (
        sizes.union(given)
        .groupBy("key")
        .agg(F.sum("size").alias("source_size"), F.max("weight").alias("weight"))
        .filter(F.col("source_size").isNotNull())
    )
    return _allocate_blocks_to_shards(
        _compute_token_targets(sources, share, max_epochs), shards, block_size
    )


def plan_mix(
    rows: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    shards: int = 8,
    block_size: int = 2048,
) -> DataFrame:
    """Decide what the mix takes of each row, given its ``source``, ``size`` and ``draw`` (see ``measured``).

    The mix has ``share`` of all tokens, split by ``weights`` (source, weight), and repeats no source
    more than ``max_epochs`` times. Added are ``source_size``, ``target``, ``taken`` (tokens, repeats
    counted) and ``uses``: for each epoch that takes the row, its ``tokens`` and the ``shard`` in
    which it starts. A source's last block may end inside a row; all other uses are whole.

    Null is a source like any other. A source without a positive weight gives nothing, and of
    repeated weights the greatest counts. A null or zero size gives nothing. Repeated rows are drawn
    one after the other, and tied quotients go to the earlier source, so reruns agree. Other columns
    pass through, unless a result has their name. An empty table gives an empty one. ``rows`` is
    read three times.
    """
    quotas = materialise(
        compute_source_quotas(rows, weights, share, max_epochs, shards, block_size)
    )
    size = F.col("size")
    draw = F.coalesce("draw", F.lit(0).cast("long"))
    keyed = pack_columns(
        rows, key=_source_join_key(), size=F.greatest("size", F.lit(0)), draw=draw
    )
    placed = with_cumulative_offset(keyed, ["key"], "draw", size).join(quotas, "key")

    def use(epoch: Column) -> Column:
        start = epoch * F.col("source_size") + F.col("offset")
        tokens = F.least(size, F.round("target").cast("long") - start)
        shard = F.size(
            F.filter(
                F.slice("seats", 1, shards - 1),
                lambda seats: seats * F.col("block") <= start,
            )
        )
        return F.struct(
            epoch.alias("epoch"), shard.alias("shard"), tokens.alias("tokens")
        )

    uses = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_epochs - 1)), use),
        lambda one: one["tokens"] > 0,
    )
    taken = F.aggregate(
        "uses", F.lit(0).cast("long"), lambda total, one: total + one["tokens"]
    )
    planned = placed.withColumn("uses", uses)
    return unpack_columns(
        planned, source_size="source_size", target="target", taken=taken, uses="uses"
    )


def expand_mix_plan(plan: DataFrame) -> DataFrame:
    """The mix in whole rows: one for each use of half a row or more, with its ``epoch`` and ``shard``."""
    uses = pack_columns(plan, size="size", use=F.explode("uses")).filter(
        2 * F.col("use.tokens") >= F.col("size")
    )
    return unpack_columns(uses, epoch="use.epoch", shard="use.shard").drop("uses")


def _compute_sampling_cutoffs(plan: DataFrame) -> DataFrame:
    """Per source ``key``: the ``most`` times that a row is taken, and the ``cut``, the last draw taken so often.

    Later rows are taken once less, and so are the ``short`` ones among repeated rows at the cut itself.
    """
    times = F.size(F.filter("uses", lambda use: 2 * use["tokens"] >= F.col("size")))
    return (
        plan.filter(F.col("size") > 0)
        .select(
            _source_join_key().alias("key"),
            F.col("draw").alias("cut"),
            times.alias("times"),
        )
        .groupBy("key", "cut")
        .agg(
            F.max("times").alias("most"),
            (F.count("*") * F.max("times") - F.sum("times")).alias("short"),
        )
        .groupBy("key")
        .agg(F.max(F.struct("most", "cut", "short")).alias("last"))
        .select("key", "last.*")
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The documents with their own columns, each as often as ``mixed_rows`` would give it.

    The plan is made on sizes alone. A source is taken in its seeded order, so the plan comes down to one
    row per source, which is applied while the texts are scanned. Null and wordless texts go; all other
    odd rows are treated as ``plan_mix`` says.
    """
    sizes = materialise(
        measured(docs.select("doc_id", "source", "text"), seed).select(
            "source", "size", "draw"
        )
    )
    cuts = materialise(
        _compute_sampling_cutoffs(plan_mix(sizes, weights, share, max_epochs))
    )
    rows = pack_columns(
        docs.filter(F.col("text").rlike(WORD_PATTERN)),
        key=_source_join_key(),
        draw=_sampling_hash(seed),
    ).join(cuts, "key")
    tied = (F.col("draw") == F.col("cut")) & (F.col("short") > 0)
    turn = F.row_number().over(
        Window.partitionBy("key").orderBy(F.col(ROW_COLUMN).cast("string"))
    )
    decided = rows.filter(~tied).withColumn("less", F.col("draw") > F.col("cut"))
    decided = decided.union(
        rows.filter(tied).withColumn("less", turn <= F.col("short"))
    )
    return unpack_columns(
        decided.select(
            ROW_COLUMN,
            F.explode(
                F.array_repeat(F.lit(0), F.col("most") - F.col("less").cast("int"))
            ),
        )
    )
