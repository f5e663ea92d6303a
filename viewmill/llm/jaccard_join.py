"""Exact near-duplicate grouping using a size-aware (heavy-light) set similarity join on shingles.

Prefix filtering relies on similar sets sharing their rarest common shingles within a short prefix.
Large sets are matched through the posting lists of those shingles. Small sets instead enumerate the
two-element subsets of their prefix, whose posting lists are far shorter. The size boundary is chosen
by estimated cost (Deng, Tao and Li, SIGMOD 2018). Every candidate pair is verified on the full sets.
"""

from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewmill.llm.batches import (
    TokenizedTexts,
    to_list_array,
    positions_within_runs,
    make_text_udf,
)
from viewmill.llm.columns import fingerprint, pack_columns, unpack_columns
from viewmill.llm.steps import Store, written_steps
from viewmill.operators.components import connected_components
from viewmill.operators.ranking import first_per_key
from viewmill.sources.scratch import materialise

# Extra percentage of a set that the prefilter checks, beyond the share that a matching set may lack.
_SCREEN_MARGIN = 5
# Upper limit for the size boundary. Enumerating the subsets of larger sets is never cheaper.
_MAX_SIZE_BOUNDARY = 4096
# Approximate limits on sets and shingles per block, and the number of shingles per matrix multiplication.
_BLOCK_SETS = 1024
_BLOCK_SHINGLES = 2**20
_COUNTED_AT_ONCE = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the count per text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than ``width`` words still fills a window.
    positions = np.arange(len(words.codes)) + words.owner * width
    padded = np.zeros(len(positions) + (len(texts) + 1) * width, np.uint64)
    padded[positions] = words.vocabulary_hashes()[words.codes]
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes ^ (window_hashes >> np.uint64(29))
        ) * _HASH_MULTIPLIER + padded[offset : offset - width]
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    is_start = positions_within_runs(words.counts) < shingle_counts[words.owner]
    hashes = window_hashes[positions[is_start]].view(np.int64)
    text_idx = words.owner[is_start]
    for start, end in pairwise([0, *np.cumsum(shingle_counts).tolist()]):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    return hashes[is_first], np.bincount(text_idx[is_first], minlength=len(texts))


def _compute_prefix_shingles(texts: pa.Array, width: int, percent: int) -> dict:
    hashes, sizes = compute_shingle_sets(texts, width)
    prefix_sizes = -(-sizes * percent // 100)
    return {
        "shingles": to_list_array(
            hashes[positions_within_runs(sizes) < np.repeat(prefix_sizes, sizes)],
            prefix_sizes,
        )
    }


def _prefix_shingles_column(text: Column, width: int, percent: int = 100) -> Column:
    """Return the first ``percent`` of a text's shingles in hash order, rounding the count up."""
    compute = partial(_compute_prefix_shingles, width=width, percent=percent)
    return make_text_udf(lambda: compute, "shingles array<long>")(text)["shingles"]


def _prefilter_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return ``n_shingles`` for every row, and ``shingles`` only for rows that could have a match.

    A document cannot match if the number of shingles unique to its prefix exceeds the number a match
    may lack, plus one. This rules out most of a corpus in one aggregation, before building any
    posting lists or pairs.

    A prefix shingle may also occur in the matching set, just past that set's prefix. It is displaced
    by shingles that only the matching set has, which lower the similarity too. The only remaining
    error comes from rounding up the two prefix lengths, and is below the one-shingle tolerance.
    """
    prefix = _prefix_shingles_column(
        F.col("text"), width, 100 - percent + _SCREEN_MARGIN
    )
    unshared_shingles = (
        docs.select("doc_id", prefix.alias("shingles"))
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
    )
    unshared_counts = (
        unshared_shingles.select(
            "doc_id", F.lit(1).alias("unshared"), F.lit(0).alias("rows")
        )
        .union(docs.select("doc_id", F.lit(0), F.lit(1)))
        .groupBy("doc_id")
        .agg(F.sum("unshared").alias("unshared"), F.sum("rows").alias("rows"))
        .filter(F.col("rows") == 1)
    )
    sets = docs.join(unshared_counts, "doc_id", "left").select(
        "doc_id",
        fingerprint("doc_id", "text").alias("row_key"),
        F.coalesce("unshared", F.lit(0)).alias("unshared"),
        _prefix_shingles_column(F.col("text"), width).alias("shingles"),
    )
    size = F.size("shingles").cast("long")
    is_candidate = (size > 0) & (
        100 * (F.col("unshared") - 1) <= (100 - percent) * size
    )
    return sets.select(
        "doc_id",
        "row_key",
        size.alias("n_shingles"),
        F.when(is_candidate, fingerprint("shingles")).alias("set_key"),
        F.when(is_candidate, F.col("shingles")).alias("shingles"),
    )


def _build_prefixes(sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """Return each set's ``prefix`` of shared shingles, rarest first, and its total ``shared`` count.

    Shingles unique to a set sort first, so they count toward the prefix length but are not emitted.
    """
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = store(postings.groupBy("shingle").count().filter(F.col("count") > 1))
    set_window = Window.partitionBy("node", "size").orderBy("count", "shingle")
    ranked = postings.join(frequencies, "shingle").withColumns(
        {
            "place": F.row_number().over(set_window),
            "shared": F.count("*").over(
                set_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    # Enough shingles must follow the first common one to meet the threshold; the second may be one position later.
    in_prefix = 100 * (F.col("shared") - F.col("place") + 2) >= percent * F.col("size")
    return (
        ranked.filter(in_prefix)
        .groupBy("node", "size", "shared")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "shingle")))["shingle"].alias(
                "prefix"
            )
        )
        .filter(F.size("prefix") > 1)
    )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the set size at which joining on single shingles becomes cheaper than joining on subsets.

    A set's cost is its number of signatures times their posting list length. That length is estimated
    as the number of sets that start with the same shingle, or the same two shingles.
    """
    prefix_length = F.size("prefix").cast("double")
    prefix_stats = prefixes.groupBy(
        F.col("prefix")[0].alias("first"),
        F.col("prefix")[1].alias("second"),
        F.least("size", F.lit(_MAX_SIZE_BOUNDARY)).alias("size"),
    ).agg(
        F.count("*").alias("sets"),
        F.sum(prefix_length - 1).alias("shingles"),
        F.sum(prefix_length * (prefix_length - 1) / 2).alias("subsets"),
    )
    shingle_cost = F.col("shingles") * F.sum("sets").over(Window.partitionBy("first"))
    subset_cost = F.col("subsets") * F.sum("sets").over(
        Window.partitionBy("first", "second")
    )
    savings = prefix_stats.select(
        "size", (shingle_cost - subset_cost).alias("saving")
    ).filter(F.col("size") < _MAX_SIZE_BOUNDARY)
    savings_by_size = sorted(savings.groupBy("size").agg(F.sum("saving")).collect())
    cumulative_savings = [0.0, *accumulate(saving for _, saving in savings_by_size)]
    return max(
        zip(cumulative_savings, [0, *(size + 1 for size, _ in savings_by_size)])
    )[1]


def _build_inverted_index(
    prefixes: DataFrame, boundary: int, percent: int
) -> DataFrame:
    """Index sets by ``signature``: a subset to match two small sets, or a shingle if either is large.

    ``reach`` is ``percent`` times the size of the largest set that can still match, assuming this
    signature is the first that the two have in common.
    """
    is_small = F.col("size") < boundary
    shingles = prefixes.select("*", F.posexplode("prefix").alias("place", "shingle"))
    remaining = F.col("shared") - F.col("place")

    def build_entries(
        df: DataFrame, signature: Column, max_overlap: Column, is_probe: Column
    ) -> DataFrame:
        size_bound = max_overlap * (100 + percent) - percent * F.col("size")
        return df.filter(100 * max_overlap >= percent * F.col("size")).select(
            signature.alias("signature"),
            "node",
            "size",
            size_bound.alias("reach"),
            is_probe.alias("probes"),
        )

    subsets = shingles.filter(is_small).withColumn(
        "earlier", F.explode(F.slice("prefix", 1, F.col("place")))
    )
    large_set_candidates = shingles.filter(100 * F.col("size") >= percent * boundary)
    subset_entries = build_entries(
        subsets, F.xxhash64("earlier", "shingle"), remaining + 1, F.lit(True)
    )
    return subset_entries.union(
        build_entries(large_set_candidates, F.col("shingle"), remaining, ~is_small)
    )


def _is_candidate_pair(left_col: str, right_col: str, percent: int) -> Column:
    """Check whether two posting list entries, given as struct columns, pass the length and position filters."""
    a, b = F.col(left_col), F.col(right_col)
    return (
        (a["probes"] | b["probes"])
        & (a["reach"] >= percent * b["size"])
        & (b["reach"] >= percent * a["size"])
    )


def _links(candidates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` whose full sets meet the Jaccard threshold."""
    left_sets, right_sets = (
        sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set"))
        for side in "ab"
    )
    overlap = F.size(F.array_intersect("a_set", "b_set")).cast("long")
    total_size = F.size("a_set").cast("long") + F.size("b_set")
    pairs = candidates.distinct().join(left_sets, "a").join(right_sets, "b")
    return pairs.filter(overlap * (100 + percent) >= percent * total_size).select(
        "a", "b"
    )


def _tiles(entries: DataFrame, percent: int, store: Store) -> DataFrame:
    """Assign each ``node`` to a ``block`` and to every ``tile`` (pair of blocks) where it may have a match.

    A node's block is a partition of its longest posting list, so sets that share many lists fall into
    few blocks and are compared once. A list generates no tiles between blocks in its largest component.
    """
    weight = F.sum(F.greatest("size", F.lit(_BLOCK_SHINGLES // _BLOCK_SETS))).alias(
        "weight"
    )
    list_weights = store(entries.groupBy("signature", "outside").agg(weight))
    longest = F.max(F.struct("weight", "signature", "outside")).alias("longest")
    bucket = F.pmod(
        F.xxhash64("node"), F.ceil(F.col("longest.weight") / _BLOCK_SHINGLES)
    )
    longest_lists = (
        entries.join(list_weights, ["signature", "outside"])
        .groupBy("node")
        .agg(longest)
    )
    assigned = store(
        entries.join(
            longest_lists.select("node", F.xxhash64("longest", bucket).alias("block")),
            "node",
        )
    )

    # Aggregate a block's entries in each posting list into one entry with their loosest bounds.
    bounds = F.struct(
        F.max("reach").alias("reach"),
        F.min("size").alias("size"),
        F.max("probes").alias("probes"),
    )
    only_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    )
    keys = (
        "signature",
        F.col("block").alias("other"),
        F.col("outside").alias("other_outside"),
    )
    blocks = store(
        assigned.groupBy(*keys).agg(
            bounds.alias("bounds"), only_component.alias("only_component")
        )
    )
    inside_candidates = assigned.filter(~F.col("outside")).join(
        blocks.filter("other_outside"), "signature"
    )
    candidates = (
        assigned.filter("outside").join(blocks, "signature").union(inside_candidates)
    )
    needs_comparison = _is_candidate_pair("entry", "bounds", percent) & ~F.col(
        "component"
    ).eqNullSafe(F.col("only_component"))
    tile = F.struct(
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    ).alias("tile")
    candidates = candidates.withColumn(
        "entry", F.struct("reach", "size", "probes")
    ).filter(needs_comparison)
    return candidates.select(tile, "block", "node").distinct()


def _forest(tile: pa.Table, percent: int) -> pa.Table:
    """Compute set overlaps between a tile's two blocks and return a forest connecting the matching sets."""
    sets = tile["shingles"].combine_chunks()
    block_ids = tile["block"].to_numpy()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    set_idx = pc.list_parent_indices(sets).to_numpy()
    left = np.flatnonzero(block_ids == block_ids.min())
    right = np.flatnonzero(block_ids == block_ids.max())
    codes = sets.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    set_idx = set_idx[is_shared[codes]]
    col_idx = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, is_shared.sum(), _COUNTED_AT_ONCE):
        in_chunk = (start <= col_idx) & (col_idx < start + _COUNTED_AT_ONCE)
        incidence = np.zeros(
            (len(sizes), min(_COUNTED_AT_ONCE, is_shared.sum() - start)), np.float32
        )
        incidence[set_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    matches = np.nonzero(
        overlaps * (100 + percent) >= percent * (sizes[left, None] + sizes[right])
    )

    edges = np.stack([left[matches[0]], right[matches[1]]])
    root = np.arange(len(sizes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        root = root[root]
    nodes = tile["node"].to_numpy()
    is_child = root != np.arange(len(sizes))
    return pa.table({"a": nodes[is_child], "b": nodes[root[is_child]]})


def _find_connected_components(
    entries: DataFrame, sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Scan the posting lists and label each matched ``node`` with its connected ``component``.

    Each entry is first compared with the head of its list, the set with the highest ``reach`` and thus
    the likeliest match. This connects large near-duplicate clusters with few comparisons per set.
    Entries outside a list's largest component are then compared with all others block by block, without
    materialising a row per pair. Every pair is thus compared, pruned by its bounds, or already connected.
    """
    entry = F.struct("reach", "size", "node", "probes")
    heads = store(
        entries.groupBy("signature")
        .agg(
            F.max(entry).alias("head"),
            F.min("size").alias("least_size"),
            F.count("*").alias("length"),
        )
        .filter(F.col("length") > 1)
    )
    within_bounds = (F.col("reach") >= percent * F.col("least_size")) & (
        percent * F.col("size") <= F.col("head.reach")
    )
    tail_entries = store(
        entries.join(heads, "signature")
        .filter(within_bounds & (F.col("node") != F.col("head.node")))
        .select("signature", "node", entry.alias("entry"), "head", "length")
    )
    head_pairs = tail_entries.filter(_is_candidate_pair("entry", "head", percent))
    head_edges = store(
        _links(
            head_pairs.select(F.col("node").alias("a"), F.col("head.node").alias("b")),
            sets,
            percent,
        )
    )
    initial_components = store(connected_components(head_edges))

    labelled = store(
        tail_entries.filter(F.col("length") > 2)
        .join(initial_components, "node", "left")
        .select(
            "signature", "entry", F.coalesce("component", "node").alias("component")
        )
    )
    largest_components = store(
        labelled.groupBy("signature", "component")
        .count()
        .groupBy("signature")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            F.count("*").alias("parts"),
        )
        .filter(F.col("parts") > 1)
    )
    is_outside = (F.col("component") != F.col("main")).alias("outside")
    unresolved = store(
        labelled.join(largest_components, "signature").select(
            "signature", "entry.*", "component", is_outside
        )
    )
    tiles = _tiles(unresolved, percent, store).join(
        sets.select("node", "shingles"), "node"
    )
    tile_edges = store(
        tiles.groupBy("tile").applyInArrow(
            lambda tile: _forest(tile, percent), "a long, b long"
        )
    )
    if tile_edges.isEmpty():
        return initial_components
    return connected_components(
        tile_edges.union(initial_components.select("node", "component"))
    )


def _assign_duplicate_groups(
    docs: DataFrame, width: int, percent: int, boundary: int | None
) -> DataFrame:
    """Return one row per document with its ``row_key`` and ``keeper``, the first row of its duplicate group."""
    if not 50 < percent <= 100:
        raise ValueError("the similarity must be above 50 percent and at most 100")
    with written_steps(docs.sparkSession) as store:
        prefiltered = store(
            _prefilter_documents(docs.select("doc_id", "text"), width, percent)
        )
        candidates = prefiltered.filter(F.col("set_key").isNotNull())
        # Deduplicate identical sets into one node. Writing the result keeps the generated ids stable.
        sets = store(
            candidates.select("set_key", F.col("n_shingles").alias("size"), "shingles")
            .dropDuplicates(["set_key"])
            .withColumn("node", F.monotonically_increasing_id())
        )
        prefixes = store(_build_prefixes(sets, percent, store))
        entries = _build_inverted_index(
            prefixes,
            choose_size_boundary(prefixes) if boundary is None else boundary,
            percent,
        )
        groups = sets.join(
            _find_connected_components(entries, sets, percent, store), "node", "left"
        ).select("set_key", F.coalesce("component", "node").alias("group"))
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
        doc_cols = ("doc_id", "row_key", "n_shingles")
        members = store(candidates.join(groups, "set_key").select(*doc_cols, "group"))
        representatives = store(
            members.groupBy("group").agg(F.min(sort_key).alias("keeper"))
        )
        singletons = prefiltered.filter(F.col("set_key").isNull()).select(
            *doc_cols, sort_key.alias("keeper")
        )
        return materialise(
            members.join(representatives, "group")
            .select(*doc_cols, "keeper")
            .union(singletons)
        )


def find_jaccard_groups(
    docs: DataFrame, width: int = 5, percent: int = 75, boundary: int | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    A text's shingles are its distinct sequences of ``width`` words, with A to Z lowercased; a shorter
    text is one shingle. Two documents match if their Jaccard similarity is at least ``percent``, with
    no false negatives. ``boundary`` overrides the size at which sets count as large; it affects
    performance only.

    Null or wordless texts have no shingles and no matches. Texts are never truncated. Duplicate rows
    each get a result, and rows that share an id are each compared on their own text. Rows with a null
    id match normally but never label a group, so a group with only null ids has a null ``component_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    grouped = _assign_duplicate_groups(docs, width, percent, boundary)
    return grouped.select(
        "doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one full row per ``find_jaccard_groups`` group: the row with the lowest id, once even if duplicated."""
    representatives = _assign_duplicate_groups(docs, width, percent, None).filter(
        F.col("row_key") == F.col("keeper.row_key")
    )
    rows = pack_columns(docs, row_key=fingerprint("doc_id", "text")).join(
        representatives.select("row_key"), "row_key", "left_semi"
    )
    return unpack_columns(
        first_per_key(rows, ["row_key"], [F.xxhash64(F.to_json("row"))])
    )
