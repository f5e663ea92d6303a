"""Exact substring deduplication across a corpus, using one suffix array per shard.

A *window* is a fixed-length substring. A suffix array only covers its own shard, so windows are
partitioned by content. Each window has an *anchor* (a minimizer): the minimum hash of its half-length
substrings. Identical windows have the same anchor, so a window whose anchor is unique in the corpus
cannot be a duplicate. The rest are partitioned by ``home``, a key for one of the blocks containing the
anchor, so that a copied passage is shuffled as one chunk. Only the suffix arrays determine what is removed.

A ``home`` group larger than a shard is split by salting. Each part marks its local duplicates and forwards
one occurrence of each window to the next pass. These are repartitioned until no group needs splitting.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from viewmill.llm.batches import as_bytes, positions_within_runs
from viewmill.llm.columns import fingerprint, pack_columns, unpack_columns
from viewmill.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from viewmill.llm.steps import Store, written_steps
from viewmill.sources.scratch import materialise

_HASH_BATCH_SIZE = 2**16
# Suffix array alphabet: 0 terminates the shard, 1 terminates a chunk, and byte values start at 2.
_PIECE_END, _FIRST_BYTE = 1, 2

_ANCHOR_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "first": pa.int32(),
        "windows": pa.int32(),
        "anchor": pa.int64(),
        "occurrences": pa.int32(),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        "owner": pa.binary(),
        "start": pa.int64(),
        "content": pa.binary(),
        "home": pa.int64(),
    }
)
# Duplicate spans set ``end``; segments forwarded to the next pass set ``content``.
_MATCH_SCHEMA = pa.schema(
    {
        "owner": pa.binary(),
        "start": pa.int64(),
        "end": pa.int64(),
        "content": pa.binary(),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_DEDUP_RESULT_TYPE = pa.struct(
    {"kept_bytes": pa.binary(), "removed": pa.list_(_SPAN_TYPE)}
)

Batches = Iterator[pa.RecordBatch]


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered range."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def find_anchor_runs(
    texts: list[bytes], window: int, choices: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return runs of windows sharing an anchor: text index, start offset, window count, anchor and occurrence count.

    Each window's anchor is the minimum of ``choices`` substring hashes. Every text must be at least one window long.
    """
    rng = np.random.default_rng(seed)
    byte_codes = rng.integers(2**64, size=256, dtype=np.uint64).view(np.int64)
    encoded = byte_codes.take(np.frombuffer(b"".join(texts), np.uint8))
    hashes = _rolling_reduce(
        encoded,
        window - choices + 1,
        lambda left, right: left * (rng.integers(2**63) | 1) + right,
    )
    anchors = _rolling_reduce(hashes, choices, np.minimum)

    lengths = np.fromiter(map(len, texts), np.int64)
    starts = np.cumsum(lengths) - lengths
    ends = starts + lengths - window + 1
    # An occurrence remains the anchor until it slides out of the window or a smaller hash enters.
    is_new_anchor = np.append(
        True, (anchors[1:] != anchors[:-1]) | (anchors == hashes[: len(anchors)])[:-1]
    )
    is_new_anchor[starts] = True
    offsets = np.flatnonzero(is_new_anchor)
    text_ids = np.searchsorted(starts, offsets, "right") - 1
    offsets, text_ids = (
        offsets[offsets < ends[text_ids]],
        text_ids[offsets < ends[text_ids]],
    )

    run_starts = np.flatnonzero(
        np.append(True, (np.diff(text_ids) != 0) | (np.diff(anchors[offsets]) != 0))
    )
    occurrences = np.diff(run_starts, append=len(offsets))
    offsets = offsets[run_starts]
    text_ids = text_ids[run_starts]
    window_counts = (
        np.minimum(np.append(offsets[1:], len(anchors)), ends[text_ids]) - offsets
    )
    return (
        text_ids,
        offsets - starts[text_ids],
        window_counts,
        anchors[offsets],
        occurrences,
    )


def _compute_anchors(batches: Batches, window: int, choices: int, seed: int) -> Batches:
    for batch in batches:
        contents = batch["content"]
        window_counts = (
            pc.binary_length(contents).to_numpy().astype(np.int64) - window + 1
        )
        slice_counts = -(-window_counts // _HASH_BATCH_SIZE)
        rows, starts = (
            np.repeat(np.arange(len(batch)), slice_counts),
            positions_within_runs(slice_counts) * _HASH_BATCH_SIZE,
        )
        sizes = np.minimum(window_counts[rows] - starts, _HASH_BATCH_SIZE) + window - 1
        split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _HASH_BATCH_SIZE)) + 1
        for row, start, size in zip(
            *(np.split(column, split_points) for column in (rows, starts, sizes))
        ):
            texts = [
                contents[idx].as_buffer().slice(offset, length)
                for idx, offset, length in zip(row, start, size)
            ]
            text_ids, offsets, *run_cols = find_anchor_runs(
                texts, window, choices, seed
            )
            yield pa.record_batch(
                [
                    batch["key"].take(row[text_ids]),
                    start[text_ids] + offsets,
                    *run_cols,
                ],
                _ANCHOR_SCHEMA,
            )


def _extract_chunks(batches: Batches, window: int, most_windows: int) -> Batches:
    """Extract anchor runs as chunks, merging adjacent runs with the same ``home`` partition key."""
    for batch in batches:
        runs, row_ids = (
            batch["runs"].flatten(),
            pc.list_parent_indices(batch["runs"]).to_numpy(),
        )
        offsets, window_counts, partition_keys = (
            runs.field(name).to_numpy() for name in ("first", "windows", "home")
        )
        is_boundary = (
            (np.diff(row_ids) != 0)
            | (np.diff(offsets) != window_counts[:-1])
            | (np.diff(partition_keys) != 0)
        )
        group_starts = np.flatnonzero(np.append(True, is_boundary))
        ends = offsets[group_starts] + np.add.reduceat(window_counts, group_starts)
        owners, starts, contents = (
            as_bytes(batch["owner"]),
            batch["start"].to_numpy(),
            as_bytes(batch["content"]),
        )
        chunks = [
            (
                owners[idx],
                starts[idx] + pos,
                contents[idx][pos : min(pos + most_windows, end) + window - 1],
                key,
            )
            for idx, begin, end, key in zip(
                row_ids[group_starts],
                offsets[group_starts],
                ends,
                partition_keys[group_starts],
            )
            for pos in range(begin, end, most_windows)
        ]
        yield _to_record_batch(chunks, _CHUNK_SCHEMA)


def window_runs(texts: list[bytes], window: int) -> tuple[list[list], list[list]]:
    """Return per-text spans of windows duplicated anywhere in ``texts``, and of each window's first occurrence."""
    lengths = np.fromiter(map(len, texts), np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    symbols = (
        np.frombuffer(b" ".join([*texts, b" "]), np.uint8).astype(np.uint16)
        + _FIRST_BYTE
    )
    symbols[starts + lengths], symbols[-1] = _PIECE_END, 0
    suffixes = build_suffix_array(symbols)

    # Identical windows are adjacent in the suffix array; all but the first have an LCP of at least one window.
    matches_previous = compute_permuted_lcp(symbols, suffixes).take(suffixes) >= window
    is_duplicate, is_first = np.zeros((2, len(symbols)), bool)
    is_duplicate[suffixes[matches_previous | np.roll(matches_previous, -1)]] = True
    is_first[np.minimum.reduceat(suffixes, np.flatnonzero(~matches_previous))] = True
    in_bounds = np.append(
        np.repeat(starts + lengths - window, lengths + 1), -1
    ) >= np.arange(len(symbols))

    def mask_to_spans(mask: np.ndarray) -> list[list]:
        begins, ends = (
            np.flatnonzero(np.diff(mask & in_bounds, prepend=False)).reshape(-1, 2).T
        )
        text_ids = np.searchsorted(starts, begins, "right") - 1
        spans = [[] for _ in texts]
        for idx, begin, end in zip(
            text_ids, begins - starts[text_ids], ends - starts[text_ids] + window - 1
        ):
            spans[idx].append((int(begin), int(end)))
        return spans

    return mask_to_spans(is_duplicate), mask_to_spans(is_first)


def _find_shard_matches(chunks: list[dict], window: int) -> pa.RecordBatch:
    # Two copies of a chunk are enough to detect duplicates, so further copies reuse the second one's result.
    texts, indices_by_content, text_ids = [], {}, []
    for chunk in chunks:
        indices = indices_by_content.setdefault(chunk["content"], [])
        if len(indices) < 2:
            indices.append(len(texts))
            texts.append(chunk["content"])
        text_ids.append(indices[-1])
    duplicate_spans, first_spans = window_runs(texts, window)
    rows = []
    for chunk, idx in zip(chunks, text_ids):
        owner, start = chunk["owner"], chunk["start"]
        rows += [
            (owner, start + begin, start + end, None)
            for begin, end in duplicate_spans[idx]
        ]
        if chunk["part"] is not None:
            rows += [
                (owner, start + begin, None, chunk["content"][begin:end])
                for begin, end in first_spans[idx]
            ]
    return _to_record_batch(rows, _MATCH_SCHEMA)


def _findings(batches: Batches, window: int, shard_bytes: int) -> Batches:
    """Pack whole (``home``, ``part``) groups into shards and yield each shard's suffix array matches."""
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    shard, size = [], 0
    for _, group in groupby(chunks, lambda chunk: (chunk["home"], chunk["part"])):
        for chunk in group:
            shard.append(chunk)
            size += len(chunk["content"])
        if size >= shard_bytes:
            yield _find_shard_matches(shard, window)
            shard, size = [], 0
    if shard:
        yield _find_shard_matches(shard, window)


def _run_shard_pass(
    segments: DataFrame, window: int, shard_bytes: int, pass_index: int, keep: Store
) -> DataFrame:
    """Partition the segments (owner, start, content) into shards and checkpoint their matches with ``keep``.

    After the first pass, the anchor is the hash of the whole window. Blocks are small enough that each part
    then forwards at most a quarter of a shard, so the number of passes is logarithmic in the largest group's size.
    """
    windows_per_block = shard_bytes // (4 * window)
    choices = 1 if pass_index else (window + 1) // 2
    keyed = segments.withColumn(
        "key", fingerprint("owner", "start", F.octet_length("content"))
    )
    with written_steps(segments.sparkSession) as checkpoint:
        compute_anchors = partial(
            _compute_anchors, window=window, choices=choices, seed=pass_index
        )
        anchors = checkpoint(
            keyed.select("key", "content").mapInArrow(
                compute_anchors, from_arrow_schema(_ANCHOR_SCHEMA)
            )
        )
        block_id = F.xxhash64("key", F.floor(F.col("first") / windows_per_block))
        anchor_stats = anchors.groupBy("anchor").agg(
            F.min(block_id).alias("home"), F.sum("occurrences").alias("total")
        )
        candidates = anchors.join(
            checkpoint(anchor_stats.where(F.col("total") > 1)), "anchor"
        )
        run = F.struct("first", "windows", "home")
        runs = candidates.groupBy("key").agg(
            F.sort_array(F.collect_set(run)).alias("runs")
        )

        extract_chunks = partial(
            _extract_chunks, window=window, most_windows=2 * windows_per_block
        )
        chunks = keyed.join(checkpoint(runs), "key").mapInArrow(
            extract_chunks, from_arrow_schema(_CHUNK_SCHEMA)
        )
        # Nondeterministic ids are safe here: any split is valid, and the ids are checkpointed before use.
        numbered = chunks.withColumn("number", F.monotonically_increasing_id())
        chunks = checkpoint(numbered.withColumn("size", F.octet_length("content")))
        skewed_keys = (
            chunks.groupBy("home")
            .agg(F.ceil(F.sum("size") / shard_bytes).alias("parts"))
            .where("parts > 1")
        )
        salt = F.pmod(F.xxhash64("number"), "parts").alias("part")
        salted = chunks.join(checkpoint(skewed_keys), "home", "left").select(
            *_CHUNK_SCHEMA.names, salt
        )
        shards = salted.repartition("home", "part").sortWithinPartitions("home", "part")
        find_matches = partial(_findings, window=window, shard_bytes=shard_bytes)
        return keep(shards.mapInArrow(find_matches, from_arrow_schema(_MATCH_SCHEMA)))


def _find_duplicate_spans(texts: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Return the possibly overlapping ``spans`` of duplicate windows for each ``owner`` whose ``content`` has any."""
    start = F.lit(0).cast("long").alias("start")
    segments = texts.where(F.octet_length("content") >= window).select(
        "owner", start, "content"
    )
    with written_steps(texts.sparkSession) as checkpoint:
        pass_results = []
        while not pass_results or not segments.isEmpty():
            pass_results.append(
                _run_shard_pass(
                    segments, window, shard_bytes, len(pass_results), checkpoint
                )
            )
            segments = pass_results[-1].where(F.col("end").isNull()).drop("end")
        spans = reduce(DataFrame.union, pass_results).where(F.col("end").isNotNull())
        return materialise(
            spans.groupBy("owner").agg(
                F.collect_set(F.array("start", "end")).alias("spans")
            )
        )


def _remove_spans(
    content: bytes, spans: list[list[int]], whole_characters: bool
) -> tuple[bytes, list[tuple]]:
    def align_to_char_boundary(offset: int, step: int) -> int:
        while (
            whole_characters
            and 0 < offset < len(content)
            and content[offset] >> 6 == 0b10
        ):
            offset += step
        return offset

    removed = []
    for start, end in sorted(spans):
        start, end = align_to_char_boundary(start, -1), align_to_char_boundary(end, 1)
        if removed and start <= removed[-1][1]:
            removed[-1] = removed[-1][0], max(removed[-1][1], end)
        else:
            removed.append((start, end))
    bounds = [0, *(bound for span in removed for bound in span), len(content)]
    return (
        b"".join(content[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        removed,
    )


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 200,
    shard_bytes: int = 2**20,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove from each ``text`` every substring of ``window`` bytes that occurs more than once in the corpus.

    Adds ``kept_bytes``, the remaining UTF-8 bytes, and ``removed``, the merged (start, end) spans removed.
    All occurrences are removed, including overlapping ones and those within one document. Windows never
    cross documents. A span may split a multibyte character; ``whole_characters`` then removes all of it.
    Task memory is bounded by about 200 times ``shard_bytes``, a setting that never affects the result.

    Null text is treated as empty, and texts shorter than the window are unchanged. Repeated rows count as
    duplicates of each other. ``doc_id`` only distributes identical texts across tasks and may be null or
    non-unique. Other columns pass through unless an output column has the same name. Empty input produces
    empty output. ``docs`` is scanned three times.
    """
    if not 1 <= window <= shard_bytes // 4:
        raise ValueError(
            f"a shard of {shard_bytes} bytes must hold four windows, which cannot be of {window}"
        )

    @F.arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def remove_spans_udf(contents: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(as_bytes(contents), spans.to_pylist())
        return pa.array(
            [
                doc_spans and _remove_spans(content, doc_spans, whole_characters)
                for content, doc_spans in pairs
            ],
            _DEDUP_RESULT_TYPE,
        )

    content = F.coalesce("text", F.lit("")).cast("binary")
    texts = pack_columns(docs, owner=fingerprint("doc_id", "text"), content=content)
    with_spans = texts.join(
        _find_duplicate_spans(texts, window, shard_bytes), "owner", "left"
    )
    # Pass null for texts without duplicates so that their content stays in the JVM.
    result = remove_spans_udf(
        F.when(F.col("spans").isNotNull(), F.col("content")), "spans"
    )
    return unpack_columns(
        with_spans.withColumn("outcome", result),
        kept_bytes=F.coalesce("outcome.kept_bytes", "content"),
        removed=F.coalesce("outcome.removed", F.array()),
    )
