"""Tests comparing induced sorting with a naive sort, and substring deduplication with brute-force window counting."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from viewmill.llm import suffix_dedup
from viewmill.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from viewmill.llm.queries import read_corpus_table, repeat_free_digests
from viewmill.llm.suffix_dedup import find_anchor_runs, remove_duplicate_substrings


def brute_force_dedup(texts: list[str | None], window: int) -> list[tuple[bytes, list]]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        raw[pos : pos + window]
        for raw in encoded_texts
        for pos in range(len(raw) - window + 1)
    )
    results = []
    for raw in encoded_texts:
        duplicate_mask = np.zeros(len(raw), bool)
        for pos in range(len(raw) - window + 1):
            if window_counts[raw[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(raw)), duplicate_mask.tolist().__getitem__
            )
            if is_duplicate
        ]
        results.append(
            (
                np.frombuffer(raw, np.uint8)[~duplicate_mask].tobytes(),
                [(run[0], run[-1] + 1) for run in runs],
            )
        )
    return results


def assert_matches_brute_force(docs, window: int, **options) -> None:
    rows = remove_duplicate_substrings(docs, window, **options).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        map(tuple, docs["doc_id", "text"].collect())
    )
    actual = [(bytes(row.kept_bytes), list(map(tuple, row.removed))) for row in rows]
    assert actual == brute_force_dedup([row.text for row in rows], window)


def assert_valid_suffix_array(raw: bytes) -> None:
    raw += b"\0"
    text = np.frombuffer(raw, np.uint8).astype(np.uint16)
    expected_order = sorted(range(len(raw)), key=lambda pos: raw[pos:])
    assert build_suffix_array(text).tolist() == expected_order
    expected_lcp = [
        len(os.path.commonprefix([raw[a:], raw[b:]]))
        for a, b in zip(expected_order, expected_order[1:])
    ]
    assert compute_permuted_lcp(text, np.array(expected_order))[
        expected_order
    ].tolist() == [0, *expected_lcp]


@given(st.text("abc", max_size=60), st.integers(1, 4))
@settings(deadline=None)
def test_suffix_array_and_lcp_for_short_texts(text, repeats):
    assert_valid_suffix_array(text.encode() * repeats)


def test_suffix_array_and_lcp_with_deep_recursion_or_sequential_induction():
    fibonacci = [b"a", b"ab"]
    while len(fibonacci[-1]) < 1500:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    random_bytes = bytes(random.Random(0).choices(range(1, 256), k=9000))
    for raw in (
        fibonacci[-1],
        b"a" * 1200,
        bytes(range(255, 0, -1)) * 3,
        random_bytes,
        generate_text(1, 2500).encode(),
    ):
        assert_valid_suffix_array(raw)


@given(
    st.lists(st.text("ab", min_size=9, max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
)
@settings(deadline=None)
def test_runs_cover_each_window_once_and_duplicate_windows_share_a_repeated_anchor(
    texts, n_candidates
):
    anchors_by_window, anchor_counts = {}, Counter()
    for text_idx, start, n_windows, anchor, count in zip(
        *find_anchor_runs([text.encode() for text in texts], 9, n_candidates, 0)
    ):
        anchor_counts[anchor] += count
        for pos in range(start, start + n_windows):
            anchors_by_window.setdefault(texts[text_idx][pos : pos + 9], []).append(
                anchor
            )
    window_counts = Counter(
        text[pos : pos + 9] for text in texts for pos in range(len(text) - 8)
    )
    assert {
        window: len(anchors) for window, anchors in anchors_by_window.items()
    } == window_counts
    assert all(
        len(set(anchors)) == 1 and anchor_counts[anchors[0]] >= len(anchors)
        for anchors in anchors_by_window.values()
    )


@pytest.mark.parametrize(("window", "shard_bytes"), [(12, 2**20), (12, 400), (1, 400)])
def test_random_text_dedup_matches_brute_force_across_shard_sizes(
    spark, window, shard_bytes
):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("abé", [5, 5, 1], k=rng.randrange(120))) for _ in range(60)
    ]
    assert_matches_brute_force(
        documents(spark, enumerate([*texts, "z"])), window, shard_bytes=shard_bytes
    )


def test_splits_skewed_group_into_bounded_shards_and_finds_cross_shard_duplicates(
    spark, monkeypatch
):
    def checked_window_runs(texts, window, original=suffix_dedup.window_runs):
        assert sum(map(len, texts)) < 4 * 8000
        return original(texts, window)

    # Each edit appears in two near-duplicates, which rarely land in the same shard.
    template = generate_text(0, 150)
    near_duplicates = [
        f"{template[: 3 * (n // 2)]}<{n // 2}>{template[3 * (n // 2) :]}{n}"
        for n in range(400)
    ]
    monkeypatch.setattr(suffix_dedup, "window_runs", checked_window_runs)
    rows = [
        *enumerate(near_duplicates),
        *[(None, generate_text(1, 50))] * 300,
        *((n, generate_text(n, 60)) for n in range(500, 520)),
    ]
    assert_matches_brute_force(documents(spark, rows), 50, shard_bytes=8000)


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    passage = generate_text(1, 60)[:200]
    long_text = generate_text(2, 30_000)
    rows = [
        (1, None),
        (2, ""),
        *[(3, passage[:199])] * 2,
        *[(4, generate_text(3, 80))] * 2,
        (None, f"<{passage}>"),
        (None, passage),
        (5, passage[:100]),
        (5, passage[100:]),
        (6, "\0" * 200),
        (7, "x" * 201),
        (8, f"{long_text}|{long_text[65_400:65_700]}"),
        (9, "ab" * 70_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "owner", "content", "spans", "removed"
    )
    assert_matches_brute_force(docs, 200)
    empty_result = remove_duplicate_substrings(docs.limit(0))
    assert (
        empty_result.columns == [*docs.columns, "kept_bytes"] and empty_result.isEmpty()
    )


def test_whole_characters_extends_spans_to_character_boundaries(spark):
    docs = documents(spark, [(1, "aä-shared-é1"), (2, "bĤ-shared-è2")])
    assert {
        bytes(row.kept_bytes)
        for row in remove_duplicate_substrings(docs, 8, whole_characters=True).collect()
    } == {b"a1", b"b2"}
    with pytest.raises(ValueError, match="four windows"):
        remove_duplicate_substrings(docs, 200, shard_bytes=700)


def test_sample_corpus_dedup_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *read_corpus_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    sizes = [len((text or "").encode()) for text in texts]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (kept_bytes, spans) in zip(
            ids, sizes, brute_force_dedup(texts, 200)
        )
    ]
    assert sorted(
        map(tuple, repeat_free_digests(spark, sample_dir).collect())
    ) == sorted(expected)
