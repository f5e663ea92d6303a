"""Tests for dual-tree search, compared with brute-force scoring of every item-document pair."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns
from viewmill.llm import dual_tree, lexical_search
from viewmill.llm.dual_tree import TopKDocuments, VectorTree, search
from viewmill.llm.lexical_search import BM25Params, rank_documents
from viewmill.llm.queries import benchmark_matches
from viewmill.registry import get_reference_sql

ITEMS_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[bytes]:
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def brute_force_bm25(
    docs: list[tuple], items: list[tuple], k: int = 10, k1: int = 8, b: int = 90
) -> Counter:
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(term_freqs)
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def score(query_terms: set, tf: Counter) -> int:
        norm = 100 - b + b * tf.total() * n_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * norm))
            for term in query_terms & set(tf)
        )

    rows = Counter()
    for item_id, text in items:
        ranked = sorted(
            (-score(set(terms(text)), tf), doc_id)
            for doc_id, tf in term_freqs
            if doc_id is not None
        )
        rows.update(
            (item_id, i + 1, doc_id, -neg_score)
            for i, (neg_score, doc_id) in enumerate(ranked[:k])
            if neg_score
        )
    return rows


def collect_rankings(
    spark, docs: list[tuple], items: list[tuple], **options
) -> Counter:
    conflicts = ("item", "terms", "counted", "score", "rank", "draw", "offset")
    dfs = (
        with_conflicting_columns(df, *conflicts)
        for df in (documents(spark, docs), table(spark, ITEMS_SCHEMA, items))
    )
    return Counter(map(tuple, rank_documents(*dfs, **options).collect()))


def build_tree(matrix: np.ndarray) -> VectorTree:
    return VectorTree(*np.nonzero(matrix), matrix[np.nonzero(matrix)])


@pytest.mark.parametrize("seed", range(20))
def test_search_returns_top_k_inner_products_and_breaks_ties_by_id(seed, monkeypatch):
    monkeypatch.setattr(dual_tree, "_BUNDLE_TERMS", 30)
    rng = np.random.default_rng(seed)
    items, docs = (
        rng.integers(1, 3, (n, 12)) * (rng.random((n, 12)) < 0.3)
        for n in rng.integers(8, 70, 2)
    )
    ids = rng.permutation(len(docs)) - 20
    top_k = TopKDocuments(len(items), 4)
    for block in np.array_split(np.arange(len(docs)), 2):
        search(build_tree(items), build_tree(docs[block]), ids[block], top_k)
    for products, scores, top_ids in zip(items @ docs.T, top_k.scores, top_k.ids):
        expected = [pair for pair in sorted(zip(-products, ids))[:4] if pair[0]]
        assert list(zip(-scores[scores > 0], top_ids[scores > 0])) == expected


def test_bounds_prune_most_pairs_even_when_all_share_a_term():
    rng = np.random.default_rng(0)

    def make_topic_vectors(count: int) -> np.ndarray:
        topic_mask = (np.arange(count) * 32 // count)[:, None] == np.arange(128) // 4
        return np.column_stack(
            [np.ones(count, int), topic_mask * rng.integers(10, 100, (count, 128))]
        )

    item_tree = build_tree(make_topic_vectors(128))
    top_k = TopKDocuments(128, 3)
    n_scored = [
        search(
            item_tree,
            build_tree(make_topic_vectors(2048)),
            np.arange(2048) + 2048 * block,
            top_k,
        )
        for block in range(2)
    ]
    assert n_scored[1] < 128 * 2048 / 50


@pytest.mark.parametrize(
    ("block_bytes", "k", "k1", "b"), [(2**22, 10, 8, 90), (1500, 3, 12, 100)]
)
def test_random_text_rankings_match_brute_force_across_block_sizes(
    spark, monkeypatch, block_bytes, k, k1, b
):
    monkeypatch.setattr(lexical_search, "_TREE_COUNTS", 300)
    rng = random.Random(k)

    def make_text(word_limit: int) -> str:
        return " ".join(
            f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(word_limit))
        )

    docs = [
        *((n, make_text(60)) for n in range(300)),
        *((n, "w1 w2 w7") for n in range(-150, 0)),
    ]
    items = [(n, make_text(12)) for n in range(40)]
    actual = collect_rankings(
        spark, docs, items, k=k, scoring=BM25Params(k1, b), block_bytes=block_bytes
    )
    assert actual == brute_force_bm25(docs, items, k, k1, b)


def test_handles_edge_case_rows_long_texts_and_empty_tables(spark):
    long_text = f"{generate_text(1, 200_000)} needle"
    termless_docs = [(1, None), (2, ""), (3, "?!")]
    docs = [
        *termless_docs,
        *[(4, "Élan_VITAL 4×4")] * 2,
        (None, "vital"),
        (5, "élan\xa0x\0y"),
        (6, long_text),
    ]
    items = [
        (1, None),
        (2, "..."),
        *[(3, "Élan vital, VITAL")] * 2,
        (None, "NEEDLE y"),
        (3, "4×4 élan"),
        (7, long_text),
    ]
    actual = collect_rankings(spark, docs, items, block_bytes=2**20)
    assert actual == brute_force_bm25(docs, items) and {row[0] for row in actual} == {
        3,
        None,
        7,
    }
    assert not collect_rankings(spark, [], items[:5]) and not collect_rankings(
        spark, docs[:5], []
    )


def test_sample_benchmark_rankings_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(get_reference_sql(benchmark_matches)).fetchall()
    assert expected and sorted(
        map(tuple, benchmark_matches(spark, sample_dir).collect())
    ) == sorted(expected)
