import random
import string
from itertools import combinations

import pytest

from tests.llm.corpus import (
    documents,
    compute_expected_components,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from viewmill.llm import jaccard_join
from viewmill.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_groups,
    choose_size_boundary,
)
from viewmill.llm.queries import near_duplicate_groups, read_corpus_table

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_groups(texts: dict[int, str | None], width: int = 5) -> set[tuple]:
    def build_shingles(text: str | None) -> set[tuple]:
        tokens = words((text or "").translate(ASCII_LOWERCASE_MAP))
        return {
            tuple(tokens[n : n + width])
            for n in range(max(len(tokens) - width + 1, bool(tokens)))
        }

    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= 75 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return {
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in compute_expected_components(
            shingle_sets, edges
        ).items()
    }


def generate_near_threshold_texts() -> dict[int, str]:
    """Generate texts by repeatedly mutating word sets, so many pairs fall near the Jaccard threshold."""
    rng, texts = random.Random(3), []
    for size in (3, 4, 6, 9, 14, 22, 40):
        vocabulary = [f"w{n}" for n in range(2 * size + 4)]
        variants = [rng.sample(vocabulary, size)]
        for _ in range(45):
            retained_words = [
                word for word in rng.choice(variants) if rng.random() > 0.13
            ]
            variants.append(
                retained_words + rng.sample(vocabulary, rng.randint(0, 1 + size // 3))
            )
        texts += [" ".join(variant) for variant in variants]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("boundary", [None, 0, 12, 1000])
def test_groups_match_brute_force_for_any_size_boundary(spark, boundary):
    texts = generate_near_threshold_texts()
    actual = find_jaccard_groups(
        documents(spark, texts.items()), width=1, boundary=boundary
    ).collect()
    assert set(map(tuple, actual)) == brute_force_groups(texts, width=1)


def test_groups_short_texts_whose_only_match_is_longer(spark):
    """The prefilter checks 3 shingles from sets of both 7 and 9, so the extra shingles can displace shared ones."""
    texts = {}
    for pair_id in range(240):
        tokens = [f"p{pair_id}w{n}" for n in range(13)]
        texts |= {2 * pair_id: " ".join(tokens[:11]), 2 * pair_id + 1: " ".join(tokens)}
    docs = documents(spark, texts.items())
    assert set(map(tuple, find_jaccard_groups(docs).collect())) == brute_force_groups(
        texts
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == list(
        range(0, 480, 2)
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    texts = dict(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert set(
        map(tuple, near_duplicate_groups(spark, sample_dir).collect())
    ) == brute_force_groups(texts)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    ten_words = "a b c d e f g h i j"
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two Words"),
            (5, "two\twords "),
            (6, "É"),
            (7, "é"),
        ],
        *[
            (8, long_text),
            (9, f"{long_text} more"),
            (10, f"{long_text[:2000]} {generate_text(2, 60_000)}"),
        ],
        # A Jaccard similarity of 6/8 exactly meets the 75% threshold; 6/9 is below it.
        *[(11, ten_words), (12, f"{ten_words} k l"), (13, f"x y z {ten_words}")],
        *[
            (14, "repeated row"),
            (14, "repeated row"),
            (None, ten_words),
            (None, "no id at all"),
        ],
        *[
            (15, generate_text(3, 90)),
            (15, generate_text(4, 40)),
            (16, f"{generate_text(4, 40)} more"),
        ],
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "shingles", "component_id", "row_key"
    )
    actual = [
        (row.doc_id, row.component_id) for row in find_jaccard_groups(docs).collect()
    ]
    expected = [1, 2, 3, 4, 4, 6, 7, 8, 8, 10, 11, 11, 13, 14, 14, 11, None, 15, 15, 15]
    assert sorted(actual, key=str) == sorted(
        zip((doc_id for doc_id, _ in rows), expected), key=str
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(
        (row.doc_id or 0, row.row_key) for row in deduplicated_df.collect()
    ) == [
        (doc_id, "mine") for doc_id in (0, 1, 2, 3, 4, 6, 7, 8, 10, 11, 13, 14, 15, 15)
    ]


def test_candidate_pairs_are_bounded_for_near_duplicate_cluster_and_shared_passage(
    spark, monkeypatch
):
    rng = random.Random(0)
    base_words = words(generate_text(1, 200))
    shared_passage = generate_text(2, 150)

    def generate_near_duplicate() -> str:
        edit_positions = rng.sample(range(len(base_words)), 3)
        return " ".join(
            f"edit{rng.random()}" if position in edit_positions else word
            for position, word in enumerate(base_words)
        )

    texts = [
        " ".join(base_words),
        *(generate_near_duplicate() for _ in range(600)),
        *(f"{shared_passage} {generate_text(n, 35)}" for n in range(9, 609)),
    ]
    candidate_counts = []
    original_links = jaccard_join._links

    def links_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.distinct().count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    groups = (
        find_jaccard_groups(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in groups] == [0] * 601 + list(range(601, 1201))
    assert sum(candidate_counts) < 10 * len(texts)


def test_templated_texts_are_compared_in_blocks_without_per_pair_replication(
    spark, monkeypatch
):
    rng = random.Random(0)
    template = words(generate_text(1, 200))

    def fill_template() -> str:
        edit_positions = rng.sample(range(len(template)), 5)
        return " ".join(
            f"edit{rng.random()}" if position in edit_positions else word
            for position, word in enumerate(template)
        )

    def tiles_spy(*args, original_tiles=jaccard_join._tiles):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    texts = {n: fill_template() for n in range(800)}
    tile_row_counts = []
    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    monkeypatch.setattr(jaccard_join, "_BLOCK_SETS", 200)
    monkeypatch.setattr(jaccard_join, "_COUNTED_AT_ONCE", 64)
    actual = set(
        map(tuple, find_jaccard_groups(documents(spark, texts.items())).collect())
    )
    assert (
        actual == brute_force_groups(texts)
        and 1 < len({component_id for *_, component_id in actual}) < 800
    )
    assert tile_row_counts[0] < 25 * len(texts)


def test_empty_input_returns_no_groups(spark):
    assert find_jaccard_groups(documents(spark, [])).collect() == []


def test_size_boundary_selects_subsets_for_incidental_overlap_but_not_duplicates(spark):
    incidental_matches = [
        (n, 12, 12, [1, 100 + n, 200 + n, 300 + n]) for n in range(30)
    ]
    duplicates = [(100 + n, 80, 80, list(range(500, 520))) for n in range(30)]
    prefixes_df = table(
        spark,
        "node long, size long, shared long, prefix array<long>",
        incidental_matches + duplicates,
    )
    assert choose_size_boundary(prefixes_df) == 13
