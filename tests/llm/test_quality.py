"""Tests for the divergence rules and the trained quality classifier. Corrupted texts are synthetic."""

import math
import tracemalloc
from collections import Counter
from string import punctuation

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from viewmill.llm import attention
from viewmill.llm.attention import GatedAttention, compute_bag_gradients
from viewmill.llm.divergence_rules import (
    apply_quality_rules,
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_corpus_quality,
)
from viewmill.llm.quality_classifier import fit_quality_model, score_quality
from viewmill.llm.queries import quality_scores, quality_verdicts, read_corpus_table

LABELS_SCHEMA = "doc_id long, quality int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a b c a b c",
    "x x x x",
    "é🎬 #<b>\n\n \nrow\nrow\nrow\r\n \n",
    "a\u00a0b\x1cc\vd",
]


def counted(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            n + offset
            for n, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_text_statistics_match_brute_force(spark):
    passage = generate_text(1, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 49),
        generate_text(2, 50),
        generate_text(2, 50),
        f"{passage} {generate_text(3, 50)} {passage}",
        generate_text(4, 300_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "kept", "N_Words"
    )
    result = (
        apply_quality_rules(docs, fit_language_profiles(docs))
        .orderBy("doc_id")
        .collect()
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert [tuple(row[name] for name in columns) for row in result] == [
        counted(text) for text in texts
    ]
    assert [row.kept for row in result] == [False] * 8 + [True] * 4 and result[0][
        "row"
    ] == "mine"


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 5], [1, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_rejects_corrupted_texts_and_tolerates_wrong_language_tag(spark):
    def generate_foreign_text(seed: int) -> str:
        return " ".join(word[::-1] + "o" for word in generate_text(seed, 200).split())

    clean_rows = [(n, generate_text(n, 200), "en") for n in range(40)] + [
        (40 + n, generate_foreign_text(n), "xx") for n in range(40)
    ]
    profiles = fit_language_profiles(documents(spark, clean_rows))
    assert sorted(profile.lang for profile in profiles) == ["en", "xx"]
    text = generate_text(99, 200)
    no_common_words = " ".join(
        word for word in generate_text(98, 900).split() if len(word) > 4
    )
    samples = [
        text,
        generate_foreign_text(99),
        text.upper(),
        text.replace(" ", "$$$ "),
        " ".join(map(str, range(200))),
        no_common_words,
    ]
    result = apply_quality_rules(
        documents(spark, [(n, sample, "fr") for n, sample in enumerate(samples)]),
        profiles,
    ).orderBy("doc_id")
    assert [row.kept and row.reference for row in result.collect()] == [
        "en",
        "xx",
        False,
        False,
        False,
        False,
    ]


def test_falls_back_to_base_rule_without_language_profiles(spark):
    empty_docs = documents(spark, [])
    assert (
        fit_language_profiles(empty_docs) == []
        and apply_quality_rules(empty_docs, []).collect() == []
    )
    docs = documents(spark, [(1, generate_text(1, 60)), (2, "short")])
    assert [row.kept for row in apply_quality_rules(docs, []).collect()] == [
        True,
        False,
    ]


def test_rules_agree_with_sample_quality_labels(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    result_pdf = quality_verdicts(spark, sample_dir).join(labels, "doc_id").toPandas()
    assert (
        result_pdf[(result_pdf.quality == 1) & ~result_pdf.base_failed].kept.mean()
        > 0.99
    )
    assert result_pdf[result_pdf.quality == 0].kept.mean() < 0.02


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir):
    scored_pdf = (
        quality_scores(spark, sample_dir)
        .join(read_corpus_table(spark, sample_dir, "labels"), "doc_id")
        .toPandas()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (
        len(held_out_pdf) > 50
        and (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.97
    )


def test_attention_identifies_single_corrupted_passage(spark):
    def make_text(n: int) -> str:
        passages = [generate_text(10 * n + i, 64) for i in range(8)]
        passages[n % 8] = passages[n % 8].upper() if n % 2 else passages[n % 8]
        return " ".join(passages)

    docs = documents(spark, [(n, make_text(n)) for n in range(160)])
    model = fit_quality_model(
        docs, table(spark, LABELS_SCHEMA, [(n, 1 - n % 2) for n in range(120)])
    )
    for row in score_quality(docs.where("doc_id >= 120"), model).collect():
        assert row.predicted == 1 - row.doc_id % 2 and sum(
            row.attention
        ) == pytest.approx(1, abs=1e-5)
        assert row.predicted or np.argmax(row.attention) == row.doc_id % 8


def test_gradients_match_finite_differences():
    features = np.random.default_rng(0).normal(size=(9, 4))
    counts = np.array([1, 3, 5])
    labels = np.array([1.0, 0, 1])
    model = GatedAttention(
        {
            name: 5 * values
            for name, values in GatedAttention.untrained(4, 0).weights.items()
        }
    )

    def compute_loss() -> float:
        scores, _ = model.predict(features, counts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(features, counts, labels).items():
        base_loss = compute_loss()
        model.weights[name].flat[0] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[0], abs=1e-5
        )


def test_scoring_handles_edge_case_texts_and_labels(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        generate_text(2, 80),
        generate_text(2, 80),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "no id")]),
        "SCORE",
        "quality",
        "draw",
    )
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(0, 0), (1, None), (None, 1), (3, 0), (3, 1), (8, 1), (8, 1), (77, 1)],
    )
    scores = {
        row.doc_id: row.score
        for row in score_quality(docs, fit_quality_model(docs, labels)).collect()
    }
    assert len(scores) == 11 and all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[0] == scores[1] == scores[2] and scores[8] == scores[9] > 0.7 > scores[3]
    )


def test_accepts_all_documents_when_labels_are_empty(spark):
    docs = documents(spark, [(1, "text"), (2, None)])
    assert fit_quality_model(docs, table(spark, LABELS_SCHEMA, [])) is None
    assert [row.predicted for row in score_quality(docs, None).collect()] == [1, 1]
    assert score_quality(documents(spark, []), None).collect() == []


def test_language_below_main_share_uses_its_own_profile(spark):
    # Add two synthetic languages alongside the dominant one: uppercased text, and text with letters mapped to digits.
    digit_map = str.maketrans("etaoinshrdlu", "012345678901")
    transforms = {
        "en": str,
        "caps": str.upper,
        "digits": lambda text: text.translate(digit_map),
    }
    langs = ["en", "caps", "en", "digits"] * 8
    rows = [
        (n, transforms[lang](generate_text(n, 150)), lang)
        for n, lang in enumerate(langs)
    ] + [(40, None, "caps"), (41, "", "xx")]
    docs = with_conflicting_columns(documents(spark, rows), "tag", "own", "measures")
    one_shared, all_shared = (
        evaluate_corpus_quality(docs, main_share=share).orderBy("doc_id").collect()
        for share in (0.4, 0.002)
    )
    assert one_shared == all_shared
    assert [(row.kept, row.reference) for row in one_shared] == [
        (True, lang) for lang in langs
    ] + [(False, None)] * 2
    assert evaluate_corpus_quality(documents(spark, [])).collect() == []


def test_rejects_low_quality_texts_with_null_or_rare_language_tags(spark):
    clean_rows = [(n, generate_text(n, 100), "en") for n in range(40)]
    langs = ["en"] * 2 + [None] * 8 + ["few texts"] * 4
    numeric_rows = [
        (100 + n, " ".join(map(str, range(n, n + 300))), lang)
        for n, lang in enumerate(langs)
    ]
    numeric_rows += [
        (200 + n, " ".join(map(str, range(n, n + 60))), "few words") for n in range(9)
    ]
    result = evaluate_corpus_quality(documents(spark, clean_rows + numeric_rows))
    assert sorted(row.doc_id for row in result.where("kept").collect()) == list(
        range(40)
    )


def test_quality_decisions_match_reference_implementation(spark):
    def count_char_classes(text: str) -> list[int]:
        predicates = (str.islower, str.isupper, str.isdigit, str.isspace, ".".__eq__)
        return [*(sum(map(predicate, text)) for predicate in predicates), *[0] * 5]

    def count_word_bins(text: str) -> list[int]:
        word_counts = Counter(word.lower().strip(punctuation) for word in words(text))
        return [
            *(word_counts[word] for word in common_words),
            sum(n for word, n in word_counts.items() if word not in common_words),
        ]

    def is_within_distance(
        counts: list[int], reference: list[int], threshold: float
    ) -> bool:
        pairs = [
            (a / sum(counts), b / sum(reference)) for a, b in zip(counts, reference)
        ]
        divergence = sum(
            p * math.log2(2 * p / sum(pair)) / 2 for pair in pairs for p in pair if p
        )
        return divergence <= threshold**2 + 3 * (len(counts) - 1) / (
            8 * math.log(2) * sum(counts)
        )

    def make_noisy_text(n: int) -> str:
        corrupt = (str.upper, lambda word: f"{word}s", lambda word: f"{word}7")[n % 3]
        return " ".join(
            corrupt(word) if i % 45 < n - 150 else word
            for i, word in enumerate(generate_text(n, 400).split())
        )

    texts = [make_noisy_text(n) for n in range(196)]
    corpus_counts = Counter(
        word.lower().strip(punctuation) for text in texts for word in words(text)
    )
    common_words = [
        "",
        *sorted(corpus_counts, key=lambda word: (-corpus_counts[word], word))[:24],
    ]
    char_profile = count_char_classes("".join(texts))
    word_profile = count_word_bins(" ".join(texts))
    expected = [
        is_within_distance(count_char_classes(text), char_profile, 0.2)
        and is_within_distance(count_word_bins(text), word_profile, 0.33)
        for text in texts
    ]
    result = evaluate_corpus_quality(
        documents(spark, [(n, text, "en") for n, text in enumerate(texts)])
    ).orderBy("doc_id")
    assert [row.kept for row in result.collect()] == expected and 10 < expected.count(
        False
    ) < 40


def test_unmatched_labels_do_not_count_toward_sample_limit(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(n, 80) if n % 2 else generate_text(n, 80).upper())
            for n in range(200)
        ],
    )
    model = fit_quality_model(
        docs, spark.range(500_000).selectExpr("id AS doc_id", "id % 2 AS quality"), 100
    )
    assert all(
        row.predicted == row.doc_id % 2 for row in score_quality(docs, model).collect()
    )


def test_forward_pass_matches_reference_implementation():
    features = np.random.default_rng(0).normal(size=(9, 4))
    counts = np.array([1, 3, 5])
    w = {
        name: 5 * values
        for name, values in GatedAttention.untrained(4, 0).weights.items()
    }
    for bag, score in zip(
        np.split(features, [1, 4]), GatedAttention(w).predict(features, counts)[0]
    ):
        encoded = [np.tanh(row @ w["encoder"] + w["encoder_bias"]) for row in bag]
        exp_logits = [
            math.exp(
                np.tanh(h @ w["content"])
                / (1 + np.exp(-h @ w["gate"]))
                @ w["attention"]
            )
            for h in encoded
        ]
        pooled = sum(exp_logit * h for exp_logit, h in zip(exp_logits, encoded)) / sum(
            exp_logits
        )
        assert score == pytest.approx(
            1 / (1 + math.exp(-pooled @ w["output"] - w["output_bias"][0]))
        )


def test_trains_on_large_bags_in_chunks_with_bounded_memory(monkeypatch):
    counts = np.array([3, *[6000] * 20])
    labels = np.arange(21.0) % 2
    features = np.random.default_rng(0).random((counts.sum(), 50), np.float32)
    model = GatedAttention.untrained(50, 0)
    chunked_gradients = compute_bag_gradients(
        model, features, counts, labels, np.arange(21)
    )
    for name, gradient in model.gradients(features, counts, labels).items():
        assert chunked_gradients[name] == pytest.approx(gradient, abs=1e-9)
    monkeypatch.setattr(attention, "_STEPS", 2)
    tracemalloc.start()
    attention.train(features, counts, labels, np.zeros(50), 0)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 40 * 2**20
