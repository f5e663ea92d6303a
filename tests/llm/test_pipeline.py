"""Integration tests that run each stage on the previous stage's output. Corrupted and duplicate texts are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, table, with_conflicting_columns
from viewmill.sources.scratch import materialise


def write_corpus_tables(spark, tmp_path, docs, labels) -> str:
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, "doc_id long, quality int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_processes_normal_and_edge_case_rows(spark, tmp_path):
    clean = [
        (n, f"{generate_text(n, 120)}\nAll rights reserved.", "en", f"site {n % 12}")
        for n in range(60)
    ]
    low_quality = [
        (100 + n, generate_text(n, 120).upper().replace(" ", "!! "), "en", "site 1")
        for n in range(20)
    ]
    duplicates = [
        (200 + n, generate_text(500, 120), "en", f"site {n}") for n in range(12)
    ]
    edge_cases = [
        (300, f"{generate_text(7, 120)} more", None, None),
        (301, None),
        (302, ""),
        (303, generate_text(501, 40_000)),
        clean[9],
    ]
    labels = [(n, 1) for n in (*range(40), 301, 302)] + [
        (100 + n, 0) for n in range(12)
    ]
    input_docs = with_conflicting_columns(
        documents(spark, clean + low_quality + duplicates + edge_cases),
        "score",
        "size",
        "draw",
        "shard",
        "uses",
    )
    data_dir = write_corpus_tables(spark, tmp_path, input_docs, labels)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialise(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
    filtered_ids, cleaned_ids, deduped_ids, mixed_ids, encoded_ids = (
        [row.doc_id for row in rows] for rows in stage_outputs
    )

    assert sorted(filtered_ids) == sorted(
        row[0] for row in clean + duplicates + edge_cases
    )
    assert set(filtered_ids) - set(cleaned_ids) == set(range(201, 212))
    assert [row.doc_id for row in stage_outputs[1] if "rights" in (row.text or "")] == [
        0
    ]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[1] if row.text)
    assert sorted(deduped_ids) == [*range(60), 200, 301, 302, 303]
    assert set(mixed_ids) <= set(deduped_ids) and max(Counter(mixed_ids).values()) == 3
    assert {row.size for row in stage_outputs[3]} == {"mine"}
    assert sorted(encoded_ids) == sorted(mixed_ids) and all(
        row.round_trips and row.n_tokens for row in stage_outputs[4]
    )


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_tables(spark, tmp_path, documents(spark, []), [])
        ).collect()
        == []
    )


def test_deduplicates_cross_site_near_duplicates_and_preserves_unique_text_of_short_pages(
    spark, tmp_path
):
    lines = [generate_text(n, 30) for n in range(20)]
    boilerplate = generate_text(99, 300)

    def make_near_duplicate(n: int) -> str:
        return "\n".join(
            f"{line} added" if i == n else line for i, line in enumerate(lines)
        )

    rows = [(n, make_near_duplicate(n), "en", f"site {n}") for n in range(14)]
    rows += [
        (n, f"{generate_text(n, 60)}\n{boilerplate}", "en", f"site {n}")
        for n in range(100, 112)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "copy_of", "origin", "share"
    )
    cleaned = materialise(corpus_pipeline.strip_boilerplate(spark, docs, str(tmp_path)))
    text_by_id = dict(
        corpus_pipeline.keep_one_per_group(spark, cleaned, str(tmp_path))[
            "doc_id", "text"
        ].collect()
    )
    assert cleaned.columns == docs.columns
    assert text_by_id == {
        0: make_near_duplicate(0),
        100: rows[14][1],
        **{n: generate_text(n, 60) for n in range(101, 112)},
    }
