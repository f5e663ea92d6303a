from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from viewmill.llm.line_dedup import remove_boilerplate
from viewmill.llm.queries import boilerplate_free_texts
from viewmill.registry import get_reference_sql


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    connection = connect_duckdb(sample_dir)
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    actual = boilerplate_free_texts(spark, sample_dir).collect()
    assert any(row.n_removed_lines for row in actual)
    assert_same_rows(
        actual, connection.sql(get_reference_sql(boilerplate_free_texts)).fetchall()
    )


def test_counts_near_threshold_are_exact_with_coarse_sketch(spark):
    site_counts = [3, *range(90, 111), 900]
    rows = [
        (
            n,
            "\n".join(f"on {n_sites}" for n_sites in site_counts if n < n_sites),
            None,
            f"site {n}",
        )
        for n in range(900)
    ]
    [first_doc] = (
        remove_boilerplate(documents(spark, rows), min_sites=100, sketch_bits=4)
        .filter("doc_id = 0")
        .collect()
    )
    assert first_doc.text.split("\n") == [
        f"on {n_sites}" for n_sites in site_counts if n_sites < 100
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_text(n, 6) for n in range(20_000))
    rows = [
        (1, "menu\n\nown\n \nmenu", None, "a"),
        (2, " menu\t\r\n\nlocal", None, "b"),
        *[(3, "local\nmenu", None, "b")] * 2,
        (None, "menu", None, None),
        (4, "local", None, None),
        (5, None, None, "c"),
        (6, "", None, "c"),
        (7, f"{long_text}\nmenu", None, "c"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "line", "removed", "n_removed_lines"
    )
    expected_rest = [
        (2, "\nlocal", 1),
        *[(3, "local", 1)] * 2,
        (4, "local", 0),
        (5, None, 0),
        (6, "", 0),
        (7, long_text, 1),
    ]
    for keep_first, expected_first in (
        (False, (1, "\nown\n ", 2)),
        (True, (1, rows[0][1], 0)),
    ):
        result = remove_boilerplate(docs, min_sites=2, keep_first=keep_first).orderBy(
            "doc_id"
        )
        assert result.columns == docs.columns
        actual = [
            (row.doc_id, row.text, row.n_removed_lines) for row in result.collect()
        ]
        assert actual == [(None, "", 1), expected_first, *expected_rest]
    assert remove_boilerplate(documents(spark, [])).collect() == []
