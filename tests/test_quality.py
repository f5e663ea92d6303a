"""Test the data quality checks and their quarantine output using rows with known defects."""

import pytest

from tests.tables import (
    NOON,
    create_curated_dfs,
    day,
    envelope,
    create_df,
    collect_sorted_rows,
    make_snapshot_row,
)
from viewmill.plans.quality.curated import quarantine_facts
from viewmill.plans.quality.headlines import (
    audit_backfills,
    compute_stats_coverage,
    classify_engagement_scales,
)
from viewmill.plans.quality.raw_files import (
    profile_fields,
    quarantine_files,
    split_files,
)
from viewmill.schemas import FACT_TABLE, MEASURES
from viewmill.sources.tables import read_table


def test_valid_and_quarantined_files_reconcile_with_input(spark, awkward_dir, tmp_path):
    files_df = read_table(spark, awkward_dir, "raw_files")
    quarantine_files(files_df, str(tmp_path), NOON)
    quarantined_df = spark.read.parquet(str(tmp_path))
    valid_df, _ = split_files(files_df)
    assert sorted(
        collect_sorted_rows(valid_df)
        + collect_sorted_rows(quarantined_df, "path", "content")
    ) == collect_sorted_rows(files_df)
    expected_reasons = {
        "stray",
        "empty",
        "not_json",
        "not_object",
        "bad_id",
        "id_mismatch",
        "bad_stats",
    }
    assert {
        reason for (reason,) in collect_sorted_rows(quarantined_df, "reason")
    } == expected_reasons


def test_field_profile_counts_each_document_once_per_field(spark):
    contents = [
        '{"stats.visitors": 1, "stats": {"visitors": 2.5}}',
        '{"stats": [{"visitors": 1}], "Name": null}',
        "[]",
    ]
    files = [
        {"path": f"execution_date=D/{n}/data.json", "content": content}
        for n, content in enumerate(contents)
    ]
    assert collect_sorted_rows(
        profile_fields(create_df(spark, "raw_files", files)).drop("execution_date")
    ) == [
        ("Name", "null", 1, 0.5, False),
        ("stats", "array", 1, 0.5, True),
        ("stats", "object", 1, 0.5, True),
        ("stats.visitors", "number", 1, 0.5, True),
    ]


def test_invalid_facts_are_quarantined_with_all_violated_rules(spark, tmp_path):
    valid_measures = dict.fromkeys(MEASURES, 1)
    rows = [
        make_snapshot_row(0, 1, **valid_measures),
        make_snapshot_row(
            0, 2, **valid_measures | {"plays": 2, "engagement_pct": 55.0}
        ),
        make_snapshot_row(0, 3, page_loads=-1),
        *[make_snapshot_row(0, None)] * 2,
    ]
    assert collect_sorted_rows(
        quarantine_facts(create_df(spark, FACT_TABLE, rows), str(tmp_path)),
        "media_id",
        "broken_rules",
    ) == [
        (2, ["plays_over_loads", "ratio_over_one"]),
        (3, ["partial_stats", "negative"]),
        *[(None, ["null_id", "no_stats"])] * 2,
    ]


def test_stats_coverage_reports_failed_lookup_as_missing_plays(spark):
    dim_rows = [
        make_snapshot_row(date, media_id) for date in (0, 1) for media_id in (1, 2, 3)
    ]
    fact_rows = [
        make_snapshot_row(0, 1, plays=5),
        make_snapshot_row(0, 2, plays=70),
        make_snapshot_row(1, 1, plays=6),
        make_snapshot_row(1, 2),
    ]
    assert collect_sorted_rows(
        compute_stats_coverage(*create_curated_dfs(spark, dim_rows, fact_rows))
    ) == [
        (day(0), 3, 2, 0, 1, 75, 0),
        (day(1), 3, 1, 1, 1, 6, 70),
    ]


def test_engagement_scale_is_inferred_from_hours_watched(spark):
    dim_rows = [
        make_snapshot_row(0, n, duration_seconds=3600.0 if n < 3 else None)
        for n in range(4)
    ]
    fact_rows = [
        make_snapshot_row(
            0, n, plays=10, hours_watched=5.0, engagement_pct=reported_engagement
        )
        for n, reported_engagement in enumerate([0.5, 50.0, 0.9, 0.1])
    ]
    audit_df = classify_engagement_scales(
        *create_curated_dfs(spark, dim_rows, fact_rows)
    )
    assert collect_sorted_rows(audit_df) == [
        (day(0), 1, 1, 1, 1, pytest.approx(12.875), pytest.approx(0.5))
    ]


def test_backfill_is_compared_with_next_snapshot_not_same_day(spark):
    late_ingestion = {"ingestion_timestamp": f"{day(30)}T02:00:00"}
    backfills = [
        envelope(1, 5, 1, 90) | late_ingestion,
        envelope(2, 5, 2, 4) | late_ingestion,
        envelope(3, 5, 3, 1) | late_ingestion,
    ]
    fact_rows = [
        make_snapshot_row(date, 1, plays=plays)
        for date, plays in [(5, 10), (7, 20), (8, 30)]
    ]
    fact_rows.append(make_snapshot_row(6, 2, plays=4))
    audit_df = audit_backfills(
        create_df(spark, "raw_envelopes", [*backfills, envelope(4, 6, 1, 99)]),
        create_df(spark, FACT_TABLE, fact_rows),
    )
    assert collect_sorted_rows(audit_df) == [(day(5), 3, 25, 2, 1, 70)]
