"""Dashboard tests on a small dataset whose expected results can be computed by hand."""

import random
from collections import Counter

import pytest

from tests.tables import (
    create_curated_dfs,
    day,
    create_df,
    collect_sorted_rows,
    make_snapshot_row,
)
from viewmill.operators.snapshots import media_engagement
from viewmill.plans.dashboard import queries
from viewmill.plans.dashboard.publishing import stratified_sample, write_reporting_table
from viewmill.plans.dashboard.refresh import refresh
from viewmill.schemas import DIM_TABLE
from viewmill.sources.catalog import Catalog, register_curated_views
from viewmill.sources.tables import read_latest

# date, id, title, created, plays, visitors, engagement, hours
SAMPLE_MEDIA = [
    (1, 1, "Intro", "2025-01-01", 100, 80, 0.501, 1.5),
    (1, 2, "Demo", "2025-03-01", 100, 90, 0.504, 9.25),
    (1, 3, "Teaser", "2025-02-01", 0, 5, 0.9, 0.0),
    (1, 4, "Guide", None, None, None, None, None),
    (1, None, "unknown", None, None, None, None, None),
    (0, 1, "Intro", "2025-01-01", 90, 70, 0.5, 1.25),
]


@pytest.fixture
def tables(spark):
    dim_rows, fact_rows = [], []
    for date, media_id, title, created_at, *measures in SAMPLE_MEDIA:
        measures_by_name = dict(
            zip(
                ("plays", "unique_visitors", "engagement_pct", "hours_watched"),
                measures,
            )
        )
        dim_rows.append(
            make_snapshot_row(date, media_id, title=title, created_at=created_at)
        )
        fact_rows.append(
            make_snapshot_row(date, media_id, media_name=title, **measures_by_name)
        )
    dim_only_row = make_snapshot_row(2, 1, title="Not curated in full")
    return create_curated_dfs(spark, [*dim_rows, dim_only_row], fact_rows)


def test_all_panels_use_latest_complete_snapshot(spark, tables):
    register_curated_views(*tables)
    panels = refresh(spark)

    def collect_by_position(panel, column):
        return [
            value for _, value in collect_sorted_rows(panels[panel], "position", column)
        ]

    assert collect_sorted_rows(panels["key_metrics"]) == [
        (5, 200, 175, pytest.approx(0.635))
    ]
    assert collect_by_position("top_videos", "media_id") == [1, 2, 3, 4]
    assert collect_by_position("top_plays", "title") == [
        "Intro",
        "Demo",
        "Teaser",
        "Guide",
    ]
    assert collect_by_position("leaders", "media_id") == [1, 2]
    assert collect_by_position("watch_time", "hours_watched") == [1.5, 9.25]
    assert collect_by_position("library", "media_id") == [2, 3, 1, 4, None]
    for preview in ("dim_preview", "fact_preview"):
        assert collect_sorted_rows(panels[preview], "execution_date") == [(day(1),)] * 5


def test_refresh_reads_catalog_tables_and_empty_panels_keep_columns(spark, tables):
    catalog = Catalog.of_copies(*tables)
    table_names = catalog.name("dim_media"), catalog.name("fact_engagement")
    populated_panels = refresh(spark, *table_names, snapshot=day(0))
    empty_panels = refresh(spark, *table_names, snapshot=day(9))
    assert collect_sorted_rows(populated_panels["key_metrics"]) == [(1, 90, 70, 0.5)]
    assert collect_sorted_rows(empty_panels.pop("key_metrics")) == [(0, 0, 0, 0.0)]
    for name, panel_df in empty_panels.items():
        assert panel_df.isEmpty() and panel_df.columns == populated_panels[name].columns


def test_join_matches_only_rows_with_same_date(tables, tmp_path):
    assert media_engagement(*tables).count() == 5
    assert write_reporting_table(*tables, str(tmp_path)).count() == 5
    assert sorted(path.name for path in tmp_path.glob("exec*")) == [
        f"execution_date={day(n)}" for n in (0, 1)
    ]


@pytest.mark.parametrize(
    ("query", "side"),
    [(queries.preview_dim_media, 0), (queries.preview_fact_engagement, 1)],
)
def test_preview_returns_100_full_rows_from_latest_snapshot(
    spark, sample_dir, query, side
):
    preview_rows = Counter(query(spark, sample_dir).collect())
    assert preview_rows.total() == 100
    assert preview_rows <= Counter(read_latest(spark, sample_dir)[side].collect())


def test_stratified_sample_is_unbiased_deterministic_and_keeps_rare_types(spark):
    stratum_sizes = {"Video": 2000, "video": 101, None: 3}
    media_types = [
        media_type for media_type, size in stratum_sizes.items() for _ in range(size)
    ]
    rows = [
        make_snapshot_row(0, n, media_type=media_type, title=str(n))
        for n, media_type in enumerate(media_types)
    ]
    rows.append(make_snapshot_row(0, None, media_type="Video"))
    sample = collect_sorted_rows(stratified_sample(create_df(spark, DIM_TABLE, rows)))
    random.Random(0).shuffle(rows)
    assert (
        collect_sorted_rows(
            stratified_sample(create_df(spark, DIM_TABLE, rows).repartition(7))
        )
        == sample
    )

    for media_type, size in stratum_sizes.items():
        stratum_sample = [row for row in sample if row[0] == media_type]
        ids = sorted({row[2] for row in stratum_sample})
        assert len(ids) == min(size, 100) and all(
            media_types[n] == media_type for n in ids
        )
        assert stratum_sample == [
            (media_type, position, n, str(n), size, size / len(ids))
            for position, n in enumerate(ids, 1)
        ]
    assert (
        35
        <= sum(media_type == "Video" and n < 1000 for media_type, _, n, *_ in sample)
        <= 65
    )
