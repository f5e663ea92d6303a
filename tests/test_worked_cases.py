"""Boundary tests for the history and trend reports, with hand-calculated expected values."""

from itertools import accumulate

import pytest

from tests.tables import day, collect_sorted_rows, make_snapshot_row, write_tables
from viewmill.registry import discover_queries


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name: str, dims=(), facts=()) -> list[tuple]:
        data_dir = write_tables(
            tmp_path, dim_media=list(dims), fact_engagement=list(facts)
        )
        return collect_sorted_rows(discover_queries()[query_name](spark, data_dir))

    return run_report


def make_readings_from_gains(media_id: int, gains: list[int]) -> list[dict]:
    """Build daily rows of cumulative plays, starting at zero on day 0 with the first gain on day 1."""
    return [
        make_snapshot_row(date, media_id, plays=plays)
        for date, plays in enumerate(accumulate([0, *gains]))
    ]


def test_change_feed_distinguishes_added_from_returned_and_skips_missing_dates(report):
    dims = [
        make_snapshot_row(0, 1, title="a"),
        make_snapshot_row(1, 1, title="a"),
        make_snapshot_row(3, 1, title="A", archived=False),
    ]
    dims += [
        make_snapshot_row(0, 2),
        make_snapshot_row(3, 2),
        make_snapshot_row(1, 3),
        make_snapshot_row(3, 3),
        make_snapshot_row(1, None),
    ]
    assert report("catalog_change_feed", dims) == [
        (day(1), 2, day(0), "removed", None),
        (day(1), 3, day(0), "added", None),
        (day(3), 1, day(1), "changed", "title,archived"),
        (day(3), 2, day(1), "returned", None),
    ]


def test_reverted_value_starts_new_version_but_date_gap_does_not(report):
    dims = [
        make_snapshot_row(date, 1, title=title)
        for date, title in ((0, "a"), (2, "a"), (3, "a "), (4, "a"))
    ]
    assert [
        (row[1], row[2], *row[-3:]) for row in report("media_history_versions", dims)
    ] == [
        (1, "a", day(0), day(3), 2),
        (2, "a ", day(3), day(4), 1),
        (3, "a", day(4), None, 1),
    ]


def test_processing_interval_spans_gaps_and_null_statuses_and_can_be_open_ended(report):
    statuses = {
        0: "queued",
        1: None,
        3: "processing",
        5: "Queued",
        6: "processing",
        9: "processing",
    }
    assert report(
        "processing_spells",
        [
            make_snapshot_row(date, 1, status=status)
            for date, status in statuses.items()
        ],
    ) == [
        (1, day(0), day(3), 2, day(5), "Queued", 5),
        (1, day(6), day(9), 2, None, None, 3),
    ]


def test_spike_requires_seven_prior_gains_and_minimum_score_of_ten(report):
    facts = (
        make_readings_from_gains(1, [5] * 7 + [15])
        + make_readings_from_gains(2, [5] * 7 + [14])
        + make_readings_from_gains(3, [5] * 6 + [500])
    )
    facts += make_readings_from_gains(4, [2, 2, 2, 2, 8, 8, 8, 8, 35])
    assert report("play_spikes", facts=facts) == [
        (1, day(8), 15, 5.0, 0.0, 10.0),
        (4, day(9), 35, 5.0, 3.0, 10.0),
    ]


def test_concentration_rounds_top_percent_cutoffs_up_and_accepts_exactly_eighty_percent(
    report,
):
    facts = [
        make_snapshot_row(0, media_id, plays=plays)
        for media_id, plays in enumerate([50, 30, 20, *[0] * 8, -5])
    ]
    # With eleven valid readings, the Gini numerator is 6 * 20 + 8 * 30 + 10 * 50.
    assert report(
        "play_concentration", facts=[*facts, make_snapshot_row(1, 1, plays=0)]
    ) == [(day(0), 11, 100, 0.5, 0.8, 2, pytest.approx(860 / 1100))]


def test_project_trend_rolling_windows_end_at_seven_and_fourteen_days(report):
    facts = [
        make_snapshot_row(date, 1, plays=plays)
        for date, plays in ((0, 0), (1, 4), (2, 5), (8, 15), (15, 15))
    ]
    assert report(
        "project_daily_trend", [make_snapshot_row(0, 1, project_id=7)], facts
    ) == [
        (7, day(1), 4, 4, 0, None),
        (7, day(2), 1, 5, 0, None),
        (7, day(8), 10, 11, 4, 1.75),
        (7, day(15), 0, 0, 11, -1.0),
    ]


def test_dormancy_starts_thirty_days_after_last_gain(report):
    plays_by_media = {
        1: {0: 1, 10: 2, 40: 2},
        2: {0: 1, 11: 2, 40: 2},
        3: {11: 2, 40: 2},
        4: {3: 9, 40: 4},
        5: {3: 9, 40: 9},
    }
    facts = [
        make_snapshot_row(date, media_id, plays=plays)
        for media_id, plays_by_date in plays_by_media.items()
        for date, plays in plays_by_date.items()
    ]
    dims = [
        make_snapshot_row(
            40, media_id, title="t", archived=True if media_id == 5 else None
        )
        for media_id in plays_by_media
    ]
    assert report("dormant_media", dims, facts) == [
        (1, "t", None, 2, day(10), 30),
        (4, "t", None, 4, None, 37),
    ]


def test_title_edit_impact_compares_seven_days_before_and_after_excluding_edit_date(
    report,
):
    dims = [make_snapshot_row(0, 1, title="old"), make_snapshot_row(9, 1, title="new")]
    facts = make_readings_from_gains(1, [900, *[2] * 7, 900, *[5] * 7, 900])
    assert report("title_edit_impact", dims, facts) == [
        (1, day(9), "old", "new", 7, 2.0, 7, 5.0, 2.5)
    ]


def test_total_plays_bridge_breaks_down_changes_by_cause(report):
    plays_by_media = {
        1: [10, 15, 12],
        2: [100, None, 130],
        3: [7],
        4: [None, 20, 20],
        None: [1, 3, None],
    }
    facts = [
        make_snapshot_row(date, media_id, plays=plays)
        for media_id, play_counts in plays_by_media.items()
        for date, plays in zip((0, 1, 3), play_counts)
    ]
    facts += [make_snapshot_row(1, 1, plays=14), make_snapshot_row(4, 1)]
    dims = [
        make_snapshot_row(1, 2),
        make_snapshot_row(2, 3),
        make_snapshot_row(1, None),
        make_snapshot_row(4, 4),
    ]
    assert report("total_plays_bridge", dims, facts) == [
        (day(1), day(0), 118, 5, 0, 20, 0, -100, -7, 16, 52),
        (day(3), day(1), 52, 0, -3, 0, 130, 0, 0, -17, 162),
        (day(4), day(3), 162, 0, 0, 0, 0, -20, -142, 0, 0),
    ]
