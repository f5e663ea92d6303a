"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tests.tables import day, envelope, create_df
from viewmill.plans.curate import job
from viewmill.plans.dashboard import queries as dashboard
from viewmill.plans.dashboard import steps
from viewmill.plans.history import queries as history
from viewmill.plans.ingest.envelopes import serialise_envelopes
from viewmill.plans.performance import queries as performance
from viewmill.plans.quality import queries as quality
from viewmill.plans.trends import queries as trends
from viewmill.sources.lake import Lake
from viewmill.sources.raw_zone import raw_write
from viewmill.sources.tables import read_curated
from viewmill.sources.warehouse import write_snapshots


def _steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


def test_top_videos_pushes_down_date_prunes_columns_and_avoids_global_sort(
    spark, awkward_dir, plan_of
):
    plan = plan_of(dashboard.top_videos(spark, awkward_dir))
    assert plan.count(f"EqualTo(execution_date,{day(44)})") == 2
    assert "description" not in plan and "page_loads" not in plan
    assert _steps(plan, "TakeOrderedAndProject") == 1 and _steps(plan, "Exchange") == 2


def test_dashboard_refresh_does_not_recompute_join_or_ranking_for_charts(
    spark, awkward_dir, plan_of
):
    plan = plan_of(dashboard.dashboard_refresh(spark, awkward_dir))
    assert "Join" not in plan and _steps(plan, "TakeOrderedAndProject") == 1


def test_curate_deduplicates_once_for_both_tables(spark, lake, plan_of, monkeypatch):
    plans = []

    def explain_and_write(dim_df, fact_df, *destination):
        plans.extend(map(plan_of, (dim_df, fact_df)))
        return write_snapshots(dim_df, fact_df, *destination)

    monkeypatch.setattr(job, "write_snapshots", explain_and_write)
    raw_write(
        serialise_envelopes(
            create_df(
                spark, "raw_envelopes", [envelope(1, 0, 1, 5), envelope(2, 0, 1, 6)]
            )
        ),
        lake.raw,
    )
    job.curate(spark, lake)
    assert [_steps(plan, "Exchange") for plan in plans] == [0, 0]


def test_lake_read_scans_only_latest_date_partition(
    spark, awkward_dir, tmp_path, plan_of
):
    write_snapshots(*read_curated(spark, awkward_dir), Lake(str(tmp_path)).warehouse)
    played_df = steps.played_only(spark, str(tmp_path))
    assert {file.split("/")[-2] for file in played_df.inputFiles()} == {
        f"execution_date={day(44)}"
    }
    assert "GreaterThan(plays,0)" in plan_of(played_df)


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(quality.run_ledger_errors(spark, awkward_dir)),
    )
    assert re.search(
        r"row_number\(\), 20, Partial",
        plan_of(trends.trending_videos(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (dashboard.key_metrics, 1),
        (history.processing_spells, 1),
        (quality.counter_regressions, 2),
        (trends.daily_media_activity, 2),
        (trends.play_spikes, 2),
        (trends.smoothed_play_trend, 2),
        (trends.dormant_media, 3),
        (trends.title_edit_impact, 3),
        (trends.upload_cohort_retention, 4),
        (performance.top_videos_per_project, 4),
        (performance.library_cube, 4),
    ],
)
def test_reports_stay_in_jvm_and_reuse_partitioning(
    spark, awkward_dir, plan_of, query, shuffles
):
    plan = plan_of(query(spark, awkward_dir))
    assert _steps(plan, "Exchange") == shuffles
    assert not re.search(
        "Python|Pandas|CartesianProduct|BroadcastNestedLoopJoin|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "query", [performance.play_concentration, trends.rank_movers, trends.launch_curve]
)
def test_ranks_and_quantiles_sort_rows_only_within_magnitude_buckets(
    spark, awkward_dir, plan_of, query
):
    windows = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe",
        plan_of(query(spark, awkward_dir)),
    )
    assert windows and all(
        "_band" in window or "_place" in window for window in windows
    )
