"""Tests comparing sketch estimates and fitted day factors with exact results."""

from collections import defaultdict

import numpy as np
import pytest

from tests.comparing import connect_duckdb
from tests.tables import day, create_df, collect_sorted_rows, make_snapshot_row
from viewmill.plans.performance.queries import approx_metric_quantiles
from viewmill.plans.trends.day_factors import fit_day_factors
from viewmill.plans.trends.queries import approx_active_media, calendar_effects
from viewmill.schemas import FACT_TABLE

READINGS_SQL = """
    SELECT media_id, execution_date::DATE AS day, max(plays) AS plays,
           max(plays) - lag(max(plays)) OVER w AS rise, day - lag(day) OVER w AS days_covered
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY media_id, day
    WINDOW w AS (PARTITION BY media_id ORDER BY day)
"""
EXACT_ACTIVITY_SQL = f"""
    WITH latest AS (
        SELECT max(execution_date)::DATE AS last_day FROM dim_media SEMI JOIN fact_engagement USING (execution_date)
    )
    SELECT name, if(grouping(project_id) = 1, 'all', 'project'), project_id, count(*), count(DISTINCT r.media_id)
    FROM ({READINGS_SQL}) r JOIN dim_media d ON d.media_id = r.media_id AND d.execution_date::DATE = r.day,
         latest, (VALUES ('Last 7 days', 7), ('Last 30 days', 30), ('All time', 99999)) ranges(name, days)
    WHERE rise > 0 AND day > last_day - days GROUP BY name, ROLLUP (project_id)
"""


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_tolerance(spark, data_dir):
    estimates_by_key = defaultdict(dict)
    for date, measure, percentile, count, estimate in approx_metric_quantiles(
        spark, data_dir
    ).collect():
        estimates_by_key[date, measure][percentile] = count, estimate
    for measure in ("plays", "hours_watched", "engagement_pct"):
        values_sql = f"SELECT execution_date, list({measure}) FROM fact_engagement WHERE {measure} IS NOT NULL GROUP BY 1"
        for date, values in connect_duckdb(data_dir).sql(values_sql).fetchall():
            values = np.array(values)
            estimates = estimates_by_key.pop((date, measure))
            assert estimates[50] <= estimates[90] <= estimates[99]
            for percentile, (count, estimate) in estimates.items():
                assert count == len(values) and estimate in values
                assert (values < estimate).sum() <= (
                    percentile / 100 + 0.002
                ) * count + 1
                assert (values <= estimate).sum() >= (
                    percentile / 100 - 0.002
                ) * count - 1
    assert not estimates_by_key


def test_active_media_are_estimated_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:4]: row[4]
        for row in connect_duckdb(data_dir).sql(EXACT_ACTIVITY_SQL).fetchall()
    }
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(approx_active_media(spark, data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_day_factors_match_iterative_proportional_fitting(spark, data_dir):
    query = f"SELECT media_id, day::VARCHAR AS day, greatest(rise, 0) AS gain FROM ({READINGS_SQL}) WHERE days_covered = 1"
    gains = (
        connect_duckdb(data_dir)
        .sql(query)
        .df()
        .pivot(index="media_id", columns="day", values="gain")
        .astype(float)
    )
    observed_mask = gains.notna().to_numpy()
    factors = np.ones(gains.shape[1])
    for _ in range(2000):
        levels = gains.sum(axis=1).to_numpy() / (observed_mask @ factors)
        factors = gains.sum(axis=0).to_numpy() / (levels @ observed_mask)

    fitted_rows = collect_sorted_rows(calendar_effects(spark, data_dir))
    assert [row[:3] for row in fitted_rows] == list(
        zip(gains.columns, gains.count(), gains.sum())
    )
    assert [row[3] for row in fitted_rows] == pytest.approx(
        factors / factors.mean(), rel=1e-5
    )


def _create_fact_df(spark, gains: dict[int, dict[int, int]]):
    rows = []
    for media_id, gains_by_date in gains.items():
        cumulative_plays = np.cumsum([0, *gains_by_date.values()]).tolist()
        rows += [
            make_snapshot_row(min(gains_by_date) - 1 + n, media_id, plays=plays)
            for n, plays in enumerate(cumulative_plays)
        ]
    return create_df(spark, FACT_TABLE, rows)


@pytest.mark.parametrize("runs", [64, 7])
def test_day_factors_converge_with_sparse_overlap_and_skewed_media(spark, runs):
    true_factors = np.array([1, 4, 2, 8, 1, 3, 9, 2, 5, 1])
    gains = {
        n: {
            n + 1: int(true_factors[n]) * 1000 ** (n % 3),
            n + 2: int(true_factors[n + 1]) * 1000 ** (n % 3),
        }
        for n in range(9)
    }
    fitted_factors = [
        factor
        for *_, factor in collect_sorted_rows(
            fit_day_factors(_create_fact_df(spark, gains), runs)
        )
    ]
    assert fitted_factors == pytest.approx(true_factors / true_factors.mean(), rel=1e-5)


def test_day_factors_converge_when_dates_far_outnumber_runs(spark):
    true_factors = 1 + np.arange(150) * 7 % 5
    gains = {
        n: {
            date + 1: int(true_factors[date]) * (1 + n % 4)
            for date in range(3 * n, 150)
        }
        for n in range(40)
    }
    fitted_factors = [
        factor
        for *_, factor in collect_sorted_rows(
            fit_day_factors(_create_fact_df(spark, gains))
        )
    ]
    assert fitted_factors == pytest.approx(true_factors / true_factors.mean(), rel=1e-5)


def test_day_without_gains_has_zero_factor(spark):
    factors_df = fit_day_factors(
        _create_fact_df(spark, {1: {1: 2, 2: 0, 3: 4}, 2: {1: 0, 2: 0}})
    )
    assert collect_sorted_rows(factors_df) == [
        (day(1), 2, 2, pytest.approx(1)),
        (day(2), 2, 0, 0),
        (day(3), 1, 4, pytest.approx(2)),
    ]


def test_underdetermined_factors_are_normalised_and_non_negative(spark):
    disconnected_gains = {1: {1: 2, 2: 6}, 2: {5: 100, 6: 100}}
    degenerate_gains = {3: {8: 0, 9: 5}, 4: {8: 3}}
    factors = [
        factor
        for *_, factor in collect_sorted_rows(
            fit_day_factors(
                _create_fact_df(spark, disconnected_gains | degenerate_gains)
            )
        )
    ]
    assert np.mean(factors) == pytest.approx(1) and min(factors) >= 0
    assert (factors[1] / factors[0], factors[3] / factors[2]) == pytest.approx((3, 1))
