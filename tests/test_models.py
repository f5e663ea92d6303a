"""Validate the models against brute-force results and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import connect_duckdb
from tests.tables import (
    create_curated_dfs,
    create_df,
    collect_sorted_rows,
    make_snapshot_row,
)
from viewmill.plans.models import queries
from viewmill.plans.models.engagement import predict_engagement
from viewmill.plans.models.next_week import dormancy_risks, play_forecasts
from viewmill.plans.models.similarity import cluster_media
from viewmill.schemas import FACT_TABLE
from viewmill.sources.tables import read_latest, read_table

LATEST_MEDIA_SQL = """
    SELECT media_id, max(plays) AS plays, max(duration_seconds) AS seconds, max(engagement_pct) AS engagement,
           max(play_rate) AS rate
    FROM dim_media JOIN fact_engagement USING (execution_date, media_id)
    WHERE execution_date = (SELECT max(execution_date) FROM dim_media SEMI JOIN fact_engagement USING (execution_date))
    GROUP BY media_id HAVING max(plays) > 0 AND engagement BETWEEN 0 AND 1 ORDER BY media_id
"""
LAST_TWO_WEEKS_SQL = """
    WITH readings AS (
        SELECT media_id, (SELECT max(execution_date)::DATE FROM fact_engagement) - execution_date::DATE AS age,
               greatest(max(plays) - lag(max(plays)) OVER (PARTITION BY media_id ORDER BY execution_date), 0) AS gain
        FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY media_id, execution_date
    )
    SELECT media_id, coalesce(sum(gain) FILTER (age BETWEEN 7 AND 13), 0), sum(gain) FILTER (age < 7)
    FROM readings GROUP BY media_id HAVING min(age) < 7 AND max(age) >= 7 ORDER BY media_id
"""


def _table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(df.columns[:2], ignore_index=True)


def _load_standardized_features(data_dir) -> tuple[np.ndarray, np.ndarray]:
    media = (
        connect_duckdb(data_dir)
        .sql(LATEST_MEDIA_SQL)
        .filter("seconds > 0 AND rate BETWEEN 0 AND 1")
        .df()
    )
    features = np.c_[
        np.log(media.plays), np.log(media.seconds), media.engagement, media.rate
    ]
    return media.media_id.to_numpy(), (features - features.mean(axis=0)) / features.std(
        axis=0
    )


def _rmse(errors) -> float:
    return float(np.sqrt(np.mean(errors**2)))


def test_peers_match_brute_force_five_nearest_neighbours(spark, large_dir):
    ids, features = _load_standardized_features(large_dir)
    distances = np.sqrt(((features[:, None] - features) ** 2).sum(axis=2))
    np.fill_diagonal(distances, np.inf)
    peers = _table(queries.performance_peers(spark, large_dir))
    assert peers.media_id.tolist() == np.repeat(ids, 5).tolist()
    assert peers.position.tolist() == [1, 2, 3, 4, 5] * len(ids)
    assert np.allclose(peers.distance, np.sort(distances)[:, :5].ravel())
    assert np.allclose(
        peers.distance,
        distances[ids.searchsorted(peers.media_id), ids.searchsorted(peers.peer_id)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_clustering_converges_to_compact_segments(spark, request, folder):
    ids, features = _load_standardized_features(request.getfixturevalue(folder))
    result = _table(
        queries.performance_segments(spark, request.getfixturevalue(folder))
    )
    assert result.media_id.tolist() == ids.tolist() and set(result.segment) == set(
        range(6)
    )
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.sqrt(((features[:, None] - centroids) ** 2).sum(axis=2))
    assert np.allclose(result.distance, distances[np.arange(len(ids)), result.segment])
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (result.distance**2).sum() <= 0.48 * (features**2).sum()


def test_identical_media_form_one_segment(spark):
    dim_rows = [make_snapshot_row(0, n, duration_seconds=0.1) for n in range(9)]
    fact_rows = [
        make_snapshot_row(0, n, plays=3, engagement_pct=0.1, play_rate=0.7)
        for n in range(9)
    ]
    assert (
        collect_sorted_rows(
            cluster_media(*create_curated_dfs(spark, dim_rows, fact_rows)),
            "segment",
            "distance",
        )
        == [(0, 0.0)] * 9
    )


def test_engagement_model_beats_mean_baseline_on_held_out_media(spark, large_dir):
    result = _table(queries.engagement_model(spark, large_dir))
    media = connect_duckdb(large_dir).sql(LATEST_MEDIA_SQL).df()
    assert result.media_id.tolist() == media.media_id.tolist() and np.allclose(
        result.engagement_pct, media.engagement
    )
    assert (
        result.held_out.equals(result.media_id % 5 == 0)
        and result.predicted.between(0, 1).all()
    )
    assert np.allclose(result.residual, result.engagement_pct - result.predicted)
    held_out = result[result.held_out]
    train_mean = result[~result.held_out].engagement_pct.mean()
    assert _rmse(held_out.residual) <= 0.6 * _rmse(held_out.engagement_pct - train_mean)


def test_held_out_labels_do_not_leak_into_engagement_model(spark, sample_dir):
    dim_df, fact_df = read_latest(spark, sample_dir)
    engagement = F.col("engagement_pct")
    masked_engagement = F.when(
        (F.col("media_id") % 5 == 0) & engagement.between(0, 1), 0.0
    ).otherwise(engagement)
    baseline = _table(predict_engagement(dim_df, fact_df))
    perturbed = _table(
        predict_engagement(
            dim_df, fact_df.withColumn("engagement_pct", masked_engagement)
        )
    )
    assert np.allclose(baseline.predicted, perturbed.predicted, atol=1e-9)


def test_forecast_beats_last_week_baseline(spark, large_dir):
    result = _table(queries.play_forecast(spark, large_dir))
    expected = connect_duckdb(large_dir).sql(LAST_TWO_WEEKS_SQL).fetchall()
    assert list(zip(result.media_id, result.last_week, result.actual)) == expected
    assert (result.forecast >= 0).all()
    log_actual = np.log1p(result.actual)
    assert _rmse(np.log1p(result.forecast) - log_actual) <= 0.95 * _rmse(
        np.log1p(result.last_week) - log_actual
    )


def test_dormancy_risks_have_high_auc_and_are_calibrated(spark, large_dir):
    result = _table(queries.dormancy_risk(spark, large_dir))
    expected = [
        (media_id, actual == 0)
        for media_id, _, actual in connect_duckdb(large_dir)
        .sql(LAST_TWO_WEEKS_SQL)
        .fetchall()
    ]
    assert (
        list(zip(result.media_id, result.went_dormant)) == expected
        and result.risk.between(0, 1).all()
    )
    pairwise_diffs = (
        result[result.went_dormant].risk.to_numpy()[:, None]
        - result[~result.went_dormant].risk.to_numpy()
    )
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.9
    assert abs(result.risk.mean() - result.went_dormant.mean()) <= 0.05


@pytest.mark.parametrize(
    ("model", "estimate"), [(play_forecasts, "forecast"), (dormancy_risks, "risk")]
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, sample_dir, model, estimate
):
    fact_df = read_table(spark, sample_dir, FACT_TABLE)
    is_after_cutoff = F.col("execution_date").cast("date") > F.date_sub(
        F.lit(fact_df.agg(F.max("execution_date")).first()[0]), 7
    )
    filtered_df = fact_df.where(~is_after_cutoff | (F.col("media_id") % 3 > 0))
    perturbed_df = filtered_df.withColumn(
        "plays", F.col("plays") * F.when(is_after_cutoff, 9).otherwise(1)
    )
    merged = _table(model(fact_df)).merge(_table(model(perturbed_df)), on="media_id")
    assert len(merged) > 100 and np.allclose(
        merged[f"{estimate}_x"], merged[f"{estimate}_y"], rtol=1e-6
    )


def test_forecast_and_dormancy_models_fit_small_training_set(spark):
    """Half of the media double their plays every week; the rest get no plays after the first week."""

    def cumulative_plays(media_id: int, date: int) -> int:
        return (
            sum(10 * 2 ** (n // 7) for n in range(date))
            if media_id % 2
            else min(date, 7)
        )

    fact_df = create_df(
        spark,
        FACT_TABLE,
        [
            make_snapshot_row(date, n, plays=cumulative_plays(n, date))
            for n in range(6)
            for date in range(29)
        ],
    )
    for row in play_forecasts(fact_df).where("media_id % 2 = 1").collect():
        assert row.forecast > 1.5 * row.last_week
    risks = dict(collect_sorted_rows(dormancy_risks(fact_df), "media_id", "risk"))
    assert 0.001 < risks[1] < 0.3 and 0.7 < risks[0] < 0.999


def test_insufficient_history_falls_back_to_recent_daily_average(spark):
    fact_df = create_df(
        spark,
        FACT_TABLE,
        [
            make_snapshot_row(date, n, plays=2 * n * date)
            for n in (0, 1)
            for date in range(11)
        ],
    )
    assert collect_sorted_rows(play_forecasts(fact_df)) == [
        (0, 0, 0, 0.0),
        (1, 6, 14, pytest.approx(14)),
    ]
    assert collect_sorted_rows(dormancy_risks(fact_df)) == [
        (0, True, 1.0),
        (1, False, pytest.approx(np.exp(-14))),
    ]
