"""Per-media time series analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.numbers import array_median, non_negative_delta
from viewmill.operators.evaluation import with_pushdown_barrier
from viewmill.operators.readings import (
    DAY,
    get_daily_gains,
    media_date_window,
    get_readings,
    with_day,
    with_gains,
)
from viewmill.operators.snapshots import drop_null_media_ids
from viewmill.schemas import DATE_COLUMN


def activity(fact: DataFrame) -> DataFrame:
    """Compute each media's increase in plays, page loads and hours watched between consecutive readings."""

    def lag_measure(measure: str) -> Column:
        return F.lag(measure).over(media_date_window())

    return (
        with_gains(get_readings(fact))
        .select(
            "media_id",
            DATE_COLUMN,
            "days_covered",
            F.col("gain").alias("new_plays"),
            non_negative_delta(lag_measure("page_loads"), F.col("page_loads")).alias(
                "new_loads"
            ),
            non_negative_delta(
                lag_measure("hours_watched"), F.col("hours_watched")
            ).alias("new_hours"),
            (F.col("plays") < lag_measure("plays")).alias("plays_fell"),
        )
        .filter(F.col("days_covered").isNotNull())
    )


def forward_fill_gaps(fact: DataFrame) -> DataFrame:
    """Return one row per day from each media's first reading to its last, forward-filling missing days."""
    days_until_next = F.coalesce(
        F.datediff(F.lead(DAY).over(media_date_window()), DAY), F.lit(1)
    )
    return (
        get_readings(fact)
        .withColumn("days_valid", days_until_next)
        .withColumn(
            "age_days", F.explode(F.sequence(F.lit(0), F.col("days_valid") - 1))
        )
        .select(
            "media_id",
            F.date_add(DAY, "age_days").cast("string").alias(DATE_COLUMN),
            "plays",
            "page_loads",
            "hours_watched",
            F.col(DATE_COLUMN).alias("observed_date"),
            "age_days",
        )
    )


def detect_spikes(
    fact: DataFrame,
    lookback_days: int = 14,
    min_observations: int = 7,
    threshold: float = 10,
) -> DataFrame:
    """Detect daily gains that far exceed the media's rolling median.

    The score is the distance from that median divided by the median absolute deviation (MAD),
    with the MAD floored at 1. Both medians are robust to earlier spikes, so those need not be excluded.
    """
    gain = F.col("gain")
    history = F.col("history")
    baseline = F.col("baseline")
    lookback_window = media_date_window(F.unix_date(DAY)).rangeBetween(
        -lookback_days, -1
    )
    # The gain minus the window minimum bounds the score, so filtering on it avoids most median computations.
    candidates_df = (
        get_daily_gains(fact)
        .withColumn("history", F.collect_list(gain).over(lookback_window))
        .filter(
            (F.size(history) >= min_observations)
            & (gain - F.array_min(history) >= threshold)
        )
    )
    above_baseline_df = with_pushdown_barrier(
        candidates_df, "baseline", array_median(history)
    ).filter(gain - baseline >= threshold)
    deviations = F.transform(history, lambda past_gain: F.abs(past_gain - baseline))
    return (
        with_pushdown_barrier(above_baseline_df, "spread", array_median(deviations))
        .select(
            "media_id",
            DATE_COLUMN,
            gain.alias("new_plays"),
            "baseline",
            "spread",
            ((gain - baseline) / F.greatest("spread", F.lit(1))).alias("score"),
        )
        .filter(F.col("score") >= threshold)
    )


def smooth_daily_gains(
    fact: DataFrame, fast_alpha: float = 0.5, slow_alpha: float = 0.1
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) of each media's daily gains, and their ratio."""
    sorted_series = F.sort_array(F.collect_list(F.struct(DAY, "gain")))
    per_media_df = (
        get_daily_gains(fact)
        .groupBy("media_id")
        .agg(
            F.count("*").alias("days"),
            F.max(DAY).cast("string").alias("last_date"),
            sorted_series["gain"].alias("gains"),
        )
    )

    def compute_ema(alpha: float) -> Column:
        first_gain = F.get("gains", 0).cast("double")
        remaining_gains = F.slice("gains", 2, F.size("gains"))
        return F.aggregate(
            remaining_gains,
            first_gain,
            lambda acc, gain: alpha * gain + (1 - alpha) * acc,
        )

    ema_df = per_media_df.withColumns(
        {"fast": compute_ema(fast_alpha), "slow": compute_ema(slow_alpha)}
    ).drop("gains")
    return ema_df.withColumn("momentum", F.try_divide("fast", "slow"))


def measure_title_change_impact(
    dim: DataFrame, fact: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compare a media's mean daily gain in the ``window_days`` before and after each title change."""
    media_window = media_date_window(DATE_COLUMN)
    edits_df = (
        with_day(drop_null_media_ids(dim))
        .select(
            "media_id",
            F.col(DAY).alias("edit_day"),
            F.lag("title").over(media_window).alias("old_title"),
            F.col("title").alias("new_title"),
            F.row_number().over(media_window).alias("row_no"),
        )
        .filter(
            (F.col("row_no") > 1) & ~F.col("new_title").eqNullSafe(F.col("old_title"))
        )
    )
    gains_df = get_daily_gains(fact).select(
        F.col("media_id").alias("gainer"), DAY, "gain"
    )
    day_offset = F.datediff(DAY, "edit_day")
    gain_before = F.when(day_offset < 0, F.col("gain"))
    gain_after = F.when(day_offset > 0, F.col("gain"))
    return (
        edits_df.join(
            gains_df,
            (F.col("media_id") == F.col("gainer")) & (F.abs(day_offset) <= window_days),
            "left",
        )
        .groupBy(
            "media_id",
            F.col("edit_day").cast("string").alias("edit_date"),
            "old_title",
            "new_title",
        )
        .agg(
            F.count(gain_before).alias("days_before"),
            F.avg(gain_before).alias("avg_before"),
            F.count(gain_after).alias("days_after"),
            F.avg(gain_after).alias("avg_after"),
        )
        .withColumn("lift", F.try_divide("avg_after", "avg_before"))
    )
