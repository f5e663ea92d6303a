"""Predict next-week plays and dormancy from each media item's history.

The last observed week is held out as the test set. The models train on the preceding week, with
features computed as of one week earlier, so no data after the cutoff leaks into training.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.numbers import total
from viewmill.operators.readings import DAY, get_readings, with_gains
from viewmill.operators.snapshots import latest_date
from viewmill.sources.scratch import materialise

DAYS_PER_WEEK = 7
# L2 regularisation for both models: a minimum plus a term that grows as the training set shrinks.
_MIN_REG_PARAM = 1e-3
_REG_SCALE = 1.0

# Feature lookback windows, as inclusive (min, max) days before the cutoff.
_LOOKBACK_WINDOWS = {
    "recent": (0, 2),
    "week": (0, 6),
    "week_before": (7, 13),
    "weeks_before": (14, 27),
}


def _build_histories(fact: DataFrame) -> DataFrame:
    """Aggregate each media item's history and ``outcome`` at the test cutoff and, for training, a week earlier."""
    days_back = F.col("days_back")
    gain = F.col("gain")
    cutoff = F.date_sub(
        F.lit(latest_date(fact)).cast("date"),
        F.when(F.col("to_learn"), 2 * DAYS_PER_WEEK).otherwise(DAYS_PER_WEEK),
    )
    readings = (
        with_gains(get_readings(fact))
        .withColumn("to_learn", F.explode(F.lit([True, False])))
        .withColumn("days_back", F.datediff(cutoff, DAY))
        .filter(days_back >= -DAYS_PER_WEEK)
    )
    is_history = days_back >= 0
    lookback_aggs = []
    for name, (min_days, max_days) in _LOOKBACK_WINDOWS.items():
        in_window = days_back.between(min_days, max_days)
        lookback_aggs += [
            total(F.when(in_window, gain)).alias(f"{name}_plays"),
            total(F.when(in_window, F.col("days_covered"))).alias(f"{name}_days"),
            total(F.when(in_window, F.log1p(gain))).alias(f"{name}_logs"),
        ]
    histories = readings.groupBy("media_id", "to_learn").agg(
        F.sum(F.when(~is_history, gain)).alias("outcome"),
        F.min(F.when(is_history, days_back)).alias("unseen_days"),
        F.max(F.when(is_history, days_back)).alias("known_days"),
        F.min(F.when(is_history & (gain > 0), days_back)).alias("idle_days"),
        F.max_by("plays", F.when(is_history, F.col(DAY))).alias("plays"),
        *lookback_aggs,
    )
    return materialise(histories.dropna(subset=["outcome", "unseen_days"]))


def _log_weekly_plays(*window_names: str) -> Column:
    """Return log1p of weekly plays over the covered days of the given windows, or null if none are covered."""
    plays, days = (
        sum(F.col(f"{name}_{suffix}") for name in window_names)
        for suffix in ("plays", "days")
    )
    return F.log1p(F.try_divide(DAYS_PER_WEEK * plays, days))


def _build_feature_sets(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, each with a ``features`` vector."""
    log_lifetime_plays = F.log1p(F.greatest("plays", F.lit(0)))
    baseline_log_rate = F.coalesce(
        _log_weekly_plays("week", "week_before", "weeks_before"), log_lifetime_plays
    )
    features = {
        "month": baseline_log_rate,
        "lifetime": log_lifetime_plays,
        **{
            f"{name}_pace": F.coalesce(_log_weekly_plays(name), baseline_log_rate)
            for name in _LOOKBACK_WINDOWS
        },
        # The mean of logs is robust to one-day spikes, which do not carry over to the next week.
        "typical_day": F.coalesce(F.try_divide("week_logs", "week_days"), F.lit(0.0)),
        "idle": F.log1p(F.least(F.coalesce("idle_days", "known_days"), F.lit(28))),
        "unseen": F.log1p("unseen_days"),
        "young": F.exp(-F.col("known_days") / DAYS_PER_WEEK),
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled = assembler.transform(_build_histories(fact).withColumns(features))
    return assembled.filter("to_learn"), assembled.filter(~F.col("to_learn"))


def _compute_reg_param(train_count: int) -> float:
    return _MIN_REG_PARAM + _REG_SCALE / train_count


def play_forecasts(fact: DataFrame) -> DataFrame:
    """Return each media item's ``forecast`` and ``actual`` plays for the test week, plus ``last_week`` plays.

    A ridge regression predicts the change in log plays from the recent weekly rate, so smaller training
    sets shrink the forecast towards that baseline. With no training data, the baseline is the forecast.
    """
    train, test = _build_feature_sets(fact)
    if train_count := train.count():
        regression = LinearRegression(
            regParam=_compute_reg_param(train_count),
            solver="normal",
            predictionCol="change",
        )
        labelled = train.withColumn("label", F.log1p("outcome") - F.col("week_pace"))
        predictions = regression.fit(labelled).transform(test)
    else:
        predictions = test.withColumn("change", F.lit(0.0))
    return predictions.select(
        "media_id",
        F.col("week_plays").alias("last_week"),
        F.col("outcome").alias("actual"),
        F.expm1(F.greatest(F.col("week_pace") + F.col("change"), F.lit(0.0))).alias(
            "forecast"
        ),
    )


def dormancy_risks(fact: DataFrame) -> DataFrame:
    """Return each media item's ``risk`` of zero plays in the test week, and whether it ``went_dormant``.

    Uses logistic regression. If the training set lacks either class, falls back to the Poisson
    probability of zero plays in a week, given the item's weekly rate over the last month.
    """
    train, test = _build_feature_sets(fact)
    is_dormant = F.col("outcome") == 0
    train_count, dormant_count = train.agg(F.count("*"), F.count_if(is_dormant)).first()
    if dormant_count in (0, train_count):
        predictions = test.withColumn("risk", F.exp(-F.expm1("month")))
    else:
        # IRLS would need fewer passes, but its regularisation weakens on small, linearly separable training sets.
        regression = LogisticRegression(
            regParam=_compute_reg_param(train_count), tol=1e-4
        )
        model = regression.fit(train.withColumn("label", is_dormant.cast("double")))
        # Score manually: the model references its session, which Spark 4.1 cannot serialise after an observed write.
        features = vector_to_array("features")
        terms = (
            weight * features[i]
            for i, weight in enumerate(model.coefficients.toArray().tolist())
        )
        predictions = test.withColumn(
            "risk", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
        )
    return predictions.select("media_id", is_dormant.alias("went_dormant"), "risk")
