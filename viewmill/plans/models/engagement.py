"""Predict video engagement from catalogue metadata alone."""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.functions.numbers import zero_if_null
from viewmill.operators.skew import with_group_aggregates
from viewmill.operators.snapshots import join_media_measures
from viewmill.sources.scratch import materialise

HOLDOUT_MODULUS = 5

_NUM_TERM_FEATURES = 512
_TYPICAL_DURATION_SECONDS = 300.0
# Total ridge penalty across training examples: a term needs a few dozen videos to approach its full weight.
_L2_PENALTY = 4.0
# Pseudo-count for shrinkage: each project's mean includes this many extra videos with zero effect.
_PROJECT_PRIOR = 3.0


def _extract_terms() -> Column:
    """Extract the distinct title tokens, plus one token for the media type."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("title", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.array_append(
        F.array_distinct(words), F.concat_ws(":", F.lit("type"), F.lower("media_type"))
    )


def _features(media: DataFrame) -> DataFrame:
    has_duration = F.coalesce(F.col("duration_seconds") > 0, F.lit(False))
    log_duration = F.when(
        has_duration, F.log(F.col("duration_seconds") / _TYPICAL_DURATION_SECONDS)
    ).otherwise(0.0)
    numeric_features = {
        "timed": has_duration.cast("double"),
        "length": log_duration,
        "length_squared": log_duration * log_duration,
    }
    hashed = HashingTF(
        numFeatures=_NUM_TERM_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="hashed_terms",
    ).transform(media.withColumns({**numeric_features, "terms": _extract_terms()}))
    return VectorAssembler(
        inputCols=[*numeric_features, "hashed_terms"], outputCol="features"
    ).transform(hashed)


def predict_engagement(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the ``predicted`` engagement and ``residual`` for each media item with plays in one snapshot.

    First fit a ridge regression on duration, media type and title tokens. Project cardinality is
    unbounded, so each project's effect is added afterwards as its mean residual, shrunk towards zero.
    Ids divisible by five are ``held_out``: they are scored but excluded from training in both steps.
    """
    engagement = F.col("engagement_pct")
    is_training = ~F.col("held_out")
    media = materialise(
        join_media_measures(dim, fact)
        .filter((F.col("plays") > 0) & engagement.between(0, 1))
        .select(
            "media_id",
            "engagement_pct",
            "title",
            "media_type",
            "duration_seconds",
            "project_id",
        )
        .withColumn("held_out", F.col("media_id") % HOLDOUT_MODULUS == 0)
    )
    training_count = media.filter(is_training).count()
    if training_count:
        ridge = LinearRegression(
            labelCol="engagement_pct",
            regParam=_L2_PENALTY / training_count,
            standardization=False,
            solver="normal",
        )
        features = _features(media)
        scored = ridge.fit(features.filter(is_training)).transform(features)
    else:
        scored = media.withColumn("prediction", F.lit(0.5))

    # Wrap project_id in a struct so that null is treated like any other key.
    output_columns = ["media_id", "held_out", "engagement_pct"]
    with_project_key = scored.select(
        *output_columns, "prediction", F.struct("project_id").alias("project")
    )
    training_residual = F.when(is_training, engagement - F.col("prediction"))
    aggregates = {
        "leftover": (F.sum, training_residual),
        "examples": (F.sum, is_training.cast("int")),
    }
    project_effect = zero_if_null("leftover") / (F.col("examples") + _PROJECT_PRIOR)
    predicted = F.least(
        F.greatest(F.col("prediction") + project_effect, F.lit(0.0)), F.lit(1.0)
    )
    return with_group_aggregates(
        with_project_key, ["project"], aggregates, spread_by="media_id"
    ).select(
        *output_columns,
        predicted.alias("predicted"),
        (engagement - predicted).alias("residual")
    )
