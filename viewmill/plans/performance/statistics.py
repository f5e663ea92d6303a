"""Concentration, correlation and percentile statistics for the media library."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.operators.distribution import with_ranks, with_running_totals
from viewmill.operators.readings import get_readings
from viewmill.operators.snapshots import join_media_measures
from viewmill.schemas import DATE_COLUMN
from viewmill.sources.scratch import materialise

QUANTILE_MEASURES = ("plays", "hours_watched", "engagement_pct")
PERCENTILES = (50, 90, 99)
CORRELATION_COLUMNS = ("plays", "unique_visitors", "play_rate", "duration_seconds")

# This accuracy limits the sketch's relative rank error to 0.05%.
_SKETCH_ACCURACY = 2000


def _ceil_div(numerator: Column, denominator: Column) -> Column:
    """Divide an integer by a positive integer and round up, without floating-point arithmetic."""
    return F.call_function("div", numerator + denominator - 1, denominator)


def compute_play_concentration(fact: DataFrame) -> DataFrame:
    """Compute the top 1% and 10% play shares, video count for 80% of plays, and Gini coefficient per date.

    Videos with equal play counts are grouped into one row, with running totals of the videos and plays
    at lower counts. Each metric then reduces to sums over those rows.
    """
    plays = F.col("plays")
    videos = F.col("n")
    total_videos = F.col("n_total")
    total_plays = F.col("sum_total")
    histogram = materialise(
        get_readings(fact.filter(plays >= 0))
        .groupBy(DATE_COLUMN, "plays")
        .agg(F.count("*").alias("n"), F.sum(plays).alias("sum"))
    )
    videos_above = total_videos - F.col("n_before") - videos
    plays_above = total_plays - F.col("sum_before") - F.col("sum")

    def clamp_to_group_size(count: Column) -> Column:
        return F.greatest(F.lit(0), F.least(videos, count))

    def top_share(num_quantiles: int) -> Column:
        return F.sum(
            clamp_to_group_size(
                _ceil_div(total_videos, F.lit(num_quantiles)) - videos_above
            )
            * plays
        ) / F.sum("sum")

    videos_needed = F.when(
        plays > 0,
        clamp_to_group_size(_ceil_div(4 * total_plays - 5 * plays_above, 5 * plays)),
    )
    gini_term = (F.col("n_before") - videos_above).cast("decimal(18, 0)") * F.col(
        "sum"
    ).cast("decimal(19, 0)")
    return (
        with_running_totals(histogram, [DATE_COLUMN], "plays", ["n", "sum"])
        .filter(total_plays > 0)
        .groupBy(DATE_COLUMN)
        .agg(
            F.sum(videos).alias("videos"),
            F.sum("sum").alias("total_plays"),
            top_share(100).alias("top_1pct_share"),
            top_share(10).alias("top_10pct_share"),
            F.sum(videos_needed).alias("videos_for_80pct"),
            (F.sum(gini_term).cast("double") / F.sum(videos) / F.sum("sum")).alias(
                "gini"
            ),
        )
    )


def _correlation(x: Column, y: Column) -> Column:
    """Return a Pearson correlation aggregate that is null if either column is constant or there are no rows."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def correlations(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between engagement and four metrics in one snapshot."""
    played = join_media_measures(dim, fact).filter(
        (F.col("plays") > 0) & F.col("engagement_pct").isNotNull()
    )
    metrics = [F.col(name).cast("double").alias(name) for name in CORRELATION_COLUMNS]
    pairs = played.unpivot(
        ["media_id", "engagement_pct"], metrics, "metric", "x"
    ).dropna(subset="x")
    # Unpivot to rank x and y for all metrics at once; ties get their average rank.
    unpivoted = pairs.unpivot(
        ["metric", "media_id"],
        ["x", F.col("engagement_pct").alias("y")],
        "side",
        "value",
    )
    avg_rank = F.col("below") + (F.col("tied") + 1) / 2
    ranked = (
        with_ranks(unpivoted, ["metric", "side"], "value", spread_by="media_id")
        .groupBy("metric", "media_id")
        .agg(
            *(
                F.max(F.when(F.col("side") == side, F.col("value"))).alias(side)
                for side in "xy"
            ),
            *(
                F.max(F.when(F.col("side") == side, avg_rank)).alias(f"{side}_rank")
                for side in "xy"
            ),
        )
    )
    # Add a placeholder row per metric so that metrics with no pairs still appear in the output.
    placeholders = dim.sparkSession.range(1).select(
        F.explode(F.lit(list(CORRELATION_COLUMNS))).alias("metric")
    )
    return (
        ranked.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("metric")
        .agg(
            F.count("x").alias("pairs"),
            _correlation(F.col("x"), F.col("y")).alias("pearson"),
            _correlation(F.col("x_rank"), F.col("y_rank")).alias("spearman"),
        )
    )


def approximate_percentiles(fact: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles per date and measure using mergeable, fixed-size sketches."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    measure_aggs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast("double"), probabilities, _SKETCH_ACCURACY
            ).alias("estimates"),
        )
        for name in QUANTILE_MEASURES
    ]
    return (
        fact.groupBy(DATE_COLUMN)
        .agg(F.array(*measure_aggs).alias("measures"))
        .select(DATE_COLUMN, F.inline("measures"))
        .select("*", F.posexplode("estimates").alias("index", "estimate"))
        .select(
            DATE_COLUMN,
            "measure",
            F.get(F.lit(list(PERCENTILES)), F.col("index")).alias("percentile"),
            "value_count",
            "estimate",
        )
    )
