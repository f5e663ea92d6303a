"""Refresh all dashboard panels from a single snapshot."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.operators.ranking import POSITION
from viewmill.operators.snapshots import latest_common_date, filter_snapshot
from viewmill.plans.dashboard import panels
from viewmill.schemas import DIM_TABLE, FACT_TABLE
from viewmill.sources.scratch import materialise

# The (label, amount) columns plotted by each ranked panel.
_CHARTS = {
    "top_videos": ("title", "plays"),
    "top_plays": ("title", "plays"),
    "leaders": ("media_name", "engagement_pct"),
    "watch_time": ("media_name", "hours_watched"),
    "library": ("title", "duration_seconds"),
}
_CHART_BARS = 10


def refresh(
    spark: SparkSession,
    dim_name: str = DIM_TABLE,
    fact_name: str = FACT_TABLE,
    snapshot: str | None = None,
) -> dict[str, DataFrame]:
    """Return every panel and both previews, keyed by name, from the given dimension and fact tables.

    The snapshot (the latest by default) is resolved once, so the panels stay consistent even if
    a new date is loaded while they are being fetched.
    """
    dim = spark.table(dim_name)
    fact = spark.table(fact_name)
    snapshot = snapshot or latest_common_date(dim, fact)
    dim = filter_snapshot(dim, snapshot)
    fact = filter_snapshot(fact, snapshot)
    # Each chart reuses the top rows of its table, so materialise them to run the join and rankings once.
    videos = materialise(panels.top_videos(dim, fact))
    leaders = materialise(panels.engagement_leaders(fact))
    in_chart = F.col(POSITION) <= _CHART_BARS
    return {
        "key_metrics": panels.key_metrics(dim, fact, by_date=False),
        "top_videos": videos.orderBy(POSITION),
        "top_plays": videos.filter(in_chart)
        .select(panels.PLAYS_CHART_COLUMNS)
        .orderBy(POSITION),
        "leaders": leaders.orderBy(POSITION),
        "watch_time": leaders.filter(in_chart)
        .select(panels.WATCH_TIME_CHART_COLUMNS)
        .orderBy(POSITION),
        "library": panels.video_library(dim),
        "dim_preview": panels.preview(dim),
        "fact_preview": panels.preview(fact),
    }


def build_chart_rows(panel_results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the panels into one DataFrame with columns ``panel``, ``position``, ``label`` and ``amount``."""
    metric_values = F.array(
        *(F.col(name).cast("double") for name in panel_results["key_metrics"].columns)
    )
    metric_rows = (
        panel_results["key_metrics"]
        .select(F.posexplode(metric_values).alias("index", "amount"))
        .select(
            F.lit("key_metrics").alias("panel"),
            (F.col("index") + 1).alias(POSITION),
            F.lit(None).cast("string").alias("label"),
            "amount",
        )
    )
    ranked_panels = [
        panel_results[panel].select(
            F.lit(panel), POSITION, label_col, F.col(amount_col).cast("double")
        )
        for panel, (label_col, amount_col) in _CHARTS.items()
    ]
    return reduce(DataFrame.union, ranked_panels, metric_rows)
