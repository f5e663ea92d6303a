"""Queries that fit models on the curated tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from viewmill.plans.models import engagement, next_week, similarity
from viewmill.schemas import FACT_TABLE
from viewmill.sources.tables import read_latest, read_table


def performance_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each played video's five nearest neighbours by plays, duration, engagement and play rate."""
    return similarity.find_peers(*read_latest(spark, data_dir))


def performance_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster played videos into six segments by plays, duration, engagement and play rate."""
    return similarity.cluster_media(*read_latest(spark, data_dir))


def engagement_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict engagement from duration, type, title and project, and identify videos that outperform it."""
    return engagement.predict_engagement(*read_latest(spark, data_dir))


def play_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each video's next-week plays, backtested on the last observed week."""
    return next_week.play_forecasts(read_table(spark, data_dir, FACT_TABLE))


def dormancy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's probability of a week with no plays, backtested on the last observed week."""
    return next_week.dormancy_risks(read_table(spark, data_dir, FACT_TABLE))
