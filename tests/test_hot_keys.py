"""Data skew tests: no single task should receive all the rows of a hot key."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.tables import NOON, day
from viewmill.operators.components import _relabel
from viewmill.operators.neighbours import nearest_neighbours
from viewmill.operators.snapshots import media_engagement
from viewmill.plans.curate.tables import facts_with_dimension
from viewmill.plans.dashboard.panels import top_videos
from viewmill.plans.dashboard.queries import MEDIA_TYPE_REPORT, MEDIA_TYPE_REPORT_PARAMS
from viewmill.plans.ingest.envelopes import build_raw_envelopes
from viewmill.plans.ingest.replies import build_refetch_worklist
from viewmill.plans.ingest.runs import get_run_messages
from viewmill.plans.performance import breakdowns, leaders, statistics
from viewmill.plans.quality.curated import find_decreasing_totals, integrity_audit
from viewmill.plans.trends import movers, projects, series
from viewmill.schemas import DIM_TABLE, FACT_TABLE, TABLE_SCHEMAS
from viewmill.sources.catalog import register_curated_views, run_sql
from viewmill.sources.scratch import materialise

MEDIA_COUNT = 4_000
HOT_KEY_COPIES = 60_000

# Simulate large data: disable auto-broadcast and partition coalescing, and treat a few kilobytes as skew.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.minPartitionNum": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        session.conf.set(name, value)
    return session


def _table(session, name: str, num_rows: int, **columns) -> DataFrame:
    """Materialise a 16-file table from expressions over the row number ``id``; other columns are null."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    select_exprs = [
        columns.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return materialise(
        session.range(0, num_rows, numPartitions=16).select(select_exprs)
    )


@pytest.fixture(scope="module")
def tables(session) -> tuple[DataFrame, DataFrame]:
    """Return a dimension table skewed on ``project_id`` and a fact table skewed on ``media_id`` and ``plays``."""
    n, date = F.col("id"), F.lit(day(7))
    dim_df = _table(
        session,
        DIM_TABLE,
        MEDIA_COUNT,
        media_id=n,
        execution_date=date,
        status=F.lit("ready"),
        project_id=F.when(n % 50 == 0, n).otherwise(7),
    )
    fact_df = _table(
        session,
        FACT_TABLE,
        HOT_KEY_COPIES,
        media_id=F.when(
            n % (HOT_KEY_COPIES // MEDIA_COUNT) == 0,
            n / (HOT_KEY_COPIES // MEDIA_COUNT),
        ).otherwise(7),
        execution_date=date,
        plays=F.when(n % 7 == 0, n).otherwise(3),
        hours_watched=F.sqrt(n),
        engagement_pct=F.lit(0.5),
    )
    previous_week_df = _table(
        session,
        FACT_TABLE,
        MEDIA_COUNT,
        media_id=n,
        execution_date=F.lit(day(0)),
        plays=F.lit(1),
    )
    return dim_df, fact_df.union(previous_week_df)


def _shuffles(plan) -> Iterator[list[int]]:
    """Yield the partition sizes, in bytes, of each shuffle in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "ShuffleQueryStage" and plan.mapStats().isDefined():
        yield list(plan.mapStats().get().bytesByPartitionId())
    if node_name == "AdaptiveSparkPlan":
        children = [plan.executedPlan()]
    elif node_name.endswith("QueryStage"):
        children = [plan.plan()]
    else:
        children = [plan.children().apply(n) for n in range(plan.children().size())]
    for child in children:
        yield from _shuffles(child)


def _get_executed_plan(df: DataFrame):
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def _run_media_type_report(dim_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    register_curated_views(dim_df, fact_df)
    return run_sql(dim_df.sparkSession, MEDIA_TYPE_REPORT, MEDIA_TYPE_REPORT_PARAMS)


REPORTS = {
    "top videos": top_videos,
    "type report": _run_media_type_report,
    "project leaders": leaders.project_leaders,
    "most watched": leaders.most_watched,
    "cube": breakdowns.cube,
    "correlations": statistics.correlations,
    "integrity audit": integrity_audit,
    "project trend": projects.daily_trend,
    "activity": lambda _, fact_df: series.activity(fact_df),
    "falling totals": lambda _, fact_df: find_decreasing_totals(fact_df),
    "ranks": lambda _, fact_df: movers.rank_changes(fact_df),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_reduces_or_salts_hot_keys_before_shuffle(tables, name):
    large_shuffles = [
        sizes
        for sizes in _shuffles(_get_executed_plan(REPORTS[name](*tables)))
        if sum(sizes) > 25_000
    ]
    assert large_shuffles and all(
        max(sizes) < 0.35 * sum(sizes) for sizes in large_shuffles
    )


@pytest.mark.parametrize("join", [media_engagement, facts_with_dimension])
def test_row_preserving_join_splits_skewed_partitions(tables, join):
    plan = _get_executed_plan(join(*tables))
    assert max(max(sizes) / sum(sizes) for sizes in _shuffles(plan)) > 0.5
    assert "skew=true" in plan.toString()


def test_nearest_neighbours_uses_skew_join_for_identical_points(session):
    points_df = session.range(0, HOT_KEY_COPIES, numPartitions=16).selectExpr(
        "id", "if(id < 200, id, 7) / 1 AS x", "0D AS y"
    )
    neighbours_df = nearest_neighbours(materialise(points_df), "id", ["x", "y"], 1)
    assert "skew=true" in _get_executed_plan(neighbours_df).toString()


def test_refetch_worklist_uses_skew_join_for_large_run(session):
    n = F.col("id")
    runs_df = _table(session, "ingest_runs", 100, run_id=n, started_at=F.lit(NOON))
    responses_df = _table(
        session,
        "stats_replies",
        HOT_KEY_COPIES,
        run_id=F.when(n < 100, n).otherwise(7),
        media_ref=n,
    )
    assert (
        "skew=true"
        in _get_executed_plan(build_refetch_worklist(runs_df, responses_df)).toString()
    )


def test_envelopes_and_messages_use_skew_join_for_large_run(session):
    runs_df = session.range(100).selectExpr(
        "id AS run_id",
        f"'{day(0)}' AS execution_date",
        "'SUCCESS' AS status",
        "'' AS failure",
        "'' AS message",
    )
    media_df = session.range(0, HOT_KEY_COPIES, numPartitions=16).selectExpr(
        "if(id < 100, id, 7) AS run_id",
        "id AS media_id",
        "1 AS page_no",
        "int(id) AS position",
        "false AS accepted",
    )
    runs_df = materialise(runs_df.withColumn("start_time", F.col("execution_date")))
    media_df = materialise(
        media_df.withColumns(
            dict.fromkeys(("name", "media_info", "stats"), F.lit("{}"))
        )
    )
    for result_df in (
        build_raw_envelopes(media_df, runs_df),
        get_run_messages(runs_df, media_df),
    ):
        assert "skew=true" in _get_executed_plan(result_df).toString()


def test_relabel_uses_skew_join_for_giant_component(session):
    edges_df = session.range(0, HOT_KEY_COPIES, numPartitions=16).selectExpr(
        "if(id < 100, id, 7) AS a", "id AS b"
    )
    labels_df = session.range(100).selectExpr("id AS node", "0L AS component")
    assert (
        "skew=true"
        in _get_executed_plan(
            _relabel(materialise(edges_df), "a", materialise(labels_df))
        ).toString()
    )
