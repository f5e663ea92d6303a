"""Reporting tables and samples for analysts."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewmill.functions.numbers import total
from viewmill.operators.ranking import POSITION, ascending, top_per_group
from viewmill.operators.snapshots import drop_null_media_ids, media_engagement
from viewmill.schemas import CURATED_SCHEMAS, DATE_COLUMN
from viewmill.sources.catalog import Catalog
from viewmill.sources.partitioned import PartitionedTable
from viewmill.sources.warehouse import ALL_SNAPSHOTS, LATEST_SNAPSHOT

_REPORTING_COLUMNS = [
    DATE_COLUMN,
    "media_id",
    "title",
    "project_id",
    "project_name",
    "media_type",
    "archived",
    "duration_seconds",
    "page_loads",
    "plays",
    "unique_visitors",
    "hours_watched",
    "engagement_pct",
]


def build_reporting_rows(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Join fact rows to the same date's media attributes and select the reporting columns."""
    return media_engagement(dim, fact).select(_REPORTING_COLUMNS)


def write_reporting_table(dim: DataFrame, fact: DataFrame, root: str) -> DataFrame:
    """Write the denormalised reporting table, partitioned by date, and read it back."""
    reporting_rows = build_reporting_rows(dim, fact)
    table = PartitionedTable(dim.sparkSession, root, reporting_rows.schema)
    table.replace(reporting_rows)
    return table.read()


def compute_scope_sizes(catalog: Catalog, date: str) -> DataFrame:
    """Compute size statistics for each published table over all dates, the given date and the latest date."""
    scopes = {"all": ALL_SNAPSHOTS, "date": date, "latest": LATEST_SNAPSHOT}

    def compute_table_stats(table: str, scope: str) -> DataFrame:
        df = catalog.scan(table, scopes[scope])
        counts_by_date = df.groupBy(DATE_COLUMN).agg(F.count("*").alias("rows"))
        return counts_by_date.unionByName(
            df.select("media_id").distinct(), allowMissingColumns=True
        ).agg(
            F.lit(table).alias("table_name"),
            F.lit(scope).alias("scope"),
            total("rows").alias("row_count"),
            F.count("media_id").alias("media_count"),
            F.count(DATE_COLUMN).alias("day_count"),
            F.min(DATE_COLUMN).alias("first_date"),
            F.max(DATE_COLUMN).alias("last_date"),
        )

    return reduce(
        DataFrame.union,
        (
            compute_table_stats(table, scope)
            for table in CURATED_SCHEMAS
            for scope in scopes
        ),
    )


def stratified_sample(
    dim: DataFrame, max_per_type: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_per_type`` media of each type from a snapshot, with sampling weights.

    Media are ranked by a hash of their ID, so selection is uniform within each type and the
    sample does not depend on row order.
    """
    media = drop_null_media_ids(dim).select("media_type", "media_id", "title")
    hash_order = ascending(F.xxhash64(F.lit(seed), "media_id"), "media_id")
    sampled = top_per_group(media, ["media_type"], hash_order, max_per_type).drop(
        POSITION
    )
    sample_no = F.row_number().over(
        Window.partitionBy("media_type").orderBy("media_id")
    )
    stratum_sizes = media.groupBy(F.col("media_type").alias("stratum")).agg(
        F.count("*").alias("group_size")
    )
    return (
        sampled.withColumn("sample_no", sample_no)
        .join(stratum_sizes, F.col("media_type").eqNullSafe(F.col("stratum")))
        .select(
            "media_type",
            "sample_no",
            "media_id",
            "title",
            "group_size",
            (F.col("group_size") / F.least("group_size", F.lit(max_per_type))).alias(
                "weight"
            ),
        )
    )
