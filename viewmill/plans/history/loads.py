"""Compare warehouse versions to review a load's changes and decide whether to roll it back."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.functions.numbers import total
from viewmill.plans.curate.tables import DIM_FIELDS
from viewmill.schemas import CURATED_SCHEMAS, DATE_COLUMN, SNAPSHOT_KEY
from viewmill.sources.warehouse import Warehouse


def _union_versions(
    warehouse: Warehouse,
    version_numbers: Mapping[str, int | None],
    dates: list[str] | None,
    *columns: list[str],
) -> DataFrame:
    """Union the given ``columns`` of both tables across versions, tagging rows with ``version`` and ``in_dim``."""
    versions = {
        name: warehouse.version(number) for name, number in version_numbers.items()
    }
    dfs = (
        warehouse.read(table, dates, version).select(
            F.lit(name).alias("version"), DATE_COLUMN, in_dim, *table_columns
        )
        for name, version in versions.items()
        for table, table_columns, in_dim in zip(
            CURATED_SCHEMAS,
            columns,
            (F.lit(flag).alias("in_dim") for flag in (True, False)),
        )
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compute_version_totals(
    warehouse: Warehouse, version_numbers: Mapping[str, int | None]
) -> DataFrame:
    """Return row, project and play totals per date for each version, given as name to number (None for current)."""
    combined_df = _union_versions(
        warehouse, version_numbers, None, ["project_id"], ["plays"]
    )
    return combined_df.groupBy("version", DATE_COLUMN).agg(
        F.count_if("in_dim").alias("dim_rows"),
        F.count_if(~F.col("in_dim")).alias("fact_rows"),
        F.count_distinct("project_id").alias("projects"),
        total("plays").alias("total_plays"),
    )


def summarise_version_changes(warehouse: Warehouse, version_number: int) -> DataFrame:
    """Summarise media changes per date relative to the previous version. Only the changed dates are read.

    ``added``, ``removed`` and ``edited`` count dimension rows, treating null as a single id. A media item's
    reading is its maximum play count. Among media with a reading in both versions, ``plays_up`` and
    ``plays_down`` count increases and decreases. ``plays_lost`` counts media that no longer have a reading.
    """
    dates = list(warehouse.version(version_number).changed)
    attributes = list(DIM_FIELDS)
    versions = {"before": max(version_number - 1, 0), "after": version_number}
    combined_df = _union_versions(
        warehouse, versions, dates, attributes, ["media_id", "plays"]
    )
    # Hash the attributes to keep long descriptions out of the shuffle.
    attribute_hash = F.when(
        F.col("in_dim"), F.xxhash64(F.to_json(F.struct(*attributes)))
    )
    aggregations = {
        "described": (F.max, attribute_hash),
        "reading": (F.max, F.col("plays")),
        "plays": (F.sum, F.col("plays")),
    }
    per_media_df = combined_df.groupBy(*SNAPSHOT_KEY).agg(
        *(
            aggregate(F.when(F.col("version") == label, column)).alias(
                f"{name}_{label}"
            )
            for name, (aggregate, column) in aggregations.items()
            for label in versions
        )
    )
    hash_before = F.col("described_before")
    hash_after = F.col("described_after")
    reading_before = F.col("reading_before")
    reading_after = F.col("reading_after")
    return per_media_df.groupBy(DATE_COLUMN).agg(
        F.count_if(hash_before.isNull() & hash_after.isNotNull()).alias("added"),
        F.count_if(hash_before.isNotNull() & hash_after.isNull()).alias("removed"),
        F.count_if(hash_before != hash_after).alias("edited"),
        F.count_if(reading_after > reading_before).alias("plays_up"),
        F.count_if(reading_after < reading_before).alias("plays_down"),
        F.count_if(reading_before.isNotNull() & reading_after.isNull()).alias(
            "plays_lost"
        ),
        *(total(f"plays_{label}").alias(f"plays_{label}") for label in versions),
    )
