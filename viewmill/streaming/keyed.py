"""Helpers that derive per-key changes from a stream using only built-in aggregates.

Correcting a running total requires the previously counted values. Spark's state store holds
them and looks up only the keys in a batch, so no batch scans the full history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewmill.schemas import DATE_COLUMN, SNAPSHOT_KEY
from viewmill.sources.partitioned import MergeFn

BATCH_ID_COLUMN = "batch_id"

# Spark warns that a second aggregate treats updates from the first as new rows. ``latest_write_history`` relies on that.
CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def batch_time() -> Column:
    """Return a stream's micro-batch timestamp. It is checkpointed, so a replayed batch gets the same value."""
    return F.current_timestamp().alias("batch_time")


def latest_write_history(
    envelopes_df: DataFrame, keys: Sequence[str], *fields: Column
) -> DataFrame:
    """Collect ``winners`` for each key in a batch: the latest write per date and media, once per batch that had any.

    Each entry is a struct of the date, the write order, the ``fields`` and the ``batch_time``. The first
    aggregate reduces a batch within each task, so the array grows with the number of batches, not their size.
    """
    write = F.struct("ingestion_timestamp", "write_id", *fields)
    latest_df = envelopes_df.groupBy(*SNAPSHOT_KEY).agg(F.max(write).alias("write"))
    entries_df = latest_df.withColumn(
        "winner", F.struct(DATE_COLUMN, "write.*", batch_time())
    )
    return entries_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("winner")).alias("winners")
    )


def additive_merge(keys: Sequence[str], aggregations: Sequence[Column]) -> MergeFn:
    """Return an idempotent merge that adds a batch's totals to the stored ones, skipping rows that already include it."""

    def merge_totals(stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        dedup_key = F.struct(*keys, BATCH_ID_COLUMN).alias("identity")
        new_df = (
            batch_df.select("*", dedup_key)
            .join(stored_df.select(dedup_key), "identity", "left_anti")
            .drop("identity")
        )
        return (
            stored_df.unionByName(new_df)
            .groupBy(*keys)
            .agg(*aggregations, F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN))
        )

    return merge_totals
