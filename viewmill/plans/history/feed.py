"""Row-level change feed between two table versions, for syncing a downstream copy."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewmill.schemas import SNAPSHOT_KEY
from viewmill.sources.scratch import materialise
from viewmill.sources.versions import Version
from viewmill.sources.warehouse import Warehouse


def _diff_layers(
    table: str, before: Version, after: Version
) -> tuple[list[str], list[tuple[str, str]]]:
    """Return the dates with no shared layer and, for other dates, the (load, date) partitions unique to one version."""
    replaced_dates, patches = [], []
    for date in sorted({*before.layers[table], *after.layers[table]}):
        old_loads, new_loads = (
            {layer.load for layer in version.of_date(date)[table]}
            for version in (before, after)
        )
        if old_loads.isdisjoint(new_loads):
            replaced_dates.append(date)
        else:
            patches += [(load, date) for load in sorted(old_loads ^ new_loads)]
    return replaced_dates, patches


def get_row_changes(
    warehouse: Warehouse, table: str, since: int, until: int | None = None
) -> DataFrame:
    """Return a table's row changes from version ``since`` to version ``until`` (default: current).

    ``copies`` is the net count of each distinct row: positive for inserts, negative for deletes. An update
    therefore yields two rows, and duplicate facts are counted. ``load_timestamp`` is excluded, so curating an
    identical row again is not a change. Erasures apply to all versions and never appear in the feed.

    The commit log determines which dates to read. For dates that were only patched, only patched media are compared.
    """
    after = warehouse.version(until)
    before = replace(warehouse.version(since), added_columns=after.added_columns)
    replaced_dates, patches = _diff_layers(table, before, after)

    def read_signed_rows(read: Callable[[Version], DataFrame]) -> DataFrame:
        old_df, new_df = (
            read(version).drop("load_timestamp") for version in (before, after)
        )
        return old_df.withColumn("copies", F.lit(-1)).union(
            new_df.withColumn("copies", F.lit(1))
        )

    signed_df = read_signed_rows(partial(warehouse.read, table, replaced_dates))
    if patches:
        patched_keys_df = materialise(
            warehouse.scan(table, patches, after).select(SNAPSHOT_KEY).distinct()
        )
        signed_df = signed_df.union(
            read_signed_rows(
                partial(
                    warehouse.read_media,
                    table,
                    patched_keys_df,
                    [date for _, date in patches],
                )
            )
        )
    return (
        signed_df.groupBy(signed_df.columns[:-1])
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") != 0)
    )
