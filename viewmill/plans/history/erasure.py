"""Erase media from a lake's raw zone, every version of both curated tables, and the reporting table."""

import logging
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.concurrency import run_concurrently
from viewmill.functions.payloads import decode
from viewmill.operators.snapshots import get_latest_attributes
from viewmill.plans.dashboard.reporting import ReportingTable
from viewmill.schemas import CURATED_SCHEMAS, DATE_COLUMN
from viewmill.sources.barred import MediaBlocklist
from viewmill.sources.files import StoragePath
from viewmill.sources.lake import Lake
from viewmill.sources.partitioned import MergedTable, partition_values
from viewmill.sources.raw_zone import has_gzipped_lines, raw_lines_table
from viewmill.sources.scratch import materialise
from viewmill.sources.versions import LOAD_COLUMN, UNVERSIONED_LOAD, date_folder
from viewmill.sources.warehouse import Draft, Warehouse

log = logging.getLogger(__name__)

RAW = "raw_envelopes"
# Broadcast id lists up to this size to avoid shuffling the stored rows for the join.
_BROADCAST_IDS = 2_000_000


def get_archived_media_ids(dim: DataFrame) -> DataFrame:
    """Return the ids of media marked as archived in their latest dimension row."""
    return get_latest_attributes(dim).filter("archived").select("media_id")


def _distinct_ids(
    spark: SparkSession, media_ids: DataFrame | Iterable[int]
) -> DataFrame:
    if not isinstance(media_ids, DataFrame):
        media_ids = spark.range(0, 1, 1, 1).select(
            F.explode(F.lit(list(media_ids))).alias("media_id")
        )
    return materialise(
        media_ids.select(F.col("media_id").cast("bigint")).dropna().distinct()
    )


def _with_media_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "media_id", decode(F.col("line"), "media_id bigint")["media_id"]
    )


def _list_load_tables(warehouse: Warehouse) -> list[MergedTable]:
    version = warehouse.version()
    return [
        warehouse.files(table, load, version)
        for table in CURATED_SCHEMAS
        for load in warehouse.loads(table)
    ]


def _count_rows_by_media(warehouse: Warehouse, lake: Lake) -> DataFrame:
    """Count ``rows`` per media id and date in the raw zone and each current curated table."""
    tables = {
        RAW: _with_media_id(raw_lines_table(warehouse.spark, lake.raw).read()),
        **dict(zip(CURATED_SCHEMAS, warehouse.read_both())),
    }
    id_dfs = (
        df.select("media_id", DATE_COLUMN, F.lit(name).alias("table_name"))
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, id_dfs)
        .groupBy("media_id", DATE_COLUMN, "table_name")
        .agg(F.count("*").alias("rows"))
    )


def _erase_from_zone(
    raw_table: MergedTable, dates: list[str], listed: DataFrame, broadcast: bool
) -> None:
    raw_table.rewrite(
        dates,
        lambda lines: _with_media_id(lines).join(listed, "media_id", "left_anti"),
        row_by_row=broadcast,
    )


def _erase_from_table(
    warehouse: Warehouse,
    table: str,
    listed: DataFrame,
    broadcast: bool,
    emptied: set[str],
) -> None:
    """Rewrite the affected partitions without the ``listed`` ids, and add any left empty to ``emptied``."""
    version = warehouse.version()
    load_tables = {
        load: warehouse.files(table, load, version) for load in warehouse.loads(table)
    }
    partitions = {
        (load, date) for load, files in load_tables.items() for date in files.folders()
    }
    table_df = warehouse.scan(table, partitions, version).fillna(
        {LOAD_COLUMN: UNVERSIONED_LOAD}
    )
    flagged_df = table_df.join(
        listed.withColumn("listed", F.lit(True)), "media_id", "left"
    )
    partition_flags = (
        flagged_df.select(LOAD_COLUMN, DATE_COLUMN, "listed").distinct().collect()
    )
    affected_dates_by_load: dict[str, list[str]] = {}
    for load, date, _ in (row for row in partition_flags if row.listed):
        affected_dates_by_load.setdefault(load, []).append(date)
    for load, dates in affected_dates_by_load.items():
        load_tables[load].rewrite(
            dates,
            lambda df: df.join(listed, "media_id", "left_anti"),
            row_by_row=broadcast,
        )
    non_empty_partitions = {
        (load, date) for load, date, is_listed in partition_flags if not is_listed
    }
    emptied.update(
        [
            date_folder(table, *partition)
            for partition in partitions - non_empty_partitions
        ]
    )


def _erase_from_reporting(
    files: MergedTable, listed: DataFrame, broadcast: bool
) -> None:
    affected_partitions = partition_values(
        files.read().join(listed, "media_id", "left_semi"), files.column
    )
    files.rewrite(
        affected_partitions,
        lambda df: df.join(listed, "media_id", "left_anti"),
        row_by_row=broadcast,
    )


def erase_media(
    spark: SparkSession, lake: Lake, media_ids: DataFrame | Iterable[int]
) -> DataFrame:
    """Delete all rows for the given media from a lake; return before and after row counts per table and date.

    Only date partitions with matching rows are rewritten, and their other rows are preserved. This includes
    partitions from earlier versions and interrupted loads, so neither rerunning curation nor a rollback
    restores the media. The ids are also blocklisted, so later ingests and migrations skip them.
    Unparseable lines have no id and are retained, as is the quarantine. If the raw zone contains gzipped
    files, its rewritten partitions are gzipped too.

    Requires exclusive access to the lake. An interrupted run can be rerun safely: retained rows are staged
    before any partition is replaced. Hidden folders left by other interrupted runs are logged.
    """
    if StoragePath(spark, lake.raw).holds(f"{DATE_COLUMN}=*/media_id=*"):
        raise ValueError(
            f"{lake.raw} has one file per media; migrate it to lines first"
        )
    listed = _distinct_ids(spark, media_ids)
    MediaBlocklist(spark, lake.barred).add(listed)
    if broadcast := listed.count() <= _BROADCAST_IDS:
        listed = F.broadcast(listed)
    warehouse = Warehouse(spark, lake.warehouse)
    keys = ["table_name", DATE_COLUMN]
    raw_table = raw_lines_table(spark, lake.raw, has_gzipped_lines(spark, lake.raw))
    reporting_table = ReportingTable(warehouse, lake.reporting).files
    stores = [raw_table, *_list_load_tables(warehouse), reporting_table]
    for store in stores:
        store.recover()

    flagged_df = _count_rows_by_media(warehouse, lake).join(
        listed.withColumn("listed", F.lit(True)), "media_id", "left"
    )
    before_df = materialise(
        flagged_df.groupBy(keys).agg(
            F.sum("rows").alias("rows_before"), F.count("listed").alias("erased_media")
        )
    )
    raw_dates = partition_values(
        before_df.filter(f"table_name = '{RAW}' AND erased_media > 0")
    )
    emptied = set()
    run_concurrently(
        spark,
        partial(_erase_from_zone, raw_table, raw_dates, listed, broadcast),
        *(
            partial(_erase_from_table, warehouse, table, listed, broadcast, emptied)
            for table in CURATED_SCHEMAS
        ),
        partial(_erase_from_reporting, reporting_table, listed, broadcast),
    )
    draft = Draft(warehouse, "erase")
    if newly_emptied := emptied.difference(draft.base.emptied):
        draft.emptied = tuple(newly_emptied)
        draft.commit()
    for folder in (folder for store in stores for folder in store.leftovers()):
        log.warning(
            "%s was left by a stopped run and may hold erased rows; it can be deleted",
            folder,
        )

    aggregations = F.sum("rows").alias("rows_after"), F.count("media_id").alias(
        "media_after"
    )
    return before_df.join(
        _count_rows_by_media(warehouse, lake).groupBy(keys).agg(*aggregations),
        keys,
        "left",
    ).fillna(0)


def unblock_media(
    spark: SparkSession, lake: Lake, media_ids: DataFrame | Iterable[int]
) -> DataFrame:
    """Allow erased media to be ingested again and return the ids still blocked. Erased rows are not restored."""
    blocklist = MediaBlocklist(spark, lake.barred)
    blocklist.lift(_distinct_ids(spark, media_ids))
    return blocklist.ids()
