"""Read input tables from a data directory.

A data directory stores each table as a Parquet file or directory named ``<name>.parquet``. A lake
root can also be used as the data directory for the tables maintained by the daily jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewmill.functions.payloads import allow_duplicate_json_keys
from viewmill.operators.snapshots import latest_common_date, filter_snapshot
from viewmill.schemas import CURATED_SCHEMAS, DIM_TABLE, FACT_TABLE, TABLE_SCHEMAS
from viewmill.sources.files import NO_FILE_AGE_LIMIT_OPTIONS, StoragePath
from viewmill.sources.lake import Lake
from viewmill.sources.ledger import (
    DIAGNOSTIC_COLUMNS,
    ledger_messages_table,
    ledger_runs_table,
)
from viewmill.sources.partitioned import PartitionedTable, latest_shared_partition
from viewmill.sources.raw_zone import read_writes, stream_writes
from viewmill.sources.warehouse import Warehouse

_ROW_GROUP_BYTES = 128 * 2**20


def _find_warehouse(spark: SparkSession, data_dir: str) -> Warehouse | None:
    """Return the lake's warehouse, or None if ``data_dir`` has no warehouse or has standalone curated tables."""
    data_path = StoragePath(spark, data_dir)
    warehouse_root = Lake(data_dir).warehouse
    has_standalone = any(
        (data_path / f"{name}.parquet").exists() for name in CURATED_SCHEMAS
    )
    return (
        None
        if has_standalone or not StoragePath(spark, warehouse_root).is_folder()
        else Warehouse(spark, warehouse_root)
    )


def _read_from_lake(spark: SparkSession, lake: Lake, name: str) -> DataFrame | None:
    if name in CURATED_SCHEMAS and StoragePath(spark, lake.warehouse).is_folder():
        return Warehouse(spark, lake.warehouse).read(name)
    if name == "run_ledger" and StoragePath(spark, lake.ledger).is_folder():
        runs_df = ledger_runs_table(spark, lake.ledger).read().drop(*DIAGNOSTIC_COLUMNS)
        return runs_df.withColumn("errors", F.lit(None).cast("array<string>"))
    if name == "raw_envelopes" and StoragePath(spark, lake.raw).is_folder():
        return read_writes(spark, lake.raw)
    return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Lakes store ledger ``errors`` separately; see ``read_ledger_messages``."""
    allow_duplicate_json_keys(spark)
    path = f"{data_dir}/{name}.parquet"
    lake_df = (
        None
        if StoragePath(spark, path).exists()
        else _read_from_lake(spark, Lake(data_dir), name)
    )
    return (
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        if lake_df is None
        else lake_df
    )


def read_ledger_messages(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read a lake's run error messages, one per row. Return None if the ledger stores them inline."""
    if StoragePath(spark, f"{data_dir}/run_ledger.parquet").exists():
        return None
    return ledger_messages_table(spark, Lake(data_dir).ledger).read()


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of JSON strings, repartitioning small tables to parallelise parsing.

    Parsing is far more expensive than reading, and a scan cannot split a row group. Tables too small
    to provide one row group per core are therefore repartitioned; larger tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        StoragePath(spark, f"{data_dir}/{name}.parquet").size()
        < num_cores * _ROW_GROUP_BYTES
    )
    return df.repartition(num_cores) if is_small else df


def read_curated(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read all snapshots of the media dimension and engagement facts. In a lake, both use the same version."""
    if warehouse := _find_warehouse(spark, data_dir):
        return warehouse.read_both()
    return read_table(spark, data_dir, DIM_TABLE), read_table(
        spark, data_dir, FACT_TABLE
    )


def read_latest_snapshot(
    spark: SparkSession, data_dir: str
) -> tuple[str | None, DataFrame, DataFrame]:
    """Return the latest date common to both curated tables, and each table's rows for that date.

    The date comes from the lake's version log or from partition directory names, without listing files
    for other dates. If neither is available, the date column is scanned.
    """
    if warehouse := _find_warehouse(spark, data_dir):
        version = warehouse.version()
        return version.latest_date, *warehouse.read_both([version.latest_date], version)
    tables = [
        PartitionedTable(spark, f"{data_dir}/{name}.parquet", schema)
        for name, schema in CURATED_SCHEMAS.items()
    ]
    if all(table.folders() for table in tables):
        date = latest_shared_partition(tables)
        return date, *(table.read([date]) for table in tables)
    dim_df, fact_df = read_curated(spark, data_dir)
    date = latest_common_date(dim_df, fact_df)
    return date, filter_snapshot(dim_df, date), filter_snapshot(fact_df, date)


def latest_snapshot_date(spark: SparkSession, data_dir: str) -> str | None:
    """Return the latest date common to both curated tables."""
    return read_latest_snapshot(spark, data_dir)[0]


def read_latest(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the media dimension and engagement facts for their latest common date."""
    return read_latest_snapshot(spark, data_dir)[1:]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    allow_duplicate_json_keys(spark)
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    table_path = StoragePath(spark, f"{data_dir}/{name}.parquet")
    if name == "raw_envelopes" and not table_path.exists():
        return stream_writes(spark, Lake(data_dir).raw, **options)
    # The file stream source accepts only directories and globs, so match a single file with a glob.
    source_path = (
        table_path.location
        if table_path.is_folder()
        else f"{data_dir}/{{{name}.parquet}}"
    )
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**NO_FILE_AGE_LIMIT_OPTIONS, **options)
        .parquet(source_path)
    )
