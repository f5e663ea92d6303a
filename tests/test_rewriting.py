"""Test the shuffles and output files produced by loads and erasures. All rows are synthetic."""

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.tables import (
    create_curated_dfs,
    day,
    envelope,
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
    make_snapshot_row,
)
from viewmill.operators.snapshots import media_engagement
from viewmill.plans.history import erasure
from viewmill.plans.history.erasure import erase_media
from viewmill.plans.ingest.envelopes import serialise_envelopes
from viewmill.schemas import CURATED_SCHEMAS, DATE_COLUMN, DIM_TABLE, FACT_TABLE
from viewmill.sources import bucketed, partitioned
from viewmill.sources.partitioned import MergedTable, PartitionedTable
from viewmill.sources.raw_zone import raw_write, read_latest_envelopes
from viewmill.sources.warehouse import Warehouse

DAYS = range(3)
ERASED_MEDIA_IDS = [0, 1, 2]
MEDIA_IDS = [*range(40), 39, None]
REMAINING_ROWS = sorted(
    ((day(n), media_id) for n in DAYS for media_id in MEDIA_IDS[3:]),
    key=lambda row: (row[0], row[1] is None),
)


@pytest.fixture
def warehouse(spark, lake) -> Warehouse:
    """Populate the raw zone and both tables with the same IDs for each date, including a duplicate and a null."""
    envelopes = [
        envelope(100 * n + k, n, media_id, k)
        for n in DAYS
        for k, media_id in enumerate(MEDIA_IDS)
    ]
    raw_write(
        serialise_envelopes(create_df(spark, "raw_envelopes", envelopes)), lake.raw
    )
    rows = [make_snapshot_row(n, media_id) for n in DAYS for media_id in MEDIA_IDS]
    warehouse = Warehouse(spark, lake.warehouse, rows_per_bucket=30)
    warehouse.load(*create_curated_dfs(spark, rows, rows))
    return warehouse


@pytest.fixture
def shuffled(monkeypatch) -> list[bool]:
    """Record whether the physical plan of each table write contains a shuffle."""
    shuffle_flags = []

    def spy_on_save(table_cls: type[PartitionedTable]) -> None:
        original_save = table_cls._save

        def record_and_save(table, writer):
            shuffle_flags.append(
                "Exchange" in writer._df._jdf.queryExecution().executedPlan().toString()
            )
            original_save(table, writer)

        monkeypatch.setattr(table_cls, "_save", record_and_save)

    spy_on_save(PartitionedTable)
    spy_on_save(bucketed.BucketedTable)
    return shuffle_flags


def snapshots(
    spark, table: str, num_rows: int, num_partitions: int, day_offset_expr: str
) -> DataFrame:
    ids_df = spark.range(0, num_rows, 1, num_partitions)
    columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in StructType.fromDDL(CURATED_SCHEMAS[table])
    }
    columns |= {
        "media_id": F.col("id"),
        DATE_COLUMN: F.expr(f"concat('2025-09-0', 1 + {day_offset_expr})"),
    }
    return ids_df.withColumns(columns).drop("id")


def assert_erased(spark, lake, warehouse) -> None:
    assert all(
        collect_sorted_rows(warehouse.read(table), DATE_COLUMN, "media_id")
        == REMAINING_ROWS
        for table in CURATED_SCHEMAS
    )
    assert collect_sorted_rows(
        read_latest_envelopes(spark, lake.raw), DATE_COLUMN, "media_id"
    ) == list(dict.fromkeys(REMAINING_ROWS))
    assert media_engagement(*warehouse.read_both([day(1)])).count() == 36 + 2 * 2


def test_erasure_does_not_shuffle_or_increase_file_count(
    spark, lake, warehouse, shuffled
):
    file_count_before = len(get_file_mtimes(lake.raw) | get_file_mtimes(lake.warehouse))
    erase_media(spark, lake, ERASED_MEDIA_IDS)
    assert (
        shuffled == [False] * 3
        and len(get_file_mtimes(lake.raw) | get_file_mtimes(lake.warehouse))
        <= file_count_before
    )
    assert_erased(spark, lake, warehouse)


def test_erasure_shuffles_when_ids_exceed_broadcast_threshold(
    spark, lake, warehouse, shuffled, monkeypatch
):
    monkeypatch.setattr(erasure, "_BROADCAST_IDS", len(ERASED_MEDIA_IDS) - 1)
    erase_media(spark, lake, ERASED_MEDIA_IDS)
    assert shuffled == [True] * 3
    assert_erased(spark, lake, warehouse)


def test_erasure_interrupted_between_batches_can_be_rerun(
    spark, lake, warehouse, monkeypatch
):
    batch_roots = []
    original_replace = MergedTable.replace

    def fail_on_second_batch(table, df):
        batch_roots.append(table.root)
        if batch_roots.count(table.root) == 2:
            raise InterruptedError
        original_replace(table, df)

    monkeypatch.setattr(partitioned, "_BYTES_PER_TASK", 1)
    monkeypatch.setattr(MergedTable, "replace", fail_on_second_batch)
    with pytest.raises(InterruptedError):
        erase_media(spark, lake, ERASED_MEDIA_IDS)
    assert collect_sorted_rows(
        warehouse.read(DIM_TABLE).filter("media_id = 0"), DATE_COLUMN
    ) == [(day(1),), (day(2),)]
    erase_media(spark, lake, ERASED_MEDIA_IDS)
    assert_erased(spark, lake, warehouse)


def test_erasure_preserves_gzip_in_raw_zone_and_zstd_in_tables(spark, lake, warehouse):
    raw_write(
        serialise_envelopes(
            create_df(spark, "raw_envelopes", [envelope(900, 0, 1, 5)])
        ),
        lake.raw,
        gzipped=True,
    )
    erase_media(spark, lake, ERASED_MEDIA_IDS)
    lines = [
        line
        for path in get_file_mtimes(lake.raw)
        for line in gzip.decompress(Path(path).read_bytes()).splitlines()
    ]
    assert len(lines) == len(REMAINING_ROWS) and {
        json.loads(line)["media_id"] for line in lines
    } == set(MEDIA_IDS[3:])
    codecs = {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in get_file_mtimes(lake.warehouse)
    }
    assert codecs == {"ZSTD"}
    assert_erased(spark, lake, warehouse)


def test_load_shuffles_only_to_avoid_small_files(spark, lake, shuffled, plan_of):
    warehouse = Warehouse(spark, lake.warehouse, rows_per_bucket=30_000)
    clustered_df = snapshots(spark, DIM_TABLE, 80_000, 4, "id div 40000")
    interleaved_df = snapshots(spark, FACT_TABLE, 80_000, 4, "id % 2")
    version = warehouse.load(clustered_df, interleaved_df)
    assert sorted(shuffled) == [False, True]
    assert [
        len(get_file_mtimes(f"{lake.warehouse}/{table}"))
        for table in (DIM_TABLE, FACT_TABLE)
    ] == [8, 4]
    assert [
        version.rows(table, day(n)) for table in CURATED_SCHEMAS for n in (0, 1)
    ] == [40_000] * 4
    joined_df = media_engagement(*warehouse.read_both([day(0)]))
    assert "Exchange" not in plan_of(joined_df) and joined_df.count() == 20_000


@pytest.mark.parametrize(
    ("rows", "tasks", "expected"),
    [(320_000, 16, True), (340_000, 17, False), (4_000_001, 1, False), (0, 1, False)],
)
def test_is_clustered_by_date_rejects_too_many_or_oversized_partitions(
    spark, rows, tasks, expected
):
    assert (
        bucketed.is_clustered_by_date(
            snapshots(spark, DIM_TABLE, rows, tasks, "0"), {day(0): rows}, 1
        )
        == expected
    )
