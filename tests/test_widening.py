"""Tests for adding columns to the dimension table (schema evolution). The type mismatches are synthetic."""

import json

import pytest

from tests.tables import (
    create_curated_dfs,
    day,
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
    make_snapshot_row,
)
from viewmill.cli import main
from viewmill.plans.curate.widening import HOST_EXTRAS, widen_dimension
from viewmill.plans.history.erasure import erase_media
from viewmill.schemas import DIM_TABLE
from viewmill.sources.added_columns import AddedColumn
from viewmill.sources.catalog import Catalog, new_scratch_database_name
from viewmill.sources.raw_zone import raw_write
from viewmill.sources.warehouse import ALL_SNAPSHOTS, Warehouse
from viewmill.streaming.curation import curate_incremental

NEW_COLUMNS = [column.name for column in HOST_EXTRAS]


def land(spark, lake, date: int, media_info_by_id: dict[int, object]) -> None:
    envelopes = (
        {"media_id": media_id, "media_info": info, "name": "raw"}
        for media_id, info in media_info_by_id.items()
    )
    lines = [
        {"line": json.dumps(envelope), "execution_date": day(date)}
        for envelope in envelopes
    ]
    raw_write(create_df(spark, "line string, execution_date string", lines), lake.raw)


def test_added_columns_are_backfilled_from_raw_and_read_as_null_from_old_files(
    spark, lake
):
    warehouse = Warehouse(spark, lake.warehouse)
    catalog = Catalog(spark, new_scratch_database_name())
    original_version = warehouse.load(
        *create_curated_dfs(
            spark, [make_snapshot_row(date, 9, title="old") for date in (0, 1)], []
        )
    )
    catalog.register(lake.warehouse)
    mtimes_before = get_file_mtimes(lake.warehouse)
    original_dtypes = warehouse.read(DIM_TABLE).dtypes
    valid_info = {
        "progress": 1,
        "section": 'é "x"\n',
        "thumbnail": {"url": "u", "width": 2},
        "tags": ["b", None, "b"],
    }
    mistyped_info = {
        "progress": "0.5",
        "thumbnail": ["u"],
        "tags": {"a": []},
        "section": "kept",
    }
    land(
        spark,
        lake,
        1,
        {1: valid_info, 2: mistyped_info, 3: {"progress": [1], "tags": []}, 4: None},
    )
    for _ in range(2):
        widen_dimension(spark, lake, HOST_EXTRAS)

    catalog.register(lake.warehouse)
    for dim_df in (warehouse.read(DIM_TABLE), catalog.scan(DIM_TABLE, ALL_SNAPSHOTS)):
        assert dim_df.dtypes == [
            *original_dtypes,
            *((column.name, column.type) for column in HOST_EXTRAS),
        ]
        assert collect_sorted_rows(dim_df, "media_id", "title", *NEW_COLUMNS) == [
            (1, "raw", 1.0, 'é "x"\n', "u", ["b", None, "b"]),
            (2, "raw", None, "kept", None, None),
            (3, "raw", None, None, None, []),
            (4, "raw", None, None, None, None),
            (9, "old", None, None, None, None),
        ]
    assert mtimes_before.items() <= get_file_mtimes(lake.warehouse).items()
    assert warehouse.read(DIM_TABLE, version=original_version).dtypes == original_dtypes


def test_streaming_compaction_and_erasure_preserve_added_columns(spark, lake):
    land(spark, lake, 0, {n: {"project": {"hashed_id": f"p{n}"}} for n in range(5)})
    curate_incremental(spark, lake)
    assert (
        main(["widen", "--lake", lake.root, "project_key:project.hashed_id:string"])
        == 0
    )
    land(spark, lake, 0, {5: {"project": {"hashed_id": "p5"}}})
    curate_incremental(spark, lake)
    warehouse = Warehouse(spark, lake.warehouse)
    assert (
        len(warehouse.version().layers[DIM_TABLE][day(0)]) == 2
        and main(["compact", "--lake", lake.root]) == 0
    )
    erase_media(spark, lake, [0])
    assert collect_sorted_rows(warehouse.read(DIM_TABLE), "project_key") == [
        (f"p{n}",) for n in range(1, 6)
    ]


@pytest.mark.parametrize(
    "column",
    [
        "title:name:string",
        "load:x:int",
        "a-b:x:int",
        "length:duration:string",
        "kind:type.name:string",
        "tags:x:int",
    ],
)
def test_rejects_column_incompatible_with_schema(spark, lake, column):
    warehouse = Warehouse(spark, lake.warehouse)
    widened_version = warehouse.add_columns(HOST_EXTRAS)
    with pytest.raises(ValueError):
        warehouse.add_columns([AddedColumn.parse(column)])
    assert warehouse.version() == widened_version
