"""Tests for table storage, the catalog and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, ParseException

from tests.tables import (
    create_curated_dfs,
    day,
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
    make_snapshot_row,
    write_tables,
)
from viewmill.schemas import DIM_TABLE, FACT_TABLE
from viewmill.sources import scratch
from viewmill.sources.catalog import (
    Catalog,
    register_curated_views,
    new_scratch_database_name,
    run_sql,
)
from viewmill.sources.files import StoragePath
from viewmill.sources.partitioned import MergedTable, PartitionedTable, upsert_by
from viewmill.sources.scratch import (
    SHARED_FOLDER_SETTING,
    cleanup_scratch,
    materialise,
    shared_folder,
    staged,
)
from viewmill.sources.tables import read_repartitioned, read_table
from viewmill.sources.warehouse import (
    ALL_SNAPSHOTS,
    scan_curated,
    write_curated,
    import_snapshots,
    write_snapshots,
)

SCHEMA = "id bigint, amount bigint, part string"


def _rows(spark, *rows):
    return create_df(
        spark, SCHEMA, [dict(zip(("id", "amount", "part"), row)) for row in rows]
    )


def _write_test_snapshots(spark, root, dim_dates, fact_dates):
    rows = (
        [make_snapshot_row(date, 1) for date in dates]
        for dates in (dim_dates, fact_dates)
    )
    write_snapshots(*create_curated_dfs(spark, *rows), root)


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    df = PartitionedTable(spark, str(tmp_path / "none"), SCHEMA, "part").read()
    assert df.columns == ["id", "amount", "part"] and df.isEmpty()


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, "part")
    table.replace(_rows(spark, (1, 1, "007"), (2, 1, "a b:c"), (3, 1, "a b:c")))
    mtimes_before = get_file_mtimes(tmp_path / "part=007")
    table.replace(_rows(spark, (2, 9, "a b:c")))
    assert collect_sorted_rows(table.read()) == [(1, 1, "007"), (2, 9, "a b:c")]
    assert collect_sorted_rows(table.read(["a b:c", "missing"])) == [(2, 9, "a b:c")]
    assert get_file_mtimes(tmp_path / "part=007") == mtimes_before


def test_upsert_rewrites_only_affected_partitions_and_cleans_up_staging(
    spark, tmp_path
):
    table = MergedTable(spark, str(tmp_path), SCHEMA, "part")
    table.upsert(_rows(spark, (1, 1, "a"), (2, 1, "b"), (3, 1, "b")), upsert_by(["id"]))
    mtimes_before = get_file_mtimes(tmp_path / "part=a")
    table.upsert(_rows(spark, (3, 5, "b"), (4, 5, "c")), upsert_by(["id"]))
    assert collect_sorted_rows(table.read()) == [
        (1, 1, "a"),
        (2, 1, "b"),
        (3, 5, "b"),
        (4, 5, "c"),
    ]
    assert get_file_mtimes(tmp_path / "part=a") == mtimes_before
    assert not list((tmp_path / "_merges").iterdir())


def test_upsert_interrupted_during_partition_swap_is_recovered_exactly_once(
    spark, tmp_path, monkeypatch
):
    table = MergedTable(spark, str(tmp_path / "table"), SCHEMA, "part")
    table.upsert(_rows(spark, (1, 1, "a"), (2, 1, "a")), upsert_by(["id"]))

    def fail_during_swap(_df):
        (tmp_path / "table" / "part=a").rename(tmp_path / "lost")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "replace", fail_during_swap)
        table.upsert(_rows(spark, (2, 5, "a")), upsert_by(["id"]))
    assert table.read().isEmpty()

    table.upsert(_rows(spark, (1, 7, "a")), upsert_by(["id"]))
    table.recover()
    assert collect_sorted_rows(table.read()) == [(1, 7, "a"), (2, 5, "a")]


def test_latest_snapshot_skips_partially_written_date(spark, lake):
    _write_test_snapshots(spark, lake.warehouse, [1, 2, 3], [1, 2])
    assert collect_sorted_rows(
        scan_curated(spark, lake.warehouse, DIM_TABLE), "execution_date"
    ) == [(day(2),)]
    assert scan_curated(spark, lake.warehouse, DIM_TABLE, day(3)).count() == 1
    assert scan_curated(spark, lake.warehouse, FACT_TABLE, day(3)).isEmpty()
    assert scan_curated(spark, lake.warehouse, DIM_TABLE, ALL_SNAPSHOTS).count() == 3


def test_imports_snapshots_from_date_first_layout(spark, lake, tmp_path):
    for date, table in [(1, DIM_TABLE), (1, FACT_TABLE), (2, DIM_TABLE)]:
        table_dir = f"{tmp_path}/old/execution_date={day(date)}/{table}"
        create_df(spark, table, [make_snapshot_row(date, date)]).write.parquet(
            table_dir
        )
    for _ in range(2):
        import_snapshots(spark, f"{tmp_path}/old", lake.warehouse)
    assert collect_sorted_rows(
        scan_curated(spark, lake.warehouse, DIM_TABLE, ALL_SNAPSHOTS), "execution_date"
    ) == [(day(1),), (day(2),)]
    assert collect_sorted_rows(
        scan_curated(spark, lake.warehouse, FACT_TABLE), "execution_date", "media_id"
    ) == [(day(1), 1)]


def test_read_table_accepts_lake_root_and_raises_on_missing_table(
    spark, lake, tmp_path
):
    _write_test_snapshots(spark, lake.warehouse, [1, 2], [1])
    assert read_table(spark, lake.root, DIM_TABLE).count() == 2
    with pytest.raises(AnalysisException):
        read_table(spark, write_tables(tmp_path), DIM_TABLE)


def test_only_small_tables_are_repartitioned_for_parsing(
    spark, awkward_dir, monkeypatch
):
    assert (
        read_repartitioned(spark, awkward_dir, "raw_files").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(StoragePath, "size", lambda _: 2**50)
    assert (
        read_repartitioned(spark, awkward_dir, "raw_files").rdd.getNumPartitions() == 1
    )


def test_registered_tables_are_listed_and_pick_up_new_dates(spark, lake):
    _write_test_snapshots(spark, lake.warehouse, [1, 2], [1])
    catalog = Catalog(spark, new_scratch_database_name())
    catalog.register(lake.warehouse)
    registered_tables = {
        table.name
        for table in spark.catalog.listTables(catalog.database)
        if not table.isTemporary
    }
    assert registered_tables == {DIM_TABLE, FACT_TABLE}
    assert dict(catalog.scan(FACT_TABLE).dtypes)["execution_date"] == "string"
    assert catalog.latest_date() == day(1)

    mtimes_before = get_file_mtimes(lake.root)
    catalog.register(lake.warehouse)
    assert (
        get_file_mtimes(lake.root) == mtimes_before
        and catalog.scan(DIM_TABLE, ALL_SNAPSHOTS).count() == 2
    )

    write_curated(
        create_df(
            spark, FACT_TABLE, [make_snapshot_row(1, 8), make_snapshot_row(2, 9)]
        ),
        lake.warehouse,
        FACT_TABLE,
    )
    catalog.register(lake.warehouse)
    assert collect_sorted_rows(catalog.scan(FACT_TABLE), "media_id") == [(9,)]
    assert collect_sorted_rows(catalog.scan(FACT_TABLE, day(1)), "media_id") == [(8,)]


def test_catalog_drop_preserves_warehouse_files(spark, lake):
    _write_test_snapshots(spark, lake.warehouse, [1, 2], [1, 2])
    catalog = Catalog(spark, new_scratch_database_name())
    catalog.register(lake.warehouse)
    mtimes_before = get_file_mtimes(lake.root)
    catalog.drop([day(1), day(9)])
    assert catalog.dates(DIM_TABLE) == catalog.dates(FACT_TABLE) == {day(2)}
    spark.sql(f"DROP DATABASE {catalog.database} CASCADE")
    assert get_file_mtimes(lake.root) == mtimes_before


def test_catalog_drop_rejects_managed_tables_created_elsewhere(spark):
    rows = [make_snapshot_row(1, 1)]
    other_catalog = Catalog(
        spark, Catalog.of_copies(*create_curated_dfs(spark, rows, rows)).database
    )
    with pytest.raises(ValueError, match="managed"):
        other_catalog.drop([day(1)])
    assert other_catalog.scan(DIM_TABLE).count() == 1


def test_run_sql_binds_parameters_and_propagates_errors(spark):
    register_curated_views(
        *create_curated_dfs(spark, [make_snapshot_row(1, 1, status="ready")], [])
    )
    sql = "SELECT media_id, title FROM dim_media WHERE status = :status"
    assert run_sql(spark, sql, {"status": "ready"}).count() == 1
    injection_df = run_sql(spark, sql, {"status": "x' OR '1' = '1"})
    assert injection_df.isEmpty() and injection_df.columns == ["media_id", "title"]
    with pytest.raises(ParseException):
        run_sql(spark, "SELEC 1")
    with pytest.raises(AnalysisException):
        run_sql(spark, "SELECT no_such_column FROM fact_engagement")


def test_materialise_writes_to_shared_folder(spark):
    [file_uri] = materialise(spark.range(3).coalesce(1)).inputFiles()
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(file_uri).path).is_relative_to(urlparse(shared_dir).path)


def test_cleanup_removes_only_scratch_files_from_shared_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "someone-elses").write_text("")
    materialised_df = materialise(spark.range(3).coalesce(1))
    with staged(materialised_df) as staged_df:
        assert staged_df.count() == 3 and len(get_file_mtimes(tmp_path)) == 2
    assert len(get_file_mtimes(tmp_path)) == 1
    cleanup_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://https://cluster.invalid", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
