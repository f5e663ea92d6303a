"""Tests for atomic commits of both curated tables: failures, rollback, concurrent writers, patches and bucketing."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from tests.tables import (
    create_curated_dfs,
    day,
    envelope,
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
    make_snapshot_row,
)
from viewmill.cli import main
from viewmill.operators.snapshots import media_engagement
from viewmill.plans.curate.job import load_writes, patch_writes
from viewmill.plans.dashboard import queries as dashboard
from viewmill.plans.dashboard import steps
from viewmill.plans.history.loads import summarise_version_changes
from viewmill.schemas import CURATED_SCHEMAS, DATE_COLUMN, DIM_TABLE, FACT_TABLE
from viewmill.sources.bucketed import BucketedTable, bucket_count
from viewmill.sources.catalog import Catalog, new_scratch_database_name
from viewmill.sources.files import StoragePath
from viewmill.sources.tables import read_curated, read_latest
from viewmill.sources.versions import Version, VersionLog
from viewmill.sources.warehouse import (
    ALL_SNAPSHOTS,
    ConflictError,
    Draft,
    Warehouse,
    scan_curated,
)


@pytest.fixture
def warehouse(spark, lake) -> Warehouse:
    return Warehouse(spark, lake.warehouse)


def create_marked_dfs(spark, marker: str, *dates: int):
    """Create dimension and fact DataFrames with one row per date, using ``marker`` as the title and media name."""
    return create_curated_dfs(
        spark,
        *(
            [
                make_snapshot_row(date, 1, title=marker, media_name=marker)
                for date in dates
            ],
        )
        * 2,
    )


def get_markers_by_date(dim_df, fact_df) -> dict[str, str]:
    """Return the marker for each date, asserting that both tables agree."""
    dim_markers = collect_sorted_rows(dim_df, DATE_COLUMN, "title")
    assert dim_markers == collect_sorted_rows(fact_df, DATE_COLUMN, "media_name")
    return dict(dim_markers)


def writes(spark, *envelopes: dict):
    return create_df(spark, "raw_envelopes", list(envelopes))


@pytest.mark.parametrize("stop", [DIM_TABLE, FACT_TABLE, "log"])
def test_all_readers_see_previous_version_after_interrupted_rerun(
    spark, lake, warehouse, monkeypatch, stop
):
    warehouse.load(*create_marked_dfs(spark, "old", 0))
    original_create = BucketedTable.create
    catalog = Catalog(spark, new_scratch_database_name())

    def raise_interrupted(*_):
        raise InterruptedError

    def create_or_fail(bucketed_table, *args):
        return (
            raise_interrupted if f"/{stop}/" in bucketed_table.root else original_create
        )(bucketed_table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "move_to", raise_interrupted)
        patch.setattr(BucketedTable, "create", create_or_fail)
        warehouse.load(*create_marked_dfs(spark, "new", 0, 1))

    catalog.register(lake.warehouse)
    reader_results = [
        read_curated(spark, lake.root),
        read_latest(spark, lake.root),
        [scan_curated(spark, lake.warehouse, table) for table in CURATED_SCHEMAS],
        [catalog.scan(table, ALL_SNAPSHOTS) for table in CURATED_SCHEMAS],
    ]
    assert [get_markers_by_date(*dfs) for dfs in reader_results] == [
        {day(0): "old"}
    ] * 4
    warehouse.load(*create_marked_dfs(spark, "new", 0, 1))
    assert get_markers_by_date(*warehouse.read_both()) == {day(0): "new", day(1): "new"}
    assert get_markers_by_date(*reader_results[0]) == {day(0): "old"}


def test_catalog_switches_both_tables_atomically(spark, lake, warehouse, monkeypatch):
    warehouse.load(*create_marked_dfs(spark, "old", 0))
    catalog = Catalog(spark, new_scratch_database_name())
    original_sql = spark.sql
    observed_markers = []
    catalog.register(lake.warehouse)
    warehouse.load(*create_marked_dfs(spark, "new", 0, 1))

    def sql_spy(statement):
        result = original_sql(statement)
        if " VIEW " in statement:
            observed_markers.append(
                get_markers_by_date(
                    *(spark.table(catalog.name(table)) for table in CURATED_SCHEMAS)
                )
            )
        return result

    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", sql_spy)
        catalog.register(lake.warehouse)
    assert observed_markers == [{day(0): "new", day(1): "new"}] * 3
    assert len(catalog.scan(FACT_TABLE).inputFiles()) == 1
    catalog.register(lake.warehouse, 1)
    assert get_markers_by_date(*(catalog.scan(table) for table in CURATED_SCHEMAS)) == {
        day(0): "old"
    }


def test_undo_preserves_later_loads_and_data_files(spark, lake, warehouse):
    for marker, dates in {"base": (0, 2), "backfill": (0, 1), "daily": (3,)}.items():
        warehouse.load(*create_marked_dfs(spark, marker, *dates), label=marker)
    mtimes_before = get_file_mtimes(lake.root)
    for _ in range(2):
        warehouse.undo(2)
    assert get_markers_by_date(*warehouse.read_both()) == {
        day(0): "base",
        day(2): "base",
        day(3): "daily",
    }
    assert get_markers_by_date(
        *warehouse.read_both([day(1)], warehouse.version(3))
    ) == {day(1): "backfill"}
    assert get_file_mtimes(lake.root) == mtimes_before
    assert collect_sorted_rows(warehouse.history(), "number", "label", "changed")[
        1:4
    ] == [
        (2, "backfill", [day(0), day(1)]),
        (3, "daily", [day(3)]),
        (4, "undo 2", [day(0), day(1)]),
    ]
    assert warehouse.unused_folders(3) == [] and len(warehouse.unused_folders(4)) == 4
    with pytest.raises(LookupError):
        warehouse.version(9)


def test_undo_requires_reverting_later_changes_to_same_date_first(
    spark, lake, warehouse
):
    for marker in ("first", "second", "third"):
        warehouse.load(*create_marked_dfs(spark, marker, 0))
    assert [
        main(["undo", version_number, "--lake", lake.root])
        for version_number in ("2", "3", "2")
    ] == [1, 0, 0]
    assert get_markers_by_date(*warehouse.read_both()) == {day(0): "first"}
    for extra_args in ([], ["--changes", "2"], ["--unused-since", "5"]):
        assert main(["versions", "--lake", lake.root, *extra_args]) == 0


def test_concurrent_commits_conflict_only_on_same_date(spark, warehouse):
    def create_draft(marker: str, date: int) -> Draft:
        return Draft(warehouse, marker).replace(
            dict(zip(CURATED_SCHEMAS, create_marked_dfs(spark, marker, date)))
        )

    first_draft = create_draft("first", 0)
    other_date_draft = create_draft("other", 1)
    conflicting_draft = create_draft("late", 0)
    assert [first_draft.commit().number, other_date_draft.commit().number] == [1, 2]
    with pytest.raises(ConflictError, match=day(0)):
        conflicting_draft.commit()
    assert get_markers_by_date(*warehouse.read_both()) == {
        day(0): "first",
        day(1): "other",
    }


def test_version_log_accepts_one_concurrent_writer_per_version_and_finds_latest(
    spark, tmp_path
):
    log = VersionLog(StoragePath(spark, str(tmp_path)))
    with ThreadPoolExecutor(4) as pool:
        for version_number in range(1, 12):
            succeeded = list(
                pool.map(
                    log.add,
                    (replace(Version(version_number), label=str(n)) for n in range(4)),
                )
            )
            assert (
                sum(succeeded) == 1
                and log.newest() == version_number
                and log.read(version_number).label == str(succeeded.index(True))
            )


def test_load_with_undeclared_date_fails_without_committing(spark, warehouse):
    with pytest.raises(ValueError, match="none of the dates"):
        warehouse.load(*create_marked_dfs(spark, "stray", 0, 1), sizes={day(0): 1})
    assert warehouse.version().number == 0


def test_warehouse_without_version_log_is_read_and_extended_in_place(spark, tmp_path):
    root = tmp_path / "with space"
    for table, df in zip(CURATED_SCHEMAS, create_marked_dfs(spark, "old", 0, 1, 2)):
        df.write.partitionBy(DATE_COLUMN).parquet(str(root / table))
        (root / table / f"{DATE_COLUMN}={day(0)}" / "_EXPIRED").touch()
    warehouse = Warehouse(spark, str(root))
    catalog = Catalog(spark, new_scratch_database_name())
    warehouse.load(
        *(
            df.replace(day(3), "odd: date", DATE_COLUMN)
            for df in create_marked_dfs(spark, "new", 2, 3)
        )
    )
    catalog.register(str(root))
    for dfs in (
        warehouse.read_both(),
        (catalog.scan(table, ALL_SNAPSHOTS) for table in CURATED_SCHEMAS),
    ):
        assert get_markers_by_date(*dfs) == {
            day(1): "old",
            day(2): "new",
            "odd: date": "new",
        }
    assert get_markers_by_date(*warehouse.read_both(["odd: date"])) == {
        "odd: date": "new"
    }
    assert get_markers_by_date(*warehouse.read_both(version=warehouse.undo(1))) == {
        day(1): "old",
        day(2): "old",
    }


def test_version_summary_counts_changes_by_media(spark, warehouse):
    dims = [make_snapshot_row(0, n, title=f"write {n}") for n in (1, 2, 3, 4)]
    facts = [
        make_snapshot_row(0, n, plays=plays)
        for n, plays in [(1, 5), (1, 7), (2, 9), (3, 1), (4, 2)]
    ]
    warehouse.load(*create_curated_dfs(spark, [*dims, make_snapshot_row(1, 1)], facts))
    rerun_envelopes = [
        envelope(1, 0, 1, 6),
        envelope(2, 0, 2, 30, status="ready"),
        envelope(3, 0, 3, None),
        envelope(5, 0, 5, 4),
    ]
    rerun_version = load_writes(writes(spark, *rerun_envelopes), warehouse, "rerun")
    assert collect_sorted_rows(
        summarise_version_changes(warehouse, rerun_version.number)
    ) == [(day(0), 1, 1, 1, 1, 1, 2, 24, 40)]


def test_out_of_order_patches_keep_latest_writes_with_bounded_layer_count(
    spark, lake, warehouse
):
    rng, latest_by_media, catalog = (
        random.Random(0),
        {},
        Catalog(spark, new_scratch_database_name()),
    )
    write_ids = iter(rng.sample(range(1000), 1000))
    for batch_size in (40, 3, 3, 3, 1, 9, 1):
        batch = [
            (next(write_ids), media_id)
            for media_id in rng.sample([None, *range(50)], batch_size)
        ]
        patch_writes(
            writes(
                spark,
                *(
                    envelope(write_id, 0, media_id, write_id)
                    for write_id, media_id in batch
                ),
            ),
            lake.warehouse,
        )
        latest_by_media |= {
            media_id: max(write_id, latest_by_media.get(media_id, 0))
            for write_id, media_id in batch
        }
        layer_sizes = [
            layer.rows for layer in warehouse.version().layers[FACT_TABLE][day(0)]
        ]
        assert all(
            larger > 2 * smaller
            for larger, smaller in zip(layer_sizes, layer_sizes[1:])
        )

    catalog.register(lake.warehouse)
    patched_version = warehouse.version()
    compacted_version = warehouse.compact()
    assert (
        len(layer_sizes) > 1
        and compacted_version.rows(DIM_TABLE, day(0)) == len(latest_by_media)
        and warehouse.compact() == compacted_version
    )
    for fact_df in (
        catalog.scan(FACT_TABLE),
        warehouse.read(FACT_TABLE, version=patched_version),
        warehouse.read(FACT_TABLE),
    ):
        assert dict(
            collect_sorted_rows(fact_df, "media_id", "plays")
        ) == latest_by_media and fact_df.count() == len(latest_by_media)


def test_patch_replaces_matching_imported_rows_and_keeps_other_duplicates(
    spark, lake, warehouse
):
    facts = [make_snapshot_row(0, n, plays=n) for n in (1, 1, 2, 2)]
    warehouse.load(*create_curated_dfs(spark, facts[1:3], facts))
    for _ in range(2):
        patch_writes(writes(spark, envelope(1, 0, 1, 7)), lake.warehouse)
    for version in (warehouse.version(), warehouse.compact()):
        assert collect_sorted_rows(
            warehouse.read(FACT_TABLE, version=version), "media_id", "plays"
        ) == [(1, 7), (2, 2), (2, 2)]
        assert not version.is_ordered(day(0))


def test_bucket_count_grows_in_powers_of_two():
    assert [bucket_count(row_count, 10) for row_count in (0, 10, 11, 20, 21, 81)] == [
        1,
        1,
        2,
        2,
        4,
        16,
    ]


def test_bucketed_snapshot_join_avoids_shuffle(spark, lake, plan_of):
    rows = [
        make_snapshot_row(date, n, plays=n)
        for date in (0, 1)
        for n in (None, *range(300))
    ]
    Warehouse(spark, lake.warehouse, rows_per_bucket=100).load(
        *create_curated_dfs(spark, rows[:-5], rows + rows[-9:])
    )
    joined_df = steps.media_engagement(spark, lake.root)
    plan = plan_of(joined_df)
    assert (
        "Exchange" not in plan and plan.count("SelectedBucketsCount: 4 out of 4") == 2
    )
    assert collect_sorted_rows(joined_df, "media_id") == sorted(
        (n,) for n in [*range(295), *range(291, 295)]
    )
    assert len(joined_df.inputFiles()) == 8 and "Exchange" not in plan_of(
        dashboard.top_videos(spark, lake.root)
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_skewed_key_is_written_by_multiple_tasks_and_uses_shuffle_join(
    spark, lake, plan_of
):
    def generate_df(table: str, row_count: int, media_id_expr: str):
        df = spark.range(0, row_count, 1, 8).selectExpr(
            f"{media_id_expr} AS media_id",
            "id AS plays",
            f"'{day(0)}' AS {DATE_COLUMN}",
        )
        return df.unionByName(create_df(spark, table, []), allowMissingColumns=True)

    dim_df = generate_df(DIM_TABLE, 1000, "id")
    fact_df = generate_df(FACT_TABLE, 60_000, "if(id % 3 = 0, 7, id % 1000)")
    warehouse = Warehouse(spark, lake.warehouse, 20_000)
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(conf_key, "100k")
    try:
        warehouse.load(dim_df, fact_df)
    finally:
        spark.conf.unset(conf_key)
    bucket_ids = [
        re.search(r"_(\d+)\.c\d+", path)[1]
        for path in get_file_mtimes(Path(lake.warehouse) / FACT_TABLE)
    ]
    joined_df = media_engagement(*warehouse.read_both([day(0)]))
    assert (
        len(bucket_ids) > len(set(bucket_ids)) == 4
        and "Exchange" in plan_of(joined_df)
        and joined_df.count() == 60_000
    )
