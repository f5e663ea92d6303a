"""Tests that incremental curation scales with micro-batch size and matches the batch curate job.

The malformed lines are synthetic test data.
"""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.tables import (
    create_curated_dfs,
    day,
    envelope,
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
    make_snapshot_row,
)
from viewmill.plans.curate.job import curate
from viewmill.plans.ingest.envelopes import serialise_envelopes
from viewmill.schemas import DATE_COLUMN, FACT_TABLE
from viewmill.sources import raw_zone
from viewmill.sources import warehouse as storage
from viewmill.sources.raw_zone import raw_write, stream_lines
from viewmill.sources.warehouse import Warehouse, read_warehouse
from viewmill.streaming import curation
from viewmill.streaming.curation import RawZoneCuration, curate_incremental


def land(spark, lake, *envelopes: dict) -> None:
    raw_write(
        serialise_envelopes(create_df(spark, "raw_envelopes", list(envelopes))),
        lake.raw,
    )


def write_raw_lines(lake, filename: str, *lines: str) -> None:
    (Path(lake.raw) / f"{DATE_COLUMN}={day(0)}" / filename).write_text("\n".join(lines))


def assert_matches_batch_job(spark, lake) -> None:
    def collect_warehouse_rows() -> list[list[str]]:
        tables = read_warehouse(spark, lake.warehouse)
        return [sorted(map(repr, df.drop("load_timestamp").collect())) for df in tables]

    streamed_rows = collect_warehouse_rows()
    curate(spark, lake)
    assert streamed_rows[0] and streamed_rows == collect_warehouse_rows()


def forbid_bucket_reads(monkeypatch) -> None:
    def fail_on_read(*_):
        raise AssertionError("a stored table was read")

    monkeypatch.setattr(Warehouse, "scan", fail_on_read)
    monkeypatch.setattr(storage, "read_buckets", fail_on_read)


def test_incremental_curation_parses_and_writes_only_new_lines(
    spark, lake, monkeypatch
):
    def parse_lines_spy(lines, added, original_parse=raw_zone.parse_lines):
        parsed_counts.append(lines.count())
        return original_parse(lines, added)

    land(spark, lake, *(envelope(n, 0, n, n, at="02:00:00") for n in range(3000)))
    curate_incremental(spark, lake)
    mtimes_before = get_file_mtimes(lake.warehouse)
    parsed_counts = []
    land(
        spark,
        lake,
        *(
            envelope(9000, 0, n, -n, at=f"0{1 + n % 2 * 2}:00:00")
            for n in range(2980, 3020)
        ),
    )
    with monkeypatch.context() as patch:
        forbid_bucket_reads(patch)
        for module in (raw_zone, curation):
            patch.setattr(module, "parse_lines", parse_lines_spy)
        RawZoneCuration(spark, lake).start(
            stream_lines(spark, lake.raw)
        ).awaitTermination()

    mtimes_after = get_file_mtimes(lake.warehouse)
    assert parsed_counts == [40] and mtimes_before.items() <= mtimes_after.items()
    assert [
        pq.read_metadata(path).num_rows
        for path in mtimes_after.keys() - mtimes_before.keys()
    ] == [40, 40]
    assert_matches_batch_job(spark, lake)


def test_curate_counts_rows_without_rereading_output(spark, lake, monkeypatch):
    land(
        spark,
        lake,
        envelope(1, 0, 1, 5),
        envelope(2, 0, 1, 6),
        envelope(3, 0, None, 1),
        envelope(4, 1, 1, 7),
    )
    forbid_bucket_reads(monkeypatch)
    assert collect_sorted_rows(curate(spark, lake)) == [
        (day(0), 3, 0, 2, 2, "SUCCESS"),
        (day(1), 1, 0, 1, 1, "SUCCESS"),
    ]


def test_out_of_order_data_and_replayed_batch_match_batch_job(spark, lake):
    class InterruptedCuration(RawZoneCuration):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise InterruptedError

    envelopes = generate_edge_case_tables(seed=3)["raw_envelopes"]
    land(spark, lake, *envelopes[::2])
    curate_incremental(spark, lake)
    land(spark, lake, *envelopes[1::8])
    with pytest.raises(StreamingQueryException):
        InterruptedCuration(spark, lake).run(stream_lines(spark, lake.raw))
    land(spark, lake, *envelopes[3::2])
    curate_incremental(spark, lake)
    assert_matches_batch_job(spark, lake)


def test_late_malformed_lines_are_quarantined_once_and_ties_without_run_id_match_batch_job(
    spark, lake
):
    land(spark, lake, *(envelope(n, 0, n, n) for n in range(40)))
    write_raw_lines(
        lake,
        "first",
        "cut off {",
        *(json.dumps({"media_id": n, "name": f"a{n}"}) for n in range(38, 46)),
    )
    curate_incremental(spark, lake)
    write_raw_lines(
        lake,
        "second",
        "[]",
        " ",
        *(json.dumps({"media_id": n, "name": f"b{n}"}) for n in range(38, 46)),
    )
    job = RawZoneCuration(spark, lake)
    job.run(stream_lines(spark, lake.raw))
    assert collect_sorted_rows(
        spark.read.parquet(f"{lake.quarantine}/documents"), "content"
    ) == [("[]",), ("cut off {",)]
    assert not job.failed_dates
    assert_matches_batch_job(spark, lake)


def test_late_data_rebuilds_expired_or_imported_partition(spark, lake):
    land(spark, lake, envelope(1, 0, 1, 5), envelope(2, 1, 1, 6))
    curate_incremental(spark, lake)
    warehouse = Warehouse(spark, lake.warehouse)
    warehouse.expire([day(0)])
    warehouse.load(*create_curated_dfs(spark, *[[make_snapshot_row(1, 99)]] * 2))
    land(spark, lake, envelope(3, 0, 2, 7), envelope(4, 1, 2, 8))
    curate_incremental(spark, lake)
    assert collect_sorted_rows(warehouse.read(FACT_TABLE), "plays") == [
        (5,),
        (6,),
        (7,),
        (8,),
    ]
