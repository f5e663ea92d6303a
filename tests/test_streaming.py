"""Tests for the streaming jobs, covering late-arriving files, failures and restarts."""

import json
import os
import re
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.comparing import assert_matches_sql, connect_duckdb
from tests.tables import (
    NOON,
    create_arrow_table,
    day,
    envelope,
    get_file_mtimes,
    create_df,
    collect_sorted_rows,
)
from viewmill.plans.ingest.envelopes import serialise_envelopes
from viewmill.registry import get_reference_sql
from viewmill.sources.deltas import DeltaTable
from viewmill.sources.partitioned import PartitionedTable
from viewmill.sources.raw_zone import raw_write
from viewmill.sources.tables import stream_table
from viewmill.streaming import queries
from viewmill.streaming.curation import EnvelopeCuration, curate_incremental
from viewmill.streaming.lookups import ErrorWindows, ListingResponseJoin
from viewmill.streaming.media_state import LatestMediaState, PlayGains
from viewmill.streaming.sessions import LandingSessions
from viewmill.streaming.snapshots import DailyMetrics, TopVideos

JOBS = {
    EnvelopeCuration: queries.curate_incremental_stream,
    DailyMetrics: queries.stream_daily_metrics,
    TopVideos: queries.stream_top_videos,
    LatestMediaState: queries.stream_latest_media_state,
    PlayGains: queries.stream_play_gains,
    LandingSessions: queries.stream_landing_sessions,
    ListingResponseJoin: queries.stream_ingest_join,
    ErrorWindows: queries.stream_stats_error_windows,
}


class StreamingJobHarness:
    """Write input files to a source directory and run a new instance of the job each time."""

    def __init__(self, spark, base_dir: Path, job_type, **options):
        self.spark = spark
        self.data = base_dir / "data"
        self.state = base_dir / "state"
        self.job_type, self.options = job_type, options
        for name in job_type.inputs:
            (self.data / f"{name}.parquet").mkdir(parents=True)

    def land(self, table_name: str, rows: list[dict]) -> None:
        table_dir = self.data / f"{table_name}.parquet"
        pq.write_table(
            create_arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def run(self, stop_before_commit: bool = False):
        job = self.job_type(self.spark, str(self.state), **self.options)
        original_apply = job.apply

        def apply_then_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise InterruptedError

        if stop_before_commit:
            job.apply = apply_then_fail
        return job.run(
            *(
                stream_table(self.spark, str(self.data), name, files_per_batch=1)
                for name in job.inputs
            )
        )

    def after(self, *rows: dict):
        self.land(self.job_type.inputs[0], list(rows))
        return self.run()


def _assert_incremental_load_with_restart(
    harness: StreamingJobHarness, tables: dict[str, list[dict]]
) -> None:
    def write_inputs(row_slice: slice):
        for name in harness.job_type.inputs:
            harness.land(name, tables[name][row_slice])

    write_inputs(slice(6, None, 3))
    harness.run()
    write_inputs(slice(7, None, 3))
    with pytest.raises(StreamingQueryException):
        harness.run(stop_before_commit=True)
    # Write an empty file, the remaining third, and two small batches that affect few keys and include duplicates.
    for row_slice in (slice(0, 0), slice(8, None, 3), slice(0, 2), slice(2, 9)):
        write_inputs(row_slice)
    result_df = harness.run()

    sql = get_reference_sql(JOBS[harness.job_type])
    assert_matches_sql(
        result_df.select(connect_duckdb(harness.data).sql(sql).columns),
        sql,
        harness.data,
    )


@pytest.fixture(scope="module")
def scenarios(spark, tmp_path_factory) -> dict[type, Future]:
    tables = generate_edge_case_tables(seed=2)
    harnesses = {
        job: StreamingJobHarness(spark, tmp_path_factory.mktemp("stream"), job)
        for job in JOBS
    }
    with ThreadPoolExecutor(len(JOBS)) as pool:
        return {
            job: pool.submit(_assert_incremental_load_with_restart, harness, tables)
            for job, harness in harnesses.items()
        }


@pytest.mark.parametrize("job", JOBS)
def test_out_of_order_and_replayed_micro_batches_match_batch_result(scenarios, job):
    scenarios[job].result()


def test_late_envelope_rebuilds_only_its_date_partition(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, EnvelopeCuration)
    harness.after(envelope(1, 0, 1, 5), envelope(2, 0, 2, 6), envelope(3, 1, 1, 7))
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(harness.state / "curated").items()
        if day(1) in path
    }
    result_df = harness.after(envelope(4, 0, 1, None, at="23:00:00"))
    assert collect_sorted_rows(result_df, "execution_date", "media_id", "plays") == [
        (day(0), 1, None),
        (day(0), 2, 6),
        (day(1), 1, 7),
    ]
    assert (
        len(mtimes_before) == 2
        and mtimes_before.items() <= get_file_mtimes(harness.state / "curated").items()
    )


def test_files_are_processed_regardless_of_age(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, DailyMetrics)
    harness.after(envelope(1, 0, 1, 5))
    harness.land("raw_envelopes", [envelope(2, 0, 2, 6)])
    os.utime(harness.data / "raw_envelopes.parquet" / "1.parquet", (1e9, 1e9))
    assert collect_sorted_rows(harness.run(), "total_plays") == [(11,)]


def test_incremental_curation_processes_only_dates_with_new_files(spark, lake):
    def write_and_curate(*envelopes):
        raw_write(
            serialise_envelopes(create_df(spark, "raw_envelopes", list(envelopes))),
            lake.raw,
        )
        return collect_sorted_rows(
            curate_incremental(spark, lake), "execution_date", "media_id", "plays"
        )

    assert write_and_curate(envelope(1, 0, 1, 5), envelope(2, 1, 1, 7)) == [
        (day(0), 1, 5),
        (day(1), 1, 7),
    ]
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(lake.warehouse).items()
        if day(1) in path
    }
    assert write_and_curate(envelope(3, 0, 2, 1)) == [
        (day(0), 1, 5),
        (day(0), 2, 1),
        (day(1), 1, 7),
    ]
    assert mtimes_before.items() <= get_file_mtimes(lake.warehouse).items()


def test_long_running_query_picks_up_new_raw_zone_files(spark, lake, tmp_path):
    def write_envelopes(*envelopes):
        raw_write(
            serialise_envelopes(create_df(spark, "raw_envelopes", list(envelopes))),
            lake.raw,
        )

    write_envelopes(envelope(1, 0, 1, 5))
    job = DailyMetrics(spark, str(tmp_path / "state"))
    query = job.start(
        stream_table(spark, lake.root, "raw_envelopes"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_envelopes(envelope(2, 0, 1, 3, at="03:00:00"), envelope(3, 1, 1, 8))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "execution_date", "total_plays") == [
        (day(0), 3),
        (day(1), 8),
    ]


def test_superseded_engagement_values_do_not_affect_mean(spark, tmp_path):
    def make_engagement_envelope(
        write_id: int, media_id: int, engagement: float
    ) -> dict:
        return envelope(write_id, 0, media_id, None) | {
            "stats": {"engagement": engagement}
        }

    harness = StreamingJobHarness(spark, tmp_path, DailyMetrics)
    initial_df = harness.after(
        make_engagement_envelope(1, 1, 1e17),
        make_engagement_envelope(2, 2, -1e300),
        make_engagement_envelope(3, 3, 0.25),
        make_engagement_envelope(4, 4, 0.0),
    )
    assert initial_df.first().avg_engagement == pytest.approx(-2.5e299, rel=1e-12)
    corrected_df = harness.after(
        make_engagement_envelope(5, 1, 0.5),
        make_engagement_envelope(6, 2, 5e-324),
        make_engagement_envelope(0, 3, 9e9),
    )
    assert corrected_df.first().avg_engagement == pytest.approx(0.1875, rel=1e-12)


@pytest.mark.parametrize("job_type", JOBS)
def test_streaming_plans_have_no_python_udfs(
    spark, tmp_path, awkward_dir, plan_of, job_type
):
    streams = (stream_table(spark, awkward_dir, name) for name in job_type.inputs)
    assert not re.search(
        "Python|Pandas|Arrow", plan_of(job_type(spark, str(tmp_path)).prepare(*streams))
    )


def test_media_below_cutoff_enters_top_videos_when_leader_drops_out(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, TopVideos)
    initial_df = harness.after(*(envelope(n, 0, n, 100 - n) for n in range(1, 22)))
    assert collect_sorted_rows(initial_df, "position", "media_id") == [
        (n, n) for n in range(1, 21)
    ]
    updated_df = harness.after(envelope(99, 0, 1, None, at="03:00:00"))
    assert collect_sorted_rows(updated_df, "position", "media_id") == [
        (n, n + 1) for n in range(1, 21)
    ]


def test_late_reading_corrects_next_gain_and_null_plays_retract_reading(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, PlayGains)
    assert collect_sorted_rows(
        harness.after(envelope(1, 0, 1, 10), envelope(2, 4, 1, 30))
    ) == [(1, day(4), 30, day(0), 20)]
    mtimes_before = get_file_mtimes(harness.state / "gains")
    assert collect_sorted_rows(harness.after(envelope(3, 2, 1, 25))) == [
        (1, day(2), 25, day(0), 15),
        (1, day(4), 30, day(2), 5),
    ]
    assert (
        mtimes_before
        and mtimes_before.items() <= get_file_mtimes(harness.state / "gains").items()
    )
    assert harness.after(
        envelope(4, 0, 1, None, at="03:00:00"), envelope(5, 2, 1, None, at="03:00:00")
    ).isEmpty()


def test_play_gains_do_not_depend_on_previous_output(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, PlayGains)
    harness.after(
        envelope(1, 0, 1, 10),
        envelope(2, 1, 1, None),
        envelope(3, 0, 2, 4),
        envelope(4, 6, 2, 9),
    )
    (harness.state / "gains").rename(tmp_path / "out-of-reach")
    assert collect_sorted_rows(
        harness.after(envelope(5, 7, 1, 12), envelope(6, 5, 2, 5))
    ) == [
        (1, day(7), 12, day(0), 2),
        (2, day(5), 5, day(0), 1),
        (2, day(6), 9, day(5), 4),
    ]


def test_late_write_merges_two_sessions_across_midnight(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, LandingSessions)
    evening_writes = [
        envelope(1, 0, 1, 5, at="23:20:00"),
        envelope(2, 0, 2, 5, at="23:45:00"),
    ]
    unrelated_writes = [envelope(3, 0, 1, 5, at="08:00:00"), envelope(5, 5, 1, 5)]
    assert (
        harness.after(
            *evening_writes, envelope(4, 1, 1, None, at="00:45:00"), *unrelated_writes
        ).count()
        == 4
    )
    assert collect_sorted_rows(
        harness.after(envelope(6, 1, None, 5, at="00:15:00")).drop("project_id")
    ) == [
        (f"{day(0)}T08:00:00.000000", f"{day(0)}T08:00:00.000000", 1, 1, 0),
        (f"{day(0)}T23:20:00.000000", f"{day(1)}T00:45:00.000000", 4, 2, 1),
        (f"{day(5)}T02:00:00.000000", f"{day(5)}T02:00:00.000000", 1, 1, 0),
    ]


def test_join_matches_response_arriving_before_its_listing_page(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, ListingResponseJoin)
    early_response = {
        "run_id": 1,
        "media_ref": "7",
        "fetched_at": NOON,
        "http_status": 200,
        "body": '{"play_count": 3}',
    }
    harness.land("stats_replies", [early_response])
    assert harness.run().isEmpty()
    page = {
        "run_id": 1,
        "page_no": 1,
        "http_status": 200,
        "body": '[{"id": 7}, {"id": 8}, {"id": 7}]',
    }
    assert collect_sorted_rows(harness.after(page)) == [
        (1, 7, 2, 1, 200, 3),
        (1, 8, 1, 0, None, None),
    ]


def test_error_windows_include_arbitrarily_late_responses(spark, tmp_path):
    def make_response(offset_hours):
        return {
            "run_id": 1,
            "media_ref": "7",
            "fetched_at": NOON + timedelta(hours=offset_hours),
            "http_status": 429,
        }

    harness = StreamingJobHarness(spark, tmp_path, ErrorWindows)
    harness.after(make_response(500))
    assert collect_sorted_rows(harness.after(make_response(0)), "window_start")[:2] == [
        ("2025-10-01T11:55:00",),
        ("2025-10-01T12:00:00",),
    ]


@pytest.mark.parametrize("job_type", [LatestMediaState, ListingResponseJoin])
def test_small_batch_appends_without_rewriting_large_state(spark, tmp_path, job_type):
    def make_rows(media_ids, batch_number):
        if job_type is LatestMediaState:
            return [
                envelope(batch_number, batch_number, n, plays=batch_number)
                for n in media_ids
            ]
        return [
            {
                "run_id": 1,
                "page_no": batch_number,
                "http_status": 200,
                "body": json.dumps([{"id": n} for n in media_ids]),
            }
        ]

    def get_state_row_counts() -> dict[Path, int]:
        files = [
            path
            for path in harness.state.rglob("part-*.parquet")
            if "checkpoint" not in path.parts
        ]
        return {path: pq.read_metadata(path).num_rows for path in files}

    harness = StreamingJobHarness(spark, tmp_path, job_type)
    harness.after(*make_rows(range(3000), 1))
    counts_before = get_state_row_counts()
    assert harness.after(*make_rows(range(40), 2)).count() == 3000
    assert (
        counts_before.items() <= get_state_row_counts().items()
        and sum(get_state_row_counts().values()) == 3040
    )


@pytest.mark.parametrize(
    "job_type", [DailyMetrics, TopVideos, PlayGains, LandingSessions]
)
def test_small_batch_reads_and_writes_few_rows_of_large_state(
    spark, tmp_path, job_type, monkeypatch
):
    def get_state_row_counts() -> dict[Path, int]:
        files = [
            path
            for path in harness.state.rglob("part-*.parquet")
            if "checkpoint" not in path.parts
        ]
        return {path: pq.read_metadata(path).num_rows for path in files}

    def track_scanned_rows(read):
        def wrapper(*args, **kwargs):
            df = read(*args, **kwargs)
            scanned_counts.extend(
                pq.read_metadata(path.removeprefix("file:")).num_rows
                for path in df.inputFiles()
            )
            return df

        return wrapper

    harness = StreamingJobHarness(spark, tmp_path, job_type)
    scanned_counts = []
    harness.after(
        *(
            envelope(2 * n + date, date, n, 10 * n + date)
            for n in range(1500)
            for date in (0, 1)
        )
    )
    counts_before = get_state_row_counts()
    for table_type in (DeltaTable, PartitionedTable):
        monkeypatch.setattr(table_type, "read", track_scanned_rows(table_type.read))
    monkeypatch.setattr(job_type, "result", lambda job: None)
    harness.after(
        *(envelope(5000 + n, 1, n, 10 * n + 5, at="02:10:00") for n in range(40))
    )
    assert sum(scanned_counts) <= 100
    assert (
        0
        < sum(
            row_count
            for path, row_count in get_state_row_counts().items()
            if path not in counts_before
        )
        <= 100
    )


def test_deltas_are_compacted_once_they_exceed_base_size(spark, tmp_path):
    def get_max_per_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    table = DeltaTable(
        spark,
        str(tmp_path),
        "key bigint, value bigint",
        get_max_per_key,
        slack_bytes=4000,
    )
    for value in range(12):
        table.append(
            spark.range(0, 50, 1, 1).selectExpr("id AS key", f"{value}L AS value")
        )
    assert (
        collect_sorted_rows(table.read()) == [(key, 11) for key in range(50)]
        and len(table.read().inputFiles()) <= 6
    )
