"""Test that JSON with duplicate keys is accepted under the default session config. All documents are synthetic."""

import pytest

from tests.tables import NOON, collect_sorted_rows, write_tables
from viewmill.registry import discover_queries

PAGE_JSON = '[{"id":1,"name":"a"},{"id":2,"name":"b","tags":[],"tags":[]}]'
STATS_JSON = '{"play_count":3,"play_count":3}'
DOCUMENT_JSON = '{"media_id":2,"name":"b","media_info":{"id":2,"tags":[],"tags":[]},"stats":{"play_count":3}}'

EXPECTED = {
    "media_list_scan": ("media_id", [(1,), (2,)]),
    "ingest_daily": ("status", [("SUCCESS",)]),
    "ingest_raw_zone": ("media_id", [(1,), (2,)]),
    "stream_ingest_join": ("media_id", [(1,), (2,)]),
    "stats_refetch_worklist": ("media_ref", []),
    "curate_stage_counts": ("raw_rows", [(1,)]),
    "curate": ("raw_rows", [(1,)]),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("repeated-keys"),
        ingest_runs=[{"run_id": 1, "started_at": NOON, "ended_at": NOON}],
        media_pages=[
            {"run_id": 1, "page_no": 1, "http_status": 200, "body": PAGE_JSON}
        ],
        stats_replies=[
            {
                "run_id": 1,
                "media_ref": "2",
                "fetched_at": NOON,
                "http_status": 200,
                "body": STATS_JSON,
            }
        ],
        raw_files=[
            {
                "path": "execution_date=2025-10-01/media_id=2/data.json",
                "content": DOCUMENT_JSON,
            }
        ],
    )


@pytest.fixture
def plain(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    return spark


@pytest.mark.parametrize("name", EXPECTED)
def test_duplicate_json_keys_do_not_drop_records(plain, folder, name):
    column, expected = EXPECTED[name]
    assert (
        collect_sorted_rows(discover_queries()[name](plain, folder), column) == expected
    )


def test_json_with_duplicate_keys_is_profiled_and_not_quarantined(plain, folder):
    assert "not_json" not in str(
        discover_queries()["raw_quarantine"](plain, folder).collect()
    )
    assert not discover_queries()["schema_drift_census"](plain, folder).isEmpty()
