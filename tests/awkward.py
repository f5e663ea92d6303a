"""Generators for random edge-case tables that still satisfy the schema constraints.

All data is synthetic, including the deliberately malformed JSON. Values are drawn from
small pools, so ties, duplicate keys and chains of re-uploads are common.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tests.tables import day, make_snapshot_row

MEDIA_IDS = [None, *range(5_000_000_001, 5_000_000_026)]
TITLES = [
    None,
    "",
    "  ",
    "Intro",
    "intro ",
    " INTRO",
    "Démo",
    "DÉMO",
    "two\nlines",
    "研修 🎬",
    'say "hi" \\',
]
DESCRIPTIONS = [
    None,
    "",
    "<p>a</p>",
    "<P>A</P> ",
    "<p>b</p>",
    "<p>" + "long " * 400 + "</p>",
    "intro",
]
CREATED_AT_VALUES = [
    None,
    "",
    "2025-08-30",
    "0000-00-00T00:00:00+00:00",
    "2025-02-30T10:00:00Z",
    "2025-08-31T23:30:00-07:00",
    "2025-09-01T00:30:00+05:30",
    "2025-09-10T24:00:00Z",
    "2025-09-12T08:00:00Z",
    "2025-09-12T08:00:00Z\n",
    "2024-12-31T23:59:59+00:00",
]
ATTRIBUTE_VALUES = {
    "title": TITLES,
    "hashed_id": [None, "", "abc"],
    "description": DESCRIPTIONS,
    "created_at": CREATED_AT_VALUES,
    "updated_at": CREATED_AT_VALUES,
    "duration_seconds": [None, -1.0, 0.0, 59.5, 60.0, 60.0, 600.0, 4000.25],
    "media_type": [None, "Video", "Video", "video", "Video ", "Audio"],
    "status": [
        None,
        "ready",
        "ready",
        "ready",
        "queued",
        "processing",
        "failed",
        "Ready",
    ],
    "archived": [None, False, False, True],
    "project_id": [None, 3_000_000_007, 3_000_000_007, 2, 3],
    "project_name": [None, "", "Docs", "docs", "Ünits"],
}
RATIOS = [None, 0.0, 0.125, 0.285, 0.501, 0.504, 0.75, 1.0, 1.005, 55.0, -0.25]
MALFORMED_JSON = [
    "",
    " \n",
    "{",
    '{"media_id": 5000000001',
    "<html>busy</html>",
    "{'a': 1}",
    "{} {}",
    '{"a": 1}]',
    "[] x",
]
NON_OBJECT_JSON = ["[]", '[{"media_id": 5000000001}]', "null", "7", '"{}"', "true"]
BASE_TIME = datetime(2025, 11, 1, 23, 50, tzinfo=UTC)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_curated_rows(rng: random.Random) -> tuple[list[dict], list[dict]]:
    dim_rows, fact_rows = [], []
    for media_id in MEDIA_IDS:
        attributes = {name: rng.choice(pool) for name, pool in ATTRIBUTE_VALUES.items()}
        plays = rng.choice([0, 0, 5, 100])
        daily_growth = rng.choice([0, 0, 1, 3, 20])
        for day_offset in range(
            rng.choice([0, 0, 0, 12, 30]), rng.choice([25, 46, 46, 46])
        ):
            if rng.random() < 0.15:
                changed_attribute = rng.choice(list(ATTRIBUTE_VALUES))
                attributes[changed_attribute] = rng.choice(
                    ATTRIBUTE_VALUES[changed_attribute]
                )
            if day_offset not in (17, 20) and rng.random() < 0.9:
                dim_rows.append(make_snapshot_row(day_offset, media_id, **attributes))
            plays += rng.choices(
                [rng.randint(0, daily_growth), 60 * daily_growth, -4], [30, 1, 1]
            )[0]
            for _ in range(
                0
                if day_offset in (6, 17, 30, 45)
                else rng.choices([0, 1, 2], [1, 12, 2])[0]
            ):
                measures = {
                    "page_loads": rng.choice([None, 0, 2 * plays, 2 * plays]),
                    "plays": rng.choices([plays, plays - 1, None], [12, 1, 1])[0],
                    "play_rate": rng.choice(RATIOS),
                    "hours_watched": rng.choice([None, plays / 8, plays / 8, 1.005]),
                    "engagement_pct": rng.choice(RATIOS),
                    "unique_visitors": rng.choice([None, plays, plays // 2]),
                }
                reported_measures = measures if rng.random() < 0.95 else {}
                fact_rows.append(
                    make_snapshot_row(
                        day_offset,
                        media_id,
                        media_name=rng.choice(TITLES),
                        **reported_measures,
                    )
                )
    return dim_rows, _add_duplicates(rng, fact_rows)


def _generate_sparse_object(rng: random.Random, **pools: list) -> dict:
    """Sample a value for each field from its pool, omitting some fields at random."""
    return {
        name: rng.choice(pool) for name, pool in pools.items() if rng.random() < 0.9
    }


def _generate_host_id(rng: random.Random) -> object:
    return rng.choices(
        [rng.choice(MEDIA_IDS), "5000000001", "unknown", 5_000_000_002.0], [20, 1, 1, 1]
    )[0]


def _generate_host_media(rng: random.Random) -> dict:
    project = _generate_sparse_object(rng, id=[7, 8, "7", 7.0, None], name=TITLES)
    return _generate_sparse_object(
        rng,
        id=[_generate_host_id(rng)],
        name=TITLES,
        hashed_id=ATTRIBUTE_VALUES["hashed_id"],
        description=DESCRIPTIONS,
        type=ATTRIBUTE_VALUES["media_type"],
        archived=[True, False, None, "no", 1],
        duration=[None, 30, 30.0, 12.5, "12.5", "NaN", 1e-7, True],
        created=CREATED_AT_VALUES,
        project=[project, project, project, None, [], "none"],
        thumbnail=[{"url": "https://stills.invalid/é.jpg"}, {}, None],
        tags=[[], ["a", None], None],
        **{
            rng.choice(["größe", "grüße", "size"]): [1, "{}"],
            rng.choice(["題", "名"]): [None, {"一": 1, "二": 2}],
        },
    )


def _generate_host_stats(rng: random.Random) -> dict:
    count_values = [0, 3, 3, 41, 2**40, None, "3", 3.5, 3.0]
    metric_values = [0, 0.125, 2.5, None, "0.5"]
    stats = _generate_sparse_object(
        rng,
        load_count=count_values,
        play_count=count_values,
        visitors=count_values,
        play_rate=metric_values,
        actions=[[{}]],
    )
    return (
        stats
        | _generate_sparse_object(
            rng, hours_watched=metric_values, engagement=metric_values
        )
        if rng.random() < 0.9
        else {}
    )


def _serialize_json(rng: random.Random, value: object) -> str:
    return json.dumps(
        value, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )


def _generate_api_recording(
    rng: random.Random,
) -> tuple[list[dict], list[dict], list[dict]]:
    runs, pages, stats_responses = [], [], []
    for run_id in range(1, 16):
        started_at = BASE_TIME + timedelta(
            minutes=rng.choice([0, 0, 9, 10, 560]), microseconds=rng.choice([0, 0, 120])
        )
        runs.append(
            {
                "run_id": run_id,
                "execution_date": rng.choice([None, None, "2025-11-01"]),
                "started_at": started_at,
                "ended_at": started_at
                + timedelta(seconds=rng.choice([0, 1.5, 16.209236])),
                "token_error": rng.choices([None, "", "refused"], [12, 1, 1])[0],
            }
        )
    for run_id in range(2, 17):
        for page_no in rng.sample([1, 2, 5, 5000], rng.randint(1, 3)):
            invalid_items = [None, 7, '{"id": 5000000001}', [], True]
            page_items = [
                rng.choices(
                    [_generate_host_media(rng), rng.choice(invalid_items)], [8, 1]
                )[0]
                for _ in range(rng.randint(0, 9))
            ]
            body = rng.choices(
                [
                    _serialize_json(rng, page_items),
                    rng.choice([None, "{}", *MALFORMED_JSON]),
                ],
                [15, 1],
            )[0]
            status = rng.choices([200, 503, None], [30, 1, 1])[0]
            pages.append(
                {
                    "run_id": run_id,
                    "page_no": page_no,
                    "http_status": status,
                    "body": body,
                }
            )
        for media_ref in [
            *map(str, MEDIA_IDS),
            "unknown",
            "05000000001",
            "5000000001\n",
            " 5000000002",
            "٣",
        ]:
            for seconds in rng.sample(
                [0, 1, 299, 300, 600, 90_000], rng.choices([0, 1, 2], [1, 5, 2])[0]
            ):
                bodies = [
                    _serialize_json(rng, _generate_host_stats(rng)),
                    rng.choice([None, *MALFORMED_JSON, *NON_OBJECT_JSON]),
                ]
                stats_responses.append(
                    {
                        "run_id": run_id,
                        "media_ref": media_ref,
                        "fetched_at": BASE_TIME + timedelta(seconds=seconds),
                        "http_status": rng.choices(
                            [200, 429, 404, None], [10, 1, 1, 1]
                        )[0],
                        "body": rng.choices(bodies, [5, 1])[0],
                    }
                )
    return runs, _add_duplicates(rng, pages), _add_duplicates(rng, stats_responses)


def _generate_raw_files(rng: random.Random) -> list[dict]:
    files = {
        "_SUCCESS": "",
        "execution_date=2025-10-27/media_id=1/data.json": "[]",
        "execution_date=2025-10-28/data.json": "{}",
        "execution_date=2025-10-28/media_id=1/data.json.bak": "{}",
        "old/execution_date=2025-10-28/media_id=1/data.json": "{}",
    }
    for date in ("2025-10-28", "2025-10-29"):
        for media_id in MEDIA_IDS:
            for folder in rng.sample(
                [f"{media_id}", f"{media_id}", f"{media_id}_copy", f"{media_id}/old"], 2
            ):
                document = _generate_sparse_object(
                    rng,
                    media_id=[media_id, media_id, media_id, _generate_host_id(rng)],
                    name=TITLES,
                    media_info=[
                        _generate_host_media(rng),
                        _generate_host_media(rng),
                        None,
                    ],
                    stats=[
                        _generate_host_stats(rng),
                        _generate_host_stats(rng),
                        {"play_count": 1},
                        [],
                        None,
                    ],
                    ingestion_timestamp=[
                        None,
                        f"{date}T02:00:00",
                        f"{date}T02:00:00.000001",
                    ],
                )
                content = rng.choices(
                    [
                        _serialize_json(rng, document),
                        rng.choice(MALFORMED_JSON + NON_OBJECT_JSON),
                    ],
                    [4, 1],
                )[0]
                files[f"execution_date={date}/media_id={folder}/data.json"] = content
    return [{"path": path, "content": content} for path, content in files.items()]


def _generate_raw_envelopes(rng: random.Random) -> list[dict]:
    envelopes = []
    for write_id in rng.sample(range(1000), 400):
        day_offset = rng.choice([17, 30, 44, 45, 46, 47, 49])
        ingested_at = datetime(2025, 10, 17, 23) + timedelta(
            minutes=rng.choice([0, 29, 30, 59, 60, 90, 121, 150, 1500, 1530, 4000]),
            microseconds=rng.choice([0, 0, 1]),
        )
        project = {
            "id": rng.choice([None, 3_000_000_007, 3_000_000_007, *range(9)]),
            "name": rng.choice(TITLES),
        }
        media_info = {
            "status": rng.choice(ATTRIBUTE_VALUES["status"]),
            "archived": rng.choice(ATTRIBUTE_VALUES["archived"]),
            "description": rng.choice(DESCRIPTIONS),
            "duration": rng.choice(ATTRIBUTE_VALUES["duration_seconds"]),
            "project": rng.choice([None, project, project, project]),
        }
        stats = _generate_sparse_object(
            rng,
            play_count=[None, 0, 5, 5, 9, 70],
            visitors=[1, 4],
            engagement=RATIOS,
            hours_watched=RATIOS,
        )
        envelopes.append(
            {
                "write_id": write_id,
                "execution_date": day(day_offset),
                "media_id": rng.choice([*MEDIA_IDS, 42, 43]),
                "name": rng.choice(TITLES),
                "media_info": rng.choice([None, media_info, media_info, media_info]),
                "stats": rng.choice([None, stats, stats, stats]),
                "ingestion_timestamp": ingested_at.isoformat(),
            }
        )
    return _add_duplicates(rng, envelopes)


def _generate_run_ledger(rng: random.Random) -> list[dict]:
    error_messages = [
        None,
        "",
        "no colon",
        "Fetch: status 503 on page 12",
        "Fetch: status 429 on page 1",
        "fetch: ٣ 4",
        ":",
    ]
    records = []
    for run_id in range(60):
        for seconds in rng.sample([0, 0.5, 2, 2.25, 40], rng.choice([1, 1, 2])):
            day_offset = rng.choice([-3, -2, 0, 1, 17, 47])
            started_at = datetime.fromisoformat(
                day(day_offset + rng.choice([0, 0, 1, -1]))
            )
            record_count = 0 if day_offset == -3 else rng.choice([0, 5, 12])
            records.append(
                {
                    "run_id": run_id,
                    "execution_date": day(day_offset),
                    "start_time": started_at.isoformat(),
                    "status": rng.choice(["SUCCESS", "SUCCESS", "FAILED", "failed"]),
                    "media_processed": record_count,
                    "records_ingested": record_count,
                    "errors": rng.choices(error_messages, k=rng.choice([0, 0, 1, 3])),
                    "end_time": (started_at + timedelta(seconds=seconds)).isoformat(),
                    "duration_seconds": 0.0 if day_offset == -3 else float(seconds),
                }
            )
    return _add_duplicates(rng, records)


def _generate_host_catalogue(rng: random.Random) -> list[dict]:
    def serialize_or_corrupt(value: dict) -> str | None:
        return rng.choices(
            [
                _serialize_json(rng, value),
                rng.choice([None, *MALFORMED_JSON, *NON_OBJECT_JSON]),
            ],
            [5, 1],
        )[0]

    return [
        {
            "entry_id": entry_id * rng.choice([1, 2**33 + 1]),
            "page_no": rng.choice([1, 1, 2, 3]),
            "media": serialize_or_corrupt(_generate_host_media(rng)),
            "media_ref": rng.choice([*map(str, MEDIA_IDS), None, "05000000001"]),
            "stats_status": rng.choices([200, 429, 404, None], [10, 1, 1, 1])[0],
            "stats_body": serialize_or_corrupt(_generate_host_stats(rng)),
        }
        for entry_id in rng.sample(range(-50, 100), 70)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    dim_rows, fact_rows = _generate_curated_rows(rng)
    runs, pages, stats_responses = _generate_api_recording(rng)
    return {
        "dim_media": dim_rows,
        "fact_engagement": fact_rows,
        "ingest_runs": runs,
        "media_pages": pages,
        "stats_replies": stats_responses,
        "raw_files": _generate_raw_files(rng),
        "raw_envelopes": _generate_raw_envelopes(rng),
        "run_ledger": _generate_run_ledger(rng),
        "host_catalogue": _generate_host_catalogue(rng),
    }
