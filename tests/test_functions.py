"""Tests for the column functions. The malformed JSON is synthetic test data."""

import json
import statistics
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.tables import create_df
from viewmill.functions import numbers, paths, payloads, times
from viewmill.schemas import STATS_TYPE


@pytest.fixture
def x(spark):
    return F.col("x")


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over column ``x`` against (input, expected) pairs."""

    def assert_cases(expression, cases, data_type="string"):
        df = create_df(
            spark,
            f"n int, x {data_type}",
            [{"n": n, "x": given} for n, (given, _) in enumerate(cases)],
        )
        results = [value for _, value in sorted(df.select("n", expression).collect())]
        assert list(zip((given for given, _ in cases), results)) == cases

    return assert_cases


INVALID_JSON_TEXTS = [
    None,
    "",
    " ",
    "{",
    '{"a": 1} x',
    "{}{}",
    "{},{}",
    '{"a": 1}]',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
]


def test_json_parsing_requires_exactly_one_valid_value(check, x):
    valid_cases = [
        (' {"a": [1]}\n', "object"),
        ("[]", "array"),
        ("null", "null"),
        ('"{}"', "string"),
        ("-1e3", "number"),
    ]
    cases = [
        *valid_cases,
        ("false", "boolean"),
        *((text, None) for text in INVALID_JSON_TEXTS),
    ]
    check(payloads.json_type(payloads.parse_json_value(x)), cases)
    check(
        payloads.is_json_object(x),
        [(text, json_type == "object") for text, json_type in cases],
    )


def test_is_json_object_handles_sentinel_field_name_collision(check, x):
    check(
        payloads.is_json_object(x),
        [('{"seal": "x"}', True), ('{"seal": 1}, {"seal": 1}', False)],
    )


def test_parse_json_array_preserves_null_elements(check, x):
    cases = [
        ("[1, null, {}]", 3),
        ("[]", 0),
        ("{}", None),
        ("null", None),
        ("[1] [2]", None),
        ("[1], [2]", None),
    ]
    check(F.array_size(payloads.parse_json_array(x)), cases)


def test_numeric_parsing_does_not_coerce_types(check, x):
    value = payloads.parse_json_value(x)
    non_numeric_cases = [('"7"', None), ("true", None), ("null", None), ("[7]", None)]
    check(
        payloads.json_integer(value),
        [("7", 7), ("-7", -7), ("7.0", None), ("7e0", None), *non_numeric_cases],
    )
    check(
        payloads.json_integer(value), [(str(2**63 - 1), 2**63 - 1), (str(2**63), None)]
    )
    number = payloads.decode(F.format_string('{"n": %s}', x), "n double")["n"]
    check(number, [("7", 7.0), ("0.285", 0.285), ("1e-7", 1e-7), *non_numeric_cases])


def test_key_count_requires_object_and_element_count_requires_array(check, x):
    texts = [
        '{"a": {"b": null, "c": [1]}}',
        '{"a": {}}',
        '{"a": [null, 1, {}]}',
        '{"a": "{}"}',
        '{"a": null}',
        "{}",
    ]
    value = payloads.parse_json_value(x)
    check(
        payloads.key_count(value, "a"), list(zip(texts, [2, 0, None, None, None, None]))
    )
    check(
        payloads.element_count(value, "a"),
        list(zip(texts, [None, None, 3, None, None, None])),
    )


def test_field_or_unknown_defaults_missing_field_and_preserves_null(check, x):
    cases = [
        ("{}", "unknown"),
        ('{"name": null}', None),
        ('{"Name": "a"}', "unknown"),
        ('{"name": "\\u00e9"}', "é"),
    ]
    check(payloads.field_or_unknown(x, "name"), cases)


def test_decode_nulls_only_fields_with_type_mismatch(check, x):
    stats = payloads.decode(x, STATS_TYPE)
    text = '{"load_count": "4", "play_count": 2.5, "play_rate": "NaN", "extra": [1], "visitors": 3}'
    fields = F.array(
        *(stats[name] for name in ("load_count", "play_count", "play_rate", "visitors"))
    )
    check(fields, [(text, [None, None, None, 3])])


def test_build_json_payload_preserves_nulls_and_embedded_json(spark, x):
    stats_json = '{\n  "text": "a\\n  b",\r\n  "count": 5.0\n}'
    payload = payloads.build_json_payload(
        F.struct("name"), stats=payloads.to_single_line_json(x)
    )
    [(line,)] = (
        create_df(spark, "name string, x string", [{"x": stats_json}])
        .select(payload)
        .collect()
    )
    assert json.loads(line) == {"name": None, "stats": json.loads(stats_json)}
    assert "\n" not in line and "5.0" in line


def test_format_iso_timestamp_uses_utc_with_microseconds(check, x):
    # 02:30 on this date falls in the session time zone's DST gap.
    dst_gap = datetime(2025, 3, 9, 2, 30, 0, 120, tzinfo=UTC)
    midnight = datetime(2025, 11, 2, tzinfo=UTC)
    cases = [
        (dst_gap, "2025-03-09T02:30:00.000120"),
        (midnight, "2025-11-02T00:00:00.000000"),
        (None, None),
    ]
    check(times.format_iso_timestamp(x), cases, "timestamp")
    check(
        times.format_iso_timestamp(x, date_only=True),
        [(midnight, "2025-11-02")],
        "timestamp",
    )
    check(
        times.format_iso_timestamp(times.parse_utc(x)),
        [("2025-03-09T02:30:00", "2025-03-09T02:30:00.000000")],
    )


def test_elapsed_seconds_has_microsecond_precision(check, x):
    start = times.parse_utc(F.lit("2025-12-16T04:47:23.902518"))
    check(
        times.elapsed_seconds(start, times.parse_utc(x)),
        [("2025-12-16T04:47:40.111754", 16.209236)],
    )


def test_date_parsing_applies_utc_offset_and_rejects_invalid_input(check, x):
    valid = [
        ("2025-08-31T23:30:00-07:00", date(2025, 9, 1)),
        ("2025-09-01T05:29:59+05:30", date(2025, 8, 31)),
        ("2025-09-01T05:30:00+05:30", date(2025, 9, 1)),
        ("2024-02-29T00:00:00Z", date(2024, 2, 29)),
    ]
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-01-01T23:59:60Z",
        "2025-01-01T00:00:00",
        "2025-01-01",
        "",
        None,
    ]
    check(times.parse_utc_date(x), [*valid, *((text, None) for text in invalid)])
    check(
        times.parse_date_prefix(x),
        [
            ("2025-01-31 noon", date(2025, 1, 31)),
            ("2025-1-31", None),
            ("0000-00-00", None),
        ],
    )


@pytest.mark.parametrize(
    "text", ["2025-1-01", "20250101", "2025-02-30", "2025-01-01/..", ""]
)
def test_checked_date_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        times.checked_date(text)


def test_round_metric_rounds_decimal_halves_away_from_zero(check, x):
    cases = [(0.285, 0.29), (1.005, 1.01), (-0.125, -0.13), (0.504, 0.5), (None, None)]
    check(numbers.round_metric(x), cases, "double")


def test_non_negative_delta_clamps_to_zero_and_propagates_null(check, x):
    check(
        numbers.non_negative_delta(F.lit(5), x),
        [(9, 4), (5, 0), (2, 0), (None, None)],
        "bigint",
    )
    check(numbers.zero_if_null(x), [(None, 0), (-2, -2)], "bigint")


def test_array_median_matches_statistics_median(check, x):
    arrays = [[4], [9, 1], [5, 1, 3], [7, 0, 0, 2]]
    check(
        numbers.array_median(x),
        [(values, statistics.median(values)) for values in arrays],
        "array<bigint>",
    )


def test_extracts_date_and_folder_id_from_path(check, x):
    canonical_path = "execution_date=D/media_id=unknown/data.json"
    nested_path = "execution_date=D/media_id=1/old/data.json"
    invalid_paths = [
        canonical_path + ".bak",
        canonical_path + "\n",
        "x/" + canonical_path,
        "execution_date=D/mydata.json",
    ]
    check(
        paths.extract_document_date(x),
        [
            (canonical_path, "D"),
            (nested_path, "D"),
            *((path, None) for path in invalid_paths),
        ],
    )
    check(
        paths.extract_partition_keys(x)["folder_id"],
        [
            (canonical_path, "unknown"),
            *((path, None) for path in [nested_path, *invalid_paths]),
        ],
    )
