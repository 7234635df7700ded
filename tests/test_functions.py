"""Tests for cell parsing, local time functions, version keys and report specs."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gridsnap.functions import times
from gridsnap.functions.cells import to_number, parse_timestamp
from gridsnap.functions.versions import version_key
from gridsnap.queries.loads import LENIENT_KIOSK_SPEC
from gridsnap.schemas import TEXT, schema
from gridsnap.specs import KIOSK, ReportSpec, SpecError
from tests.builders import make_frame

# This time does not exist in the session time zone: DST moves clocks from 02:00 to 03:00.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 15, 120)


def apply(spark, function, texts):
    df = make_frame(spark, [{"text": text} for text in texts], schema(text=TEXT))
    return dict(df.select("text", function(F.col("text"))).collect())


def test_parse_timestamp_requires_valid_time_in_exact_format(spark):
    valid = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "0001-01-01 00:00:00"]
    invalid = [
        "",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01",
    ]
    invalid += [
        "2024-1-01 10:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00.5",
        "now",
    ]
    invalid += [
        "2024-01-01 10:00:00\n",
        "0000-01-01 00:00:00",
        "２０２４-01-01 10:00:00",
    ]
    expected = {text: text for text in valid} | dict.fromkeys(invalid)
    assert (
        apply(spark, lambda text: parse_timestamp(text).cast("string"), expected)
        == expected
    )


def test_parse_timestamp_with_custom_format(spark):
    expected = {"10/03/2024 02:30": datetime(2024, 3, 10, 2, 30)}
    expected |= dict.fromkeys(
        ["", "31/02/2024 02:30", "1/3/2024 2:30", "10/03/2024 02:30 x"]
    )
    assert (
        apply(spark, lambda text: parse_timestamp(text, "dd/MM/yyyy HH:mm"), expected)
        == expected
    )


def test_to_number_accepts_only_ascii_integers_within_64_bits(spark):
    expected = {"+07": 7, "-0": 0, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    expected |= {"0" * 30 + "5": 5}
    expected |= dict.fromkeys(
        ["", "+", "1.0", "1e3", "1,204", "1 ", "1\n", "٣", str(2**63)]
    )
    assert apply(spark, to_number, expected) == expected


def test_version_keys(spark):
    expected = {
        "1.02": [1, 2],
        "1.2.0.00": [1, 2],
        "1.10": [1, 10],
        "0.0": [0],
        "1.0.5": [1, 0, 5],
    }
    expected |= dict.fromkeys(["", "1.", ".1", "1..2", "v1", "1234567890", "1.2\n"])
    assert apply(spark, version_key, expected) == expected


def test_time_arithmetic_ignores_session_time_zone(spark):
    timestamp = times.local_time_literal(DST_GAP_TIME)
    midnight = times.local_time_literal(datetime(2024, 3, 10))
    expected = [
        (times.truncate_to_second(timestamp), datetime(2024, 3, 10, 2, 30, 15)),
        (times.truncate_to_hour(timestamp), datetime(2024, 3, 10, 2)),
        (times.floor_minutes(timestamp, 20), datetime(2024, 3, 10, 2, 20)),
        (midnight + times.days(1), datetime(2024, 3, 11)),
        (times.seconds_between(midnight, timestamp), Decimal("9015.000120")),
        (times.format_cut_off(timestamp), "2024-03-10 02:30:15"),
        (times.format_log_time(timestamp), "2024-03-10 02:30:15.000120"),
        (times.format_log_time(midnight), "2024-03-10 00:00:00"),
    ]
    actual = spark.range(1).select([column for column, _ in expected]).first()
    assert list(actual) == [value for _, value in expected]


def test_rejects_timezone_aware_datetimes_and_reversed_date_ranges(spark):
    with pytest.raises(ValueError, match="without a zone"):
        times.local_time_literal(datetime(2024, 1, 1, tzinfo=timezone.utc))
    with pytest.raises(ValueError, match="before it starts"):
        times.explode_date_range(date(2024, 1, 2), date(2024, 1, 1))


def test_spec_from_dict():
    assert ReportSpec.from_dict({**LENIENT_KIOSK_SPEC, "error_policy": "page"}) == KIOSK


@pytest.mark.parametrize(
    "change",
    [
        {"error_policy": "ignore"},
        {"replace_key": ["week"]},
        {"replace_key": []},
        {"columns": []},
        {"columns": [{"name": "a", "type": "decimal"}]},
        {"columns": [{"name": "a"}, {"name": "a"}]},
        {"columns": [{"name": "portal_id"}]},
        {"columns": [{"name": "a", "format": "yyyy"}]},
        {"columns": ["a"]},
        {"report": "../elsewhere"},
        {"grid_id": ""},
        {"colour": "red"},
    ],
)
def test_rejects_invalid_specs(change):
    with pytest.raises(SpecError):
        ReportSpec.from_dict({**LENIENT_KIOSK_SPEC, **change})
