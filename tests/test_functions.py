"""Test column expressions against Python's arithmetic and datetime results."""

import random
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from playmart.functions import clock, keys, numbers, text
from tests.builders import at, make_df
from tests.compare import collect_rows


def evaluate_expressions(spark, dtype, values, *expressions):
    """Evaluate the expressions with ``values`` as column ``x`` and return results in input order."""
    rows = collect_rows(
        make_df(spark, [(value,) for value in values], f"x {dtype}").select(
            *expressions
        )
    )
    return [row[0] if len(row) == 1 else row for row in rows]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_integers_become_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    parse_cases = {
        " 7 ": 7,
        "007": 7,
        "+7": 7,
        "-2147483648": -(2**31),
        "0" * 30 + "7": 7,
    }
    parse_cases |= dict.fromkeys(
        ["", " ", "1.5", "7.", "1e2", "2147483648", "\t7", "7\n", "٧", None]
    )
    assert evaluate_expressions(
        spark, "string", parse_cases, numbers.parse_int("x")
    ) == list(parse_cases.values())

    cast_cases = {
        2**31 - 1: 2**31 - 1,
        2**31: None,
        -(2**31) - 1: None,
        2**32 + 5: None,
        None: None,
    }
    assert evaluate_expressions(
        spark, "bigint", cast_cases, numbers.try_cast_int("x")
    ) == list(cast_cases.values())


def test_floor_div_is_exact_across_64_bit_range(spark):
    values = [0, 999, 1000, -1, -1000, -1001, 2**63 - 1, -(2**63)]
    assert evaluate_expressions(
        spark, "bigint", values, numbers.floor_div("x", 1000)
    ) == [value // 1000 for value in values]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_fields_ignore_session_time_zone(spark, configure, session_zone):
    configure({"spark.sql.session.timeZone": session_zone})
    rng = random.Random(1)
    timestamps = [rng.randrange(-(10**11), 2 * 10**12) for _ in range(300)]
    timestamps += [
        -1,
        at("2018-12-31 00:05"),
        at("2019-03-10 02:30"),
        at("2020-02-29 12:00"),
    ]

    def get_expected_fields(millis):
        time = datetime(1970, 1, 1, 5) + timedelta(seconds=millis // 1000)
        text_fields = (
            time.strftime("%H:%M:%S"),
            str(int(time.strftime("%I"))),
            str(time.day),
        )
        calendar_fields = (
            time.isocalendar().week,
            time.month,
            time.year,
            time.isoweekday() % 7 + 1,
        )
        return (
            time,
            *text_fields,
            *calendar_fields,
            time.date() - timedelta(time.weekday()),
        )

    time = clock.event_time("x")
    fields = (
        time,
        *clock.text_fields(time),
        *clock.calendar_fields(time),
        clock.week_start(time),
    )
    assert evaluate_expressions(spark, "bigint", timestamps, *fields) == list(
        map(get_expected_fields, timestamps)
    )


@pytest.mark.parametrize("zone", ["UTC", "EST", "America/New_York", "Asia/Tokyo"])
def test_ts_is_interpreted_as_local_time_in_source_time_zone(spark, zone):
    local_times = [datetime(2018, 1, 15, 22, 30), datetime(2018, 7, 15, 22, 30)]
    timestamps = [
        int(dt.replace(tzinfo=UTC).timestamp()) * 1000 + 999 for dt in local_times
    ]
    expected = [dt - ZoneInfo(zone).utcoffset(dt) for dt in local_times]
    assert (
        evaluate_expressions(spark, "bigint", timestamps, clock.event_time("x", zone))
        == expected
    )


def test_out_of_range_ts_becomes_null(spark):
    assert evaluate_expressions(
        spark, "bigint", [2**63 - 1, -(2**63)], clock.event_time("x")
    ) == [None, None]


def test_extracts_platform_from_user_agent(spark):
    expected = {
        "A/1 (Phone; S) B (x)": "Phone",
        '"A/1 ( Smart TV )"': "Smart TV",
        "a;(b(c)": "b(c",
    }
    expected |= dict.fromkeys(
        ["A/1 (Phone", "A/1 ( ;x) (y)", "A/1", "", None], "unknown"
    )
    assert evaluate_expressions(spark, "string", expected, text.platform("x")) == list(
        expected.values()
    )


def test_similar_tuples_have_distinct_fingerprints(spark):
    values = [None, "", " ", "a", "ab", "b", "null"]
    pairs_df = make_df(
        spark, [(a, b) for a in values for b in values], "a string, b string"
    )
    fingerprints = [
        value
        for (value,) in collect_rows(pairs_df.select(keys.fingerprint_hex("a", "b")))
    ]
    assert len(set(fingerprints)) == len(values) ** 2
    assert {len(value) for value in fingerprints} == {32}


def test_hash_fraction_is_uniform_and_independent_across_seeds(spark):
    is_sampled = [keys.hash_fraction(seed, "id") < 0.25 for seed in (1, 2)]
    sample_count, overlap_count = (
        spark.range(40_000)
        .agg(F.count_if(is_sampled[0]), F.count_if(is_sampled[0] & is_sampled[1]))
        .first()
    )
    assert sample_count == pytest.approx(10_000, rel=0.04)
    assert overlap_count == pytest.approx(2_500, rel=0.08)
