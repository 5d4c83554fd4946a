"""Test that sketch-based queries stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from playmart.definitions import load_sql
from playmart.operators.frames import union_all
from playmart.quality import profiles
from playmart.quality import queries as quality
from playmart.reports import queries as reports
from playmart.reports import reach
from tests.builders import at, make_df, make_plays_df, record
from tests.compare import collect_rows, run_sql


@pytest.fixture(params=["empty_data", "awkward_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_tolerance(
    estimate: int, exact: int, rel_tol: float = 0.05, abs_tol: int = 2
) -> bool:
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_distinct_estimates(spark, data_dir):
    profile_df = quality.approx_distinct_profile(spark, data_dir)
    estimates = {row[:2]: row[2:] for row in collect_rows(profile_df)}
    exact = collect_rows(quality.column_profile(spark, data_dir))
    assert len(estimates) == len(exact) == 25
    for table, column, row_count, null_count, _, distinct_count, _ in exact:
        non_null_count, estimate = estimates[table, column]
        assert non_null_count == row_count - null_count
        assert is_within_tolerance(estimate, distinct_count)


def test_distinct_profile_counts_empty_strings_but_not_nulls(spark):
    df = make_df(spark, [("", None), ("", None)], "empty string, missing double")
    assert collect_rows(profiles.approx_distinct_profile(df)) == [
        ("empty", 2, 1),
        ("missing", 0, 0),
    ]


def test_heavy_hitters(spark, data_dir):
    reported = {
        row[:2]: row[2:]
        for row in collect_rows(quality.approx_heavy_keys(spark, data_dir))
    }
    _, exact = run_sql(data_dir, load_sql("playmart.quality", "key_value_counts"))
    for field, value, total, count in exact:
        if (field, value) in reported:
            field_rows, estimate = reported.pop((field, value))
            assert field_rows == total and count >= 0.005 * total
            assert abs(estimate - count) <= 0.005 * total
        else:
            assert count < 0.01 * total
    assert not reported


@pytest.mark.parametrize("partitions", [1, 7])
def test_heavy_hitter_is_not_evicted_by_later_rare_keys(spark, partitions):
    row_id = F.col("id")
    key = (
        F.when(row_id < 1000, "early")
        .when(row_id > 99_500, "late")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(0, 100_000, 1, partitions).select(key.alias("key"))
    ((_, value, field_rows, estimate),) = collect_rows(
        profiles.find_heavy_hitters(df, ["key"])
    )
    assert (value, field_rows) == ("early", 100_000) and abs(estimate - 1000) <= 250


def test_artist_listeners(spark, data_dir):
    sql = load_sql("playmart.reports", "exact_artist_listeners")
    exact = sorted(run_sql(data_dir, sql)[1])
    approx = sorted(collect_rows(reports.approx_artist_listeners(spark, data_dir)))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert all(
        is_within_tolerance(actual[3], expected[3]) and actual[3] >= 1
        for actual, expected in zip(approx, exact)
    )


def test_sketches_have_bounded_size_and_count_returning_listeners_once(spark):
    user_id_ranges = {"2018-10-05": (0, 20_000), "2018-11-05": (10_000, 30_000)}
    monthly_dfs = [
        make_plays_df(spark, [record(ts=at(day))]).withColumn(
            "user_id", F.explode(F.sequence(F.lit(start), F.lit(end - 1)))
        )
        for day, (start, end) in user_id_ranges.items()
    ]
    sketches_df = reach.build_monthly_sketches(union_all(monthly_dfs))
    assert all(
        len(sketch) < 9000 for (sketch,) in collect_rows(sketches_df.select("sketch"))
    )
    listener_counts = {
        row[1]: row[3] for row in collect_rows(reach.artist_listeners(sketches_df))
    }
    assert is_within_tolerance(
        listener_counts["2018-10"], 20_000
    ) and is_within_tolerance(listener_counts["all"], 30_000)


def test_session_quantiles(spark, data_dir):
    sql = load_sql("playmart.reports", "session_durations")
    exact = {
        (year, month): durations for year, month, durations in run_sql(data_dir, sql)[1]
    }
    approx = collect_rows(reports.approx_session_quantiles(spark, data_dir))
    assert len(approx) == len(exact)
    for year, month, session_count, *estimates in approx:
        durations = exact[year, month]
        assert session_count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, value in enumerate(durations, start=1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * session_count) for rank in ranks)
                <= session_count / 1000 + 1
            )
