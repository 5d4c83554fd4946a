"""Reconcile a stored star schema against the one computed from its inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import filled
from playmart.operators.bags import diff_rows
from playmart.operators.frames import union_with_labels
from playmart.plans.star import Star


def reconcile_star(expected: Star, stored: Star) -> DataFrame:
    """Count missing and extra rows in each table of the stored star schema."""
    count_diff = F.col("surplus")
    totals = [
        F.coalesce(F.sum(F.when(count_diff < 0, -count_diff)), F.lit(0)).alias(
            "missing_rows"
        ),
        F.coalesce(F.sum(F.when(count_diff > 0, count_diff)), F.lit(0)).alias(
            "extra_rows"
        ),
    ]
    table_diffs = {
        name: diff_rows(expected_df, stored_df).agg(*totals)
        for name, expected_df, stored_df in zip(
            Star._fields,
            _normalize_for_comparison(expected),
            _normalize_for_comparison(stored),
        )
    }
    return union_with_labels("table_name", table_diffs)


def _normalize_for_comparison(star: Star) -> Star:
    """Drop ``songplay_id`` and null empty ``artist_id`` partition values; both change on write."""
    return star._replace(
        songs=star.songs.withColumn("artist_id", filled("artist_id")),
        songplay=star.songplay.drop("songplay_id"),
    )
