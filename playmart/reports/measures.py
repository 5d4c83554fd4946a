"""Shared aggregate expressions that keep metric definitions consistent across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.numbers import sum_positive


def play_count() -> Column:
    """Count all plays, including duplicate deliveries, as ``plays``."""
    return F.count("*").alias("plays")


def listener_count() -> Column:
    """Count distinct non-null user ids as ``listeners``.

    Spark first shuffles by grouping key and user, so a hot key is spread across tasks.
    """
    return F.count_distinct("user_id").alias("listeners")


def track_seconds() -> Column:
    """Sum the full lengths of played tracks as ``track_seconds``, excluding invalid lengths."""
    return sum_positive("length").alias("track_seconds")
