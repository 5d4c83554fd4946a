"""Spark session configuration scoped to a single job step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily set ``key`` to ``value``, unless it is already set on the session.

    The value is visible to actions in other threads, so use this only for settings that don't
    affect results.
    """
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)
