"""Set and multiset differences between DataFrames. All comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.ranking import replicate_rows


def anti_join_rows(
    df: DataFrame, existing: DataFrame, on: Sequence[str] | None = None
) -> DataFrame:
    """Return the rows with no match in ``existing`` on the join keys ``on`` (default: all columns)."""
    join_keys = on or df.columns
    conditions = [
        F.col(f"arrived.{key}").eqNullSafe(F.col(f"seen.{key}")) for key in join_keys
    ]
    return df.alias("arrived").join(existing.alias("seen"), conditions, "left_anti")


def diff_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ, with the difference as ``surplus``.

    A negative surplus means rows are missing from ``actual``. One shuffle covers both directions.
    """
    signed = actual.withColumn("surplus", F.lit(1)).unionByName(
        expected.withColumn("surplus", F.lit(-1))
    )
    net_counts = signed.groupBy(*expected.columns).agg(
        F.sum("surplus").alias("surplus")
    )
    return net_counts.filter(F.col("surplus") != 0)


def missing_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compute ``expected.exceptAll(actual)`` without expanding a heavily duplicated row in one task."""
    missing_counts = diff_rows(expected, actual).withColumn(
        "surplus", -F.col("surplus")
    )
    return replicate_rows(missing_counts, "surplus", "_copy").drop("_copy")
