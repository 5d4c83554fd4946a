"""Cluster listeners by the times of day at which they listen."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.frames import filter_not_null
from playmart.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Six-hour periods, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")

MAX_ITERATIONS = 20

# Centroids are rounded to this many decimals. K-means has converged once they stop changing.
_CENTROID_DIGITS = 3


def day_part_shares(plays: DataFrame) -> DataFrame:
    """Return the share of each user's plays in each day part."""
    part = F.floor(clock.hour_of("event_time") / (24 / len(DAY_PARTS)))
    shares = [
        (F.count_if(F.col("part") == index) / F.count("*")).alias(name)
        for index, name in enumerate(DAY_PARTS)
    ]
    return (
        filter_not_null(plays, "ts", "user_id")
        .withColumn("part", part)
        .groupBy("user_id")
        .agg(*shares)
    )


def listener_segments(
    plays: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return each user's day-part shares and k-means ``segment``.

    Clusters are initialized by grouping users by their largest share, which MLlib's random
    initialization doesn't support. The cost never increases, so the result is at least as compact
    as that grouping, and segment n corresponds to ``DAY_PARTS[n]`` in every run.
    """
    shares = materialize(day_part_shares(plays), "day-parts")
    centroids = [
        [float(part == dominant_part) for part in DAY_PARTS]
        for dominant_part in DAY_PARTS
    ]
    for _ in range(max_iterations):
        mean = F.array(*(F.round(F.avg(part), _CENTROID_DIGITS) for part in DAY_PARTS))
        means = dict(shares.groupBy(_nearest_centroid(centroids)).agg(mean).collect())
        new_centroids = [
            means.get(segment, centroid) for segment, centroid in enumerate(centroids)
        ]
        if new_centroids == centroids:
            break
        centroids = new_centroids
    else:
        logger.warning(
            "the segments had not settled after %d iterations", max_iterations
        )
    return shares.withColumn("segment", _nearest_centroid(centroids))


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((F.col(part) - coord) ** 2 for part, coord in zip(DAY_PARTS, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
