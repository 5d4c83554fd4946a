"""Persisted HyperLogLog sketches of listeners per artist, mergeable across periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.operators.frames import filter_not_null
from playmart.reports.measures import play_count
from playmart.schemas import BIGINT, BINARY, STRING, struct_of
from playmart.sources.tables import TableLayout

# 2**13 registers: about 1% standard error, using at most 8 KB per artist and month.
SKETCH_BITS = 13

ALL_MONTHS = "all"

LISTENER_SKETCHES = TableLayout(
    "artist_listeners",
    struct_of(artist=STRING, period=STRING, plays=BIGINT, sketch=BINARY),
    partition_by=("period",),
)


def build_monthly_sketches(plays: DataFrame) -> DataFrame:
    """Compute the play count and a HyperLogLog sketch of listeners per artist and month."""
    period = clock.month_label(clock.date_of("event_time")).alias("period")
    return (
        filter_not_null(plays, "ts", "artist", "user_id")
        .groupBy("artist", period)
        .agg(play_count(), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"))
    )


def artist_listeners(sketches: DataFrame) -> DataFrame:
    """Return plays and estimated listeners per artist, by month and across all input months."""
    all_months = sketches.groupBy("artist").agg(
        F.lit(ALL_MONTHS).alias("period"),
        F.sum("plays").alias("plays"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    estimate = F.hll_sketch_estimate("sketch").alias("listeners_estimate")
    return sketches.unionByName(all_months).select(
        "artist", "period", "plays", estimate
    )
