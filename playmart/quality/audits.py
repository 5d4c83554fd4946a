"""Data quality audits for star schema keys, activity log values and log deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import clock
from playmart.functions.numbers import (
    floor_div,
    is_integer_text,
    try_cast_int,
    parse_int,
)
from playmart.operators.frames import union_with_labels, filter_not_null
from playmart.plans.events import is_play, record_key
from playmart.plans.star import Star


def star_integrity(
    star: Star, plays: DataFrame, fact_keys: DataFrame | None = None
) -> DataFrame:
    """Count violations of eight integrity checks on a planned or stored star schema.

    ``repeated_*`` counts duplicate dimension keys, which cause join fan-out. ``orphan_*`` counts
    fact rows whose foreign key is null or missing from the dimension. ``unmatched_plays`` counts
    plays dropped by the artist join, and ``shared_artist_name`` counts names that map to multiple
    artist ids, which make that join ambiguous.

    For a planned star schema, pass the result of ``facts.count_songplays_by_key`` as
    ``fact_keys`` to avoid computing the fact table.
    """
    dimensions = {
        "song_id": star.songs,
        "artist_id": star.artists,
        "user_id": star.users,
    }
    if fact_keys is None:
        keys = star.songplay.select(*(F.col(key).cast("string") for key in dimensions))
        fact_keys = keys.unpivot([], keys.columns, "key", "id").withColumn(
            "fact_rows", F.lit(1)
        )
    fact_counts = fact_keys.groupBy("key", "id").agg(
        F.sum("fact_rows").alias("fact_rows")
    )
    dim_ids = {
        key: filter_not_null(table, key).select(F.col(key).cast("string").alias("id"))
        for key, table in dimensions.items()
    }
    dim_counts = (
        union_with_labels("key", dim_ids)
        .groupBy("key", "id")
        .agg(F.count("*").alias("dimension_rows"))
    )
    key_checks = []
    for key in dimensions:
        is_key = F.col("key") == key
        orphans = F.when(is_key & F.isnull("dimension_rows"), F.col("fact_rows"))
        key_checks += [
            F.count_if(is_key & (F.col("dimension_rows") > 1)).alias(f"repeated_{key}"),
            F.sum(orphans).alias(f"orphan_{key}"),
        ]
    key_violations = fact_counts.join(dim_counts, ["key", "id"], "full").agg(
        *key_checks
    )

    ids_per_name = (
        filter_not_null(star.artists, "artist_name")
        .groupBy(F.col("artist_name").alias("artist"))
        .agg(F.count_distinct("artist_id").alias("artist_ids"))
    )
    name_violations = (
        plays.groupBy("artist")
        .count()
        .join(ids_per_name, "artist", "full")
        .agg(
            F.sum(F.when(F.isnull("artist_ids"), F.col("count"))).alias(
                "unmatched_plays"
            ),
            F.count_if(F.col("artist_ids") > 1).alias("shared_artist_name"),
        )
    )
    key_rows, name_rows = (
        checks.unpivot([], checks.columns, "check_name", "violations")
        for checks in (key_violations, name_violations)
    )
    return key_rows.union(name_rows).fillna(0, ["violations"])


def audit_cast_losses(activity: DataFrame) -> DataFrame:
    """Report raw values that become null when cast to 32-bit integers, with reasons and counts."""
    int_casts = {
        "userId": parse_int("userId"),
        **{
            name: try_cast_int(name)
            for name in ("sessionId", "itemInSession", "status")
        },
    }
    failed_casts = [
        F.when(result.isNull(), F.col(name).cast("string")).alias(name)
        for name, result in int_casts.items()
    ]
    raw_values = activity.select(is_play().alias("is_play"), *failed_casts).unpivot(
        "is_play", list(int_casts), "field_name", "raw_value"
    )
    counts = (
        filter_not_null(raw_values, "raw_value")
        .groupBy("field_name", "raw_value")
        .agg(F.count("*").alias("row_count"), F.count_if("is_play").alias("play_count"))
    )
    reason = (
        F.when(F.trim("raw_value") == "", "empty")
        .when(is_integer_text("raw_value"), "out_of_range")
        .otherwise("not_integer")
    )
    return counts.select(
        "field_name", "raw_value", reason.alias("reason"), "row_count", "play_count"
    )


def audit_deliveries(activity_log: DataFrame) -> DataFrame:
    """Count new, duplicate, late-arriving and null-timestamp rows per log file date."""
    event_day = floor_div("ts", clock.DAY * 1000)
    delay_days = F.unix_date("file_date") - event_day
    daily_stats = activity_log.groupBy("file_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(delay_days > 0).alias("late_rows"),
        try_cast_int(F.max(delay_days)).alias("max_delay_days"),
        F.count_if(F.isnull("ts")).alias("undated_rows"),
    )
    first_seen = activity_log.groupBy(record_key()).agg(
        F.min("file_date").alias("file_date")
    )
    new_counts = first_seen.groupBy("file_date").agg(F.count("*").alias("new_records"))
    return (
        daily_stats.join(new_counts, "file_date", "left")
        .fillna(0, ["new_records"])
        .select(
            "file_date",
            "row_count",
            "new_records",
            (F.col("row_count") - F.col("new_records")).alias("repeated_rows"),
            "late_rows",
            "max_delay_days",
            "undated_rows",
        )
    )
