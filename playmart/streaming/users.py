"""Streaming upserts into a table of each user's current name and level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playmart.operators.frames import union_all
from playmart.operators.joins import bloom_semi_join
from playmart.plans import dimensions, star
from playmart.schemas import BIGINT, struct_of
from playmart.sources.deltas import DeltaLayout
from playmart.sources.scratch import staged
from playmart.streaming.sinks import for_each_batch

CURRENT_USERS = DeltaLayout(
    "current_users",
    struct_of(
        star.USERS.schema, last_ts=BIGINT, event_count=BIGINT, item_in_session=BIGINT
    ),
    merge=dimensions.merge_user_states,
    sort_by="user_id",
)


def upsert_users(events: DataFrame, root: str) -> DataStreamWriter:
    """Upsert each user's latest attributes and event count.

    A late event that is older than the stored state only increments the count.
    """

    def process_batch(batch_df: DataFrame, token: str) -> None:
        totals = batch_df.groupBy("user_id").agg(
            F.max("last_ts").alias("last_ts"), F.sum("event_count").alias("event_count")
        )
        with staged(totals, "batch") as staged_totals:
            CURRENT_USERS.at(batch_df.sparkSession, root).add(
                _get_latest_state_candidates(batch_df, staged_totals), token
            )

    return for_each_batch(
        dimensions.to_user_states(events), root, CURRENT_USERS.name, process_batch
    )


def _get_latest_state_candidates(states: DataFrame, totals: DataFrame) -> DataFrame:
    """Prefilter states so that the merge sorts far fewer rows but gives the same result.

    Only a state with its user's maximum timestamp can be the latest. The ``totals`` rows supply
    the counts; their other attributes are null, so they never outrank such a state.
    """
    candidates = bloom_semi_join(states, totals, ["user_id", "last_ts"])
    return union_all([candidates.withColumn("event_count", F.lit(0)), totals])
