"""Draw a deterministic sample of users with their full histories, for trial runs."""

from pyspark.sql import DataFrame

from playmart.functions.keys import hash_fraction
from playmart.functions.numbers import parse_int
from playmart.sources.tables import TableLayout, StoredTable


def sample_users(activity: DataFrame, share: float, seed: int) -> DataFrame:
    """Return all records, unchanged, for approximately ``share`` of the users with a valid id.

    Users are selected by hashing their id with the seed, which needs no shuffle and is independent
    of the rest of the log. For a given seed, a larger sample is a superset of every smaller one.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be from 0 to 1, not {share}")
    user_id = parse_int("userId")
    return activity.filter(user_id.isNotNull() & (hash_fraction(seed, user_id) < share))


def store_sample(
    activity: DataFrame, root: str, share: float, seed: int
) -> StoredTable:
    """Write the sample to the ``activity_sample`` table."""
    table = TableLayout("activity_sample", activity.schema).at(
        activity.sparkSession, root
    )
    table.overwrite(sample_users(activity, share, seed))
    return table
