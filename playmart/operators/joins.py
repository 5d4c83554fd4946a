"""Skew-resistant equi-joins.

Adaptive Query Execution (AQE) splits a skewed join only when both sides come directly from a
shuffle and the skew shows in the shuffle statistics. Most lookup tables here are aggregated on the
join key just before the join, which prevents that. ``balanced_join`` doesn't rely on AQE.
"""

from collections.abc import Sequence

import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.keys import explode_shards, shard_id
from playmart.operators.frames import (
    fits_broadcast,
    fits_broadcast_uncompressed,
    get_shuffle_partitions,
    partition_count_for_rows,
)

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Splits of a skewed key are smaller than an average task, since several may hash to one partition.
_SPLITS_PER_TASK = 4

_BLOOM_FILTER_WORDS = 1 << 18

_ROW_SALT = "_row_salt"
_LOOKUP_SALT = "_lookup_salt"


def balanced_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] | None = None,
    many_to_many: bool = False,
    wide: bool = False,
) -> DataFrame:
    """Return ``df.join(lookup, on, how)``, salting skewed keys to spread them across tasks.

    If the lookup's estimated size is within the session's broadcast threshold, it is broadcast and
    ``df`` isn't shuffled. Otherwise the join keys of ``df`` are scanned for skew. Rows with skewed
    keys are salted, and only the matching lookup rows are replicated for each salt. The scan runs
    eagerly, so ``df`` should be cheap to compute twice.

    Args:
        spread_by: Columns hashed into the salt, which should vary within a join key. Defaults to
            all columns, which prevents column pruning; pass a subset for a wide DataFrame.
        many_to_many: Whether the lookup has duplicate keys. Skew is then measured by output rows
            per key, and both sides may be salted. Inner joins only.
        wide: Whether rows are much larger in a sort than in a shuffle, as with repetitive text.
            The partition count is then based on the row count.
    """
    if how not in _JOIN_TYPES or (many_to_many and how != "inner"):
        raise ValueError(f"can't balance this {how} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_keys, how)
    estimate_fits_broadcast = fits_broadcast(df)
    if estimate_fits_broadcast and fits_broadcast_uncompressed(df):
        return df.join(lookup, join_keys, how)

    def prevent_broadcast(side: DataFrame) -> DataFrame:
        # Force a sort-merge join, or Spark would trust its estimate and collect ``df`` to the driver.
        return side.hint("merge") if estimate_fits_broadcast else side

    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType) for key in join_keys)
    )
    key_stats = _collect_skewed_keys(
        _count_rows_by_key(df, lookup if many_to_many else None, key_hash)
    )

    def shuffle_join(
        left: DataFrame, right: DataFrame, columns: list[str]
    ) -> DataFrame:
        if wide:
            num_partitions = partition_count_for_rows(
                df.sparkSession, sum(key_stats["held"].to_pylist())
            )
            left, right = (
                side.repartition(num_partitions, *columns) for side in (left, right)
            )
        return prevent_broadcast(left).join(right, columns, how)

    skewed_keys = key_stats.drop_columns("held").drop_null()
    if not skewed_keys.num_rows:
        return shuffle_join(df, lookup, join_keys)
    skewed_keys_df = df.sparkSession.createDataFrame(skewed_keys)

    def add_salts(
        side: DataFrame, hashed_salt: str, exploded_salt: str, columns: Sequence[str]
    ) -> DataFrame:
        # Including the input partition id in the hash also spreads exact duplicates. Unlike a
        # random salt, this one is deterministic across task retries.
        row_hash = F.xxhash64(F.spark_partition_id(), *columns)
        return (
            side.join(F.broadcast(skewed_keys_df), key_hash == F.col("_key"), "left")
            .withColumn(
                hashed_salt, shard_id(row_hash, F.coalesce(hashed_salt, F.lit(1)))
            )
            .withColumn(
                exploded_salt, explode_shards(F.coalesce(exploded_salt, F.lit(1)))
            )
            .drop("_key")
        )

    left = add_salts(df, _ROW_SALT, _LOOKUP_SALT, spread_by or df.columns)
    right = add_salts(
        lookup, _LOOKUP_SALT, _ROW_SALT, lookup.columns if many_to_many else []
    )
    return shuffle_join(left, right, [*join_keys, _ROW_SALT, _LOOKUP_SALT]).drop(
        _ROW_SALT, _LOOKUP_SALT
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return all rows that match ``keys_df``, plus some false positives, without shuffling ``df``.

    Broadcasts a fixed-size Bloom filter built from the key hashes. The join keys must have the
    same types on both sides.
    """
    return _join_bloom_filter(df, keys_df, on, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` excludes, using the same Bloom filter."""
    return _join_bloom_filter(df, keys_df, on, "left_anti")


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    word_index = F.pmod(F.shiftright(F.xxhash64(*on), 6), _BLOOM_FILTER_WORDS)
    bit_index = F.pmod(F.xxhash64(*on), 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bitmap), is_set, how)


def with_group_total(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` per group of non-null ``keys`` to each row as ``output_col``.

    Aggregates and joins the totals back, since a window would process a whole group in one task.
    """
    return balanced_join(
        df, df.groupBy(*keys).agg(F.sum(value_col).alias(output_col)), keys
    )


def _count_rows_by_key(
    df: DataFrame, lookup: DataFrame | None, key_hash: Column
) -> DataFrame:
    """Count left ``rows`` and lookup ``partners`` (1 without a lookup) per hashed ``_key``."""
    keys_df = df.select(key_hash.alias("_key"), F.lit(True).alias("is_row"))
    if lookup is not None:
        keys_df = keys_df.union(lookup.select(key_hash, F.lit(False)))
    # Unmatched keys still have to be shuffled, so clamp both counts to at least one.
    return keys_df.groupBy("_key").agg(
        F.greatest(F.count_if("is_row"), F.lit(1.0)).alias("rows"),
        F.greatest(F.count_if(~F.col("is_row")), F.lit(1.0)).alias("partners"),
    )


def _collect_skewed_keys(key_counts: DataFrame) -> pyarrow.Table:
    """Collect the keys whose join output exceeds one split, with the salt count for each side.

    There are fewer skewed keys than splits, which bounds the data collected and broadcast. A key's
    splits form a grid proportional to its row counts on the two sides, minimizing replication.
    All other keys share one row with a null ``_key``. ``held`` is the row count of both sides.
    """
    spark = key_counts.sparkSession
    output_rows = F.col("rows") * F.col("partners")
    split_size = key_counts.agg(F.sum(output_rows)).scalar() / (
        _SPLITS_PER_TASK * get_shuffle_partitions(spark)
    )
    num_splits = F.col("pieces")
    num_lookup_salts = F.least(
        F.greatest(F.floor(F.sqrt(num_splits * output_rows) / F.col("rows")), F.lit(1)),
        num_splits,
    )
    return (
        key_counts.withColumn(
            "pieces", F.ceil(output_rows / F.greatest(split_size, F.lit(1.0)))
        )
        .groupBy(
            F.when(num_splits > 1, F.col("_key")).alias("_key"),
            F.ceil(num_splits / num_lookup_salts).cast("int").alias(_ROW_SALT),
            num_lookup_salts.cast("int").alias(_LOOKUP_SALT),
        )
        .agg(F.sum(F.col("rows") + F.col("partners")).cast("long").alias("held"))
        .toArrow()
    )
