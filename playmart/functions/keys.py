"""Generated keys: fast surrogate ids, content fingerprints, hash buckets and shards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions import ColumnOrName, column


def surrogate_id(after: int = 0) -> Column:
    """Generate unique ids greater than ``after`` without a shuffle.

    The ids have gaps and depend on the partitioning. Assign them after the last shuffle of a
    write, so that a retried task replaces all of its rows at once and can't create duplicate ids.
    """
    return F.monotonically_increasing_id() + (after + 1)


def fingerprint(*values: ColumnOrName) -> Column:
    """Return a 128-bit hash of the values as a struct of two longs.

    Among a trillion distinct tuples, the probability of any collision is about one in 10**15.
    ``xxhash64`` skips nulls, so a null bitmask is hashed along with the values.
    """
    null_mask = sum(
        column(value).isNull().cast("long") * 2**bit for bit, value in enumerate(values)
    )
    seeded_fields = enumerate(("high", "low"))
    return F.struct(
        *(
            F.xxhash64(F.lit(seed), null_mask, *values).alias(field)
            for seed, field in seeded_fields
        )
    )


def fingerprint_hex(*values: ColumnOrName) -> Column:
    """Return the ``fingerprint`` as 32 hex digits."""
    digest = fingerprint(*values)
    return F.concat(
        *(F.lpad(F.hex(digest[field]), 16, "0") for field in ("high", "low"))
    )


def hash_bucket(key: ColumnOrName, num_buckets: int) -> Column:
    """Map a key to a deterministic bucket from 0 to ``num_buckets`` - 1."""
    return F.pmod(F.xxhash64(key), num_buckets).cast("int")


def hash_fraction(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *keys), 11
    ) / float(2**53)


def shard_count(rows_per_shard: int) -> Column:
    """Return an aggregate expression for the number of shards a group needs."""
    return F.ceil(F.count("*") / rows_per_shard).cast("int")


def shard_id(key: ColumnOrName, num_shards: ColumnOrName) -> Column:
    """Map a key to a zero-based shard id within its group."""
    return F.pmod(F.xxhash64(key), num_shards).cast("int")


def explode_shards(num_shards: ColumnOrName) -> Column:
    """Generate one row per shard id, for the replicated side of a salted join."""
    return F.explode(F.sequence(F.lit(0), column(num_shards) - 1))
