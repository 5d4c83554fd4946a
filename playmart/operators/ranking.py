"""Top-N ranking and row numbering without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import ColumnOrName
from playmart.operators.frames import get_shuffle_partitions
from playmart.sources.scratch import materialize

COPIES_PER_BLOCK = 100_000

# monotonically_increasing_id stores the position within a partition in its low bits.
_POSITION_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Spark optimizes a filtered ``row_number`` into a window group limit before the shuffle, so
    each task emits at most ``n`` rows per group, regardless of group size. By default this
    applies for ``n`` up to 1000.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def get_global_top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows with their ``position``, limiting before the unpartitioned window."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers following ``order_by``, which must be a total order.

    Rows are range-partitioned, sorted and materialized with their position in each partition, then
    offset by the row counts of earlier partitions. One count is collected per shuffle partition.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    indexed_df = materialize(sorted_df, "numbering")
    partition_id = F.shiftright("_place", _POSITION_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset = F.get(
        F.split(F.lit(" ".join(map(str, offsets))), " ").cast("array<bigint>"),
        partition_id,
    )
    return indexed_df.select(
        *df.columns, (offset + F.col("_place") % 2**_POSITION_BITS).alias(output_col)
    )


def replicate_rows(
    df: DataFrame, count_col: str, output_col: str, block: int = COPIES_PER_BLOCK
) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 1 in ``output_col``.

    The first ``block`` copies are generated without a shuffle. Remaining blocks are repartitioned
    before being exploded, so a row with billions of copies is spread across all tasks.
    """
    num_copies = F.col(count_col).cast("long")
    first_block = df.filter(num_copies > 0).withColumn("_first", F.lit(1).cast("long"))
    block_starts = F.sequence(
        F.lit(block + 1).cast("long"), num_copies, F.lit(block).cast("long")
    )
    remaining_blocks = (
        df.filter(num_copies > block)
        .withColumn("_first", F.explode(block_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_first")
    )
    copy_numbers = F.sequence(
        "_first", F.least(F.col("_first") + (block - 1), num_copies)
    )
    exploded_df = first_block.unionByName(remaining_blocks).withColumn(
        output_col, F.explode(copy_numbers)
    )
    return exploded_df.drop("_first", count_col)
