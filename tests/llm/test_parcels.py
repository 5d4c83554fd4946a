"""Test packed shuffles and the counters built on them."""

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import parcels
from playmart.llm.counters import build_log_count_table


@pytest.mark.parametrize("max_fan_out", [100, 10], ids=["direct", "relayed"])
def test_routes_every_record_to_its_shard(spark, max_fan_out):
    router = parcels.ShardRouter(100, max_fan_out)

    def pack_batches(batches):
        for batch in batches:
            for byte_width in (4, 8):
                values = batch["id"].to_numpy().astype(f"i{byte_width}")
                values = values[values % 2 == byte_width // 8]
                yield from router.pack(values, values % 100).to_batches()

    def unpack_shard(shard_table):
        shard = shard_table["shard"][0].as_py()
        values = parcels.unpack(shard_table, np.dtype("i8" if shard % 2 else "i4"))
        return pa.table({"shard": [shard], "values": [sorted(values.tolist())]})

    packed_df = spark.range(0, 5000, numPartitions=5).mapInArrow(
        pack_batches, parcels.SCHEMA
    )
    assert packed_df.count() <= 5 * 2 * max_fan_out
    by_shard = router.delivered(packed_df).groupBy("shard")
    actual = dict(
        by_shard.applyInArrow(unpack_shard, "shard long, values array<long>").collect()
    )
    assert actual == {shard: list(range(shard, 5000, 100)) for shard in range(100)}


def test_rebatch_merges_and_splits_batches_without_losing_rows():
    input_batch = pa.record_batch({"id": np.arange(1000)})
    batches = list(
        parcels.rebatch(
            iter(
                [input_batch[:3], input_batch[3:3], input_batch[3:9], input_batch[9:]]
            ),
            800,
        )
    )
    assert pa.concat_batches(batches) == input_batch
    assert all(50 < batch.num_rows <= 150 for batch in batches)


def test_log_counts_aggregate_across_partitions(spark):
    df = spark.range(1, 1024, numPartitions=6)
    log_counts = build_log_count_table(
        df, lambda batch: [np.log2(batch["id"].to_numpy()).astype(int)], 12
    )
    assert log_counts[:11].tolist() == [2, 3, 4, 6, 8, 10, 12, 14, 16, 18, 0]
    assert len(log_counts) == 4096 and not log_counts[10:].any()
