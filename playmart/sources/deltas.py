"""Merge-on-read state tables, with update cost proportional to the incoming rows.

Updates are appended as deltas and merged by key at read time. Deltas start in tier 0. After
``fan_in`` appends, tier 0 is compacted into tier 1; after ``fan_in`` such compactions, tier 1
into tier 2, and so on. This keeps both read and write amplification low.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.schemas import INT, struct_of
from playmart.sources.appends import AppendJournal
from playmart.sources.tables import TableLayout, WriteDistribution, StoredTable
from playmart.sources.updates import (
    PartitionUpdate,
    recover_pending_update,
    update_partitions,
)


@dataclass(frozen=True)
class DeltaLayout:
    """Storage layout of a merge-on-read table under an output root.

    Attributes:
        merge: reduces rows to one per key; must be commutative and associative.
        sort_by: the sort column for compacted files, so that filters on it can skip data.
    """

    name: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    sort_by: str
    fan_in: int = 16

    def at(self, spark: SparkSession, root: str) -> "DeltaTable":
        layout = TableLayout(
            self.name,
            struct_of(self.schema, tier=INT),
            ("tier",),
            WriteDistribution.IN_PLACE,
        )
        return DeltaTable(layout.at(spark, root), self)


@dataclass(frozen=True)
class DeltaTable:
    """A merge-on-read table at a specific path."""

    stored: StoredTable
    layout: DeltaLayout

    def read(self) -> DataFrame:
        """Return the merged row for each key, or an empty DataFrame if nothing has been added."""
        return self.layout.merge(self.deltas()).select(*self.layout.schema.names)

    def deltas(self) -> DataFrame:
        """Return the unmerged rows, for callers whose own aggregation already merges them."""
        return self.stored.read_or_empty().select(*self.layout.schema.names)

    def add(self, df: DataFrame, token: str) -> None:
        """Append ``df`` as a delta unless ``token`` was already committed, then compact if due."""
        journal = AppendJournal(self.stored)
        recover_pending_update(self.stored)
        journal.append(self.layout.merge(df).withColumn("tier", F.lit(0)), token)
        append_count, tier = journal.appends(), 0
        while append_count % self.layout.fan_in ** (tier + 1) == 0:
            tier += 1
        if tier:
            update_partitions(
                self.stored, lambda: self._merged_into(tier), str(append_count)
            )

    def _merged_into(self, tier: int) -> PartitionUpdate:
        merged = self.layout.merge(self.stored.read().filter(F.col("tier") <= tier))
        compacted = merged.orderBy(self.layout.sort_by).withColumn("tier", F.lit(tier))
        return PartitionUpdate(
            compacted, may_vacate=[f"tier={lower}" for lower in range(tier)]
        )
