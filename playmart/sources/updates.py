"""Crash-safe read-modify-write updates of table partitions.

Overwriting a partition with rows derived from it is not idempotent: retrying after a failure
either loses the input or applies the change twice. Each update is therefore written to a staging
directory and then copied into the table, so a retry repeats only the copy. The staging directory
stays inside the table, hidden from readers, until the next update replaces it.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from playmart.sources import paths
from playmart.sources.tables import WriteDistribution, StoredTable


class PartitionUpdate(NamedTuple):
    """Replacement data for a set of partitions.

    Attributes:
        rows: the complete new contents of the affected partitions.
        may_vacate: partitions to truncate if ``rows`` has no data for them.
    """

    rows: DataFrame
    may_vacate: Sequence[str] = ()


def update_partitions(
    table: StoredTable,
    build_update: Callable[[], PartitionUpdate],
    token: str | None = None,
) -> None:
    """Recover any interrupted update, then apply the result of ``build_update`` to the table.

    Args:
        build_update: called once the table is consistent; it may read the table.
        token: idempotency token for an update that must not be applied twice, such as a
            micro-batch that increments counts. The update is skipped if the latest one had the
            same token.
    """
    if not table.layout.partition_by:
        raise ValueError(f"{table.layout.name} has no partitions to update")
    staging = _StagingArea(table)
    staging.publish()
    if token is not None and staging.published_token() == token:
        return
    staging.prepare(build_update(), token)
    staging.publish()


def recover_pending_update(table: StoredTable) -> None:
    """Complete an interrupted update so that it can't overwrite newer changes later."""
    _StagingArea(table).publish()


class _StagingArea:
    """The staging directory. Its manifest is named ``_pending`` until the update is published."""

    def __init__(self, table: StoredTable):
        # The staged files already have the right sizes, so copying them needs no shuffle.
        self._table = replace(
            table, layout=replace(table.layout, placement=WriteDistribution.IN_PLACE)
        )
        self._copy = replace(table, path=paths.join(table.path, "_update", "rows"))
        self._draft, self._pending, self._published = (
            paths.HadoopPath(table.spark, paths.join(self._copy.path, name))
            for name in ("_draft", "_pending", "_published")
        )

    def prepare(self, update: PartitionUpdate, token: str | None) -> None:
        self._copy.overwrite(update.rows)
        self._draft.write_text(
            json.dumps({"token": token, "may_vacate": update.may_vacate})
        )
        self._draft.rename(self._pending)

    def publish(self) -> None:
        if not self._pending.exists():
            return
        self._table.overwrite_partitions(self._copy.read())
        for partition in json.loads(self._pending.read_text())["may_vacate"]:
            if not self._copy.has_partition(partition):
                self._table.clear_partition(partition)
        self._pending.rename(self._published)

    def published_token(self) -> str | None:
        if not self._published.exists():
            return None
        return json.loads(self._published.read_text())["token"]
