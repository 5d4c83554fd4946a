"""Idempotent appends to a stored table, with cost proportional to the incoming rows."""

import hashlib
import json
import posixpath
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from playmart.operators.bags import anti_join_rows
from playmart.operators.frames import fits_broadcast
from playmart.operators.joins import balanced_join, bloom_anti_join, bloom_semi_join
from playmart.sources import paths
from playmart.sources.scratch import staged
from playmart.sources.tables import TableLayout, StoredTable


def append_if_absent(
    table: StoredTable, df: DataFrame, key_cols: Sequence[str] | None = None
) -> None:
    """Append rows not already in the table, matching on ``key_cols`` or on all columns.

    ``df`` must already be deduplicated. Only the partitions it touches are scanned. A retry
    appends only the rows that are still missing.
    """
    if not table.layout.partition_by or not table.exists():
        table.append(anti_join_rows(df, table.read_or_empty(), key_cols))
        return
    with staged(df, "batch") as batch:
        existing = table.read_partitions(table.partitions_of(batch))
        table.append(anti_join_rows(batch, existing, key_cols))


def append_distinct(table: StoredTable, df: DataFrame, key: str) -> None:
    """Like ``append_if_absent``, but deduplicates wide rows identified by a non-null ``key``.

    Duplicates are detected on the key column alone, so few unique rows are shuffled. ``df`` is
    evaluated several times and must be deterministic. Stage it first if it is more expensive to
    compute than to write.
    """
    keys = df.select(key, F.lit(0).alias("stored"))
    if table.exists():
        keys = keys.union(
            table.read_partitions(table.partitions_of(df)).select(key, F.lit(1))
        )
    counts = keys.groupBy(key).agg(
        F.count("*").alias("copies"), F.sum("stored").alias("stored")
    )
    duplicate_counts = counts.filter("copies > 1 AND copies > stored")
    with staged(duplicate_counts, "repeats") as duplicate_keys, ExitStack() as stack:
        candidates = bloom_semi_join(df, duplicate_keys, [key])
        existing_keys = duplicate_keys.filter("stored > 0").select(key)
        if not fits_broadcast(existing_keys):
            # Stage the candidates so the join's hot key detection doesn't rescan the full input.
            candidates = stack.enter_context(staged(candidates, "suspects"))
        new_rows = balanced_join(
            candidates, existing_keys, key, "left_anti", spread_by=[key]
        ).distinct()
        table.append(bloom_anti_join(df, duplicate_keys, [key]).unionByName(new_rows))


class AppendJournal:
    """Commit log for exactly-once appends, each identified by an idempotency token.

    Rows are written to a hidden staging directory, committed with a marker file, and then moved
    into the table. After a crash, the marker determines whether to rewrite the data or only finish
    the move. The journal also tracks the table's maximum ID to avoid scanning existing rows. It is
    stored inside the table directory, so overwriting the table resets it.
    """

    def __init__(self, table: StoredTable):
        self._table = table
        self._folder = paths.HadoopPath(table.spark, table.path)
        self._incoming = replace(
            table, path=paths.join(table.path, "_journal", "incoming")
        )
        self._draft = self._note("incoming/_draft")
        self._pending = self._note("incoming/_pending")
        self._totals = self._note("totals")

    def has(self, token: str) -> bool:
        """Return whether ``token`` was committed, first completing any interrupted append."""
        self.finish()
        return self._receipt(token).exists()

    def append(
        self,
        df: DataFrame,
        token: str,
        attached: Mapping[TableLayout, DataFrame] | None = None,
    ) -> None:
        """Append ``df`` and the rows for any nested ``attached`` tables in a single commit."""
        if self.has(token):
            return
        max_id = self.highest_id()
        id_observation = Observation() if self._table.layout.surrogate_key else None
        self._incoming.overwrite(df, ids_after=max_id, ids=id_observation)
        for layout, attached_df in (attached or {}).items():
            layout.at(self._table.spark, self._incoming.path).overwrite(attached_df)
        if id_observation is not None:
            max_id = id_observation.get["highest"] or max_id
        totals = {"appends": self.appends() + 1, "highest_id": max_id}
        self._draft.write_text(json.dumps({"token": token, "totals": totals}))
        self._draft.rename(self._pending)
        self.finish()

    def finish(self) -> None:
        """Move the staged files of a committed append into the table."""
        if not self._pending.exists():
            return
        staging_dir = self._note("incoming")
        prefix = str(staging_dir)
        rel_paths = [
            file[len(prefix) + 1 :]
            for file in staging_dir.files_in([prefix], ".parquet")
        ]
        for partition in set(map(posixpath.dirname, rel_paths)):
            self._folder.below(partition).make_folder()
        for rel_path in rel_paths:
            staging_dir.below(rel_path).rename(self._folder.below(rel_path))
        commit = json.loads(self._pending.read_text())
        self._totals.write_text(json.dumps(commit["totals"]))
        self._pending.rename(self._receipt(commit["token"]))

    def appends(self) -> int:
        """Return the number of completed appends."""
        return self._read_totals().get("appends", 0)

    def highest_id(self) -> int:
        """Return the surrogate key high-water mark, scanning the table only if none is recorded."""
        recorded_id = self._read_totals().get("highest_id")
        return self._highest_in(self._table) if recorded_id is None else recorded_id

    def note_highest_id(self, max_id: int | None) -> None:
        """Record the surrogate key high-water mark.

        Other writers that assign IDs must pass None before writing and the new bound afterwards.
        """
        self._totals.write_text(
            json.dumps(self._read_totals() | {"highest_id": max_id})
        )

    def _highest_in(self, table: StoredTable) -> int:
        key = table.layout.surrogate_key
        return (table.read_or_empty().agg(F.max(key)).first()[0] or 0) if key else 0

    def _read_totals(self) -> dict:
        # A crash between creating and closing the file leaves it empty.
        return (
            json.loads(self._totals.read_text() or "{}")
            if self._totals.exists()
            else {}
        )

    def _receipt(self, token: str) -> paths.HadoopPath:
        return self._note(hashlib.sha256(token.encode()).hexdigest())

    def _note(self, name: str) -> paths.HadoopPath:
        return self._folder.below(f"_journal/{name}")
