"""Structured Streaming jobs that incrementally update stored tables.

Records arrive up to weeks late and none may be dropped, so a watermark could never evict state
store entries. Each job therefore keeps its state in its output table: a micro-batch is aggregated
and merged into only the affected partitions. The merge is idempotent, so a batch replayed after
a restart is not applied twice.

Each job returns a ``DataStreamWriter`` with its checkpoint location set; the caller chooses the
trigger and starts the query.
"""
