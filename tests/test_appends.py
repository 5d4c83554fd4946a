"""Test how many times appends scan their input and how they handle edge-case rows."""

import pytest

from playmart.plans import star
from playmart.plans.events import to_events
from playmart.schemas import BIGINT, struct_of
from playmart.sources import json_files
from playmart.sources.appends import AppendJournal, append_if_absent
from playmart.sources.tables import TableLayout
from playmart.streaming import ingest
from playmart.streaming.replay import read_activity_stream, run_available_now
from tests.builders import (
    at,
    make_catalog_df,
    make_df,
    make_log_df,
    record,
    song,
    write_files,
)
from tests.compare import assert_same_rows, assert_unique_positive
from tests.counters import ExecutionMetrics, counted_work

BATCH_SIZE = 1_000


def make_batch(**overrides) -> list[dict]:
    return [record(itemInSession=i, **overrides) for i in range(BATCH_SIZE)]


def deliver(spark, base_dir, records) -> ExecutionMetrics:
    """Write records as Parquet, run the deduplication job and return its execution metrics."""
    landing_path = str(base_dir / "inbox")
    make_log_df(spark, records).write.mode("append").parquet(landing_path)
    with counted_work(spark) as metrics:
        run_available_now(
            ingest.deduplicate(read_activity_stream(spark, landing_path), str(base_dir))
        )
    return metrics


def assert_stored_once(spark, base_dir, records):
    expected_df = make_log_df(spark, records).drop("file_date")
    stored_df = ingest.UNIQUE_EVENTS.at(spark, str(base_dir)).read()
    assert_same_rows(stored_df.select(*expected_df.columns), expected_df)


def test_parquet_batch_is_deduplicated_without_copying(spark, tmp_path):
    first_batch = make_batch()
    second_batch = make_batch(ts=at("2018-12-15 12:00"))
    assert (
        deliver(spark, tmp_path, first_batch + first_batch[:5]).rows_read // BATCH_SIZE
        == 3
    )
    # An extra scan finds the batch's weeks so that all other stored weeks can be pruned.
    assert (
        deliver(spark, tmp_path, second_batch + second_batch[:5]).rows_read
        // BATCH_SIZE
        == 4
    )
    assert_stored_once(spark, tmp_path, first_batch + second_batch)


def test_duplicates_above_broadcast_threshold_need_no_extra_scan(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    records = make_batch()
    metrics = deliver(spark, tmp_path, records + records[:20])
    assert metrics.rows_read // BATCH_SIZE == 3
    assert metrics.rows_shuffled // BATCH_SIZE == 1
    assert_stored_once(spark, tmp_path, records)


def test_deduplication_parses_log_files_once(spark, tmp_path):
    input_root = write_files(
        tmp_path / "input", {"log-data/1.json": [record(), record()]}
    )
    job = ingest.deduplicate(
        json_files.stream_activity(spark, input_root), str(tmp_path)
    )
    query = job.trigger(availableNow=True).start()
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2
    assert_stored_once(spark, tmp_path, [record()])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplication_handles_null_records_and_empty_batches(
    spark, tmp_path, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    edge_cases = [
        dict.fromkeys(record()),
        record(ts=None),
        record(ts=2**62),
        record(page=""),
    ]
    for records in (
        [],
        edge_cases[:2] * 2,
        [],
        [*edge_cases, *edge_cases[1:3], record()],
    ):
        deliver(spark, tmp_path, records)
    assert_stored_once(spark, tmp_path, [*edge_cases, record()])


def make_streaming_load_job(spark, base_dir, songs):
    """Build a job that streams ``base_dir/log-data`` into a star schema under ``base_dir``."""
    (base_dir / "log-data").mkdir()
    events_df = to_events(json_files.stream_activity(spark, str(base_dir)))
    return ingest.load_activity(events_df, make_catalog_df(spark, songs), str(base_dir))


def test_micro_batch_does_not_reread_its_fact_rows(spark, tmp_path):
    job = make_streaming_load_job(spark, tmp_path, [song()] * BATCH_SIZE)
    write_files(tmp_path, {"log-data/1.json": [record()]})
    with counted_work(spark) as metrics:
        run_available_now(job)
    assert 0 < metrics.rows_read < BATCH_SIZE
    assert star.SONGPLAY.at(spark, str(tmp_path)).read().count() == BATCH_SIZE


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_journal_tracks_highest_id_across_duplicate_null_and_unmatched_batches(
    spark, tmp_path, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    job = make_streaming_load_job(spark, tmp_path, [song()] * 2)
    fact_table = star.SONGPLAY.at(spark, str(tmp_path))
    batches = [
        [""],
        [record(), record()],
        [record(artist=None)],
        [record(ts=None, userId=None)],
    ]
    for batch_index, lines in enumerate(batches):
        write_files(tmp_path, {f"log-data/{batch_index}.json": lines})
        run_available_now(job)
        ids = [row.songplay_id for row in fact_table.read_or_empty().collect()]
        assert AppendJournal(fact_table).highest_id() == max(ids, default=0)
    assert len(ids) == 6
    assert_unique_positive(ids)


def test_first_append_skips_staging(spark, tmp_path):
    table = TableLayout("days", struct_of(day=BIGINT, month=BIGINT), ("month",)).at(
        spark, str(tmp_path)
    )
    days = [(1, 1), (None, None), (2, 1)]
    with counted_work(spark) as metrics:
        append_if_absent(table, make_df(spark, days[:2], table.layout.schema))
    assert metrics.rows_read == 0
    append_if_absent(table, make_df(spark, days, table.layout.schema))
    assert_same_rows(table.read(), days)
