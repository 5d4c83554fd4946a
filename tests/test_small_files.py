"""Tests for writing and compacting the many small ``songs`` partitions on local disk."""

from pathlib import Path

from playmart.jobs import compaction
from playmart.plans import dimensions, star
from playmart.sources.tables import StoredTable
from tests.builders import make_catalog_df, song
from tests.compare import assert_same_rows


def list_partition_dirs(table_path: Path) -> set[Path]:
    return {
        file.parent.relative_to(table_path) for file in table_path.rglob("*.parquet")
    }


def test_songs_match_spark_partition_layout_with_one_file_per_partition(
    spark, tmp_path
):
    artists = ["AR1", "007", "..", "", None, "a/b", "50%", "a b=c"]
    records = [
        song(artist_id=artist, year=year) for artist in artists for year in (1999, None)
    ]
    songs_df = dimensions.songs(
        make_catalog_df(spark, [*records, song(year=-1, title=None)])
    )
    songs_df.write.partitionBy("year", "artist_id").parquet(
        str(tmp_path / "plain/songs")
    )
    table = star.SONGS.at(spark, str(tmp_path / "a root"))
    table.overwrite(make_catalog_df(spark, [song(artist_id="STALE")]))
    table.overwrite(songs_df)

    table_path = Path(table.path)
    assert_same_rows(table.read(), star.SONGS.at(spark, str(tmp_path / "plain")).read())
    assert list_partition_dirs(table_path) == list_partition_dirs(
        tmp_path / "plain/songs"
    )
    assert [entry.name for entry in table_path.glob("_*")] == ["_SUCCESS"]
    assert len(list((table_path / "year=1999/artist_id=AR1").iterdir())) == 1


def test_compaction_preserves_partitions_spanning_arrow_batches(
    spark, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    records = [song(song_id=f"SO{n}", artist_id=f"AR{n % 3}") for n in range(100)]
    songs_df = dimensions.songs(make_catalog_df(spark, records))
    star.SONGS.at(spark, str(tmp_path)).overwrite(songs_df)
    assert not list(tmp_path.rglob("*.parquet.crc"))
    assert_same_rows(compaction.compact_songs(spark, str(tmp_path)).read(), songs_df)


def test_compaction_reads_small_files_once_in_few_tasks(spark, monkeypatch, tmp_path):
    records = [song(artist_id=f"AR{n}") for n in range(400)]
    songs_df = dimensions.songs(make_catalog_df(spark, records))
    source = star.SONGS.at(spark, str(tmp_path))
    source.overwrite(songs_df)
    original_overwrite = StoredTable.overwrite
    partition_counts = []

    def overwrite_then_truncate_source(table, df):
        original_overwrite(table, df)
        partition_counts.append(df.rdd.getNumPartitions())
        for file in Path(source.path).rglob("*.parquet"):
            file.write_bytes(b"")

    monkeypatch.setattr(StoredTable, "overwrite", overwrite_then_truncate_source)
    assert_same_rows(compaction.compact_songs(spark, str(tmp_path)).read(), songs_df)
    assert partition_counts == [8]
    assert not source.read().storageLevel.useDisk
