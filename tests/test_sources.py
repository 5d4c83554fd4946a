"""Tests for JSON readers, line archives, schema inference and scratch storage."""

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from playmart import schemas
from playmart.jobs.quarantine import validate_lines
from playmart.sources import inference, json_files, line_archive, paths, scratch
from tests.builders import make_df, song, write_files
from tests.compare import assert_same_rows

NULL_ROW = (None, None, None, None)


def test_each_non_blank_line_is_one_record(spark, tmp_path):
    # The malformed lines are synthetic test data.
    expected = {
        '{"song_id": "S\\u00e9", "year": 1999, "duration": 167, "x": 1}': (
            "Sé",
            None,
            1999,
            167.0,
        ),
        '{"year": "unknown", "duration": "2:57", "song_id": 5}': (
            "5",
            None,
            None,
            None,
        ),
        '{"year": 1999.5, "title": "[Demo]"}\r': (None, "[Demo]", None, None),
        '{"title": ["Demo"], "song_id": {"id": 1}, "year": 0}': (None, None, 0, None),
        '{"song_id": "cut off", "year": 19': NULL_ROW,
        '[{"song_id": "a"}, {"song_id": "b"}]': NULL_ROW,
        '{"song_id": "a"}{"song_id": "b"}': NULL_ROW,
        "upload interrupted": NULL_ROW,
    }
    root = write_files(tmp_path, {"song-data/A/1.json": [*expected, "", " \t"]})
    catalog_df = json_files.read_catalog(spark, root)
    assert_same_rows(
        catalog_df.select("song_id", "title", "year", "duration"), expected.values()
    )


def test_corrupted_line_yields_values_only_if_still_valid_json(spark):
    # Truncate a synthetic line, or insert, delete or replace a character, at every position.
    line = '{"year":1,"title":"a\\u00e9\\"b","x":{"y":[1,null]},"song_id":[true],"duration":2.5}'
    corrupted = {line[:end] for end in range(1, len(line))}
    for index in range(len(line)):
        for char in ["", *'{}[]",:\\x0\t']:
            corrupted |= {line[:index] + char + line[index + skip :] for skip in (0, 1)}

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    lines_df = make_df(
        spark, [(text, text) for text in corrupted], "text string, raw_line string"
    )
    parsed_df = json_files.parse_records(lines_df, schemas.CATALOG)
    non_null_df = parsed_df.dropna(how="all", subset=schemas.CATALOG.names).select(
        "text"
    )
    assert_same_rows(
        non_null_df, [(text,) for text in corrupted if is_json_object(text)]
    )


def test_fail_fast_error_includes_malformed_line(spark, tmp_path):
    # The malformed line is synthetic test data.
    root = write_files(tmp_path, {"song-data/1.json": [song(), "upload interrupted"]})
    with pytest.raises(PySparkException, match="upload interrupted"):
        json_files.read_catalog(spark, root, fail_fast=True).collect()


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("s", ["s/A/1.json", "s/A/B/2.json", "s/a/3.json", "s/C/4 +%.json"]),
        ("s/A", ["s/A/1.json", "s/A/B/2.json"]),
        ("s/A/*.json", ["s/A/1.json"]),
        ("s/*/*.json", ["s/A/1.json", "s/a/3.json", "s/C/4 +%.json"]),
        ("s/A/B/2.json", ["s/A/B/2.json"]),
    ],
)
def test_glob_patterns_select_files_by_path(spark, tmp_path, pattern, expected):
    names = [
        "s/A/1.json",
        "s/A/1.json.tmp",
        "s/A/B/2.json",
        "s/a/3.json",
        "s/C/4 +%.json",
    ]
    root = write_files(tmp_path / "input root", {name: [song()] for name in names})
    catalog_df = json_files.read_catalog(spark, f"file://{root}/", pattern)
    assert_same_rows(catalog_df.select("file_path"), [(name,) for name in expected])
    assert len(catalog_df.inputFiles()) == len(expected)


@pytest.mark.parametrize("pattern", ["missing", "s/missing/*.json", "s/*.json"])
def test_raises_when_pattern_matches_no_files(spark, tmp_path, pattern):
    root = write_files(tmp_path, {"s/1.json.tmp": [song()], "s/A/1.json": [song()]})
    with pytest.raises(FileNotFoundError):
        json_files.read_catalog(spark, root, pattern)


def test_inferred_schema_matches_spark_inference(spark, tmp_path):
    files = {
        "s/1.json": [{"whole": 1, "mixed": 1, "real": 1, "never": None, "huge": 2**70}],
        "s/2.json": [{"whole": 2, "mixed": "a", "real": 1.5, "flag": True}],
    }
    root = write_files(tmp_path, files)
    actual_df = inference.read_inferred(spark, root, "s")
    expected_df = spark.read.json(f"{root}/s")
    assert dict(actual_df.dtypes) == dict(expected_df.dtypes) | {"huge": "double"}
    assert_same_rows(actual_df.drop("huge"), expected_df.drop("huge"))


def test_parsing_rejects_json_injection_and_tolerates_duplicate_keys(spark):
    # The malformed lines are synthetic test data.
    injection_lines = [
        '{"page":"A"},"x":1',
        '{"page":"B"},"whole":true} junk',
        '{"page":"H"},"record":{"page":"I"}',
        '{"page":"C"},{"page":"D"}',
        '{"page":"F"}],"x":[0',
        '{"page":"G"},null]} junk',
        "null",
    ]
    texts = ['{"ts":"x","page":"E","k":1,"k":2}', *injection_lines]
    lines_df = make_df(
        spark, [("a.json", n, text) for n, text in enumerate(texts)], schemas.LINES
    )
    bad_line_numbers = range(1, len(texts))

    parsed_df = json_files.parse_records(lines_df, schemas.ACTIVITY).select(
        "line_no", "ts", "page"
    )
    assert_same_rows(
        parsed_df, [(0, None, "E"), *((n, None, None) for n in bad_line_numbers)]
    )
    validated_df = validate_lines(lines_df, schemas.ACTIVITY).select(
        "line_no", "reason", "bad_fields"
    )
    assert_same_rows(
        validated_df,
        [(0, "wrong_type", "ts"), *((n, "malformed", None) for n in bad_line_numbers)],
    )
    expected_fields = [("k", "bigint", 1), ("page", "string", 2), ("ts", "string", 3)]
    assert_same_rows(inference.infer_schema(lines_df), expected_fields)


@pytest.mark.parametrize(
    ("name", "pattern"),
    [("s/A/_b.json", "s"), ("s/.A/c.json", "s"), ("s/A/.b.json", "s/*/*.json")],
)
def test_rejects_hidden_files_that_spark_would_skip(spark, tmp_path, name, pattern):
    root = write_files(tmp_path / "_root", {name: [song()], "s/B/1.json": [song()]})
    for reader in (json_files.read_activity, json_files.stream_activity):
        with pytest.raises(ValueError, match=name):
            reader(spark, root, pattern)
    assert json_files.read_catalog(spark, root, "s/B").count() == 1


@pytest.mark.parametrize("pattern", ["s/_", "s/*", "s/*/*.json"])
def test_reads_hidden_directory_matched_by_pattern(spark, tmp_path, pattern):
    root = write_files(tmp_path, {"s/_/c.json": [song()]})
    assert json_files.read_catalog(spark, root, pattern).count() == 1


def test_unpack_restores_files_and_splits_long_files(spark, configure, tmp_path):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    lines = [("a.b/long.json", line_no, f"é{line_no}") for line_no in (5, 3, 1, 4, 2)]
    lines += [("short.json.tmp", 2, ""), ("short.json.tmp", 1, "x")]
    assert (
        line_archive.unpack(make_df(spark, lines, schemas.LINES), str(tmp_path), 2) == 4
    )
    files = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(tmp_path)): path.read_text("utf-8") for path in files
    } == {
        "0/a.b/long.json": "é1\né2\n",
        "1/a.b/long.json": "é3\né4\n",
        "2/a.b/long.json": "é5\n",
        "0/short.json.tmp": "x\n\n",
    }


def test_unpacked_files_round_trip_with_original_paths(spark, tmp_path):
    names_in_dir = [
        "s/1-events.json",
        "s/_b.json",
        "s/.b.json",
        "s/~b.json",
        "s/d~part1.json",
    ]
    names = [*names_in_dir, "_/c.json", "../outside.json"]
    lines = [(name, line_no, str(line_no)) for name in names for line_no in range(1, 6)]
    root = str(tmp_path / "root")
    line_archive.unpack(make_df(spark, lines, schemas.LINES), root, lines_per_part=2)
    assert list(tmp_path.iterdir()) == [tmp_path / "root"]

    cases = {
        "": names,
        "s/*.json": names_in_dir,
        "s/?b.json": names_in_dir[1:4],
        "_": ["_/c.json"],
    }
    cases |= {"s/*-events.json": names_in_dir[:1]} | {name: [name] for name in names}
    for pattern, expected_names in cases.items():
        lines_df = json_files.read_lines(
            spark, root, line_archive.to_extracted_pattern(pattern)
        )
        assert_same_rows(
            lines_df.select(line_archive.to_archive_path("file_path"), "raw_line"),
            [(name, line) for name, _, line in lines if name in expected_names],
        )


def test_workspace_deletes_replaced_tables_and_cleans_up_on_exit(spark):
    def get_table_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    with scratch.Workspace(spark, "test") as workspace:
        first_df = workspace.store(spark.range(3))
        second_df = workspace.store(
            first_df.selectExpr("id + 1 AS id"), replacing=first_df
        )
        assert not get_table_dir(first_df).exists()
        assert_same_rows(second_df, [(1,), (2,), (3,)])
    assert not get_table_dir(second_df).exists()


def test_staged_data_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with scratch.staged(spark.range(3), "test") as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.is_relative_to(urlparse(scratch.get_checkpoint_root(spark)).path)
        assert_same_rows(staged_df, [(0,), (1,), (2,)])
    assert not file.parent.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        paths.ManagedFolder(spark, str(tmp_path))
