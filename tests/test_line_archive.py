"""Test how archive lines are partitioned across the tasks that sort and unpack them."""

import pyarrow
import pytest

from playmart import schemas
from playmart.operators import frames
from playmart.sources import line_archive
from tests.builders import make_df


@pytest.mark.parametrize("files", [4, 16])
def test_rows_per_task_stay_bounded_as_input_grows(spark, monkeypatch, tmp_path, files):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100, raising=False)
    original_file_writer = line_archive._file_writer

    def make_size_checking_writer(root_uri):
        write = original_file_writer(root_uri)

        def check_and_write(batches):
            table = pyarrow.Table.from_batches(batches)
            assert table.num_rows <= 200
            yield from write(table.to_batches())

        return check_and_write

    monkeypatch.setattr(line_archive, "_file_writer", make_size_checking_writer)
    lines = [
        (f"{file}.json", n, str(n)) for n in range(50, 0, -1) for file in range(files)
    ]
    assert (
        line_archive.unpack(make_df(spark, lines, schemas.LINES), str(tmp_path))
        == files
    )
    expected_content = "".join(f"{n}\n" for n in range(1, 51))
    assert [file.read_text() for file in tmp_path.rglob("*.json")] == [
        expected_content
    ] * files
