"""Builders for small test inputs. All names and values are synthetic."""

import json
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.plans.events import to_events, to_plays

SCHEMAS = {
    "activity_log": schemas.DELIVERED_ACTIVITY,
    "song_catalog": schemas.CATALOG,
    "catalog_updates": schemas.DELIVERED_CATALOG,
    "activity_lines": schemas.LINES,
    "catalog_lines": schemas.LINES,
}


def at(warehouse_time: str) -> int:
    """Convert an ISO datetime in warehouse time to a raw ``ts`` in epoch milliseconds."""
    source_time = datetime.fromisoformat(warehouse_time).replace(
        tzinfo=UTC
    ) - timedelta(hours=5)
    return round(source_time.timestamp() * 1000)


def record(**overrides) -> dict:
    """Build an activity record. By default, user 7 plays the track from ``song()``."""
    return {
        "ts": at("2018-11-15 12:00"),
        "page": "NextSong",
        "userId": "7",
        "firstName": "Ada",
        "lastName": "Lund",
        "gender": "F",
        "level": "free",
        "itemInSession": 0,
        "sessionId": 1,
        "status": 200,
        "artist": "Ann",
        "location": "Oslo",
        "userAgent": "App/1.0 (Phone; System 2)",
        "song": "Alpha",
        "length": 200.5,
        "file_date": date(2018, 11, 15),
    } | overrides


def song(**overrides) -> dict:
    """Build a catalog record."""
    return {
        "song_id": "SO1",
        "title": "Alpha",
        "artist_id": "AR1",
        "year": 1999,
        "duration": 200.5,
        "artist_name": "Ann",
        "artist_location": "Oslo",
        "artist_longitude": 10.7,
        "artist_latitude": 59.9,
    } | overrides


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_log_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, records, schemas.DELIVERED_ACTIVITY)


def make_plays_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return to_plays(to_events(make_log_df(spark, records)))


def make_catalog_df(spark: SparkSession, songs: Iterable[dict]) -> DataFrame:
    return make_df(spark, songs, schemas.CATALOG)


def to_json_line(row: dict) -> str:
    return json.dumps(
        {name: value for name, value in row.items() if name != "file_date"}
    )


def write_files(root: Path, files: dict[str, list[dict | str]]) -> str:
    """Write JSON records or raw text lines to files under ``root``."""
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        text_lines = [
            line if isinstance(line, str) else to_json_line(line) for line in lines
        ]
        path.write_text("".join(f"{text}\n" for text in text_lines), encoding="utf-8")
    return str(root)


def write_dataset(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write the five input tables, leaving unspecified ones empty."""
    for name, schema in SCHEMAS.items():
        table = _to_arrow_table(tables.get(name, []), schema)
        pyarrow.parquet.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def list_data_files(table_path: str | Path) -> dict[str, int]:
    """Map each non-hidden Parquet file in a table to its modification time."""
    return {
        str(path.relative_to(table_path)): path.stat().st_mtime_ns
        for path in Path(table_path).rglob("*.parquet")
        if not any(
            name.startswith(("_", ".")) for name in path.relative_to(table_path).parts
        )
    }


def count_rows_written(action: Callable[[], object], root: str) -> int:
    """Run ``action`` and count rows in new Parquet files under ``root``, including hidden ones."""
    existing_files = set(Path(root).rglob("*.parquet"))
    action()
    new_files = set(Path(root).rglob("*.parquet")) - existing_files
    return sum(pyarrow.parquet.read_metadata(file).num_rows for file in new_files)


def _to_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pyarrow.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
