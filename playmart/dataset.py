"""Access to the directory of raw input tables used by the named queries."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.concurrency import run_concurrently
from playmart.plans.events import to_events, to_plays
from playmart.sources import paths
from playmart.sources.line_archive import unpack
from playmart.sources.scratch import scratch_folder

# Names of the two JSON directory trees that a dataset stores as line archives.
ACTIVITY_DIR = "activity"
CATALOG_DIR = "catalog"


@dataclass(frozen=True)
class Dataset:
    """Reader for the Parquet tables at ``<folder>/<table>.parquet``, each a file or directory."""

    spark: SparkSession
    folder: str

    @property
    def activity_log(self) -> DataFrame:
        """Raw activity records with the ``file_date`` of their delivery."""
        return self._read("activity_log", schemas.DELIVERED_ACTIVITY)

    @property
    def catalog(self) -> DataFrame:
        """Raw catalog records."""
        return self._read("song_catalog", schemas.CATALOG)

    @property
    def catalog_updates(self) -> DataFrame:
        """Incremental catalog records with their ``file_date``."""
        return self._read("catalog_updates", schemas.DELIVERED_CATALOG)

    @property
    def activity_lines(self) -> DataFrame:
        """The line archive of the log's JSON files."""
        return self._read("activity_lines", schemas.LINES)

    @property
    def catalog_lines(self) -> DataFrame:
        """The line archive of the catalog's JSON files."""
        return self._read("catalog_lines", schemas.LINES)

    @property
    def events(self) -> DataFrame:
        """The activity log converted to events."""
        return to_events(self.activity_log)

    @property
    def plays(self) -> DataFrame:
        """Events filtered to song plays."""
        return to_plays(self.events)

    def land_files(self, *dir_names: str) -> str:
        """Unpack the named line archives into subdirectories of a new input root and return it."""
        archives = {ACTIVITY_DIR: self.activity_lines, CATALOG_DIR: self.catalog_lines}
        root = scratch_folder(self.spark, "input")
        unpack_actions = [
            partial(unpack, archives[name], paths.join(root, name))
            for name in dir_names
        ]
        run_concurrently(self.spark, *unpack_actions)
        return root

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            paths.join(self.folder, f"{table}.parquet")
        )
