"""The five star schema tables, built lazily from raw inputs or read from Parquet."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.plans import dimensions, facts
from playmart.plans.events import to_plays
from playmart.schemas import BIGINT, CATALOG, INT, STRING, struct_of
from playmart.sources.tables import TableLayout, WriteDistribution, StoredTable

SONGS = TableLayout(
    "songs",
    StructType([CATALOG[name] for name in dimensions.SONG_COLUMNS]),
    partition_by=("year", "artist_id"),
    placement=WriteDistribution.BY_RANGE,
)
ARTISTS = TableLayout(
    "artists", StructType([CATALOG[name] for name in dimensions.ARTIST_COLUMNS])
)
USERS = TableLayout(
    "users",
    struct_of(
        user_id=INT, first_name=STRING, last_name=STRING, gender=STRING, level=STRING
    ),
)
TIME = TableLayout(
    "time",
    struct_of(
        start_time=STRING,
        hour=STRING,
        day=STRING,
        week=INT,
        month=INT,
        year=INT,
        week_day=INT,
    ),
    partition_by=("year", "month"),
)
FACT_FIELDS = struct_of(
    start_time=STRING,
    user_id=INT,
    level=STRING,
    song_id=STRING,
    artist_id=STRING,
    session_id=INT,
    location=STRING,
    user_agent=STRING,
    year=INT,
    month=INT,
)
# The fact is several times the size of the log, so ``build_songplay_fact`` pre-partitions it.
SONGPLAY = TableLayout(
    "songplay",
    struct_of(struct_of(songplay_id=BIGINT), FACT_FIELDS),
    partition_by=("year", "month"),
    placement=WriteDistribution.IN_PLACE,
    surrogate_key="songplay_id",
)
LAYOUTS = (SONGS, ARTISTS, USERS, TIME, SONGPLAY)

# Event columns required to load the star schema.
EVENT_COLUMNS = (
    *dimensions.USER_COLUMNS,
    "ts",
    "event_time",
    "page",
    "session_id",
    "artist",
    "location",
    "user_agent",
    "source_file",
)


def month_partition(year: int, month: int) -> str:
    """Return a month's partition path in ``time`` and ``songplay``."""
    return f"year={year}/month={month}"


class Star(NamedTuple):
    """The songplay fact table and its four dimensions."""

    songs: DataFrame
    artists: DataFrame
    users: DataFrame
    time: DataFrame
    songplay: DataFrame

    @classmethod
    def build(cls, events: DataFrame, catalog: DataFrame) -> "Star":
        """Build the star schema lazily from events and the catalog."""
        plays = to_plays(events)
        return cls(
            songs=dimensions.songs(catalog),
            artists=dimensions.artists(catalog),
            users=dimensions.users(events),
            time=dimensions.time(plays),
            songplay=facts.songplay(plays, catalog),
        )

    @classmethod
    def glimpse(cls, events: DataFrame, catalog: DataFrame) -> "Star":
        """Return one sample row per table of ``build``, without a full deduplication or join."""
        plays = to_plays(events)
        matched = plays.join(facts.build_artist_lookup(catalog), "artist", "left_semi")
        artist_name = matched.limit(1).agg(F.min("artist")).first()[0]
        sample_play = plays.filter(F.col("artist") == artist_name).limit(1)
        sample_record = catalog.filter(F.col("artist_name") == artist_name).limit(1)
        return cls.build(events.limit(1), catalog.limit(1))._replace(
            time=dimensions.time(plays.limit(1)),
            songplay=facts.songplay(sample_play, sample_record),
        )

    @classmethod
    def read(cls, spark: SparkSession, root: str, missing_ok: bool = False) -> "Star":
        """Read the tables stored under ``root``. With ``missing_ok``, missing tables are empty."""
        read_table = StoredTable.read_or_empty if missing_ok else StoredTable.read
        return cls(
            **{layout.name: read_table(layout.at(spark, root)) for layout in LAYOUTS}
        )

    def tables(self) -> dict[str, DataFrame]:
        return self._asdict()
