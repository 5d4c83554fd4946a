"""A small dataset dense with edge cases. All data, including the corrupt lines, is synthetic.

Values are sampled from short lists so that ties, duplicates and join matches are common. The log
is skewed: one user, one session and one artist each account for about a third of it.
"""

import math
import random
from datetime import date, timedelta

from tests.builders import at, to_json_line, record, song

NAMES = [
    "Ann",
    "Bo",
    "Bob",
    "Zoë",
    "Ωμέγα",
    "Ann feat. Bo",
    "～",
    "\U0001f3b5",
    "",
    " ",
    "x",
]
MISSPELT_NAMES = [
    "ann",
    " Ann ",
    "An",
    "Anne",
    "Zoë",
    "ZOË",
    "Zoe",
    "ΩΜΈΓΑ",
    "Nobody",
    "  ",
    "y",
]
TITLES = ["Alpha", "alpha ", "Beta", "[Demo] Été", "[DEMO] ÉTÉ", '{"a" \\ b}', ""]
TRACK_DURATIONS = [200.5, 202.5, 202.6, 0.0, 86400.0]
USER_IDS = ["8", "9", " 7 ", "007", "+8", "-3", "2147483647"]
BAD_USER_IDS = ["", " ", "1.5", "undefined", "2147483648", "\t7", "7\n", "٧", "1" * 30]
USER_AGENTS = [
    "A/1 (Phone; S 1)",
    '"A/1 ( Car )"',
    "A/1 (Phone",
    "A/1 ()",
    "A; b) (TV) (x)",
    "A",
    "",
]
TIMESTAMPS = [
    "1970-01-01 04:59:59.999",
    "1970-01-18 23:00",
    "2018-10-31 23:59:59",
    "2018-11-04 02:00",
    "2018-11-04 23:40",
    "2018-11-08 04:45",
    "2018-11-30 23:58",
    "2018-12-02 12:00",
    "2018-12-30 23:59:59",
    "2018-12-31 23:30",
    "2019-03-10 02:30",
]
DELAYS = [0, 0, 1, 999, 100_249, 100_250, 1_800_000, 1_800_001, 3_600_001, 86_400_000]

BAD_LINES = [
    "",
    " \t",
    "upload interrupted",
    '{"page": "NextSong", "artist": "An',
    '{"ts": "pending", "year": "unknown", "page": "NextSong"',
    '[{"page": "NextSong", "song_id": "SO9"}, {}]',
    "[]",
    "null",
    "12",
    "{}",
    '{"song_id": "SO8"} trailing',
    '{"song_id": "SO8"}{"page": "Home"}',
    "{'page': 'Home'}",
    '{"ts": 1.0, "year": 1999.5, "length": "NaN", "duration": 167, "userId": 9, "song_id": 5}',
    '{"sessionId": 9223372036854775808, "year": 9223372036854775807, "status": "200"}',
    '{"artist": {"name": "Ann"}, "title": ["Alpha"], "page": "NextSong", "artist_latitude": true}',
    '{"Page": "NextSong", "extra": {"a": [1]}, "list": [], "flag": true, "never": null}',
    '{"extra": {}, "list": [1, "a"], "flag": false, "mixed": 1, "ratio": 1}',
    '{"mixed": true, "ratio": 1e3, "\\u00e9": "\\ud83c\\udfb5"}',
]


def tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for all five input tables."""
    rng = random.Random(seed)
    catalog = _inject_dirty_rows(rng, [_random_song(rng) for _ in range(70)])
    updates = [
        row | {"file_date": date(2018, 10, rng.choice([1, 8, 15]))}
        for row in _inject_dirty_rows(
            rng, [_random_song(rng, songs=40) for _ in range(30)]
        )
        + catalog[:5]
    ]
    log = _inject_dirty_rows(
        rng, [_random_activity_record(rng, catalog + updates) for _ in range(600)]
    )
    log = [
        row | {"file_date": date(2018, 10, 31) + timedelta(rng.randrange(70))}
        for row in log
    ]
    finite_rows = [row for row in log if math.isfinite(row["length"] or 0)]
    return {
        "activity_log": log,
        "song_catalog": catalog,
        "catalog_updates": updates,
        "activity_lines": _to_line_records(
            finite_rows,
            "log-data",
            ["2018/11/a.json", "2018/11/b c+d%.json", "2018/12/a.json"],
        ),
        "catalog_lines": _to_line_records(
            catalog,
            "song-data",
            ["A/A/A/1.json", "A/A/A/deep/2.json", "a/A/A/3.json", "4.json"],
        ),
    }


def _random_song(rng: random.Random, songs: int = 30) -> dict:
    return song(
        song_id=rng.choice(["", *(f"SO{number}" for number in range(songs))]),
        title=rng.choice(TITLES),
        artist_id=rng.choice(
            ["", "007", "A/R=1", *(f"AR{number}" for number in range(40))]
        ),
        year=rng.choice([0, -5, 1999, 2000, 2009]),
        duration=rng.choice(TRACK_DURATIONS),
        artist_name=rng.choice(NAMES),
        artist_location=rng.choice(["Oslo", "Lima", ""]),
        artist_longitude=rng.choice([-180.0, -0.5, 10.0, 180.5]),
        artist_latitude=rng.choice([-0.5, 59.9, 90.0, 120.0]),
    )


def _random_activity_record(rng: random.Random, songs: list[dict]) -> dict:
    track = rng.choice(songs)
    row = record(
        ts=at(rng.choice(TIMESTAMPS)) + rng.choice(DELAYS),
        page=rng.choice(
            ["NextSong"] * 12 + ["Upgrade", "Home", "nextsong", "NextSong "]
        ),
        userId=rng.choice(USER_IDS * 4 + BAD_USER_IDS),
        lastName=rng.choice(["Lund", "lund", ""]),
        gender=rng.choice("FM"),
        level=rng.choice(["free", "free", "paid", "paid", "Paid"]),
        itemInSession=rng.choice([0, 1, 2**31]),
        sessionId=rng.choice([1, 2, 3, 3_000_000_000, -(2**31) - 1]),
        status=rng.choice([200, 399, 400, 503, 2**40]),
        artist=rng.choice(
            [track["artist_name"]] * 3 + ["Ann", "Ann", rng.choice(MISSPELT_NAMES)]
        ),
        location=rng.choice(["Oslo", "oslo", "Lima", ""]),
        userAgent=rng.choice(USER_AGENTS),
        song=track["title"],
        length=rng.choice(
            [track["duration"]] * 16 + [-1.0, 1.0, 86400.5, math.inf, math.nan]
        ),
    )
    return row | {"userId": "7", "sessionId": 1} if rng.random() < 1 / 3 else row


def _inject_dirty_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add random nulls, exact duplicates and one all-null row."""
    rows = [
        {k: None if rng.random() < 0.04 else v for k, v in row.items()} for row in rows
    ]
    return rows + rng.choices(rows, k=len(rows) // 8) + [dict.fromkeys(rows[0])]


def _to_line_records(
    rows: list[dict], folder: str, file_names: list[str]
) -> list[tuple]:
    lines = [to_json_line(row) for row in rows] + BAD_LINES * 2
    files = {
        name: lines[index :: len(file_names)] for index, name in enumerate(file_names)
    }
    files[f"{file_names[0]}.tmp"] = lines[:5]
    return [
        (f"{folder}/{name}", line_number, line)
        for name, file_lines in files.items()
        for line_number, line in enumerate(file_lines, start=1)
    ]
