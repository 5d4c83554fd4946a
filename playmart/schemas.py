"""Explicit schemas for the raw inputs. All fields are nullable."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from ``base_schemas``, appending one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# One request logged by the app. ``ts`` is in epoch milliseconds and ``length`` in seconds.
ACTIVITY = struct_of(
    ts=BIGINT,
    page=STRING,
    userId=STRING,
    firstName=STRING,
    lastName=STRING,
    gender=STRING,
    level=STRING,
    itemInSession=BIGINT,
    sessionId=BIGINT,
    status=BIGINT,
    artist=STRING,
    location=STRING,
    userAgent=STRING,
    song=STRING,
    length=DOUBLE,
)

# One catalog record: a recording and its credited artist.
CATALOG = struct_of(
    song_id=STRING,
    title=STRING,
    artist_id=STRING,
    year=BIGINT,
    duration=DOUBLE,
    artist_name=STRING,
    artist_location=STRING,
    artist_longitude=DOUBLE,
    artist_latitude=DOUBLE,
)

# The same schemas with the date of each record's source file.
DELIVERED_ACTIVITY = struct_of(ACTIVITY, file_date=DATE)
DELIVERED_CATALOG = struct_of(CATALOG, file_date=DATE)

# A directory tree of text files, stored as one row per line.
LINES = struct_of(file_path=STRING, line_no=BIGINT, raw_line=STRING)
