"""String expressions for names, titles and user agents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions import ColumnOrName, column

UNKNOWN_PLATFORM = "unknown"


def filled(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    text = column(text)
    return F.when(text != "", text)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase text for case-insensitive matching. Accents are preserved."""
    return F.lower(F.trim(text))


def platform(user_agent: ColumnOrName) -> Column:
    """Extract the first platform token from a user agent: 'App/1 (Phone; OS 2)' gives 'Phone'."""
    platform_name = F.trim(F.regexp_extract(user_agent, r"\A[^(]*+\(([^;)]*+)[;)]", 1))
    return F.coalesce(F.nullif(platform_name, F.lit("")), F.lit(UNKNOWN_PLATFORM))
