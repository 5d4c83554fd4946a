"""Split raw JSON lines into typed records and quarantined lines with their rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions import json
from playmart.schemas import BIGINT, STRING, struct_of
from playmart.sources.json_files import drop_blank_lines
from playmart.sources.scratch import staged
from playmart.sources.tables import TableLayout

MALFORMED = "malformed"
WRONG_TYPE = "wrong_type"

_LINEAGE_SCHEMA = struct_of(file_path=STRING, line_no=BIGINT)


def quarantine_layout(dataset: str) -> TableLayout:
    """Return the table layout for a dataset's invalid lines."""
    schema = struct_of(
        _LINEAGE_SCHEMA, reason=STRING, bad_fields=STRING, raw_line=STRING
    )
    return TableLayout(f"quarantine/{dataset}", schema)


def accepted_layout(dataset: str, schema: StructType) -> TableLayout:
    """Return the table layout for a dataset's valid records, with source file and line number."""
    return TableLayout(f"accepted/{dataset}", struct_of(_LINEAGE_SCHEMA, schema))


def validate_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse non-blank lines into typed fields and set a ``reason`` on invalid lines.

    A field has a type mismatch exactly when loading would lose its value: it is non-null when
    parsed as a string, but null with its declared type. ``bad_fields`` lists those fields.
    """
    string_schema = struct_of(**dict.fromkeys(schema.names, STRING))
    parsed = (
        drop_blank_lines(lines)
        .withColumn("typed", json.parse_line("raw_line", schema))
        .withColumn("text", json.parse_line("raw_line", string_schema))
    )
    flattened = parsed.select(
        *lines.columns, "text", *json.typed_fields("raw_line", "typed", schema)
    )
    type_mismatches = [
        F.when(F.col(name).isNull() & F.col("text")[name].isNotNull(), name)
        for name in sorted(schema.names)
    ]
    validated = flattened.withColumn(
        "bad_fields", F.nullif(F.concat_ws(",", *type_mismatches), F.lit(""))
    )
    reason = F.when(F.col("text").isNull(), MALFORMED).when(
        F.isnotnull("bad_fields"), WRONG_TYPE
    )
    return validated.withColumn("reason", reason).drop("text")


def quarantine(lines: DataFrame, schema: StructType, root: str, dataset: str) -> None:
    """Overwrite the accepted and quarantine tables. Each non-blank line goes to exactly one."""
    spark = lines.sparkSession
    is_invalid = F.col("reason").isNotNull()
    invalid_line = F.when(is_invalid, F.col("raw_line"))
    with staged(
        validate_lines(lines, schema).withColumn("raw_line", invalid_line), "lines"
    ) as validated:
        quarantine_layout(dataset).at(spark, root).overwrite(
            validated.filter(is_invalid)
        )
        accepted_layout(dataset, schema).at(spark, root).overwrite(
            validated.filter(~is_invalid)
        )
