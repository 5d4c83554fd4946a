"""Schema inference for exploring JSON Lines input that has no declared schema.

Jobs use explicit schemas because inference costs an extra pass and a single mistyped value widens
a column to string. Unlike Spark's built-in inference, this module uses the same parsing rules as
the jobs and supports field names that differ only in case.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import json
from playmart.operators.ranking import with_global_row_number
from playmart.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, VARIANT, struct_of
from playmart.sources.json_files import read_lines

MAX_COLUMNS = 10_000

# Inferred types for fields with a single JSON type. Non-numeric mixed types fall back to string.
_UNIFORM_TYPES = {
    "integer": "bigint",
    "boolean": "boolean",
    "object": "struct",
    "array": "array",
}
_NUMBERS = ("integer", "big_integer", "float")

_COLUMN_TYPES = {
    "bigint": BIGINT,
    "double": DOUBLE,
    "boolean": BOOLEAN,
    "string": STRING,
    "struct": VARIANT,
    "array": VARIANT,
}


def count_field_types(lines: DataFrame) -> DataFrame:
    """Count JSON objects per file, top-level field and JSON type, as ``line_count``.

    If a line has duplicate keys, only the first value of each is counted.
    """
    parsed = lines.withColumn("record", json.parse_untyped("raw_line"))
    fields = parsed.select(
        "*", F.posexplode("record").alias("index", "field_name", "value")
    )
    variant_type = json.variant_type("raw_line", "field_name", "value").alias("kind")
    return (
        fields.filter(
            F.array_position(F.map_keys("record"), F.col("field_name")) > F.col("index")
        )
        .groupBy("file_path", "field_name", variant_type)
        .count()
        .groupBy("file_path", "field_name", json.json_type("kind").alias("json_type"))
        .agg(F.sum("count").alias("line_count"))
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each field's values, numbering fields in name order."""
    type_col = F.col("json_type")
    fields = (
        count_field_types(lines)
        .groupBy("field_name")
        .agg(F.collect_set(F.when(type_col != "null", type_col)).alias("kinds"))
    )
    uniform_cases = [
        F.when(F.col("kinds") == F.array(F.lit(json_type)), inferred_type)
        for json_type, inferred_type in _UNIFORM_TYPES.items()
    ]
    is_numeric = (F.size("kinds") > 0) & F.forall("kinds", lambda x: x.isin(*_NUMBERS))
    field_types = fields.select(
        "field_name",
        F.coalesce(*uniform_cases, F.when(is_numeric, "double"), F.lit("string")).alias(
            "inferred_type"
        ),
    )
    numbered = with_global_row_number(field_types, ["field_name"], "position")
    return numbered.withColumn("position", F.col("position").cast("int"))


def read_inferred(
    spark: SparkSession, root: str, pattern: str, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Read the matching files with an inferred schema, without losing any values.

    Nested fields are read as variants and mixed-type fields as JSON text. Raises ``ValueError``
    if the files have more than ``max_columns`` fields.
    """
    lines = read_lines(spark, root, pattern)
    fields = infer_schema(lines).orderBy("position").take(max_columns + 1)
    if len(fields) > max_columns:
        raise ValueError(
            f"the files have more than {max_columns} fields; declare a schema"
        )
    schema = struct_of(
        **{name: _COLUMN_TYPES[inferred_type] for name, inferred_type, _ in fields}
    )
    records = lines.select(json.parse_line("raw_line", schema).alias("record"))
    return records.select("record.*").drop(json.SEAL)
