"""Detect schema drift (new fields and changed types) in raw JSON before it breaks a load."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.sources.inference import count_field_types


def profile_schema_drift(lines: DataFrame, declared: Collection[str]) -> DataFrame:
    """Return the line count and first file for each folder, field and JSON type."""
    json_type = F.col("json_type")
    return (
        count_field_types(lines)
        .groupBy(
            F.regexp_replace("file_path", r"/?[^/]*\z", "").alias("folder"),
            "field_name",
            F.when(json_type == "big_integer", "integer")
            .otherwise(json_type)
            .alias("json_type"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("file_path").alias("first_file"),
        )
        .withColumn("declared", F.col("field_name").isin(list(declared)))
    )
