"""Exact and sketch-based column profiling. Each profile scans the table once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, IntegralType, StructField

from playmart.operators.frames import union_with_labels, filter_not_null, union_all

# 2**14 registers: a standard error of 0.8 percent in at most 16 KB per column.
DISTINCT_SKETCH_BITS = 14

# A frequent-items sketch of m counters is off by at most 3.5 / m of the rows, in any row order.
_FREQUENT_ITEMS_ERROR = 3.5

_MERGE_GROUPS = 256


def column_profile(table: DataFrame) -> DataFrame:
    """Return row, null, empty-string, distinct and most-frequent-value counts per column."""
    renamed = _rename_columns_by_position(table)
    cells = F.array(
        *(_to_typed_cell(index, field) for index, field in enumerate(renamed.schema))
    )
    value_counts = (
        renamed.select(F.inline(cells))
        .groupBy("index", "text", "whole", "real")
        .count()
    )
    # Zero-count null placeholders keep every column in the result, even for an empty table.
    placeholders = _column_indexes(table).withColumn("count", F.lit(0))
    has_value = F.isnotnull("text") | F.isnotnull("whole") | F.isnotnull("real")
    frequency = F.col("count")
    profile = (
        union_all([value_counts, placeholders])
        .groupBy("index")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(~has_value, frequency).otherwise(0)).alias("null_count"),
            F.sum(F.when(F.col("text") == "", frequency).otherwise(0)).alias(
                "empty_count"
            ),
            F.count_if(has_value).alias("distinct_count"),
            F.max(F.when(has_value, frequency).otherwise(0)).alias("top_count"),
        )
    )
    return _restore_column_names(profile, table, "column_name")


def approx_distinct_profile(table: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and HyperLogLog distinct count estimate."""

    def build_sketch(column: Column) -> Column:
        # Hash first to support all data types and empty strings, which the sketch would skip.
        hashed = F.when(column.isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)

    profile = (
        _build_partial_sketches(table, build_sketch)
        .groupBy("index")
        .agg(
            F.sum("filled").alias("non_null_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )
    full_profile = _column_indexes(table).join(profile, "index", "left").fillna(0)
    return _restore_column_names(full_profile, table, "column_name")


def find_heavy_hitters(
    table: DataFrame, fields: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of each field's non-null rows.

    Uses a frequent-items sketch instead of exact counts. It reports every qualifying value and
    none below ``min_share / 2``. Count error is at most ``min_share / 4`` of the rows.
    """
    num_counters = F.lit(int(4 * _FREQUENT_ITEMS_ERROR / min_share) + 1)
    top_k = F.lit(int(2 / min_share) + 2)

    def build_sketch(column: Column) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", column.cast("string"), num_counters
        )

    keys = table.select(*fields)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    frequent_items = (
        _build_partial_sketches(keys, build_sketch)
        .groupBy("index")
        .agg(
            F.sum("filled").alias("field_rows"),
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "items"
            ),
        )
        .select(
            "index",
            "field_rows",
            F.inline("items").alias("key_value", "count_estimate"),
        )
    )
    heavy_hitters = filter_not_null(frequent_items, "key_value").filter(
        F.col("count_estimate") >= 0.75 * min_share * F.col("field_rows")
    )
    profile = heavy_hitters.select("index", "key_value", "field_rows", "count_estimate")
    return _restore_column_names(profile, keys, "field_name")


def count_non_nulls(table: DataFrame) -> DataFrame:
    """Count the non-null values in each column."""
    renamed = _rename_columns_by_position(table)
    counts = F.map_from_arrays(
        F.lit(table.columns), F.array(*map(F.count, renamed.columns))
    )
    aggregated = renamed.agg(counts.cast("map<string, bigint>").alias("counts"))
    return aggregated.select(F.explode("counts").alias("field_name", "filled_rows"))


def preview(tables: dict[str, DataFrame], num_rows: int = 1) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows per table as JSON, including null fields."""
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_json")
    samples = {
        name: table.limit(num_rows).select(
            F.lit(len(table.columns)).alias("column_count"), row_json
        )
        for name, table in tables.items()
    }
    return union_with_labels("table_name", samples)


def _build_partial_sketches(
    table: DataFrame, build_sketch: Callable[[Column], Column]
) -> DataFrame:
    """Build a bounded number of (index, filled, sketch) rows per column in a single pass.

    Two-stage merging is needed at scale: the sketches of a million tasks add up to gigabytes.
    """
    renamed = _rename_columns_by_position(table)
    sketches = [
        F.struct(
            F.lit(index).alias("index"),
            F.count(name).alias("filled"),
            build_sketch(F.col(name)).alias("sketch"),
        )
        for index, name in enumerate(renamed.columns)
    ]
    groups = renamed.groupBy(F.spark_partition_id() % _MERGE_GROUPS)
    return groups.agg(F.array(*sketches).alias("sketches")).select(F.inline("sketches"))


def _column_indexes(table: DataFrame) -> DataFrame:
    indexes = table.sparkSession.range(len(table.columns), numPartitions=1)
    return indexes.select(F.col("id").cast("int").alias("index"))


def _restore_column_names(
    profile: DataFrame, table: DataFrame, output_col: str
) -> DataFrame:
    """Replace a profile's leading ``index`` column with the original column name."""
    return profile.select(
        F.get(F.lit(table.columns), "index").alias(output_col), *profile.columns[1:]
    )


def _rename_columns_by_position(table: DataFrame) -> DataFrame:
    """Rename columns by position, as the original names may contain dots or differ only in case."""
    return table.toDF(*(f"column{index}" for index in range(len(table.columns))))


def _to_typed_cell(index: int, field: StructField) -> Column:
    """Wrap a value in a struct with one field per type, to avoid casting numbers to strings."""
    value = F.col(field.name)
    field_types = {"text": "string", "whole": "long", "real": "double"}
    if isinstance(field.dataType, DateType):
        target_field, value = "whole", F.unix_date(value)
    elif isinstance(field.dataType, IntegralType):
        target_field = "whole"
    elif isinstance(field.dataType, DoubleType | FloatType):
        target_field = "real"
    else:
        target_field = "text"
    typed_values = [
        (value if name == target_field else F.lit(None)).cast(data_type).alias(name)
        for name, data_type in field_types.items()
    ]
    return F.struct(F.lit(index).alias("index"), *typed_values)
