"""Pass a caller's columns through an operator's joins without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_passthrough_columns(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Rename all columns except ``input_cols`` to internal aliases that no operator uses."""
    return docs.toDF(*_internal_column_names(docs, input_cols))


def restore_passthrough_columns(
    docs: DataFrame, *input_cols: str, **output_cols: Column
) -> list[Column]:
    """Return select expressions that undo ``alias_passthrough_columns``.

    Each of ``output_cols`` replaces the column of the same name, or is appended if there is none.
    """
    restored_cols = [
        output_cols.pop(name.lower(), F.col(internal_name)).alias(name)
        for name, internal_name in zip(
            docs.columns, _internal_column_names(docs, input_cols)
        )
    ]
    return [*restored_cols, *(value.alias(name) for name, value in output_cols.items())]


def _internal_column_names(docs: DataFrame, input_cols: tuple[str, ...]) -> list[str]:
    return [
        name if name.lower() in input_cols else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
