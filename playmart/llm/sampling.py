"""Holdout split and size-bounded sampling for classifier training.

Rows are selected by a hash of ``doc_id``, so sampling is deterministic across task retries.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.keys import hash_fraction
from playmart.sources.scratch import staged

FOLDS = 5
MAX_LABELS = 1000

_SEED = 17
_BYTES_PER_ROW = 64


def held_out(doc_id: str = "doc_id") -> Column:
    """Flag documents in the 20% holdout fold, which must not be trained on. Includes null IDs."""
    fold = F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS
    return F.coalesce(fold == 0, F.lit(True))


def sample_balanced(df: DataFrame, max_rows: int) -> DataFrame:
    """Downsample to about ``max_rows`` rows, with an equal quota per label.

    Requires ``doc_id`` and ``label`` columns. Labels below their quota keep all rows, and null
    labels are dropped. Adds a ``draw`` column, a pseudorandom sort key for each label's rows.
    """
    labelled_df = df.where(F.col("label").isNotNull())
    label_counts = labelled_df.groupBy("label").count().limit(MAX_LABELS + 1).toArrow()
    if label_counts.num_rows > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} different labels")
    quota = max_rows / max(label_counts.num_rows, 1)
    return (
        labelled_df.withColumn("draw", hash_fraction(_SEED, "doc_id"))
        .join(F.broadcast(df.sparkSession.createDataFrame(label_counts)), "label")
        .where(F.col("draw") * F.col("count") < quota)
        .drop("count")
    )


def collect_texts(sample_df: DataFrame, max_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Collect up to ``max_bytes`` of texts and labels from a ``sample_balanced`` result.

    Each label gets an equal byte budget, filled in ``draw`` order. Texts are never truncated.
    """
    text = F.coalesce("text", F.lit(""))
    row_bytes = F.octet_length(text) + _BYTES_PER_ROW
    sized_df = sample_df.select(
        "label", "draw", text.alias("text"), row_bytes.alias("size")
    )
    with staged(sized_df, "sample") as staged_df:
        sizes = staged_df.groupBy("label", "draw").agg(F.sum("size").alias("size"))
        sizes = sizes.toArrow().to_pandas().sort_values("draw")
        label_budget = max_bytes / max(sizes["label"].nunique(), 1)
        sizes = sizes[sizes["size"] <= label_budget]
        within_budget = sizes[sizes.groupby("label")["size"].cumsum() <= label_budget]
        if within_budget.empty:
            return pa.array([], pa.string()), np.zeros(0, object)
        keys_df = sample_df.sparkSession.createDataFrame(
            pa.table(within_budget[["label", "draw"]])
        )
        table = staged_df.join(
            F.broadcast(keys_df), ["label", "draw"], "left_semi"
        ).toArrow()
    table = table.sort_by([(name, "ascending") for name in ("draw", "label", "text")])
    return table["text"].combine_chunks(), table["label"].to_numpy()
