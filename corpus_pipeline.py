"""From raw documents to a tokenized training mixture, in five stages.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All but the last preserve their input columns. Stages that run Python reduce the session's
Arrow batch size, so that the same executor memory setting works for all five.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import bpe, toxicity
from playmart.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from playmart.llm.lines import remove_repeated_lines
from playmart.llm.mixing import mix_sources
from playmart.llm.near_duplicates import drop_near_duplicates
from playmart.llm.queries import read_table, use_small_batches
from playmart.llm.sampling import held_out
from playmart.sources.scratch import Workspace, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's ``labels`` table.

    Null and empty texts are kept. If there are no training labels, all documents are kept.
    """
    use_small_batches(spark)
    labels = read_table(spark, corpus_dir, "labels").filter(~held_out())
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = toxicity.score_toxicity(alias_passthrough_columns(docs, "text"), model)
    return scored.filter(F.col("toxicity") < toxicity.THRESHOLD).select(
        restore_passthrough_columns(docs, "text")
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove repeated lines and drop documents that have no words left as a result.

    ``n_chars`` is recomputed from the new text. Texts that were already null or empty are kept.
    """
    use_small_batches(spark)
    cleaned = remove_repeated_lines(alias_passthrough_columns(docs, "doc_id", "text"))
    filtered = cleaned.filter((F.col("n_removed") == 0) | (F.col("n_kept") > 0))
    filtered = filtered.select(restore_passthrough_columns(docs, "doc_id", "text"))
    if "n_chars" not in docs.columns:
        return filtered
    return filtered.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group. Texts with no words are all kept."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Interleave the sources, downsampling the largest ones. Null is treated as its own source.

    Each output file covers a contiguous range of the schedule, so it also has the target ratios.
    """
    input_cols = ("doc_id", "text", "source")
    mixture = mix_sources(alias_passthrough_columns(docs, *input_cols)).filter(
        "selected"
    )
    return mixture.orderBy("slot", "byte_offset").select(
        restore_passthrough_columns(docs, *input_cols)
    )


def tokenize(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and flag whether it round-trips (null counts as empty)."""
    use_small_batches(spark)
    encoded = bpe.round_trip(docs, bpe.Vocabulary.load())
    checks = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary"),
    }
    return encoded.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, corpus_dir)
    with Workspace(spark, "pipeline") as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.store(stage(spark, docs, corpus_dir), replacing=docs)
        return materialize(STAGES[-1][1](spark, docs, corpus_dir), "pipeline")


def main() -> None:
    """Run the pipeline with the session that ``spark-submit`` or the local defaults provide."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder of the corpus tables; any URI"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the token ids"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
