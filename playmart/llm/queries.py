"""Named queries that run each operator on a full corpus table, as configured in production.

The corpus directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, toxic) and ``embeddings.parquet`` (vec_id, embedding).
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import arrays, bpe, secrets, toxicity
from playmart.llm.embeddings import deduplicate_embeddings
from playmart.llm.language import fit_language_model, identify_languages
from playmart.llm.lines import remove_repeated_lines
from playmart.llm.mixing import mix_sources
from playmart.llm.near_duplicates import jaccard_join
from playmart.llm.sampling import held_out
from playmart.llm.substrings import remove_repeated_substrings
from playmart.sources import paths

# Spark's 64 MB default suits numeric data. Documents need several times their size in memory.
BATCH_BYTES = "8m"


def use_small_batches(spark: SparkSession) -> None:
    """Lower the session's size limit for Arrow batches sent to Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(paths.join(data_dir, f"{table}.parquet"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% holdout set from training."""
    docs = read_table(spark, data_dir)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "family"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture that downweights the largest sources."""
    mixture = mix_sources(read_table(spark, data_dir))
    schedule_columns = ("byte_offset", "release", "slot", "deadline", "selected")
    return mixture.select("doc_id", "source", "target_weight", *schedule_columns)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, separating likely live ones from copied examples."""
    scanned = secrets.scan_secrets(read_table(spark, data_dir))

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    live_findings = F.filter("findings", lambda finding: finding.live)
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.BASE_KINDS
        ),
        F.sha2(secrets.format_spans(filter_findings(*secrets.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        secrets.format_spans(F.col("findings")).alias("spans"),
        F.size(live_findings).cast("long").alias("n_live"),
        (F.size("findings") - F.size(live_findings)).cast("long").alias("n_examples"),
        secrets.format_spans(live_findings).alias("live_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% holdout set's labels from training."""
    docs = read_table(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, train_labels)
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    use_small_batches(spark)
    vocabulary = bpe.Vocabulary.load()
    decoded = bpe.decode(
        bpe.encode(read_table(spark, data_dir), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_id_digests, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings and return each document's removal counts and output digest."""
    return remove_repeated_substrings(read_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and link count (Jaccard >= 0.8, 5-word shingles)."""
    return jaccard_join(read_table(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's text with its total and removed line counts."""
    use_small_batches(spark)
    deduplicated = remove_repeated_lines(read_table(spark, data_dir))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate group and whether it is kept as the representative."""
    return deduplicate_embeddings(read_table(spark, data_dir, "embeddings"))


def _id_digests(ids: pa.Array) -> pa.Array:
    """Compute the SHA-256 of each id list, encoded as little-endian unsigned 32-bit integers."""
    flat_ids, sizes = arrays.from_lists(ids)
    id_lists = np.split(
        flat_ids.astype("<i4", copy=False), arrays.sizes_to_offsets(sizes)[1:-1]
    )
    return pa.array([hashlib.sha256(id_list).hexdigest() for id_list in id_lists])
