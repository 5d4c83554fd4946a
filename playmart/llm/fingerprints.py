"""Document fingerprints as threshold-scaled sketches (FracMinHash).

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. Its size grows
with the text, and a given shingle is sampled in all texts or in none. The sketch of a union is
therefore the union of the sketches, and a short text can be detected within a very long one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import ColumnOrName, column
from playmart.llm import arrays, words

SKETCH_FRACTION = 0.25


def fingerprint(
    text: ColumnOrName,
    fraction: float = SKETCH_FRACTION,
    shingle_size: int = words.SHINGLE_WORDS,
) -> Column:
    """Fingerprint the full text as a struct of its ``digest`` and sorted sketch ``hashes``.

    The digest distinguishes texts too short to have a sampled hash. Null text is treated as empty.
    Fingerprints can be compared and merged if they use the same ``fraction`` and ``shingle_size``.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    text = F.coalesce(column(text).cast("string"), F.lit(""))
    sketch_udf = F.arrow_udf(
        lambda texts: _compute_sketches(texts, fraction, shingle_size), "array<long>"
    )
    return F.struct(F.xxhash64(text).alias("digest"), sketch_udf(text).alias("hashes"))


def with_fingerprints(docs: DataFrame, fraction: float = SKETCH_FRACTION) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing one."""
    return docs.withColumn("fingerprint", fingerprint("text", fraction))


def merge(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Merge two fingerprints into one that covers the union of their shingles."""
    left, right = column(left), column(right)
    digests = F.array_sort(F.array(left.digest, right.digest))
    digest = F.when(left.digest == right.digest, left.digest).otherwise(
        F.xxhash64(digests)
    )
    hashes = F.sort_array(F.array_union(left.hashes, right.hashes))
    return F.struct(digest.alias("digest"), hashes.alias("hashes"))


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate Jaccard similarity: 1 for identical texts, otherwise 0 if a sketch is empty."""
    left, right = column(left), column(right)
    return _overlap_ratio(left, right, F.size(F.array_union(left.hashes, right.hashes)))


def estimate_containment(query: ColumnOrName, reference: ColumnOrName) -> Column:
    """Estimate the fraction of ``query`` shingles contained in a ``reference`` of any size."""
    query = column(query)
    reference = column(reference)
    return _overlap_ratio(query, reference, F.size(query.hashes))


def format_fingerprint(value: ColumnOrName) -> Column:
    """Format a fingerprint as ``digest:hash,hash,...`` in decimal."""
    value = column(value)
    return F.concat_ws(
        ":", value.digest, F.concat_ws(",", value.hashes.cast("array<string>"))
    )


def _overlap_ratio(left: Column, right: Column, denominator: Column) -> Column:
    intersection_size = F.size(F.array_intersect(left.hashes, right.hashes))
    estimate = intersection_size / F.greatest(denominator, F.lit(1))
    return F.when(left.digest == right.digest, 1.0).otherwise(estimate)


def _compute_sketches(
    texts: pa.Array, fraction: float, shingle_size: int
) -> pa.ListArray:
    sketches = []
    for chunk in words.text_chunk_slices(texts):
        hashes, counts = words.shingle_hashes(texts[chunk], shingle_size)
        hashes >>= 1
        sampled_indices = np.flatnonzero(hashes < int(fraction * 2**63))
        counts = np.diff(sampled_indices.searchsorted(arrays.sizes_to_offsets(counts)))
        hashes, counts = words.deduplicate_hashes(hashes[sampled_indices], counts)
        sketches.append(arrays.to_lists(hashes.view(np.int64), counts))
    return pa.concat_arrays(sketches)
