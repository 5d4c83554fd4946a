"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

A line is the set of its words. All words of the corpus are counted, each line's are ordered by
rarity, and equal sets are reduced to their first line. The exact similarity join of ``set_join``
then finds those of the rest that have an earlier match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays, words
from playmart.llm.columns import restore_passthrough_columns, alias_passthrough_columns
from playmart.llm.counters import MAX_LEVEL, build_log_count_table, slot_indices
from playmart.llm.set_join import (
    KEY_COLUMNS,
    SHARD_ENTRIES,
    TOKEN_BITS,
    find_later_duplicates,
    pack_sets,
    store_sets,
)
from playmart.operators.frames import union_all
from playmart.sources.scratch import Workspace, materialize

THRESHOLD = 0.8
COUNTER_BITS = 22

# A line's number in its portion, a word's frequency level and its token are sorted as one number.
_LINE_SHIFT = TOKEN_BITS + MAX_LEVEL.bit_length()
_LINES_PER_BATCH = 1 << 64 - _LINE_SHIFT
_MAX_DOC_ID = 2**63 - 1
_LINES_PER_MASK = 64
_INPUT_COLUMNS = ("doc_id", "text")
_BLANK_CHARS = "".join(map(chr, range(ord(" ") + 1)))


def remove_repeated_lines(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    counter_bits: int = COUNTER_BITS,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Drop from ``text`` every line with a Jaccard of ``threshold`` or more to an earlier line.

    Lines end at a line feed, and are earlier by ``doc_id`` and then by position, so a document
    can repeat itself. They are judged on the input: a line also goes if its match does. All rows
    and columns stay. Adds ``n_lines``, and of those with words ``n_kept`` and ``n_removed``,
    replacing columns of these names.

    Words are counted in ``2 ** counter_bits`` shared slots, which bounds what every task holds.
    Too few slots make the join slower but don't change it. Words are compared by 48-bit hashes.

    Lines without a word are kept, and a null text stays null and has no lines. A null id comes
    after all below ``2**63 - 2**33``. Rows with one id are ordered by a hash of their text, and
    repeated rows are one document, so they get the same result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    # Texts without an id can be too many for the version alone, so they use the rest of the hash.
    unnamed = _MAX_DOC_ID - F.pmod(F.xxhash64("text"), F.lit(2**33))
    keys = {
        "document": F.coalesce(F.col("doc_id").cast("long"), unnamed),
        "version": F.shiftrightunsigned(F.xxhash64("text"), 33),
    }
    keyed = alias_passthrough_columns(docs, *_INPUT_COLUMNS).withColumns(keys)
    texts = keyed.select(*keys, "text")
    levels = build_log_count_table(texts.select("text"), _word_hashes, counter_bits)

    with Workspace(docs.sparkSession, "lines") as work:
        schema = "document long, place long, n_lines int, tokens binary"
        lines = texts.mapInArrow(
            lambda batches: _tokenize_lines(batches, levels), schema
        )
        firsts = lines.groupBy("tokens").agg(
            F.min(F.struct(*KEY_COLUMNS, "n_lines")).alias("first")
        )
        firsts = store_sets(firsts.select("first.*", "tokens"), threshold, work)
        matched = find_later_duplicates(firsts, threshold, work, shard_entries)
        kept = materialize(_aggregate_kept_lines(firsts, matched), "lines")

    return _rebuild_texts(
        keyed.join(kept.hint("shuffle_hash"), list(keys), "left"), docs
    )


def _aggregate_kept_lines(firsts: DataFrame, matched: DataFrame) -> DataFrame:
    """Per text: ``n_lines``, ``n_kept``, and unless those are equal the numbers of the ``kept``.

    Lines are gathered as bit masks, which unlike lists are aggregated in generated code.
    """
    start = F.col("place").bitwiseAND(-_LINES_PER_MASK).alias("start")
    bit = F.expr(f"shiftleft(1L, int(place % {_LINES_PER_MASK}))")
    gone = F.bit_or(F.when(F.col("is_matched"), bit).otherwise(0))
    masks = (
        union_all(
            [
                firsts.select(*KEY_COLUMNS, "n_lines"),
                matched.withColumn("is_matched", F.lit(True)),
            ]
        )
        .groupBy("document", start)
        .agg(
            F.bit_or(bit).bitwiseXOR(gone).alias("bits"),
            F.max("n_lines").alias("n_lines"),
        )
    )
    mask = F.struct((F.col("start") % 2**32).cast("int").alias("start"), "bits")
    texts = masks.groupBy("document", F.shiftright("start", 32).alias("version")).agg(
        F.max("n_lines").alias("n_lines"),
        F.sum(F.bit_count("bits")).alias("n_kept"),
        F.collect_list(mask).alias("masks"),
    )

    def numbers(mask: Column) -> Column:
        covered = F.sequence(
            mask.start, F.least(mask.start + _LINES_PER_MASK, "n_lines") - 1
        )
        return F.filter(covered, lambda at: F.bit_get(mask.bits, at - mask.start) == 1)

    kept = F.when(
        F.col("n_kept") < F.col("n_lines"), F.flatten(F.transform("masks", numbers))
    )
    return texts.withColumn("kept", kept).drop("masks")


def _rebuild_texts(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Reduce each text to its blank lines and those whose numbers are ``kept``."""
    n_lines = F.coalesce("n_lines", F.array_size("lines"), F.lit(0)).cast("long")
    n_kept = F.coalesce("n_kept", F.lit(0))
    # Most texts lose nothing and aren't split. As a generator's output, the split of the others
    # isn't repeated for a caller's filter on the counts.
    is_whole = n_kept.eqNullSafe(F.col("n_lines"))
    lines = F.explode(F.array(F.when(~is_whole, F.split("text", "\n"))))
    blank = F.transform(
        "lines", lambda line, at: F.when(F.btrim(line, F.lit(_BLANK_CHARS)) == "", at)
    )
    staying = F.sort_array(F.concat(F.coalesce("kept", F.array()), "blank"))
    shortened = F.array_join(F.transform(staying, lambda at: F.get("lines", at)), "\n")
    results = {
        "text": F.coalesce(shortened, "text"),
        "n_lines": n_lines,
        "n_kept": n_kept,
        "n_removed": n_lines - n_kept - F.coalesce(F.array_size("blank"), F.lit(0)),
    }
    return (
        rows.withColumn("lines", lines)
        .withColumn("blank", F.array_compact(blank))
        .select(restore_passthrough_columns(docs, *_INPUT_COLUMNS, **results))
    )


def _word_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    texts = batch["text"]
    return (
        words.word_hashes(texts[part])[0] for part in words.text_chunk_slices(texts)
    )


def _tokenize_lines(
    batches: Iterator[pa.RecordBatch], levels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Each line that has words, with its distinct tokens from the rarest to the commonest."""
    for batch in batches:
        split = pc.split_pattern(batch["text"].fill_null(""), "\n")
        lines = split.flatten()
        per_text = split.value_lengths().to_numpy()
        origins = (
            np.repeat(batch["document"].to_numpy(), per_text),
            arrays.concat_ranges(batch["version"].to_numpy() << 32, per_text),
            np.repeat(per_text.astype(np.int32), per_text),
        )
        weights = (
            pc.binary_length(lines).to_numpy()
            + words.CHUNK_BYTES // _LINES_PER_BATCH * 2
        )
        for part in arrays.chunk_slices(weights, 2 * words.CHUNK_BYTES):
            hashes, counts = words.word_hashes(lines[part])
            line_keys = np.arange(len(counts), dtype=np.uint64) << _LINE_SHIFT
            keys = np.repeat(line_keys, counts) | hashes >> 64 - TOKEN_BITS
            keys |= levels[slot_indices(hashes, levels)].astype(np.uint64) << TOKEN_BITS
            keys.sort()
            keys = keys[arrays.find_runs(keys)[0]]
            sizes = np.diff(keys.searchsorted(line_keys), append=len(keys))
            filled = sizes > 0
            sets = [
                *(values[part][filled] for values in origins),
                pack_sets(keys, sizes[filled]),
            ]
            yield pa.record_batch(sets, [*KEY_COLUMNS, "n_lines", "tokens"])
