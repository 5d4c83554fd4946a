"""Exact joins on near equality, rewritten as equi-joins so that no pair is compared in vain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import is_finite
from playmart.operators.joins import balanced_join


def join_within_one_edit(texts: DataFrame, others: DataFrame) -> DataFrame:
    """All pairs from two single-column frames of distinct texts with edit ``distance`` 0 or 1.

    Each text is indexed by the patterns that blank out one of its characters, or insert a
    blank. Two texts share a pattern only if they are at most one edit apart, so the join yields
    the answer itself, and a pattern has at most one text per letter of the alphabet.
    """
    (text,), (other,) = texts.columns, others.columns
    # Size estimates don't see that a text has many patterns, and would broadcast too readily.
    indexed = others.withColumn(
        "_pattern", F.explode(_hash_wildcard_patterns(other))
    ).hint("merge")
    pairs = texts.withColumn("_pattern", F.explode(_hash_wildcard_patterns(text))).join(
        indexed, "_pattern"
    )
    # Patterns travel as hashes; the distance also removes pairs that met by a collision.
    measured = pairs.select(text, other).distinct()
    return measured.withColumn("distance", F.levenshtein(text, other, 1)).filter(
        "distance >= 0"
    )


def join_within_tolerance(
    rows: DataFrame,
    others: DataFrame,
    on: Sequence[str],
    values: tuple[str, str],
    tolerance: float,
) -> DataFrame:
    """Join on equal keys and on two numbers, one from each side, that are ``tolerance`` apart
    or less. Adds their absolute difference as ``gap``.

    Numbers are put into bands just wider than the tolerance, and a row meets only the rows of
    its own band and the two next to it.
    """
    value, other_value = values

    def band(name: str) -> Column:
        return F.rint(F.col(name) / (tolerance * 1.001))

    near = F.array_distinct(F.array(band(value) - 1, band(value), band(value) + 1))
    pairs = balanced_join(
        rows.filter(is_finite(value)).withColumn("_band", F.explode(near)),
        others.filter(is_finite(other_value)).withColumn("_band", band(other_value)),
        [*on, "_band"],
        many_to_many=True,
    )
    gap = F.abs(F.col(value) - F.col(other_value))
    return pairs.drop("_band").withColumn("gap", gap).filter(F.col("gap") <= tolerance)


def _hash_wildcard_patterns(text: str) -> Column:
    """Hashes of the text before and after a blank, for every place that the blank can take."""
    length = F.length(text)

    def blanked(covered: int) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(length - covered, F.lit(0))),
            lambda kept: F.xxhash64(
                F.left(text, kept), kept, F.substr(text, kept + covered + 1)
            ),
        )

    return F.concat(blanked(1), blanked(0))
