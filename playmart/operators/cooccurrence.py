"""Find each item's nearest neighbours by the Jaccard similarity of the groups they occur in.

The result is exact, but avoids enumerating all pairs in a large group:

* Pairs in small groups are enumerated directly, which costs a bounded number of rows per item.
* Items in exactly the same large groups share a *profile* (the ``kind`` column). Counting only
  large groups, they all have the same overlap with any other item, so the least frequent are the
  most similar. Only those few can reach the top k, so only they become candidates.
* A pair must co-occur in at least two groups, so it shares one besides its largest. Each profile's
  largest group is therefore excluded from the profile self-join and looked up afterwards.

A single group containing nearly every item thus adds no pairs, and a few such groups add only a
few profiles. The cost does grow when many large groups overlap in many different ways.

Pairs far outnumber the input rows, so they store integer IDs instead of item values and remain
undirected until they are ranked.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.keys import fingerprint, shard_id
from playmart.operators.frames import fits_broadcast, compute_partition_count
from playmart.operators.joins import balanced_join
from playmart.operators.ranking import with_global_row_number, top_per_group
from playmart.settings import setting
from playmart.sources.scratch import materialize

MIN_COOCCURRENCES = 2
MAX_SMALL_GROUP_SIZE = 256
PAIRS_PER_TASK = 1_000_000

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def most_similar_items(
    members: DataFrame, size: int, max_small_group_size: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Find the top ``size`` neighbours of each item, given (group, item) rows.

    Returns (item, position, other, shared, similarity). Ties are broken by ``shared`` descending,
    then ``other`` ascending. ``max_small_group_size`` affects performance only, not the result.
    """
    spark = members.sparkSession
    members = materialize(members.distinct(), "members")
    frequencies = members.groupBy("item").agg(F.count("*").alias("groups"))
    frequencies = materialize(
        frequencies.filter(F.col("groups") >= MIN_COOCCURRENCES), "frequencies"
    )
    group_sizes = materialize(
        members.groupBy("group").agg(F.count("*").alias("items")), "group-sizes"
    )
    is_large = F.col("items") > max_small_group_size
    large_groups = materialize(group_sizes.filter(is_large), "large-groups")
    (small_pair_count,) = (
        group_sizes.filter(~is_large)
        .agg(F.expr("sum(items * (items - 1) div 2)"))
        .first()
    )

    # The IDs preserve the items' sort order, so tie-breaking is unaffected.
    items = with_global_row_number(frequencies, ["item"], "number")
    item_id = F.col("number").alias("item")
    names = items.select(item_id, F.col("item").alias("name"))
    frequencies = items.select(item_id, "groups")
    frequent_members = balanced_join(members, items.drop("groups"), "item").select(
        "group", item_id
    )
    small_group_members = balanced_join(
        frequent_members, large_groups, "group", "left_anti"
    )
    tasks = compute_partition_count(spark, small_pair_count, PAIRS_PER_TASK)
    pairs = _count_small_group_pairs(small_group_members, tasks)
    max_large_group_pairs = 0
    with setting(spark, _INITIAL_PARTITIONS_CONF, tasks):
        if not large_groups.isEmpty():
            large_group_members = materialize(
                balanced_join(frequent_members, large_groups, "group"), "large-members"
            )
            pairs = _add_large_group_pairs(
                pairs, large_group_members, frequencies, size
            )
            max_large_group_pairs = items.count()
        frequent_pairs = materialize(
            pairs.filter(F.col("shared") >= MIN_COOCCURRENCES), "pairs"
        )

    neighbours = materialize(
        _get_top_neighbours(frequent_pairs, frequencies, size, max_large_group_pairs),
        "best",
    )
    item = F.col("name").alias("item")
    other = F.col("other_name").alias("other")
    return _join_item_attributes(neighbours, names).select(
        item, "position", other, "shared", "similarity"
    )


def _get_top_neighbours(
    pairs: DataFrame, frequencies: DataFrame, size: int, max_large_group_pairs: int
) -> DataFrame:
    """Expand each pair in both directions and return the top ``size`` neighbours per item.

    ``max_large_group_pairs`` is an upper bound on the pairs that large groups add for one item.
    """
    forward_cols = ("item", "other", "groups", "other_groups")
    reverse_cols = ("other", "item", "other_groups", "groups")
    both_directions = F.stack(F.lit(2), *forward_cols, *reverse_cols).alias(
        *forward_cols
    )
    directed = _join_item_attributes(pairs, frequencies).select(
        both_directions, "shared"
    )

    # Ranking sorts the whole partition, so shard items with many pairs across several partitions.
    max_neighbours = F.col("groups") * MAX_SMALL_GROUP_SIZE + max_large_group_pairs
    shard = shard_id("other", F.ceil(max_neighbours / PAIRS_PER_TASK))
    tasks = compute_partition_count(
        pairs.sparkSession, 2 * pairs.count(), PAIRS_PER_TASK
    )
    union_size = F.col("groups") + F.col("other_groups") - F.col("shared")
    scored = directed.repartition(tasks, "item", shard).select(
        "item", "other", "shared", (F.col("shared") / union_size).alias("similarity")
    )
    return top_per_group(
        scored, ["item"], [F.desc("similarity"), F.desc("shared"), "other"], size
    )


def _count_small_group_pairs(members: DataFrame, tasks: int) -> DataFrame:
    """Count co-occurrences as one (item, other, shared) row per pair, with ``item`` < ``other``.

    Each task aggregates its groups' pairs in memory. Spark would size partitions by the much
    smaller input, so ``tasks`` sets the partition count explicitly.
    """
    repartitioned = members.repartition(tasks, "group")
    groups = repartitioned.groupBy("group").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return (
        groups.select("items", F.posexplode("items").alias("index", "item"))
        .select("item", F.explode(later_items).alias("other"))
        .groupBy("item", "other")
        .agg(F.count("*").alias("shared"))
    )


def _add_large_group_pairs(
    pairs: DataFrame, members: DataFrame, frequencies: DataFrame, size: int
) -> DataFrame:
    """Add candidate pairs found only in large groups, and include large groups in ``shared``."""
    # XOR the fingerprints of an item's groups to identify the set without collecting it.
    profile_key = F.struct(
        *(F.bit_xor(fingerprint("group")[half]) for half in ("high", "low"))
    )
    profiles = members.groupBy("item").agg(
        profile_key.alias("kind"), F.max(F.struct("items", "group")).alias("largest")
    )
    profiles = materialize(profiles, "kinds")
    profile_pairs = materialize(
        _count_profile_overlaps(members, profiles), "kind-pairs"
    )

    # Keep size + 1 items per profile, since one of them may be the item itself.
    items = profiles.join(frequencies, "item")
    least_frequent = top_per_group(items, ["kind"], ["groups", "item"], size + 1)
    neighbours = balanced_join(
        profile_pairs,
        least_frequent.select("kind", "item").toDF("other_kind", "other"),
        "other_kind",
    )
    candidates = (
        balanced_join(
            profiles, materialize(neighbours, "partners"), "kind", many_to_many=True
        )
        .filter(F.col("item") != F.col("other"))
        .select(F.least("item", "other"), F.greatest("item", "other"), F.lit(0))
    )
    pairs = (
        pairs.union(candidates)
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
    )
    pairs = materialize(
        _join_item_attributes(materialize(pairs, "pairs"), profiles, "left"), "pairs"
    )

    # Of the two excluded largest groups, only the smaller can contain both items.
    item_group_is_smaller = F.col("largest") <= F.col("other_largest")
    pairs = balanced_join(
        pairs, profile_pairs, ["kind", "other_kind"], "left"
    ).withColumns(
        {
            "group": F.least("largest", "other_largest")["group"],
            "guest": F.when(item_group_is_smaller, F.col("other")).when(
                ~item_group_is_smaller, F.col("item")
            ),
        }
    )
    membership = members.select(
        "group", F.col("item").alias("guest"), F.lit(1).alias("in_largest")
    )
    joined = balanced_join(pairs, membership, ["group", "guest"], "left")
    shared_large_groups = F.zeroifnull("in_others") + F.zeroifnull("in_largest")
    return joined.select(
        "item", "other", (F.col("shared") + shared_large_groups).alias("shared")
    )


def _count_profile_overlaps(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the large groups shared by each pair of profiles, excluding either one's largest."""
    profile_groups = (
        balanced_join(members, profiles, "item")
        .filter(F.col("group") != F.col("largest.group"))
        .select("group", "kind")
        .distinct()
    )
    profile_groups = materialize(profile_groups, "kind-groups")
    pairs = balanced_join(
        profile_groups,
        profile_groups.toDF("group", "other_kind"),
        "group",
        many_to_many=True,
    )
    return pairs.groupBy("kind", "other_kind").agg(F.count("*").alias("in_others"))


def _join_item_attributes(
    pairs: DataFrame, items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``items`` on both ``item`` and ``other``, prefixing the latter's columns with other_."""
    other_items = items.toDF("other", *(f"other_{name}" for name in items.columns[1:]))
    with_item_attrs = balanced_join(pairs, items, "item", how, wide=True)
    if not fits_broadcast(items):
        # Materialize so that hot key detection in the second join doesn't rerun the first shuffle.
        with_item_attrs = materialize(with_item_attrs, "one-end")
    return balanced_join(with_item_attrs, other_items, "other", how, wide=True)
