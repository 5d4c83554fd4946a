"""Entity resolution checks for misspelt artists, duplicate songs and ambiguous artist ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import filled, normalize_text
from playmart.operators.components import connected_components
from playmart.operators.frames import filter_not_null
from playmart.operators.fuzzy import join_within_one_edit, join_within_tolerance
from playmart.operators.joins import balanced_join
from playmart.sources.scratch import materialize

DURATION_TOLERANCE_SECONDS = 2.0


def find_unmatched_artist_candidates(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Suggest a fuzzy match for each played artist name that is missing from the catalog.

    Candidates are within edit distance 1, ignoring case and surrounding spaces. The closest is
    returned, with ties broken by ascending name. ``candidate_count`` indicates ambiguity.
    """
    catalog_names = (
        filter_not_null(catalog, "artist_name").select("artist_name").distinct()
    )
    unmatched = (
        filter_not_null(plays, "artist")
        .groupBy("artist")
        .agg(F.count("*").alias("plays"))
        .join(catalog_names, F.col("artist") == F.col("artist_name"), "left_anti")
        .withColumn("folded", normalize_text("artist"))
    )
    unmatched = materialize(unmatched, "unmatched-artists")
    name_variants = catalog_names.groupBy(
        normalize_text("artist_name").alias("listed")
    ).agg(F.min("artist_name").alias("candidate_name"), F.count("*").alias("spellings"))
    fuzzy_matches = join_within_one_edit(
        unmatched.select("folded").filter(F.col("folded") != "").distinct(),
        name_variants.select("listed").filter(F.col("listed") != ""),
    )
    best_matches = (
        fuzzy_matches.join(name_variants, "listed")
        .groupBy("folded")
        .agg(
            F.min(F.struct("distance", "candidate_name")).alias("nearest"),
            F.sum("spellings").alias("candidate_count"),
        )
    )
    return balanced_join(unmatched, best_matches, "folded", "left").select(
        "artist",
        "plays",
        "nearest.candidate_name",
        "nearest.distance",
        F.coalesce("candidate_count", F.lit(0)).alias("candidate_count"),
    )


def find_duplicate_songs(
    catalog: DataFrame, tolerance: float = DURATION_TOLERANCE_SECONDS
) -> DataFrame:
    """Find song id pairs matching on artist, normalized title and duration within ``tolerance``."""
    recordings = (
        filter_not_null(catalog, "song_id", "title", "duration")
        .filter(F.col("artist_id") != "")
        .select(
            "artist_id", normalize_text("title").alias("title"), "song_id", "duration"
        )
        .distinct()
    )
    left, right = (
        recordings.toDF("artist_id", "title", f"song_id_{side}", f"duration_{side}")
        for side in "ab"
    )
    candidate_pairs = join_within_tolerance(
        left, right, ["artist_id", "title"], ("duration_a", "duration_b"), tolerance
    )
    return (
        candidate_pairs.filter(F.col("song_id_a") < F.col("song_id_b"))
        .groupBy("artist_id", "song_id_a", "song_id_b")
        .agg(F.min("gap").alias("duration_gap"))
    )


def group_artist_identities(catalog: DataFrame) -> DataFrame:
    """Group artist ids that share a name, directly or transitively, into connected components.

    A join on artist name can't distinguish these ids. Each id is linked only to the minimum id
    with the same name, which yields the same components as linking every pair.
    """
    artist_names = catalog.filter(F.col("artist_id") != "").select(
        "artist_id", filled("artist_name").alias("name")
    )
    artist_names = materialize(artist_names.distinct(), "artist-names")
    named_artists = filter_not_null(artist_names, "name")
    min_ids = named_artists.groupBy("name").agg(F.min("artist_id").alias("anchor"))
    edges = balanced_join(named_artists, min_ids, "name").select("artist_id", "anchor")
    components = connected_components(edges).toDF("artist_id", "component")

    # Ids that share a name are in the same component, so count each name once, at its minimum id.
    name_counts = min_ids.groupBy(F.col("anchor").alias("artist_id")).agg(
        F.count("*").alias("names")
    )
    members = (
        artist_names.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
        .join(name_counts, "artist_id", "left")
        .select(
            "artist_id", F.coalesce("component", "artist_id").alias("group_id"), "names"
        )
    )
    members = materialize(members, "artist-groups")
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        F.coalesce(F.sum("names"), F.lit(0)).alias("name_count"),
    )
    return balanced_join(members, group_stats, "group_id").select(
        "artist_id", "group_id", "group_size", "name_count"
    )
