"""Test model quality on held-out and synthetic data, and check for leakage of future data."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.dataset import Dataset
from playmart.definitions import load_sql
from playmart.functions.keys import hash_fraction
from playmart.models import lapse, queries, recommend, scenes, segments
from playmart.plans.tracks import match_tracks
from tests.builders import at, make_catalog_df, make_plays_df, record, song
from tests.compare import assert_same_rows, collect_rows, run_sql

NEW_YEAR = at("2019-01-01")
GENRES = "abc"


@pytest.fixture(scope="module")
def genre_plays(spark):
    """Build sessions that each draw from one genre's ten artists, plus noise and edge-case rows."""
    rng = random.Random(6)
    records = [
        record(artist="Loner"),
        record(artist=None),
        record(artist="Guest", userId=""),
    ]
    for session in range(150):
        for step in range(12):
            genre = GENRES[session % 3] if rng.random() < 0.95 else rng.choice(GENRES)
            artist = f"{genre}{rng.randrange(10)}"
            records.append(
                record(userId=str(100 + session), ts=step * 200_000, artist=artist)
            )
    return make_plays_df(spark, records + records[:50])


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    differences = scores[labels, None] - scores[~labels]
    return float(np.mean((differences > 0) + (differences == 0) / 2))


def clustering_cost(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


@pytest.mark.parametrize("fixture", ["small_data", "awkward_data"])
def test_recommendations(spark, request, fixture):
    dataset = Dataset(spark, request.getfixturevalue(fixture))
    train_songs = defaultdict(set)
    held_out_songs = defaultdict(set)
    matched_df = (
        match_tracks(dataset.plays, dataset.catalog)
        .select("user_id", "ts", "song_id")
        .dropna()
    )
    for user, ts, song_id in collect_rows(matched_df):
        (train_songs if ts < NEW_YEAR else held_out_songs)[user].add(song_id)
    listener_counts = Counter(
        song_id for songs in train_songs.values() for song_id in songs
    )
    popular_songs = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )

    result = recommend.recommend_songs(dataset.plays, dataset.catalog, NEW_YEAR)
    recommendations = defaultdict(list)
    for user, *entry in sorted(collect_rows(result.songs)):
        recommendations[user].append(entry)
    assert recommendations.keys() <= train_songs.keys()
    hits = Counter(model=0, popularity=0)
    for user, history in train_songs.items():
        candidates = [song_id for song_id in popular_songs if song_id not in history]
        songs, scores = {entry[1] for entry in recommendations[user]}, [
            entry[2] for entry in recommendations[user]
        ]
        assert [entry[0] for entry in recommendations[user]] == list(
            range(1, len(candidates[:10]) + 1)
        )
        assert len(songs) == len(scores) and songs <= set(candidates)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        hits["model"] += len(songs & held_out_songs[user])
        hits["popularity"] += len(set(candidates[:10]) & held_out_songs[user])
    assert_same_rows(result.quality.select("method", "hits"), hits.items())
    if len(train_songs) >= 100:
        assert hits["model"] > 1.2 * hits["popularity"]
        train_df = dataset.plays.filter(F.col("ts") < NEW_YEAR).repartition(5)
        pre_cutoff_result = recommend.recommend_songs(
            train_df, dataset.catalog, NEW_YEAR
        )
        assert_same_rows(pre_cutoff_result.songs, result.songs)


@pytest.mark.parametrize("users", [30, 3000])
def test_recommender_learns_synthetic_preferences_with_few_or_many_users(spark, users):
    rng = random.Random(8)
    artists_by_genre = [[f"{genre}{i}" for i in range(20)] for genre in GENRES]
    records = [
        record(userId=str(user), artist=artist, ts=NEW_YEAR + (position >= 12) - 1)
        for user in range(users)
        for position, artist in enumerate(rng.sample(artists_by_genre[user % 3], 15))
    ]
    songs = [
        song(song_id=name, artist_name=name)
        for artists in artists_by_genre
        for name in artists
    ]
    plays_df = make_plays_df(spark, records)
    catalog_df = make_catalog_df(spark, songs)
    quality_df = recommend.recommend_songs(plays_df, catalog_df, NEW_YEAR).quality
    hits = dict(collect_rows(quality_df.select("method", "hits")))
    assert hits["model"] > 2 * hits["popularity"]


def test_lapse_model_beats_baseline_without_data_leakage(spark, medium_data):
    plays_df = Dataset(spark, medium_data).plays
    forecast = lapse.predict_lapse(plays_df, 2018, 12)
    _, play_counts, lapsed, risks = map(np.array, zip(*collect_rows(forecast.risks)))
    assert ((risks > 0) & (risks < 1)).all()
    assert auc(risks, lapsed) > auc(-play_counts, lapsed) + 0.03
    assert_same_rows(
        forecast.quality.drop("users"),
        [("model", auc(risks, lapsed)), ("fewest_plays", auc(-play_counts, lapsed))],
    )
    pre_cutoff_forecast = lapse.predict_lapse(
        plays_df.filter(F.col("ts") < NEW_YEAR).repartition(5), 2018, 12
    )
    assert_same_rows(
        pre_cutoff_forecast.risks.drop("lapsed"), forecast.risks.drop("lapsed")
    )


def test_lapse_risk_defaults_to_half_without_training_history(spark):
    play_times = {
        "1": ["2018-12-01 00:00", "2018-12-31 23:59:59", "2019-01-31 23:59:59"],
        "2": ["2018-12-05", "2019-02-01 00:00"],
        "3": ["2019-01-01 00:00", "1970-01-18"],
    }
    records = [
        record(userId=user, ts=at(time))
        for user in play_times
        for time in play_times[user]
    ]
    forecast = lapse.predict_lapse(make_plays_df(spark, records), 2018, 12)
    assert_same_rows(forecast.risks, [(1, 2, False, 0.5), (2, 1, True, 0.5)])


@pytest.mark.parametrize(
    ("query", "exact_part", "highest"),
    [
        (queries.predict_lapse, "december_listeners", 1),
        (queries.listener_segments, "day_part_shares", 3),
    ],
)
def test_non_prediction_columns_match_reference_sql(
    spark, awkward_data, query, exact_part, highest
):
    rows = collect_rows(query(spark, awkward_data))
    _, expected = run_sql(awkward_data, load_sql("playmart.models", exact_part))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row[-1] <= highest for row in rows)


def test_computes_day_part_shares(spark):
    times = ["00:00", "05:59:59", "06:00", "23:59:59"]
    records = [record(ts=at(f"2018-11-01 {time}")) for time in times]
    plays_df = make_plays_df(spark, [*records, record(ts=None), record(userId="")])
    assert_same_rows(
        segments.listener_segments(plays_df), [(7, 0.5, 0.25, 0.0, 0.25, 0)]
    )


def test_segments_have_lower_clustering_cost_than_largest_share_baseline(
    spark, medium_data
):
    rows = np.array(collect_rows(queries.listener_segments(spark, medium_data)))
    shares, labels = rows[:, 1:5], rows[:, 5]
    assert set(labels) == {0, 1, 2, 3}
    assert len(np.unique(rows[:, 1:], axis=0)) == len(np.unique(shares, axis=0))
    assert clustering_cost(shares, labels) < clustering_cost(
        shares, shares.argmax(axis=1)
    )


def test_communities_recover_synthetic_genres(genre_plays):
    rows = collect_rows(scenes.artist_communities(genre_plays))
    assert len(rows) == 32 and {
        ("Loner", "Loner", 1, 2),
        ("Guest", "Guest", 1, 2),
    } < set(rows)
    for genre in GENRES:
        members = [row for row in rows if row[0].startswith(genre)]
        top_artist = min(members, key=lambda row: (-row[3], row[0]))[0]
        assert {row[1:3] for row in members} == {(top_artist, 10)}
