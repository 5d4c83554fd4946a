"""Test that tables that are small on disk but large in memory are not collected to the driver."""

import pytest
from pyspark.sql import functions as F

from playmart.models import recommend
from playmart.operators.frames import fits_broadcast
from playmart.operators.joins import balanced_join
from playmart.sources.scratch import materialize
from tests.builders import make_df
from tests.compare import assert_same_rows


@pytest.mark.parametrize("keys", [2, 64], ids=["hot_keys", "even_keys"])
def test_many_rows_in_small_files_are_not_broadcast(spark, configure, capsys, keys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    df = materialize(
        spark.range(500_000).select((F.col("id") % keys).alias("key")), "test"
    )
    assert fits_broadcast(df)
    joined_df = balanced_join(df, spark.range(50_000).toDF("key"), "key")
    joined_df.explain()
    assert "SortMergeJoin [key" in capsys.readouterr().out
    assert joined_df.count() == 500_000


def test_song_ranking_is_pruned_before_joining_to_users(spark, monkeypatch):
    ranking_sizes = []

    def join_spy(df, lookup_df, on):
        if "place" in lookup_df.columns:
            ranking_sizes.append(lookup_df.count())
        return balanced_join(df, lookup_df, on)

    monkeypatch.setattr(recommend, "balanced_join", join_spy)
    history_df = make_df(
        spark, [(n, f"SO{n:02d}") for n in range(50)], "user_id int, song_id string"
    )
    recommendations_df = recommend.recommend_unheard_songs(
        history_df, history_df.select("user_id", F.lit(0).alias("taste")), size=1
    )
    expected = [(0, "SO01"), *((n, "SO00") for n in range(1, 50))]
    assert_same_rows(recommendations_df.select("user_id", "song_id"), expected)
    assert ranking_sizes == [2]
