"""Named queries that train a model on the play log and return its predictions or metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from playmart.dataset import Dataset
from playmart.models import lapse, recommend, scenes, segments
from playmart.sources.scratch import scratch_folder

logger = logging.getLogger(__name__)

# The raw ``ts`` for the start of 2019 in the warehouse time zone.
NEW_YEAR_2019 = 1_546_282_800_000


def recommend_songs(
    spark: SparkSession, data_dir: str, train_before: int = NEW_YEAR_2019
) -> DataFrame:
    """Recommend ten unplayed songs per user, and log model and baseline hits on held-out plays."""
    data = Dataset(spark, data_dir)
    result = recommend.recommend_songs(data.plays, data.catalog, train_before)
    _log_metrics("recommend_songs", result.quality)
    return result.songs


def recommendation_hits(
    spark: SparkSession, data_dir: str, train_before: int = NEW_YEAR_2019
) -> DataFrame:
    """Return the hits of the recommender and the popularity baseline on held-out plays."""
    data = Dataset(spark, data_dir)
    return recommend.recommend_songs(data.plays, data.catalog, train_before).quality


def predict_lapse(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Predict each December listener's January churn risk, and log the model and baseline AUC."""
    result = lapse.predict_lapse(Dataset(spark, data_dir).plays, year, 12)
    _log_metrics("predict_lapse", result.quality)
    return result.risks.withColumnRenamed("plays", "december_plays")


def lapse_model_quality(
    spark: SparkSession, data_dir: str, year: int = 2018
) -> DataFrame:
    """Return the AUC of the model and the fewest-plays baseline for January churn."""
    return lapse.predict_lapse(Dataset(spark, data_dir).plays, year, 12).quality


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listeners into four segments by the time of day they listen.

    A segment indicates the best time to reach its users.
    """
    return segments.listener_segments(Dataset(spark, data_dir).plays)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each artist to a community, named after its most played artist.

    Communities serve as a proxy for genres, which the catalog lacks.
    """
    return scenes.artist_communities(Dataset(spark, data_dir).plays)


def _log_metrics(model_name: str, metrics: DataFrame) -> None:
    for row in metrics.collect():
        logger.info("%s on held-out plays: %s", model_name, row.asDict())
