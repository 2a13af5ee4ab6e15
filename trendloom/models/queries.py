"""Queries that train and apply each model on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.models import breakout, forecast, segmentation, sentiment, shapes, themes
from trendloom.models.keywords import propose_keywords
from trendloom.plans.workspace import new_work_path
from trendloom.sources.tables import read_items, read_table


def sentiment_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier and return its test set predictions alongside the keyword labels."""
    labels = read_table(spark, data_dir, "title_labels")
    return sentiment.train_and_test(labels, new_work_path(spark, "sentiment"))


def lexicon_induction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new positive and negative keywords from human-labelled titles."""
    return propose_keywords(read_table(spark, data_dir, "title_labels"))


def heat_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the heat of each of the last day's readings from the topic's earlier history."""
    return forecast.train_and_test(
        read_items(spark, data_dir), new_work_path(spark, "forecast")
    )


def breakout_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last day's new entries by probability of reaching the top three within an hour."""
    return breakout.train_and_test(
        read_items(spark, data_dir), new_work_path(spark, "breakout")
    )


def topic_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each topic's heat curve on each list to one of four clusters by shape."""
    return shapes.cluster_shapes(
        read_items(spark, data_dir), new_work_path(spark, "shapes")
    )


def title_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover themes in unlabelled titles and return their daily heat and sentiment."""
    return themes.follow_themes(
        read_items(spark, data_dir), new_work_path(spark, "themes")
    )


def title_word_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each title into learned Chinese words and rescore it using whole-word matches."""
    return segmentation.rescore_segmented(
        read_items(spark, data_dir), new_work_path(spark, "words")
    )
