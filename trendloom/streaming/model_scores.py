"""Streaming sentiment scoring with a trained classifier instead of keyword lists."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendloom.models.sentiment import classify
from trendloom.operators.decode import parse_messages
from trendloom.operators.enrich import with_id
from trendloom.plans.partitioning import join_null_safe
from trendloom.plans.workspace import cached
from trendloom.sinks.append_folder import AppendFolder
from trendloom.storage import Location
from trendloom.streaming.runner import LIVE, TriggerPolicy, start_foreach_batch

MODEL_SCORES_SCHEMA = (
    "seq bigint, id string, title string, model_score int, model_label string"
)


def start_model_scores(
    messages: DataFrame,
    model_path: str,
    output: str,
    progress: str,
    pacing: TriggerPolicy = LIVE,
) -> StreamingQuery:
    """Classify each valid message's title with the saved model and append the results.

    Titles repeat across crawls, so each batch classifies only its distinct titles. A job can only
    resume with its original model, so the output never mixes predictions from different models.
    """
    spark = messages.sparkSession
    model = PipelineModel.load(model_path)
    if Location(spark, f"{progress}/model-id").remember(lambda: model.uid) != model.uid:
        raise ValueError(
            f"the job in {progress} began with another model; use new folders"
        )
    sink = AppendFolder(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            labels = classify(batch_df.select("title").distinct(), model).drop(
                "confidence"
            )
            with cached(labels):
                sink.append(join_null_safe(batch_df, labels, ["title"]), batch_id)

    stream = with_id(parse_messages(messages)).select("seq", "id", "title")
    return start_foreach_batch(stream, write_batch, progress, pacing)
