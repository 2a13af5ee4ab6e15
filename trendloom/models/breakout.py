"""Predicting, when a topic enters a list, whether it will soon reach the top."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.times import HOUR, MINUTE, to_micros, micros_between
from trendloom.models.training import (
    clip,
    last_day_start,
    warn_if_not_converged,
    with_neutral_examples,
)
from trendloom.operators.readings import readings
from trendloom.plans.partitioning import join_null_safe
from trendloom.plans.workspace import materialize
from trendloom.sinks.keyed_table import save_table

# A topic breaks out if it holds one of the top places within the horizon after entering.
TOP_RANKS = 3
HORIZON = HOUR

ITERATIONS = 30

_ENTRY_COLUMNS = ["source", "title", "entered_at", "entry_rank", "reached"]


def list_entries(items: DataFrame) -> DataFrame:
    """Each topic's first reading on a list, if below the top, with its outcome and features.

    The features describe the crawl that it entered in and what the topic had done on other lists
    by then. None looks past the moment of entry.
    """
    seen = materialize(readings(items))
    is_top = F.col("rank_num") <= TOP_RANKS
    log_heat = F.log("heat")
    debuts = materialize(
        seen.groupBy("source", "title").agg(
            F.min("crawled_at").alias("entered_at"),
            F.min_by("rank_num", "crawled_at").alias("entry_rank"),
            F.min_by(log_heat, "crawled_at").alias("log_heat"),
            F.min(F.when(is_top, F.col("crawled_at"))).alias("top_at"),
        )
    )
    crawls = seen.groupBy("source", F.col("crawled_at").alias("entered_at")).agg(
        F.count("*").alias("lines"),
        F.avg(F.when(F.col("rank_num") == TOP_RANKS, log_heat)).alias("top_log_heat"),
    )
    newcomers = debuts.groupBy("source", "entered_at").agg(
        F.count("*").alias("newcomers")
    )
    anywhere = debuts.groupBy("title").agg(
        F.min("entered_at").alias("first_entered_at"),
        F.min("top_at").alias("first_top_at"),
    )

    entries = join_null_safe(
        debuts.filter(F.col("entry_rank") > TOP_RANKS), anywhere, ["title"]
    )
    for per_crawl in (crawls, newcomers):
        entries = join_null_safe(entries, per_crawl, ["source", "entered_at"])
    reached = F.coalesce(
        micros_between("entered_at", "top_at") <= to_micros(HORIZON), F.lit(False)
    )
    features = [
        feature.cast("double").alias(name)
        for name, feature in _feature_columns().items()
    ]
    return entries.withColumn("reached", reached).select(*_ENTRY_COLUMNS, *features)


def train_predictor(
    entries: DataFrame, iterations: int = ITERATIONS
) -> LogisticRegressionModel:
    """Fit a logistic regression to entries whose outcome is known."""
    labelled = entries.withColumn("label", F.col("reached").cast("int")).drop(
        *_ENTRY_COLUMNS
    )
    examples = _with_feature_vector(with_neutral_examples(labelled, labels=2))
    model = LogisticRegression(regParam=1e-3, maxIter=iterations, tol=1e-4).fit(
        examples
    )
    warn_if_not_converged(
        "breakout predictor", model.summary.totalIterations, iterations
    )
    return model


def predict(entries: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """The entries with their `chance` of breaking out."""
    chance = vector_to_array(F.col("probability"))[1]
    return model.transform(_with_feature_vector(entries)).select(
        *_ENTRY_COLUMNS, chance.alias("chance")
    )


def train_and_test(
    items: DataFrame, output: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Train the breakout predictor on entries decided before the last day, and test on that day.

    Below `output` go the `model`, the table `predictions`, which is returned, and the table
    `quality`, with the area under the ROC curve and the Brier score.
    """
    entries = materialize(list_entries(items))
    test_start = last_day_start(items)
    is_decided = micros_between("entered_at", test_start) > to_micros(HORIZON)
    train_predictor(entries.filter(is_decided), iterations).save(f"{output}/model")
    # A freshly fitted model refers to the session, which cannot always be sent along to tasks.
    model = LogisticRegressionModel.load(f"{output}/model")

    tested = entries.filter(F.col("entered_at") >= test_start)
    predictions = save_table(predict(tested, model), f"{output}/predictions")
    outcomes = predictions.withColumn("label", F.col("reached").cast("double"))
    area = BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(outcomes)
    quality = outcomes.select(
        F.count("*").alias("test_rows"),
        F.count_if("reached").alias("reached"),
        F.when(F.min("label") < F.max("label"), area).alias("area_under_roc"),
        F.avg((F.col("chance") - F.col("label")) ** 2).alias("brier_score"),
    )
    save_table(quality, f"{output}/quality")
    return predictions


def _feature_columns() -> dict[str, Column]:
    def minutes_since(time: str) -> Column:
        return micros_between(time, "entered_at") / to_micros(MINUTE)

    return {
        "log_rank": clip(F.log("entry_rank"), 5),
        "depth": clip(F.col("entry_rank") / F.col("lines"), 1),
        "heat_gap": clip(F.col("top_log_heat") - F.col("log_heat"), 3),
        "new_share": F.col("newcomers") / F.col("lines"),
        "known_for": F.log1p(clip(minutes_since("first_entered_at"), 120)),
        "top_elsewhere": F.coalesce(minutes_since("first_top_at") >= 0, F.lit(False)),
    }


def _with_feature_vector(rows: DataFrame) -> DataFrame:
    names = [name for name in rows.columns if name not in (*_ENTRY_COLUMNS, "label")]
    return VectorAssembler(inputCols=names, outputCol="features").transform(rows)
