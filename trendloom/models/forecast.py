"""Forecast a topic's heat at a list's next crawl.

Displayed heat contains glitches spanning many orders of magnitude. The baseline is the last
reading, or the median of the last three if the last is an outlier, and a linear model adds the
expected change. The model works in log space.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.times import MINUTE, to_micros, micros_between
from trendloom.models.training import clip, last_day_start, with_neutral_examples
from trendloom.operators.readings import get_readings_with_heat
from trendloom.plans.ordered import TimeBlocks, top_n_per_group
from trendloom.plans.partitioning import join_null_safe
from trendloom.plans.workspace import materialize
from trendloom.sinks.keyed_table import save_table

# A forecast requires MIN_HISTORY earlier readings, the latest at most MAX_GAP old.
MIN_HISTORY = 3
MAX_GAP = 15 * MINUTE

# Limits on the change in log heat: the outlier threshold and the largest change treated as a trend.
_GLITCH_THRESHOLD = 2.5
_TREND = 0.4

# Features: lagged heat differences, previous rank, elapsed time, and two interaction terms.
_STEP_COLUMNS = ("step_1", "step_2", "step_3", "step_4")
_FEATURES = [*_STEP_COLUMNS, "log_rank", "gap", "gap_step", "gap_rank"]

_TOPIC_KEYS = ["source", "title"]


def forecast_targets(items: DataFrame) -> DataFrame:
    """Return readings that have enough history, with features built only from earlier readings."""
    readings = materialize(get_readings_with_heat(items))
    warmup_cutoffs = (
        top_n_per_group(readings, _TOPIC_KEYS, ["crawled_at"], MIN_HISTORY)
        .filter(F.col("place") == MIN_HISTORY)
        .select(*_TOPIC_KEYS, F.col("crawled_at").alias("warmed_up_at"))
    )
    history = F.col("past")
    median = F.coalesce(F.array_sort(F.slice(history, 1, 3))[1], history[0])

    def lagged_diff(lag: int) -> Column:
        change = history[lag] - history[lag + 1]
        return F.when(F.abs(change) < 2 * _TREND, change).otherwise(0)

    return (
        join_null_safe(_with_recent_history(readings), warmup_cutoffs, _TOPIC_KEYS)
        .filter(F.col("crawled_at") > F.col("warmed_up_at"))
        .withColumn(
            "level",
            F.when(F.abs(history[0] - median) > _GLITCH_THRESHOLD, median).otherwise(
                history[0]
            ),
        )
        .withColumns({name: lagged_diff(lag) for lag, name in enumerate(_STEP_COLUMNS)})
        .withColumns(
            {"gap_step": F.expr("gap * step_1"), "gap_rank": F.expr("gap * log_rank")}
        )
        .select(
            *_TOPIC_KEYS, "crawled_at", "heat", "previous_heat", "level", *_FEATURES
        )
    )


def train_forecaster(targets: DataFrame) -> LinearRegressionModel:
    """Fit the change in log heat from the baseline `level`, in one pass over the targets."""
    change = clip(F.log("heat") - F.col("level"), _TREND)
    examples = with_neutral_examples(
        targets.select(*_FEATURES, change.alias("label")), labels=1
    )
    return LinearRegression(solver="normal", regParam=1e-4).fit(
        _with_feature_vector(examples)
    )


def forecast(targets: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Return the targets with their predicted heat in `forecast`."""
    predicted_heat = F.exp(F.col("level") + clip(F.col("prediction"), _TREND))
    return model.transform(_with_feature_vector(targets)).select(
        "source",
        "title",
        "crawled_at",
        "heat",
        "previous_heat",
        predicted_heat.alias("forecast"),
    )


def train_and_test(items: DataFrame, output: str) -> DataFrame:
    """Train the heat forecaster on all days but the last, and evaluate it on the last day.

    Writes `model` and the `forecasts` and `error` tables under `output`, and returns `forecasts`.
    `error` holds the mean squared logarithmic error of the model and of a last-value baseline.
    """
    targets = materialize(forecast_targets(items))
    is_train = F.col("crawled_at") < last_day_start(items)
    model = train_forecaster(targets.filter(is_train))
    model.save(f"{output}/model")

    forecasts = save_table(
        forecast(targets.filter(~is_train), model), f"{output}/forecasts"
    )
    metrics = forecasts.selectExpr(
        "count(*) AS test_rows",
        "avg(pow(ln(forecast / heat), 2)) AS model_error",
        "avg(pow(ln(previous_heat / heat), 2)) AS repeat_error",
    )
    save_table(metrics, f"{output}/error")
    return forecasts


def _with_recent_history(readings: DataFrame) -> DataFrame:
    """Add lag features and keep readings within `MAX_GAP` of the previous one.

    `past` holds the preceding log heat values, most recent first.
    """
    blocks = TimeBlocks(behind=MIN_HISTORY * MAX_GAP)
    window = Window.partitionBy(*_TOPIC_KEYS, "block").orderBy("crawled_at")

    def elapsed_micros(lag: int) -> Column:
        return micros_between(F.lag("crawled_at", lag).over(window), "crawled_at")

    def lagged_log_heat(lag: int) -> Column:
        return F.when(
            elapsed_micros(lag) <= to_micros(blocks.behind),
            F.log(F.lag("heat", lag).over(window)),
        )

    lag_features = {
        "past": F.array(
            *(lagged_log_heat(lag) for lag in range(1, len(_STEP_COLUMNS) + 2))
        ),
        "previous_heat": F.lag("heat").over(window),
        "log_rank": clip(F.log(F.lag("rank_num").over(window)), 5),
        "gap": elapsed_micros(1) / to_micros(MAX_GAP),
    }
    with_history = blocks.assign(readings, "crawled_at").withColumns(lag_features)
    return with_history.filter(blocks.owns("crawled_at") & (F.col("gap") <= 1))


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(df)
