"""A title sentiment classifier trained on human judgements, to replace the keyword scorer.

The model is a multinomial logistic regression over a title's terms and its keyword score. With few
judgements it stays close to the keyword scorer, and with more it learns to correct its errors.
Terms are hashed into a fixed number of buckets, and regularization performs feature selection.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.sentiment import (
    LABELS,
    POLARITIES,
    keyword_balance,
    keyword_label,
    score_to_label,
    balance_to_score,
)
from trendloom.functions.text import terms
from trendloom.models.training import fit_term_vectorizer, warn_if_not_converged
from trendloom.operators.judgements import filter_valid_judgements
from trendloom.plans.partitioning import join_null_safe, core_count
from trendloom.plans.workspace import materialize
from trendloom.sinks.keyed_table import save_table

# The model has three weights per bucket and is sent to every executor.
HASH_BUCKETS = 2**18

# Iteration limit. The optimizer typically converges in fewer than half as many.
ITERATIONS = 200

# Elastic net penalties, in units of judgements. One judgement adds less than 1 to a gradient, so
# the L1 penalty zeroes any term seen in at most _LASSO judgements and it can be dropped up front.
_LASSO, _RIDGE = 1.0, 0.2

# Each block of examples and each partition costs one model-sized gradient per iteration.
_BLOCK_MB = 16

# One judgement in this many, by `label_id`, is held out for testing.
TEST_ONE_IN = 5

_NEGATED_KEYWORD_PATTERN = rf"(?i)(?:(?<!\w)not\s+|不)({'|'.join(POLARITIES)})"


def train_classifier(
    judgements: DataFrame,
    hash_buckets: int = HASH_BUCKETS,
    iterations: int = ITERATIONS,
) -> PipelineModel:
    """Fit the classifier, aggregating duplicate (title, label) pairs into weighted examples."""
    label = F.array_position(F.lit(list(LABELS)), F.col("human_label")) - 1
    # Add one empty title per label so all three classes are present even with few judgements.
    prior = judgements.sparkSession.range(len(LABELS), numPartitions=1).select(
        F.lit(""), "id"
    )
    examples = (
        judgements.select("title", label.alias("label"))
        .union(prior)
        .groupBy("title", "label")
        .agg(F.count("*").alias("weight"))
    )
    examples = materialize(_with_features(examples).drop("title"))
    vectorizer = fit_term_vectorizer(
        examples, "clues", hash_buckets, F.col("weight"), _LASSO
    )
    regression = LogisticRegression(
        family="multinomial",
        weightCol="weight",
        # Few terms carry sentiment, so favour a sparse model. The penalty weakens as data grows.
        regParam=(_LASSO + _RIDGE) / examples.select(F.sum("weight")).first()[0],
        elasticNetParam=_LASSO / (_LASSO + _RIDGE),
        standardization=False,
        maxIter=iterations,
        tol=1e-4,
        maxBlockSizeInMB=_BLOCK_MB,
    )
    examples = examples.coalesce(core_count(examples.sparkSession))
    model = regression.fit(vectorizer.transform(examples))
    warn_if_not_converged("title classifier", model.summary.totalIterations, iterations)
    return PipelineModel([*vectorizer.stages, model])


def classify(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `model_score`, `model_label` and `confidence` (the predicted label's probability).

    Supports batch and streaming DataFrames. A null or empty title is classified as neutral.
    """
    score = F.when(F.col("title") != "", F.col("_verdict.prediction") - 1).otherwise(0)
    hashed = model.stages[0].transform(_with_features(df))
    prediction = _predict_from_buckets(model, F.unwrap_udt("buckets")["indices"])
    return hashed.withColumn("_verdict", prediction).select(
        *df.columns,
        score.alias("model_score"),
        score_to_label(score).alias("model_label"),
        F.get("_verdict.probability", score + 1).alias("confidence"),
    )


def train_on_all(
    labels: DataFrame,
    model_path: str,
    hash_buckets: int = HASH_BUCKETS,
    iterations: int = ITERATIONS,
) -> None:
    """Train the title classifier on all valid judgements and save it for the scoring stream."""
    train_classifier(filter_valid_judgements(labels), hash_buckets, iterations).save(
        model_path
    )


def train_and_test(
    labels: DataFrame,
    output: str,
    hash_buckets: int = HASH_BUCKETS,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Train the title classifier and compare it with the keyword baseline on a held-out test set.

    Titles in the test set are excluded from training. Writes `model` and the `predictions` and
    `accuracy` tables under `output`, and returns `predictions`.
    """
    judgements = filter_valid_judgements(labels)
    test_df = judgements.filter(F.col("label_id") % TEST_ONE_IN == 0)
    train_df = join_null_safe(
        judgements, test_df.select("title").distinct(), ["title"], "left_anti"
    )
    model = train_classifier(train_df, hash_buckets, iterations)
    model.save(f"{output}/model")

    predictions = classify(test_df, model).select(
        "label_id",
        "human_label",
        keyword_label("title").alias("keyword_label"),
        F.col("model_label").alias("predicted_label"),
        "confidence",
    )
    predictions = save_table(predictions, f"{output}/predictions")
    accuracy = predictions.selectExpr(
        "count(*) AS test_rows",
        "avg(int(predicted_label = human_label)) AS model_accuracy",
        "avg(int(keyword_label = human_label)) AS keyword_accuracy",
    )
    save_table(accuracy, f"{output}/accuracy")
    return predictions


def _predict_from_buckets(model: PipelineModel, buckets: Column) -> Column:
    """Compute the regression's `prediction` and `probability` from a title's hash buckets.

    The built-in `transform` iterates over all nonzero weights for every title, and their number
    grows with the training data. This sums only the weights of the title's buckets.
    """
    hasher, slicer, regression = model.stages
    intercepts = regression.interceptVector.toArray()
    weights = np.zeros((len(intercepts), hasher.getNumFeatures()))
    weights[:, slicer.getIndices()] = regression.coefficientMatrix.toArray()

    @F.arrow_udf("prediction int, probability array<double>")
    def predict(batch: pa.Array) -> pa.Array:
        bucket_ids = batch.flatten().to_numpy()
        row_ids = np.repeat(np.arange(len(batch)), batch.value_lengths().to_numpy())
        sums = [
            np.bincount(row_ids, coefs[bucket_ids], len(batch)) for coefs in weights
        ]
        logits = np.column_stack(sums) + intercepts
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        offsets = np.arange(0, exp_logits.size + 1, len(intercepts), dtype=np.int32)
        probability = pa.ListArray.from_arrays(
            offsets, (exp_logits / exp_logits.sum(axis=1)[:, None]).ravel()
        )
        prediction = pa.array(logits.argmax(axis=1), pa.int32())
        return pa.StructArray.from_arrays(
            [prediction, probability], ["prediction", "probability"]
        )

    return predict(buckets)


def _with_features(df: DataFrame) -> DataFrame:
    """Add the feature array `clues`: terms, plus the keyword score with and without negation."""

    def encode_score(name: str, balance: Column) -> Column:
        return F.concat_ws("=", F.lit(name), balance_to_score(balance))

    title = F.coalesce("title", F.lit(""))
    negated_keywords = F.array_join(
        F.regexp_extract_all(title, F.lit(_NEGATED_KEYWORD_PATTERN)), " "
    )
    raw_balance = F.col("_balance")
    negated_balance = keyword_balance("_negated")
    scores = F.array(
        encode_score("keywords", raw_balance),
        encode_score("with negation", raw_balance - 2 * negated_balance),
    )
    return df.withColumns(
        {"_negated": negated_keywords, "_balance": keyword_balance(title)}
    ).select(*df.columns, F.concat(terms(title), scores).alias("clues"))
