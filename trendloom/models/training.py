"""Shared utilities for model training."""

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.times import DAY, period_start

log = logging.getLogger(__name__)


class BucketSlicer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Slice the sparse vector `buckets` into `features`. `indices` must be in ascending order.

    Equivalent to `VectorSlicer`, which iterates over all indices for every row and transfers them
    between Python and the JVM one call at a time whenever it is applied, saved or loaded.
    """

    indices = Param(
        Params._dummy(), "indices", "the buckets to keep, in ascending order"
    )

    def __init__(self, indices: Sequence[int] = (0,)):
        super().__init__()
        self.set(self.indices, list(indices))

    def getIndices(self) -> list[int]:
        """Return the indices of the selected buckets."""
        return self.getOrDefault(self.indices)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        active_buckets = np.array(self.getIndices(), np.int32)

        @F.arrow_udf(VectorUDT())
        def slice_vectors(vectors: pa.Array) -> pa.Array:
            indices = vectors.field("indices")
            values = vectors.field("values").flatten()
            buckets = indices.flatten().to_numpy()
            offsets = indices.offsets.to_numpy()
            feature_indices = np.searchsorted(active_buckets, buckets).astype(np.int32)
            matches = np.flatnonzero(
                active_buckets.take(feature_indices, mode="clip") == buckets
            )
            offsets = np.searchsorted(matches, offsets - offsets[0]).astype(np.int32)
            fields = {
                "type": vectors.field("type"),
                "size": pa.array(np.full(len(vectors), len(active_buckets), np.int32)),
                "indices": pa.ListArray.from_arrays(offsets, feature_indices[matches]),
                "values": pa.ListArray.from_arrays(offsets, values.take(matches)),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return dataset.withColumn("features", slice_vectors(F.unwrap_udt("buckets")))


def warn_if_not_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    """Log a convergence warning if training reached the iteration limit."""
    if iterations >= max_iterations:
        log.warning(
            "the %s has not converged in %d iterations; allow it more",
            model_name,
            max_iterations,
        )


def fit_term_vectorizer(
    examples: DataFrame,
    terms_col: str,
    buckets: int,
    weight: Column,
    negligible: float = 0,
) -> PipelineModel:
    """Fit a pipeline that hashes the `terms_col` array into a `features` vector of active buckets.

    A bucket is dropped if the total weight of the examples containing it is at most `negligible`.
    """
    hasher = HashingTF(
        inputCol=terms_col, outputCol="buckets", numFeatures=buckets, binary=True
    )
    (totals,) = (
        hasher.transform(examples)
        .select(Summarizer.sum(F.col("buckets"), weight))
        .first()
    )
    active_buckets = np.flatnonzero(totals.toArray() > negligible + 0.5).tolist() or [0]
    return PipelineModel([hasher, BucketSlicer(active_buckets)])


def last_day_start(items: DataFrame) -> Column:
    """Return the start of the last UTC crawl day, used as the train/test cutoff."""
    (start_micros,) = items.select(
        F.unix_micros(period_start(F.max("crawled_at"), DAY))
    ).first()
    return F.timestamp_micros(F.lit(start_micros).cast("bigint"))


def clip(value: Column, limit: float) -> Column:
    """Clip `value` to [-limit, limit], treating null as 0."""
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), F.zeroifnull(value)))


def with_neutral_examples(examples: DataFrame, labels: int) -> DataFrame:
    """Append one example with all-zero features for each label in `range(labels)`.

    This weak prior allows a model to be fitted when the training data is empty or has one class.
    """
    neutral_examples = examples.sparkSession.range(labels, numPartitions=1).select(
        *(
            (F.col("id") if name == "label" else F.lit(0)).alias(name)
            for name in examples.columns
        )
    )
    return examples.union(neutral_examples)
