"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's sampling rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean, seeded by the document's hash. Documents are
sampled independently, so a large source causes no skew and a retried task draws the same counts.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.columns import bind, null_to_empty, prefix_sums
from trendloom.llm.frames import stored, unique_column_name, left_join_lookup
from trendloom.plans.partitioning import shuffle_partition_count

# Copies are generated in batches of this size. Above this rate, batches are spread across tasks.
_COPIES_PER_RUN = 256


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents (`doc_id`, `text`, `source`) to match the source weights.

    See `source_rates` for the targets. The result has one row per copy and is sorted by the hash
    `shuffle_key`. Adds that column, the source's `rate`, the document's `n_copies` and the
    zero-based `copy` index. Documents with zero copies are dropped.

    A null source is treated as a separate source. Null ids and texts are sampled normally, and
    duplicate rows each get the same count. The result does not depend on input partitioning.
    """
    rates = source_rates(
        docs, weights, temperature=temperature, epochs=epochs, size=size
    )
    cdf_col = unique_column_name(docs, "distribution")
    batch_col = unique_column_name(docs, "run")
    rates = stored(
        rates.select("source", "rate", _poisson_cdf_table(F.col("rate")).alias(cdf_col))
    )

    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text", "source")
    uniform = F.shiftrightunsigned(doc_hash, 11) / float(1 << 53)
    docs_with_counts = (
        left_join_lookup(docs, rates, {"source": F.col("source")})
        .withColumn(
            "n_copies",
            bind(uniform, lambda sample: _inverse_cdf(F.col(cdf_col), sample)),
        )
        .drop(cdf_col)
    )

    last_copy, zero = F.col("n_copies") - 1, F.lit(0)
    batch_starts = F.when(
        last_copy >= 0, F.sequence(zero, last_copy, F.lit(_COPIES_PER_RUN))
    )
    batches = docs_with_counts.withColumn(batch_col, F.explode(batch_starts))
    if not rates.filter(F.col("rate") > _COPIES_PER_RUN).isEmpty():
        batches = batches.repartition(
            shuffle_partition_count(docs.sparkSession), doc_hash, F.col(batch_col)
        )
    copy_indices = F.sequence(
        batch_col, F.least(F.col(batch_col) + _COPIES_PER_RUN - 1, last_copy)
    )
    return (
        batches.withColumn("copy", F.explode(copy_indices))
        .withColumn("shuffle_key", F.xxhash64(doc_hash, "copy"))
        .drop(batch_col)
        .orderBy("shuffle_key")
    )


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each `source` with its `size`, `target_share` of the mixture and sampling `rate`.

    Shares are proportional to `weights`; unlisted sources get weight 0 and sources without data
    are ignored. Weights default to `size ** (1 / temperature)`, which upsamples small sources. The
    mixture's expected size is `epochs` times the corpus size. A document's `size` defaults to its
    UTF-8 byte length plus one for a separator; pass `lit(1)` to mix by document count.
    """
    if temperature <= 0:
        raise ValueError("the temperature must be positive")
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("epochs and weights must be finite and not negative")
    size = F.octet_length(null_to_empty("text")) + 1 if size is None else size
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _weight_of_source(weights)
    )
    sources = stored(
        docs.groupBy("source")
        .agg(F.sum(size).alias("size"))
        .withColumn("weight", F.when(F.col("size") > 0, weight).otherwise(0.0))
    )
    total_weight, total_size = (
        sources.agg(F.sum(name)).scalar() for name in ("weight", "size")
    )
    share = F.coalesce(F.try_divide("weight", total_weight), F.lit(0.0))
    rate = F.coalesce(F.try_divide(share * total_size * epochs, "size"), F.lit(0.0))
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def _weight_of_source(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)).cast("array<string>"),
        F.lit(list(named_weights.values())).cast("array<double>"),
    )
    source_weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(0.0)
    )
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def _poisson_cdf_table(rate: Column) -> Column:
    """Tabulate the Poisson CDF from count `first`, omitting tails too small for double precision.

    Probabilities are built from their successive ratios in log space, since exp(-rate) underflows.
    """
    half_width = 9 * F.sqrt(rate) + 12
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    log_ratios = F.transform(
        F.sequence(min_count + 1, F.ceil(rate + half_width)), lambda k: F.log(rate / k)
    )

    def exponentiate(log_masses: Column) -> Column:
        return bind(
            F.array_max(log_masses),
            lambda max_log: F.transform(log_masses, lambda x: F.exp(x - max_log)),
        )

    def normalise(cumulative: Column) -> Column:
        return F.transform(cumulative, lambda mass: mass / F.element_at(cumulative, -1))

    masses = bind(prefix_sums(F.array_prepend(log_ratios, 0.0)), exponentiate)
    cdf = F.when(rate > 0, bind(prefix_sums(masses), normalise)).otherwise(F.lit([1.0]))
    return F.struct(min_count.alias("first"), cdf.alias("cumulative"))


def _inverse_cdf(cdf_table: Column, uniform: Column) -> Column:
    """Return the smallest count at which the CDF exceeds `uniform`."""
    return cdf_table["first"] + F.size(
        F.filter(cdf_table["cumulative"], lambda p: p <= uniform)
    )
