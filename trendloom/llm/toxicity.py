"""Score toxicity with a factorization machine over hashed terms.

In addition to per-term weights, the model learns pairwise interactions, such as an insult combined
with the name of a group. It is trained on a bounded sample of labelled documents. Scoring is a
single pass over full texts, with no shuffle.
"""

import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.llm import factorization
from trendloom.llm.arrays import expand_counts, to_list_array, find_run_boundaries
from trendloom.llm.columns import null_to_empty
from trendloom.llm.factorization import FactorizationMachine, SparseRows
from trendloom.llm.frames import stored
from trendloom.storage import Location

# A word is a run of letters and digits, or one Chinese character.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^一-鿿]]+|[一-鿿]"

# Word prefixes are also used as terms, so the model generalizes to other forms of a word.
_STEM_LENGTHS = (4, 6)
_HASH_BUCKETS = 1 << 24

# Passage length in words. A term's feature value grows with its maximum count in any passage, so
# a long text neither dilutes a toxic passage nor accumulates scattered harmless occurrences.
_PASSAGE_WORDS = 256

_TEXT_BATCH_SIZE = 256


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_example_bytes: int = 24 << 20,
    rank: int = 8,
    penalty: float = 1.5,
    sweeps: int = 40,
    seed: int = 0,
) -> FactorizationMachine:
    """Train a model on `docs` (`doc_id`, `text`) joined with `labels` (`doc_id`, `toxic`).

    The training set is a random sample of whole documents, limited to `max_examples` rows and
    `max_example_bytes` in total. Sampling is class-balanced so the minority class is well
    represented, and the bias is then corrected for oversampling (King and Zeng 2001).

    Null ids and labels other than 0 or 1 are ignored. An id with multiple labels is toxic if at
    least half are 1. If an id has multiple texts, only one is used. With no training examples,
    every text scores 0.1. See `factorization.fit` for the other parameters.
    """
    labels_by_doc = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    sizes = docs.groupBy("doc_id").agg(
        F.max(F.octet_length(null_to_empty("text"))).alias("bytes")
    )
    eligible_docs = stored(
        labels_by_doc.agg((F.avg("toxic") >= 0.5).alias("toxic"))
        .join(sizes, "doc_id")
        .filter(F.col("bytes") <= max_example_bytes)
    )
    toxic_count, total_count = eligible_docs.agg(
        F.count_if("toxic"), F.count("*")
    ).first()
    class_size = F.when(F.col("toxic"), float(toxic_count)).otherwise(
        float(total_count - toxic_count)
    )
    sample_order = [
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 1) * class_size,
        "doc_id",
    ]
    sampled_docs = (
        eligible_docs.orderBy(*sample_order)
        .limit(max_examples)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy(*sample_order)))
        .filter(F.col("bytes") <= max_example_bytes)
    )
    peak_counts = F.arrow_udf(_peak_counts, "array<int>")
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_docs), "doc_id")
        .select("doc_id", "toxic", peak_counts(_hashed_terms()).alias("terms"))
        .groupBy("doc_id", "toxic")
        .agg(F.min("terms").alias("terms"))
        .orderBy("doc_id")
        .toArrow()
    )
    targets = examples["toxic"].to_numpy().astype(float)
    features = _build_features(examples["terms"])
    model = factorization.fit(
        features, targets, rank=rank, penalty=penalty, sweeps=sweeps, seed=seed
    )
    prior_correction = _log_odds(targets.sum(), len(targets)) - _log_odds(
        toxic_count, total_count
    )
    return model._replace(bias=model.bias - prior_correction)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.3
) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and `predicted` (1 if `score >= threshold`, else 0).

    The score depends only on `text`. Null and empty texts are scored as having no terms.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(terms: pa.Array) -> pa.Array:
        local_model = FactorizationMachine(*broadcast_model.value)
        feature_batches = map(_build_features, _split_into_batches(_peak_counts(terms)))
        return pa.array(
            np.concatenate(
                [local_model.probabilities(batch) for batch in feature_batches]
            )
        )

    scored_docs = docs.withColumn("score", score(_hashed_terms()))
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def save_model(spark: SparkSession, model: FactorizationMachine, path: str) -> None:
    """Write a model to a new JSON file on any file system accessible to Spark."""
    content = {
        name: np.asarray(value).tolist() for name, value in model._asdict().items()
    }
    Location(spark, path).publish_text(json.dumps(content))


def load_model(spark: SparkSession, path: str) -> FactorizationMachine:
    """Load a model written by `save_model`."""
    content = json.loads(Location(spark, path).read_text())
    terms = np.array(content["terms"], np.int64)
    factors = np.array(content["factors"]) if len(terms) else np.zeros((0, 0))
    return FactorizationMachine(
        content["bias"], terms, np.array(content["weights"]), factors
    )


def _log_odds(toxic_count: float, total_count: float) -> float:
    return math.log((toxic_count + 0.5) / (total_count - toxic_count + 0.5))


def _hashed_terms() -> Column:
    """Return hash buckets for each lowercased word and its stems, in order (-1 if too short)."""

    def hash_to_bucket(*parts: Column) -> Column:
        return F.pmod(F.hash(*parts), _HASH_BUCKETS)

    def hash_stem(word: Column, length: int) -> Column:
        stem_bucket = hash_to_bucket(word.substr(1, length), F.lit(length))
        return F.when(F.length(word) >= length, stem_bucket).otherwise(-1)

    def hash_word_and_stems(word: Column) -> Column:
        return F.array(
            hash_to_bucket(word), *(hash_stem(word, length) for length in _STEM_LENGTHS)
        )

    words = F.regexp_extract_all(
        F.lower(null_to_empty("text")), F.lit(_WORD_PATTERN), 0
    )
    return F.flatten(F.transform(words, hash_word_and_stems))


def _split_into_batches(texts: pa.Array) -> list[pa.Array]:
    return [
        texts[start : start + _TEXT_BATCH_SIZE]
        for start in range(0, len(texts), _TEXT_BATCH_SIZE)
    ]


def _peak_counts(hashed_texts: pa.Array) -> pa.Array:
    """Return each text's distinct terms, with the max per-passage count in the low seven bits."""

    def count_batch(texts: pa.Array) -> pa.Array:
        terms = texts.flatten().to_numpy().astype(np.int64)
        row_idx, positions = expand_counts(texts.value_lengths().to_numpy())
        passage_idx = positions // (_PASSAGE_WORDS * (1 + len(_STEM_LENGTHS)))
        packed_keys = (row_idx * _HASH_BUCKETS + terms << 24 | passage_idx)[terms >= 0]
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        starts = find_run_boundaries(packed_keys >> 24)[:-1]
        row_idx, terms = np.divmod(packed_keys[starts] >> 24, _HASH_BUCKETS)
        max_counts = np.maximum.reduceat(counts, starts).clip(max=127)
        return to_list_array(
            pa.array(terms << 7 | max_counts, pa.int32()), row_idx, len(texts)
        )

    return pa.concat_arrays(
        [count_batch(batch) for batch in _split_into_batches(hashed_texts)]
    )


def _build_features(peak_counts: pa.Array | pa.ChunkedArray) -> SparseRows:
    """Build sparse term-frequency features: 1 for a count of one, saturating towards 4."""
    lengths = pc.list_value_length(peak_counts).to_numpy()
    # Pack the row index and term into one int64 so they can be sorted together in place.
    packed_entries = np.repeat(np.arange(len(lengths), dtype="<i8"), lengths)
    row_idx, terms = packed_entries.view("<i4").reshape(-1, 2).T
    terms[:] = pc.list_flatten(peak_counts).to_numpy()
    packed_entries.sort()
    counts = np.arange(128, dtype=np.float32)
    values = (4 * counts / (counts + 3))[terms.astype(np.uint8) & 127]
    terms >>= 7
    return SparseRows(len(lengths), row_idx, terms, values)
