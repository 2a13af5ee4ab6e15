"""Latent Dirichlet allocation for short texts, using batch variational Bayes (Blei et al. 2003).

Each training iteration is one aggregation: tasks compute theme responsibilities for their titles'
terms, and Spark sums them by term. Spark ML runs inference one document at a time, and for titles
that overhead far exceeds the arithmetic, so inference here is vectorized over each Arrow batch.

A title is an array of distinct term indices, `dimensions`. The model is a `weights` matrix with one
row per term index and one column per theme (LDA topic). Both priors are fixed at 1 / num_themes,
because a learned prior would let the largest theme dominate the others.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Inference for a title converges once the mean absolute change in its mixture is at most this.
_TOLERANCE = 1e-3

# Maximum number of terms per inference batch, which bounds the size of a task's working arrays.
_TERM_BATCH_SIZE = 2**16

_EPSILON = 1e-100


def fit_weights(
    titles: DataFrame,
    vocab_size: int,
    num_themes: int,
    iterations: int,
    seeds: Sequence[int],
) -> np.ndarray:
    """Fit one model per seed in shared passes and return the weights with the highest ELBO."""
    rngs = (np.random.default_rng(seed % 2**64) for seed in seeds)
    models = np.stack([rng.gamma(100, 0.01, (vocab_size, num_themes)) for rng in rngs])
    for _ in range(iterations):
        models = 1 / num_themes + _run_e_step(titles, models)[0]
    elbos = _run_e_step(titles, models)[1] - [
        _kl_divergence(m, 1 / num_themes) for m in models
    ]
    return models[elbos.argmax()]


def with_dominant_theme(titles: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add each title's most probable `theme`, or null if the title has no terms."""
    bc_model = titles.sparkSession.sparkContext.broadcast(
        np.exp(_dirichlet_expectation(weights))
    )

    @F.arrow_udf("int")
    def predict_theme(term_indices: pa.Array) -> pa.Array:
        themes = np.full(len(term_indices), -1, np.int32)
        for rows, terms, mask in _iter_padded_batches(term_indices):
            themes[rows] = _infer_mixtures(
                bc_model.value[terms] * mask[..., None]
            ).argmax(axis=0)
        return pa.array(themes, mask=themes < 0)

    return titles.withColumn("theme", predict_theme("dimensions"))


def _run_e_step(titles: DataFrame, models: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected term-theme counts and the titles' likelihood bound for each model."""
    num_models, vocab_size, num_themes = models.shape
    bc_models = titles.sparkSession.sparkContext.broadcast(
        [np.exp(_dirichlet_expectation(m)) for m in models]
    )
    theme_cols = [f"theme_{i}" for i in range(num_themes)]

    def accumulate_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An extra row after the term rows stores the likelihood bound.
        stats = np.zeros((num_models, vocab_size + 1, num_themes))
        for batch in batches:
            for _, terms, mask in _iter_padded_batches(batch["dimensions"]):
                for model_stats, model in zip(stats, bc_models.value):
                    term_probs = model[terms] * mask[..., None]
                    mixtures = _infer_mixtures(term_probs)
                    joint = (
                        term_probs * np.exp(_dirichlet_expectation(mixtures)).T[:, None]
                    )[mask]
                    norms = joint.sum(axis=1, keepdims=True) + _EPSILON
                    np.add.at(model_stats, terms[mask], joint / norms)
                    model_stats[vocab_size, 0] += np.log(norms).sum() - _kl_divergence(
                        mixtures, 1 / num_themes
                    )
        stats = stats.reshape(-1, num_themes)
        nonzero_rows = np.flatnonzero(stats.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *stats[nonzero_rows].T], names=["row", *theme_cols]
        )

    schema = ", ".join(["row bigint", *(f"{name} double" for name in theme_cols)])
    stats_df = (
        titles.select("dimensions")
        .mapInArrow(accumulate_stats, schema)
        .groupBy("row")
        .sum(*theme_cols)
    )
    rows, *columns = (column.to_numpy() for column in stats_df.toArrow().columns)
    bc_models.destroy()
    stats = np.zeros((num_models, vocab_size + 1, num_themes))
    stats.reshape(-1, num_themes)[rows] = np.column_stack(columns)
    return stats[:, :vocab_size], stats[:, vocab_size, 0]


def _iter_padded_batches(
    titles: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (row indices, padded terms, valid-term mask) for batches of similar-length titles."""
    offsets = titles.offsets.to_numpy()
    terms = titles.values.to_numpy()
    lengths = np.diff(offsets)
    length_bins = np.where(
        lengths > 0, np.ceil(np.log2(np.maximum(lengths, 4))), 0
    ).astype(int)
    for bits in np.unique(length_bins[length_bins > 0]):
        bin_rows = np.flatnonzero(length_bins == bits)
        batch_size = max(_TERM_BATCH_SIZE >> bits, 1)
        for rows in np.split(bin_rows, range(batch_size, len(bin_rows), batch_size)):
            positions = np.arange(lengths[rows].max())
            mask = positions < lengths[rows, None]
            yield rows, terms[offsets[rows, None] + positions * mask], mask


def _infer_mixtures(term_probs: np.ndarray) -> np.ndarray:
    """Infer one column of Dirichlet parameters per title from a (title, term, theme) array."""
    num_titles, _, num_themes = term_probs.shape
    result = np.empty((num_themes, num_titles))
    gamma = np.ones((num_themes, num_titles))
    rows = np.arange(num_titles)
    is_active = np.ones(num_titles, bool)
    while len(rows):
        theme_weights = np.exp(_dirichlet_expectation(gamma))
        norms = term_probs @ np.ascontiguousarray(theme_weights.T)[..., None] + _EPSILON
        scaled_sums = (1 / norms).transpose(0, 2, 1) @ term_probs
        prev_gamma = gamma
        gamma = 1 / num_themes + theme_weights * np.ascontiguousarray(
            scaled_sums[:, 0].T
        )
        converged = is_active & ~(np.abs(gamma - prev_gamma).mean(axis=0) > _TOLERANCE)
        result[:, rows[converged]] = gamma[:, converged]
        is_active &= ~converged
        # Dropping converged titles copies the arrays, so wait until a quarter have converged.
        if 4 * np.count_nonzero(is_active) <= 3 * len(rows):
            term_probs = term_probs[is_active]
            gamma = gamma.compress(is_active, axis=1)
            rows = rows[is_active]
            is_active = is_active[is_active]
    return result


def _dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    """Return E[log(theta)] for theta ~ Dirichlet(alpha), for each column of `alpha`."""
    return _digamma(alpha) - _digamma(alpha.sum(axis=0))


def _kl_divergence(alpha: np.ndarray, prior: float) -> float:
    """Return the KL divergence from the prior, summed over columns, up to a constant."""
    elementwise = (alpha - prior) * _dirichlet_expectation(alpha) - _log_gamma(alpha)
    return elementwise.sum() + _log_gamma(alpha.sum(axis=0)).sum()


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma via the asymptotic series at x + 4, accurate to six decimal places."""
    inv_square = 1 / (x + 4) ** 2
    series = np.log(x + 4) - 0.5 / (x + 4) - inv_square * (1 / 12 - inv_square / 120)
    product = x * (x + 3)
    return series - (2 * x + 3) * (1 / product + 1 / (product + 2))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Approximate log-gamma via Stirling's series, evaluated at x + 4 for accuracy."""
    shifted = x + 4
    series = (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + (1 / 12 - 1 / (360 * shifted**2)) / shifted
    )
    return series + np.log(2 * np.pi) / 2 - np.log(x * (x + 1) * (x + 2) * (x + 3))
