"""A sparse second-order factorization machine (Rendle 2010).

The logit for a row with term values x is

    bias + sum of weight[i] x[i] + sum over i < j of <factor[i], factor[j]> x[i] x[j].

Each term's penalty is scaled by its gradient noise: the gradient expected by chance, estimated from
the residuals of its rows. Most parameters stay at zero, so long benign texts accumulate no noise.
"""

from typing import NamedTuple

import numpy as np

from trendloom.llm.arrays import expand_counts, lengths_to_offsets, find_run_boundaries

# Initial penalty multiplier, so that the strongest effects are fitted first.
_WARMUP_ITERATIONS = 8

# Pairs far outnumber terms, so an interaction's score must exceed this multiple of the penalty.
_INTERACTION_THRESHOLD = 1.5

# Variance floor, so that even a perfectly predicted row contributes some uncertainty.
_MIN_ERROR = 0.005

# L2 regularization shrinks the weight of a strongly predictive term towards half its naive Bayes
# weight (Wang and Manning 2012), so that co-occurring terms each remain predictive on their own.
_L2_PENALTY = 0.3
_GRADIENT_THRESHOLD = 2

# Clip Newton steps to this size, since the logistic loss is far from quadratic.
_MAX_STEP = 1.5


class SparseRows(NamedTuple):
    """A sparse matrix of `count` rows in COO format (`row`, `term`, `value`), sorted by term."""

    count: int
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray


class FactorizationMachine(NamedTuple):
    """Model parameters for `terms`, in ascending order. Parameters of all other terms are zero."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the positive-class probability of each row.

        Pairwise interactions are computed as (square of the sum - sum of the squares) / 2.
        """
        in_model = np.isin(rows.term, self.terms)
        row_idx = rows.row[in_model]
        values = rows.value[in_model]
        term_idx = np.searchsorted(self.terms, rows.term[in_model])
        factors = self.factors[term_idx] * values[:, None]
        term_contributions = (
            self.weights[term_idx] * values - (factors**2).sum(axis=1) / 2
        )
        logits = self.bias + np.bincount(row_idx, term_contributions, rows.count)
        for dimension in factors.T:
            logits += np.bincount(row_idx, dimension, rows.count) ** 2 / 2
        return _sigmoid(logits)


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    *,
    rank: int,
    penalty: float,
    sweeps: int,
    seed: int,
) -> FactorizationMachine:
    """Minimize the logistic loss by coordinate descent. Rank 0 gives a linear model.

    Weights use a lasso penalty and factors a group lasso. Both decay to `penalty` over the first
    half of the `sweeps`, and both are reduced for large parameters (Candes, Wakin and Boyd 2008),
    so that they select terms without over-shrinking the scores. The lasso is adaptive (Zou 2006):
    an individually predictive term keeps a nonzero weight even when other terms explain its rows.
    """
    state = _TrainingState(rows, labels, rank, penalty)
    rng = np.random.default_rng(seed)
    for sweep in range(sweeps):
        level = penalty * _WARMUP_ITERATIONS ** max(1 - 2 * sweep / sweeps, 0)
        state.update_bias()
        state.update_weights(level)
        if rank:
            state.seed_pairs(level, rng)
            state.update_factors(level)
    return state.model()


class _TrainingState:
    """Model parameters during training, with incrementally updated row logits and factor sums."""

    def __init__(self, rows: SparseRows, labels: np.ndarray, rank: int, penalty: float):
        self.cells = rows
        self.starts = find_run_boundaries(rows.term)
        self.terms = rows.term[self.starts[:-1]]
        self.labels = labels
        self.bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 4.5))
        self.weights = np.zeros(len(self.terms))
        self.factors: dict[int, np.ndarray] = {}
        row_order = np.argsort(rows.row, kind="stable")
        term_idx = np.repeat(
            np.arange(len(self.terms), dtype=np.int32), np.diff(self.starts)
        )
        self.row_terms = term_idx[row_order]
        self.row_values = rows.value[row_order]
        self.row_starts = lengths_to_offsets(
            np.bincount(rows.row, minlength=rows.count)
        )
        self.logits = np.full(len(labels), self.bias)
        self.sums = np.zeros((len(labels), rank))
        self.noise = np.ones(len(self.terms))
        gradient_scores = self._pulls()
        self.relief = np.maximum(gradient_scores / penalty, 1) ** 3
        base_rate = _sigmoid(self.bias)
        odds = (self._by_term(labels) + base_rate) / (
            self._by_term(1 - labels) + 1 - base_rate
        )
        self.prior = np.where(
            gradient_scores > _GRADIENT_THRESHOLD, (np.log(odds) - self.bias) / 2, 0
        )

    def update_bias(self) -> None:
        residuals, hessians = self._derivatives(slice(None))
        step = np.clip(residuals.sum() / (hessians.sum() + 1), -_MAX_STEP, _MAX_STEP)
        self.bias -= step
        self.logits -= step

    def update_weights(self, level: float) -> None:
        """Update terms with a nonzero weight or a gradient score above `level`, highest first."""
        scores = self._pulls() * self.relief
        active_terms = np.flatnonzero((scores > level) | (self.weights != 0))
        for term in active_terms[np.argsort(-scores[active_terms], kind="stable")]:
            old = self.weights[[term]]
            term_penalty = level / self.relief[term]
            self.weights[term] = self._step(
                term, np.ones(1), old, term_penalty, self.prior[term]
            )[0]

    def seed_pairs(self, level: float, rng: np.random.Generator) -> None:
        """Initialize factors for new pairs, because all-zero factors have zero gradient.

        Each term is paired with the term that gives the largest normalized interaction gradient.
        Terms with the worst-predicted rows are processed first. A term is skipped only if it
        provably cannot exceed the threshold.
        """
        threshold = _INTERACTION_THRESHOLD * level
        residuals = self._derivatives(slice(None))[0]
        if np.sqrt(np.abs(residuals).sum()) <= threshold:
            return
        bounds = [
            self._by_term(bound, power=0)
            for bound in _squared_gradient_bounds(residuals)
        ]
        anchors = np.flatnonzero(np.maximum(*bounds) > threshold**2)
        error_scores = self._by_term(residuals**2) / self.noise
        for anchor in anchors[np.argsort(-error_scores[anchors], kind="stable")]:
            partner, gradient = self._best_partner(anchor)
            if abs(gradient) > threshold:
                direction = rng.normal(size=self.sums.shape[1])
                if partner in self.factors:
                    direction = -gradient * self.factors[partner]
                self._start_factor(anchor, direction)
                self._start_factor(partner, -gradient * self.factors[anchor])

    def update_factors(self, level: float) -> None:
        for term, old in list(self.factors.items()):
            rows, values = self._column(term)
            new = self.factors[term] = self._step(
                term, self.sums[rows] - values * old, old, level
            )
            self.sums[rows] += values * (new - old)
            if not new.any():
                del self.factors[term]

    def model(self) -> FactorizationMachine:
        active_terms = sorted({*np.flatnonzero(self.weights), *self.factors})
        rank = self.sums.shape[1]
        factors = np.reshape(
            [self.factors.get(t, np.zeros(rank)) for t in active_terms],
            (len(active_terms), rank),
        )
        return FactorizationMachine(
            float(self.bias),
            self.terms[active_terms],
            self.weights[active_terms],
            factors,
        )

    def _pulls(self) -> np.ndarray:
        """Update `noise` and return each term's absolute gradient normalized by it."""
        residuals = self._derivatives(slice(None))[0]
        self.noise = self._chance_slopes(np.abs(residuals) + _MIN_ERROR)
        return np.abs(self._by_term(residuals)) / self.noise

    def _best_partner(self, anchor: int) -> tuple[int, float]:
        """Return the term interacting most strongly with `anchor`, and the normalized gradient."""
        rows, values = self._column(anchor)
        residuals = self._derivatives(rows)[0]
        row_idx, offsets = expand_counts(
            self.row_starts[rows + 1] - self.row_starts[rows]
        )
        entry_idx = self.row_starts[rows][row_idx] + offsets
        terms = self.row_terms[entry_idx]
        products = self.row_values[entry_idx] * values[row_idx, 0]
        variances = np.bincount(
            terms, (np.abs(residuals) + _MIN_ERROR)[row_idx] * products**2
        )
        gradients = np.bincount(terms, residuals[row_idx] * products) / (
            np.sqrt(variances) + 0.5
        )
        gradients[anchor] = 0
        partner = np.abs(gradients).argmax()
        return partner, gradients[partner]

    def _start_factor(self, term: int, direction: np.ndarray) -> None:
        if term not in self.factors:
            rows, values = self._column(term)
            factor = self.factors[term] = direction / np.linalg.norm(direction)
            self.logits[rows] += (values * self.sums[rows]) @ factor
            self.sums[rows] += values * factor

    def _step(
        self,
        term: int,
        multipliers: np.ndarray,
        old: np.ndarray,
        level: float,
        prior: float = 0,
    ) -> np.ndarray:
        """Take a proximal Newton step, using the term's values times `multipliers` as inputs."""
        rows, values = self._column(term)
        inputs = values * multipliers
        residuals, hessians = self._derivatives(rows)
        curvature = hessians @ (inputs**2).sum(axis=1) + _L2_PENALTY
        target = old - (residuals @ inputs + _L2_PENALTY * (old - prior)) / curvature
        shrinkage = level * self.noise[term] / (1 + np.linalg.norm(old)) / curvature
        delta = target * (1 - shrinkage / max(np.linalg.norm(target), shrinkage)) - old
        delta /= max(np.linalg.norm(delta) / _MAX_STEP, 1)
        self.logits[rows] += inputs @ delta
        return old + delta

    def _derivatives(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        probabilities = _sigmoid(self.logits[rows])
        return probabilities - self.labels[rows], probabilities * (1 - probabilities)

    def _column(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        term_slice = slice(self.starts[term], self.starts[term + 1])
        return self.cells.row[term_slice], self.cells.value[term_slice, None]

    def _chance_slopes(self, variances: np.ndarray) -> np.ndarray:
        return np.sqrt(self._by_term(variances, power=2))

    def _by_term(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        products = row_weights.astype(np.float32)[self.cells.row]
        for _ in range(power):
            products *= self.cells.value
        return np.add.reduceat(products, self.starts[:-1])


def _squared_gradient_bounds(residuals: np.ndarray) -> np.ndarray:
    """Bound each row's contribution to the squared normalized gradient (Cauchy-Schwarz).

    Returns separate upper bounds for positive and negative gradients.
    """
    return np.maximum([residuals, -residuals], 0) ** 2 / (
        np.abs(residuals) + _MIN_ERROR
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
