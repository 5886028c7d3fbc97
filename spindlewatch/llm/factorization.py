"""A second-order factorization machine for sparse rows (Rendle, "Factorization Machines", 2010).

The log-odds of a row ``x`` are ``bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j``. The pairwise term captures
interactions between features that have no effect alone, and takes time linear in the number of non-zero entries.
"""

from typing import NamedTuple

import numpy as np

from spindlewatch.llm.arrays import concat_ranges


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows in coordinate (COO) format, with entries sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entry_values, self.height)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        starts = np.searchsorted(self.rows, row_indices.astype(self.rows.dtype))
        lengths = (
            np.searchsorted(self.rows, row_indices.astype(self.rows.dtype), "right")
            - starts
        )
        entry_indices = concat_ranges(starts, lengths)
        rows = np.repeat(np.arange(len(row_indices)), lengths)
        return SparseRows(
            len(row_indices),
            rows,
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def restricted_to(self, features: np.ndarray) -> "SparseRows":
        """Select the columns in ``features`` and reindex them by their position in that array."""
        column_map = np.full(
            max(features.max(initial=0), self.columns.max(initial=0)) + 1, -1, np.int32
        )
        column_map[features] = np.arange(len(features))
        return self.renumbered(column_map)

    def renumbered(self, column_map: np.ndarray) -> "SparseRows":
        """Reindex the columns using ``column_map``, dropping those that map to a negative index."""
        columns = column_map[self.columns]
        is_mapped = columns >= 0
        return SparseRows(
            self.height,
            self.rows[is_mapped],
            columns[is_mapped],
            self.values[is_mapped],
        )


class FactorizationMachine(NamedTuple):
    """A fitted model. ``weights[i]`` and ``factors[:, i]`` apply to column ``features[i]``; others are ignored."""

    features: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _forward(
            rows.restricted_to(self.features), self.bias, self.weights, self.factors
        )[0]


class TrainingSettings(NamedTuple):
    """Hyperparameters for Adagrad training. Weights have an L1 penalty and factors an L2 penalty."""

    rank: int = 4
    steps: int = 600
    batch_rows: int = 32
    min_rows_per_feature: int = 2
    weight_rate: float = 2.0
    factor_rate: float = 1.0
    bias_rate: float = 0.5
    weight_penalty: float = 1e-4
    factor_penalty: float = 1e-3
    seed: int = 0


def fit_factorization_machine(
    rows: SparseRows,
    bag_starts: np.ndarray,
    labels: np.ndarray,
    settings: TrainingSettings,
) -> FactorizationMachine:
    """Fit a model by minimising the class-balanced logistic loss for 0/1 ``labels``.

    Each label applies to a bag of rows, from its offset in ``bag_starts`` up to the next, and a bag's score is the
    maximum over its rows. If either class is missing, the model predicts the smoothed positive rate for every row,
    which is below 0.5 for empty input.
    """
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        odds = (len(class_indices[1]) + 0.5) / (len(class_indices[0]) + 1)
        return FactorizationMachine(
            np.zeros(0, int), np.log(odds), np.zeros(0), np.zeros((settings.rank, 0))
        )

    rng = np.random.default_rng(settings.seed)
    bag_sizes = np.diff(bag_starts, append=rows.height)
    bag_counts = _bag_frequencies(rows, bag_starts, labels)
    features = np.flatnonzero(bag_counts.sum(axis=0) >= settings.min_rows_per_feature)
    lr_scales = _learning_rate_scales(*bag_counts[:, features])
    column_map = np.full(bag_counts.shape[1], -1, np.int32)
    column_map[features] = np.arange(len(features))
    bias = 0.0
    weights = np.zeros(len(features))
    factors = rng.normal(0, 0.05, (settings.rank, len(features)))
    bias_grad_sq = 1e-2
    weight_grad_sq = np.full(len(features), 1e-4)
    factor_grad_sq = np.full(len(features), 1e-4)

    for _ in range(settings.steps):
        bag_ids = np.concatenate(
            [rng.choice(indices, settings.batch_rows // 2) for indices in class_indices]
        )
        bags = rows.take(
            concat_ranges(bag_starts[bag_ids], bag_sizes[bag_ids])
        ).renumbered(column_map)
        scores, _ = _forward(bags, bias, weights, factors)
        score_order = np.lexsort(
            (scores, np.repeat(np.arange(len(bag_ids)), bag_sizes[bag_ids]))
        )
        batch = bags.take(score_order[np.cumsum(bag_sizes[bag_ids]) - 1])
        active, local_cols = np.unique(batch.columns, return_inverse=True)
        probabilities, cross_sums = _forward(
            batch._replace(columns=local_cols),
            bias,
            weights[active],
            factors[:, active],
        )
        errors = (probabilities - labels[bag_ids]) / len(bag_ids)
        entry_grads = errors[batch.rows] * batch.values

        bias_grad_sq += errors.sum() ** 2
        bias -= settings.bias_rate * errors.sum() / np.sqrt(bias_grad_sq)

        grads = np.bincount(local_cols, entry_grads, len(active))
        weight_grad_sq[active] += grads**2
        rates = settings.weight_rate / np.sqrt(weight_grad_sq[active])
        new_weights = weights[active] - rates * lr_scales[active] * grads
        weights[active] = np.sign(new_weights) * np.maximum(
            np.abs(new_weights) - rates * settings.weight_penalty, 0
        )

        grads = np.array(
            [
                np.bincount(local_cols, entry_grads * cross_sum, len(active))
                for cross_sum in cross_sums
            ]
        )
        factor_grad_sq[active] += (grads**2).sum(axis=0)
        rates = settings.factor_rate / np.sqrt(factor_grad_sq[active])
        factors[:, active] = (factors[:, active] - rates * grads) / (
            1 + rates * settings.factor_penalty
        )
    return FactorizationMachine(
        features, bias, weights.astype(np.float32), factors.astype(np.float32)
    )


def _forward(
    rows: SparseRows, bias: float, weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's probability and, per factor and entry, the sum of factor terms over the row's other entries."""
    factor_terms = factors.take(rows.columns, axis=1) * rows.values
    cross_sums = np.array(
        [rows.row_sums(terms)[rows.rows] - terms for terms in factor_terms]
    )
    log_odds = bias + rows.row_sums(
        weights[rows.columns] * rows.values
        + (factor_terms * cross_sums).sum(axis=0) / 2
    )
    return np.exp(-np.logaddexp(0, -log_odds)), cross_sums


def _bag_frequencies(
    rows: SparseRows, bag_starts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Count the bags that contain each feature, per label."""
    bag_counts = np.zeros((2, rows.columns.max(initial=0) + 1), np.int32)
    for label, columns in zip(
        labels,
        np.split(
            rows.columns, np.searchsorted(rows.rows, bag_starts[1:].astype(np.int32))
        ),
    ):
        bag_counts[label, columns] += 1
    return bag_counts


def _learning_rate_scales(
    negative_counts: np.ndarray, positive_counts: np.ndarray
) -> np.ndarray:
    """Return per-weight learning rate multipliers, which are larger for features over-represented under label 1.

    This lets a few rare, discriminative features outweigh thousands of common ones (Wang and Manning, "Baselines and
    Bigrams", 2012). Counts are smoothed with two bags of average composition.
    """
    positive_share = (positive_counts.sum() + 1) / (
        negative_counts.sum() + positive_counts.sum() + 2
    )
    log_ratio = np.log(
        (positive_counts / positive_share + 2)
        / (negative_counts / (1 - positive_share) + 2)
    )
    return np.maximum(log_ratio, 0) ** 2 + 0.05
