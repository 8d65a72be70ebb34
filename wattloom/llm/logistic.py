"""Elastic-net logistic regression on an in-memory sparse matrix with any number of columns.

The L1 penalty leaves most weights at zero, so the loss is minimised over an active set of columns using orthant-wise
L-BFGS (OWL-QN; Andrew and Gao, 2007). The set grows until no inactive column could lower the loss. The result is the
minimum over all columns: none is excluded in advance.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from wattloom.llm.batches import iter_slices

_INITIAL_ACTIVE_COLUMNS = 128
_LBFGS_HISTORY_SIZE = 10

# Convergence criterion: stop when this many consecutive steps together lower the loss by less than this fraction.
_STALLED_STEPS, _STALLED_SHARE = 10, 1e-4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds of any magnitude to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class SparseRows(NamedTuple):
    """A CSR matrix with ``width`` columns. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``values`` and ``columns``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def _parts(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield (row slice, row lengths, entry slice) in chunks to keep temporary arrays small."""
        row_lengths = np.diff(self.bounds)
        for rows in iter_slices(row_lengths, most_rows=len(row_lengths)):
            yield rows, row_lengths[rows], slice(
                self.bounds[rows.start], self.bounds[rows.stop]
            )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        products = np.zeros(len(self.bounds) - 1)
        for rows, row_lengths, entries in self._parts():
            terms = np.append(
                weights.take(self.columns[entries]) * self.values[entries], 0
            )
            products[rows] = np.add.reduceat(
                terms, self.bounds[rows] - entries.start
            ) * (row_lengths > 0)
        return products

    def column_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Return each column's sum of ``values ** power``, weighted by ``row_weights``."""
        sums = np.zeros(self.width)
        for rows, row_lengths, entries in self._parts():
            np.add.at(
                sums,
                self.columns[entries],
                np.repeat(row_weights[rows], row_lengths)
                * self.values[entries] ** power,
            )
        return sums

    def only(self, column_mask: np.ndarray) -> "SparseRows":
        """Return the submatrix of the columns selected by ``column_mask``."""
        entries = np.flatnonzero(column_mask[self.columns])
        selected_columns = np.flatnonzero(column_mask)
        columns = np.searchsorted(selected_columns, self.columns[entries])
        return SparseRows(
            np.searchsorted(entries, self.bounds),
            columns,
            self.values[entries],
            len(selected_columns),
        )


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple], preconditioner: np.ndarray
) -> np.ndarray:
    """Compute the search direction with the L-BFGS two-loop recursion.

    ``history`` holds ``(s, y)`` pairs: the change in weights and the change in gradient at each recent step.
    """
    direction, alphas = -gradient, []
    for s, y in reversed(history):
        alphas.append(s @ direction / (s @ y))
        direction = direction - alphas[-1] * y
    direction = direction * preconditioner
    if history:
        s, y = history[-1]
        direction *= s @ y / (y * preconditioner @ y)
    for (s, y), alpha in zip(history, reversed(alphas)):
        direction += (alpha - y @ direction / (s @ y)) * s
    return direction


def _minimise(
    smooth_loss: Callable,
    weights: np.ndarray,
    l1: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Minimise ``l1 @ abs(weights)`` plus ``smooth_loss``, a strictly convex function that returns its value and gradient."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    value, gradient = smooth_loss(weights)
    losses = [value + l1 @ np.abs(weights)]
    while (
        len(losses) <= _STALLED_STEPS
        or losses[-1 - _STALLED_STEPS] - losses[-1] > _STALLED_SHARE * losses[-1]
    ):
        pseudo_gradient = np.where(
            weights == 0,
            gradient - gradient.clip(-l1, l1),
            gradient + l1 * np.sign(weights),
        )
        orthant = np.sign(np.where(weights == 0, -pseudo_gradient, weights))
        direction = _quasi_newton_step(pseudo_gradient, history, preconditioner)
        for step_size in 0.5 ** np.arange(30):
            new_weights = np.where(
                (l1 == 0) | ((weights + step_size * direction) * orthant > 0),
                weights + step_size * direction,
                0,
            )
            value, new_gradient = smooth_loss(new_weights)
            if (loss := value + l1 @ np.abs(new_weights)) < losses[-1]:
                break
        else:
            break
        history.append((new_weights - weights, new_gradient - gradient))
        weights, gradient = new_weights, new_gradient
        losses.append(loss)
    return weights


def fit_logistic(
    sparse: SparseRows, dense: np.ndarray, labels: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit and return the weights of the sparse columns and of a few dense columns. Rows with a NaN label are ignored.

    The objective is the log loss, plus ``l2 / 2`` times the squared L2 norm of all weights, plus ``l1`` times the L1
    norm of the sparse weights.
    """
    is_labelled = 1.0 - np.isnan(labels)
    targets = np.nan_to_num(labels)
    sq_norms = sparse.column_sums(is_labelled, power=2) + 1
    dense_sq_norms = is_labelled @ dense**2 + 1
    weights = np.zeros(sparse.width)
    dense_weights = np.zeros(dense.shape[1])
    is_active = np.zeros(sparse.width, bool)

    def compute_margins_and_residuals(
        params: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        margins = (
            active_matrix.times(params[: active_matrix.width])
            + dense @ params[active_matrix.width :]
        )
        return margins, (sigmoid(margins) - targets) * is_labelled

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins, residuals = compute_margins_and_residuals(params)
        loss = (
            is_labelled @ (np.logaddexp(0, margins) - targets * margins)
            + l2 / 2 * params @ params
        )
        return (
            loss,
            np.append(active_matrix.column_sums(residuals), residuals @ dense)
            + l2 * params,
        )

    while True:
        active_matrix = sparse.only(is_active)
        l1_penalties = np.repeat([l1, 0], [active_matrix.width, dense.shape[1]])
        preconditioner = np.append(sq_norms[is_active], dense_sq_norms) ** -0.5
        params = _minimise(
            compute_loss_and_gradient,
            np.append(weights[is_active], dense_weights),
            l1_penalties,
            preconditioner,
        )
        weights[is_active], dense_weights = np.split(params, [active_matrix.width])

        kkt_violations = (
            np.abs(sparse.column_sums(compute_margins_and_residuals(params)[1])) - l1
        )
        if not len(
            violating_columns := np.flatnonzero((kkt_violations > 0) & ~is_active)
        ):
            return weights, dense_weights
        ranked_columns = violating_columns[
            np.argsort(
                -(kkt_violations[violating_columns] ** 2) / sq_norms[violating_columns],
                kind="stable",
            )
        ]
        is_active[
            ranked_columns[: max(_INITIAL_ACTIVE_COLUMNS, active_matrix.width)]
        ] = True
