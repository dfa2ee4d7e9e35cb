"""Per-label sufficient statistics, and solvers for the linear systems built from them.

Multilateral indices compare *labels* (months, years or areas) through *units* (items or brands). A
*cell* holds the values of one (unit, label) pair. A fit needs only per-label totals and cross
products: matrices that sum, over units, one term at label a times another at label b.

Dense matrices are more compact for many units and few labels. With few cells and many labels, it is
cheaper to keep the sparse cells and compute products on demand. :class:`Moments` uses the smaller
representation, so its memory is bounded by both the cell count and the squared label count.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Up to this many labels, a dense matrix is always cheap enough to use.
FEW_LABELS = 256
_GRID_ENTRIES = 1 << 20
_TOLERANCE = 1e-14
_RESTARTS = 4


@dataclass(frozen=True)
class Design:
    """The terms and cross products that a fit requires.

    ``terms`` takes a function that sums a value within each unit, and the cell values by name.
    It returns the terms of each cell by name. ``products`` are the pairs of terms to multiply.
    """

    terms: Callable[..., Mapping[str, np.ndarray]]
    products: Sequence[tuple[str, str]]


class _FlatCells:
    """Per-unit lists of cells, flattened into arrays. A cell's first field is its label."""

    def __init__(self, units: pa.Array, design: Design):
        cells = units.flatten()
        self.label, *values = map(np.asarray, cells.flatten())
        self.offsets = np.asarray(units.offsets) - units.offsets[0].as_py()
        self.unit = np.repeat(np.arange(len(units)), np.diff(self.offsets))
        self.terms = design.terms(
            self.unit_total, **dict(zip(cells.type.names[1:], values))
        )

    def unit_total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.unit, values)[self.unit]


class Moments:
    """Accumulator for one group's totals and cross products. Add all units before querying it."""

    def __init__(self, design: Design):
        self._design = design
        self.loose: list[pa.Array] = []
        self.folded_labels: np.ndarray | None = None
        self._totals: dict[str, np.ndarray] = {}
        self._matrices: dict[tuple[str, str], np.ndarray] = {}
        self._n_cells = 0
        self.labels: np.ndarray | None = None

    def add_units(self, units: pa.Array) -> None:
        """Buffer lists of cells, aggregating them into dense matrices once that saves memory."""
        labels = np.asarray(units.flatten().field(0))
        self.labels, self._n_cells = _union_labels(
            self.labels, labels
        ), self._n_cells + len(labels)
        self.loose.append(units)
        if len(self.labels) ** 2 <= max(self._n_cells, FEW_LABELS**2):
            chunk_size = max(1, _GRID_ENTRIES // len(self.labels))
            for batch in self.loose:
                for start in range(0, len(batch), chunk_size):
                    self._fold(
                        _FlatCells(batch[start : start + chunk_size], self._design)
                    )
            self.loose = []

    def _fold(self, cells: _FlatCells) -> None:
        labels, label_idx = np.unique(cells.label, return_inverse=True)
        dense = {
            name: np.zeros((len(cells.offsets) - 1, len(labels)))
            for name in cells.terms
        }
        for name, matrix in dense.items():
            matrix[cells.unit, label_idx] = cells.terms[name]
        totals = {name: matrix.sum(axis=0) for name, matrix in dense.items()}
        matrices = [
            dense[left].T @ dense[right] for left, right in self._design.products
        ]
        self.add_folded(labels, totals, np.array(matrices))

    def add_folded(
        self,
        labels: np.ndarray,
        totals: Mapping[str, Sequence[float]],
        matrices: np.ndarray,
    ) -> None:
        """Merge the partial aggregates that :meth:`folded` returned for the group's other units."""
        matrices = dict(
            zip(self._design.products, matrices.reshape(-1, len(labels), len(labels)))
        )
        union = _union_labels(self.folded_labels, labels)
        for acc, partials in ((self._totals, totals), (self._matrices, matrices)):
            for name, values in partials.items():
                existing = (
                    _align_to_labels(acc[name], self.folded_labels, union)
                    if name in acc
                    else 0
                )
                acc[name] = existing + _align_to_labels(
                    np.asarray(values), labels, union
                )
        self.folded_labels, self.labels = union, _union_labels(self.labels, labels)

    def folded(self) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
        """Return the labels, totals and flattened matrices, excluding units still in ``loose``."""
        return self.folded_labels, self._totals, np.ravel(list(self._matrices.values()))

    @cached_property
    def _folded_places(self) -> np.ndarray:
        return self.labels.searchsorted(self.folded_labels)

    @cached_property
    def _loose_cells(self) -> list[tuple[_FlatCells, np.ndarray]]:
        cells = (
            [_FlatCells(pa.concat_arrays(self.loose), self._design)]
            if self.loose
            else []
        )
        return [(batch, self.labels.searchsorted(batch.label)) for batch in cells]

    def _matrix(self, left: str, right: str) -> np.ndarray:
        matrices = self._matrices
        return (
            matrices[left, right]
            if (left, right) in matrices
            else matrices[right, left].T
        )

    def total(self, term: str, times: str | None = None) -> np.ndarray:
        """Return the per-label sum of ``term``, or the diagonal of its product with ``times``."""
        sums = np.zeros(len(self.labels))
        if self._matrices:
            dense_sums = (
                self._matrix(term, times).diagonal() if times else self._totals[term]
            )
            sums[self._folded_places] = dense_sums
        for cells, label_idx in self._loose_cells:
            sums += np.bincount(
                label_idx, cells.terms[term] * cells.terms.get(times, 1), len(sums)
            )
        return sums

    def between(
        self, left: str, right: str, columns: np.ndarray | None = None
    ) -> np.ndarray:
        """Multiply the off-diagonal cross product of two terms by ``columns``.

        Returns its row sums if ``columns`` is omitted.
        """
        if columns is None:
            return self.between(left, right, np.ones((len(self.labels), 1)))[:, 0]
        result = np.zeros(columns.shape)
        if self._matrices:
            matrix = self._matrix(left, right)
            label_idx = self._folded_places
            result[label_idx] = (matrix - np.diag(matrix.diagonal())) @ columns[
                label_idx
            ]
        for cells, label_idx in self._loose_cells:
            for column, sums in zip(columns.T, result.T):
                weighted = cells.terms[right] * column[label_idx]
                off_diagonal = cells.terms[left] * (
                    cells.unit_total(weighted) - weighted
                )
                sums += np.bincount(label_idx, off_diagonal, len(sums))
        return result

    def linked_sets(self) -> np.ndarray:
        """Return each label's connected component, identified by its lowest label index.

        Labels are connected when they share a unit.
        """
        edges = [np.empty((2, 0), int)]
        if self._matrices:
            edges.append(
                self._folded_places[
                    np.argwhere(self._matrix(*self._design.products[0])).T
                ]
            )
        edges += [
            (label_idx, label_idx[cells.offsets[cells.unit]])
            for cells, label_idx in self._loose_cells
        ]
        return label_components(len(self.labels), *np.hstack(edges))


def _union_labels(labels: np.ndarray | None, new_labels: np.ndarray) -> np.ndarray:
    return np.unique(new_labels) if labels is None else np.union1d(labels, new_labels)


def _align_to_labels(
    values: np.ndarray, labels: np.ndarray, union: np.ndarray
) -> np.ndarray:
    if len(labels) == len(union):
        return values
    aligned = np.zeros((len(union),) * values.ndim)
    aligned[np.ix_(*[union.searchsorted(labels)] * values.ndim)] = values
    return aligned


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node to the lowest node in its component, given edges ``left`` to ``right``."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def solve_linear_system(
    moments: Moments,
    product: tuple[str, str],
    diagonal: np.ndarray,
    rhs: np.ndarray,
    free: np.ndarray,
    scale: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Solve ``diagonal * x - between(product) @ x = rhs`` for ``x`` at the ``free`` labels.

    ``x`` is zero elsewhere. ``scale`` is the expected magnitude of each unknown. Small systems are
    solved directly, and larger ones by the matrix-free biconjugate gradient method.
    """
    scale = np.broadcast_to(scale, free.shape)[free, None]

    def apply_operator(
        columns: np.ndarray, terms: Sequence[str] = product
    ) -> np.ndarray:
        padded = np.zeros((len(free), columns.shape[1]))
        padded[free] = columns
        return diagonal[free, None] * columns - moments.between(*terms, padded)[free]

    if free.sum() <= FEW_LABELS:
        scaled = np.linalg.solve(apply_operator(np.diagflat(scale)), rhs[free, None])
    else:
        scaled = _biconjugate_gradients(
            lambda column: apply_operator(scale * column),
            lambda column: scale * apply_operator(column, product[::-1]),
            diagonal[free, None] * scale,
            rhs[free, None],
        )
    solution = np.zeros(len(free))
    solution[free] = (scale * scaled)[:, 0]
    return solution


def _biconjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rmatvec: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    target: np.ndarray,
) -> np.ndarray:
    """Solve for unknowns of magnitude about 1. Restarts clear accumulated rounding error."""
    solution = np.zeros_like(target)

    def relative_error(residual: np.ndarray) -> float:
        return np.abs(residual / diagonal).max() / np.abs(solution).max(initial=1)

    for _ in range(_RESTARTS):
        residual = shadow_residual = target - matvec(solution)
        direction = shadow_direction = np.zeros_like(target)
        prev_rho = 1.0
        for _ in range(10 * len(target)):
            if relative_error(residual) <= _TOLERANCE:
                break
            rho = np.vdot(shadow_residual, residual / diagonal)
            direction = residual / diagonal + rho / prev_rho * direction
            shadow_direction = (
                shadow_residual / diagonal + rho / prev_rho * shadow_direction
            )
            product, prev_rho = matvec(direction), rho
            step = rho / np.vdot(shadow_direction, product)
            solution += step * direction
            residual = residual - step * product
            shadow_residual = shadow_residual - step * rmatvec(shadow_direction)
    if not relative_error(target - matvec(solution)) <= np.sqrt(_TOLERANCE) / 1000:
        raise np.linalg.LinAlgError(
            f"a system of {len(target)} labels did not converge"
        )
    return solution


def fit_label_effects(moments: Moments, free: np.ndarray) -> np.ndarray:
    """Estimate label effects by weighted regression of log prices on unit and label.

    Effects are zero where not ``free``. Requires the terms ``share``, ``logs`` (share times log
    price) and ``within`` (share within the unit).
    """
    rhs = moments.between("logs", "within") - moments.between("within", "logs")
    diagonal = moments.between("within", "share")
    return solve_linear_system(moments, ("share", "within"), diagonal, rhs, free)
