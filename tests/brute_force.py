"""Brute-force reference implementations of the numerical methods."""

import numpy as np

KNOTS = np.array([-200.0, -100, -50, 0, 50, 100, 200])


def natural_spline(values, points: np.ndarray) -> np.ndarray:
    """Evaluate the natural cubic spline through the grid values, using a truncated power basis."""

    def basis(x: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                x**0,
                x,
                x**2,
                x**3,
                *(np.maximum(x - knot, 0) ** 3 for knot in knots[1:-1]),
            ]
        )

    def basis_second_derivative(x: float) -> list[float]:
        return [0, 0, 2, 6 * x, *(6 * max(x - knot, 0) for knot in knots[1:-1])]

    knots = KNOTS / 100
    weights = np.linalg.solve(
        np.vstack(
            [
                basis(knots),
                basis_second_derivative(knots[0]),
                basis_second_derivative(knots[-1]),
            ]
        ),
        [*values, 0, 0],
    )
    return basis(points / 100) @ weights


def first_crossings(values, level: float) -> tuple[float | None, float | None]:
    """Find where the spline first reaches ``level`` on each side of 0, using a coarse-to-fine grid search."""

    def bracket_crossing(start: float, end: float) -> tuple[float, float] | None:
        points = np.linspace(start, end, 4001)
        reached = np.flatnonzero(
            natural_spline(values, points) <= level + abs(level) * 1e-12
        )
        return (
            (points[max(reached[0] - 1, 0)], points[reached[0]])
            if len(reached)
            else None
        )

    return tuple(
        bracket and bracket_crossing(*bracket)[1]
        for bracket in (bracket_crossing(0, 200), bracket_crossing(0, -200))
    )


def min_bounded_residual_norm(
    matrix: np.ndarray, residual: np.ndarray, limit: float
) -> float:
    """Return the minimum norm of ``residual + matrix @ x`` for ``|x| <= limit`` by searching each face of the box."""
    unconstrained = np.linalg.lstsq(matrix, -residual)[0]
    if (np.abs(unconstrained) <= limit).all():
        return np.linalg.norm(residual + matrix @ unconstrained)
    return min(
        min_bounded_residual_norm(
            np.delete(matrix, i, axis=1), residual + bound * matrix[:, i], limit
        )
        for i in range(matrix.shape[1])
        for bound in (-limit, limit)
    )


def within_cluster_sum_of_squares(vectors: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((vectors[labels == label] - vectors[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )
