"""Solve least squares from precomputed moments."""

from dataclasses import dataclass

import numpy as np

from tablemill.operators.regression.moments import Moments

# Relative tolerances below which a column's standard deviation, an eigenvalue or the SSE is floating-point noise.
CONSTANT_TOLERANCE = 1e-11
RANK_TOLERANCE = 1e-12
ERROR_TOLERANCE = 1e-14

# A label whose total sum of squares is at most this has no variance to explain.
MIN_TOTAL_SQUARES = 1e-8


@dataclass(frozen=True)
class Solution:
    """A least-squares fit to ``n`` rows. ``gram_inverse`` is the inverse of X'X, or its pseudo-inverse if singular.

    ``absorbed`` is the number of fixed-effect intercepts that were fitted but are not in ``coefficients``.
    """

    n: int
    coefficients: np.ndarray
    gram_inverse: np.ndarray
    sse: float
    sst: float
    absorbed: int = 0

    @property
    def df_error(self) -> int:
        """The residual degrees of freedom: rows minus terms, regardless of rank."""
        return self.n - len(self.coefficients) - self.absorbed

    @property
    def mse(self) -> float:
        """The residual variance."""
        if self.df_error <= 0:
            raise ValueError(
                f"{self.n} rows leave no degrees of freedom for {self.n - self.df_error} terms"
            )
        return self.sse / self.df_error

    @property
    def covariance(self) -> np.ndarray:
        """The covariance matrix of the coefficients."""
        return self.gram_inverse * self.mse

    @property
    def standard_errors(self) -> np.ndarray:
        """The standard error of each coefficient."""
        return np.sqrt(np.maximum(np.diag(self.covariance), 0))

    @property
    def r2(self) -> float | None:
        """The centered R-squared; negative if the model fits worse than the label's mean."""
        return 1 - self.sse / self.sst if self.sst > MIN_TOTAL_SQUARES else None


def solve(moments: Moments, intercept: bool) -> Solution:
    """Regress the last column on the others, returning the minimum-norm solution if rank-deficient.

    Raw X'X loses most of its precision when a column's mean is large, so the system is solved on centered,
    equally scaled columns and the result is transformed back to the original scale.
    """
    n, means = moments.n, moments.means
    has_variance = np.diag(moments.scatter) > n * (CONSTANT_TOLERANCE * means) ** 2
    scatter = moments.scatter * np.outer(has_variance, has_variance)
    gram = scatter if intercept else scatter + n * np.outer(means, means)

    inverse, null_space = _generalised_inverse(gram[:-1, :-1])
    coefficients = inverse @ gram[:-1, -1]
    sse = gram[-1, -1] - coefficients @ gram[:-1, -1]
    if intercept:
        to_raw = np.vstack([-means[:-1], np.eye(len(coefficients))])
        coefficients = to_raw @ coefficients
        null_space = to_raw @ null_space
        # Collinearity among features alone has no intercept component, and noise there would shift every slope.
        null_space[
            0,
            np.abs(null_space[0])
            < CONSTANT_TOLERANCE * np.abs(means[:-1]) @ np.abs(null_space[1:]),
        ] = 0
        inverse = to_raw @ inverse @ to_raw.T
        coefficients[0] += means[-1]
        inverse[0, 0] += 1 / n if n else 0
    if null_space.size:
        basis, _ = np.linalg.qr(null_space)
        projection = np.eye(len(basis)) - basis @ basis.T
        coefficients = projection @ coefficients
        inverse = projection @ inverse @ projection
        # Force the coefficient and standard error of all-zero columns to exactly zero, removing projection noise.
        is_nonzero = np.append([True] * intercept, (has_variance | (means != 0))[:-1])
        coefficients = coefficients * is_nonzero
        inverse = inverse * np.outer(is_nonzero, is_nonzero)
    sse = float(sse) if sse > ERROR_TOLERANCE * gram[-1, -1] else 0.0
    return Solution(
        n, coefficients, (inverse + inverse.T) / 2, sse, float(scatter[-1, -1])
    )


def _generalised_inverse(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a generalized inverse and null-space basis of a symmetric matrix, using a scale-invariant rank test."""
    norms = np.sqrt(np.diag(gram))
    norms[norms == 0] = 1
    eigvals, eigvecs = np.linalg.eigh(gram / np.outer(norms, norms))
    eigvecs /= norms[:, None]
    is_nonzero = eigvals > RANK_TOLERANCE * eigvals.max(initial=0)
    return (
        eigvecs[:, is_nonzero] / eigvals[is_nonzero] @ eigvecs[:, is_nonzero].T,
        eigvecs[:, ~is_nonzero],
    )
