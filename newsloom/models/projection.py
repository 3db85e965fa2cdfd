"""Vector standardisation and principal component analysis (PCA)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from newsloom.functions.batches import sliced_udf
from newsloom.functions.vectors import from_matrix, to_matrix
from newsloom.models.blocks import Blocks, summarize_rows

# The full covariance matrix takes 128 MB at this dimension; larger vectors need fit_approximate_components.
MAX_EXACT_WIDTH = 4096


class Moments(NamedTuple):
    """Mergeable summary statistics for a set of vectors.

    ``scatter`` is the sum of products of deviations from the mean, either per dimension or per pair of dimensions.
    Merging centred sums (Chan, Golub and LeVeque, 1979) is numerically stable when the mean far exceeds the spread.
    """

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray
    least: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, pairwise: bool = False) -> "Moments":
        """Compute the statistics of a matrix with at least one row."""
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        scatter = (
            centred.T @ centred if pairwise else np.einsum("ij,ij->j", centred, centred)
        )
        return cls(len(matrix), mean, scatter, matrix.min(axis=0), matrix.max(axis=0))

    def merge(self, other: "Moments") -> "Moments":
        """Return the combined statistics of both sets."""
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        delta_product = (
            np.outer(delta, delta) if self.scatter.ndim == 2 else delta * delta
        )
        return Moments(
            n_rows,
            self.mean + delta * (other.n_rows / n_rows),
            self.scatter
            + other.scatter
            + delta_product * (self.n_rows * other.n_rows / n_rows),
            np.minimum(self.least, other.least),
            np.maximum(self.most, other.most),
        )

    @property
    def variance(self) -> np.ndarray:
        """The population variance per dimension; exactly 0 for constant dimensions."""
        sum_of_squares = (
            np.diagonal(self.scatter) if self.scatter.ndim == 2 else self.scatter
        )
        return np.where(self.least == self.most, 0.0, sum_of_squares / self.n_rows)

    def scaler(self) -> "Projection":
        """Return a scaler that standardises to zero mean and unit variance. Constant dimensions are only centred."""
        has_variance = self.variance > 0
        return Projection(
            np.where(has_variance, self.mean, self.least),
            np.where(has_variance, np.sqrt(self.variance), 1.0),
        )


@dataclass(frozen=True, eq=False)
class Projection:
    """Standardises vectors as ``(x - means) / scales``, then projects them onto ``components`` if set."""

    means: np.ndarray
    scales: np.ndarray
    components: np.ndarray | None = None

    @property
    def width(self) -> int:
        """The input dimension."""
        return len(self.means)

    @property
    def output_width(self) -> int:
        """The output dimension."""
        return self.width if self.components is None else len(self.components)

    def points(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Project an Arrow column of vectors and return the result as a matrix."""
        scaled = (to_matrix(vectors, self.width) - self.means) / self.scales
        # Unlike a BLAS product, einsum gives identical results for identical rows at any position in the batch.
        return (
            scaled
            if self.components is None
            else np.einsum("ij,kj->ik", scaled, self.components)
        )

    def apply(self, vector_col: Column | str) -> Column:
        """Apply the projection to a non-null vector column."""

        def project(vectors: pa.Array) -> pa.Array:
            return from_matrix(self.points(vectors))

        return sliced_udf(project, "array<double>")(vector_col)


class PrincipalComponents(NamedTuple):
    """Principal axes of the standardised vectors, one per row, with their explained variance ratios."""

    scaler: Projection
    directions: np.ndarray
    explained_ratios: np.ndarray

    def projection(self, n_components: int) -> Projection:
        """Return a projection that standardises vectors and maps them onto the top ``n_components`` components."""
        return replace(self.scaler, components=self.directions[:n_components])


def compute_moments(
    vectors_df: DataFrame, width: int, pairwise: bool = False
) -> Moments | None:
    """Compute the moments of the ``embedding`` column in a single pass. Return None if the input is empty."""
    return summarize_rows(
        vectors_df.select("embedding"),
        lambda batch: Moments.of(to_matrix(batch["embedding"], width), pairwise),
        Moments.merge,
        summary_bytes=8 * width * (width + 3 if pairwise else 4),
    )


def fit_scaler(vectors_df: DataFrame, width: int) -> Projection | None:
    """Fit a standard scaler on the ``embedding`` column. Return None if the input is empty."""
    moments = compute_moments(vectors_df, width)
    return None if moments is None else moments.scaler()


def _normalize_signs(directions: np.ndarray) -> np.ndarray:
    """Flip each direction so that its largest-magnitude entry is positive, using the first entry on ties."""
    max_indices = np.abs(directions).round(12).argmax(axis=1)
    return np.ascontiguousarray(
        directions
        * np.sign(directions[np.arange(len(directions)), max_indices])[:, None]
    )


def fit_components(vectors_df: DataFrame, width: int) -> PrincipalComponents | None:
    """Fit the scaler and all principal components in a single pass. Return None for fewer than two rows.

    If the vectors have zero variance, every explained variance ratio is 0.
    """
    if width > MAX_EXACT_WIDTH:
        raise ValueError(
            f"Vectors of {width} numbers are too wide for an exact fit; use approximate_components."
        )
    moments = compute_moments(vectors_df, width, pairwise=True)
    if moments is None or moments.n_rows < 2:
        return None
    scaler = moments.scaler()
    has_variance = moments.variance > 0
    inverse_scales = has_variance / scaler.scales
    eigenvalues, eigenvectors = np.linalg.eigh(
        moments.scatter / moments.n_rows * np.outer(inverse_scales, inverse_scales)
    )
    ratios = np.maximum(eigenvalues[::-1], 0.0) / max(has_variance.sum(), 1)
    return PrincipalComponents(scaler, _normalize_signs(eigenvectors.T[::-1]), ratios)


def fit_projection(
    vectors_df: DataFrame, width: int, n_components: int | None = None
) -> Projection | None:
    """Fit a scaler, followed by PCA if ``n_components`` is set. Return None if there are too few rows."""
    if n_components is None:
        return fit_scaler(vectors_df, width)
    components = fit_components(vectors_df, width)
    return None if components is None else components.projection(n_components)


def explained_ratios(
    vectors_df: DataFrame, projections: Sequence[Projection]
) -> list[np.ndarray] | None:
    """Return each projection's explained variance ratios on the scaled vectors, or None if they have no variance.

    All projections are evaluated in a single pass, without refitting.
    """
    end_offsets = np.cumsum(
        [projections[0].width, *(projection.output_width for projection in projections)]
    )

    def compute_batch_moments(batch: pa.RecordBatch) -> Moments:
        points = [projection.points(batch["embedding"]) for projection in projections]
        return Moments.of(
            np.hstack([to_matrix(batch["embedding"], projections[0].width), *points])
        )

    moments = summarize_rows(
        vectors_df.select("embedding"),
        compute_batch_moments,
        Moments.merge,
        summary_bytes=32 * int(end_offsets[-1]),
    )
    if moments is None or not moments.variance.any():
        return None
    input_var, *projected_vars = np.split(moments.variance, end_offsets[:-1])
    return [
        var / (input_var / projection.scales**2).sum()
        for var, projection in zip(projected_vars, projections)
    ]


def _multiply_by_covariance(
    blocks: Blocks, directions: np.ndarray, n_rows: int
) -> np.ndarray:
    return (
        blocks.summarize(
            lambda points: points.T @ (points @ directions), np.add, directions.nbytes
        )
        / n_rows
    )


def fit_approximate_components(
    vectors_df: DataFrame,
    width: int,
    n_components: int = 2,
    seed: int = 42,
    tolerance: float = 0.002,
) -> PrincipalComponents | None:
    """Fit the top components without building the covariance matrix. Return None if the vectors have no variance.

    Uses randomised block Krylov iteration (Musco and Musco, 2015). Each pass multiplies the covariance by a
    thin block of directions, so compute and network I/O scale linearly rather than quadratically with ``width``.
    Iteration stops once every component's residual, relative to its variance, is within ``tolerance``.
    ``vectors_df`` is read twice and should be checkpointed.
    """
    moments = compute_moments(vectors_df, width)
    if moments is None or not moments.variance.any():
        return None
    scaler = moments.scaler()
    block = np.random.default_rng(seed).standard_normal((width, n_components + 22))
    basis = np.empty((width, 0))
    cov_basis = np.empty((width, 0))
    with Blocks(
        vectors_df.select("embedding"), lambda batch: scaler.points(batch["embedding"])
    ) as blocks:
        while basis.shape[1] < width:
            new_basis = np.linalg.qr(np.hstack([basis, block])).Q[:, basis.shape[1] :]
            block = _multiply_by_covariance(blocks, new_basis, moments.n_rows)
            basis, cov_basis = np.hstack([basis, new_basis]), np.hstack(
                [cov_basis, block]
            )
            eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ cov_basis)
            eigenvalues, eigenvectors = (
                np.maximum(eigenvalues[::-1][:n_components], 0.0),
                eigenvectors[:, ::-1][:, :n_components],
            )
            residuals = np.linalg.norm(
                cov_basis @ eigenvectors - basis @ eigenvectors * eigenvalues, axis=0
            )
            if np.all(residuals <= tolerance * eigenvalues + 1e-12 * eigenvalues[0]):
                break
    return PrincipalComponents(
        scaler,
        _normalize_signs((basis @ eigenvectors).T),
        eigenvalues / np.count_nonzero(moments.variance),
    )
