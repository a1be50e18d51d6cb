"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

Spark aggregates the mean and covariance over all rows. Only the covariance matrix, whose size is independent
of the row count, is decomposed on the driver, and the resulting projection is broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, desc, sort_array, struct

from chaintally.llm import arrays, spectral

# Limits the collected covariance matrix and the broadcast projection to 128 MB each.
MAX_DIMENSION = 4096


@dataclass(frozen=True)
class Moments:
    """The `count`, per-dimension `sums` and population `covariance` of a set of vectors.

    The mean is `centre + drift`, where `drift` corrects the rounding error in `centre`. This matters
    when the vectors are tightly clustered far from the origin.
    """

    count: int
    sums: np.ndarray
    centre: np.ndarray
    drift: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening model: descending `eigenvalues`, with their unit eigenvectors as columns of `components`."""

    moments: Moments
    eigenvalues: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.eigenvalues / np.trace(self.moments.covariance)


def _flatten_vectors(vectors: pa.Array) -> np.ndarray:
    """Flatten the vectors into a single float64 array, converting null entries to NaN."""
    return (
        vectors.flatten().cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    )


def _finite_lengths(vectors: pa.Array) -> np.ndarray:
    """Return each vector's length, or 0 if it is null or contains a null or non-finite entry."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy().copy()
    non_finite_indices = np.flatnonzero(~np.isfinite(_flatten_vectors(vectors)))
    lengths[
        np.searchsorted(arrays.offsets(lengths), non_finite_indices, side="right") - 1
    ] = 0
    return lengths


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return _flatten_vectors(vectors).reshape(len(vectors), dimension)


def _count_and_sums(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Count and sum the finite vectors of the most common length, preferring the greatest length on ties."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            lengths = _finite_lengths(batch["vector"])
            for length in np.unique(lengths[lengths > 0]).tolist():
                matrix = _to_matrix(batch["vector"].filter(lengths == length), length)
                totals[length] += np.append(
                    len(matrix), matrix.sum(axis=0) if length <= MAX_DIMENSION else []
                )
        for length, values in totals.items():
            yield pa.record_batch(
                {
                    "length": [length] * len(values),
                    "pos": np.arange(len(values)),
                    "total": values,
                }
            )

    totals_by_length = (
        vectors.mapInArrow(sum_partition, "length long, pos long, total double")
        .groupBy("length", "pos")
        .agg(F.sum("total").alias("total"))
        .groupBy("length")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("totals"))
        .orderBy(col("totals")[0].desc(), desc("length"))
    )
    dimension, (count, *sums) = totals_by_length.first() or (0, [0])
    if dimension > MAX_DIMENSION:
        raise ValueError(
            f"vectors of {dimension} dimensions are too long; the most is {MAX_DIMENSION}"
        )
    return int(count), np.array(sums)


def _sum_arrays_by_line(partial_sums: DataFrame) -> np.ndarray:
    """Sum the `values` arrays element-wise per `line` and concatenate the results in `line` order.

    Repartitioning by `line` distributes the work across reducers while shuffling whole arrays.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for row_index, values in zip(
                batch["line"].to_pylist(), batch["values"], strict=True
            ):
                totals[row_index] += values.values.to_numpy()
        if totals:
            yield pa.record_batch(
                {"line": list(totals), "values": list(totals.values())}
            )

    summed = (
        partial_sums.repartition("line")
        .mapInArrow(sum_partition, partial_sums.schema)
        .toArrow()
        .sort_by("line")
    )
    return _flatten_vectors(summed["values"].combine_chunks())


def _sum_centred_products(
    vectors: DataFrame, centre: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of the centred vectors' outer products, and the sum of the centred vectors themselves.

    Each task emits one row per dimension: that row of the upper triangle, followed by the dimension's sum.
    """
    dimension = len(centre)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((dimension, dimension + 1))
        for batch in batches:
            valid_vectors = batch["vector"].filter(
                _finite_lengths(batch["vector"]) == dimension
            )
            centred = _to_matrix(valid_vectors, dimension) - centre
            totals[:, :-1] += centred.T @ centred
            totals[:, -1] += centred.sum(axis=0)
        yield pa.record_batch(
            {
                "line": np.arange(dimension),
                "values": [row[i:] for i, row in enumerate(totals)],
            }
        )

    upper = np.zeros((dimension, dimension + 1))
    partial_sums = vectors.mapInArrow(sum_products, "line long, values array<double>")
    upper[~np.tri(*upper.shape, -1, dtype=bool)] = _sum_arrays_by_line(partial_sums)
    return upper[:, :-1] + np.triu(upper[:, :-1], 1).T, upper[:, -1]


def compute_moments(rows: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors, using two passes to centre them before multiplying.

    A vector is valid if all its entries are finite and it has the most common length among such vectors.
    """
    vectors = rows.select(col(column).alias("vector"))
    count, sums = _count_and_sums(vectors)
    if not count:
        return Moments(0, np.zeros(0), np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    mean_products, mean_correction = (
        total / count for total in _sum_centred_products(vectors, sums / count)
    )
    if not np.isfinite(mean_products).all():
        raise OverflowError("the vectors' covariance exceeds the range of doubles")
    return Moments(
        count,
        sums,
        sums / count,
        mean_correction,
        mean_products - np.outer(mean_correction, mean_correction),
    )


def fit_whitening(
    rows: DataFrame, column: str = "embedding", max_components: int = MAX_DIMENSION
) -> WhiteningModel:
    """Fit a whitening model to all valid vectors (see `compute_moments`). Duplicate rows are all counted.

    Zero-variance directions cannot be scaled to unit variance and are dropped, so an empty table, a single
    vector or identical vectors yield no components. Repeated eigenvalues get an arbitrary orthonormal basis
    of their eigenspace.
    """
    moments = compute_moments(rows, column)
    eigenvalues, eigenvectors = spectral.leading_eigenpairs(
        moments.covariance, max_components
    )
    has_variance = eigenvalues > spectral.eigenvalue_tolerance(moments.covariance)
    return WhiteningModel(
        moments, eigenvalues[has_variance], eigenvectors[:, has_variance]
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add `whitened`, each vector's scaled projection onto the principal components, without a shuffle.

    The result is null if the vector is null, has a null or non-finite entry, or does not match the fitted
    dimension. Duplicate rows get identical results, and empty input gives empty output. Other columns pass
    through, but an existing `whitened` column is replaced.
    """
    centre = model.moments.centre
    mean_correction = model.moments.drift
    projection = rows.sparkSession.sparkContext.broadcast(
        model.components / np.sqrt(model.eigenvalues)
    )

    def project(vectors: pa.Array) -> pa.Array:
        lengths = _finite_lengths(vectors)
        is_valid = (lengths == len(centre)) & (lengths > 0)
        coordinates = (
            _to_matrix(vectors.filter(is_valid), len(centre)) - centre - mean_correction
        ) @ projection.value
        offsets = arrays.offsets(is_valid) * coordinates.shape[1]
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=pa.array(~is_valid)
        )

    return rows.withColumn("whitened", arrow_udf(project, "array<double>")(column))


def identity_error(whitened: DataFrame) -> float:
    """Return the maximum absolute difference between the `whitened` covariance and the identity, or 0 if empty."""
    covariance = compute_moments(whitened, "whitened").covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
