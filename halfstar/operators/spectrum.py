"""Compute the leading singular values of the residual matrix using block Lanczos iteration.

The basis has one row per movie and stays distributed. Only its small Gram matrix is collected to the
driver, and the size of that matrix depends on the iteration count rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc

from halfstar.functions.blocks import RatingBlock
from halfstar.functions.columns import double_sql, aliased_exprs
from halfstar.functions.vectors import from_matrix, random_vector_sql, to_matrix
from halfstar.operators.effects import MOVIE, USER
from halfstar.operators.residual_matrix import ResidualMatrix
from halfstar.operators.user_blocks import UserBlocks
from halfstar.runtime.materialize import (
    MaterializedTable,
    carry_over,
    materialize,
    create_parameter_table,
)

OVERSAMPLING_VECTORS = 6
MAX_ITERATIONS = 40
# Eigenvalues (squared norms) below this fraction of the largest are treated as rounding noise.
NOISE_FLOOR = 1e-13
# A matrix whose mean squared residual is below this contains only rounding error and is treated as zero.
ZERO_CELL_ENERGY = 1e-26


def singular_values(
    matrix: ResidualMatrix, count: int = 10, tolerance: float = 0.01, seed: int = 1
) -> DataFrame:
    """Return ``component``, ``singular_value`` and ``energy_share`` for the ``count`` largest singular values.

    Iterates until the residual bound of every value is within the relative ``tolerance``; the actual
    error is usually much smaller. ``count`` is capped at the number of users and the number of movies.
    """
    movie_energy_df = matrix.cells.groupBy(MOVIE.key).agg(
        *aliased_exprs(energy="sum(residual * residual)", cells="count(1)")
    )
    energies = materialize(movie_energy_df, total="sum(energy)", size="sum(cells)")
    users = matrix.baseline.tables[USER]
    count = min(count, energies.rows, users.rows)
    total_energy = energies.facts["total"]
    if count and total_energy > ZERO_CELL_ENERGY * energies.facts["size"]:
        with UserBlocks(matrix.cells, count + OVERSAMPLING_VECTORS) as user_blocks:
            initial_basis = _initial_basis_block(
                energies, count + OVERSAMPLING_VECTORS, seed
            )
            eigenvalues = _leading_eigenvalues(
                user_blocks, initial_basis, count, tolerance
            )
        components = [
            (np.sqrt(eigenvalue), eigenvalue / total_energy)
            for eigenvalue in eigenvalues
        ]
    else:
        components = [(0.0, None)] * count
    return create_parameter_table(
        matrix.cells.sparkSession,
        [(index, *values) for index, values in enumerate(components, start=1)],
        "component int, singular_value double, energy_share double",
    )


def _leading_eigenvalues(
    user_blocks: UserBlocks, basis: MaterializedTable, count: int, tolerance: float
) -> np.ndarray:
    """Compute the largest eigenvalues of M = A'A.

    Column ``earlier`` holds the previous basis blocks, ``block`` the current one, and ``image`` is M times
    ``block``. The component of ``image`` orthogonal to the basis gives the next block and the error bound.
    """
    basis_size = block_size = count + OVERSAMPLING_VECTORS
    projected = np.zeros((0, 0))
    for _ in range(MAX_ITERATIONS):
        images_df = _apply_gram_matrix(
            user_blocks, basis.frame.select(MOVIE.key, "block"), block_size
        ).join(basis.frame, MOVIE.key)
        extended_basis = carry_over(
            images_df.selectExpr(MOVIE.key, "concat(earlier, block, image) AS vector"),
            basis,
        )

        gram = _gram_matrix(extended_basis.frame, basis_size + block_size)
        cross_gram = gram[:basis_size, basis_size:]
        image_gram = gram[basis_size:, basis_size:]
        projected = np.pad(projected, (0, block_size))
        projected[:, -block_size:], projected[-block_size:, :] = (
            cross_gram,
            cross_gram.T,
        )
        basis_transform = _orthonormalizing_transform(gram[:basis_size, :basis_size])
        eigenvalues, eigenvectors = np.linalg.eigh(
            basis_transform.T @ projected @ basis_transform
        )
        eigenvalues = eigenvalues[::-1][:count]
        last_block_coeffs = (basis_transform @ eigenvectors)[-block_size:, ::-1][
            :, :count
        ]

        projection_coeffs = basis_transform @ (basis_transform.T @ cross_gram)
        residual_gram = image_gram - cross_gram.T @ projection_coeffs
        residual_transform = _orthonormalizing_transform(
            residual_gram, np.linalg.norm(image_gram, 2)
        )
        squared_residuals = np.einsum(
            "ik,ij,jk->k", last_block_coeffs, residual_gram, last_block_coeffs
        )
        if residual_transform.size == 0 or (
            len(eigenvalues) == count
            and np.all(squared_residuals <= (2 * tolerance * eigenvalues) ** 2)
        ):
            return np.pad(
                np.where(eigenvalues > NOISE_FLOOR * eigenvalues[0], eigenvalues, 0.0),
                (0, count - len(eigenvalues)),
            )

        basis = _next_basis_block(
            extended_basis,
            basis_size,
            np.vstack([-projection_coeffs, np.eye(block_size)]) @ residual_transform,
        )
        block_size = residual_transform.shape[1]
        basis_size += block_size
    raise RuntimeError(
        f"the singular values did not converge in {MAX_ITERATIONS} iterations"
    )


def _apply_gram_matrix(
    user_blocks: UserBlocks, vectors_df: DataFrame, block_size: int
) -> DataFrame:
    """Multiply the vectors by A'A and return each movie's row of the product as ``image``."""

    def multiply_by_matrix(
        ratings: RatingBlock, movie_vectors: np.ndarray
    ) -> np.ndarray:
        return ratings.by_user(
            vector[ratings.movie] * ratings["residual"] for vector in movie_vectors
        )

    def multiply_by_transpose(
        ratings: RatingBlock, _: np.ndarray, user_vectors: np.ndarray
    ) -> pa.Table:
        return ratings.by_movie(
            vector[ratings.user] * ratings["residual"] for vector in user_vectors
        )

    return user_blocks.to_movies(
        vectors_df, multiply_by_matrix, multiply_by_transpose, block_size
    ).withColumnRenamed("vector", "image")


def _initial_basis_block(
    energies: MaterializedTable, block_size: int, seed: int
) -> MaterializedTable:
    """Build a random starting block weighted toward high-energy movies, which dominate the leading singular vectors."""
    top_movies = (
        energies.frame.where("energy > 0")
        .orderBy(desc("energy"))
        .limit(block_size)
        .collect()
    )
    weight_sql = f"least(energy / {double_sql(top_movies[-1].energy)}, 1)"
    block_sql = random_vector_sql(
        MOVIE.key, block_size, seed, f"pow({weight_sql}, 1.5)"
    )
    return energies.view(
        energies.frame.select(
            MOVIE.key, *aliased_exprs(earlier="array()", block=block_sql)
        ),
        block_size,
    )


def _next_basis_block(
    extended_basis: MaterializedTable, basis_size: int, transform: np.ndarray
) -> MaterializedTable:
    @arrow_udf("array<double>")
    def apply_transform(vectors: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(vectors, len(transform)) @ transform)

    columns = [
        MOVIE.key,
        F.slice("vector", 1, basis_size).alias("earlier"),
        apply_transform("vector").alias("block"),
    ]
    return extended_basis.view(extended_basis.frame.select(*columns))


def _gram_matrix(df: DataFrame, dimension: int) -> np.ndarray:
    """Compute the Gram matrix V'V, where the rows of V come from the ``vector`` column."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((dimension, dimension))
        for batch in batches:
            vectors = to_matrix(batch["vector"], dimension)
            gram += vectors.T @ vectors
        yield pa.record_batch({"entry": np.arange(gram.size), "product": gram.ravel()})

    partials_df = df.select("vector").mapInArrow(
        compute_partial_gram, "entry long, product double"
    )
    entries = (
        partials_df.groupBy("entry").agg(F.sum("product").alias("product")).toArrow()
    )
    return entries.sort_by("entry")["product"].to_numpy().reshape(dimension, dimension)


def _orthonormalizing_transform(
    gram: np.ndarray, scale: float | None = None
) -> np.ndarray:
    """Return the transform that orthonormalizes vectors with this Gram matrix, dropping linearly dependent directions."""
    eigenvalues, eigenvectors = np.linalg.eigh((gram + gram.T) / 2)
    above_noise_floor = eigenvalues > NOISE_FLOOR * (
        eigenvalues[-1] if scale is None else scale
    )
    return eigenvectors[:, above_noise_floor] / np.sqrt(eigenvalues[above_noise_floor])
