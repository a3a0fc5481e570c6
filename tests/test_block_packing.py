"""Tests that packing rows into user blocks shuffles them only once."""

import numpy as np

from halfstar.operators.user_blocks import UserBlocks
from tests.work_done import (
    N_RATINGS,
    large_table_session,
    dense_ratings,
    measure_action,
)


def test_rows_are_shuffled_once_across_multiple_passes(spark):
    ratings = dense_ratings(large_table_session(spark)).selectExpr(
        "user_id", "movie_id", "xxhash64(rating_id) AS noise"
    )
    movie_vectors = ratings.sparkSession.range(41, numPartitions=1).selectExpr(
        "id AS movie_id", "array(1D) AS vector"
    )

    def count_by_movie(block, *_):
        return block.by_movie([np.ones(len(block.movie))])

    def run_two_passes():
        with UserBlocks(ratings) as blocks:
            return [
                blocks.to_movies(
                    movie_vectors, lambda *_: None, count_by_movie, 1
                ).collect()
                for _ in range(2)
            ]

    measurement = measure_action(spark, run_two_passes)
    assert [
        sum(movie.vector[0] for movie in movies) for movies in measurement.result
    ] == [N_RATINGS] * 2
    # The noise column adds 8 incompressible bytes per row, so a second shuffle would exceed this bound.
    assert measurement.total("shuffleWriteBytes") < 2 * 8 * N_RATINGS
