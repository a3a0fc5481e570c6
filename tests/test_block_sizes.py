"""Tests that user blocks grow in size before they grow in number as the rating count increases."""

import numpy as np

from halfstar.operators.user_blocks import ROUTES, UserBlocks
from halfstar.runtime.session import DEFAULT_TASK_ROWS


def test_movie_is_routed_to_one_block_per_core_below_block_capacity(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    n_ratings = 4 * DEFAULT_TASK_ROWS
    with UserBlocks(
        spark.range(n_ratings).selectExpr("id div 50 AS user_id", "id % 50 AS movie_id")
    ) as blocks:
        totals = blocks.movie_totals(
            lambda block: block.by_movie([np.ones(len(block.movie))]), 1
        )
        movies = blocks.routed(totals).collect()
    assert sum(movie.vector[0] for movie in movies) == n_ratings
    assert {len(movie[ROUTES]) for movie in movies} == {2}
