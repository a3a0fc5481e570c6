"""K-core filtering of a sparse rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame

from halfstar.functions.columns import aliased_exprs
from halfstar.operators.effects import MOVIE, USER
from halfstar.operators.joins import HotKeyDetector, lookup
from halfstar.runtime.materialize import carry_over

DEFAULT_MIN_DEGREE = 20


def find_k_core(
    ratings: DataFrame, min_partners: int = DEFAULT_MIN_DEGREE
) -> DataFrame:
    """Return the largest subgraph of users and movies in which every node has degree at least ``min_partners``.

    Returns ``term`` (``user`` or ``movie``), ``id`` and ``n_partners`` (the degree). Low-degree nodes are pruned
    iteratively until none remain. Each iteration reads only the edges left by the previous one.
    """
    edges = carry_over(ratings.select(USER.key, MOVIE.key).distinct())
    is_low_degree = {
        term.name: f"term = '{term.name}' AND n_partners < {int(min_partners)}"
        for term in (USER, MOVIE)
    }
    low_degree_counts = {
        name: f"count_if({condition})" for name, condition in is_low_degree.items()
    }
    while True:
        endpoints = edges.frame.selectExpr(
            f"stack(2, '{USER.name}', {USER.key}, '{MOVIE.name}', {MOVIE.key}) AS (term, id)"
        )
        degrees = carry_over(
            endpoints.groupBy("term", "id").agg(*aliased_exprs(n_partners="count(1)")),
            **low_degree_counts,
        )
        if not any(degrees.facts.values()):
            edges.release()
            return degrees.frame
        remaining_edges = edges.frame
        hot_keys = HotKeyDetector(edges.frame)
        for term in (USER, MOVIE):
            if n_pruned := degrees.facts[term.name]:
                pruned_ids = degrees.where(is_low_degree[term.name], n_pruned).select(
                    f"id AS {term.key}"
                )
                remaining_edges = lookup(
                    remaining_edges, pruned_ids, term.key, "left_anti", hot=hot_keys
                )
        edges = carry_over(remaining_edges, edges, degrees)
