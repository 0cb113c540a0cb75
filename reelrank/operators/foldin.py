"""Vectors for users whom the trained model does not know yet.

A new user's vector is the one that fits the user's ratings best while the films'
vectors stay as trained: a small least-squares problem per user, solved from sums
over the user's ratings. The stored model is not changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelrank.operators import refine, topk


def fold_in(ratings: DataFrame, film_factors: DataFrame, reg: float = 0.1) -> DataFrame:
    """Fit ``(uid, features)`` for every user of ``ratings(uid, mid, score)`` who rated a film with a vector.

    Minimises the squared error over the user's n ratings plus ``reg`` * n * |x|^2.
    Every rating counts, several of one film too.
    """
    sample = film_factors.select("features").head()
    known = ratings.select("uid", "mid", "score").join(film_factors.select("mid"), "mid", "left_semi")
    clustered = refine.cluster_observations(known, "uid", "mid")
    dims = len(sample[0]) if sample else 1
    return refine.solve_side(clustered, "uid", film_factors, "mid", dims, reg).withColumnRenamed("key", "uid")


def new_user_recommendations(events: DataFrame, viewer_factors: DataFrame, film_factors: DataFrame, k: int = 10, reg: float = 0.1) -> DataFrame:
    """The ``k`` films with the highest positive scores for users who have events but no stored vector."""
    new = events.join(viewer_factors.select("uid"), "uid", "left_anti")
    return topk.top_k_lists(fold_in(new, film_factors, reg), film_factors, k)
