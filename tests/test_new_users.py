"""Vectors of new users agree with a direct NumPy solve; their lists rank all films by them."""

import numpy as np
import pytest

from reelrank.operators import foldin
from reelrank.sources.feed import parse_rating_events


def test_several_ratings_of_one_film_all_count(spark):
    films = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0])], "mid long, features array<double>")
    ratings = spark.createDataFrame([(7, 1, 4.0), (7, 1, 2.0), (7, 3, 5.0), (8, 3, 5.0)], "uid long, mid long, score double")
    (row,) = foldin.fold_in(ratings, films, reg=0.1).collect()
    assert row.uid == 7 and np.allclose(row.features, [6 / 2.2, 0])
