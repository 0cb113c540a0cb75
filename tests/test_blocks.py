"""Work on blocks of vectors: as few copies of vectors as memory allows, and the same results however blocks are cut."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from reelrank.operators import blocks
from reelrank.operators.joins import spread


def vectors(n, seed, dims=5):
    return np.round(np.random.default_rng(seed).standard_normal((n, dims)), 1)


def test_nearly_unique_keys_are_grouped_in_bounded_tasks(spark):
    pairs = spark.range(1000).selectExpr("id AS uid", "id AS mid")
    assert spread(pairs, 20_000_000, "uid", "mid").rdd.getNumPartitions() == 10
