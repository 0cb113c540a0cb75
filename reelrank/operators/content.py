"""Similarity of films by what the catalogue and its users say about them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ranking import ranked_list
from reelrank.functions.text import strip_controls
from reelrank.operators.catalog import film_attributes
from reelrank.operators.topk import top_k_scored
from reelrank.session import checkpointed

#: Films of a block, and terms that are multiplied at once: together they bound a task's matrices to 32 MB each.
BLOCK_ROWS, COLUMNS = 1024, 4096


def film_terms(films: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct ``mid, kind, term`` of catalogue films: attribute values and user tags, in lower case."""
    attributes = film_attributes(films).select("mid", F.col("attribute").alias("kind"), F.lower("value").alias("term"))
    named = tags.select("mid", F.lit("tag").alias("kind"), F.lower(strip_controls(F.col("tag"))).alias("term")).where("term != ''")
    return attributes.union(named.join(films.select("mid"), "mid", "left_semi")).distinct()


def _kernel(k: int):
    """Each new film's ``k`` most similar known films of one block."""
    def flat(films: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        terms = [np.asarray(x["term"], np.int64) for x in films["features"]]
        weights = [np.asarray(x["weight"], np.float64) for x in films["features"]]
        return np.repeat(np.arange(len(films)), [len(x) for x in terms]), np.concatenate(terms), np.concatenate(weights), np.array([np.sqrt(w @ w) for w in weights])

    def matrix(rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int, columns: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(columns, terms), len(columns) - 1)
        has = columns[at] == terms
        out = np.zeros((n, len(columns)))
        out[rows[has], at[has]] = weights[has]
        return out

    def run(new: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if new.empty or known.empty:
            return pd.DataFrame({"uid": [], "mid": [], "score": []})
        known = known.sort_values("id")
        (*a, norm_a), (*b, norm_b) = flat(new), flat(known)
        common, scores = np.intersect1d(a[1], b[1]), np.zeros((len(new), len(known)))
        for i in range(0, len(common), COLUMNS):
            columns = common[i: i + COLUMNS]
            scores += matrix(*a, len(new), columns) @ matrix(*b, len(known), columns).T
        scores = np.round(scores / np.outer(norm_a, norm_b), 6)
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # equal scores stay in the order of ids
        top = np.take_along_axis(scores, order, axis=1)
        row, col = np.nonzero(top > 0)
        return pd.DataFrame({"uid": new["id"].to_numpy()[row], "mid": known["id"].to_numpy()[order[row, col]], "score": top[row, col]})

    return run


def new_film_neighbours(films: DataFrame, tags: DataFrame, film_factors: DataFrame, k: int = 10) -> DataFrame:
    """For films that the model does not know, the ``k`` known films most like them in content: ``mid, recs``.

    Terms weigh the logarithm of their rarity; similarity is the cosine of two films' weighted
    terms, rounded to 6 decimals. New films have no vector or one of zeros. A film without a
    known film of similarity above 0 has no row. Terms that every film has weigh nothing and
    are left out. New and known films meet in blocks, so a term that most films have makes no
    rows of pairs, and each task keeps only the ``k`` best of its block.
    """
    terms = checkpointed(film_terms(films, tags))
    n_films = films.count()
    weights = terms.groupBy("kind", "term").agg(F.log(F.lit(n_films) / F.count(F.lit(1))).alias("weight")).where("weight > 0")
    known = film_factors.where(F.exists("features", lambda x: x != 0)).select("mid", F.lit(True).alias("known"))
    weighted = checkpointed(terms.join(weights, ["kind", "term"]).join(known, "mid", "left"))
    entry = F.collect_list(F.struct(F.xxhash64("kind", "term").alias("term"), "weight"))
    vectors = checkpointed(weighted.groupBy("mid", "known").agg(entry.alias("terms"))
                           .select("mid", "known", F.struct(F.col("terms.term").alias("term"), F.col("terms.weight").alias("weight")).alias("features")))
    # Aliases give both sides, read from one table, distinct columns.
    new, old = (vectors.where(which).select(F.col("mid").alias(name), F.col("features").alias("features"))
                for which, name in (("known is null", "uid"), ("known", "mid")))
    top = top_k_scored(new, old, k, BLOCK_ROWS, _kernel)
    return top.groupBy(F.col("uid").alias("mid")).agg(ranked_list(top["mid"], F.col("score")).alias("recs"))
