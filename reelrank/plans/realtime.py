"""Real-time scoring jobs in batch form over a table set.

They replay the rating feed against the stored ratings, neighbour lists and
recent-ratings snapshot. The streaming job in ``reelrank.streaming`` reuses the
same operators per micro-batch and ends with the same per-user lists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import neighbours as nb
from reelrank.operators import scoring as sc
from reelrank.sources import feed
from reelrank.sources.tables import Tables


@dataclass
class Inputs:
    """The valid events, clean edges, decoded recent lists and stored ratings of a table set."""

    events: DataFrame
    edges: DataFrame
    lists: DataFrame
    ratings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Inputs":
        t = Tables(spark, root)
        return cls(events=feed.parse_rating_events(t.rating_feed),
                   edges=nb.neighbour_edges(t.film_neighbours),
                   lists=feed.parse_recent_lists(t.recent_lists),
                   ratings=t.film_ratings)

    def latest_candidates(self, mode: str = sc.EXCLUDE_RATED):
        targets = sc.newest_events(self.events)
        return targets, sc.select_candidates(targets, self.edges, self.ratings, self.events, mode)

    def latest_pairs(self) -> DataFrame:
        targets, cands = self.latest_candidates()
        history = sc.latest_history(targets, self.events, self.lists)
        return sc.candidate_history_similarity(cands, history, self.edges)


def reject_bad_events(spark: SparkSession, root: str) -> DataFrame:
    return feed.reject_bad_events(Tables(spark, root).rating_feed)


def parse_recent_lists(spark: SparkSession, root: str) -> DataFrame:
    return feed.parse_recent_lists(Tables(spark, root).recent_lists)


def recent_ratings_from_store(spark: SparkSession, root: str) -> DataFrame:
    return sc.recent_ratings(Tables(spark, root).film_ratings)


def flatten_neighbour_lists(spark: SparkSession, root: str) -> DataFrame:
    return nb.flatten_neighbour_lists(Tables(spark, root).film_neighbours)


def neighbour_edges(spark: SparkSession, root: str) -> DataFrame:
    return nb.neighbour_edges(Tables(spark, root).film_neighbours)


def event_neighbours(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs.load(spark, root)
    return sc.event_neighbours(x.events, x.edges)


def rated_films_of_event_users(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs.load(spark, root)
    return sc.rated_films(x.ratings, x.events)


def candidates_excluding_rated(spark: SparkSession, root: str) -> DataFrame:
    _, cands = Inputs.load(spark, root).latest_candidates(sc.EXCLUDE_RATED)
    return cands.select("uid", "cand", "sim", "rank")


def candidates_only_rated(spark: SparkSession, root: str) -> DataFrame:
    _, cands = Inputs.load(spark, root).latest_candidates(sc.ONLY_RATED)
    return cands.select("uid", "cand", "sim", "rank")


def candidate_history_similarity(spark: SparkSession, root: str) -> DataFrame:
    return Inputs.load(spark, root).latest_pairs().select("uid", "cand", "pos", "mid", "score", "sim")


def strong_evidence(spark: SparkSession, root: str) -> DataFrame:
    pairs = Inputs.load(spark, root).latest_pairs()
    return sc.strong_evidence(pairs).select("uid", "cand", "pos", "mid", "score", "sim", "weighted")


def feedback_counts(spark: SparkSession, root: str) -> DataFrame:
    evidence = sc.strong_evidence(Inputs.load(spark, root).latest_pairs())
    return sc.feedback_counts(evidence).select("uid", "cand", "n_pos", "n_neg")


def priority_scores(spark: SparkSession, root: str) -> DataFrame:
    evidence = sc.strong_evidence(Inputs.load(spark, root).latest_pairs())
    return sc.priority_scores(evidence).select("uid", "cand", "score")


def latest_recommendations(spark: SparkSession, root: str, mode: str = sc.EXCLUDE_RATED) -> DataFrame:
    """Each user's list as of their newest event: the final state of the streaming job, computed in batch."""
    x = Inputs.load(spark, root)
    targets = sc.newest_events(x.events)
    history = sc.latest_history(targets, x.events, x.lists)
    return sc.recommend(targets, history, x.edges, x.ratings, x.events, mode).select("uid", "recs")


def event_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The list every single event produces, as if it were its user's newest event."""
    x = Inputs.load(spark, root)
    history = sc.history_as_of_each_event(x.events, x.lists)
    return sc.recommend(x.events, history, x.edges, x.ratings, x.events).select("msg_offset", "uid", "recs")
