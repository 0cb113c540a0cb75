"""Near-duplicate vectors by hashing to points of the E8 lattice.

Each table projects the unit vectors at random into eight dimensions and decodes
them to the nearest point of the E8 lattice, the densest packing there, so close
vectors mostly share a cell. Every vector also looks into the neighbouring cells
it is nearest to. Cells only propose pairs; exact cosines decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.texthash import mixed
from reelrank.session import checkpointed

#: Tables, and how large the unit sphere is drawn against the lattice's cells. Of pairs
#: with a cosine of 0.931, just above the usual threshold, these find 0.94, of those at 0.95 over 0.99.
TABLES, SCALE = 24, 1.3


def lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row of ``x`` and three neighbours, nearest first, in doubled coordinates.

    E8 is all integer points of even sum, and the same shifted by a half. In each
    half, rounding gives the nearest point if its sum is even; else the coordinate
    rounded worst goes the other way. The next best differs in the second worst.
    """
    found, row = [], np.arange(len(x))
    for shift in (0.0, 0.5):
        near = np.rint(x - shift)
        error = x - shift - near
        worst = np.argsort(-np.abs(error), axis=1)[:, :2]
        other = np.where(np.take_along_axis(error, worst, 1) >= 0, 1.0, -1.0)
        odd = near.sum(1) % 2 == 1
        first, second = near.copy(), near.copy()
        first[row[odd], worst[odd, 0]] += other[odd, 0]
        second[row[~odd], worst[~odd, 0]] += other[~odd, 0]
        second[row, worst[:, 1]] += other[:, 1]
        found += [first + shift, second + shift]
    points = np.stack(found, 1)
    order = np.argsort(((points - x[:, None]) ** 2).sum(2), axis=1)
    return np.rint(2 * np.take_along_axis(points, order[:, :, None], 1)).astype(np.int64)


def _vectors(column: pa.Array) -> np.ndarray:
    """Rows as unit vectors in double precision."""
    flat = np.array(column.to_pylist(), np.float64)
    return flat / np.sqrt((flat**2).sum(1))[:, None]


def _cells(tables: int, scale: float, seed: int):
    """Per vector and table its own cell (``own``) and the neighbours to look into."""
    def run(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                sizes = np.array([len(v) for v in part.column("vector")])
                for size in np.unique(sizes):
                    rows = part.take(pa.array(np.flatnonzero(sizes == size)))
                    unit, ids, label = _vectors(rows.column("vector")), rows.column("rep").to_numpy(), rows.column("label").to_numpy()
                    for table in range(tables):
                        plane = np.random.default_rng([seed, table, int(size)]).normal(size=(size, 8)) * scale
                        points = lattice_points(unit @ plane)
                        key = np.full(points.shape[:2], table, np.uint64) ^ mixed(label.astype(np.int64).view(np.uint64))[:, None]
                        for d in range(8):
                            key = mixed(key * np.uint64(31) + points[:, :, d].view(np.uint64))
                        own = np.tile(np.arange(points.shape[1]) == 0, len(ids))
                        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, points.shape[1])), pa.array(key.ravel().view(np.int64)), pa.array(own)], ["rep", "cell", "own"])
    return run


def _cosines(batches):
    for batch in batches:
        a, b = _vectors(batch.column("x")), _vectors(batch.column("y"))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array((a * b).sum(1))], ["a", "b", "cosine"])


def near_vectors(vectors: DataFrame, cosine: float = 0.93, tables: int = TABLES, scale: float = SCALE, seed: int = 8) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    ``vectors`` needs ``vec_id`` (unique), ``embedding`` and ``label``. Returns per
    vector ``vec_id, n_links`` (others linked directly), ``component_id`` (smallest id
    reachable) and ``kept`` (whether that is itself). Vectors that are null, zero or
    hold null or non-finite components, and those without a label, link with
    nothing; nor do vectors of different length. Equal vectors are one class and
    count as links of each other without being paired.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("long"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    classes = checkpointed(vectors.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("n")))

    cells = classes.select("rep", "label", "vector").mapInArrow(_cells(tables, scale, seed), "rep long, cell long, own boolean")
    cells = checkpointed(cells)
    own, looked = cells.where("own").select("cell", F.col("rep").alias("a")), cells.select("cell", F.col("rep").alias("b"))
    pairs = own.join(looked, "cell").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    by_rep = classes.select("rep", "vector")
    links = checkpointed(
        pairs.join(by_rep.select(F.col("rep").alias("a"), F.col("vector").alias("x")), "a")
        .join(by_rep.select(F.col("rep").alias("b"), F.col("vector").alias("y")), "b").select("a", "b", "x", "y")
        .mapInArrow(_cosines, "a long, b long, cosine double").where(F.col("cosine") >= cosine).select("a", "b"))

    groups = connected_components(links)
    sizes = classes.select("rep", "n")
    linked = links.union(links.select("b", "a")).join(sizes, F.col("b") == F.col("rep")).groupBy("a").agg(F.sum("n").alias("others"))
    classes = (classes.join(linked, classes.rep == linked.a, "left").join(groups, F.col("rep") == F.col("node"), "left")
               .select("label", "vector", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("links"), F.coalesce("component", "rep").alias("of")))
    found = vectors.join(classes, ["label", "vector"], "left")
    component = F.coalesce("of", "vec_id")
    return found.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        (component == F.col("vec_id")).alias("kept"))
