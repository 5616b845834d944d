"""Centroid clustering (k-means) of vectors with a vector approximation file.

Every component of a vector is replaced by the number of the cell it lies in, a
few bits, and these approximations are kept beside the vectors.  In each round
small tables give, for every cell and centroid, the least and the greatest
distance possible, so that sums over a vector's cells enclose its distance to each
centroid.  Most vectors are placed by their cells alone; components are fetched
only for vectors where the intervals of several centroids overlap, and compared
with those centroids only.

Work in whole numbers makes results exact and independent of the order of the
rows.  Vectors never move between tasks: a round sends the centroids out and gets
each task's sums back.

Edge cases: vectors with another number of components, or with a NULL, NaN or
infinite one, are left out; components are taken to lie within ``LIMIT``, beyond
which they count as the limit; vectors without an id are clustered but
never start a centroid; repeated rows count as often as they occur, and equal ids
start one centroid together; with fewer vectors than centroids there are
only so many; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.session import cut_lineage

DIMENSIONS = 64
CENTROIDS = 16
ROUNDS = 3
SEED = 1
#: Components are multiplied by this and rounded down.
SCALE = 64
#: Greatest size of a whole-number component; squared distances then fit 64 bits.
LIMIT = 2**27
#: Cells of a component; two of their numbers fill a byte.
CELLS = 16


def _whole(dimensions: int):
    """A mapInArrow function: vectors in, those that are complete out in whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            full = pc.fill_null(pc.equal(pc.list_value_length(vectors), dimensions), False)
            batch = batch.filter(full)
            flat = batch.column("embedding").flatten()
            values = flat.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            sound = np.isfinite(values).all(1)
            whole = np.clip(np.floor(values[sound] * SCALE), -LIMIT, LIMIT).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(sound)), pa.array([v.tobytes() for v in whole], pa.binary())],
                names=["vec_id", "vector"],
            )

    return run


def _matrix(column: pa.Array, kind: type, width: int) -> np.ndarray:
    """The fixed-width binary values of a column as rows of numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _moments(dimensions: int):
    """A mapInArrow function: vectors in, sums over a task's vectors out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, squares = 0, np.zeros(dimensions), np.zeros(dimensions)
        low, high = np.full(dimensions, LIMIT), np.full(dimensions, -LIMIT)
        for batch in batches:
            values = _matrix(batch.column("vector"), np.int32, dimensions)
            if len(values):
                n += len(values)
                total += values.sum(0, dtype=np.float64)
                squares += (values.astype(np.float64) ** 2).sum(0)
                low, high = np.minimum(low, values.min(0)), np.maximum(high, values.max(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(dimensions)), pa.array(np.full(dimensions, n)), pa.array(total), pa.array(squares),
             pa.array(low.astype(np.int64)), pa.array(high.astype(np.int64))],
            names=["dimension", "n", "total", "squares", "low", "high"],
        )

    return run


def cell_edges(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """The first whole number of each cell, and the one after the last cell, for
    every dimension.  Cells cut the range of two standard deviations around
    the mean evenly; those at the ends reach to the extremes."""
    parts = vectors.select("vector").mapInArrow(
        _moments(dimensions), "dimension long, n long, total double, squares double, low long, high long"
    ).groupBy("dimension").agg(
        *(F.sum(c).alias(c) for c in ("n", "total", "squares")), F.min("low").alias("low"), F.max("high").alias("high")
    ).orderBy("dimension").toPandas()
    n = np.maximum(parts["n"].to_numpy(), 1)
    mean = parts["total"].to_numpy() / n
    spread = np.sqrt(np.maximum(parts["squares"].to_numpy() / n - mean**2, 0))
    inner = np.floor(mean[:, None] + spread[:, None] * np.linspace(-2, 2, CELLS - 1))
    low, high = parts["low"].to_numpy(), parts["high"].to_numpy()
    return np.column_stack([low, np.clip(inner, low[:, None], high[:, None] + 1), high + 1]).astype(np.int64)


def _approximated(edges: np.ndarray):
    """A mapInArrow function: vectors in, the same with their cells out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("vector"), np.int32, len(edges))
            cells = np.zeros((len(values), len(edges) + len(edges) % 2), np.uint8)
            for d, edge in enumerate(edges):
                cells[:, d] = np.searchsorted(edge[1:-1], values[:, d], "right")
            packed = cells[:, ::2] * CELLS + cells[:, 1::2]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array([c.tobytes() for c in packed], pa.binary())],
                names=["vec_id", "vector", "cells"],
            )

    return run


def distance_tables(edges: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance to each centroid by packed cells: one
    table for every two dimensions, one row for every byte.  The squares of the
    vector's own components are left out: they are the same for all centroids."""
    first, last = edges[:, :-1, None], np.maximum(edges[:, 1:, None] - 1, edges[:, :-1, None])
    centre = centroids.T[:, None, :]
    ends = centre**2 - 2 * first * centre, centre**2 - 2 * last * centre
    tables = []
    for part in (np.minimum(*ends), np.maximum(*ends)):
        if len(part) % 2:
            part = np.concatenate([part, np.zeros_like(part[:1])])
        tables.append((part[::2, :, None] + part[1::2, None]).reshape(len(part) // 2, CELLS**2, -1))
    return tables[0], tables[1]


class Placing:
    """Finds the nearest centroid of vectors by their cells first."""

    def __init__(self, edges: np.ndarray, centroids: np.ndarray):
        self.centroids, self.dimensions = centroids, len(edges)
        self.least, self.most = distance_tables(edges, centroids)
        self.fetched = 0

    def nearest(self, cells: np.ndarray, vectors: pa.Array) -> np.ndarray:
        low = np.zeros((len(cells), len(self.centroids)), np.int64)
        high = np.zeros_like(low)
        for d in range(cells.shape[1]):
            low += self.least[d][cells[:, d]]
            high += self.most[d][cells[:, d]]
        possible = low <= high.min(1, keepdims=True)
        out = possible.argmax(1)
        unsure = np.flatnonzero(possible.sum(1) > 1)
        self.fetched += len(unsure)
        if len(unsure):
            values = _matrix(vectors.take(pa.array(unsure)), np.int32, self.dimensions).astype(np.int64)
            best = np.full(len(unsure), np.iinfo(np.int64).max)
            for k, centroid in enumerate(self.centroids):
                near = np.flatnonzero(possible[unsure, k])
                distance = ((values[near] - centroid) ** 2).sum(1)
                closer = distance < best[near]
                best[near[closer]] = distance[closer]
                out[unsure[near[closer]]] = k
        return out


def _sums(edges: np.ndarray, centroids: np.ndarray):
    """A mapInArrow function: vectors in, the sums of each cluster's over a task out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placing = Placing(edges, centroids)
        n, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                found = placing.nearest(_matrix(batch.column("cells"), np.uint8, -(-len(edges) // 2)), batch.column("vector"))
                values = _matrix(batch.column("vector"), np.int32, len(edges))
                for k in np.unique(found):
                    n[k] += (found == k).sum()
                    total[k] += values[found == k].sum(0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(centroids))), pa.array(n), pa.array(list(total))], names=["cluster", "n", "total"]
        )

    return run


def _distances(edges: np.ndarray, centroids: np.ndarray):
    """A mapInArrow function: vectors in, their cluster and distance out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placing = Placing(edges, centroids)
        for batch in batches:
            if batch.num_rows:
                found = placing.nearest(_matrix(batch.column("cells"), np.uint8, -(-len(edges) // 2)), batch.column("vector"))
                values = _matrix(batch.column("vector"), np.int32, len(edges)).astype(np.int64)
                distance = ((values - centroids[found]) ** 2).sum(1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(found.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
                )

    return run


def cluster(
    embeddings: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every complete vector, and
    the centroids."""
    vectors = embeddings.select("vec_id", "embedding").mapInArrow(_whole(dimensions), "vec_id long, vector binary")
    edges = cell_edges(vectors, dimensions)
    stored = cut_lineage(vectors.mapInArrow(_approximated(edges), "vec_id long, vector binary, cells binary"))

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = stored.where("vec_id is not null").groupBy(order.alias("place")).agg(F.min("vector").alias("vector"))
    chosen = starts.orderBy("place").limit(centroids).collect()
    if not chosen:
        return stored.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("false"), np.empty((0, dimensions))
    now = np.stack([np.frombuffer(r["vector"], np.int32) for r in chosen]).astype(np.int64)
    for _ in range(rounds):
        parts = stored.select("vector", "cells").mapInArrow(_sums(edges, now), "cluster long, n long, total array<long>")
        parts = parts.select("cluster", "n", F.posexplode("total")).groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
        for row in parts.where("n > 0").collect():
            now[row["cluster"], row["pos"]] = row["total"] // row["n"]
    return cut_lineage(stored.mapInArrow(_distances(edges, now), "vec_id long, cluster int, distance long")), now


def document_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The stored embeddings by cluster, with the distances summed over each cluster
    and over all, and a hash of each centroid."""
    placed, centroids = cluster(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    totals = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = totals.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row for each centroid, and one row for all.
    totals = totals.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").join(F.broadcast(whole))
    columns = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    return placed.join(F.broadcast(totals), "cluster").select(*columns)
