"""Cluster embeddings around centroids, deciding most vectors by small cells.

Each component of a vector is also kept as the number of a cell, a few bits
wide.  Tables of squared distances from every cell to every centroid give a
vector's distances roughly, and the known error of its cells says how far off
they can be.  Only where the intervals of two centroids overlap is the full
vector compared.  All arithmetic on components is on integers, so the result
does not depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tables import map_batches, stored

BITS = 6
LARGEST = 1 << 27  # squared distances of 64 smaller components fit 64 bits


class CellTables:
    """Squared distances from the cells' middles to each centroid."""

    def __init__(self, centroids: np.ndarray, low: np.ndarray, width: np.ndarray):
        self.centroids = centroids
        middles = low[:, None] + (np.arange(1 << BITS) + 0.5) * width[:, None]
        self.tables = (middles[None] - centroids[:, :, None]) ** 2
        self.apart = np.sqrt(((centroids[:, None] - centroids[None]).astype(np.float64) ** 2).sum(axis=2))
        self.offsets = np.arange(len(low)) << BITS

    def nearest(self, cells: np.ndarray, error: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The nearest centroid of each vector, the first of several.

        With x = m + e, where m is the middle of the cells, |x-a|² - |x-b|² is
        |m-a|² - |m-b|² + 2e(b-a), and the last term is at most 2|e||a-b|.
        """
        places = cells + self.offsets
        rough = np.stack([table.ravel()[places].sum(axis=1) for table in self.tables], axis=1)
        best = rough.argmin(axis=1)
        rounding = 1e-9 * rough.max(axis=1, initial=0)
        reach = 2 * error[:, None] * self.apart[best] + rounding[:, None]
        overlap = rough - rough[np.arange(len(best)), best][:, None] <= reach
        open_ = np.flatnonzero(overlap.sum(axis=1) > 1)
        if len(open_):
            full = vectors[open_]
            best[open_] = np.stack([squared_distance(full, c) for c in self.centroids], axis=1).argmin(axis=1)
        return best


def squared_distance(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return ((vectors - others) ** 2).sum(axis=1)


def whole_vectors(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """Usable vectors with whole components: vec_id, components."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST))
    kept = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where((F.size("embedding") == length) & usable)
    return kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("int")).alias("components"))


def to_matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def with_cells(whole: DataFrame, length: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """``whole`` with the cells of each vector and their error, and where the
    cells of each dimension begin and how wide they are.

    Cells span three standard deviations to each side of the mean.  What lies
    outside takes the outermost cell, at the price of a larger error.
    """
    at = [F.col("components")[i] for i in range(length)]
    stats = whole.agg(*map(F.avg, at), *map(F.stddev_pop, at)).first()
    mean, deviation = np.array([v or 0 for v in stats], np.float64).reshape(2, length)
    width = np.maximum(6 * deviation / (1 << BITS), 1)
    low = mean - width * (1 << BITS) / 2

    def cut(batches):
        for batch in batches:
            components = to_matrix(batch["components"], length)
            cells = np.clip((components - low) // width, 0, (1 << BITS) - 1)
            error = np.sqrt(((low + (cells + 0.5) * width - components) ** 2).sum(axis=1))
            packed = [row.tobytes() for row in cells.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(packed, pa.binary()), pa.array(error), batch["components"]], ["vec_id", "cells", "error", "components"])

    return map_batches(whole, cut, "vec_id long, cells binary, error double, components array<int>"), low, width


def read_batch(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(-1, length)
    return cells, batch["error"].to_numpy(), to_matrix(batch["components"], length).astype(np.int64)


def move_centroids(celled: DataFrame, tables: CellTables) -> np.ndarray:
    """The centroids after one round; those without vectors stay."""
    k, length = tables.centroids.shape

    def add_up(batches):
        sums, counts = np.zeros((k, length), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            cells, error, vectors = read_batch(batch, length)
            chosen = tables.nearest(cells, error, vectors)
            counts += np.bincount(chosen, minlength=k)
            for c in range(k):
                sums[c] += vectors[chosen == c].sum(axis=0)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found]), pa.array(list(sums[found]), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = map_batches(celled, add_up, "cluster long, n long, sums array<long>")
    exact = lambda c: F.sum(F.col(c).cast("decimal(20,0)")).alias(c)
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("place", "total")).groupBy("cluster", "place").agg(exact("n"), exact("total"))
    moved = tables.centroids.copy()
    for row in totals.collect():  # k rows for each dimension
        moved[row.cluster, row.place] = int(row.total) // int(row.n)
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, length: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster of every usable vector after ``rounds`` rounds of k-means.

    Returns one row per vector with exactly ``length`` components, all finite:
    vec_id, cluster, distance (squared, to its centroid), cluster_inertia and
    inertia (distances summed over the cluster and over all) and
    centroid_sha256.  A component x counts as floor(``scale`` * x).  Vectors
    with a component of 2 ** 27 / ``scale`` or more either way are left out, as
    their squared distances would not fit 64 bits.

    The first centroids are the ``k`` vectors with the least hash of ``seed``
    and vec_id; with fewer vectors there are fewer centroids, and without any
    the result is empty.  A vector as near to two centroids goes to the first.
    Repeated rows count as often as they occur, null vec_ids are never chosen
    as first centroids while others are left, and other columns are ignored.

    Every round reads the stored vectors once and shuffles only one sum per
    task and cluster.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, length, scale)
    celled, low, width = with_cells(whole, length)
    celled = stored(celled, "vector_cells")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = celled.select("components", order.alias("order")).orderBy(F.asc_nulls_last("order"), "components").limit(k).collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.array([r.components for r in first], np.int64)
    for _ in range(rounds):
        centroids = move_centroids(celled, CellTables(centroids, low, width))
    tables = CellTables(centroids, low, width)

    def place(batches):
        for batch in batches:
            cells, error, full = read_batch(batch, length)
            chosen = tables.nearest(cells, error, full)
            distance = squared_distance(full, centroids[chosen])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(chosen.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed = stored(map_batches(celled, place, "vec_id long, cluster int, distance long"), "vector_clusters")
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in inertia]
    columns = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return placed.join(F.broadcast(spark.createDataFrame(clusters, columns)), "cluster").select([c.split()[0] for c in RESULT.split(", ")])


RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def corpus_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings in eight clusters."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
