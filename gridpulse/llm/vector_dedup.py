"""Link embeddings by cosine similarity, comparing all of them.

Vectors are rounded to 8-bit integers and compared block against block with
integer products.  The rounding error of each vector is known, so a pair that
could reach the threshold is never missed; those pairs alone are compared in
double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.components import connected_components, in_block_pairs, least_reachable
from gridpulse.llm.tables import map_groups, stored

BLOCK = 8192  # vectors that a task takes from each side at most
LEAST_BLOCK = 512  # fewer are not worth a task of their own
TILE = 1024  # vectors per side of one product
EXACT = 65536  # pairs compared in double precision at a time
FOUND = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


class Quantised:
    """Unit vectors as integers from -127 to 127 times a scale, with the length
    of what the rounding left."""

    def __init__(self, vectors: np.ndarray):
        # Cosines do not depend on length; powers of two change it without rounding,
        # and keep the squares of very small and very large components in range.
        vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, initial=0))[1][:, None])
        self.vectors = vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit = vectors / self.norms[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        whole = np.rint(unit / self.scale[:, None])
        self.error = np.sqrt(((unit - whole * self.scale[:, None]) ** 2).sum(axis=1))
        # Integers in single precision: products are exact up to 1000 dimensions.
        self.whole = whole.astype(np.float32)


def possible_pairs(a: Quantised, i: slice, b: Quantised, j: slice, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of two tiles whose cosine may reach the threshold.

    With a = a' + e and b = b' + f, where a' and b' are the rounded vectors,
    ab differs from a'b' by a'f + eb, at most |a'||f| + |e||b|, where |b| = 1
    and |a'| <= 1 + |e|.  The last term covers single precision, whose rounding
    can add up over the dimensions.
    """
    rounding = max(1e-4, a.vectors.shape[1] * 2.0**-22)
    products = (a.whole[i] @ (b.whole[j] * b.scale[j, None].astype(np.float32)).T)
    missed = (1 + a.error[i]) * b.error[j].max() + a.error[i] + rounding
    left, right = np.nonzero(products >= ((threshold - missed) / a.scale[i])[:, None].astype(np.float32))
    return left + i.start, right + j.start


def linked_pairs(a: Quantised, b: Quantised, same: bool, threshold: float):
    """Arrays of positions in a and b of all pairs that reach the threshold."""
    for i in range(0, len(a.norms), TILE):
        for j in range(i if same else 0, len(b.norms), TILE):
            left, right = possible_pairs(a, slice(i, min(i + TILE, len(a.norms))), b, slice(j, min(j + TILE, len(b.norms))), threshold)
            if same:
                once = left < right
                left, right = left[once], right[once]
            for k in range(0, len(left), EXACT):
                x, y = left[k : k + EXACT], right[k : k + EXACT]
                cosine = np.einsum("ij,ij->i", a.vectors[x], b.vectors[y]) / (a.norms[x] * b.norms[y])
                yield x[cosine >= threshold], y[cosine >= threshold]


def compare_blocks(threshold: float):
    """A function of the vectors of two blocks, giving for each vector with a
    link its number of links and the least node it reaches here."""

    def compare(key, group):
        first, second = (part.as_py() for part in key)
        order = group.sort_by([("block", "ascending"), ("node", "ascending")])
        blocks, nodes, copies = (order[c].to_numpy() for c in ("block", "node", "copies"))
        values = np.concatenate([chunk.flatten().to_numpy() for chunk in order["embedding"].chunks])
        vectors = values.astype(np.float64).reshape(len(nodes), -1)
        cut = int(np.searchsorted(blocks, first, "right")) if first != second else 0
        a = Quantised(vectors[:cut] if first != second else vectors)
        b = Quantised(vectors[cut:]) if first != second else a
        pairs = [(x, y + cut) for x, y in linked_pairs(a, b, first == second, threshold) if len(x)] if len(a.norms) and len(b.norms) else []
        if not pairs:
            return FOUND.empty_table()
        left, right = (np.concatenate(side) for side in zip(*pairs))
        links = np.bincount(left, copies[right], len(nodes)) + np.bincount(right, copies[left], len(nodes))
        roots = least_reachable(nodes, left, right)
        some = links > 0
        return pa.table([nodes[some], links[some].astype(np.int64), roots[some]], schema=FOUND)

    return compare


def block_count(nodes: int, cores: int) -> int:
    """Enough blocks to bound a task's memory, and for small inputs to give all
    cores a pair of blocks."""
    busy = math.ceil(math.sqrt(4 * cores))
    return max(math.ceil(nodes / BLOCK), min(math.ceil(nodes / LEAST_BLOCK), busy), 1)


def group_similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Number of links and component of every vector.

    Returns one row per row of ``vectors``: vec_id, n_links (other rows whose
    cosine reaches the threshold), component_id (the smallest vec_id reachable)
    and kept.  Vectors that are null, empty or zero, or hold null or
    non-finite components, have no links; vectors of different lengths are not
    compared.  Repeated rows are linked with each other.  Other columns are
    ignored.

    Equal vectors are one node.  Nodes are dealt into blocks of ``BLOCK`` at most
    and each pair of blocks is one group, so a task holds two blocks whatever
    the input.  Comparing all vectors exactly takes time that grows with the
    square of their number.
    """
    chosen = vectors.select(F.col("vec_id").cast("long"), "embedding")
    infinite = float("inf")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    chosen = chosen.withColumn("embedding", F.when(usable, F.col("embedding")))
    nodes = chosen.where("embedding IS NOT NULL").groupBy("embedding").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least_vec"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct_vectors")
    count = block_count(nodes.count(), nodes.sparkSession.sparkContext.defaultParallelism)
    paired = in_block_pairs(nodes.select("node", "copies", "embedding", F.size("embedding").alias("length")), F.lit(count))
    compare = compare_blocks(threshold)
    found = map_groups(paired, ["first", "second", "length"], lambda key, group: compare(key[:2], group), "node long, links long, root long")
    found = stored(found, "vector_links")
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    placed = nodes.join(roots, "node", "left").join(links, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.groupBy("root").agg(F.min("least_vec").alias("component_id"))
    placed = placed.join(least, "root").select("embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component_id", "vec_id")
    return chosen.join(stored(placed, "vector_components"), "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def corpus_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all embeddings, at a cosine of 0.95."""
    return group_similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
