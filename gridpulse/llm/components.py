"""Connected components of a graph held in a table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.llm.tables import map_batches, stored

FEW_LINKS = 20_000  # one task settles what is left below this number


def settle(batches):
    """Every node of the links in a partition with the least one it reaches: old, new."""
    ends = [(b["a"].to_numpy(), b["b"].to_numpy()) for b in batches]
    if ends:
        left, right = (np.concatenate(side) for side in zip(*ends))
        nodes, places = np.unique(np.concatenate((left, right)), return_inverse=True)
        least = least_reachable(nodes, places[: len(left)], places[len(left) :])
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(least)], ["old", "new"])


def connected_components(links: DataFrame) -> DataFrame:
    """Representative of every linked node: node, root.

    ``links`` has long columns a and b, each link in either direction and any
    number of times.  In each round every node joins the least of
    itself and its neighbours, and links are redrawn between the joined nodes
    until none is left.  The first two rounds order nodes by their value, which
    settles stars around a least node at once; later ones by a hash that
    changes with the round, so that long chains shrink by a constant factor as
    well.  The last ``FEW_LINKS`` links are settled in one task, which spares
    many rounds over a handful of rows.  Each round is stored, and nothing is
    gathered on the driver.
    """
    a_less = F.col("a") < F.col("b")
    links = stored(links.where("a != b").select(F.when(a_less, F.col("a")).otherwise(F.col("b")).alias("a"), F.when(a_less, F.col("b")).otherwise(F.col("a")).alias("b")).distinct(), "links")
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while (left_over := links.count()) > FEW_LINKS:
        order = lambda c, turn=turn: F.lit(0) if turn < 2 else F.xxhash64(F.lit(turn), c)
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.struct(order(F.col("b")).alias("order"), F.col("b").alias("node"))).alias("least"))
        own = F.struct(order(F.col("a")).alias("order"), F.col("a").alias("node"))
        joined = stored(least.select(F.col("a").alias("old"), F.least(own, F.col("least"))["node"].alias("new")), "joined_nodes")
        left = joined.select(F.col("old").alias("a"), F.col("new").alias("new_a"))
        right = joined.select(F.col("old").alias("b"), F.col("new").alias("new_b"))
        redrawn = links.join(left, "a").join(right, "b").where("new_a != new_b")
        links = stored(redrawn.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
        roots = follow(roots, joined)
        turn += 1
    return follow(roots, map_batches(links.coalesce(1), settle, "old long, new long")) if left_over else roots


def follow(roots: DataFrame, joined: DataFrame) -> DataFrame:
    """``roots`` (node, root) after the roots in ``joined`` (old, new) moved."""
    moved = roots.join(joined, roots["root"] == joined["old"], "left")
    return stored(moved.select("node", F.coalesce("new", "root").alias("root")), "component_roots")


def in_block_pairs(nodes: DataFrame, blocks: Column) -> DataFrame:
    """Deal nodes into ``blocks`` blocks and give each row once for every pair
    of blocks that its own is part of: block, first, second.

    Grouped by first and second, every two nodes meet in exactly one group,
    which holds two blocks at most.
    """
    dealt = nodes.withColumn("_blocks", blocks.cast("long")).withColumn("block", F.pmod(F.xxhash64("node"), F.col("_blocks")))
    spread = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    return spread.withColumns({"first": F.least("block", "_other"), "second": F.greatest("block", "_other")}).drop("_blocks", "_other")


def least_reachable(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each position the least node reachable by links between positions."""
    least = nodes.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, left, least[right])
        np.minimum.at(least, right, least[left])
        if (least == before).all():
            return least
