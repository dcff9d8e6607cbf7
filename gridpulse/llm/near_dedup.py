"""Link documents that share most of their word shingles.

Candidates come from MinHash tables whose keys are pairs of small keys: two
collections of ``SMALL_KEYS`` keys give the square of that number of tables,
so a document needs 48 minimum hashes where separate tables would need 384.
Every link is confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.components import connected_components, in_block_pairs, least_reachable
from gridpulse.llm.shingles import fixed_numbers, mixed, set_digest, shingle_sets
from gridpulse.llm.sieve import build_sieve, passes
from gridpulse.llm.tables import bound_batches, documents, in_batches, map_batches, map_groups, stored

SMALL_KEYS, HASHES_PER_KEY = 8, 3
CENTRES = 2  # nodes of each bucket that all others are compared with
BLOCK = 500  # sets that a task takes from each side
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
FACTORS = fixed_numbers(2 * SMALL_KEYS * HASHES_PER_KEY, 2000)
SKETCHES = pa.schema([
    ("doc_id", pa.int64()), ("text_md5", pa.string()), ("set_id", pa.binary()), ("n_shingles", pa.int64()),
    ("small_keys", pa.list_(pa.int64())),
])
SETS = pa.schema([("set_id", pa.binary()), ("shingles", pa.list_(pa.int64()))])


def small_keys(shingles: np.ndarray) -> list[int]:
    """The two collections of keys, one after the other; each key combines the
    minimum hashes of ``HASHES_PER_KEY`` functions."""
    least = np.array([(shingles * factor).min() for factor in FACTORS], np.uint64).reshape(-1, HASHES_PER_KEY)
    keys = np.zeros(len(least), np.uint64)
    for i in range(HASHES_PER_KEY):
        keys = mixed(keys + least[:, i])
    return keys.view(np.int64).tolist()


def text_md5() -> Column:
    """Tells rows with one doc_id but different texts apart."""
    return F.md5(F.coalesce("text", F.lit(""))).alias("text_md5")


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, text_md5, set_id, n_shingles and small_keys; no set_id without words."""

    def sketch(batches):
        for batch in batches:
            sets = shingle_sets((t.as_py() for t in batch["text"]), size)
            rows = (
                (i.as_py(), md5.as_py(), *((set_digest(s), len(s), small_keys(s)) if len(s) else (None, 0, None)))
                for i, md5, s in zip(batch["doc_id"], batch["text_md5"], sets)
            )
            yield from in_batches(rows, SKETCHES)

    chosen = docs.select("doc_id", text_md5(), "text")
    return map_batches(chosen, sketch, "doc_id long, text_md5 string, set_id binary, n_shingles long, small_keys array<long>")


def table_rows(sets: DataFrame) -> DataFrame:
    """A row for each of a set's table keys: key, node, n_shingles."""
    first, second = F.slice("small_keys", 1, SMALL_KEYS), F.slice("small_keys", SMALL_KEYS + 1, SMALL_KEYS)
    pair = lambda a, i: F.transform(second, lambda b, j: F.xxhash64(i * SMALL_KEYS + j, a, b))
    return sets.select(F.explode(F.flatten(F.transform(first, pair))).alias("key"), "node", "n_shingles")


def similar_sizes(a: Column, b: Column, percent: int) -> Column:
    """Sets whose sizes differ more cannot reach the similarity."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The shingles of the wanted nodes (node, set_id), each set once."""
    sieve = build_sieve(wanted, "set_id")

    def gather(batches):
        bits, sent = sieve.value, set()

        def sets(batch):
            for shingles in shingle_sets((t.as_py() for t in batch["text"]), size):
                set_id = set_digest(shingles)
                if len(shingles) and passes(bits, set_id) and set_id not in sent:
                    sent.add(set_id)
                    yield set_id, shingles.view(np.int64)

        for batch in batches:
            yield from in_batches(sets(batch), SETS)

    found = map_batches(docs.select("text"), gather, "set_id binary, shingles array<long>")
    once = found.groupBy("set_id").agg(F.first("shingles").alias("shingles"))
    return stored(once.join(wanted, "set_id").select("node", "shingles"), "shingle_sets")


def confirm_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough."""

    def compare(batches):
        for batch in batches:
            similar = []
            for a, b in zip(batch["shingles_a"], batch["shingles_b"]):
                a, b = a.values.to_numpy().view(np.uint64), b.values.to_numpy().view(np.uint64)
                places = np.minimum(np.searchsorted(a, b), len(a) - 1)
                common = int((a[places] == b).sum())
                similar.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    both = pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
    return stored(map_batches(both.select("a", "b", "shingles_a", "shingles_b"), compare, "a long, b long"), "confirmed_links")


def open_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one component, with their root."""
    placed = members.drop("root").join(roots, "node", "left")
    placed = stored(placed.select("key", "node", "n_shingles", F.coalesce("root", "node").alias("root")), "placed_members")
    spread = placed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("greatest")).where("least != greatest")
    return stored(placed.join(spread.select("key"), "key"), "open_members")


def centre_pairs(members: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each member with its bucket's centre, if their components differ."""
    order = F.xxhash64(F.lit(turn), "node")
    centres = members.groupBy("key").agg(F.min(F.struct(order, "node", "n_shingles", "root")).alias("centre"))
    a, b = F.col("centre.node"), F.col("node")
    near = similar_sizes(F.col("n_shingles"), F.col("centre.n_shingles"), percent)
    found = members.join(centres, "key").where(near & (F.col("root") != F.col("centre.root")))
    return found.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def compare_block_pair(percent: int):
    """A function of the sets of two blocks, giving links that join what is
    similar: each linked node with the least one it reaches here.

    Pairs are compared if they lie in different components and have a table key
    in common, that is a small key of either collection.
    """

    def compare(key, group):
        _, first, second = (part.as_py() for part in key)
        order = group.sort_by([("block", "ascending"), ("node", "ascending")])
        block, node, root, size = (order[c].to_numpy() for c in ("block", "node", "root", "n_shingles"))
        keys = np.array(order["small_keys"].to_pylist(), np.int64)
        sets = [s.values.to_numpy().view(np.uint64) for s in order["shingles"]]
        begin = int(np.searchsorted(block, first, "right")) if first != second else 0
        links = []
        for i in range(begin if first != second else len(node)):
            after = max(begin, i + 1) if first == second else begin
            near = np.minimum(size[after:], size[i]) * 100 >= np.maximum(size[after:], size[i]) * percent
            equal = keys[after:] == keys[i]
            near &= (root[after:] != root[i]) & equal[:, :SMALL_KEYS].any(axis=1) & equal[:, SMALL_KEYS:].any(axis=1)
            partners = np.flatnonzero(near) + after
            if len(partners):
                every = np.concatenate([sets[j] for j in partners])
                places = np.minimum(np.searchsorted(sets[i], every), size[i] - 1)
                starts = np.cumsum(size[partners]) - size[partners]
                common = np.add.reduceat((sets[i][places] == every).astype(np.int64), starts)
                links += [(i, j) for j in partners[100 * common >= percent * (size[i] + size[partners] - common)]]
        if not links:
            return LINKS.empty_table()
        left, right = np.array(links, np.int64).T
        least = least_reachable(node, left, right)
        return pa.table([node[least < node], least[least < node]], schema=LINKS)

    return compare


def links_between_components(members: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of one bucket that lie in different components.

    Buckets that share a member form a cluster.  Its members are compared block
    against block, so that each pair is looked at once, however many buckets it
    shares, and only links leave a task.
    """
    least = members.groupBy("key").agg(F.min("node").alias("b"))
    clusters = connected_components(members.join(least, "key").select(F.col("node").alias("a"), "b"))
    placed = members.select("node", "root").distinct().join(clusters.toDF("node", "cluster"), "node")
    placed = stored(placed, "clustered_nodes")
    sizes = placed.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    full = placed.join(sizes, "cluster").join(nodes.select("node", "n_shingles", "small_keys"), "node").join(sets, "node")
    paired = in_block_pairs(full, F.col("blocks")).drop("blocks")
    return stored(map_groups(paired, ["cluster", "first", "second"], compare_block_pair(percent), "a long, b long"), "confirmed_links")


def group_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Two documents are linked if the shingles of ``size`` words that both have
    are at least ``percent`` of those that either has.  Returns one row per
    row of ``docs``: doc_id, n_shingles, component_id (the smallest doc_id
    reachable by links), kept and text_md5.  A null text and one without words have no
    shingles and no links; texts shorter than a shingle are one shingle;
    repeated rows are copies of each other.  Other columns are ignored.

    Documents with the same set are one node.  In each table bucket all nodes
    are first compared with a centre, then those in other components with a
    second one.  Nodes that this leaves in different components are
    compared with each other: a large group of near copies costs two
    comparisons per member and bucket, unless much of it is just not similar
    enough.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(sketch_documents(docs, size), "sketches")
    nodes = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min(F.struct("n_shingles", "small_keys")).alias("s"), F.min("doc_id").alias("least_doc"))
    nodes = stored(nodes.select(F.monotonically_increasing_id().alias("node"), "set_id", "least_doc", "s.*"), "distinct_sets")
    rows = table_rows(nodes)
    buckets = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(rows.join(buckets.select("key"), "key").withColumn("root", F.col("node")), "bucket_members")
    candidates = nodes.select("node", "set_id").join(members.select("node").distinct(), "node")
    sets = full_sets(docs, candidates, size)

    links = None
    for turn in range(CENTRES):
        found = confirm_links(stored(centre_pairs(members, turn, percent), "candidate_pairs"), sets, percent)
        links = found if links is None else links.unionAll(found)
        roots = connected_components(links)
        members = open_members(members, roots)
    roots = connected_components(links.unionAll(links_between_components(members, nodes, sets, percent)))

    linked = nodes.join(roots, "node", "left").select("set_id", "least_doc", F.coalesce("root", "node").alias("root"))
    least = linked.groupBy("root").agg(F.min("least_doc").alias("component_id"))
    components = stored(linked.join(least, "root").select("set_id", "component_id"), "set_components")
    return sketches.select("doc_id", "n_shingles", "text_md5", "set_id").join(components, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_md5",
    )


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies."""
    row = F.concat_ws(" ", "doc_id", "text_md5").alias("_row")
    gone = group_near_copies(docs, size, percent).where("NOT kept").select(row).distinct()
    return docs.withColumn("_row", F.concat_ws(" ", "doc_id", text_md5())).join(gone, "_row", "left_anti").drop("_row")


def corpus_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies in the corpus: three-word shingles, 85 % in common."""
    return group_near_copies(documents(spark, tables_dir), size=3, percent=85)
