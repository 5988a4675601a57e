"""Near-duplicate embeddings by a forest of random-projection trees.

Every tree splits the space again and again at the median of a random
projection. A vector close to a split goes to both sides, so that near vectors
seldom part, and many trees make up for those that do. Vectors are compared in
the leaves they share, in double precision, and close ones are united.

A vector lies in many leaves, so what travels to them is a short code, a byte for
each component. A code says how far it may be off, which tells for certain where a
vector has no close one. Whole vectors go only to the leaves that are left.

The first splits are fitted on a bounded sample of all vectors. Leaves that hold
many vectors then grow further, each by splits fitted on a sample of its own, so
the number of leaves follows the number of vectors. A leaf whose vectors are mostly
close to many others stays whole: splits would part links, and comparing it costs
in proportion to the links it holds. It is cut into blocks that are compared pair
by pair, so no task holds more than two blocks. Equal vectors are compared once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connect
from shelfwise.llm.tables import keep, read
from shelfwise.udfs import ship_by_value

ship_by_value(__name__)

TREES = 14
#: Vectors that the first splits are fitted on, at most.
SAMPLE = 20_000
#: A node of the sample's tree with at most this many vectors is a leaf.
LEAF = 32
#: Share of the vectors around each split, on either side, that go both ways.
SPILL = 0.08
#: A leaf with more vectors is split further, until about half as many are left.
MOST = 256
#: Vectors that the splits of one such leaf are fitted on, on average.
LEAF_SAMPLE = 512
#: A node is dense, and stays whole, if more than this share of its pairs are close.
DENSE = 0.05
#: Vectors of one leaf that are compared with one another at a time.
BLOCK = 1_500
#: Vectors of one leaf that one task splits, on average.
SPLIT_ROWS = 100_000
#: Leaves of one splitting are numbered below this; each further one appends as many places.
FIRST_LEAVES, LEAVES = 1 << 20, 1 << 10


@dataclass
class Forest:
    """Split nodes of all trees: direction, lower and upper bound of the overlap, and children.

    Children below 0 are leaves: -1 and down in their order. ``dense`` tells which leaves are to stay whole.
    """

    directions: np.ndarray
    bounds: np.ndarray
    children: np.ndarray
    roots: list[int]
    dense: np.ndarray

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaf numbers, several for each row."""
        rows, found = [], []
        todo = [(root, np.arange(len(vectors))) for root in self.roots]
        while todo:
            node, members = todo.pop()
            if not len(members):
                continue
            if node < 0:
                rows.append(members)
                found.append(np.full(len(members), -1 - node))
                continue
            at = vectors[members] @ self.directions[node]
            low, high = self.bounds[node]
            left, right = self.children[node]
            todo += [(left, members[at <= high]), (right, members[at >= low])]
        return np.concatenate(rows), np.concatenate(found)

    def named(self, leaves: np.ndarray, parent: int) -> np.ndarray:
        """Numbers that no leaf of another splitting has; those of dense leaves are negative."""
        return np.where(self.dense[leaves], -1, 1) * (parent + leaves)


def grow_forest(sample: np.ndarray, trees: int = TREES, seed: int = 7, leaf: float = LEAF, least: float = 0.9) -> Forest:
    """Fit the splits of all trees on unit vectors in random order."""
    random = np.random.default_rng(seed)
    directions, bounds, children, dense = [], [], [], []

    def grow(members: np.ndarray) -> int:
        whole = False
        if len(members) > leaf:
            some = sample[members[:128]]
            whole = (some @ some.T >= least).sum() - len(some) > DENSE * len(some) * (len(some) - 1)
            direction = random.standard_normal(sample.shape[1])
            at = sample[members] @ direction
            low, middle, high = np.quantile(at, [0.5 - SPILL, 0.5, 0.5 + SPILL])
            if not whole and at.min() < middle < at.max():
                node = len(directions)
                directions.append(direction)
                bounds.append((low, high))
                children.append(None)
                children[node] = (grow(members[at <= middle]), grow(members[at > middle]))
                return node
            whole = True
        dense.append(whole)
        return -len(dense)

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    shape = (len(directions), sample.shape[1])
    return Forest(
        np.array(directions).reshape(shape), np.array(bounds).reshape(-1, 2), np.array(children, int).reshape(-1, 2), roots, np.array(dense, bool)
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, in double precision, safe for very large and very small components."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pack(vectors: np.ndarray) -> np.ndarray:
    """A code for each vector: how far the code's direction is off at most (4 bytes), and a byte for each component."""
    vectors = unit(vectors)
    steps = np.rint(vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))).astype(np.int8)
    off = np.linalg.norm(vectors - unit(steps), axis=1) + 1e-6 + 1e-7 * vectors.shape[1]  # room for single precision
    return np.hstack([off.astype(np.float32)[:, None].view(np.int8), steps])


def unpack(codes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The unit vectors of codes of one length, and how far each is off at most."""
    rows = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1)
    return unit(rows[:, 4:]), rows[:, :4].copy().view(np.float32)[:, 0]


def pack_vectors(units: DataFrame) -> DataFrame:
    """``unit`` and ``code`` of all ``units`` (unit, embedding)."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for d in np.unique(lengths):
                part = batch.filter(pa.array(lengths == d))
                codes = pa.array([row.tobytes() for row in pack(as_matrix(part["embedding"]))], pa.binary())
                yield pa.RecordBatch.from_arrays([part["unit"], codes], names=["unit", "code"])

    return units.select("unit", "embedding").mapInArrow(packed, "unit bigint, code binary")


def maybe_close(codes: pa.ChunkedArray, least: float) -> np.ndarray:
    """Which rows may have a close one among the others; those that have one always do."""
    vectors, off = unpack(codes)
    vectors = vectors.astype(np.float32)
    most = vectors @ vectors.T + off[:, None] + off
    np.fill_diagonal(most, -1)
    return (most >= least).any(axis=1)


def close_pairs(vectors: np.ndarray, earlier: list[np.ndarray], least: float) -> np.ndarray:
    """Which rows are close and share none of their ``earlier`` leaves, where they would have been found already."""
    close = vectors @ vectors.T >= least
    np.fill_diagonal(close, False)
    some = np.flatnonzero(close.any(axis=1))
    if not len(some):
        return close
    earlier = [earlier[i] for i in some]
    owner = np.repeat(np.arange(len(some)), [len(x) for x in earlier])
    names, column, sizes = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    shared = sizes[column] > 1
    owner, column = owner[shared], column[shared]
    for start in range(0, len(names), 1024):
        here = (column >= start) & (column < start + 1024)
        if here.any():
            member = np.zeros((len(some), 1024), np.float32)
            member[owner[here], column[here] - start] = 1
            close[np.ix_(some, some)] &= member @ member.T == 0
    return close


def split_leaves(places: DataFrame, codes: DataFrame, large: DataFrame, least: float) -> DataFrame:
    """The places (``unit``, ``leaf``) of all vectors in the ``large`` leaves (``leaf``, ``count``) after further splits.

    A leaf's splits are fitted on a sample of it, and its vectors then stream past
    them; those of a very large leaf do so in several tasks.
    """
    members = places.join(large, "leaf")
    draw = F.pmod(F.xxhash64("leaf", "unit"), F.lit(1 << 30)) / float(1 << 30)

    def grow(key: tuple, group: pa.Table) -> pa.Table:
        leaf, count = (x.as_py() for x in key)
        vectors, _ = unpack(group.sort_by("unit")["code"])
        vectors = np.random.default_rng(leaf).permutation(vectors)[: LEAVES - 1]
        tree = grow_forest(vectors, 1, leaf, max(8, MOST / 2 * len(vectors) / count), least)
        return pa.table({"leaf": [leaf], "count": [count], "tree": pa.array([pickle.dumps(vars(tree))], pa.binary())})

    trees = members.filter(draw * F.col("count") < LEAF_SAMPLE).join(codes, "unit").select("leaf", "count", "unit", "code")
    trees = trees.groupBy("leaf", "count").applyInArrow(grow, "leaf bigint, count bigint, tree binary")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("count") / SPLIT_ROWS) - 1))
    trees = trees.select("leaf", parts.alias("part"), F.lit(None).cast("bigint").alias("unit"), F.lit(None).cast("binary").alias("code"), "tree")
    part = F.pmod(F.xxhash64("unit"), F.ceil(F.col("count") / SPLIT_ROWS)).alias("part")
    rows = members.join(codes, "unit").select("leaf", part, "unit", "code", F.lit(None).cast("binary").alias("tree")).unionByName(trees)
    # the tree of a leaf comes first, since nulls do
    rows = rows.repartition("leaf", "part").sortWithinPartitions("leaf", "part", "unit")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            if not batch.num_rows:
                continue
            leaves, is_tree = batch["leaf"].to_numpy(), batch["tree"].is_valid().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(is_tree)
            for start, end in zip([0, *starts], [*starts, batch.num_rows]):
                if start < end and is_tree[start]:
                    tree, start = Forest(**pickle.loads(batch["tree"][start].as_py())), start + 1
                if start < end:
                    part = batch.slice(start, end - start)
                    at, found = tree.leaves(unpack(part["code"])[0])
                    names = tree.named(found, int(leaves[start]) * LEAVES)
                    yield pa.RecordBatch.from_arrays([part["unit"].take(pa.array(at)), pa.array(names)], names=["unit", "leaf"])

    return rows.mapInArrow(placed, "unit bigint, leaf bigint")


def place_vectors(units: DataFrame, least: float = 0.9) -> DataFrame:
    """The leaves of all ``units`` (unit, embedding), as a kept table of ``unit`` and ``leaf``.

    Vectors of one length have trees of their own; those of a rare length share one leaf.
    """
    sizes = units.groupBy(F.size("embedding").alias("d")).count().filter(F.col("count") > BLOCK)
    forests, first = {}, FIRST_LEAVES
    for d in sorted(r.d for r in sizes.collect()):
        sample = units.filter(F.size("embedding") == d).orderBy(F.xxhash64("unit")).limit(SAMPLE).select("embedding").toArrow()
        forest = grow_forest(unit(as_matrix(sample["embedding"].combine_chunks())), least=least)
        forests[d] = (vars(forest), first)
        first += len(forest.dense)
    shared = units.sparkSession.sparkContext.broadcast(forests)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forests = {d: (Forest(**parts), first) for d, (parts, first) in shared.value.items()}
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for d in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == d))
                if d in forests:
                    forest, first = forests[d]
                    rows, found = forest.leaves(unit(as_matrix(part["embedding"])))
                    rows, names = part["unit"].take(pa.array(rows)), forest.named(found, first)
                else:
                    rows, names = part["unit"], np.full(part.num_rows, -(1 << 62) - d)
                yield pa.RecordBatch.from_arrays([rows, pa.array(names, pa.int64())], names=["unit", "leaf"])

    places = keep(units.select("unit", "embedding").mapInArrow(placed, "unit bigint, leaf bigint"), "vector_places")
    codes = pack_vectors(units)
    while True:
        large = places.filter("leaf > 0").groupBy("leaf").count().filter(F.col("count") > MOST)
        large = keep(large, "vector_large_leaves")
        if large.isEmpty():
            return places
        split = split_leaves(places, codes, large, least)
        places = keep(places.join(large, "leaf", "left_anti").select("unit", "leaf").unionByName(split), "vector_places", instead_of=places)


def link_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding) its number of links, its component and whether it stays.

    Two rows link if their embeddings have one length and a cosine of ``least`` or
    more. Null and zero vectors and vectors with null or non-finite components
    link with nothing. Rows with a null id are no partners of others. Of each
    component the smallest id is kept.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = (F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    usable = F.coalesce(usable, F.lit(False))
    table = vectors.select("vec_id", "embedding")
    good = table.filter(usable)
    units = good.groupBy("embedding").agg(F.min("vec_id").alias("unit"), F.count("*").alias("copies"))
    units = keep(units, "vector_units")
    places = place_vectors(units, least)

    def partners(key: tuple, group: pa.Table) -> pa.Table:
        return group.select(["unit", "leaf"]).filter(pa.array(maybe_close(group["code"], least)))

    near = places.filter("leaf > 0").join(pack_vectors(units), "unit").select("leaf", "unit", "code")
    near = near.groupBy("leaf").applyInArrow(partners, "unit bigint, leaf bigint")
    places = keep(near.unionByName(places.filter("leaf < 0")), "vector_partners", instead_of=places)
    indexed = units.join(places.groupBy("unit").agg(F.sort_array(F.collect_list("leaf")).alias("leaves")), "unit")
    indexed = keep(indexed.select("unit", "copies", "embedding", "leaves"), "vector_leaves", instead_of=places)
    sizes = indexed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").count().filter("count > 1")
    sizes = sizes.select("leaf", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    members = indexed.withColumn("leaf", F.explode("leaves")).join(sizes, "leaf")
    # only earlier leaves tell whether a pair was found before
    members = members.withColumn("leaves", F.filter("leaves", lambda x: x < F.col("leaf")))
    members = members.withColumn("block", F.pmod(F.xxhash64("unit"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        _, i, j = (x.as_py() for x in key)
        group = group.combine_chunks()
        ids, copies = group["unit"].to_numpy(), group["copies"].to_numpy()
        earlier = group["leaves"].chunk(0)
        earlier = np.split(earlier.flatten().to_numpy(), np.cumsum(earlier.value_lengths().to_numpy())[:-1])
        close = close_pairs(unit(as_matrix(group["embedding"].chunk(0))), earlier, least)
        if i != j:  # pairs within a block are compared on their own
            block = group["block"].to_numpy()
            close &= block[:, None] != block[None, :]
        links, root = close @ copies, ids.copy()
        left = np.ones(len(ids), bool)
        for start in np.argsort(ids):  # unite what is linked here, from the smallest id on
            if left[start] and links[start]:
                reached, front = np.zeros(len(ids), bool), np.array([start])
                while len(front):
                    reached[front] = True
                    front = np.flatnonzero(close[front].any(axis=0) & ~reached)
                root[reached], left = ids[start], left & ~reached
        some = links > 0
        return pa.table({"unit": ids[some], "links": links[some], "root": root[some]})

    found = members.select("leaf", "i", "j", "unit", "copies", "embedding", "leaves", "block")
    found = found.groupBy("leaf", "i", "j").applyInArrow(compare, "unit bigint, links bigint, root bigint")
    found = keep(found, "vector_links")
    parts = connect(found, "unit", "root").withColumnRenamed("node", "unit")
    links = found.groupBy("unit").agg(F.sum("links").alias("links"))
    result = units.join(links, "unit", "left").join(parts, "unit", "left")
    result = result.select(
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "unit").alias("component_id"),
    )
    linked = good.join(result, "embedding").select("vec_id", "n_links", "component_id")
    alone = table.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return link_vectors(read(spark, data_dir, "embeddings", "vec_id", "embedding"))
