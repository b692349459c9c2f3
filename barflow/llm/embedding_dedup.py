"""Near-copies among embeddings, found in a forest of random-projection trees.

Each tree halves the vectors again and again at the median of a random direction.  A vector close to a cut goes to both
sides, so neighbours seldom part, and what one tree separates another keeps together.  Only vectors in the same leaf are
compared.  The upper levels are fitted on a bounded sample and sort all vectors into groups; each group grows the rest of its
tree on its own rows.  Links are those pairs whose cosine, in double precision, reaches the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.components import components
from barflow.llm.working import Workspace

TREES, LEAF = 8, 1024
#: The upper levels rest on so many vectors at most, and each of their ends on at least ``LEAST``.
SAMPLE, LEAST = 1 << 16, 32


def _directions(tree: int, level: int, size: int) -> np.ndarray:
    direction = np.random.default_rng([tree, level]).normal(size=size)
    return direction / np.linalg.norm(direction)


def _margin(size: int, cosine: float) -> float:
    """Half of how far apart two vectors at the limit typically lie in a random direction."""
    return float(np.sqrt((2 - 2 * cosine) / size)) / 2


def _split(sides: np.ndarray, cut: float, margin: float) -> tuple[np.ndarray, np.ndarray]:
    return np.flatnonzero(sides <= cut + margin), np.flatnonzero(sides >= cut - margin)


def _cuts(sample: np.ndarray, tree: int, depth: int) -> list[np.ndarray]:
    """Medians of the upper levels: one array per level, in the order of the nodes."""
    nodes, cuts = [np.arange(len(sample))], []
    for level in range(depth):
        sides = sample @ _directions(tree, level, sample.shape[1])
        medians = np.array([np.median(sides[rows]) if len(rows) else 0.0 for rows in nodes])
        cuts.append(medians)
        nodes = [part for rows, cut in zip(nodes, medians) for part in (rows[sides[rows] <= cut], rows[sides[rows] > cut])]
    return cuts


def _dealt(forest: list[list[np.ndarray]], cosine: float):
    """Every vector once for each upper end that it reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                vectors = np.stack(batch.column("vector").to_numpy(zero_copy_only=False))
                margin = _margin(vectors.shape[1], cosine)
                for tree, cuts in enumerate(forest):
                    rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
                    for level, medians in enumerate(cuts):
                        gap = (vectors @ _directions(tree, level, vectors.shape[1]))[rows] - medians[nodes]
                        low, high = gap <= margin, gap >= -margin
                        rows, nodes = np.concatenate([rows[low], rows[high]]), np.concatenate([2 * nodes[low], 2 * nodes[high] + 1])
                    taken = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), tree, np.int32)), pa.array(nodes), taken.column("node"), taken.column("vector")],
                        ["tree", "end", "node", "vector"])

    return run


def _leaves(vectors: np.ndarray, tree: int, level: int, margin: float) -> Iterator[np.ndarray]:
    """Grow the lower levels over the vectors of one end."""
    waiting = [(np.arange(len(vectors)), level)]
    while waiting:
        rows, level = waiting.pop()
        if len(rows) > LEAF:
            sides = vectors[rows] @ _directions(tree, level, vectors.shape[1])
            low, high = _split(sides, float(np.median(sides)), margin)
            if max(len(low), len(high)) < 0.9 * len(rows):
                waiting += [(rows[low], level + 1), (rows[high], level + 1)]
                continue
        yield rows


def _blocks(n: int) -> Iterator[tuple[slice, slice]]:
    """Each two rows of a leaf meet in one of these blocks; a dense leaf that cannot be split has several."""
    for at in range(0, n, LEAF):
        for other in range(at, n, LEAF):
            yield slice(at, at + LEAF), slice(other, other + LEAF)


def _links(vectors: np.ndarray, block: slice, against: slice, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of a block, each once."""
    i, j = np.nonzero(vectors[block] @ vectors[against].T >= cosine)
    i, j = i + block.start, j + against.start
    return i[i < j], j[i < j]


def _joined(top: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``top``, the first row of each row's linked group, after the pairs ``i`` and ``j`` are linked as well."""
    while True:
        a, b = top[i], top[j]
        apart = a != b
        if not apart.any():
            return top
        i, j = i[apart], j[apart]
        np.minimum.at(top, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (top != top[top]).any():
            top = top[top]


def _grouped(cosine: float, upper: int):
    """Each vector with a link in a leaf, the leaf, and one vector of its linked group there: a row per vector, not per link."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        vectors, names, tree = np.stack(group["vector"].to_numpy()), group["node"].to_numpy(), int(group["tree"].iloc[0])
        found = []
        for leaf, rows in enumerate(_leaves(vectors, tree, upper, _margin(vectors.shape[1], cosine))):
            inside, top = vectors[rows], np.arange(len(rows))
            for block, against in _blocks(len(rows)):
                if (top[block] == top[block.start]).all() and (top[against] == top[block.start]).all():
                    continue  # all in one group already
                top = _joined(top, *_links(inside, block, against, cosine))
            linked = np.flatnonzero(np.bincount(top, minlength=len(top))[top] > 1)
            found.append(pd.DataFrame({"node": names[rows[linked]], "leaf": leaf, "top": names[rows[top[linked]]]}))
        return pd.concat(found).assign(tree=tree, end=group["end"].iloc[0])[["tree", "end", "leaf", "node", "top"]]

    return run


def _counted(cosine: float):
    """Rows linked with each vector in the leaves of one end; a pair that shares several leaves counts in the first of them."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for leaf, rows in group.groupby("leaf"):
            vectors, weights = np.stack(rows["vector"].to_numpy()), rows["n"].to_numpy()
            lists = rows["leaves"].to_numpy()
            owner, earlier = np.repeat(np.arange(len(rows)), [len(x) for x in lists]), np.concatenate(lists)
            before = earlier < rows["place"].iloc[0]
            _, column, times = np.unique(earlier[before], return_inverse=True, return_counts=True)
            owner, shared = owner[before], times[column] > 1
            _, column = np.unique(column[shared], return_inverse=True)
            bits = np.zeros((int(column.max(initial=-1)) // 64 + 1, len(rows)), np.uint64)  # a bit for each earlier leaf of a row
            np.bitwise_or.at(bits, (column // 64, owner[shared]), np.uint64(1) << (column % 64).astype(np.uint64))
            others = np.zeros(len(rows), np.int64)
            for block, against in _blocks(len(rows)):
                i, j = _links(vectors, block, against, cosine)
                for word in bits:
                    new = (word[i] & word[j]) == 0
                    i, j = i[new], j[new]
                np.add.at(others, i, weights[j])
                np.add.at(others, j, weights[i])
            found.append(pd.DataFrame({"node": rows["node"].to_numpy(), "others": others}))
        return pd.concat(found)

    return run


def linked_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group what is linked.

    Returns a row per input row: ``id``, ``n_links`` (other rows linked directly), ``component`` (smallest id in the linked
    group, itself included) and ``kept`` (the id is that smallest one).  Null or empty vectors, and those that are zero or hold a
    null or non-finite component, link with nothing, not even with equal ones.  Vectors of different length never link.
    Rows of equal vectors always link, and rows that repeat an id count as rows of their own.
    """
    spark = table.sparkSession
    work = Workspace(spark, "vectors")
    given = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    largest = F.array_max(F.transform("v", F.abs))
    usable = F.coalesce((F.size("v") > 0) & finite & (largest > 0), F.lit(False))
    rows = work.keep(given.withColumn("v", F.when(usable, F.transform("v", lambda x: x / largest + 0.0)))
                     .select("id", "v", F.when(F.col("v").isNotNull(), F.xxhash64("v")).alias("node")), "rows")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    nodes = work.keep(rows.where("v is not null").groupBy("node").agg(F.first("v").alias("v"), F.count("*").alias("n"), F.min("id").alias("first_id"))
                      .select("node", "n", "first_id", F.size("v").alias("size"), F.transform("v", lambda x: x / length).alias("vector")), "nodes")

    groups = None
    for (size, count) in [tuple(r) for r in nodes.groupBy("size").count().collect()]:
        same = nodes.where(F.col("size") == size)
        sample = same.orderBy("node").limit(SAMPLE).select("vector").toPandas()["vector"]  # hashes order the vectors at random
        sample = np.stack(sample.to_numpy())
        depth = int(max(0, np.ceil(np.log2(min(count / (4 * LEAF), len(sample) / LEAST)))))
        forest = [_cuts(sample, tree, depth) for tree in range(TREES)]
        dealt = same.select("node", "vector").mapInArrow(_dealt(forest, cosine), "tree int, end long, node long, vector array<double>")
        found = (dealt.groupBy("tree", "end").applyInPandas(_grouped(cosine, depth), "tree int, end long, leaf long, node long, top long")
                 .withColumn("size", F.lit(size)))
        groups = found if groups is None else groups.unionByName(found)
    if groups is None:
        groups = spark.createDataFrame([], "tree int, end long, leaf long, node long, top long, size int")
    # one number for each leaf, in a fixed order: tree, end, leaf
    place = (F.col("tree").cast("long") * (1 << 24) + F.col("end")) * (1 << 32) + F.col("leaf")
    groups = work.keep(groups.withColumn("place", place), "groups")

    # only vectors with a link are compared again, to count each link once
    linked = groups.groupBy("node").agg(F.collect_list("place").alias("leaves")).join(nodes.select("node", "n", "vector"), "node")
    links = (groups.drop("top").join(linked, "node").groupBy("size", "tree", "end")
             .applyInPandas(_counted(cosine), "node long, others long").groupBy("node").agg(F.sum("others").alias("others")))
    groups = components(work, groups.select(F.col("node").alias("a"), F.col("top").alias("b")))
    named = (nodes.select("node", "n", "first_id").join(links, "node", "left").join(groups, "node", "left")
             .select("node", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "first_id", F.coalesce("component", "node").alias("g")))
    lowest = named.groupBy("g").agg(F.min("first_id").alias("lowest"))
    named = named.join(lowest, "g").select("node", "n_links", "lowest")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("lowest"))
    return (rows.select("id", "node").join(named, "node", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component"),
                    F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the embeddings table linked by a cosine of 0.95 or more."""
    found = linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
