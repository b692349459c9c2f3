"""Length buckets with the least padding, and batches of a fixed token budget inside each bucket.

Texts in a batch are padded to the upper bound of their bucket.  Which bounds waste least is found exactly, by dynamic
programming over the histogram of all lengths.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.positions import number_within
from barflow.llm.working import Workspace

LONGEST, BUCKETS, BUDGET = 2048, 16, 65536
WORD = r"[^\x20\x09-\x0D]+"


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` upper bounds, the last being the greatest length, for which padding is least."""
    n = len(lengths)
    if not n:
        return []
    rows, total = np.concatenate([[0], np.cumsum(counts)]), np.concatenate([[0], np.cumsum(counts * lengths)])
    # cost[i, j]: padding if lengths i to j (not included) share a bucket
    cost = lengths[None, :] * (rows[None, 1:] - rows[:-1, None]) - (total[None, 1:] - total[:-1, None]).astype(float)
    cost[np.tril_indices(n, -1)] = np.inf
    best, cuts = cost[0], []
    for _ in range(min(buckets, n) - 1):
        options = np.concatenate([[0.0], best[:-1]])[:, None] + cost
        options[0] = best  # or one bucket less
        cuts.append(options.argmin(axis=0))
        best = options.min(axis=0)
    bounds, end = [], n - 1
    for cut in reversed(cuts):
        if cut[end]:
            bounds.append(int(lengths[end]))
            end = int(cut[end]) - 1
    return sorted([*bounds, int(lengths[end])])


def packed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", longest: int = LONGEST, buckets: int = BUCKETS,
           budget: int = BUDGET) -> DataFrame:
    """Batches for whole texts, measured in words.

    A text of more than ``longest`` words is cut into parts of that length and a rest.  Returns a row per part: ``id``,
    ``part``, ``first_word``, ``length``, ``bucket_length`` (what it is padded to), ``batch`` (counted in each bucket) and
    ``slot``.  A batch takes as many parts as fit into ``budget`` padded words.  Null and wordless texts have nothing to
    pack and no row; repeated rows are packed as often as they occur.
    """
    if not 0 < longest <= budget:
        raise ValueError("a part must fit into the budget")
    spark = docs.sparkSession
    work = Workspace(spark, "packing")
    words = F.regexp_count(text_column, F.lit(WORD))
    sized = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), words.alias("words")).where("words > 0")
    parts = work.keep(
        sized.select("*", F.explode(F.sequence(F.lit(0), F.expr(f"int((words - 1) div {longest})"))).alias("part"))
        .select("id", "text_key", "part", (F.col("part") * longest).alias("first_word"),
                F.least(F.lit(longest), F.col("words") - F.col("part") * longest).alias("length")), "parts")
    histogram = parts.groupBy("length").agg(F.count("*").alias("n")).toPandas().sort_values("length")  # ``longest`` rows at most
    bounds = best_bounds(histogram["length"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64), buckets) or [longest]
    bound = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("length")), 1)
    placed = number_within(parts.withColumn("bucket_length", bound), "bucket_length", F.xxhash64("id", "text_key", "part"), "place")
    room = F.floor(F.lit(budget) / F.col("bucket_length"))
    return placed.select("id", "part", "first_word", "length", "bucket_length", F.floor(F.col("place") / room).alias("batch"),
                         (F.col("place") % room).alias("slot"))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table packed into batches of 65,536 words at most."""
    return packed(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
