"""Mixing sources to target weights by pivotal dependent rounding.

To reach its target, a source needs each of its documents a fractional number of times.  The whole part is taken as it is.
The fractions are rounded in pairs: words move from one document of the pair to the other until one fraction is 0 or 1.  Which
way they move is drawn so that every document keeps its fraction as its chance, and what one loses the other gains, so
the sum of words stays what it was.  The document left open meets the next one.  The last open one of a block meets those of other
blocks in a reduction tree, so each source misses its target by less than one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.working import Workspace

MOST_COPIES = 3
BLOCK = 4096
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``; a row for each source.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on, and share the sum of all sizes.  No target
    exceeds ``MOST_COPIES`` times the source's size; what is cut off goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    capped = (sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1)
              .withColumn("cap", F.col("source_size") * float(MOST_COPIES)))
    # sources reach their cap in the order of cap / weight.  The level is what a unit of weight gets once those before
    # are capped: it rises while more sources need their cap and falls afterwards, so the highest one is right.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = capped.withColumn("level", level).withColumn("level", F.max("level").over(Window.partitionBy()))
    return levels.select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def _settle(block: pd.DataFrame) -> pd.DataFrame:
    """Round the open fractions of a block, all but one.  Large documents come first, so a small one tends to stay open."""
    block = block.sort_values(["size", "draw", "id"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
    size, part, draw = (block[c].to_numpy(float).copy() for c in ("size", "part", "draw"))
    still = block["open"].to_numpy(bool).copy()
    waiting = np.flatnonzero(still)
    first = waiting[0] if len(waiting) else -1
    for other in waiting[1:]:
        up = min((1 - part[first]) * size[first], part[other] * size[other])  # words that the first can gain
        down = min(part[first] * size[first], (1 - part[other]) * size[other])
        moved = up if draw[other] * (up + down) < down else -down
        part[first] += moved / size[first]
        part[other] -= moved / size[other]
        for one in (first, other):
            if min(part[one], 1 - part[one]) < 1e-9:
                part[one], still[one] = round(part[one]), False
        first = first if still[first] else other
    return block.assign(part=part, open=still)


def mixed(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How often the mix takes each document: ``id``, ``text_key``, ``size`` (words), ``source_size``, ``target``, ``copies``.

    A row per input row; ``copies`` is at most ``MOST_COPIES``.  Random draws follow from ids and texts, so equal tables
    give equal mixes.  Null and wordless texts have size 0 and are taken once.  Null sources form one source.
    Fully repeated rows are rounded separately, though in no set order among themselves.
    """
    work = Workspace(docs.sparkSession, "mix")
    sized = work.keep(docs.select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(text_column).alias("text_key"),
        F.col(source_column).alias("source"), F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    goals = work.keep(targets(totals.select("source", "source_size")), "targets")
    counts = goals.join(totals.select(F.col("source").alias("s"), "n_rows"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    key = F.xxhash64("id", "text_key")
    rows = (sized.alias("d").join(counts.alias("g"), F.col("d.source").eqNullSafe(F.col("g.source")))
            .select("d.*", "source_size", "target", "n_rows", share.alias("share"))
            .withColumn("whole", F.floor(F.col("share") + 1e-9))
            .withColumn("part", F.greatest(F.col("share") - F.col("whole"), F.lit(0.0)))
            .withColumn("open", F.col("part") > 1e-9)
            .withColumn("key", key).drop("share"))
    most = totals.agg(F.max("n_rows")).first()[0] or 0

    def draws(turn: int) -> Column:
        return F.pmod(F.xxhash64("key", F.lit("draw"), F.lit(turn)), F.lit(1 << 52)) / float(1 << 52)

    settled, level = None, 0
    while True:
        blocks = F.ceil(F.col("n_rows") / float(BLOCK ** (level + 1)))
        dealt = rows.withColumn("block", F.pmod(F.xxhash64("key", F.lit(level)), blocks)).withColumn("draw", draws(level))
        done = work.keep(dealt.groupBy("source", "block").applyInPandas(_settle, dealt.schema).drop("block"), "settled")
        last = most <= BLOCK ** (level + 1)
        closed = done if last else done.where("not open")
        settled = closed if settled is None else settled.unionByName(closed)
        if last:
            break
        rows, level = done.where("open"), level + 1
    taken = F.when(draws(-1) < F.col("part"), 1).otherwise(0)  # rounds the one document left open in each source
    return settled.select("id", "text_key", "size", "source_size", "target", (F.col("whole") + taken).cast("int").alias("copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table mixed to the weights of its sources."""
    found = mixed(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
