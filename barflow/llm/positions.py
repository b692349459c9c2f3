"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 4096


def number_within(df: DataFrame, group: str, key: Column, name: str) -> DataFrame:
    """``df`` with a column ``name`` that counts from 0 without gaps in each value of ``group``.

    The order follows the hash ``key``.  It cuts a group into blocks; only the counts of the blocks are summed
    up in one place, so a group that holds most rows is numbered by many tasks.  Rows of equal ``key`` are numbered
    in any order.  ``df`` is read twice and should be a stored table.
    """
    blocked = df.withColumn("_key", key).withColumn("_block", F.pmod("_key", F.lit(BLOCKS)))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (blocked.groupBy(group, "_block").agg(F.count("*").alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = F.row_number().over(Window.partitionBy(group, "_block").orderBy("_key"))
    return (blocked.withColumn("_inside", inside).join(offsets, [group, "_block"])
            .withColumn(name, F.col("_before") + F.col("_inside") - 1).drop("_key", "_block", "_inside", "_before"))
