"""Running totals in sorted order over groups of any size.

Rows are dealt to partitions by ranges of (group, order).  Each partition adds up its own rows, and the totals of a group's earlier
partitions come on top.  A group that holds most rows so spreads over many partitions, and no value is compared with others
but by sorting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import materialize


def running_totals(df: DataFrame, by: list[str], order: Column, sums: dict[str, Column]) -> DataFrame:
    """Add a column for each of ``sums``: its total over the group's rows up to this one, and ``<name>_total`` over all.

    Rows must differ in ``by`` and ``order``; count equal ones together first.  Null groups are dropped.
    """
    placed = materialize(df.repartitionByRange(*by, order).withColumn("_part", F.spark_partition_id()))
    parts = placed.groupBy(*by, "_part").agg(*[F.sum(c).alias(f"_s_{name}") for name, c in sums.items()])
    group = Window.partitionBy(*by)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*by, "_part", *[F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums],
                           *[F.sum(f"_s_{name}").over(group).alias(f"{name}_total") for name in sums])
    inside = Window.partitionBy(*by, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (placed.join(offsets, [*by, "_part"])
            .withColumns({name: F.col(f"_o_{name}") + F.sum(c).over(inside) for name, c in sums.items()})
            .drop("_part", *[f"_o_{name}" for name in sums]))
