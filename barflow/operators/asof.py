"""Joins to the nearest row in time: the last one up to a moment, or the first one from it on.

Both sides are laid over each other in time blocks of each key, so a busy key is spread over as many tasks as it
has blocks.  Inside a block, running windows find the nearest row in either direction.  Where a block holds none, it comes from the
closest block that has rows; only the first and last row of each block are looked at for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.scalar import MICROS_PER_DAY
from barflow.session import materialize

LAST_UP_TO, FIRST_FROM = "last_up_to", "first_from"


def after(moment: str, micros: int) -> Column:
    """The timestamp column ``moment`` moved by so many microseconds."""
    return F.timestamp_micros(F.unix_micros(F.col(moment)) + F.lit(micros))


def attach_nearest(events: DataFrame, rows: DataFrame, by: str, time: str, values: list[str],
                   wanted: dict[str, tuple[Column, str]], block_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``events`` with a struct ``(time, *values)`` of the nearest row of the same ``by`` for each name in ``wanted``.

    ``wanted`` maps a name to a moment (a timestamp over the columns of ``events``) and a direction: ``LAST_UP_TO`` finds the
    last row at or before the moment, ``FIRST_FROM`` the first one at or after it.  The struct is null without such
    a row or moment.  All directions are found in one pass.  ``rows`` is unique on ``by`` and ``time``;
    with several names, equal events are returned once.
    """
    rows = materialize(rows.select(by, time, *[v for v in values]))
    placed = rows.select(F.col(by).alias("_by"), F.unix_micros(time).alias("_at"), F.lit(0).alias("_side"),
                         F.struct(time, *values).alias("_row"))
    # at equal times, rows stand before a search backwards and behind one forwards
    asked = F.array(*[F.struct(F.lit(name).alias("name"), F.unix_micros(moment).alias("at"),
                               F.lit(1 if direction == LAST_UP_TO else -1).alias("side"))
                      for name, (moment, direction) in wanted.items()])
    probes = (events.select(F.col(by).alias("_by"), F.struct(*events.columns).alias("_event"), F.explode(asked).alias("_p"))
              .select("_by", "_event", F.col("_p.name").alias("_name"), F.col("_p.at").alias("_at"), F.col("_p.side").alias("_side")))
    both = placed.unionByName(probes, allowMissingColumns=True).withColumn("_block", F.floor(F.col("_at") / F.lit(block_micros)))

    inside = Window.partitionBy("_by", "_block")
    past = F.last("_row", ignorenulls=True).over(inside.orderBy("_at", "_side").rowsBetween(Window.unboundedPreceding, 0))
    future = F.last("_row", ignorenulls=True).over(inside.orderBy(F.desc("_at"), F.desc("_side")).rowsBetween(Window.unboundedPreceding, 0))
    found = both.withColumns({"_past": past, "_future": future}).where(F.col("_event").isNotNull())

    ends = both.groupBy("_by", "_block").agg(F.max_by("_row", F.when(F.col("_row").isNotNull(), F.col("_at"))).alias("_high"),
                                             F.min_by("_row", F.when(F.col("_row").isNotNull(), F.col("_at"))).alias("_low"))
    blocks = Window.partitionBy("_by")
    earlier = F.last("_high", ignorenulls=True).over(blocks.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    later = F.last("_low", ignorenulls=True).over(blocks.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1))
    around = ends.select("_by", "_block", earlier.alias("_earlier"), later.alias("_later"))
    nearest = F.when(F.col("_side") == 1, F.coalesce("_past", "_earlier")).otherwise(F.coalesce("_future", "_later"))
    matched = found.join(around, ["_by", "_block"], "left").select("_event", "_name", F.when(F.col("_at").isNotNull(), nearest).alias("_nearest"))
    if len(wanted) == 1:
        return matched.select("_event.*", F.col("_nearest").alias(next(iter(wanted))))
    picked = matched.groupBy("_event").agg(*[F.max(F.when(F.col("_name") == name, F.col("_nearest"))).alias(name) for name in wanted])
    return picked.select("_event.*", *wanted)
