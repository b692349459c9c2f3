"""Positions that pile up from trades until all shares are sold together, and the profit they leave behind.

Which trade opens a position depends on when the one before it closed, so positions form a chain through time.  It is followed
inside days first, from every place where a chain can enter the day.  Few such places exist, as positions close soon, so the days
themselves are then followed in the same way in longer blocks.  No task sees more than one block of a series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.scalar import MICROS_PER_DAY
from barflow.operators.asof import FIRST_FROM, LAST_UP_TO, after, attach_nearest
from barflow.session import materialize

SERIES = ["model", "granularity", "symbol"]
BLOCKS = (MICROS_PER_DAY, 64 * MICROS_PER_DAY)


def _walk(steps: str, start: str) -> Column:
    """Follow ``next`` from ``start`` through an array of steps in ascending ``at``: the steps met, and where the walk leaves."""
    def move(state, step):
        met = step["at"] == state["at"]
        return F.struct(F.when(met, step["next"]).otherwise(state["at"]).alias("at"),
                        F.when(met, F.array_append(state["met"], step["at"])).otherwise(state["met"]).alias("met"))
    return F.aggregate(steps, F.struct(F.col(start).alias("at"), F.array().cast("array<bigint>").alias("met")), move)


def chain(steps: DataFrame, blocks: tuple[int, ...] = BLOCKS) -> DataFrame:
    """The steps (``series``, ``at``) that are met when each series is followed from its first step.

    ``steps`` has one row for each ``series`` and ``at``, and ``next``, the later ``at`` to go on with, or null at the end.
    ``blocks`` are ascending block lengths.
    """
    block = F.floor(F.col("at") / F.lit(blocks[0])) if blocks else F.lit(0)
    steps = steps.withColumn("block", block)
    lists = steps.groupBy("series", "block").agg(F.array_sort(F.collect_list(F.struct("at", "next"))).alias("steps"))
    first = steps.groupBy("series").agg(F.min("at").alias("at"))
    if not blocks:
        walks = lists.join(first, "series").select("series", _walk("steps", "at")["met"].alias("met"))
        return walks.select("series", F.explode("met").alias("at"))
    crossing = steps.where(F.floor(F.col("next") / F.lit(blocks[0])) != F.col("block")).select("series", F.col("next").alias("at"))
    entries = crossing.union(first).distinct().withColumn("block", block)
    walks = materialize(entries.join(lists, ["series", "block"]).select("series", "at", _walk("steps", "at").alias("walk")))
    met = chain(walks.select("series", "at", F.col("walk.at").alias("next")), blocks[1:])
    return walks.join(met, ["series", "at"]).select("series", F.explode("walk.met").alias("at"))


def piled_positions(trades: DataFrame, blocks: tuple[int, ...] = BLOCKS) -> DataFrame:
    """One row per position of each model, bar size and symbol: when it was held, its ``shares``, ``cost`` and ``profit``.

    Every trade with an ``entry_time`` buys one share.  The first one that finds no open position opens one, which closes at
    that trade's exit and takes all trades entering up to then.  Without an exit it stays open, with null profit.  Trades that
    enter at the same bar leave at the same bar.
    """
    series = F.struct(*SERIES)
    buys = materialize(trades.where("entry_time is not null").groupBy(series.alias("series"), "entry_time").agg(
        F.count("*").alias("shares"), F.sum("entry_price").alias("cost"),
        F.first("exit_time").alias("exit_time"), F.first("exit_price").alias("exit_price")))
    followed = attach_nearest(buys.select("series", "entry_time", "exit_time"), buys, "series", "entry_time", [],
                              {"next": (after("exit_time", 1), FIRST_FROM)})
    opened = chain(followed.select("series", F.unix_micros("entry_time").alias("at"),
                                   F.unix_micros("next.entry_time").alias("next")), blocks)
    openings = buys.join(opened.select("series", F.timestamp_micros("at").alias("entry_time")), ["series", "entry_time"])
    held = attach_nearest(buys.select("series", "entry_time", "shares", "cost"), openings, "series", "entry_time",
                          ["exit_time", "exit_price"], {"position": (F.col("entry_time"), LAST_UP_TO)})
    sums = held.groupBy("series", "position").agg(F.sum("shares").alias("shares"), F.sum("cost").alias("cost"))
    return sums.select("series.*", F.col("position.entry_time").alias("opened_at"), F.col("position.exit_time").alias("closed_at"),
                       "shares", "cost", (F.col("shares") * F.col("position.exit_price") - F.col("cost")).alias("profit"))


def with_drawdown(positions: DataFrame, by: list[str]) -> DataFrame:
    """Add ``total``, the profit of all positions of the group closed by ``closed_at``, and ``drawdown``, how far it lies below its peak.

    The peak is at least 0.  Open positions get nulls.  Sums run inside days, and one row per day carries them on.
    """
    day = F.floor(F.unix_micros("closed_at") / F.lit(MICROS_PER_DAY))
    moments = positions.where("closed_at is not null").groupBy(*by, "closed_at").agg(F.sum("profit").alias("_profit")).withColumn("_day", day)
    inside = Window.partitionBy(*by, "_day").orderBy("closed_at").rowsBetween(Window.unboundedPreceding, 0)
    moments = moments.withColumn("_gain", F.sum("_profit").over(inside)).withColumn("_top", F.max("_gain").over(inside))
    earlier = Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy(*by, "_day").agg(F.max_by("_gain", "closed_at").alias("_net"), F.max("_gain").alias("_high"))
            .withColumn("_before", F.coalesce(F.sum("_net").over(earlier), F.lit(0.0)))
            .withColumn("_peak", F.max(F.col("_before") + F.col("_high")).over(earlier)).drop("_net", "_high"))
    total = F.col("_before") + F.col("_gain")
    peak = F.greatest(F.lit(0.0), "_peak", F.col("_before") + F.col("_top"))
    totals = moments.join(days, [*by, "_day"]).select(*by, "closed_at", total.alias("total"), (peak - total).alias("drawdown"))
    return positions.join(totals, [*by, "closed_at"], "left").select(*positions.columns, "total", "drawdown")
