"""Trades that logged scores would have led to, and what entry thresholds make of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.scalar import ratio_change
from barflow.operators.asof import FIRST_FROM, after, attach_nearest
from barflow.operators.signals import HOLD_MINUTES

SCORE_KEY = ["model", "granularity", "symbol", "bar_start"]
THRESHOLDS = [k / 100 for k in range(50, 100, 5)]


def first_scores(score_log: DataFrame) -> DataFrame:
    """The score that was known first for each bar; a later rewrite could not have been traded on."""
    return score_log.groupBy(*SCORE_KEY).agg(F.min("scored_at").alias("scored_at"), F.min_by("probability", "scored_at").alias("probability"))


def simulated_trades(signals: DataFrame, bars: DataFrame, hold_minutes: int = HOLD_MINUTES) -> DataFrame:
    """``signals`` with the trade that each would have made: entry, exit and ``return``.

    A trade enters at the open of the first bar from ``scored_at`` on and leaves at the open of the first bar more than
    ``hold_minutes`` after the entry bar.  What lies beyond the last bar is null.  Each bar's exit is found once, however many
    signals enter there.
    """
    prices = bars.select("symbol", "datetime", "open")
    over = after("datetime", hold_minutes * 60_000_000 + 1)
    exits = attach_nearest(prices, prices, "symbol", "datetime", ["open"], {"exit": (over, FIRST_FROM)})
    entered = attach_nearest(signals, exits, "symbol", "datetime", ["open", "exit"], {"entry": (F.col("scored_at"), FIRST_FROM)})
    return entered.select(*signals.columns, F.col("entry.datetime").alias("entry_time"), F.col("entry.open").alias("entry_price"),
                          F.col("entry.exit.datetime").alias("exit_time"), F.col("entry.exit.open").alias("exit_price"),
                          ratio_change(F.col("entry.exit.open"), F.col("entry.open")).alias("return"))


def threshold_report(trades: DataFrame, groups: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """Signals, trades, wins and mean return for each row of ``groups`` and each threshold, lowest first.

    ``trades`` holds the trade of every score.  They are counted once, by how many thresholds they exceed; a threshold's numbers
    are sums from the highest step down to its own.
    """
    by, returned = groups.columns, F.col("return").isNotNull()
    exceeded = sum((F.col("probability") > t).cast("int") for t in thresholds)
    steps = trades.groupBy(*by, exceeded.alias("_step")).agg(
        F.count("*").alias("signals"), F.count_if(returned).alias("trades"), F.count_if(F.col("return") > 0).alias("wins"), F.sum("return").alias("_sum"))
    grid = groups.withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(len(thresholds)))))
    above = Window.partitionBy(*by).orderBy(F.desc("_step")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(*by)
    counted = grid.join(steps, [*by, "_step"], "left").withColumns({
        **{c: F.coalesce(F.sum(c).over(above), F.lit(0)) for c in ("signals", "trades", "wins")},
        "mean_return": F.try_divide(F.sum("_sum").over(above), F.sum("trades").over(above)),
        "all_mean_return": F.try_divide(F.sum("_sum").over(everything), F.sum("trades").over(everything))})
    threshold = F.element_at(F.array(*[F.lit(t) for t in thresholds]), F.col("_step"))
    return counted.where("_step > 0").select(*by, threshold.alias("threshold"), "signals", "trades", "wins", "mean_return", "all_mean_return")
