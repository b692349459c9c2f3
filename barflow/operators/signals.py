"""Live scoring inputs and order intents: newest bars, snapshot features, entries and exits.

Nothing here places an order; the outputs are intent tables that a broker
adapter can consume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.scalar import utc
from barflow.operators.features import snapshot_indicators
from barflow.schemas import BAR_COLUMNS, MINUTE_FEATURES

AS_OF = "2025-06-30 21:00:00"
LOOKBACK_BARS = 120
ENTRY_THRESHOLD = 0.55
HOLD_MINUTES = 30
SNAPSHOT_FEATURES = ["return", "ema_5", "ema_10", "rsi_14", "volume_change", "vwap_diff"]


def latest_bars(bars: DataFrame, as_of: str = AS_OF, n: int = LOOKBACK_BARS) -> DataFrame:
    """Each symbol's ``n`` newest bars at or before ``as_of``, rank 1 the newest.

    The per-symbol top-n is evaluated partially before the shuffle, so a busy
    symbol ships at most ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("datetime").desc()))
    return (bars.where(F.col("datetime") <= utc(as_of))
            .withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
            .select("symbol", "datetime", "rank", *BAR_COLUMNS[2:]))


def newest_deliveries(landed: DataFrame, as_of: str = AS_OF, n: int = LOOKBACK_BARS) -> DataFrame:
    """The landed rows with a close of each symbol's ``n`` newest times at or before ``as_of``, copies included.

    Copies share a rank, so they need not be removed from the whole history first, and each task ships only its own newest rows.
    """
    rank = F.dense_rank().over(Window.partitionBy("symbol").orderBy(F.col("timestamp").desc()))
    known = landed.where(F.col("close").isNotNull() & (F.col("timestamp") <= utc(as_of)))
    return known.withColumn("_rank", rank).where(F.col("_rank") <= n).drop("_rank")


def snapshot_features(history: DataFrame) -> DataFrame:
    """The newest complete indicator row per symbol of a short recent history."""
    ind = snapshot_indicators(history.select(*BAR_COLUMNS))
    complete = ind.na.drop(subset=SNAPSHOT_FEATURES)
    newest = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("datetime").desc()))
    return (complete.withColumn("_r", newest).where(F.col("_r") == 1)
            .select("symbol", "datetime", *SNAPSHOT_FEATURES))


def align_features(snapshot: DataFrame, features=MINUTE_FEATURES, fill: float | None = 0.0) -> DataFrame:
    """Project rows onto an ordered feature list; a missing feature gets ``fill`` or raises."""
    cols = []
    for c in features:
        if c in snapshot.columns:
            cols.append(F.col(c).cast("double").alias(c))
        elif fill is None:
            raise ValueError(f"feature {c} is missing")
        else:
            cols.append(F.lit(float(fill)).alias(c))
    return snapshot.select("symbol", "datetime", *cols)


def feature_skew(live: DataFrame, training: DataFrame, bars: DataFrame, features=MINUTE_FEATURES) -> DataFrame:
    """How far the values that a model gets live lie from those it was trained on, per symbol and feature.

    ``live`` and ``training`` hold the ``features`` of each ``symbol`` and ``datetime``.  Bars that lack either value
    count in ``bars`` only.
    """
    def compared(c: str) -> F.Column:
        there, here = F.col(f"live.{c}"), F.col(f"training.{c}")
        gap = F.abs(there - here)
        return F.struct(F.lit(c).alias("feature"), F.count(gap).alias("compared"), F.avg(F.when(gap.isNotNull(), there)).alias("mean_live"),
                        F.avg(F.when(gap.isNotNull(), here)).alias("mean_training"), F.avg(gap).alias("mean_abs_diff"), F.max(gap).alias("max_abs_diff"))

    key = ["symbol", "datetime"]
    both = live.select(*key, F.struct(*features).alias("live")).join(training.select(*key, F.struct(*features).alias("training")), key)
    skew = both.groupBy("symbol").agg(F.array(*map(compared, features)).alias("_s")).select("symbol", F.inline("_s"))
    counted = bars.groupBy("symbol").agg(F.count("*").alias("bars")).withColumn("feature", F.explode(F.array(*map(F.lit, features))))
    return (counted.join(skew, ["symbol", "feature"], "left").withColumn("compared", F.coalesce("compared", F.lit(0)))
            .select("symbol", "feature", "bars", "compared", "mean_live", "mean_training", "mean_abs_diff", "max_abs_diff"))


def newest_scores(score_log: DataFrame, model: str, granularity: str, as_of: str = AS_OF) -> DataFrame:
    """Per symbol, the newest scored bar at ``as_of`` and its latest version (larger probability on a tie)."""
    t = utc(as_of)
    rows = score_log.where((F.col("model") == model) & (F.col("granularity") == granularity)
                           & (F.col("scored_at") <= t) & (F.col("bar_start") <= t))
    best = F.max_by(F.struct("bar_start", "probability"), F.struct("bar_start", "scored_at", "probability"))
    return rows.groupBy("symbol").agg(best.alias("_b")).select("symbol", "_b.bar_start", "_b.probability")


def entry_orders(scores: DataFrame, threshold: float = ENTRY_THRESHOLD, qty: int = 1) -> DataFrame:
    """A buy intent for each symbol whose probability is strictly above ``threshold``."""
    return (scores.where(F.col("probability") > threshold)
            .select("symbol", "bar_start", "probability", F.lit("BUY").alias("side"),
                    F.lit(qty).cast("long").alias("qty"), F.lit("day").alias("time_in_force")))


def exit_orders(positions: DataFrame, as_of: str = AS_OF, hold_minutes: int = HOLD_MINUTES) -> DataFrame:
    """A sell intent for each position opened strictly more than ``hold_minutes`` before ``as_of``.

    Identical exported copies count once; a missing or future opening time is
    never due.  The quantity is the whole-share part of the position's size.
    """
    due = F.col("opened_at").isNotNull() & (
        F.col("opened_at") < utc(as_of) - F.expr(f"INTERVAL {int(hold_minutes)} MINUTES"))
    return (positions.where(due)
            .groupBy("account", "symbol").agg(F.first("opened_at").alias("opened_at"), F.first("qty").alias("_q"))
            .select("account", "symbol", "opened_at", F.lit("SELL").alias("side"),
                    F.abs(F.col("_q").cast("long")).alias("qty"), F.lit("day").alias("time_in_force")))


def order_cycle(entries: DataFrame, exits: DataFrame) -> DataFrame:
    """Entries and exits of one cycle in one intent table keyed by ``(kind, account, symbol)``."""
    e = entries.select(F.lit("entry").alias("kind"), F.lit(None).cast("long").alias("account"), "symbol", "side",
                       "qty", "time_in_force", "bar_start", "probability",
                       F.lit(None).cast("timestamp").alias("opened_at"))
    x = exits.select(F.lit("exit").alias("kind"), "account", "symbol", "side", "qty", "time_in_force",
                     F.lit(None).cast("timestamp").alias("bar_start"), F.lit(None).cast("double").alias("probability"),
                     "opened_at")
    return e.unionByName(x)
