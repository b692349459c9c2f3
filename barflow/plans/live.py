"""Live cycle jobs: recent history, snapshot features, entry and exit intents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import signals
from barflow.operators.bars import clean_minute_bars
from barflow.operators.features import replayed_snapshots
from barflow.plans import features, sql, tables
from barflow.schemas import MINUTE_FEATURES
from barflow.session import run_dir
from barflow.sources import files, landed

DEFAULT_MODEL = "regularized_trees"
DEFAULT_GRANULARITY = "1Min"


def latest_bars(spark: SparkSession, data_dir: str, as_of: str = signals.AS_OF,
                n: int = signals.LOOKBACK_BARS) -> DataFrame:
    """Each symbol's newest ``n`` clean minute bars at ``as_of``."""
    newest = signals.newest_deliveries(landed.minute_bars(spark, data_dir), as_of, n)
    return signals.latest_bars(clean_minute_bars(newest)[0], as_of, n)


def live_snapshot_features(spark: SparkSession, data_dir: str, as_of: str = signals.AS_OF) -> DataFrame:
    """The live indicator row per symbol from its newest 120 bars."""
    return signals.snapshot_features(latest_bars(spark, data_dir, as_of))


def align_live_features(spark: SparkSession, data_dir: str, as_of: str = signals.AS_OF) -> DataFrame:
    """Snapshot rows projected onto the 1-minute model's feature order, absent features as 0.0."""
    return signals.align_features(live_snapshot_features(spark, data_dir, as_of))


def live_training_skew(spark: SparkSession, data_dir: str, n: int = signals.LOOKBACK_BARS) -> DataFrame:
    """What the live job would have given the model at every past bar, against the values in its training table.

    A large difference means that live scores say little, however well the model did in evaluation.
    """
    bars = tables.clean_bars(spark, data_dir)
    live = signals.align_features(replayed_snapshots(bars, n))
    return signals.feature_skew(live, features.median_imputation(spark, data_dir), bars)


def due_entries(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL,
                granularity: str = DEFAULT_GRANULARITY, as_of: str = signals.AS_OF,
                threshold: float = signals.ENTRY_THRESHOLD) -> DataFrame:
    scores = signals.newest_scores(landed.score_log(spark, data_dir), model, granularity, as_of)
    return signals.entry_orders(scores, threshold)


def due_exits(spark: SparkSession, data_dir: str, as_of: str = signals.AS_OF,
              hold_minutes: int = signals.HOLD_MINUTES) -> DataFrame:
    return signals.exit_orders(landed.positions(spark, data_dir), as_of, hold_minutes)


def entry_orders(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL,
                 granularity: str = DEFAULT_GRANULARITY, as_of: str = signals.AS_OF,
                 threshold: float = signals.ENTRY_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """A one-share buy intent per symbol whose newest score is above the threshold, written under the cycle time."""
    due = due_entries(spark, data_dir, model, granularity, as_of, threshold)
    return write_intents(due, out_dir, as_of, "entry_intents")


def exit_orders(spark: SparkSession, data_dir: str, as_of: str = signals.AS_OF,
                hold_minutes: int = signals.HOLD_MINUTES, out_dir: str | None = None) -> DataFrame:
    """A sell intent per position held longer than the holding time at ``as_of``, written under the cycle time."""
    return write_intents(due_exits(spark, data_dir, as_of, hold_minutes), out_dir, as_of, "exit_intents")


def positions_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open quantity and entry value per symbol and side, shorts negative; a position exported twice counts once."""
    return (landed.positions(spark, data_dir).distinct().groupBy("symbol", "side")
            .agg(F.countDistinct(F.struct("account", "symbol")).alias("positions"), F.sum("qty").alias("quantity"),
                 F.sum(F.col("qty") * F.col("avg_entry_price")).alias("entry_value")))


POSITIONS_EXPOSURE_SQL = """
SELECT symbol, side, count(DISTINCT (account, symbol)) AS positions, sum(qty) AS quantity,
       sum(qty * avg_entry_price) AS entry_value
FROM (SELECT DISTINCT * FROM positions) GROUP BY symbol, side"""


def live_order_cycle(spark: SparkSession, data_dir: str, as_of: str = signals.AS_OF,
                     out_dir: str | None = None) -> DataFrame:
    """Entry and exit intents of one cycle, written under the cycle time, so a rerun adds nothing."""
    out = signals.order_cycle(due_entries(spark, data_dir, as_of=as_of), due_exits(spark, data_dir, as_of))
    return write_intents(out, out_dir, as_of)


def live_order_cycles(spark: SparkSession, data_dir: str, times: list[str], out_dir: str) -> None:
    """Run the cycles of several times in order; after a stop, go on at the first that is not finished."""
    for as_of in times:
        if not landed.is_committed(spark, f"{out_dir}/{cycle_folder(as_of)}"):
            live_order_cycle(spark, data_dir, as_of, out_dir)


def cycle_folder(as_of: str, name: str = "intents") -> str:
    return f"{name}/cycle=" + as_of.replace(" ", "T").replace(":", "%3A")  # as Spark writes partition folders


def write_intents(intents: DataFrame, out_dir: str | None, as_of: str, name: str = "intents") -> DataFrame:
    """Replace the intents of one cycle, also by none, and return them; other cycles' partitions stay untouched."""
    return files.stored(intents, out_dir or run_dir(intents.sparkSession, name), cycle_folder(as_of, name))


# -- reference SQL ---------------------------------------------------------------

LATEST_CTE = """
latest_bars AS (
  SELECT symbol, datetime, CAST(rank AS INTEGER) AS rank, open, high, low, close, volume, trade_count, vwap FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) AS rank FROM clean_bars
    WHERE datetime <= TIMESTAMP '2025-06-30 21:00:00') WHERE rank <= 120
)"""

LATEST_BARS_SQL = sql.with_ctes(sql.CLEAN_BARS_CTE, LATEST_CTE) + " SELECT * FROM latest_bars"

SNAPSHOT_CTE = """
snap_seq AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY datetime) - 1 AS rn,
         lag(close) OVER (PARTITION BY symbol ORDER BY datetime) AS prev_close,
         lag(volume) OVER (PARTITION BY symbol ORDER BY datetime) AS prev_volume
  FROM latest_bars
),
snap_rec AS (
  SELECT symbol, rn, close AS e5, close AS e10, CAST(0 AS DOUBLE) AS g, CAST(0 AS DOUBLE) AS l FROM snap_seq WHERE rn = 0
  UNION ALL
  SELECT s.symbol, s.rn, r.e5 + (2.0 / 6.0) * (s.close - r.e5), r.e10 + (2.0 / 11.0) * (s.close - r.e10),
         r.g + (1.0 / 14.0) * (greatest(s.close - s.prev_close, 0) - r.g),
         r.l + (1.0 / 14.0) * (greatest(s.prev_close - s.close, 0) - r.l)
  FROM snap_rec r JOIN snap_seq s ON s.symbol = r.symbol AND s.rn = r.rn + 1
),
snap_rows AS (
  SELECT s.symbol, s.datetime, s.close / nullif(s.prev_close, 0) - 1 AS "return", r.e5 AS ema_5, r.e10 AS ema_10,
         CASE WHEN r.l = 0 THEN NULL ELSE 100 - 100 / (1 + r.g / r.l) END AS rsi_14,
         s.volume / nullif(s.prev_volume, 0) - 1 AS volume_change, (s.close - s.vwap) / nullif(s.vwap, 0) AS vwap_diff
  FROM snap_seq s JOIN snap_rec r ON r.symbol = s.symbol AND r.rn = s.rn
),
snapshot AS (
  SELECT symbol, datetime, "return", ema_5, ema_10, rsi_14, volume_change, vwap_diff FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY datetime DESC) AS k FROM snap_rows
    WHERE COLUMNS(*) IS NOT NULL) WHERE k = 1
)"""

LIVE_SNAPSHOT_FEATURES_SQL = sql.with_ctes(sql.CLEAN_BARS_CTE, LATEST_CTE, SNAPSHOT_CTE) + " SELECT * FROM snapshot"

ALIGN_LIVE_FEATURES_SQL = sql.with_ctes(sql.CLEAN_BARS_CTE, LATEST_CTE, SNAPSHOT_CTE) + """
SELECT symbol, datetime, 0.0 AS open, 0.0 AS high, 0.0 AS low, 0.0 AS close, 0.0 AS volume, 0.0 AS trade_count,
       0.0 AS vwap, 0.0 AS close_pct_change, 0.0 AS sma_5, 0.0 AS sma_10, ema_5, ema_10, rsi_14 FROM snapshot"""

SKEW_CTE = """
numbered AS (
  SELECT *, greatest(rn - 119, 0) AS oldest, greatest(close - prev_close, 0) AS gain, greatest(prev_close - close, 0) AS loss,
         close / nullif(prev_close, 0) + volume / nullif(prev_volume, 0) + (close - vwap) / nullif(vwap, 0) IS NOT NULL AS complete
  FROM (SELECT *, row_number() OVER w - 1 AS rn, lag(close) OVER w AS prev_close, lag(volume) OVER w AS prev_volume
        FROM clean_bars WINDOW w AS (PARTITION BY symbol ORDER BY datetime))
),
histories AS (
  SELECT t.symbol, t.datetime, t.oldest, h.rn, h.complete, sum(h.loss) OVER (PARTITION BY t.symbol, t.datetime ORDER BY h.rn) AS lost
  FROM numbered t JOIN numbered h ON h.symbol = t.symbol AND h.rn > t.oldest AND h.rn <= t.rn
),
newest AS (SELECT symbol, datetime, oldest, max(rn) AS rn FROM histories WHERE complete AND lost > 0 GROUP BY ALL),
smoothed AS (
  SELECT n.symbol, n.datetime,
         sum(h.close * pow(2 / 3.0, n.rn - h.rn) * CASE WHEN h.rn = n.oldest THEN 1 ELSE 1 / 3.0 END) AS ema_5,
         sum(h.close * pow(9 / 11.0, n.rn - h.rn) * CASE WHEN h.rn = n.oldest THEN 1 ELSE 2 / 11.0 END) AS ema_10,
         sum(h.gain * pow(13 / 14.0, n.rn - h.rn)) FILTER (WHERE h.rn > n.oldest) AS g,
         sum(h.loss * pow(13 / 14.0, n.rn - h.rn)) FILTER (WHERE h.rn > n.oldest) AS l
  FROM newest n JOIN numbered h ON h.symbol = n.symbol AND h.rn BETWEEN n.oldest AND n.rn GROUP BY 1, 2
),
live AS (SELECT symbol, datetime, ema_5, ema_10, 100 - 100 / (1 + g / l) AS rsi_14 FROM smoothed),
pairs AS (""" + " UNION ALL ".join(f"""
  SELECT b.symbol, '{c}' AS feature, CASE WHEN l.symbol IS NOT NULL THEN {f"l.{c}" if c in signals.SNAPSHOT_FEATURES else "0.0"} END AS live, t.{c} AS training
  FROM clean_bars b LEFT JOIN live l USING (symbol, datetime) LEFT JOIN training t USING (symbol, datetime)""" for c in MINUTE_FEATURES) + ")"

LIVE_TRAINING_SKEW_SQL = sql.with_ctes(sql.CLEAN_BARS_CTE, f" training AS ({features.MEDIAN_IMPUTATION_SQL})", SKEW_CTE) + """
SELECT symbol, feature, count(*) AS bars, count(live - training) AS compared,
       avg(live) FILTER (WHERE training IS NOT NULL) AS mean_live, avg(training) FILTER (WHERE live IS NOT NULL) AS mean_training,
       avg(abs(live - training)) AS mean_abs_diff, max(abs(live - training)) AS max_abs_diff
FROM pairs GROUP BY 1, 2"""

ENTRY_CTE = """
entries AS (
  SELECT symbol, bar_start AT TIME ZONE 'UTC' AS bar_start, probability, 'BUY' AS side, CAST(1 AS BIGINT) AS qty,
         'day' AS time_in_force FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bar_start DESC, scored_at DESC,
                                 probability DESC NULLS LAST) AS k
    FROM score_log WHERE model = 'regularized_trees' AND granularity = '1Min'
      AND scored_at <= TIMESTAMPTZ '2025-06-30 21:00:00+00' AND bar_start <= TIMESTAMPTZ '2025-06-30 21:00:00+00')
  WHERE k = 1 AND probability > 0.55
)"""

EXIT_CTE = """
exits AS (
  SELECT DISTINCT account, symbol, opened_at AT TIME ZONE 'UTC' AS opened_at, 'SELL' AS side,
         CAST(abs(trunc(qty)) AS BIGINT) AS qty, 'day' AS time_in_force
  FROM positions
  WHERE opened_at IS NOT NULL AND opened_at < TIMESTAMPTZ '2025-06-30 21:00:00+00' - INTERVAL 30 MINUTE
)"""

ENTRY_ORDERS_SQL = "WITH " + ENTRY_CTE + " SELECT * FROM entries"
EXIT_ORDERS_SQL = "WITH " + EXIT_CTE + " SELECT * FROM exits"
LIVE_ORDER_CYCLE_SQL = "WITH " + ENTRY_CTE + "," + EXIT_CTE + """
SELECT 'entry' AS kind, CAST(NULL AS BIGINT) AS account, symbol, side, qty, time_in_force, bar_start, probability,
       CAST(NULL AS TIMESTAMP) AS opened_at FROM entries
UNION ALL
SELECT 'exit', account, symbol, side, qty, time_in_force, NULL, NULL, opened_at FROM exits"""
