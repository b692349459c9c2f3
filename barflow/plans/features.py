"""Jobs that build the prepared feature table, peer features and the model datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.scalar import TRAIN_END, VAL_END, utc
from barflow.operators import dataset as ds
from barflow.operators import features as feat
from barflow.operators import news as news_ops
from barflow.operators import peers as peer_ops
from barflow.operators.series import SEQ
from barflow.plans import sql, tables
from barflow.schemas import BAR_COLUMNS, MINUTE_FEATURES, NEWS_MEASURES
from barflow.session import materialize
from barflow.sources import files, landed

MAIN_SYMBOL = tables.MAIN_SYMBOL


def peer_features_30min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling return correlation and spread for every listed (symbol, peer) pair on 30-minute bars."""
    return peer_ops.peer_features(tables.bars_30min(spark, data_dir), landed.peer_pairs(spark, data_dir))


PEER_FEATURES_CTE = """
pairs AS (SELECT DISTINCT symbol, peer FROM peer_pairs),
aligned AS (
  SELECT p.symbol, p.peer, b.datetime, b.close, pb.close AS peer_close
  FROM pairs p JOIN bars_30min b ON b.symbol = p.symbol
  LEFT JOIN bars_30min pb ON pb.symbol = p.peer AND pb.datetime = b.datetime
),
carried AS (
  SELECT *, last_value(peer_close IGNORE NULLS) OVER (PARTITION BY symbol, peer ORDER BY datetime
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
         close / nullif(lag(close) OVER (PARTITION BY symbol, peer ORDER BY datetime), 0) - 1 AS ret
  FROM aligned
),
peer_ret AS (
  SELECT *, c / nullif(lag(c) OVER (PARTITION BY symbol, peer ORDER BY datetime), 0) - 1 AS peer_return FROM carried
),
peer_feat AS (
  SELECT symbol, peer, datetime, peer_close, peer_return,
         CASE WHEN regr_count(peer_return, ret) OVER w = 12
              THEN regr_sxy(peer_return, ret) OVER w
                   / nullif(sqrt(regr_sxx(peer_return, ret) OVER w * regr_syy(peer_return, ret) OVER w), 0)
         END AS corr_12,
         (close - peer_close) / nullif(peer_close, 0) AS spread
  FROM peer_ret
  WINDOW w AS (PARTITION BY symbol, peer ORDER BY datetime ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
)"""

PEER_FEATURES_30MIN_SQL = sql.with_ctes(sql.CLEAN_BARS_CTE, sql.BARS_30MIN_CTE, PEER_FEATURES_CTE) + \
    " SELECT * FROM peer_feat"


def peer_discovery(spark: SparkSession, data_dir: str, peers: int = 2, out_dir: str | None = None) -> DataFrame:
    """The symbols whose 30-minute returns move most closely with each symbol's, out of all that trade."""
    return files.stored(peer_ops.closest_peers(tables.bars_30min(spark, data_dir), peers), out_dir, "closest_peers")


PEER_DISCOVERY_SQL = sql.with_ctes(sql.CLEAN_BARS_CTE, sql.BARS_30MIN_CTE) + """,
moves AS (SELECT symbol, datetime, close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY datetime), 0) - 1 AS move FROM bars_30min),
pairs AS (
  SELECT a.symbol, b.symbol AS peer, count(*) AS n, corr(a.move, b.move) AS corr
  FROM moves a JOIN moves b ON a.datetime = b.datetime AND a.symbol <> b.symbol
  WHERE a.move IS NOT NULL AND b.move IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 12 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move)
)
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY corr DESC, peer) AS INTEGER) AS rank, peer, n, corr
FROM pairs QUALIFY rank <= 2"""


def main_peers(spark: SparkSession, data_dir: str, symbol: str = MAIN_SYMBOL) -> list[str]:
    """The listed peers of a symbol, sorted; read from the small pair reference table."""
    rows = (landed.peer_pairs(spark, data_dir).where(F.col("symbol") == symbol)
            .select("peer").distinct().collect())
    return sorted(r.peer for r in rows)


def prepared_features(spark: SparkSession, data_dir: str, symbol: str = MAIN_SYMBOL) -> DataFrame:
    """The prepared table of one symbol, built from the landed tables."""
    peers = main_peers(spark, data_dir, symbol)
    return prepare(tables.bars_30min(spark, data_dir, [symbol, *peers]), tables.news_buckets_30min(spark, data_dir, [symbol]),
                   landed.peer_pairs(spark, data_dir), symbol, peers)


def prepare(bars: DataFrame, news_buckets: DataFrame, pairs: DataFrame, symbol: str, peers: list[str]) -> DataFrame:
    """Base features with unmasked EMAs, dynamics, volatility, news activity and peer columns.

    Rows with a null anywhere are dropped at the end, after every window ran,
    which removes the last bar, warm-up rows and peer gaps.
    """
    base = feat.base_features(bars.where(F.col("symbol") == symbol), mask_ema=False, keep_seq=True)
    dyn = feat.dynamics(news_ops.join_news(base, news_buckets.where(F.col("symbol") == symbol)))
    wide = peer_ops.pivot_peers(peer_ops.peer_features(bars, pairs.where(F.col("symbol") == symbol)), peers)
    peer_cols = [c for p in peers for c in (f"corr_{p.lower()}", f"spread_{p.lower()}")]
    cols = [*BAR_COLUMNS, *feat.BASE_OUT, *NEWS_MEASURES, "close_next", "target", *feat.PREPARED_EXTRA, *peer_cols]
    return dyn.join(wide, ["symbol", "datetime"], "left").select(*cols).na.drop()


def prepared_features_30min(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The main symbol's prepared 30-minute table, written to its own location."""
    return files.stored(prepared_features(spark, data_dir), out_dir, "prepared_30min", ["symbol"])


PREPARED_CTE = """
prep0 AS (
  SELECT symbol, datetime, open, high, low, close, volume, trade_count, vwap, close_pct_change, sma_5, sma_10,
         ema_5_full AS ema_5, ema_10_full AS ema_10, rsi_14, news_count, avg_headline_len, avg_summary_len,
         avg_sentiment, close_next, target, close_pct_change AS "return", ema_5_full - ema_10_full AS ema_diff
  FROM base_30min WHERE symbol = 'QZV'
),
prep1 AS (
  SELECT *, ema_diff - lag(ema_diff) OVER w AS ema_diff_change, rsi_14 - lag(rsi_14) OVER w AS rsi_change,
         CASE WHEN count("return") OVER w6 = 6 THEN stddev_samp("return") OVER w6 END AS vol_6,
         CASE WHEN count("return") OVER w12 = 12 THEN stddev_samp("return") OVER w12 END AS vol_12,
         "return" - lag("return") OVER w AS return_acc,
         (close - vwap) / nullif(vwap, 0) AS vwap_diff,
         volume / nullif(lag(volume) OVER w, 0) - 1 AS volume_change,
         avg_sentiment - lag(avg_sentiment) OVER w AS news_sentiment_change,
         CAST(news_count > 0 AS INTEGER) AS news_active
  FROM prep0
  WINDOW w AS (PARTITION BY symbol ORDER BY datetime),
         w6 AS (PARTITION BY symbol ORDER BY datetime ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
         w12 AS (PARTITION BY symbol ORDER BY datetime ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
),
prepared AS (
  SELECT * FROM (
    SELECT p.symbol, p.datetime, p.open, p.high, p.low, p.close, p.volume, p.trade_count, p.vwap,
           p.close_pct_change, p.sma_5, p.sma_10, p.ema_5, p.ema_10, p.rsi_14, p.news_count, p.avg_headline_len,
           p.avg_summary_len, p.avg_sentiment, p.close_next, p.target, p."return", p.ema_diff, p.ema_diff_change,
           p.rsi_change, p.vol_6, p.vol_12, p.vol_6 / nullif(p.vol_12, 0) AS vol_ratio, p.return_acc,
           p.vwap_diff, p.volume_change, p.news_sentiment_change, p.news_active,
           a.corr_12 AS corr_wjx, a.spread AS spread_wjx, b.corr_12 AS corr_ykf, b.spread AS spread_ykf
    FROM prep1 p
    LEFT JOIN peer_feat a ON a.symbol = p.symbol AND a.peer = 'WJX' AND a.datetime = p.datetime
    LEFT JOIN peer_feat b ON b.symbol = p.symbol AND b.peer = 'YKF' AND b.datetime = p.datetime)
  WHERE COLUMNS(*) IS NOT NULL
)"""

PREPARED_CTES = (*sql.BASE_30MIN_CTES, PEER_FEATURES_CTE, PREPARED_CTE)
PREPARED_FEATURES_30MIN_SQL = sql.with_ctes(*PREPARED_CTES) + " SELECT * FROM prepared"


# -- model datasets -------------------------------------------------------

def dataset_features(prepared: DataFrame) -> list[str]:
    """Model inputs: every column but keys, label, split and the leaked next close, in table order."""
    return [c for c in prepared.columns if c not in ("symbol", "datetime", "target", "split", "close_next")]


def model_dataset(features: DataFrame, feature_cols, train_end: str = TRAIN_END, val_end: str = VAL_END,
                  require_train: bool = False):
    """Split by time and standardise with per-symbol training statistics.

    Returns ``(dataset, scaler statistics)``.  The dataset has ``symbol,
    datetime, split, target`` and the standardised double features.
    """
    df = materialize(ds.with_split(features.drop("close_next"), train_end, val_end))
    train = df.where(F.col("split") == "train")
    if require_train and not train.limit(1).count():
        raise ValueError("the training split is empty")
    stats = ds.fit_scaler(train, feature_cols)
    out = ds.standardize(df.select("symbol", "datetime", "split", "target", *feature_cols), stats, feature_cols)
    return out.select("symbol", "datetime", "split", "target", *feature_cols), stats


def model_dataset_30min(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The prepared 30-minute table split by time and standardised with training statistics (33 features)."""
    prepared = prepared_features(spark, data_dir)
    cols = dataset_features(prepared)
    out, stats = model_dataset(prepared, cols, require_train=True)
    files.stored(stats, out_dir, "dataset_30min_scaler")
    return files.stored(out, out_dir, "dataset_30min", ["split"])


def model_dataset_1min(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 1-minute base features of all symbols, split and standardised per symbol (13 features)."""
    out, stats = model_dataset(tables.base_features_1min(spark, data_dir), MINUTE_FEATURES)
    files.stored(stats, out_dir, "dataset_1min_scaler")
    return files.stored(out, out_dir, "dataset_1min", ["split"])


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population std of each 1-minute feature per symbol."""
    base = tables.base_features_1min(spark, data_dir)
    train = base.where(F.col("datetime") <= utc(TRAIN_END))
    return ds.fit_scaler(train, MINUTE_FEATURES).select("symbol", "feature", "n", "mean", "std", "scale")


def median_imputation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing standardised 1-minute features with the training median of feature and symbol."""
    data = materialize(model_dataset_1min(spark, data_dir))
    medians = ds.fit_medians(data.where(F.col("split") == "train"), MINUTE_FEATURES)
    medians = files.stored(medians, out_dir, "medians_1min")
    return ds.impute(data, medians, MINUTE_FEATURES).select(*data.columns)


def labels_1min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, split and label of every row of the 1-minute dataset, without its features."""
    labels = feat.direction_labels(tables.clean_bars(spark, data_dir))
    return ds.with_split(labels, TRAIN_END, VAL_END)


def split_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and first and last bar time per symbol and split of the 1-minute dataset."""
    return (labels_1min(spark, data_dir).groupBy("symbol", "split")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("datetime").alias("first_datetime"),
                 F.max("datetime").alias("last_datetime")))


# -- reference SQL for the datasets -------------------------------------------

SPLIT_EXPR = """CASE WHEN datetime <= TIMESTAMP '2023-12-31 00:00:00' THEN 'train'
            WHEN datetime <= TIMESTAMP '2024-12-31 00:00:00' THEN 'val' ELSE 'test' END"""


def _dataset_sql(source: str, features, name: str) -> str:
    stats = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, "
                      f"coalesce(nullif(stddev_pop(CAST({c} AS DOUBLE)), 0), 1) AS s_{c}" for c in features)
    scaled = ", ".join(f"(CAST(d.{c} AS DOUBLE) - st.m_{c}) / st.s_{c} AS {c}" for c in features)
    return f"""
{name}_split AS (SELECT *, {SPLIT_EXPR} AS split FROM {source}),
{name}_stats AS (SELECT symbol, {stats} FROM {name}_split WHERE split = 'train' GROUP BY symbol),
{name} AS (SELECT d.symbol, d.datetime, d.split, d.target, {scaled}
           FROM {name}_split d LEFT JOIN {name}_stats st ON st.symbol = d.symbol)"""


DATASET_30MIN_FEATURES = [
    "open", "high", "low", "close", "volume", "trade_count", "vwap", "close_pct_change", "sma_5", "sma_10",
    "ema_5", "ema_10", "rsi_14", "news_count", "avg_headline_len", "avg_summary_len", "avg_sentiment",
    "return", "ema_diff", "ema_diff_change", "rsi_change", "vol_6", "vol_12", "vol_ratio", "return_acc",
    "vwap_diff", "volume_change", "news_sentiment_change", "news_active", "corr_wjx", "spread_wjx",
    "corr_ykf", "spread_ykf"]

DATASET_30MIN_CTE = _dataset_sql("prepared", [f'"{c}"' if c == "return" else c for c in DATASET_30MIN_FEATURES],
                                 "dataset_30min").replace('m_"return"', "m_return").replace('s_"return"', "s_return")
MODEL_DATASET_30MIN_SQL = sql.with_ctes(*PREPARED_CTES, DATASET_30MIN_CTE) + " SELECT * FROM dataset_30min"

DATASET_1MIN_CTE = _dataset_sql("feat_1min", MINUTE_FEATURES, "dataset_1min")
DATASET_1MIN_CTES = (*sql.BASE_1MIN_CTES, DATASET_1MIN_CTE)
MODEL_DATASET_1MIN_SQL = sql.with_ctes(*DATASET_1MIN_CTES) + " SELECT * FROM dataset_1min"

SPLIT_COVERAGE_SQL = sql.with_ctes(*DATASET_1MIN_CTES) + """
SELECT symbol, split, count(*) AS rows, min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM dataset_1min GROUP BY 1, 2"""

SCALER_STATISTICS_SQL = sql.with_ctes(*sql.BASE_1MIN_CTES) + """,
train AS (SELECT * FROM feat_1min WHERE datetime <= TIMESTAMP '2023-12-31 00:00:00'),
long AS (UNPIVOT (SELECT symbol, open, high, low, close, volume, CAST(trade_count AS DOUBLE) AS trade_count, vwap,
                         close_pct_change, sma_5, sma_10, ema_5, ema_10, rsi_14 FROM train)
         ON COLUMNS(* EXCLUDE (symbol)) INTO NAME feature VALUE value)
SELECT t.symbol, f.feature, count(l.value) AS n, avg(l.value) AS mean, stddev_pop(l.value) AS std,
       coalesce(nullif(stddev_pop(l.value), 0), 1) AS scale
FROM (SELECT DISTINCT symbol FROM train) t
CROSS JOIN (SELECT unnest(['open', 'high', 'low', 'close', 'volume', 'trade_count', 'vwap', 'close_pct_change',
                           'sma_5', 'sma_10', 'ema_5', 'ema_10', 'rsi_14']) AS feature) f
LEFT JOIN long l ON l.symbol = t.symbol AND l.feature = f.feature
GROUP BY 1, 2"""

MEDIAN_IMPUTATION_SQL = sql.with_ctes(*DATASET_1MIN_CTES) + ",\nmed AS (SELECT symbol, " + ", ".join(
    f"median({c}) FILTER (WHERE split = 'train') AS md_{c}" for c in MINUTE_FEATURES) + \
    " FROM dataset_1min GROUP BY symbol)\nSELECT d.symbol, d.datetime, d.split, d.target, " + ", ".join(
    f"coalesce(d.{c}, m.md_{c}) AS {c}" for c in MINUTE_FEATURES) + \
    " FROM dataset_1min d LEFT JOIN med m ON m.symbol = d.symbol"
