"""Jobs over minute bars: ingest, audit, resampling and base features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import bars as bar_ops
from barflow.plans import sql
from barflow.plans import tables
from barflow.sources import files, landed


def ingest_minute_bars(spark: SparkSession, data_dir: str, symbols=None, start: str = bar_ops.DEFAULT_START,
                       end: str = bar_ops.DEFAULT_END, out_dir: str | None = None) -> DataFrame:
    """Load landed minute bars into the clean bars table keyed by ``(symbol, datetime)``.

    Symbols and the half-open time range are pushed to the scan.  Rows without
    a close go to a quarantine with reason ``null_close``.  The bars
    (partitioned by symbol) and the quarantine are written, each replacing
    earlier output, so a rerun after a stop gives the same rows.
    """
    raw = bar_ops.select_landed(landed.minute_bars(spark, data_dir), symbols, start, end)
    good, bad = bar_ops.clean_minute_bars(raw)
    files.stored(bad, out_dir, "quarantine")
    return files.stored(good, out_dir, "bars", ["symbol"])


INGEST_MINUTE_BARS_SQL = sql.with_ctes(sql.CLEAN_BARS_CTE) + f" SELECT {sql.BAR_COLS} FROM clean_bars"


def quarantined_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct landed minute bars without a close, each with its reason."""
    return bar_ops.clean_minute_bars(landed.minute_bars(spark, data_dir))[1]


BAR_QUARANTINE_SQL = """
SELECT DISTINCT symbol, "timestamp" AT TIME ZONE 'UTC' AS "timestamp", open, high, low, close, volume, trade_count,
       CASE WHEN isnan(vwap) THEN NULL ELSE vwap END AS vwap, 'null_close' AS reason
FROM minute_bars WHERE close IS NULL
"""


def bar_quality_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Defect counts per symbol of the landed minute bars, written beside the bars table."""
    audit = bar_ops.audit_minute_bars(landed.minute_bars(spark, data_dir))
    return files.stored(audit, out_dir, "bar_audit")


BAR_QUALITY_AUDIT_SQL = """
WITH d AS (SELECT symbol, "timestamp", open, high, low, close, volume, trade_count, vwap, count(*) AS n
           FROM minute_bars GROUP BY ALL)
SELECT symbol, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS copies,
       count(DISTINCT "timestamp") AS bars,
       count(*) FILTER (WHERE close IS NULL) AS null_close,
       count(*) FILTER (WHERE vwap IS NULL) AS null_vwap,
       count(*) FILTER (WHERE isnan(vwap)) AS nan_vwap,
       count(*) FILTER (WHERE volume = 0) AS zero_volume,
       count(*) FILTER (WHERE CAST("timestamp" AT TIME ZONE 'UTC' AS TIME) < TIME '14:30:00'
                           OR CAST("timestamp" AT TIME ZONE 'UTC' AS TIME) >= TIME '21:00:00') AS outside_session,
       min("timestamp") AT TIME ZONE 'UTC' AS first, max("timestamp") AT TIME ZONE 'UTC' AS last
FROM d GROUP BY symbol
"""


def resample_bars_30min(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Aggregate the clean minute bars into 30-minute bars per symbol."""
    out = tables.bars_30min(spark, data_dir)
    return files.stored(out, out_dir, "bars_30min", ["symbol"])


RESAMPLE_BARS_30MIN_SQL = sql.with_ctes(sql.CLEAN_BARS_CTE, sql.BARS_30MIN_CTE) + \
    f" SELECT {sql.BAR_COLS} FROM bars_30min"


def base_features_1min(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Return, moving averages, EMAs, RSI and the next-bar label on every clean minute bar."""
    out = tables.base_features_1min(spark, data_dir)
    return files.stored(out, out_dir, "features_1min", ["symbol"])


BASE_FEATURES_1MIN_SQL = sql.with_ctes(*sql.BASE_1MIN_CTES) + \
    f" SELECT {sql.BASE_COLS}, close_next, target FROM feat_1min"


def base_features_30min(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Indicators and label on 30-minute bars joined with the symbol's news buckets."""
    out = tables.base_features_30min(spark, data_dir)
    return files.stored(out, out_dir, "features_30min", ["symbol"])


BASE_FEATURES_30MIN_SQL = sql.with_ctes(*sql.BASE_30MIN_CTES) + f" SELECT {sql.BASE_30MIN_COLS} FROM base_30min"


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running compounded return of each symbol over its 30-minute bars."""
    from barflow.operators.features import cumulative_return as running
    return running(tables.base_features_30min(spark, data_dir))


CUMULATIVE_RETURN_SQL = sql.with_ctes(*sql.BASE_30MIN_CTES) + """
SELECT symbol, datetime,
       exp(sum(ln(1 + coalesce(close_pct_change, 0))) OVER (PARTITION BY symbol ORDER BY datetime)) - 1
         AS cumulative_return
FROM base_30min
"""
