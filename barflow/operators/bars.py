"""Cleaning, auditing and resampling of price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.scalar import bucket_start, micros_of_day, nan_to_null, utc
from barflow.schemas import BAR_COLUMNS

# Regular session in UTC: 14:30 (inclusive) to 21:00 (exclusive).
SESSION_OPEN_MICROS = (14 * 60 + 30) * 60 * 1_000_000
SESSION_CLOSE_MICROS = 21 * 60 * 60 * 1_000_000

TIME_COLUMNS = ["datetime", "date", "timestamp"]

# The range that the two ingest jobs load unless told otherwise.
DEFAULT_START = "2022-01-01"
DEFAULT_END = "2025-11-22"


def select_landed(raw: DataFrame, symbols=None, start: str | None = None, end: str | None = None,
                  time_col: str = "timestamp") -> DataFrame:
    """Symbol list and half-open time range ``start <= t < end``, each if given; all reach the scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(time_col) >= utc(start))
    if end is not None:
        cond = cond & (F.col(time_col) < utc(end))
    if symbols is not None:
        cond = cond & F.col("symbol").isin(list(symbols))
    return raw.where(cond)


def with_datetime(df: DataFrame) -> DataFrame:
    """Call the time column ``datetime`` and read it as a timestamp, in the session's time zone where a text names none.

    It is the first of ``datetime``, ``date`` and ``timestamp`` that exists; a table with none of them raises.
    """
    found = next((c for c in TIME_COLUMNS if c in df.columns), None)
    if found is None:
        raise ValueError(f"no time column among {', '.join(df.columns)}")
    return df.withColumnRenamed(found, "datetime").withColumn("datetime", F.col("datetime").cast("timestamp"))


def clean_minute_bars(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed minute bars into the clean bars table and a quarantine.

    Bars: one row per distinct symbol and time with a close, the time named
    ``datetime``, NaN vwap as null, other values as delivered.  Repeated
    deliveries are identical copies, so any copy may stand for the key.
    Quarantine: one row per distinct landed row without a close, with a reason.
    """
    good = (with_datetime(raw.where(F.col("close").isNotNull()))
            .dropDuplicates(["symbol", "datetime"])
            .withColumn("vwap", nan_to_null("vwap"))
            .select(*BAR_COLUMNS))
    bad = (raw.where(F.col("close").isNull())
           .withColumn("vwap", nan_to_null("vwap"))
           .dropDuplicates()
           .withColumn("reason", F.lit("null_close")))
    return good, bad


def resample_bars(bars: DataFrame, seconds: int = 1800) -> DataFrame:
    """Aggregate bars into buckets of ``seconds`` labelled by their start.

    First open, highest high, lowest low, last close, summed volume and trade
    count, and the plain (not volume-weighted) mean of vwap.  Only buckets that
    hold a bar appear.  The aggregate is partial on the map side, so each task
    ships at most one row per symbol and bucket.
    """
    return (bars.withColumn("_bucket", bucket_start("datetime", seconds))
            .groupBy("symbol", "_bucket")
            .agg(F.min_by("open", "datetime").alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", F.when(F.col("close").isNotNull(), F.col("datetime"))).alias("close"),
                 F.sum("volume").alias("volume"),
                 F.coalesce(F.sum("trade_count"), F.lit(0)).cast("long").alias("trade_count"),
                 F.avg("vwap").alias("vwap"))
            .withColumnRenamed("_bucket", "datetime")
            .where(F.col("close").isNotNull())
            .select(*BAR_COLUMNS))


def audit_minute_bars(raw: DataFrame) -> DataFrame:
    """Defect counts per symbol of landed minute bars, before any cleaning.

    Rows are counted as landed; the defect counts use distinct rows, so a
    repeated delivery is counted once.
    """
    tod = micros_of_day("timestamp")
    distinct_rows = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n")))
    return (distinct_rows.groupBy("symbol").agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("copies"),
        F.count_distinct("timestamp").alias("bars"),
        F.count_if(F.col("close").isNull()).alias("null_close"),
        F.count_if(F.col("vwap").isNull()).alias("null_vwap"),
        F.count_if(F.isnan("vwap")).alias("nan_vwap"),
        F.count_if(F.col("volume") == 0).alias("zero_volume"),
        F.count_if((tod < SESSION_OPEN_MICROS) | (tod >= SESSION_CLOSE_MICROS)).alias("outside_session"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    ).select("symbol", *[F.col(c).cast("long").alias(c) for c in
                         ["rows", "copies", "bars", "null_close", "null_vwap", "nan_vwap", "zero_volume",
                          "outside_session"]], "first", "last"))
