"""Column expressions shared by the feature, signal and evaluation jobs.

All divisions go through ``try_divide``: a zero or missing divisor gives null
instead of an error (ANSI mode) or an infinity.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Split cut-offs of the model datasets: midnight UTC at the start of each date.
TRAIN_END = "2023-12-31"
VAL_END = "2024-12-31"

# Sentiment bucket edges: negative at or below -0.2, positive at or above 0.2.
NEGATIVE_EDGE = -0.2
POSITIVE_EDGE = 0.2
SENTIMENT_BUCKETS = ["negative", "neutral", "positive"]


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(ts: str) -> Column:
    """A timestamp literal read as UTC, whatever the session time zone."""
    dt = datetime.fromisoformat(ts)
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    micros = int(dt.timestamp()) * 1_000_000 + dt.microsecond
    return F.timestamp_micros(F.lit(micros))


def safe_div(num, den) -> Column:
    return F.try_divide(col(num), col(den))


def ratio_change(cur, prev) -> Column:
    """``cur / prev - 1``; null when ``prev`` is null or zero."""
    return safe_div(cur, prev) - F.lit(1.0)


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def bucket_start(ts, seconds: int) -> Column:
    """Start of the ``seconds``-long bucket holding ``ts``, aligned to UTC midnight."""
    us = F.unix_micros(col(ts))
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, size))


def day_number(ts) -> Column:
    """Days since the epoch in UTC; the block key of per-series scans."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("long")


def micros_of_day(ts) -> Column:
    return F.pmod(F.unix_micros(col(ts)), F.lit(MICROS_PER_DAY))


def text_length(c) -> Column:
    """Length in Unicode code points; missing text counts as 0."""
    return F.length(F.coalesce(col(c), F.lit("")))


def news_active(count) -> Column:
    return (col(count) > 0).cast("int")


def sentiment_bucket(x) -> Column:
    x = col(x)
    return (F.when(x <= NEGATIVE_EDGE, "negative")
            .when(x >= POSITIVE_EDGE, "positive")
            .otherwise("neutral"))


def time_split(ts, train_end: str = TRAIN_END, val_end: str = VAL_END) -> Column:
    """``train`` up to and including ``train_end``, ``val`` up to ``val_end``, else ``test``."""
    ts = col(ts)
    return (F.when(ts <= utc(train_end), "train")
            .when(ts <= utc(val_end), "val")
            .otherwise("test"))


def safe_corr_parts(sxy, sxx, syy) -> Column:
    """Pearson correlation from centred sums; null for a constant side."""
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def safe_corr(x, y) -> Column:
    """Aggregate Pearson correlation that gives null, not an error, on a constant side."""
    x, y = col(x), col(y)
    return safe_corr_parts(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x))
