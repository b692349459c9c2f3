"""Declared schemas of the landed tables and of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

MINUTE_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
    T.StructField("vwap", T.DoubleType()),
])

IMAGE = T.StructType([T.StructField("size", T.StringType()), T.StructField("url", T.StringType())])

NEWS_ARTICLES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("headline", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("symbols", T.ArrayType(T.StringType())),
    T.StructField("images", T.ArrayType(IMAGE)),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

PEER_PAIRS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("peer", T.StringType()),
])

POSITIONS = T.StructType([
    T.StructField("account", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("side", T.StringType()),
    T.StructField("avg_entry_price", T.DoubleType()),
    T.StructField("opened_at", T.TimestampType()),
    T.StructField("asset_class", T.StringType()),
])

SCORE_LOG = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("granularity", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_start", T.TimestampType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

LANDED = {
    "minute_bars": MINUTE_BARS,
    "news_articles": NEWS_ARTICLES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "peer_pairs": PEER_PAIRS,
    "positions": POSITIONS,
    "score_log": SCORE_LOG,
}

BAR_COLUMNS = ["symbol", "datetime", "open", "high", "low", "close", "volume", "trade_count", "vwap"]

BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("datetime", T.TimestampType()),
    *[f for f in MINUTE_BARS.fields if f.name not in ("symbol", "timestamp")],
])

NEWS_COLUMNS = ["id", "symbol", "created_at", "updated_at", "headline", "summary", "author", "source", "url"]

NEWS_MEASURES = ["news_count", "avg_headline_len", "avg_summary_len", "avg_sentiment"]

BASE_FEATURES = ["close_pct_change", "sma_5", "sma_10", "ema_5", "ema_10", "rsi_14"]

# The ordered model inputs of the 1-minute dataset: raw bar values, then indicators.
MINUTE_FEATURES = ["open", "high", "low", "close", "volume", "trade_count", "vwap",
                   "close_pct_change", "sma_5", "sma_10", "ema_5", "ema_10", "rsi_14"]


def check_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise if a declared column is missing or has another type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{table}: " + "; ".join(problems))
