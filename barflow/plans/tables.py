"""The standard derived tables, built from a folder of landed tables.

Each function takes a session and the folder holding the landed Parquet
tables and returns a lazy DataFrame; the jobs in the sibling modules compose
them.  Defaults follow the library's conventions: all symbols, all
times, 30-minute buckets aligned to UTC midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import bars as bar_ops
from barflow.operators import features as feat
from barflow.operators import news as news_ops
from barflow.sources import landed

BUCKET_SECONDS = 1800
MAIN_SYMBOL = "QZV"


def clean_bars(spark: SparkSession, data_dir: str, symbols=None, start=None, end=None) -> DataFrame:
    raw = bar_ops.select_landed(landed.minute_bars(spark, data_dir), symbols, start, end)
    return bar_ops.clean_minute_bars(raw)[0]


def bars_30min(spark, data_dir, symbols=None) -> DataFrame:
    return bar_ops.resample_bars(clean_bars(spark, data_dir, symbols), BUCKET_SECONDS)


def current_news(spark, data_dir, symbols=None, start=None, end=None,
                 columns=None) -> DataFrame:
    raw = bar_ops.select_landed(landed.news_articles(spark, data_dir), symbols, start, end, "created_at")
    return news_ops.current_versions(raw, columns or news_ops.NEWS_COLUMNS)


def scored_news(spark, data_dir, symbols=None) -> DataFrame:
    return news_ops.score_headlines(current_news(spark, data_dir, symbols),
                                    landed.sentiment_lexicon(spark, data_dir))


def news_buckets_30min(spark, data_dir, symbols=None) -> DataFrame:
    return news_ops.news_buckets(scored_news(spark, data_dir, symbols), BUCKET_SECONDS)


def base_features_1min(spark, data_dir, symbols=None) -> DataFrame:
    return feat.base_features(clean_bars(spark, data_dir, symbols))


def base_features_30min(spark, data_dir, symbols=None) -> DataFrame:
    base = feat.base_features(bars_30min(spark, data_dir, symbols))
    with_news = news_ops.join_news(base, news_buckets_30min(spark, data_dir, symbols))
    cols = [c for c in base.columns if c not in ("close_next", "target")]
    return with_news.select(*cols, *news_ops.NEWS_MEASURES, "close_next", "target")
