"""Batch-by-batch merges of successive deliveries into the bars and news tables.

Deliveries are the landed rows in file order cut into ten consecutive
batches.  Each batch is one atomic commit of its own rows; a rerun resumes at
the first batch without a commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.operators import merge
from barflow.session import run_dir
from barflow.sources import landed
from barflow.sources.store import BatchMergedTable

NEWS_TABLE = schemas.T.StructType([f for f in schemas.NEWS_ARTICLES.fields if f.name in schemas.NEWS_COLUMNS])


def bars_store(spark: SparkSession, state_dir: str) -> BatchMergedTable:
    """The merged bars table below ``state_dir``: the latest delivery of each symbol and minute."""
    return BatchMergedTable(spark, f"{state_dir}/bars", schemas.BARS, merge.BAR_KEY)


def news_store(spark: SparkSession, state_dir: str) -> BatchMergedTable:
    """The merged news table below ``state_dir``: the latest version of each article and symbol."""
    return BatchMergedTable(spark, f"{state_dir}/news", NEWS_TABLE, merge.NEWS_KEY, ("updated_at",))


def merge_deliveries(batches: DataFrame, table: BatchMergedTable, prepare, key, order=(),
                     count: int = 10) -> DataFrame:
    """Merge ``_batch`` 0 to ``count - 1`` in turn, skipping batches already committed."""
    done = table.latest_version()
    for b in range(count):
        if done is not None and b <= done:
            continue
        changes = prepare(batches.where(F.col("_batch") == b).drop("_batch"))
        table.merge(changes, b, lambda stored, ch: merge.upsert(stored, ch, key, order))
    return table.read()


def upsert_minute_bars(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The bars table after merging ten successive deliveries of minute bars."""
    path = landed.table_path(data_dir, "minute_bars")
    landed.read_landed(spark, data_dir, "minute_bars")
    batches = merge.with_delivery_batches(spark, path, schemas.MINUTE_BARS)
    table = bars_store(spark, state_dir or run_dir(spark, "bars-upsert"))
    return merge_deliveries(batches, table, lambda b: merge.clean_bar_delivery(b)[0], merge.BAR_KEY)


def upsert_news_versions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The news table after merging ten deliveries, keeping the latest version per article and symbol."""
    path = landed.table_path(data_dir, "news_articles")
    landed.read_landed(spark, data_dir, "news_articles")
    batches = merge.with_delivery_batches(spark, path, schemas.NEWS_ARTICLES)
    table = news_store(spark, state_dir or run_dir(spark, "news-upsert"))
    return merge_deliveries(batches, table, merge.news_delivery, merge.NEWS_KEY, order=("updated_at",))
