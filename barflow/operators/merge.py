"""Merging deliveries into keyed tables: latest-wins upserts and delivery batches."""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.scalar import nan_to_null
from barflow.schemas import BAR_COLUMNS, NEWS_COLUMNS

BAR_KEY = ["symbol", "datetime"]
NEWS_KEY = ["id", "symbol"]


def upsert(current: DataFrame, changes: DataFrame, key, order=()) -> DataFrame:
    """One row per key: the row with the greatest ``order`` values, a change winning a tie.

    Both inputs have the same columns.  The merge is a keyed aggregate, so it
    is partial on the map side and spreads a busy symbol over many tasks.
    """
    key = list(key)
    cols = current.columns
    rest = [c for c in cols if c not in key]
    both = (current.withColumn("_pri", F.lit(0)).unionByName(changes.select(*cols).withColumn("_pri", F.lit(1))))
    rank = F.struct(*[F.col(c) for c in order], F.col("_pri"))
    return (both.groupBy(*key).agg(F.max_by(F.struct(*rest), rank).alias("_v"))
            .select(*key, *[F.col(f"_v.{c}").alias(c) for c in rest]).select(*cols))


def replace_keys(current: DataFrame, fresh: DataFrame, affected: DataFrame, key) -> DataFrame:
    """Drop the affected keys from ``current`` and add the recomputed rows for them."""
    key = list(key)
    kept = current.join(affected.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(fresh.select(*current.columns))


def clean_bar_delivery(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bars with a close (NaN vwap as null, renamed time) and the quarantined rows of one delivery."""
    good = (batch.where(F.col("close").isNotNull())
            .withColumn("vwap", nan_to_null("vwap"))
            .withColumnRenamed("timestamp", "datetime")
            .dropDuplicates(BAR_KEY)
            .select(*BAR_COLUMNS))
    bad = (batch.where(F.col("close").isNull()).withColumn("vwap", nan_to_null("vwap"))
           .dropDuplicates().withColumn("reason", F.lit("null_close")))
    return good, bad


def news_delivery(batch: DataFrame) -> DataFrame:
    """The newest row per article and symbol inside one delivery, texts filled."""
    from barflow.operators.news import current_versions
    return current_versions(batch, NEWS_COLUMNS)


def with_delivery_batches(spark: SparkSession, path: str, schema, batches: int = 10) -> DataFrame:
    """Rows of a landed table tagged with ``_batch``: file order cut into near-equal consecutive batches.

    File order is the file path, then the row's position in its file.  Only
    a per-file row count (one row per file) reaches the driver.  A filter on
    ``_batch`` reads only the files that hold rows of the wanted batches.
    """
    rows = (spark.read.schema(schema).parquet(path)
            .select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")))
    counts = sorted((r["_file"], r["count"]) for r in rows.groupBy("_file").count().collect())
    starts = list(accumulate((n for _, n in counts), initial=0))
    total = starts.pop()
    if not total:
        return rows.withColumn("_batch", F.lit(0)).drop("_file", "_row")
    file, row, cut = F.col("_file"), F.col("_row"), []
    for b in range(batches):
        begin, end = -(-b * total // batches), -(-(b + 1) * total // batches)
        if begin < end:
            first, last = bisect_right(starts, begin) - 1, bisect_right(starts, end - 1) - 1
            cut.append(rows.where(file.between(counts[first][0], counts[last][0])
                                  & ((file != counts[first][0]) | (row >= begin - starts[first]))
                                  & ((file != counts[last][0]) | (row < end - starts[last])))
                       .withColumn("_batch", F.lit(b)).drop("_file", "_row"))
    return reduce(DataFrame.unionByName, cut)
