"""Readers for the landed vendor and broker tables.

Every reader checks the file's schema against the declared one before the scan
and then reads with the declared schema, so only declared columns are read and
filters and projections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files, not one file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job finished writing the table at ``path``."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def version(spark: SparkSession, data_dir: str, name: str) -> list[int]:
    """Time of change, files and bytes of a landed table: they differ once its files do."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(p)
    return [fs.getFileStatus(p).getModificationTime(), size.getFileCount(), size.getLength()]


def read_table(spark: SparkSession, path: str, schema, table: str) -> DataFrame:
    """Read a Parquet table with a declared schema, failing early on a mismatch."""
    schemas.check_schema(spark.read.parquet(path).schema, schema, table)
    return spark.read.schema(schema).parquet(path)


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the landed tables (``minute_bars``, ``news_articles``, ...) of a data folder."""
    return read_table(spark, table_path(data_dir, name), schemas.LANDED[name], name)


def minute_bars(spark, data_dir):
    return read_landed(spark, data_dir, "minute_bars")


def news_articles(spark, data_dir):
    return read_landed(spark, data_dir, "news_articles")


def sentiment_lexicon(spark, data_dir):
    return read_landed(spark, data_dir, "sentiment_lexicon")


def peer_pairs(spark, data_dir):
    return read_landed(spark, data_dir, "peer_pairs")


def positions(spark, data_dir):
    return read_landed(spark, data_dir, "positions")


def score_log(spark, data_dir):
    return read_landed(spark, data_dir, "score_log")
