"""Parquet and CSV sinks and their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.session import run_dir

# CSV options that make a write-then-read the identity on rows: no trimming of
# white space, a null marker distinct from the empty string, quoted fields for
# commas, quotes and line breaks, and microsecond timestamps with their offset.
CSV_NULL = "\\N"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def rebalanced(df: DataFrame, column: str) -> DataFrame:
    """``df`` with the rows of each value of ``column`` in few tasks: small values share one, a large one gets several."""
    return df.sparkSession.sql(f"SELECT /*+ REBALANCE({column}) */ * FROM {{rows}}", rows=df)


def write_parquet(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> None:
    """Write or replace a whole table, whatever overwrite mode the session has."""
    if partition_by:
        df = rebalanced(df, partition_by[0])
    w = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def stored(df: DataFrame, out_dir: str | None, name: str, partition_by=None) -> DataFrame:
    """Write a job's table ``name`` in ``out_dir``, or in a folder of this run, and return it as stored."""
    path = f"{out_dir}/{name}" if out_dir else run_dir(df.sparkSession, name)
    write_parquet(df, path, partition_by)
    return read_parquet(df.sparkSession, path, df.schema).select(*df.columns)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """A headed CSV copy; every value survives a read with ``read_csv``."""
    w = df.write.mode(mode)
    for k, v in CSV_OPTIONS.items():
        if k != "mode":
            w = w.option(k, v)
    w.csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV copy with a declared schema, failing on malformed rows."""
    r = spark.read.schema(schema)
    for k, v in CSV_OPTIONS.items():
        r = r.option(k, v)
    return r.csv(path)
