"""Stable shards by jump consistent hashing: a row's shard follows from its key and the number of shards alone."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.positions import number_within
from barflow.llm.working import Workspace
from barflow.sources.files import rebalanced

SHARDS = 40


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: follow its jumps to ever higher shards and stop at the last one below ``shards``."""
    state = keys.astype(np.uint64)
    at, ahead = np.zeros(len(state), np.int64), np.zeros(len(state), np.float64)
    moving = np.arange(len(state))
    while len(moving):
        at[moving] = ahead[moving].astype(np.int64)
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = np.floor((at[moving] + 1) * (float(1 << 31) / draw))
        moving = moving[ahead[moving] < shards]
    return at


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a 64-bit hash column."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def run(keys: pd.Series) -> pd.Series:
        return pd.Series(jump(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return run(key)


def sharded(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each row goes: ``id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``shard``, ``slot`` and
    ``grown_shard``, its shard if one more were appended.

    Rows of the same id share a shard; rows without an id all go to one.  A null text has no bytes and no checksum.
    Slots count from 0 without gaps in each shard; fully repeated rows take neighbouring slots.
    """
    work = Workspace(docs.sparkSession, "shards")
    key = F.xxhash64(F.col(id_column))
    rows = docs.select(F.col(id_column).alias("id"), (F.coalesce(F.octet_length(text_column), F.lit(0)) + 16).cast("long").alias("size"),
                       F.crc32(F.col(text_column).cast("binary")).alias("text_crc32"),
                       shard_of(key, shards).alias("shard"), shard_of(key, shards + 1).alias("grown_shard"))
    return number_within(work.keep(rows, "rows"), "shard", F.xxhash64("id", "text_crc32"), "slot")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, id_column: str = "doc_id") -> None:
    """Write whole rows as Parquet, a folder ``shard=N`` for each shard; a large shard is written by several tasks."""
    dealt = docs.withColumn("shard", shard_of(F.xxhash64(F.col(id_column)), shards))
    rebalanced(dealt, "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table dealt out over 40 shards."""
    found = sharded(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard",
                        F.col("slot").cast("long"), "grown_shard")
