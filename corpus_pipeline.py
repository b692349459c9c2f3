"""A corpus from raw documents to training batches: each stage keeps, cuts or repeats what the one before left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import mixing, ngram_join, packing, quality, substring_dedup
from barflow.llm.working import Workspace


def _key(id_column: str, text_key: Column) -> Column:
    return F.xxhash64(F.col(id_column).cast("long"), text_key)


def _own(docs: DataFrame) -> DataFrame:
    """The documents as one struct column, so that no column that a stage adds can clash with theirs."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), _key("doc_id", F.xxhash64("text")).alias("key"))


def _free(name: str, docs: DataFrame) -> str:
    """``name`` with underscores in front until no column has it."""
    while name in docs.columns:
        name = "_" + name
    return name


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or lie far outside their language and source."""
    name = _free("quality", docs)
    return quality.judged(docs, name=name).where(F.col(f"{name}.kept")).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, that of the smallest id; fully repeated rows are kept once."""
    leaders = ngram_join.near_copies(docs).where("leads").select(_key("id", F.col("text_key")).alias("key"))
    return _own(docs).join(leaders, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    cuts = (substring_dedup.without_repeats(docs).where("n_removed > 0")
            .select(_key("id", F.col("text_key")).alias("key"), "kept_text").dropDuplicates(["key"]).withColumn("cut", F.lit(True)))
    changed = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    columns = [F.when(F.col("cut"), changed[c]).otherwise(F.col(f"doc.`{c}`")).alias(c) if c in changed else F.col(f"doc.`{c}`") for c in docs.columns]
    return _own(docs).join(cuts, "key", "left").where("cut is null or kept_text is not null").select(*columns)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target."""
    copies = (mixing.mixed(docs).groupBy(_key("id", F.col("text_key")).alias("key")).agg(F.sum("copies").cast("int").alias("copies"))
              .where("copies > 0"))
    return (_own(docs).dropDuplicates(["key"]).join(copies, "key")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*"))


def batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into batches of similar length."""
    return packing.packed(docs).withColumnRenamed("id", "doc_id")


STAGES = [("quality rules", quality_rules), ("near copies", near_copies), ("repeated passages", repeated_passages),
          ("source weights", source_weights), ("packing", batches)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir), "stage")
        work.release()
    return docs
