"""Scoring new bars from a stored feature table, without going back to the landed history.

The table holds every bar with its indicators, its label and what it takes to continue the series after it.  It is stored by
blocks of days and buckets of symbols, so an update reads and rewrites only the blocks that new bars touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow import schemas
from barflow.functions.scalar import day_number
from barflow.operators import features as feat
from barflow.operators import merge
from barflow.operators import models as mdl
from barflow.plans import tables
from barflow.session import materialize
from barflow.sources.store import PartitionedTable

BLOCK_DAYS = 32
SYMBOL_BUCKETS = 16
_DOUBLES = [*feat.BASE_OUT, "close_next"]
FEATURES = T.StructType([
    *schemas.BARS.fields, *[T.StructField(c, T.DoubleType()) for c in _DOUBLES], T.StructField("target", T.IntegerType()),
    T.StructField("state_seq", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in ("state_ema_5", "state_ema_10", "state_gain", "state_loss")],
    T.StructField("state_back", T.TimestampType())])
SCORES = T.StructType([*schemas.BARS.fields[:2], T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.IntegerType())])


def _block(ts: str):
    return F.floor(day_number(ts) / F.lit(BLOCK_DAYS))


def _bucket():
    return F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_BUCKETS))


def _part(df: DataFrame):
    return (_block("datetime") * F.lit(SYMBOL_BUCKETS) + _bucket()).cast("long")


def feature_table(spark: SparkSession, state_dir: str) -> PartitionedTable:
    """The stored feature table of a folder."""
    return PartitionedTable(spark, f"{state_dir}/features_1min", FEATURES, _part)


def score_table(spark: SparkSession, state_dir: str) -> PartitionedTable:
    """The stored scores of a folder, one row for each bar."""
    return PartitionedTable(spark, f"{state_dir}/scores", SCORES, _part)


def start_feature_table(spark: SparkSession, bars: DataFrame, state_dir: str) -> None:
    """Build the stored feature table from a whole history of clean bars."""
    table = feature_table(spark, state_dir)
    rows = materialize(feat.base_features(bars, with_state=True))
    table.rewrite(rows, table.parts_of(rows))


def _before(table: PartitionedTable, starts: DataFrame) -> DataFrame:
    """The last stored row of each symbol before its ``_t0``.  Older blocks are read only for symbols silent in recent ones."""
    def last(known, wanted):
        rows = known.join(wanted, "symbol").where(F.col("datetime") < F.col("_t0"))
        return rows.groupBy("symbol").agg(F.max_by(F.struct("datetime", "close", *feat.STATE_COLUMNS), "datetime").alias("_s")).select("symbol", "_s.*")

    first, final = starts.agg(F.min(_block("_t0")), F.max(_block("_t0"))).first()
    recent = materialize(last(table.read(where=lambda p: F.floor(p / SYMBOL_BUCKETS).between(first - 1, final)), starts))
    silent = starts.join(recent, "symbol", "left_anti")
    return recent.unionByName(last(table.read(where=lambda p: F.floor(p / SYMBOL_BUCKETS) < first - 1), silent))


def extend_features(table: PartitionedTable, bars: DataFrame) -> DataFrame:
    """Continue the stored series with ``bars`` and return the new rows.

    Each symbol resumes from the row stored before its first new bar; rows from there on are replaced.  That earlier row gains
    its next close and label.  Repeating an update changes nothing.
    """
    starts = materialize(bars.groupBy("symbol").agg(F.min("datetime").alias("_t0"), F.min_by("close", "datetime").alias("_next")))
    if not starts.limit(1).count():
        return table.read([])
    resumed = materialize(_before(table, starts.select("symbol", "_t0")))
    plan = materialize(starts.join(resumed.drop("datetime", "close"), "symbol", "left").withColumns({
        "_first": F.coalesce(F.col("state_seq") + 1, F.lit(0)), "_from": F.coalesce("state_back", "_t0")}))
    since = plan.agg(F.min(_block("_from"))).first()[0]
    warm = (table.read(where=lambda p: F.floor(p / SYMBOL_BUCKETS) >= since).join(plan.select("symbol", "_from", "_t0"), "symbol")
            .where((F.col("datetime") >= F.col("_from")) & (F.col("datetime") < F.col("_t0"))).select(*schemas.BAR_COLUMNS))
    rows = warm.unionByName(bars.select(*schemas.BAR_COLUMNS)).join(plan.select("symbol", "_t0", "_first"), "symbol")
    fresh = materialize(feat.base_features(rows, start="_t0", first_seq="_first", initial=plan.where(F.col("state_seq").isNotNull()), with_state=True))
    parts = sorted(set(table.parts_of(fresh)) | set(table.parts_of(resumed)))
    stored = table.read(parts).join(plan.select("symbol", "_t0", "_next"), "symbol", "left")
    ends = resumed.select("symbol", "datetime", F.lit(True).alias("_last"))
    kept = stored.where(F.col("_t0").isNull() | (F.col("datetime") < F.col("_t0"))).join(ends, ["symbol", "datetime"], "left").withColumns({
        "close_next": F.when(F.col("_last"), F.col("_next")).otherwise(F.col("close_next")),
        "target": F.when(F.col("_last"), (F.col("_next") > F.col("close")).cast("int")).otherwise(F.col("target"))})
    table.rewrite(kept.select(*FEATURES.fieldNames()).unionByName(fresh.select(*FEATURES.fieldNames())), parts)
    return fresh


def score_new_bars(spark: SparkSession, data_dir: str, state_dir: str, model_dir: str, since: str = "2025-06-01") -> DataFrame:
    """Carry the bars from ``since`` on through the stored feature table of ``state_dir`` and the model saved in ``model_dir``.

    Returns each new bar with its indicators, its probability of an up move and the prediction.  The feature table then covers
    all bars, and the stored score table has one row for each bar scored so far.  Fails if the model's feature list or statistics
    are missing.
    """
    artefact = mdl.load_artefact(spark, model_dir)
    if artefact.scaler is None or artefact.medians is None:
        raise ValueError(f"no statistics at {model_dir}")
    fresh = extend_features(feature_table(spark, state_dir), materialize(tables.clean_bars(spark, data_dir, start=since)))
    scored = materialize(mdl.score(artefact.model, mdl.prepare_with(artefact, fresh), artefact.features).select(*SCORES.fieldNames()))
    scores = score_table(spark, state_dir)
    parts = scores.parts_of(scored)
    scores.rewrite(merge.replace_keys(scores.read(parts), scored, scored, merge.BAR_KEY), parts)
    return fresh.select("symbol", "datetime", "close", *feat.BASE_OUT).join(scored, merge.BAR_KEY)
