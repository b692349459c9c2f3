"""Structured Streaming jobs: continuous ingest, versions, resampling, news buckets, indicators, intents.

Every job reads landed files as a stream with the declared schema and
handles each micro-batch in ``foreachBatch``: the batch is merged into
tables stored by partition (day of the bar, or a hash bucket of a stable
key), and only the partitions the batch touches are read and rewritten.
Every rewrite is recomputed from stored rows plus the batch, so a
micro-batch that is replayed after a restart changes nothing.  Progress
lives in the stream's checkpoint folder.  Derived tables are
recomputed only for the keys a batch touched (bucket, symbol or score key),
which lets late rows, however late, update their results without a
watermark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions.scalar import bucket_start, day_number, text_length
from barflow.operators import bars as bar_ops
from barflow.operators import features as feat
from barflow.operators import merge
from barflow.operators import news as news_ops
from barflow.operators.metrics import latest_scores
from barflow.plans.upserts import NEWS_TABLE
from barflow.session import materialize, run_dir
from barflow.sources import landed
from barflow.sources.store import PartitionedTable

BUCKET_SECONDS = 1800

BARS_30MIN = schemas.BARS
NEWS_BUCKETS = schemas.T.StructType([
    schemas.T.StructField("symbol", schemas.T.StringType()),
    schemas.T.StructField("datetime", schemas.T.TimestampType()),
    schemas.T.StructField("news_count", schemas.T.LongType()),
    schemas.T.StructField("avg_headline_len", schemas.T.DoubleType()),
    schemas.T.StructField("avg_summary_len", schemas.T.DoubleType()),
    schemas.T.StructField("avg_sentiment", schemas.T.DoubleType()),
])
# stored per bucket: the sums behind the means, so a delivery adds and removes contributions
NEWS_BUCKET_SUMS = schemas.T.StructType([
    schemas.T.StructField("symbol", schemas.T.StringType()),
    schemas.T.StructField("datetime", schemas.T.TimestampType()),
    schemas.T.StructField("news_count", schemas.T.LongType()),
    schemas.T.StructField("headline_chars", schemas.T.LongType()),
    schemas.T.StructField("summary_chars", schemas.T.LongType()),
    schemas.T.StructField("sentiment_sum", schemas.T.DoubleType()),
    schemas.T.StructField("batch", schemas.T.LongType()),
])
NEWS_BUCKET_DELTA = schemas.T.StructType(NEWS_BUCKET_SUMS.fields[:-1])
FEATURES = schemas.T.StructType([
    schemas.T.StructField("symbol", schemas.T.StringType()),
    schemas.T.StructField("datetime", schemas.T.TimestampType()),
    *[schemas.T.StructField(c, schemas.T.DoubleType())
      for c in ["close", "close_pct_change", "sma_5", "sma_10", "ema_5", "ema_10", "rsi_14"]],
])
# stored beside each feature row: what resuming the series after that row needs
STORED_FEATURES = schemas.T.StructType([
    *FEATURES.fields,
    schemas.T.StructField("state_seq", schemas.T.LongType()),
    *[schemas.T.StructField(c, schemas.T.DoubleType())
      for c in ["state_ema_5", "state_ema_10", "state_gain", "state_loss"]],
    schemas.T.StructField("state_back", schemas.T.TimestampType()),
])
# stored by stretches of days and symbol bucket: a partition for each day and symbol would make a tiny file of each
FEATURE_DAYS, FEATURE_BUCKETS = 28, 16
# per symbol, the time of its first stored feature row
FIRST_ROWS = schemas.T.StructType([
    schemas.T.StructField("symbol", schemas.T.StringType()),
    schemas.T.StructField("first", schemas.T.TimestampType()),
])
# days before a symbol's first new bar searched for its last stored row before the full history is
ANCHOR_SEARCH_DAYS = 10
SCORES = schemas.T.StructType([
    schemas.T.StructField("model", schemas.T.StringType()),
    schemas.T.StructField("granularity", schemas.T.StringType()),
    schemas.T.StructField("symbol", schemas.T.StringType()),
    schemas.T.StructField("bar_start", schemas.T.TimestampType()),
    schemas.T.StructField("probability", schemas.T.DoubleType()),
    schemas.T.StructField("scored_at", schemas.T.TimestampType()),
])
INTENTS = schemas.T.StructType([
    schemas.T.StructField("symbol", schemas.T.StringType()),
    schemas.T.StructField("bar_start", schemas.T.TimestampType()),
    schemas.T.StructField("probability", schemas.T.DoubleType()),
    schemas.T.StructField("side", schemas.T.StringType()),
    schemas.T.StructField("qty", schemas.T.LongType()),
    schemas.T.StructField("time_in_force", schemas.T.StringType()),
])
QUARANTINE = schemas.T.StructType([*schemas.MINUTE_BARS.fields,
                                   schemas.T.StructField("reason", schemas.T.StringType())])


#: A backlog is merged in batches of at least so many bytes of landed files, and in about four at most.
BATCH_BYTES = 8 << 30


def landed_stream(spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A landed table as a file stream in landing order, with its declared schema enforced.

    Batches are cut by size, not by file.  Each one rewrites the days it touches, so many small files over the same days, merged
    one by one, would rewrite the whole table once for each file.
    """
    landed.read_landed(spark, data_dir, table)
    path = landed.table_path(data_dir, table)
    reader = (spark.readStream.schema(schemas.LANDED[table])
              .option("maxBytesPerTrigger", max(batch_bytes, landed.version(spark, data_dir, table)[2] // 4)))
    if landed.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)


def folder_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    """A landing folder of Parquet files of one table, read in landing order."""
    return (spark.readStream.schema(schemas.LANDED[table])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(folder))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, micro-batch by micro-batch, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


@dataclass
class StreamState:
    """Folders of one streaming job: checkpoint and tables."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, spark, name, schema, part) -> PartitionedTable:
        return PartitionedTable(spark, f"{self.root}/{name}", schema, part)


def _state(spark, state_dir, name):
    return StreamState(state_dir or run_dir(spark, name))


def by_day(column: str):
    """Partition by UTC day of a timestamp column: a bar's or score's day never changes."""
    return lambda df: day_number(F.col(column))


def by_bucket(column: str, buckets: int = 64):
    """Partition by a hash bucket of a stable key column."""
    return lambda df: F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("long")


def by_days_and_bucket(time_column: str, key_column: str, days: int, buckets: int):
    """Partition by stretches of ``days`` UTC days and a hash bucket of a key: ``stretch * buckets + bucket``."""
    return lambda df: (F.floor(day_number(F.col(time_column)) / F.lit(days)) * F.lit(buckets)
                       + F.pmod(F.xxhash64(F.col(key_column)), F.lit(buckets))).cast("long")


# -- bars ---------------------------------------------------------------------------

def bars_table(spark, state: StreamState) -> PartitionedTable:
    return state.table(spark, "bars", schemas.BARS, by_day("datetime"))


def _merge_bars(bars: PartitionedTable, quarantine_root: str | None, batch: DataFrame, batch_id: int):
    """Merge one delivery into the days it touches; returns its clean rows and those days."""
    good, bad = merge.clean_bar_delivery(batch)
    if quarantine_root:
        bad.write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")
    good = materialize(good)
    days = bars.parts_of(good)
    bars.rewrite(merge.upsert(bars.read(days), good, merge.BAR_KEY), days)
    return good, days


def stream_bar_ingest(spark: SparkSession, stream: DataFrame, state: StreamState) -> DataFrame:
    bars = bars_table(spark, state)
    run_available(stream, lambda b, i: _merge_bars(bars, f"{state.root}/quarantine", b, i), state.checkpoint)
    return bars.read()


def streaming_bar_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Continuously merge landed minute bars into the bars table; repeats add nothing, late rows land."""
    state = _state(spark, state_dir, "stream-bars")
    return stream_bar_ingest(spark, landed_stream(spark, data_dir, "minute_bars"), state)


LEDGER = schemas.T.StructType([*[f for f in schemas.BARS.fields if f.name != "close"], schemas.T.StructField("reason", schemas.T.StringType()),
                               schemas.T.StructField("batch_id", schemas.T.LongType())])


def stream_quarantine(spark: SparkSession, stream: DataFrame, state: StreamState) -> DataFrame:
    """Merge a stream of bars and keep a ledger of those without a close, with the batch that first brought each."""
    bars, ledger = bars_table(spark, state), state.table(spark, "quarantine_ledger", LEDGER, by_day("datetime"))
    rest = [c for c in LEDGER.fieldNames() if c not in merge.BAR_KEY]

    def handle(batch, batch_id):
        _merge_bars(bars, None, batch, batch_id)
        seen = materialize(batch.where(F.col("close").isNull()).withColumnRenamed("timestamp", "datetime")
                           .select("*", F.lit("null_close").alias("reason"), F.lit(batch_id).cast("long").alias("batch_id")).drop("close"))
        days = ledger.parts_of(seen)
        first = (ledger.read(days).unionByName(seen).groupBy(*merge.BAR_KEY)
                 .agg(F.min_by(F.struct(*rest), "batch_id").alias("_v")).select(*merge.BAR_KEY, "_v.*"))
        ledger.rewrite(first, days)

    run_available(stream, handle, state.checkpoint)
    return ledger.read()


def streaming_quarantine(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The bars without a close that a continuous ingest set aside, each once, with reason and first batch.

    The ledger lies beside the bars table.  Copies that arrive later, and batches repeated after a stop, leave it as it is.
    """
    return stream_quarantine(spark, landed_stream(spark, data_dir, "minute_bars"), _state(spark, state_dir, "stream-quarantine"))


STREAMING_QUARANTINE_SQL = """
SELECT DISTINCT symbol, "timestamp" AT TIME ZONE 'UTC' AS datetime, open, high, low, volume, trade_count, vwap, 'null_close' AS reason
FROM minute_bars WHERE close IS NULL"""


def stream_bar_resample(spark: SparkSession, stream: DataFrame, state: StreamState) -> DataFrame:
    bars = bars_table(spark, state)
    out = state.table(spark, "bars_30min", BARS_30MIN, by_day("datetime"))

    def handle(batch, batch_id):
        good, days = _merge_bars(bars, None, batch, batch_id)
        touched = good.select("symbol", bucket_start("datetime", BUCKET_SECONDS).alias("datetime")).distinct()
        stored = bars.read(days).withColumn("_b", bucket_start("datetime", BUCKET_SECONDS))
        fresh = bar_ops.resample_bars(
            stored.join(touched.withColumnRenamed("datetime", "_b"), ["symbol", "_b"], "left_semi").drop("_b"),
            BUCKET_SECONDS)
        out.rewrite(merge.replace_keys(out.read(days), fresh, touched, ["symbol", "datetime"]), days)

    run_available(stream, handle, state.checkpoint)
    return out.read()


def streaming_bar_resample_30min(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """30-minute bars kept current as minute bars arrive; a late bar updates its bucket."""
    state = _state(spark, state_dir, "stream-resample")
    return stream_bar_resample(spark, landed_stream(spark, data_dir, "minute_bars"), state)


def _last_stored_rows(table: PartitionedTable, starts: DataFrame, buckets: int) -> DataFrame:
    """Per symbol of ``starts``, the stored state of its last feature row before ``_t0``.

    The days just before the symbols' first new bars are searched first; only
    symbols without a row there (new symbols, or ones silent for longer) are
    looked up in the older days of their own hash buckets.
    """
    def latest(rows):
        stored = rows.join(starts, "symbol").where(F.col("datetime") < F.col("_t0"))
        best = F.max_by(F.struct(*feat.STATE_COLUMNS), F.col("datetime"))
        return stored.groupBy("symbol").agg(best.alias("_s")).select("symbol", "_s.*")

    bounds = starts.agg(F.min(day_number("_t0")).alias("lo"), F.max(day_number("_t0")).alias("hi")).first()
    if bounds.lo is None:
        return latest(table.read(parts=[]))
    lo = bounds.lo - ANCHOR_SEARCH_DAYS
    touched = [r[0] for r in starts.select(F.pmod(F.xxhash64("symbol"), F.lit(buckets)).alias("b"))
               .distinct().collect()]

    def in_days(first, last, keep):
        return lambda p: (F.floor(p / buckets).between(first // FEATURE_DAYS, last // FEATURE_DAYS)
                          & F.pmod(p, F.lit(buckets)).isin(keep))

    recent = latest(table.read(where=in_days(lo, bounds.hi, touched)))
    missing = starts.join(recent, "symbol", "left_anti")
    older = [r[0] for r in missing.select(F.pmod(F.xxhash64("symbol"), F.lit(buckets)).alias("b"))
             .distinct().collect()]
    if not older:
        return recent
    earlier = latest(table.read(where=in_days(-(1 << 40), lo - 1, older)).join(missing.select("symbol"),
                                                                              "symbol", "left_semi"))
    return recent.unionByName(earlier)


@dataclass
class FeatureTables:
    """The bars, their indicators and each symbol's first indicator row, kept current together."""
    bars: PartitionedTable
    features: PartitionedTable
    firsts: PartitionedTable

    @classmethod
    def of(cls, spark, state: StreamState) -> FeatureTables:
        return cls(bars_table(spark, state),
                   state.table(spark, "features_1min", STORED_FEATURES,
                               by_days_and_bucket("datetime", "symbol", FEATURE_DAYS, FEATURE_BUCKETS)),
                   state.table(spark, "feature_first_rows", FIRST_ROWS, by_bucket("symbol", 16)))

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Merge one delivery; returns the recomputed feature rows with their bar columns, None without bars."""
        good, _ = _merge_bars(self.bars, None, batch, batch_id)
        # each touched symbol is recomputed from its earliest delivered bar on
        starts = materialize(good.groupBy("symbol").agg(F.min("datetime").alias("_t0")))
        # only symbols with a stored row before that bar have a state to resume from; the first-row
        # times are updated before the feature rows, so a replay after a stop decides the same way
        known_parts = self.firsts.parts_of(starts)
        known = self.firsts.read(known_parts)
        resumable = materialize(known.join(starts, "symbol").where(F.col("first") < F.col("_t0"))
                                .select("symbol", "_t0"))
        self.firsts.rewrite(known.unionByName(starts.select("symbol", F.col("_t0").alias("first")))
                            .groupBy("symbol").agg(F.min("first").alias("first")), known_parts)
        plan = materialize(
            starts.join(_last_stored_rows(self.features, resumable, FEATURE_BUCKETS), "symbol", "left")
            .withColumn("_first", F.coalesce(F.col("state_seq") + 1, F.lit(0)).cast("long"))
            .withColumn("_from", F.coalesce("state_back", "_t0")))
        first_day = plan.agg(F.min(day_number("_from"))).first()[0]
        if first_day is None:
            return None
        rows = (self.bars.read(where=lambda p: p >= first_day)
                .join(plan.select("symbol", "_t0", "_first", "_from"), "symbol")
                .where(F.col("datetime") >= F.col("_from")).drop("_from"))
        fresh = materialize(feat.base_features(rows, label=False, start="_t0", first_seq="_first",
                                               initial=plan.where(F.col("state_seq").isNotNull()), with_state=True))
        parts = self.features.parts_of(fresh)
        kept = (self.features.read(parts).join(starts, "symbol", "left")
                .where(F.col("_t0").isNull() | (F.col("datetime") < F.col("_t0"))).drop("_t0"))
        self.features.rewrite(kept.unionByName(fresh.select(*STORED_FEATURES.fieldNames())), parts)
        return fresh


def stream_bar_features(spark: SparkSession, stream: DataFrame, state: StreamState) -> DataFrame:
    kept = FeatureTables.of(spark, state)
    run_available(stream, kept.merge, state.checkpoint)
    return kept.features.read().select(*FEATURES.fieldNames())


def streaming_bar_features(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """1-minute indicators of every symbol kept current.

    A micro-batch recomputes each touched symbol only from its earliest
    delivered bar on, resuming from the state stored with the row before it,
    and rewrites only the partitions (four weeks of a symbol bucket) of those rows.
    """
    state = _state(spark, state_dir, "stream-features")
    return stream_bar_features(spark, landed_stream(spark, data_dir, "minute_bars"), state)


# -- news ---------------------------------------------------------------------------

def news_table(spark, state: StreamState) -> PartitionedTable:
    return state.table(spark, "news", NEWS_TABLE, by_day("created_at"))


def _merge_news(news: PartitionedTable, batch: DataFrame, before_write=None):
    """Merge one delivery; returns the delivery's newest versions and the stored rows they may replace.

    ``before_write(changes, replaced)`` runs before the table is rewritten.
    """
    changes = materialize(merge.news_delivery(batch))
    parts = news.parts_of(changes)
    before = news.read(parts)
    replaced = materialize(before.join(changes.select(*merge.NEWS_KEY), merge.NEWS_KEY, "left_semi"))
    if before_write:
        before_write(changes, replaced)
    news.rewrite(merge.upsert(before, changes, merge.NEWS_KEY, ("updated_at",)), parts)
    return changes, replaced


def stream_news_versions(spark: SparkSession, stream: DataFrame, state: StreamState) -> DataFrame:
    news = news_table(spark, state)
    run_available(stream, lambda b, i: _merge_news(news, b), state.checkpoint)
    return news.read()


def streaming_news_versions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The current version of each article and symbol kept from the feed; stale versions never win."""
    state = _state(spark, state_dir, "stream-news")
    return stream_news_versions(spark, landed_stream(spark, data_dir, "news_articles"), state)


def _bucket_contributions(rows: DataFrame, lexicon: DataFrame, sign: int) -> DataFrame:
    """Each article version's share of its bucket's sums, with ``sign`` -1 for a version that leaves."""
    scored = news_ops.score_headlines(rows, lexicon)
    return scored.select(
        "symbol", bucket_start("created_at", BUCKET_SECONDS).alias("datetime"),
        F.lit(sign).cast("long").alias("news_count"),
        (F.lit(sign) * text_length("headline")).cast("long").alias("headline_chars"),
        (F.lit(sign) * text_length("summary")).cast("long").alias("summary_chars"),
        (F.lit(float(sign)) * F.col("sentiment")).alias("sentiment_sum"))


def stream_news_buckets(spark: SparkSession, stream: DataFrame, lexicon: DataFrame, state: StreamState) -> DataFrame:
    news = news_table(spark, state)
    out = state.table(spark, "news_buckets", NEWS_BUCKET_SUMS, by_day("datetime"))
    sums = ["news_count", "headline_chars", "summary_chars", "sentiment_sum"]
    keys = ["symbol", "datetime"]

    def record_delta(path):
        def write(changes, replaced):
            if landed.is_committed(spark, path):
                return
            # the version each delivered key ends with (a stale delivery keeps the stored one)
            winners = merge.upsert(replaced, changes, merge.NEWS_KEY, ("updated_at",))
            (_bucket_contributions(winners, lexicon, 1)
             .unionByName(_bucket_contributions(replaced, lexicon, -1))
             .groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
             .write.mode("overwrite").parquet(path))
        return write

    def handle(batch, batch_id):
        # the delta is committed before the news table changes, so a replay after a stop reuses it
        path = f"{state.root}/news_bucket_deltas/batch={batch_id}"
        _merge_news(news, batch, record_delta(path))
        delta = spark.read.schema(NEWS_BUCKET_DELTA).parquet(path)
        days = out.parts_of(delta)
        stored = out.read(days)
        both = stored.alias("s").join(delta.alias("d"), keys, "full_outer")
        done = F.coalesce(F.col("s.batch"), F.lit(-1)) >= batch_id
        applied = F.col("d.news_count").isNotNull() & ~done
        merged = both.select(
            *keys,
            *[F.when(applied, F.coalesce(F.col(f"s.{c}"), F.lit(0)) + F.col(f"d.{c}"))
              .otherwise(F.col(f"s.{c}")).alias(c) for c in sums],
            F.when(applied, F.lit(batch_id)).otherwise(F.col("s.batch")).cast("long").alias("batch"))
        out.rewrite(merged, days)

    run_available(stream, handle, state.checkpoint)
    n = F.col("news_count")
    return out.read().where(n > 0).select(
        "symbol", "datetime", "news_count", (F.col("headline_chars") / n).alias("avg_headline_len"),
        (F.col("summary_chars") / n).alias("avg_summary_len"), (F.col("sentiment_sum") / n).alias("avg_sentiment"))


def streaming_news_buckets(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """30-minute news measures kept current as articles and new versions arrive.

    Buckets store sums; a micro-batch adds the contributions of the versions
    it makes current and subtracts those of the versions they replace, so it
    reads only the stored versions of the delivered articles and the days of
    the buckets it changes, never the whole news table.  Each batch's change
    is recorded before it is applied, and each bucket keeps the last batch
    applied to it, so a batch replayed after a stop is applied exactly once.
    """
    state = _state(spark, state_dir, "stream-news-buckets")
    return stream_news_buckets(spark, landed_stream(spark, data_dir, "news_articles"),
                               landed.sentiment_lexicon(spark, data_dir), state)


# -- scores -------------------------------------------------------------------------

def stream_entry_intents(spark: SparkSession, stream: DataFrame, state: StreamState, model: str = "regularized_trees",
                         granularity: str = "1Min", threshold: float = 0.55) -> DataFrame:
    scores = state.table(spark, "scores", SCORES, by_day("bar_start"))
    intents = state.table(spark, "intents", INTENTS, by_day("bar_start"))
    key = ["model", "granularity", "symbol", "bar_start"]

    def handle(batch, batch_id):
        mine = batch.where((F.col("model") == model) & (F.col("granularity") == granularity))
        latest = materialize(latest_scores(mine).select(*SCORES.fieldNames()))
        days = scores.parts_of(latest)
        merged = materialize(merge.upsert(scores.read(days), latest, key, ("scored_at", "probability")))
        scores.rewrite(merged, days)
        touched = latest.select("symbol", "bar_start").distinct()
        fresh = (merged.join(touched, ["symbol", "bar_start"], "left_semi")
                 .where(F.col("probability") > threshold)
                 .select("symbol", "bar_start", "probability", F.lit("BUY").alias("side"),
                         F.lit(1).cast("long").alias("qty"), F.lit("day").alias("time_in_force")))
        intents.rewrite(merge.replace_keys(intents.read(days), fresh, touched, ["symbol", "bar_start"]), days)

    run_available(stream, handle, state.checkpoint)
    return intents.read()


def streaming_entry_intents(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Buy intents kept in step with the score stream; a rewrite at or below the threshold removes one."""
    state = _state(spark, state_dir, "stream-intents")
    return stream_entry_intents(spark, landed_stream(spark, data_dir, "score_log"), state)


# -- live trading -------------------------------------------------------------------

LIVE_INTENTS = schemas.T.StructType([
    schemas.T.StructField("batch_id", schemas.T.LongType()),
    schemas.T.StructField("as_of", schemas.T.TimestampType()),
    schemas.T.StructField("kind", schemas.T.StringType()),
    schemas.T.StructField("account", schemas.T.LongType()),
    schemas.T.StructField("symbol", schemas.T.StringType()),
    schemas.T.StructField("bar_start", schemas.T.TimestampType()),
    schemas.T.StructField("side", schemas.T.StringType()),
    schemas.T.StructField("qty", schemas.T.LongType()),
    schemas.T.StructField("time_in_force", schemas.T.StringType()),
    schemas.T.StructField("probability", schemas.T.DoubleType()),
])
ARRIVED = schemas.T.StructType([f for f in schemas.BARS.fields if f.name in merge.BAR_KEY])
SOLD = schemas.T.StructType([
    schemas.T.StructField("account", schemas.T.LongType()),
    schemas.T.StructField("symbol", schemas.T.StringType()),
    schemas.T.StructField("opened_at", schemas.T.TimestampType()),
    schemas.T.StructField("batch_id", schemas.T.LongType()),
])


def stream_live_trading(spark: SparkSession, stream: DataFrame, positions: DataFrame, artefact_path: str,
                        state: StreamState, threshold: float = 0.55, hold_minutes: int = 30) -> DataFrame:
    """Per micro-batch: merge the new bars, score each with the features the model was trained on, emit intents.

    A bar is scored once, in the batch that first delivers it, also when it is
    late; copies delivered again are not.  A position is sold once, in the
    first batch whose newest bar is more than ``hold_minutes`` after its
    opening.  Which bars are new is committed before the bars table changes,
    and intents are written under the batch id, so a replayed batch rewrites
    its own intents only.
    """
    from barflow.operators import models as mdl
    from barflow.operators import signals

    kept = FeatureTables.of(spark, state)
    sold = state.table(spark, "sold", SOLD, by_bucket("account", 16))
    art = mdl.load_artefact(spark, artefact_path)
    out_root = f"{state.root}/intents"

    def handle(batch, batch_id):
        arrived = f"{state.root}/arrived/batch={batch_id}"
        if not landed.is_committed(spark, arrived):
            good, _ = merge.clean_bar_delivery(batch)
            stored = kept.bars.read(kept.bars.parts_of(good))
            (good.join(stored, merge.BAR_KEY, "left_anti").select(*merge.BAR_KEY)
             .write.mode("overwrite").parquet(arrived))
        features = kept.merge(batch, batch_id)
        if features is None:
            return
        newest = merge.clean_bar_delivery(batch)[0].agg(F.max("datetime")).first()[0]
        new = features.join(spark.read.schema(ARRIVED).parquet(arrived), merge.BAR_KEY, "left_semi")
        scored = mdl.score(art.model, mdl.prepare_with(art, new), art.features)
        entries = (scored.where(F.col("probability") > threshold)
                   .select(F.lit("entry").alias("kind"), F.lit(None).cast("long").alias("account"), "symbol",
                           F.col("datetime").alias("bar_start"), F.lit("BUY").alias("side"),
                           F.lit(1).cast("long").alias("qty"), F.lit("day").alias("time_in_force"), "probability"))
        earlier = sold.read().where(F.col("batch_id") < batch_id)
        due = materialize(signals.exit_orders(positions, newest.strftime("%Y-%m-%d %H:%M:%S"), hold_minutes)
                          .join(earlier, ["account", "symbol", "opened_at"], "left_anti"))
        exits = due.select(F.lit("exit").alias("kind"), "account", "symbol", F.lit(None).cast("timestamp").alias("bar_start"),
                           "side", "qty", "time_in_force", F.lit(None).cast("double").alias("probability"))
        (entries.unionByName(exits)
         .select(F.lit(batch_id).cast("long").alias("batch_id"), F.lit(newest).cast("timestamp").alias("as_of"),
                 "*")
         .write.mode("overwrite").parquet(f"{out_root}/batch={batch_id}"))
        buckets = sold.parts_of(due)
        sold.rewrite(sold.read(buckets).where(F.col("batch_id") < batch_id).unionByName(
            due.select("account", "symbol", "opened_at", F.lit(batch_id).cast("long").alias("batch_id"))), buckets)

    run_available(stream, handle, state.checkpoint)
    if not landed.is_folder(spark, out_root):  # no micro-batch had bars
        return spark.createDataFrame([], LIVE_INTENTS)
    return spark.read.schema(LIVE_INTENTS).parquet(f"{out_root}/batch=*")


def streaming_live_trading(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                           model_dir: str | None = None) -> DataFrame:
    """Score each newly arrived bar with the deployed model and emit entry and exit intents per micro-batch."""
    from barflow.plans.modelling import deployed_model_path
    state = _state(spark, state_dir, "stream-live")
    return stream_live_trading(spark, landed_stream(spark, data_dir, "minute_bars"), landed.positions(spark, data_dir),
                               model_dir or deployed_model_path(spark, data_dir), state)


def _features_sql():
    from barflow.plans import sql
    return sql.with_ctes(*sql.BASE_1MIN_CTES) + \
        " SELECT symbol, datetime, close, close_pct_change, sma_5, sma_10, ema_5, ema_10, rsi_14 FROM feat_1min"


STREAMING_BAR_FEATURES_SQL = _features_sql()


STREAMING_ENTRY_INTENTS_SQL = """
SELECT symbol, bar_start AT TIME ZONE 'UTC' AS bar_start, probability, 'BUY' AS side, CAST(1 AS BIGINT) AS qty,
       'day' AS time_in_force FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_start ORDER BY scored_at DESC, probability DESC NULLS LAST) AS k
  FROM score_log WHERE model = 'regularized_trees' AND granularity = '1Min')
WHERE k = 1 AND probability > 0.55"""
