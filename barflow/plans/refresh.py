"""Rebuild every table from the landed files, stage by stage, resuming after a stop.

Each stage writes its table below the output folder; Spark's job commit
writes ``_SUCCESS`` last, so a stage whose folder has it is complete and is
skipped on a rerun.  Later stages read the written tables of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from barflow.operators import bars as bar_ops
from barflow.operators import dataset as ds
from barflow.operators import features as feat
from barflow.operators import metrics
from barflow.operators import news as news_ops
from barflow.plans import evaluation, features, modelling, tables
from barflow.schemas import BAR_COLUMNS, MINUTE_FEATURES
from barflow.session import run_dir
from barflow.sources import files, landed
from barflow.sources.store import _fs


def _done(spark, path) -> bool:
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


def _rows(spark, path) -> int:
    try:
        return files.read_parquet(spark, path).count()
    except AnalysisException:
        return 0


def end_to_end_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bars, news, features, datasets, all trained models, evaluation and the comparison; one row per stage."""
    out = out_dir or run_dir(spark, "refresh")
    done = []

    def stage(name, build, partition_by=None):
        path = f"{out}/{name}"
        done.append((name, path))
        if _done(spark, path):
            try:
                return files.read_parquet(spark, path)
            except AnalysisException:
                pass
        built = build()
        if not _done(spark, path):
            files.write_parquet(built, path, partition_by=partition_by)
        return files.read_parquet(spark, path, built.schema)

    raw = landed.minute_bars(spark, data_dir)
    bars = stage("bars", lambda: bar_ops.clean_minute_bars(raw)[0], ["symbol"])
    stage("quarantine", lambda: bar_ops.clean_minute_bars(raw)[1])
    stage("bar_audit", lambda: bar_ops.audit_minute_bars(raw))
    news = stage("news", lambda: tables.current_news(spark, data_dir), ["symbol"])
    scored_news = stage("news_sentiment", lambda: news_ops.score_headlines(news, landed.sentiment_lexicon(spark, data_dir)))
    bars30 = stage("bars_30min", lambda: bar_ops.resample_bars(bars), ["symbol"])
    f1 = stage("features_1min", lambda: feat.base_features(bars.select(*bars30.columns)), ["symbol"])
    buckets = stage("news_buckets", lambda: news_ops.news_buckets(scored_news))
    stage("features_30min", lambda: news_ops.join_news(feat.base_features(bars30.select(*BAR_COLUMNS)), buckets), ["symbol"])
    main = features.MAIN_SYMBOL
    prepared = stage("prepared_30min", lambda: features.prepare(
        bars30.select(*BAR_COLUMNS), buckets, landed.peer_pairs(spark, data_dir), main,
        features.main_peers(spark, data_dir, main)), ["symbol"])
    d30 = stage("dataset_30min", lambda: features.model_dataset(prepared, features.dataset_features(prepared))[0], ["split"])
    d1 = stage("dataset_1min", lambda: features.model_dataset(f1, MINUTE_FEATURES)[0], ["split"])
    stage("dataset_1min_scaler", lambda: ds.fit_scaler(f1.where(F.col("datetime") <= features.utc(features.TRAIN_END)),
                                                       MINUTE_FEATURES))
    stage("dataset_1min_medians", lambda: ds.fit_medians(d1.where(F.col("split") == "train"), MINUTE_FEATURES))
    # the 30-minute models need bars from before the end of the training span
    trainable = {"1Min": True, "30Min": bool(d30.where("split = 'train'").limit(1).count())}
    jobs = [job for job, (granularity, *_) in modelling.JOBS.items() if trainable[granularity]]
    modelling.saved_models(spark, data_dir, [job for job in jobs if not _done(spark, f"{out}/scores_{job}")])
    for job in jobs:
        stage(f"scores_{job}", lambda: files.read_parquet(spark, f"{modelling.saved_model(spark, data_dir, job)}/scores"))
    scored = stage("scored_bars", lambda: evaluation.scored_bars(spark, data_dir))
    stage("accuracy_by_split", lambda: metrics.accuracy(scored, evaluation.GROUP))
    stage("roc_auc", lambda: metrics.roc_auc(scored, evaluation.GROUP))
    stage("model_evaluation", lambda: modelling.evaluate_trained_models(spark, data_dir))
    stage("comparison", lambda: modelling.compare_bar_sizes(spark, data_dir))
    rows = [(name, path, _rows(spark, path)) for name, path in done]
    return spark.createDataFrame(rows, "stage string, path string, rows long")
