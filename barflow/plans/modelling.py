"""Model jobs: baselines, boosted-tree selection, comparison, artefacts and live scoring.

Training inputs are the standardised, median-imputed model datasets of one
symbol.  A trained model is saved with its feature list, scaler statistics,
medians, training table and scores, in ``model_dir`` or else in a folder of the
working folder named for the job and the state of the landed files.  Jobs that
need a model take such a folder, also in later sessions, and train only when
given none and none was saved for the files as they are.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.operators import dataset as ds
from barflow.operators import metrics
from barflow.operators import models as mdl
from barflow.operators import signals
from barflow.plans import features as pf
from barflow.plans import live, sql, tables
from barflow.schemas import MINUTE_FEATURES
from barflow.session import materialize, run_dir, work_dir
from barflow.sources import files, landed

MAIN_SYMBOL = tables.MAIN_SYMBOL
OUT = ["symbol", "datetime", "split", "target", "probability", "prediction"]


@dataclass
class ModelData:
    data: DataFrame
    features: list
    scaler: DataFrame
    medians: DataFrame
    has_train: bool


def model_data(spark: SparkSession, data_dir: str, granularity: str, symbol: str | None = MAIN_SYMBOL,
               require_train: bool = True) -> ModelData:
    """Standardised, training-median-imputed dataset of one symbol (or all symbols for ``None``)."""
    symbols = None if symbol is None else [symbol]
    if granularity == "1Min":
        source, feats = tables.base_features_1min(spark, data_dir, symbols), list(MINUTE_FEATURES)
    elif granularity == "30Min":
        source = pf.prepared_features(spark, data_dir, symbol or MAIN_SYMBOL)
        feats = pf.dataset_features(source)
    else:
        raise ValueError(f"unknown bar size {granularity}")
    data, scaler = pf.model_dataset(source, feats)
    data = materialize(data)
    train = data.where(F.col("split") == "train")
    has_train = bool(train.limit(1).count())
    if require_train and not has_train:
        raise ValueError("the training split is empty")
    scaler, medians = materialize(scaler), materialize(ds.fit_medians(train, feats))  # also saved beside each model
    imputed = materialize(ds.impute(data, medians, feats).select(*data.columns))
    return ModelData(imputed, feats, scaler, medians, has_train)


def majority_baseline(spark: SparkSession, data_dir: str, granularity: str = "1Min") -> DataFrame:
    """Each symbol's commonest training label on every row of the model dataset."""
    if granularity == "1Min":
        rows = materialize(pf.labels_1min(spark, data_dir))
    else:
        rows = model_data(spark, data_dir, granularity, require_train=False).data
    return mdl.majority(rows).select("symbol", "datetime", "split", "target", "prediction", "probability")


def logistic_baseline(spark: SparkSession, data_dir: str, symbol: str = MAIN_SYMBOL,
                      granularity: str = "1Min") -> DataFrame:
    """L2 logistic regression fitted on one symbol's training rows; probability of an up move per row."""
    md = model_data(spark, data_dir, granularity, symbol)
    n = md.data.where(F.col("split") == "train").na.drop(subset=md.features).count()
    if n == 0:
        raise ValueError("no training row has every feature")
    model = mdl.fit(mdl.logistic(n), md.data.where(F.col("split") == "train"), md.features)
    return mdl.score(model, md.data, md.features).select(*OUT)


# -- boosted-tree selection ------------------------------------------------------

#: Each training job's bar size, candidates, validation metric and estimator of (candidate, training rows).
JOBS = {
    "boosted_30min": ("30Min", mdl.BOOSTED_30MIN, "accuracy", lambda params, n: mdl.boosted(params)),
    "boosted_1min": ("1Min", mdl.BOOSTED_1MIN, "accuracy", lambda params, n: mdl.boosted(params)),
    "regularized_30min": ("30Min", mdl.REGULARIZED_30MIN, "auc", mdl.regularized),
    "regularized_1min": ("1Min", mdl.REGULARIZED_1MIN, "accuracy", mdl.regularized),
}
DEPLOYED = "regularized_1min"
OVERFIT_GAP = 0.05


def train_model(spark: SparkSession, data_dir: str, job: str, model_dir: str, symbol: str = MAIN_SYMBOL,
                candidates=None) -> None:
    """Fit a job's candidates, keep the best on validation and save it in ``model_dir``, replacing an earlier model.

    The scores are written last: a folder that has them holds a whole model.
    """
    _train(job, model_data(spark, data_dir, JOBS[job][0], symbol), model_dir, symbol, candidates)


def _train(job: str, md: ModelData, model_dir: str, symbol: str, candidates=None) -> None:
    _, usual, metric, build = JOBS[job]
    n_train = md.data.where(F.col("split") == "train").count()
    sel = mdl.select_model(md.data, md.features, candidates or usual, lambda p: build(p, n_train), metric)
    mdl.save_artefact(model_dir, sel, md.scaler.where(F.col("symbol") == symbol), md.medians.where(F.col("symbol") == symbol))
    files.write_parquet(md.data, f"{model_dir}/dataset")
    files.write_parquet(mdl.score(sel.model, md.data, md.features).select(*OUT), f"{model_dir}/scores")


def _saved_path(spark, data_dir, name, symbol, settings) -> str:
    """Where results for the landed files as they are now, and for these settings, are kept."""
    state = [landed.version(spark, data_dir, t) for t in ("minute_bars", "news_articles", "sentiment_lexicon", "peer_pairs")]
    key = hashlib.sha256(json.dumps([data_dir, state, settings, mdl.SEED]).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/models/{name}-{symbol}-{key}"


def saved_model(spark: SparkSession, data_dir: str, job: str, symbol: str = MAIN_SYMBOL) -> str:
    """The folder of a job's model for the landed files and the job's candidates as they are now.

    It is trained if no session has saved it yet.
    """
    return saved_models(spark, data_dir, [job], symbol)[job]


def saved_models(spark: SparkSession, data_dir: str, jobs, symbol: str = MAIN_SYMBOL) -> dict[str, str]:
    """The folders of several jobs' models, as in ``saved_model``.

    Those not saved yet are trained side by side, from one dataset per bar size.
    """
    paths = {job: _saved_path(spark, data_dir, job, symbol, JOBS[job][:3]) for job in jobs}
    missing = [job for job, path in paths.items() if not landed.is_committed(spark, f"{path}/scores")]
    sizes = sorted({JOBS[job][0] for job in missing})
    data = dict(zip(sizes, mdl.side_by_side(spark, lambda size: model_data(spark, data_dir, size, symbol), sizes)))
    mdl.side_by_side(spark, lambda job: _train(job, data[JOBS[job][0]], paths[job], symbol), missing)
    return paths


def _scores(spark, data_dir, job, symbol, model_dir, candidates) -> DataFrame:
    if model_dir or candidates:
        model_dir = model_dir or run_dir(spark, f"model-{job}")
        train_model(spark, data_dir, job, model_dir, symbol, candidates)
    return files.read_parquet(spark, f"{model_dir or saved_model(spark, data_dir, job, symbol)}/scores")


def train_boosted_trees_30min(spark: SparkSession, data_dir: str, symbol: str = MAIN_SYMBOL,
                              model_dir: str | None = None, candidates=None) -> DataFrame:
    """Boosted-tree candidates on 30-minute rows, best by validation accuracy; every split scored."""
    return _scores(spark, data_dir, "boosted_30min", symbol, model_dir, candidates)


def train_boosted_trees_1min(spark: SparkSession, data_dir: str, symbol: str = MAIN_SYMBOL,
                             model_dir: str | None = None, candidates=None) -> DataFrame:
    """Boosted-tree candidates on 1-minute rows, best by validation accuracy; every split scored."""
    return _scores(spark, data_dir, "boosted_1min", symbol, model_dir, candidates)


def train_regularized_trees_30min(spark: SparkSession, data_dir: str, symbol: str = MAIN_SYMBOL,
                                  model_dir: str | None = None, candidates=None) -> DataFrame:
    """Sampled, regularised boosting on 30-minute rows, best by validation AUC; ``model_quality`` checks overfitting."""
    return _scores(spark, data_dir, "regularized_30min", symbol, model_dir, candidates)


def train_regularized_trees_1min(spark: SparkSession, data_dir: str, symbol: str = MAIN_SYMBOL,
                                 model_dir: str | None = None, candidates=None) -> DataFrame:
    """Sampled, regularised boosting on 1-minute rows, best by validation accuracy: the deployed model."""
    return _scores(spark, data_dir, "regularized_1min", symbol, model_dir, candidates)


def deployed_model_path(spark: SparkSession, data_dir: str, symbol: str = MAIN_SYMBOL) -> str:
    return saved_model(spark, data_dir, DEPLOYED, symbol)


def model_quality(spark: SparkSession, data_dir: str, job: str = DEPLOYED, model_dir: str | None = None) -> DataFrame:
    """Rows, accuracy and AUC of a trained model on each split.

    ``auc_gap`` is the training less the validation AUC and ``overfit`` tells whether it exceeds 0.05; both are null
    where a split has no AUC.
    """
    scored = files.read_parquet(spark, f"{model_dir or saved_model(spark, data_dir, job)}/scores")
    accuracy = scored.groupBy("split").agg(F.count("*").alias("rows"),
                                           F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy"))
    auc = metrics.roc_auc(scored, ["split"]).select("split", "auc")
    splits = Window.partitionBy(F.lit(1))  # three rows
    train, val = (F.max(F.when(F.col("split") == split, F.col("auc"))).over(splits) for split in ("train", "val"))
    return (accuracy.join(auc, "split", "left").withColumn("auc_gap", train - val)
            .withColumn("overfit", F.col("auc_gap") > OVERFIT_GAP))


def model_candidates(spark: SparkSession, data_dir: str, job: str = DEPLOYED, model_dir: str | None = None) -> DataFrame:
    """The candidates that a training job fitted, in its order: parameters, validation metric and whether chosen."""
    meta = mdl.read_metadata(spark, model_dir or saved_model(spark, data_dir, job))
    rows = [(k, json.dumps(r["params"]), r["metric"], r["value"], r["params"] == meta["params"])
            for k, r in enumerate(meta["report"], 1)]
    return spark.createDataFrame(rows, "candidate int, params string, metric string, value double, chosen boolean")


#: What each position of a job's candidates sets.
SETTINGS = {
    "boosted_30min": ["trees", "learning_rate", "depth", "row_sample", "min_leaf_rows"],
    "boosted_1min": ["trees", "learning_rate", "depth"],
    "regularized_30min": ["trees", "learning_rate", "depth", "row_sample", "column_sample", "min_child_weight", "min_split_gain"],
    "regularized_1min": ["trees", "learning_rate", "depth", "row_sample", "column_sample"],
}
_CANDIDATE = ("candidate int, trees int, learning_rate double, depth int, row_sample double, column_sample double, min_leaf_rows int, "
              "min_child_weight double, min_split_gain double, metric string, val_metric double, train_auc double, val_auc double, chosen boolean")


def candidate_report(spark: SparkSession, data_dir: str, job: str = DEPLOYED, symbol: str = MAIN_SYMBOL, model_dir: str | None = None) -> DataFrame:
    """Each candidate of a training job with its settings, validation metric and overfitting check.

    A setting that the job does not have is null.  The chosen candidate has the highest metric, the first of equal ones.
    """
    meta = mdl.read_metadata(spark, model_dir or saved_model(spark, data_dir, job, symbol))
    names = [column.split()[0] for column in _CANDIDATE.split(", ")]
    whole = {column.split()[0] for column in _CANDIDATE.split(", ") if column.endswith(" int")}
    rows = []
    for k, r in enumerate(meta["report"], 1):
        row = dict(zip(SETTINGS[job], r["params"])) | {"candidate": k, "metric": r["metric"], "val_metric": r["value"], "train_auc": r["train_auc"],
                                                       "val_auc": r["val_auc"], "chosen": r["params"] == meta["params"]}
        rows.append(tuple(row.get(c) if c in whole or not isinstance(row.get(c), int) or c == "chosen" else float(row[c]) for c in names))
    gap = F.col("train_auc") - F.col("val_auc")
    return (spark.createDataFrame(rows, _CANDIDATE).withColumns({"auc_gap": gap, "overfit": gap > OVERFIT_GAP})
            .select(*names[:-1], "auc_gap", "overfit", "chosen"))


def _split_labels(spark, data_dir, granularity, symbol) -> DataFrame:
    """``split`` and ``target`` of a symbol's rows in a model dataset."""
    if granularity == "1Min":
        return pf.labels_1min(spark, data_dir).where(F.col("symbol") == symbol).select("split", "target")
    return ds.with_split(pf.prepared_features(spark, data_dir, symbol)).select("split", "target")


def evaluate_trained_models(spark: SparkSession, data_dir: str, symbol: str = MAIN_SYMBOL, out_dir: str | None = None) -> DataFrame:
    """The chosen model of every tree training job on each split, beside the majority baseline: twelve rows.

    A job whose dataset has no training rows only counts its rows.  The confusion matrix, class report and ROC curve of the validation
    rows are written beside the result.
    """
    out_dir = out_dir or run_dir(spark, "model-evaluation")
    counts = {size: {r["split"]: (r["n"], r["up"]) for r in _split_labels(spark, data_dir, size, symbol).groupBy("split")
                     .agg(F.count("*").alias("n"), F.sum("target").alias("up")).collect()} for size in ("1Min", "30Min")}
    models = saved_models(spark, data_dir, [job for job, (size, *_) in JOBS.items() if "train" in counts[size]], symbol)
    rows, scored = [], None
    for job, (size, *_) in JOBS.items():
        name = "train_" + job.replace("_", "_trees_")
        train, up = counts[size].get("train", (0, 0))
        for split in ("train", "val", "test"):
            n, ups = counts[size].get(split, (0, 0))
            rows.append((name, split, n, (ups if 2 * up > train else n - ups) / n if n and train else None))
        if train:
            found = files.read_parquet(spark, f"{models[job]}/scores").withColumn("job", F.lit(name))
            scored = found if scored is None else scored.unionByName(found)
    grid = spark.createDataFrame(rows, "job string, split string, rows long, baseline_accuracy double")
    if scored is None:
        measured = grid.select("job", "split", F.lit(None).cast("double").alias("accuracy"), F.lit(None).cast("double").alias("auc"))
    else:
        val = scored.where(F.col("split") == "val")
        for table, build in (("confusion", metrics.confusion_matrix), ("class_report", metrics.classification_report), ("roc", metrics.roc_curve)):
            files.stored(build(val, ["job"]), out_dir, f"validation_{table}")
        by = ["job", "split"]
        measured = metrics.accuracy(scored, by).select(*by, "accuracy").join(metrics.roc_auc(scored, by).select(*by, "auc"), by, "left")
    jobs = Window.partitionBy("job")
    train_auc, val_auc = (F.max(F.when(F.col("split") == split, F.col("auc"))).over(jobs) for split in ("train", "val"))
    out = grid.join(measured, ["job", "split"], "left").withColumn("overfit", train_auc - val_auc > OVERFIT_GAP)
    return files.stored(out, out_dir, "evaluation")


# -- comparison --------------------------------------------------------------------

COMPARED = {
    "logistic": mdl.logistic,
    "boosted_trees": lambda n: mdl.boosted(mdl.COMPARE_BOOSTED),
    "regularized_trees": lambda n: mdl.regularized(mdl.COMPARE_REGULARIZED, n),
}


def _compare(spark, data_dir, symbol, path) -> None:
    """Fit and score the compared models on both bar sizes and write their accuracies."""

    def fitted_and_scored(size):
        md = model_data(spark, data_dir, size, symbol, require_train=False)
        train = mdl.compact(md.data.where(F.col("split") == "train").na.drop(subset=md.features)).persist()
        n = train.count()
        fitted = mdl.side_by_side(spark, lambda name: mdl.fit(COMPARED[name](n), train, md.features), COMPARED if n else ())
        found = {"majority": mdl.majority(md.data)} | {name: mdl.score(model, md.data, md.features) for name, model in zip(COMPARED, fitted)}
        train.unpersist()
        return stacked([df.select(F.lit(size).alias("granularity"), F.lit(name).alias("model"), "split", "prediction", "target") for name, df in found.items()])

    accuracy = (stacked(mdl.side_by_side(spark, fitted_and_scored, ("1Min", "30Min"))).groupBy("granularity", "model", "split")
                .agg(F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy")))
    grid = spark.createDataFrame([(size, model, split) for size in ("1Min", "30Min") for model in ("majority", *COMPARED) for split in ("train", "val", "test")],
                                 "granularity string, model string, split string")
    out = files.stored(grid.join(accuracy, grid.columns, "left").coalesce(1), path, "comparison")
    files.write_csv(out, f"{path}/comparison_csv")


def stacked(tables_of_results: list[DataFrame]) -> DataFrame:
    """The rows of several results in one table; columns are matched by name."""
    return reduce(DataFrame.unionByName, tables_of_results)


def compare_bar_sizes(spark: SparkSession, data_dir: str, symbol: str = MAIN_SYMBOL,
                      out_dir: str | None = None) -> DataFrame:
    """Accuracy of four fixed models on each split of the 1-minute and 30-minute datasets.

    Without ``out_dir``, the comparison of the landed files as they are now is kept and reused.
    """
    path = out_dir or _saved_path(spark, data_dir, "comparison", symbol, [mdl.COMPARE_BOOSTED, mdl.COMPARE_REGULARIZED])
    if out_dir or not landed.is_committed(spark, f"{path}/comparison"):
        _compare(spark, data_dir, symbol, path)
    return files.read_parquet(spark, f"{path}/comparison")


def bar_size_comparison_pivot(comparison: DataFrame) -> DataFrame:
    """Mean accuracy by model and split, one column per bar size."""
    wide = comparison.groupBy("model", "split").pivot("granularity", ["1Min", "30Min"]).avg("accuracy")
    return wide.select("model", "split", F.col("1Min").alias("accuracy_1min"), F.col("30Min").alias("accuracy_30min"))


def compare_bar_sizes_pivot(spark: SparkSession, data_dir: str, symbol: str = MAIN_SYMBOL) -> DataFrame:
    """The accuracies of ``compare_bar_sizes`` side by side: one row per model and split, from the same fitted models."""
    return bar_size_comparison_pivot(compare_bar_sizes(spark, data_dir, symbol))


# -- artefact consumers ------------------------------------------------------------

def feature_importance_top15(spark: SparkSession, data_dir: str, job: str = DEPLOYED,
                             model_dir: str | None = None) -> DataFrame:
    """The fifteen most important features of a chosen tree model, highest first, ties by name."""
    art = mdl.load_artefact(spark, model_dir or saved_model(spark, data_dir, job))
    imp = spark.createDataFrame(mdl.importances(art.model, art.features), "feature string, importance double")
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature")))
    return imp.withColumn("rank", rank.cast("int")).where(F.col("rank") <= 15).select("rank", "feature", "importance")


def model_save_reload(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Test rows scored by the deployed model before it was saved and after loading it back."""
    path = model_dir or deployed_model_path(spark, data_dir)
    loaded = mdl.load_artefact(spark, path)
    before = (files.read_parquet(spark, f"{path}/scores").where(F.col("split") == "test")
              .select("symbol", "datetime", "target", F.col("probability").alias("probability_saved")))
    test = files.read_parquet(spark, f"{path}/dataset").where(F.col("split") == "test")
    after = mdl.score(loaded.model, test, loaded.features).select(
        "symbol", "datetime", F.col("probability").alias("probability_loaded"))
    return before.join(after, ["symbol", "datetime"])


def model_predictions(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every 1-minute feature row of all symbols scored with a saved model, by default the deployed one."""
    art = mdl.load_artefact(spark, model_dir or deployed_model_path(spark, data_dir))
    rows = mdl.prepare_with(art, tables.base_features_1min(spark, data_dir))
    return mdl.score(art.model, rows, art.features).select("symbol", "datetime", "probability", "prediction")


def live_model_cycle(spark: SparkSession, data_dir: str, as_of: str = signals.AS_OF,
                     threshold: float = signals.ENTRY_THRESHOLD, model_dir: str | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """One live cycle with the deployed model: entries from scored snapshots, exits from aged positions.

    The intents are written under the cycle time, so a rerun adds nothing.
    """
    art = mdl.load_artefact(spark, model_dir or deployed_model_path(spark, data_dir))
    aligned = live.align_live_features(spark, data_dir, as_of)
    scored = mdl.score(art.model, mdl.prepare_with(art, aligned), art.features)
    entries = (scored.where(F.col("probability") > threshold)
               .select(F.lit("entry").alias("kind"), F.lit(None).cast("long").alias("account"), "symbol",
                       F.lit("BUY").alias("side"), F.lit(1).cast("long").alias("qty"),
                       F.lit("day").alias("time_in_force"), "probability"))
    exits = (live.due_exits(spark, data_dir, as_of)
             .select(F.lit("exit").alias("kind"), "account", "symbol", "side", "qty", "time_in_force",
                     F.lit(None).cast("double").alias("probability")))
    return live.write_intents(entries.unionByName(exits), out_dir, as_of, "model_intents")


MAJORITY_BASELINE_SQL = sql.with_ctes(*pf.DATASET_1MIN_CTES) + """,
t AS (SELECT symbol, sum(target) FILTER (WHERE split = 'train') AS up, count(*) FILTER (WHERE split = 'train') AS n
      FROM dataset_1min GROUP BY symbol)
SELECT d.symbol, d.datetime, d.split, d.target,
       CASE WHEN t.n > 0 THEN CASE WHEN 2 * t.up > t.n THEN 1 ELSE 0 END END AS prediction,
       t.up / nullif(t.n, 0) AS probability
FROM dataset_1min d JOIN t USING (symbol)"""
