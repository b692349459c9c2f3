"""Direction classifiers with MLlib: baselines, boosted-tree candidates, scoring and artefacts.

Models train on whatever rows they are given (one symbol in the standard
jobs); fitting is a series of distributed MLlib jobs over cached training
rows.  A saved artefact holds the fitted pipeline, the ordered feature list
and the scaling and imputation statistics the features were prepared with.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import dataset as ds
from barflow.operators import metrics
from barflow.sources.landed import is_folder

SEED = 42
KEYS = ["symbol", "datetime", "split", "target"]

# Candidate lists: (trees, learning rate, depth, row sample, minimum rows per leaf).
BOOSTED_30MIN = [(80, 0.05, 2, 0.7, 50), (120, 0.03, 2, 0.7, 100), (150, 0.03, 3, 0.6, 150)]
# (trees, learning rate, depth).
BOOSTED_1MIN = [(100, 0.1, 2), (200, 0.1, 2), (200, 0.05, 3), (300, 0.05, 3)]
# (trees, learning rate, depth, row sample, column sample, minimum child weight, minimum split gain).
REGULARIZED_30MIN = [(120, 0.05, 2, 0.7, 0.7, 10, 1), (150, 0.03, 2, 0.7, 0.6, 20, 2),
                     (200, 0.03, 3, 0.6, 0.6, 20, 2)]
# (trees, learning rate, depth, row sample, column sample).
REGULARIZED_1MIN = [(200, 0.1, 3, 0.9, 0.9), (300, 0.05, 4, 0.9, 0.9), (400, 0.03, 3, 0.8, 0.9)]
COMPARE_BOOSTED = (200, 0.1, 2)
COMPARE_REGULARIZED = (200, 0.1, 3, 0.9, 0.9)

# A row's logistic hessian is at most 1/4, so a minimum child weight w needs at least 4 w rows.
HESSIAN_BOUND = 0.25


def boosted(params) -> GBTClassifier:
    trees, rate, depth, *rest = params
    g = GBTClassifier(maxIter=trees, stepSize=rate, maxDepth=depth, seed=SEED)
    if rest:
        g = g.setSubsamplingRate(rest[0])
        if len(rest) > 1:
            g = g.setMinInstancesPerNode(int(rest[1]))
    return g


def regularized(params, n_train: int) -> GBTClassifier:
    """Row and column sampling and split limits; child weight and gain become row and gain limits."""
    trees, rate, depth, rows, cols, *limits = params
    g = GBTClassifier(maxIter=trees, stepSize=rate, maxDepth=depth, seed=SEED, subsamplingRate=rows,
                      featureSubsetStrategy=str(cols))
    if limits:
        child_weight, gain = limits
        g = g.setMinInstancesPerNode(max(1, int(round(child_weight / HESSIAN_BOUND))))
        g = g.setMinInfoGain(gain / max(1, 2 * n_train))
    return g


def logistic(n_train: int) -> LogisticRegression:
    """L2 logistic regression minimising summed log-loss + |w|^2 / 2 (MLlib averages the loss)."""
    return LogisticRegression(maxIter=2000, regParam=1.0 / max(1, n_train), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, tol=1e-10)


def _log_loss(weights: np.ndarray, features: list[str]):
    """Log-loss, gradient and curvature at ``weights``, summed over a task's rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + len(weights) + len(weights) ** 2)
        for batch in batches:
            x = np.column_stack([*[batch.column(c).to_numpy() for c in features], np.ones(batch.num_rows)])
            y, z = batch.column("target").to_numpy(), x @ weights
            p = np.exp(-np.logaddexp(0, -z))
            total += np.concatenate([[np.logaddexp(0, z).sum() - y @ z], (p - y) @ x, ((x.T * (p * (1 - p))) @ x).ravel()])
        yield pa.RecordBatch.from_pydict({"sums": [total]})

    return run


def logistic_weights(train: DataFrame, features: list[str]) -> list[float]:
    """Weights and, last, the intercept that minimise summed log-loss + |w|^2 / 2 over the complete rows of ``train``.

    Newton steps: each reads the rows once and brings one small matrix per task to the driver, and a few steps do
    where gradients alone need hundreds of passes over correlated features.  ``train`` should be cached.
    """
    rows = train.select(F.col("target").cast("double").alias("target"), *features).na.drop()
    size = len(features) + 1
    penalty = np.append(np.ones(size - 1), 0.0)  # none on the intercept

    def at(weights):
        sums = np.sum([r[0] for r in rows.mapInArrow(_log_loss(weights, features), "sums array<double>").collect()], axis=0)
        return sums[0] + penalty @ weights ** 2 / 2, sums[1:size + 1] + penalty * weights, sums[size + 1:].reshape(size, size) + np.diag(penalty)

    weights = np.zeros(size)
    loss, gradient, curvature = at(weights)
    while True:
        step = np.linalg.solve(curvature, gradient)
        if gradient @ step <= 1e-12 * loss:
            return weights.tolist()
        while True:  # a step that overshoots is halved
            ahead = at(weights - step)
            if ahead[0] < loss:
                break
            step = step / 2
            if not np.any(weights - step != weights):
                return weights.tolist()
        weights, (loss, gradient, curvature) = weights - step, ahead


def fit(estimator, train: DataFrame, features) -> PipelineModel:
    rows = train.where(F.col("target").isNotNull()).na.drop(subset=list(features))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    labelled = rows.withColumn("label", F.col("target").cast("double"))
    return Pipeline(stages=[assembler, estimator]).fit(labelled)


def score(model: PipelineModel, df: DataFrame, features, threshold: float = 0.5) -> DataFrame:
    """Add ``probability`` of an up move and ``prediction``; rows with a missing feature get nulls."""
    complete = F.lit(True)
    for c in features:
        complete = complete & F.col(c).isNotNull()
    tagged = df.withColumn("_ok", complete)
    scored = (model.transform(tagged.where("_ok"))
              .withColumn("_p", vector_to_array("probability")[1])
              .drop("features", "rawPrediction", "probability", "prediction", "label"))
    rest = tagged.where(~F.col("_ok")).withColumn("_p", F.lit(None).cast("double"))
    both = scored.unionByName(rest)
    return (both.withColumn("probability", F.col("_p"))
            .withColumn("prediction", F.when(F.col("_p").isNotNull(), (F.col("_p") > threshold).cast("int")))
            .drop("_p", "_ok"))


ROWS_PER_TASK = 20_000


def compact(rows: DataFrame) -> DataFrame:
    """The same rows in as many partitions as their number calls for.

    A tree is a chain of small jobs over them: few rows are fastest in one task, many must not wait for a single one.
    """
    tasks = -(-rows.count() // ROWS_PER_TASK)
    return rows.repartition(tasks) if tasks > 1 else rows.coalesce(1)


def side_by_side(spark: SparkSession, function, items) -> list:
    """``function`` of each item, several at a time: fitting a small table is a long chain of short jobs that leave most cores idle."""
    items = list(items)
    if not items:
        return []
    with ThreadPool(min(len(items), 4)) as pool:
        return pool.map(inheritable_thread_target(spark)(function), items)


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Validation accuracy, and the AUC of training and validation rows; null without rows or with one class."""
    auc = {r["split"]: r["auc"] for r in metrics.roc_auc(scored.where(F.col("split") != "test"), ["split"]).collect()}
    accuracy = scored.where(F.col("split") == "val").agg(F.avg((F.col("prediction") == F.col("target")).cast("double"))).first()[0]
    return {"accuracy": accuracy, "train_auc": auc.get("train"), "val_auc": auc.get("val")}


@dataclass
class Selection:
    model: PipelineModel
    features: list
    params: tuple
    report: list = field(default_factory=list)


def select_model(data: DataFrame, features, candidates, build, metric: str = "accuracy") -> Selection:
    """Fit every candidate on train rows, keep the best on validation (first listed on a tie)."""
    train = compact(data.where(F.col("split") == "train").na.drop(subset=list(features))).persist()
    if not train.limit(1).count():
        train.unpersist()
        raise ValueError("no training row has every feature")

    def tried(params):
        model = fit(build(params), train, features)
        return model, quality(score(model, data, features))

    best, report = None, []
    for params, (model, found) in zip(candidates, side_by_side(data.sparkSession, tried, candidates)):
        value = found["val_auc" if metric == "auc" else metric]
        report.append({"params": list(params), "metric": metric, "value": value, "train_auc": found["train_auc"], "val_auc": found["val_auc"]})
        if best is None or (value is not None and (best[1] is None or value > best[1])):
            best = (model, value, params)
    train.unpersist()
    return Selection(best[0], list(features), best[2], report)


def majority(data: DataFrame, by: str = "symbol") -> DataFrame:
    """Each symbol's commonest training label everywhere (0 on a tie); null without training rows."""
    train = data.where(F.col("split") == "train").groupBy(by).agg(
        F.sum(F.col("target").cast("long")).alias("_up"), F.count(F.lit(1)).alias("_n"))
    pred = F.when(F.col("_n") > 0, F.when(F.col("_up") * 2 > F.col("_n"), F.lit(1)).otherwise(F.lit(0)))
    return (data.join(train, by, "left")
            .withColumn("prediction", pred.cast("int"))
            .withColumn("probability", F.col("_up") / F.col("_n"))
            .drop("_up", "_n"))


# -- artefacts -------------------------------------------------------------------

def save_artefact(path: str, selection: Selection, scaler: DataFrame | None, medians: DataFrame | None) -> None:
    """Model, ordered feature list, scaler statistics and medians in one folder."""
    selection.model.write().overwrite().save(f"{path}/model")
    spark = scaler.sparkSession if scaler is not None else SparkSession.getActiveSession()
    meta = {"features": selection.features, "params": list(selection.params), "report": selection.report,
            "statistics": [n for n, t in (("scaler", scaler), ("medians", medians)) if t is not None]}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        f"{path}/features")
    if scaler is not None:
        scaler.write.mode("overwrite").parquet(f"{path}/scaler")
    if medians is not None:
        medians.write.mode("overwrite").parquet(f"{path}/medians")


@dataclass
class Artefact:
    model: PipelineModel
    features: list
    scaler: DataFrame | None
    medians: DataFrame | None


def read_metadata(spark: SparkSession, path: str) -> dict:
    """What was saved beside a model: its ordered features, parameters, candidates and kinds of statistics."""
    if not is_folder(spark, f"{path}/features"):
        raise ValueError(f"no feature list at {path}")
    lines = spark.read.text(f"{path}/features").collect()
    if not lines or not json.loads(lines[0][0]).get("features"):
        raise ValueError(f"no feature list at {path}")
    return json.loads(lines[0][0])


def load_artefact(spark: SparkSession, path: str) -> Artefact:
    """Load a saved artefact; fails when the feature list or statistics saved with it are missing."""
    meta = read_metadata(spark, path)
    saved = {name: spark.read.parquet(f"{path}/{name}") for name in meta["statistics"]}
    return Artefact(PipelineModel.load(f"{path}/model"), meta["features"], saved.get("scaler"), saved.get("medians"))


def prepare_with(artefact: Artefact, rows: DataFrame) -> DataFrame:
    """Standardise with the saved statistics, fill with the saved medians, check the feature list.

    The statistics hold one mean, scale and median per feature (a bounded,
    feature-sized table), so they are read once and applied as literals.
    """
    feats = artefact.features
    missing = [c for c in feats if c not in rows.columns]
    if missing:
        raise ValueError(f"features missing from the table: {missing}")
    out = rows
    if artefact.scaler is not None:
        st = {r.feature: (r.mean, r.scale) for r in artefact.scaler.select("feature", "mean", "scale").collect()}
        out = out.withColumns({c: (F.col(c).cast("double") - F.lit(st[c][0])) / F.lit(st[c][1])
                               for c in feats if c in st and st[c][0] is not None})
    if artefact.medians is not None:
        md = {r.feature: r.median for r in artefact.medians.select("feature", "median").collect()}
        out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(md[c]))
                               for c in feats if md.get(c) is not None})
    return out


def importances(selection_model: PipelineModel, features) -> list[tuple[str, float]]:
    tree = selection_model.stages[-1]
    vec = tree.featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(features, vec)]


def fitted_statistics(data: DataFrame, features):
    """Scaler statistics are fitted upstream; medians of the training rows are fitted here."""
    return ds.fit_medians(data.where(F.col("split") == "train"), features)
