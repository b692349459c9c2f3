"""Model operators on seeded, made-up rows with a planted signal."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.operators import models as mdl

FEATURES = ["x1", "x2", "n1", "n2", "n3"]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(42)
    x = rng.normal(size=(2000, 5))
    y = (x[:, 0] + x[:, 1] > 0).astype(int)
    split = np.where(np.arange(2000) < 1500, "train", "test")
    rows = [("S", i, str(split[i]), int(y[i]), *map(float, x[i])) for i in range(2000)]
    df = spark.createDataFrame(rows, "symbol string, i long, split string, target int, "
                               + ", ".join(f"{c} double" for c in FEATURES))
    return df, x, y


def _newton(x, y, iters=50):
    """Minimise summed log-loss + |w|^2 / 2 with an unpenalised intercept."""
    X = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(X.shape[1])
    pen = np.eye(X.shape[1])
    pen[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ w))
        grad = X.T @ (p - y) + pen @ w
        hess = X.T @ (X * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_reaches_the_penalised_optimum(spark, planted):
    df, x, y = planted
    train = df.where(F.col("split") == "train")
    model = mdl.fit(mdl.logistic(1500), train, FEATURES)
    got = {r.i: r.probability for r in mdl.score(model, df, FEATURES).collect()}
    w = _newton(x[:1500], y[:1500])
    want = 1 / (1 + np.exp(-(np.hstack([x, np.ones((2000, 1))]) @ w)))
    assert max(abs(got[i] - want[i]) for i in range(2000)) < 1e-4


def test_boosted_trees_learn_the_planted_signal(spark, planted):
    df, _, _ = planted
    sel = mdl.select_model(df.withColumn("split", F.when(F.col("split") == "test", "val").otherwise("train")),
                           FEATURES, [(10, 0.3, 3), (5, 0.1, 2)], mdl.boosted)
    assert sel.params == (10, 0.3, 3)
    scored = mdl.score(sel.model, df.where(F.col("split") == "test"), FEATURES)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("target")).cast("double"))).collect()[0][0]
    assert acc > 0.85
    imp = dict(mdl.importances(sel.model, FEATURES))
    assert sum(imp.values()) == pytest.approx(1.0)
    assert imp["x1"] + imp["x2"] > 0.8


def test_training_rows_are_spread_over_tasks_once_they_are_many(planted, monkeypatch):
    rows = planted[0].coalesce(1)
    assert mdl.compact(rows).rdd.getNumPartitions() == 1
    monkeypatch.setattr(mdl, "ROWS_PER_TASK", 600)
    spread = mdl.compact(rows)
    assert spread.rdd.getNumPartitions() == 4
    assert sorted(r.i for r in spread.collect()) == list(range(2000))


def test_regularized_candidate_and_reload(spark, planted, tmp_path):
    df, _, _ = planted
    data = df.withColumn("split", F.when(F.col("split") == "test", "val").otherwise("train"))
    sel = mdl.select_model(data, FEATURES, [(5, 0.2, 3, 0.8, 0.6, 10, 1)], lambda p: mdl.regularized(p, 1500),
                           metric="auc")
    mdl.save_artefact(str(tmp_path / "m"), sel, None, None)
    art = mdl.load_artefact(spark, str(tmp_path / "m"))
    assert art.features == FEATURES
    a = {r.i: r.probability for r in mdl.score(sel.model, data, FEATURES).collect()}
    b = {r.i: r.probability for r in mdl.score(art.model, data, FEATURES).collect()}
    assert a == b
    with pytest.raises(ValueError):
        mdl.load_artefact(spark, str(tmp_path / "missing"))


def test_majority_tie_gives_zero_and_no_train_gives_null(spark):
    df = spark.createDataFrame([("A", "train", 1), ("A", "train", 0), ("A", "test", 1), ("B", "test", 1)],
                               "symbol string, split string, target int")
    got = {(r.symbol, r.split): r.prediction for r in mdl.majority(df).collect()}
    assert got[("A", "train")] == 0 and got[("A", "test")] == 0 and got[("B", "test")] is None


def test_missing_feature_gives_null_probability(spark, planted):
    df, _, _ = planted
    model = mdl.fit(mdl.logistic(1500), df.where(F.col("split") == "train"), FEATURES)
    holes = df.limit(5).withColumn("x1", F.lit(None).cast("double"))
    assert all(r.probability is None and r.prediction is None for r in mdl.score(model, holes, FEATURES).collect())
