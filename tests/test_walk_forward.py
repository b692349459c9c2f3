"""Quarterly refits against Newton's method on statistics taken fold by fold, on made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.operators import models
from barflow.operators.walkforward import quarter_start, walk_forward
from barflow.plans.validation import quarterly_report

FEATURES = ["x", "gappy", "flat"]


def made_rows():
    rng = np.random.default_rng(2)
    rows = []
    for k in range(900):
        symbol, quarter = ("A", "B", "LATE")[k % 3], k // 225
        if symbol == "LATE" and quarter < 3:
            symbol = "A"
        x = float(rng.normal() + quarter)
        rows.append((symbol, k, quarter, int(rng.random() < 1 / (1 + np.exp(-x + 1))), x, None if rng.random() < 0.3 else float(rng.normal() * 50), 7.0))
    return rows


def fit(x, y):
    """Minimise summed log-loss plus half the squared weights, without the intercept."""
    x1, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x1 @ w))
        w -= np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + penalty, x1.T @ (p - y) + penalty @ w)
    return w


def test_equals_fitting_each_quarter_afresh(spark):
    rows = made_rows()
    table = spark.createDataFrame(rows, "symbol string, datetime long, quarter int, target int, x double, gappy double, flat double")
    found = {r["datetime"]: r for r in walk_forward(table, FEATURES).collect()}
    assert set(found) == {r[1] for r in rows if r[2] > 0}
    for quarter in (1, 2, 3):
        earlier = [r for r in rows if r[2] < quarter]
        known = {}
        for s in {r[0] for r in earlier}:
            values = np.array([r[4:] for r in earlier if r[0] == s], float)
            std = np.nanstd(values, axis=0)
            known[s] = np.nanmedian(values, axis=0), np.nanmean(values, axis=0), np.where(std == 0, 1, std)

        def ready(r):
            median, mean, scale = known[r[0]]
            values = np.array(r[4:], float)
            return (np.where(np.isnan(values), median, values) - mean) / scale

        w = fit(np.array([ready(r) for r in earlier]), np.array([r[3] for r in earlier]))
        for r in rows:
            if r[2] == quarter:
                want = None if r[0] not in known else pytest.approx(1 / (1 + np.exp(-np.append(ready(r), 1) @ w)), abs=1e-4)
                assert found[r[1]]["probability"] == want
                assert found[r[1]]["baseline"] == int(2 * sum(e[3] for e in earlier) > len(earlier))
    report = quarterly_report(walk_forward(table, FEATURES)).collect()
    assert len(report) == 3 and all(0.4 < r["auc"] <= 1 and r["rows"] == 225 for r in report)


def test_one_class_gives_no_probability_and_one_quarter_no_rows(spark):
    layout = "symbol string, datetime long, quarter int, target int, x double"
    rows = walk_forward(spark.createDataFrame([("A", 1, 0, 0, 1.0), ("A", 2, 0, 0, 2.0), ("A", 3, 1, 1, 2.0)], layout), ["x"]).collect()
    assert [(r["probability"], r["baseline"]) for r in rows] == [(None, 0)]
    assert walk_forward(spark.createDataFrame([("A", 1, 0, 0, 1.0)], layout), ["x"]).count() == 0


def test_quarters_start_in_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        at = spark.range(1).select(F.unix_seconds(quarter_start(F.timestamp_seconds(F.lit(1_711_929_599)))), F.unix_seconds(quarter_start(F.timestamp_seconds(F.lit(1_711_929_600)))))
        assert tuple(at.first()) == (1_704_067_200, 1_711_929_600)  # the last second of March 2024 and the first of April
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_correlated_features_need_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(2)
    price = rng.normal(size=800)
    x = np.column_stack([price, price + rng.normal(scale=1e-3, size=800), rng.normal(size=800)])
    y = (rng.random(800) < 1 / (1 + np.exp(-x[:, 0] - x[:, 2]))).astype(float)
    passes, log_loss = [], models._log_loss
    monkeypatch.setattr(models, "_log_loss", lambda *given: passes.append(1) or log_loss(*given))
    table = spark.createDataFrame([(t, *map(float, v)) for t, v in zip(y.tolist(), x)], "target double, a double, b double, c double")
    *w, intercept = models.logistic_weights(table.cache(), ["a", "b", "c"])
    p = 1 / (1 + np.exp(-x @ w - intercept))
    assert np.abs(np.append((p - y) @ x + w, (p - y).sum())).max() < 1e-4  # the slope of the loss at its minimum
    assert len(passes) <= 10
