"""Approximate jobs checked against brute-force answers computed from the same rows."""

import numpy as np
import pytest

from barflow.plans import evaluation, profile, tables
from barflow.operators.features import base_features


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.1"


def _ranks_ok(values, q, p, slack_share, slack_abs):
    """Some occurrence of q among the sorted values has a 1-based rank within the allowed distance of p n."""
    v = np.sort(np.asarray(values))
    n = len(v)
    lo = np.searchsorted(v, q, side="left") + 1
    hi = np.searchsorted(v, q, side="right")
    if hi < lo:
        return False
    target = p * n
    best = min(abs(r - target) for r in (lo, hi, min(max(round(target), lo), hi)))
    return best <= slack_share * n + slack_abs


def test_sketch_quartiles_are_values_with_ranks_in_bounds(spark, folder):
    got = profile.feature_summary_stats_approx(spark, folder).collect()
    base = tables.base_features_30min(spark, folder).toPandas()
    checked = 0
    for r in got:
        vals = base.loc[base.symbol == r.symbol, r.column].dropna().astype(float).values
        if len(vals) == 0:
            assert r["count"] == 0 and r.q50 is None
            continue
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in set(vals)
            assert _ranks_ok(vals, q, p, 0.01, 1)
            checked += 1
        assert r["count"] == len(vals) and r["min"] == vals.min() and r["max"] == vals.max()
    assert checked > 0


def test_sketch_box_stats_rank_bounds_and_whiskers(spark, folder):
    got = {r.symbol: r for r in profile.return_box_stats_approx(spark, folder).collect()}
    feats = base_features(tables.bars_30min(spark, folder), label=False).toPandas()
    for sym, r in got.items():
        vals = feats.loc[feats.symbol == sym, "close_pct_change"].dropna().astype(float).values
        assert r.n == len(vals)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert _ranks_ok(vals, q, p, 0.001, 1)
        lo, hi = r.q1 - 1.5 * r.iqr, r.q3 + 1.5 * r.iqr
        assert r.lower_whisker == vals[vals >= lo].min() and r.upper_whisker == vals[vals <= hi].max()
        assert r.outliers == int(((vals < r.lower_whisker) | (vals > r.upper_whisker)).sum())


def test_binned_auc_within_tolerance_of_exact(spark, folder):
    exact = {tuple(r[:3]): r for r in evaluation.roc_auc(spark, folder).collect()}
    binned = {tuple(r[:3]): r for r in evaluation.roc_auc_binned_approx(spark, folder).collect()}
    assert exact.keys() == binned.keys()
    for k, e in exact.items():
        b = binned[k]
        assert (b.positives, b.negatives) == (e.positives, e.negatives)
        assert (e.auc is None) == (b.auc is None)
        if e.auc is not None:
            assert abs(e.auc - b.auc) <= 0.005
