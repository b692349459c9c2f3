"""Training jobs with short candidate lists, and the jobs that use a saved model."""

import pytest

from barflow.operators import models as mdl
from barflow.plans import modelling, refresh
from barflow.sources import files

CANDIDATES = [(2, 0.3, 2), (4, 0.3, 2)]


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    data, folder = f"{data_root}/sf0.01", str(tmp_path_factory.mktemp("model"))
    scores = modelling.train_boosted_trees_1min(spark, data, model_dir=folder, candidates=CANDIDATES)
    return data, folder, scores


def test_every_row_is_scored_and_the_best_candidate_kept(spark, trained):
    data, folder, scores = trained
    assert scores.count() == files.read_parquet(spark, f"{folder}/dataset").count() > 100
    found = modelling.model_candidates(spark, data, model_dir=folder).collect()
    assert [r.params for r in found] == ["[2, 0.3, 2]", "[4, 0.3, 2]"]
    assert [r.value for r in found if r.chosen] == [max(r.value for r in found)]


def test_report_names_the_settings_of_each_candidate(spark, trained):
    data, folder, _ = trained
    rows = modelling.candidate_report(spark, data, "boosted_1min", model_dir=folder).collect()
    assert [(r.candidate, r.trees, r.learning_rate, r.depth, r.row_sample, r.metric) for r in rows] == [(1, 2, 0.3, 2, None, "accuracy"), (2, 4, 0.3, 2, None, "accuracy")]
    quality = {r.split: r for r in modelling.model_quality(spark, data, "boosted_1min", model_dir=folder).collect()}
    chosen = next(r for r in rows if r.chosen)
    assert chosen.val_metric == quality["val"].accuracy and chosen.auc_gap == pytest.approx(quality["val"].auc_gap)


def test_models_are_evaluated_and_compared_once(spark, trained, monkeypatch, tmp_path):
    data, _, _ = trained
    monkeypatch.setattr(modelling, "JOBS", {job: (size, CANDIDATES, metric, lambda p, n: mdl.boosted(p)) for job, (size, _, metric, _) in modelling.JOBS.items()})
    rows = modelling.evaluate_trained_models(spark, data, out_dir=str(tmp_path)).collect()
    assert len(rows) == 12 and all((r.accuracy is None) == (r.job.endswith("30min")) for r in rows)  # no 30-minute rows to train on here
    assert files.read_parquet(spark, f"{tmp_path}/validation_confusion").count() == 8
    monkeypatch.setattr(modelling, "COMPARED", {"logistic": modelling.COMPARED["logistic"]})
    table = {(r.granularity, r.model, r.split): r.accuracy for r in modelling.compare_bar_sizes(spark, data, "WJX").collect()}
    monkeypatch.setattr(mdl, "fit", None)  # a second comparison of the same files fits nothing
    for r in modelling.compare_bar_sizes_pivot(spark, data, "WJX").collect():
        assert (r.accuracy_1min, r.accuracy_30min) == (table["1Min", r.model, r.split], table["30Min", r.model, r.split])


def test_jobs_of_one_bar_size_share_their_dataset(spark, trained, monkeypatch, tmp_path):
    data, _, _ = trained
    monkeypatch.setattr(modelling, "JOBS", {job: ("1Min", CANDIDATES[:1], "accuracy", lambda p, n: mdl.boosted(p)) for job in ("boosted_1min", "regularized_1min")})
    monkeypatch.setattr(modelling, "work_dir", lambda session: str(tmp_path / "work"))
    built, build = [], modelling.model_data
    monkeypatch.setattr(modelling, "model_data", lambda *args: built.append(args[2]) or build(*args))
    rows = modelling.evaluate_trained_models(spark, data, out_dir=str(tmp_path / "out")).collect()
    assert built == ["1Min"] and len(rows) == 6 and all(r.accuracy is not None for r in rows)


def test_quality_agrees_with_the_scores(spark, trained):
    data, folder, scores = trained
    rows = scores.collect()
    for r in modelling.model_quality(spark, data, model_dir=folder).collect():
        mine = [s for s in rows if s.split == r.split]
        up = [s.probability for s in mine if s.target == 1 and s.probability is not None]
        down = [s.probability for s in mine if s.target == 0 and s.probability is not None]
        assert r.rows == len(mine)
        if up and down:
            wins = sum((u > d) + (u == d) / 2 for u in up for d in down)
            assert r.auc == pytest.approx(wins / len(up) / len(down))


def test_saved_model_scores_alike_in_a_new_session(spark, trained):
    data, folder, _ = trained
    rows = modelling.model_save_reload(spark.newSession(), data, model_dir=folder).collect()
    assert rows and all(r.probability_saved == r.probability_loaded for r in rows)


def test_saved_model_serves_predictions_importances_and_the_live_cycle(spark, trained, tmp_path):
    data, folder, _ = trained
    predicted = modelling.model_predictions(spark, data, model_dir=folder)
    assert predicted.where("probability between 0 and 1").count() > 0
    assert [r["rank"] for r in modelling.feature_importance_top15(spark, data, model_dir=folder).collect()] == list(range(1, 14))
    first, again = (modelling.live_model_cycle(spark, data, model_dir=folder, out_dir=str(tmp_path)).count() for _ in range(2))
    assert again == first == spark.read.parquet(f"{tmp_path}/model_intents").count() > 0


def test_missing_statistics_stop_the_scoring(spark, trained, tmp_path):
    model = mdl.load_artefact(spark, trained[1])
    assert model.scaler is not None and model.medians is not None
    selection = mdl.Selection(model.model, model.features, ())
    mdl.save_artefact(str(tmp_path / "m"), selection, model.scaler, model.medians)
    (tmp_path / "m" / "medians").rename(tmp_path / "elsewhere")
    with pytest.raises(Exception, match="medians"):
        mdl.load_artefact(spark, str(tmp_path / "m"))


def test_refresh_goes_on_where_it_stopped(spark, data_root, tmp_path, monkeypatch):
    for job, (granularity, _, metric, build) in list(modelling.JOBS.items()):
        short = [(2, 0.3, 2, 0.9, 0.9)] if job.startswith("regularized") else [(2, 0.3, 2)]
        monkeypatch.setitem(modelling.JOBS, job, (granularity, short, metric, build))
    monkeypatch.setattr(mdl, "COMPARE_BOOSTED", (2, 0.3, 2))
    monkeypatch.setattr(mdl, "COMPARE_REGULARIZED", (2, 0.3, 2, 0.9, 0.9))
    # short candidate lists must not leave models where other jobs look for whole ones
    monkeypatch.setattr(modelling, "work_dir", lambda session: str(tmp_path / "work"))
    data, out = f"{data_root}/sf0.01", str(tmp_path / "tables")
    with monkeypatch.context() as broken:
        broken.setattr(refresh.metrics, "accuracy", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.end_to_end_refresh(spark, data, out)
    written = (tmp_path / "tables" / "bars" / "_SUCCESS").stat().st_mtime_ns
    rows = {r.stage: r.rows for r in refresh.end_to_end_refresh(spark, data, out).collect()}
    assert (tmp_path / "tables" / "bars" / "_SUCCESS").stat().st_mtime_ns == written
    assert {"dataset_1min", "dataset_30min", "scores_boosted_1min", "scores_regularized_1min", "accuracy_by_split"} <= set(rows)
    assert rows["dataset_1min"] == rows["features_1min"] > 0 and rows["dataset_30min"] == rows["prepared_30min"] > 0
    assert rows["comparison"] == 24
