"""Ridge tuning, saved models, backtests and panel status, against direct versions."""

import datetime
import math

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from sunlit.columns import LABEL
from sunlit.operators import models as M
from sunlit.operators import ridge
from sunlit.operators.publish import ModelRegistry
from sunlit.plans import selection_jobs
from sunlit.plans.cleaning_jobs import parsed_readings
from sunlit.plans.model_jobs import leaderboard_rows, prepare_training_set
from sunlit.streaming import records

from compare import plain_ridge


@pytest.mark.parametrize("penalty", [0.0, 1e-8, 0.001, 10.0])
def test_solved_from_sums_like_from_rows(penalty):
    draw = np.random.default_rng(1)
    x = draw.normal(3, [1, 100, 0.01, 1, 1], (400, 5))
    x[:, 3], x[:, 4] = x[:, 0], 7.0  # equal features and a constant one
    y = x[:, 0] - 0.02 * x[:, 1] + draw.normal(0, 0.1, 400)
    table = np.column_stack([np.ones(400), x, y])
    found, wanted = ridge.solve(table.T @ table, penalty), plain_ridge(x, y, penalty)
    assert np.allclose(table[:, :-1] @ found, table[:, :-1] @ wanted, atol=1e-6)
    assert math.isclose(ridge.squared_error(table.T @ table, found), np.mean((y - table[:, :-1] @ found) ** 2), rel_tol=1e-6)


@pytest.fixture(scope="module")
def registry(spark, small_folder):
    return selection_jobs.train_and_publish(spark, small_folder)


def test_a_trial_recomputed_from_the_rows(spark, small_folder, tmp_path):
    trials = selection_jobs.tune_and_publish_ridge(spark, small_folder, str(tmp_path)).collect()
    assert [r["trial"] for r in sorted(trials)] == list(range(50)) and sum(r["selected"] for r in trials) == 1
    best = min(trials, key=lambda r: (r["cv_rmse"], r["trial"]))
    published = ModelRegistry(spark, str(tmp_path)).published()
    assert best["selected"] and published.cv_rmse == best["cv_rmse"] and published.parameters == {"penalty": best["penalty"]}
    ts = prepare_training_set(spark, small_folder)
    rows = ts.table.select(*ts.features, LABEL, "fold").toPandas()
    x, y, fold = rows[ts.features].to_numpy(float), rows[LABEL].to_numpy(), rows["fold"].to_numpy()
    for trial in (trials[0], trials[25], best):
        errors = []
        for f in range(5):
            weights = plain_ridge(x[fold != f], y[fold != f], trial["penalty"])
            errors.append(math.sqrt(np.mean((y[fold == f] - weights[0] - x[fold == f] @ weights[1:]) ** 2)))
        assert math.isclose(np.mean(errors), trial["cv_rmse"], rel_tol=1e-5)


def test_any_estimator_is_saved_and_evaluated(spark, small_folder, registry):
    tree = DecisionTreeRegressor(maxDepth=2)
    row = selection_jobs.train_supplied_candidate(spark, small_folder, "small tree", tree, registry).first()
    ts = prepare_training_set(spark, small_folder)
    assert row["training_rows"] == ts.n and row["train_r2"] > 0
    board = leaderboard_rows(ts, ModelRegistry(spark, registry).load(["linear", "small tree"]))
    assert {r[0] for r in board} == {"linear", "small tree"} and all(r[4] > 0 for r in board)
    assert math.isclose(next(r[1] for r in board if r[0] == "small tree"), row["train_rmse"], rel_tol=1e-9)
    assert next(r[1] for r in board if r[0] == "linear") < M.regression_metrics(
        ts.table.withColumn("prediction", F.lit(ts.table.agg(F.avg(LABEL)).first()[0])))["rmse"]


def test_saved_models_score_new_readings(spark, small_folder, registry, tmp_path):
    history = f"{tmp_path}/history"
    scored = selection_jobs.score_with_saved_models(spark, small_folder, registry, history=history)
    new = parsed_readings(spark, small_folder, "new_readings")
    saved = ModelRegistry(spark, registry)
    for column, model in (("published_prediction", saved.published()), ("challenger_prediction", saved.load_one("linear"))):
        alone = model.score(new).select("id", "received_at", F.round("predicted_efficiency", 9))
        assert scored.select("id", "received_at", F.round(column, 9)).exceptAll(alone).isEmpty()
    assert scored.count() == new.count() and spark.read.parquet(history).count() == 2
    with pytest.raises(LookupError):
        selection_jobs.score_with_saved_models(spark, small_folder, registry, "unknown")
    with pytest.raises(LookupError):
        selection_jobs.score_with_saved_models(spark, small_folder, str(tmp_path / "empty"))
    linear = saved.load_one("linear")
    saved.publish(linear)
    assert saved.published().name == "linear"
    same = selection_jobs.score_with_saved_models(spark, small_folder, registry, history=history)
    assert same.where("published_prediction != challenger_prediction").isEmpty()


def test_later_readings_leave_a_month_alone(spark, small_folder, tmp_path):
    readings = spark.read.parquet(f"{small_folder}/readings.parquet")
    until = datetime.datetime(2025, 7, 1, tzinfo=datetime.UTC)
    readings.where(F.col("received_at") < until).write.parquet(f"{tmp_path}/readings.parquet")
    months = {r["month"]: r for r in selection_jobs.monthly_backtest(spark, small_folder).collect()}
    early = {r["month"]: r for r in selection_jobs.monthly_backtest(spark, str(tmp_path)).collect()}
    assert sorted(early) == [datetime.date(2025, 5, 1), datetime.date(2025, 6, 1)] and len(months) >= 5
    for month, row in early.items():
        assert row[:3] == months[month][:3] and np.allclose(row[3:], months[month][3:])
        assert row["rmse"] < row["baseline_rmse"]


def test_panel_status_in_any_order(spark, small_folder, registry, tmp_path):
    published = ModelRegistry(spark, registry).published()
    events = spark.read.parquet(f"{small_folder}/record_events.parquet")
    names = ["panel_id", "event_id", "reading_id", "measured_at", "arrived_at"]
    best: dict = {}
    for r in records.valid_records(records.with_parsed_payload(events)).select(*names).collect():
        key = (r["measured_at"] or datetime.datetime.min, r["arrived_at"], r["event_id"])
        if r["panel_id"] is not None and (r["panel_id"] not in best or key > best[r["panel_id"]][0]):
            best[r["panel_id"]] = key, tuple(r)
    for seed in (1, 2):  # other files and another order each time
        folder, out = f"{tmp_path}/{seed}", f"{tmp_path}/{seed}/out"
        events.orderBy(F.xxhash64("event_id", F.lit(seed))).repartition(3).write.parquet(f"{folder}/record_events.parquet")
        records.panel_status_into(spark, folder, published, out, files_per_batch=1)
        events.limit(0).write.mode("append").parquet(f"{folder}/record_events.parquet")
        records.panel_status_into(spark, folder, published, out)  # goes on where it stopped
        found = records.panel_status(spark, out)
        assert {r["panel_id"]: tuple(r) for r in found.select(*names).collect()} == {p: row for p, (_, row) in best.items()}
        assert found.count() == len(best)
        assert found.where("predicted_efficiency is null").isEmpty()


def test_panels_are_judged_by_other_readings(spark, small_folder):
    found = selection_jobs.panel_efficiency_gap(spark, small_folder).toPandas().sort_values("rank")
    ts = prepare_training_set(spark, small_folder, carried=("panel_id",))
    rows = ts.table.select("panel_id", *ts.features, LABEL, "fold").toPandas()
    x, y, fold = rows[ts.features].to_numpy(float), rows[LABEL].to_numpy(), rows["fold"].to_numpy()
    errors = lambda p: np.mean([math.sqrt(np.mean((y[fold == f] - predict(p, f)) ** 2)) for f in range(5)])
    predict = lambda p, f: (lambda w: w[0] + x[fold == f] @ w[1:])(plain_ridge(x[fold != f], y[fold != f], p))
    penalty = min(selection_jobs.PENALTIES, key=errors)
    for f in range(5):
        rows.loc[fold == f, "expected"] = predict(penalty, f)
    panels = rows.fillna({"panel_id": "none"}).groupby("panel_id").agg(n=(LABEL, "size"), mean=(LABEL, "mean"), expected=("expected", "mean"))
    assert len(found) == len(panels) and found["readings"].sum() == ts.n and found["rank"].tolist() == [*range(1, len(panels) + 1)]
    assert (np.diff(found["gap"]) >= 0).all()
    wanted = panels.reindex(found["panel_id"].fillna("none"))
    assert (wanted["n"].to_numpy() == found["readings"].to_numpy()).all()
    assert np.allclose(wanted["mean"] - wanted["expected"], found["gap"], atol=1e-5)


def test_drift_of_equal_and_moved_readings(spark, small_folder, tmp_path):
    readings = spark.read.parquet(f"{small_folder}/readings.parquet")
    readings.write.parquet(f"{tmp_path}/readings.parquet")
    moved = readings.drop("efficiency").withColumn("temperature", F.lit(1000.0)).withColumn("string_id", F.lit("Z9"))
    moved.withColumn("voltage", F.lit(None).cast("double")).write.parquet(f"{tmp_path}/new_readings.parquet")
    found = {r["column_name"]: r for r in selection_jobs.scoring_drift_report(spark, str(tmp_path)).collect()}
    assert len(found) == 28
    assert found["temperature"]["outside"] == found["string_id"]["outside"] == found["voltage"]["new_missing"] == 1
    assert found["temperature"]["median_shift"] > 0.5 and abs(found["humidity"]["median_shift"]) < 0.1
    assert found["irradiance"]["outside"] < 0.03 and 0 < found["irradiance"]["train_missing"] < 0.1
    assert found["power"]["train_missing"] is None and found["maintenance_count"]["median_shift"] is None
