"""Reports and comparisons from ridge models, against fits on the rows themselves."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sunlit.columns import CATEGORIES, LABEL
from sunlit.operators.cleaning import drop_duplicate_readings, training_rows
from sunlit.operators.models import GbtPreset
from sunlit.operators.publish import ModelRegistry
from sunlit.operators.transforms import fit_deduplicated
from sunlit.plans import comparison_jobs, model_jobs, review_jobs, selection_jobs
from sunlit.plans.cleaning_jobs import parsed_readings
from sunlit.plans.model_jobs import prepare_training_set

from compare import plain_ridge


@pytest.fixture(scope="module")
def prepared(spark, small_folder):
    """The training set, and its rows as a local table."""
    ts = prepare_training_set(spark, small_folder, carried=("panel_id", "read_at", "maintenance_count", *CATEGORIES))
    return ts, ts.table.toPandas()


def expectations(x, y, fold, penalty):
    """Each row's prediction by the model fitted on the other folds."""
    out = np.empty(len(y))
    for f in range(5):
        weights = plain_ridge(x[fold != f], y[fold != f], penalty)
        out[fold == f] = weights[0] + x[fold == f] @ weights[1:]
    return out


def fold_error(x, y, fold, penalty):
    missed = (y - expectations(x, y, fold, penalty)) ** 2
    return np.mean([math.sqrt(missed[fold == f].mean()) for f in range(5)])


def test_every_implausible_reading_and_no_other(spark, small_folder, prepared):
    ts, rows = prepared
    rows = rows.assign(expected=expectations(rows[ts.features].to_numpy(float), rows[LABEL].to_numpy(), rows["fold"].to_numpy(), 0.001))
    residual = rows[LABEL] - rows["expected"]
    q1, q3 = residual.quantile([0.25, 0.75])
    wanted = rows[(residual < q1 - 1.5 * (q3 - q1)) | (residual > q3 + 1.5 * (q3 - q1))].sort_values(["id", LABEL])
    found = review_jobs.find_implausible_readings(spark, small_folder).toPandas().sort_values(["id", LABEL])
    assert len(found) and found["id"].tolist() == wanted["id"].tolist()
    assert found["panel_id"].fillna("").tolist() == wanted["panel_id"].fillna("").tolist()
    assert np.allclose(found["expected"], wanted["expected"], atol=1e-6)
    assert np.allclose(found["residual"], found[LABEL] - found["expected"])


def test_features_left_out_and_put_back(spark, small_folder, prepared):
    ts, rows = prepared
    found = {(r["change"], r["feature"]): r["cv_rmse"] for r in review_jobs.check_feature_selection(spark, small_folder).collect()}
    y, fold = rows[LABEL].to_numpy(), rows["fold"].to_numpy()
    services = rows["maintenance_count"]
    q1, median, q3 = services.quantile([0.25, 0.5, 0.75])
    tables = {
        ("none", ""): rows[ts.features],
        ("left_out", "irradiance"): rows[ts.features].drop(columns="irradiance"),
        ("left_out", ts.feature_names[-1]): rows[ts.features[:-1]],
        ("put_back", "maintenance_count"): rows[ts.features].assign(services=(services - median) / ((q3 - q1) or 1)),
        ("put_back", "error_code_E02"): rows[ts.features].assign(e02=rows["error_code"] == "E02"),
    }
    for change, table in tables.items():
        assert math.isclose(found[change], fold_error(table.to_numpy(float), y, fold, 0.001), rel_tol=1e-6), change
    assert {f for change, f in found if change == "left_out"} == set(ts.feature_names)
    assert math.isclose(found["left_out", "age_efficiency_factor"], found["left_out", "soiling_degradation"], rel_tol=1e-9)


def test_washing_helps_only_dirty_panels(spark, small_folder, tmp_path):
    registry = f"{tmp_path}/models"
    selection_jobs.tune_and_publish_ridge(spark, small_folder, registry)
    new = spark.read.parquet(f"{small_folder}/new_readings.parquet")
    panels = [r[0] for r in new.where("panel_id is not null").groupBy("panel_id").count().orderBy(F.desc("count")).limit(2).collect()]
    spotless = F.when(F.col("panel_id") == panels[0], 1.0).otherwise(F.col("soiling_ratio"))
    new.withColumn("soiling_ratio", spotless).write.parquet(f"{tmp_path}/new_readings.parquet")
    found = review_jobs.plan_panel_washing(spark, str(tmp_path), registry).toPandas()
    assert (np.diff(found["gain"]) <= 0).all()
    by_panel = found.set_index("panel_id")
    assert by_panel.loc[panels[0], "gain"] == 0 and by_panel.loc[panels[1], "gain"] != 0
    counted = drop_duplicate_readings(parsed_readings(spark, str(tmp_path), "new_readings")).where("soiling_ratio is not null")
    assert by_panel["readings"].sum() == counted.where("panel_id is not null").count()
    one = counted.where(F.col("panel_id") == panels[1])
    model = ModelRegistry(spark, registry).published()
    for column, rows in (("mean_predicted", one), ("mean_clean", one.withColumn("soiling_ratio", F.lit(1.0)))):
        assert math.isclose(model.score(rows).agg(F.avg("predicted_efficiency")).first()[0], by_panel.loc[panels[1], column], rel_tol=1e-9)


def test_a_coefficient_for_each_panel(spark, small_folder, prepared, tmp_path):
    ts, rows = prepared
    found = {r["model_name"]: r for r in comparison_jobs.train_with_time_and_panel(spark, small_folder, str(tmp_path)).collect()}
    taken = pd.to_datetime(rows["read_at"])
    time = [pd.get_dummies(taken.dt.hour), pd.get_dummies(taken.dt.month)]
    added = {"base": [], "time": time, "panel": [pd.get_dummies(rows["panel_id"])], "time_panel": [*time, pd.get_dummies(rows["panel_id"])]}
    y, fold = rows[LABEL].to_numpy(), rows["fold"].to_numpy()
    for name, indicators in added.items():
        x = np.hstack([t.to_numpy(float) for t in [rows[ts.features], *indicators]])
        assert found[name]["features"] == x.shape[1]
        assert math.isclose(found[name]["cv_rmse"], fold_error(x, y, fold, 1e-6), rel_tol=1e-5)
    weights = plain_ridge(x, y, 1e-6)
    readings = training_rows(drop_duplicate_readings(parsed_readings(spark, small_folder)))
    scored = ModelRegistry(spark, str(tmp_path)).load_one("time_panel").score(readings).toPandas()["predicted_efficiency"]
    assert np.allclose(np.sort(scored), np.sort(weights[0] + x @ weights[1:]), atol=1e-5)


def test_preprocessing_is_fitted_on_the_other_folds(spark, small_folder, prepared, tmp_path):
    found = comparison_jobs.compare_preprocessing(spark, small_folder, str(tmp_path)).toPandas().set_index(["filling", "clipping"])
    assert len(found) == 4 and found["selected"].sum() == 1 and found["cv_rmse"].idxmin() == found["selected"].idxmax()
    _, numbered = prepared
    readings = training_rows(drop_duplicate_readings(parsed_readings(spark, small_folder)))
    # No two training readings share id and label here, so the pair tells each one's fold.
    folds = spark.createDataFrame(numbered[["id", LABEL, "fold"]].drop_duplicates(["id", LABEL]))
    rows = readings.join(folds, ["id", LABEL]).checkpoint()
    errors = []
    for f in range(5):
        state = fit_deduplicated(rows.where(F.col("fold") != f), "iqr", "median", "mode").state
        table = state.apply(rows).select(LABEL, "fold", *state.feature_columns).toPandas()
        x, y, fold = table[state.feature_columns].to_numpy(float), table[LABEL].to_numpy(), table["fold"].to_numpy()
        weights = plain_ridge(x[fold != f], y[fold != f], 0.001)
        errors.append(math.sqrt(np.mean((y[fold == f] - weights[0] - x[fold == f] @ weights[1:]) ** 2)))
    assert rows.count() == len(numbered) and math.isclose(np.mean(errors), found.loc[("typical", "iqr"), "cv_rmse"], rel_tol=1e-6)
    saved = ModelRegistry(spark, str(tmp_path)).load_one("preprocessed")
    assert saved.state.outlier_method == found["selected"].idxmax()[1] and saved.cv_rmse == found["cv_rmse"].min()
    assert saved.score(parsed_readings(spark, small_folder, "new_readings")).where("predicted_efficiency is null").isEmpty()


def test_given_parameters_are_fitted_and_saved(spark, small_folder, tmp_path):
    given = GbtPreset("own", n_trees=4, learning_rate=0.2, max_depth=3, subsample=0.7, colsample=0.7, reg_lambda=2.0, num_leaves=35)
    row = model_jobs.train_gbt_given_parameters(spark, small_folder, given, str(tmp_path)).first()
    assert (row["model_name"], row["n_trees"], row["max_depth"]) == ("own", 4, 3) and row["train_rmse"] < row["rmse_mean"]
    saved = ModelRegistry(spark, str(tmp_path)).load_one("own")
    assert saved.not_applied == ["reg_lambda"] and saved.candidate == given
