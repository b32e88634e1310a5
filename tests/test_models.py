"""Metrics, folds, leaderboards, selection and model persistence."""

import math
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from sunlit.operators import models as M
from sunlit.operators.publish import PublishedModel
from sunlit.plans import cleaning_jobs, model_jobs
from sunlit.session import new_work_dir

FEW_DEEP_TREES = replace(M.GBT_DEEP, n_trees=3, max_depth=3, learning_rate=0.3)
FEW_SHALLOW_TREES = replace(M.GBT_SHALLOW, n_trees=3, learning_rate=0.3)


def test_regression_metrics_example(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "efficiency double, prediction double")
    m = M.regression_metrics(df)
    assert m["rmse"] == pytest.approx(1.154701, abs=1e-6)
    assert m["mae"] == pytest.approx(0.666667, abs=1e-6)
    assert m["r2"] == pytest.approx(-1.0)
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0)], "efficiency double, prediction double")
    assert M.regression_metrics(const)["r2"] is None


def test_cv_formulas():
    errors = [(0, 1.0, 10), (1, 9.0, 10)]
    assert M.cv_rmse_pooled(errors) == pytest.approx(2.236068, abs=1e-6)
    assert M.cv_rmse_mean(errors) == pytest.approx(2.0)


def test_feature_vectors_are_assembled_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(value: float) -> float:
        reads.add(1)
        return value

    rows = spark.range(100).select(
        F.udf(counted, "double")(F.col("id").cast("double")).alias("light"),
        (F.col("id") * 2.0).alias("efficiency"), (F.col("id") % 5).cast("int").alias("fold"))
    M.fit_model(M.TREE, rows, ["light"])
    assert reads.value == 100
    errors = M.fold_errors_many(M.CANDIDATES, rows, ["light"])
    assert reads.value == 200
    assert [[n for _fold, _mse, n in e] for e in errors] == [[20] * 5] * 2
    assert M.cv_rmse_pooled(errors[0]) == pytest.approx(0, abs=1e-6)


def test_histogram_examples(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,)], "r double")
    got = [r.n for r in model_jobs.histogram(df, "r", bins=3).orderBy("bin").collect()]
    assert got == [1, 1, 2]
    flat = spark.createDataFrame([(2.0,), (2.0,)], "r double")
    rows = model_jobs.histogram(flat, "r", bins=30).orderBy("bin").collect()
    assert rows[0].bin_low == pytest.approx(1.5) and rows[-1].bin_high == pytest.approx(2.5)
    assert sum(r.n for r in rows) == 2 and len(rows) == 30


def test_leaderboard_ranking_and_selection():
    rows = [("b", 1.0, 0.5, 0.1, 0.3), ("a", 1.0, 0.5, 0.1, 0.3), ("c", 1.0, 0.5, 0.1, None),
            ("d", 1.0, 0.5, 0.1, 0.2)]
    ranked = model_jobs.rank_leaderboard(rows)
    assert [(r[0], r[5]) for r in ranked] == [("d", 1), ("a", 2), ("b", 3), ("c", 4)]
    assert model_jobs.choose_best([("x", 0.2, {}), ("y", 0.2, {})])[0] == "x"
    with pytest.raises(ValueError):
        model_jobs.choose_best([])


def test_no_candidates_fail(spark):
    with pytest.raises(ValueError):
        model_jobs.train_candidates(spark, None, [], None, None, [])


def test_search_draws_are_reproducible_and_in_range():
    import random
    a = [model_jobs.draw_deep_trial(random.Random(42)) for _ in range(3)]
    b = [model_jobs.draw_deep_trial(random.Random(42)) for _ in range(3)]
    assert a == b
    rng = random.Random(42)
    for _ in range(200):
        d = model_jobs.draw_deep_trial(rng)
        s = model_jobs.draw_shallow_trial(rng)
        assert 100 <= d.n_trees <= 1200 and 0.01 <= d.learning_rate <= 0.3 and 2 <= d.max_depth <= 10
        assert 100 <= s.n_trees <= 10000 and 0.005 <= s.learning_rate <= 0.3 and 2 <= s.max_depth <= 15
        assert 0.6 <= d.subsample <= 1 and 0.5 <= s.reg_lambda <= 10


def test_folds_and_hash_folds(spark, small_folder):
    folds = cleaning_jobs.kfold_assign(spark, small_folder)
    n = folds.count()
    sizes = sorted(r["count"] for r in folds.groupBy("fold").count().collect())
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    hashed = cleaning_jobs.hash_kfold_assign(spark, small_folder)
    per_id = hashed.groupBy("id").agg(F.countDistinct("fold").alias("k"))
    assert per_id.where(F.col("k") > 1).count() == 0
    biggest = hashed.groupBy("id").count().agg(F.max("count")).first()[0]
    for r in hashed.groupBy("fold").count().collect():
        assert abs(r["count"] - n / 5) <= 0.02 * n / 5 + biggest + 20


def test_an_id_keeps_its_fold_when_others_leave(spark):
    ids = spark.range(1000)
    every = dict(cleaning_jobs.hash_folds(ids).collect())
    fewer = dict(cleaning_jobs.hash_folds(ids.where("id % 7 != 0")).collect())
    assert fewer == {i: fold for i, fold in every.items() if i % 7}
    assert set(every.values()) == set(range(5))


def test_a_preset_beats_the_mean(spark, small_folder):
    row = model_jobs.train_preset(spark, small_folder, FEW_DEEP_TREES).first()
    assert row.n_trees == 3 and row.train_rmse < row.rmse_mean


def test_a_reloaded_model_predicts_the_same(spark, small_folder):
    same = model_jobs.model_save_reload(spark, small_folder)
    assert same.where(~F.col("before").eqNullSafe(F.col("after"))).count() == 0
    assert same.select("before").distinct().count() > 2
    assert same.count() == cleaning_jobs.clean_readings(spark, small_folder).count()


def test_diagnostics_agree_with_each_other(spark, small_folder):
    metrics = model_jobs.regression_metrics(spark, small_folder).first()
    rows = model_jobs.residuals(spark, small_folder).collect()
    assert metrics.n == len(rows) and metrics.mae <= metrics.rmse
    assert metrics.rmse == pytest.approx(math.sqrt(sum((r.actual - r.predicted) ** 2 for r in rows) / len(rows)))
    assert sum(r.n for r in model_jobs.residual_histogram(spark, small_folder).collect()) == len(rows)
    pairs = {(r.id, r.received_at, r.actual, r.predicted) for r in rows}
    sample = model_jobs.prediction_sample(spark, small_folder).collect()
    assert len(sample) == min(100, len(rows))
    assert all((r.id, r.received_at, r.actual, r.predicted) in pairs for r in sample)
    assert sample[0].axis_min == min(min(r.actual, r.predicted) for r in sample)


def test_importances_follow_the_laws(spark, small_folder):
    gain = model_jobs.feature_importance(spark, small_folder).collect()
    assert sum(r.importance for r in gain) == pytest.approx(1.0)
    split = model_jobs.feature_importance(spark, small_folder, FEW_SHALLOW_TREES).collect()
    assert all(r.kind == "split" and r.importance >= 0 for r in split)
    assert sum(r.importance for r in split) <= 3 * FEW_SHALLOW_TREES.n_trees
    assert len(split) == len(gain)
    values = [r.importance for r in split]
    assert values == sorted(values, reverse=True)
    top = model_jobs.top_features(spark, small_folder).orderBy("position").collect()
    assert [(r.feature, r.importance) for r in top] == [(r.feature, r.importance) for r in gain[:20]]


def test_the_best_candidate_is_published(spark, small_folder, tmp_path):
    board = {r.model_name: r for r in model_jobs.evaluate_candidate_models(spark, small_folder).collect()}
    assert set(board) == {c.name for c in M.CANDIDATES}
    pooled = {r.model_name: r.cv_rmse for r in model_jobs.cv_rmse_pooled(spark, small_folder).collect()}
    for r in model_jobs.cv_rmse_mean(spark, small_folder).collect():
        assert r.fold_rmse_min <= r.cv_rmse <= r.fold_rmse_max and r.cv_rmse <= pooled[r.model_name] + 1e-12
        assert board[r.model_name].cv_rmse == pytest.approx(pooled[r.model_name])
    best = model_jobs.select_best_model(spark, small_folder, str(tmp_path)).first()
    assert board[best.model_name].rank == 1 and best.cv_rmse == pytest.approx(min(pooled.values()))
    assert PublishedModel.load(spark, f"{tmp_path}/{best.model_name}").parameters == best.parameters


def test_same_seed_same_model_across_runs(spark, small_folder):
    first = model_jobs.prepare_training_set(spark, small_folder)
    second = model_jobs.prepare_training_set(spark, small_folder)
    a = M.predict(M.fit_model(FEW_SHALLOW_TREES, first.table, first.features), first.table)
    b = M.predict(M.fit_model(FEW_SHALLOW_TREES, second.table, second.features), second.table)
    pa = {r.position: r.prediction for r in a.select("position", "prediction").collect()}
    pb = {r.position: r.prediction for r in b.select("position", "prediction").collect()}
    assert pa == pb


def test_caller_supplied_linear_model(spark, small_folder):
    from pyspark.ml.regression import LinearRegression
    ts = model_jobs.prepare_training_set(spark, small_folder)
    row, _model, (kind, values) = model_jobs.evaluate_estimator(
        ts, "linear", LinearRegression(solver="normal"))
    assert row[0] == "linear" and row[2] <= row[1] and row[4] is not None
    assert kind == "abs_coefficient" and set(values) == set(ts.feature_names)
    assert all(v >= 0 for v in values.values())
    ranked = model_jobs.rank_leaderboard([row, ("other", 1.0, 1.0, 0.0, row[4] + 1.0)])
    assert ranked[0][0] == "linear" and ranked[0][5] == 1


def test_train_and_select_steps_run_alone(spark, small_folder):
    work = new_work_dir(spark, "steps-test")
    presets = [FEW_DEEP_TREES, FEW_SHALLOW_TREES]
    trials = {p.name: [p, replace(p, max_depth=1)] for p in presets}
    run = partial(model_jobs.train_and_select_all, spark, small_folder, work=work, presets=presets, trials=trials.get)
    assert [r.step for r in run(("preprocess", "train")).collect()] == ["preprocess", "train"]
    assert [r.step for r in run(("evaluate", "tune", "publish")).collect()] == ["evaluate", "tune", "publish"]
    board = spark.read.parquet(f"{work}/leaderboard").orderBy("rank").first()
    best = PublishedModel.load(spark, f"{work}/best/{board.model_name}")
    assert best.name == board.model_name and best.cv_rmse is not None
    assert best.parameters in [t.parameters() for t in trials[best.name]]
    assert best.model.stages[-1].getNumTrees == 3


@pytest.mark.parametrize("preset", [M.GBT_DEEP, M.GBT_GIVEN], ids=lambda p: p.name)
def test_boosted_trees_keep_no_node_numbers_of_rows(spark, preset):
    assert not preset.estimator().getCacheNodeIds()
