"""Training, evaluation, tuning and publication jobs.

Each public job takes ``(spark, folder)``.  Evaluation and selection compare
the candidates of ``models.CANDIDATES`` unless others are given; the boosted
presets and their searches take hours on large tables, so they run only when
asked for.

The training set is the cleaned, deduplicated training readings run through
the fitted preprocessing, numbered in arrival order (``received_at``, then
``id``) with distributed positions and cut into five contiguous folds.  It is
written once in a fixed order, and every fit reads that table.
"""

from __future__ import annotations

import math
import random
import time
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunlit.columns import LABEL
from sunlit.functions.positions import contiguous_fold, with_positions
from sunlit.operators import models as M
from sunlit.operators.publish import ModelRegistry, PublishedModel
from sunlit.operators.transforms import PreprocessingState, fit_preprocessing
from sunlit.plans.cleaning_jobs import parsed_readings
from sunlit.session import new_work_dir

KEYS = ["id", "received_at"]
FOLDS = 5


@dataclass
class TrainingSet:
    state: PreprocessingState
    table: DataFrame          # position, id, received_at, efficiency, feature columns..., fold
    features: list[str]       # feature table columns, in model order
    n: int

    @property
    def feature_names(self) -> list[str]:
        """Reported feature names aligned with ``features``."""
        return self.state.feature_order


def settled(table: DataFrame, *order: str) -> DataFrame:
    """Write a table hash-partitioned and sorted on a total row order, and read it back.

    Tree learners sample rows and split candidates per partition, so the same
    seed gives the same model only on the same partitions in the same order.
    """
    spark = table.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _write_and_read(spark, table.repartition(parts, *order).sortWithinPartitions(*order), "training-table")


def prepare_training_set(spark: SparkSession, folder: str,
                         outlier_method: str | None = "percentile",
                         numbered: bool = True, carried: tuple[str, ...] = ()) -> TrainingSet:
    """Fit preprocessing on the training readings and build the feature table.

    ``carried`` names columns of the readings that a numbered table keeps too.

    ``numbered`` adds arrival-order positions and contiguous folds (needed
    for cross-validation and row pairing).  Without it the table skips the
    range shuffle and checkpoint and is ordered by (id, received_at, row
    hash) instead, which is equally deterministic for single fits.
    """
    fitted = fit_preprocessing(parsed_readings(spark, folder), outlier_method=outlier_method)
    state = fitted.state
    features = state.feature_columns
    if numbered:
        positioned, n = with_positions(fitted.cleaned, ["received_at", "id"])
        table = settled(
            state.featurize(positioned)
            .withColumn("fold", contiguous_fold(F.col("position"), n, FOLDS))
            .select("position", *KEYS, *carried, LABEL, *features, "fold"), "position")
    else:
        row_hash = F.xxhash64(*[F.col(c) for c in fitted.cleaned.columns])
        table = settled(
            state.featurize(fitted.cleaned.withColumn("row_hash", row_hash))
            .select(*KEYS, "row_hash", LABEL, *features), "id", "received_at", "row_hash")
        n = table.count()
    return TrainingSet(state, table, features, n)


def write_training_tables(ts: TrainingSet, out: str) -> None:
    """Write features and labels as separate tables that pair by ``position``."""
    ts.table.select("position", *KEYS, *ts.features, "fold").write.mode("overwrite").parquet(
        f"{out}/features")
    ts.table.select("position", LABEL).write.mode("overwrite").parquet(f"{out}/labels")


def read_training_tables(spark: SparkSession, out: str) -> DataFrame:
    """Pair the saved feature and label tables by row position."""
    x = spark.read.parquet(f"{out}/features")
    y = spark.read.parquet(f"{out}/labels")
    return x.join(y, "position", "inner")


def _rmse_mean(ts: TrainingSet) -> float:
    var = ts.table.agg(F.var_pop(LABEL).alias("v")).first()["v"]
    return math.sqrt(var) if var is not None else None


# -- single presets ----------------------------------------------------------

def train_preset(spark: SparkSession, folder: str, preset: M.GbtPreset,
                 registry: str | None = None) -> DataFrame:
    """Fit a boosted-tree preset, or one with a caller's parameters, and save it under its name."""
    ts = prepare_training_set(spark, folder, numbered=False)
    model = M.fit_model(preset, ts.table, ts.features)
    reg = ModelRegistry(spark, registry or new_work_dir(spark, "models"))
    reg.save(PublishedModel(preset.name, ts.state, model, None, preset.parameters(), not_applied=preset.not_applied))
    metrics = M.regression_metrics(M.predict(model, ts.table))
    trees = model.stages[-1]
    return spark.createDataFrame(
        [(preset.name, trees.getNumTrees, trees.getMaxDepth(), metrics["rmse"], _rmse_mean(ts))],
        "model_name string, n_trees int, max_depth int, train_rmse double, rmse_mean double")


def train_gbt_deep(spark: SparkSession, folder: str,
                   registry: str | None = None) -> DataFrame:
    """Fit the deep preset (800 depth-5 trees) and save it under its name."""
    return train_preset(spark, folder, M.GBT_DEEP, registry)


def train_gbt_shallow(spark: SparkSession, folder: str,
                      registry: str | None = None) -> DataFrame:
    """Fit the shallow preset (6509 depth-2 trees) and save it under its name."""
    return train_preset(spark, folder, M.GBT_SHALLOW, registry)


def train_gbt_given_parameters(spark: SparkSession, folder: str, preset: M.GbtPreset = M.GBT_GIVEN,
                               registry: str | None = None) -> DataFrame:
    """Fit boosted trees with a caller's own parameters and save them, naming those that could not be applied."""
    return train_preset(spark, folder, preset, registry)


# -- all candidates ----------------------------------------------------------

def train_candidates(spark: SparkSession, features: DataFrame, feature_cols: list[str],
                     state: PreprocessingState, registry: ModelRegistry,
                     candidates: list[M.Candidate]) -> list[tuple[str, float]]:
    """Fit and save every candidate; return its name and training RMSE."""
    if not candidates:
        raise ValueError("no candidate models to train")
    rows = []
    for candidate in candidates:
        model = M.fit_model(candidate, features, feature_cols)
        own = candidate.regressor if isinstance(candidate, M.SuppliedCandidate) else None
        registry.save(PublishedModel(candidate.name, state, model, None, candidate.parameters(), own))
        rows.append((candidate.name, M.regression_metrics(M.predict(model, features))["rmse"]))
    return rows


def evaluate_estimator(ts: TrainingSet, name: str, estimator,
                       cross_validate: bool = True) -> tuple[tuple, object, tuple[str, dict]]:
    """Fit a caller-supplied Spark ML regressor like a preset and evaluate it.

    Returns (leaderboard row without rank, fitted model, (importance kind,
    importances)); the row's cross-validated RMSE is pooled over the same
    contiguous folds as the presets'.
    """
    model = M.fit_estimator(estimator, ts.table, ts.features)
    m = M.regression_metrics(M.predict(model, ts.table))
    cv = None
    if cross_validate:
        cv = M.cv_rmse_pooled(M.fold_errors_for_estimator(estimator, ts.table, ts.features))
    kind, values = M.model_importances(model, ts.features)
    names = dict(zip(ts.features, ts.feature_names))
    return (name, m["rmse"], m["mae"], m["r2"], cv), model, (kind, {names[k]: v for k, v in values.items()})


def train_candidate_models(spark: SparkSession, folder: str,
                           presets: list[M.GbtPreset] = M.PRESETS) -> DataFrame:
    """Write the feature and label tables, read them back paired, fit and save every preset."""
    ts = prepare_training_set(spark, folder)
    work = new_work_dir(spark, "training")
    write_training_tables(ts, work)
    paired = read_training_tables(spark, work).persist(StorageLevel.MEMORY_AND_DISK)
    registry = ModelRegistry(spark, f"{work}/models")
    trained = train_candidates(spark, paired, ts.features, ts.state, registry, presets)
    paired.unpersist()
    rows = [(p.name, p.max_depth, p.n_trees, rmse) for p, (_, rmse) in zip(presets, trained)]
    return spark.createDataFrame(
        rows, "model_name string, max_depth int, n_trees int, train_rmse double")


# -- metrics and diagnostics of one model ------------------------------------

def _fitted(spark: SparkSession, folder: str, candidate: M.Candidate):
    ts = prepare_training_set(spark, folder, numbered=False)
    return ts, M.fit_model(candidate, ts.table, ts.features)


def regression_metrics(spark: SparkSession, folder: str, candidate: M.Candidate = M.TREE) -> DataFrame:
    """In-sample RMSE, MAE and R squared of one candidate on the training features."""
    ts, model = _fitted(spark, folder, candidate)
    m = M.regression_metrics(M.predict(model, ts.table))
    return spark.createDataFrame([(candidate.name, m["rmse"], m["mae"], m["r2"], m["n"])],
                                 "model_name string, rmse double, mae double, r2 double, n long")


def residual_table(model, ts: TrainingSet) -> DataFrame:
    scored = M.predict(model, ts.table)
    return scored.select(*KEYS, F.col(LABEL).alias("actual"), F.col(M.PREDICTION).alias("predicted"),
                         (F.col(LABEL) - F.col(M.PREDICTION)).alias("residual"))


def _write_and_read(spark, df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def residuals(spark: SparkSession, folder: str, candidate: M.Candidate = M.TREE) -> DataFrame:
    """Actual, in-sample prediction and residual per training row; written as a table."""
    ts, model = _fitted(spark, folder, candidate)
    return _write_and_read(spark, residual_table(model, ts), "residuals")


def histogram(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts from min to max; the last bin includes the max; empty bins kept."""
    spark = values.sparkSession
    row = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        lo, hi = 0.0, 1.0
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counted = (
        values.where(F.col(col).isNotNull())
        .select(F.least(F.greatest(F.floor((F.col(col) - F.lit(lo)) / F.lit(width)) + 1, F.lit(1)),
                        F.lit(bins)).cast("int").alias("bin"))
        .groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    )
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        edges.join(counted, "bin", "left")
        .select("bin",
                (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_low"),
                F.when(F.col("bin") == bins, F.lit(hi))
                .otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_high"),
                F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def residual_histogram(spark: SparkSession, folder: str, candidate: M.Candidate = M.TREE) -> DataFrame:
    """Thirty equal-width bin counts of one model's training residuals."""
    ts, model = _fitted(spark, folder, candidate)
    return histogram(residual_table(model, ts), "residual")


def sample_pairs(resid: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of up to n rows without replacement, with the joint axis range.

    Rows are ranked by a seeded 64-bit hash of their content and the n
    smallest kept (a bounded top-k, merged from per-task top-k lists).
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in resid.columns])
    picked = resid.withColumn("__k", key).orderBy("__k", *resid.columns).limit(n).drop("__k")
    everything = Window.partitionBy()
    lo = F.least(F.min("actual").over(everything), F.min("predicted").over(everything))
    hi = F.greatest(F.max("actual").over(everything), F.max("predicted").over(everything))
    return picked.select(*KEYS, "actual", "predicted", lo.alias("axis_min"), hi.alias("axis_max"))


def prediction_sample(spark: SparkSession, folder: str, candidate: M.Candidate = M.TREE) -> DataFrame:
    """Seeded sample of up to 100 actual/predicted pairs with their joint range."""
    ts, model = _fitted(spark, folder, candidate)
    return sample_pairs(residual_table(model, ts).select(*KEYS, "actual", "predicted"))


def importance_table(spark, name: str, model, features: list[str], model_path: str | None) -> DataFrame:
    if name == M.GBT_SHALLOW.name:
        kind = "split"
        if model_path is None:
            model_path = new_work_dir(spark, "importance-model")
            model.write().overwrite().save(model_path)
        values = M.split_counts(spark, model_path, features)
    else:
        kind, values = M.model_importances(model, features)
    rows = sorted(values.items(), key=lambda kv: (-kv[1], kv[0]))
    return spark.createDataFrame([(f, float(v), kind) for f, v in rows],
                                 "feature string, importance double, kind string")


def feature_importance(spark: SparkSession, folder: str, candidate: M.Candidate = M.TREE) -> DataFrame:
    """Importance of every feature of one fitted model, written as a table, sorted descending."""
    ts, model = _fitted(spark, folder, candidate)
    table = importance_table(spark, candidate.name, model, ts.feature_names, None)
    return _write_and_read(spark, table, "importance").orderBy(F.desc("importance"), "feature")


def top_k_features(importances: DataFrame, k: int = 20) -> DataFrame:
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return (importances.orderBy(F.desc("importance"), F.asc("feature")).limit(k)
            .withColumn("position", F.row_number().over(order).cast("int"))
            .select("feature", "importance", "position"))


def top_features(spark: SparkSession, folder: str, candidate: M.Candidate = M.TREE) -> DataFrame:
    """The twenty most important features of one model, with their position."""
    return top_k_features(feature_importance(spark, folder, candidate))


# -- cross-validation and leaderboards ----------------------------------------

def _fold_errors(ts: TrainingSet, candidates: list[M.Candidate]):
    return M.fold_errors_many(candidates, ts.table, ts.features, "fold", FOLDS)


def cv_rmse_pooled(spark: SparkSession, folder: str,
                   candidates: list[M.Candidate] = M.CANDIDATES) -> DataFrame:
    """Root of the mean held-out MSE over five contiguous folds, per candidate."""
    ts = prepare_training_set(spark, folder)
    rows = [(c.name, M.cv_rmse_pooled(e)) for c, e in zip(candidates, _fold_errors(ts, candidates))]
    return spark.createDataFrame(rows, "model_name string, cv_rmse double")


def cv_rmse_mean(spark: SparkSession, folder: str,
                 candidates: list[M.Candidate] = M.CANDIDATES) -> DataFrame:
    """Mean of the five fold RMSEs per candidate, with the smallest and largest fold RMSE."""
    ts = prepare_training_set(spark, folder)
    rows = []
    for candidate, errs in zip(candidates, _fold_errors(ts, candidates)):
        fold_rmse = [math.sqrt(m) for _f, m, _n in errs]
        rows.append((candidate.name, M.cv_rmse_mean(errs), min(fold_rmse), max(fold_rmse)))
    return spark.createDataFrame(
        rows, "model_name string, cv_rmse double, fold_rmse_min double, fold_rmse_max double")


LEADERBOARD_SCHEMA = ("model_name string, train_rmse double, train_mae double, train_r2 double, "
                      "cv_rmse double, rank int")


def rank_leaderboard(rows: list[tuple]) -> list[tuple]:
    """Rank by cv_rmse ascending, missing last, ties by name; ranks 1..m without gaps."""
    ordered = sorted(rows, key=lambda r: (r[4] is None, r[4] if r[4] is not None else 0.0, r[0]))
    return [(*r[:5], i) for i, r in enumerate(ordered, start=1)]


def leaderboard_rows(ts: TrainingSet, models: dict[str, PublishedModel],
                     cross_validate: bool = True) -> list[tuple]:
    """Evaluate saved models; each is refitted per fold with the parameters saved with it."""
    names = list(models)
    cvs = [None] * len(names)
    if cross_validate:
        candidates = [models[n].candidate for n in names]
        cvs = [M.cv_rmse_pooled(e) for e in _fold_errors(ts, candidates)]
    rows = []
    for name, cv in zip(names, cvs):
        m = M.regression_metrics(M.predict(models[name].model, ts.table))
        rows.append((name, m["rmse"], m["mae"], m["r2"], cv))
    return rank_leaderboard(rows)


def _train_all(spark, ts: TrainingSet, registry: ModelRegistry, candidates: list[M.Candidate]) -> dict:
    train_candidates(spark, ts.table, ts.features, ts.state, registry, candidates)
    return registry.load([c.name for c in candidates])


def model_leaderboard(spark: SparkSession, folder: str, cross_validate: bool = True,
                      candidates: list[M.Candidate] = M.CANDIDATES) -> DataFrame:
    """Evaluate every saved candidate and rank them by pooled CV RMSE; written as a table."""
    ts = prepare_training_set(spark, folder)
    registry = ModelRegistry(spark, new_work_dir(spark, "models"))
    models = _train_all(spark, ts, registry, candidates)
    board = spark.createDataFrame(leaderboard_rows(ts, models, cross_validate),
                                  LEADERBOARD_SCHEMA)
    return _write_and_read(spark, board, "leaderboard")


def evaluate_candidate_models(spark: SparkSession, folder: str, names: list[str] | None = None,
                              candidates: list[M.Candidate] = M.CANDIDATES) -> DataFrame:
    """Whole evaluation job over saved candidates.

    Trains and saves the candidates, loads them back by name (a name that
    was never saved warns and is skipped), writes the leaderboard, and for
    the rank-1 model writes residuals, their histogram, a prediction sample
    and feature importances.
    """
    ts = prepare_training_set(spark, folder)
    work = new_work_dir(spark, "evaluation")
    registry = ModelRegistry(spark, f"{work}/models")
    train_candidates(spark, ts.table, ts.features, ts.state, registry, candidates)
    models = registry.load(names if names is not None else [c.name for c in candidates])
    board = spark.createDataFrame(leaderboard_rows(ts, models), LEADERBOARD_SCHEMA)
    board.write.mode("overwrite").parquet(f"{work}/leaderboard")
    winner = board.where(F.col("rank") == 1).first()
    if winner is not None:
        published = models[winner["model_name"]]
        resid = residual_table(published.model, ts)
        resid.write.mode("overwrite").parquet(f"{work}/residuals")
        stored = spark.read.parquet(f"{work}/residuals")
        histogram(stored, "residual").write.mode("overwrite").parquet(f"{work}/histogram")
        sample_pairs(stored.select(*KEYS, "actual", "predicted")).write.mode("overwrite").parquet(
            f"{work}/sample")
        importance_table(spark, published.name, published.model, ts.feature_names,
                         f"{registry.path(published.name)}/model").write.mode("overwrite").parquet(
            f"{work}/importance")
    return spark.read.parquet(f"{work}/leaderboard")


# -- fixed presets, random search and selection --------------------------------

# Fixed presets compared without tuning.
BAKEOFF_PRESETS = [
    M.GbtPreset("gbt_deep", n_trees=500, learning_rate=0.02, max_depth=4, subsample=0.7,
                colsample=0.7, reg_alpha=1.0, reg_lambda=2.0),
    M.GbtPreset("gbt_shallow", n_trees=528, learning_rate=0.023614, max_depth=2,
                subsample=0.8535, colsample=0.9723, reg_alpha=0.9723, reg_lambda=6.2927,
                num_leaves=101),
]


def default_bakeoff(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fold RMSE of two fixed presets, without tuning."""
    ts = prepare_training_set(spark, folder)
    errors = _fold_errors(ts, BAKEOFF_PRESETS)
    rows = [(p.name, M.cv_rmse_mean(e)) for p, e in zip(BAKEOFF_PRESETS, errors)]
    return spark.createDataFrame(rows, "model_name string, cv_rmse double")


def _log_uniform(rng: random.Random, lo: float, hi: float) -> float:
    return math.exp(rng.uniform(math.log(lo), math.log(hi)))


def draw_deep_trial(rng: random.Random) -> M.GbtPreset:
    """One draw from the deep family's nine-parameter search space."""
    return M.GbtPreset(
        "gbt_deep", n_trees=rng.randint(100, 1200), learning_rate=_log_uniform(rng, 0.01, 0.3),
        max_depth=rng.randint(2, 10), min_child_weight=rng.randint(1, 10),
        subsample=rng.uniform(0.6, 1.0), colsample=rng.uniform(0.6, 1.0),
        gamma=rng.uniform(0.0, 5.0), reg_alpha=rng.uniform(0.0, 10.0),
        reg_lambda=rng.uniform(0.5, 10.0))


def draw_shallow_trial(rng: random.Random) -> M.GbtPreset:
    """One draw from the shallow family's eight-parameter search space."""
    return M.GbtPreset(
        "gbt_shallow", n_trees=rng.randint(100, 10000), learning_rate=_log_uniform(rng, 0.005, 0.3),
        max_depth=rng.randint(2, 15), num_leaves=rng.randint(20, 200),
        subsample=rng.uniform(0.6, 1.0), colsample=rng.uniform(0.6, 1.0),
        reg_alpha=rng.uniform(0.0, 10.0), reg_lambda=rng.uniform(0.5, 10.0))


DRAWS = {"gbt_deep": draw_deep_trial, "gbt_shallow": draw_shallow_trial}
TRIALS_SCHEMA = ("trial int, n_trees int, learning_rate double, max_depth int, subsample double, "
                 "colsample double, reg_alpha double, reg_lambda double, cv_rmse double")


@dataclass
class SearchResult:
    family: str
    trials: list[tuple]       # rows of TRIALS_SCHEMA
    best: M.GbtPreset
    best_cv_rmse: float
    model: object             # refit PipelineModel


SEARCH_TRIALS = {"gbt_deep": 50, "gbt_shallow": 100}


def random_trials(family: str, n: int | None = None, seed: int = 42) -> list[M.GbtPreset]:
    """Parameters of one search, drawn reproducibly from ``seed``."""
    rng = random.Random(seed)
    return [replace(DRAWS[family](rng), seed=seed) for _ in range(n or SEARCH_TRIALS[family])]


def search(ts: TrainingSet, draws: list[M.GbtPreset]) -> SearchResult:
    """Fit every trial, then refit the one with the lowest mean fold RMSE on all rows.

    The trials table reports all drawn values, including the penalties that
    Spark's learner cannot honour.
    """
    rows = []
    for i, (p, errs) in enumerate(zip(draws, _fold_errors(ts, draws))):
        cv = M.cv_rmse_mean(errs)
        rows.append((i, p.n_trees, p.learning_rate, p.max_depth, p.subsample, p.colsample,
                     p.reg_alpha, p.reg_lambda, cv))
    best_i = min(range(len(rows)), key=lambda i: (rows[i][8], i))
    best = draws[best_i]
    model = M.fit_model(best, ts.table, ts.features)
    return SearchResult(best.name, rows, best, rows[best_i][8], model)


def _tune(spark, folder, family, n_trials) -> DataFrame:
    ts = prepare_training_set(spark, folder)
    result = search(ts, random_trials(family, n_trials))
    work = new_work_dir(spark, f"tuning-{family}")
    trials = spark.createDataFrame(result.trials, TRIALS_SCHEMA)
    trials.write.mode("overwrite").parquet(f"{work}/trials")
    ModelRegistry(spark, f"{work}/models").save(
        PublishedModel(family, ts.state, result.model, result.best_cv_rmse, result.best.parameters()))
    return spark.read.parquet(f"{work}/trials")


def tune_gbt_deep(spark: SparkSession, folder: str, n_trials: int = 50) -> DataFrame:
    """Random search over the deep family; keeps the trials table and refits the best."""
    return _tune(spark, folder, "gbt_deep", n_trials)


def tune_gbt_shallow(spark: SparkSession, folder: str, n_trials: int = 100) -> DataFrame:
    """Random search over the shallow family; keeps the trials table and refits the best."""
    return _tune(spark, folder, "gbt_shallow", n_trials)


def tuned_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Best mean fold RMSE per tuned family, ranked ascending (ties by family name)."""
    ts = prepare_training_set(spark, folder)
    trials = None
    for family in ("gbt_deep", "gbt_shallow"):
        result = search(ts, random_trials(family))
        t = spark.createDataFrame(result.trials, TRIALS_SCHEMA).withColumn("model", F.lit(family))
        trials = t if trials is None else trials.unionByName(t)
    best = trials.groupBy("model").agg(F.min("cv_rmse").alias("cv_rmse"))
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy("cv_rmse", "model")).cast("int"))


def choose_best(candidates: list[tuple[str, float, dict]]) -> tuple[str, float, dict]:
    """Lowest cv_rmse; the first registered candidate wins ties; none is an error."""
    if not candidates:
        raise ValueError("no candidate models to select from")
    best_i = min(range(len(candidates)), key=lambda i: (candidates[i][1], i))
    return candidates[best_i]


def select_best_model(spark: SparkSession, folder: str, publish_to: str | None = None,
                      candidates: list[M.Candidate] = M.CANDIDATES) -> DataFrame:
    """Pick the candidate with the lowest CV RMSE and publish it with its metadata.

    Scoring jobs load it from ``<publish_to>/<its name>``.
    """
    ts = prepare_training_set(spark, folder)
    work = new_work_dir(spark, "selection")
    registry = ModelRegistry(spark, f"{work}/candidates")
    models = _train_all(spark, ts, registry, candidates)
    board = leaderboard_rows(ts, models)
    by_name = {r[0]: r for r in board}
    name, cv, params = choose_best([(n, by_name[n][4], m.parameters) for n, m in models.items()])
    best = models[name]
    published = PublishedModel(name, best.state, best.model, cv, params)
    ModelRegistry(spark, publish_to or f"{work}/best").save(published)
    return published.metadata(spark)


def tune_and_publish(spark: SparkSession, ts: TrainingSet, leaderboard: DataFrame, publish_to: str,
                     trials: Callable[[str], list[M.GbtPreset]] = random_trials) -> PublishedModel:
    """Tune only the leaderboard winner's family and publish the best trial's refit."""
    winner = leaderboard.orderBy("rank").first()
    if winner is None:
        raise ValueError("the leaderboard is empty")
    family = winner["model_name"]
    result = search(ts, trials(family))
    published = PublishedModel(family, ts.state, result.model, result.best_cv_rmse,
                               result.best.parameters())
    ModelRegistry(spark, publish_to).save(published)
    return published


def tune_and_publish_best(spark: SparkSession, folder: str, leaderboard: DataFrame | None = None,
                          presets: list[M.GbtPreset] = M.PRESETS) -> DataFrame:
    """Rank candidates (or take the given leaderboard), tune the winning family, publish the best."""
    ts = prepare_training_set(spark, folder)
    work = new_work_dir(spark, "publish")
    if leaderboard is None:
        registry = ModelRegistry(spark, f"{work}/candidates")
        models = _train_all(spark, ts, registry, presets)
        leaderboard = spark.createDataFrame(leaderboard_rows(ts, models), LEADERBOARD_SCHEMA)
    published = tune_and_publish(spark, ts, leaderboard, f"{work}/best")
    return published.metadata(spark)


def training_set_from_tables(spark: SparkSession, work: str) -> TrainingSet:
    """Rebuild the training set from the tables and state a preprocessing step wrote."""
    state = PreprocessingState.load(spark, f"{work}/state")
    table = settled(read_training_tables(spark, f"{work}/tables"), "position")
    return TrainingSet(state, table, state.feature_columns, table.count())


ALL_STEPS = ("preprocess", "train", "evaluate", "tune", "publish")


def train_and_select_all(spark: SparkSession, folder: str,
                         steps: tuple[str, ...] = ALL_STEPS, work: str | None = None,
                         presets: list[M.GbtPreset] = M.PRESETS,
                         trials: Callable[[str], list[M.GbtPreset]] = random_trials) -> DataFrame:
    """Run preprocessing, training, evaluation, tuning and publication in order.

    Every step reads only what earlier steps wrote in the work folder, so a
    step can run alone against the folder of an earlier run: ``preprocess``
    writes the feature and label tables and the state; ``train`` fits and
    saves every candidate; ``evaluate`` writes the leaderboard; ``tune``
    searches the leaderboard winner's family; ``publish`` saves the best
    tuned model with its metadata.  Returns one row per step run.
    """
    work = work or new_work_dir(spark, "train-and-select")
    log = []

    def step(name, fn):
        if name in steps:
            t0 = time.time()
            detail = fn()
            log.append((name, time.time() - t0, detail))

    def preprocess():
        ts = prepare_training_set(spark, folder)
        write_training_tables(ts, f"{work}/tables")
        ts.state.save(spark, f"{work}/state")
        return f"{ts.n} rows, {len(ts.features)} features"

    def train():
        ts = training_set_from_tables(spark, work)
        rows = train_candidates(spark, ts.table, ts.features, ts.state,
                                ModelRegistry(spark, f"{work}/models"), presets)
        return ", ".join(f"{name} rmse={rmse:.5f}" for name, rmse in rows)

    def evaluate():
        ts = training_set_from_tables(spark, work)
        models = ModelRegistry(spark, f"{work}/models").load([p.name for p in presets])
        board = spark.createDataFrame(leaderboard_rows(ts, models), LEADERBOARD_SCHEMA)
        board.write.mode("overwrite").parquet(f"{work}/leaderboard")
        top = spark.read.parquet(f"{work}/leaderboard").orderBy("rank").first()
        return f"winner {top['model_name']} cv_rmse={top['cv_rmse']:.5f}"

    def tune():
        ts = training_set_from_tables(spark, work)
        board = spark.read.parquet(f"{work}/leaderboard")
        tuned = tune_and_publish(spark, ts, board, f"{work}/tuned", trials)
        return f"{tuned.name} cv_rmse={tuned.cv_rmse:.5f}"

    def publish():
        board = spark.read.parquet(f"{work}/leaderboard")
        family = board.orderBy("rank").first()["model_name"]
        tuned = PublishedModel.load(spark, f"{work}/tuned/{family}")
        ModelRegistry(spark, f"{work}/best").save(tuned)
        return f"{work}/best/{tuned.name}"

    for name, fn in (("preprocess", preprocess), ("train", train), ("evaluate", evaluate),
                     ("tune", tune), ("publish", publish)):
        step(name, fn)
    return spark.createDataFrame(log, "step string, seconds double, detail string")


def model_save_reload(spark: SparkSession, folder: str, candidate: M.Candidate = M.TREE) -> DataFrame:
    """Save a model with its preprocessing as one unit, reload it, and score the cleaned rows with both."""
    fitted = fit_preprocessing(parsed_readings(spark, folder))
    features = fitted.state.feature_columns
    cleaned = fitted.cleaned
    model = M.fit_model(candidate, fitted.state.featurize(cleaned).select(LABEL, *features), features)
    registry = ModelRegistry(spark, new_work_dir(spark, "models"))
    registry.save(PublishedModel(candidate.name, fitted.state, model, None, candidate.parameters()))
    reloaded = registry.load([candidate.name])[candidate.name]
    scored = M.predict(model, fitted.state.featurize(cleaned.withColumn("row", F.struct(*cleaned.columns))))
    scored = scored.select("row.*", F.col(M.PREDICTION).alias("before"))
    return M.predict(reloaded.model, reloaded.state.featurize(scored)).select(
        *KEYS, "before", F.col(M.PREDICTION).alias("after"))


def prepare_training_features(spark: SparkSession, folder: str) -> DataFrame:
    """The model-ready training table: position, keys, label, the scaled features and fold.

    Feature columns follow the fitted feature order; indicator columns are
    named ``onehot_<i>`` (see the ``feature_order`` statistics of the state
    for their indicator names).
    """
    ts = prepare_training_set(spark, folder)
    return _write_and_read(spark, ts.table, "training-features")


def apply_fitted_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess the readings to score with the state fitted on the training readings.

    Every new reading (copies included) becomes one row of model features:
    parse, clamp, replace negatives with the fitted medians, fill, derive,
    clip with the fitted bounds, encode with the fitted levels (an unseen
    level gives all zeros) and scale.  A single projection; no shuffle.
    """
    fitted = fit_preprocessing(parsed_readings(spark, folder))
    state = fitted.state
    raw = parsed_readings(spark, folder, "new_readings")
    return state.apply(raw).select(*KEYS, *state.feature_columns)
