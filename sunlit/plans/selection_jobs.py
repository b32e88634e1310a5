"""Linear candidates: tuning and publishing, a caller's own estimator, scoring, panel status and backtests.

All of them share a registry folder: ``tune_and_publish_ridge`` publishes a
model there, ``train_supplied_candidate`` saves a candidate beside it, and
``score_with_saved_models`` loads both.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.columns import CATEGORIES, CLIPPED_COLUMNS, LABEL, MEASUREMENTS, SCALED_COLUMNS
from sunlit.functions.positions import with_positions
from sunlit.functions.quantiles import quantiles
from sunlit.operators import models as M
from sunlit.operators import ridge
from sunlit.operators.cleaning import training_rows
from sunlit.operators.publish import ModelRegistry, PublishedModel
from sunlit.operators.transforms import derive_features, fit_deduplicated, write_deduplicated
from sunlit.plans.cleaning_jobs import parsed_readings
from sunlit.plans.model_jobs import KEYS, TrainingSet, prepare_training_set, train_candidates
from sunlit.plans.scoring_jobs import log_call
from sunlit.session import new_work_dir
from sunlit.streaming import records

#: Fifty penalties from 1e-8 to 100, evenly spread by order of magnitude.
PENALTIES = [10 ** (-8 + 10 * i / 49) for i in range(50)]
#: Months whose preprocessing is fitted at the same time.
MONTHS_AT_ONCE = 3


def try_penalties(by_fold: dict[int, np.ndarray], penalties: list[float]) -> tuple[list[float], int]:
    """Mean fold RMSE of each penalty, and the number of the best, the first on ties."""
    scores = [sum(errors) / len(errors) for errors in (ridge.cross_validate(by_fold, p) for p in penalties)]
    return scores, min(range(len(penalties)), key=lambda i: (scores[i], i))


def tune_ridge(ts: TrainingSet, penalties: list[float], registry: ModelRegistry) -> list[tuple[int, float, float, bool]]:
    """Cross-validate the penalties, publish the best refitted on all rows, and return a row per trial."""
    scores, best = try_penalties(ridge.product_sums(ts.table, ts.features, LABEL, "fold"), penalties)
    winner = M.SuppliedCandidate("ridge", ridge.RidgeRegression(penalty=penalties[best]))
    model = M.fit_model(winner, ts.table, ts.features)
    registry.publish(PublishedModel("ridge", ts.state, model, scores[best], winner.parameters(), winner.regressor))
    return [(i, p, s, i == best) for i, (p, s) in enumerate(zip(penalties, scores, strict=True))]


def tune_and_publish_ridge(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """Cross-validated error of fifty ridge penalties; the best model is published in the registry.

    The rows are read once for all 250 fits.  The trials are kept in the
    registry's folder ``trials``.
    """
    root = registry or new_work_dir(spark, "models")
    rows = tune_ridge(prepare_training_set(spark, folder), PENALTIES, ModelRegistry(spark, root))
    path = f"{root}/trials/{uuid.uuid4().hex}"
    (spark.createDataFrame(rows, "trial int, penalty double, cv_rmse double, selected boolean")
     .coalesce(1).write.parquet(path))
    return spark.read.parquet(path)


def train_supplied_candidate(spark: SparkSession, folder: str, name: str = "linear", estimator: Estimator | None = None,
                             registry: str | None = None) -> DataFrame:
    """Fit any Spark ML regressor, save it as a named candidate, and report its in-sample metrics.

    Without an estimator, it is plain least squares.
    """
    ts = prepare_training_set(spark, folder, numbered=False)
    saved = ModelRegistry(spark, registry or new_work_dir(spark, "models"))
    train_candidates(spark, ts.table, ts.features, ts.state, saved,
                     [M.SuppliedCandidate(name, estimator or ridge.RidgeRegression())])
    found = M.regression_metrics(M.predict(saved.load_one(name).model, ts.table))
    return spark.createDataFrame([(name, found["n"], found["rmse"], found["mae"], found["r2"])],
                                 "model_name string, training_rows long, train_rmse double, train_mae double, train_r2 double")


def train_and_publish(spark: SparkSession, folder: str) -> str:
    """A new registry with a published ridge model and the candidate ``linear``, both from one training table."""
    ts, registry = prepare_training_set(spark, folder), ModelRegistry(spark, new_work_dir(spark, "models"))
    tune_ridge(ts, PENALTIES, registry)
    train_candidates(spark, ts.table, ts.features, ts.state, registry, [M.SuppliedCandidate("linear", ridge.RidgeRegression())])
    return registry.root


def score_with_saved_models(spark: SparkSession, folder: str, registry: str | None = None, challenger: str = "linear",
                            history: str | None = None) -> DataFrame:
    """Score the new readings with the published model and with a saved candidate.

    Neither is trained; without a registry, one with both is built first.  An
    unpublished or unknown model is an error.  Each model's scoring is logged in
    the prediction history.
    """
    models = ModelRegistry(spark, registry or train_and_publish(spark, folder))
    scorers = {"published_prediction": models.published(), "challenger_prediction": models.load_one(challenger)}
    rows = parsed_readings(spark, folder, "new_readings")
    names = rows.columns
    for column, model in scorers.items():
        # Scoring overwrites the measurements by features, so the row travels along.
        done = [c for c in scorers if c in rows.columns]
        rows = model.score(rows.withColumn("row", F.struct(*names)), column).select("row.*", *done, column)
    out = new_work_dir(spark, "compared-readings")
    rows.select(*KEYS, *scorers).write.mode("overwrite").parquet(out)
    scored = spark.read.parquet(out)
    for column, model in scorers.items():
        log_call(spark, uuid.uuid4().hex, f"{column} by {model.name}",
                 scored.select(F.col(column).alias("predicted_efficiency")), len(names), history)
    return scored


def backtest_month(dedup: DataFrame, month: date, penalty: float) -> tuple[date, int, int, float, float] | None:
    """Fit on what was received before a month and test on that month; None without rows to train on."""
    start, end = (datetime(month.year + n // 12, n % 12 + 1, 1, tzinfo=UTC) for n in (month.month - 1, month.month))
    past = dedup.where(F.col("received_at") < start)
    if training_rows(past).isEmpty():
        return None
    fitted = fit_deduplicated(past)
    features = fitted.state.feature_columns
    tested = training_rows(dedup.where((F.col("received_at") >= start) & (F.col("received_at") < end)))
    train, test = (ridge.product_sums(rows, features, LABEL)[0]
                   for rows in (fitted.state.featurize(fitted.cleaned), fitted.state.apply(tested)))
    mean = np.zeros(len(features) + 1)
    mean[0] = train[0, -1] / train[0, 0]
    errors = (math.sqrt(ridge.squared_error(test, w)) for w in (ridge.solve(train, penalty), mean))
    return month, int(train[0, 0]), int(test[0, 0]), *errors


def monthly_backtest(spark: SparkSession, folder: str, penalty: float = 0.001) -> DataFrame:
    """Per month, the error of a model that knows only what was received before, and that of the mean label.

    Medians, bounds, scales, levels and the ridge model are fitted anew for each
    month on all earlier rows, so later readings never change a month's result.
    """
    dedup = write_deduplicated(parsed_readings(spark, folder))
    month = F.trunc(F.to_utc_timestamp("received_at", F.current_timezone()), "month").alias("month")
    months = [r["month"] for r in training_rows(dedup).select(month).distinct().orderBy("month").collect()]
    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        rows = [r for r in pool.map(lambda month: backtest_month(dedup, month, penalty), months) if r]
    return spark.createDataFrame(rows, "month date, train_rows long, test_rows long, rmse double, baseline_rmse double")


def latest_panel_status(spark: SparkSession, folder: str, registry: str | None = None, out: str | None = None) -> DataFrame:
    """One row per panel: its latest measured posted record, with the efficiency that the published model predicts.

    Runs the stream on what has arrived.  Run again on the same ``out``, it goes
    on where it stopped.  Without a registry, a model is tuned and published first.
    """
    root = registry or new_work_dir(spark, "models")
    if registry is None:
        tune_and_publish_ridge(spark, folder, root)
    out = out or new_work_dir(spark, "panel-status")
    records.panel_status_into(spark, folder, ModelRegistry(spark, root).published(), out)
    return records.panel_status(spark, out)


def panel_efficiency_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Panels ranked by how far their measured efficiency falls short of what a model expects.

    Each reading's expectation comes from the ridge model of the four folds that
    do not hold it, so no panel is judged by a model that learnt the reading.
    """
    ts = prepare_training_set(spark, folder, carried=("panel_id",))
    by_fold = ridge.product_sums(ts.table, ts.features, LABEL, "fold")
    penalty = PENALTIES[try_penalties(by_fold, PENALTIES)[1]]
    expected = ridge.held_out_prediction(by_fold, ts.features, penalty)
    panels = (ts.table.select("panel_id", LABEL, expected.alias("expected")).groupBy("panel_id")
              .agg(F.count(F.lit(1)).alias("readings"), F.avg(LABEL).alias("mean_efficiency"),
                   F.avg("expected").alias("mean_expected"))
              .withColumn("gap", F.col("mean_efficiency") - F.col("mean_expected"))
              .withColumn("unnamed", F.col("panel_id").isNull()))
    ranked, _ = with_positions(panels, ["gap", "unnamed", "panel_id"])
    return ranked.select("panel_id", "readings", "mean_efficiency", "mean_expected", "gap",
                         (F.col("position") + 1).cast("int").alias("rank"))


def scoring_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per column, how far the new readings have moved from those that the preprocessing was fitted on.

    Shares of missing cells in both tables, the share of new values outside the
    fitted bounds or levels, and the median of the scaled new values, which is
    zero where nothing has moved.
    """
    fitted = fit_deduplicated(write_deduplicated(parsed_readings(spark, folder)))
    state, new = fitted.state, parsed_readings(spark, folder, "new_readings")
    share = lambda condition: F.avg(F.coalesce(condition, F.lit(False)).cast("double"))
    given = [*MEASUREMENTS, *CATEGORIES]
    missing = [rows.agg(*(share(F.col(c).isNull()).alias(c) for c in given)).first() for rows in (fitted.deduplicated, new)]
    prepared = derive_features(state.clean(new))
    known = {c: [level for column, level, *_ in state.levels if column == c] for c in CATEGORIES}
    beyond = {c: (F.col(c) < lower) | (F.col(c) > upper) for c, (lower, upper) in state.clip_bounds.items() if lower is not None}
    beyond |= {c: ~F.col(c).isin(levels) for c, levels in known.items()}
    outside = prepared.agg(*(share(condition).alias(c) for c, condition in beyond.items())).first().asDict()
    shifts = quantiles(state.apply(new), SCALED_COLUMNS, [0.5])
    rows = [(c, *((m[c] if c in given else None) for m in missing), outside.get(c, 0.0), shifts[c][0] if c in shifts else None)
            for c in [*CLIPPED_COLUMNS, *CATEGORIES]]
    return spark.createDataFrame(rows, "column_name string, train_missing double, new_missing double, outside double, "
                                       "median_shift double")
