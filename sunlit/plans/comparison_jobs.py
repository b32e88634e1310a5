"""Which features and which preprocessing predict best, by cross-validated error of a ridge model."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.columns import LABEL
from sunlit.functions.positions import contiguous_fold, with_positions
from sunlit.operators import group_effects, ridge
from sunlit.operators import models as M
from sunlit.operators.cleaning import clamp_ranges, fit_valid_medians, replace_negatives, training_rows
from sunlit.operators.publish import ModelRegistry, PublishedModel
from sunlit.operators.transforms import (PreprocessingState, clean_deduplicated, derive_features, fit_clip_and_scale,
                                         fit_one_hot_levels, write_deduplicated)
from sunlit.plans.cleaning_jobs import parsed_readings
from sunlit.plans.model_jobs import FOLDS, prepare_training_set
from sunlit.session import new_work_dir

#: An indicator per UTC hour of the day and per month in which a reading was taken; a null sets none.
TIME_INDICATORS = {
    f"{part}_{number}": f"CAST(coalesce({part}(to_utc_timestamp(read_at, current_timezone())) = {number}, false) AS double)"
    for part, numbers in (("hour", range(24)), ("month", range(1, 13))) for number in numbers
}

#: Ways to fill missing cells: the strategies for measurements and for categories.
FILLINGS = {"constant": ("constant", "constant"), "typical": ("median", "mode")}
CLIPPINGS = ["iqr", "percentile"]
#: Fits that run at the same time.
FITS_AT_ONCE = 4


def linear_pipeline(weights: np.ndarray, features: list[str], computed: dict[str, str] | None = None) -> PipelineModel:
    """A linear model of named columns; ``computed`` ones are given as SQL and added first."""
    added = ", ".join(f"{sql} AS {name}" for name, sql in (computed or {}).items())
    return PipelineModel([
        *([SQLTransformer(statement=f"SELECT *, {added} FROM __THIS__")] if added else []),
        VectorAssembler(inputCols=features, outputCol=M.FEATURES_VECTOR, handleInvalid="keep"),
        ridge.linear_model(weights, M.FEATURES_VECTOR, M.PREDICTION)])


def train_with_time_and_panel(spark: SparkSession, folder: str, registry: str | None = None,
                              penalty: float = 0.000001) -> DataFrame:
    """Cross-validated error with and without knowing when, and on which panel, a reading was taken.

    The models ``base``, ``time``, ``panel`` and ``time_panel`` are refitted on
    all rows and saved as candidates.  Every panel has a coefficient of its own;
    they are kept in a table beside the model and never gathered.
    """
    ts = prepare_training_set(spark, folder, carried=("panel_id", "read_at"))
    rows = ts.table.withColumns({name: F.expr(sql) for name, sql in TIME_INDICATORS.items()})
    features = [*ts.features, *TIME_INDICATORS]
    by_fold = ridge.product_sums(rows, features, LABEL, "fold")
    path = new_work_dir(spark, "panel-sums")
    group_effects.sums_by_value(rows, "panel_id", features, LABEL, "fold").write.mode("overwrite").parquet(path)
    panels = spark.read.parquet(path)
    n_panels = panels.select("value").distinct().count()
    everything = sum(by_fold.values())
    # A fold without rows stands for fitting on all of them.
    known = group_effects.eliminated(panels, by_fold | {-1: np.zeros_like(everything)}, penalty)
    plain = {fold: (everything - held, held) for fold, held in (by_fold | {-1: np.zeros_like(everything)}).items()}
    saved, found = ModelRegistry(spark, registry or new_work_dir(spark, "models")), []
    for name, timed, by_panel in (("base", False, False), ("time", True, False), ("panel", False, True), ("time_panel", True, True)):
        used = [i for i in range(len(features)) if i < len(ts.features) or (timed and everything[0, i + 1] > 0)]
        errors, weights = [], {}
        for fold, sums in (known if by_panel else plain).items():
            held_rows = by_fold[fold][0, 0] if fold in by_fold else 0.0
            train, held = ridge.chosen(dict(enumerate(sums)), used).values()
            weights[fold] = ridge.solve(train, penalty, everything[0, 0] - held_rows)
            if held_rows:
                errors.append(math.sqrt(ridge.squared_error(held, weights[fold], held_rows)))
        names = [features[i] for i in used]
        model = linear_pipeline(weights[-1], names, {c: TIME_INDICATORS[c] for c in names if c in TIME_INDICATORS})
        spread = np.zeros(len(features) + 1)
        spread[[0, *(i + 1 for i in used)]] = weights[-1]
        effects = group_effects.effects(panels, spread, penalty, everything[0, 0]).withColumnRenamed("value", "panel_id")
        cv_rmse = sum(errors) / len(errors)
        saved.save(PublishedModel(name, ts.state, model, cv_rmse, {"penalty": penalty}, effects=effects if by_panel else None))
        found.append((name, len(used) + (n_panels if by_panel else 0), cv_rmse))
    return spark.createDataFrame(found, "model_name string, features long, cv_rmse double")


def fit_options(rows: DataFrame, filling: str) -> dict[tuple[str, str], PreprocessingState]:
    """The preprocessing fitted on these rows with one way of filling and each way of clipping."""
    state, _, cleaned = clean_deduplicated(rows, *FILLINGS[filling], with_valid_medians=False)
    state.levels = fit_one_hot_levels(cleaned)
    return {(filling, clipping): replace(state, clip_bounds=bounds, scale_stats=scales, outlier_method=clipping)
            for clipping, (bounds, scales) in fit_clip_and_scale(derive_features(cleaned), CLIPPINGS).items()}


def compare_preprocessing(spark: SparkSession, folder: str, registry: str | None = None, penalty: float = 0.001) -> DataFrame:
    """Cross-validated error of each way to fill missing cells and clip outliers; the best is saved for scoring.

    For ``cv_rmse`` everything is fitted on the other folds only, so nothing in a
    fold changes how it is prepared or predicted.  For ``shared_rmse`` only the
    model is; the difference shows what the preprocessing had learnt from the fold.
    The candidate ``preprocessed`` has the best option and its model, fitted on all rows.
    """
    numbered, n = with_positions(training_rows(write_deduplicated(parsed_readings(spark, folder))), ["received_at", "id"])
    path = new_work_dir(spark, "folded-readings")
    numbered.withColumn("fold", contiguous_fold(F.col("position"), n, FOLDS)).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)

    def fit(held: int | None, filling: str) -> list[tuple]:
        """Fit without one fold, or on all rows, and sum up the products of every fold's features."""
        states = fit_options(rows if held is None else rows.where(F.col("fold") != held), filling)
        return [(held, option, state, ridge.product_sums(state.apply(rows), state.feature_columns, LABEL, "fold"))
                for option, state in states.items()]

    folds = [f for f in range(FOLDS) if f < n]
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        jobs = [pool.submit(fit, held, filling) for held in [None, *folds] for filling in FILLINGS]
        fits = {(held, option): (state, sums) for job in jobs for held, option, state, sums in job.result()}
    mean = lambda errors: sum(errors) / len(errors)
    errors = {}
    for option in sorted(option for held, option in fits if held is None):
        own = [ridge.cross_validate(fits[fold, option][1], penalty)[i] for i, fold in enumerate(folds)]
        errors[option] = mean(own), mean(ridge.cross_validate(fits[None, option][1], penalty))
    best = min(errors, key=lambda option: errors[option][0])
    state, sums = fits[None, best]
    state = replace(state, valid_medians=fit_valid_medians(replace_negatives(clamp_ranges(rows), state.negative_fill)))
    model = linear_pipeline(ridge.solve(sum(sums.values()), penalty), state.feature_columns)
    ModelRegistry(spark, registry or new_work_dir(spark, "models")).save(
        PublishedModel("preprocessed", state, model, errors[best][0], {"penalty": penalty}))
    return spark.createDataFrame([(*option, *found, option == best) for option, found in errors.items()],
                                 "filling string, clipping string, cv_rmse double, shared_rmse double, selected boolean")
