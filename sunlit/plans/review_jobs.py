"""Reports for those who look after panels, sensors and the feature list, all from ridge models.

Readings are judged by models that did not learn them: each row's expectation
comes from the four folds that do not hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.columns import CATEGORIES, DROPPED_FEATURES, LABEL, MEASUREMENTS
from sunlit.operators import ridge
from sunlit.operators.cleaning import drop_duplicate_readings
from sunlit.operators.publish import ModelRegistry
from sunlit.operators.transforms import fit_clip_bounds, fit_scale_stats, scale_columns
from sunlit.plans.cleaning_jobs import parsed_readings
from sunlit.plans.model_jobs import KEYS, prepare_training_set
from sunlit.plans.selection_jobs import tune_and_publish_ridge
from sunlit.session import new_work_dir

PENALTY = 0.001


def find_implausible_readings(spark: SparkSession, folder: str, penalty: float = PENALTY) -> DataFrame:
    """Training readings whose efficiency does not fit their conditions, to check their sensors and labels.

    A reading is listed when it misses its expectation by more than the
    interquartile fences of all such differences.
    """
    ts = prepare_training_set(spark, folder, carried=("panel_id",))
    expected = ridge.held_out_prediction(ridge.product_sums(ts.table, ts.features, LABEL, "fold"), ts.features, penalty)
    judged = (ts.table.select(*KEYS, "panel_id", LABEL, expected.alias("expected"))
              .withColumn("residual", F.col(LABEL) - F.col("expected")))
    lower, upper = fit_clip_bounds(judged, ["residual"], "iqr")["residual"]
    return judged.where((F.col("residual") < F.lit(lower)) | (F.col("residual") > F.lit(upper)))


def check_feature_selection(spark: SparkSession, folder: str, penalty: float = PENALTY) -> DataFrame:
    """Cross-validated error with each used feature left out, and with each dropped one put back.

    The row ``none`` has the error of the features as they are.  The rows are
    read once, for the sums of products of all features, used or dropped; each
    change is solved from a part of those sums.
    """
    ts = prepare_training_set(spark, folder, carried=(*(c for c in MEASUREMENTS if c in DROPPED_FEATURES), *CATEGORIES))
    measured = [c for c in MEASUREMENTS if c in DROPPED_FEATURES]
    listed = {name: F.col(column) == level for column, level, name, _ in ts.state.levels if name in DROPPED_FEATURES}
    indicators = {f"dropped_{i}": fits.cast("double") for i, fits in enumerate(listed.values())}
    rows = scale_columns(ts.table, fit_scale_stats(ts.table, measured)).withColumns(indicators)
    by_fold = ridge.product_sums(rows, [*ts.features, *measured, *indicators], LABEL, "fold")
    used = list(range(len(ts.features)))
    changes = [("none", "", used)]
    changes += [("left_out", name, [u for u in used if u != i]) for i, name in enumerate(ts.feature_names)]
    changes += [("put_back", name, [*used, i]) for i, name in enumerate([*measured, *listed], len(used))]
    errors = [ridge.cross_validate(ridge.chosen(by_fold, columns), penalty) for *_, columns in changes]
    return spark.createDataFrame([(change, name, sum(e) / len(e)) for (change, name, _), e in zip(changes, errors, strict=True)],
                                 "change string, feature string, cv_rmse double")


def plan_panel_washing(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """Panels by how much efficiency the published model expects them to gain from washing, highest first.

    Each new reading is predicted as measured and as if no dirt held back light.
    Readings without a panel or a soiling ratio are left out, and repeated
    deliveries count once.  Without a registry, a model is tuned and published first.
    """
    root = registry or new_work_dir(spark, "models")
    if registry is None:
        tune_and_publish_ridge(spark, folder, root)
    model = ModelRegistry(spark, root).published()
    rows = drop_duplicate_readings(parsed_readings(spark, folder, "new_readings")
                                   .where("panel_id is not null and soiling_ratio is not null"))
    # Scoring overwrites the measurements by features, so the row travels along.
    measured = model.score(rows.withColumn("row", F.struct("*")), "predicted").select("row.*", "predicted")
    clean = model.score(measured.select("*", F.col("panel_id").alias("panel")).withColumn("soiling_ratio", F.lit(1.0)), "clean")
    return (clean.groupBy(F.col("panel").alias("panel_id"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("predicted").alias("mean_predicted"), F.avg("clean").alias("mean_clean"))
            .withColumn("gain", F.col("mean_clean") - F.col("mean_predicted")).orderBy(F.desc("gain"), "panel_id"))
