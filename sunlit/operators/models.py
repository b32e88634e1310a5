"""Regressors: boosted-tree presets, quick candidates, metrics and cross-validation.

The presets are Spark ML ``GBTRegressor`` fits: every tree level is a distributed
aggregation of split statistics, so training scales with the cluster, not
with one machine's memory.  Two presets mirror the deep and the shallow
boosted-tree configurations; parameters Spark's learner has no equivalent
for (L1/L2 leaf penalties, leaf counts, split penalty) are kept in the
parameter map and reported, but not applied.

Spark's squared-error gradient is twice the residual, so the learning rate
of a preset becomes ``stepSize = learning_rate / 2``.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunlit.columns import LABEL

FEATURES_VECTOR = "features"
PREDICTION = "prediction"


@dataclass(frozen=True)
class GbtPreset:
    """A named boosted-tree configuration."""

    name: str
    n_trees: int
    learning_rate: float
    max_depth: int
    subsample: float
    colsample: float
    min_child_weight: float | None = None
    gamma: float | None = None
    reg_alpha: float | None = None
    reg_lambda: float | None = None
    num_leaves: float | None = None
    seed: int = 42

    def parameters(self) -> dict[str, float]:
        """Numeric parameters by name (unset ones omitted)."""
        return {k: float(v) for k, v in asdict(self).items()
                if k != "name" and v is not None}

    @property
    def not_applied(self) -> list[str]:
        """The parameters that were given but that Spark's learner cannot honour.

        A tree of limited depth never has more than 2^depth leaves, so a limit from there on holds by itself.
        """
        given = [name for name in ("gamma", "reg_alpha", "reg_lambda") if getattr(self, name)]
        return given + (["num_leaves"] if self.num_leaves and self.num_leaves < 2**self.max_depth else [])

    def estimator(self, features_col: str = FEATURES_VECTOR, label_col: str = LABEL) -> GBTRegressor:
        est = GBTRegressor(
            featuresCol=features_col, labelCol=label_col, predictionCol=PREDICTION,
            lossType="squared", maxIter=int(self.n_trees), stepSize=self.learning_rate / 2.0,
            maxDepth=int(self.max_depth), subsamplingRate=float(self.subsample),
            featureSubsetStrategy=str(float(self.colsample)) if self.colsample < 1 else "all",
            seed=int(self.seed), maxBins=64, checkpointInterval=10,
            cacheNodeIds=False,  # finding a row's node in a tree of few levels takes less time than storing it
        )
        if self.min_child_weight is not None:
            est.setMinInstancesPerNode(max(int(round(self.min_child_weight)), 1))
        return est


# The deep preset: 800 depth-5 trees with squared loss.
GBT_DEEP = GbtPreset("gbt_deep", n_trees=800, learning_rate=0.008, max_depth=5, subsample=0.85,
                     colsample=0.8, min_child_weight=4, gamma=0.25, reg_alpha=2.0, reg_lambda=4.0)
# The shallow preset: 6509 depth-2 trees.
GBT_SHALLOW = GbtPreset("gbt_shallow", n_trees=6509, learning_rate=0.007786, max_depth=2,
                        subsample=0.7412, colsample=0.8643, reg_alpha=1.4622,
                        reg_lambda=3.9630, num_leaves=39)

PRESETS = [GBT_DEEP, GBT_SHALLOW]

# A set of parameters found by an earlier search: 1041 depth-3 trees.
GBT_GIVEN = GbtPreset("gbt_given", n_trees=1041, learning_rate=0.013712273, max_depth=3, subsample=0.656434248,
                      colsample=0.665553645, reg_alpha=0.856642778, reg_lambda=6.650067201, num_leaves=35)


@dataclass(frozen=True)
class TreeCandidate:
    """One regression tree."""

    name: str = "tree"
    max_depth: int = 5
    seed: int = 42

    def parameters(self) -> dict[str, float]:
        return {"max_depth": float(self.max_depth), "seed": float(self.seed)}

    def estimator(self) -> DecisionTreeRegressor:
        return DecisionTreeRegressor(featuresCol=FEATURES_VECTOR, labelCol=LABEL, predictionCol=PREDICTION,
                                     maxDepth=self.max_depth, maxBins=64, seed=self.seed)


@dataclass(frozen=True)
class LinearCandidate:
    """Least squares, solved from one pass over the rows."""

    name: str = "linear"

    def parameters(self) -> dict[str, float]:
        return {}

    def estimator(self) -> LinearRegression:
        return LinearRegression(featuresCol=FEATURES_VECTOR, labelCol=LABEL, predictionCol=PREDICTION,
                                solver="normal")


@dataclass(frozen=True)
class SuppliedCandidate:
    """Any Spark ML regressor under a name of the caller's choice."""

    name: str
    regressor: Estimator

    def parameters(self) -> dict[str, float]:
        """The regressor's numeric parameters that were set."""
        return {p.name: float(v) for p, v in self.regressor.extractParamMap().items()
                if self.regressor.isSet(p) and isinstance(v, int | float)}

    def estimator(self) -> Estimator:
        own = self.regressor.copy()
        own.setFeaturesCol(FEATURES_VECTOR)
        own.setLabelCol(LABEL)
        own.setPredictionCol(PREDICTION)
        return own


Candidate = GbtPreset | TreeCandidate | LinearCandidate | SuppliedCandidate

# Candidates that train in full within a few passes over the table.
TREE, LINEAR = TreeCandidate(), LinearCandidate()
CANDIDATES = [LINEAR, TREE]


def candidate_from_parameters(name: str, parameters: dict[str, float]) -> Candidate:
    """The candidate of this name with the parameters that were saved with its model.

    Other names than those of presets and quick candidates are boosted trees.
    """
    known = {c.name: c for c in [*PRESETS, *CANDIDATES]}
    whole = ("n_trees", "max_depth", "seed")
    values = {k: int(v) if k in whole else v for k, v in parameters.items()}
    return replace(known[name], **values) if name in known else GbtPreset(name, **values)


def feature_assembler(feature_cols: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=feature_cols, outputCol=FEATURES_VECTOR, handleInvalid="keep")


def model_pipeline(candidate: Candidate, feature_cols: list[str]) -> Pipeline:
    """Assemble the named feature columns and fit the candidate's regressor."""
    return Pipeline(stages=[feature_assembler(feature_cols), candidate.estimator()])


def fit_model(candidate: Candidate, train: DataFrame, feature_cols: list[str]) -> PipelineModel:
    pipeline = model_pipeline(candidate, feature_cols)
    if not isinstance(candidate, GbtPreset | TreeCandidate):
        return pipeline.fit(train)
    # Trees look at all rows several times before they keep them in a form of their own.
    assembler, regressor = pipeline.getStages()
    vectors = assembler.transform(train).select(LABEL, FEATURES_VECTOR).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return PipelineModel([assembler, regressor.fit(vectors)])
    finally:
        vectors.unpersist()


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction``; drops the assembled vector again."""
    return model.transform(df).drop(FEATURES_VECTOR)


def regression_metrics(scored: DataFrame, label_col: str = LABEL,
                       prediction_col: str = PREDICTION) -> dict[str, float | None]:
    """RMSE, MAE and R squared in one aggregate; R squared is null for a constant label."""
    e = F.col(label_col) - F.col(prediction_col)
    row = scored.agg(
        F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.var_pop(F.col(label_col)).alias("var"), F.count(F.lit(1)).alias("n"),
    ).first()
    mse, var = row["mse"], row["var"]
    return {
        "rmse": math.sqrt(mse) if mse is not None else None,
        "mae": row["mae"],
        "r2": (1.0 - mse / var) if (mse is not None and var) else None,
        "n": row["n"],
        "var": var,
    }


def fold_errors_many(candidates: list[Candidate], data: DataFrame, feature_cols: list[str],
                     fold_col: str = "fold", k: int = 5,
                     parallelism: int = 4) -> list[list[tuple[int, float, int]]]:
    """Per candidate, (fold, held-out MSE, held-out rows) after refitting on the other folds.

    Every (candidate, fold) fit is submitted to one pool of concurrent Spark
    jobs; each fit is itself distributed, so small tables keep the cluster
    busy and large ones queue fairly.  All of them read the same feature
    vectors, which are assembled once; only a caller's own regressor gets the
    whole table, as it may read any column.
    """
    vectors = feature_assembler(feature_cols).transform(data).select(LABEL, fold_col, FEATURES_VECTOR)
    vectors.persist(StorageLevel.MEMORY_AND_DISK)

    def one(job):
        i, f = job
        if isinstance(candidates[i], SuppliedCandidate):
            model = fit_model(candidates[i], data.where(F.col(fold_col) != f), feature_cols)
            held = predict(model, data.where(F.col(fold_col) == f))
        else:
            model = candidates[i].estimator().fit(vectors.where(F.col(fold_col) != f))
            held = model.transform(vectors.where(F.col(fold_col) == f))
        e = F.col(LABEL) - F.col(PREDICTION)
        row = held.agg(F.avg(e * e).alias("mse"), F.count(F.lit(1)).alias("n")).first()
        return i, f, row["mse"], row["n"]

    jobs = [(i, f) for i in range(len(candidates)) for f in range(k)]
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(jobs)))) as pool:
            results = list(pool.map(one, jobs))
    finally:
        vectors.unpersist()
    out: list[list] = [[] for _ in candidates]
    for i, f, mse, n in sorted(results):
        out[i].append((f, mse, n))
    return out


def cv_rmse_pooled(errors) -> float:
    """Root of the mean fold MSE."""
    mses = [m for _f, m, _n in errors if m is not None]
    return math.sqrt(sum(mses) / len(mses))


def cv_rmse_mean(errors) -> float:
    """Mean of the fold RMSEs."""
    rmses = [math.sqrt(m) for _f, m, _n in errors if m is not None]
    return sum(rmses) / len(rmses)


def split_counts(spark, model_path: str, feature_cols: list[str]) -> dict[str, float]:
    """Number of splits on each feature over all trees, read from the saved node table."""
    nodes = spark.read.parquet(f"{model_path.rstrip('/')}/stages/1_*/data")
    rows = (
        nodes.where(F.col("nodeData.leftChild") >= 0)
        .groupBy(F.col("nodeData.split.featureIndex").alias("fi"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    counts = {c: 0.0 for c in feature_cols}
    for r in rows:
        counts[feature_cols[r["fi"]]] = float(r["n"])
    return counts


def fit_estimator(estimator, train: DataFrame, feature_cols: list[str]) -> PipelineModel:
    """Fit any Spark ML regressor that reads ``features`` and ``efficiency``.

    The caller's estimator is placed behind the same feature assembler as the
    presets, so it trains, cross-validates, scores and saves like them.
    """
    return fit_model(SuppliedCandidate("supplied", estimator), train, feature_cols)


def model_importances(model: PipelineModel, feature_cols: list[str]) -> tuple[str, dict[str, float]]:
    """(kind, importance per feature) of any fitted model.

    Tree models report their normalised gain, linear models the absolute
    value of their coefficients, and other models nothing.
    """
    stage = model.stages[-1]
    if hasattr(stage, "featureImportances"):
        imp = stage.featureImportances.toArray()
        return "gain", {c: float(imp[i]) for i, c in enumerate(feature_cols)}
    if hasattr(stage, "coefficients"):
        coef = stage.coefficients.toArray()
        return "abs_coefficient", {c: abs(float(coef[i])) for i, c in enumerate(feature_cols)}
    return "none", {}


def fold_errors_for_estimator(estimator, data: DataFrame, feature_cols: list[str],
                              fold_col: str = "fold", k: int = 5) -> list[tuple[int, float, int]]:
    """(fold, held-out MSE, held-out rows) of a caller-supplied estimator."""
    out = []
    for f in range(k):
        model = fit_estimator(estimator, data.where(F.col(fold_col) != f), feature_cols)
        held = predict(model, data.where(F.col(fold_col) == f))
        e = F.col(LABEL) - F.col(PREDICTION)
        row = held.agg(F.avg(e * e).alias("mse"), F.count(F.lit(1)).alias("n")).first()
        out.append((f, row["mse"], row["n"]))
    return out
