"""Ridge regression from sums of feature products.

Everything that a ridge fit and its squared error need from a table is one
small matrix: the sums of the products of every two columns among a constant,
the features and the label.  One pass gives that matrix for each fold, and any
number of penalties, training folds and test folds are then solved from those
matrices without reading the rows again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.regression import LinearRegressionModel
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Combinations of features that vary less than this share of the most varying one count as constant.
CONSTANT = 1e-12


def product_sums(rows: DataFrame, features: list[str] | Column, label: str, group: str | None = None) -> dict[int, np.ndarray]:
    """Per group, the sums of products of (1, features..., label) over its rows.

    ``features`` are the names of number columns, or one array column.  The
    driver gets one such matrix per group, whatever the number of rows.
    """
    values = features if isinstance(features, Column) else F.array(*(F.col(c).cast("double") for c in features))
    rows = rows.select((F.col(group) if group else F.lit(0)).cast("int").alias("group"),
                       F.concat(F.array(F.lit(1.0)), values, F.array(F.col(label).cast("double"))).alias("values"))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            groups = batch["group"].to_numpy()
            table = batch["values"].flatten().to_numpy(zero_copy_only=False).reshape(len(groups), -1)
            for g in np.unique(groups).tolist():
                part = table[groups == g]
                sums[g] = sums.get(g, 0) + part.T @ part
        for g, found in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(found.size, g, np.int32)), pa.array(np.arange(found.size)),
                                              pa.array(found.ravel())], ["group", "cell", "total"])

    cells = (rows.mapInArrow(add_up, "group int, cell long, total double")
             .groupBy("group", "cell").agg(F.sum("total").alias("total")).toPandas().sort_values("cell"))
    return {int(g): part["total"].to_numpy().reshape(math.isqrt(len(part)), -1) for g, part in cells.groupby("group")}


def solve(sums: np.ndarray, penalty: float, n: float | None = None) -> np.ndarray:
    """Intercept and coefficients that minimise the mean squared error plus ``penalty`` times the squared coefficients.

    Where several coefficients fit equally well, as for equal features, the
    weight is shared out evenly among them.  ``n`` is the number of rows where
    the first sum does not count them, as after ``group_effects.eliminated``.
    """
    penalty = penalty * n / sums[0, 0] if n else penalty
    mean = sums[0, 1:] / sums[0, 0]
    spread = sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
    size = np.sqrt(np.clip(np.diag(spread)[:-1], 0, None))
    size[size <= 1e-9 * np.abs(mean[:-1])] = 0  # constant but for rounding
    used, size = size > 0, np.where(size > 0, size, 1.0)
    system = spread[:-1, :-1] / np.outer(size, size) * np.outer(used, used) + np.diag(penalty / size**2)
    found = np.linalg.lstsq(system, used * spread[:-1, -1] / size, rcond=CONSTANT)[0] / size
    return np.append(mean[-1] - found @ mean[:-1], found)


def squared_error(sums: np.ndarray, weights: np.ndarray, n: float | None = None) -> float:
    """Mean squared error of a linear model, given as by ``solve``, over the rows behind the sums."""
    errors = np.append(-weights, 1.0)
    return max(0.0, float(errors @ sums @ errors / (n or sums[0, 0])))


def cross_validate(by_fold: dict[int, np.ndarray], penalty: float) -> list[float]:
    """RMSE on each fold of the model fitted on all others."""
    return [math.sqrt(squared_error(held, solve(sum(s for other, s in by_fold.items() if other != fold), penalty)))
            for fold, held in sorted(by_fold.items())]


def chosen(by_fold: dict[int, np.ndarray], columns: list[int]) -> dict[int, np.ndarray]:
    """The sums of some of the features only, given by their places from 0, as if no other had been summed."""
    kept = [0, *(c + 1 for c in columns), -1]
    return {fold: sums[np.ix_(kept, kept)] for fold, sums in by_fold.items()}


def linear(weights: np.ndarray, features: list[str]) -> Column:
    """The prediction of a linear model, given as by ``solve``, for a row."""
    intercept, *coefficients = weights.tolist()
    return sum((F.lit(w) * F.col(c) for c, w in zip(features, coefficients, strict=True)), F.lit(intercept))


def held_out_prediction(by_fold: dict[int, np.ndarray], features: list[str], penalty: float, fold: str = "fold") -> Column:
    """Each row's prediction by the model fitted on the folds that do not hold it."""
    expected = F.lit(None).cast("double")
    for held in by_fold:
        model = linear(solve(sum(s for f, s in by_fold.items() if f != held), penalty), features)
        expected = F.when(F.col(fold) == held, model).otherwise(expected)
    return expected


def linear_model(weights: np.ndarray, features_col: str, prediction_col: str, uid: str = "ridge") -> LinearRegressionModel:
    """Weights, given as by ``solve``, as a Spark ML model."""
    intercept, *coefficients = weights.tolist()
    model = LinearRegressionModel(JavaWrapper._new_java_obj(
        "org.apache.spark.ml.regression.LinearRegressionModel", uid, Vectors.dense(coefficients), intercept))
    return model.setFeaturesCol(features_col).setPredictionCol(prediction_col)


class RidgeRegression(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Least squares with a penalty on the squared coefficients, none by default, in one pass over the rows."""

    penalty = Param(Params._dummy(), "penalty", "weight of the squared coefficients", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, penalty: float = 0.0):
        super().__init__()
        self._setDefault(penalty=0.0)
        self._set(**self._input_kwargs)

    def setFeaturesCol(self, value: str) -> RidgeRegression:
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str) -> RidgeRegression:
        return self._set(labelCol=value)

    def setPredictionCol(self, value: str) -> RidgeRegression:
        return self._set(predictionCol=value)

    def _fit(self, dataset: DataFrame) -> LinearRegressionModel:
        features = vector_to_array(F.col(self.getFeaturesCol()))
        sums = product_sums(dataset, features, self.getLabelCol()).get(0)
        if sums is None:
            raise ValueError("no rows to fit a regression on")
        weights = solve(sums, self.getOrDefault(self.penalty))
        return linear_model(weights, self.getFeaturesCol(), self.getPredictionCol(), self.uid)
