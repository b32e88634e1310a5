"""A published model: fitted preprocessing state and regressor saved as one unit.

Layout of a published folder::

    <folder>/state/   the preprocessing statistics (a small Parquet table)
    <folder>/model/   the Spark ML PipelineModel (assembler + boosted trees)
    <folder>/meta/    one JSON row: name, cross-validated RMSE, parameters, and those of them that were not applied
    <folder>/estimator/   the unfitted regressor, if a caller supplied it
    <folder>/effects/     what each value of a column adds to the prediction, if the model has that

A registry is a folder of candidates keyed by name.  One model at a time is
published: each release has a folder of its own, and a table lists them, so
that publishing is one appended row and readers never see half a model.
"""

from __future__ import annotations

import uuid
import warnings
from dataclasses import dataclass, field

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType, StructField, StructType

from sunlit.operators.models import PREDICTION, Candidate, SuppliedCandidate, candidate_from_parameters, predict
from sunlit.operators.transforms import PreprocessingState

META_SCHEMA = StructType([
    StructField("model_name", StringType()),
    StructField("cv_rmse", DoubleType()),
    StructField("parameters", MapType(StringType(), DoubleType())),
])
SAVED_SCHEMA = StructType([*META_SCHEMA, StructField("not_applied", ArrayType(StringType()))])


RELEASES_SCHEMA = "release long, folder string"


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


@dataclass
class PublishedModel:
    name: str
    state: PreprocessingState
    model: PipelineModel
    cv_rmse: float | None = None
    parameters: dict[str, float] = field(default_factory=dict)
    #: An unfitted regressor that refits this model, where its name and parameters do not say how.
    estimator: Estimator | None = None
    #: A column of the readings and ``effect``: what each of its values adds to the prediction.  Other values add nothing.
    effects: DataFrame | None = None
    #: Parameters that were given but that the learner cannot honour.
    not_applied: list[str] = field(default_factory=list)

    @property
    def candidate(self) -> Candidate:
        """What to fit again, as in cross-validation."""
        if self.estimator is not None:
            return SuppliedCandidate(self.name, self.estimator)
        return candidate_from_parameters(self.name, self.parameters)

    def metadata(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.name, self.cv_rmse, {k: float(v) for k, v in self.parameters.items()})],
            META_SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> None:
        folder = folder.rstrip("/")
        self.state.save(spark, f"{folder}/state")
        self.model.write().overwrite().save(f"{folder}/model")
        if self.estimator is not None:
            self.estimator.write().overwrite().save(f"{folder}/estimator")
        if self.effects is not None:
            self.effects.write.mode("overwrite").parquet(f"{folder}/effects")
        row = (*self.metadata(spark).first(), self.not_applied)
        spark.createDataFrame([row], SAVED_SCHEMA).coalesce(1).write.mode("overwrite").json(f"{folder}/meta")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PublishedModel":
        folder = folder.rstrip("/")
        meta = spark.read.schema(SAVED_SCHEMA).json(f"{folder}/meta").first()
        return cls(
            name=meta["model_name"],
            state=PreprocessingState.load(spark, f"{folder}/state"),
            model=PipelineModel.load(f"{folder}/model"),
            cv_rmse=meta["cv_rmse"],
            parameters=dict(meta["parameters"] or {}),
            estimator=(DefaultParamsReader.loadParamsInstance(f"{folder}/estimator", spark)
                       if path_exists(spark, f"{folder}/estimator") else None),
            not_applied=list(meta["not_applied"] or []),
            effects=spark.read.parquet(f"{folder}/effects") if path_exists(spark, f"{folder}/effects") else None,
        )

    def score(self, parsed: DataFrame, output_col: str = "predicted_efficiency") -> DataFrame:
        """Preprocess parsed readings with the stored state and predict; never clamps."""
        features = self.state.apply(parsed)
        scored = predict(self.model, features).withColumnRenamed(PREDICTION, output_col)
        if self.effects is None:
            return scored
        column = self.effects.columns[0]
        added = self.effects.select(F.col(column).alias("__value"), F.col("effect").alias("__effect"))
        return (scored.join(added, F.col(column) == F.col("__value"), "left")
                .withColumn(output_col, F.col(output_col) + F.coalesce("__effect", F.lit(0.0))).drop("__value", "__effect"))


class ModelRegistry:
    """Published models stored below one folder, one sub-folder per name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, published: PublishedModel) -> str:
        path = self.path(published.name)
        published.save(self.spark, path)
        return path

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/meta")

    def _last_release(self):
        path = f"{self.root}/releases/list"
        if path_exists(self.spark, path):
            return self.spark.read.schema(RELEASES_SCHEMA).json(path).orderBy(F.desc("release"), "folder").first()
        return None

    def publish(self, published: PublishedModel) -> str:
        """Make a model the published one, in place of the last."""
        last, folder = self._last_release(), f"releases/{uuid.uuid4().hex}"
        published.save(self.spark, f"{self.root}/{folder}")
        row = [(last["release"] + 1 if last else 1, folder)]
        self.spark.createDataFrame(row, RELEASES_SCHEMA).coalesce(1).write.mode("append").json(f"{self.root}/releases/list")
        return f"{self.root}/{folder}"

    def published(self) -> PublishedModel:
        """The model that was published last; an error if none was."""
        last = self._last_release()
        if last is None:
            raise LookupError(f"no model is published in {self.root}")
        return PublishedModel.load(self.spark, f"{self.root}/{last['folder']}")

    def load_one(self, name: str) -> PublishedModel:
        """The saved candidate of this name; an error if there is none."""
        if not self.exists(name):
            raise LookupError(f"no candidate named {name!r} is saved in {self.root}")
        return PublishedModel.load(self.spark, self.path(name))

    def load(self, names: list[str]) -> dict[str, PublishedModel]:
        """Load the named models; a name that was never saved warns and is skipped."""
        out = {}
        for name in names:
            if not self.exists(name):
                warnings.warn(f"model {name!r} was never saved; skipping it", stacklevel=2)
                continue
            out[name] = PublishedModel.load(self.spark, self.path(name))
        return out


def prediction_summary(scored: DataFrame, col: str = "predicted_efficiency") -> dict:
    """Count, mean, min and max of one call's predictions in one aggregate."""
    row = scored.agg(F.count(F.col(col)).alias("n"), F.avg(col).alias("mean"),
                     F.min(col).alias("min"), F.max(col).alias("max")).first()
    return row.asDict()
