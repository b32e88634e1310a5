"""Scoring jobs: raw tables, the submission file and uploaded CSV files.

Scoring applies the published preprocessing state and model in one
projection (literal-parameterised expressions plus the tree ensemble), so a
scored table has exactly the input's rows and partitions: no shuffle, no
Python.  Each scoring call appends one summary row per call to an
append-only prediction history table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.functions.positions import with_positions
from sunlit.operators import models as M
from sunlit.operators.publish import ModelRegistry, PublishedModel
from sunlit.plans.cleaning_jobs import parsed_readings
from sunlit.plans.model_jobs import prepare_training_set
from sunlit.session import checkpoint_root, new_work_dir
from sunlit.sources.uploads import header_report, parse_uploads, read_upload_lines

HISTORY_SCHEMA = (
    "run_id string, call string, upload_id long, scored_at timestamp, input_rows long, "
    "input_columns int, prediction_count long, prediction_mean double, prediction_min double, "
    "prediction_max double")


def publish_model(spark: SparkSession, folder: str, candidate: M.Candidate = M.TREE,
                  publish_to: str | None = None) -> str:
    """Fit preprocessing and a candidate on the training readings; return where both were published."""
    ts = prepare_training_set(spark, folder, numbered=False)
    model = M.fit_model(candidate, ts.table, ts.features)
    registry = ModelRegistry(spark, publish_to or new_work_dir(spark, "published"))
    return registry.save(PublishedModel(candidate.name, ts.state, model, None, candidate.parameters()))


def published_model(spark: SparkSession, folder: str, model_path: str | None) -> PublishedModel:
    """The model published at ``model_path``; without a path, one is trained and published first."""
    return PublishedModel.load(spark, model_path or publish_model(spark, folder))


def history_path(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark).rstrip('/')}/prediction_history"


def append_history(spark: SparkSession, rows: DataFrame, path: str | None = None) -> str:
    """Append summary rows to the history table (never rewritten)."""
    path = path or history_path(spark)
    rows.selectExpr(*[f.split(" ")[0] for f in HISTORY_SCHEMA.split(", ")]).write.mode(
        "append").parquet(path)
    return path


def _call_summary(spark, run_id: str, call: str, scored: DataFrame, input_columns: int) -> DataFrame:
    col = F.col("predicted_efficiency")
    return scored.agg(
        F.count(F.lit(1)).alias("input_rows"), F.count(col).alias("prediction_count"),
        F.avg(col).alias("prediction_mean"), F.min(col).alias("prediction_min"),
        F.max(col).alias("prediction_max"),
    ).select(
        F.lit(run_id).alias("run_id"), F.lit(call).alias("call"),
        F.lit(None).cast("long").alias("upload_id"), F.current_timestamp().alias("scored_at"),
        "input_rows", F.lit(input_columns).cast("int").alias("input_columns"),
        "prediction_count", "prediction_mean", "prediction_min", "prediction_max")


def log_call(spark: SparkSession, run_id: str, call: str, scored: DataFrame, input_columns: int,
             history: str | None = None) -> None:
    """Append a scoring call's summary to the history, unless a replayed call has done so already."""
    path = history or history_path(spark)
    try:
        if not spark.read.schema(HISTORY_SCHEMA).parquet(path).where(F.col("run_id") == run_id).isEmpty():
            return
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    append_history(spark, _call_summary(spark, run_id, call, scored, input_columns), path)


def score_table(published: PublishedModel, parsed: DataFrame) -> DataFrame:
    """Predicted efficiency for every parsed reading (not clamped)."""
    return published.score(parsed)


def score_csv_file(spark: SparkSession, published: PublishedModel, path: str,
                   output_path: str | None = None, id_column: str | None = None) -> DataFrame:
    """Score a CSV file of readings into ``predicted_efficiency``.

    Keeps the named id column when it is present in the file; writes the
    predictions as CSV with a header when ``output_path`` is given.
    """
    from sunlit.sources.readings import read_readings_csv

    parsed = read_readings_csv(spark, path)
    scored = published.score(parsed)
    cols = ([id_column] if id_column and id_column in parsed.columns else []) + ["predicted_efficiency"]
    out = scored.select(*cols)
    if output_path:
        out.write.mode("overwrite").option("header", True).csv(output_path)
    return out


def score_readings_table(spark: SparkSession, folder: str, model_path: str | None = None,
                         history: str | None = None) -> DataFrame:
    """Score every new reading (copies included) and log one history row for the call."""
    published = published_model(spark, folder, model_path)
    raw = parsed_readings(spark, folder, "new_readings")
    out = new_work_dir(spark, "scored-readings")
    score_table(published, raw).select("id", "received_at", "predicted_efficiency").write.mode(
        "overwrite").parquet(out)
    scored = spark.read.parquet(out)
    append_history(spark, _call_summary(spark, uuid.uuid4().hex, "readings_table", scored,
                                        len(raw.columns)), history)
    return scored


def score_submission_file(spark: SparkSession, folder: str, model_path: str | None = None,
                          history: str | None = None) -> DataFrame:
    """Score the new readings and write the submission: ids renumbered 0..n-1 in arrival order.

    Restores the published state and model from storage, numbers rows by
    (received_at, id) with distributed positions, writes a CSV with header
    ``id,efficiency`` and logs one history row.
    """
    published = published_model(spark, folder, model_path)
    raw = parsed_readings(spark, folder, "new_readings")
    scored = score_table(published, raw).select("id", "received_at", "predicted_efficiency")
    positioned, _n = with_positions(scored, ["received_at", "id"])
    submission = positioned.select(F.col("position").alias("id"),
                                   F.col("predicted_efficiency").alias("efficiency"))
    out = new_work_dir(spark, "submission")
    submission.orderBy("id").write.mode("overwrite").option("header", True).csv(f"{out}/csv")
    submission.write.mode("overwrite").parquet(f"{out}/table")
    result = spark.read.parquet(f"{out}/table")
    append_history(spark, _call_summary(
        spark, uuid.uuid4().hex, "submission",
        result.withColumnRenamed("efficiency", "predicted_efficiency"), len(raw.columns)), history)
    return result


def _score_uploads(spark, folder, model_path, history, out=None) -> tuple[DataFrame, str]:
    published = published_model(spark, folder, model_path)
    lines = read_upload_lines(spark, folder)
    out = out or new_work_dir(spark, "scored-uploads")
    # The typed upload rows are written first: parsing and scoring in one
    # stage would generate a method past the JVM's 64 KB limit.
    parse_uploads(lines).write.mode("overwrite").parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    scored = score_table(published, parsed).select(
        "upload_id", "line_no", "id", "predicted_efficiency")
    scored.write.mode("overwrite").parquet(f"{out}/table")
    result = spark.read.parquet(f"{out}/table")
    # One predictions CSV folder per upload, in line order; a large upload has several parts, each with a header.
    (result.repartitionByRange("upload_id", "line_no").sortWithinPartitions("upload_id", "line_no")
     .write.partitionBy("upload_id").option("header", True).csv(f"{out}/csv"))
    run_id = uuid.uuid4().hex
    col = F.col("predicted_efficiency")
    per_upload = result.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("input_rows"), F.count(col).alias("prediction_count"),
        F.avg(col).alias("prediction_mean"), F.min(col).alias("prediction_min"),
        F.max(col).alias("prediction_max"))
    calls = (
        header_report(lines).select("upload_id", "input_columns")
        .join(per_upload, "upload_id", "left")
        .select(F.lit(run_id).alias("run_id"), F.lit("upload").alias("call"), "upload_id",
                F.current_timestamp().alias("scored_at"),
                F.coalesce("input_rows", F.lit(0)).cast("long").alias("input_rows"),
                F.col("input_columns").cast("int").alias("input_columns"),
                F.coalesce("prediction_count", F.lit(0)).cast("long").alias("prediction_count"),
                "prediction_mean", "prediction_min", "prediction_max")
    )
    append_history(spark, calls, history)
    return result, run_id


def score_uploaded_csv(spark: SparkSession, folder: str, model_path: str | None = None,
                       history: str | None = None, out: str | None = None) -> DataFrame:
    """Score every data line of every uploaded file, keeping the file's id column when present.

    Also writes one folder of CSV files per upload to ``<out>/csv``.
    """
    result, _run = _score_uploads(spark, folder, model_path, history, out)
    return result


def prediction_history(spark: SparkSession, folder: str, model_path: str | None = None,
                       history: str | None = None) -> DataFrame:
    """Score the uploaded files and return the history rows appended by those calls."""
    _result, run_id = _score_uploads(spark, folder, model_path, history)
    path = history or history_path(spark)
    return (
        spark.read.parquet(path).where(F.col("run_id") == run_id)
        .select("upload_id", "scored_at", "input_rows", "input_columns", "prediction_count",
                "prediction_mean", "prediction_min", "prediction_max")
    )
