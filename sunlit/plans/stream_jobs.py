"""Streaming jobs over posted records, each run to completion on what has arrived.

Each job starts an available-now streaming query with its own checkpoint in
a fresh folder below the shared checkpoint root, then returns the union of
what its sinks wrote.  Running the same job again against the same output
folder resumes from the checkpoint and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunlit.plans.scoring_jobs import log_call, published_model
from sunlit.session import new_work_dir
from sunlit.streaming import records


def parse_record_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed readings from every valid posted record; invalid payloads are quarantined."""
    out = out or new_work_dir(spark, "record-events")
    records.parse_record_stream(spark, folder, out)
    return records.read_batches(spark, f"{out}/records")


def score_record_stream(spark: SparkSession, folder: str, model_path: str | None = None,
                        out: str | None = None, history: str | None = None) -> DataFrame:
    """Score each valid posted record with the published model as the stream arrives.

    Appends one row per micro-batch to the prediction history.
    """
    published = published_model(spark, folder, model_path)
    out = out or new_work_dir(spark, "record-scores")

    def log(scored: DataFrame, batch_id: int) -> None:
        log_call(spark, f"{out}#{batch_id}", "record_stream", scored, len(records.RECORD_COLUMNS), history)

    records.score_record_stream_into(spark, folder, published, out, log)
    return records.read_batches(spark, f"{out}/predictions")


def stream_event_counts_hourly(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per gateway and arrival hour: events, invalid payloads and distinct readings."""
    out = out or new_work_dir(spark, "record-counts")
    records.hourly_counts_into(spark, folder, out)
    return records.hourly_counts_result(spark, out)
