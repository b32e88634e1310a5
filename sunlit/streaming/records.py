"""Structured Streaming over posted JSON records (``record_events``).

A record is valid when its payload is a JSON object and nothing else; fields
are read by name as text and then typed, so absent and unreadable fields are
null and extra fields (such as ``firmware``) are ignored.  Invalid payloads are quarantined with
their event id.

Every stream writes through ``foreachBatch`` into folders keyed by the
micro-batch id, overwriting that folder if a batch is replayed.  Together
with the query's checkpoint this makes each sink exactly-once: a stopped
job restarts from the last committed offset, and a batch that was written
but not committed is rewritten in place, never duplicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from sunlit.columns import CATEGORIES, MEASUREMENTS
from sunlit.functions.parsing import parse_number_text

RECORD_EVENTS_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("arrived_at", TimestampType()),
    StructField("gateway", StringType()),
    StructField("payload", StringType()),
])

_CORRUPT = "_corrupt_record"
PAYLOAD_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ["reading_id", "panel_id", "measured_at", *MEASUREMENTS, *CATEGORIES]])
# The payload is read as a field between others, so that text after the object is an error too.
_ENVELOPE = StructType([StructField("record", PAYLOAD_SCHEMA), StructField("end", LongType()), StructField(_CORRUPT, StringType())])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false",
                 "allowNonNumericNumbers": "false"}

RECORD_COLUMNS = (["event_id", "arrived_at", "reading_id", "panel_id", "measured_at"]
                  + MEASUREMENTS + CATEGORIES)


def record_event_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The ``record_events`` table of a folder, one file or many, read as a file stream."""
    return (
        spark.readStream.schema(RECORD_EVENTS_SCHEMA)
        .options(**({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}))
        .parquet(f"{folder}/record_events.parque[t]")  # a pattern fits a file as well as a folder
    )


def with_parsed_payload(events: DataFrame) -> DataFrame:
    """Add ``valid`` and the typed record fields (null for invalid payloads)."""
    enveloped = F.concat(F.lit('{"record":'), F.col("payload"), F.lit(',"end":1}'))
    read = F.from_json(enveloped, _ENVELOPE, _JSON_OPTIONS)
    parsed = events.withColumn("__e", read).withColumn("__j", F.col("__e.record"))
    valid = F.col("__j").isNotNull() & F.col("__e.end").isNotNull() & F.col(f"__e.{_CORRUPT}").isNull()
    cols = {
        "valid": valid,
        "reading_id": F.col("__j.reading_id").try_cast("bigint"),
        "panel_id": F.col("__j.panel_id"),
        "measured_at": F.try_to_timestamp(F.col("__j.measured_at")),
    }
    cols.update({m: parse_number_text(F.col(f"__j.{m}")) for m in MEASUREMENTS})
    cols.update({c: F.col(f"__j.{c}") for c in CATEGORIES})
    return parsed.withColumns(cols).drop("__e", "__j")


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("valid")).select(*RECORD_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select(
        "event_id", "arrived_at", "gateway", "payload",
        F.lit("invalid_json_object").alias("reason"))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def run_to_completion(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def parse_record_stream(spark: SparkSession, folder: str, out: str) -> None:
    """Stream records into ``out/records`` and invalid payloads into ``out/quarantine``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_payload(batch).persist()
        _write_batch(valid_records(parsed), f"{out}/records", batch_id)
        _write_batch(quarantined(parsed), f"{out}/quarantine", batch_id)
        parsed.unpersist()

    query = (
        record_event_stream(spark, folder).writeStream
        .foreachBatch(sink)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Union of every micro-batch folder written below ``path``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).drop("batch_id")


def score_record_stream_into(spark: SparkSession, folder: str, published, out: str,
                             log: Callable[[DataFrame, int], None]) -> None:
    """Score each valid record as it arrives and append predictions; ``log`` gets each batch's."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_payload(batch).persist()
        records = valid_records(parsed)
        scored = published.score(records).select(
            "event_id", "reading_id", "arrived_at", "predicted_efficiency").persist()
        _write_batch(scored, f"{out}/predictions", batch_id)
        _write_batch(quarantined(parsed), f"{out}/quarantine", batch_id)
        log(scored, batch_id)
        scored.unpersist()
        parsed.unpersist()

    query = (
        record_event_stream(spark, folder).writeStream
        .foreachBatch(sink)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)


def hourly_counts_into(spark: SparkSession, folder: str, out: str) -> None:
    """Per micro-batch: partial counts per gateway and arrival hour, and distinct reading keys.

    Partial counts from all batches add up to the exact totals, and the
    per-batch distinct (gateway, hour, reading) keys deduplicate across
    batches at read time, so the result is exact without holding every
    reading id in streaming state, and no event is ever dropped as late.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_payload(batch).withColumn(
            "window_start", F.window("arrived_at", "1 hour").getField("start")).persist()
        counts = parsed.groupBy("gateway", "window_start").agg(
            F.count(F.lit(1)).alias("events"),
            F.sum((~F.col("valid")).cast("long")).alias("invalid"))
        keys = (parsed.where(F.col("valid") & F.col("reading_id").isNotNull())
                .select("gateway", "window_start", "reading_id").distinct())
        _write_batch(counts, f"{out}/counts", batch_id)
        _write_batch(keys, f"{out}/keys", batch_id)
        parsed.unpersist()

    query = (
        record_event_stream(spark, folder).writeStream
        .foreachBatch(sink)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)


def hourly_counts_result(spark: SparkSession, out: str) -> DataFrame:
    counts = (
        read_batches(spark, f"{out}/counts",
                     "gateway string, window_start timestamp, events long, invalid long, batch_id long")
        .groupBy("gateway", "window_start")
        .agg(F.sum("events").alias("events"), F.sum("invalid").alias("invalid"))
    )
    distinct = (
        read_batches(spark, f"{out}/keys",
                     "gateway string, window_start timestamp, reading_id long, batch_id long")
        .distinct()
        .groupBy("gateway", "window_start").agg(F.count(F.lit(1)).alias("distinct_readings"))
    )
    return (
        counts.join(distinct, ["gateway", "window_start"], "left")
        .select("gateway", "window_start", F.col("events").cast("long"),
                F.col("invalid").cast("long"),
                F.coalesce("distinct_readings", F.lit(0)).cast("long").alias("distinct_readings"))
    )


STATUS_SCHEMA = ("panel_id string, event_id long, reading_id long, measured_at timestamp, arrived_at timestamp, "
                 "predicted_efficiency double")


def latest_per_panel(records: DataFrame) -> DataFrame:
    """Each panel's record with the latest measurement, then arrival, then event id; no measurement time is earliest."""
    order = F.struct("measured_at", "arrived_at", "event_id")
    return (records.where("panel_id is not null").groupBy("panel_id")
            .agg(F.max_by(F.struct(*records.columns), order).alias("latest")).select("latest.*"))


def panel_status(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The current table of the panels' latest records, or that of the last batch before a given one.

    Every batch writes the whole table anew under its number, so a replayed
    batch starts from what the one before it left.
    """
    versions = spark.read.schema(f"{STATUS_SCHEMA}, batch_id long").parquet(f"{out}/status")
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def panel_status_into(spark: SparkSession, folder: str, published, out: str, files_per_batch: int | None = None) -> None:
    """Keep one row per panel in ``out/status`` as records arrive, in whatever order; quarantine invalid payloads."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = with_parsed_payload(batch).persist()
        _write_batch(quarantined(parsed), f"{out}/quarantine", batch_id)
        # Only a batch's latest record of each panel is scored.
        status = published.score(latest_per_panel(valid_records(parsed))).select(*(f.split()[0] for f in STATUS_SCHEMA.split(", ")))
        if batch_id:
            status = latest_per_panel(status.unionByName(panel_status(spark, out, batch_id)))
        _write_batch(status, f"{out}/status", batch_id)
        parsed.unpersist()

    query = (
        record_event_stream(spark, folder, files_per_batch).writeStream
        .foreachBatch(sink)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
