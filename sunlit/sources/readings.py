"""Readers for the readings tables (training readings and readings to score)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

from sunlit.columns import CATEGORIES, LABEL, MEASUREMENTS, TEXT_MEASUREMENTS
from sunlit.functions.parsing import null_nan, to_measurement
from sunlit.session import compile_in_parts


def _declared_fields(with_label: bool) -> list[StructField]:
    fields = [
        StructField("id", LongType()),
        StructField("panel_id", StringType()),
        StructField("read_at", TimestampType()),
        StructField("received_at", TimestampType()),
    ]
    for m in MEASUREMENTS:
        fields.append(StructField(m, StringType() if m in TEXT_MEASUREMENTS else DoubleType()))
    fields += [StructField(c, StringType()) for c in CATEGORIES]
    if with_label:
        fields.append(StructField(LABEL, DoubleType()))
    return fields


READINGS_SCHEMA = StructType(_declared_fields(True))
NEW_READINGS_SCHEMA = StructType(_declared_fields(False))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Fail unless every declared column is present with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"column {f.name} is {actual[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError("readings do not match the declared schema: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def read_readings(spark: SparkSession, folder: str, name: str = "readings") -> DataFrame:
    """Raw readings with the declared schema enforced (labelled when the table has a label)."""
    df = read_table(spark, folder, name)
    schema = READINGS_SCHEMA if LABEL in df.columns else NEW_READINGS_SCHEMA
    return enforce_schema(df, schema)


def parse_measurements(df: DataFrame) -> DataFrame:
    """Coerce the 12 measurements into doubles, keeping every other column and every row."""
    compile_in_parts(df.sparkSession)
    types = {f.name: f.dataType for f in df.schema.fields}
    replacements = {m: to_measurement(F.col(m), types[m]) for m in MEASUREMENTS if m in types}
    return df.withColumns(replacements)


def label_is_missing(col: F.Column | None = None) -> F.Column:
    """True where the label is null or NaN."""
    return null_nan(F.col(LABEL) if col is None else col).isNull()


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Readings from CSV files with a header, every field read as text.

    Missing-value tokens ('', NA, null, None, NaN) become null; measurements
    are then parsed like any other readings and the categories keep their
    exact text.  Columns may come in any order; absent ones are simply not
    there (scoring fills them from the fitted state).
    """
    from sunlit.columns import MISSING_TOKENS

    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").csv(path))
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    texts = {c: F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)) for c in raw.columns}
    out = raw.withColumns(texts)
    if "id" in out.columns:
        out = out.withColumn("id", F.trim(F.col("id")).try_cast("bigint"))
    return parse_measurements(out)
