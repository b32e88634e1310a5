"""Uploaded CSV files stored one physical line per row (``upload_id, line_no, line``).

A file's header is its line 1.  Each data line is parsed with Spark's CSV
parser (``from_csv``: commas inside double quotes, doubled quotes), and the
fields are matched to names by their position in the file's header.  The
header table has one row per file and joins back to the lines; the join is
left to AQE, which broadcasts it while small and splits a hot file's
partition when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.columns import CATEGORIES, INPUT_SCHEMA, MEASUREMENTS, MISSING_TOKENS
from sunlit.functions.parsing import parse_number_text, trimmed
from sunlit.sources.readings import read_table

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "nullValue": "\u0000"}
# A comma with an even number of quotes after it is outside quotes.
_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_QUOTED = r'(?s)^\s*"(.*)"\s*$'


def read_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_lines")


def strip_line(lines: DataFrame) -> DataFrame:
    """Remove one trailing carriage return from every line."""
    return lines.withColumn("text", F.regexp_replace(F.col("line"), "\r$", ""))


def header_name(text: Column) -> Column:
    """A header field without its quotes and surrounding space; a doubled quote inside quotes counts once."""
    unquoted = F.replace(F.regexp_replace(text, _QUOTED, "$1"), F.lit('""'), F.lit('"'))
    return trimmed(F.when(text.rlike(_QUOTED), unquoted).otherwise(text))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: upload_id and its trimmed header names."""
    return (
        strip_line(lines).where(F.col("line_no") == 1)
        .select("upload_id", F.transform(F.split(F.col("text"), _COMMA, -1), header_name).alias("header"))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines after the header, with as many CSV fields as the widest header has."""
    width = headers(lines).agg(F.max(F.size("header"))).first()[0] or 1
    parsed = F.from_csv(F.col("text"), ", ".join(f"_c{i} string" for i in range(width)), _CSV_OPTIONS)
    return (
        strip_line(lines).where((F.col("line_no") > 1) & (F.col("text") != ""))
        .select("upload_id", "line_no",
                F.array(*[parsed.getField(f"_c{i}") for i in range(width)]).alias("fields"))
    )


def field(name: str) -> Column:
    """Raw text of the named column on a line joined to its header; null when absent."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.element_at(F.col("fields"), pos.cast("int")))


def missing_to_null(raw: Column) -> Column:
    return F.when(~raw.isin(*MISSING_TOKENS), raw)


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Typed readings, one row per data line: upload_id, line_no, id, panel_id, measurements, categories."""
    joined = data_lines(lines).join(headers(lines), "upload_id")
    cols = [
        "upload_id", "line_no",
        trimmed(missing_to_null(field("id"))).try_cast("bigint").alias("id"),
        missing_to_null(field("panel_id")).alias("panel_id"),
    ]
    cols += [parse_number_text(missing_to_null(field(m))).alias(m) for m in MEASUREMENTS]
    cols += [missing_to_null(field(c)).alias(c) for c in CATEGORIES]
    return joined.select(*cols)


def header_report(lines: DataFrame) -> DataFrame:
    """Per file: header field count, id presence, missing declared and extra columns."""
    declared = F.array(*[F.lit(c) for c in MEASUREMENTS + CATEGORIES])
    schema = F.array(*[F.lit(c) for c in INPUT_SCHEMA])
    return headers(lines).select(
        "upload_id", "header",
        F.size("header").alias("input_columns"),
        F.array_contains("header", "id").alias("has_id"),
        F.array_except(declared, F.col("header")).alias("missing"),
        F.array_except(F.col("header"), schema).alias("extra"),
    )


def parse_upload_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings parsed from every uploaded CSV file."""
    return parse_uploads(read_upload_lines(spark, folder))


def add_absent_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, each declared column missing from its header and the constant it is filled with."""
    report = header_report(read_upload_lines(spark, folder))
    col = F.explode("missing").alias("column_name")
    return (
        report.select("upload_id", col)
        .withColumn("fill_value", F.when(F.col("column_name").isin(*MEASUREMENTS), F.lit("0"))
                    .otherwise(F.lit("")))
    )


def align_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per file and column name: kept, added (declared, absent), absent (id or panel_id), dropped."""
    report = header_report(read_upload_lines(spark, folder))
    schema = F.array(*[F.lit(c) for c in INPUT_SCHEMA])
    in_header = report.select("upload_id", F.explode(F.array_distinct("header")).alias("column_name"))
    in_header = in_header.withColumn(
        "action", F.when(F.col("column_name").isin(*INPUT_SCHEMA), F.lit("kept"))
        .otherwise(F.lit("dropped")))
    not_in_header = (
        report.select("upload_id", F.explode(F.array_except(schema, F.col("header"))).alias("column_name"))
        .withColumn("action", F.when(F.col("column_name").isin("id", "panel_id"), F.lit("absent"))
                    .otherwise(F.lit("added")))
    )
    return in_header.unionByName(not_in_header)


def upload_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: data lines, id presence, missing and extra columns, null and unparsable cells.

    A null cell is a present declared column whose field is missing or a
    missing-value token; an unparsable cell is present measurement text that
    does not parse as a number.  Counts are summed per line and then per file,
    so a very large file aggregates map-side.
    """
    lines = read_upload_lines(spark, folder)
    report = header_report(lines)
    joined = data_lines(lines).join(report.select("upload_id", "header"), "upload_id")
    def present(name: str) -> Column:
        return F.array_contains(F.col("header"), F.lit(name))

    null_cells = sum(
        (present(c) & missing_to_null(field(c)).isNull()).cast("int")
        for c in MEASUREMENTS + CATEGORIES)
    unparsable = sum(
        (missing_to_null(field(m)).isNotNull() & parse_number_text(missing_to_null(field(m))).isNull())
        .cast("int") for m in MEASUREMENTS)
    per_file = (
        joined.groupBy("upload_id")
        .agg(F.count(F.lit(1)).alias("data_lines"),
             F.sum(null_cells).alias("null_cells"),
             F.sum(unparsable).alias("unparsable_cells"))
    )
    return (
        report.join(per_file, "upload_id", "left")
        .select("upload_id",
                F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
                "has_id",
                F.size("missing").cast("int").alias("missing_columns"),
                F.size("extra").cast("int").alias("extra_columns"),
                F.coalesce("null_cells", F.lit(0)).cast("long").alias("null_cells"),
                F.coalesce("unparsable_cells", F.lit(0)).cast("long").alias("unparsable_cells"))
    )
