"""Cleaning operators: deduplication, range clamps, negative correction, imputation.

Each operator is a DataFrame -> DataFrame projection or a small fit that
returns driver-side constants; the constants then become literals in the
next projection, so applying fitted cleaning never joins or shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunlit.columns import (CATEGORIES, CONTENT_COLUMNS, LABEL, MEASUREMENTS,
                            NEGATIVE_TO_MEDIAN, RANGE_RULES, VALID_MEDIAN_COLUMNS)
from sunlit.functions.quantiles import quantiles


def drop_duplicate_readings(parsed: DataFrame) -> DataFrame:
    """One row per distinct reading content, with the earliest arrival time.

    Content is every column except ``received_at``; null equals null.  The
    grouped aggregate combines copies map-side, so a heavily repeated reading
    ships one partial row per task, not one row per copy.
    """
    content = [c for c in CONTENT_COLUMNS if c in parsed.columns]
    others = [c for c in parsed.columns if c not in content and c != "received_at"]
    aggs = [F.min("received_at").alias("received_at")]
    aggs += [F.min_by(F.col(c), F.col("received_at")).alias(c) for c in others]
    out = parsed.groupBy(*content).agg(*aggs)
    order = [c for c in parsed.columns if c in out.columns]
    return out.select(*order)


def clamp(col: Column, lower: float | None, upper: float | None) -> Column:
    """Move values outside [lower, upper] onto the bound; null stays null."""
    expr = None
    if lower is not None:
        expr = F.when(col < F.lit(lower), F.lit(lower))
    if upper is not None:
        expr = (expr.when(col > F.lit(upper), F.lit(upper)) if expr is not None
                else F.when(col > F.lit(upper), F.lit(upper)))
    return expr.otherwise(col) if expr is not None else col


def clamp_ranges(df: DataFrame, rules: dict = RANGE_RULES) -> DataFrame:
    """Clamp the range-checked measurements present in ``df``."""
    return df.withColumns({c: clamp(F.col(c), lo, hi) for c, (lo, hi) in rules.items()
                           if c in df.columns})


def column_medians(df: DataFrame, columns: list[str], method: str = "exact") -> dict[str, float]:
    """Median of each column's non-null values, 0 for a column without values."""
    if not columns:
        return {}
    q = quantiles(df, columns, [0.5], method=method)
    return {c: (q[c][0] if q[c][0] is not None else 0.0) for c in columns}


def fit_negative_fill(df: DataFrame, columns: list[str] = NEGATIVE_TO_MEDIAN,
                      method: str = "exact") -> dict[str, float]:
    """Medians (negatives included) that replace negative values."""
    return column_medians(df, [c for c in columns if c in df.columns], method)


def replace_negatives(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace negative values by the fitted fill; null stays null."""
    return df.withColumns({
        c: F.when(F.col(c) < 0, F.lit(float(v))).otherwise(F.col(c))
        for c, v in fills.items() if c in df.columns
    })


def fit_valid_medians(df: DataFrame, method: str = "exact") -> dict[str, float]:
    """Post-cleaning medians recorded as fitted state."""
    return column_medians(df, [c for c in VALID_MEDIAN_COLUMNS if c in df.columns], method)


def fill_constants(df: DataFrame, fills: dict) -> DataFrame:
    """Fill nulls with per-column constants, adding absent columns as the constant."""
    updates = {}
    for c, v in fills.items():
        lit = F.lit(v)
        updates[c] = F.coalesce(F.col(c), lit) if c in df.columns else lit
    return df.withColumns(updates)


def zero_numeric_fill(columns: list[str] = MEASUREMENTS) -> dict[str, float]:
    return {c: 0.0 for c in columns}


def empty_category_fill(columns: list[str] = CATEGORIES) -> dict[str, str]:
    return {c: "" for c in columns}


def fit_median_fill(df: DataFrame, columns: list[str] = MEASUREMENTS,
                    method: str = "exact") -> dict[str, float]:
    return column_medians(df, columns, method)


def fit_category_modes(df: DataFrame, columns: list[str] = CATEGORIES) -> dict[str, str]:
    """Most frequent non-null value per column; ties go to the smallest value.

    Counts are a grouped aggregate over (column, value) pairs, so a dominant
    value is combined map-side; only one row per column reaches the driver.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    best = (
        pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("column_name")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("b"))
        .select("column_name", F.col("b.value").alias("mode"))
        .collect()
    )
    found = {r["column_name"]: r["mode"] for r in best}
    return {c: found.get(c, "") for c in columns}


def training_rows(df: DataFrame) -> DataFrame:
    """Rows that can train: the label is neither null nor NaN."""
    return df.where(F.col(LABEL).isNotNull() & ~F.isnan(F.col(LABEL)))
