"""Fitted preprocessing: clip bounds, one-hot levels, robust scaling, and their state.

Fitting runs a handful of global aggregates (medians, quantiles, distinct
category levels); every fitted value is a driver-side constant.  Applying
the state is then a single projection of literal-parameterised expressions,
so scoring a table or a stream never shuffles and never calls Python.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.columns import CATEGORIES, CLIPPED_COLUMNS, DROPPED_FEATURES, SCALED_COLUMNS
from sunlit.functions.features import derived_feature_columns
from sunlit.functions.quantiles import exact_order_statistics, interpolate, quantiles
from sunlit.operators.cleaning import (clamp, clamp_ranges, drop_duplicate_readings,
                                       empty_category_fill, fill_constants, fit_category_modes,
                                       fit_median_fill, fit_negative_fill, fit_valid_medians,
                                       replace_negatives, training_rows, zero_numeric_fill)
from sunlit.session import compile_in_parts, new_work_dir

OUTLIER_METHODS = ("percentile", "iqr", None)
#: The quantiles that each outlier method takes its bounds from.
BOUND_QUANTILES = {"percentile": [0.01, 0.99], "iqr": [0.25, 0.75]}
QUARTILES = [0.25, 0.5, 0.75]


def derive_features(df: DataFrame) -> DataFrame:
    """Add the 13 derived features to cleaned readings."""
    return df.withColumns(derived_feature_columns())


def outlier_bounds(quantile: dict[float, float | None], method: str) -> tuple[float | None, float | None]:
    """Clip bounds from a column's quantiles: [p1, p99] or the interquartile fences."""
    lower, upper = (quantile[p] for p in BOUND_QUANTILES[method])
    if method == "percentile" or lower is None:
        return lower, upper
    return lower - 1.5 * (upper - lower), upper + 1.5 * (upper - lower)


def fit_clip_bounds(df: DataFrame, columns: list[str] = CLIPPED_COLUMNS,
                    method: str = "percentile",
                    quantile_method: str = "exact") -> dict[str, tuple[float, float]]:
    """Per-column clip bounds: [p1, p99] or the interquartile fences."""
    if method not in BOUND_QUANTILES:
        raise ValueError(f"unknown outlier method {method!r}; use 'percentile' or 'iqr'")
    probs = BOUND_QUANTILES[method]
    found = quantiles(df, columns, probs, method=quantile_method)
    return {c: outlier_bounds(dict(zip(probs, found[c], strict=True)), method) for c in columns}


def clip_columns(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """Clip each column to its bounds; infinities clip like numbers, null stays null."""
    return df.withColumns({c: clamp(F.col(c), lo, hi) for c, (lo, hi) in bounds.items()
                           if c in df.columns})


def distinct_levels(df: DataFrame, columns: list[str] = CATEGORIES) -> DataFrame:
    """Each column's distinct non-null levels: (column_name, level)."""
    return (
        df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns
        ])).alias("p"))
        .select("p.*").where(F.col("level").isNotNull()).distinct()
    )


def one_hot_level_table(df: DataFrame, columns: list[str] = CATEGORIES,
                        dropped: list[str] = DROPPED_FEATURES) -> DataFrame:
    """The levels of ``fit_one_hot_levels`` as a distributed table, however many there are."""
    levels = distinct_levels(df, columns)
    smallest = levels.groupBy("column_name").agg(F.min("level").alias("smallest"))
    name = F.concat("column_name", F.lit("_"), "level")
    return levels.join(F.broadcast(smallest), "column_name").select(
        "column_name", "level", name.alias("indicator_name"),
        ((F.col("level") != F.col("smallest")) & ~name.isin(dropped)).alias("kept"))


def fit_one_hot_levels(df: DataFrame, columns: list[str] = CATEGORIES,
                       dropped: list[str] = DROPPED_FEATURES,
                       max_levels: int = 10_000) -> list[tuple[str, str, str, bool]]:
    """Distinct levels per category: (column, level, indicator name, kept).

    The smallest level of each column (code point order) is the dropped
    reference level, and indicators on the drop list are not kept either.
    Levels come from a distinct aggregate; at most ``max_levels + 1`` rows
    reach the driver, and more levels than that is an error rather than a
    silently huge feature vector.
    """
    rows = distinct_levels(df, columns).limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"{len(rows)} distinct category levels exceed {max_levels}; "
                         "one-hot encoding would not fit a feature vector")
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        levels[r["column_name"]].append(r["level"])
    out = []
    for c in columns:
        ordered = sorted(levels[c], key=lambda s: s.encode("utf-8"))
        for i, level in enumerate(ordered):
            name = f"{c}_{level}"
            out.append((c, level, name, i > 0 and name not in dropped))
    return out


def indicator_column_names(levels) -> list[str]:
    """Internal column names of the kept indicators, in indicator order.

    Indicator names such as ``installation_type_Fixed`` and
    ``installation_type_fixed`` differ only in case, which Spark column
    resolution does not distinguish, so the table columns are positional.
    """
    return [f"onehot_{i}" for i, (_c, _l, _n, kept) in enumerate(k for k in levels if k[3])]


def indicator_columns(levels) -> dict[str, Column]:
    """0/1 indicators for the kept levels; an unseen level gives all zeros."""
    kept = [entry for entry in levels if entry[3]]
    return {col: F.when(F.col(c) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
            for col, (c, level, _name, _kept) in zip(indicator_column_names(levels), kept)}


def scaling(q1: float | None, median: float | None, q3: float | None) -> tuple[float, float, float]:
    """(median, iqr, scale) from a column's quartiles; scale is the IQR, or 1 when the IQR is 0."""
    if median is None:
        return 0.0, 0.0, 1.0
    return median, q3 - q1, (q3 - q1) or 1.0


def fit_scale_stats(df: DataFrame, columns: list[str] = SCALED_COLUMNS,
                    quantile_method: str = "exact") -> dict[str, tuple[float, float, float]]:
    """(median, iqr, scale) per column."""
    found = quantiles(df, columns, QUARTILES, method=quantile_method)
    return {c: scaling(*found[c]) for c in columns}


def fit_clip_and_scale(derived: DataFrame, methods: list[str | None]) -> dict[str | None, tuple[dict, dict]]:
    """Per outlier method, the clip bounds and the scaling of the clipped columns.

    Clipping keeps the order of values, so the quartiles of a clipped column lie
    between the clipped neighbours of the unclipped ones, and one search for
    order statistics serves bounds and scaling of every method.
    """
    probs = sorted({*QUARTILES, *(p for m in methods if m for p in BOUND_QUANTILES[m])})
    found = exact_order_statistics(derived, CLIPPED_COLUMNS, probs)
    between = {c: dict(zip(probs, values, strict=True)) for c, values in found.items()}
    fitted = {}
    for method in methods:
        bounds = {c: outlier_bounds({p: v and interpolate(*v) for p, v in between[c].items()}, method)
                  for c in CLIPPED_COLUMNS} if method else {}

        def clipped_quantile(column: str, p: float) -> float | None:
            if between[column][p] is None:
                return None
            low, high, share = between[column][p]
            if method:
                lower, upper = bounds[column]
                low, high = (min(max(v, lower), upper) for v in (low, high))
            return interpolate(low, high, share)

        fitted[method] = bounds, {c: scaling(*(clipped_quantile(c, p) for p in QUARTILES)) for c in SCALED_COLUMNS}
    return fitted


def scale_columns(df: DataFrame, stats: dict[str, tuple]) -> DataFrame:
    """(x - median) / scale; a null (from 0/0) becomes 0 after scaling."""
    return df.withColumns({
        c: F.coalesce((F.col(c) - F.lit(med)) / F.lit(scale), F.lit(0.0))
        for c, (med, _iqr, scale) in stats.items() if c in df.columns
    })


@dataclass
class PreprocessingState:
    """Everything fitted on the training readings that scoring needs."""

    negative_fill: dict[str, float] = field(default_factory=dict)
    valid_medians: dict[str, float] = field(default_factory=dict)
    numeric_fill: dict[str, float] = field(default_factory=dict)
    category_fill: dict[str, str] = field(default_factory=dict)
    clip_bounds: dict[str, tuple] = field(default_factory=dict)
    levels: list = field(default_factory=list)
    scale_stats: dict[str, tuple] = field(default_factory=dict)
    outlier_method: str | None = "percentile"

    @property
    def indicators(self) -> list[str]:
        return [name for _c, _l, name, kept in self.levels if kept]

    @property
    def feature_order(self) -> list[str]:
        """Feature names in model order: the 24 scaled columns, then the kept indicators."""
        return [c for c in SCALED_COLUMNS] + self.indicators

    @property
    def feature_columns(self) -> list[str]:
        """Table columns holding the features, aligned with ``feature_order``."""
        return [c for c in SCALED_COLUMNS] + indicator_column_names(self.levels)

    @property
    def fitted(self) -> bool:
        return bool(self.scale_stats) and bool(self.numeric_fill)

    def require_fitted(self) -> None:
        if not self.fitted:
            raise ValueError("the preprocessing state is not fitted; fit it on training readings first")

    # -- application -------------------------------------------------------
    def clean(self, parsed: DataFrame) -> DataFrame:
        """Clamp, correct negatives and fill, for parsed readings."""
        self.require_fitted()
        out = clamp_ranges(parsed)
        out = replace_negatives(out, self.negative_fill)
        return fill_constants(out, {**self.numeric_fill, **self.category_fill})

    def featurize(self, cleaned: DataFrame) -> DataFrame:
        """Derive, clip, encode and scale cleaned readings into model features."""
        self.require_fitted()
        compile_in_parts(cleaned.sparkSession)
        out = derive_features(cleaned)
        if self.outlier_method is not None:
            out = clip_columns(out, self.clip_bounds)
        out = out.withColumns(indicator_columns(self.levels))
        return scale_columns(out, self.scale_stats)

    def apply(self, parsed: DataFrame) -> DataFrame:
        return self.featurize(self.clean(parsed))

    # -- persistence -------------------------------------------------------
    def to_rows(self) -> list[tuple]:
        rows = []
        rows += [("negative_fill", c, float(v), None) for c, v in self.negative_fill.items()]
        rows += [("valid_median", c, float(v), None) for c, v in self.valid_medians.items()]
        rows += [("numeric_fill", c, float(v), None) for c, v in self.numeric_fill.items()]
        rows += [("category_fill", c, None, v) for c, v in self.category_fill.items()]
        for c, (lo, hi) in self.clip_bounds.items():
            rows += [("clip_lower", c, lo, None), ("clip_upper", c, hi, None)]
        for i, (c, level, name, kept) in enumerate(self.levels):
            rows.append(("level_kept" if kept else "level_dropped", name, float(i), level))
        for c, (med, iqr, scale) in self.scale_stats.items():
            rows += [("center", c, med, None), ("iqr", c, iqr, None), ("scale", c, scale, None)]
        for i, name in enumerate(self.feature_order, start=1):
            rows.append(("feature_order", name, float(i), None))
        rows.append(("outlier_method", "", None, self.outlier_method or ""))
        return rows

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.to_rows(), "statistic string, column_name string, value double, text string")

    def save(self, spark: SparkSession, path: str) -> None:
        self.require_fitted()
        self.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def from_rows(cls, rows) -> "PreprocessingState":
        st = cls()
        clip: dict[str, list] = {}
        scale: dict[str, dict] = {}
        levels = []
        for stat, col, value, text in rows:
            if stat == "negative_fill":
                st.negative_fill[col] = value
            elif stat == "valid_median":
                st.valid_medians[col] = value
            elif stat == "numeric_fill":
                st.numeric_fill[col] = value
            elif stat == "category_fill":
                st.category_fill[col] = text
            elif stat in ("clip_lower", "clip_upper"):
                clip.setdefault(col, [None, None])[0 if stat == "clip_lower" else 1] = value
            elif stat in ("level_kept", "level_dropped"):
                base = col[: len(col) - len(text) - 1]
                levels.append((int(value), (base, text, col, stat == "level_kept")))
            elif stat in ("center", "iqr", "scale"):
                scale.setdefault(col, {})[stat] = value
            elif stat == "outlier_method":
                st.outlier_method = text or None
        order = {c: i for i, c in enumerate(CLIPPED_COLUMNS)}
        st.clip_bounds = {c: tuple(clip[c]) for c in sorted(clip, key=order.get)}
        st.levels = [entry for _i, entry in sorted(levels)]
        st.scale_stats = {c: (scale[c]["center"], scale[c]["iqr"], scale[c]["scale"])
                          for c in SCALED_COLUMNS if c in scale}
        return st

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PreprocessingState":
        rows = spark.read.parquet(path).collect()
        return cls.from_rows([(r["statistic"], r["column_name"], r["value"], r["text"])
                              for r in rows])


@dataclass
class FittedPreprocessing:
    """The state plus the intermediate tables of one fit."""

    state: PreprocessingState
    deduplicated: DataFrame
    cleaned: DataFrame


def write_deduplicated(parsed: DataFrame) -> DataFrame:
    """The deduplicated readings, written once to the shared checkpoint folder and read back.

    Every later fit scans them again (only the columns it needs), and a written
    table survives the loss of an executor.
    """
    path = new_work_dir(parsed.sparkSession, "deduplicated-readings")
    drop_duplicate_readings(parsed).write.mode("overwrite").parquet(path)
    return parsed.sparkSession.read.parquet(path)


def clean_training_readings(parsed: DataFrame, numeric_strategy: str = "constant",
                            category_strategy: str = "constant",
                            quantile_method: str = "exact", with_valid_medians: bool = True):
    """Deduplicate, clamp, correct negatives and fill the training readings; see ``clean_deduplicated``."""
    return clean_deduplicated(write_deduplicated(parsed), numeric_strategy, category_strategy, quantile_method,
                              with_valid_medians)


def clean_deduplicated(dedup: DataFrame, numeric_strategy: str = "constant", category_strategy: str = "constant",
                       quantile_method: str = "exact", with_valid_medians: bool = True):
    """Clamp, correct negatives and fill deduplicated readings.

    Returns (state with the cleaning part fitted, deduplicated rows, cleaned
    training rows).  Medians for negatives are taken over every deduplicated
    row, including rows later dropped for a missing label.
    """
    state = PreprocessingState()
    state.negative_fill = fit_negative_fill(dedup, method=quantile_method)
    corrected = replace_negatives(clamp_ranges(dedup), state.negative_fill)
    if with_valid_medians:
        state.valid_medians = fit_valid_medians(corrected, method=quantile_method)
    if numeric_strategy == "constant":
        state.numeric_fill = zero_numeric_fill()
    elif numeric_strategy == "median":
        state.numeric_fill = fit_median_fill(corrected, method=quantile_method)
    else:
        raise ValueError(f"unknown numeric fill strategy {numeric_strategy!r}")
    if category_strategy == "constant":
        state.category_fill = empty_category_fill()
    elif category_strategy == "mode":
        state.category_fill = fit_category_modes(dedup)
    else:
        raise ValueError(f"unknown category fill strategy {category_strategy!r}")
    cleaned = fill_constants(training_rows(corrected),
                             {**state.numeric_fill, **state.category_fill})
    return state, dedup, cleaned


def fit_preprocessing(parsed: DataFrame, outlier_method: str | None = "percentile",
                      numeric_strategy: str = "constant", category_strategy: str = "constant",
                      quantile_method: str = "exact") -> FittedPreprocessing:
    """Fit the whole preprocessing chain on parsed training readings."""
    return fit_deduplicated(write_deduplicated(parsed), outlier_method, numeric_strategy, category_strategy, quantile_method)


def fit_deduplicated(dedup: DataFrame, outlier_method: str | None = "percentile", numeric_strategy: str = "constant",
                     category_strategy: str = "constant", quantile_method: str = "exact") -> FittedPreprocessing:
    """Fit the whole preprocessing chain on deduplicated training readings.

    After the negative fills, three fits are independent: the recorded
    valid medians, the category levels, and the clip bounds followed by the
    scaling statistics.  They are submitted as concurrent Spark jobs.
    """
    if outlier_method not in OUTLIER_METHODS:
        raise ValueError(f"unknown outlier method {outlier_method!r}")
    state, dedup, cleaned = clean_deduplicated(
        dedup, numeric_strategy, category_strategy, quantile_method, with_valid_medians=False)
    state.outlier_method = outlier_method
    corrected = replace_negatives(clamp_ranges(dedup), state.negative_fill)

    def clip_and_scale():
        if quantile_method == "exact":
            return fit_clip_and_scale(derive_features(cleaned), [outlier_method])[outlier_method]
        derived = derive_features(cleaned)
        bounds = {}
        clipped = derived
        if outlier_method is not None:
            bounds = fit_clip_bounds(derived, method=outlier_method, quantile_method=quantile_method)
            clipped = clip_columns(derived, bounds)
        return bounds, fit_scale_stats(clipped, quantile_method=quantile_method)

    with ThreadPoolExecutor(max_workers=3) as pool:
        medians = pool.submit(fit_valid_medians, corrected, method=quantile_method)
        levels = pool.submit(fit_one_hot_levels, cleaned)
        scaling = pool.submit(clip_and_scale)
        state.valid_medians = medians.result()
        state.levels = levels.result()
        state.clip_bounds, state.scale_stats = scaling.result()
    return FittedPreprocessing(state, dedup, cleaned)
