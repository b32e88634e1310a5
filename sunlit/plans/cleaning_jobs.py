"""Cleaning and feature-preparation jobs over a folder of readings tables.

Every function takes ``(spark, folder)``, reads the tables it needs from the
folder and returns a DataFrame; fitted statistics are computed with the
distributed exact quantile selector unless the job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunlit.columns import (CATEGORIES, CLIPPED_COLUMNS, LABEL, MEASUREMENTS,
                            NEGATIVE_TO_MEDIAN, RANGE_RULES, SCALED_COLUMNS,
                            TEXT_MEASUREMENTS, VALID_MEDIAN_COLUMNS)
from sunlit.functions.features import nz, safe_divide
from sunlit.functions.parsing import parse_number_text
from sunlit.operators import cleaning, transforms
from sunlit.session import new_work_dir
from sunlit.sources.readings import label_is_missing, parse_measurements, read_readings

KEYS = ["id", "received_at"]


def parsed_readings(spark: SparkSession, folder: str, name: str = "readings") -> DataFrame:
    return parse_measurements(read_readings(spark, folder, name))


def deduplicated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated training readings, written once to the shared folder and read back.

    Fits scan this table several times (one pass per quantile refinement);
    reading a written table is cheaper than repeating the deduplicating
    shuffle, and it survives the loss of an executor.
    """
    path = new_work_dir(spark, "deduplicated-readings")
    cleaning.drop_duplicate_readings(parsed_readings(spark, folder)).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path)


def _clean_training(spark: SparkSession, folder: str, quantile_method: str = "exact"):
    """(cleaning state, deduplicated rows, cleaned training rows) without valid medians."""
    return transforms.clean_training_readings(parsed_readings(spark, folder),
                                              quantile_method=quantile_method,
                                              with_valid_medians=False)


def _long_stats(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# -- parsing and deduplication ---------------------------------------------

def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its 12 measurements parsed into doubles (junk and NaN become null)."""
    return parsed_readings(spark, folder).select(*KEYS, *MEASUREMENTS)


def drop_duplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct parsed reading content, with its earliest arrival."""
    return cleaning.drop_duplicate_readings(parsed_readings(spark, folder))


def load_training_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed training readings; rows without a label go to a quarantine table.

    Enforces the declared schema (a missing or retyped column fails the
    job), writes the typed table and the quarantine table with a reason, and
    returns the typed table as written.
    """
    parsed = parsed_readings(spark, folder)
    out = new_work_dir(spark, "training-readings")
    missing = label_is_missing()
    (parsed.where(missing).withColumn("reason", F.lit("missing_label"))
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    parsed.where(~missing).write.mode("overwrite").parquet(f"{out}/typed")
    return spark.read.parquet(f"{out}/typed")


# -- range and negative rules ----------------------------------------------

def clamp_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated readings with irradiance, humidity, panel age and service count clamped."""
    dedup = cleaning.drop_duplicate_readings(parsed_readings(spark, folder))
    return cleaning.clamp_ranges(dedup).select(*KEYS, *RANGE_RULES.keys())


def negative_to_median(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated readings with negative voltage and current replaced by the column median."""
    dedup = deduplicated_readings(spark, folder)
    fills = cleaning.fit_negative_fill(dedup)
    return cleaning.replace_negatives(dedup, fills).select(*KEYS, *NEGATIVE_TO_MEDIAN)


def _corrected(spark: SparkSession, folder: str, method: str = "exact") -> DataFrame:
    dedup = deduplicated_readings(spark, folder)
    fills = cleaning.fit_negative_fill(dedup, method=method)
    return cleaning.replace_negatives(cleaning.clamp_ranges(dedup), fills)


def valid_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Median of six cleaned columns (before filling), recorded as fitted state."""
    medians = cleaning.fit_valid_medians(_corrected(spark, folder))
    return _long_stats(spark, [(c, float(medians[c])) for c in VALID_MEDIAN_COLUMNS],
                       "column_name string, median double")


def approx_valid_medians(spark: SparkSession, folder: str) -> DataFrame:
    """The six cleaning medians from one-pass approximate quantiles (rank error 1e-4).

    The input is the same as for the exact medians; only the reported
    statistic is approximate.
    """
    medians = cleaning.fit_valid_medians(_corrected(spark, folder), method="approx")
    return _long_stats(spark, [(c, float(medians[c])) for c in VALID_MEDIAN_COLUMNS],
                       "column_name string, median double")


# -- imputation ------------------------------------------------------------

def impute_numeric_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned readings with missing measurements filled with 0."""
    out = cleaning.fill_constants(_corrected(spark, folder), cleaning.zero_numeric_fill())
    return out.select(*KEYS, *MEASUREMENTS)


def impute_numeric_median(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned readings with missing measurements filled with the column median."""
    corrected = _corrected(spark, folder)
    out = cleaning.fill_constants(corrected, cleaning.fit_median_fill(corrected))
    return out.select(*KEYS, *MEASUREMENTS)


def impute_categorical_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated readings with missing categories filled with the empty string."""
    dedup = cleaning.drop_duplicate_readings(parsed_readings(spark, folder))
    return cleaning.fill_constants(dedup, cleaning.empty_category_fill()).select(*KEYS, *CATEGORIES)


def impute_categorical_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated readings with missing categories filled with the most frequent value."""
    dedup = deduplicated_readings(spark, folder)
    modes = cleaning.fit_category_modes(dedup)
    return cleaning.fill_constants(dedup, modes).select(*KEYS, *CATEGORIES)


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed, deduplicated, range-checked, negative-corrected and filled training readings."""
    _state, _dedup, cleaned = _clean_training(spark, folder)
    return cleaned.select(*KEYS, LABEL, *MEASUREMENTS, *CATEGORIES)


# -- summaries -------------------------------------------------------------

def _power_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading (copies included) with cleaned power and light-to-power ratio."""
    parsed = parsed_readings(spark, folder)
    fills = cleaning.fit_negative_fill(parsed)
    lo, hi = RANGE_RULES["irradiance"]
    out = cleaning.replace_negatives(
        parsed.withColumn("irradiance", cleaning.clamp(F.col("irradiance"), lo, hi)), fills)
    out = cleaning.fill_constants(out, {"voltage": 0.0, "current": 0.0, "irradiance": 0.0})
    power = F.col("voltage") * F.col("current")
    return out.withColumns({
        "power": power,
        "power_irradiance_ratio": safe_divide(power, nz(F.col("irradiance"), 0.001)),
    })


def string_power_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reading count, mean power and mean light-to-power ratio per panel string."""
    return (
        _power_frame(spark, folder)
        .groupBy("string_id")
        .agg(F.count(F.lit(1)).alias("readings"),
             F.avg("power").alias("mean_power"),
             F.avg("power_irradiance_ratio").alias("mean_power_irradiance_ratio"))
    )


def panel_power_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel: reading count, mean and maximum power, first and last measurement time.

    One panel can carry a large share of all rows; the grouped aggregate
    combines partial counts and sums map-side, so the hot panel costs one
    partial row per task.
    """
    return (
        _power_frame(spark, folder)
        .groupBy("panel_id")
        .agg(F.count(F.lit(1)).alias("readings"),
             F.avg("power").alias("mean_power"),
             F.max("power").alias("max_power"),
             F.min("read_at").alias("first_read_at"),
             F.max("read_at").alias("last_read_at"))
    )


def cleaning_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per column and cleaning rule, how many cells of the deduplicated readings the rule changed.

    Raw-cell traits ('unparsable' text, 'nan' doubles) are flagged before
    parsing and carried through deduplication from the earliest delivery of
    each content.  Clamping and negative replacement neither create nor
    remove nulls, so the remaining rules are judged on the deduplicated
    values directly.  All counts come from one global aggregate.
    """
    raw = read_readings(spark, folder, "readings")
    flags = {}
    for m in MEASUREMENTS:
        if m in TEXT_MEASUREMENTS:
            flags[(m, "unparsable")] = (F.col(m).isNotNull()
                                        & parse_number_text(F.col(m)).isNull()).cast("int")
        else:
            flags[(m, "nan")] = F.isnan(F.col(m)).cast("int")
    names = {k: f"__{k[1]}_{k[0]}" for k in flags}
    flagged = parse_measurements(raw.withColumns({names[k]: v for k, v in flags.items()}))
    dedup = cleaning.drop_duplicate_readings(flagged)
    counts = {k: F.sum(F.col(names[k])) for k in flags}
    for m in MEASUREMENTS:
        v = F.col(m)
        if m in RANGE_RULES:
            lo, hi = RANGE_RULES[m]
            if lo is not None:
                counts[(m, "clamped_low")] = F.sum((v < lo).cast("int"))
            if hi is not None:
                counts[(m, "clamped_high")] = F.sum((v > hi).cast("int"))
        if m in NEGATIVE_TO_MEDIAN:
            counts[(m, "negative_replaced")] = F.sum((v < 0).cast("int"))
        counts[(m, "filled")] = F.sum(v.isNull().cast("int"))
    for c in CATEGORIES:
        counts[(c, "filled")] = F.sum(F.col(c).isNull().cast("int"))
    keys = list(counts)
    row = dedup.agg(*[counts[k].cast("long").alias(f"k{i}") for i, k in enumerate(keys)]).first()
    data = [(c, rule, int(row[f"k{i}"] or 0)) for i, (c, rule) in enumerate(keys)]
    return spark.createDataFrame([d for d in data if d[2] > 0],
                                 "column_name string, rule string, cells long")


# -- derived features, clipping, encoding, scaling -------------------------

def _derived_training(spark: SparkSession, folder: str):
    state, _dedup, cleaned = _clean_training(spark, folder)
    return state, cleaned, transforms.derive_features(cleaned)


def derive_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 derived physical features of each cleaned training reading."""
    from sunlit.columns import DERIVED_FEATURES
    _state, _cleaned, derived = _derived_training(spark, folder)
    return derived.select(*KEYS, *DERIVED_FEATURES)


def _bounds_frame(spark, bounds) -> DataFrame:
    return spark.createDataFrame(
        [(c, None if lo is None else float(lo), None if hi is None else float(hi))
         for c, (lo, hi) in bounds.items()],
        "column_name string, lower double, upper double")


def clip_percentile_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """[p1, p99] clip bounds of the 25 cleaned and derived training columns."""
    _s, _c, derived = _derived_training(spark, folder)
    return _bounds_frame(spark, transforms.fit_clip_bounds(derived, method="percentile"))


def approx_clip_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """[p1, p99] clip bounds from one-pass approximate quantiles (rank error 1e-4).

    The cleaned and derived rows are the same as for the exact bounds; only
    the two quantiles per column are approximate.
    """
    _state, _dedup, cleaned = _clean_training(spark, folder)
    derived = transforms.derive_features(cleaned)
    return _bounds_frame(spark, transforms.fit_clip_bounds(derived, method="percentile",
                                                           quantile_method="approx"))


def clip_iqr_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Interquartile fences of the 25 cleaned and derived training columns."""
    _s, _c, derived = _derived_training(spark, folder)
    return _bounds_frame(spark, transforms.fit_clip_bounds(derived, method="iqr"))


def _clipped(spark: SparkSession, folder: str, method: str) -> DataFrame:
    _s, _c, derived = _derived_training(spark, folder)
    bounds = transforms.fit_clip_bounds(derived, method=method)
    return transforms.clip_columns(derived, bounds)


def clip_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Training features clipped to their [p1, p99] bounds; no row removed."""
    return _clipped(spark, folder, "percentile").select(*KEYS, *CLIPPED_COLUMNS)


def clip_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Training features clipped to their interquartile fences; no row removed."""
    return _clipped(spark, folder, "iqr").select(*KEYS, *CLIPPED_COLUMNS)


def one_hot_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Category levels of the cleaned training readings and whether each indicator is kept."""
    _state, _dedup, cleaned = _clean_training(spark, folder)
    return transforms.one_hot_level_table(cleaned)


def _scale_frame(spark, stats) -> DataFrame:
    return spark.createDataFrame(
        [(c, float(m), float(i), float(s)) for c, (m, i, s) in stats.items()],
        "column_name string, median double, iqr double, scale double")


def robust_scale_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Median, IQR and scale of each clipped training feature."""
    _state, _cleaned, derived = _derived_training(spark, folder)
    return _scale_frame(spark, transforms.fit_clip_and_scale(derived, ["percentile"])["percentile"][1])


def approx_robust_scale_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Median, IQR and scale from one-pass approximate quantiles (rank error 1e-4).

    Rows are those of the exactly clipped features; only the three scaling
    quantiles are approximate.
    """
    clipped = _clipped(spark, folder, "percentile")
    return _scale_frame(spark, transforms.fit_scale_stats(clipped, quantile_method="approx"))


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped training features centred by the median and divided by the IQR."""
    _state, _cleaned, derived = _derived_training(spark, folder)
    bounds, stats = transforms.fit_clip_and_scale(derived, ["percentile"])["percentile"]
    return transforms.scale_columns(transforms.clip_columns(derived, bounds), stats).select(*KEYS, *SCALED_COLUMNS)


# -- folds -------------------------------------------------------------------

def kfold_assign(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five contiguous, unshuffled folds of the training rows in arrival order.

    Positions come from a range-partitioned numbering (no single-task
    window); the first n mod k folds take one extra row.
    """
    from sunlit.functions.positions import contiguous_fold, with_positions

    _state, _dedup, cleaned = _clean_training(spark, folder)
    positioned, n = with_positions(cleaned.select(*KEYS), ["received_at", "id"])
    return positioned.select(*KEYS, contiguous_fold(F.col("position"), n, k).alias("fold"))


def hash_folds(df: DataFrame, k: int = 5, run: int = 6) -> DataFrame:
    """Add ``fold``, a function of ``id`` alone: runs of ``run`` neighbouring ids take folds in turn.

    Other rows never change an id's fold, and no row is shuffled.
    """
    return df.withColumn("fold", F.pmod(F.floor(F.col("id") / run), F.lit(k)).cast("int"))


def hash_kfold_assign(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Folds as a deterministic, balanced function of the reading id, with no global order."""
    _state, _dedup, cleaned = _clean_training(spark, folder)
    return hash_folds(cleaned.select(*KEYS), k).select(*KEYS, "fold")


# -- fitted state ----------------------------------------------------------

STATE_STATISTICS = ["valid_median", "negative_fill", "clip_lower", "clip_upper", "center",
                    "scale", "feature_order"]


def preprocessing_state(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted preprocessing state as one long table, saved and read back.

    Fits the whole chain on the training readings, saves the state, reloads
    it, and returns the reloaded statistics: valid medians, negative fills,
    clip bounds, scaling centres and scales, and the feature order.
    """
    fitted = transforms.fit_preprocessing(parsed_readings(spark, folder))
    path = new_work_dir(spark, "preprocessing-state")
    fitted.state.save(spark, path)
    reloaded = transforms.PreprocessingState.load(spark, path)
    return (
        reloaded.to_frame(spark)
        .where(F.col("statistic").isin(*STATE_STATISTICS))
        .select("statistic", "column_name", "value")
    )


# -- panel consistency -------------------------------------------------------

DRIFT_ATTRIBUTES = ["string_id", "installation_type"]


def panel_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per panel: its dominant string and mount type, and how many readings disagree.

    A panel keeps its string and mount type except for rare noise; this
    report finds that noise.  Over the deduplicated readings, for each panel
    and attribute the dominant value is the most frequent non-null value
    (ties to the smallest in code point order) and ``*_mismatches`` counts
    non-null readings with another value.  Only grouped aggregates: a panel
    holding a large share of all rows is combined map-side.
    """
    dedup = cleaning.drop_duplicate_readings(parsed_readings(spark, folder))
    pairs = dedup.select("panel_id", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in DRIFT_ATTRIBUTES
    ])).alias("p")).select("panel_id", "p.*").where(F.col("value").isNotNull())
    best = (
        pairs.groupBy("panel_id", "attribute", "value").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("panel_id", "attribute")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("b"),
             F.sum("n").alias("total"))
    )
    per_panel = best.groupBy("panel_id").agg(*[
        expr for a in DRIFT_ATTRIBUTES for expr in (
            F.max(F.when(F.col("attribute") == a, F.col("b.value"))).alias(f"dominant_{a}"),
            F.max(F.when(F.col("attribute") == a, F.col("total") + F.col("b.neg"))).alias(f"{a}_mismatches"),
        )
    ])
    counts = dedup.groupBy("panel_id").agg(F.count(F.lit(1)).alias("readings"))
    out = counts.join(per_panel, counts["panel_id"].eqNullSafe(per_panel["panel_id"]), "left").drop(
        per_panel["panel_id"])
    return out.select(
        "panel_id", "readings",
        *[c for a in DRIFT_ATTRIBUTES for c in (
            F.col(f"dominant_{a}"),
            F.coalesce(F.col(f"{a}_mismatches"), F.lit(0)).cast("long").alias(f"{a}_mismatches"))])


def resent_reading_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Reading ids delivered with more than one content, and what changed.

    Over the deduplicated training readings (exact copies already merged),
    one row per id with two or more versions: how many versions, the first
    and last arrival, and whether the label or any measurement differs
    between versions.  The deduplicated table keeps every version; this
    report shows how many training rows are re-sent corrections.
    """
    dedup = cleaning.drop_duplicate_readings(parsed_readings(spark, folder))

    def changed(c: str) -> F.Column:
        # Two values differ if the smallest and the largest do, or if only some are null: no set of values is kept.
        some_null = F.count(c).between(1, F.count(F.lit(1)) - 1)
        return some_null | F.coalesce(F.min(c) != F.max(c), F.lit(False))

    return (
        dedup.groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"),
             F.min("received_at").alias("first_received_at"),
             F.max("received_at").alias("last_received_at"),
             changed(LABEL).alias("label_changed"),
             (F.greatest(*[changed(m).cast("int") for m in MEASUREMENTS]) == 1)
             .alias("measurement_changed"))
        .where(F.col("versions") > 1)
    )


def latest_reading_versions(spark: SparkSession, folder: str) -> DataFrame:
    """One whole row per reading id: the version that first arrived last.

    Versions that arrived together are compared column by column, null lowest.
    The running maximum combines map-side, however often an id was sent.
    """
    dedup = cleaning.drop_duplicate_readings(parsed_readings(spark, folder))
    latest = dedup.groupBy("id").agg(F.max(F.struct("received_at", F.struct(*dedup.columns).alias("row"))).alias("last"))
    return latest.select("last.row.*")
