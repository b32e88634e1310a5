"""Cleaning operators, fitted transforms and the saved preprocessing state."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunlit.operators import cleaning, transforms
from sunlit.plans import cleaning_jobs
from sunlit.session import METHOD_LIMIT, METHOD_LIMIT_CONF, compile_in_parts, new_work_dir
from sunlit.sources.readings import READINGS_SCHEMA


def test_clamp_then_fill(spark):
    df = spark.createDataFrame([(-5.0,), (20.0,), (1500.0,), (None,)], "irradiance double")
    clamped = cleaning.clamp_ranges(df)
    filled = cleaning.fill_constants(clamped, {"irradiance": 0.0})
    assert [r[0] for r in clamped.collect()] == [20.0, 20.0, 1300.0, None]
    assert [r[0] for r in filled.collect()] == [20.0, 20.0, 1300.0, 0.0]


def test_negative_to_median(spark):
    df = spark.createDataFrame([(-5.0,), (1.0,), (3.0,), (None,)], "voltage double")
    fills = cleaning.fit_negative_fill(df, ["voltage"])
    assert fills == {"voltage": 1.0}
    out = cleaning.replace_negatives(df, fills)
    assert [r[0] for r in out.collect()] == [1.0, 1.0, 3.0, None]
    empty = spark.createDataFrame([(None,)], "voltage double")
    assert cleaning.fit_negative_fill(empty, ["voltage"]) == {"voltage": 0.0}


def test_mode_ties_go_to_smallest_value(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), ("C",)], "string_id string")
    assert cleaning.fit_category_modes(df, ["string_id"]) == {"string_id": "a"}
    none = spark.createDataFrame([(None,)], "string_id string")
    assert cleaning.fit_category_modes(none, ["string_id"]) == {"string_id": ""}


def test_deduplication_keeps_earliest_arrival(spark):
    t0 = dt.datetime(2025, 4, 1, 0, 0)
    rows = [(1, None, 2.0, t0 + dt.timedelta(hours=2)),
            (1, None, 2.0, t0),
            (1, None, 3.0, t0 + dt.timedelta(hours=1)),   # re-sent with a changed value
            (2, None, None, t0)]
    df = spark.createDataFrame(rows, "id long, panel_id string, voltage double, received_at timestamp")
    out = sorted(cleaning.drop_duplicate_readings(df).collect(), key=lambda r: (r.id, r.voltage or 0))
    assert [(r.id, r.voltage, r.received_at) for r in out] == [
        (1, 2.0, t0), (1, 3.0, t0 + dt.timedelta(hours=1)), (2, None, t0)]


def test_level_table_holds_every_level(spark):
    df = spark.range(20_000).select(F.format_string("L%05d", "id").alias("error_code"))
    table = transforms.one_hot_level_table(df, ["error_code"], ["error_code_L00007"])
    assert table.count() == 20_000
    assert sorted(r["level"] for r in table.where("not kept").collect()) == ["L00000", "L00007"]


def test_one_hot_levels_drop_rules(spark):
    df = spark.createDataFrame([("",), ("E00",), ("E01",)], "error_code string")
    levels = transforms.fit_one_hot_levels(df, ["error_code"])
    assert [(lv, kept) for _c, lv, _n, kept in levels] == [("", False), ("E00", True), ("E01", False)]
    df2 = spark.createDataFrame([("E00",), ("E01",)], "error_code string")
    levels2 = transforms.fit_one_hot_levels(df2, ["error_code"])
    assert [n for _c, _l, n, kept in levels2 if kept] == []


def test_robust_scale_examples(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0), (100.0, 9.0)],
                               "a double, b double")
    stats = transforms.fit_scale_stats(df, ["a", "b"])
    out = transforms.scale_columns(df, stats).collect()
    assert [r.a for r in out] == pytest.approx([-1, -0.5, 0, 0.5, 48.5])
    assert [r.b for r in out] == pytest.approx([0, 0, 0, 0, 4])


def test_state_survives_save_and_reload(spark, small_folder):
    fitted = transforms.fit_preprocessing(cleaning_jobs.parsed_readings(spark, small_folder))
    path = new_work_dir(spark, "state-test")
    fitted.state.save(spark, path)
    back = transforms.PreprocessingState.load(spark, path)
    assert sorted(back.to_rows(), key=str) == sorted(fitted.state.to_rows(), key=str)
    assert back.feature_order == fitted.state.feature_order
    assert back.feature_order[:24] == [c for c in transforms.SCALED_COLUMNS]


def test_cleaning_rule_counts_are_consistent(spark, small_folder):
    counts = {(r.column_name, r.rule): r.cells
              for r in cleaning_jobs.cleaning_rule_counts(spark, small_folder).collect()}
    dedup = cleaning_jobs.drop_duplicate_readings(spark, small_folder)
    assert counts.get(("irradiance", "filled"), 0) == dedup.where(F.col("irradiance").isNull()).count()
    assert counts.get(("voltage", "negative_replaced"), 0) == dedup.where(F.col("voltage") < 0).count()
    assert all(v > 0 for v in counts.values())


def test_training_readings_quarantine_unlabelled_rows(spark, small_folder):
    import glob
    import os
    typed = cleaning_jobs.load_training_readings(spark, small_folder)
    raw = spark.read.parquet(os.path.join(small_folder, "readings.parquet"))
    unlabelled = raw.where(F.col("efficiency").isNull() | F.isnan("efficiency")).count()
    assert typed.count() + unlabelled == raw.count()
    assert typed.where(F.col("efficiency").isNull()).count() == 0
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    quarantine = [p for p in glob.glob(f"{root}/training-readings-*/quarantine")]
    reasons = spark.read.parquet(*quarantine).select("reason").distinct().collect()
    assert {r.reason for r in reasons} <= {"missing_label"}


def test_schema_is_enforced(spark):
    from sunlit.sources.readings import READINGS_SCHEMA, enforce_schema
    bad = spark.createDataFrame([(1, "x")], "id long, panel_id string")
    with pytest.raises(ValueError):
        enforce_schema(bad, READINGS_SCHEMA)


def test_versions_are_compared_without_keeping_their_values(spark, tmp_path):
    at = dt.datetime(2025, 1, 1)
    plain = {f.name: None for f in READINGS_SCHEMA} | {"received_at": at, "read_at": at, "voltage": 1.0, "efficiency": 0.5}
    changes = [(1, {}), (1, {"voltage": 2.0}), (2, {}), (2, {"voltage": None}), (3, {}), (3, {"efficiency": None}),
               (4, {}), (4, {"string_id": "A1"}), (5, {}), (5, {}), (6, {}), (6, {"humidity": "7"})]
    rows = [tuple((plain | {"id": i} | change)[f.name] for f in READINGS_SCHEMA) for i, change in changes]
    spark.createDataFrame(rows, READINGS_SCHEMA).write.parquet(f"{tmp_path}/readings.parquet")
    report = cleaning_jobs.resent_reading_versions(spark, str(tmp_path))
    found = {r["id"]: (r["versions"], r["label_changed"], r["measurement_changed"]) for r in report.collect()}
    assert found == {1: (2, False, True), 2: (2, False, True), 3: (2, True, False), 4: (2, False, False), 6: (2, False, True)}
    assert "Expand" not in report._jdf.queryExecution().toString()


def test_feature_projection_is_left_to_optimised_methods(spark, small_folder):
    before = spark.conf.get(METHOD_LIMIT_CONF)
    try:
        readings = cleaning_jobs.parsed_readings(spark, small_folder)
        state = transforms.fit_preprocessing(readings).state
        spark.conf.set(METHOD_LIMIT_CONF, 65535)
        state.apply(readings)
        assert int(spark.conf.get(METHOD_LIMIT_CONF)) == METHOD_LIMIT
        spark.conf.set(METHOD_LIMIT_CONF, 4000)
        compile_in_parts(spark)
        assert int(spark.conf.get(METHOD_LIMIT_CONF)) == 4000
    finally:
        spark.conf.set(METHOD_LIMIT_CONF, before)
