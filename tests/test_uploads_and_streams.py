"""Uploaded CSV parsing against Python's csv module, and stream restarts."""

import csv
import io
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from sunlit.columns import CATEGORIES, MEASUREMENTS
from sunlit.operators import models as M
from sunlit.operators.publish import PublishedModel
from sunlit.plans import scoring_jobs, stream_jobs
from sunlit.plans.cleaning_jobs import parsed_readings
from sunlit.sources import uploads
from sunlit.streaming import records

# Made-up upload files for the test: column order varies, one file lacks
# columns and has a free-text note with commas and doubled quotes, one ends
# lines with carriage returns and holds a blank line.
FILES = {
    1: ["id,temperature,irradiance,humidity,panel_age,maintenance_count,soiling_ratio,voltage,"
        "current,module_temperature,cloud_coverage,wind_speed,pressure,string_id,error_code,"
        "installation_type",
        "10,25,800, 50 ,4,2,0.5,30,2,39,10,4,1000,B2,E00,fixed",
        "11,NA,1e3,error,4,-1,0.5,30,2,-1,10,1_000,1000,A1,,Fixed"],
    2: ["panel_id,site_note,error_code,temperature,irradiance,voltage,current",
        'PNL1,"roof, north side",E01,20,500,10,1',
        'PNL2,"said ""ok""",null,None,NaN,-2,0.5',
        "PNL3,,E02,21.5,30,,"],
    3: ["irradiance,temperature,id\r", "700,12,5\r", "\r", "701,13,6\r"],
}


def _lines(spark):
    rows = [(uid, i + 1, line) for uid, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "upload_id long, line_no int, line string")


def _python_parse():
    out = {}
    for uid, lines in FILES.items():
        text = [l[:-1] if l.endswith("\r") else l for l in lines]
        header = [h.strip() for h in text[0].split(",")]
        for no, line in enumerate(text[1:], start=2):
            if line == "":
                continue
            fields = next(csv.reader(io.StringIO(line)))
            rec = dict(zip(header, fields))
            val = {k: (None if v in ("", "NA", "null", "None", "NaN") else v) for k, v in rec.items()}
            out[(uid, no)] = val
    return out


def _num(text):
    if text is None:
        return None
    t = text.strip()
    import re
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def test_upload_parsing_matches_python_csv(spark):
    got = {(r.upload_id, r.line_no): r.asDict() for r in uploads.parse_uploads(_lines(spark)).collect()}
    want = _python_parse()
    assert set(got) == set(want)
    for key, rec in want.items():
        row = got[key]
        assert row["id"] == (int(rec["id"]) if rec.get("id") else None)
        assert row["panel_id"] == rec.get("panel_id")
        for m in MEASUREMENTS:
            assert row[m] == _num(rec.get(m)), (key, m)
        for c in CATEGORIES:
            assert row[c] == rec.get(c), (key, c)


def test_header_reports(spark, monkeypatch):
    lines = _lines(spark)
    monkeypatch.setattr(uploads, "read_upload_lines", lambda _s, _f: lines)
    report = {r.upload_id: r for r in uploads.upload_quality_report(spark, "unused").collect()}
    assert report[1].data_lines == 2 and report[1].has_id and report[1].missing_columns == 0
    assert report[2].extra_columns == 1 and not report[2].has_id
    assert report[3].data_lines == 2
    assert report[1].unparsable_cells == 2          # 'error' and '1_000'; '1e3' parses
    absent = {(r.upload_id, r.column_name) for r in uploads.add_absent_columns(spark, "unused").collect()}
    assert (2, "humidity") in absent and (1, "humidity") not in absent
    actions = {(r.upload_id, r.column_name): r.action for r in uploads.align_columns(spark, "unused").collect()}
    assert actions[(2, "site_note")] == "dropped" and actions[(2, "id")] == "absent"
    assert actions[(3, "humidity")] == "added" and actions[(1, "id")] == "kept"


def test_record_stream_restarts_without_duplicates(spark, small_folder):
    out = tempfile.mkdtemp(prefix="sunlit-stream-")
    first = stream_jobs.parse_record_events(spark, small_folder, out=out).count()
    again = stream_jobs.parse_record_events(spark, small_folder, out=out)
    assert again.count() == first
    assert again.select("event_id").distinct().count() == first
    quarantine = records.read_batches(spark, f"{out}/quarantine")
    total = spark.read.parquet(os.path.join(small_folder, "record_events.parquet")).count()
    assert first + quarantine.count() == total
    shutil.rmtree(out)


def test_stream_scores_equal_batch_scores(spark, small_folder):
    path = scoring_jobs.publish_model(spark, small_folder)
    streamed, published = stream_jobs.score_record_stream(spark, small_folder, path), PublishedModel.load(spark, path)
    events = spark.read.parquet(os.path.join(small_folder, "record_events.parquet"))
    batch = published.score(records.valid_records(records.with_parsed_payload(events)))
    joined = streamed.alias("s").join(batch.alias("b"), "event_id")
    assert joined.count() == streamed.count() == batch.count()
    assert joined.where(F.col("s.predicted_efficiency") != F.col("b.predicted_efficiency")).count() == 0


def test_scoring_plan_has_no_shuffle_and_no_python(spark, small_folder):
    published = PublishedModel.load(spark, scoring_jobs.publish_model(spark, small_folder))
    scored = published.score(parsed_readings(spark, small_folder, "new_readings"))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_submission_ids_are_positions(spark, small_folder):
    sub = scoring_jobs.score_submission_file(spark, small_folder)
    n = spark.read.parquet(os.path.join(small_folder, "new_readings.parquet")).count()
    ids = sorted(r.id for r in sub.select("id").collect())
    assert ids == list(range(n))


def test_csv_file_scoring_keeps_the_id(spark, small_folder, tmp_path):
    from sunlit.sources.readings import read_readings_csv
    # A made-up CSV file: reordered columns, missing-value tokens, a quoted note.
    path = tmp_path / "upload.csv"
    path.write_text(
        "id,irradiance,temperature,voltage,current,note,error_code\n"
        "7,800,25,30,2,\"a, b\",E00\n"
        "8,NA,None,,null,x,\n")
    parsed = read_readings_csv(spark, str(path)).orderBy("id").collect()
    assert parsed[0].irradiance == 800.0 and parsed[1].irradiance is None
    assert parsed[1].error_code is None and parsed[0].error_code == "E00"
    published = PublishedModel.load(spark, scoring_jobs.publish_model(spark, small_folder))
    out = scoring_jobs.score_csv_file(spark, published, str(path), str(tmp_path / "out"), "id")
    rows = out.orderBy("id").collect()
    assert [r.id for r in rows] == [7, 8] and all(r.predicted_efficiency is not None for r in rows)
    written = spark.read.option("header", True).csv(str(tmp_path / "out"))
    assert written.columns == ["id", "predicted_efficiency"] and written.count() == 2


def test_unfitted_state_is_refused(spark):
    from sunlit.operators.transforms import PreprocessingState
    empty = PreprocessingState()
    df = spark.createDataFrame([(1.0,)], "voltage double")
    with pytest.raises(ValueError):
        empty.apply(df)
    with pytest.raises(ValueError):
        empty.save(spark, "/nonexistent/never-written")


def test_hourly_counts_survive_a_restart(spark, small_folder):
    out = tempfile.mkdtemp(prefix="sunlit-hourly-")
    first = {(r.gateway, r.window_start): (r.events, r.invalid, r.distinct_readings)
             for r in stream_jobs.stream_event_counts_hourly(spark, small_folder, out=out).collect()}
    again = {(r.gateway, r.window_start): (r.events, r.invalid, r.distinct_readings)
             for r in stream_jobs.stream_event_counts_hourly(spark, small_folder, out=out).collect()}
    assert first == again
    total = spark.read.parquet(os.path.join(small_folder, "record_events.parquet")).count()
    assert sum(v[0] for v in first.values()) == total
    shutil.rmtree(out)


def test_columns_past_the_sixty_fourth_are_parsed(spark):
    header = ",".join([f"extra_{i}" for i in range(69)] + ["voltage"])
    lines = spark.createDataFrame([(1, 1, header), (1, 2, "," * 69 + "31.5")],
                                  "upload_id long, line_no int, line string")
    assert uploads.data_lines(lines).first()["fields"][69] == "31.5"


def test_a_table_of_several_files_is_streamed_whole(spark, small_folder, tmp_path):
    events = spark.read.parquet(f"{small_folder}/record_events.parquet")
    events.repartition(3).write.parquet(f"{tmp_path}/record_events.parquet")
    records.parse_record_stream(spark, str(tmp_path), f"{tmp_path}/out")
    found = sum(spark.read.parquet(f"{tmp_path}/out/{part}").count() for part in ("records", "quarantine"))
    assert found == events.count()


def test_scoring_follows_the_chosen_model(spark, small_folder):
    new = spark.read.parquet(f"{small_folder}/new_readings.parquet").count()
    sums = {}
    for candidate in M.CANDIDATES:
        path = scoring_jobs.publish_model(spark, small_folder, candidate)
        expected = PublishedModel.load(spark, path).score(parsed_readings(spark, small_folder, "new_readings"))
        scored = scoring_jobs.score_readings_table(spark, small_folder, path)
        assert scored.count() == new
        total = F.sum("predicted_efficiency")
        sums[candidate.name] = scored.agg(total).first()[0]
        assert sums[candidate.name] == pytest.approx(expected.agg(total).first()[0])
        submitted = scoring_jobs.score_submission_file(spark, small_folder, path)
        assert submitted.agg(F.sum("efficiency")).first()[0] == pytest.approx(sums[candidate.name])
    assert abs(sums["linear"] - sums["tree"]) > 1e-6


def test_each_upload_gets_its_predictions_in_line_order(spark, small_folder, tmp_path):
    path, history = scoring_jobs.publish_model(spark, small_folder), f"{tmp_path}/history"
    scored = scoring_jobs.score_uploaded_csv(spark, small_folder, path, history, f"{tmp_path}/out").collect()
    written = {}
    for part in sorted((tmp_path / "out" / "csv").glob("upload_id=*/*.csv")):
        with part.open() as lines:
            written.setdefault(int(part.parent.name.split("=")[1]), []).extend(csv.DictReader(lines))
    for rows in written.values():
        numbers = [int(r["line_no"]) for r in rows]
        assert numbers == sorted(numbers)
    found = {(u, int(r["line_no"])): float(r["predicted_efficiency"]) for u, rows in written.items() for r in rows}
    assert found == {(r.upload_id, r.line_no): r.predicted_efficiency for r in scored} and len(found) == len(scored)
    calls = {r.upload_id: r for r in scoring_jobs.prediction_history(spark, small_folder, path, history).collect()}
    assert sum(c.prediction_count for c in calls.values()) == len(scored)
    assert spark.read.parquet(history).count() == 2 * len(calls)


def test_quoted_header_names(spark):
    # A made-up upload whose header has quotes, a comma in a name and a doubled quote.
    lines = ['"id","note, x", "say ""hi""" ,temperature,"panel_id"', '7,"a, b",c,21.5,P1']
    table = spark.createDataFrame([(1, i + 1, t) for i, t in enumerate(lines)], "upload_id long, line_no int, line string")
    assert uploads.headers(table).first()["header"] == ["id", "note, x", 'say "hi"', "temperature", "panel_id"]
    row = uploads.parse_uploads(table).first()
    assert (row["id"], row["temperature"], row["panel_id"]) == (7, 21.5, "P1")


@pytest.mark.parametrize(("payload", "reading_id"), [
    # Made-up payloads: the first are JSON objects, the others are not.
    ('{"reading_id":12}', 12), ('{"reading_id":"12"}', 12), (' {"reading_id":12, "firmware":{"a":[1]}} \n', 12), ("{}", "absent"),
    ('{"reading_id":"x"}', "absent"),
    ("{'reading_id':12}", None), ('{"reading_id":12} tail', None), ('{"reading_id":12}]', None), ('{"reading_id":12', None),
    ('[{"reading_id":12}]', None), ("12", None), ("null", None), ('"text"', None), ("", None), ('{"temperature":NaN}', None),
    ('{"reading_id":12}{"reading_id":12}', None),
])
def test_a_payload_is_one_json_object(spark, payload, reading_id):
    events = spark.createDataFrame([(1, "g", payload)], "event_id long, gateway string, payload string")
    row = records.with_parsed_payload(events).first()
    assert row["valid"] == (reading_id is not None)
    assert row["reading_id"] == (reading_id if isinstance(reading_id, int) else None)
