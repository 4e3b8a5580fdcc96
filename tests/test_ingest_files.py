"""Ingestion of small delivered files built here, including malformed lines (made up for the tests)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.sources.ingest import (
    PM10_SCHEMA, IngestReport, read_answers_jsonl, read_pm10_csv, read_questions_jsonl, read_trips_jsonl, read_word_list, write_ingested,
)

HEADER = ",".join(f.name for f in PM10_SCHEMA.fields)


def _line(state="06", poc="1", lat="37.7", date="2006-01-02", value="14", method='"Method, with comma"', qualifier=""):
    fields = [state, "075", "0005", "81102", poc, lat, "-122.4", "WGS84", "PM10 Total", date, "08:00", date, "16:00",
              value, "ug/m3", "4", "", qualifier, "FRM", "122", method, "Calverra", "Bay", "2007-01-01"]
    return ",".join(f" {x} " for x in fields)


def _write(folder, name, lines, ending="\n"):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(ending.join(lines) + ending)


def test_pm10_csv_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _write(folder, "a.csv", [HEADER, _line(), _line(value="x7"), f" {HEADER} ", _line(state="", value="")])
    _write(folder, "b.csv", [HEADER, _line(date="2010-13-45"), _line() + ",extra", _line(poc="2")])
    got = read_pm10_csv(spark, folder)
    rows = sorted(got.table.select("state_code", "poc", "date_local", "sample_measurement", "method_name").collect(),
                  key=lambda r: (r.poc, r.state_code or ""))
    assert [(r.state_code, r.poc, r.date_local, r.sample_measurement) for r in rows] == [
        (None, 1, dt.date(2006, 1, 2), None), ("06", 1, dt.date(2006, 1, 2), 14.0), ("06", 2, dt.date(2006, 1, 2), 14.0)]
    assert all(r.method_name == "Method, with comma" for r in rows)
    bad = sorted(r.raw_line for r in got.quarantine.collect())
    assert len(bad) == 3 and any("x7" in b for b in bad) and any("2010-13-45" in b for b in bad)


def test_answer_and_trip_json_lines(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    _write(os.path.join(folder, "answers"), "a.json", [
        '{"id": "1", "parent_id": "10", "owner_user_id": "7", "score": "3", "creation_date": "2010-01-02 03:04:05"}',
        '{"id": "2", "parent_id": "10", "score": "-1", "creation_date": "2010-01-02 03:04:05"}',
        '{"id": "3", "parent_id": "1O", "owner_user_id": "7", "score": "3"}',
        '{"id": "4", "owner_user_id": "7", "score": "3"}',
        'not json at all',
        '',
    ])
    got = read_answers_jsonl(spark, os.path.join(folder, "answers"))
    assert sorted((r.id, r.owner_user_id, r.score) for r in got.table.collect()) == [(1, 7, 3), (2, None, -1)]
    assert got.quarantine.count() == 3
    _write(os.path.join(folder, "trips"), "t.json", [
        '{"unique_key": "k1", "taxi_id": "t", "trip_start_timestamp": "1.4810742E9", "trip_end_timestamp": "1481075100.9",'
        ' "pickup_community_area": "8", "trip_seconds": "900", "trip_total": "12.5"}',
        '{"unique_key": "k2", "taxi_id": "t", "trip_start_timestamp": "soon", "trip_end_timestamp": "1481075100"}',
        '{"unique_key": "k3", "trip_start_timestamp": "1481074200", "trip_end_timestamp": "1481075100"}',
    ])
    trips = read_trips_jsonl(spark, os.path.join(folder, "trips"))
    rows = trips.table.collect()
    assert [(r.unique_key, r.pickup_ts, r.dropoff_ts, r.pickup_area, r.dropoff_area, float(r.trip_total)) for r in rows] == [
        ("k1", 1481074200, 1481075100, 8, None, 12.5)]
    assert trips.quarantine.count() == 2


def test_word_list_with_both_line_endings(spark):
    folder = tempfile.mkdtemp(prefix="words-")
    _write(folder, "w.txt", ["the", " Nor", "", "the", 'don"', "with\r"], ending="\r\n")
    _write(folder, "v.txt", ["nor", "it"], ending="\n")
    got = {r.word: r.n_lines for r in read_word_list(spark, folder).collect()}
    assert got == {"the": 2, "nor": 2, 'don"': 1, "with": 1, "it": 1}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_without_zone_keep_their_wall_clock(spark, tmp_path, zone):
    # This hour does not exist in New York.
    (tmp_path / "a.json").write_text('{"id": "1", "parent_id": "2", "score": "3", "creation_date": "2015-03-08T02:30:00.000"}\n')
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = read_answers_jsonl(spark, str(tmp_path)).table.select("creation_date").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.creation_date for r in rows] == [dt.datetime(2015, 3, 8, 2, 30)]


TRIP = '{"unique_key": "k", "taxi_id": "t", "trip_start_timestamp": "1481074200", "trip_end_timestamp": "1481075100"%s}'
READERS = {
    "trips": (read_trips_jsonl, [TRIP % "", TRIP % ', "trip_total": "12.5"'], TRIP % ', "trip_seconds": "9OO"'),
    "readings": (read_pm10_csv, [HEADER, _line(), _line(poc="2")], _line(value="x7")),
}


@pytest.mark.parametrize("kind", READERS)
@pytest.mark.parametrize("n_bad", [0, 1])
def test_lines_are_parsed_once_for_the_table_and_again_only_if_some_failed(spark, tmp_path, monkeypatch, kind, n_bad):
    read, good, bad = READERS[kind]
    _write(tmp_path / "in", "a", [*good, *[bad] * n_bad])
    got = read(spark, str(tmp_path / "in"))
    seen, plans, parquet = spark.sparkContext.accumulator(0), [], DataFrameWriter.parquet

    def look(line):
        seen.add(1)
        return True

    def spied(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return parquet(writer, *args, **kwargs)

    got.lines = got.lines.where(F.udf(look, "boolean")("raw_line"))
    monkeypatch.setattr(DataFrameWriter, "parquet", spied)
    assert write_ingested(got, str(tmp_path / "out"), kind) == IngestReport(2 + n_bad, 2, n_bad)
    assert seen.value == (2 + n_bad) * (1 + n_bad)
    assert [p.count("from_json(") + p.count("from_csv(") for p in plans] == [1, n_bad]
    assert [r.raw_line for r in spark.read.parquet(str(tmp_path / "out" / f"{kind}_quarantine")).collect()] == [bad] * n_bad


def test_odd_json_lines_are_typed_or_kept_aside(spark, tmp_path):
    # Made up for the test: nulls, repeated and nested fields, lines cut short, other kinds of JSON.
    good = [
        TRIP % "", TRIP % "", TRIP % ', "trip_total": null', TRIP % ', "taxi_id": "u"', TRIP % ', "other": {"a": [1]}', TRIP % ', "trip_seconds": 90',
        TRIP % "" + " and more", "  " + TRIP % "",
    ]
    bad = [
        TRIP % ', "trip_total": ""', TRIP % ', "pickup_community_area": {"a": 1}', (TRIP % "")[:-1], (TRIP % "")[:60], "null", "[]", "{}", "7", '"text"',
        TRIP.replace('"k"', "null") % "", TRIP.replace("1481074200", "1E40") % "",
    ]
    _write(tmp_path / "in", "a", [*good, "", " \t ", *bad])
    report = write_ingested(read_trips_jsonl(spark, str(tmp_path / "in")), str(tmp_path / "out"), "trips")
    kept = spark.read.parquet(str(tmp_path / "out" / "trips_quarantine"))
    assert sorted(r.raw_line for r in kept.collect()) == sorted(bad)
    assert report == IngestReport(len(good) + len(bad), len(good), len(bad))


@pytest.mark.parametrize("lines", [None, [], ["", "  "]])
def test_inputs_without_data_lines_give_empty_tables(spark, tmp_path, lines):
    (tmp_path / "in").mkdir()
    if lines is not None:
        _write(tmp_path / "in", "a", lines)
    for read in (read_trips_jsonl, read_questions_jsonl, read_pm10_csv):
        got, out = read(spark, str(tmp_path / "in")), str(tmp_path / read.__name__)
        assert write_ingested(got, out, "t") == IngestReport(0, 0, 0)
        for df, name in ((got.table, "t"), (got.quarantine, "t_quarantine")):
            assert spark.read.parquet(f"{out}/{name}").dtypes == df.dtypes


def test_odd_csv_lines_are_typed_dropped_or_kept_aside(spark, tmp_path):
    # Made up for the test: headers with blanks and quotes, lines that only resemble a header, blank and quoted fields.
    names = HEADER.split(",")
    headers = [HEADER, ",".join(f'"{n}"' for n in names), "\t" + " , ".join(names) + "  ", HEADER.replace("_", ' "_ ')]
    near = [HEADER.removesuffix(",date_of_last_change"), HEADER.upper(), HEADER + ",", HEADER + "\u0085", "\u00a0"]
    good = [_line(), _line(), _line(method='"\t Two  words "'), _line(method='"  "'), _line(method='""'), _line(method="\u00a0"), _line(state='"0""6"')]
    _write(tmp_path / "in", "a", [*headers, "", " \t ", *near, *good])
    got = read_pm10_csv(spark, str(tmp_path / "in"))
    assert write_ingested(got, str(tmp_path / "out"), "t") == IngestReport(len(near) + len(good), len(good), len(near))
    rows = spark.read.parquet(str(tmp_path / "out" / "t")).collect()
    assert [r.method_name for r in rows] == ["Method, with comma"] * 2 + ["Two  words", None, None, "\u00a0", "Method, with comma"]
    assert sorted(r.raw_line for r in spark.read.parquet(str(tmp_path / "out" / "t_quarantine")).collect()) == sorted(near)


def test_each_text_field_is_trimmed_once_and_lines_are_not_rewritten(spark, tmp_path):
    _write(tmp_path, "a", [HEADER, _line()])
    plan = read_pm10_csv(spark, str(tmp_path)).table._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == sum(isinstance(f.dataType, StringType) for f in PM10_SCHEMA)
