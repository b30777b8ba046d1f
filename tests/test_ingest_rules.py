"""Line classification, message splitting and numbering of real files."""

from __future__ import annotations

import datetime
import os
import re

import pytest
from pyspark.sql import functions as F

from flightlens.functions.csvfields import split_csv
from flightlens.operators import ingest
from flightlens.plans import landing_jobs
from flightlens.schema import LINE_SCHEMA, MESSAGE_SCHEMA
from flightlens.sinks import landed
from flightlens.sources.landing import read_landing_lines
from flightlens.sources.tables import landed_lines
from flights_fixture import lines_frame

GOOD = "2008-02-28,AAA,800,5,HUB,1000,10,4,1,PA,100,2008"


def classify(spark, rows, layouts=("yyyy-M-d",)):
    out = ingest.classify_lines(lines_frame(spark, rows), date_layouts=layouts)
    return {r["line_no"]: r for r in out.collect()}


def test_statuses_and_reasons(spark):
    rows = [
        GOOD,
        "FlightDate,Origin,DepTime,DepDelay,Dest,ArrTime,ArrDelay,DayOfWeek,AirlineID,Carrier,FlightNum,Year",
        "2008-02-28,AAA,800,,HUB,1000,10,4,1,PA,100,2008",
        "2008-02-28,AAA,800,5,HUB,1000,10,4,1,PA,100",
        GOOD + ",0",
        "3/17/2006,QQA,45,12,QQB,610,18,5,4711,XA,711,2006",
        "2007-02-30,AAA,800,5,HUB,1000,10,4,1,PA,100,2007",
        "2008-02-28,AAA,800,nan,HUB,1000,10,4,1,PA,100,2008",
        "2008-02-28,AAA,800,5,HUB,1000,NA,4,1,PA,100,2008",
        "2008-02-28,AAA,800,5,HUB,1000,10,4,1,PA,500.5,2008",
        "   ",
        "",
        "\r",
        # made-up junk text
        "Zürich→Ærø ✈ sample",
    ]
    got = classify(spark, rows)
    status = {k: v["line_status"] for k, v in got.items()}
    assert status == {1: "valid", 2: "invalid", 3: "invalid", 4: "invalid", 5: "invalid", 6: "invalid",
                      7: "invalid", 8: "invalid", 9: "invalid", 10: "invalid", 11: "blank", 12: "blank",
                      13: "blank", 14: "invalid"}
    assert got[2]["reason"] == "header line"
    assert got[3]["reason"] == "bad DepDelay"
    assert got[4]["reason"] == "field count 11"
    assert got[5]["reason"] == "field count 13"
    assert got[6]["reason"] == "bad FlightDate"
    assert got[10]["reason"] == "bad FlightNum"
    assert got[11]["reason"] is None


def test_accepted_forms(spark):
    rows = [
        "2006-3-7,QQA,0045,12.00,QQB,610,18,2,4711.0,XA,711,2006",
        '2005-01-04,"IHH",35.00,-5,OQN,2301,-32,2,20243,"VS",65,2005 \r',
        "2005-01-04,,1842,-5,,2301,-32,2,20243,,65,2005",
        '2005-01-04,ABC,1842,-5,DEF,2301,-32,2,20243,"U,A",65,2005',
    ]
    got = classify(spark, rows)
    assert all(r["line_status"] == "valid" for r in got.values())
    first = got[1]
    assert first["flight_date"] == datetime.date(2006, 3, 7)
    assert (first["dep_time"], first["dep_delay"], first["airline_id"]) == (45, 12.0, 4711)
    assert (got[2]["origin"], got[2]["carrier"], got[2]["dep_time"], got[2]["year"]) == ("IHH", "VS", 35, 2005)
    assert (got[3]["origin"], got[3]["dest"], got[3]["carrier"]) == ("", "", "")
    assert got[4]["carrier"] == "U,A"


def test_us_dates_only_when_asked(spark):
    row = ["3/17/2006,QQA,45,12,QQB,610,18,5,4711,XA,711,2006"]
    assert classify(spark, row)[1]["line_status"] == "invalid"
    us = classify(spark, row, ("yyyy-M-d", "M/d/yyyy"))[1]
    assert us["line_status"] == "valid" and us["flight_date"] == datetime.date(2006, 3, 17)
    assert classify(spark, ["2/30/2006,QQA,45,12,QQB,610,18,5,4711,XA,711,2006"],
                    ("yyyy-M-d", "M/d/yyyy"))[1]["line_status"] == "invalid"


def test_fail_fast_mode_stops(spark):
    lines = lines_frame(spark, [GOOD, "2008-02-28,AAA,800"])
    flights, _ = ingest.ingest_lines(lines, on_error="fail")
    with pytest.raises(Exception, match="invalid flight record"):
        flights.collect()
    ok, _ = ingest.ingest_lines(lines_frame(spark, [GOOD]), on_error="fail")
    assert ok.count() == 1


def test_load_report_law(spark):
    lines = lines_frame(spark, [GOOD, "", "x", GOOD, "  "])
    report = ingest.file_load_report(lines).first()
    assert (report["lines"], report["blank_lines"], report["valid_records"], report["rejected_lines"]) == (5, 2, 2, 1)


def test_plain_split_keeps_quotes(spark):
    lines = lines_frame(spark, ['2005-01-04,"IHH",1842,-5,OQN,2301,"-32",2,20243,"VS",65,2005\r', "a,b"])
    got = {r["line_no"]: r for r in ingest.fields_by_position(
        lines, {"carrier": (10, "string"), "arr_delay": (7, "double")}).collect()}
    assert (got[1]["carrier"], got[1]["arr_delay"]) == ('"VS"', None)
    assert (got[2]["carrier"], got[2]["arr_delay"]) == (None, None)


def messages(spark, values):
    ts = datetime.datetime(2009, 1, 5)
    rows = [("flights", 0, i, ts, None, v.encode("utf-8")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_message_records(spark):
    msgs = messages(spark, [GOOD + "\r\n\r\n" + GOOD + "\n", "", "  \n", GOOD + "\r"])
    got = sorted((r["offset"], r["record_no"], r["line"]) for r in ingest.message_records(msgs).collect())
    assert got == [(0, 1, GOOD), (0, 3, GOOD), (3, 1, GOOD)]
    report = ingest.message_load_report(msgs).first()
    assert (report["messages"], report["empty_messages"], report["valid_records"]) == (4, 2, 3)


def test_landing_files_are_numbered_across_blocks(spark, scratch):
    # made-up file contents, long enough to span many read blocks
    folder = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(folder, "2005"))
    expected = []
    for name, count in (("2005/a.csv", 3000), ("b.csv", 7), ("skip.txt", 5)):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            for i in range(count):
                text = f"line {i} of {name}" + ("\r" if i % 3 == 0 else "")
                out.write(text + "\n")
                if name.endswith(".csv"):
                    expected.append((name, i + 1, text))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_landing_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    assert sorted((r["file_name"], r["line_no"], r["value"]) for r in got) == sorted(expected)


def test_landing_file_names_are_relative(spark, scratch):
    folder = os.path.join(scratch, "with space")
    os.makedirs(folder)
    with open(os.path.join(folder, "x y.csv"), "w", encoding="utf-8") as out:
        out.write("a\nb\n")
    names = {r["file_name"] for r in read_landing_lines(spark, folder).select(F.col("file_name")).collect()}
    assert names == {"x y.csv"}


def test_parse_flights_modes(spark):
    lines = lines_frame(spark, [GOOD, "", "2008-02-28,AAA,800"])
    assert ingest.parse_flights(lines, on_error="drop").count() == 1
    kept = {(r["origin"], r["error"]) for r in ingest.parse_flights(lines, on_error="keep").collect()}
    assert kept == {(None, "field count 3"), ("AAA", None)}
    with pytest.raises(Exception, match="invalid flight record"):
        ingest.parse_flights(lines, on_error="fail").collect()


def test_landing_lines_round_trip(spark, small_dir, scratch):
    table = spark.read.parquet(f"{small_dir}/ontime_lines.parquet")
    rows = sorted(tuple(r) for r in table.select("file_name", "line_no", "value").collect())
    folder = os.path.join(scratch, "landing")
    by_file = {}
    for name, _, value in rows:
        by_file.setdefault(name, []).append(value)
    for name, values in by_file.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(v + "\n" for v in values))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        back = sorted(tuple(r) for r in read_landing_lines(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    assert back == rows


def test_late_records_in_small_chunks_equal_one_window(spark, medium_dir):
    from flightlens.operators import cleaning
    flights, _ = ingest.ingest_lines(spark.read.parquet(f"{medium_dir}/ontime_lines.parquet"))
    flights = flights.cache()
    whole = sorted(tuple(r) for r in cleaning.late_records(flights, chunk=10 ** 9).collect())
    chunked = sorted(tuple(r) for r in cleaning.late_records(flights, chunk=7).collect())
    assert whole and chunked == whole
    assert all(r[4] > 0 for r in whole)


def test_us_dates_add_exactly_the_us_dated_lines(spark, medium_dir):
    lines = spark.read.parquet(f"{medium_dir}/ontime_lines.parquet")
    base, quarantine = ingest.ingest_lines(lines)
    us, _ = ingest.ingest_lines(lines, date_layouts=("yyyy-M-d", "M/d/yyyy"))
    keys = lambda df: {(r["file_name"], r["line_no"]) for r in df.select("file_name", "line_no").collect()}
    base_keys, us_keys = keys(base), keys(us)
    assert base_keys <= us_keys
    extra = us_keys - base_keys
    dated = quarantine.where(F.col("reason") == "bad FlightDate").where(
        F.split("value", ",").getItem(0).rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"))
    assert extra and extra <= keys(dated)
    assert keys(dated) - extra == keys(dated.join(us, ["file_name", "line_no"], "left_anti"))


def test_control_characters_survive_the_split(spark):
    # made-up lines with the character that stands for a comma inside quotes while a line is split
    lines = ['a\x01b,"c,\x01d",e\x01ae', '"\x01b,\x01a"']
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(
        split_csv(F.col("line"))).collect()]
    assert got == [['a\x01b', 'c,\x01d', 'e\x01ae'], ['\x01b,\x01a']]


def test_generated_parse_is_small_enough_to_compile(spark, small_dir, capsys):
    # the JVM interprets methods of more than 8,000 bytes
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ingest.file_load_report(landed_lines(spark, small_dir)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


@pytest.mark.parametrize("rows", [[], ["", "  "], ["made-up junk"]], ids=["nothing", "blank", "junk"])
def test_landing_without_flights_gives_typed_tables(spark, scratch, rows):
    lines = spark.createDataFrame([("a.csv", n, x) for n, x in enumerate(rows, 1)], LINE_SCHEMA)
    root = landing_jobs.land_flight_files(spark, lines, f"{scratch}/landed")
    flights = landed.read_flights(spark, root, ("file_name", "line_no"))
    assert flights.count() == 0 and dict(flights.dtypes)["year"] == "int"
    assert landed.read_quarantine(spark, root, ("file_name", "line_no")).count() == rows.count("made-up junk")


def test_history_counts_copies_per_feed(spark, scratch):
    # made-up flights: the second feed writes the same numbers in another way
    one, other = "2008-02-28,AAA,800,5,HUB,1000,0,4,1,PA,100,2008", "2008-02-28,aaa,800,5,HUB,1000,0,4,1,PA,100,2008"
    lines = spark.createDataFrame([("a.csv", 1, one), ("a.csv", 2, one), ("b.csv", 1, other), ("b.csv", 2, "junk")], LINE_SCHEMA)
    sent = [one.replace("800,5", "0800,5.0").replace("1000,0", "1000,-0") + "\n" + one, "", "junk"]
    messages = spark.createDataFrame([("t", 0, k, None, None, x.encode()) for k, x in enumerate(sent)], MESSAGE_SCHEMA)
    for _ in range(2):  # a rerun replaces
        found = landing_jobs.write_flight_history(spark, lines, messages, f"{scratch}/history")
        assert sorted((r["origin"], r["file_copies"], r["message_copies"]) for r in found.collect()) == [
            ("AAA", 2, 2), ("aaa", 1, 0)]
    assert landed.read_quarantine(spark, f"{scratch}/history/messages", ("offset",), "line").count() == 1
