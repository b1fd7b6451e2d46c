"""Reviewing a delivery, looking up words, and reports from text files; all rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aerolog.operators.lines import word_index
from aerolog.operators.review import review_delivery
from aerolog.plans import tables as plans
from aerolog.plans.tables import carrier_scorecards_after_delivery, review_flight_delivery
from aerolog.plans.text_reports import TEXT_JOBS, reports_from_text_files
from aerolog.sinks import tables
from aerolog.sinks.word_index import BUCKETS, look_up_word, read_word_index, write_word_index
from aerolog.sources.tables import TextFiles
from fixtures import FLIGHT_LINES, FLIGHTS_SCHEMA, write_tables

GOOD = "2008,1,7,1,905,900,1015,1000,AA,3,N2,70,60,59,15,5,AAA,CCC,400,5,10,0,,0,0,0,15,0,0"


def test_each_reason_to_hold_a_row_back(spark, scratch_dir):
    def changed(**fields):
        parts = GOOD.split(",")
        for place, value in fields.items():
            parts[int(place[1:])] = value
        return ",".join(parts)

    known = FLIGHT_LINES.splitlines()[4]
    lines = [GOOD, changed(_1="2", _2="30"), changed(_8="AA "), changed(_16="aaa", _17="XXX"), changed(_23="2"), GOOD, known, known, changed(_0="2OO8", _21="9"), GOOD + "\r", "Year,Month", ""]
    folder = write_tables(spark, scratch_dir, delivery=[("b.csv", n, line) for n, line in enumerate(lines)] + [("a.csv", 7, GOOD)])
    out = os.path.join(scratch_dir, "review")
    found = {(r.file_name, r.line_no): r.reasons for r in review_flight_delivery(spark, folder, out=out).collect()}
    assert found == {
        ("b.csv", 0): ["repeat"], ("b.csv", 1): ["date"], ("b.csv", 2): ["carrier"], ("b.csv", 3): ["origin", "dest"], ("b.csv", 4): ["flag"], ("b.csv", 5): ["repeat"],
        ("b.csv", 6): ["history"], ("b.csv", 7): ["repeat", "history"], ("b.csv", 8): ["date", "flag"], ("b.csv", 9): ["repeat"],
    }
    assert [(r.file_name, r.line_no) for r in spark.read.parquet(f"{out}/ready").collect()] == [("a.csv", 7)]
    assert {r["reason"]: r["count"] for r in spark.read.parquet(f"{out}/reasons").collect()}["repeat"] == 4


def test_review_reads_the_history_once_and_finds_flights_of_odd_days(spark, scratch_dir):
    def flight(year, month, day, last="0"):
        return (year, month, day, *GOOD.split(",")[3:-1], last)

    kept = [flight("2008", "1", "7"), flight(None, "1", "7"), flight("2OO8", "", None), flight(None, None, None, last=None), flight("2007", "1", "7")]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    history = spark.createDataFrame(kept * 2, FLIGHTS_SCHEMA).mapInArrow(counted, FLIGHTS_SCHEMA)
    new = [*kept[:4], flight("", "1", "7"), flight("2OO8", None, None), flight(None, None, None, last=""), flight("2008", "1", "7", last="1"), kept[1]]
    parsed = spark.createDataFrame([("a.csv", n, *row) for n, row in enumerate(new)], f"file_name string, line_no long, {FLIGHTS_SCHEMA}")
    codes = [spark.createDataFrame([(code,) for code in found], "code string") for found in (["AA"], ["AAA", "CCC"])]
    found = {r.line_no: r.reasons for r in review_delivery(parsed, history, *codes, f"{scratch_dir}/compared").collect()}
    assert found == {0: ["history"], **dict.fromkeys((1, 2, 3), ["date", "history"]), **dict.fromkeys((4, 5, 6), ["date"]), 7: [], 8: ["date", "repeat", "history"]}
    assert read.value == len(kept) * 2


def test_scorecards_equal_a_full_recount(spark, scratch_dir):
    other = GOOD.replace(",AA,3,N2,", ",DD,3,N9,").replace(",15,5,AAA", ",-7,5,AAA")
    delivery = [("b", 1, GOOD), ("b", 2, other), ("a", 1, "2008"), ("a", 2, GOOD), ("c", 1, "")]
    folder = write_tables(spark, scratch_dir, delivery=delivery)
    rows = sorted(tuple(r) for r in carrier_scorecards_after_delivery(spark, folder).collect())
    history = {"AA": [9, 10, 15], "BB": [16], "NA": [-7, -3], "ZZ": [60]}
    for file, delays in (("a", [15]), ("b", [15, 15]), ("c", [15, 15])):
        cards = {r[1]: r[2:] for r in rows if r[0] == file}
        assert set(cards) == {*history, *(["DD"] if file > "a" else [])}
        total, cancelled, diverted, aircraft, median = cards["AA"]
        assert (total, cancelled, diverted, aircraft) == (4 + len(delays), 1 / (4 + len(delays)), 0, 2)
        assert median in (10, 15)
        assert cards["BB"][:4] == (3, 1 / 3, 1 / 3, 2)
        assert file == "a" or cards["DD"] == (1, 0, 0, 1, -7)
    assert sorted(tuple(r) for r in carrier_scorecards_after_delivery(spark, folder).collect()) == rows


def test_scorecards_take_all_new_files_at_once(spark, scratch_dir, monkeypatch):
    other = GOOD.replace(",AA,3,N2,", ",DD,3,N9,")
    folder = write_tables(spark, scratch_dir, delivery=[(f"f{n}", 1, GOOD if n else other) for n in range(5)])
    written = []
    append = tables.append_batch
    monkeypatch.setattr(tables, "append_batch", lambda rows, names, root: written.append(root) or append(rows, names, root))
    # The first run stops once the totals of the history are stored.
    with monkeypatch.context() as stopped:
        stopped.setattr(plans, "scorecards", None)
        with pytest.raises(TypeError):
            carrier_scorecards_after_delivery(spark, folder)
    cards = lambda: {(r.file_name, r.carrier): r.total_flights for r in carrier_scorecards_after_delivery(spark, folder).collect()}
    found = cards()
    assert [root.rsplit("/", 1)[1] for root in written] == ["totals", "cards", "totals", "cards"]
    assert [found[f"f{n}", "AA"] for n in range(5)] == [4, 5, 6, 7, 8]
    assert [found[f"f{n}", "DD"] for n in range(5)] == [1] * 5
    # A file that comes later counts after those before it, whatever its name.
    spark.createDataFrame([("e", 1, GOOD)], "file_name string, line_no long, line string").write.mode("append").parquet(f"{folder}/flight_lines.parquet")
    assert cards() == found | {("e", carrier): found["f4", carrier] + (carrier == "AA") for carrier in ("AA", "BB", "NA", "ZZ", "DD")}


def test_looking_up_a_word_opens_one_folder(spark, scratch_dir):
    lines = [("a", 1, "fog at dawn, fog"), ("a", 2, "Fog"), ("a", 3, "  "), ("b", 1, "dawn\tfog")]
    lines += [("c", n, f"word{n}") for n in range(300)]
    index = word_index(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    path = os.path.join(scratch_dir, "index")
    write_word_index(index, path)
    fog = look_up_word(spark, path, "fog")
    assert sorted(tuple(r) for r in fog.collect()) == [("fog", "a", 2, [1]), ("fog", "b", 1, [1])]
    assert read_word_index(spark, path).count() == index.count()
    read = lambda rows: rows.select(F.input_file_name()).distinct().count()
    assert read(fog) == 1 < BUCKETS // 2 < read(read_word_index(spark, path))
    plan = fog._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(word,fog)" in plan


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_all_reports_from_text_files(spark, scratch_dir, end):
    def file(name, text):
        path = os.path.join(scratch_dir, name)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text.replace("\n", end))
        return path

    files = TextFiles(
        flights=file("flights.csv", FLIGHT_LINES + "2008,3\n"), text_lines=file("log.txt", "fog\n\nfog\nFog \n"),
        carriers=file("carriers.csv", '"Code","Description"\n"AA","Alpha ""A"" Air"\n'), airports=file("airports.csv", '"AAA","Alpha, Intl","Alpha","AL","USA",31.5,-89.25\n'),
    )
    out = os.path.join(scratch_dir, "out")
    written = reports_from_text_files(spark, files, out).collect()
    lines = {job: [r.line for r in written if r.job == job] for job in TEXT_JOBS}
    assert sorted(lines["line_count_export"]) == ["Fog \t1", "fog\t2"]
    assert [len(lines[j]) for j in TEXT_JOBS] == [5, 3, 4, 4, 4, 4, 4, 2]
    assert any('Alpha "A" Air' in line for line in lines["carrier_disruption_report"])
    assert spark.read.parquet(f"{out}/monthly_punctuality_report/rejects").count() == 1
    with pytest.raises(FileExistsError):
        reports_from_text_files(spark, files, out, jobs=("line_count_export",))
    alone = reports_from_text_files(spark, TextFiles(text_lines=files.text_lines), f"{out}/alone", jobs=("line_count_export",))
    assert alone.count() == 2
