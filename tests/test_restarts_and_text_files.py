"""Jobs across application restarts, on text files, and on edge values."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from aerolog import schema as S
from aerolog.__main__ import main
from aerolog.functions import int_or_zero
from aerolog.operators import carriers, network, quality
from aerolog.operators.timeseries import with_flight_date
from aerolog.plans import headline, inputs, streams
from aerolog.sources.delivery import parse_delivery
from aerolog.sources.tables import TextFiles
from aerolog.streaming import queries as Q
from conftest import data_dir
from fixtures import FLIGHT_LINES

RUN = """
import sys
from pyspark.sql import SparkSession
from aerolog.plans import streams, tables
shared, folder = sys.argv[1:]
spark = SparkSession.builder.master("local[4]").config("spark.checkpoint.dir", shared).config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
print("ROWS", tables.append_delivery_to_history(spark, folder).count(), streams.stream_delivery_ingest(spark, folder).count())
"""


def files_below(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_new_application_finds_what_the_last_one_stored(scratch_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    outputs, files = [], []
    for _ in range(2):
        command = [sys.executable, "-c", RUN, scratch_dir, data_dir("sf0.001")]
        done = subprocess.run(command, capture_output=True, text=True, cwd=root, check=True)
        outputs.append(done.stdout[done.stdout.index("ROWS") :])
        files.append(files_below(scratch_dir))
    assert outputs[0] == outputs[1]
    assert files[0] == files[1], "the second application adds no data"


def test_reports_from_text_files_go_where_the_user_asks(spark, scratch_dir):
    # Invented flights: a header, a cut-off line and one with a carriage return.
    flight = ["2008", "1", "3", "4", "1005", "1000", "1110", "1100", "WN", "335", "N712SW", "65", "60", "50", "10", "5", "IAD", "TPA", "810", "4", "8", "0", "", "0", "NA", "NA", "NA", "NA", "NA"]
    source = os.path.join(scratch_dir, "flights.csv")
    with open(source, "w", newline="") as f:
        f.write("Year,Month\n" + ",".join(flight) + "\r\n" + ",".join(flight[:12]) + "\n" + ",".join(flight) + "\n")
    out = os.path.join(scratch_dir, "report")
    main(["monthly_punctuality_report", "--flights", source, "--out", out])
    lines = [r[0] for r in spark.read.text(f"{out}/lines").collect()]
    assert len(lines) == 1 and lines[0].startswith("01, totalFlight: 2.0, totalCancelled: 0.0000")
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert [(r["year"], r["reason"]) for r in rejects] == [("2008", "fewer than 24 fields")]


def test_rejected_rows_of_reports_are_kept(spark, scratch_dir):
    out = os.path.join(scratch_dir, "bands")
    headline.distance_band_lateness_report(spark, data_dir("odd"), out=out)
    raw = inputs.raw_flights(spark, data_dir("odd"))
    cut = raw.where("lower(year) <> 'year' or year is null").where(" or ".join(f"`{c}` is null" for c in S.FLIGHT_FIELDS[:24]))
    assert spark.read.parquet(f"{out}/rejects").where("reason is not null").count() == cut.count() > 0


def test_no_departure_is_lost_when_files_arrive_out_of_order(spark, scratch_dir):
    flights = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flights.parquet"))
    landing, out, ck = (os.path.join(scratch_dir, n) for n in ("landing", "out", "ck"))
    # The latest years land first; a date in the far future closes nothing.
    for name, years in (("a", "year >= '2007'"), ("b", "year < '2005'"), ("c", "year in ('2005', '2006')")):
        flights.where(years).withColumn("year", F.when(F.rand(1) < 0.001, "2999").otherwise(F.col("year"))).coalesce(1).write.parquet(os.path.join(landing, name))
    source = Q.read_stream(spark, f"{landing}/*", S.RAW_FLIGHT_SCHEMA, files_per_batch=1)
    Q.wait_all(Q.origin_daily_delays_stream(source, out, ck, available_now=True))
    parts = {p: Q.daily_delays(spark, out, p).agg(F.sum("flights")).first()[0] or 0 for p in ("closed", "open", "late")}
    landed = spark.read.parquet(f"{landing}/*")
    from aerolog.operators import transforms as t

    every = with_flight_date(t.completed_flights(t.flight_summary(t.clean_flights(landed).rows))).count()
    assert sum(parts.values()) == every
    assert parts["closed"] > 0


def test_numbers_and_lines_end_where_the_text_ends(spark):
    texts = spark.createDataFrame([("5\r",), ("5\n",), ("5",), ("-7",)], "t string")
    assert [r[0] for r in texts.select(int_or_zero("t")).collect()] == [0, 0, 5, -7]
    line = ",".join(["2008"] + ["x"] * 27 + ["end"])
    parsed = parse_delivery(spark.createDataFrame([("f", 1, line + "\r\r")], "file_name string, line_no long, line string"))
    assert parsed.rows.first()["late_aircraft_delay"] == "end\r"


def test_the_last_possible_year_has_a_trend(spark):
    rows = spark.createDataFrame([("WN", 2147483647, 0), ("WN", 2147483646, 1)], "carrier string, year int, status int")
    got = {r["year"]: r["prev_year_flights"] for r in carriers.carrier_yearly_trend(rows).collect()}
    assert got == {2147483647: 1, 2147483646: None}


def test_long_chains_of_airports_are_followed_to_the_end(spark):
    legs = spark.createDataFrame([(f"A{i:02}", f"A{i + 1:02}") for i in range(40)] + [("Z1", "Z2")] * 1, "origin string, dest string")
    parts = {r["airport"]: r["component"] for r in network.connected_components(legs).collect()}
    assert {v for k, v in parts.items() if k[0] == "A"} == {"A00"} and parts["Z2"] == "Z1"
    hops = {r["airport"]: r["hops"] for r in network.hops_from_hub(legs.where("origin < 'A12'")).collect()}
    assert hops == {f"A{i:02}": i for i in range(13)}


def test_an_empty_table_has_a_profile_of_every_field(spark):
    empty = spark.createDataFrame([], S.RAW_FLIGHT_SCHEMA)
    got = quality.flight_field_profile(empty).collect()
    assert len(got) == len(S.FLIGHT_FIELDS) and {r["rows"] for r in got} == {0}


def test_streams_take_text_files_as_they_land(spark, scratch_dir):
    # Made-up log and flight files.
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)

    def land(name, text):
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)

    files = TextFiles(flights=f"{folder}/*.csv", text_lines=f"{folder}/*.log")
    land("a.log", "fog\r\nfog\r\n\r\n")
    land("a.csv", FLIGHT_LINES)
    counts = lambda: {r.line: r.occurrences for r in streams.stream_line_counts(spark, files).collect()}
    assert counts() == {"fog": 2}
    land("b.log", "fog\nFog\n")
    assert counts() == {"fog": 3, "Fog": 1}
    assert {r.month: r.total_flights for r in streams.stream_monthly_punctuality(spark, files).collect()} == {"01": 5, "02": 3, "12": 2}
