"""Reading delivered text files: flight lines, carrier and airport CSV."""

from __future__ import annotations

import os

from aerolog.operators.punctuality import monthly_punctuality
from aerolog.operators.transforms import flight_operations
from aerolog.sources import lookups
from aerolog.sources.flights import read_flights
from aerolog.sources.text import read_lines
from fixtures import FLIGHT_LINES


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_flight_files_drop_headers_and_reject_short_lines(spark, scratch_dir):
    # Made-up rows: a blank line and a line cut after ten fields.
    text = FLIGHT_LINES + "\n" + "2008,3,1,6,900,900,1000,1000,AA,11\n"
    path = _write(scratch_dir, "flights.csv", text)
    split = read_flights(spark, path)
    assert split.rows.count() == 10
    reasons = sorted(r.reason for r in split.rejects.collect())
    assert reasons == ["fewer than 24 fields"] * 2
    months = {r.month: r.total_flights for r in monthly_punctuality(flight_operations(split.rows)).collect()}
    assert months == {"01": 5, "02": 3, "12": 2}


def test_itinerary_reader_needs_only_nineteen_fields(spark, scratch_dir):
    path = _write(scratch_dir, "short.csv", "2008,3,1,6,900,900,1000,1000,AA,11,N1,60,60,45,5,5,AAA,BBB,300\n")
    assert read_flights(spark, path, min_fields=19).rows.count() == 1
    assert read_flights(spark, path).rows.count() == 0


def test_carrier_csv_keeps_commas_quotes_and_na(spark, scratch_dir):
    # Made-up carriers.
    path = _write(scratch_dir, "carriers.csv",
                  '"Code","Description"\n"AA","Alpha Air"\n"BB ","Bravo, Inc."\n"NA","Northern ""N"" Air"\n')
    rows = sorted(tuple(r) for r in lookups.clean_carriers(lookups.read_carriers(spark, path)).collect())
    assert rows == [("AA", "Alpha Air"), ("BB", "Bravo, Inc."), ("NA", 'Northern "N" Air')]


def test_airport_csv_keeps_coordinates_in_place(spark, scratch_dir):
    # Made-up airports.
    path = _write(scratch_dir, "airports.csv",
                  '"iata","airport","city","state","country","lat","long"\n'
                  '"BBB","Bravo Field, North","Bravo","BR","USA",40.75,-73.5\n'
                  '"CCC","Charlie Strip",NA,NA,"USA",45.125,-120.5\n')
    rows = sorted(tuple(r) for r in lookups.clean_airports(lookups.read_airports(spark, path)).collect())
    assert rows == [
        ("BBB", "Bravo Field, North", "Bravo", "BR", "USA", 40.75, -73.5),
        ("CCC", "Charlie Strip", "NA", "NA", "USA", 45.125, -120.5),
    ]


def test_read_lines(spark, scratch_dir):
    path = _write(scratch_dir, "log.txt", "a\n b\n\nc\n")
    assert [r.line for r in read_lines(spark, path).collect()] == ["a", " b", "", "c"]
