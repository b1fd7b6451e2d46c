"""Duplicated lookup codes, lookup headers and damaged delivery lines."""

from __future__ import annotations

from aerolog.plans import headline as H
from aerolog.sources.delivery import parse_delivery
from aerolog.operators.quality import delivery_file_summary
from fixtures import AIRPORTS, flight_rows, write_tables


def test_duplicate_codes_pick_the_greatest_row_without_multiplying(spark, tmp_path):
    # Made-up lookups: a header row, a code listed twice with two names, a repeated row.
    carriers = [("Code", "Description"), ("AA", "Alpha Air"), ("AA", "Alpha Airways"), ("BB", "Bravo"), ("BB", "Bravo")]
    airports = AIRPORTS + [("AAA", "Alpha Field", "Alpha", "AL", "USA", 1.0, 2.0)]
    folder = write_tables(spark, str(tmp_path), carriers=carriers, airports=airports)
    labelled = H.flights_with_carrier_name(spark, folder)
    assert labelled.count() == H.clean_flights(spark, folder).count()
    names = {r.carrier: r.carrier_name for r in labelled.select("carrier", "carrier_name").distinct().collect()}
    assert names["AA"] == "Alpha Airways"
    assert names["BB"] == "Bravo"
    assert names["ZZ"] is None
    assert sorted(r.carrier for r in H.clean_carriers(spark, folder).collect()) == ["AA", "AA", "BB", "BB"]
    places = {r.origin: r.airport_name for r in H.flights_with_origin_airport(spark, folder).collect()}
    assert places["AAA"] == "Alpha Intl"  # 'Alpha Intl' > 'Alpha Field'
    assert H.flights_with_origin_airport(spark, folder).count() == H.flight_summary(spark, folder).count()


def test_delivery_lines(spark):
    # Made-up delivery lines covering each way a line can be damaged.
    good = ",".join(flight_rows()[1][:29])
    lines = [
        ("f1", 1, "YEAR,Month,DayofMonth\r"),
        ("f1", 2, good + "\r"),
        ("f1", 3, good.replace("2007", "2OO9", 1) + "\r"),
        ("f1", 4, "   "),
        ("f1", 5, ""),
        ("f1", 6, ",".join(good.split(",")[:20])),
        ("f1", 7, "yEaR"),
        ("f1", 8, good + ",extra,fields"),
        ("f1", 9, ",".join(good.split(",")[:24])),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    split = parse_delivery(df)
    parsed = {r.line_no: r for r in split.rows.collect()}
    assert sorted(parsed) == [2, 3, 8, 9]
    assert parsed[2].late_aircraft_delay == "0"
    assert parsed[3].year == "2OO9"
    assert parsed[8].late_aircraft_delay == "0"
    assert parsed[9].diverted == "0" and parsed[9].carrier_delay is None
    reasons = {r.line_no: r.reason for r in split.rejects.collect()}
    assert reasons == {4: "blank line", 5: "blank line", 6: "fewer than 24 fields: 20"}
    s = delivery_file_summary(df).first()
    assert (s.lines, s.header_lines, s.blank_lines, s.short_lines, s.parsed_lines, s.crlf_lines) == (9, 2, 2, 1, 4, 3)
    assert (s.first_line_no, s.last_line_no) == (1, 9)
