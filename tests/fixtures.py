"""Small hand-made tables exercising the edge cases of the flight jobs.

All rows are made up for the tests: the airlines, airports and log lines
are invented.
"""

from __future__ import annotations

import os

from aerolog.schema import FLIGHT_FIELDS

FLIGHT_LINES = """\
Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay
2007,1,5,5,909,900,1009,1000,AA,1,N1,60,60,45,9,9,AAA,BBB,199,5,10,0,,0,0,0,0,0,0
2007,1,6,6,910,900,1010,1000,AA,2,N1,60,60,45,10,10,AAA,BBB,200,5,10,0,,0,0,0,0,0,0
YEAR,Month
2008,1,7,1,901,900,1015,1000,AA,3,N2,74,60,59,15,1,AAA,CCC,400,5,10,0,,0,0,0,15,0,0
2008,1,8,2,902,900,1016,1000,BB,4,N3,74,60,59,16,2,BBB,AAA,401,5,10,0,,0,0,0,16,0,0
2008,1,9,3,NA,900,NA,1000,BB,5,N3,NA,60,NA,NA,NA,BBB,AAA,800,NA,NA,1,A,0,NA,NA,NA,NA,NA
2008,2,1,5,930,900,NA,1100,BB,6,N4,NA,120,NA,NA,30,BBB,CCC,801,NA,10,0,,1,NA,NA,NA,NA,NA
2008,2,2,6,NA,900,NA,1100,AA,7,N2,NA,120,NA,NA,NA,DDD,AAA,1000,NA,NA,1,B,1,NA,NA,NA,NA,NA
2008,2,3,7,5,10,103,110,NA,8,N5,58,60,43,-7,-5,CCC,AAA,NA,5,10,0,,0,0,0,0,0,0
2008,12,25,4,1245,1200,1500,1400,ZZ,9,N6,135,120,120,60,45,ZZZ,AAA,900,5,10,0,,0,45,0,15,0,0
2008,12,31,3,1220,1200,1357,1400,NA,10,N5,97,120,82,-3,20,CCC,BBB,1,5,10,0,,0,0,0,0,0,0
"""

CARRIERS = [
    ("AA", "Alpha Air"),
    ("BB ", "Bravo, Inc."),
    ("NA", "Northern Air"),
    ("QQ", "Quiet Lines"),
]

AIRPORTS = [
    ("iata", "airport", "city", "state", "country", None, None),
    ("AAA", "Alpha Intl", "Alpha", "AL", "USA", 31.5, -89.25),
    ("BBB", "Bravo Field, North", "Bravo", "BR", "USA", 40.75, -73.5),
    ("CCC", "Charlie Strip", "NA", "NA", "USA", 45.125, -120.5),
    ("DDD", 'Delta "Bud" Muni', "Delta", "DE", "USA", 33.5, -84.5),
    ("EEE", "Echo Regional", "Echo", "EC", "USA", 35.25, -100.75),
]

LOG_LINES = ["red", "red", "Red", " red", "red fox", "red fox", "", "  ", "\t"]

FLIGHTS_SCHEMA = ", ".join(f"{c} string" for c in FLIGHT_FIELDS)


def flight_rows(text: str = FLIGHT_LINES):
    rows = []
    for line in text.splitlines():
        parts = line.split(",")
        rows.append(tuple(parts + [None] * (len(FLIGHT_FIELDS) - len(parts))))
    return rows


def write_tables(spark, folder: str, flights=None, carriers=None, airports=None, lines=None, delivery=None) -> str:
    """Write the given rows as the Parquet tables of a data folder."""
    flights = flight_rows() if flights is None else flights
    spark.createDataFrame(flights, FLIGHTS_SCHEMA).write.parquet(os.path.join(folder, "flights.parquet"))
    spark.createDataFrame(carriers or CARRIERS, "code string, description string").write.parquet(
        os.path.join(folder, "carriers.parquet"))
    spark.createDataFrame(
        airports or AIRPORTS,
        "iata string, airport string, city string, state string, country string, lat double, long double",
    ).write.parquet(os.path.join(folder, "airports.parquet"))
    log = [("log/a.txt", i + 1, t) for i, t in enumerate(lines if lines is not None else LOG_LINES)]
    spark.createDataFrame(log, "file_name string, line_no long, line string").write.parquet(
        os.path.join(folder, "text_lines.parquet"))
    spark.createDataFrame(delivery or [], "file_name string, line_no long, line string").write.parquet(
        os.path.join(folder, "flight_lines.parquet"))
    return folder
