"""Labelled report lines, one per result row.

Rates and means are rounded half-even to exactly four decimals; counts are
written as doubles the way Java prints them ('12.0', '1.2345678E7') except in
the distance-mix report, which writes a plain integer.  Each function keeps
its group key next to ``line`` so the sink can order the output by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.functions import four_decimals, java_double_text

# Label written in place of a name when a code has no lookup row.
UNKNOWN_LABEL = "inconnue"


def _text(*parts) -> F.Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def monthly_report_lines(monthly: DataFrame) -> DataFrame:
    """'{month}, totalFlight: {n.0}, totalCancelled: {r}, ...' per month."""
    line = _text(
        F.col("month"),
        ", totalFlight: ", java_double_text("total_flights"),
        ", totalCancelled: ", four_decimals("cancelled_rate"),
        ", totalDiverted: ", four_decimals("diverted_rate"),
        ", totalDepartureOnTime: ", four_decimals("dep_on_time_rate"),
        ", totalDepartureDelay: ", four_decimals("dep_delayed_rate"),
        ", totalArrivalOnTime: ", four_decimals("arr_on_time_rate"),
        ", totalArrivalDelay: ", four_decimals("arr_delayed_rate"),
    )
    return monthly.select("month", line.alias("line"))


def distance_mix_report_lines(mix: DataFrame) -> DataFrame:
    """'compagnie: {carrier}, totalFlight: {n}, 0 a 200: {r}, ...' per carrier."""
    line = _text(
        "compagnie: ", F.col("carrier"),
        ", totalFlight: ", F.col("total_flights").cast("string"),
        ", 0 a 200: ", four_decimals("share_under_200"),
        ", 200 a 400: ", four_decimals("share_200_400"),
        ", 400 a 800: ", four_decimals("share_401_800"),
        ", +800: ", four_decimals("share_over_800"),
    )
    return mix.select("carrier", line.alias("line"))


def lateness_report_lines(lateness: DataFrame) -> DataFrame:
    """'distnace: {band}, totalFlight: {n.0},retard : {r}, ponctuel : {r}' per band."""
    line = _text(
        "distnace: ", F.col("distance_band").cast("string"),
        ", totalFlight: ", java_double_text("total_flights"),
        ",retard : ", four_decimals("late_rate"),
        ", ponctuel : ", four_decimals("on_time_rate"),
    )
    return lateness.select("distance_band", line.alias("line"))


def disruption_report_lines(disruption: DataFrame) -> DataFrame:
    """'{name}, totalFlight: {n.0}, totalCancelled: {r}, totalDiverted: {r}'.

    ``disruption`` needs a boolean ``known`` telling whether the code has a
    lookup row; unknown codes are labelled 'inconnue', never another name.
    """
    name = F.when(F.col("known"), F.coalesce(F.col("carrier_name"), F.lit(""))).otherwise(
        F.lit(UNKNOWN_LABEL)
    )
    line = _text(
        name,
        ", totalFlight: ", java_double_text("total_flights"),
        ", totalCancelled: ", four_decimals("cancelled_rate"),
        ", totalDiverted: ", four_decimals("diverted_rate"),
    )
    return disruption.select("carrier", line.alias("line"))


def _coordinate(c: str) -> F.Column:
    return F.coalesce(java_double_text(c), F.lit("NA"))


def airport_report_lines(delays: DataFrame, labelled: bool = True) -> DataFrame:
    """One line per origin airport with its place and mean delays.

    ``delays`` needs a boolean ``known`` column.  The labelled layout is
    'AIRPORT NAME: {name},AIRPORT LAT: {lat},AIRPORT LONG: {long},, totalFlight: ...';
    the plain one '{name}, {lat}, {long}, totalFlight: ...'.  Origins without
    a lookup row start with 'inconnue'.
    """
    name = F.coalesce(F.col("airport_name"), F.lit(""))
    if labelled:
        place = _text(
            "AIRPORT NAME: ", name, ",AIRPORT LAT: ", _coordinate("latitude"),
            ",AIRPORT LONG: ", _coordinate("longitude"), ",",
        )
    else:
        place = _text(name, ", ", _coordinate("latitude"), ", ", _coordinate("longitude"))
    head = F.when(F.col("known"), place).otherwise(F.lit(UNKNOWN_LABEL))
    line = _text(
        head,
        ", totalFlight: ", java_double_text("total_flights"),
        ", % retard arrivée: ", four_decimals("mean_arr_delay"),
        ", retard depart: ", four_decimals("mean_dep_delay"),
    )
    return delays.select("origin", line.alias("line"))


LAYOUTS = {
    "monthly": (monthly_report_lines, "month"),
    "distance_mix": (distance_mix_report_lines, "carrier"),
    "lateness": (lateness_report_lines, "distance_band"),
    "disruption": (disruption_report_lines, "carrier"),
    "airport_labelled": (lambda df: airport_report_lines(df, labelled=True), "origin"),
    "airport_plain": (lambda df: airport_report_lines(df, labelled=False), "origin"),
}


def write_report(df: DataFrame, path: str, layout: str, files: int = 1) -> None:
    """Write an aggregate as labelled lines in one of the six layouts.

    Lines are ordered by the layout's group key (by code, never by name)
    across ``files`` part files; the folder must not exist yet.
    """
    from aerolog.sinks.text import order_for_output, write_lines

    to_lines, key = LAYOUTS[layout]
    write_lines(order_for_output(to_lines(df), key, files), path)
