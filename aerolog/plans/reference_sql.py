"""Reference SQL of the jobs, for DuckDB over the same tables.

Each constant states in plain SQL what one job returns, over views named
after the tables (``flights``, ``carriers``, ``airports``, ``text_lines``,
``flight_lines``).  The test suite runs them with DuckDB and compares the
results with the Spark jobs.  The constants are composed from the shared
fragments below so every query applies the same parsing rules.
"""

from __future__ import annotations

from aerolog.schema import FLIGHT_FIELDS


def _int_or_null(f: str) -> str:
    return f"(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END)"


def _int_or_zero(f: str) -> str:
    return f"COALESCE({_int_or_null(f)}, 0)"


def _pad(f: str, n: int) -> str:
    return f"(CASE WHEN length({f}) < {n} THEN lpad({f}, {n}, '0') ELSE {f} END)"


def _present(n: int) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in FLIGHT_FIELDS[:n])


def _typed_column(c: str) -> str:
    if c in ("year", "month", "day_of_month"):
        return f"{_int_or_null(c)} AS {c}"
    if c in ("arr_delay", "dep_delay", "distance"):
        return f"{_int_or_zero(c)} AS {c}"
    if c in ("cancelled", "diverted"):
        return f"({_int_or_zero(c)} = 1) AS {c}"
    if c in ("dep_time", "sched_dep_time", "arr_time", "sched_arr_time"):
        return f"{_pad(c, 4)} AS {c}"
    return c


DATA_ROWS = "(SELECT * FROM flights WHERE lower(year) <> 'year')"
COMPLETE_ROWS = f"(SELECT * FROM {DATA_ROWS} d WHERE {_present(24)})"
ITINERARY_ROWS = f"(SELECT * FROM {DATA_ROWS} d WHERE {_present(19)})"

CLEAN_FLIGHTS_SQL = f"SELECT {', '.join(_typed_column(c) for c in FLIGHT_FIELDS)} FROM {COMPLETE_ROWS} r"

_STATUS = "(CASE WHEN cancelled THEN 1 WHEN diverted THEN 2 ELSE 0 END)"

FLIGHT_SUMMARY_SQL = (
    "SELECT year, month, day_of_month, dep_delay, arr_delay, origin, dest, carrier, "
    f"{_STATUS} AS status FROM ({CLEAN_FLIGHTS_SQL}) t"
)

COMPLETED_FLIGHTS_SQL = f"SELECT * FROM ({FLIGHT_SUMMARY_SQL}) s WHERE status = 0"

_BAND = (
    "(CASE WHEN distance < 200 THEN 0 WHEN distance <= 400 THEN 1 "
    "WHEN distance <= 800 THEN 2 ELSE 3 END)"
)

FLIGHTS_WITH_DISTANCE_BAND_SQL = f"SELECT *, {_BAND} AS distance_band FROM ({CLEAN_FLIGHTS_SQL}) t"

_ITINERARY_TAIL = (
    f"{_pad('dep_time', 4)} AS dep_time, {_pad('arr_time', 4)} AS arr_time, origin, dest, "
    "distance, elapsed_time, sched_elapsed_time, dep_delay, arr_delay"
)
_FLIGHT_DATE = f"{_pad('month', 2)} || '/' || {_pad('day_of_month', 2)} || '/' || year"

FLIGHT_ITINERARY_SQL = f"SELECT {_FLIGHT_DATE} AS flight_date, {_ITINERARY_TAIL} FROM {ITINERARY_ROWS} r"

FLIGHT_OPERATIONS_SQL = (
    f"SELECT {_pad('month', 2)} AS month, {_ITINERARY_TAIL}, cancelled, diverted, carrier "
    f"FROM {COMPLETE_ROWS} r"
)

DELAYED_FLIGHTS_EXPORT_SQL = (
    f"SELECT {_FLIGHT_DATE} AS flight_date, {_ITINERARY_TAIL} FROM {ITINERARY_ROWS} r "
    f"WHERE {_int_or_zero('dep_delay')} > 1 AND {_int_or_zero('distance')} > 1"
)

CLEAN_CARRIERS_SQL = (
    "SELECT trim(code) AS carrier, description AS carrier_name FROM carriers "
    "WHERE NOT COALESCE(lower(trim(code)) = 'code' AND lower(trim(description)) = 'description', false)"
)

CLEAN_AIRPORTS_SQL = (
    "SELECT trim(iata) AS iata, airport AS airport_name, city, state, country, "
    "CAST(lat AS DOUBLE) AS latitude, CAST(long AS DOUBLE) AS longitude FROM airports "
    "WHERE NOT COALESCE(lower(trim(iata)) = 'iata', false)"
)

CARRIER_LOOKUP_SQL = (
    f"SELECT carrier, max(carrier_name) AS carrier_name FROM ({CLEAN_CARRIERS_SQL}) c GROUP BY carrier"
)

AIRPORT_LOOKUP_SQL = (
    "SELECT iata, airport_name, latitude, longitude, city, state, country FROM ("
    "SELECT *, row_number() OVER (PARTITION BY iata ORDER BY "
    "airport_name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, "
    "city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST) AS rn "
    f"FROM ({CLEAN_AIRPORTS_SQL}) a) ranked WHERE rn = 1"
)

FLIGHTS_WITH_CARRIER_NAME_SQL = (
    f"SELECT t.*, c.carrier_name FROM ({CLEAN_FLIGHTS_SQL}) t "
    f"LEFT JOIN ({CARRIER_LOOKUP_SQL}) c ON t.carrier = c.carrier"
)

FLIGHTS_WITH_ORIGIN_AIRPORT_SQL = (
    f"SELECT s.*, a.airport_name, a.latitude, a.longitude FROM ({FLIGHT_SUMMARY_SQL}) s "
    f"LEFT JOIN ({AIRPORT_LOOKUP_SQL}) a ON s.origin = a.iata"
)


def _rate(cond: str) -> str:
    return f"CAST(count_if({cond}) AS DOUBLE) / count(*)"


def _six_rates(dep: str, arr: str, status: str) -> str:
    return ", ".join([
        "CAST(count(*) AS BIGINT) AS total_flights",
        f"{_rate(f'{status} = 1')} AS cancelled_rate",
        f"{_rate(f'{status} = 2')} AS diverted_rate",
        f"{_rate(f'{status} = 0 AND {dep} < 10')} AS dep_on_time_rate",
        f"{_rate(f'{status} = 0 AND {dep} >= 10')} AS dep_delayed_rate",
        f"{_rate(f'{status} = 0 AND {arr} < 10')} AS arr_on_time_rate",
        f"{_rate(f'{status} = 0 AND {arr} >= 10')} AS arr_delayed_rate",
    ])


_OPS_STATUS = (
    f"(CASE WHEN {_int_or_zero('cancelled')} = 1 THEN 1 "
    f"WHEN {_int_or_zero('diverted')} = 1 THEN 2 ELSE 0 END)"
)


def _monthly_over(rows: str) -> str:
    return (
        f"SELECT {_pad('month', 2)} AS month, "
        f"{_six_rates(_int_or_zero('dep_delay'), _int_or_zero('arr_delay'), _OPS_STATUS)} "
        f"FROM {rows} r GROUP BY 1"
    )


MONTHLY_PUNCTUALITY_SQL = _monthly_over(COMPLETE_ROWS)

CARRIER_DISTANCE_MIX_SQL = (
    "SELECT carrier, CAST(count(*) AS BIGINT) AS total_flights, "
    f"{_rate('distance_band = 0')} AS share_under_200, {_rate('distance_band = 1')} AS share_200_400, "
    f"{_rate('distance_band = 2')} AS share_401_800, {_rate('distance_band = 3')} AS share_over_800 "
    f"FROM ({FLIGHTS_WITH_DISTANCE_BAND_SQL}) b GROUP BY carrier"
)

DISTANCE_BAND_LATENESS_SQL = (
    "SELECT distance_band, CAST(count(*) AS BIGINT) AS total_flights, "
    f"{_rate('arr_delay > 15')} AS late_rate, {_rate('arr_delay <= 15')} AS on_time_rate "
    f"FROM ({FLIGHTS_WITH_DISTANCE_BAND_SQL}) b GROUP BY distance_band"
)

CARRIER_DISRUPTION_SQL = (
    "SELECT f.carrier, c.carrier_name, f.total_flights, f.cancelled_rate, f.diverted_rate FROM ("
    "SELECT carrier, CAST(count(*) AS BIGINT) AS total_flights, "
    f"{_rate('status = 1')} AS cancelled_rate, {_rate('status = 2')} AS diverted_rate "
    f"FROM ({FLIGHT_SUMMARY_SQL}) s GROUP BY carrier) f "
    f"LEFT JOIN ({CARRIER_LOOKUP_SQL}) c ON f.carrier = c.carrier"
)


def _clamped_mean(c: str) -> str:
    return f"CAST(sum(greatest({c}, 0)) AS DOUBLE) / count(*)"


AIRPORT_DELAYS_SQL = (
    "SELECT f.origin, a.airport_name, a.latitude, a.longitude, f.total_flights, "
    "f.mean_arr_delay, f.mean_dep_delay FROM ("
    "SELECT origin, CAST(count(*) AS BIGINT) AS total_flights, "
    f"{_clamped_mean('arr_delay')} AS mean_arr_delay, {_clamped_mean('dep_delay')} AS mean_dep_delay "
    f"FROM ({COMPLETED_FLIGHTS_SQL}) c GROUP BY origin) f "
    f"LEFT JOIN ({AIRPORT_LOOKUP_SQL}) a ON f.origin = a.iata"
)

_NON_BLANK = "regexp_matches(line, '[^\\x00-\\x20]')"

LINE_COUNTS_SQL = (
    f"SELECT line, CAST(count(*) AS BIGINT) AS occurrences FROM text_lines WHERE {_NON_BLANK} GROUP BY line"
)


# Wider analyses ----------------------------------------------------------------

def _status_rate_sql(name: str, cond: str) -> str:
    return f"{_rate(cond)} AS {name}"


_NUMERIC_FIELDS = [c for c in FLIGHT_FIELDS if c not in ("carrier", "tail_num", "origin", "dest", "cancellation_code")]

FLIGHT_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count_if({c} = 'NA') AS BIGINT) AS na_count, "
    f"CAST(count_if({c} = '') AS BIGINT) AS empty_count, "
    + (
        f"CAST(count_if({c} IS NOT NULL AND {c} <> 'NA' AND {c} <> '' AND {_int_or_null(c)} IS NULL) AS BIGINT)"
        if c in _NUMERIC_FIELDS else "CAST(NULL AS BIGINT)"
    )
    + f" AS bad_number_count, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM {DATA_ROWS} d"
    for c in FLIGHT_FIELDS
)

_ALL = ", ".join(FLIGHT_FIELDS)

REPEATED_FLIGHT_ROWS_SQL = (
    f"SELECT {_ALL}, CAST(count(*) AS BIGINT) AS copies FROM {DATA_ROWS} d "
    f"GROUP BY ALL HAVING count(*) >= 2"
)

UNMATCHED_LOOKUP_CODES_SQL = (
    "SELECT kind, code, CAST(count(*) AS BIGINT) AS flights FROM ("
    f"SELECT 'carrier' AS kind, carrier AS code FROM {DATA_ROWS} a UNION ALL "
    f"SELECT 'origin', origin FROM {DATA_ROWS} b UNION ALL "
    f"SELECT 'dest', dest FROM {DATA_ROWS} c) u WHERE code IS NOT NULL "
    f"AND NOT ((kind = 'carrier' AND code IN (SELECT carrier FROM ({CLEAN_CARRIERS_SQL}) k)) "
    f"OR (kind <> 'carrier' AND code IN (SELECT iata FROM ({CLEAN_AIRPORTS_SQL}) p))) "
    "GROUP BY kind, code"
)

REPEATED_LOOKUP_CODES_SQL = (
    "SELECT 'carrier' AS kind, carrier AS code, CAST(count(*) AS BIGINT) AS rows, "
    "CAST(count(DISTINCT (carrier, carrier_name)) AS BIGINT) AS distinct_rows "
    f"FROM ({CLEAN_CARRIERS_SQL}) c GROUP BY carrier HAVING count(*) >= 2 UNION ALL "
    "SELECT 'airport', iata, CAST(count(*) AS BIGINT), "
    "CAST(count(DISTINCT (iata, airport_name, city, state, country, latitude, longitude)) AS BIGINT) "
    f"FROM ({CLEAN_AIRPORTS_SQL}) a GROUP BY iata HAVING count(*) >= 2"
)

_LINE_TEXT = "regexp_replace(line, '\\r$', '')"
_CLASSIFIED = (
    f"SELECT file_name, line_no, line, suffix(line, chr(13)) AS crlf, "
    f"string_split({_LINE_TEXT}, ',') AS fields, "
    f"CASE WHEN lower(string_split({_LINE_TEXT}, ',')[1]) = 'year' THEN 'header' "
    f"WHEN NOT regexp_matches({_LINE_TEXT}, '[^\\x00-\\x20]') THEN 'blank' "
    f"WHEN len(string_split({_LINE_TEXT}, ',')) < 24 THEN 'short' ELSE 'parsed' END AS kind "
    "FROM flight_lines"
)

DELIVERY_FILE_SUMMARY_SQL = (
    "SELECT file_name, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count_if(kind = 'header') AS BIGINT) AS header_lines, "
    "CAST(count_if(kind = 'blank') AS BIGINT) AS blank_lines, "
    "CAST(count_if(kind = 'short') AS BIGINT) AS short_lines, "
    "CAST(count_if(kind = 'parsed') AS BIGINT) AS parsed_lines, "
    "CAST(count_if(crlf) AS BIGINT) AS crlf_lines, "
    "CAST(min(line_no) AS BIGINT) AS first_line_no, CAST(max(line_no) AS BIGINT) AS last_line_no "
    f"FROM ({_CLASSIFIED}) c GROUP BY file_name"
)

INGEST_FLIGHT_DELIVERY_SQL = (
    "SELECT file_name, CAST(line_no AS BIGINT) AS line_no, "
    + ", ".join(f"fields[{i + 1}] AS {c}" for i, c in enumerate(FLIGHT_FIELDS))
    + f" FROM ({_CLASSIFIED}) c WHERE kind = 'parsed'"
)

_DELIVERED_ROWS = f"(SELECT {', '.join(FLIGHT_FIELDS)} FROM ({INGEST_FLIGHT_DELIVERY_SQL}) i)"
_COMBINED_COMPLETE = (
    f"(SELECT * FROM (SELECT {_ALL} FROM flights UNION ALL SELECT * FROM {_DELIVERED_ROWS}) u "
    f"WHERE lower(year) <> 'year' AND {_present(24)})"
)

COMBINED_HISTORY_PUNCTUALITY_SQL = _monthly_over(_COMBINED_COMPLETE)

APPEND_DELIVERY_TO_HISTORY_SQL = f"SELECT {_ALL} FROM flights UNION ALL SELECT * FROM {_DELIVERED_ROWS}"

_SUMMARY = f"({FLIGHT_SUMMARY_SQL})"
_COMPLETED = f"({COMPLETED_FLIGHTS_SQL})"
_TYPED = f"({CLEAN_FLIGHTS_SQL})"


def _completed_mean_sql(c: str) -> str:
    return (
        f"CASE WHEN count_if(status = 0) > 0 THEN CAST(sum(CASE WHEN status = 0 THEN greatest({c}, 0) END) AS DOUBLE) "
        "/ count_if(status = 0) END"
    )


ROUTE_DELAYS_SQL = (
    "SELECT origin, dest, CAST(count(*) AS BIGINT) AS total_flights, "
    "CAST(count_if(status = 1) AS BIGINT) AS cancelled, CAST(count_if(status = 0) AS BIGINT) AS completed, "
    f"{_completed_mean_sql('arr_delay')} AS mean_arr_delay, {_completed_mean_sql('dep_delay')} AS mean_dep_delay "
    f"FROM {_SUMMARY} s GROUP BY origin, dest"
)

BUSIEST_ROUTES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin, dest) AS INTEGER) AS rank, origin, dest, flights "
    f"FROM (SELECT origin, dest, CAST(count(*) AS BIGINT) AS flights FROM {_SUMMARY} s GROUP BY origin, dest) r "
    "ORDER BY flights DESC, origin, dest LIMIT 20"
)

MOST_DELAYED_ORIGINS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY mean_dep_delay DESC, origin) AS INTEGER) AS rank, origin, "
    f"airport_name, total_flights, mean_dep_delay, mean_arr_delay FROM ({AIRPORT_DELAYS_SQL}) a "
    "WHERE total_flights >= 1000 ORDER BY mean_dep_delay DESC, origin LIMIT 10"
)

CARRIER_SHARE_BY_ORIGIN_SQL = (
    "SELECT origin, carrier, flights, CAST(flights AS DOUBLE) / sum(flights) OVER (PARTITION BY origin) AS share, "
    "CAST(rank() OVER (PARTITION BY origin ORDER BY flights DESC) AS INTEGER) AS rank FROM ("
    f"SELECT origin, carrier, CAST(count(*) AS BIGINT) AS flights FROM {_SUMMARY} s GROUP BY origin, carrier) c"
)

DESTINATION_ARRIVAL_DELAYS_SQL = (
    "SELECT f.dest, a.airport_name, a.latitude, a.longitude, f.total_flights, f.mean_arr_delay, f.late_share FROM ("
    f"SELECT dest, CAST(count(*) AS BIGINT) AS total_flights, {_clamped_mean('arr_delay')} AS mean_arr_delay, "
    f"{_rate('arr_delay > 15')} AS late_share FROM {_COMPLETED} c GROUP BY dest) f "
    f"LEFT JOIN ({AIRPORT_LOOKUP_SQL}) a ON f.dest = a.iata"
)

STATE_DEPARTURE_DELAYS_SQL = (
    "SELECT a.state, CAST(count(DISTINCT c.origin) AS BIGINT) AS airports, CAST(count(*) AS BIGINT) AS flights, "
    f"{_clamped_mean('c.dep_delay')} AS mean_dep_delay FROM {_COMPLETED} c "
    f"LEFT JOIN ({AIRPORT_LOOKUP_SQL}) a ON c.origin = a.iata GROUP BY a.state"
)

AIRPORT_TRAFFIC_SUMMARY_SQL = (
    "SELECT t.airport, a.airport_name, a.iata IS NOT NULL AS in_lookup, t.departures, t.arrivals, "
    "t.completed_departures FROM (SELECT airport, CAST(sum(dep) AS BIGINT) AS departures, "
    "CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(done) AS BIGINT) AS completed_departures FROM ("
    f"SELECT origin AS airport, 1 AS dep, 0 AS arr, CASE WHEN status = 0 THEN 1 ELSE 0 END AS done FROM {_SUMMARY} s "
    f"UNION ALL SELECT dest, 0, 1, 0 FROM {_SUMMARY} s2) e GROUP BY airport) t "
    f"LEFT JOIN ({AIRPORT_LOOKUP_SQL}) a ON t.airport = a.iata"
)

ROUTE_DISTANCE_CHECK_SQL = (
    "SELECT origin, dest, distance, flights, miles AS computed_miles, abs(distance - miles) AS abs_diff FROM ("
    "SELECT r.*, 2 * 3958.8 * asin(sqrt(pow(sin(radians(d.latitude - o.latitude) / 2), 2) + "
    "cos(radians(o.latitude)) * cos(radians(d.latitude)) * pow(sin(radians(d.longitude - o.longitude) / 2), 2))) AS miles "
    f"FROM (SELECT origin, dest, distance, CAST(count(*) AS BIGINT) AS flights FROM {_TYPED} t GROUP BY ALL) r "
    f"JOIN ({AIRPORT_LOOKUP_SQL}) o ON r.origin = o.iata JOIN ({AIRPORT_LOOKUP_SQL}) d ON r.dest = d.iata "
    "WHERE o.latitude IS NOT NULL AND o.longitude IS NOT NULL AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL) x"
)

CARRIER_MONTHLY_PUNCTUALITY_SQL = (
    "SELECT carrier, year, month, CAST(count(*) AS BIGINT) AS total_flights, "
    f"{_rate('status = 1')} AS cancelled_rate, {_rate('status = 2')} AS diverted_rate, "
    f"{_rate('status = 0 AND dep_delay >= 10')} AS dep_delayed_rate, "
    f"{_rate('status = 0 AND arr_delay >= 10')} AS arr_delayed_rate FROM {_SUMMARY} s GROUP BY carrier, year, month"
)

DEPARTURE_HOUR_PUNCTUALITY_SQL = (
    f"SELECT CAST(floor({_int_or_null('sched_dep_time')} / 100) AS INTEGER) AS hour, "
    f"CAST(count(*) AS BIGINT) AS total_flights, "
    f"{_rate('status = 1')} AS cancelled_rate, {_rate('status = 0 AND dep_delay >= 10')} AS dep_delayed_rate, "
    f"{_completed_mean_sql('dep_delay')} AS mean_dep_delay FROM ("
    f"SELECT dep_delay, sched_dep_time, {_STATUS} AS status FROM {_TYPED} t) h GROUP BY 1"
)

DAY_OF_WEEK_PUNCTUALITY_SQL = (
    f"SELECT day_of_week, {_six_rates('dep_delay', 'arr_delay', _STATUS)} FROM {_TYPED} t GROUP BY day_of_week"
)

CANCELLATION_REASONS_SQL = (
    "SELECT carrier, cancellation_code, cancelled_flights, "
    "CAST(cancelled_flights AS DOUBLE) / sum(cancelled_flights) OVER (PARTITION BY carrier) AS share FROM ("
    f"SELECT carrier, cancellation_code, CAST(count(*) AS BIGINT) AS cancelled_flights FROM {_TYPED} t "
    "WHERE cancelled GROUP BY carrier, cancellation_code) c"
)

_CAUSE_OUT = ["carrier_minutes", "weather_minutes", "nas_minutes", "security_minutes", "late_aircraft_minutes"]

DELAY_CAUSE_MINUTES_SQL = (
    "SELECT carrier, CAST(count_if("
    + " OR ".join(f"{_int_or_null(c)} IS NOT NULL" for c in FLIGHT_FIELDS[24:29])
    + ") AS BIGINT) AS flights_with_causes, "
    + ", ".join(f"CAST(sum({_int_or_zero(c)}) AS BIGINT) AS {o}" for c, o in zip(FLIGHT_FIELDS[24:29], _CAUSE_OUT))
    + ", CAST(" + " + ".join(f"sum({_int_or_zero(c)})" for c in FLIGHT_FIELDS[24:29])
    + f" AS BIGINT) AS total_cause_minutes FROM {_TYPED} t GROUP BY carrier"
)

CARRIER_MONTHLY_DELAY_RANK_SQL = (
    "SELECT year, month, carrier, flights, mean_arr_delay, "
    "CAST(rank() OVER (PARTITION BY year, month ORDER BY mean_arr_delay DESC) AS INTEGER) AS delay_rank, "
    "CAST(count(*) OVER (PARTITION BY year, month) AS INTEGER) AS carriers_in_month FROM ("
    f"SELECT year, month, carrier, CAST(count(*) AS BIGINT) AS flights, {_clamped_mean('arr_delay')} AS mean_arr_delay "
    f"FROM {_COMPLETED} c WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month, carrier) m"
)


def _nearest_rank(p: int) -> str:
    return (
        f"(SELECT min(v.arr_delay) FROM (SELECT arr_delay, sum(n) OVER (ORDER BY arr_delay) AS cum FROM "
        f"(SELECT arr_delay, count(*) AS n FROM {_COMPLETED} x WHERE x.carrier = g.carrier GROUP BY arr_delay) k) v "
        f"WHERE v.cum * 100 >= g.flights * {p})"
    )


CARRIER_DELAY_PERCENTILES_SQL = (
    f"SELECT carrier, flights, {_nearest_rank(50)} AS p50, {_nearest_rank(90)} AS p90, {_nearest_rank(99)} AS p99, "
    f"max_delay FROM (SELECT carrier, CAST(count(*) AS BIGINT) AS flights, max(arr_delay) AS max_delay "
    f"FROM {_COMPLETED} c GROUP BY carrier) g"
)

CARRIER_YEARLY_TREND_SQL = (
    "SELECT y.carrier, y.year, y.flights, y.cancelled_rate, p.flights AS prev_year_flights, "
    "y.flights - p.flights AS flights_change, y.cancelled_rate - p.cancelled_rate AS cancelled_rate_change FROM "
    f"(SELECT carrier, year, CAST(count(*) AS BIGINT) AS flights, {_rate('status = 1')} AS cancelled_rate "
    f"FROM {_SUMMARY} s WHERE year IS NOT NULL GROUP BY carrier, year) y LEFT JOIN "
    f"(SELECT carrier, year, CAST(count(*) AS BIGINT) AS flights, {_rate('status = 1')} AS cancelled_rate "
    f"FROM {_SUMMARY} s WHERE year IS NOT NULL GROUP BY carrier, year) p "
    "ON y.carrier = p.carrier AND y.year = p.year + 1"
)


def _clock_minutes_sql(t: str) -> str:
    return f"(floor(CAST({t} AS BIGINT) / 100) * 60 + (CAST({t} AS BIGINT) % 100 + 100) % 100)"


CLOCK_TIME_CONSISTENCY_SQL = (
    "SELECT carrier, CAST(count(*) AS BIGINT) AS checked, CAST(count_if(gap <> delay) AS BIGINT) AS mismatched, "
    "CAST(count_if(gap <> delay) AS DOUBLE) / count(*) AS mismatch_share FROM ("
    f"SELECT carrier, CAST(dep_delay AS BIGINT) AS delay, "
    f"(({_clock_minutes_sql('dep_time')} - {_clock_minutes_sql('sched_dep_time')} + 720) % 1440 + 1440) % 1440 - 720 AS gap "
    f"FROM {COMPLETE_ROWS} r WHERE {_OPS_STATUS} = 0 AND regexp_full_match(dep_time, '[+-]?[0-9]+') "
    "AND regexp_full_match(sched_dep_time, '[+-]?[0-9]+') AND regexp_full_match(dep_delay, '[+-]?[0-9]+')) c "
    "GROUP BY carrier"
)

_BANDED = f"({FLIGHTS_WITH_DISTANCE_BAND_SQL})"

LATENESS_ROLLUP_SQL = (
    "SELECT CAST(CASE grouping(carrier, distance_band) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level, "
    f"carrier, distance_band, CAST(count(*) AS BIGINT) AS total_flights, {_rate('arr_delay > 15')} AS late_rate "
    f"FROM {_BANDED} b GROUP BY ROLLUP (carrier, distance_band)"
)

PUNCTUALITY_CUBE_SQL = (
    "SELECT CAST(grouping(carrier, month, distance_band) AS INTEGER) AS grouping, carrier, month, distance_band, "
    f"CAST(count(*) AS BIGINT) AS total_flights, {_rate('status = 0 AND arr_delay >= 10')} AS arr_delayed_rate, "
    f"{_rate('status = 1')} AS cancelled_rate FROM ("
    f"SELECT carrier, {_pad('month', 2)} AS month, {_BAND.replace('distance', _int_or_zero('distance'))} AS distance_band, "
    f"{_int_or_zero('arr_delay')} AS arr_delay, {_OPS_STATUS} AS status FROM {COMPLETE_ROWS} r) c "
    "GROUP BY CUBE (carrier, month, distance_band)"
)

_DATED = (
    "TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE)"
)


def _valid_date_sql(src: str) -> str:
    return (
        f"(SELECT *, {_DATED} AS flight_date FROM {src} z WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 "
        f"AND day_of_month BETWEEN 1 AND 31 AND {_DATED} IS NOT NULL AND day(({_DATED})) = day_of_month)"
    )


DAILY_FLIGHT_COUNTS_SQL = (
    "SELECT d.flight_date, CAST(COALESCE(c.flights, 0) AS BIGINT) AS flights, "
    "CAST(COALESCE(c.cancelled, 0) AS BIGINT) AS cancelled, CAST(COALESCE(c.diverted, 0) AS BIGINT) AS diverted FROM "
    f"(SELECT CAST(unnest(generate_series(min(flight_date), max(flight_date), INTERVAL 1 DAY)) AS DATE) AS flight_date "
    f"FROM {_valid_date_sql(_SUMMARY)} v HAVING min(flight_date) IS NOT NULL) d LEFT JOIN "
    "(SELECT flight_date, count(*) AS flights, count_if(status = 1) AS cancelled, count_if(status = 2) AS diverted "
    f"FROM {_valid_date_sql(_SUMMARY)} v GROUP BY flight_date) c ON d.flight_date = c.flight_date"
)

_ORIGIN_DAYS = (
    "(SELECT origin, flight_date, CAST(count(*) AS BIGINT) AS flights, sum(greatest(dep_delay, 0)) AS minutes "
    f"FROM {_valid_date_sql(_COMPLETED)} v GROUP BY origin, flight_date)"
)

ORIGIN_ROLLING_WEEK_DELAY_SQL = (
    "SELECT origin, flight_date, flights AS day_flights, "
    "CAST(sum(flights) OVER w AS BIGINT) AS week_flights, "
    "CAST(sum(minutes) OVER w AS DOUBLE) / sum(flights) OVER w AS week_mean_dep_delay "
    f"FROM {_ORIGIN_DAYS} d WINDOW w AS (PARTITION BY origin ORDER BY flight_date "
    "RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"
)

ORIGIN_DELAY_ANOMALY_DAYS_SQL = (
    "SELECT origin, flight_date, flights, day_mean, mean_of_days, sd_of_days, "
    "(day_mean - mean_of_days) / sd_of_days AS z_score FROM ("
    "SELECT *, count(*) OVER o AS days, avg(day_mean) OVER o AS mean_of_days, stddev_pop(day_mean) OVER o AS sd_of_days "
    f"FROM (SELECT origin, flight_date, flights, CAST(minutes AS DOUBLE) / flights AS day_mean FROM {_ORIGIN_DAYS} d) x "
    "WINDOW o AS (PARTITION BY origin)) s WHERE days >= 30 AND sd_of_days > 0 AND day_mean > mean_of_days + 3 * sd_of_days"
)

TAIL_NUMBER_ACTIVITY_SQL = (
    "SELECT tail_num, CAST(count(*) AS BIGINT) AS flights, CAST(count_if(NOT cancelled AND NOT diverted) AS BIGINT) AS completed, "
    "CAST(count(DISTINCT carrier) AS BIGINT) AS carriers, min(flight_date) AS first_date, max(flight_date) AS last_date, "
    f"list_sort(list_distinct(list(carrier))) AS carrier_list FROM {_valid_date_sql(_TYPED)} v "
    "WHERE tail_num IS NOT NULL GROUP BY tail_num"
)

TOP_REPEATED_LINES_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, line) AS INTEGER) AS rank, line, occurrences "
    f"FROM ({LINE_COUNTS_SQL}) c ORDER BY occurrences DESC, line LIMIT 20"
)

LOG_WORD_COUNTS_SQL = (
    "SELECT word, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT line_id) AS BIGINT) AS lines_with_word "
    "FROM (SELECT line_id, unnest(regexp_split_to_array(line, '[\\x00-\\x20\\x{00A0}\\x{3000}]+')) AS word "
    "FROM (SELECT row_number() OVER () AS line_id, line FROM text_lines) l) w WHERE word <> '' GROUP BY word"
)

AIRCRAFT_DELAY_PROPAGATION_SQL = (
    "SELECT tail_num, year, month, day_of_month, sched_dep_time, flight_num, origin, dep_delay, prev_dest, "
    "prev_arr_delay, prev_dest = origin AS same_airport FROM (SELECT *, "
    "lag(dest) OVER w AS prev_dest, lag(arr_delay) OVER w AS prev_arr_delay, row_number() OVER w AS leg "
    f"FROM (SELECT DISTINCT * FROM {_TYPED} t WHERE NOT cancelled AND NOT diverted "
    "AND regexp_matches(tail_num, '^N[0-9]') AND year IS NOT NULL AND month IS NOT NULL "
    "AND day_of_month IS NOT NULL) l "
    "WINDOW w AS (PARTITION BY tail_num, year, month, day_of_month "
    "ORDER BY sched_dep_time, flight_num, origin, dest, "
    + ", ".join(c for c in FLIGHT_FIELDS if c not in (
        "sched_dep_time", "flight_num", "origin", "dest", "tail_num", "year", "month", "day_of_month"))
    + ")) p WHERE leg > 1"
)


def _sched_minutes_sql(c: str) -> str:
    v = _int_or_null(c)
    return f"(trunc({v} / 100) * 60 + {v} % 100)"


_CONNECT_ROWS = f"(SELECT DISTINCT * FROM {_valid_date_sql(_TYPED)} v WHERE NOT cancelled AND NOT diverted)"

HUB_CONNECTION_COUNTS_SQL = (
    "SELECT a.dest AS airport, a.carrier, CAST(count(*) AS BIGINT) AS connections, "
    "CAST(count(DISTINCT a.k) AS BIGINT) AS arrivals_connecting, CAST(count(DISTINCT b.k) AS BIGINT) AS departures_connecting "
    f"FROM (SELECT *, {_sched_minutes_sql('sched_arr_time')} AS ta, row_number() OVER () AS k FROM {_CONNECT_ROWS} x) a "
    f"JOIN (SELECT *, {_sched_minutes_sql('sched_dep_time')} AS tb, row_number() OVER () AS k FROM {_CONNECT_ROWS} y) b "
    "ON a.dest = b.origin AND a.carrier = b.carrier AND a.flight_date = b.flight_date AND b.tb - a.ta BETWEEN 30 AND 120 "
    "GROUP BY a.dest, a.carrier"
)

TAXI_TIMES_BY_AIRPORT_SQL = (
    "SELECT airport, CAST(count_if(side = 'out') AS BIGINT) AS departures_timed, "
    "avg(CASE WHEN side = 'out' THEN minutes END) AS mean_taxi_out, "
    "CAST(count_if(side = 'in') AS BIGINT) AS arrivals_timed, "
    "avg(CASE WHEN side = 'in' THEN minutes END) AS mean_taxi_in FROM ("
    f"SELECT origin AS airport, {_int_or_null('taxi_out')} AS minutes, 'out' AS side FROM {_TYPED} a "
    "WHERE NOT cancelled AND NOT diverted UNION ALL "
    f"SELECT dest, {_int_or_null('taxi_in')}, 'in' FROM {_TYPED} b WHERE NOT cancelled AND NOT diverted) e "
    "WHERE minutes IS NOT NULL GROUP BY airport"
)


# Schedules -------------------------------------------------------------------

_CLOCK = "regexp_full_match(sched_dep_time, '([01][0-9]|2[0-3])[0-5][0-9]|2400')"
_MOMENT = "(date_diff('day', DATE '1970-01-01', flight_date) * 1440 + CAST(sched_dep_time[1:2] AS BIGINT) * 60 + CAST(sched_dep_time[3:4] AS BIGINT))"
_TIMED = f"(SELECT DISTINCT *, {_MOMENT} AS moment FROM {_valid_date_sql(_TYPED)} v WHERE {_CLOCK})"

CANCELLED_FLIGHT_NEXT_SERVICE_SQL = (
    "SELECT c.origin, c.dest, c.carrier, c.flight_num, c.flight_date, c.sched_dep_time, n.best.carrier AS next_carrier, "
    "n.best.flight_num AS next_flight_num, n.best.flight_date AS next_flight_date, n.best.moment - c.moment AS wait_minutes "
    f"FROM (SELECT *, row_number() OVER () AS k FROM {_TIMED} t WHERE cancelled) c LEFT JOIN ("
    "SELECT k, min(struct_pack(moment := b.moment, flight_date := b.flight_date, carrier := b.carrier, flight_num := b.flight_num)) AS best "
    f"FROM (SELECT *, row_number() OVER () AS k FROM {_TIMED} t WHERE cancelled) a JOIN {_TIMED} b "
    "ON a.origin = b.origin AND a.dest = b.dest AND b.moment > a.moment AND NOT b.cancelled AND NOT b.diverted GROUP BY k) n ON c.k = n.k"
)

REBOOKING_OPTIONS_SQL = (
    "SELECT c.origin, c.dest, c.carrier, c.flight_num, c.flight_date, c.sched_dep_time, o.carrier AS option_carrier, "
    "o.flight_num AS option_flight_num, o.flight_date AS option_flight_date, o.sched_dep_time AS option_sched_dep_time, o.moment - c.moment AS wait_minutes "
    f"FROM (SELECT * FROM {_TIMED} t WHERE cancelled) c LEFT JOIN (SELECT * FROM {_TIMED} t WHERE NOT cancelled AND NOT diverted) o "
    "ON c.origin = o.origin AND c.dest = o.dest AND o.moment - c.moment BETWEEN 1 AND 72 * 60"
)

_ARRIVES = _CLOCK.replace("sched_dep_time", "sched_arr_time")
_FLOWN = f"(SELECT * FROM {_TYPED} t WHERE NOT cancelled AND NOT diverted)"

EARLIEST_ARRIVALS_FROM_HUB_SQL = (
    f"WITH RECURSIVE hub AS (SELECT origin AS code FROM {_FLOWN} f GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1), "
    f"legs AS (SELECT DISTINCT flight_date, origin, dest, sched_dep_time AS leaves, sched_arr_time AS lands FROM {_valid_date_sql(_FLOWN)} v "
    f"WHERE {_CLOCK} AND {_ARRIVES} AND sched_arr_time > sched_dep_time), "
    "trips AS (SELECT flight_date, dest AS airport, lands, true AS direct FROM legs JOIN hub ON origin = code UNION "
    "SELECT l.flight_date, l.dest, l.lands, false FROM trips t JOIN legs l ON l.flight_date = t.flight_date AND l.origin = t.airport "
    "AND CAST(l.leaves[1:2] AS INT) * 60 + CAST(l.leaves[3:4] AS INT) >= CAST(t.lands[1:2] AS INT) * 60 + CAST(t.lands[3:4] AS INT) + 30) "
    "SELECT flight_date, airport, min(lands) AS earliest_arrival, min(lands) FILTER (direct) AS direct_arrival "
    "FROM trips WHERE airport <> (SELECT code FROM hub) GROUP BY flight_date, airport"
)

_LEGS = f"(SELECT DISTINCT * FROM {_valid_date_sql(_TYPED)} v WHERE NOT cancelled AND NOT diverted AND regexp_matches(tail_num, '^N[0-9]'))"
_LEG_ORDER = "PARTITION BY tail_num, flight_date ORDER BY sched_dep_time, flight_num, origin, dest, arr_delay, carrier"

DELAY_CHAIN_ROOTS_SQL = (
    "SELECT tail_num, flight_date, first(sched_dep_time ORDER BY leg) AS root_sched_dep_time, first(flight_num ORDER BY leg) AS root_flight_num, "
    "first(origin ORDER BY leg) AS root_origin, first(dest ORDER BY leg) AS root_dest, first(carrier ORDER BY leg) AS root_carrier, "
    "first(arr_delay ORDER BY leg) AS root_arr_delay, CAST(count(*) AS BIGINT) AS late_legs, "
    "CAST(sum(arr_delay) - first(arr_delay ORDER BY leg) AS BIGINT) AS later_delay_minutes FROM ("
    "SELECT *, leg - row_number() OVER (PARTITION BY tail_num, flight_date ORDER BY leg) AS island "
    f"FROM (SELECT *, row_number() OVER ({_LEG_ORDER}) AS leg FROM {_LEGS} l) n WHERE arr_delay > 15) r GROUP BY tail_num, flight_date, island"
)

CARRIER_ROUTE_CHANGES_SQL = (
    f"WITH s AS (SELECT carrier, year, origin, dest, CAST(count(*) AS BIGINT) AS flights FROM {_SUMMARY} q WHERE year IS NOT NULL GROUP BY ALL), "
    "y AS (SELECT DISTINCT carrier, year FROM s) "
    "SELECT s.carrier, s.year, s.origin, s.dest, 'opened' AS change, s.flights FROM s JOIN y ON y.carrier = s.carrier AND y.year = s.year - 1 "
    "ANTI JOIN s p ON p.carrier = s.carrier AND p.year = s.year - 1 AND p.origin = s.origin AND p.dest = s.dest UNION ALL "
    "SELECT s.carrier, s.year + 1, s.origin, s.dest, 'dropped', s.flights FROM s JOIN y ON y.carrier = s.carrier AND y.year = s.year + 1 "
    "ANTI JOIN s p ON p.carrier = s.carrier AND p.year = s.year + 1 AND p.origin = s.origin AND p.dest = s.dest"
)

PUNCTUALITY_CHANGE_DRIVERS_SQL = (
    "WITH g AS (SELECT year, carrier, origin, count(*) AS n, count(*) FILTER (status = 0 AND arr_delay >= 10) AS late "
    f"FROM {_SUMMARY} s WHERE year IS NOT NULL GROUP BY ALL), "
    "t AS (SELECT year, sum(n) AS n, sum(late) / sum(n) AS r FROM g GROUP BY year), "
    "k AS (SELECT DISTINCT a.year, g.carrier, g.origin FROM t a JOIN t b ON b.year = a.year - 1 JOIN g ON g.year IN (a.year, b.year)), "
    "x AS (SELECT k.*, coalesce(c.n, 0) AS n1, coalesce(p.n, 0) AS n0, coalesce(c.n, 0) / t1.n AS s1, coalesce(p.n, 0) / t0.n AS s0, "
    "coalesce(c.late / c.n, p.late / p.n) AS r1, coalesce(p.late / p.n, c.late / c.n) AS r0, (t1.r + t0.r) / 2 AS m "
    "FROM k JOIN t t1 ON t1.year = k.year JOIN t t0 ON t0.year = k.year - 1 "
    "LEFT JOIN g c ON c.year = k.year AND c.carrier = k.carrier AND c.origin = k.origin "
    "LEFT JOIN g p ON p.year = k.year - 1 AND p.carrier = k.carrier AND p.origin = k.origin) "
    "SELECT year, carrier, origin, CAST(n1 AS BIGINT) AS flights, CAST(n0 AS BIGINT) AS prev_flights, "
    "(r1 - r0) * (s0 + s1) / 2 AS performance_effect, (s1 - s0) * ((r0 + r1) / 2 - m) AS traffic_effect FROM x"
)

_FLOWN = (
    f"(SELECT tail_num, origin, dest, moment + dep_delay AS gone, moment + dep_delay + {_int_or_null('elapsed_time')} AS landed "
    f"FROM {_TIMED} t WHERE NOT cancelled AND NOT diverted AND regexp_matches(tail_num, '^N[0-9]'))"
)

PEAK_AIRCRAFT_ON_GROUND_SQL = (
    f"WITH f AS {_FLOWN}, n AS (SELECT a.dest, a.tail_num, a.landed, min(b.gone) AS gone FROM f a JOIN f b "
    "ON a.tail_num = b.tail_num AND b.gone >= a.landed GROUP BY ALL), "
    "stays AS (SELECT DISTINCT n.* FROM n JOIN f ON f.tail_num = n.tail_num AND f.gone = n.gone AND f.origin = n.dest WHERE n.gone > n.landed), "
    "m AS (SELECT a.dest AS airport, a.landed AS since, count(DISTINCT b.tail_num) AS aircraft FROM (SELECT DISTINCT dest, landed FROM stays) a "
    "JOIN stays b ON a.dest = b.dest AND b.landed <= a.landed AND a.landed < b.gone GROUP BY ALL), "
    "best AS (SELECT airport, max(aircraft) AS peak, min(since) FILTER (aircraft = top) AS since FROM "
    "(SELECT *, max(aircraft) OVER (PARTITION BY airport) AS top FROM m) w GROUP BY airport) "
    "SELECT airport, CAST(peak AS BIGINT) AS peak_aircraft, CAST(DATE '1970-01-01' + CAST(floor(since / 1440) AS INTEGER) AS DATE) AS peak_date, "
    "printf('%02d%02d', CAST(floor((since % 1440) / 60) AS INTEGER), CAST(since % 60 AS INTEGER)) AS peak_time FROM best"
)

_SAME_FIELDS = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in FLIGHT_FIELDS)

REVIEW_FLIGHT_DELIVERY_SQL = (
    f"WITH p AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY {', '.join(FLIGHT_FIELDS)} ORDER BY file_name, line_no) AS copy FROM ({INGEST_FLIGHT_DELIVERY_SQL}) i), "
    f"old AS (SELECT DISTINCT a.file_name, a.line_no FROM p a JOIN flights b ON a.flight_num = b.flight_num AND {_SAME_FIELDS}), "
    f"dated AS (SELECT v.file_name, v.line_no FROM {_valid_date_sql('(SELECT file_name, line_no, ' + ', '.join(_int_or_null(c) + ' AS ' + c for c in ('year', 'month', 'day_of_month')) + ' FROM p)')} v) "
    "SELECT file_name, line_no, list_filter(["
    "CASE WHEN (file_name, line_no) NOT IN (SELECT (file_name, line_no) FROM dated) THEN 'date' END, "
    f"CASE WHEN carrier NOT IN (SELECT carrier FROM ({CLEAN_CARRIERS_SQL}) c WHERE carrier IS NOT NULL) THEN 'carrier' END, "
    f"CASE WHEN origin NOT IN (SELECT iata FROM ({CLEAN_AIRPORTS_SQL}) c WHERE iata IS NOT NULL) THEN 'origin' END, "
    f"CASE WHEN dest NOT IN (SELECT iata FROM ({CLEAN_AIRPORTS_SQL}) c WHERE iata IS NOT NULL) THEN 'dest' END, "
    "CASE WHEN cancelled NOT IN ('0', '1') OR diverted NOT IN ('0', '1') THEN 'flag' END, "
    "CASE WHEN copy > 1 THEN 'repeat' END, "
    "CASE WHEN (file_name, line_no) IN (SELECT (file_name, line_no) FROM old) THEN 'history' END], lambda r: r IS NOT NULL) AS reasons "
    "FROM p WHERE len(reasons) > 0"
)

LOG_WORD_INDEX_SQL = (
    "SELECT word, file_name, CAST(count(*) AS BIGINT) AS occurrences, list_sort(list_distinct(list(line_no))) AS line_nos "
    "FROM (SELECT file_name, CAST(line_no AS BIGINT) AS line_no, unnest(regexp_split_to_array(line, '[\\x00-\\x20\\x{00A0}\\x{3000}]+')) AS word "
    "FROM text_lines) w WHERE word <> '' GROUP BY word, file_name"
)


# Report lines ------------------------------------------------------------------

def _fmt4(x: str) -> str:
    return f"printf('%.4f', {x})"


def _dbl(x: str) -> str:
    return f"CAST(CAST({x} AS DOUBLE) AS VARCHAR)"


MONTHLY_PUNCTUALITY_REPORT_SQL = (
    f"SELECT month || ', totalFlight: ' || {_dbl('total_flights')} || ', totalCancelled: ' || {_fmt4('cancelled_rate')} "
    f"|| ', totalDiverted: ' || {_fmt4('diverted_rate')} || ', totalDepartureOnTime: ' || {_fmt4('dep_on_time_rate')} "
    f"|| ', totalDepartureDelay: ' || {_fmt4('dep_delayed_rate')} || ', totalArrivalOnTime: ' || {_fmt4('arr_on_time_rate')} "
    f"|| ', totalArrivalDelay: ' || {_fmt4('arr_delayed_rate')} AS line FROM ({MONTHLY_PUNCTUALITY_SQL}) m"
)

CARRIER_DISTANCE_MIX_REPORT_SQL = (
    "SELECT 'compagnie: ' || carrier || ', totalFlight: ' || CAST(total_flights AS VARCHAR) "
    f"|| ', 0 a 200: ' || {_fmt4('share_under_200')} || ', 200 a 400: ' || {_fmt4('share_200_400')} "
    f"|| ', 400 a 800: ' || {_fmt4('share_401_800')} || ', +800: ' || {_fmt4('share_over_800')} AS line "
    f"FROM ({CARRIER_DISTANCE_MIX_SQL}) m"
)

DISTANCE_BAND_LATENESS_REPORT_SQL = (
    "SELECT 'distnace: ' || CAST(distance_band AS VARCHAR) || ', totalFlight: ' || "
    f"{_dbl('total_flights')} || ',retard : ' || {_fmt4('late_rate')} || ', ponctuel : ' || {_fmt4('on_time_rate')} "
    f"AS line FROM ({DISTANCE_BAND_LATENESS_SQL}) b"
)

CARRIER_DISRUPTION_REPORT_SQL = (
    "SELECT CASE WHEN k.carrier IS NULL THEN 'inconnue' ELSE COALESCE(k.carrier_name, '') END "
    f"|| ', totalFlight: ' || {_dbl('d.total_flights')} || ', totalCancelled: ' || {_fmt4('d.cancelled_rate')} "
    f"|| ', totalDiverted: ' || {_fmt4('d.diverted_rate')} AS line FROM ({CARRIER_DISRUPTION_SQL}) d "
    f"LEFT JOIN ({CARRIER_LOOKUP_SQL}) k ON d.carrier = k.carrier"
)


def _airport_report(labelled: bool) -> str:
    lat = "COALESCE(CAST(d.latitude AS VARCHAR), 'NA')"
    lon = "COALESCE(CAST(d.longitude AS VARCHAR), 'NA')"
    name = "COALESCE(d.airport_name, '')"
    if labelled:
        place = f"'AIRPORT NAME: ' || {name} || ',AIRPORT LAT: ' || {lat} || ',AIRPORT LONG: ' || {lon} || ','"
    else:
        place = f"{name} || ', ' || {lat} || ', ' || {lon}"
    return (
        f"SELECT CASE WHEN k.iata IS NULL THEN 'inconnue' ELSE {place} END || ', totalFlight: ' || "
        f"{_dbl('d.total_flights')} || ', % retard arrivée: ' || {_fmt4('d.mean_arr_delay')} || "
        f"', retard depart: ' || {_fmt4('d.mean_dep_delay')} AS line FROM ({AIRPORT_DELAYS_SQL}) d "
        f"LEFT JOIN ({AIRPORT_LOOKUP_SQL}) k ON d.origin = k.iata"
    )


AIRPORT_DELAY_REPORT_LABELLED_SQL = _airport_report(True)
AIRPORT_DELAY_REPORT_PLAIN_SQL = _airport_report(False)

LINE_COUNT_EXPORT_SQL = LINE_COUNTS_SQL

MONTHLY_DELAY_CAUSE_SHARES_SQL = (
    "SELECT month, flights, cause_minutes, "
    + ", ".join(
        f"CASE WHEN cause_minutes > 0 THEN CAST({o} AS DOUBLE) / cause_minutes END AS {o.replace('_minutes', '_share')}"
        for o in _CAUSE_OUT
    )
    + " FROM (SELECT month, CAST(count(*) AS BIGINT) AS flights, "
    + ", ".join(f"CAST(sum({_int_or_zero(c)}) AS BIGINT) AS {o}" for c, o in zip(FLIGHT_FIELDS[24:29], _CAUSE_OUT))
    + ", CAST(" + " + ".join(f"sum({_int_or_zero(c)})" for c in FLIGHT_FIELDS[24:29])
    + f" AS BIGINT) AS cause_minutes FROM {_TYPED} t WHERE month IS NOT NULL GROUP BY month) m"
)

CARRIER_HUB_CONCENTRATION_SQL = (
    "SELECT carrier, CAST(sum(n) AS BIGINT) AS flights, CAST(count(*) AS BIGINT) AS origins, "
    "sum(share * share) AS concentration, arg_min(origin, (-n, origin)) AS top_origin, max(share) AS top_share "
    "FROM (SELECT carrier, origin, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY carrier) AS share FROM "
    f"(SELECT carrier, origin, count(*) AS n FROM {_SUMMARY} s GROUP BY carrier, origin) c) x GROUP BY carrier"
)
