"""Answer SQL, in DuckDB's dialect, for the jobs whose answer SQL can state.

Each constant is an independent statement of what a job returns, written against the input tables
registered as views under their own names. The test suite runs it in DuckDB and compares the rows with
the Spark job. It follows the job's definition, not its plan: the itinerary queries, for instance, rank
legs with window functions instead of pre-aggregating them.
"""

from __future__ import annotations


def _num(c: str) -> str:
    """DuckDB: the trimmed text as DOUBLE when finite."""
    return f"(CASE WHEN isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


def _code(c: str) -> str:
    return f"NULLIF(trim({c}), '')"


def _date(y: str, m: str, d: str) -> str:
    return (
        f"(CASE WHEN {y} BETWEEN 1 AND 9999 AND {m} BETWEEN 1 AND 12 AND {d} BETWEEN 1 AND 31 "
        f"THEN TRY_CAST(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END)"
    )


def _flag(c: str) -> str:
    return f"(CASE WHEN {_num(c)} IS NOT NULL THEN {_num(c)} <> 0 END)"


FLIGHTS_SELECT = f"""
  SELECT {_date(_int('year'), _int('month'), _int('day_of_month'))} AS flight_date,
         {_int('day_of_week')} AS day_of_week,
         {_code('unique_carrier')} AS carrier,
         {_code('flight_num')} AS flight_num,
         {_code('origin')} AS origin,
         {_code('dest')} AS dest,
         {_int('crs_dep_time')} AS crs_dep_time,
         {_num('dep_delay')} AS dep_delay,
         {_num('arr_delay')} AS arr_delay,
         {_flag('cancelled')} AS cancelled,
         source_file
  FROM ontime"""

FLIGHTS = f"WITH flights AS ({FLIGHTS_SELECT})\n"
FLIGHTS_2008 = f"WITH flights AS ({FLIGHTS_SELECT} WHERE source_file LIKE '2008/ontime\\_2008\\_%' ESCAPE '\\')\n"
FLIGHTS_BY_YEAR = (
    f"WITH flights AS ({FLIGHTS_SELECT}),\n"
    "f07 AS (SELECT * FROM flights WHERE source_file LIKE '2007/%'),\n"
    "f08 AS (SELECT * FROM flights WHERE source_file LIKE '2008/%')\n"
)

CLEAN_ONTIME_ROWS = FLIGHTS + "SELECT * FROM flights"

FLIGHTS_IN_YEAR_FILES = FLIGHTS_2008 + "SELECT * FROM flights"

ONTIME_ROW_COUNTS = FLIGHTS + """
SELECT count(*) AS n_all,
       count(*) FILTER (WHERE cancelled = false) AS n_not_cancelled,
       count(*) FILTER (WHERE cancelled IS NULL) AS n_unknown_flag
FROM flights"""

ENCODE_PIPE_RECORDS = FLIGHTS + """
SELECT concat_ws('|',
  coalesce(CAST(year(flight_date) AS VARCHAR), ''), coalesce(CAST(month(flight_date) AS VARCHAR), ''),
  coalesce(CAST(day(flight_date) AS VARCHAR), ''), coalesce(CAST(day_of_week AS VARCHAR), ''),
  coalesce(carrier, ''), coalesce(flight_num, ''), coalesce(origin, ''), coalesce(dest, ''),
  coalesce(printf('%04d', crs_dep_time), ''), coalesce(printf('%.2f', dep_delay), ''),
  coalesce(printf('%.2f', arr_delay), ''),
  coalesce(CASE WHEN cancelled THEN '1.00' WHEN NOT cancelled THEN '0.00' END, '')) AS value
FROM flights"""

_TRAFFIC = """
, visits AS (SELECT origin AS airport FROM flights UNION ALL SELECT dest FROM flights),
traffic AS (SELECT airport, count(*) AS n_flights FROM visits WHERE airport IS NOT NULL GROUP BY airport)
"""

BUSIEST_AIRPORTS = FLIGHTS + _TRAFFIC + """
SELECT airport, n_flights, CAST(rank AS BIGINT) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY n_flights DESC, airport) AS rank FROM traffic) WHERE rank <= 10"""

AIRPORT_POPULARITY_RANKING = FLIGHTS + _TRAFFIC + """
SELECT airport, n_flights, CAST(row_number() OVER (ORDER BY n_flights DESC, airport) AS BIGINT) AS rank
FROM traffic"""

MOST_PUNCTUAL_CARRIERS = FLIGHTS + """
, s AS (SELECT carrier, sum(arr_delay) AS total_delay, count(*) AS n_flights, sum(arr_delay) / count(*) AS mean_delay
        FROM flights WHERE cancelled = false AND arr_delay IS NOT NULL AND carrier IS NOT NULL GROUP BY carrier)
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY mean_delay, carrier) AS BIGINT) AS rank FROM s)
WHERE rank <= 10"""

WEEKDAY_ARRIVAL_DELAY_RANKING = FLIGHTS + """
, s AS (SELECT day_of_week, sum(arr_delay) AS total_delay, count(*) AS n_flights, sum(arr_delay) / count(*) AS mean_delay
        FROM flights WHERE cancelled = false AND arr_delay IS NOT NULL AND day_of_week BETWEEN 1 AND 7
        GROUP BY day_of_week)
SELECT ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][day_of_week] AS weekday,
       day_of_week, total_delay, n_flights, mean_delay,
       CAST(row_number() OVER (ORDER BY mean_delay, day_of_week) AS BIGINT) AS rank
FROM s"""


def _board(src: str, group: list[str], member: str, measure: str) -> str:
    g = ", ".join(group)
    notnull = " AND ".join(f"{c} IS NOT NULL" for c in [*group, member])
    return f"""
SELECT {g}, {member}, mean_delay, rank FROM (
  SELECT {g}, {member}, mean_delay,
         CAST(row_number() OVER (PARTITION BY {g} ORDER BY mean_delay, {member}) AS BIGINT) AS rank
  FROM (SELECT {g}, {member}, sum({measure}) / count(*) AS mean_delay FROM {src}
        WHERE cancelled = false AND {measure} IS NOT NULL AND {notnull} GROUP BY {g}, {member}))
WHERE rank <= 10"""


ORIGIN_CARRIER_LEADERBOARD = FLIGHTS + _board("flights", ["origin"], "carrier", "dep_delay")
ORIGIN_DEST_LEADERBOARD = FLIGHTS + _board("flights", ["origin"], "dest", "dep_delay")
ROUTE_CARRIER_LEADERBOARD = FLIGHTS + _board("flights", ["origin", "dest"], "carrier", "arr_delay")


def _route_means(src: str) -> str:
    return f"""SELECT origin, dest, count(*) AS n_flights, sum(arr_delay) / count(*) AS mean_delay FROM {src}
WHERE cancelled = false AND arr_delay IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest"""


ROUTE_MEAN_ARRIVAL_DELAY = FLIGHTS + _route_means("flights")

_LEGS = """
, legs AS (SELECT * FROM flights WHERE cancelled = false AND arr_delay IS NOT NULL AND flight_date IS NOT NULL
           AND crs_dep_time IS NOT NULL AND crs_dep_time <> 1200),
first_legs AS (SELECT flight_date AS start_date, origin, dest AS via, carrier, flight_num, crs_dep_time, arr_delay,
                 row_number() OVER (PARTITION BY flight_date, origin, dest
                                    ORDER BY arr_delay, crs_dep_time, carrier, flight_num) AS rn
               FROM legs WHERE crs_dep_time < 1200),
second_legs AS (SELECT flight_date - 2 AS start_date, origin AS via, dest, carrier, flight_num, crs_dep_time, arr_delay,
                  row_number() OVER (PARTITION BY flight_date, origin, dest
                                     ORDER BY arr_delay, crs_dep_time, carrier, flight_num) AS rn
                FROM legs WHERE crs_dep_time > 1200)
"""

_BEST_TRIPS = """
SELECT a.start_date, a.origin, a.via, b.dest,
       a.carrier AS leg1_carrier, a.flight_num AS leg1_flight_num, a.crs_dep_time AS leg1_crs_dep_time,
       a.arr_delay AS leg1_arr_delay, b.carrier AS leg2_carrier, b.flight_num AS leg2_flight_num,
       b.crs_dep_time AS leg2_crs_dep_time, b.arr_delay AS leg2_arr_delay, a.arr_delay + b.arr_delay AS total_delay
FROM first_legs a JOIN second_legs b ON a.start_date = b.start_date AND a.via = b.via
WHERE a.rn = 1 AND b.rn = 1"""

BEST_ITINERARIES_2008 = FLIGHTS_2008 + _LEGS + _BEST_TRIPS
BEST_ITINERARIES_ALL_YEARS = FLIGHTS + _LEGS + _BEST_TRIPS

BEST_LEGS_BY_ROUTE_DAY = FLIGHTS + """
, legs AS (SELECT *, CASE WHEN crs_dep_time < 1200 THEN 'am' ELSE 'pm' END AS half FROM flights
           WHERE cancelled = false AND arr_delay IS NOT NULL AND flight_date IS NOT NULL
           AND crs_dep_time IS NOT NULL AND crs_dep_time <> 1200)
SELECT flight_date, origin, dest, half, carrier, flight_num, crs_dep_time, arr_delay, n_legs FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_date, origin, dest, half
                               ORDER BY arr_delay, crs_dep_time, carrier, flight_num) AS rn,
         count(*) OVER (PARTITION BY flight_date, origin, dest, half) AS n_legs
  FROM legs) WHERE rn = 1"""

TRIP_LEGS = FLIGHTS + """
SELECT CASE WHEN crs_dep_time < 1200 THEN 'first' ELSE 'second' END AS role,
       CASE WHEN crs_dep_time < 1200 THEN flight_date ELSE flight_date - 2 END AS start_date,
       CASE WHEN crs_dep_time < 1200 THEN dest ELSE origin END AS via,
       origin, dest, carrier, flight_num, crs_dep_time, arr_delay
FROM flights WHERE cancelled = false AND arr_delay IS NOT NULL AND flight_date IS NOT NULL
  AND crs_dep_time IS NOT NULL AND crs_dep_time <> 1200"""

_TRIP_REQUESTS = """
, trip_requests AS (
  SELECT DISTINCT
    CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(start_date) AS DATE) END AS start_date,
    upper(NULLIF(trim(origin), '')) AS origin, upper(NULLIF(trim(via), '')) AS via, upper(NULLIF(trim(dest), '')) AS dest
  FROM watch_requests WHERE kind = 'trip')
, wanted AS (SELECT * FROM trip_requests WHERE start_date IS NOT NULL AND origin IS NOT NULL AND via IS NOT NULL AND dest IS NOT NULL)
"""

WATCHED_TRIP_CONNECTIONS = FLIGHTS + _LEGS + _TRIP_REQUESTS + """
SELECT w.start_date, w.origin, w.via, w.dest,
       a.carrier AS leg1_carrier, a.flight_num AS leg1_flight_num, a.crs_dep_time AS leg1_crs_dep_time,
       a.arr_delay AS leg1_arr_delay, b.carrier AS leg2_carrier, b.flight_num AS leg2_flight_num,
       b.crs_dep_time AS leg2_crs_dep_time, b.arr_delay AS leg2_arr_delay, a.arr_delay + b.arr_delay AS total_delay
FROM wanted w
JOIN first_legs a ON a.start_date = w.start_date AND a.origin = w.origin AND a.via = w.via
JOIN second_legs b ON b.start_date = w.start_date AND b.via = w.via AND b.dest = w.dest"""

_ORIGIN_REQUESTS = """
, wanted AS (SELECT DISTINCT upper(NULLIF(trim(origin), '')) AS origin FROM watch_requests WHERE kind = 'origin')
"""

LOOKUP_ORIGIN_CARRIERS = FLIGHTS + ", board AS (" + _board("flights", ["origin"], "carrier", "dep_delay") + ")" + _ORIGIN_REQUESTS + """
SELECT * FROM board WHERE origin IN (SELECT origin FROM wanted)"""

LOOKUP_ORIGIN_DESTS = FLIGHTS + ", board AS (" + _board("flights", ["origin"], "dest", "dep_delay") + ")" + _ORIGIN_REQUESTS + """
SELECT * FROM board WHERE origin IN (SELECT origin FROM wanted)"""

LOOKUP_ROUTE_MEANS = FLIGHTS + ", means AS (" + _route_means("flights") + ")" + """
, wanted AS (SELECT DISTINCT upper(NULLIF(trim(origin), '')) AS origin, upper(NULLIF(trim(dest), '')) AS dest
             FROM watch_requests WHERE kind = 'route')
SELECT m.* FROM means m JOIN wanted w ON m.origin = w.origin AND m.dest = w.dest"""

LOOKUP_ITINERARIES = FLIGHTS_2008 + _LEGS + ", trips AS (" + _BEST_TRIPS + ")" + _TRIP_REQUESTS + """
, found AS (SELECT t.* FROM trips t JOIN wanted w USING (start_date, origin, via, dest))
SELECT start_date, origin, via, dest, total_delay, 1 AS leg_no, origin AS leg_origin, via AS leg_dest,
       leg1_carrier AS carrier, leg1_flight_num AS flight_num, leg1_crs_dep_time AS crs_dep_time, leg1_arr_delay AS arr_delay
FROM found
UNION ALL
SELECT start_date, origin, via, dest, total_delay, 2, via, dest, leg2_carrier, leg2_flight_num, leg2_crs_dep_time, leg2_arr_delay
FROM found"""

_OLD_NEW_CARRIERS = (
    FLIGHTS_BY_YEAR
    + ", old AS ("
    + _board("f07", ["origin"], "carrier", "dep_delay")
    + "), new AS ("
    + _board("f08", ["origin"], "carrier", "dep_delay")
    + ")\n"
)

STALE_LEADERBOARD_MEMBERS = _OLD_NEW_CARRIERS + """
SELECT origin, carrier FROM old WHERE origin IN (SELECT origin FROM new)
EXCEPT ALL SELECT origin, carrier FROM new"""

PRUNE_STALE_MEMBERS = _OLD_NEW_CARRIERS + """
, stale AS (SELECT origin, carrier FROM old WHERE origin IN (SELECT origin FROM new)
            EXCEPT SELECT origin, carrier FROM new)
SELECT o.* FROM old o ANTI JOIN stale s USING (origin, carrier)"""

REFRESH_ORIGIN_LEADERBOARD = _OLD_NEW_CARRIERS + """
SELECT * FROM new UNION ALL SELECT * FROM old WHERE origin NOT IN (SELECT origin FROM new)"""

REFRESH_ORIGIN_DEST_LEADERBOARD = (
    FLIGHTS_BY_YEAR
    + ", old AS ("
    + _board("f07", ["origin"], "dest", "dep_delay")
    + "), new AS ("
    + _board("f08", ["origin"], "dest", "dep_delay")
    + ")\n"
    + "SELECT * FROM new UNION ALL SELECT * FROM old WHERE origin NOT IN (SELECT origin FROM new)"
)

UPSERT_ROUTE_MEANS = (
    FLIGHTS_BY_YEAR
    + ", old AS ("
    + _route_means("f07")
    + "), changes AS ("
    + _route_means("f08")
    + ")\n"
    + "SELECT * FROM changes UNION ALL SELECT o.* FROM old o ANTI JOIN changes c USING (origin, dest)"
)

DECODE_FEED_RECORDS = """
WITH m AS (SELECT topic, topic_partition, topic_offset,
                  string_split(regexp_replace(value, '\\n$', ''), '|') AS f
           FROM feed_messages WHERE value IS NOT NULL),
r AS (SELECT topic, topic_partition, topic_offset, len(f) AS n,
             list_transform(f, lambda x: regexp_replace(trim(x), '^"(.*)"$', '\\1')) AS f
      FROM m WHERE len(f) IN (11, 12))
SELECT topic, topic_partition, topic_offset,
""" + f"""       {_date(_int('f[1]'), _int('f[2]'), _int('f[3]'))} AS flight_date,
       {_int('f[4]')} AS day_of_week, {_code('f[5]')} AS carrier, {_code('f[6]')} AS flight_num,
       {_code('f[7]')} AS origin, {_code('f[8]')} AS dest, {_int('f[9]')} AS crs_dep_time,
       {_num('f[10]')} AS dep_delay, {_num('f[11]')} AS arr_delay,
       CASE WHEN n = 11 THEN false ELSE {_flag('f[12]')} END AS cancelled
FROM r"""

QUARANTINED_FEED_MESSAGES = """
SELECT topic, topic_partition, topic_offset, value FROM feed_messages
WHERE value IS NULL OR len(string_split(regexp_replace(value, '\\n$', ''), '|')) NOT IN (11, 12)"""

FEED_TOPIC_COUNTS = """
WITH m AS (SELECT topic, value, string_split(regexp_replace(value, '\\n$', ''), '|') AS f FROM feed_messages)
SELECT topic, count(*) AS n_messages,
       count(*) FILTER (WHERE value IS NOT NULL AND len(f) IN (11, 12)) AS n_records,
       count(*) FILTER (WHERE value IS NOT NULL AND (len(f) = 11 OR (len(f) = 12 AND """ + _num(
    "regexp_replace(trim(f[12]), '^\"(.*)\"$', '\\1')"
) + """ = 0))) AS n_not_cancelled,
       count(*) - count(DISTINCT value) - (CASE WHEN count(*) FILTER (WHERE value IS NULL) > 0 THEN 1 ELSE 0 END) AS n_redelivered
FROM m GROUP BY topic"""

_VALUES = FLIGHTS + _TRAFFIC + """
, vc AS (SELECT n_flights AS x, count(*) AS c FROM traffic GROUP BY n_flights)
, cum AS (SELECT x, sum(c) OVER (ORDER BY x DESC) AS n_at_least FROM vc)
"""

AIRPORT_TRAFFIC_CCDF = _VALUES + """
SELECT x, CAST(n_at_least AS BIGINT) AS n_at_least, n_at_least / (SELECT sum(c) FROM vc) AS ccdf FROM cum"""


def _power_law(values_cte: str, group: str = "") -> str:
    g = f"{group}, " if group else ""
    on = " AND ".join(f"v.{c} = k.{c}" for c in group.split(", ")) + " AND " if group else ""
    part = f"PARTITION BY {group} " if group else ""
    return f"""{values_cte}
, vc AS (SELECT {g}x, count(*) AS c FROM vals GROUP BY {g}x)
, cum AS (SELECT {g}x, sum(c) OVER ({part}ORDER BY x DESC) AS n_at_least,
                 sum(c * ln(x)) OVER ({part}ORDER BY x DESC) AS log_at_least,
                 max(x) OVER ({'PARTITION BY ' + group if group else ''}) AS x_max FROM vc)
, cand AS (SELECT {g}x AS xmin, n_at_least AS n_tail, 1 + n_at_least / (log_at_least - n_at_least * ln(x)) AS alpha
           FROM cum WHERE x < x_max)
, ks AS (SELECT {', '.join('k.' + c for c in group.split(', ')) + ', ' if group else ''}k.xmin, k.n_tail, k.alpha,
                max(abs(v.n_at_least / k.n_tail - pow(v.x / k.xmin, 1 - k.alpha))) AS ks
         FROM cand k JOIN cum v ON {on}v.x >= k.xmin GROUP BY ALL)
SELECT {g}xmin, CAST(n_tail AS BIGINT) AS n_tail, alpha, ks FROM (
  SELECT *, row_number() OVER ({part}ORDER BY ks, xmin) AS rn FROM ks) WHERE rn = 1"""


AIRPORT_TRAFFIC_POWER_LAW_FIT = _power_law(FLIGHTS + _TRAFFIC + ", vals AS (SELECT n_flights AS x FROM traffic)")

ROUTE_TRAFFIC_POWER_LAW_FIT = _power_law(
    FLIGHTS
    + ", vals AS (SELECT count(*) AS x FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest)"
)

MONTHLY_POWER_LAW_FITS = _power_law(
    FLIGHTS
    + """, mv AS (SELECT year(flight_date) AS year, month(flight_date) AS month, origin AS airport FROM flights WHERE flight_date IS NOT NULL
              UNION ALL SELECT year(flight_date), month(flight_date), dest FROM flights WHERE flight_date IS NOT NULL)
, vals AS (SELECT year, month, count(*) AS x FROM mv WHERE airport IS NOT NULL GROUP BY year, month, airport)""",
    "year, month",
)

_ITEMS = """
WITH items AS (SELECT year, title, arg_max(item_no, item_no) AS item_no, arg_max_null(info, item_no) AS info
               FROM films GROUP BY year, title)
"""

SCAN_FILMS_BY_DECADE = _ITEMS + "SELECT year, title, info.rating AS rating FROM items WHERE year BETWEEN 1950 AND 1959"

DELETE_FILM_ITEMS = _ITEMS + """
SELECT i.year, i.title, i.item_no FROM items i
ANTI JOIN (SELECT DISTINCT year, title FROM film_updates WHERE action = 'delete') d USING (year, title)"""

INCREMENT_FILM_RATINGS = _ITEMS + """
, adds AS (SELECT DISTINCT update_id, year, title, rating_delta FROM film_updates
           WHERE action = 'add' AND rating_delta IS NOT NULL)
, s AS (SELECT year, title, sum(rating_delta) AS delta, count(*) AS n_requests FROM adds GROUP BY year, title)
SELECT i.year, i.title, i.info.rating AS old_rating, CAST(i.info.rating + s.delta AS DECIMAL(12,2)) AS new_rating,
       s.n_requests
FROM items i JOIN s USING (year, title)"""

SET_FILM_FIELDS = _ITEMS + """
, sets AS (SELECT DISTINCT update_id, year, title, rating, plot, actors, issued_at FROM film_updates WHERE action = 'set')
, last AS (SELECT year, title,
                  arg_max(rating, (issued_at, update_id)) FILTER (WHERE rating IS NOT NULL) AS rating,
                  arg_max(plot, (issued_at, update_id)) FILTER (WHERE plot IS NOT NULL) AS plot,
                  arg_max(actors, (issued_at, update_id)) FILTER (WHERE actors IS NOT NULL) AS actors
           FROM sets GROUP BY year, title)
SELECT i.year, i.title, coalesce(l.rating, i.info.rating) AS rating, coalesce(l.plot, i.info.plot) AS plot,
       coalesce(l.actors, i.info.actors) AS actors
FROM items i LEFT JOIN last l USING (year, title)"""

ITINERARY_STORE_ITEMS = FLIGHTS_2008 + _LEGS + ", trips AS (" + _BEST_TRIPS + ")" + """
SELECT regexp_replace(origin || '-' || via || '-' || dest, '[^\\x00-\\x7F]', '', 'g') AS xyz,
       strftime(start_date, '%Y-%m-%d') AS start_date, CAST(total_delay AS DECIMAL(12,2)) AS arr_delay,
       leg1_carrier, leg1_flight_num, leg2_carrier, leg2_flight_num
FROM trips"""

_MESSAGES_DECODED = """
WITH m AS (SELECT topic, produced_at, string_split(regexp_replace(value, '\\n$', ''), '|') AS f
           FROM feed_messages WHERE value IS NOT NULL),
r AS (SELECT topic, produced_at, len(f) AS n, list_transform(f, lambda x: regexp_replace(trim(x), '^"(.*)"$', '\\1')) AS f
      FROM m WHERE len(f) IN (11, 12)),
records AS (SELECT topic, produced_at,
""" + f"""       {_date(_int('f[1]'), _int('f[2]'), _int('f[3]'))} AS flight_date,
       {_code('f[5]')} AS carrier, {_code('f[6]')} AS flight_num, {_code('f[7]')} AS origin, {_code('f[8]')} AS dest,
       {_int('f[9]')} AS crs_dep_time, {_num('f[10]')} AS dep_delay, {_num('f[11]')} AS arr_delay,
       CASE WHEN n = 11 THEN false ELSE {_flag('f[12]')} END AS cancelled
  FROM r)
"""

STREAM_BUSIEST_AIRPORTS = _MESSAGES_DECODED + """
, v AS (SELECT origin AS airport FROM records WHERE topic = 'ontime-all' UNION ALL
        SELECT dest FROM records WHERE topic = 'ontime-all')
, t AS (SELECT airport, count(*) AS n_flights FROM v WHERE airport IS NOT NULL GROUP BY airport)
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY n_flights DESC, airport) AS BIGINT) AS rank FROM t) WHERE rank <= 10"""

STREAM_PUNCTUAL_CARRIERS = _MESSAGES_DECODED + """
, s AS (SELECT carrier, sum(arr_delay) AS total_delay, count(*) AS n_flights, sum(arr_delay) / count(*) AS mean_delay
        FROM records WHERE topic = 'ontime-filtered' AND cancelled = false AND arr_delay IS NOT NULL AND carrier IS NOT NULL
        GROUP BY carrier)
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY mean_delay, carrier) AS BIGINT) AS rank FROM s) WHERE rank <= 10"""

_FILTERED = ", flights AS (SELECT * FROM records WHERE topic = 'ontime-filtered')\n"

STREAM_ORIGIN_CARRIER_LEADERBOARD = _MESSAGES_DECODED + _FILTERED + _board("flights", ["origin"], "carrier", "dep_delay")
STREAM_ORIGIN_DEST_LEADERBOARD = _MESSAGES_DECODED + _FILTERED + _board("flights", ["origin"], "dest", "dep_delay")
STREAM_ROUTE_MEAN_DELAY = _MESSAGES_DECODED + _FILTERED + _route_means("flights")
STREAM_WATCHED_ROUTE_MEANS = _MESSAGES_DECODED + _FILTERED + """
, wanted AS (SELECT DISTINCT upper(NULLIF(trim(origin), '')) AS origin, upper(NULLIF(trim(dest), '')) AS dest
             FROM watch_requests WHERE kind = 'route')
, means AS (""" + _route_means("flights") + """)
SELECT m.* FROM means m JOIN wanted w ON m.origin = w.origin AND m.dest = w.dest"""
STREAM_BEST_ITINERARIES = _MESSAGES_DECODED + _FILTERED + _LEGS + _BEST_TRIPS

STREAM_WATCHED_TRIPS = _MESSAGES_DECODED + _FILTERED + _LEGS + ", trips AS (" + _BEST_TRIPS + ")" + _TRIP_REQUESTS + """
SELECT t.* FROM trips t JOIN wanted w USING (start_date, origin, via, dest)"""
STREAM_WATCHED_ORIGIN_LEADERBOARDS = _MESSAGES_DECODED + _FILTERED + _ORIGIN_REQUESTS + (
    ", carriers AS (" + _board("flights", ["origin"], "carrier", "dep_delay") + ")"
    ", dests AS (" + _board("flights", ["origin"], "dest", "dep_delay") + ")"
) + """
SELECT origin, 'carrier' AS board, carrier AS member, mean_delay, rank FROM carriers WHERE origin IN (SELECT origin FROM wanted)
UNION ALL SELECT origin, 'dest', dest, mean_delay, rank FROM dests WHERE origin IN (SELECT origin FROM wanted)"""

STREAM_WORD_COUNT = """
WITH w AS (SELECT make_timestamp((epoch_us(produced_at) - epoch_us(produced_at) % 2000000)) AS batch_start,
                  unnest(string_split(value, ' ')) AS word
           FROM feed_messages WHERE value IS NOT NULL)
SELECT batch_start, word, count(*) AS n FROM w GROUP BY batch_start, word"""

STREAM_SORTED_BATCHES = """
WITH b AS (SELECT make_timestamp((epoch_us(produced_at) - epoch_us(produced_at) % 3000000)) AS batch_start, value
           FROM feed_messages WHERE value IS NOT NULL)
SELECT batch_start, CAST(row_number() OVER (PARTITION BY batch_start ORDER BY value) AS BIGINT) AS pos, value FROM b"""


_CSV_FIELDS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "UniqueCarrier", "FlightNum", "Origin", "OriginCityName",
    "Dest", "DestCityName", "CRSDepTime", "DepDelay", "ArrDelay", "Cancelled",
]


def _unquote(x: str) -> str:
    return f"(CASE WHEN len({x}) >= 2 AND {x} LIKE '\"%\"' THEN replace({x}[2:-2], '\"\"', '\"') ELSE {x} END)"


_CSV_SPLIT = "regexp_extract_all(',' || t, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"

CSV_BOUND = f"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM csv_lines),
h AS (SELECT file_name, list_transform({_CSV_SPLIT}, lambda x: trim({_unquote('x')})) AS names
      FROM l WHERE line_no = 1),
d AS (SELECT file_name, line_no, {_CSV_SPLIT} AS f FROM l WHERE line_no > 1 AND t <> ''),
bound AS (
  SELECT d.file_name, d.line_no, len(d.f) AS n_fields, len(h.names) AS n_header,
""" + ",\n".join(
    f"         NULLIF({_unquote(f'd.f[list_position(h.names, {chr(39)}{n}{chr(39)})]')}, '') AS \"{n}\"" for n in _CSV_FIELDS
) + """
  FROM d JOIN h USING (file_name))
"""

SCAN_CSV_RAW = CSV_BOUND + "SELECT file_name, line_no, " + ", ".join(f'"{n}"' for n in _CSV_FIELDS) + " FROM bound"

INGEST_ONTIME_FILES = CSV_BOUND + f"""
SELECT file_name AS source_file, line_no, {_int('"Year"')} AS year, {_int('"Month"')} AS month,
       {_date(_int('"Year"'), _int('"Month"'), _int('"DayofMonth"'))} AS flight_date,
       {_int('"DayOfWeek"')} AS day_of_week, {_code('"UniqueCarrier"')} AS carrier, {_code('"FlightNum"')} AS flight_num,
       {_code('"Origin"')} AS origin, {_code('"Dest"')} AS dest, {_int('"CRSDepTime"')} AS crs_dep_time,
       {_num('"DepDelay"')} AS dep_delay, {_num('"ArrDelay"')} AS arr_delay, {_flag('"Cancelled"')} AS cancelled
FROM bound WHERE n_fields >= n_header"""

STREAM_LOAD_LANDED_FILES = CSV_BOUND + f"""
, loaded AS (SELECT *, n_fields >= n_header AS ok, {_date(_int('"Year"'), _int('"Month"'), _int('"DayofMonth"'))} AS day FROM bound)
SELECT h.file_name, count(l.line_no) AS n_lines, count(*) FILTER (WHERE ok) AS n_loaded,
       count(*) FILTER (WHERE NOT ok) AS n_quarantined, count(*) FILTER (WHERE ok AND {_num('"Cancelled"')} = 0) AS n_not_cancelled,
       min(day) FILTER (WHERE ok) AS first_date, max(day) FILTER (WHERE ok) AS last_date
FROM h LEFT JOIN loaded l USING (file_name) GROUP BY h.file_name"""


def _feed(with_cancelled: bool, year_filter: str = "") -> str:
    text = [f"coalesce(trim(\"{n}\"), '')" for n in ("Year", "Month", "DayofMonth", "DayOfWeek", "UniqueCarrier", "FlightNum", "Origin", "Dest", "CRSDepTime")]
    text += [f"coalesce(CASE WHEN {_num(chr(34) + n + chr(34))} IS NOT NULL THEN trim(\"{n}\") END, '')" for n in ("DepDelay", "ArrDelay")]
    keep = "n_fields >= n_header"
    if with_cancelled:
        text.append("coalesce(trim(\"Cancelled\"), '')")
    else:
        keep += f" AND {_num(chr(34) + 'Cancelled' + chr(34))} = 0"
    return CSV_BOUND + f"SELECT file_name AS source_file, line_no, concat_ws('|', {', '.join(text)}) AS value FROM bound WHERE {keep}{year_filter}"


STREAM_CLEAN_FEED = _feed(False)
STREAM_CLEAN_FEED_ALL = _feed(True)
STREAM_CLEAN_FEED_2008 = _feed(False, " AND file_name LIKE '2008/ontime\\_2008\\_%' ESCAPE '\\'")
PUBLISH_FEED_TO_TOPIC = "SELECT value FROM (" + STREAM_CLEAN_FEED + ")"

STREAM_MICROBATCH_CONNECTIONS = _MESSAGES_DECODED + """
, legs AS (SELECT make_timestamp(epoch_us(produced_at) - epoch_us(produced_at) % 3000000) AS batch_start, *
           FROM records WHERE topic = 'ontime-filtered' AND cancelled = false AND arr_delay IS NOT NULL
           AND flight_date IS NOT NULL AND crs_dep_time IS NOT NULL)
SELECT a.batch_start, a.flight_date AS start_date, a.origin, a.dest AS via, b.dest,
       a.flight_num AS leg1_flight_num, a.carrier AS leg1_carrier, a.arr_delay AS leg1_arr_delay,
       b.flight_num AS leg2_flight_num, b.carrier AS leg2_carrier, b.arr_delay AS leg2_arr_delay,
       a.arr_delay + b.arr_delay AS total_delay
FROM legs a JOIN legs b ON a.batch_start = b.batch_start AND b.flight_date = a.flight_date + 2 AND b.origin = a.dest
WHERE a.crs_dep_time < 1200 AND b.crs_dep_time > 1200"""

ROUTE_RELIABILITY_REPORT = f"""
WITH f AS (SELECT {_code('origin')} AS origin, {_code('dest')} AS dest, {_flag('cancelled')} AS cancelled,
                  {_flag('diverted')} AS diverted, {_num('arr_delay')} AS arr_delay FROM ontime),
c AS (SELECT *, CASE WHEN NOT cancelled THEN arr_delay END AS delay FROM f
      WHERE cancelled IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL)
SELECT origin, dest, count(*) AS n_flights, count(*) FILTER (WHERE cancelled) AS n_cancelled,
       count(*) FILTER (WHERE NOT cancelled AND diverted) AS n_diverted,
       count(*) FILTER (WHERE delay < 15) / count(*) AS on_time_share,
       quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.9) AS p90_delay
FROM c GROUP BY origin, dest"""

ROUTE_DELAY_TREND = FLIGHTS + """
, m AS (SELECT origin, dest, date_trunc('month', flight_date) AS first_day, count(*) AS n_flights,
               sum(arr_delay) / count(*) AS mean_delay
        FROM flights WHERE cancelled = false AND arr_delay IS NOT NULL AND flight_date IS NOT NULL
             AND origin IS NOT NULL AND dest IS NOT NULL GROUP BY ALL)
SELECT m.origin, m.dest, CAST(year(m.first_day) AS INTEGER) AS year, CAST(month(m.first_day) AS INTEGER) AS month,
       m.n_flights, m.mean_delay, m.mean_delay - b.mean_delay AS change
FROM m LEFT JOIN m b ON b.origin = m.origin AND b.dest = m.dest AND b.first_day = m.first_day - INTERVAL 1 MONTH"""

CARRIER_CANCELLATION_RATES = FLIGHTS + """
, r AS (SELECT CAST(year(flight_date) AS INTEGER) AS year, CAST(month(flight_date) AS INTEGER) AS month, carrier,
               count(*) AS n_flights, count(*) FILTER (WHERE cancelled) AS n_cancelled
        FROM flights WHERE cancelled IS NOT NULL AND flight_date IS NOT NULL AND carrier IS NOT NULL GROUP BY ALL)
SELECT *, n_cancelled / n_flights AS cancelled_share,
       row_number() OVER (PARTITION BY year, month ORDER BY n_cancelled / n_flights, carrier) AS rank
FROM r"""

CARRIER_DELAY_VS_RIVALS = FLIGHTS + """
, c AS (SELECT origin, dest, carrier, arr_delay FROM flights WHERE cancelled = false AND arr_delay IS NOT NULL
        AND origin IS NOT NULL AND dest IS NOT NULL AND carrier IS NOT NULL),
rivals AS (SELECT a.origin, a.dest, a.carrier, avg(b.arr_delay) AS others
           FROM (SELECT DISTINCT origin, dest, carrier FROM c) a
           JOIN c b ON b.origin = a.origin AND b.dest = a.dest AND b.carrier <> a.carrier GROUP BY ALL),
g AS (SELECT carrier, count(DISTINCT (origin, dest)) AS n_routes, count(*) AS n_flights, avg(arr_delay) AS mean_delay,
             avg(arr_delay - others) AS mean_gap FROM c JOIN rivals USING (origin, dest, carrier) GROUP BY carrier)
SELECT *, row_number() OVER (ORDER BY mean_gap, carrier) AS rank FROM g"""

_REQUEST_DATE = "CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(start_date) AS DATE) END"

ANSWER_WATCH_REQUESTS = f"""
WITH r AS (SELECT request_id, kind, upper(trim(origin)) AS o, upper(trim(via)) AS v, upper(trim(dest)) AS d,
                  {_REQUEST_DATE} AS day FROM watch_requests),
a AS (SELECT r.request_id, r.kind, c.carrier AS best_carrier, b.dest AS best_dest,
             coalesce(m.mean_delay, t.total_delay) AS delay
      FROM r LEFT JOIN ({ORIGIN_CARRIER_LEADERBOARD}) c ON r.kind = 'origin' AND c.origin = r.o AND c.rank = 1
      LEFT JOIN ({ORIGIN_DEST_LEADERBOARD}) b ON r.kind = 'origin' AND b.origin = r.o AND b.rank = 1
      LEFT JOIN ({ROUTE_MEAN_ARRIVAL_DELAY}) m ON r.kind = 'route' AND m.origin = r.o AND m.dest = r.d
      LEFT JOIN ({BEST_ITINERARIES_2008}) t
        ON r.kind = 'trip' AND t.start_date = r.day AND t.origin = r.o AND t.via = r.v AND t.dest = r.d)
SELECT request_id, kind, (best_carrier IS NOT NULL OR best_dest IS NOT NULL OR delay IS NOT NULL) AS answered,
       best_carrier, best_dest, delay
FROM a"""


_CLOCK = "(CASE WHEN {0} BETWEEN 0 AND 2359 AND {0} % 100 < 60 THEN {0} // 100 * 60 + {0} % 100 END)"

MISSED_CONNECTION_RISK = f"""
WITH timed AS (
  SELECT {_date(_int('year'), _int('month'), _int('day_of_month'))} - DATE '1970-01-01' AS day, {_code('origin')} AS origin,
         {_code('dest')} AS dest, {_int('crs_dep_time')} AS dep, {_int('crs_arr_time')} AS arr,
         {_num('dep_delay')} AS dep_delay, {_num('arr_delay')} AS arr_delay
  FROM ontime WHERE {_flag('cancelled')} = false),
f AS (SELECT *, day * 1440 + {_CLOCK.format('dep')} AS leaves,
             day * 1440 + {_CLOCK.format('arr')} + CASE WHEN arr < dep THEN 1440 ELSE 0 END AS lands
      FROM timed WHERE day IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL),
pairs AS (SELECT a.dest AS via, (b.leaves - a.lands) // 30 * 30 AS layover, b.leaves + b.dep_delay < a.lands + a.arr_delay AS missed
          FROM f a JOIN f b ON a.dest = b.origin AND b.leaves BETWEEN a.lands + 30 AND a.lands + 179
          WHERE a.leaves IS NOT NULL AND a.arr_delay IS NOT NULL AND b.dep_delay IS NOT NULL)
SELECT via, CAST(layover AS INTEGER) AS layover, count(*) AS n_connections, CAST(count(*) FILTER (missed) AS BIGINT) AS n_missed,
       count(*) FILTER (missed) / count(*) AS missed_share
FROM pairs GROUP BY ALL"""


def all_answer_sql() -> dict[str, str]:
    """Job name -> answer SQL."""
    return {
        "clean_ontime_rows": CLEAN_ONTIME_ROWS,
        "flights_in_year_files": FLIGHTS_IN_YEAR_FILES,
        "ontime_row_counts": ONTIME_ROW_COUNTS,
        "encode_pipe_records": ENCODE_PIPE_RECORDS,
        "busiest_airports": BUSIEST_AIRPORTS,
        "airport_popularity_ranking": AIRPORT_POPULARITY_RANKING,
        "most_punctual_carriers": MOST_PUNCTUAL_CARRIERS,
        "weekday_arrival_delay_ranking": WEEKDAY_ARRIVAL_DELAY_RANKING,
        "origin_carrier_leaderboard": ORIGIN_CARRIER_LEADERBOARD,
        "origin_dest_leaderboard": ORIGIN_DEST_LEADERBOARD,
        "route_carrier_leaderboard": ROUTE_CARRIER_LEADERBOARD,
        "route_mean_arrival_delay": ROUTE_MEAN_ARRIVAL_DELAY,
        "best_itineraries_2008": BEST_ITINERARIES_2008,
        "best_itineraries_all_years": BEST_ITINERARIES_ALL_YEARS,
        "best_legs_by_route_day": BEST_LEGS_BY_ROUTE_DAY,
        "trip_legs": TRIP_LEGS,
        "watched_trip_connections": WATCHED_TRIP_CONNECTIONS,
        "lookup_origin_carriers": LOOKUP_ORIGIN_CARRIERS,
        "lookup_origin_dests": LOOKUP_ORIGIN_DESTS,
        "lookup_route_means": LOOKUP_ROUTE_MEANS,
        "lookup_itineraries": LOOKUP_ITINERARIES,
        "stale_leaderboard_members": STALE_LEADERBOARD_MEMBERS,
        "prune_stale_members": PRUNE_STALE_MEMBERS,
        "refresh_origin_leaderboard": REFRESH_ORIGIN_LEADERBOARD,
        "refresh_origin_dest_leaderboard": REFRESH_ORIGIN_DEST_LEADERBOARD,
        "upsert_route_means": UPSERT_ROUTE_MEANS,
        "itinerary_store_items": ITINERARY_STORE_ITEMS,
        "decode_feed_records": DECODE_FEED_RECORDS,
        "quarantined_feed_messages": QUARANTINED_FEED_MESSAGES,
        "feed_topic_counts": FEED_TOPIC_COUNTS,
        "airport_traffic_ccdf": AIRPORT_TRAFFIC_CCDF,
        "airport_traffic_power_law_fit": AIRPORT_TRAFFIC_POWER_LAW_FIT,
        "route_traffic_power_law_fit": ROUTE_TRAFFIC_POWER_LAW_FIT,
        "monthly_power_law_fits": MONTHLY_POWER_LAW_FITS,
        "scan_films_by_decade": SCAN_FILMS_BY_DECADE,
        "delete_film_items": DELETE_FILM_ITEMS,
        "increment_film_ratings": INCREMENT_FILM_RATINGS,
        "set_film_fields": SET_FILM_FIELDS,
        "stream_busiest_airports": STREAM_BUSIEST_AIRPORTS,
        "stream_punctual_carriers": STREAM_PUNCTUAL_CARRIERS,
        "stream_origin_carrier_leaderboard": STREAM_ORIGIN_CARRIER_LEADERBOARD,
        "stream_origin_dest_leaderboard": STREAM_ORIGIN_DEST_LEADERBOARD,
        "stream_route_mean_delay": STREAM_ROUTE_MEAN_DELAY,
        "stream_watched_route_means": STREAM_WATCHED_ROUTE_MEANS,
        "stream_best_itineraries": STREAM_BEST_ITINERARIES,
        "ingest_feed_topics": DECODE_FEED_RECORDS,
        "stream_word_count": STREAM_WORD_COUNT,
        "stream_sorted_batches": STREAM_SORTED_BATCHES,
        "scan_csv_raw": SCAN_CSV_RAW,
        "ingest_ontime_files": INGEST_ONTIME_FILES,
        "stream_clean_feed": STREAM_CLEAN_FEED,
        "stream_clean_feed_all": STREAM_CLEAN_FEED_ALL,
        "stream_clean_feed_2008": STREAM_CLEAN_FEED_2008,
        "publish_feed_to_topic": PUBLISH_FEED_TO_TOPIC,
        "stream_microbatch_connections": STREAM_MICROBATCH_CONNECTIONS,
        "stream_load_landed_files": STREAM_LOAD_LANDED_FILES,
        "route_reliability_report": ROUTE_RELIABILITY_REPORT,
        "route_delay_trend": ROUTE_DELAY_TREND,
        "carrier_cancellation_rates": CARRIER_CANCELLATION_RATES,
        "carrier_delay_vs_rivals": CARRIER_DELAY_VS_RIVALS,
        "answer_watch_requests": ANSWER_WATCH_REQUESTS,
        "missed_connection_risk": MISSED_CONNECTION_RISK,
        "stream_watched_trips": STREAM_WATCHED_TRIPS,
        "stream_watched_origin_leaderboards": STREAM_WATCHED_ORIGIN_LEADERBOARDS,
    }
