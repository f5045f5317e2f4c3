"""Reference SQL for the raw-record batch jobs, written for DuckDB over the same
Parquet tables registered as views under their table names.  Tests run each
statement and compare it with the Spark job of the same name.

Blank means "no character outside Java's white space set", spelled out as an
explicit character class because DuckDB's regular expressions have no such class.
"""

# Characters Java's Character.isWhitespace accepts: tab, line feed, vertical tab,
# form feed, carriage return, the four information separators, space, and the
# Unicode space, line and paragraph separators except the three no-break spaces.
_NON_BLANK = (
    r"[^\t\n\x0b\f\r\x1c-\x1f \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}"
    r"\x{2028}\x{2029}\x{205f}\x{3000}]"
)

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?"

CLASSIFIED_TRIP_ROWS = f"""
WITH r AS (
  SELECT row_no, start_time, tripduration,
         coalesce(start_time, '') AS st,
         regexp_replace(replace(coalesce(tripduration, ''), ',', ''),
                        '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS dt,
         coalesce(from_station_name, '') AS from_station,
         coalesce(to_station_name, '') AS to_station
  FROM trip_rows),
p AS (
  SELECT *, CASE WHEN length(st) >= 10 THEN substr(st, 1, 10) END AS day,
         CASE WHEN regexp_full_match(dt, '{_DECIMAL}')
              THEN try_cast(regexp_replace(dt, '[dDfF]$', '') AS DOUBLE) END AS d
  FROM r),
c AS (
  SELECT *, CASE
      WHEN day IS NULL THEN 'bad_start_time'
      WHEN d IS NULL OR NOT isfinite(d) THEN 'bad_duration'
      WHEN NOT regexp_matches(day, '{_NON_BLANK}') THEN 'blank_day'
      WHEN d < 0 THEN 'negative_duration' END AS reason
  FROM p),
v AS (
  SELECT row_no, day, d AS duration_sec, from_station, to_station FROM c WHERE reason IS NULL),
s AS (
  SELECT * FROM v WHERE regexp_matches(from_station, '{_NON_BLANK}')),
e AS (
  SELECT day, from_station AS station FROM v
  WHERE regexp_matches(from_station, '{_NON_BLANK}') AND regexp_matches(to_station, '{_NON_BLANK}')
  UNION ALL
  SELECT day, to_station AS station FROM v
  WHERE regexp_matches(from_station, '{_NON_BLANK}') AND regexp_matches(to_station, '{_NON_BLANK}')),
sc AS (
  SELECT day, from_station AS station, count(*) AS trip_count FROM s GROUP BY 1, 2),
ec AS (
  SELECT day, station, count(*) AS visit_count FROM e GROUP BY 1, 2),
top1 AS (
  SELECT day, station, trip_count FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY trip_count DESC, station) AS rn FROM sc)
  WHERE rn = 1),
top3 AS (
  SELECT day, CAST(rn AS BIGINT) AS rank, station, visit_count FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY visit_count DESC, station) AS rn FROM ec)
  WHERE rn <= 3)
"""

VALID_TRIP_ROWS = CLASSIFIED_TRIP_ROWS + "SELECT * FROM v"

AVG_DURATION_BY_DAY = CLASSIFIED_TRIP_ROWS + "SELECT day, avg(duration_sec) AS avg_duration_sec FROM v GROUP BY day"

TRIP_COUNT_BY_DAY = CLASSIFIED_TRIP_ROWS + "SELECT day, count(*) AS trip_count FROM v GROUP BY day"

START_STATION_COUNTS = CLASSIFIED_TRIP_ROWS + "SELECT * FROM sc"

TOP_START_STATION_BY_DAY = CLASSIFIED_TRIP_ROWS + "SELECT * FROM top1"

ENDPOINT_STATION_COUNTS = CLASSIFIED_TRIP_ROWS + "SELECT * FROM ec"

STATION_COUNT_MAP_BY_DAY = CLASSIFIED_TRIP_ROWS + (
    "SELECT day, map_from_entries(list((station, visit_count) ORDER BY station)) AS station_counts "
    "FROM ec GROUP BY day"
)

TOP3_STATIONS_BY_DAY = CLASSIFIED_TRIP_ROWS + "SELECT * FROM top3"

DAILY_TRIP_SUMMARY = CLASSIFIED_TRIP_ROWS + """
, t AS (SELECT day, avg(duration_sec) AS avg_duration_sec, count(*) AS trip_count FROM v GROUP BY day),
l AS (SELECT day, list({'station': station, 'count': visit_count} ORDER BY rank) AS top_stations
      FROM top3 GROUP BY day)
SELECT t.day, t.avg_duration_sec, t.trip_count,
       top1.station AS top_start_station, top1.trip_count AS top_start_count,
       coalesce(l.top_stations, []) AS top_stations
FROM t LEFT JOIN top1 USING (day) LEFT JOIN l USING (day)
"""

DAILY_CHANGELOG = CLASSIFIED_TRIP_ROWS + """
SELECT row_no, day,
       count(*) OVER w AS trip_count,
       avg(duration_sec) OVER w AS avg_duration_sec
FROM v
WINDOW w AS (PARTITION BY day ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

REJECTED_TRIP_ROWS = CLASSIFIED_TRIP_ROWS + (
    "SELECT row_no, reason, start_time, tripduration FROM c WHERE reason IS NOT NULL"
)

TRIP_MESSAGE_KEYS = f"""
SELECT row_no,
       CASE WHEN regexp_matches(coalesce(trip_id, ''), '{_NON_BLANK}') THEN trip_id
            ELSE 'row-' || CAST(line_no AS VARCHAR) END AS key
FROM trip_rows
"""

READ_TRIP_TOPIC = """
SELECT msg_id, log_partition, msg_offset, msg_key AS key, msg_value AS value
FROM trip_messages WHERE topic = 'Topic1'
"""

TOPIC_COPY_MISMATCH = """
SELECT msg_key, msg_value,
       count(*) FILTER (WHERE topic = 'Topic1') AS topic1_copies,
       count(*) FILTER (WHERE topic = 'Topic2') AS topic2_copies
FROM trip_messages
WHERE topic IN ('Topic1', 'Topic2')
GROUP BY msg_key, msg_value
HAVING count(*) FILTER (WHERE topic = 'Topic1') <> count(*) FILTER (WHERE topic = 'Topic2')
"""

REPLAYED_MESSAGES = """
SELECT topic, msg_key, msg_value, count(*) AS copies,
       min(append_ts) AS first_append_ts, max(append_ts) AS last_append_ts
FROM trip_messages
WHERE msg_value IS NOT NULL
GROUP BY topic, msg_key, msg_value
HAVING count(*) > 1
"""

CUSTOMER_CHANGE_REDELIVERIES = """
WITH per_change AS (
  SELECT customer_id, change_id, any_value(changed_at) AS changed_at, count(*) - 1 AS extra
  FROM customer_changes GROUP BY customer_id, change_id),
tied AS (
  SELECT customer_id, changed_at, count(*) AS n FROM per_change GROUP BY customer_id, changed_at),
per_customer AS (
  SELECT p.customer_id,
         sum(p.extra) AS redelivered_rows,
         sum(CASE WHEN t.n > 1 THEN 1 ELSE 0 END) AS tied_changes
  FROM per_change p JOIN tied t USING (customer_id, changed_at)
  GROUP BY p.customer_id)
SELECT customer_id, CAST(redelivered_rows AS BIGINT) AS redelivered_rows,
       CAST(tied_changes AS BIGINT) AS tied_changes
FROM per_customer WHERE redelivered_rows > 0 OR tied_changes > 0
"""

LAKEHOUSE_CUSTOMERS_CREATE = """
SELECT c_custkey AS customer_id,
       CASE WHEN strpos(c_name, '#') > 0 THEN substr(c_name, 1, strpos(c_name, '#') - 1) ELSE c_name END AS first_name,
       CASE WHEN strpos(c_name, '#') > 0 THEN substr(c_name, strpos(c_name, '#') + 1) ELSE '' END AS last_name,
       CAST(c_custkey AS VARCHAR) || '@example.com' AS email
FROM customer
"""

LAKEHOUSE_CUSTOMERS_APPLY_CHANGES = """
WITH w AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM customer_changes)
SELECT customer_id, first_name, last_name, email FROM w
WHERE rn = 1 AND lower(op) <> 'delete'
"""

STATION_DIRECTORY = f"""
WITH p AS (
  SELECT from_station_id AS station_id, from_station_name AS name FROM trip_rows
  UNION ALL SELECT to_station_id, to_station_name FROM trip_rows),
n AS (
  SELECT station_id, name, count(*) AS n FROM p
  WHERE regexp_matches(station_id, '{_NON_BLANK}') AND regexp_matches(name, '{_NON_BLANK}')
  GROUP BY station_id, name),
r AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY n DESC, name) AS rn,
         sum(n) OVER (PARTITION BY station_id) AS uses, count(*) OVER (PARTITION BY station_id) AS names
  FROM n)
SELECT station_id, name AS station_name, n AS name_uses, CAST(uses AS BIGINT) AS uses, names - 1 AS other_names
FROM r WHERE rn = 1
"""

STATION_BIKE_BALANCE = f"""
WITH m AS (
  SELECT start_time AS time, from_station_name AS station, 1 AS change FROM trip_rows
  UNION ALL SELECT end_time, to_station_name, -1 FROM trip_rows),
s AS (
  SELECT substr(time, 1, 10) AS day, station, change,
         sum(change) OVER (PARTITION BY substr(time, 1, 10), station ORDER BY time, change
                           ROWS UNBOUNDED PRECEDING) AS short
  FROM m
  WHERE regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND regexp_matches(station, '{_NON_BLANK}'))
SELECT day, station, count(*) FILTER (WHERE change = 1) AS departures,
       count(*) FILTER (WHERE change = -1) AS arrivals,
       CAST(greatest(max(short), 0) AS BIGINT) AS bikes_needed
FROM s GROUP BY day, station
"""

LAKEHOUSE_CUSTOMERS_HISTORY = """
WITH c AS (
  SELECT DISTINCT * FROM customer_changes
  QUALIFY dense_rank() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1),
v AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to FROM c)
SELECT customer_id, first_name, last_name, email, changed_at AS valid_from, valid_to
FROM v WHERE lower(op) <> 'delete'
"""
