"""DuckDB statements stating what the trip jobs return, over views named like the tables.

Path constraints are phrased as self-joins over numbered visits, where the
Spark jobs use one aggregate or a chain of per-taxi minima.
"""

from __future__ import annotations

import datetime as dt


def _epoch(value: str) -> int:
    return int(dt.datetime.fromisoformat(value).replace(tzinfo=dt.timezone.utc).timestamp())


T1, T2 = _epoch("2016-12-07 01:30:00"), _epoch("2016-12-07 03:30:00")

_LEGS = """
SELECT unique_key, taxi_id, epoch(trip_start_timestamp)::BIGINT AS pickup_ts, epoch(trip_end_timestamp)::BIGINT AS dropoff_ts,
       pickup_community_area::INT AS pickup_area, dropoff_community_area::INT AS dropoff_area
FROM taxi_trips
WHERE unique_key IS NOT NULL AND taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL
  AND trip_end_timestamp IS NOT NULL AND pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL
"""
_LATEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY unique_key) AS n_versions,
         row_number() OVER (PARTITION BY unique_key ORDER BY trip_total DESC NULLS LAST, tips DESC NULLS LAST,
           taxi_id DESC NULLS LAST, trip_start_timestamp DESC NULLS LAST, trip_end_timestamp DESC NULLS LAST,
           trip_seconds DESC NULLS LAST, trip_miles DESC NULLS LAST, pickup_community_area DESC NULLS LAST,
           dropoff_community_area DESC NULLS LAST, fare DESC NULLS LAST, tolls DESC NULLS LAST,
           extras DESC NULLS LAST, payment_type DESC NULLS LAST, company DESC NULLS LAST,
           pickup_latitude DESC NULLS LAST, pickup_longitude DESC NULLS LAST, dropoff_latitude DESC NULLS LAST,
           dropoff_longitude DESC NULLS LAST) AS rn
  FROM taxi_trips) x
WHERE rn = 1
"""


def _pass(area: int, t1: int, t2: int) -> str:
    return (f"((pickup_area = {area} OR dropoff_area = {area}) AND "
            f"(pickup_ts BETWEEN {t1} AND {t2} OR dropoff_ts BETWEEN {t1} AND {t2}))")


def taxis_visiting_all_areas(start=8, via=(8, 8), t1=T1, t2=T2) -> str:
    areas = list(dict.fromkeys([start, *via]))
    having = " AND ".join(f"bool_or({_pass(a, t1, t2)})" for a in areas)
    return f"SELECT taxi_id FROM ({_LEGS}) l GROUP BY taxi_id HAVING {having}"


def trips_in_area_window(area=8, t1=T1, t2=T2) -> str:
    return f"SELECT * FROM ({_LEGS}) l WHERE {_pass(area, t1, t2)}"


def taxi_routes(start=8, via=(8, 8), t1=T1, t2=T2, legs="all") -> str:
    if legs == "all":
        cond = " OR ".join(_pass(a, t1, t2) for a in dict.fromkeys([start, *via]))
        chosen = f"SELECT DISTINCT * FROM ({_LEGS}) l WHERE {cond}"
    elif via:
        chosen = f"SELECT DISTINCT * FROM ({_LEGS}) l WHERE {_pass(via[-1], t1, t2)}"
    else:
        chosen = f"SELECT * FROM ({_LEGS}) l WHERE {_pass(start, t1, t2)}"
    return f"""
SELECT taxi_id, row_number() OVER (PARTITION BY taxi_id ORDER BY pickup_ts, dropoff_ts, unique_key, pickup_area, dropoff_area)::INT AS seq,
       pickup_area, pickup_ts, dropoff_area, dropoff_ts
FROM ({chosen}) c WHERE taxi_id IN ({taxis_visiting_all_areas(start, via, t1, t2)})
"""


_VISITS = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY taxi_id, unique_key, pickup_ts, dropoff_ts ORDER BY pickup_area, dropoff_area) AS ver
           FROM ({_LEGS}) l),
s AS (SELECT taxi_id, pickup_ts, dropoff_ts, unique_key, ver, 0 AS kind, pickup_area AS area, pickup_ts AS ts FROM v
      UNION ALL
      SELECT taxi_id, pickup_ts, dropoff_ts, unique_key, ver, 1, dropoff_area, dropoff_ts FROM v)
SELECT taxi_id, kind, area, ts,
       row_number() OVER (PARTITION BY taxi_id ORDER BY pickup_ts, dropoff_ts, unique_key, kind, ver) AS pos
FROM s
"""


def taxis_matching_path(start=8, start_window=(T1, T2), via=(8, 8), end=8, end_window=(T1, T2)) -> str:
    parts = [f"(SELECT * FROM visits WHERE kind = 0 AND area = {start} AND ts BETWEEN {start_window[0]} AND {start_window[1]}) v0"]
    conds = []
    for i, a in enumerate(via, start=1):
        parts.append(f"(SELECT * FROM visits WHERE area = {a}) v{i}")
        conds.append(f"v{i}.taxi_id = v{i-1}.taxi_id AND v{i}.pos > v{i-1}.pos")
    n = len(via) + 1
    parts.append(f"(SELECT * FROM visits WHERE kind = 1 AND area = {end} AND ts BETWEEN {end_window[0]} AND {end_window[1]}) v{n}")
    conds.append(f"v{n}.taxi_id = v{n-1}.taxi_id AND v{n}.pos > v{n-1}.pos")
    return f"WITH visits AS ({_VISITS}) SELECT DISTINCT v0.taxi_id FROM {', '.join(parts)} WHERE {' AND '.join(conds)}"


ROUTE_FOR_TRIP_KEYS = f"""
WITH k AS (SELECT DISTINCT unique_key FROM ({trips_in_area_window()}) w WHERE taxi_id IN ({taxis_visiting_all_areas()})),
l AS (SELECT DISTINCT * FROM ({_LEGS}) l WHERE unique_key IN (SELECT unique_key FROM k)),
s AS (SELECT *, 0 AS kind, pickup_area AS area, pickup_ts AS ts FROM l
      UNION ALL SELECT *, 1, dropoff_area, dropoff_ts FROM l)
SELECT taxi_id, row_number() OVER (PARTITION BY taxi_id ORDER BY pickup_ts, dropoff_ts, unique_key, kind, pickup_area, dropoff_area)::INT AS seq,
       area, ts FROM s
"""
TRIPS_BY_TAXI = f"""
SELECT taxi_id, count(*)::BIGINT AS n_legs,
       list({{'unique_key': unique_key, 'pickup_ts': pickup_ts, 'dropoff_ts': dropoff_ts, 'pickup_area': pickup_area,
              'dropoff_area': dropoff_area}} ORDER BY pickup_ts, dropoff_ts, unique_key, pickup_area, dropoff_area) AS legs
FROM ({_LEGS}) l GROUP BY taxi_id
"""
TAXI_DOLLARS_PER_MINUTE = """
SELECT taxi_id, CASE WHEN sum(trip_seconds) = 0 THEN 0.0
                     ELSE sum(trip_total::DECIMAL(12,2))::DOUBLE / (sum(trip_seconds) / 60.0) END AS dollars_per_minute
FROM taxi_trips WHERE taxi_id IS NOT NULL AND trip_total IS NOT NULL AND trip_seconds IS NOT NULL GROUP BY taxi_id
"""
TAXI_RATE_STATS = f"""
SELECT count(*)::BIGINT AS n_taxis, min(dollars_per_minute) AS min_rate, max(dollars_per_minute) AS max_rate,
       avg(dollars_per_minute) AS mean_rate, stddev_samp(dollars_per_minute) AS stddev_rate
FROM ({TAXI_DOLLARS_PER_MINUTE}) r
"""
TAXI_TRIPS_LATEST = _LATEST
TAXI_AREA_FLOWS = f"""
SELECT pickup_community_area AS pickup_area, dropoff_community_area AS dropoff_area, count(*)::BIGINT AS n_trips,
       sum(trip_total) AS revenue, avg(trip_seconds) AS mean_seconds
FROM ({_LATEST}) t WHERE pickup_community_area IS NOT NULL AND dropoff_community_area IS NOT NULL GROUP BY 1, 2
"""
TAXI_HOURLY_DEMAND = f"""
SELECT pickup_community_area AS pickup_area, date_trunc('hour', trip_start_timestamp) AS hour, count(*)::BIGINT AS n_trips,
       sum(trip_total) AS revenue
FROM ({_LATEST}) t GROUP BY 1, 2
"""
TAXI_COMPANY_STATS = f"""
SELECT company, count(DISTINCT taxi_id)::BIGINT AS n_taxis, count(*)::BIGINT AS n_trips, sum(trip_total) AS revenue,
       CASE WHEN sum(fare) FILTER (WHERE tips IS NOT NULL AND fare IS NOT NULL) <> 0 THEN
            sum(tips) FILTER (WHERE tips IS NOT NULL AND fare IS NOT NULL)
            / sum(fare) FILTER (WHERE tips IS NOT NULL AND fare IS NOT NULL) END AS tip_share,
       CASE WHEN sum(trip_seconds) FILTER (WHERE trip_total IS NOT NULL) = 0 THEN 0.0
            ELSE sum(trip_total::DECIMAL(12,2)) FILTER (WHERE trip_seconds IS NOT NULL)::DOUBLE
                 / (sum(trip_seconds) FILTER (WHERE trip_total IS NOT NULL) / 60.0) END AS dollars_per_minute
FROM ({_LATEST}) t GROUP BY company
"""
TAXI_PAYMENT_MIX = f"""
SELECT payment_type, trip_start_timestamp::DATE AS day, count(*)::BIGINT AS n_trips, sum(trip_total) AS revenue,
       avg(tips) AS mean_tip
FROM ({_LATEST}) t GROUP BY 1, 2
"""
TOP_EARNING_TAXIS = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sum(trip_total::DECIMAL(12,2)) DESC, taxi_id)::INT AS rank, taxi_id,
         sum(trip_total::DECIMAL(12,2))::DOUBLE AS revenue, count(*)::BIGINT AS n_trips
  FROM ({_LATEST}) t WHERE trip_total IS NOT NULL GROUP BY taxi_id) r
WHERE rank <= 20
"""
TAXI_IDLE_GAPS = f"""
WITH g AS (
  SELECT taxi_id, epoch(lead(trip_start_timestamp) OVER w)::BIGINT - epoch(trip_end_timestamp)::BIGINT AS gap
  FROM ({_LATEST}) t WINDOW w AS (PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_end_timestamp, unique_key))
SELECT taxi_id, count(*)::BIGINT AS n_gaps, avg(gap) AS mean_gap_s, min(gap) AS min_gap_s, max(gap) AS max_gap_s,
       count(*) FILTER (WHERE gap < 0)::BIGINT AS n_overlaps
FROM g WHERE gap IS NOT NULL GROUP BY taxi_id
"""
TAXI_SHIFTS = f"""
WITH o AS (
  SELECT *, max(trip_end_timestamp) OVER (PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_end_timestamp, unique_key
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM ({_LATEST}) t),
f AS (
  SELECT *, sum(CASE WHEN prior IS NULL OR trip_start_timestamp > prior + INTERVAL 6 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_end_timestamp, unique_key
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift_no
  FROM o)
SELECT taxi_id, shift_no::INT AS shift_no, min(trip_start_timestamp) AS shift_start, max(trip_end_timestamp) AS shift_end,
       count(*)::BIGINT AS n_trips, sum(trip_total) AS revenue
FROM f GROUP BY taxi_id, shift_no
"""
TRIPS_IN_AREA_WINDOW = trips_in_area_window()
TAXIS_VISITING_ALL_AREAS = taxis_visiting_all_areas()
TAXI_ROUTES = taxi_routes()
TAXI_ROUTES_LAST_AREA = taxi_routes(legs="last_area")
TAXIS_MATCHING_PATH = taxis_matching_path()
TAXI_TRIP_CHECKS = """
WITH t AS (SELECT * FROM taxi_trips), k AS (SELECT unique_key, count(*) AS c FROM t GROUP BY unique_key),
n AS (SELECT count(*) AS total FROM t),
r AS (
  SELECT 'missing_area' AS rule, count(*) FILTER (WHERE pickup_community_area IS NULL OR dropoff_community_area IS NULL) AS n_rows FROM t
  UNION ALL SELECT 'missing_money', count(*) FILTER (WHERE trip_total IS NULL) FROM t
  UNION ALL SELECT 'end_before_start', count(*) FILTER (WHERE trip_end_timestamp < trip_start_timestamp) FROM t
  UNION ALL SELECT 'zero_seconds', count(*) FILTER (WHERE trip_seconds = 0) FROM t
  UNION ALL SELECT 'total_mismatch', count(*) FILTER (WHERE fare IS NOT NULL AND tips IS NOT NULL AND extras IS NOT NULL
      AND trip_total IS NOT NULL AND abs(fare::DECIMAL(14,2) + tips::DECIMAL(14,2) + extras::DECIMAL(14,2)
      + coalesce(tolls, 0)::DECIMAL(14,2) - trip_total::DECIMAL(14,2)) > 0.01) FROM t
  UNION ALL SELECT 'huge_total', count(*) FILTER (WHERE trip_total >= 1000) FROM t
  UNION ALL SELECT 'repeated_key', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM k)
SELECT rule, n_rows::BIGINT AS n_rows, n_rows / total AS share FROM r, n
"""
STREAM_TAXI_DOLLARS_PER_MINUTE = TAXI_DOLLARS_PER_MINUTE
STREAM_AREA_HOURLY_TRIPS = """
SELECT pickup_community_area AS pickup_area, date_trunc('hour', trip_start_timestamp) AS hour, count(*)::BIGINT AS n_trips,
       sum(trip_total::DECIMAL(12,2))::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM taxi_trips) t GROUP BY 1, 2
"""
STREAM_TRIP_QUARANTINE = """
SELECT unique_key, taxi_id, array_to_string(list_sort(list_filter([
         CASE WHEN trip_end_timestamp < trip_start_timestamp THEN 'end_before_start' END,
         CASE WHEN trip_total >= 1000 THEN 'huge_total' END,
         CASE WHEN pickup_community_area IS NULL OR dropoff_community_area IS NULL THEN 'missing_area' END,
         CASE WHEN trip_total IS NULL THEN 'missing_money' END,
         CASE WHEN fare IS NOT NULL AND tips IS NOT NULL AND extras IS NOT NULL AND trip_total IS NOT NULL
               AND abs(fare::DECIMAL(14,2) + tips::DECIMAL(14,2) + extras::DECIMAL(14,2) + coalesce(tolls, 0)::DECIMAL(14,2)
                       - trip_total::DECIMAL(14,2)) > 0.01 THEN 'total_mismatch' END,
         CASE WHEN trip_seconds = 0 THEN 'zero_seconds' END], lambda x: x IS NOT NULL)), ',') AS failed_rules
FROM taxi_trips
WHERE trip_end_timestamp < trip_start_timestamp OR trip_total >= 1000 OR pickup_community_area IS NULL
   OR dropoff_community_area IS NULL OR trip_total IS NULL OR trip_seconds = 0
   OR (fare IS NOT NULL AND tips IS NOT NULL AND extras IS NOT NULL AND trip_total IS NOT NULL
       AND abs(fare::DECIMAL(14,2) + tips::DECIMAL(14,2) + extras::DECIMAL(14,2) + coalesce(tolls, 0)::DECIMAL(14,2)
               - trip_total::DECIMAL(14,2)) > 0.01)
"""
TAXI_TRIPS_UPSERT = f"""
SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_total, tips FROM ({_LATEST}) l
"""
TAXI_DEMAND_FORECAST = f"""
WITH h AS (SELECT * FROM ({TAXI_HOURLY_DEMAND}) x WHERE pickup_area IS NOT NULL), d AS (SELECT max(hour::DATE) AS d FROM h),
f AS (SELECT a.pickup_area, d.d + i.i::INT AS day, i.i, c.c
      FROM (SELECT DISTINCT pickup_area FROM h) a, d, range(1, 8) i(i), range(24) c(c))
SELECT f.pickup_area, f.day::TIMESTAMP + to_hours(f.c) AS hour, coalesce(sum(h.n_trips), 0) / 4 AS expected_trips
FROM f LEFT JOIN h ON h.pickup_area = f.pickup_area AND hour(h.hour) = f.c AND h.hour::DATE IN (f.day - 7, f.day - 14, f.day - 21, f.day - 28)
GROUP BY 1, 2
"""
TAXI_REPOSITIONING = f"""
WITH o AS (SELECT pickup_community_area AS to_area, trip_start_timestamp AS s,
                  lag(dropoff_community_area) OVER w AS from_area, lag(trip_end_timestamp) OVER w AS e
           FROM ({_LATEST}) l WINDOW w AS (PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_end_timestamp, unique_key)),
m AS (SELECT from_area, to_area, greatest(epoch(s) - epoch(e), 0) AS wait FROM o
      WHERE from_area IS NOT NULL AND to_area IS NOT NULL AND epoch(s) - epoch(e) <= 21600)
SELECT from_area, to_area, count(*)::BIGINT AS n_moves, count(*) / sum(count(*)) OVER (PARTITION BY from_area) AS share, avg(wait) AS mean_wait_s
FROM m GROUP BY 1, 2
"""
TAXI_FLEET_USE = f"""
WITH m AS (SELECT unnest(generate_series((SELECT date_trunc('hour', min(trip_start_timestamp)) FROM taxi_trips),
                                         (SELECT max(trip_end_timestamp) FROM taxi_trips), INTERVAL 15 MINUTE)) AS t),
d AS (SELECT m.t, count(DISTINCT taxi_id) AS n FROM m JOIN ({TAXI_SHIFTS}) s ON s.shift_start <= m.t AND m.t < s.shift_end GROUP BY 1),
o AS (SELECT m.t, count(DISTINCT taxi_id) AS n FROM m JOIN ({_LATEST}) l ON l.trip_start_timestamp <= m.t AND m.t < l.trip_end_timestamp GROUP BY 1)
SELECT d.t AS moment, d.n::BIGINT AS n_on_duty, coalesce(o.n, 0)::BIGINT AS n_occupied, coalesce(o.n, 0) / d.n AS share_occupied FROM d LEFT JOIN o ON o.t = d.t
"""
TAXI_RATE_CULPRITS = """
WITH r AS (SELECT taxi_id, unique_key, trip_total, trip_seconds, trip_total::DECIMAL(18, 2) * 60 - 3 * trip_seconds AS over FROM taxi_trips
           WHERE taxi_id IS NOT NULL AND isfinite(trip_total) AND trip_seconds IS NOT NULL),
s AS (SELECT *, row_number() OVER w AS rank, sum(over) OVER (PARTITION BY taxi_id) - sum(over) OVER w + over AS rest
      FROM r WINDOW w AS (PARTITION BY taxi_id ORDER BY over DESC, unique_key, trip_total DESC ROWS UNBOUNDED PRECEDING))
SELECT taxi_id, rank::INT AS rank, unique_key, trip_total, trip_seconds, over / 60 AS excess FROM s WHERE rest > 0
"""
