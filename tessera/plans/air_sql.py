"""DuckDB statements stating what the PM10 jobs return, over views named like the tables."""

from __future__ import annotations

import math

LAT0, LON0 = 37.773972, -122.43129
_R_MILES = 6371000 / 1609.34


def _miles(lat: float = LAT0, lon: float = LON0, radians: bool = False) -> str:
    if radians:
        p, l, p0, l0 = "latitude", "longitude", str(lat), str(lon)
    else:
        p, l, p0, l0 = "radians(latitude)", "radians(longitude)", str(math.radians(lat)), str(math.radians(lon))
    a = f"(pow(sin(({p} - {p0}) / 2), 2) + cos({p0}) * cos({p}) * pow(sin(({l} - {l0}) / 2), 2))"
    return f"({_R_MILES} * 2 * atan2(sqrt({a}), sqrt(1 - {a})))"


_USABLE = ("latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) "
           "AND sample_measurement IS NOT NULL AND NOT isnan(sample_measurement) AND date_local IS NOT NULL")


def _selected(radius=5.0, y1=2005, y2=2008, radians=False) -> str:
    return (f"SELECT * FROM pm10_hourly WHERE {_USABLE} AND year(date_local) BETWEEN {y1} AND {y2} "
            f"AND {_miles(radians=radians)} <= {radius}")


PM10_RADIUS_MEAN = f"""
SELECT CASE WHEN count(*) > 0 THEN trunc(sum(sample_measurement) * 100 / count(*)) / 100 END AS avg_pm10,
       count(*)::BIGINT AS n_readings
FROM ({_selected()}) s
"""
PM10_RADIUS_MEAN_COMPAT = f"""
SELECT coalesce(avg(sample_measurement) - fmod(avg(sample_measurement), 0.01), 0.0) AS avg_pm10, count(*)::BIGINT AS n_readings
FROM ({_selected(radians=True)}) s
"""
PM10_RADIUS_MONTHLY = f"""
SELECT year(date_local)::INT AS year, month(date_local)::INT AS month,
       trunc(sum(sample_measurement) * 100 / count(*)) / 100 AS avg_pm10, count(*)::BIGINT AS n_readings
FROM ({_selected()}) s GROUP BY 1, 2
"""
WITHIN_RADIUS = f"""
SELECT state_code, county_code, site_num, poc, date_gmt, time_gmt, sample_measurement, {_miles()} AS distance_miles
FROM pm10_hourly
WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) AND {_miles()} <= 5.0
"""
_LATEST = """
SELECT * EXCLUDE (rn) FROM (
  SELECT state_code, county_code, site_num, parameter_code, poc, date_gmt, time_gmt, date_local, time_local,
         latitude, longitude, sample_measurement, date_of_last_change,
         count(*) OVER k AS n_versions,
         row_number() OVER (k ORDER BY date_of_last_change DESC, sample_measurement DESC NULLS LAST,
                            date_local DESC NULLS LAST, time_local DESC NULLS LAST, latitude DESC NULLS LAST,
                            longitude DESC NULLS LAST) AS rn
  FROM pm10_hourly
  WINDOW k AS (PARTITION BY state_code, county_code, site_num, parameter_code, poc, date_gmt, time_gmt)) x
WHERE rn = 1
"""
PM10_LATEST_READINGS = _LATEST
_CURRENT = f"SELECT * FROM ({_LATEST}) l WHERE sample_measurement IS NOT NULL"


def _HOUR(d: str, t: str) -> str:
    return f"(CASE WHEN regexp_full_match({t}, '([01][0-9]|2[0-3]):00') THEN {d}::TIMESTAMP + to_hours(substr({t}, 1, 2)::INT) END)"


PM10_SITE_MONTHLY_MEANS = """
SELECT state_code, county_code, site_num, year(date_local)::INT AS year, month(date_local)::INT AS month,
       count(*)::BIGINT AS n_readings, avg(sample_measurement) AS avg_pm10, max(sample_measurement) AS max_pm10
FROM pm10_hourly WHERE sample_measurement IS NOT NULL AND NOT isnan(sample_measurement) GROUP BY 1, 2, 3, 4, 5
"""
PM10_ROLLING_24H_MEAN = f"""
SELECT a.state_code, a.county_code, a.site_num, a.poc, a.h AS hour_utc, a.sample_measurement,
       count(*)::BIGINT AS n_24h, avg(b.sample_measurement) AS avg_24h
FROM (SELECT *, {_HOUR('date_gmt', 'time_gmt')} AS h FROM ({_CURRENT}) c) a
JOIN (SELECT *, {_HOUR('date_gmt', 'time_gmt')} AS h FROM ({_CURRENT}) c) b
  ON a.state_code = b.state_code AND a.county_code = b.county_code AND a.site_num = b.site_num AND a.poc = b.poc
 AND b.h > a.h - INTERVAL 24 HOUR AND b.h <= a.h
WHERE a.h IS NOT NULL
GROUP BY a.state_code, a.county_code, a.site_num, a.poc, a.parameter_code, a.h, a.sample_measurement
"""
PM10_DAILY_EXCEEDANCES = f"""
WITH d AS (SELECT state_code, county_code, site_num, date_local, count(*) AS n, avg(sample_measurement) AS m
           FROM ({_CURRENT}) c GROUP BY 1, 2, 3, 4)
SELECT state_code, county_code, site_num, year(date_local)::INT AS year, count(*)::BIGINT AS n_valid_days,
       count(*) FILTER (WHERE m > 150)::BIGINT AS n_exceed_days, max(m) AS max_daily_mean
FROM d WHERE n >= 18 GROUP BY 1, 2, 3, 4
"""
PM10_STATE_YEARLY_TREND = f"""
WITH y AS (SELECT state_code, year(date_local)::INT AS year, avg(sample_measurement) AS avg_pm10,
                  count(DISTINCT (county_code, site_num))::BIGINT AS n_sites
           FROM ({_CURRENT}) c GROUP BY 1, 2),
     n AS (SELECT state_code, min(state_name) AS state_name FROM pm10_hourly GROUP BY 1)
SELECT y.state_code, y.year, n.state_name, y.avg_pm10, y.n_sites, y.avg_pm10 - p.avg_pm10 AS change
FROM y LEFT JOIN n USING (state_code) LEFT JOIN y p ON p.state_code = y.state_code AND p.year = y.year - 1
"""
PM10_TIME_CHECKS = f"""
WITH r AS (SELECT state_code, county_code, site_num, poc,
                  (epoch({_HOUR('date_local', 'time_local')}) - epoch({_HOUR('date_gmt', 'time_gmt')})) // 3600 AS off
           FROM pm10_hourly),
     c AS (SELECT state_code, county_code, site_num, poc, off, count(*) AS k FROM r WHERE off IS NOT NULL GROUP BY ALL),
     u AS (SELECT state_code, county_code, site_num, poc, arg_max(off, (k, -off)) AS usual FROM c GROUP BY ALL)
SELECT r.state_code, r.county_code, r.site_num, r.poc, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE off IS NULL)::BIGINT AS n_malformed, any_value(u.usual)::INT AS usual_offset,
       count(*) FILTER (WHERE off <> u.usual)::BIGINT AS n_other_offset
FROM r LEFT JOIN u USING (state_code, county_code, site_num, poc) GROUP BY 1, 2, 3, 4
"""
_SITES = f"""
SELECT state_code, county_code, site_num,
       min((latitude, longitude)) FILTER (WHERE latitude IS NOT NULL AND NOT isnan(latitude)
                                          AND longitude IS NOT NULL AND NOT isnan(longitude)) AS pos,
       count(*)::BIGINT AS n_readings, count(DISTINCT poc)::BIGINT AS n_monitors,
       min(date_local) AS first_day, max(date_local) AS last_day
FROM pm10_hourly GROUP BY 1, 2, 3
"""
_SITE_DIST = f"""
SELECT *, pos[1] AS latitude, pos[2] AS longitude FROM ({_SITES}) s WHERE pos IS NOT NULL
"""
PM10_NEAREST_SITES = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY {_miles()}, state_code, county_code, site_num)::INT AS rank,
         state_code, county_code, site_num, latitude, longitude, {_miles()} AS distance_miles, n_readings
  FROM ({_SITE_DIST}) s) r
WHERE rank <= 10
"""
PM10_SITES_WITHIN_RADIUS = f"""
SELECT state_code, county_code, site_num, {_miles()} AS distance_miles, n_monitors, n_readings, first_day, last_day
FROM ({_SITE_DIST}) s WHERE {_miles()} <= 5.0
"""
PM10_SITE_COVERAGE = """
SELECT state_code, county_code, site_num, poc, year(date_gmt)::INT AS year, count(*)::BIGINT AS n_rows,
       count(DISTINCT (date_gmt, time_gmt)) FILTER (WHERE sample_measurement IS NOT NULL)::BIGINT AS n_hours,
       count(DISTINCT (date_gmt, time_gmt)) FILTER (WHERE sample_measurement IS NOT NULL)
         / (CASE WHEN (any_value(year(date_gmt)) % 4 = 0 AND any_value(year(date_gmt)) % 100 <> 0)
                      OR any_value(year(date_gmt)) % 400 = 0 THEN 8784 ELSE 8760 END) AS coverage
FROM pm10_hourly GROUP BY 1, 2, 3, 4, 5
"""
PM10_HOUR_GAP_FILL = f"""
WITH o AS (
  SELECT state_code, county_code, site_num, poc, {_HOUR('date_gmt', 'time_gmt')} AS h, sample_measurement AS v
  FROM ({_CURRENT}) c
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND date_local IS NOT NULL AND year(date_local) BETWEEN 2005 AND 2008 AND {_miles()} <= 5.0),
p AS (SELECT *, lead(h) OVER w AS nh, lead(v) OVER w AS nv FROM o WHERE h IS NOT NULL
      WINDOW w AS (PARTITION BY state_code, county_code, site_num, poc ORDER BY h))
SELECT state_code, county_code, site_num, poc, h AS hour_utc, v AS value, false AS filled FROM p
UNION ALL
SELECT state_code, county_code, site_num, poc, g.hh AS hour_utc,
       v + (nv - v) * (epoch(g.hh) - epoch(h)) / (epoch(nh) - epoch(h)) AS value, true AS filled
FROM p, unnest(generate_series(h + INTERVAL 1 HOUR, nh - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS g(hh)
WHERE nh IS NOT NULL AND (epoch(nh) - epoch(h)) / 3600 - 1 BETWEEN 1 AND 6
"""
PM10_RADIUS_APP = f"""
SELECT 'The average pm10 hourly measurement within the range from 2005 to 2008 is '
       || coalesce(avg_pm10::DECIMAL(28,2)::VARCHAR, 'no readings') || '.' AS sentence
FROM ({PM10_RADIUS_MEAN}) m
"""
STREAM_PM10_LATEST = f"""
SELECT state_code, county_code, site_num, parameter_code, poc, date_gmt, time_gmt, sample_measurement, date_of_last_change
FROM ({_LATEST}) l
"""
PM10_UPSERT_CORRECTIONS = f"SELECT * EXCLUDE (n_versions) FROM ({_LATEST}) l"
_HOURLY = f"""
SELECT concat_ws('-', state_code, county_code, site_num) AS site, date_gmt, time_gmt, avg(sample_measurement) AS v
FROM ({_LATEST}) l WHERE sample_measurement IS NOT NULL AND NOT isnan(sample_measurement) GROUP BY 1, 2, 3
"""
_PLACES = """
SELECT concat_ws('-', state_code, county_code, site_num) AS site, min({'la': latitude, 'lo': longitude}) AS p FROM pm10_hourly
WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) GROUP BY 1
"""
PM10_SITE_CORRELATION = f"""
WITH h AS ({_HOURLY}), p AS ({_PLACES}),
s AS (SELECT a.site AS site_a, b.site AS site_b, count(*)::BIGINT AS n_hours,
             CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation, avg(a.v - b.v) AS mean_difference
      FROM h a JOIN h b ON a.date_gmt = b.date_gmt AND a.time_gmt = b.time_gmt AND a.site < b.site GROUP BY 1, 2)
SELECT site_a, site_b, n_hours, correlation, mean_difference,
       {_R_MILES} * 2 * asin(least(1, sqrt(pow(sin(radians(a.p.la - b.p.la) / 2), 2)
         + cos(radians(a.p.la)) * cos(radians(b.p.la)) * pow(sin(radians(a.p.lo - b.p.lo) / 2), 2)))) AS distance_miles
FROM s LEFT JOIN p a ON a.site = site_a LEFT JOIN p b ON b.site = site_b
"""
PM10_COUNTY_DAILY_AQI = f"""
WITH d AS (SELECT state_code, county_code, site_num, date_local AS day,
                  greatest(trunc(sum(sample_measurement::DECIMAL(18, 6)) / count(*)), 0) AS c
           FROM ({_LATEST}) l WHERE sample_measurement IS NOT NULL AND NOT isnan(sample_measurement) GROUP BY 1, 2, 3, 4),
i AS (SELECT *, round(CASE WHEN c <= 54 THEN c * 50 / 54 WHEN c <= 154 THEN 51 + (c - 55) * 49 / 99 WHEN c <= 254 THEN 101 + (c - 155) * 49 / 99
                           WHEN c <= 354 THEN 151 + (c - 255) * 49 / 99 WHEN c <= 424 THEN 201 + (c - 355) * 99 / 69
                           WHEN c <= 604 THEN 301 + (c - 425) * 199 / 179 ELSE 500 END)::INT AS aqi FROM d)
SELECT state_code, county_code, day, max(aqi) AS aqi, arg_min(site_num, (-aqi, site_num)) AS site_num, count(*)::BIGINT AS n_sites
FROM i GROUP BY 1, 2, 3
"""
PM10_MAP = f"""
WITH y AS (SELECT concat_ws('-', state_code, county_code, site_num) AS site, year(date_local)::INT AS year, avg(sample_measurement) AS v
           FROM ({_LATEST}) l WHERE NOT isnan(sample_measurement) AND date_local IS NOT NULL GROUP BY 1, 2),
s AS (SELECT year, v, p.la, p.lo, 0.5 / cos(radians(p.la)) AS wide FROM y JOIN ({_PLACES}) p USING (site)),
a AS (SELECT *, unnest(range(floor((la - 0.5) / 0.1)::INT, ceil((la + 0.5) / 0.1)::INT)) AS lat_no FROM s),
g AS (SELECT *, unnest(range(floor((lo - wide) / 0.1)::INT, ceil((lo + wide) / 0.1)::INT)) AS lon_no FROM a),
m AS (SELECT *, {_R_MILES} * 2 * asin(sqrt(pow(sin(radians(la - lat_no * 0.1::DOUBLE) / 2), 2)
                + cos(radians(la)) * cos(radians(lat_no * 0.1::DOUBLE)) * pow(sin(radians(lo - lon_no * 0.1::DOUBLE) / 2), 2))) AS d FROM g)
SELECT year, lat_no::INT AS lat_no, lon_no::INT AS lon_no,
       coalesce(avg(v) FILTER (WHERE d < 1e-6), sum(v / (d * d)) / sum(1 / (d * d))) AS avg_pm10, count(*)::BIGINT AS n_sites, min(d) AS nearest_miles
FROM m WHERE d <= 25 GROUP BY 1, 2, 3
"""
