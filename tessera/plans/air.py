"""Jobs over hourly PM10 readings.

Radius means (exact, and in the legacy compatible form), monthly and
site summaries, current values after corrections, rolling and daily
statistics, time-column checks, nearest sites, coverage and gap filling.

Scale notes: radius jobs put a date range and a latitude band on the raw
columns so both reach the Parquet scan as pushed filters, then compute the
exact distance. Means are exact decimal sums divided once. Per-monitor
windows are bounded by the hours of the covered span, since each monitor has
at most one current reading per hour.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.geo import EARTH_RADIUS_MILES, haversine_miles, is_number, latitude_band
from tessera.functions.numeric import EXACT_SUM, float_truncate2, truncated_mean2
from tessera.functions.time import epoch_seconds, hour_instant
from tessera.operators.merge import compact, read_merged
from tessera.operators.ranking import rows_of_groups, top_k
from tessera.sources.commits import write_committed
from tessera.sources.tables import MONITOR, PM10_HOURLY, READING_KEY, SITE, read_table

CENTRE = (37.773972, -122.43129)
RADIUS_MILES = 5.0
YEARS = (2005, 2008)


# ---------------------------------------------------------------- selection


def within_years(df: DataFrame, year_start: int, year_end: int, col: str = "date_local") -> DataFrame:
    """Rows whose date falls in [year_start, year_end]; written as a date range so it is pushed down."""
    return df.where(
        (F.col(col) >= F.make_date(F.lit(year_start), F.lit(1), F.lit(1)))
        & (F.col(col) < F.make_date(F.lit(year_end + 1), F.lit(1), F.lit(1)))
    )


def within_radius_rows(
    df: DataFrame, lat: float, lon: float, radius_miles: float, angles: str = "degrees"
) -> DataFrame:
    """Rows with usable coordinates at most ``radius_miles`` from (lat, lon), with ``distance_miles``."""
    located = df.where(is_number(F.col("latitude")) & is_number(F.col("longitude")))
    if angles == "degrees":
        lo, hi = latitude_band(lat, radius_miles)
        located = located.where(F.col("latitude").between(lo, hi))
    dist = haversine_miles(F.col("latitude"), F.col("longitude"), lat, lon, angles)
    return located.withColumn("distance_miles", dist).where(F.col("distance_miles") <= radius_miles)


def _selected(readings: DataFrame, lat, lon, radius, y1, y2, angles="degrees") -> DataFrame:
    usable = readings.where(F.col("date_local").isNotNull() & is_number(F.col("sample_measurement")))
    return within_radius_rows(within_years(usable, y1, y2), lat, lon, radius, angles)


def within_radius(
    readings: DataFrame, lat: float = CENTRE[0], lon: float = CENTRE[1], radius_miles: float = RADIUS_MILES
) -> DataFrame:
    """Every reading row within the radius, repeats kept, with its distance."""
    return within_radius_rows(readings, lat, lon, radius_miles).select(
        "state_code", "county_code", "site_num", "poc", "date_gmt", "time_gmt", "sample_measurement", "distance_miles"
    )


# ---------------------------------------------------------------- radius means


def pm10_radius_mean(
    readings: DataFrame, lat: float = CENTRE[0], lon: float = CENTRE[1], radius_miles: float = RADIUS_MILES,
    year_start: int = YEARS[0], year_end: int = YEARS[1],
) -> DataFrame:
    """The plain mean of the selected readings, cut toward zero to two decimals; null when none."""
    sel = _selected(readings, lat, lon, radius_miles, year_start, year_end)
    agg = sel.agg(
        F.sum(F.col("sample_measurement").cast(EXACT_SUM)).alias("_total"), F.count(F.lit(1)).alias("n_readings")
    )
    return agg.select(truncated_mean2("_total", "n_readings").alias("avg_pm10"), "n_readings")


def pm10_radius_mean_compat(
    readings: DataFrame, lat: float = CENTRE[0], lon: float = CENTRE[1], radius_miles: float = RADIUS_MILES,
    year_start: int = YEARS[0], year_end: int = YEARS[1],
) -> DataFrame:
    """The radius mean in its legacy form: degrees used as radians, the mean cut in
    floating point (14.0 becomes 13.99), and 0.0 when nothing is selected."""
    sel = _selected(readings, lat, lon, radius_miles, year_start, year_end, angles="radians")
    total = F.sum(F.col("sample_measurement").cast(EXACT_SUM)).cast("double")
    agg = sel.agg((total / F.count(F.lit(1))).alias("_m"), F.count(F.lit(1)).alias("n_readings"))
    return agg.select(F.coalesce(float_truncate2(F.col("_m")), F.lit(0.0)).alias("avg_pm10"), "n_readings")


def pm10_radius_yearly(
    readings: DataFrame, lat: float = CENTRE[0], lon: float = CENTRE[1], radius_miles: float = RADIUS_MILES,
    year_start: int = YEARS[0], year_end: int = YEARS[1],
) -> DataFrame:
    """The radius mean for each year of date_local with a selected reading."""
    sel = _selected(readings, lat, lon, radius_miles, year_start, year_end)
    agg = sel.groupBy(F.year("date_local").alias("year")).agg(
        F.sum(F.col("sample_measurement").cast(EXACT_SUM)).alias("_total"), F.count(F.lit(1)).alias("n_readings")
    )
    return agg.select("year", truncated_mean2("_total", "n_readings").alias("avg_pm10"), "n_readings")


def pm10_radius_monthly(
    readings: DataFrame, lat: float = CENTRE[0], lon: float = CENTRE[1], radius_miles: float = RADIUS_MILES,
    year_start: int = YEARS[0], year_end: int = YEARS[1],
) -> DataFrame:
    """The radius mean for each (year, month) of date_local with a selected reading."""
    sel = _selected(readings, lat, lon, radius_miles, year_start, year_end)
    agg = sel.groupBy(F.year("date_local").alias("year"), F.month("date_local").alias("month")).agg(
        F.sum(F.col("sample_measurement").cast(EXACT_SUM)).alias("_total"), F.count(F.lit(1)).alias("n_readings")
    )
    return agg.select("year", "month", truncated_mean2("_total", "n_readings").alias("avg_pm10"), "n_readings")


def radius_sentence(mean: DataFrame, year_start: int, year_end: int) -> DataFrame:
    """The one-line report of a radius mean."""
    value = F.coalesce(F.col("avg_pm10").cast("string"), F.lit("no readings"))
    return mean.select(
        F.concat(
            F.lit(f"The average pm10 hourly measurement within the range from {year_start} to {year_end} is "),
            value,
            F.lit("."),
        ).alias("sentence")
    )


# ---------------------------------------------------------------- current values


def pm10_latest_readings(readings: DataFrame) -> DataFrame:
    """One row per monitor and hour: the latest revision; among equal dates the largest value.

    The maximum of a struct led by (date_of_last_change, sample_measurement)
    picks the winner in one aggregate, with a map-side phase that collapses
    repeats before the shuffle. Nulls order lowest, so a null value loses.
    """
    rest = ("date_local", "time_local", "latitude", "longitude")
    best = F.max(F.struct("date_of_last_change", "sample_measurement", *rest)).alias("_b")
    agg = readings.groupBy(*READING_KEY).agg(best, F.count(F.lit(1)).alias("n_versions"))
    return agg.select(
        *READING_KEY,
        *[F.col(f"_b.{c}").alias(c) for c in rest],
        F.col("_b.sample_measurement").alias("sample_measurement"),
        F.col("_b.date_of_last_change").alias("date_of_last_change"),
        "n_versions",
    )


def _current_values(readings: DataFrame) -> DataFrame:
    return pm10_latest_readings(readings).where(F.col("sample_measurement").isNotNull())


def pm10_site_monthly_means(readings: DataFrame) -> DataFrame:
    """Per site and month of date_local: readings, mean and maximum (repeats included)."""
    usable = readings.where(is_number(F.col("sample_measurement")))
    return usable.groupBy(*SITE, F.year("date_local").alias("year"), F.month("date_local").alias("month")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("sample_measurement").alias("avg_pm10"),
        F.max("sample_measurement").alias("max_pm10"),
    )


def pm10_rolling_24h_mean(readings: DataFrame) -> DataFrame:
    """For each monitor and hour, the mean of that monitor's current values over the trailing 24 hours.

    ``hour_utc`` is the instant of the UTC hour (a zone-aware timestamp).
    """
    cur = _current_values(readings).withColumn("hour_utc", hour_instant(F.col("date_gmt"), F.col("time_gmt")))
    cur = cur.where(F.col("hour_utc").isNotNull()).withColumn("_s", epoch_seconds(F.col("hour_utc")))
    w = Window.partitionBy(*MONITOR).orderBy("_s").rangeBetween(-(24 * 3600 - 1), 0)
    return cur.select(
        *MONITOR, F.timestamp_seconds("_s").alias("hour_utc"), "sample_measurement",
        F.count("sample_measurement").over(w).alias("n_24h"),
        F.avg("sample_measurement").over(w).alias("avg_24h"),
    )


def pm10_daily_exceedances(readings: DataFrame, threshold: float = 150, min_hours: int = 18) -> DataFrame:
    """Per site and year: valid site-days (at least ``min_hours`` values), those with a mean above
    ``threshold``, and the highest valid daily mean."""
    total = F.sum(F.col("sample_measurement").cast(EXACT_SUM)).cast("double")
    daily = _current_values(readings).groupBy(*SITE, "date_local").agg(
        F.count(F.lit(1)).alias("_n"), (total / F.count(F.lit(1))).alias("_mean")
    )
    valid = daily.where(F.col("_n") >= min_hours)
    return valid.groupBy(*SITE, F.year("date_local").alias("year")).agg(
        F.count(F.lit(1)).alias("n_valid_days"),
        F.count(F.when(F.col("_mean") > threshold, 1)).alias("n_exceed_days"),
        F.max("_mean").alias("max_daily_mean"),
    )


def pm10_state_yearly_trend(readings: DataFrame) -> DataFrame:
    """Yearly mean per state, its distinct sites, and the change from the previous year."""
    cur = _current_values(readings).select(
        "state_code", "county_code", "site_num", F.year("date_local").alias("year"), "sample_measurement"
    )
    names = readings.groupBy("state_code").agg(F.min("state_name").alias("state_name"))
    yearly = cur.groupBy("state_code", "year").agg(
        F.avg("sample_measurement").alias("avg_pm10"),
        F.countDistinct("county_code", "site_num").alias("n_sites"),
    )
    prev = yearly.select("state_code", (F.col("year") + 1).alias("year"), F.col("avg_pm10").alias("_prev"))
    return (
        yearly.join(names, "state_code", "left")
        .join(prev, ["state_code", "year"], "left")
        .select(
            "state_code", F.col("year").cast("int").alias("year"), "state_name", "avg_pm10", "n_sites",
            (F.col("avg_pm10") - F.col("_prev")).alias("change"),
        )
    )


# ---------------------------------------------------------------- time checks


def _offsets(readings: DataFrame) -> DataFrame:
    local = hour_instant(F.col("date_local"), F.col("time_local"))
    gmt = hour_instant(F.col("date_gmt"), F.col("time_gmt"))
    return readings.withColumn(
        "_offset", ((epoch_seconds(local) - epoch_seconds(gmt)) / 3600).cast("int")
    )


def _usual_offsets(with_offsets: DataFrame) -> DataFrame:
    per = with_offsets.where(F.col("_offset").isNotNull()).groupBy(*MONITOR, "_offset").agg(F.count(F.lit(1)).alias("_k"))
    return per.groupBy(*MONITOR).agg(
        F.max(F.struct(F.col("_k"), (-F.col("_offset")).alias("_neg"))).alias("_m")
    ).select(*MONITOR, (-F.col("_m._neg")).cast("int").alias("usual_offset"))


def pm10_time_checks(readings: DataFrame) -> DataFrame:
    """Per monitor: rows, malformed rows, the most frequent local-minus-UTC offset, and rows off it.

    All four follow from the row counts per monitor and offset, so the table is read once.
    """
    k, offset = F.col("_k"), F.col("_offset")
    per = _offsets(readings).groupBy(*MONITOR, "_offset").agg(F.count(F.lit(1)).alias("_k"))
    sums = per.groupBy(*MONITOR).agg(
        F.sum(k).alias("n_rows"),
        F.sum(F.when(offset.isNull(), k).otherwise(0)).alias("n_malformed"),
        F.max(F.when(offset.isNotNull(), F.struct(k, (-offset).alias("_neg")))).alias("_m"),
    )
    return sums.select(
        *MONITOR, "n_rows", "n_malformed", (-F.col("_m._neg")).cast("int").alias("usual_offset"),
        (F.col("n_rows") - F.col("n_malformed") - F.coalesce("_m._k", F.lit(0))).alias("n_other_offset"),
    )


def pm10_time_quarantine(readings: DataFrame) -> DataFrame:
    """Rows with a malformed time or an offset other than their monitor's usual one, with the reason."""
    rows = _offsets(readings)
    flagged = rows.join(_usual_offsets(rows), list(MONITOR), "left").withColumn(
        "problem",
        F.when(F.col("_offset").isNull(), "malformed_time").when(F.col("_offset") != F.col("usual_offset"), "other_offset"),
    )
    return flagged.where(F.col("problem").isNotNull()).drop("_offset")


# ---------------------------------------------------------------- sites


def _site_positions(readings: DataFrame) -> DataFrame:
    """Per site: its least (latitude, longitude) pair among usable rows, all its rows, monitors and days."""
    usable = is_number(F.col("latitude")) & is_number(F.col("longitude"))
    return readings.groupBy(*SITE).agg(
        F.min(F.when(usable, F.struct("latitude", "longitude"))).alias("_pos"),
        F.count(F.lit(1)).alias("n_readings"),
        F.countDistinct("poc").alias("n_monitors"),
        F.min("date_local").alias("first_day"),
        F.max("date_local").alias("last_day"),
    ).where(F.col("_pos").isNotNull()).select(
        *SITE, F.col("_pos.latitude").alias("latitude"), F.col("_pos.longitude").alias("longitude"),
        "n_readings", "n_monitors", "first_day", "last_day",
    )


def pm10_nearest_sites(readings: DataFrame, lat: float = CENTRE[0], lon: float = CENTRE[1], k: int = 10) -> DataFrame:
    """The k sites nearest (lat, lon), ranked by distance then site identity."""
    sites = _site_positions(readings).withColumn(
        "distance_miles", haversine_miles(F.col("latitude"), F.col("longitude"), lat, lon)
    )
    ranked = top_k(sites, [F.asc("distance_miles"), *[F.asc(c) for c in SITE]], k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), *SITE, "latitude", "longitude", "distance_miles", "n_readings"
    )


def pm10_site_correlation(readings: DataFrame) -> DataFrame:
    """Every two sites that share an hour: shared hours, correlation and mean difference of their values, and their distance.

    A site's value is the exact mean of its monitors' current readings of the hour. The correlation is null for a single shared hour, and where
    either site's values are all equal. Only sites that measured in the same hour meet, and the pairs are summed up before they are shuffled.
    Hours are matched by a sorted merge: a table of repetitive readings looks small enough to broadcast by its compressed size, but its hours are not.
    """
    name = F.concat_ws("-", *SITE)
    usable = pm10_latest_readings(readings).where(is_number(F.col("sample_measurement")))
    exact = (F.sum(F.col("sample_measurement").cast(EXACT_SUM)) / F.count("*")).cast("double")
    hourly = usable.groupBy(name.alias("site"), "date_gmt", "time_gmt").agg(exact.alias("value"))
    a, b = (hourly.select("date_gmt", "time_gmt", F.col("site").alias(f"site_{s}"), F.col("value").alias(f"value_{s}")) for s in "ab")
    varied = (F.min("value_a") < F.max("value_a")) & (F.min("value_b") < F.max("value_b"))
    # Spark's own coefficient fails for values that are all equal.
    coefficient = F.try_divide(F.covar_pop("value_a", "value_b"), F.stddev_pop("value_a") * F.stddev_pop("value_b"))
    pairs = a.join(b.hint("merge"), ["date_gmt", "time_gmt"]).where("site_a < site_b").groupBy("site_a", "site_b").agg(
        F.count("*").alias("n_hours"), F.when(varied, coefficient).alias("correlation"),
        F.avg(F.col("value_a") - F.col("value_b")).alias("mean_difference"),
    )
    places = _site_positions(readings).select(name.alias("site"), "latitude", "longitude")
    for s in "ab":
        pairs = pairs.join(places.toDF(f"site_{s}", f"lat_{s}", f"lon_{s}"), f"site_{s}", "left")
    miles = haversine_miles(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return pairs.select("site_a", "site_b", "n_hours", "correlation", "mean_difference", miles.alias("distance_miles"))


def _grid_around(sites: DataFrame, step: float, radius_miles: float) -> DataFrame:
    """``sites`` with lat_no and lon_no of every grid point that can lie within the radius, and a few more.

    One latitude at a time: the haversine formula, solved for the difference in longitude, gives how far a latitude's points reach. Around a pole that is
    all of them, and across the 180th meridian they go on at the other side.
    """
    low, high = latitude_band(0.0, radius_miles)
    top, side = int(90 / step + 1e-9), int(180 / step + 1e-9)
    first, last = F.ceil((F.col("latitude") + low) / step), F.floor((F.col("latitude") + high) / step)
    first, last = F.greatest(first, F.lit(-top)).cast("int"), F.least(last, F.lit(top)).cast("int")
    rows = sites.where(first <= last).withColumn("lat_no", F.explode(F.sequence(first, last)))
    # Cells of one year and latitude stay together from here on, so a fine grid is spread over all tasks without shuffling its points.
    rows = rows.repartition(int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions")), "year", "lat_no")
    lat, at = F.radians("latitude"), F.radians(F.col("lat_no") * step)
    # Slightly more, since near the poles the smallest rounding turns into many degrees of longitude.
    reach = math.sin(min(math.pi, radius_miles / EARTH_RADIUS_MILES) / 2) ** 2 + 1e-12
    share = F.try_divide(F.lit(reach) - F.pow(F.sin((lat - at) / 2), 2), F.cos(lat) * F.cos(at))
    width = F.when(share < 1, F.degrees(2 * F.asin(F.sqrt(F.greatest(share, F.lit(0.0)))))).otherwise(180.0) + 1e-4

    def numbers(turn: int) -> Column:
        centre = F.col("longitude") + turn
        start = F.greatest(F.ceil((centre - width) / step), F.lit(-side)).cast("int")
        end = F.least(F.floor((centre + width) / step), F.lit(side)).cast("int")
        return F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<int>"))

    return rows.withColumn("lon_no", F.explode(F.array_distinct(F.concat(*[numbers(turn) for turn in (-360, 0, 360)]))))


def pm10_map(readings: DataFrame, step: float = 0.1, radius_miles: float = 25.0) -> DataFrame:
    """Each year's PM10 at the points of a regular grid, from the sites within ``radius_miles``.

    Points lie at whole multiples of ``step`` degrees. A site's value is the mean of its current readings of the year. Nearer sites count more, by the inverse square of
    their distance; sites on the point itself (within two millimetres) leave the others out. Points without a site in reach have no row.
    """
    usable = pm10_latest_readings(readings).where(is_number(F.col("sample_measurement")) & F.col("date_local").isNotNull())
    exact = (F.sum(F.col("sample_measurement").cast(EXACT_SUM)) / F.count("*")).cast("double")
    yearly = usable.groupBy(*SITE, F.year("date_local").alias("year")).agg(exact.alias("value"))
    placed = yearly.join(_site_positions(readings).select(*SITE, "latitude", "longitude"), list(SITE)).drop(*SITE)
    miles = haversine_miles(F.col("latitude"), F.col("longitude"), F.col("lat_no") * step, F.col("lon_no") * step)
    near = _grid_around(placed, step, radius_miles).withColumn("miles", miles).where(F.col("miles") <= radius_miles)
    on, value = F.col("miles") < 1e-6, F.col("value")
    weight = F.when(~on, 1 / (F.col("miles") * F.col("miles")))
    points = near.groupBy("year", "lat_no", "lon_no").agg(
        F.avg(F.when(on, value)).alias("here"), F.min(F.when(on, value)).alias("here_low"), F.max(F.when(on, value)).alias("here_high"),
        (F.sum(value * weight) / F.sum(weight)).alias("around"), F.min(value).alias("low"), F.max(value).alias("high"),
        F.count("*").alias("n_sites"), F.min("miles").alias("nearest_miles"),
    )
    # Rounding must not carry a mean past the values it is made from.
    mean = F.greatest(F.coalesce("here_low", "low"), F.least(F.coalesce("here_high", "high"), F.coalesce("here", "around")))
    return points.select("year", "lat_no", "lon_no", mean.alias("avg_pm10"), "n_sites", "nearest_miles")


# PM10 concentrations and the air quality index over each range, both ends included.
AQI_RANGES = ((0, 54, 0, 50), (55, 154, 51, 100), (155, 254, 101, 150), (255, 354, 151, 200), (355, 424, 201, 300), (425, 604, 301, 500))


def air_quality_index(concentration: str) -> Column:
    """The index of a column of whole concentrations: linear within each range, rounded; 0 below all ranges, 500 above them."""
    cases = [
        # Twice the exact value plus one, halved, rounds without floating point.
        f"WHEN {concentration} <= {high} THEN {index} + (2 * ({concentration} - {low}) * {top - index} + {high - low}) div {2 * (high - low)}"
        for low, high, index, top in AQI_RANGES
    ]
    return F.expr(f"CAST(CASE WHEN {concentration} < 0 THEN 0 {' '.join(cases)} ELSE 500 END AS INT)")


def pm10_county_daily_aqi(readings: DataFrame) -> DataFrame:
    """Per county and local day: the highest index among its sites, the site that has it (the least of equal ones), and the sites with a reading.

    A site's concentration is the exact mean of its current readings of the day, cut to a whole number.
    """
    usable = pm10_latest_readings(readings).where(is_number(F.col("sample_measurement")))
    daily = usable.groupBy(*SITE, F.col("date_local").alias("day")).agg(
        F.sum(F.col("sample_measurement").cast(EXACT_SUM)).alias("total"), F.count("*").alias("n")
    )
    indexed = daily.withColumn("mean", F.expr("total div n")).withColumn("aqi", air_quality_index("mean"))
    worst = F.min(F.struct((-F.col("aqi")).alias("below"), "site_num")).alias("worst")
    county = indexed.groupBy("state_code", "county_code", "day").agg(worst, F.count("*").alias("n_sites"))
    return county.select("state_code", "county_code", "day", (-F.col("worst.below")).alias("aqi"), "worst.site_num", "n_sites")


def pm10_sites_within_radius(
    readings: DataFrame, lat: float = CENTRE[0], lon: float = CENTRE[1], radius_miles: float = RADIUS_MILES
) -> DataFrame:
    """Sites at most ``radius_miles`` from (lat, lon) with their period and reading counts."""
    sites = _site_positions(readings).withColumn(
        "distance_miles", haversine_miles(F.col("latitude"), F.col("longitude"), lat, lon)
    )
    return sites.where(F.col("distance_miles") <= radius_miles).select(
        *SITE, "distance_miles", "n_monitors", "n_readings", "first_day", "last_day"
    )


def pm10_site_coverage(readings: DataFrame) -> DataFrame:
    """Per monitor and UTC year: rows, distinct hours with a value, and the share of the year's hours."""
    agg = readings.groupBy(*MONITOR, F.year("date_gmt").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.when(F.col("sample_measurement").isNotNull(), F.struct("date_gmt", "time_gmt"))).alias("n_hours"),
    )
    hours_in_year = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31))) * 24
    return agg.select(
        *MONITOR, F.col("year").cast("int").alias("year"), "n_rows", "n_hours",
        (F.col("n_hours") / hours_in_year).alias("coverage"),
    )


def approx_pm10_site_percentiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 98th percentile per site and year, with the exact reading count."""
    usable = readings.where(is_number(F.col("sample_measurement")))
    agg = usable.groupBy(*SITE, F.year("date_local").alias("year")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.percentile_approx("sample_measurement", F.array(F.lit(0.5), F.lit(0.98)), accuracy).alias("_p"),
    )
    return agg.select(
        *SITE, F.col("year").cast("int").alias("year"), "n_readings",
        F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p98"),
    )


def pm10_hour_gap_fill(
    readings: DataFrame, lat: float = CENTRE[0], lon: float = CENTRE[1], radius_miles: float = RADIUS_MILES,
    year_start: int = YEARS[0], year_end: int = YEARS[1], max_gap_hours: int = 6,
) -> DataFrame:
    """Each monitor's hourly series in the radius and years, with gaps of up to ``max_gap_hours``
    missing hours filled by linear interpolation between the neighbouring readings."""

    def selected(rows: DataFrame) -> DataFrame:
        return within_radius_rows(within_years(rows.where(F.col("date_local").isNotNull()), year_start, year_end), lat, lon, radius_miles)

    # The kept version decides, so all versions of the hours with any version selected are compared, and no others.
    sel = selected(_current_values(rows_of_groups(readings, selected(readings), READING_KEY)))
    obs = sel.withColumn("hour_utc", hour_instant(F.col("date_gmt"), F.col("time_gmt"))).where(F.col("hour_utc").isNotNull())
    obs = obs.select(*MONITOR, "hour_utc", F.col("sample_measurement").alias("value"), epoch_seconds(F.col("hour_utc")).alias("_s"))
    w = Window.partitionBy(*MONITOR).orderBy("_s")
    paired = obs.select("*", F.lead("_s").over(w).alias("_ns"), F.lead("value").over(w).alias("_nv"))
    missing = (F.col("_ns") - F.col("_s")) / 3600 - 1
    gaps = paired.where((missing >= 1) & (missing <= max_gap_hours))
    hours = F.sequence(F.col("_s") + 3600, F.col("_ns") - 3600, F.lit(3600).cast("long"))
    slope = (F.col("_nv") - F.col("value")) / (F.col("_ns") - F.col("_s"))
    filled = gaps.select(*MONITOR, "_s", "value", slope.alias("_slope"), F.explode(hours).alias("_h")).select(
        *MONITOR,
        F.timestamp_seconds("_h").alias("hour_utc"),
        (F.col("value") + F.col("_slope") * (F.col("_h") - F.col("_s"))).alias("value"),
        F.lit(True).alias("filled"),
    )
    observed = obs.select(*MONITOR, F.timestamp_seconds("_s").alias("hour_utc"), "value", F.lit(False).alias("filled"))
    return observed.unionByName(filled)


# ---------------------------------------------------------------- runners over a tables folder


def _r(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, PM10_HOURLY)


def run_pm10_radius_mean(spark, d):
    return pm10_radius_mean(_r(spark, d))


def run_pm10_radius_mean_compat(spark, d):
    return pm10_radius_mean_compat(_r(spark, d))


def run_pm10_radius_yearly(spark, d):
    return pm10_radius_yearly(_r(spark, d))


def run_pm10_radius_monthly(spark, d):
    return pm10_radius_monthly(_r(spark, d))


def run_within_radius(spark, d):
    return within_radius(_r(spark, d))


def run_pm10_latest_readings(spark, d):
    return pm10_latest_readings(_r(spark, d))


def run_pm10_site_monthly_means(spark, d):
    return pm10_site_monthly_means(_r(spark, d))


def run_pm10_rolling_24h_mean(spark, d):
    return pm10_rolling_24h_mean(_r(spark, d))


def run_pm10_daily_exceedances(spark, d):
    return pm10_daily_exceedances(_r(spark, d))


def run_pm10_state_yearly_trend(spark, d):
    return pm10_state_yearly_trend(_r(spark, d))


def run_pm10_time_checks(spark, d):
    """Write the rows that break the time rules to a new quarantine folder and return the per-monitor summary."""
    from tessera.session import fresh_dir

    r = _r(spark, d)
    pm10_time_quarantine(r).write.parquet(fresh_dir(spark, "pm10-time-quarantine"))
    return pm10_time_checks(r)


def run_pm10_nearest_sites(spark, d):
    return pm10_nearest_sites(_r(spark, d))


def run_pm10_site_correlation(spark, d):
    return pm10_site_correlation(_r(spark, d))


def run_pm10_map(spark, d):
    return pm10_map(_r(spark, d))


def run_pm10_county_daily_aqi(spark, d):
    return pm10_county_daily_aqi(_r(spark, d))


def run_pm10_sites_within_radius(spark, d):
    return pm10_sites_within_radius(_r(spark, d))


def run_pm10_site_coverage(spark, d):
    return pm10_site_coverage(_r(spark, d))


def run_approx_pm10_site_percentiles(spark, d):
    return approx_pm10_site_percentiles(_r(spark, d))


def run_pm10_hour_gap_fill(spark, d):
    return pm10_hour_gap_fill(_r(spark, d))


def run_pm10_radius_app(spark, d):
    """The application's report for the default centre, radius and years over the folder's table."""
    from tessera.apps.pm10_radius import parse_args, radius_report
    from tessera.sources.tables import table_path

    args = parse_args([table_path(d, PM10_HOURLY), str(CENTRE[0]), str(CENTRE[1]), str(RADIUS_MILES), str(YEARS[0]), str(YEARS[1])])
    return radius_report(spark, args)


# ---------------------------------------------------------------- merging corrections

READING_COLUMNS = (*READING_KEY, "date_local", "time_local", "latitude", "longitude", "sample_measurement", "date_of_last_change")
READING_WINNER = ("date_of_last_change", "sample_measurement")


def merge_readings(target: str, batch: DataFrame, batch_id: str) -> bool:
    """Merge new and corrected readings into the table at ``target`` keyed by monitor and hour.

    A batch is appended as it is; one whose id is already recorded is skipped, and False returned.
    """
    return write_committed(batch.select(*READING_COLUMNS), target, batch_id)


def read_merged_readings(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of a readings table written by ``merge_readings``.

    The rule is that of ``pm10_latest_readings``: the latest revision wins, then the largest value.
    """
    return read_merged(spark, target, READING_KEY, READING_WINNER)


def compact_readings(spark: SparkSession, target: str) -> bool:
    """Keep only current rows of a readings table, so that later reads are faster."""
    return compact(spark, target, READING_KEY, READING_WINNER)
