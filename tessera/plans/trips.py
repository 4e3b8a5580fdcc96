"""Jobs over taxi trip records.

Earnings per minute, path constraints over community areas and time windows,
route reconstruction, deduplication of re-sent records, demand and flow
summaries, shifts and idle gaps, data checks, a fare model and area graphs.

Scale notes: one taxi holds about a tenth of all rows, so per-taxi sums are
hash aggregates with a map-side phase, and per-taxi ordered work (idle gaps,
shifts) goes through the range-sliced operators of ``operators.ranking``
rather than a window over the whole taxi. Window filters are written on the
raw timestamp columns as well, so they reach the Parquet scan as pushed
filters before epoch seconds are computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.geo import is_number
from tessera.functions.numeric import cents, rate_per_minute
from tessera.functions.time import epoch_seconds, hour_floor, ntz_literal, utc_seconds
from tessera.operators.merge import compact, read_merged
from tessera.operators.ranking import SLICE, join_null_safe, rank_within, rows_of_groups, slice_in_order, top_k, with_previous, with_sums_before
from tessera.session import checkpointed
from tessera.sources.commits import write_committed
from tessera.sources.tables import TAXI_TRIPS, read_table, trip_legs

DEFAULT_WINDOW = ("2016-12-07 01:30:00", "2016-12-07 03:30:00")
DEFAULT_AREA = 8
DEFAULT_VIA = (8, 8)
TRIP_COLUMNS = (
    "unique_key", "taxi_id", "trip_start_timestamp", "trip_end_timestamp", "trip_seconds", "trip_miles",
    "pickup_community_area", "dropoff_community_area", "fare", "tips", "tolls", "extras", "trip_total",
    "payment_type", "company", "pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude",
)


def _window(t1, t2) -> tuple[int, int]:
    return utc_seconds(t1), utc_seconds(t2)


def _exact_sum(c: str) -> Column:
    """Sum of a dollar column over exact cents, returned as double (order-independent)."""
    return F.sum(cents(F.col(c))).cast("double")


# ---------------------------------------------------------------- earnings


def taxi_dollars_per_minute(trips: DataFrame) -> DataFrame:
    """Each taxi's total dollars over its total trip minutes; 0.0 when its seconds sum to 0."""
    sums = (
        trips.where(F.col("taxi_id").isNotNull() & F.col("trip_total").isNotNull() & F.col("trip_seconds").isNotNull())
        .groupBy("taxi_id")
        .agg(F.sum(cents(F.col("trip_total"))).alias("dollars"), F.sum("trip_seconds").alias("seconds"))
    )
    return sums.select("taxi_id", rate_per_minute(F.col("dollars"), F.col("seconds")).alias("dollars_per_minute"))


def taxi_rate_stats(trips: DataFrame) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of the per-taxi rates, in one row."""
    r = F.col("dollars_per_minute")
    return taxi_dollars_per_minute(trips).agg(
        F.count(F.lit(1)).alias("n_taxis"),
        F.min(r).alias("min_rate"),
        F.max(r).alias("max_rate"),
        F.avg(r).alias("mean_rate"),
        F.stddev_samp(r).alias("stddev_rate"),
    )


def taxi_rate_culprits(trips: DataFrame, max_rate: float = 3.0) -> DataFrame:
    """For each taxi that earns more than ``max_rate`` dollars a minute in total, the fewest records without which it does not.

    A record's excess is its total less what its minutes may earn, so a taxi is plausible when its excesses sum to 0 or less, and the culprits are its
    records with the largest ones (then by key, then the larger total) until the rest is plausible. All of this is exact: sums are
    over sixty times the excess, in decimals. Every record counts on its own; copies are counted first and listed one by one.
    ``max_rate`` has six decimals at most.
    """
    total, seconds = F.col("trip_total"), F.col("trip_seconds")
    usable = trips.where(F.col("taxi_id").isNotNull() & is_number(total) & (F.abs(total) < float("inf")) & seconds.isNotNull())
    allowed = F.lit(str(max_rate)).cast("decimal(12,6)") * seconds.cast("decimal(19,0)")
    over = (total.cast("decimal(20,2)") * F.lit(60) - allowed).cast("decimal(32,6)")
    rows = usable.select("taxi_id", "unique_key", "trip_total", "trip_seconds", over.alias("over"))
    suspects = rows.groupBy("taxi_id").agg(F.sum("over").alias("taxi_over")).where("taxi_over > 0")
    # Removing a record without an excess never helps.
    counted = rows.where("over > 0").groupBy(*rows.columns).agg(F.count("*").alias("copies")).join(suspects, "taxi_id")
    counted = counted.withColumn("copies_over", (F.col("over") * F.col("copies")).cast("decimal(38,6)"))
    order = [F.desc("over"), F.asc("unique_key"), F.desc("trip_total")]
    placed = with_sums_before(counted, ["taxi_id"], order, ["copies", "copies_over"])
    placed = placed.withColumn("rest", F.col("taxi_over") - F.col("before_copies_over")).where("rest > 0")
    needed = F.least("copies", F.expr("rest div over + IF(rest % over > 0, 1, 0)"))
    culprits = placed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), needed)))
    return culprits.select(
        "taxi_id", (F.col("before_copies") + F.col("copy")).cast("int").alias("rank"), "unique_key", "trip_total", "trip_seconds",
        (F.col("over").cast("double") / 60).alias("excess"),
    )


def approx_taxi_rate_quantiles(
    trips: DataFrame,
    probabilities: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate quantiles of the per-taxi rate; each value is one of the rates within the rank error."""
    accuracy = int(-(-1 // rank_error))
    probs = [float(p) for p in probabilities]
    q = taxi_dollars_per_minute(trips).agg(
        F.percentile_approx("dollars_per_minute", F.array(*[F.lit(p) for p in probs]), accuracy).alias("v")
    )
    # One row per probability even when there are no rates (the value is then null).
    return q.select(F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("i", "p"), "v").select(
        "p", F.element_at("v", F.col("i") + 1).alias("value")
    )


def sampled_trip_stats(
    trips: DataFrame, fraction: float = 0.01, seed: int = 42,
    row_id: Sequence[str] = ("_metadata.file_path", "_metadata.row_index"),
) -> DataFrame:
    """Estimated trips, mean fare and mean duration per pickup area from a Bernoulli sample.

    A row is drawn by a hash of the seed and ``row_id``, by default its place in its file, so a seed
    draws the same rows however the input is split over tasks.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in row_id]), F.lit(1 << 40))
    return (
        trips.where(draw < int(fraction * (1 << 40)))
        .groupBy(F.col("pickup_community_area").alias("pickup_area"))
        .agg(
            (F.count(F.lit(1)) / F.lit(fraction)).alias("est_trips"),
            F.avg("fare").alias("mean_fare"),
            F.avg("trip_seconds").cast("double").alias("mean_seconds"),
        )
    )


# ---------------------------------------------------------------- areas and windows


def _touches_window_raw(t1: int, t2: int) -> Column:
    """The window test on raw timestamps, which Parquet can use to skip row groups.

    The upper bound is one second wider, since times compare as whole seconds.
    """
    lo, hi = ntz_literal(t1), ntz_literal(t2 + 1)
    start, end = F.col("trip_start_timestamp"), F.col("trip_end_timestamp")
    return ((start >= lo) & (start < hi)) | ((end >= lo) & (end < hi))


def passes(area: int, t1: int, t2: int) -> Column:
    """A leg touches ``area`` by either end and either end's time lies in [t1, t2]."""
    at_area = (F.col("pickup_area") == area) | (F.col("dropoff_area") == area)
    in_time = F.col("pickup_ts").between(t1, t2) | F.col("dropoff_ts").between(t1, t2)
    return at_area & in_time


def _window_legs(trips: DataFrame, areas: Sequence[int], t1: int, t2: int) -> DataFrame:
    """Legs touching any of ``areas`` within [t1, t2]."""
    raw_area = F.col("pickup_community_area").isin(list(areas)) | F.col("dropoff_community_area").isin(list(areas))
    legs = trip_legs(trips.where(_touches_window_raw(t1, t2) & raw_area))
    any_pass = F.lit(False)
    for a in areas:
        any_pass = any_pass | passes(a, t1, t2)
    return legs.where(any_pass)


def trips_in_area_window(trips: DataFrame, area: int = DEFAULT_AREA, t1=DEFAULT_WINDOW[0], t2=DEFAULT_WINDOW[1]) -> DataFrame:
    """Every complete trip row touching ``area`` within the window by either end, repeats kept."""
    lo, hi = _window(t1, t2)
    return _window_legs(trips, [area], lo, hi).select(
        "unique_key", "taxi_id", "pickup_ts", "dropoff_ts", "pickup_area", "dropoff_area"
    )


def taxis_visiting_all_areas(
    trips: DataFrame, start_area: int = DEFAULT_AREA, via: Sequence[int] = DEFAULT_VIA,
    t1=DEFAULT_WINDOW[0], t2=DEFAULT_WINDOW[1],
) -> DataFrame:
    """Taxis with a passing trip for the start area and for every distinct via area, in any order.

    One aggregate with a boolean per area replaces a chain of self-joins.
    """
    lo, hi = _window(t1, t2)
    areas = list(dict.fromkeys([start_area, *via]))
    legs = _window_legs(trips, areas, lo, hi)
    flags = [F.max(passes(a, lo, hi)).alias(f"_a{i}") for i, a in enumerate(areas)]
    every = F.lit(True)
    for i in range(len(areas)):
        every = every & F.col(f"_a{i}")
    return legs.groupBy("taxi_id").agg(*flags).where(every).select("taxi_id")


def taxi_routes(
    trips: DataFrame, start_area: int = DEFAULT_AREA, via: Sequence[int] = DEFAULT_VIA,
    t1=DEFAULT_WINDOW[0], t2=DEFAULT_WINDOW[1], legs: str = "all",
) -> DataFrame:
    """The ordered legs of each qualifying taxi within the window.

    ``legs="all"``: trips passing the start area or any via area, counted once.
    ``legs="last_area"``: the legacy merge, which keeps only trips passing the
    last via area, counted once; with no via areas, every trip passing the
    start area, repeats kept.
    """
    lo, hi = _window(t1, t2)
    taxis = taxis_visiting_all_areas(trips, start_area, via, t1, t2)
    if legs == "all":
        chosen = _window_legs(trips, list(dict.fromkeys([start_area, *via])), lo, hi).distinct()
    elif legs == "last_area":
        if via:
            chosen = _window_legs(trips, [via[-1]], lo, hi).distinct()
        else:
            chosen = _window_legs(trips, [start_area], lo, hi)
    else:
        raise ValueError(f"unknown legs {legs!r}; use all or last_area")
    route = chosen.join(taxis, "taxi_id", "left_semi")
    # Identical legs are counted first, so copies never pile up in one task, then numbered in range
    # slices: a busy taxi can have very many legs even inside a short window.
    cols = ["taxi_id", "unique_key", "pickup_ts", "dropoff_ts", "pickup_area", "dropoff_area"]
    grouped = route.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    order = ["pickup_ts", "dropoff_ts", "unique_key", "pickup_area", "dropoff_area"]
    return rank_within(grouped, ["taxi_id"], order, name="seq", copies="_copies").select(
        "taxi_id", "seq", "pickup_area", "pickup_ts", "dropoff_area", "dropoff_ts"
    )


def _visit_runs(legs: DataFrame) -> DataFrame:
    """A taxi's visits as runs: the c copies of one trip version give a run of c pickups and a run of c
    dropoffs.

    Copies are counted by an aggregate (combined before the shuffle), so a
    trip repeated very many times is one row. ``run`` orders runs as the
    visits are ordered: by pickup time, dropoff time, key, then pickups before
    dropoffs; versions tied on key and times follow their areas.
    """
    versions = legs.groupBy("taxi_id", "pickup_ts", "dropoff_ts", "unique_key", "pickup_area", "dropoff_area").agg(
        F.count(F.lit(1)).alias("c")
    )
    stops = F.array(
        F.struct(F.lit(0).alias("kind"), F.col("pickup_area").alias("area"), F.col("pickup_ts").alias("ts")),
        F.struct(F.lit(1).alias("kind"), F.col("dropoff_area").alias("area"), F.col("dropoff_ts").alias("ts")),
    )
    return versions.select("*", F.explode(stops).alias("s")).select(
        "taxi_id",
        F.struct("pickup_ts", "dropoff_ts", "unique_key", F.col("s.kind").alias("kind"), "pickup_area", "dropoff_area").alias("run"),
        F.col("s.kind").alias("kind"),
        F.col("s.area").alias("area"),
        F.col("s.ts").alias("ts"),
        "c",
    )


def taxis_matching_path(
    trips: DataFrame, start_area: int = DEFAULT_AREA, start_window=DEFAULT_WINDOW, via: Sequence[int] = DEFAULT_VIA,
    end_area: int = DEFAULT_AREA, end_window=DEFAULT_WINDOW,
) -> DataFrame:
    """Taxis whose ordered visits contain: a pickup in the start area in the start window, then each
    via area in order, then a dropoff in the end area in the end window.

    Taking the earliest possible visit at every step decides a subsequence
    match. The position reached is kept per taxi as (run, copy used, run
    length): the next visit is another copy of the same run when one is left
    and its area fits, otherwise the first later run in the step's area. Each
    step is one inner join with that per-taxi position and a per-taxi minimum;
    no taxi's visits are ever gathered into one list. Visits follow pickup
    time, so trips that start before the start window are never read.
    """
    s1, s2 = _window(*start_window)
    e1, e2 = _window(*end_window)
    areas = list(dict.fromkeys([start_area, *via, end_area]))
    runs = _visit_runs(trip_legs(trips.where(
        (F.col("pickup_community_area").isin(areas) | F.col("dropoff_community_area").isin(areas))
        & (F.col("trip_start_timestamp") >= ntz_literal(s1))
    )))
    at = (
        runs.where((F.col("kind") == 0) & (F.col("area") == start_area) & F.col("ts").between(s1, s2))
        .groupBy("taxi_id")
        .agg(F.min(F.struct("run", F.lit(1).alias("j"), "c")).alias("_m"))
        .select("taxi_id", "_m.*")
    )
    for area in via:
        candidates = runs.where(F.col("area") == area).select("taxi_id", F.col("run").alias("_run"), F.col("c").alias("_c"))
        again = (F.col("_run") == F.col("run")) & (F.col("j") < F.col("c"))
        copy = F.when(again, F.col("j") + 1).otherwise(F.lit(1))
        at = (
            candidates.join(at, "taxi_id")
            .where((F.col("_run") > F.col("run")) | again)
            .groupBy("taxi_id")
            .agg(F.min(F.struct(F.col("_run").alias("run"), copy.alias("j"), F.col("_c").alias("c"))).alias("_m"))
            .select("taxi_id", "_m.*")
        )
    final = runs.where((F.col("kind") == 1) & (F.col("area") == end_area) & F.col("ts").between(e1, e2))
    joined = final.select("taxi_id", F.col("run").alias("_end")).join(at, "taxi_id")
    same_run_left = (F.col("_end") == F.col("run")) & (F.col("j") < F.col("c"))
    return joined.where((F.col("_end") > F.col("run")) | same_run_left).select("taxi_id").distinct()


def route_for_trip_keys(trips: DataFrame, keys: DataFrame | Sequence[str]) -> DataFrame:
    """The (area, time) stops of the listed trips, numbered per taxi in visit order."""
    if not isinstance(keys, DataFrame):
        spark = trips.sparkSession
        keys = spark.createDataFrame([(k,) for k in keys], "unique_key string")
    legs = trip_legs(trips).join(keys.select("unique_key").distinct(), "unique_key", "left_semi").distinct()
    stops = F.array(
        F.struct(F.lit(0).alias("kind"), F.col("pickup_area").alias("area"), F.col("pickup_ts").alias("ts")),
        F.struct(F.lit(1).alias("kind"), F.col("dropoff_area").alias("area"), F.col("dropoff_ts").alias("ts")),
    )
    exploded = legs.select("*", F.explode(stops).alias("s")).select(
        "taxi_id", "pickup_ts", "dropoff_ts", "unique_key", "pickup_area", "dropoff_area",
        F.col("s.kind").alias("kind"), F.col("s.area").alias("area"), F.col("s.ts").alias("ts"),
    )
    # The listed keys may cover a taxi's whole history, so stops are numbered in range slices.
    order = ["pickup_ts", "dropoff_ts", "unique_key", "kind", "pickup_area", "dropoff_area"]
    return rank_within(exploded, ["taxi_id"], order, name="seq").select("taxi_id", "seq", "area", "ts")


def trips_by_taxi(trips: DataFrame) -> DataFrame:
    """Each taxi's whole trip history as one time-ordered list of legs.

    The list of a taxi holds all its trips, so its size grows with the data;
    prefer ``taxi_routes`` or windowed jobs where a bounded result is enough.
    """
    return _leg_lists(trip_legs(trips), "taxi_id")


def taxi_trips_by_day(trips: DataFrame) -> DataFrame:
    """Each taxi's trips of one day (by pickup time) as one time-ordered list of legs: lists that stay small on any table."""
    return _leg_lists(trip_legs(trips).withColumn("day", F.timestamp_seconds("pickup_ts").cast("timestamp_ntz").cast("date")), "taxi_id", "day")


def _leg_lists(legs: DataFrame, *keys: str) -> DataFrame:
    leg = F.struct("pickup_ts", "dropoff_ts", "unique_key", "pickup_area", "dropoff_area")
    fields = ("unique_key", "pickup_ts", "dropoff_ts", "pickup_area", "dropoff_area")
    grouped = legs.groupBy(*keys).agg(F.sort_array(F.collect_list(leg)).alias("_legs"))
    return grouped.select(
        *keys, F.size("_legs").cast("long").alias("n_legs"),
        F.transform("_legs", lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias("legs"),
    )


# ---------------------------------------------------------------- current records


def taxi_trips_latest(trips: DataFrame, *columns: str) -> DataFrame:
    """One row per unique_key: the version with the largest trip_total, then tips (nulls lowest).

    The maximum of a struct led by (trip_total, tips) picks the winner in one
    aggregate with a map-side phase; remaining columns break ties
    deterministically. With ``columns``, only these are read and returned.
    """
    wanted = columns or TRIP_COLUMNS
    others = [c for c in wanted if c not in ("unique_key", "trip_total", "tips")]
    best = F.max(F.struct("trip_total", "tips", *others)).alias("_best")
    latest = trips.groupBy("unique_key").agg(best, F.count(F.lit(1)).alias("n_versions"))
    found = latest.select("unique_key", "_best.*", "n_versions")
    return found.select(*wanted) if columns else found.select(*TRIP_COLUMNS, "n_versions")


def taxi_area_flows(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration between each pickup and dropoff area."""
    t = taxi_trips_latest(trips, "trip_seconds", "pickup_community_area", "dropoff_community_area", "trip_total").where(
        F.col("pickup_community_area").isNotNull() & F.col("dropoff_community_area").isNotNull()
    )
    return t.groupBy(
        F.col("pickup_community_area").alias("pickup_area"), F.col("dropoff_community_area").alias("dropoff_area")
    ).agg(
        F.count(F.lit(1)).alias("n_trips"), _exact_sum("trip_total").alias("revenue"),
        F.avg("trip_seconds").cast("double").alias("mean_seconds"),
    )


def taxi_hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips and revenue per pickup area and start hour (null areas grouped together)."""
    t = taxi_trips_latest(trips, "trip_start_timestamp", "pickup_community_area", "trip_total")
    return t.groupBy(
        F.col("pickup_community_area").alias("pickup_area"),
        hour_floor(F.col("trip_start_timestamp")).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_trips"), _exact_sum("trip_total").alias("revenue"))


def taxi_demand_forecast(trips: DataFrame, days: int = 7, weeks: int = 4) -> DataFrame:
    """Expected trips of every area and hour of the ``days`` days after the data: the mean of that weekday's last ``weeks`` dates.

    The last dates are whole weeks, so they hold each weekday equally often, and an hour without trips is 0 by being absent from the sums. The
    calendar has every area for every hour, quiet ones included.
    """
    demand = checkpointed(taxi_hourly_demand(trips).where(F.col("pickup_area").isNotNull()).select("pickup_area", "hour", "n_trips"))
    last = demand.agg(F.max(F.to_date("hour")).alias("day")).first().day
    if last is None:
        return demand.select("pickup_area", "hour", F.col("n_trips").cast("double").alias("expected_trips"))
    age = F.datediff(F.lit(last), F.to_date("hour"))
    past = demand.where(age < 7 * weeks).groupBy("pickup_area", (age % 7).alias("age"), F.hour("hour").alias("clock")).agg(F.sum("n_trips").alias("n"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")
    calendar = demand.select("pickup_area").distinct().select("pickup_area", ahead).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("clock"))
    calendar = calendar.withColumn("age", (7 - F.col("ahead") % 7) % 7)
    hour = F.timestamp_add("HOUR", F.col("ahead") * 24 + F.col("clock"), F.lit(last).cast("timestamp_ntz"))
    return calendar.join(past, ["pickup_area", "age", "clock"], "left").select(
        "pickup_area", hour.alias("hour"), (F.coalesce("n", F.lit(0)) / weeks).alias("expected_trips")
    )


def taxi_company_stats(trips: DataFrame) -> DataFrame:
    """Per company: taxis, trips, revenue, tip share and earnings per minute."""
    t = taxi_trips_latest(trips, "taxi_id", "trip_seconds", "fare", "tips", "trip_total", "company")
    both = F.col("tips").isNotNull() & F.col("fare").isNotNull()
    timed = F.col("trip_total").isNotNull() & F.col("trip_seconds").isNotNull()
    agg = t.groupBy("company").agg(
        F.countDistinct("taxi_id").alias("n_taxis"),
        F.count(F.lit(1)).alias("n_trips"),
        _exact_sum("trip_total").alias("revenue"),
        F.sum(F.when(both, cents(F.col("tips")))).alias("_tips"),
        F.sum(F.when(both, cents(F.col("fare")))).alias("_fare"),
        F.sum(F.when(timed, cents(F.col("trip_total")))).alias("_dollars"),
        F.sum(F.when(timed, F.col("trip_seconds"))).alias("_seconds"),
    )
    return agg.select(
        "company", "n_taxis", "n_trips", "revenue",
        F.when(F.col("_fare") != 0, F.col("_tips").cast("double") / F.col("_fare").cast("double")).alias("tip_share"),
        F.when(F.col("_seconds").isNotNull(), rate_per_minute(F.col("_dollars"), F.col("_seconds"))).alias(
            "dollars_per_minute"
        ),
    )


def taxi_payment_mix(trips: DataFrame) -> DataFrame:
    """Per payment type and start day: trips, revenue and mean tip."""
    t = taxi_trips_latest(trips, "trip_start_timestamp", "tips", "trip_total", "payment_type")
    return t.groupBy("payment_type", F.to_date("trip_start_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_trips"), _exact_sum("trip_total").alias("revenue"), F.avg("tips").alias("mean_tip")
    )


def top_earning_taxis(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k taxis with the highest revenue, ties by taxi id, with their counted trips."""
    per_taxi = (
        taxi_trips_latest(trips, "taxi_id", "trip_total").where(F.col("trip_total").isNotNull())
        .groupBy("taxi_id")
        .agg(F.sum(cents(F.col("trip_total"))).alias("_rev"), F.count(F.lit(1)).alias("n_trips"))
    )
    ranked = top_k(per_taxi, [F.desc("_rev"), F.asc("taxi_id")], k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "taxi_id", F.col("_rev").cast("double").alias("revenue"), "n_trips"
    )


# ---------------------------------------------------------------- per-taxi order


def _ordered_trips(trips: DataFrame) -> DataFrame:
    return taxi_trips_latest(
        trips, "unique_key", "taxi_id", "trip_start_timestamp", "trip_end_timestamp", "trip_total",
    ).select(
        "taxi_id", "unique_key", "trip_start_timestamp", "trip_end_timestamp", "trip_total",
        epoch_seconds(F.col("trip_start_timestamp")).alias("start_s"),
        epoch_seconds(F.col("trip_end_timestamp")).alias("end_s"),
    )


_TRIP_ORDER = ("trip_start_timestamp", "trip_end_timestamp", "unique_key")


def taxi_idle_gaps(trips: DataFrame) -> DataFrame:
    """Per taxi with two or more trips: the gaps from each trip's end to the next trip's start."""
    paired = with_previous(_ordered_trips(trips), ["taxi_id"], list(_TRIP_ORDER), ["end_s"])
    gaps = paired.where(F.col("prev_end_s").isNotNull()).select(
        "taxi_id", (F.col("start_s") - F.col("prev_end_s")).alias("gap")
    )
    return gaps.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.avg("gap").alias("mean_gap_s"),
        F.min("gap").alias("min_gap_s"),
        F.max("gap").alias("max_gap_s"),
        F.count(F.when(F.col("gap") < 0, 1)).alias("n_overlaps"),
    )


def taxi_repositioning(trips: DataFrame, gap_hours: float = 6) -> DataFrame:
    """Moves from each dropoff area to the taxi's next pickup area at most ``gap_hours`` later: count, share of the area's moves, mean wait.

    Trips are paired first, so a trip without an area is never skipped over; overlapping trips wait 0 seconds.
    """
    ordered = taxi_trips_latest(trips, *_TRIP_ORDER, "taxi_id", "pickup_community_area", "dropoff_community_area").select(
        "taxi_id", *_TRIP_ORDER, "pickup_community_area", "dropoff_community_area",
        epoch_seconds(F.col("trip_start_timestamp")).alias("start_s"), epoch_seconds(F.col("trip_end_timestamp")).alias("end_s"),
    )
    paired = with_previous(ordered, ["taxi_id"], list(_TRIP_ORDER), ["end_s", "dropoff_community_area"])
    wait = F.col("start_s") - F.col("prev_end_s")
    moves = paired.where(wait <= int(round(gap_hours * 3600))).select(
        F.col("prev_dropoff_community_area").alias("from_area"), F.col("pickup_community_area").alias("to_area"), F.greatest(wait, F.lit(0)).alias("wait")
    )
    counts = moves.where("from_area is not null and to_area is not null").groupBy("from_area", "to_area").agg(
        F.count("*").alias("n_moves"), F.avg("wait").alias("mean_wait_s")
    )
    share = F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_area"))
    return counts.select("from_area", "to_area", "n_moves", share.alias("share"), "mean_wait_s")


def taxi_shifts(trips: DataFrame, gap_hours: float = 6) -> DataFrame:
    """Each taxi's trips split into shifts wherever the next start exceeds the latest end so far by
    more than ``gap_hours``.

    Slices of the taxi's ordered trips carry the latest end of all earlier
    slices, so the running maximum is exact without sorting a whole taxi in one
    task. Each slice sums up its own parts of shifts, and only these are
    numbered and joined across slices.
    """
    gap = int(round(gap_hours * 3600))
    keys, order = ["taxi_id"], [F.col(c) for c in _TRIP_ORDER]
    sliced = slice_in_order(_ordered_trips(trips), keys, order)
    w = Window.partitionBy(SLICE, *keys).orderBy(*order)
    # Latest end over earlier slices of the same taxi.
    slice_max = sliced.groupBy(*keys, SLICE).agg(F.max("end_s").alias("_smax"))
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = slice_max.select(*keys, SLICE, F.max("_smax").over(earlier).alias("_carry_max"))
    local = join_null_safe(sliced, carry, [*keys, SLICE]).withColumn(
        "_prior", F.greatest(F.max("end_s").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.col("_carry_max"))
    )
    flagged = local.withColumn(
        "_new", F.when(F.col("_prior").isNull() | (F.col("start_s") > F.col("_prior") + gap), 1).otherwise(0)
    ).withColumn("_local_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # Part 0 of a slice continues the taxi's last shift before it; every other part starts a shift.
    parts = flagged.groupBy(*keys, SLICE, "_local_no").agg(
        F.min("trip_start_timestamp").alias("_start"), F.max("trip_end_timestamp").alias("_end"),
        F.count(F.lit(1)).alias("_n"), F.sum(cents(F.col("trip_total"))).alias("_revenue"),
    )
    so_far = Window.partitionBy(*keys).orderBy(SLICE, "_local_no").rowsBetween(Window.unboundedPreceding, 0)
    numbered = parts.withColumn("shift_no", F.sum(F.when(F.col("_local_no") > 0, 1).otherwise(0)).over(so_far).cast("int"))
    return numbered.groupBy("taxi_id", "shift_no").agg(
        F.min("_start").alias("shift_start"), F.max("_end").alias("shift_end"), F.sum("_n").alias("n_trips"),
        F.sum("_revenue").cast("double").alias("revenue"),
    )


# ---------------------------------------------------------------- runners over a tables folder


def taxi_fleet_use(trips: DataFrame, gap_hours: float = 6) -> DataFrame:
    """Taxis on duty and taxis with passengers at every full quarter of an hour at which any is on duty.

    A taxi's shifts never overlap, so they are simply counted; its trips may, so a taxi counts once per moment.
    """

    def moments(rows: DataFrame, start: str, end: str) -> DataFrame:
        """``taxi_id`` and the quarters of an hour since 1970 from ``start`` on and before ``end``."""
        first, after = (F.ceil(epoch_seconds(F.col(c)) / 900).cast("int") for c in (start, end))
        inside = rows.select("taxi_id", first.alias("first"), after.alias("after")).where("first < after")
        return inside.select("taxi_id", F.explode(F.sequence("first", F.col("after") - 1)).alias("quarter"))

    on_duty = moments(taxi_shifts(trips, gap_hours), "shift_start", "shift_end").groupBy("quarter").agg(F.count("*").alias("n_on_duty"))
    current = taxi_trips_latest(trips, "taxi_id", "trip_start_timestamp", "trip_end_timestamp")
    occupied = moments(current, "trip_start_timestamp", "trip_end_timestamp").distinct().groupBy("quarter").agg(F.count("*").alias("n"))
    both = on_duty.join(occupied, "quarter", "left").withColumn("n_occupied", F.coalesce("n", F.lit(0).cast("long")))
    moment = F.timestamp_add("MINUTE", F.col("quarter") * 15, ntz_literal(0))
    return both.select(moment.alias("moment"), "n_on_duty", "n_occupied", (F.col("n_occupied") / F.col("n_on_duty")).alias("share_occupied"))


def _t(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, TAXI_TRIPS)


def run_taxi_dollars_per_minute(spark, d):
    return taxi_dollars_per_minute(_t(spark, d))


def run_taxi_rate_stats(spark, d):
    return taxi_rate_stats(_t(spark, d))


def run_taxi_rate_culprits(spark, d):
    return taxi_rate_culprits(_t(spark, d))


def run_approx_taxi_rate_quantiles(spark, d):
    return approx_taxi_rate_quantiles(_t(spark, d))


def run_sampled_trip_stats(spark, d):
    return sampled_trip_stats(_t(spark, d))


def run_trips_in_area_window(spark, d):
    return trips_in_area_window(_t(spark, d))


def run_taxis_visiting_all_areas(spark, d):
    return taxis_visiting_all_areas(_t(spark, d))


def run_taxi_routes(spark, d):
    return taxi_routes(_t(spark, d))


def run_taxi_routes_last_area(spark, d):
    return taxi_routes(_t(spark, d), legs="last_area")


def run_taxis_matching_path(spark, d):
    return taxis_matching_path(_t(spark, d))


def run_route_for_trip_keys(spark, d):
    """Stops of the trips that make up the default routes: keys chosen by the path constraint."""
    t = _t(spark, d)
    lo, hi = _window(*DEFAULT_WINDOW)
    keys = _window_legs(t, [DEFAULT_AREA], lo, hi).join(taxis_visiting_all_areas(t), "taxi_id", "left_semi")
    return route_for_trip_keys(t, keys.select("unique_key"))


def run_trips_by_taxi(spark, d):
    return trips_by_taxi(_t(spark, d))


def run_taxi_trips_by_day(spark, d):
    return taxi_trips_by_day(_t(spark, d))


def run_taxi_trips_latest(spark, d):
    return taxi_trips_latest(_t(spark, d))


def run_taxi_area_flows(spark, d):
    return taxi_area_flows(_t(spark, d))


def run_taxi_hourly_demand(spark, d):
    return taxi_hourly_demand(_t(spark, d))


def run_taxi_fleet_use(spark, d):
    return taxi_fleet_use(_t(spark, d))


def run_taxi_demand_forecast(spark, d):
    return taxi_demand_forecast(_t(spark, d))


def run_taxi_repositioning(spark, d):
    return taxi_repositioning(_t(spark, d))


def run_taxi_company_stats(spark, d):
    return taxi_company_stats(_t(spark, d))


def run_taxi_payment_mix(spark, d):
    return taxi_payment_mix(_t(spark, d))


def run_top_earning_taxis(spark, d):
    return top_earning_taxis(_t(spark, d))


def run_taxi_idle_gaps(spark, d):
    return taxi_idle_gaps(_t(spark, d))


def run_taxi_shifts(spark, d):
    return taxi_shifts(_t(spark, d))


# ---------------------------------------------------------------- merging daily batches

UPSERT_COLUMNS = ("unique_key", "taxi_id", "trip_start_timestamp", "trip_end_timestamp", "trip_seconds", "trip_total", "tips")
UPSERT_WINNER = ("trip_total", "tips")


def merge_trips(target: str, batch: DataFrame, batch_id: str) -> bool:
    """Merge a batch of trip records into the table at ``target`` keyed by unique_key.

    A batch is appended as it is. One whose id is already recorded is skipped, and False returned, so a rerun resumes where it stopped.
    """
    return write_committed(batch.select(*UPSERT_COLUMNS), target, batch_id)


def read_merged_trips(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of a trips table written by ``merge_trips``.

    The version kept is the one that ``taxi_trips_latest`` keeps: the largest total, then tips.
    """
    return read_merged(spark, target, ["unique_key"], UPSERT_WINNER)


def compact_trips(spark: SparkSession, target: str) -> bool:
    """Keep only current rows of a trips table, so that later reads are faster."""
    return compact(spark, target, ["unique_key"], UPSERT_WINNER)


# ---------------------------------------------------------------- checks


def trip_rules() -> dict[str, Column]:
    """Row-level rules for trip records; amounts compared as exact cents."""
    money = [F.col(c).cast("decimal(14,2)") for c in ("fare", "tips", "extras", "trip_total")]
    fare, tips, extras, total = money
    tolls = F.coalesce(F.col("tolls").cast("decimal(14,2)"), F.lit(0).cast("decimal(14,2)"))
    known = F.col("fare").isNotNull() & F.col("tips").isNotNull() & F.col("extras").isNotNull() & F.col("trip_total").isNotNull()
    return {
        "end_before_start": F.col("trip_end_timestamp") < F.col("trip_start_timestamp"),
        "huge_total": F.col("trip_total") >= 1000,
        "missing_area": F.col("pickup_community_area").isNull() | F.col("dropoff_community_area").isNull(),
        "missing_money": F.col("trip_total").isNull(),
        "total_mismatch": known & (F.abs(fare + tips + extras + tolls - total) > F.lit(0.01)),
        "zero_seconds": F.col("trip_seconds") == 0,
    }


def taxi_trip_checks(trips: DataFrame) -> DataFrame:
    """Rows breaking each rule, all seven rules present, with their share of all rows."""
    from tessera.operators.quality import repeated_key_count, rule_counts

    return rule_counts(trips, trip_rules()).unionByName(repeated_key_count(trips, "unique_key"))


def split_checked_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, failing rows with ``failed_rules``) by the row-level rules."""
    from tessera.operators.quality import failed_rules

    flagged = trips.withColumn("_failed", failed_rules(trip_rules()))
    clean = flagged.where(F.size("_failed") == 0).drop("_failed")
    bad = flagged.where(F.size("_failed") > 0).withColumn("failed_rules", F.array_join("_failed", ",")).drop("_failed")
    return clean, bad


def write_checked_trips(trips: DataFrame, clean_dir: str, quarantine_dir: str) -> None:
    """Write passing rows to ``clean_dir`` and failing rows, with the rules they break, to ``quarantine_dir``."""
    clean, bad = split_checked_trips(trips)
    clean.write.mode("errorifexists").parquet(clean_dir)
    bad.write.mode("errorifexists").parquet(quarantine_dir)


def run_taxi_trip_checks(spark, d):
    """Write the clean and quarantine tables to new folders and return the per-rule summary."""
    from tessera.session import fresh_dir

    t = _t(spark, d)
    write_checked_trips(t, fresh_dir(spark, "trips-clean"), fresh_dir(spark, "trips-quarantine"))
    return taxi_trip_checks(t)


# ---------------------------------------------------------------- area graphs and fare model


def taxi_area_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Community areas ranked by PageRank over trip counts between pickup and dropoff areas."""
    from tessera.operators.graph import pagerank
    from tessera.operators.ranking import rank_within
    from tessera.session import checkpointed

    t = taxi_trips_latest(trips, "pickup_community_area", "dropoff_community_area").where(
        F.col("pickup_community_area").isNotNull() & F.col("dropoff_community_area").isNotNull()
    )
    edges = t.groupBy(
        F.col("pickup_community_area").alias("src"), F.col("dropoff_community_area").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))
    scores = pagerank(checkpointed(edges), damping).select(F.col("node").alias("area"), "score")
    return rank_within(scores, [], [F.desc("score"), F.asc("area")]).select("area", "score", "rank")


def taxi_area_reachability(
    trips: DataFrame, start_area: int = DEFAULT_AREA, t1="2016-12-07 00:00:00", t2="2016-12-08 00:00:00"
) -> DataFrame:
    """Areas reachable from ``start_area`` by time-respecting chains of trips within [t1, t2], with the
    fewest trips and the earliest arrival."""
    from tessera.operators.graph import earliest_arrivals

    lo_s, hi_s = utc_seconds(t1), utc_seconds(t2)
    lo, hi = ntz_literal(lo_s), ntz_literal(hi_s)
    inside = (
        F.col("pickup_community_area").isNotNull() & F.col("dropoff_community_area").isNotNull()
        & (F.col("trip_start_timestamp") >= lo) & (F.col("trip_end_timestamp") <= hi)
        & (F.col("trip_end_timestamp") >= F.col("trip_start_timestamp"))
    )
    # The kept version decides, so all versions of the trips with any version inside are compared, and no others.
    t = taxi_trips_latest(
        rows_of_groups(trips, trips.where(inside), ["unique_key"]),
        "trip_start_timestamp", "trip_end_timestamp", "pickup_community_area", "dropoff_community_area",
    ).where(inside)
    legs = t.select(
        F.col("pickup_community_area").alias("pu"), F.col("dropoff_community_area").alias("do"),
        F.col("trip_start_timestamp").alias("s"), F.col("trip_end_timestamp").alias("e"),
    )
    from tessera.functions.time import wall_clock

    reach = earliest_arrivals(legs, start_area, wall_clock(lo_s))
    return reach.select(F.col("area").cast("long").alias("area"), "min_hops", F.col("arr").alias("earliest_arrival"))


def trip_total_model(trips: DataFrame) -> DataFrame:
    """Least-squares fit trip_total ≈ b0 + b1·miles + b2·minutes, with the training RMSE and row count.

    The fit uses the closed form on centred second moments (population
    covariances, computed by Spark's numerically stable aggregates) in one pass.
    """
    t = taxi_trips_latest(trips, "trip_seconds", "trip_miles", "trip_total").where(
        F.col("trip_total").isNotNull() & F.col("trip_miles").isNotNull() & F.col("trip_seconds").isNotNull()
        & (F.col("trip_total") > 0) & (F.col("trip_total") < 1000)
    ).select(F.col("trip_total").alias("y"), F.col("trip_miles").alias("m"), (F.col("trip_seconds") / 60.0).alias("t"))
    mo = t.agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("my"), F.avg("m").alias("mm"), F.avg("t").alias("mt"),
        F.var_pop("m").alias("vmm"), F.var_pop("t").alias("vtt"), F.covar_pop("m", "t").alias("cmt"),
        F.covar_pop("m", "y").alias("cmy"), F.covar_pop("t", "y").alias("cty"), F.var_pop("y").alias("vyy"),
    )
    det = F.col("vmm") * F.col("vtt") - F.col("cmt") * F.col("cmt")
    b1 = F.try_divide(F.col("cmy") * F.col("vtt") - F.col("cty") * F.col("cmt"), det)
    b2 = F.try_divide(F.col("cty") * F.col("vmm") - F.col("cmy") * F.col("cmt"), det)
    fit = mo.select("*", b1.alias("b1"), b2.alias("b2"))
    fit = fit.select(
        "*",
        (F.col("my") - F.col("b1") * F.col("mm") - F.col("b2") * F.col("mt")).alias("b0"),
        F.sqrt(F.greatest(F.lit(0.0), F.col("vyy") - F.col("b1") * F.col("cmy") - F.col("b2") * F.col("cty"))).alias("rmse"),
    )
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("b0").alias("value")),
        F.struct(F.lit("miles").alias("term"), F.col("b1").alias("value")),
        F.struct(F.lit("minutes").alias("term"), F.col("b2").alias("value")),
        F.struct(F.lit("rmse").alias("term"), F.col("rmse").alias("value")),
        F.struct(F.lit("n").alias("term"), F.col("n").cast("double").alias("value")),
    )
    return fit.select(F.explode(terms).alias("x")).select("x.term", "x.value")


def run_taxi_area_rank(spark, d):
    return taxi_area_rank(_t(spark, d))


def run_taxi_area_reachability(spark, d):
    return taxi_area_reachability(_t(spark, d))


def run_trip_total_model(spark, d):
    return trip_total_model(_t(spark, d))
