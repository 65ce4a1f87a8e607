"""Bike-share trip analyses: cleaning, calendar counts, routes, stations and per-bike sequences.

Trips are the distinct rows of ``bike_trips`` (exact repeats are load artefacts). Per-bike
sequence questions use the bucketed operators of ``cairn.operators.sequences``: one bike may carry
a large share of all trips, so no step partitions by bike alone over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.relational import top_k_with_ties
from cairn.operators.sequences import compare_sequences, contains_all, flag_walk, is_subsequence, running_totals, with_next
from cairn.operators.quantiles import approx_quantiles
from cairn.sources.storage import scratch_path
from cairn.sources.tables import load

TRIP_ORDER = ["start_time", "stop_time", "start_station", "end_station"]
# Abbreviated month and weekday labels, in calendar order (weekdays start on Sunday).
MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WEEKDAY_LABELS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
MATRIX_MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct trip rows."""
    return load(spark, base_dir, "bike_trips").dropDuplicates()


def minutes_between(start: Column, stop: Column) -> Column:
    """Fractional minutes from ``start`` to ``stop`` (negative if ``stop`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, stop) / F.lit(60_000_000.0)


def age_band(age: Column) -> Column:
    """Rider age bands with whole-year inclusive bounds and no gaps; null age gives a null band."""
    return (
        F.when(age < 18, "Under 18")
        .when(age <= 34, "18-34")
        .when(age <= 44, "35-44")
        .when(age <= 54, "45-54")
        .when(age <= 64, "55-64")
        .when(age >= 65, "65+")
    )


def _label(values: Sequence[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def clean_trips(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split distinct raw trips into (clean trips with calendar parts, rejected trips with a reason)."""
    distinct = raw.dropDuplicates()
    bad = F.col("stop_time") < F.col("start_time")
    rejected = distinct.where(bad).withColumn("reason", F.lit("ends_before_start"))
    ok = distinct.where(~bad)
    year = F.year("start_time")
    age = (year - F.col("birth_year")).cast("int")
    clean = ok.select(
        *raw.columns,
        year.alias("year"),
        F.quarter("start_time").alias("quarter"),
        F.month("start_time").alias("month"),
        _label(MONTH_LABELS, F.month("start_time")).alias("month_name"),
        _label(WEEKDAY_LABELS, F.dayofweek("start_time")).alias("weekday"),
        F.dayofmonth("start_time").alias("day"),
        F.round(minutes_between(F.col("start_time"), F.col("stop_time")), 2).alias("duration_mins"),
        age.alias("age"),
        age_band(age).alias("age_group"),
    )
    return clean, rejected


def prepare_bike_trips(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean trip table: declared schema, repeats dropped, bad trips quarantined, written by start month.

    Each run writes a fresh folder (under ``out_dir`` or the checkpoint root) through Spark's commit
    protocol, so a stopped run leaves nothing committed and a rerun never doubles rows. Rejected
    trips go to a sibling ``quarantine`` folder with their reason. Returns the written clean table.
    """
    clean, rejected = clean_trips(load(spark, base_dir, "bike_trips"))
    root = out_dir or scratch_path(spark, "bike_trips_clean")
    clean_path, quarantine_path = f"{root}/clean", f"{root}/quarantine"
    clean.write.mode("errorifexists").partitionBy("year", "month").parquet(clean_path)
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    back = spark.read.parquet(clean_path)
    return back.select(*clean.columns)


PREPARE_BIKE_TRIPS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips WHERE stop_time >= start_time),
a AS (SELECT *, year(start_time) - birth_year AS age FROM t)
SELECT bike_id, start_time, stop_time, start_station, start_lat, start_long, end_station, end_lat, end_long,
       type, birth_year, gender, year(start_time)::INTEGER AS year, quarter(start_time)::INTEGER AS quarter,
       month(start_time)::INTEGER AS month, strftime(start_time, '%b') AS month_name,
       strftime(start_time, '%a') AS weekday, day(start_time)::INTEGER AS day,
       round(epoch_us(stop_time - start_time) / 60000000.0, 2) AS duration_mins, age::INTEGER AS age,
       CASE WHEN age < 18 THEN 'Under 18' WHEN age <= 34 THEN '18-34' WHEN age <= 44 THEN '35-44'
            WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' WHEN age >= 65 THEN '65+' END AS age_group
FROM a
"""


def trip_period_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per calendar year, quarter, month and weekday (weekdays pool across weeks)."""
    t = trips(spark, base_dir)
    base = t.groupBy(
        F.year("start_time").alias("y"), F.quarter("start_time").alias("q"),
        F.month("start_time").alias("m"), F.dayofweek("start_time").alias("w"),
    ).agg(F.count(F.lit(1)).alias("n"))
    periods = F.array(
        F.struct(F.lit("year").alias("period"), F.col("y").cast("string").alias("label"), F.col("y").alias("sort_order")),
        F.struct(F.lit("quarter").alias("period"), F.col("q").cast("string").alias("label"), F.col("q").alias("sort_order")),
        F.struct(F.lit("month").alias("period"), _label(MONTH_LABELS, F.col("m")).alias("label"), F.col("m").alias("sort_order")),
        F.struct(F.lit("weekday").alias("period"), _label(WEEKDAY_LABELS, F.col("w")).alias("label"), F.col("w").alias("sort_order")),
    )
    long = base.select(F.inline(periods), "n")
    return long.groupBy("period", "label", "sort_order").agg(F.sum("n").cast("long").alias("n")).select(
        "period", "label", F.col("sort_order").cast("int"), "n"
    )


TRIP_PERIOD_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT 'year' AS period, year(start_time)::VARCHAR AS label, year(start_time)::INTEGER AS sort_order, count(*) AS n
FROM t GROUP BY 1, 2, 3
UNION ALL
SELECT 'quarter', quarter(start_time)::VARCHAR, quarter(start_time)::INTEGER, count(*) FROM t GROUP BY 1, 2, 3
UNION ALL
SELECT 'month', strftime(start_time, '%b'), month(start_time)::INTEGER, count(*) FROM t GROUP BY 1, 2, 3
UNION ALL
SELECT 'weekday', strftime(start_time, '%a'), (dayofweek(start_time) + 1)::INTEGER, count(*) FROM t GROUP BY 1, 2, 3
"""


def idle_bikes_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each month, quarter and weekday label with trips: active bikes and idle bikes of the fleet."""
    t = load(spark, base_dir, "bike_trips")
    fleet = t.agg(F.count_distinct("bike_id")).scalar()
    keys = t.select(
        "bike_id",
        F.quarter("start_time").alias("q"), F.month("start_time").alias("m"), F.dayofweek("start_time").alias("w"),
    ).distinct()
    periods = F.array(
        F.struct(F.lit("month").alias("period"), _label(MONTH_LABELS, F.col("m")).alias("label")),
        F.struct(F.lit("quarter").alias("period"), F.col("q").cast("string").alias("label")),
        F.struct(F.lit("weekday").alias("period"), _label(WEEKDAY_LABELS, F.col("w")).alias("label")),
    )
    long = keys.select("bike_id", F.inline(periods))
    active = long.groupBy("period", "label").agg(F.count_distinct("bike_id").alias("active_bikes"))
    return active.withColumn("idle_bikes", (fleet - F.col("active_bikes")).cast("long"))


IDLE_BIKES_BY_PERIOD_SQL = """
WITH f AS (SELECT count(DISTINCT bike_id) AS fleet FROM bike_trips),
p AS (
  SELECT 'month' AS period, strftime(start_time, '%b') AS label, bike_id FROM bike_trips
  UNION ALL SELECT 'quarter', quarter(start_time)::VARCHAR, bike_id FROM bike_trips
  UNION ALL SELECT 'weekday', strftime(start_time, '%a'), bike_id FROM bike_trips)
SELECT period, label, count(DISTINCT bike_id) AS active_bikes, (SELECT fleet FROM f) - count(DISTINCT bike_id) AS idle_bikes
FROM p GROUP BY period, label
"""


def bike_month_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per bike with its trip count in each calendar month (null where none)."""
    t = trips(spark, base_dir)
    wide = t.withColumn("m", F.month("start_time")).groupBy("bike_id").pivot("m", list(range(1, 13))).count()
    return wide.select("bike_id", *[F.col(str(i + 1)).alias(name) for i, name in enumerate(MATRIX_MONTHS)])


BIKE_MONTH_MATRIX_SQL = """
SELECT bike_id,
  nullif(count(*) FILTER (WHERE month(start_time) = 1), 0) AS jan,
  nullif(count(*) FILTER (WHERE month(start_time) = 2), 0) AS feb,
  nullif(count(*) FILTER (WHERE month(start_time) = 3), 0) AS mar,
  nullif(count(*) FILTER (WHERE month(start_time) = 4), 0) AS apr,
  nullif(count(*) FILTER (WHERE month(start_time) = 5), 0) AS may,
  nullif(count(*) FILTER (WHERE month(start_time) = 6), 0) AS jun,
  nullif(count(*) FILTER (WHERE month(start_time) = 7), 0) AS jul,
  nullif(count(*) FILTER (WHERE month(start_time) = 8), 0) AS aug,
  nullif(count(*) FILTER (WHERE month(start_time) = 9), 0) AS sep,
  nullif(count(*) FILTER (WHERE month(start_time) = 10), 0) AS oct,
  nullif(count(*) FILTER (WHERE month(start_time) = 11), 0) AS nov,
  nullif(count(*) FILTER (WHERE month(start_time) = 12), 0) AS dec
FROM (SELECT DISTINCT * FROM bike_trips) GROUP BY bike_id
"""


def age_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips by rider age band (age at the trip's start year) and rider type."""
    t = trips(spark, base_dir)
    band = age_band(F.year("start_time") - F.col("birth_year")).alias("age_group")
    return t.groupBy(band, "type").agg(F.count(F.lit(1)).alias("n"))


AGE_BAND_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips), a AS (SELECT *, year(start_time) - birth_year AS age FROM t)
SELECT CASE WHEN age < 18 THEN 'Under 18' WHEN age <= 34 THEN '18-34' WHEN age <= 44 THEN '35-44'
            WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' WHEN age >= 65 THEN '65+' END AS age_group,
       type, count(*) AS n
FROM a GROUP BY 1, 2
"""


def overnight_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips ending on a later calendar day that last at least 30 minutes, with hours elapsed."""
    t = trips(spark, base_dir)
    mins = minutes_between(F.col("start_time"), F.col("stop_time"))
    return t.where((F.to_date("stop_time") > F.to_date("start_time")) & (mins >= 30)).select(
        "bike_id", "start_time", "stop_time", "start_station", "end_station",
        F.round(mins / 60.0, 2).alias("duration_hours"),
    )


OVERNIGHT_TRIPS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT bike_id, start_time, stop_time, start_station, end_station,
       round(epoch_us(stop_time - start_time) / 3600000000.0, 2) AS duration_hours
FROM t WHERE stop_time::DATE > start_time::DATE AND epoch_us(stop_time - start_time) >= 30 * 60000000
"""


def trips_with_next(spark: SparkSession, base_dir: str, carry: Sequence[str]) -> DataFrame:
    """Distinct trips with ``next_<c>`` from the same bike's next trip (bucketed by start day)."""
    return with_next(trips(spark, base_dir), ["bike_id"], TRIP_ORDER, F.to_date("start_time"), carry)


def trip_continuity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a bike's next trip starts where its previous one ended (null for each bike's last trip)."""
    t = trips_with_next(spark, base_dir, ["start_station"])
    cont = (F.col("end_station") == F.col("next_start_station")).alias("continues")
    return t.groupBy(cont).agg(F.count(F.lit(1)).alias("n"))


_NEXT_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
nx AS (SELECT *, lead(start_station) OVER w AS next_start_station, lead(end_station) OVER w AS next_end_station,
              lead(start_time) OVER w AS next_start_time
       FROM t WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, stop_time, start_station, end_station))
"""

TRIP_CONTINUITY_SQL = _NEXT_SQL + """
SELECT end_station = next_start_station AS continues, count(*) AS n FROM nx GROUP BY 1
"""


def next_trip_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each trip with the bike's next departure time and the idle minutes in between."""
    t = trips_with_next(spark, base_dir, ["start_time"])
    return t.select(
        "bike_id", "start_time", "stop_time", "start_station", "end_station", "next_start_time",
        minutes_between(F.col("stop_time"), F.col("next_start_time")).alias("idle_minutes"),
    )


NEXT_TRIP_GAP_SQL = _NEXT_SQL + """
SELECT bike_id, start_time, stop_time, start_station, end_station, next_start_time,
       epoch_us(next_start_time - stop_time) / 60000000.0 AS idle_minutes
FROM nx
"""


def repeated_route_bikes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes that ride the same route on consecutive trips, with how many such pairs."""
    t = trips_with_next(spark, base_dir, ["start_station", "end_station"])
    rep = (F.col("start_station") == F.col("next_start_station")) & (F.col("end_station") == F.col("next_end_station"))
    return t.where(rep).groupBy("bike_id").agg(F.count(F.lit(1)).alias("n_repeats"))


REPEATED_ROUTE_BIKES_SQL = _NEXT_SQL + """
SELECT bike_id, count(*) AS n_repeats FROM nx
WHERE start_station = next_start_station AND end_station = next_end_station GROUP BY bike_id
"""


def endpoint_events(t: DataFrame) -> DataFrame:
    """Two rows per trip: its departure and its arrival, with station, time and coordinates."""
    ev = F.array(
        F.struct(F.lit("departure").alias("direction"), F.col("start_station").alias("station"),
                 F.col("start_time").alias("ts"), F.col("start_lat").alias("lat"), F.col("start_long").alias("long")),
        F.struct(F.lit("arrival").alias("direction"), F.col("end_station").alias("station"),
                 F.col("stop_time").alias("ts"), F.col("end_lat").alias("lat"), F.col("end_long").alias("long")),
    )
    return t.select("bike_id", F.inline(ev))


def station_endpoint_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures and arrivals appended into one table of station events."""
    return endpoint_events(trips(spark, base_dir))


STATION_ENDPOINT_EVENTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT bike_id, 'departure' AS direction, start_station AS station, start_time AS ts, start_lat AS lat, start_long AS long FROM t
UNION ALL
SELECT bike_id, 'arrival', end_station, stop_time, end_lat, end_long FROM t
"""


def station_visits_from(t: DataFrame) -> DataFrame:
    ev = endpoint_events(t)
    return ev.groupBy("station").agg(
        F.max("lat").alias("lat"), F.max("long").alias("long"),
        F.count_if(F.col("direction") == "departure").alias("departures"),
        F.count_if(F.col("direction") == "arrival").alias("arrivals"),
    ).withColumn("visits", F.col("departures") + F.col("arrivals"))


def station_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures, arrivals and visits per station, with coordinates recorded at either end."""
    return station_visits_from(trips(spark, base_dir))


STATION_VISITS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
e AS (SELECT start_station AS station, start_lat AS lat, start_long AS long, 1 AS d, 0 AS a FROM t
      UNION ALL SELECT end_station, end_lat, end_long, 0, 1 FROM t)
SELECT station, max(lat) AS lat, max(long) AS long, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals,
       (sum(d) + sum(a))::BIGINT AS visits
FROM e GROUP BY station
"""


def route_counts(t: DataFrame) -> DataFrame:
    return t.groupBy("start_station", "end_station").agg(F.count(F.lit(1)).alias("n"))


def top_routes(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The busiest directed routes, keeping every route tied with the k-th."""
    return top_k_with_ties(route_counts(trips(spark, base_dir)), "n", k)


TOP_ROUTES_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
r AS (SELECT start_station, end_station, count(*) AS n FROM t GROUP BY 1, 2)
SELECT * FROM r WHERE n >= (SELECT min(n) FROM (SELECT n FROM r ORDER BY n DESC LIMIT 10))
"""


def route_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every directed route with its trip count and a WKT line, longitude first, six decimals."""
    t = trips(spark, base_dir)
    coords = station_visits_from(t).select("station", "lat", "long")
    s = coords.select(F.col("station").alias("start_station"), F.col("lat").alias("y1"), F.col("long").alias("x1"))
    e = coords.select(F.col("station").alias("end_station"), F.col("lat").alias("y2"), F.col("long").alias("x2"))
    r = route_counts(t).join(s, "start_station", "left").join(e, "end_station", "left")
    has_all = F.col("x1").isNotNull() & F.col("y1").isNotNull() & F.col("x2").isNotNull() & F.col("y2").isNotNull()
    geom = F.when(has_all, F.format_string("LINESTRING(%.6f %.6f, %.6f %.6f)", "x1", "y1", "x2", "y2"))
    return r.select("start_station", "end_station", "n", geom.alias("geom"))


ROUTE_LINES_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
e AS (SELECT start_station AS station, start_lat AS lat, start_long AS long FROM t
      UNION ALL SELECT end_station, end_lat, end_long FROM t),
c AS (SELECT station, max(lat) AS lat, max(long) AS long FROM e GROUP BY station),
r AS (SELECT start_station, end_station, count(*) AS n FROM t GROUP BY 1, 2)
SELECT r.start_station, r.end_station, r.n,
       CASE WHEN s.lat IS NULL OR s.long IS NULL OR d.lat IS NULL OR d.long IS NULL THEN NULL
            ELSE printf('LINESTRING(%.6f %.6f, %.6f %.6f)', s.long, s.lat, d.long, d.lat) END AS geom
FROM r LEFT JOIN c s ON s.station = r.start_station LEFT JOIN c d ON d.station = r.end_station
"""


def top_route_stations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Stations at either end of the busiest routes (ties kept), with coordinates and visits."""
    t = trips(spark, base_dir)
    top = top_k_with_ties(route_counts(t), "n", k)
    ends = top.select(F.explode(F.array("start_station", "end_station")).alias("station"))
    return station_visits_from(t).join(ends, "station", "left_semi").select("station", "lat", "long", "visits")


TOP_ROUTE_STATIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
r AS (SELECT start_station, end_station, count(*) AS n FROM t GROUP BY 1, 2),
top AS (SELECT * FROM r WHERE n >= (SELECT min(n) FROM (SELECT n FROM r ORDER BY n DESC LIMIT 10))),
e AS (SELECT start_station AS station, start_lat AS lat, start_long AS long, 1 AS v FROM t
      UNION ALL SELECT end_station, end_lat, end_long, 1 FROM t),
sv AS (SELECT station, max(lat) AS lat, max(long) AS long, count(*) AS visits FROM e GROUP BY station)
SELECT * FROM sv WHERE station IN (SELECT start_station FROM top UNION SELECT end_station FROM top)
"""


def monthly_ride_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per calendar month with the running total since the first month."""
    t = trips(spark, base_dir)
    g = t.groupBy(F.year("start_time").alias("year"), F.month("start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.withColumn("running_total", F.sum("n").over(w))


MONTHLY_RIDE_RUNNING_TOTAL_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
g AS (SELECT year(start_time)::INTEGER AS year, month(start_time)::INTEGER AS month, count(*) AS n FROM t GROUP BY 1, 2)
SELECT year, month, n, (sum(n) OVER (ORDER BY year, month))::BIGINT AS running_total FROM g
"""


def _type_gender_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return trips(spark, base_dir).groupBy("type", "gender").agg(F.count(F.lit(1)).alias("n"))


def rider_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of trips by rider type and gender, of all trips and within each type."""
    g = _type_gender_counts(spark, base_dir)
    return g.select(
        "type", "gender", "n",
        (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share_of_all"),
        (F.col("n") / F.sum("n").over(Window.partitionBy("type"))).alias("share_within_type"),
    )


RIDER_SHARES_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips), g AS (SELECT type, gender, count(*) AS n FROM t GROUP BY 1, 2)
SELECT type, gender, n, n / sum(n) OVER () AS share_of_all, n / sum(n) OVER (PARTITION BY type) AS share_within_type
FROM g
"""


def rider_share_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of trips per rider type, with a percentage label such as '85.9%'."""
    g = trips(spark, base_dir).groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    g = g.withColumn("share", share)
    label = F.concat(F.round(F.col("share") * 100, 1).cast("decimal(6,1)").cast("string"), F.lit("%"))
    return g.withColumn("label", label)


RIDER_SHARE_LABELS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips), g AS (SELECT type, count(*) AS n FROM t GROUP BY 1),
s AS (SELECT type, n, n / sum(n) OVER () AS share FROM g)
SELECT type, n, share, round(share * 100, 1)::DECIMAL(6,1)::VARCHAR || '%' AS label FROM s
"""


def rider_stacked_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per gender and rider type, with the offsets at which each piece stacks."""
    g = trips(spark, base_dir).groupBy("gender", "type").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("gender").orderBy("type").rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("stack_lower", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long"))
    return g.withColumn("stack_upper", F.col("stack_lower") + F.col("n"))


RIDER_STACKED_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips), g AS (SELECT gender, type, count(*) AS n FROM t GROUP BY 1, 2)
SELECT gender, type, n,
       coalesce(sum(n) OVER (PARTITION BY gender ORDER BY type ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT
         AS stack_lower,
       sum(n) OVER (PARTITION BY gender ORDER BY type ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS stack_upper
FROM g
"""


def start_only_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations where trips start but where no trip ever ends."""
    t = load(spark, base_dir, "bike_trips")
    starts = t.select(F.col("start_station").alias("station")).where(F.col("station").isNotNull()).distinct()
    ends = t.select(F.col("end_station").alias("station"))
    return starts.join(ends, "station", "left_anti")


START_ONLY_STATIONS_SQL = """
SELECT DISTINCT start_station AS station FROM bike_trips
WHERE start_station NOT IN (SELECT end_station FROM bike_trips WHERE end_station IS NOT NULL)
"""


def trip_date_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips per start date, labelled day/month/year without leading zeros."""
    g = trips(spark, base_dir).groupBy(F.to_date("start_time").alias("date")).agg(F.count(F.lit(1)).alias("n"))
    label = F.concat_ws("/", F.dayofmonth("date").cast("string"), F.month("date").cast("string"),
                        F.year("date").cast("string"))
    return g.select("date", label.alias("date_label"), "n")


TRIP_DATE_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips)
SELECT start_time::DATE AS date,
       day(start_time::DATE)::VARCHAR || '/' || month(start_time::DATE)::VARCHAR || '/' || year(start_time::DATE)::VARCHAR
         AS date_label,
       count(*) AS n
FROM t GROUP BY 1, 2
"""


def bike_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bike's day as ordered start and end station lists with first, last and longest trip."""
    t = trips(spark, base_dir)
    mins = minutes_between(F.col("start_time"), F.col("stop_time"))
    g = t.groupBy("bike_id", F.to_date("start_time").alias("date")).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in TRIP_ORDER]))).alias("_trips"),
        F.max(F.when(F.col("stop_time") >= F.col("start_time"), mins)).alias("max_minutes"),
    )
    starts = F.transform("_trips", lambda x: x["start_station"])
    ends = F.transform("_trips", lambda x: x["end_station"])
    return g.select(
        "bike_id", "date", starts.alias("starts"), ends.alias("ends"),
        F.size("_trips").alias("n_trips"), "max_minutes",
    )


def bike_day_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bike's day: ordered stations, first and last station, longest trip, loop classification."""
    d = bike_days(spark, base_dir)
    return d.select(
        "bike_id", "date", "starts", "ends", "n_trips",
        F.element_at("starts", 1).alias("first_station"), F.element_at("ends", -1).alias("last_station"),
        "max_minutes", compare_sequences(F.col("starts"), F.col("ends")).alias("station_sets"),
    )


BIKE_DAY_JOURNEYS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
g AS (
  SELECT bike_id, start_time::DATE AS date,
         list(start_station ORDER BY start_time, stop_time, start_station, end_station) AS starts,
         list(end_station ORDER BY start_time, stop_time, start_station, end_station) AS ends,
         count(*)::INTEGER AS n_trips,
         max(CASE WHEN stop_time >= start_time THEN epoch_us(stop_time - start_time) / 60000000.0 END) AS max_minutes
  FROM t GROUP BY 1, 2)
SELECT bike_id, date, starts, ends, n_trips, starts[1] AS first_station, ends[-1] AS last_station, max_minutes,
       CASE WHEN starts = ends THEN 'identical' WHEN list_sort(starts) = list_sort(ends) THEN 'reordered'
            ELSE 'different' END AS station_sets
FROM g
"""


def busiest_start_stations(spark: SparkSession, base_dir: str, k: int = 2) -> list[int]:
    """The ``k`` stations with the most departures (ties to the lower id); a small parameter list."""
    t = load(spark, base_dir, "bike_trips")
    rows = (
        t.groupBy("start_station").count().orderBy(F.col("count").desc(), F.col("start_station")).limit(k).collect()
    )
    return [r["start_station"] for r in rows]


def bike_day_pattern_match(spark: SparkSession, base_dir: str, pattern: Sequence[int] | None = None) -> DataFrame:
    """Whether each bike's day starts trips at ``pattern``'s stations, in order and in any order.

    Without a pattern, the two busiest departure stations (busiest first) are used.
    """
    pattern = list(pattern) if pattern is not None else busiest_start_stations(spark, base_dir, 2)
    if not pattern:
        raise ValueError("pattern must be a non-empty list of station ids")
    d = bike_days(spark, base_dir)
    return d.select(
        "bike_id", "date",
        is_subsequence(F.col("starts"), pattern).alias("ordered_match"),
        contains_all(F.col("starts"), pattern).alias("unordered_match"),
    )


def busiest_arrival_station(spark: SparkSession, base_dir: str) -> int:
    t = load(spark, base_dir, "bike_trips")
    row = t.groupBy("end_station").count().orderBy(F.col("count").desc(), F.col("end_station")).first()
    return row["end_station"]


def ride_minutes_outside_workshop(spark: SparkSession, base_dir: str, workshop: int | None = None) -> DataFrame:
    """Per bike, trip minutes outside workshop stretches, and the number of trips skipped.

    A stretch runs from a trip into ``workshop`` through the next trip out of it. Without a
    station given, the station with the most arrivals stands in for the workshop.
    """
    if workshop is None:
        workshop = busiest_arrival_station(spark, base_dir)
    t = trips(spark, base_dir).where(F.col("stop_time") >= F.col("start_time"))
    walked = flag_walk(
        t, ["bike_id"], TRIP_ORDER, F.to_date("start_time"),
        opens=F.col("end_station") == F.lit(workshop), closes=F.col("start_station") == F.lit(workshop),
    )
    mins = minutes_between(F.col("start_time"), F.col("stop_time"))
    return walked.groupBy("bike_id").agg(
        F.coalesce(F.sum(F.when(~F.col("_skipped"), mins)), F.lit(0.0)).alias("counted_minutes"),
        F.count_if(F.col("_skipped")).alias("skipped_trips"),
    )


def approx_bikes_per_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct bikes leaving each station (HyperLogLog++, about 1% relative error)."""
    t = load(spark, base_dir, "bike_trips")
    return t.groupBy("start_station").agg(F.approx_count_distinct("bike_id", 0.01).alias("approx_bikes"))


def approx_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trip minutes per rider type (mergeable sketch)."""
    t = trips(spark, base_dir).where(F.col("stop_time") >= F.col("start_time"))
    t = t.withColumn("minutes", minutes_between(F.col("start_time"), F.col("stop_time")))
    return approx_quantiles(t, "minutes", [0.5, 0.9, 0.99], by=["type"], names=["p50", "p90", "p99"])


def bike_ride_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes ridden per bike: total, mean, longest and shortest trip, and the mean in each calendar month."""
    clean, _ = clean_trips(load(spark, base_dir, "bike_trips"))
    mins = F.col("duration_mins")
    return clean.groupBy("bike_id").agg(
        F.count("*").alias("n_trips"), F.sum(mins).alias("total_mins"), F.avg(mins).alias("mean_mins"),
        F.max(mins).alias("max_mins"), F.min(mins).alias("min_mins"),
        *(F.avg(F.when(F.col("month") == i, mins)).alias(name) for i, name in enumerate(MATRIX_MONTHS, 1)))


BIKE_RIDE_DURATIONS_SQL = """
WITH t AS (SELECT bike_id, month(start_time) AS m, round(epoch_us(stop_time - start_time) / 60000000.0, 2) AS d
           FROM (SELECT DISTINCT * FROM bike_trips WHERE stop_time >= start_time))
SELECT bike_id, count(*) AS n_trips, sum(d) AS total_mins, avg(d) AS mean_mins, max(d) AS max_mins, min(d) AS min_mins,
       avg(d) FILTER (m = 1) AS jan, avg(d) FILTER (m = 2) AS feb, avg(d) FILTER (m = 3) AS mar,
       avg(d) FILTER (m = 4) AS apr, avg(d) FILTER (m = 5) AS may, avg(d) FILTER (m = 6) AS jun,
       avg(d) FILTER (m = 7) AS jul, avg(d) FILTER (m = 8) AS aug, avg(d) FILTER (m = 9) AS sep,
       avg(d) FILTER (m = 10) AS oct, avg(d) FILTER (m = 11) AS nov, avg(d) FILTER (m = 12) AS dec
FROM t GROUP BY bike_id
"""


def hour_start(time: Column) -> Column:
    """The start of a local time's hour, whatever the session's time zone."""
    return time - F.make_dt_interval(mins=F.minute(time), secs=F.date_part(F.lit("SECOND"), time))


def station_hourly_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures and arrivals per station and hour, with the running surplus of arrivals."""
    clean, _ = clean_trips(load(spark, base_dir, "bike_trips"))
    ends = F.array(
        F.struct(F.col("start_station").alias("station"), hour_start(F.col("start_time")).alias("hour"), F.lit(1).alias("left"), F.lit(0).alias("reached")),
        F.struct(F.col("end_station").alias("station"), hour_start(F.col("stop_time")).alias("hour"), F.lit(0).alias("left"), F.lit(1).alias("reached")))
    hours = clean.select(F.inline(ends)).groupBy("station", "hour").agg(
        F.sum("left").alias("departures"), F.sum("reached").alias("arrivals")).withColumn("surplus", F.col("arrivals") - F.col("departures"))
    return running_totals(hours, ["station"], "hour", F.to_date("hour"), "surplus", "balance").drop("surplus")


STATION_HOURLY_BALANCE_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips WHERE stop_time >= start_time),
e AS (SELECT start_station AS station, date_trunc('hour', start_time) AS hour, 1 AS d, 0 AS a FROM t
      UNION ALL SELECT end_station, date_trunc('hour', stop_time), 0, 1 FROM t),
h AS (SELECT station, hour, sum(d)::BIGINT AS departures, sum(a)::BIGINT AS arrivals FROM e GROUP BY 1, 2)
SELECT *, (sum(arrivals - departures) OVER (PARTITION BY station ORDER BY hour))::BIGINT AS balance FROM h
"""
