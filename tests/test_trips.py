import pytest
from pyspark.sql import functions as F

from cairn.plans import trips
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck

CASES = [
    (trips.trip_period_counts, trips.TRIP_PERIOD_COUNTS_SQL),
    (trips.idle_bikes_by_period, trips.IDLE_BIKES_BY_PERIOD_SQL),
    (trips.bike_month_matrix, trips.BIKE_MONTH_MATRIX_SQL),
    (trips.age_band_counts, trips.AGE_BAND_COUNTS_SQL),
    (trips.overnight_trips, trips.OVERNIGHT_TRIPS_SQL),
    (trips.trip_continuity, trips.TRIP_CONTINUITY_SQL),
    (trips.next_trip_gap, trips.NEXT_TRIP_GAP_SQL),
    (trips.repeated_route_bikes, trips.REPEATED_ROUTE_BIKES_SQL),
    (trips.station_endpoint_events, trips.STATION_ENDPOINT_EVENTS_SQL),
    (trips.station_visits, trips.STATION_VISITS_SQL),
    (trips.top_routes, trips.TOP_ROUTES_SQL),
    (trips.route_lines, trips.ROUTE_LINES_SQL),
    (trips.top_route_stations, trips.TOP_ROUTE_STATIONS_SQL),
    (trips.monthly_ride_running_total, trips.MONTHLY_RIDE_RUNNING_TOTAL_SQL),
    (trips.rider_shares, trips.RIDER_SHARES_SQL),
    (trips.rider_share_labels, trips.RIDER_SHARE_LABELS_SQL),
    (trips.rider_stacked_totals, trips.RIDER_STACKED_TOTALS_SQL),
    (trips.start_only_stations, trips.START_ONLY_STATIONS_SQL),
    (trips.trip_date_counts, trips.TRIP_DATE_COUNTS_SQL),
    (trips.bike_day_journeys, trips.BIKE_DAY_JOURNEYS_SQL),
    (trips.bike_ride_durations, trips.BIKE_RIDE_DURATIONS_SQL),
    (trips.prepare_bike_trips, trips.PREPARE_BIKE_TRIPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_trips_match_sql(spark, scale, fn, sql):
    base = data_dir(scale)
    assert_matches(fn(spark, base), duck(base), sql)
