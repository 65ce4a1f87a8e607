from datetime import datetime

from cairn.sources.tables import SCHEMAS
from cairn.streaming import departures
from cairn.streaming.departures import hourly_departures, run_hourly_departures


def test_late_and_repeated_trips_count_once(spark, tmp_path):
    schema = SCHEMAS["bike_trips"]
    empty = dict.fromkeys(schema.fieldNames())

    def trip(station, *time):
        return {**empty, "start_station": station, "start_time": datetime(*time) if time else None}

    # 29 March 2020, 1:30 doesn't exist in London, but a feed may still hold it.
    batches = [[], [trip(1, 2024, 5, 1, 8, 59), trip(1, 2024, 5, 1, 9), trip(2)],
               [trip(1, 2020, 3, 29, 1, 30), trip(1, 2024, 5, 1, 8, 59), trip(1, 2024, 5, 1, 8, 58)],
               [trip(2)], [trip(None, 2024, 5, 1, 8), trip(1, 2020, 3, 29, 1, 30)]]
    want = {(1, datetime(2024, 5, 1, 8), 2), (1, datetime(2024, 5, 1, 9), 1), (1, datetime(2020, 3, 29, 1), 1),
            (None, datetime(2024, 5, 1, 8), 1)}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        for i, rows in enumerate(batches):
            spark.createDataFrame([tuple(r.values()) for r in rows], schema).coalesce(1).write.parquet(f"{tmp_path}/in/{i}")
            run_hourly_departures(spark, f"{tmp_path}/in/*", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        for checkpoint in ("checkpoint", "new-checkpoint"):
            run_hourly_departures(spark, f"{tmp_path}/in/*", f"{tmp_path}/out", f"{tmp_path}/{checkpoint}")
            got = hourly_departures(spark, f"{tmp_path}/out").collect()
            assert len(got) == len(want) and {(r.start_station, r.window_start, r.departures) for r in got} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_tasks_that_drop_repeated_trips_grow_in_number(spark, monkeypatch):
    monkeypatch.setattr(departures, "TASK_TRIPS", 100)
    trips = spark.range(450).selectExpr("id AS bike_id", "id % 3 AS start_station")
    sizes = [len(part) for part in departures.distinct_trips(trips.union(trips)).rdd.glom().collect()]
    assert len(sizes) == 10 and sum(sizes) == 450 and max(sizes) < 100
