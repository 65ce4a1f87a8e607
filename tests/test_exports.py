import datetime as dt

import pytest
from pyspark.sql import types as T

from cairn.operators.associations import category_associations
from cairn.plans import houses, trips
from cairn.sources.exports import load_posts, read_csv, write_csv
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck

SCHEMA = "id bigint, text string, at timestamp_ntz, yes boolean, share double"


def test_values_survive_a_csv_export(spark, tmp_path):
    texts = ["plain", " both ends\t", 'say "hi", "', "back\\slash\\", "\\\"", "two\nlines\r\nthree\rfour\n", "çé漢字🙂", ",", '"', "na", "NA ", "#x", "'", "a\\\nb"]
    rows = [(i, t, dt.datetime(2019, 3, 31, 2, 30, 1, i), i % 2 == 0, i / 3) for i, t in enumerate(texts)] + [(90, None, None, None, None)]
    write_csv(spark.createDataFrame(rows, SCHEMA).repartition(3), str(tmp_path / "csv"))
    schema = T.StructType.fromDDL(SCHEMA)
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv"), schema).collect())) == rows
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "csv"), T.StructType.fromDDL("id bigint, other string, at timestamp_ntz, yes boolean, share double")).collect()
    write_csv(spark.createDataFrame([(1, ""), (2, "NA")], "id int, text string"), str(tmp_path / "empty"))
    assert {r.text for r in read_csv(spark, str(tmp_path / "empty"), T.StructType.fromDDL("id int, text string")).collect()} == {None}


def test_exports_without_a_shared_column_fail(spark, tmp_path):
    with pytest.raises(ValueError, match="shared column"):
        load_posts(spark, str(tmp_path), str(tmp_path), ["tweet_id"], ["hashtags"])


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_station_balance_matches_sql_in_any_time_zone(spark, scale, zone):
    base, before = data_dir(scale), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_matches(trips.station_hourly_balance(spark, base), duck(base), trips.STATION_HOURLY_BALANCE_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_house_associations_match_sql(spark, scale):
    base = data_dir(scale)
    assert_matches(houses.house_category_associations(spark, base), duck(base), houses.HOUSE_CATEGORY_ASSOCIATIONS_SQL)


def test_associations_of_a_small_table(spark):
    rows = [("a", "x", 1.0, 5), ("a", "x", 1.0, 5), ("b", "y", 3.0, 5), ("b", "y", 3.0, 5), (None, "y", 9.0, 5), ("b", None, None, 5)]
    found = {(r.col_x, r.col_y): (r.n, r.strength) for r in category_associations(
        spark.createDataFrame(rows, "c string, d string, v double, same int"), ["v", "same"], ["c", "d"]).collect()}
    assert found == {("v", "c"): (4, 1.0), ("v", "d"): (5, pytest.approx(19.2 / 43.2)), ("same", "c"): (5, None), ("same", "d"): (5, None), ("c", "d"): (4, 1.0)}
