import datetime as dt

import pytest
from pyspark.sql import functions as F

from cairn.functions.nested import with_entry, without_first
from cairn.streaming import profiles
from cairn.streaming.merge import latest_per_key, merge_into
from cairn.streaming.versions import latest_version
from cairn.sources.tables import load
from tests.conftest import data_dir


def plain(df):
    return {r.screen_name: r.asDict(recursive=True) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_profiles_equal_one_pass_after_a_stop(spark, tmp_path, monkeypatch, scale):
    posts, feed, root = load(spark, data_dir(scale), "posts"), str(tmp_path / "feed"), str(tmp_path / "state")
    posts.repartition(3, "tweet_id").write.parquet(feed)
    write, calls = profiles.write_version, []

    def stopped_after_writing(df, folder, number):
        calls.append(write(df, folder, number))
        if len(calls) == 2:
            raise RuntimeError("stopped between the written version and the checkpoint")

    monkeypatch.setattr(profiles, "write_version", stopped_after_writing)
    with pytest.raises(Exception, match="stopped between"):
        profiles.run_account_profiles(spark, feed, root)
    profiles.run_account_profiles(spark, feed, root)
    assert len(calls) == 4 and latest_version(spark, f"{root}/profiles")[0] == 2
    stored = plain(profiles.account_profiles(spark, root))
    assert stored == plain(profiles.shown_profiles(profiles.partial_profiles(posts)))
    assert sum(p["n_posts"] for p in stored.values()) == posts.count()


def test_profiles_of_made_up_posts(spark):
    day = dt.datetime(2019, 5, 1)
    rows = [(2, day, "ann", "b #Sun", 'c("Sun", "rain")'), (1, day, "ann", "a", "RAIN"), (3, day - dt.timedelta(1), "ann", "c", None),
            (4, day, "bob", "no tags", None), (5, day, "cy", "Hi #RAIN, #rainy", "rain")]
    posts = spark.createDataFrame(rows, "tweet_id bigint, created_at timestamp_ntz, screen_name string, text string, hashtags string")
    found = profiles.shown_profiles(profiles.partial_profiles(posts))
    ann, bob = plain(found)["ann"], plain(found)["bob"]
    assert ann == {"screen_name": "ann", "n_posts": 3, "latest": {"tweet_id": 2, "created_at": day, "text": "b #Sun"},
                   "hashtags": ["rain", "sun"], "tag_counts": {"rain": 2, "sun": 1}}
    assert (bob["hashtags"], bob["tag_counts"]) == ([], {})
    folded = plain(profiles.fold_tag(found, "rain", "sun"))
    assert folded["ann"] | {"latest": None} == ann | {"latest": None, "hashtags": ["sun"], "tag_counts": {"sun": 3}}
    assert folded["bob"] == bob and folded["cy"]["latest"]["text"] == "Hi #sun, #rainy" and folded["cy"]["hashtags"] == ["sun"]


def test_nested_edits(spark):
    row = spark.range(1).select(
        without_first(F.array(*map(F.lit, "abca")), F.lit("a")).alias("removed"), without_first(F.array(F.lit("b")), F.lit("a")).alias("same"),
        with_entry(F.create_map(F.lit("a"), F.lit(1)), F.lit("a"), F.lit(2)).alias("set")).first()
    assert (row.removed, row.same, row.set) == (["b", "c", "a"], ["b"], {"a": 2})


def test_batches_of_sales_merge_in_any_order(spark, tmp_path):
    sales = load(spark, data_dir("odd"), "house_sales")
    parts = [sales.where(F.pmod(F.xxhash64("date", "price"), F.lit(3)) == i) for i in range(3)]
    for part in [parts[2], parts[0], parts[2], parts[1]]:
        path = merge_into(spark, str(tmp_path / "sales"), part)
    assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, latest_per_key(sales).collect()))
