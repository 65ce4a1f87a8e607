"""One nested profile per account, merged from batches of posts in any order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.nested import with_entry, without_entry, without_first
from cairn.functions.text import hashtag_list
from cairn.sources.tables import SCHEMAS
from cairn.streaming.versions import latest_version, write_version

#: Type of the entries of a profile's tags: the first use of each and its number of posts.
TAGS = "array<struct<key:string,value:struct<first:struct<created_at:timestamp_ntz,tweet_id:bigint,place:int>,n:bigint>>>"


def partial_profiles(posts: DataFrame) -> DataFrame:
    """What a batch of posts says of each account: ``n_posts``, ``latest``, and for each tag its first use and count.

    Posts are counted per account and tag first, so an account that writes most posts is spread over
    tasks and its posts are never gathered.
    """
    tags = F.transform(F.coalesce(hashtag_list(F.col("hashtags")), F.array()), lambda tag, i: F.struct(tag.alias("tag"), i.alias("place")))
    own = F.array(F.struct(F.lit(None).cast("string").alias("tag"), F.lit(-1).alias("place")))
    uses = posts.select("screen_name", "created_at", "tweet_id", "text", F.inline(F.concat(own, tags)))
    used = uses.groupBy("screen_name", "tag").agg(
        F.count("*").alias("n"), F.min(F.struct("created_at", "tweet_id", "place")).alias("first"),
        F.max(F.when(F.col("tag").isNull(), F.struct("created_at", "tweet_id", "text"))).alias("latest"))
    entry = F.when(F.col("tag").isNotNull(), F.struct("tag", F.struct("first", "n")))
    return used.groupBy("screen_name").agg(
        F.sum(F.when(F.col("tag").isNull(), F.col("n"))).alias("n_posts"), F.max("latest").alias("latest"),
        F.map_from_entries(F.collect_list(entry)).alias("tags"))


def merged_profiles(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored profiles with those of a batch taken in. Sums, minima and maxima make the order of batches irrelevant."""
    old, new = stored.alias("old"), batch.alias("new")

    def either(column: str) -> list[Column]:
        return [F.col(f"old.{column}"), F.col(f"new.{column}")]

    def both_uses(_: Column, a: Column, b: Column) -> Column:
        return F.struct(F.least(a["first"], b["first"]).alias("first"),
                        (F.coalesce(a["n"], F.lit(0)) + F.coalesce(b["n"], F.lit(0))).alias("n"))

    none = F.map_from_entries(F.array().cast(TAGS))
    tags = F.map_zip_with(*[F.coalesce(c, none) for c in either("tags")], both_uses)
    return old.join(new, "screen_name", "full").select(
        "screen_name", sum(F.coalesce(c, F.lit(0)) for c in either("n_posts")).alias("n_posts"),
        F.greatest(*either("latest")).alias("latest"), tags.alias("tags"))


def shown_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles as readers see them: the latest post, tags in order of first use, and how many posts carry each."""
    in_order = F.array_sort(F.transform(F.map_entries("tags"), lambda e: F.struct(e["value"]["first"].alias("first"), e["key"].alias("tag"))))
    return profiles.select(
        "screen_name", "n_posts", F.struct("latest.tweet_id", "latest.created_at", "latest.text").alias("latest"),
        F.transform(in_order, lambda t: t["tag"]).alias("hashtags"), F.transform_values("tags", lambda _, use: use["n"]).alias("tag_counts"))


def run_account_profiles(spark: SparkSession, source: str, root: str, files_per_trigger: int = 1) -> None:
    """Take in every post file now in ``source`` and stop; run again to take in new files.

    The profiles and the stream's checkpoint live side by side under ``root``. Each batch writes a new
    version of all profiles from the last version before it, so a batch that is repeated after a stop
    neither loses nor doubles posts. Choose batches large enough for the profiles they rewrite.
    """

    def take_in(batch: DataFrame, number: int) -> None:
        profiles, before = partial_profiles(batch), latest_version(spark, f"{root}/profiles", number)
        if before:
            profiles = merged_profiles(spark.read.parquet(before[1]), profiles)
        write_version(profiles, f"{root}/profiles", number)

    stream = spark.readStream.schema(SCHEMAS["posts"]).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    stream.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()


def account_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The current profiles that ``run_account_profiles`` keeps under ``root``."""
    version = latest_version(spark, f"{root}/profiles")
    if version is None:
        raise ValueError(f"no profiles under {root}")
    return shown_profiles(spark.read.parquet(version[1]))


def fold_tag(profiles: DataFrame, tag: str, into: str) -> DataFrame:
    """Shown profiles in which one hashtag is merged into another, as when a campaign is renamed.

    The remaining tag takes the earlier place of the two and the sum of their counts, and the latest
    post's text names it instead. Accounts without ``tag`` stay as they are.
    """
    old, new = F.lit(tag), F.lit(into)
    places = [F.nullif(F.array_position("hashtags", t), F.lit(0)).cast("int") for t in (old, new)]
    hashtags = F.array_insert(without_first(without_first(F.col("hashtags"), old), new), F.least(*places), new)
    count = sum(F.coalesce(F.try_element_at("tag_counts", t), F.lit(0)) for t in (old, new))
    text = F.regexp_replace("latest.text", rf"(?iu)#\Q{tag}\E(?![\p{{L}}\p{{N}}_])", f"#{into}")
    has = F.array_contains("hashtags", old)
    return profiles.select(
        "screen_name", "n_posts", F.when(has, F.col("latest").withField("text", text)).otherwise(F.col("latest")).alias("latest"),
        F.when(has, hashtags).otherwise(F.col("hashtags")).alias("hashtags"),
        F.when(has, with_entry(without_entry(F.col("tag_counts"), old), new, count)).otherwise(F.col("tag_counts")).alias("tag_counts"))
