"""Short social post analyses: normalised text, hashtags, mentions, engagement and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.text import folded_contains, hashtag_list, mentions, strip_whitespace
from cairn.operators.relational import number_small, rank_small, top_k_with_ties
from cairn.sources.storage import scratch_path
from cairn.sources.tables import load
from cairn.streaming.profiles import fold_tag, partial_profiles, shown_profiles


def posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "posts")


def normalized_posts(raw: DataFrame) -> DataFrame:
    tags = F.when(F.col("hashtags").isNull(), F.array().cast("array<string>")).otherwise(hashtag_list(F.col("hashtags")))
    return raw.select(
        "tweet_id", "created_at", "screen_name", strip_whitespace(F.col("text")).alias("text"), "source", "is_quote",
        "favorite_count", "retweet_count", "display_text_width", "hashtags", tags.alias("hashtag_list"),
        F.coalesce(F.col("media_type"), F.lit("text")).alias("media_type"), "status_url",
    )


def prepare_posts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posts with trimmed text, a lower-case hashtag list and a media type for every post, written once per run."""
    path = out_dir or scratch_path(spark, "posts_normalised")
    normalized_posts(posts(spark, base_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def post_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per post and distinct hashtag (list syntax removed, case folded)."""
    p = posts(spark, base_dir).where(F.col("hashtags").isNotNull())
    return p.select("tweet_id", F.explode(hashtag_list(F.col("hashtags"))).alias("hashtag"))


_TAGS_SQL = """
WITH pieces AS (
  SELECT tweet_id, created_at,
         lower(regexp_replace(unnest(string_split(regexp_replace(regexp_replace(hashtags, '^\\s*c\\(', ''), '\\)\\s*$', ''), ',')),
                              '^[\\s"]+|[\\s"]+$', '', 'g')) AS hashtag
  FROM posts WHERE hashtags IS NOT NULL),
tags AS (SELECT DISTINCT tweet_id, created_at, hashtag FROM pieces WHERE hashtag <> '')
"""
POST_HASHTAGS_SQL = _TAGS_SQL + "SELECT tweet_id, hashtag FROM tags"


def post_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct account mentioned in each post's text."""
    p = posts(spark, base_dir)
    return p.select("tweet_id", F.explode(mentions(F.col("text"))).alias("mentioned"))


POST_MENTIONS_SQL = """
SELECT DISTINCT tweet_id, m AS mentioned
FROM (SELECT tweet_id, unnest(regexp_extract_all(text, '(?:^|[^\\pL\\pN_])@([A-Za-z0-9_]+)', 1)) AS m FROM posts)
"""


def post_engagement_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Original (non-quoted) posts per source, mean retweets and total favourites, plus an all-sources row."""
    p = posts(spark, base_dir).where(~F.col("is_quote"))
    return p.rollup("source").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg("retweet_count").alias("mean_retweets"),
        F.sum("favorite_count").cast("long").alias("total_favourites"),
    )


POST_ENGAGEMENT_BY_SOURCE_SQL = """
SELECT source, count(*) AS n_posts, avg(retweet_count) AS mean_retweets, sum(favorite_count)::BIGINT AS total_favourites
FROM posts WHERE NOT is_quote GROUP BY ROLLUP (source)
"""


def favourites_by_media(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total favourites per media type (no media counts as 'text'), most liked first."""
    p = posts(spark, base_dir)
    g = p.groupBy(F.coalesce(F.col("media_type"), F.lit("text")).alias("media_type")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("favorite_count").cast("long").alias("total_favourites")
    )
    return number_small(g, [F.col("total_favourites").desc(), F.col("media_type").asc()]).select(
        "position", "media_type", "n_posts", "total_favourites")


FAVOURITES_BY_MEDIA_SQL = """
WITH g AS (SELECT coalesce(media_type, 'text') AS media_type, count(*) AS n_posts, sum(favorite_count)::BIGINT AS total_favourites
           FROM posts GROUP BY 1)
SELECT (row_number() OVER (ORDER BY total_favourites DESC, media_type))::INTEGER AS position, * FROM g
"""


def post_text_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean text length in code points beside the stored display width, and how often they agree."""
    p = posts(spark, base_dir)
    return p.agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg(F.length("text")).alias("mean_text_length"),
        F.avg("display_text_width").alias("mean_display_width"),
        F.count_if(F.length("text") == F.col("display_text_width")).alias("n_equal"),
    )


POST_TEXT_LENGTHS_SQL = """
SELECT count(*) AS n_posts, avg(length(text)) AS mean_text_length, avg(display_text_width) AS mean_display_width,
       count(*) FILTER (WHERE length(text) = display_text_width) AS n_equal
FROM posts
"""


def keyword_post_count(spark: SparkSession, base_dir: str, keyword: str = "zürich") -> DataFrame:
    """Posts whose text contains ``keyword`` literally, ignoring case but not accents."""
    p = posts(spark, base_dir)
    return p.agg(F.lit(keyword).alias("keyword"), F.count_if(folded_contains(F.col("text"), keyword)).alias("n_posts"),
                 F.count(F.lit(1)).alias("n_total"))


KEYWORD_POST_COUNT_SQL = """
SELECT 'zürich' AS keyword, count(*) FILTER (WHERE contains(lower(upper(text)), lower(upper('zürich')))) AS n_posts,
       count(*) AS n_total FROM posts
"""


def status_url_prefix_check(spark: SparkSession, base_dir: str, prefix: str = "https://chirp.example/") -> DataFrame:
    """How many post links start (case-sensitively) with ``prefix``, and how many do not."""
    p = posts(spark, base_dir)
    return p.groupBy(F.col("status_url").startswith(prefix).alias("starts_with")).agg(F.count(F.lit(1)).alias("n_posts"))


STATUS_URL_PREFIX_CHECK_SQL = """
SELECT starts_with(status_url, 'https://chirp.example/') AS starts_with, count(*) AS n_posts FROM posts GROUP BY 1
"""


def popular_account_count(spark: SparkSession, base_dir: str, threshold: int = 100) -> DataFrame:
    """Accounts whose total favourites exceed ``threshold``: how many, their mean total, and all accounts."""
    totals = posts(spark, base_dir).groupBy("screen_name").agg(F.sum("favorite_count").alias("total"))
    return totals.agg(
        F.count_if(F.col("total") > threshold).alias("n_accounts"),
        F.avg(F.when(F.col("total") > threshold, F.col("total"))).alias("mean_total"),
        F.count(F.lit(1)).alias("n_all_accounts"),
    )


POPULAR_ACCOUNT_COUNT_SQL = """
WITH t AS (SELECT screen_name, sum(favorite_count) AS total FROM posts GROUP BY 1)
SELECT count(*) FILTER (WHERE total > 100) AS n_accounts, avg(total) FILTER (WHERE total > 100) AS mean_total,
       count(*) AS n_all_accounts FROM t
"""


def top_favourite_posts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The most favourited posts, every post tied with the k-th kept, ranked with gaps."""
    p = posts(spark, base_dir).select("tweet_id", "screen_name", "favorite_count", "retweet_count")
    return rank_small(top_k_with_ties(p, "favorite_count", k), [F.col("favorite_count").desc()])


TOP_FAVOURITE_POSTS_SQL = """
WITH r AS (SELECT tweet_id, screen_name, favorite_count, retweet_count,
                  (rank() OVER (ORDER BY favorite_count DESC))::INTEGER AS rnk FROM posts)
SELECT * FROM r WHERE favorite_count >= (SELECT min(favorite_count) FROM (SELECT favorite_count FROM posts ORDER BY 1 DESC LIMIT 10))
"""


def account_source_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: a map from posting source to post count, its size, and the main source."""
    per = posts(spark, base_dir).groupBy("screen_name", "source").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("screen_name").agg(
        F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("sources"),
        F.count(F.lit(1)).cast("int").alias("n_sources"),
        F.min(F.struct((-F.col("n")).alias("k"), F.col("source").alias("s")))["s"].alias("main_source"),
    )


ACCOUNT_SOURCE_MAP_SQL = """
WITH per AS (SELECT screen_name, source, count(*) AS n FROM posts GROUP BY 1, 2)
SELECT screen_name, map_from_entries(list((source, n))) AS sources, count(*)::INTEGER AS n_sources,
       arg_min(source, (-n, source)) AS main_source
FROM per GROUP BY screen_name
"""


def posts_matching_pattern(spark: SparkSession, base_dir: str, column: str = "hashtags", pattern: str = r"^c\(") -> DataFrame:
    """Posts whose text ``column`` matches a regular expression anywhere; by default, hashtags stored as a list."""
    return posts(spark, base_dir).where(F.col(column).rlike(pattern)).select("tweet_id", F.col(column).alias("value"))


POSTS_MATCHING_PATTERN_SQL = r"SELECT tweet_id, hashtags AS value FROM posts WHERE regexp_matches(hashtags, '^c\(')"


def folded_tag_profiles(spark: SparkSession, base_dir: str, tag: str | None = None, into: str | None = None) -> DataFrame:
    """Account profiles after one hashtag was merged into another; by default, the second most common into the first."""
    if tag is None or into is None:
        counts = post_hashtags(spark, base_dir).groupBy("hashtag").count().orderBy(F.desc("count"), "hashtag")
        common = [r.hashtag for r in counts.limit(2).collect()]
        into, tag = into or common[0], tag or common[-1]
    return fold_tag(shown_profiles(partial_profiles(posts(spark, base_dir))), tag, into)
