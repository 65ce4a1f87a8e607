import duckdb
import pytest
from pyspark.sql import functions as F

from cairn.plans import posts, tables
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck

CASES = [
    (posts.post_hashtags, posts.POST_HASHTAGS_SQL),
    (posts.post_mentions, posts.POST_MENTIONS_SQL),
    (posts.post_engagement_by_source, posts.POST_ENGAGEMENT_BY_SOURCE_SQL),
    (posts.favourites_by_media, posts.FAVOURITES_BY_MEDIA_SQL),
    (posts.post_text_lengths, posts.POST_TEXT_LENGTHS_SQL),
    (posts.keyword_post_count, posts.KEYWORD_POST_COUNT_SQL),
    (posts.status_url_prefix_check, posts.STATUS_URL_PREFIX_CHECK_SQL),
    (posts.popular_account_count, posts.POPULAR_ACCOUNT_COUNT_SQL),
    (posts.top_favourite_posts, posts.TOP_FAVOURITE_POSTS_SQL),
    (posts.account_source_map, posts.ACCOUNT_SOURCE_MAP_SQL),
    (tables.null_counts, tables.NULL_COUNTS_SQL),
    (tables.null_counts_by_type, tables.NULL_COUNTS_BY_TYPE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_posts_and_tables_match_sql(spark, scale, fn, sql):
    base = data_dir(scale)
    assert_matches(fn(spark, base), duck(base), sql)


def test_hashtag_parsing_examples(spark):
    from cairn.functions.text import hashtag_list, mentions
    # made-up post fields for the test
    df = spark.createDataFrame([('c("SQL", "sql", " Zürich ")', "hi @Ann_1, mail x@y.com and @bob@carl")],
                               "h string, t string")
    row = df.select(hashtag_list(F.col("h")).alias("tags"), mentions(F.col("t")).alias("m")).first()
    assert row.tags == ["sql", "zürich"]
    assert row.m == ["Ann_1", "bob"]


@pytest.mark.parametrize("table", ["employees", "house_sales", "posts", "bike_trips"])
def test_profile_and_describe(spark, table):
    base = data_dir("odd")
    prof = {r.column_name: r for r in tables.profile_table(spark, base, table).collect()}
    con = duckdb.connect()
    path = f"{base}/{table}.parquet"
    n = con.sql(f"SELECT count(*) FROM '{path}'").fetchall()[0][0]
    desc = tables.describe_table(spark, base, table).collect()
    assert [r.ordinal for r in desc] == list(range(1, len(desc) + 1))
    assert all(r.n_rows == n for r in desc)
    for r in desc:
        col = r.column_name
        nulls, distinct = con.sql(f'SELECT count(*) - count("{col}"), count(DISTINCT "{col}") FROM \'{path}\'').fetchall()[0]
        assert prof[col].n_missing == nulls and prof[col].n_distinct == distinct
        if r.data_type in ("int", "bigint", "double") or r.data_type.startswith("decimal"):
            q = con.sql(f'SELECT quantile_cont("{col}"::DOUBLE, 0.25), avg("{col}"::DOUBLE) FROM \'{path}\'').fetchall()[0]
            assert prof[col].p25 == pytest.approx(q[0]) and prof[col].mean == pytest.approx(q[1])
        if r.data_type == "string":
            lo = con.sql(f'SELECT min(length("{col}")) FROM \'{path}\'').fetchall()[0][0]
            assert prof[col].min_length == lo
