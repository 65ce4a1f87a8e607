import pytest

from cairn.plans import orders, posts
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck

CASES = [
    (orders.orders_by_segment_share, orders.ORDERS_BY_SEGMENT_SHARE_SQL),
    (posts.posts_matching_pattern, posts.POSTS_MATCHING_PATTERN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_shares_and_patterns_match_sql(spark, scale, fn, sql):
    base = data_dir(scale)
    assert_matches(fn(spark, base), duck(base), sql)
