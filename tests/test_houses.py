import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.plans import houses
from cairn.streaming.merge import latest_per_key, merge_batch
from tests.conftest import data_dir
from tests.oracle import assert_matches, duck

CASES = [
    (houses.prepare_house_model_data, houses.PREPARE_HOUSE_MODEL_DATA_SQL),
    (houses.above_mean_price_sales, houses.ABOVE_MEAN_PRICE_SALES_SQL),
    (houses.premium_zipcodes, houses.PREMIUM_ZIPCODES_SQL),
    (houses.zipcode_price_context, houses.ZIPCODE_PRICE_CONTEXT_SQL),
    (houses.mean_price_by_grade, houses.MEAN_PRICE_BY_GRADE_SQL),
    (houses.house_sentinel_nulls, houses.HOUSE_SENTINEL_NULLS_SQL),
    (houses.price_quantiles, houses.PRICE_QUANTILES_SQL),
    (houses.price_histogram, houses.PRICE_HISTOGRAM_SQL),
    (houses.log_price_normal_fit, houses.LOG_PRICE_NORMAL_FIT_SQL),
    (houses.price_trend_lines, houses.PRICE_TREND_LINES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_houses_match_sql(spark, scale, fn, sql):
    base = data_dir(scale)
    assert_matches(fn(spark, base), duck(base), sql, rel=1e-9, abs_=1e-6)


def _numpy_fit(spark, base):
    md = houses.model_data(spark, base).toPandas()
    levels = sorted(md["zipcode"].unique())[1:]
    cols = [np.ones(len(md)), md["sqft_living"], md["grade"], md["waterfront"].astype(float), md["view"], md["yr_built"]]
    cols += [(md["zipcode"] == lv).astype(float) for lv in levels]
    x = np.column_stack(cols).astype(float)
    y = md["price"].to_numpy(float)
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    return x, y, coef


def test_regression_agrees_with_numpy(spark):
    base = data_dir("sf0.01")
    x, y, coef = _numpy_fit(spark, base)
    got = houses.house_price_regression(spark, base).collect()
    assert len(got) == len(coef)
    np.testing.assert_allclose([r.estimate for r in got], coef, rtol=1e-6, atol=1e-3)
    resid = y - x @ coef
    n, p = x.shape
    sigma2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sigma2)
    np.testing.assert_allclose([r.std_error for r in got], se, rtol=1e-5)
    stats = houses.house_model_fit_stats(spark, base).first()
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert stats.r_squared == pytest.approx(r2, rel=1e-8)
    diag = houses.house_regression_diagnostics(spark, base).toPandas()
    hat = np.einsum("ij,jk,ik->i", x, np.linalg.inv(x.T @ x), x)
    assert diag["leverage"].sum() == pytest.approx(hat.sum(), rel=1e-6)
    assert diag["residual"].abs().sum() == pytest.approx(np.abs(resid).sum(), rel=1e-6)


def test_simple_regression_and_anova(spark):
    base = data_dir("sf0.01")
    md = houses.model_data(spark, base).toPandas()
    slope, intercept = np.polyfit(md["sqft_living"].astype(float), md["price"], 1)
    r = houses.price_simple_regression(spark, base).first()
    assert r.slope == pytest.approx(slope, rel=1e-8)
    assert r.intercept == pytest.approx(intercept, rel=1e-6)
    assert r.r == pytest.approx(np.corrcoef(md["sqft_living"], md["price"])[0, 1], rel=1e-9)
    a = houses.house_nested_anova(spark, base).first()
    assert a.rss_small > a.rss_large > 0 and 0 <= a.p_value <= 1


def test_aliased_terms_finds_basement(spark):
    rows = houses.house_aliased_terms(spark, data_dir("sf0.01")).collect()
    assert [r.term for r in rows] == ["sqft_basement"]
    combo = {c.term: c.coefficient for c in rows[0].combination}
    assert combo == {"sqft_living": pytest.approx(1.0), "sqft_above": pytest.approx(-1.0)}


def test_forward_selection_increases_adjusted_r2(spark):
    rows = houses.house_forward_selection(spark, data_dir("sf0.01")).collect()
    assert 1 <= len(rows) <= 4
    adj = [r.adj_r_squared for r in rows]
    assert adj == sorted(adj)


def test_bootstrap_within_bounds(spark):
    base = data_dir("sf0.01")
    h = houses._distinct_sales(spark, base).toPandas()
    m, se = h["sqft_lot"].mean(), h["sqft_lot"].std() / np.sqrt(len(h))
    reps = houses.lot_area_bootstrap_replicates(spark, base, reps=1000, seed=3).toPandas()
    assert len(reps) == 1000
    assert abs(reps["stat"].mean() - m) <= 0.15 * se
    assert abs(reps["stat"].std() - se) <= 0.1 * se
    again = houses.lot_area_bootstrap_replicates(spark, base, reps=1000, seed=3)
    spread = houses._distinct_sales(spark, base).repartition(7)
    from cairn.operators.inference import bootstrap_means
    other = bootstrap_means(spread, "sqft_lot", 1000, 3).toPandas().sort_values("replicate")
    np.testing.assert_allclose(other["stat"].to_numpy(), reps.sort_values("replicate")["stat"].to_numpy(), rtol=1e-12)
    iv = houses.lot_area_bootstrap_interval(spark, base).toPandas().set_index("level")
    for level, z in ((0.95, 1.959964), (0.99, 2.575829)):
        assert abs(iv.loc[level, "lower"] - (m - z * se)) <= 0.6 * se
        assert abs(iv.loc[level, "upper"] - (m + z * se)) <= 0.6 * se


def test_latest_sales_merge_is_order_free(spark):
    h = spark.read.parquet(data_dir("odd") + "/house_sales.parquet")
    one_pass = latest_per_key(h)
    parts = h.randomSplit([0.3, 0.3, 0.4], seed=5)
    merged = None
    for b in [parts[2], parts[0], parts[2], parts[1], parts[0]]:
        merged = merge_batch(merged, b)
    assert merged.exceptAll(one_pass).count() == 0 and one_pass.exceptAll(merged).count() == 0
    assert one_pass.count() == h.select("id").distinct().count()
