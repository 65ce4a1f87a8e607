import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.functions.stats import normal_cdf
from cairn.operators.inference import bootstrap_means, chosen, permutation_group_sums
from cairn.plans import houses
from tests.conftest import data_dir


@pytest.mark.parametrize("size", [0, 1, 7, 10, 13])
def test_choices_are_uniform(size):
    draws, counts = np.random.default_rng(3), np.array([1, 5, 0, 7])
    found = np.array([chosen(counts, size, draws) for _ in range(20_000)])
    assert (found.sum(axis=1) == size).all() and (found <= counts).all() and (found >= 0).all()
    share = counts / 13
    spread = size * share * (1 - share) * (13 - size) / 12
    np.testing.assert_allclose(found.mean(axis=0), size * share, atol=0.05)
    np.testing.assert_allclose(found.var(axis=0), spread, atol=0.08)


def test_choices_from_more_items_than_numpy_draws_at_once():
    counts = np.array([10**12, 3 * 10**12, 5])
    found = chosen(counts, 2 * 10**12, np.random.default_rng(1))
    assert found.sum() == 2 * 10**12 and abs(found[0] - 5 * 10**11) < 5e6


def test_replicates_do_not_depend_on_partitions_and_have_the_right_spread(spark):
    rows = spark.range(3000).select((F.col("id") % 7 * F.col("id") % 11).cast("double").alias("x"), (F.col("id") % 3 == 0).alias("a"))
    mean, sd = rows.agg(F.avg("x"), F.stddev_samp("x")).first()
    one, other = [{r.replicate: round(r.stat, 9) for r in bootstrap_means(t, "x", 2000, 5).collect()} for t in (rows, rows.repartition(5))]
    assert one == other and len(one) == 2000
    assert np.std(list(one.values())) == pytest.approx(sd / 3000**0.5, rel=0.1) and abs(np.mean(list(one.values())) - mean) < sd / 1000
    sums = np.array([r.sum_a for r in permutation_group_sums(rows, "x", F.col("a"), 2000).collect()])
    assert sums.mean() / 1000 == pytest.approx(mean, abs=0.01)
    assert sums.std() == pytest.approx(sd * (1000 * 2 / 3) ** 0.5, rel=0.1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_mean_price_agrees_with_the_normal_approximation(spark, scale):
    base = data_dir(scale)
    m, sd, n = houses.model_data(spark, base).agg(F.avg("price"), F.stddev_samp("price"), F.count("price")).first()
    for shift in (0.5, 1.5):
        found = houses.test_mean_price(spark, base, mu=m + shift * sd / n**0.5).first()
        assert found.observed_mean == pytest.approx(m) and abs(found.p_value - 2 * (1 - normal_cdf(shift))) < 0.03
