"""Small made-up tables for cases at the edges of definitions."""

import pytest

from cairn.operators.distributions import histogram
from cairn.plans import houses
from tests.conftest import data_dir


def test_lowest_bin_holds_its_lower_edge(spark):
    values = spark.createDataFrame([(150.0,), (190.0,), (260.0,)], "x double")
    bins = {r.bin_center: r["count"] for r in histogram(values, "x", binwidth=100).collect()}
    assert bins == {200.0: 2, 300.0: 1}


def test_histogram_of_one_value_on_an_edge(spark):
    assert [r["count"] for r in histogram(spark.createDataFrame([(0.5,)] * 3, "x double"), "x").collect()] == [3]


def test_full_leverage_has_no_standard_residual(spark):
    rows = houses.house_regression_diagnostics(spark, data_dir("sf0.01"))
    full = rows.where("leverage > 0.999999").collect()
    assert full and all(r.std_residual is None for r in full)
