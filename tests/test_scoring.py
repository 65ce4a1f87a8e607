import random

import numpy as np
import pytest

from cairn.functions.stats import t_quantile
from cairn.operators.scoring import class_scores
from cairn.plans import houses
from tests.conftest import data_dir


def test_auc_equals_the_share_of_all_pairs(spark):
    pick = random.Random(2)
    rows = [(pick.randrange(12) / 11, pick.random() < 0.4) for _ in range(300)]
    yes, no = [[p for p, label in rows if label is side] for side in (True, False)]
    share = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    found = class_scores(spark.createDataFrame(rows, "probability double, label boolean").repartition(5)).first()
    assert found.n == 300 and found.auc == pytest.approx(share) and found.majority_share == max(len(yes), len(no)) / 300
    assert found.accuracy == pytest.approx(sum((p >= 0.5) == label for p, label in rows) / 300)
    one_class = class_scores(spark.createDataFrame([(0.2, True)], "probability double, label boolean")).first()
    assert one_class.auc is None and one_class.accuracy == 0
    assert class_scores(spark.createDataFrame([], "probability double, label boolean")).first().n == 0


def test_t_quantiles():
    assert [round(t_quantile(0.975, df), 4) for df in (1, 10, 1000)] == [12.7062, 2.2281, 1.9623]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_missing_prices_match_least_squares_in_numpy(spark, scale):
    base = data_dir(scale)
    found = houses.estimate_missing_prices(spark, base).toPandas().sort_values(["id", "date", "estimated_price"], ignore_index=True)
    sales = spark.read.parquet(f"{base}/house_sales.parquet").dropDuplicates().toPandas()
    terms = ["sqft_living", "grade", "waterfront", "view", "yr_built"]
    priced, unpriced = sales[sales.price.notna()].dropna(subset=terms + ["zipcode"]), sales[sales.price.isna()]
    zips = sorted(priced.zipcode.unique())

    def design(rows):
        return np.column_stack([np.ones(len(rows)), rows[terms].astype(float), *[(rows.zipcode == z).astype(float) for z in zips[1:]]])

    x, y, new = design(priced), priced.price.to_numpy(), design(unpriced)
    kept = []
    for j in range(x.shape[1]):
        scaled = x[:, kept + [j]] / np.maximum(np.linalg.norm(x[:, kept + [j]], axis=0), 1e-300)
        if np.linalg.svd(scaled, compute_uv=False)[-1] > 1e-7:
            kept.append(j)
    x, new = x[:, kept], new[:, kept]
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    sigma = (np.sum((y - x @ beta) ** 2) / (len(y) - len(kept))) ** 0.5
    half = t_quantile(0.975, len(y) - len(kept)) * sigma * np.sqrt(1 + np.einsum("ij,jk,ik->i", new, np.linalg.pinv(x.T @ x), new))
    value = np.where(unpriced.zipcode.isin(zips), new @ beta, np.nan)
    want = unpriced.assign(estimated_price=value, lower=value - half, upper=value + half).sort_values(
        ["id", "date", "estimated_price"], ignore_index=True)
    assert len(found) == len(want) > 0
    np.testing.assert_allclose(found[["estimated_price", "lower", "upper"]], want[["estimated_price", "lower", "upper"]], rtol=1e-4)
