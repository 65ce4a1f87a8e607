import pytest

from cairn.llm.source_mix import raked


def test_contradicting_targets_settle(spark):
    """Source a has English only and b German only, so their targets can't both be met."""
    cells = spark.createDataFrame([("a", "en", 1000), ("b", "de", 1000), ("c", "fr", 1000)], "source string, lang string, tokens long")
    source = spark.createDataFrame([("a", 0.9), ("b", 0.1), ("c", 0.0)], "source string, target double")
    lang = spark.createDataFrame([("en", 0.2), ("de", 0.8), ("fr", 0.0)], "lang string, target double")
    weights = {r.source: r.weight for r in raked(cells, {"source": source, "lang": lang}, 500.0).collect()}
    assert weights == pytest.approx({"a": 100, "b": 400, "c": 0})


def test_weights_meet_both_targets(spark):
    cells = spark.createDataFrame([("a", "en", 4000), ("a", "de", 1000), ("b", "en", 2000), ("b", "de", 3000)],
                                  "source string, lang string, tokens long")
    half = [spark.createDataFrame([(x, 0.5), (y, 0.5)], f"{m} string, target double") for m, x, y in (("source", "a", "b"), ("lang", "en", "de"))]
    got = {(r.source, r.lang): r.weight for r in raked(cells, dict(zip(("source", "lang"), half)), 1000.0).collect()}
    same = 500 * 6 ** 0.5 / (6 ** 0.5 + 1)  # raking keeps the odds ratio of the corpus, here 6
    assert got == pytest.approx({("a", "en"): same, ("b", "de"): same, ("a", "de"): 500 - same, ("b", "en"): 500 - same}, rel=0.02)
