"""House sale analyses: model data, price distributions, least-squares models and resampling tests.

The model data are the distinct sales with a price, flags made boolean and the aliased basement
area left out. Model fits aggregate one cross-product matrix on Spark and solve it on the driver;
only coefficient-sized results leave the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cairn.functions.stats import f_upper_p, t_quantile, t_two_sided_p
from cairn.operators.associations import category_associations
from cairn.operators.distributions import histogram, normal_fit, normal_qq, sigma_coverage
from cairn.operators.inference import bootstrap_means, binomial_share_replicates, percentile_interval
from cairn.operators.linear import (
    build_design, cross_products, design_frame, fitted_rows, linear_dependencies, ols_from_cross, rank_deficient_terms, string_levels,
)
from cairn.operators.quantiles import exact_quantile, exact_quantiles
from cairn.operators.relational import filter_vs_aggregate
from cairn.sources.storage import scratch_path
from cairn.sources.tables import SCHEMAS, load

DEFAULT_TERMS = ["sqft_living", "grade", "waterfront", "view", "yr_built", "zipcode"]
SELECTION_CANDIDATES = [
    "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront", "view", "condition", "grade",
    "sqft_above", "yr_built", "renovated", "zipcode",
]
ALIAS_PREDICTORS = [
    "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront", "view", "condition", "grade",
    "sqft_above", "sqft_basement", "yr_built", "yr_renovated",
]
CORRELATION_COLUMNS = [
    "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "view", "condition", "grade",
    "sqft_above", "yr_built",
]


def _plain(rows):
    """Driver-side result rows with NumPy scalars turned into Python numbers."""
    def conv(v):
        if isinstance(v, np.generic):
            v = v.item()
        if isinstance(v, float) and np.isnan(v):
            return None
        return v
    return [tuple(conv(v) for v in r) for r in rows]


def model_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct priced sales with boolean waterfront and renovated flags, basement and location left out."""
    return model_columns(load(spark, base_dir, "house_sales").dropDuplicates().where(F.col("price").isNotNull()))


def model_columns(sales: DataFrame) -> DataFrame:
    return sales.select(
        "id", "date", "price", "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors",
        (F.col("waterfront") != 0).alias("waterfront"), "view", "condition", "grade", "sqft_above", "yr_built",
        (F.col("yr_renovated") != 0).alias("renovated"), "zipcode",
    )


_MODEL_SQL = """
WITH md AS (
  SELECT id, date, price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, waterfront <> 0 AS waterfront, view,
         condition, grade, sqft_above, yr_built, yr_renovated <> 0 AS renovated, zipcode
  FROM (SELECT DISTINCT * FROM house_sales) WHERE price IS NOT NULL)
"""


def prepare_house_model_data(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the model data (a fresh folder per run) and return it as read back."""
    path = out_dir or scratch_path(spark, "house_model_data")
    model_data(spark, base_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


PREPARE_HOUSE_MODEL_DATA_SQL = _MODEL_SQL + "SELECT * FROM md"


def above_mean_price_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales priced strictly above the mean price of all model-data sales."""
    md = model_data(spark, base_dir)
    mean = md.agg(F.avg("price")).scalar()
    return filter_vs_aggregate(md, "price", F.avg("price"), ">").select(
        "id", "date", "price", "zipcode", mean.alias("mean_price")
    )


ABOVE_MEAN_PRICE_SALES_SQL = _MODEL_SQL + """
SELECT id, date, price, zipcode, (SELECT avg(price) FROM md) AS mean_price FROM md WHERE price > (SELECT avg(price) FROM md)
"""


def premium_zipcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zip codes whose mean price exceeds the mean over all sales."""
    md = model_data(spark, base_dir)
    overall = md.agg(F.avg("price")).scalar()
    z = md.groupBy("zipcode").agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"))
    return z.where(F.col("mean_price") > overall).withColumn("overall_mean", overall)


PREMIUM_ZIPCODES_SQL = _MODEL_SQL + """
SELECT zipcode, count(*) AS n, avg(price) AS mean_price, (SELECT avg(price) FROM md) AS overall_mean
FROM md GROUP BY zipcode HAVING avg(price) > (SELECT avg(price) FROM md)
"""


def zipcode_price_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each sale beside its zip code's count, mean, minimum and maximum price.

    The zip statistics are aggregated (partially, map-side) and joined back, so a zip code holding
    a large share of sales never has to fit in one window task.
    """
    md = model_data(spark, base_dir)
    z = md.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("zip_n"), F.avg("price").alias("zip_mean"),
        F.min("price").alias("zip_min"), F.max("price").alias("zip_max"),
    )
    return md.join(z, "zipcode", "left").select("id", "date", "zipcode", "price", "zip_n", "zip_mean", "zip_min", "zip_max")


ZIPCODE_PRICE_CONTEXT_SQL = _MODEL_SQL + """
SELECT id, date, zipcode, price, count(*) OVER z AS zip_n, avg(price) OVER z AS zip_mean, min(price) OVER z AS zip_min,
       max(price) OVER z AS zip_max
FROM md WINDOW z AS (PARTITION BY zipcode)
"""


def mean_price_by_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean sale price per construction grade."""
    return model_data(spark, base_dir).groupBy("grade").agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean_price"))


MEAN_PRICE_BY_GRADE_SQL = _MODEL_SQL + "SELECT grade, count(*) AS n, avg(price) AS mean_price FROM md GROUP BY grade"


def house_sentinel_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentinel zeros as missing: never renovated, no recorded bedrooms or bathrooms (every row kept)."""
    h = load(spark, base_dir, "house_sales")
    return h.select(
        "id", "date",
        F.nullif(F.col("yr_renovated"), F.lit(0)).alias("yr_renovated"),
        F.nullif(F.col("bedrooms"), F.lit(0)).alias("bedrooms"),
        F.nullif(F.col("bathrooms"), F.lit(0.0)).alias("bathrooms"),
    )


HOUSE_SENTINEL_NULLS_SQL = """
SELECT id, date, nullif(yr_renovated, 0) AS yr_renovated, nullif(bedrooms, 0) AS bedrooms,
       nullif(bathrooms, 0.0) AS bathrooms FROM house_sales
"""


def price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, quartiles and maximum of price over distinct sales (exact, interpolated)."""
    h = load(spark, base_dir, "house_sales").dropDuplicates()
    return exact_quantiles(h, "price", [0.0, 0.25, 0.5, 0.75, 1.0], names=["p0", "p25", "p50", "p75", "p100"])


PRICE_QUANTILES_SQL = """
WITH h AS (SELECT DISTINCT * FROM house_sales)
SELECT count(price) AS n, quantile_cont(price, 0.0) AS p0, quantile_cont(price, 0.25) AS p25,
       quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75, quantile_cont(price, 1.0) AS p100
FROM h
"""


def price_histogram(spark: SparkSession, base_dir: str, bins: int = 30, binwidth: float | None = None) -> DataFrame:
    """Counts and densities of sale price in equal-width bins."""
    return histogram(model_data(spark, base_dir), "price", bins, binwidth)


_HIST_SQL = """
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n,
             CASE WHEN max(x) = min(x) THEN 1.0 ELSE (max(x) - min(x)) / 29 END AS w FROM v),
c AS (SELECT ceil(x / (SELECT w FROM s) - 0.5)::BIGINT AS k, count(*) AS cnt FROM v GROUP BY 1),
g AS (SELECT unnest(range(ceil(lo / w - 0.5)::BIGINT, ceil(hi / w - 0.5)::BIGINT + 1)) AS k FROM s),
hist AS (SELECT g.k * s.w AS bin_center, g.k * s.w - s.w / 2 AS lower, g.k * s.w + s.w / 2 AS upper,
                coalesce(c.cnt, 0) AS count, coalesce(c.cnt, 0) / (s.n * s.w) AS density
         FROM g CROSS JOIN s LEFT JOIN c ON c.k = g.k)
"""
PRICE_HISTOGRAM_SQL = _MODEL_SQL + ", v AS (SELECT price AS x FROM md)," + _HIST_SQL + "SELECT * FROM hist"


def log_price_normal_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of log price beside the normal density with the same mean and sd."""
    return normal_fit(model_data(spark, base_dir), F.ln("price"), 30)


LOG_PRICE_NORMAL_FIT_SQL = _MODEL_SQL + ", v AS (SELECT ln(price) AS x FROM md)," + _HIST_SQL + """,
m AS (SELECT avg(x) AS mu, stddev_samp(x) AS sd FROM v)
SELECT bin_center, count, density,
       exp(-((bin_center - mu) ^ 2) / (2 * sd * sd)) / (sd * sqrt(2 * pi())) AS normal_density
FROM hist, m
"""


def log_price_sigma_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage of log prices within 1, 2 and 3 sds of the mean, beside the normal expectation."""
    return sigma_coverage(model_data(spark, base_dir), F.ln("price"))


def price_normal_qq(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample price quantiles against normal quantiles on p = 0.01..0.99, with the quartile line."""
    return normal_qq(model_data(spark, base_dir), "price")


def price_simple_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of price on living area, with r, R², the slope's standard error, t and p."""
    md = model_data(spark, base_dir).select(F.col("price").alias("y"), F.col("sqft_living").cast("double").alias("x"))
    s = md.agg(
        F.regr_count("y", "x").alias("n"), F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"), F.regr_r2("y", "x").alias("r_squared"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"),
    ).first()
    n = int(s["n"])
    r = s["sxy"] / np.sqrt(s["sxx"] * s["syy"]) if s["sxx"] and s["syy"] else None
    rss = s["syy"] - s["slope"] * s["sxy"] if s["slope"] is not None else None
    se = float(np.sqrt(rss / (n - 2) / s["sxx"])) if n > 2 and s["sxx"] else None
    t = s["slope"] / se if se else None
    row = (n, s["intercept"], s["slope"], r, s["r_squared"], se, t, t_two_sided_p(t, n - 2) if t is not None else None)
    schema = "n long, intercept double, slope double, r double, r_squared double, se_slope double, t_slope double, p_slope double"
    return spark.createDataFrame(_plain([row]), schema)


def price_trend_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of price on living area, separately for waterfront and other homes."""
    md = model_data(spark, base_dir)
    x = F.col("sqft_living").cast("double")
    g = md.groupBy("waterfront").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("price", x).alias("slope"),
        F.regr_intercept("price", x).alias("intercept"), F.regr_r2("price", x).alias("r_squared"),
    )
    return g.where(F.col("n") >= 2)


PRICE_TREND_LINES_SQL = _MODEL_SQL + """
SELECT waterfront, count(*) AS n, regr_slope(price, sqft_living) AS slope, regr_intercept(price, sqft_living) AS intercept,
       regr_r2(price, sqft_living) AS r_squared
FROM md GROUP BY waterfront HAVING count(*) >= 2
"""


def _fit(spark: SparkSession, base_dir: str, terms: Sequence[str]):
    md = model_data(spark, base_dir)
    used = md.dropna(subset=list(terms) + ["price"])
    design = build_design(used, terms)
    frame = design_frame(used, design, "price", keep=["id", "date"])
    zz = cross_products(frame, len(design.names))
    return used, design, frame, zz, ols_from_cross(zz, design.names)


def house_design_matrix(spark: SparkSession, base_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Expanded predictor rows: intercept, numbers, booleans as 0/1 and one indicator per extra level."""
    md = model_data(spark, base_dir)
    used = md.dropna(subset=list(terms))
    design = build_design(used, terms)
    return used.select("id", "date", "price", F.array(*design.columns).alias("x"),
                       F.array(*[F.lit(n) for n in design.names]).alias("names"))


def house_price_regression(spark: SparkSession, base_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Least-squares coefficients with standard errors, t values and two-sided p-values."""
    *_, fit = _fit(spark, base_dir, terms)
    se = fit.std_errors()
    rows = []
    for name, b, s in zip(fit.names, fit.coef, se):
        t = float(b / s) if s > 0 else None
        rows.append((name, float(b), float(s), t, t_two_sided_p(t, fit.df_resid) if t is not None else None))
    return spark.createDataFrame(_plain(rows), "term string, estimate double, std_error double, t_value double, p_value double")


def house_model_fit_stats(spark: SparkSession, base_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """R², adjusted R², residual standard error and the overall F test of the house price model."""
    *_, fit = _fit(spark, base_dir, terms)
    p, n = fit.p, fit.n
    f = ((fit.tss - fit.rss) / (p - 1)) / (fit.rss / (n - p)) if p > 1 and fit.rss > 0 else None
    row = (n, p, fit.r_squared, fit.adj_r_squared, fit.sigma, f, p - 1, n - p, f_upper_p(f, p - 1, n - p))
    return spark.createDataFrame(_plain([row]), "n long, p int, r_squared double, adj_r_squared double, sigma double, "
                                        "f_statistic double, f_df1 int, f_df2 long, f_p_value double")


#: Leverage this close to 1 is 1 but for rounding: the sale alone fixes a coefficient.
FULL_LEVERAGE = 1e-7


def house_regression_diagnostics(spark: SparkSession, base_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """Per sale: fitted price, residual, leverage, standardised residual and scale-location value."""
    _, _, frame, _, fit = _fit(spark, base_dir, terms)
    rows = fitted_rows(frame, fit, ["id", "date"])
    sigma = float(fit.sigma)
    std = F.when(F.col("leverage") < 1 - FULL_LEVERAGE, F.col("residual") / (F.lit(sigma) * F.sqrt(1 - F.col("leverage"))))
    return rows.select(
        "id", "date", F.col("y").alias("price"), "fitted", "residual", "leverage", std.alias("std_residual"),
        F.sqrt(F.abs(std)).alias("sqrt_abs_std_residual"),
    )


def house_nested_anova(spark: SparkSession, base_dir: str, terms: Sequence[str] = DEFAULT_TERMS) -> DataFrame:
    """F test of the full model's extra terms over price on living area alone, on the same rows."""
    _, design, _, zz, large = _fit(spark, base_dir, terms)
    small = ols_from_cross(zz, design.names, [design.names.index("(Intercept)"), design.names.index("sqft_living")])
    d_small, d_large = small.df_resid, large.df_resid
    f = ((small.rss - large.rss) / (d_small - d_large)) / (large.rss / d_large)
    row = (small.rss, large.rss, d_small, d_large, f, f_upper_p(f, d_small - d_large, d_large))
    return spark.createDataFrame(_plain([row]), "rss_small double, rss_large double, df_small long, df_large long, "
                                        "f_statistic double, p_value double")


def house_forward_selection(spark: SparkSession, base_dir: str, max_steps: int = 4,
                            candidates: Sequence[str] = SELECTION_CANDIDATES) -> DataFrame:
    """Add, step by step, the candidate that most raises adjusted R²; one cross-product pass scores all."""
    md = model_data(spark, base_dir).dropna(subset=list(candidates) + ["price"])
    design = build_design(md, candidates)
    frame = design_frame(md, design, "price")
    zz = cross_products(frame, len(design.names))
    cols_of = {t: [i for i, s in enumerate(design.source_terms) if s == t] for t in candidates}
    chosen: list[str] = []
    best_adj = 0.0
    rows = []
    for step in range(1, max_steps + 1):
        scored = []
        for t in sorted(set(candidates) - set(chosen)):
            idx = [0] + [i for c in chosen + [t] for i in cols_of[c]]
            try:
                fit = ols_from_cross(zz, design.names, idx)
            except (ValueError, np.linalg.LinAlgError):
                continue
            scored.append((-fit.adj_r_squared, t, fit))
        if not scored:
            break
        scored.sort(key=lambda s: (s[0], s[1]))
        neg_adj, term, fit = scored[0]
        if -neg_adj <= best_adj:
            break
        best_adj = -neg_adj
        chosen.append(term)
        rows.append((step, term, float(fit.r_squared), float(fit.adj_r_squared)))
    return spark.createDataFrame(_plain(rows), "step int, term_added string, r_squared double, adj_r_squared double")


def house_aliased_terms(spark: SparkSession, base_dir: str, predictors: Sequence[str] = ALIAS_PREDICTORS) -> DataFrame:
    """Predictors that equal an intercept plus a combination of earlier non-aliased predictors."""
    h = load(spark, base_dir, "house_sales").dropDuplicates().where(F.col("price").isNotNull()).dropna(subset=list(predictors))
    names = ["(Intercept)"] + list(predictors)
    frame = h.select(F.array(F.lit(1.0), *[F.col(c).cast("double") for c in predictors]).alias("x"),
                     F.col("price").alias("y"))
    zz = cross_products(frame, len(names))
    rows = []
    for term, combo in linear_dependencies(zz, names):
        tol = 1e-6
        kept = [(t, float(round(c, 6))) for t, c in combo if abs(c) > tol]
        order = {n: i for i, n in enumerate(names)}
        kept.sort(key=lambda tc: order[tc[0]])
        rows.append((term, [{"term": t, "coefficient": c} for t, c in kept]))
    schema = T.StructType([
        T.StructField("term", T.StringType()),
        T.StructField("combination", T.ArrayType(T.StructType([
            T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())]))),
    ])
    return spark.createDataFrame(rows, schema)


def house_pairwise_correlations(spark: SparkSession, base_dir: str, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r and its two-sided t-test p-value for every pair of numeric model-data columns."""
    md = model_data(spark, base_dir)
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"n{i}"),
                 F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(f"r{i}")]
    s = md.agg(*aggs).first()
    rows = []
    for i, (a, b) in enumerate(pairs):
        n, r = int(s[f"n{i}"]), s[f"r{i}"]
        if r is not None and np.isnan(r):
            r = None
        p = None
        if r is not None and n > 2:
            t = float(np.inf) if abs(r) >= 1 else r * np.sqrt((n - 2) / (1 - r * r))
            p = t_two_sided_p(t, n - 2)
        rows.append((a, b, n, r, p))
    return spark.createDataFrame(_plain(rows), "col_x string, col_y string, n long, r double, p_value double")


def house_category_associations(spark: SparkSession, base_dir: str, numbers: Sequence[str] = CORRELATION_COLUMNS,
                                categories: Sequence[str] = ("waterfront", "renovated", "zipcode")) -> DataFrame:
    """How strongly each categorical column goes with every number (eta squared) and with each other (Cramér's V)."""
    return category_associations(model_data(spark, base_dir), numbers, categories)


HOUSE_CATEGORY_ASSOCIATIONS_SQL = _MODEL_SQL + """,
long AS (UNPIVOT (SELECT price::DOUBLE AS price, bedrooms::DOUBLE AS bedrooms, bathrooms::DOUBLE AS bathrooms,
                         sqft_living::DOUBLE AS sqft_living, sqft_lot::DOUBLE AS sqft_lot, floors::DOUBLE AS floors, view::DOUBLE AS view,
                         condition::DOUBLE AS condition, grade::DOUBLE AS grade, sqft_above::DOUBLE AS sqft_above, yr_built::DOUBLE AS yr_built,
                         waterfront::VARCHAR AS c1, renovated::VARCHAR AS c2, zipcode AS c3 FROM md)
         ON price, bedrooms, bathrooms, sqft_living, sqft_lot, floors, view, condition, grade, sqft_above, yr_built INTO NAME col_x VALUE v),
mixed AS (SELECT col_x, unnest(['waterfront', 'renovated', 'zipcode']) AS col_y, unnest([c1, c2, c3]) AS level, v FROM long),
present AS (SELECT *, avg(v) OVER (PARTITION BY col_x, col_y) AS mean, avg(v) OVER (PARTITION BY col_x, col_y, level) AS level_mean
            FROM mixed WHERE level IS NOT NULL),
pairs AS (SELECT unnest(['waterfront', 'waterfront', 'renovated']) AS col_x, unnest(['renovated', 'zipcode', 'zipcode']) AS col_y,
                 unnest([waterfront::VARCHAR, waterfront::VARCHAR, renovated::VARCHAR]) AS a, unnest([renovated::VARCHAR, zipcode, zipcode]) AS b FROM md),
cross_table AS (SELECT col_x, col_y, a, b, count(*) AS k FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL),
shares AS (SELECT *, k * k / (sum(k) OVER (PARTITION BY col_x, col_y, a) * sum(k) OVER (PARTITION BY col_x, col_y, b)) AS share FROM cross_table)
SELECT col_x, col_y, count(*) AS n, 'eta_squared' AS measure,
       CASE WHEN count(DISTINCT level) > 1 AND min(v) < max(v) THEN sum((level_mean - mean) ^ 2) / sum((v - mean) ^ 2) END AS strength
FROM present GROUP BY col_x, col_y
UNION ALL
SELECT col_x, col_y, sum(k)::BIGINT, 'cramers_v',
       CASE WHEN least(count(DISTINCT a), count(DISTINCT b)) > 1
            THEN sqrt(greatest(sum(share) - 1, 0) / (least(count(DISTINCT a), count(DISTINCT b)) - 1)) END
FROM shares GROUP BY col_x, col_y
"""


def estimate_missing_prices(spark: SparkSession, base_dir: str, terms: Sequence[str] = DEFAULT_TERMS, confidence: float = 0.95) -> DataFrame:
    """Estimated price of each distinct sale recorded without one, with a prediction interval.

    Terms that repeat a combination of earlier ones are left out of the fit. Sales with a missing
    predictor, or of a category without any priced sale, get no estimate.
    """
    md = model_data(spark, base_dir).dropna(subset=list(terms))
    levels = {t: string_levels(md, t) for t, kind in md.dtypes if t in terms and kind == "string"}
    design = build_design(md, terms, levels=levels)
    sums = cross_products(design_frame(md, design, "price"), len(design.names))
    aliased = set(rank_deficient_terms(sums[:-1, :-1], design.names))
    kept = [i for i in range(len(design.names)) if i not in aliased]
    fit = ols_from_cross(sums, design.names, kept)
    reach = t_quantile((1 + confidence) / 2, fit.df_resid) * fit.sigma

    unpriced = load(spark, base_dir, "house_sales").dropDuplicates().where(F.col("price").isNull())
    rows = model_columns(unpriced)
    known = reduce(and_, [F.col(t).isin(of) for t, of in levels.items()] + [F.col(t).isNotNull() for t in terms])
    frame = rows.select("id", "date", F.coalesce(known, F.lit(False)).alias("known"), F.array(
        *[F.coalesce(design.columns[i], F.lit(0.0)) for i in kept]).alias("x"), F.lit(0.0).alias("y"))
    found = fitted_rows(frame, fit, ["id", "date", "known"])
    half = F.lit(float(reach)) * F.sqrt(1 + F.col("leverage"))
    return found.select("id", "date", *[F.when(F.col("known"), value).alias(name) for name, value in [
        ("estimated_price", F.col("fitted")), ("lower", F.col("fitted") - half), ("upper", F.col("fitted") + half)]])


def _distinct_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "house_sales").dropDuplicates()


def lot_area_bootstrap_replicates(spark: SparkSession, base_dir: str, reps: int = 1000, seed: int = 1) -> DataFrame:
    """One mean lot area per Poisson-bootstrap resample of the distinct sales."""
    h = _distinct_sales(spark, base_dir)
    return bootstrap_means(h, "sqft_lot", reps, seed).select("replicate", "stat")


def lot_area_bootstrap_interval(spark: SparkSession, base_dir: str, reps: int = 1000, seed: int = 1,
                                levels: Sequence[float] = (0.95, 0.99)) -> DataFrame:
    """Bootstrap estimate with percentile intervals for the mean lot area."""
    r = lot_area_bootstrap_replicates(spark, base_dir, reps, seed)
    parts = [percentile_interval(r, lv).select(F.lit(float(lv)).alias("level"), F.lit(reps).alias("reps"), "*")
             for lv in levels]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def pre_1920_share_convergence(spark: SparkSession, base_dir: str, counts: Sequence[int] = (200, 1000, 5000, 10000, 50000),
                               seed: int = 1) -> DataFrame:
    """Bootstrap estimate and 95% interval of the pre-1920 share for growing replicate counts.

    The largest run is drawn once; each smaller count uses its first replicates.
    """
    h = _distinct_sales(spark, base_dir)
    s = h.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("yr_built") < 1920).cast("double")).alias("p"))
    reps = binomial_share_replicates(spark, s.select("n").scalar(), s.select("p").scalar(), max(counts), seed)
    out = None
    for c in counts:
        part = reps.where(F.col("replicate") <= c).agg(
            F.lit(int(c)).alias("reps"), F.avg("stat").alias("estimate"),
            F.percentile("stat", 0.025).alias("lower"), F.percentile("stat", 0.975).alias("upper"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def test_mean_price(spark: SparkSession, base_dir: str, mu: float | None = None, reps: int = 5000, seed: int = 1) -> DataFrame:
    """Two-sided bootstrap test of mean price against ``mu`` (default: the median price).

    The null distribution is the bootstrap distribution of the mean of price − m + mu.
    """
    md = model_data(spark, base_dir)
    m = md.agg(F.avg("price")).scalar()
    mu_col = F.lit(float(mu)) if mu is not None else exact_quantile(md, "price", 0.5)
    r = bootstrap_means(md, "price", reps, seed).withColumn("stat", F.col("stat") - m + mu_col)
    obs = md.agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("observed_mean"))
    tail = r.agg(
        F.avg((F.col("stat") >= m).cast("double")).alias("up"), F.avg((F.col("stat") <= m).cast("double")).alias("down")
    )
    p = F.least(F.lit(1.0), 2 * F.least(tail.select("up").scalar(), tail.select("down").scalar()))
    return obs.select("n", "observed_mean", mu_col.cast("double").alias("mu"), F.lit(reps).alias("reps"), p.alias("p_value"))


def test_renovated_share(spark: SparkSession, base_dir: str, p0: float = 0.05, reps: int = 2000, seed: int = 1) -> DataFrame:
    """One-sided test of the renovated share against draws of n sales at probability ``p0``."""
    md = model_data(spark, base_dir)
    obs = md.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("renovated").cast("double")).alias("observed_prop"))
    r = binomial_share_replicates(spark, obs.select("n").scalar(), F.lit(float(p0)), reps, seed)
    p = r.agg(F.avg((F.col("stat") >= obs.select("observed_prop").scalar()).cast("double"))).scalar()
    return obs.select("n", "observed_prop", F.lit(float(p0)).alias("p0"), F.lit(reps).alias("reps"), p.alias("p_value"))
