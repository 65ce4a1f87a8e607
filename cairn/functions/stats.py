"""Distribution functions for test statistics, usable on the driver and as Arrow-batched UDFs.

Spark SQL has no Student t, F or inverse-normal functions. These are the standard series and
continued-fraction forms (regularised incomplete beta by the modified Lentz method). They are
applied to a handful of statistic rows, never to table rows.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_STD = NormalDist()


def normal_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def normal_ppf(p: float) -> float:
    return _STD.inv_cdf(p)


def _beta_cf(a: float, b: float, x: float) -> float:
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(lbeta)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or (isinstance(t, float) and math.isnan(t)):
        return None
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(p: float, df: float) -> float:
    """The value that Student's t with ``df`` degrees of freedom stays below with probability ``p``, for ``p`` over a half."""
    if df <= 0:
        return math.nan
    low, high = 0.0, 1.0
    while t_two_sided_p(high, df) > 2 * (1 - p):
        high *= 2
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if t_two_sided_p(middle, df) > 2 * (1 - p) else (low, middle)
    return high


def f_upper_p(f: float | None, d1: float | None, d2: float | None) -> float | None:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0 or (isinstance(f, float) and math.isnan(f)):
        return None
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def normal_two_sided_p(z: float | None) -> float | None:
    if z is None or (isinstance(z, float) and math.isnan(z)):
        return None
    return 2.0 * (1.0 - normal_cdf(abs(z)))


def _none(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


@F.pandas_udf(T.DoubleType())
def _t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([t_two_sided_p(_none(a), _none(b)) for a, b in zip(t, df)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _f_p_udf(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    return pd.Series([f_upper_p(_none(a), _none(b), _none(c)) for a, b, c in zip(f, d1, d2)], dtype="float64")


def t_p_value(t: Column, df: Column) -> Column:
    """Two-sided Student t p-value as a Column (Arrow-batched helper over statistic rows)."""
    return _t_p_udf(t.cast("double"), df.cast("double"))


def f_p_value(f: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail F p-value as a Column."""
    return _f_p_udf(f.cast("double"), d1.cast("double"), d2.cast("double"))


@F.pandas_udf(T.DoubleType())
def _norm_p_udf(z: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided_p(_none(a)) for a in z], dtype="float64")


def normal_p_two_sided(z: Column) -> Column:
    """Two-sided standard normal p-value as a Column."""
    return _norm_p_udf(z.cast("double"))
