"""Special functions used by the statistical reports.

The normal CDF and its inverse run as vectorized pandas UDFs (Arrow batches)
over already-aggregated rows: distinct values or a bounded sample.  The
digamma of positive integers and the Kolmogorov tail stay JVM-side.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType



def normal_cdf_array(z: np.ndarray) -> np.ndarray:
    """Standard normal CDF of a whole array, to 12 digits in both tails; NaN stays NaN.

    A power series around zero, and a continued fraction from three deviations on.
    """
    a = np.minimum(np.abs(z), 40.0)
    density = np.exp(-a * a / 2) / math.sqrt(2 * math.pi)
    near = np.minimum(a, 3.0)
    term = total = near
    for k in range(3, 101, 2):
        term = term * near * near / k
        total = total + term
    far = np.maximum(a, 3.0)
    fraction = far
    for k in range(100, 0, -1):
        fraction = far + k / fraction
    upper = np.where(a < 3, 0.5 - density * total, density / fraction)
    return np.where(np.isnan(z), np.nan, np.where(z > 0, 1 - upper, upper))


@pandas_udf(DoubleType())
def normal_cdf(z: pd.Series) -> pd.Series:
    """Standard normal CDF."""
    return pd.Series(normal_cdf_array(z.to_numpy(dtype="float64", na_value=np.nan)))


@pandas_udf(DoubleType())
def normal_ppf(p: pd.Series) -> pd.Series:
    """Inverse of the standard normal CDF on (0, 1)."""
    vals = p.to_numpy(dtype="float64", na_value=np.nan)
    out = np.full(vals.shape, np.nan)
    ok = (vals > 0) & (vals < 1)
    dist = NormalDist()
    out[ok] = [dist.inv_cdf(v) for v in vals[ok]]
    return pd.Series(out)


EULER_GAMMA = 0.5772156649015329


def digamma_int(n: Column) -> Column:
    """Digamma of a positive integer: harmonic number minus Euler's constant.

    Below 10 the harmonic sum is exact; above it the asymptotic series is
    accurate to double precision.
    """
    x = n.cast("double")
    small = None
    for k in range(1, 10):
        h = sum(1.0 / j for j in range(1, k)) - EULER_GAMMA
        small = F.when(n == k, F.lit(h)) if small is None else small.when(n == k, F.lit(h))
    inv = 1.0 / x
    inv2 = inv * inv
    large = F.log(x) - 0.5 * inv - inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132))))
    return small.otherwise(large)


def kolmogorov_sf(lam: Column, terms: int = 100) -> Column:
    """P(K > lam) for Kolmogorov's limiting distribution of sqrt(n) * D."""
    total = None
    for k in range(1, terms + 1):
        term = ((-1) ** (k - 1)) * F.exp(-2.0 * k * k * lam * lam)
        total = term if total is None else total + term
    return F.when(lam <= 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), 2.0 * total)))
