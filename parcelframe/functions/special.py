"""Tail probabilities of the normal, chi-square and Student-t distributions.

Spark computes each test statistic over the full data; only the last step, one number to a
p-value, runs here.  The incomplete gamma and beta functions are those of Apache Commons Math,
which Spark ships, so an active session is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


def _functions():
    return SparkSession.active().sparkContext._jvm.org.apache.commons.math3.special


def normal_sf(z: float) -> float:
    """P(Z > z) for a standard normal Z."""
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def chi2_sf(x: float, dof: float) -> float:
    """Upper tail of the chi-square distribution with ``dof`` degrees of freedom."""
    if dof <= 0 or x is None or math.isnan(x):
        return float("nan")
    return _functions().Gamma.regularizedGammaQ(dof / 2.0, max(float(x), 0.0) / 2.0)


def t_two_sided(t: float, dof: float) -> float:
    """Two-sided tail P(|T| > |t|) of Student's t with ``dof`` degrees of freedom."""
    if dof <= 0 or t is None or math.isnan(t):
        return float("nan")
    return _functions().Beta.regularizedBeta(dof / (dof + t * t), dof / 2.0, 0.5)
