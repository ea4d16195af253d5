"""Tail probabilities of the standard test distributions as Spark columns.

Spark SQL has no ``erfc`` or incomplete gamma/beta functions, but it ships
Apache Commons Math, whose static methods ``reflect`` can call. The tests in
this package compute their statistics with distributed aggregates and apply
these functions to the final one-row result only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _double(c: Column | float) -> Column:
    return (c if isinstance(c, Column) else F.lit(float(c))).cast("double")


def _call(cls: str, method: str, *args: Column) -> Column:
    # try_reflect returns null for null arguments or a failing call.
    return F.try_reflect(F.lit(cls), F.lit(method), *args).cast("double")


def normal_sf(z: Column) -> Column:
    """Upper tail P(Z > z) of the standard normal: erfc(z / sqrt 2) / 2."""
    z = _double(z)
    return F.when(z.isNotNull() & ~F.isnan(z), _call(_ERF, "erfc", z / F.lit(2.0**0.5)) / 2.0)


def chi2_sf(x: Column, dof: Column) -> Column:
    """Upper tail of the chi-square distribution: Q(dof/2, x/2)."""
    x, dof = _double(x), _double(dof)
    return F.when(
        (dof > 0) & x.isNotNull() & ~F.isnan(x),
        F.when(x <= 0, F.lit(1.0)).otherwise(_call(_GAMMA, "regularizedGammaQ", dof / 2.0, x / 2.0)),
    )


def f_sf(f: Column, d1: Column, d2: Column) -> Column:
    """Upper tail of the F distribution: I_{d2/(d2+d1 f)}(d2/2, d1/2)."""
    f, d1, d2 = _double(f), _double(d1), _double(d2)
    ok = (d1 > 0) & (d2 > 0) & f.isNotNull() & ~F.isnan(f)
    return F.when(
        ok,
        F.when(f <= 0, F.lit(1.0)).otherwise(
            _call(_BETA, "regularizedBeta", d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)
        ),
    )


def t_two_sided_from_r(r: Column, n: Column) -> Column:
    """Two-sided p-value of a Pearson r with n - 2 degrees of freedom:
    I_{1 - r^2}((n - 2)/2, 1/2)."""
    r, n = _double(r), _double(n)
    ok = r.isNotNull() & (n > 2) & ~F.isnan(r)
    one_minus = F.greatest(F.lit(0.0), F.lit(1.0) - r * r)
    return F.when(
        ok,
        F.when(one_minus <= 0, F.lit(0.0)).otherwise(
            _call(_BETA, "regularizedBeta", one_minus, (n - 2.0) / 2.0, F.lit(0.5))
        ),
    )
