"""Rounding and special functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x, scale: int = 0) -> Column:
    """Round half away from zero, as decimal arithmetic does.

    Going through ``decimal(38,10)`` first makes 1.005 round to 1.01 even
    though the nearest double is slightly below it.
    """
    return F.round(_col(x).cast("decimal(38,10)"), scale).cast("double")


def upper_gamma_q(a, x) -> Column:
    """Regularised upper incomplete gamma Q(a, x), via commons-math3 bundled with Spark."""
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        _col(a).cast("double"),
        _col(x).cast("double"),
    ).cast("double")
