"""Column expressions: hashing, missing values, log-gamma, bins and probability adjustment.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_key(seed: int, salt: str, *cols: Column | str) -> Column:
    """Deterministic 64-bit hash of ``cols`` under ``seed`` and ``salt``."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *cols)


def uniform_key(seed: int, salt: str, *cols: Column | str) -> Column:
    """Non-negative 52-bit hash; exact as a DOUBLE and uniform over [0, 2^52)."""
    return F.shiftrightunsigned(row_key(seed, salt, *cols), 12)


def is_missing(c: Column | str, floating: bool = True) -> Column:
    """True for NULL, and for NaN when the column is floating point."""
    c = F.col(c) if isinstance(c, str) else c
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def as_double_missing(c: Column | str) -> Column:
    """Cast to DOUBLE with NaN turned into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    d = c.cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


_HALF_LOG_TWO_PI = 0.5 * math.log(2.0 * math.pi)
_LGAMMA_SHIFT = 10


def lgamma(x: Column | str) -> Column:
    """Natural log of the gamma function for x > 0.

    Spark SQL has no log-gamma.  Shift the argument up by ten with
    ``lnG(x) = lnG(x + 10) - sum(ln(x + i))`` and evaluate the Stirling series
    there; the truncation error is below 1e-13.
    """
    x = F.col(x) if isinstance(x, str) else x
    z = x + F.lit(float(_LGAMMA_SHIFT))
    inv = F.lit(1.0) / z
    inv2 = inv * inv
    series = inv * (
        F.lit(1.0 / 12.0)
        - inv2 * (F.lit(1.0 / 360.0) - inv2 * (F.lit(1.0 / 1260.0) - inv2 * (F.lit(1.0 / 1680.0) - inv2 / F.lit(1188.0))))
    )
    stirling = (z - F.lit(0.5)) * F.log(z) - z + F.lit(_HALF_LOG_TWO_PI) + series
    shift = F.log(x)
    for i in range(1, _LGAMMA_SHIFT):
        shift = shift + F.log(x + F.lit(float(i)))
    return stirling - shift


def bin_labels(bins: int) -> tuple[str, ...]:
    """Names of equal-frequency bins from the lowest up: low, med and high, or numbered ones."""
    return {2: ("low", "high"), 3: ("low", "med", "high")}.get(bins) or tuple(f"bin_{i:02d}" for i in range(1, bins + 1))


def bin_state(x: Column, *edges: float | None, labels: tuple[str, ...] | None = None) -> Column:
    """Right-closed state among ``len(edges) + 1`` bins; with two edges ``<= edge1`` low, ``<= edge2`` med, else high.

    Values equal to an edge fall in the lower bin; equal edges leave the
    bin between them empty.  Missing values and missing edges give NULL.
    """
    none = F.lit(None).cast("string")
    if None in edges:
        return none
    labels = labels or bin_labels(len(edges) + 1)
    state = F.when(x.isNull(), none)
    for edge, label in zip(edges, labels):
        state = state.when(x <= F.lit(float(edge)), F.lit(label))
    return state.otherwise(F.lit(labels[len(edges)]))


def adjust_probability(p: Column) -> Column:
    """Probability adjustment of the Bayesian estimator.

    ``p > 0.7`` becomes ``min(0.95, 0.98 p)``, ``p < 0.3`` becomes
    ``max(0.05, 1.05 p)`` and anything in between is kept.  It is not monotone
    and creates ties at 0.05 and 0.95, but never moves a decision at 0.65.
    """
    return (
        F.when(p > F.lit(0.7), F.least(F.lit(0.95), F.lit(0.98) * p))
        .when(p < F.lit(0.3), F.greatest(F.lit(0.05), F.lit(1.05) * p))
        .otherwise(p)
    )
