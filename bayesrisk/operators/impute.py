"""Missing-value imputation: mode, median and chained regression.

Modes come from a grouped count per (column, value); medians are exact
order statistics from :mod:`bayesrisk.operators.selection`.  The fitted
values are a handful of numbers per column; filling is one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayesrisk.functions import as_double_missing
from bayesrisk.operators.chained_regression import fill_by_regression, fit_chained_regression
from bayesrisk.operators.network import column_modes
from bayesrisk.operators.selection import interpolated_quantiles, value_stats

__all__ = ["column_modes", "fill_modes", "column_medians", "fill_medians", "iterative_impute"]


def fill_modes(df: DataFrame, columns: list[str], modes: dict[str, str | None] | None = None) -> DataFrame:
    """Replace NULLs in string ``columns`` with each column's mode (exact comparison)."""
    modes = modes if modes is not None else column_modes(df, columns)
    out = df
    for c in columns:
        if modes.get(c) is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(modes[c])))
    return out


def column_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column as DOUBLE; NULL and NaN are ignored."""
    q = interpolated_quantiles(df, {c: as_double_missing(F.col(c)) for c in columns}, [(1, 2)])
    return {c: q[c][0] for c in columns}


def column_medians_and_ranges(df: DataFrame, columns: list[str]
                              ) -> tuple[dict[str, float | None], dict[str, tuple[float | None, float | None]]]:
    """Exact medians plus (min, max) of each column, sharing one statistics pass.

    Filling missing values with the median leaves a column's range unchanged,
    so the range serves the filled column too.
    """
    exprs = {c: as_double_missing(F.col(c)) for c in columns}
    stats = value_stats(df, exprs)
    q = interpolated_quantiles(df, exprs, [(1, 2)], stats=stats)
    return {c: q[c][0] for c in columns}, {c: (stats[c][1], stats[c][2]) for c in columns}


def fill_medians(df: DataFrame, columns: list[str], medians: dict[str, float | None] | None = None) -> DataFrame:
    """Cast ``columns`` to DOUBLE and replace NULL / NaN with the column median."""
    medians = medians if medians is not None else column_medians(df, columns)
    out = df
    for c in columns:
        v = as_double_missing(F.col(c))
        if medians.get(c) is not None:
            v = F.coalesce(v, F.lit(float(medians[c])))
        out = out.withColumn(c, v)
    return out


def iterative_impute(df: DataFrame, columns: list[str], max_iter: int = 10, tol: float = 1e-3) -> DataFrame:
    """Fill missing values of numeric ``columns`` by chained regression, in up to ``max_iter`` rounds.

    Observed values and columns without any value stay as they are.
    """
    return fill_by_regression(df, fit_chained_regression(df, columns, max_iter, tol)).withColumns(
        {c: as_double_missing(F.col(c)) for c in columns})
