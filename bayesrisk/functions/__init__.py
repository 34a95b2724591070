"""Column expressions shared by the operators; all run inside the JVM."""

from bayesrisk.functions.exprs import (
    adjust_probability,
    as_double_missing,
    bin_labels,
    bin_state,
    is_missing,
    lgamma,
    ratio_or_zero,
    row_key,
    uniform_key,
)

__all__ = [
    "adjust_probability",
    "as_double_missing",
    "bin_labels",
    "bin_state",
    "is_missing",
    "lgamma",
    "ratio_or_zero",
    "row_key",
    "uniform_key",
]
