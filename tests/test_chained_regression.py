"""Chained regression on sums of products against the same method run on rows."""

from __future__ import annotations

import numpy as np
import pytest

from bayesrisk.operators import chained_regression as chained


def rows_with_gaps(n: int = 400, share: float = 0.2) -> np.ndarray:
    """Five columns that depend on one another, the last of a far larger scale; made up for the test."""
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=n), rng.normal(size=n)
    full = np.column_stack([a, b, a + 2 * b + rng.normal(0, 0.1, n), a - b + rng.normal(0, 0.3, n), 1e6 + 1e4 * (b + rng.normal(0, 0.2, n))])
    gaps = rng.random(full.shape) < np.array([0.0, 0.5, 1.0, 0.3, 1.5]) * share
    return np.where(gaps, np.nan, full)


def filled_row_by_row(table: np.ndarray, rounds: int) -> np.ndarray:
    """The same regressions in the same order, fitted on and applied to the rows themselves."""
    missing = np.isnan(table)
    mean, spread = np.nanmean(table, axis=0), np.nanstd(table, axis=0)
    x = np.where(missing, 0.0, (table - mean) / spread)
    for _ in range(rounds):
        for c in sorted(np.flatnonzero(missing.any(axis=0)), key=lambda c: missing[:, c].sum()):
            full, known = np.column_stack([np.ones(len(x)), x]), ~missing[:, c]
            x[~known, c] = full[~known] @ chained.bayesian_ridge(full[known].T @ full[known], c + 1)
    return x * spread + mean


def frame(spark, table: np.ndarray):
    rows = [(i, *[None if np.isnan(v) else float(v) for v in r]) for i, r in enumerate(table)]
    return spark.createDataFrame(rows, "id int, a double, b double, c double, d double, e double").repartition(3)


@pytest.mark.parametrize("local_patterns", [chained.LOCAL_PATTERNS, 0])
def test_equals_regression_over_rows(spark, local_patterns):
    table, rounds = rows_with_gaps(), 2
    df = frame(spark, table)
    fitted = chained.fit_chained_regression(df, list("abcde"), max_rounds=rounds, tol=0.0, local_patterns=local_patterns)
    out = np.array([r[1:] for r in sorted(chained.fill_by_regression(df, fitted).collect())])
    known = ~np.isnan(table)
    assert (out[known] == table[known]).all()
    error = (out - filled_row_by_row(table, rounds)) / np.nanstd(table, axis=0)
    assert np.abs(error).max() < 1e-5


def test_ridge_shrinks_noise_and_keeps_signal():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 8))
    y = 3 * x[:, 0] + rng.normal(0, 0.5, 60) + 7
    full = np.column_stack([np.ones(60), x, y])
    weights = chained.bayesian_ridge(full.T @ full, 9)
    assert weights[9] == 0 and abs(weights[0] - 7) < 0.3 and abs(weights[1] - 3) < 0.3
    plain = np.linalg.lstsq(full[:, :9], y, rcond=None)[0]
    assert np.linalg.norm(weights[2:9]) < np.linalg.norm(plain[2:])
    many = np.tile(full, (1000, 1))  # with so many rows, the evidence outweighs the prior
    assert chained.bayesian_ridge(many.T @ many, 9)[:9] == pytest.approx(plain, abs=1e-3)


def test_columns_without_values_or_without_spread(spark):
    df = spark.createDataFrame([(1.0, None, 5.0), (2.0, None, None), (None, None, 5.0), (float("nan"), None, 5.0)], "a double, b double, c double")
    fitted = chained.fit_chained_regression(df, ["a", "b", "c"])
    out = chained.fill_by_regression(df, fitted).collect()
    assert [r["b"] for r in out] == [None] * 4 and all(r["c"] == 5.0 for r in out)
    assert out[2]["a"] == pytest.approx(1.5) and out[3]["a"] == pytest.approx(1.5)


def test_empty_table(spark):
    df = spark.createDataFrame([], "a double, b double")
    assert chained.fill_by_regression(df, chained.fit_chained_regression(df, ["a", "b"])).count() == 0
