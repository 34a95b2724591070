"""Missing numbers filled by chained regression, fitted on sums of products.

Every incomplete column is regressed on all others over the rows where it is
known, and its gaps are refilled with the predictions, round after round.  Such a
fill is a linear function of the row's known values, the same one for all rows that
miss the same columns.  So the table is read twice to fit: once for means and
spreads, once for the sums of products of each pattern of missing columns.  All
rounds then run on these sums and never touch a row again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayesrisk.functions import as_double_missing
from bayesrisk.workspace import cut_lineage

Step = tuple[int, np.ndarray]  # a column, and the weights of the constant and all columns that predict it

LOCAL_PATTERNS = 4096  # up to so many patterns are summed in one process, more of them in Spark tasks


@dataclass
class ChainedRegression:
    """Fitted fills: the columns' means and spreads, and the regressions in the order in which they apply."""

    columns: list[str]
    mean: np.ndarray
    spread: np.ndarray
    steps: list[Step]


def refill(values: np.ndarray, missing: np.ndarray, steps: list[Step]) -> np.ndarray:
    """Apply ``steps`` in place to the missing cells of ``values``, whose first column is the constant."""
    for column, weights in steps:
        gaps = missing[:, column]
        if gaps.any():
            values[gaps, column + 1] = values[gaps] @ weights
    return values


def bayesian_ridge(gram: np.ndarray, target: int, max_iter: int = 300, tol: float = 1e-6) -> np.ndarray:
    """Weights that predict column ``target`` of a matrix of products from the others.

    The first row and column of ``gram`` are those of the constant, which is not
    shrunk.  The strength of the shrinkage follows from the evidence: the precisions
    of noise and weights are re-estimated in turn until the weights stand still.
    """
    weights, rows = np.zeros(len(gram)), gram[0, 0]
    if rows == 0:
        return weights
    centred = gram - np.outer(gram[0], gram[0]) / rows
    others = [k for k in range(1, len(gram)) if k != target]
    products, with_target, total = centred[np.ix_(others, others)], centred[others, target], max(centred[target, target], 0.0)
    if total > 1e-12 * rows and others:
        scales, axes = np.linalg.eigh(products)
        scales, turned = np.clip(scales, 0.0, None), axes.T @ with_target
        noise, prior, found = rows / total, 1.0, np.zeros(len(others))
        for _ in range(max_iter):
            before, found = found, turned * noise / (noise * scales + prior)
            used = float(np.sum(noise * scales / (noise * scales + prior)))
            error = max(float(total - 2 * found @ turned + found @ (scales * found)), 0.0)
            prior = (used + 2e-6) / (float(found @ found) + 2e-6)
            noise = (max(rows - used, 0.0) + 2e-6) / (error + 2e-6)
            if np.abs(found - before).max() < tol:
                break
        weights[others] = axes @ found
    weights[0] = (gram[0, target] - gram[0] @ np.where(np.arange(len(gram)) == 0, 0.0, weights)) / rows
    return weights


def products_by_pattern(standardised: DataFrame, width: int) -> DataFrame:
    """``pattern`` (a 0/1 string, 1 for missing) and ``products``, the flat matrix of sums with a leading constant.

    Tasks sum their own rows first, so the shuffle carries one matrix per task and pattern.
    """
    def sums(batches):
        held: dict[bytes, np.ndarray] = {}
        for batch in batches:
            values = np.array(batch["_values"].tolist(), dtype=float).reshape(-1, width)
            missing = np.isnan(values)
            full = np.column_stack([np.ones(len(values)), np.where(missing, 0.0, values)])
            kinds, kind_of = np.unique(missing, axis=0, return_inverse=True)
            order = np.argsort(kind_of.ravel(), kind="stable")
            ends = np.cumsum(np.bincount(kind_of.ravel(), minlength=len(kinds)))
            for kind, rows in zip(kinds, np.split(full[order], ends[:-1])):
                key = kind.tobytes()
                held[key] = held.get(key, 0.0) + rows.T @ rows
            if len(held) >= LOCAL_PATTERNS:
                yield frame(held)
                held = {}
        if held:
            yield frame(held)

    def frame(held):
        names = ["".join("01"[b] for b in key) for key in held]
        return pd.DataFrame({"pattern": names, "products": [m.ravel() for m in held.values()]})

    cells = standardised.mapInPandas(sums, "pattern string, products array<double>").select("pattern", F.posexplode("products").alias("cell", "value"))
    summed = cells.groupBy("pattern", "cell").agg(F.sum("value").alias("value"))
    in_order = F.array_sort(F.collect_list(F.struct("cell", "value")))  # (width + 1)^2 cells in each
    return summed.groupBy("pattern").agg(F.transform(in_order, lambda c: c["value"]).alias("products"))


class PatternSums:
    """The patterns of missing columns with their sums of products, and the fills of their gaps so far.

    A pattern's fills are kept as the rows of a matrix: what each known value adds to every column.
    """

    def __init__(self, patterns: list[str], products: list[list[float]], width: int):
        self.size = width + 1
        self.missing = np.array([[c == "1" for c in p] for p in patterns], dtype=bool).reshape(-1, width)
        self.products = np.array(products, dtype=float).reshape(-1, self.size, self.size)
        known = np.column_stack([np.ones(len(self.missing)), ~self.missing])
        self.fills = known[:, :, None] * np.eye(self.size)

    def apply(self, steps: list[Step]) -> None:
        refill(self.fills.reshape(-1, self.size), np.repeat(self.missing, self.size, axis=0), steps)

    def where_known(self, column: int) -> np.ndarray:
        """Sums of products of the filled rows in which ``column`` is known."""
        rows = ~self.missing[:, column]
        fills = self.fills[rows]
        return (fills.transpose(0, 2, 1) @ self.products[rows] @ fills).sum(axis=0)


def _summed_in_tasks(patterns: DataFrame, width: int, steps: list[Step], column: int) -> np.ndarray:
    def sums(batches):
        for batch in batches:
            part = PatternSums(batch["pattern"].tolist(), batch["products"].tolist(), width)
            part.apply(steps)
            yield pd.DataFrame({"products": [part.where_known(column).ravel()]})

    parts = patterns.mapInPandas(sums, "products array<double>").select(F.posexplode("products").alias("cell", "value"))
    out = np.zeros((width + 1) ** 2)
    for row in parts.groupBy("cell").agg(F.sum("value").alias("value")).collect():
        out[row["cell"]] = row["value"]
    return out.reshape(width + 1, width + 1)


def _standardised(values: dict[str, Column], mean: np.ndarray, spread: np.ndarray) -> Column:
    cells = [F.coalesce((v - float(m)) / float(s), F.lit(float("nan"))) for v, m, s in zip(values.values(), mean, spread)]
    return F.array(*cells).alias("_values")


def fit_chained_regression(df: DataFrame, columns: list[str], max_rounds: int = 10, tol: float = 1e-3,
                           local_patterns: int = LOCAL_PATTERNS) -> ChainedRegression:
    """Fit the regressions that fill the gaps of numeric ``columns``.

    Columns are visited from the fewest gaps to the most, each one seeing what the
    ones before it were just filled with.  Gaps start at the mean.  It ends after
    ``max_rounds``, or once no weight moves by more than ``tol``, in standard
    deviations.  Columns without any value take no part.
    """
    values = {c: as_double_missing(F.col(c)) for c in columns}
    stats = df.agg(F.count(F.lit(1)), *[f(v) for v in values.values() for f in (F.count, F.avg, F.stddev_pop)]).first()
    known, means, spreads = stats[1::3], stats[2::3], stats[3::3]
    used = [i for i, n in enumerate(known) if n]
    values = {columns[i]: values[columns[i]] for i in used}
    mean, spread = np.array([means[i] for i in used]), np.array([spreads[i] or 1.0 for i in used])
    incomplete = sorted((k for k, i in enumerate(used) if known[i] < stats[0]), key=lambda k: -known[used[k]])
    fitted = ChainedRegression(list(values), mean, spread, [])
    if not incomplete:
        return fitted
    patterns = cut_lineage(products_by_pattern(df.select(_standardised(values, mean, spread)), len(used)))
    local = None
    if patterns.count() <= local_patterns:
        rows = patterns.collect()
        local = PatternSums([r["pattern"] for r in rows], [r["products"] for r in rows], len(used))
    before: dict[int, np.ndarray] = {}
    for _ in range(max_rounds):
        moved = 0.0
        for column in incomplete:
            sums = local.where_known(column) if local else _summed_in_tasks(patterns, len(used), fitted.steps, column)
            step = (column, bayesian_ridge(sums, column + 1))
            if local:
                local.apply([step])
            fitted.steps.append(step)
            moved = max(moved, float(np.abs(step[1] - before.get(column, 0.0)).max()))
            before[column] = step[1]
        if moved < tol:
            break
    return fitted


def fill_by_regression(df: DataFrame, fitted: ChainedRegression) -> DataFrame:
    """Fill the gaps of the fitted columns; known values stay exactly as they are, as DOUBLE."""
    values = {c: as_double_missing(F.col(c)) for c in fitted.columns}
    if not fitted.steps:
        return df.withColumns(values)
    mean, spread, steps = fitted.mean, fitted.spread, fitted.steps

    @F.pandas_udf("array<double>")
    def filled(rows: pd.Series) -> pd.Series:
        cells = np.array(rows.tolist(), dtype=float).reshape(-1, len(mean))
        missing = np.isnan(cells)
        full = np.column_stack([np.ones(len(cells)), np.where(missing, 0.0, cells)])
        return pd.Series(list(refill(full, missing, steps)[:, 1:] * spread + mean))

    with_fills = df.withColumn("_filled", filled(_standardised(values, mean, spread)))
    return with_fills.withColumns({c: F.coalesce(v, F.col("_filled")[i]) for i, (c, v) in enumerate(values.items())}).drop("_filled")
