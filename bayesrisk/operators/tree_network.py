"""A network over named features in which the label and one further feature explain each feature.

The label is a parent of every feature; features form trees among themselves.  Such a
network scores rows with gaps: an unknown feature is summed out, not filled.

* Fitting counts every pair of features with the label in one pass.  BDeu gives an
  edge the same gain in both directions, so the best network is the heaviest forest
  of edges with a gain.
* Scoring passes messages from the leaves to the label, for a batch of rows at once.
  A known feature passes on one number per label value, an unknown one a sum over
  its states.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bayesrisk.functions import bin_labels, lgamma
from bayesrisk.operators.binning import Edges
from bayesrisk.operators.inference import Network
from bayesrisk.operators.network import Dag
from bayesrisk.workspace import cut_lineage

#: Cells of the largest array that scoring holds: rows times the states of a feature, for both labels.
CELLS = 1 << 22
#: Rows whose pairs of states are counted at a time.
COUNTED_ROWS = 1 << 18


def bin_codes(values: pa.Array | pa.ChunkedArray, inner: tuple[float, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the bin of each value, from 0 up, and which values are missing; a value on an edge joins the lower bin."""
    x = values.cast(pa.float64()).to_numpy(zero_copy_only=False)
    return sum(((x > e).astype(np.int64) for e in inner), np.zeros(len(x), np.int64)), np.isnan(x)


def _pair_counter(edges: list[tuple[float, ...] | None]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts how often the states a and b of features i and j (i <= j) occur with each label; the label is the last column.

    ``edges`` gives the median and the inner edges of each feature that is still to be binned.
    """

    def encode(column: pa.ChunkedArray, fitted: tuple[float, ...] | None) -> tuple[np.ndarray, pa.Array]:
        if fitted:
            median, *inner = fitted
            code, missing = bin_codes(column, inner)
            code[missing] = sum(median > e for e in inner)
            return code, pa.array(bin_labels(len(fitted)))
        encoded = pc.dictionary_encode(column.combine_chunks(), null_encoding="encode")
        encoded = encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.cast(pa.string())

    def count(table: pa.Table) -> Iterator[pa.RecordBatch]:
        encoded = [encode(c, fitted) for c, fitted in zip(table.columns, [*edges, None])]
        *codes, y = [c for c, _ in encoded]
        *states, labels = [s for _, s in encoded]
        for i, own in enumerate(codes):
            own = own * len(labels) + y
            for j in range(i, len(codes)):
                size = len(states[i]) * len(labels) * len(states[j])
                key = own * len(states[j]) + codes[j]
                if size <= 4 * len(key):
                    n = np.bincount(key, minlength=size)
                    key = np.flatnonzero(n)
                    n = n[key]
                else:
                    key, n = np.unique(key, return_counts=True)
                a, b = key // len(states[j]), key % len(states[j])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), i, np.int32)), pa.array(np.full(len(key), j, np.int32)), states[i].take(pa.array(a // len(labels))),
                     states[j].take(pa.array(b)), labels.take(pa.array(a % len(labels))), pa.array(n.astype(np.int64))], names=["i", "j", "a", "b", "y", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= COUNTED_ROWS:
                yield from count(pa.Table.from_batches(held))
                held = []
        if sum(b.num_rows for b in held):
            yield from count(pa.Table.from_batches(held))

    return run


def pair_counts(df: DataFrame, features: list[str], label: str, edges: Edges | None = None) -> DataFrame:
    """Rows (i, j, a, b, y, n): how often features number i <= j have the states a and b, and the label is y.

    The columns hold states without gaps, but for those in ``edges``: these hold numbers,
    which are binned as they are counted, missing ones as the median.  As expressions of
    Spark, so many bins would make a method that is too long for the JVM to compile.
    """
    edges = edges or {}
    states = df.select(*[(F.col(c) if c in edges else F.col(c).cast("string")).alias(f"s{k}") for k, c in enumerate([*features, label])])
    pairs = states.mapInArrow(_pair_counter([edges.get(f) for f in features]), "i int, j int, a string, b string, y string, n long")
    return cut_lineage(pairs.groupBy("i", "j", "a", "b", "y").agg(F.sum("n").alias("n")))


def feature_states(pairs: DataFrame, features: list[str]) -> DataFrame:
    """The states (node, state) that each feature has, from :func:`pair_counts`."""
    names = F.array(*map(F.lit, features))
    return pairs.filter("i = j").select(names[F.col("i")].alias("node"), F.col("a").alias("state")).distinct()


def family_counts(pairs: DataFrame, features: list[str], label: str, dag: Dag) -> DataFrame:
    """Rows (node, parent_states, state, n) of a network from :func:`best_forest`, from :func:`pair_counts`."""
    place = {f: i for i, f in enumerate(features)}
    families = []
    for node in features:
        above = next((p for p in dag[node] if p != label), node)
        families.append((node, *sorted((place[node], place[above])), place[node] > place[above], above != node, above < label))
    kinds = pairs.sparkSession.createDataFrame(families, "node string, i int, j int, is_second boolean, has_parent boolean, parent_first boolean")
    state, parent = F.when(F.col("is_second"), F.col("b")).otherwise(F.col("a")), F.when(F.col("is_second"), F.col("a")).otherwise(F.col("b"))
    parents = F.when(~F.col("has_parent"), F.array("y")).when(F.col("parent_first"), F.array(parent, "y")).otherwise(F.array("y", parent))
    counts = pairs.join(F.broadcast(kinds), ["i", "j"]).select("node", parents.alias("parent_states"), state.alias("state"), "n")  # a row per feature
    labels = pairs.filter("i = 0 AND j = 0").groupBy(F.col("y").alias("state")).agg(F.sum("n").alias("n"))
    return counts.unionByName(labels.select(F.lit(label).alias("node"), F.array().cast("array<string>").alias("parent_states"), "state", "n"))


def edge_gains(df: DataFrame, features: list[str], label: str, ess: float = 10.0, pairs: DataFrame | None = None) -> dict[tuple[str, str], float]:
    """BDeu gain of an edge between each two features, given the label as parent of both.

    The columns hold states without gaps, the label has two values.  ``pairs`` may give the
    result of :func:`pair_counts`.  One row per pair of features reaches the driver.
    """
    cells = (pair_counts(df, features, label) if pairs is None else pairs).withColumn("n", F.col("n").cast("double"))
    single = cells.filter("i = j").select("i", "a", "y", "n")
    sizes = single.groupBy("i").agg(F.count_distinct("a").cast("double").alias("r"))
    labels = 2.0

    def terms(cells: DataFrame, weight) -> DataFrame:
        return cells.withColumn("_w", weight).withColumn("t", lgamma(F.col("_w") + F.col("n")) - lgamma(F.col("_w")))

    # ln of the marginal likelihood of (i, j, label) together, and of (i, label); what both directions share cancels.
    r_i, r_j = sizes.select("i", F.col("r").alias("r_i")), sizes.select(F.col("i").alias("j"), F.col("r").alias("r_j"))
    both = terms(cells.filter("i < j").join(F.broadcast(r_i), "i").join(F.broadcast(r_j), "j"), ess / (labels * F.col("r_i") * F.col("r_j")))
    alone = terms(single.join(F.broadcast(r_i), "i"), ess / (labels * F.col("r_i"))).groupBy("i").agg(F.sum("t").alias("t")).collect()
    by_label = terms(single.filter("i = 0").groupBy("y").agg(F.sum("n").alias("n")), F.lit(ess / labels)).agg(F.sum("t")).first()[0]
    own = {r["i"]: r["t"] for r in alone}
    return {(features[r["i"]], features[r["j"]]): r["t"] - own[r["i"]] - own[r["j"]] + by_label
            for r in both.groupBy("i", "j").agg(F.sum("t").alias("t")).collect()}


def best_forest(features: list[str], label: str, gains: dict[tuple[str, str], float]) -> Dag:
    """The network with the highest total gain: parents per node, the label among those of every feature."""
    group = {f: f for f in features}
    near: dict[str, list[str]] = {f: [] for f in features}
    for (a, b), gain in sorted(gains.items(), key=lambda e: (-e[1], e[0])):
        if gain > 0 and group[a] != group[b]:
            near[a].append(b)
            near[b].append(a)
            old, new = group[a], group[b]
            group = {f: new if g == old else g for f, g in group.items()}
    dag: Dag = {label: []}
    for root in sorted(features):
        if root not in dag:
            dag[root], todo = [label], [root]
            for f in todo:
                for child in sorted(near[f]):
                    if child not in dag:
                        dag[child] = sorted([label, f])
                        todo.append(child)
    return dag


class _Messages:
    """The network as arrays: ``tables[f][y, parent's state, state]``, features from the leaves up."""

    def __init__(self, net: Network, label: str, positive: str):
        self.states = {f: net.states[f] for f in net.nodes if f != label}
        self.above = {f: next((p for p in net.parents[f] if p != label), None) for f in self.states}
        labels = [positive, *[s for s in net.states[label] if s != positive]]
        place = {n: {s: i for i, s in enumerate(net.states[n])} for n in self.states} | {label: {s: i for i, s in enumerate(labels)}}
        self.tables = {f: np.full((len(labels), len(self.states.get(u, "?")), len(self.states[f])), 1 / len(self.states[f]))
                       for f, u in self.above.items()}
        self.prior = np.full(len(labels), 1 / len(labels))
        for r in net.cpts.select("node", "parent_states", "state", "prob").collect():
            if r["node"] == label:
                self.prior[place[label][r["state"]]] = r["prob"]
                continue
            at = {p: place[p][s] for p, s in zip(net.parents[r["node"]], r["parent_states"])}
            self.tables[r["node"]][at[label], at.get(self.above[r["node"]], 0), place[r["node"]][r["state"]]] = r["prob"]
        depth = lambda f: 0 if f is None else 1 + depth(self.above[f])
        self.order = sorted(self.states, key=lambda f: (-depth(f), f))
        self.rows = max(1, CELLS // (len(labels) * max(map(len, self.states.values()), default=1)))

    def score(self, codes: dict[str, np.ndarray]) -> np.ndarray:
        """P(label is positive) per row; a code is a state's number, or -1 for an unknown one."""
        n, y = len(next(iter(codes.values()))), len(self.prior)
        # What the features below say: per label value where the feature is known, else also per state of it.
        known = {f: np.ones((n, y)) for f in self.order}
        unknown = {f: np.ones((int((codes[f] < 0).sum()), y, len(self.states[f]))) for f in self.order}
        total = np.tile(self.prior, (n, 1))
        for f in self.order:
            up, code, table = self.above[f], codes[f], self.tables[f]
            above = np.zeros(n, np.int64) if up is None else codes[up]
            # Where the parent's state is known, only that state's part of the message is needed: (row, label value).
            sure, gap = np.flatnonzero((code >= 0) & (above >= 0)), np.flatnonzero((code < 0) & (above >= 0))
            message = np.ones((n, y))
            message[sure] = table[:, above[sure], code[sure]].T * known[f][sure]
            message[gap] = np.einsum("nys,yns->ny", unknown[f][above[code < 0] >= 0], table[:, above[gap]])
            message /= np.maximum(message.max(axis=1, keepdims=True), 1e-300)
            if up is None:
                total *= message
                continue
            known[up] *= message
            # Elsewhere: (row, label value, parent's state).
            sure, gap = code[above < 0] >= 0, code[above < 0] < 0
            message = np.empty((len(sure), y, table.shape[1]))
            message[sure] = table[:, :, code[(above < 0) & (code >= 0)]].transpose(2, 0, 1) * known[f][(above < 0) & (code >= 0)][:, :, None]
            message[gap] = np.einsum("nys,yps->nyp", unknown[f][above[code < 0] < 0], table)
            message /= np.maximum(message.max(axis=(1, 2), keepdims=True), 1e-300)
            unknown[up] *= message
        mass = total.sum(axis=1)
        return np.where(mass > 0, total[:, 0] / np.where(mass > 0, mass, 1), 0.5)


def posterior_with_gaps(df: DataFrame, net: Network, label: str, positive: str = "1",
                        prob_col: str = "prob", known_col: str = "known", edges: Edges | None = None) -> DataFrame:
    """Add P(label = positive | known features) and the number of known features to every row.

    ``df`` has the features' states as strings, in columns named like them; columns in
    ``edges`` (medians and inner edges) hold numbers, which are binned here.  Null and states that the network does
    not have are unknown and summed out.  The network's tables travel with the tasks;
    they grow with the number of states, not of rows.
    """
    model = _Messages(net, label, positive)
    schema = T.StructType([*df.schema.fields, T.StructField(known_col, T.IntegerType()), T.StructField(prob_col, T.DoubleType())])

    inner = {f: edges[f][1:] for f in model.states if f in (edges or {})}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = {f: pa.array(s, pa.string()) for f, s in model.states.items()}
        # The network's number of each bin, or -1 for a bin that it does not have; the last entry is for missing values.
        places = {f: np.array([*[model.states[f].index(s) if s in model.states[f] else -1 for s in bin_labels(len(e) + 1)], -1]) for f, e in inner.items()}

        def code(part: pa.RecordBatch, f: str) -> np.ndarray:
            if f in inner:
                number, missing = bin_codes(part.column(f), inner[f])
                return places[f][np.where(missing, -1, number)]
            return pc.fill_null(pc.index_in(part.column(f), sets[f], skip_nulls=True), -1).to_numpy(zero_copy_only=False)

        for batch in batches:
            for at in range(0, batch.num_rows, model.rows):
                part = batch.slice(at, model.rows)
                codes = {f: code(part, f) for f in sets}
                known = sum((c >= 0).astype(np.int32) for c in codes.values())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(known, pa.int32()), pa.array(model.score(codes))], names=schema.names)

    if not model.states:
        return df.withColumn(known_col, F.lit(0)).withColumn(prob_col, F.lit(float(model.prior[0])))
    return df.mapInArrow(run, schema)
