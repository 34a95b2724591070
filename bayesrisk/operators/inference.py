"""Exact inference for discrete Bayesian networks as joins.

The posterior of the label depends on a row only through the evidence
columns that share a factor with the label or with a summed-out node.  So
instead of running inference per row, a *pattern table* is worked out once:
one row per combination of those evidence states, with
``P(label = positive | evidence)``.  Where the network's own state lists allow
few combinations, all are listed and the table is broadcast; otherwise only the
combinations that the rows have are, however many the network allows.

Nodes without evidence are eliminated one by one (variable elimination): the
factors that mention a node are joined, multiplied and summed over its states,
smallest result first.  No step lists the states of all nodes at once.

Factors are pruned as exact inference allows: only ancestors of the label
and the evidence matter (barren nodes sum to one), and factors that involve
neither the label nor a summed-out node are constants that cancel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayesrisk.operators.network import BROADCAST_ROWS, Dag


@dataclass
class Network:
    """A fitted network: parents and sorted states per node, and its CPT rows.

    ``cpts`` has columns node, parent_states, state, prob.  Parent states
    follow the parents' sorted names.
    """

    parents: Dag
    states: dict[str, list[str]]
    cpts: DataFrame
    estimator: str | None = None

    @property
    def nodes(self) -> list[str]:
        return list(self.parents)

    def fallback(self, node: str) -> str:
        return self.states[node][0]


def network_from_cpt_rows(cpts: DataFrame, estimator: str | None = None) -> Network:
    """Build a :class:`Network` from CPT rows (node, parents, parent_states, state, prob).

    One small job reads the model's structure: parents and states per node
    (and the estimator when the rows carry one).
    """
    cols = ["node", "parents", "state"] + (["estimator"] if "estimator" in cpts.columns else [])
    meta = cpts.select(*cols).distinct().collect()
    parents: Dag = {}
    states: dict[str, set[str]] = {}
    found_estimators = set()
    for r in meta:
        ps = sorted(r["parents"] or [])
        if r["node"] in parents and parents[r["node"]] != ps:
            raise ValueError(f"node {r['node']} has inconsistent parents in the CPT rows")
        parents[r["node"]] = ps
        states.setdefault(r["node"], set()).add(r["state"])
        if "estimator" in cols:
            found_estimators.add(r["estimator"])
    for node, ps in parents.items():
        for p in ps:
            if p not in states:
                raise ValueError(f"parent {p} of {node} has no CPT")
    if estimator is None and len(found_estimators) == 1:
        estimator = found_estimators.pop()
    return Network(parents, {n: sorted(s) for n, s in states.items()},
                   cpts.select("node", "parent_states", "state", "prob"), estimator)


def _ancestors(parents: Dag, start: set[str]) -> set[str]:
    seen = set()
    stack = list(start)
    while stack:
        n = stack.pop()
        if n in seen:
            continue
        seen.add(n)
        stack.extend(parents.get(n, []))
    return seen


def relevant_factors(net: Network, label: str, observed: list[str]) -> tuple[list[str], list[str], list[str]]:
    """Factors, summed-out nodes and evidence columns needed for ``P(label | evidence)``."""
    observed = [o for o in observed if o in net.parents and o != label]
    anc = _ancestors(net.parents, {label, *observed})
    hidden = [n for n in net.nodes if n in anc and n not in observed and n != label]
    free = {label, *hidden}
    factors = [n for n in net.nodes if n in anc and ({n, *net.parents[n]} & free)]
    used = {label, *hidden}
    for f in factors:
        used.update([f, *net.parents[f]])
    evidence = [n for n in net.nodes if n in used and n in observed]
    return factors, hidden, evidence


def _with_states(df: DataFrame, net: Network, nodes: list[str]) -> DataFrame:
    """Every row once per combination of the nodes' states."""
    for n in nodes:
        df = df.withColumn(n, F.explode(F.array(*[F.lit(s) for s in net.states[n]])))
    return df


def _multiplied(assignments: DataFrame, net: Network, factors: list[str]) -> DataFrame:
    """Add ``_p``, the product of the factors' CPT entries, to distinct assignments of all their nodes."""
    variables = assignments.columns
    if not factors:
        return assignments.withColumn("_p", F.lit(1.0))
    # One look-up per (assignment, factor): explode the factors, join all their
    # CPT rows at once, and multiply per assignment.
    items = []
    for node in factors:
        ps = net.parents[node]
        key = F.array(*[F.col(p) for p in ps]) if ps else F.array().cast("array<string>")
        items.append(F.struct(F.lit(node).alias("node"), key.alias("parent_states"), F.col(node).alias("state"),
                              F.lit(1.0 / len(net.states[node])).alias("uniform")))
    bound = sum(len(net.states[n]) * math.prod(len(net.states[p]) for p in net.parents[n]) for n in factors)
    cpts = net.cpts.filter(F.col("node").isin(*factors)).select("node", "parent_states", "state", "prob")
    cpts = F.broadcast(cpts) if bound <= BROADCAST_ROWS else cpts
    looked = (assignments.select(*variables, F.explode(F.array(*items)).alias("_f"))
              .select(*variables, "_f.node", "_f.parent_states", "_f.state", "_f.uniform")
              .join(cpts, ["node", "parent_states", "state"], "left"))
    # Multiply in node order so the result does not depend on task timing.
    ordered = F.array_sort(F.collect_list(F.struct(F.col("node"), F.coalesce(F.col("prob"), F.col("uniform")).alias("p"))))
    return looked.groupBy(*variables).agg(F.aggregate(ordered, F.lit(1.0), lambda acc, x: acc * x["p"]).alias("_p"))


def _joined(tables: list[DataFrame]) -> DataFrame:
    """Factors that share a node as one: ``_p`` is the product where their nodes' states agree."""
    out = tables[0]
    for t in tables[1:]:
        shared = [c for c in out.columns if c in t.columns and c != "_p"]
        out = out.join(t.withColumnRenamed("_p", "_q"), shared).withColumn("_p", F.col("_p") * F.col("_q")).drop("_q")
    return out


def eliminate(patterns: DataFrame, net: Network, hidden: list[str], factors: list[str]) -> list[DataFrame]:
    """The factors of ``net`` that mention a hidden node, with all hidden nodes summed out.

    Each result has the remaining nodes it depends on and ``_p``.  Nodes that are
    columns of ``patterns`` take the states they have there.  The next node is always
    the one whose elimination leaves the fewest combinations.
    """
    tables = []
    for node in factors:
        family = [node, *net.parents[node]]
        seen = [n for n in family if n in patterns.columns]
        rows = patterns.select(*seen).distinct() if seen else patterns.sparkSession.range(1).select()
        tables.append(_multiplied(_with_states(rows, net, [n for n in family if n not in seen]), net, [node]))
    left = list(hidden)
    while left:
        scope = lambda h: {c for t in tables if h in t.columns for c in t.columns} - {h, "_p"}
        node = min(left, key=lambda h: (math.prod(len(net.states[n]) for n in scope(h)), h))
        rest = sorted(scope(node))
        whole = _joined([t for t in tables if node in t.columns])
        tables = [t for t in tables if node not in t.columns]
        if rest:  # a factor of nothing else is a constant, which cancels
            terms = F.array_sort(F.collect_list("_p"))  # one per state; sorted, so that sums do not depend on task timing
            tables.append(whole.groupBy(*rest).agg(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x).alias("_p")))
        left.remove(node)
    return tables


def pattern_table(df: DataFrame, net: Network, label: str, observed: list[str],
                  positive: str = "1") -> tuple[DataFrame, list[str], int]:
    """``(table, evidence_columns, bound)``: posterior per evidence combination.

    The table has the evidence columns and ``prob``; ``prob`` is 0.5 where both
    label values have zero mass.  ``bound`` is the number of combinations that the
    network allows.  Beyond a million, only those that ``df`` has are listed (all of
    them for a stream, whose rows are still to come).
    """
    if label not in net.parents:
        raise ValueError(f"label {label} is not a node of the network")
    factors, hidden, evidence = relevant_factors(net, label, observed)
    if factors == [label]:
        # All parents are observed and nothing depends on the label: its stored table is the answer.
        parents = net.parents[label]
        own = net.cpts.filter((F.col("node") == label) & (F.col("state") == positive))
        table = own.select(*[F.get("parent_states", F.lit(i)).alias(p) for i, p in enumerate(parents)], "prob")
        return table, parents, math.prod(len(net.states[p]) for p in parents)
    bound = math.prod(len(net.states[v]) for v in evidence)
    listed = bound <= BROADCAST_ROWS or df.isStreaming
    if listed:
        patterns = _with_states(df.sparkSession.range(1).select(), net, evidence)
    else:
        patterns = clean_evidence(df.select(*evidence), net, evidence).distinct()
    mentions = lambda n: {n, *net.parents[n]} & set(hidden)
    reduced = eliminate(patterns, net, hidden, [n for n in factors if mentions(n)])
    joint = _multiplied(_with_states(patterns, net, [label]), net, [n for n in factors if not mentions(n)])
    joint = _joined([joint, *reduced])
    mass = lambda where: F.sum(F.when(where, F.col("_p")).otherwise(F.lit(0.0)))
    grouped = joint.groupBy(*evidence).agg(mass(F.col(label) == F.lit(positive)).alias("_m1"), mass(F.col(label) != F.lit(positive)).alias("_m0"))
    prob = F.when(F.col("_m1") + F.col("_m0") > 0, F.col("_m1") / (F.col("_m1") + F.col("_m0"))).otherwise(F.lit(0.5))
    table = grouped.select(*evidence, prob.alias("prob"))
    # A listed table is small and reused by every action over the scored rows.
    return (table.cache() if listed else table), evidence, bound


def clean_evidence(df: DataFrame, net: Network, columns: list[str]) -> DataFrame:
    """Replace values that are not a listed state of the node (or NULL) by its first state."""
    out = df
    for c in columns:
        states = net.states[c]
        v = F.col(c).cast("string")
        out = out.withColumn(c, F.when(v.isin(*states), v).otherwise(F.lit(states[0])))
    return out


def posterior(df: DataFrame, net: Network, label: str, observed: list[str] | None = None,
              positive: str = "1", prob_col: str = "prob") -> DataFrame:
    """Add ``P(label = positive | evidence)`` to every row of ``df``.

    ``observed`` defaults to every node other than the label that is a column
    of ``df``; absent nodes are summed out.  Evidence is cleaned first.
    """
    if observed is None:
        observed = [n for n in net.nodes if n != label and n in df.columns]
    table, evidence, bound = pattern_table(df, net, label, observed, positive)
    if not evidence:
        row = table.first()
        return df.withColumn(prob_col, F.lit(row["prob"] if row else 0.5))
    cleaned = clean_evidence(df, net, evidence)
    table = table.withColumnRenamed("prob", prob_col)
    table = F.broadcast(table) if bound <= BROADCAST_ROWS else table
    scored = cleaned.join(table, evidence, "left")
    return scored.withColumn(prob_col, F.coalesce(F.col(prob_col), F.lit(0.5)))
