"""Fitting discrete Bayesian networks from distributed counts.

Training is grouped counting: every node's family (the node and its parents)
is counted in one pass that explodes each row into one entry per family and
aggregates with map-side combining, so the shuffle carries count tables,
never rows.  CPTs, BDeu and BIC scores are small follow-up aggregations of
those counts.  The DAG and the state lists are model metadata held by the
Spark driver; their size depends on the number of nodes and states only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bayesrisk.functions import lgamma

Dag = dict[str, list[str]]

MAX_STATES_PER_NODE = 100_000
BROADCAST_ROWS = 1_000_000


def dag_from_edges(edges: list[tuple[str, str]], nodes: list[str] | None = None) -> Dag:
    """Parents per node, sorted by name; nodes without parents map to ``[]``."""
    dag: Dag = {n: [] for n in (nodes or [])}
    for parent, child in edges:
        dag.setdefault(parent, [])
        dag.setdefault(child, [])
        if parent not in dag[child]:
            dag[child].append(parent)
    return {n: sorted(ps) for n, ps in dag.items()}


def collect_dag(edges_df: DataFrame) -> Dag:
    """Read a DAG's edge table (``parent``, ``child``) into parents per node."""
    rows = edges_df.select("parent", "child").distinct().collect()
    return dag_from_edges(sorted((r["parent"], r["child"]) for r in rows))


def node_frame(df: DataFrame, nodes: list[str]) -> DataFrame:
    """The node columns as STRING states (a 0/1 label becomes '0' / '1')."""
    return df.select(*[F.col(n).cast("string").alias(n) for n in nodes])


def _long_states(df: DataFrame, nodes: list[str]) -> DataFrame:
    items = [F.struct(F.lit(n).alias("node"), F.col(n).cast("string").alias("state")) for n in nodes]
    return df.select(F.explode(F.array(*items)).alias("_e")).select("_e.node", "_e.state")


def state_domains(df: DataFrame, nodes: list[str]) -> DataFrame:
    """Sorted distinct non-NULL states per node, compared exactly.

    Columns: node, state, position (0-based, binary code-point order),
    cardinality, is_fallback (position 0: the state that replaces unknown
    evidence).  The window per node holds only that node's distinct states.
    """
    distinct = _long_states(df, nodes).filter(F.col("state").isNotNull()).distinct()
    w = Window.partitionBy("node").orderBy("state")
    return (
        distinct.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
        .withColumn("cardinality", F.count("*").over(Window.partitionBy("node")).cast("int"))
        .withColumn("is_fallback", F.col("position") == 0)
    )


def collect_states(domains: DataFrame) -> dict[str, list[str]]:
    """State lists per node from a ``(node, state)`` table, sorted."""
    counts = domains.groupBy("node").count().collect()
    for r in counts:
        if r["count"] > MAX_STATES_PER_NODE:
            raise ValueError(f"node {r['node']} has {r['count']} states; it looks like an id column")
    out: dict[str, list[str]] = {}
    for r in domains.select("node", "state").collect():
        out.setdefault(r["node"], []).append(r["state"])
    return {n: sorted(s) for n, s in out.items()}


def column_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-NULL value per column; ties go to the smallest value.

    Values are grouped per (column, value) with partial aggregation, then the
    winner per column is a ``min_by`` over (-count, value); no task holds more
    than one column's distinct values.
    """
    counts = _long_states(df, columns).filter(F.col("state").isNotNull()).groupBy("node", "state").count()
    rows = counts.groupBy("node").agg(
        F.min_by("state", F.struct((-F.col("count")).alias("c"), F.col("state").alias("s"))).alias("mode")
    ).collect()
    found = {r["node"]: r["mode"] for r in rows}
    return {c: found.get(c) for c in columns}


def fill_with_modes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULLs of ``columns`` (as strings) by their column modes."""
    modes = column_modes(df, columns)
    out = df
    for c in columns:
        filled = F.col(c).cast("string")
        if modes[c] is not None:
            filled = F.coalesce(filled, F.lit(modes[c]))
        out = out.withColumn(c, filled)
    return out


def _family_entries(dag: Dag, nodes: list[str], weight: Column | None) -> Column:
    entries = []
    for node in nodes:
        parents = dag.get(node, [])
        family = [node] + parents
        complete = F.lit(True)
        for c in family:
            complete = complete & F.col(c).isNotNull()
        key = F.array(*[F.col(p).cast("string") for p in parents]) if parents else F.array().cast("array<string>")
        entry = F.struct(
            F.lit(node).alias("node"),
            key.alias("parent_states"),
            F.col(node).cast("string").alias("state"),
            (weight if weight is not None else F.lit(1)).cast("long").alias("w"),
        )
        entries.append(F.when(complete, entry))
    return F.array(*entries)


def family_counts(df: DataFrame, dag: Dag, nodes: list[str] | None = None, weight: str | None = None) -> DataFrame:
    """Rows per (node, parent states, state) for every node of ``dag``.

    Rows with a NULL in a node's family are left out of that node's counts.
    ``parent_states`` lists the parents' values in parent-name order.  With
    ``weight`` the rows are pre-aggregated counts to be summed.
    """
    nodes = nodes or list(dag)
    w = F.col(weight) if weight else None
    return (
        df.select(F.explode(_family_entries(dag, nodes, w)).alias("_f"))
        .filter(F.col("_f").isNotNull())
        .groupBy(F.col("_f.node").alias("node"), F.col("_f.parent_states").alias("parent_states"),
                 F.col("_f.state").alias("state"))
        .agg(F.sum("_f.w").cast("long").alias("n"))
    )


def _maybe_broadcast(df: DataFrame, bound: int) -> DataFrame:
    """Broadcast hint only when ``bound`` (a proven row bound) is small."""
    return F.broadcast(df) if bound <= BROADCAST_ROWS else df


def fit_cpts(counts: DataFrame, dag: Dag, states: dict[str, list[str]], estimator: str = "mle",
             ess: float = 5.0, prior: str = "BDeu") -> DataFrame:
    """Conditional probability tables from family counts.

    ``prob = (N_jk + a) / (N_j + r a)`` with ``a = 0`` for ``mle``, and for
    ``bayes`` ``a = ess / (q r)`` (BDeu) or ``a = 1`` (K2).  Every state of the
    node is listed for each observed parent combination ``j``; an unobserved
    combination is not stored and means ``1 / r``.
    Columns: node, parents, parent_states, state, n, prob.
    """
    if estimator not in ("mle", "bayes"):
        raise ValueError(f"unknown estimator {estimator!r}; use 'mle' or 'bayes'")
    if estimator == "bayes" and prior not in ("BDeu", "K2"):
        raise ValueError(f"unknown prior {prior!r}; use 'BDeu' or 'K2'")
    spark = counts.sparkSession
    meta_rows = []
    for node, parents in dag.items():
        r = len(states[node])
        q = math.prod(len(states[p]) for p in parents) if parents else 1
        if estimator == "mle":
            alpha = 0.0
        elif prior == "K2":
            alpha = 1.0
        else:
            alpha = ess / (q * r)
        meta_rows.append((node, parents, r, alpha))
    meta = F.broadcast(spark.createDataFrame(
        meta_rows, "node string, parents array<string>, r int, alpha double"))
    state_rows = [(n, s) for n in dag for s in states[n]]
    state_df = _maybe_broadcast(spark.createDataFrame(state_rows, "node string, state string"), len(state_rows))
    totals = counts.groupBy("node", "parent_states").agg(F.sum("n").alias("n_j"))
    grid = totals.join(state_df, "node")
    full = grid.join(counts, ["node", "parent_states", "state"], "left").join(meta, "node")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    prob = (n + F.col("alpha")) / (F.col("n_j") + F.col("r") * F.col("alpha"))
    return full.select("node", "parents", "parent_states", "state", n.alias("n"), prob.alias("prob"))


# ---------------------------------------------------------------------------
# Structure scores


def joint_counts(df: DataFrame, nodes: list[str]) -> DataFrame:
    """``groupBy(all nodes).count()``: at most ``min(rows, prod r)`` rows.

    Every family count is a sum over this table, so scores of many candidate
    structures never reread the input.
    """
    return df.groupBy(*[F.col(n).cast("string").alias(n) for n in nodes]).agg(F.count("*").cast("long").alias("n"))


def cardinalities(joint: DataFrame, nodes: list[str]) -> dict[str, int]:
    """Distinct non-NULL values per node in a joint count table."""
    row = joint.agg(*[F.count_distinct(n).alias(n) for n in nodes]).first()
    return {n: int(row[n]) for n in nodes}


def family_scores(joint: DataFrame, families: list[tuple[str, tuple[str, ...]]], r: dict[str, int],
                  kind: str = "bdeu", ess: float = 10.0, total_rows: int | None = None) -> dict[tuple[str, tuple[str, ...]], float]:
    """BDeu or BIC score of each family ``(node, parents)`` on a joint count table.

    BDeu: ``sum_j [lnG(ess/q) - lnG(ess/q + N_j)] + sum_jk [lnG(ess/(q r) + N_jk) - lnG(ess/(q r))]``.
    BIC:  ``sum_jk N_jk ln(N_jk / N_j) - 0.5 ln(N) q (r - 1)``.
    Empty cells add 0.  A family naming an unknown node scores NaN.
    """
    out: dict[tuple[str, tuple[str, ...]], float] = {}
    known = []
    for fam in families:
        node, parents = fam
        if node not in r or any(p not in r for p in parents):
            out[fam] = float("nan")
        else:
            known.append(fam)
    if not known:
        return out
    spark = joint.sparkSession
    entries = []
    meta_rows = []
    for fid, (node, parents) in enumerate(known):
        key = F.array(*[F.col(p) for p in parents]) if parents else F.array().cast("array<string>")
        entries.append(F.struct(F.lit(fid).alias("fid"), key.alias("pk"), F.col(node).alias("s"), F.col("n").alias("n")))
        q = math.prod(r[p] for p in parents) if parents else 1
        meta_rows.append((fid, float(q), float(r[node])))
    meta = F.broadcast(spark.createDataFrame(meta_rows, "fid int, q double, r double"))
    cells = (
        joint.select(F.explode(F.array(*entries)).alias("_e"))
        .groupBy(F.col("_e.fid").alias("fid"), F.col("_e.pk").alias("pk"), F.col("_e.s").alias("s"))
        .agg(F.sum("_e.n").cast("double").alias("n"))
        .join(meta, "fid")
    )
    if kind == "bdeu":
        a_jk = F.lit(ess) / (F.col("q") * F.col("r"))
        a_j = F.lit(ess) / F.col("q")
        per_j = cells.groupBy("fid", "pk", "q", "r").agg(
            F.sum("n").alias("n_j"), F.sum(lgamma(a_jk + F.col("n")) - lgamma(a_jk)).alias("cells"))
        per_j = per_j.withColumn("t", F.col("cells") + lgamma(a_j) - lgamma(a_j + F.col("n_j")))
        rows = per_j.groupBy("fid").agg(F.sum("t").alias("score")).collect()
        scores = {row["fid"]: row["score"] for row in rows}
    elif kind == "bic":
        if total_rows is None:
            total_rows = int(joint.agg(F.sum("n")).first()[0] or 0)
        per_j = cells.groupBy("fid", "pk").agg(
            F.sum("n").alias("n_j"), F.sum(F.col("n") * F.log(F.col("n"))).alias("nlogn"))
        per_j = per_j.withColumn("t", F.col("nlogn") - F.col("n_j") * F.log(F.col("n_j")))
        rows = per_j.groupBy("fid").agg(F.sum("t").alias("ll")).collect()
        ll = {row["fid"]: row["ll"] for row in rows}
        log_n = math.log(total_rows) if total_rows > 0 else float("nan")
        scores = {}
        for fid, q, rr in meta_rows:
            scores[fid] = ll.get(fid, 0.0) - 0.5 * log_n * q * (rr - 1)
    else:
        raise ValueError(f"unknown score {kind!r}; use 'bdeu' or 'bic'")
    for fid, fam in enumerate(known):
        out[fam] = scores.get(fid, float("nan") if not total_rows and kind == "bic" else 0.0)
    return out


def dag_score(family_score: dict[tuple[str, tuple[str, ...]], float], dag: Dag) -> float:
    return float(sum(family_score[(n, tuple(ps))] for n, ps in dag.items()))
