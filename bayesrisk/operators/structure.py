"""Greedy structure search over single-edge moves, scored with BDeu.

The score of a DAG is a sum of family scores, and a move changes one or two
families.  Family scores are computed in Spark from a cached joint count
table (``groupBy(all nodes).count()``, at most ``min(rows, prod r)`` rows);
each search step sends every family it has not scored yet to one batched
job.  The Spark driver keeps only the edges and the family scores, so the
search never rereads the input rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayesrisk.operators import network

Family = tuple[str, tuple[str, ...]]
TOLERANCE = 1e-9


class FamilyScorer:
    """Memoised BDeu (or BIC) family scores over a joint count table."""

    def __init__(self, joint: DataFrame, nodes: list[str], kind: str = "bdeu", ess: float = 10.0):
        self.joint = joint.cache()
        self.nodes = nodes
        self.kind = kind
        self.ess = ess
        row = self.joint.agg(F.sum("n").alias("_total"), *[F.count_distinct(n).alias(n) for n in nodes]).first()
        self.r = {n: int(row[n]) for n in nodes}
        self.total = int(row["_total"] or 0)
        self.cache: dict[Family, float] = {}

    def scores(self, families: list[Family]) -> dict[Family, float]:
        todo = sorted({f for f in families if f not in self.cache})
        if todo:
            self.cache.update(network.family_scores(self.joint, todo, self.r, self.kind, self.ess, self.total))
        return {f: self.cache[f] for f in families}

    def dag_score(self, dag: network.Dag) -> float:
        if self.total == 0:
            return float("nan")
        fams = [(n, tuple(ps)) for n, ps in dag.items()]
        return float(sum(self.scores(fams).values()))


def _has_path(dag: network.Dag, start: str, goal: str, skip: tuple[str, str] | None = None) -> bool:
    """Is there a directed path start -> ... -> goal (ignoring edge ``skip``)?"""
    children: dict[str, list[str]] = {}
    for child, parents in dag.items():
        for p in parents:
            if skip is not None and (p, child) == skip:
                continue
            children.setdefault(p, []).append(child)
    stack, seen = [start], set()
    while stack:
        n = stack.pop()
        if n == goal:
            return True
        if n in seen:
            continue
        seen.add(n)
        stack.extend(children.get(n, []))
    return False


@dataclass
class Move:
    order: int
    kind: str
    parent: str
    child: str
    changes: list[tuple[Family, Family]]   # (old family, new family)
    delta: float = 0.0


def legal_moves(dag: network.Dag, nodes: list[str]) -> list[Move]:
    """Every legal single-edge move, in order: for each ordered pair (u, v),
    add u->v if absent, delete u->v if present, reverse u->v if present.
    Moves that would create a cycle are skipped."""
    moves: list[Move] = []
    for u in nodes:
        for v in nodes:
            if u == v:
                continue
            pv = tuple(dag[v])
            pu = tuple(dag[u])
            if u not in dag[v]:
                if not _has_path(dag, v, u):
                    new = tuple(sorted(pv + (u,)))
                    moves.append(Move(0, "add", u, v, [((v, pv), (v, new))]))
            else:
                removed = tuple(p for p in pv if p != u)
                moves.append(Move(0, "delete", u, v, [((v, pv), (v, removed))]))
                if not _has_path(dag, u, v, skip=(u, v)):
                    grown = tuple(sorted(pu + (v,)))
                    moves.append(Move(0, "reverse", u, v, [((v, pv), (v, removed)), ((u, pu), (u, grown))]))
    for i, m in enumerate(moves, start=1):
        m.order = i
    return moves


def score_moves(scorer: FamilyScorer, dag: network.Dag, nodes: list[str]) -> list[Move]:
    """Legal moves with their score change, all new families scored in one job."""
    moves = legal_moves(dag, nodes)
    needed = [f for m in moves for pair in m.changes for f in pair]
    s = scorer.scores(needed)
    for m in moves:
        m.delta = float(sum(s[new] - s[old] for old, new in m.changes))
    return moves


def best_move(moves: list[Move], tol: float = TOLERANCE) -> Move | None:
    """The first move whose delta is within ``tol`` of the largest delta."""
    if not moves:
        return None
    top = max(m.delta for m in moves)
    for m in moves:
        if m.delta >= top - tol:
            return m
    return None


def apply_move(dag: network.Dag, move: Move) -> network.Dag:
    out = {n: list(ps) for n, ps in dag.items()}
    for _, (node, parents) in move.changes:
        out[node] = list(parents)
    return out


@dataclass
class Step:
    step: int
    move: str
    parent: str | None
    child: str | None
    delta: float
    score: float


def hill_climb(scorer: FamilyScorer, nodes: list[str], start: network.Dag | None = None,
               max_steps: int = 100, tol: float = TOLERANCE) -> tuple[network.Dag, list[Step]]:
    """Apply the best move while it gains more than ``tol``, at most ``max_steps`` times.

    No parent limit, tabu list or restarts.  Returns the final DAG and the
    trace (step 0 is the start).
    """
    dag = start if start is not None else {n: [] for n in nodes}
    score = scorer.dag_score(dag)
    trace = [Step(0, "start", None, None, 0.0, score)]
    for step in range(1, max_steps + 1):
        moves = score_moves(scorer, dag, nodes)
        m = best_move(moves, tol)
        if m is None or not m.delta > tol:
            break
        dag = apply_move(dag, m)
        score = score + m.delta
        trace.append(Step(step, m.kind, m.parent, m.child, m.delta, score))
    return dag, trace
