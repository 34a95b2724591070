"""Structure scores and greedy structure search over the discretised cases.

Scores use the cases with NULLs filled by each column's mode (ties to the
smallest value), the label as '0' / '1', and states compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bayesrisk.operators import network, structure
from bayesrisk.schema import CASE_NODES
from bayesrisk.sources import tables

SCORE_ESS = 10.0


def score_frame(cases: DataFrame, nodes: list[str] = CASE_NODES) -> DataFrame:
    """Node columns as strings with NULLs filled by the column mode."""
    return network.fill_with_modes(network.node_frame(cases, nodes), nodes)


def case_scorer(spark: SparkSession, data_dir: str, kind: str = "bdeu") -> structure.FamilyScorer:
    frame = score_frame(tables.read_cases(spark, data_dir))
    return structure.FamilyScorer(network.joint_counts(frame, CASE_NODES), CASE_NODES, kind, SCORE_ESS)


def score_stored_dags(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    edges = tables.read_table(spark, data_dir, "network_edges").select("dag_name", "parent", "child").distinct().collect()
    dags: dict[str, list[tuple[str, str]]] = {}
    for r in edges:
        dags.setdefault(r["dag_name"], []).append((r["parent"], r["child"]))
    scorer = case_scorer(spark, data_dir, kind)
    rows = []
    for name in sorted(dags):
        dag = network.dag_from_edges(sorted(dags[name]))
        known = all(n in scorer.r for n in dag)
        score = scorer.dag_score(dag) if known else float("nan")
        rows.append((name, len(dag), score))
    scorer.joint.unpersist()
    return spark.createDataFrame(rows, "dag_name string, nodes int, score double")


def family_score_breakdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """BDeu and BIC term of every family of each stored structure, to show which node drives its score.

    Terms are NaN for families that name a column the cases lack.
    """
    dags: dict[str, list[tuple[str, str]]] = {}
    for r in tables.read_edges(spark, data_dir).collect():
        dags.setdefault(r["dag_name"], []).append((r["parent"], r["child"]))
    families = [(name, (node, tuple(parents))) for name, edges in sorted(dags.items())
                for node, parents in network.dag_from_edges(sorted(edges)).items()]
    terms = {}
    for kind in ("bdeu", "bic"):
        scorer = case_scorer(spark, data_dir, kind)
        terms[kind] = scorer.scores([family for _, family in families])
        scorer.joint.unpersist()
    rows = [(name, family[0], list(family[1]), terms["bdeu"][family], terms["bic"][family]) for name, family in families]
    return spark.createDataFrame(rows, "dag_name string, node string, parents array<string>, bdeu double, bic double")


def score_bdeu_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """BDeu log marginal likelihood (ess 10) of each stored network structure."""
    return score_stored_dags(spark, data_dir, "bdeu")


def score_bic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """BIC score of each stored network structure."""
    return score_stored_dags(spark, data_dir, "bic")


def score_edge_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """BDeu gain of every legal single-edge move from template_k6, the best one marked."""
    scorer = case_scorer(spark, data_dir)
    start = network.collect_dag(tables.read_edges(spark, data_dir, "template_k6"))
    dag = {n: start.get(n, []) for n in CASE_NODES}
    moves = structure.score_moves(scorer, dag, CASE_NODES)
    best = structure.best_move(moves)
    rows = [(m.order, m.kind, m.parent, m.child, m.delta, best is not None and m.order == best.order) for m in moves]
    scorer.joint.unpersist()
    return spark.createDataFrame(rows, "move_order int, move string, parent string, child string, delta double, best boolean")


def learn(spark: SparkSession, data_dir: str, max_steps: int = 100):
    scorer = case_scorer(spark, data_dir)
    dag, trace = structure.hill_climb(scorer, CASE_NODES, max_steps=max_steps)
    scorer.joint.unpersist()
    return dag, trace


def learn_structure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges learned by greedy BDeu hill climbing from the empty graph."""
    dag, _ = learn(spark, data_dir)
    rows = [(p, c) for c, ps in dag.items() for p in ps]
    return spark.createDataFrame(rows, "parent string, child string")


def learn_structure_trace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-by-step log of the greedy search: move, gain and score after each step."""
    _, trace = learn(spark, data_dir)
    rows = [(s.step, s.move, s.parent, s.child, s.delta, s.score) for s in trace]
    return spark.createDataFrame(rows, "step int, move string, parent string, child string, delta double, score double")
