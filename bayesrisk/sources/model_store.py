"""Save and load fitted networks as tables.

A model folder holds three Parquet tables:

* ``edges``  -- parent, child, in_degree (of the child);
* ``states`` -- node, state, position (sorted order; position 0 is the fallback);
* ``cpts``   -- node, parents, parent_states, state, [n,] prob.

Scoring a reloaded model gives the same probabilities as the original.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.operators.inference import Network, network_from_cpt_rows


def save_network(net: Network, path: str, cpt_counts: bool = False) -> None:
    spark = net.cpts.sparkSession
    edge_rows = [(p, child, len(ps)) for child, ps in net.parents.items() for p in ps]
    spark.createDataFrame(edge_rows, "parent string, child string, in_degree int").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{path}/edges")
    state_rows = [(n, s, i) for n, ss in net.states.items() for i, s in enumerate(ss)]
    spark.createDataFrame(state_rows, "node string, state string, position int").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{path}/states")
    parents = F.broadcast(spark.createDataFrame(
        [(n, ps) for n, ps in net.parents.items()], "node string, parents array<string>"))
    cols = ["node", "parents", "parent_states", "state"] + (["n"] if cpt_counts else []) + ["prob"]
    cpts = net.cpts.drop("parents").join(parents, "node").select(*cols)
    cpts.write.mode("errorifexists").parquet(f"{path}/cpts")
    spark.createDataFrame([(net.estimator,)], "estimator string").coalesce(1) \
        .write.mode("errorifexists").parquet(f"{path}/meta")


def read_cpt_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/cpts")


def load_network(spark: SparkSession, path: str) -> Network:
    cpts = read_cpt_table(spark, path)
    meta = spark.read.parquet(f"{path}/meta").first()
    net = network_from_cpt_rows(cpts, meta["estimator"] if meta else None)
    states: dict[str, list[str]] = {}
    for r in spark.read.parquet(f"{path}/states").orderBy("node", "position").collect():
        states.setdefault(r["node"], []).append(r["state"])
    net.states = {n: states.get(n, net.states.get(n, [])) for n in net.parents}
    return net
