"""Variable elimination against sums over all states, on random networks made up for the tests."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from bayesrisk.operators import inference


def random_network(spark, parents: dict[str, list[str]], sizes: dict[str, int], seed: int, missing: float = 0.0):
    """A network with random tables, and a function for the probability of an assignment of all nodes."""
    rng = random.Random(seed)
    states = {n: [f"s{i:02d}" for i in range(k)] for n, k in sizes.items()}
    states["y"] = ["0", "1"]
    prob, rows = {}, []
    for node, ps in parents.items():
        for combo in itertools.product(*[states[p] for p in ps]):
            weights = [rng.random() for _ in states[node]]
            stored = rng.random() >= missing
            for s, w in zip(states[node], weights):
                prob[node, combo, s] = w / sum(weights) if stored else 1 / len(weights)
                if stored:
                    rows.append((node, list(combo), s, prob[node, combo, s]))
    cpts = spark.createDataFrame(rows, "node string, parent_states array<string>, state string, prob double")
    joint = lambda a: math.prod(prob[n, tuple(a[p] for p in ps), a[n]] for n, ps in parents.items())
    return inference.Network(parents, states, cpts), joint


def summed(net, joint, evidence: dict[str, str]) -> float:
    free = [n for n in net.nodes if n not in evidence]
    mass = {"0": 0.0, "1": 0.0}
    for combo in itertools.product(*[net.states[n] for n in free]):
        a = {**evidence, **dict(zip(free, combo))}
        mass[a["y"]] += joint(a)
    return mass["1"] / (mass["0"] + mass["1"])


TANGLED = {"a": [], "b": ["a"], "c": ["a"], "d": ["b", "c"], "e": ["y"], "f": ["c", "e"], "y": ["b", "d"]}


@pytest.mark.parametrize("observed", [["a", "b", "c", "d", "e", "f"], ["a", "f"], []])
def test_posterior_equals_summing_over_all_states(spark, observed):
    net, joint = random_network(spark, TANGLED, dict.fromkeys("abcdef", 3), 1, missing=0.2)
    rng = random.Random(2)
    rows = [tuple(rng.choice(net.states[n]) for n in observed) + (i,) for i in range(12)]
    df = spark.createDataFrame(rows, ", ".join([*(f"{n} string" for n in observed), "id int"]))
    for r in inference.posterior(df, net, "y", observed).collect():
        assert r["prob"] == pytest.approx(summed(net, joint, {n: r[n] for n in observed}), abs=1e-12)


def test_many_states_and_a_label_with_children(spark):
    """Twenty states per node allow 64 million evidence combinations; only those of the rows are worked out."""
    children = list("abcdef")
    parents = {"y": [], "a": ["y"], "b": ["a", "y"], **{c: ["y"] for c in "cdef"}, "h": ["y"], "g": ["h"]}
    net, joint = random_network(spark, parents, {**dict.fromkeys(children, 20), "h": 20, "g": 20}, 3)
    rng = random.Random(4)
    rows = [tuple(rng.choice(net.states[n]) for n in [*children, "g"]) for _ in range(30)]
    df = spark.createDataFrame(rows + rows[:3], ", ".join(f"{n} string" for n in [*children, "g"]))
    got = inference.posterior(df, net, "y").collect()
    assert len(got) == 33
    for r in got:
        assert r["prob"] == pytest.approx(summed(net, joint, {n: r[n] for n in [*children, "g"]}), abs=1e-12)
