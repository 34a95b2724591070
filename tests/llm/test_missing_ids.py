"""Documents without an id beside their copies; the texts are made up for the tests."""

from __future__ import annotations

from bayesrisk.llm.near_duplicates import near_duplicate_classes
from bayesrisk.llm.passage_dedup import remove_repeats

PASSAGE = " ".join(f"word{i}" for i in range(60))
ROWS = [(None, PASSAGE), (3, PASSAGE), (5, PASSAGE + " end"), (None, None), (None, PASSAGE), (7, "")]


def test_repeats(spark):
    out = remove_repeats(spark.createDataFrame(ROWS, "doc_id long, text string"), size=50).collect()
    assert sorted(((r["doc_id"] or 0, r["n_removed"]) for r in out)) == [(0, 0), (0, 0), (0, 0), (3, 0), (5, 60), (7, 0)]
    assert sum(r["text"] == PASSAGE for r in out) == 3


def test_near_duplicates(spark):
    out = near_duplicate_classes(spark.createDataFrame(ROWS, "doc_id long, text string")).collect()
    assert sorted((tuple(r) for r in out), key=str) == sorted(
        [(3, 56, 3, True), (5, 57, 3, False), (7, 0, 7, True), (None, 0, None, True), (None, 56, None, True), (None, 56, None, True)], key=str)
