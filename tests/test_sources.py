"""CSV reading."""

from __future__ import annotations

import os
import tempfile

import pytest

from bayesrisk.sources.csv import read_labelled_csv


def test_read_labelled_csv_types_and_missing_tokens(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "apps.csv")
    # Rows made up for the test, with several spellings of a missing value.
    with open(path, "w", encoding="utf-8") as f:
        f.write("amount,kind,count,fraud_Cases\n")
        f.write("1.5,a,3,0\n")
        f.write("NA,b,n/a,1\n")
        f.write("2.25,NULL,7,0\n")
        f.write("nan, c ,,1\n")
    df = read_labelled_csv(spark, path, "fraud_Cases")
    types = dict(df.dtypes)
    assert types == {"amount": "double", "kind": "string", "count": "bigint", "fraud_Cases": "bigint"}
    rows = sorted(df.collect(), key=lambda r: (r["count"] is None, r["count"] or 0, str(r["kind"])))
    assert [r["amount"] for r in rows] == [1.5, 2.25, None, None]
    assert [r["kind"] for r in rows] == ["a", None, " c ", "b"]
    with pytest.raises(ValueError):
        read_labelled_csv(spark, path, "label")
