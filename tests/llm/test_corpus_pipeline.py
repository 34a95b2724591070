"""The corpus pipeline's decisions on documents made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from bayesrisk.workspace import new_run_dir


def test_each_stage_takes_effect(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))
    clean, passage, item = text(300), text(70), text(30)
    texts = [clean, clean + " more", "too short", None, text(100) + " " + passage, text(100) + " " + passage, text(100) + " " + item + " " + text(50), text(120)]
    folder = new_run_dir(spark, "corpus-test")
    docs = spark.createDataFrame([(i, t, "en", f"s{i}", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(out) == [0, 4, 5, 7]
    assert passage in out[4]["text"] and passage not in out[5]["text"] and len(out[5]["text"].split()) == 100
    assert all(r["n_chars"] == len(r["text"]) and r["n_tokens"] > 0 for r in out.values())
    docs.filter(F.lit(False)).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_missing_and_repeated_ids_lose_no_document(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))
    passage, copied = text(70), text(120)
    rows = [(None, text(120)), (None, text(120)), (None, "too short"), (1, text(120)), (1, text(130)), (1, "too short"), (2, copied), (2, copied),
            (None, copied), (3, text(100) + " " + passage), (4, text(100) + " " + passage), (None, text(100) + " " + passage)]
    folder = new_run_dir(spark, "corpus-test")
    spark.createDataFrame([(i, t, "en", f"s{n}", len(t)) for n, (i, t) in enumerate(rows)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = [(r["doc_id"], r["text"]) for r in corpus_pipeline.run(spark, folder).collect()]
    cut = lambda row: (row[0], row[1].removesuffix(" " + passage))
    want = [rows[i] for i in (0, 1, 3, 4, 6, 9)] + [cut(rows[10]), cut(rows[11])]
    assert sorted((str(i), t.strip()) for i, t in out) == sorted((str(i), t) for i, t in want)
