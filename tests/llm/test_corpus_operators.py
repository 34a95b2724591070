"""Corpus operators against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bayesrisk.llm import (
    bpe_codec, connected, decontamination, language_model, near_duplicates, passage_dedup,
    quality_rules, range_coder, site_quality, token_archive, token_counts, url_templates,
)

SCHEMA = "doc_id long, text string, lang string, source string, shard string, key int, n_words string"


def _rows() -> list[tuple]:
    """Texts made up for the tests: nulls, blanks, copies, near copies, shared passages, odd spaces, a long run."""
    rng = random.Random(5)
    words = ["the", "of", "Red", "tree", "É", "x1", "idiot,", "don't", "a b", "end.", "123", "#tag"] + [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    base, passage = text(200), text(60)
    near = base.split()
    near[20] = "changed"
    texts = [None, "", " \n\t ", "word", base, base, base.upper() + " tail", " ".join(near), text(30) + "\n" + passage + "\n" + text(30),
             passage.replace(" ", "  ", 3) + " " + text(20), "spam " * 400, text(49), text(50), "ab" * 40_000 + " <|endoftext|> é", text(3000)]
    texts += [text(80) for _ in range(10)]
    return [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "clash", i, "clash") for i, t in enumerate(texts)]


ROWS = _rows()
TEXTS = {r[0]: r[1] for r in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*ROWS, ROWS[4]], SCHEMA).repartition(3)  # one row is repeated


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def byte_level():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_token_counts(docs, none, byte_level):
    for i, r in by_id(token_counts.count_tokens(docs)).items():
        n = len(byte_level.encode(TEXTS[i] or "", add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len((TEXTS[i] or "").encode()), n, n > 512)
    assert token_counts.count_tokens(none).collect() == []


def test_encoding_and_decoding(docs, none, byte_level):
    for i, r in by_id(bpe_codec.decode(bpe_codec.encode(docs))).items():
        ids = byte_level.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == ids and r["decoded"] == (TEXTS[i] or "") and r["key"] == i
    assert bpe_codec.decode(bpe_codec.encode(none)).collect() == []


def test_tree_encoding_equals_the_whole_run(byte_level):
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(1)
    for _ in range(150):
        text = "".join(rng.choice(rng.choice(["ab", "a", "aé1'st ", "=-", "theandin"])) for _ in range(rng.randint(1, 400)))
        assert bpe_codec.encode_unsplit(path, text, leaf=rng.choice([5, 40])) == byte_level.encode(text, add_special_tokens=False).ids


def test_repeated_passages(docs, none):
    first = {}
    for i in sorted(TEXTS):
        w = words_of(TEXTS[i])
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j:j + 50]), i)
    for i, r in by_id(passage_dedup.remove_repeats(docs)).items():
        w = words_of(TEXTS[i])
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j:j + 50])] < i for k in range(j, j + 50)}
        assert (r["n_words"], r["n_removed"]) == (len(w), len(gone))
        assert words_of(r["text"]) == [x for k, x in enumerate(w) if k not in gone] and r["shard"] == "clash"
    assert passage_dedup.remove_repeats(none).collect() == []


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_classes(docs, none, size):
    lower = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
    sets = {}
    for i, t in TEXTS.items():
        w = [x.translate(lower) for x in words_of(t)]
        sets[i] = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    got = by_id(near_duplicates.near_duplicate_classes(docs, size))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_classes(none, size).collect() == []


def test_near_duplicates_just_similar_enough(spark):
    """Texts made up so that each pair has just the least similarity."""
    pair = lambda i, shared: [(2 * i + k, " ".join([f"{i}.{j}" for j in range(shared)] + [f"{i}.{end}"])) for k, end in enumerate("ab")]
    for percent, shared, pairs in ((80, 8, (115223, 214693, 5)), (50, 2, range(100))):
        rows = spark.createDataFrame([r for i in pairs for r in pair(i, shared)], "doc_id long, text string")
        got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_classes(rows, 1, percent).collect()}
        assert got == {2 * i + k: 2 * i for i in pairs for k in (0, 1)}


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).select((F.col("id") * 7 % 41).alias("u"), ((F.col("id") + 1) * 7 % 41).alias("v"))
    got = {r["node"]: r["root"] for r in connected.components(chain.union(spark.createDataFrame([(90, 91), (91, 91)], "u long, v long"))).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 0), 91: 90}


def test_quality_counts(docs, none):
    for i, r in by_id(quality_rules.text_counts(docs)).items():
        w, lines = [x.decode() for x in words_of(TEXTS[i])], [x for x in (TEXTS[i] or "").split("\n") if x.encode().split()]
        seen = collections.Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7))
        repeated = {k for j in range(len(w) - 7) if seen[tuple(w[j:j + 8])] > 1 for k in range(j, j + 8)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r["n_symbols"] == sum(c in "#*$%&|<>" for c in TEXTS[i] or "")
    assert quality_rules.check_documents(none).collect() == []


def test_sites_that_keep_failing_are_rejected(spark):
    rows = [("bad", i < 190) for i in range(200)] + [("good", i < 5) for i in range(200)] + [("new", True)] + [(None, False)] * 3
    verdicts = {r["site"]: r for r in quality_rules.site_verdicts(spark.createDataFrame(rows, "site string, base_failed boolean"), "site").collect()}
    assert {s: r["site_rejected"] for s, r in verdicts.items()} == {"bad": True, "good": False, "new": False, None: False}
    assert verdicts["new"]["site_rate"] < 1


def test_language_model_scores(docs, none):
    count = collections.Counter()
    rows = [words_of(t) for t in TEXTS.values()] + [words_of(TEXTS[4])]
    for w in rows:
        count.update(w)
        count.update(zip(w, w[1:]))
    total = sum(map(len, rows))
    for i, r in by_id(language_model.score_texts(docs)).items():
        w, score = words_of(TEXTS[i]), 0.0
        own = collections.Counter([*w, *zip(w, w[1:])])
        for j, x in enumerate(w):
            pair = (w[j - 1], x)
            if j and count[pair] > own[pair]:
                score += math.log10((count[pair] - own[pair]) / (count[w[j - 1]] - own[w[j - 1]]))
            else:
                score += math.log10((0.4 if j else 1) * max(count[x] - own[x], 0.5) / (total - len(w)))
        assert r["log_score"] == pytest.approx(score) and r["n_words"] == len(w)
    assert language_model.score_texts(none).collect() == []


def test_benchmark_items_are_found(spark, docs, none):
    question, answer = " ".join(f"q{i}" for i in range(12)) + ".", " ".join(f"a{i}" for i in range(12))
    items = spark.createDataFrame([(1, f"{question} {answer}"), (2, None), (3, "the of"), (4, " ".join(f"z{i}" for i in range(20)))], "item_id long, text string")
    filler = TEXTS[14]
    texts = [f"{filler} {question.upper()}\n{answer} {filler}", f"{filler} {question} {filler}", filler]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert {i: [x["item_id"] for x in r["leaks"]] for i, r in by_id(found).items()} == {0: [1], 1: [], 2: []}
    assert all(r["leaks"] == [] for r in decontamination.find_leaks(docs, items).collect())
    assert decontamination.find_leaks(none, items).collect() == []


def test_short_parts_of_items_are_found_despite_marks_and_changes(spark):
    question, answer = " ".join(f"q{i}" for i in range(20)) + ".", "That is v1 v2 v3."
    texts = [f"{question} {answer}%%% tail", f"«{question}» {answer.upper()}!!", f"{question} {answer.replace('v1', 'changed')} tail", f"{question} {answer.replace('v1', 'v1 so')}",
             f"{question} That is another end.", f"is v3 v1 that v2 {question}", answer]  # all made up for the test
    items = spark.createDataFrame([(1, f"{question} {answer}")], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert [i for i, r in sorted(by_id(found).items()) if r["leaks"]] == [0, 1, 2, 3]


def test_short_items_are_found_as_a_whole(spark):
    items = spark.createDataFrame([(1, "Who wrote Emma? Jane Austen."), (2, "who wrote emma jane austen"), (3, "?!"), (4, "Oslo")], "item_id long, text string")
    texts = ["So: WHO wrote 'Emma'?\nJane Austen!", "Who wrote Emma? Not Jane Austen.", "Who wrote Emma? Jane", "Austen", None, "in Oslo, Oslo"]
    found = by_id(decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items))
    assert [[x["item_id"] for x in found[i]["leaks"]] for i in range(6)] == [[1, 2], [], [], [], [], [4]]


def test_archive_round_trip(spark, docs, none, tmp_path):
    tokenizer, at = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    token_archive.write_archive(docs.dropDuplicates(["doc_id"]), f"{tmp_path}/a")
    got = by_id(token_archive.read_archive(spark, f"{tmp_path}/a"))
    for i in sorted(TEXTS):
        ids = [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2]
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["token_ids"]) == (at, len(ids), np.array(ids, "<u4").tobytes())
        at += len(ids)
    lost = docs.limit(0).unionByName(docs.sparkSession.createDataFrame([(None, "one two", None, None, None, None, None), (3, None, None, None, None, None, None)], SCHEMA))
    token_archive.write_archive(lost, f"{tmp_path}/c")
    assert [(r["doc_id"], r["start"]) for r in token_archive.read_archive(spark, f"{tmp_path}/c").orderBy("start").collect()] == [(None, 0), (3, 3)]
    token_archive.write_archive(none, f"{tmp_path}/b")
    assert token_archive.read_archive(spark, f"{tmp_path}/b").collect() == []


def test_damaged_blocks_are_refused(spark, docs, tmp_path):
    token_archive.write_archive(docs, f"{tmp_path}/a")
    damaged = spark.read.parquet(f"{tmp_path}/a").withColumn("checksums", F.transform("checksums", lambda c: c + 1))  # corrupted for the test
    damaged.write.parquet(f"{tmp_path}/b")
    with pytest.raises(Exception, match="damaged block"):
        token_archive.read_archive(spark, f"{tmp_path}/b").collect()


def test_range_coder_round_trip():
    rng = np.random.default_rng(1)
    for n, top in itertools.product((1, 2, 63, 64, 65, 5000), (1, 2, 300, 1 << 32)):
        for ids in (rng.integers(0, top, n), rng.zipf(1.3, n) % top, np.resize(rng.integers(0, top, 7), n)):
            assert (range_coder.decode_blocks(*range_coder.encode_blocks(ids.astype(np.uint32), 64), n, 64) == ids).all()
    assert range_coder.encode_blocks(np.zeros(0, np.uint32)) == (b"", [])


def test_coded_ids_take_less_than_their_entropy():
    rng = np.random.default_rng(2)
    ids = (rng.zipf(1.2, 400_000) % 3000).astype(np.uint32)
    ids[1::4] = ids[::4] * 7 % 3000  # a quarter follows from the id before
    share = np.bincount(ids)[np.unique(ids)] / len(ids)
    table, blocks = range_coder.encode_blocks(ids)
    assert 8 * (len(table) + sum(map(len, blocks))) < -len(ids) * (share * np.log2(share)).sum()


def test_url_verdicts(spark):
    urls = [None, "no-scheme", "http://A.Example.COM/en/1?q", "http://www.example.com/en/1", "https://x.net/es/2#t", "https://x.net/en/2", "http://a.com", "ftp://b.org/x?y"]
    urls += [f"https://y.net/es/{i}" for i in range(30)]
    got = {r["page_id"]: r for r in url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    want = [("", "", None), ("", "", None), ("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/1", "www.example.com/en/"),
            ("x.net", "/es/2", "net/es/"), ("x.net", "/en/2", None), ("a.com", "", None), ("b.org", "/x", None)]
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(8)] == want
    assert [got[i]["verdict"] for i in range(5)] == ["allow", "allow", "block", "allow", "block"]
    assert {got[i]["template"] for i in range(8, 38)} == {"/es/*"}
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []


def test_templates_judge_pages_without_a_rule(spark, tmp_path):
    good = "<html><head><title>x</title></head><body><p>" + " ".join(f"w{i}" for i in range(60)) + "</p></body></html>"
    bad = "<html><body><script>" + "var x; " * 50 + "</script><p>Buy <b>now</b></p></body></html>"
    pages = [(f"https://a.org/{part}/{i}", html) for i in range(40) for part, html in (("shop", bad), ("news", good), ("new", None))]
    pages += [(f"https://b.net/{part}/{i}", html) for i in range(4) for part, html in (("de", good), ("fr", bad))]
    pages += [(f"https://b.net/{part}/{i}", bad) for i in range(40) for part in ("es",)]
    spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = url_templates.page_verdicts(spark, str(tmp_path)).collect()
    verdicts = {(r["host"], r["path"].split("/")[1], r["verdict"], r["purity"] is None) for r in got}
    assert len(got) == len(pages) and verdicts == {
        ("a.org", "shop", "block", False), ("a.org", "news", "allow", False), ("a.org", "new", "allow", True),
        ("b.net", "de", "allow", False), ("b.net", "fr", "block", False), ("b.net", "es", "block", False)}


def test_classifier_generalises_to_held_out_documents(spark, docs, none):
    rng = random.Random(2)
    row = lambda i: (i, " ".join(["idiot"] * (i % 4 == 0) + [f"w{rng.randint(0, 200)}" for _ in range(60)]), "en", f"s{i % 7}")
    rows = [row(i) for i in range(800)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    judged = by_id(site_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), labels))
    held_out = [judged[i]["kept"] == (i % 4 != 0) for i in range(400, 800)]
    assert sum(held_out) >= 0.98 * len(held_out)
    assert all(r["kept"] for r in site_quality.judge_documents(docs, labels.limit(0)).collect())
    assert site_quality.judge_documents(none, labels).collect() == []


def test_rates_shrink_as_far_as_sites_differ(spark):
    rng = random.Random(4)
    rows = [(site, part, rng.random() ** (1 + k)) for k, site in enumerate(["a", "b", None]) for part in ("x", None) for _ in range(3 + 5 * k)]
    got = {(r["_site"], r["_section"]): r for r in site_quality.section_rates(spark.createDataFrame(rows, "site string, section string, text_score double")).collect()}
    mean = lambda keep: np.mean([s for a, b, s in rows if keep(a, b)])
    count = lambda keep: sum(keep(a, b) for a, b, _ in rows)
    overall, sites = mean(lambda a, b: True), {r[0] for r in rows}
    weight = lambda variance: max(1.0, overall * (1 - overall) / variance - 1)
    own = {s: mean(lambda a, b: a == s) for s in sites}
    for_sites = weight(np.var(list(own.values()), ddof=1))
    for_sections = weight(np.mean([(mean(lambda a, b: (a, b) == k) - own[k[0]]) ** 2 for k in got]))
    for (site, part), r in got.items():
        n, m = count(lambda a, b: a == site), count(lambda a, b: (a, b) == (site, part))
        site_rate = (n * own[site] + for_sites * overall) / (n + for_sites)
        assert r["site_rate"] == pytest.approx(site_rate)
        assert r["section_rate"] == pytest.approx((m * mean(lambda a, b: (a, b) == (site, part)) + for_sections * site_rate) / (m + for_sections))
