"""Document quality from a text classifier and from where a document was published.

A logistic regression on telling words and on the text's make-up, fitted on labelled
documents, gives each document's own evidence.  Its scores are added up per site and
per section of a site; a section's rate is drawn towards its site's and a site's
towards the overall one, the more so the fewer documents they have.  The section's
rate then shifts the document's odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.llm.text_arrays import Words, by_bytes
from bayesrisk.sources.tables import read_table
from bayesrisk.workspace import cut_lineage

#: The classifier is fitted on at most so many labelled documents, chosen by a hash of their ids.
TRAINING_DOCS = 10_000
#: Words that the classifier looks at: those whose presence says most about the label.
TELLING_WORDS = 256
#: A word must be in so many labelled documents.
MIN_DOCS = 4
#: Strength of the pull of weights towards zero.
RIDGE = 1.0


class _Texts:
    """Distinct words of each text, and its make-up: capitals, marks, digits, variety of words."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, lower=True, letters=True)
        n = len(words.first) - 1
        pairs = np.unique(np.rec.fromarrays([words.text_of(), words.fingerprints()], names="text,word"))
        self.n, self.text, self.word = n, pairs["text"], pairs["word"]
        visible = np.diff(np.concatenate([[0], np.cumsum(words.data > 32)])[words.text_start]) + 1
        share = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind)])[words.text_start]) / visible
        d = words.data
        marks = (d > 32) & (d < 127) & ~np.isin(d, [*range(48, 58), *range(65, 91), *range(97, 123)])
        variety = np.bincount(self.text, minlength=n) / (words.counts() + 1)
        self.makeup = np.column_stack([np.ones(n), share((d > 64) & (d < 91)), share(marks), share((d > 47) & (d < 58)), variety, np.log1p(words.counts())])

    def matrix(self, vocabulary: np.ndarray) -> np.ndarray:
        """One row per text: its make-up, then 1 for each word of the sorted vocabulary it has."""
        out = np.zeros((self.n, self.makeup.shape[1] + len(vocabulary)))
        out[:, :self.makeup.shape[1]] = self.makeup
        if len(vocabulary):
            at = np.minimum(np.searchsorted(vocabulary, self.word), len(vocabulary) - 1)
            known = vocabulary[at] == self.word
            out[self.text[known], self.makeup.shape[1] + at[known]] = 1
        return out


@dataclass(frozen=True)
class TextClassifier:
    """Fingerprints of the telling words, and the weights of the make-up and of these words."""

    vocabulary: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, bad: np.ndarray) -> TextClassifier:
        own, rate = _Texts(texts), bad.mean()
        words, which, docs = np.unique(own.word, return_inverse=True, return_counts=True)
        off = np.abs(np.bincount(which, bad[own.text], len(words)) - docs * rate) / np.sqrt(docs * rate * (1 - rate) + 1e-9)
        off[docs < MIN_DOCS] = 0
        vocabulary = np.sort(words[np.argsort(-off, kind="stable")[:TELLING_WORDS]])
        x, weights = own.matrix(vocabulary), np.zeros(own.makeup.shape[1] + len(vocabulary))
        for _ in range(25):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + RIDGE * np.eye(len(weights))
            weights = weights - np.linalg.solve(curve, x.T @ (p - bad) + RIDGE * weights)
        return cls(vocabulary, weights)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text to be bad."""
        return 1 / (1 + np.exp(-np.clip(_Texts(texts).matrix(self.vocabulary) @ self.weights, -30, 30)))


def fit_classifier(labelled: DataFrame) -> TextClassifier | None:
    """Fit on the columns ``text`` and ``bad`` (0 or 1) of a bounded table, in one task; None without both labels."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        bad = rows.column("bad").to_numpy()
        if len(set(bad)) == 2:
            model = TextClassifier.fit(rows.column("text").chunk(0), bad)
            yield pa.RecordBatch.from_arrays([pa.array([model.vocabulary.tobytes()]), pa.array([model.weights.tobytes()])], names=["vocabulary", "weights"])

    row = labelled.repartition(1).mapInArrow(run, "vocabulary binary, weights binary").first()
    return row and TextClassifier(np.frombuffer(row[0], np.uint64), np.frombuffer(row[1], np.float64))


def score_texts(texts: DataFrame, model: TextClassifier) -> DataFrame:
    """The columns ``id``, ``site`` and ``section`` with ``text_score``, the probability that ``text`` is bad."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_bytes(batch, "text"):
                yield part.select(["id", "site", "section"]).append_column("text_score", pa.array(model.score(part.column("text"))))

    kinds = dict(texts.dtypes)
    return texts.mapInArrow(run, f"id {kinds['id']}, site {kinds['site']}, section {kinds['section']}, text_score double")


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _prior_weight(mean: Column, variance: Column) -> Column:
    """How many documents a beta prior with this mean and variance is worth; one if the rates do not differ."""
    return F.greatest(F.lit(1.0), F.coalesce(F.when(variance > 0, mean * (1 - mean) / variance - 1), F.lit(1.0)))


def section_rates(scored: DataFrame) -> DataFrame:
    """Expected share of bad documents per ``site`` and ``section``, and overall, from the column ``text_score``.

    A site's rate is shrunk towards the overall one, a section's towards its site's.
    How strongly follows from the data: from the variance of the sites' own rates, and
    from that of the sections' around their sites'.
    """
    sections = cut_lineage(scored.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("text_score").alias("bad")))
    sites = sections.groupBy(F.col("site").alias("_site")).agg(F.sum("n").alias("site_n"), F.sum("bad").alias("site_bad"))
    overall = sites.agg((F.sum("site_bad") / F.sum("site_n")).alias("overall_rate"), F.var_samp(F.col("site_bad") / F.col("site_n")).alias("variance"))
    overall = overall.select("overall_rate", _prior_weight(F.col("overall_rate"), F.col("variance")).alias("site_prior"))
    both = sections.join(sites, F.col("site").eqNullSafe(F.col("_site")))
    within = both.agg(F.avg((F.col("bad") / F.col("n") - F.col("site_bad") / F.col("site_n")) ** 2).alias("within"))
    shrunk = lambda bad, n, mean, weight: (F.col(bad) + F.col(weight) * F.col(mean)) / (F.col(n) + F.col(weight))
    return both.crossJoin(F.broadcast(overall)).crossJoin(F.broadcast(within)).withColumn(  # one row each
        "section_prior", _prior_weight(F.col("overall_rate"), F.col("within"))).withColumn(
        "site_rate", shrunk("site_bad", "site_n", "overall_rate", "site_prior")).select(
        "_site", F.col("section").alias("_section"), "overall_rate", "site_rate", shrunk("bad", "n", "site_rate", "section_prior").alias("section_rate"))


def judge_documents(docs: DataFrame, labels: DataFrame, site_column: str = "source", section_column: str = "lang",
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Probability that each document is bad, and whether to keep it.

    ``labels`` has the id, ``quality`` (1 good) and ``toxic`` (1 toxic); a document is
    bad when it is of low quality or toxic.  Returns the id, ``text_score`` (the
    classifier's probability), ``site_rate``, ``section_rate``, ``bad_probability`` and
    ``kept`` (below one half).  Null sites and sections count as one each, null texts
    as empty.  Without two kinds of labels every document scores one half and is kept.
    """
    bad = ((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).cast("double")
    sample = labels.filter(F.col(id_column).isNotNull() & F.coalesce("quality", "toxic").isNotNull()).select(
        F.col(id_column).alias("_id"), bad.alias("bad")).orderBy(F.xxhash64("_id"), "bad").limit(TRAINING_DOCS)
    texts = docs.select(F.col(id_column).alias("id"), F.col(site_column).alias("site"), F.col(section_column).alias("section"), F.col(text_column).alias("text"))
    model = fit_classifier(texts.join(F.broadcast(sample), F.col("id") == F.col("_id")).select("text", "bad"))  # at most TRAINING_DOCS rows
    scored = score_texts(texts, model) if model else texts.select("id", "site", "section", F.lit(0.5).alias("text_score"))
    scored = cut_lineage(scored)
    rates = section_rates(scored)
    probability = 1 / (1 + F.exp(-(_logit(F.col("text_score")) + _logit(F.col("section_rate")) - _logit(F.col("overall_rate")))))
    return scored.join(rates, F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section"))).select(
        F.col("id").alias(id_column), "text_score", "site_rate", "section_rate", probability.alias("bad_probability"),
        (probability <= 0.5).alias("kept"))


def document_judgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep, by their text, their source and their language edition."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
