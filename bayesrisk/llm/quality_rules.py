"""Quality rules per document, and verdicts on the sites that keep failing them.

Each text gets a few counts; a document fails on its own when it is very short
or mostly repeats itself.  Failures are then added up per site.  The sites' rates
define a beta prior, each site's rate is drawn towards it according to the site's
size, and a site is rejected with all its documents only when even the low end of
its shrunken rate is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.sources.tables import read_table
from bayesrisk.workspace import cut_lineage

#: A document with fewer words fails.
MIN_WORDS = 20
#: A document with a larger percentage of words in repeated windows fails.
MAX_REPEAT_PERCENT = 30
#: Words of a window whose repetition counts.
REPEAT_WINDOW = 8
#: A site is rejected when its shrunken failure rate is above this, two standard deviations off.
MAX_SITE_RATE = 0.5

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, also where body uses it inside another lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that occurs twice or more in ``words``."""

    def covered(at: Column) -> Column:
        # Start positions in ascending order; each covers up to the next start.
        return F.aggregate(
            at, F.struct(F.lit(0).alias("total"), F.lit(-window).alias("last")),
            lambda s, p: F.struct((s["total"] + F.least(F.lit(window), p - s["last"])).alias("total"), p.alias("last")),
            lambda s: s["total"])

    def starts_of_repeats(sorted_windows: Column) -> Column:
        same = lambda w, i: F.coalesce(F.get(sorted_windows, i)["hash"] == w["hash"], F.lit(False))
        return F.array_sort(F.transform(
            F.filter(sorted_windows, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["at"]))

    hashed = _let(words, lambda ws: F.transform(
        F.sequence(F.lit(1), F.size(ws) - (window - 1)),
        lambda i: F.struct(F.xxhash64(F.slice(ws, i, window)).alias("hash"), i.alias("at"))))
    return F.when(F.size(words) <= window, F.lit(0)).otherwise(
        _let(F.sort_array(hashed), lambda s: covered(starts_of_repeats(s)))).cast("long")


def text_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` to every row.

    Words are runs of anything but ASCII white space.  A null text has no words
    and zero in every count.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, " \t\n\x0b\f\r", "")) > 0)

    def counts(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            repeated_words(ws).alias("n_repeat_words"))

    words = F.filter(F.split(text, SPACE, -1), lambda w: w != "")
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (docs.drop(*own, "_counts")
            .withColumn("_counts", _let(words, counts))
            .withColumn("n_words", F.col("_counts.n_words"))
            .withColumn("word_chars", F.col("_counts.word_chars"))
            .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"))
            .withColumn("n_dup_lines", _let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long"))
            .withColumn("n_repeat_words", F.col("_counts.n_repeat_words"))
            .drop("_counts"))


def fails_alone() -> Column:
    """Whether the counts of :func:`text_counts` belong to a very short text or one that mostly repeats itself."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def site_verdicts(checked: DataFrame, site_column: str, failed_column: str = "base_failed",
                  max_rate: float = MAX_SITE_RATE) -> DataFrame:
    """One row per site: documents, failures, shrunken failure rate and ``site_rejected``.

    The prior is the beta distribution with the mean and variance of the sites'
    own rates (by moments); with fewer than two sites, or sites that do not
    differ, it is worth one document at the overall rate.  A null site is a site.
    """
    sites = checked.groupBy(F.col(site_column).alias("site")).agg(
        F.count("*").alias("n_docs"), F.sum(F.col(failed_column).cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    mean = F.col("total_failed") / F.col("total_docs")
    spread = mean * (1 - mean) / F.col("variance") - 1
    prior = sites.agg(
        F.sum("n_docs").alias("total_docs"), F.sum("n_failed").alias("total_failed"), F.var_samp(rate).alias("variance"),
    ).select(mean.alias("mean"), F.greatest(F.lit(1.0), F.when(F.col("variance") > 0, spread).otherwise(1.0)).alias("weight"))
    a, n = F.col("n_failed") + F.col("mean") * F.col("weight"), F.col("n_docs") + F.col("weight")
    shrunk = a / n
    low = shrunk - 2 * F.sqrt(shrunk * (1 - shrunk) / (n + 1))
    return sites.crossJoin(F.broadcast(prior)).select(  # the prior is a single row
        "site", "n_docs", "n_failed", shrunk.alias("site_rate"), (low > max_rate).alias("site_rejected"))


def check_documents(docs: DataFrame, site_column: str = "source", text_column: str = "text",
                    id_column: str = "doc_id") -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` per document.

    Returns the id, the site as ``site``, the counts of :func:`text_counts`,
    ``base_failed`` and ``kept``.  Every row gets a verdict: null texts fail as
    too short, repeated rows are judged and counted each, and an empty table
    gives an empty result.  The texts are read once; the counts are kept in the
    shared checkpoint folder while sites are judged.
    """
    counted = text_counts(docs.select(F.col(id_column), F.col(site_column).alias("site"), F.col(text_column).alias("_text")), "_text")
    counted = cut_lineage(counted.drop("_text").withColumn("base_failed", fails_alone()))
    verdicts = site_verdicts(counted, "site").select(F.col("site").alias("_site"), "site_rejected")
    return counted.join(verdicts, F.col("site").eqNullSafe(F.col("_site")), "left").withColumn(
        "kept", ~F.col("base_failed") & ~F.col("site_rejected")).drop("_site", "site_rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, its site being ``source``."""
    return check_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
