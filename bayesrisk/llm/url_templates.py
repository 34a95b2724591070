"""Allow / block verdicts for urls, from hand-written rules and learned path templates.

Per host, paths form a tree of segments.  A segment that few urls share (an id, a
date, a slug) becomes a wildcard, so that urls of one kind get one template.  Urls
that a rule decides have a tree of their own and do not sway the others.  Pages whose
text fails the quality rules are the labels: a template whose failed share does not
differ significantly from its host's is merged with the host's other such templates,
and a template is blocked when its share, smoothed towards the overall one, is high.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bayesrisk.llm.quality_rules import fails_alone, text_counts
from bayesrisk.sources.tables import read_table
from bayesrisk.workspace import cut_lineage

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """A verdict on a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


#: Language editions that a crawl takes or leaves.
EDITION_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

#: Path segments that are told apart; all deeper ones count as one.
MAX_DEPTH = 4
#: A segment keeps its name when at least so many urls of its branch have it ...
MIN_SEGMENT_URLS = 5
#: ... and at least this share of them.
MIN_SEGMENT_SHARE = 0.01
#: Standard errors from which a branch counts as different from its host.
MERGE_Z = 2.0
#: Smoothed share of failed pages from which a template is blocked.
MIN_PURITY = 0.8
#: Labelled urls that the smoothing is worth.
PRIOR_URLS = 5.0
#: Parts of a page that are not its text.
MARKUP = r"(?is)<!--.*?-->|<(head|script|style|nav|footer)\b.*?</\1\s*>|<[^>]*>"
#: What a tree of templates covers: a host's urls under one rule, or under none (an empty ``section``).
TREE = ["host", "section"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for null."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def apply_rules(urls: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` of the longest rule that fits ``host`` and ``path``, else nulls."""
    fitting = [(r, r.fits(F.col("host"), F.col("path"))) for r in sorted(rules, key=lambda r: -len(r.name))]
    first = lambda value: F.coalesce(*[F.when(fits, F.lit(value(r))) for r, fits in fitting], F.lit(None).cast("string"))
    return urls.withColumn("rule", first(lambda r: r.name)).withColumn("rule_verdict", first(lambda r: r.verdict))


def add_templates(urls: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Add ``section`` and ``template``: the path with rare segments as ``*``, worked out level by level from the root.

    Each level's counts come from all urls and are pre-aggregated per segment, so
    a host with most of the urls only adds rows to a join that can be split.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    urls = cut_lineage(urls.withColumn("section", F.coalesce("rule", F.lit(""))).withColumn("_segments", segments).withColumn("template", F.lit("")))
    for level in range(max_depth):
        urls = urls.withColumn("_segment", F.get("_segments", F.lit(level)))
        children = urls.filter("_segment IS NOT NULL").groupBy(*TREE, "template", "_segment").agg(F.count("*").alias("n"))
        parents = children.groupBy(*TREE, "template").agg(F.sum("n").alias("total"))
        named = children.filter(F.col("n") >= MIN_SEGMENT_URLS).join(parents, [*TREE, "template"]).filter(
            F.col("n") >= MIN_SEGMENT_SHARE * F.col("total")).select(*TREE, "template", "_segment", F.lit(True).alias("_named"))
        step = F.when(F.col("_segment").isNull(), "").when(F.col("_named"), F.concat(F.lit("/"), "_segment")).otherwise("/*")
        urls = cut_lineage(urls.join(named, [*TREE, "template", "_segment"], "left").withColumn(
            "template", F.concat("template", step)).drop("_segment", "_named"))
    deeper = F.when(F.size("_segments") > max_depth, "/**").otherwise("")
    return urls.withColumn("template", F.concat("template", deeper)).drop("_segments")


def judge_templates(urls: DataFrame) -> DataFrame:
    """One row per tree and template with labels: ``purity``, the smoothed share of failed pages, and ``template_verdict``."""
    branches = urls.filter("failed IS NOT NULL").groupBy(*TREE, "template").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("bad"))
    hosts = branches.groupBy(*TREE).agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    overall = hosts.agg((F.sum("host_bad") / F.sum("host_n")).alias("prior"))
    rate = (F.col("host_bad") + 1) / (F.col("host_n") + 2)
    off = F.abs(F.col("bad") / F.col("n") - rate) > MERGE_Z * F.sqrt(rate * (1 - rate) / F.col("n"))
    branches = branches.join(hosts, TREE).withColumn("branch", F.when(off, F.col("template")).otherwise("="))
    merged = branches.groupBy(*TREE, "branch").agg(F.sum("n").alias("branch_n"), F.sum("bad").alias("branch_bad"))
    purity = (F.col("branch_bad") + PRIOR_URLS * F.col("prior")) / (F.col("branch_n") + PRIOR_URLS)
    return branches.join(merged, [*TREE, "branch"]).crossJoin(F.broadcast(overall)).select(  # overall is a single row
        *TREE, "template", purity.alias("purity"), F.when(purity >= MIN_PURITY, BLOCK).otherwise(ALLOW).alias("template_verdict"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = EDITION_RULES, id_column: str = "page_id",
               url_column: str = "url", failed_column: str | None = None) -> DataFrame:
    """A verdict for every url: its rule's, else its template's, else allow.

    ``failed_column`` says whether a page failed a check, null if unknown; without
    it there are no labels, and urls without a rule are allowed.
    Returns the id, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and
    ``purity`` (null without labels).  Null urls and urls without ``://`` have an
    empty host and path.  Repeated rows are judged and counted each.
    """
    host, path = split_url(F.col(url_column))
    failed = F.col(failed_column) if failed_column else F.lit(None).cast("boolean")
    urls = add_templates(apply_rules(pages.select(F.col(id_column), host.alias("host"), path.alias("path"), failed.alias("failed")), rules))
    judged = urls.join(judge_templates(urls), [*TREE, "template"], "left")
    verdict = F.coalesce("rule_verdict", "template_verdict", F.lit(ALLOW))
    return judged.select(id_column, "host", "path", "rule", verdict.alias("verdict"), "template", "purity")


def check_pages(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``failed``: whether the page's text is very short or mostly repeats itself; null without html."""
    counted = text_counts(pages.withColumn("_text", F.regexp_replace(html_column, MARKUP, " ")), "_text")
    return counted.select(*pages.columns, F.when(F.col(html_column).isNotNull(), fails_alone()).alias("failed"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages a crawl may use, by edition rules and path templates learned from the pages' texts."""
    return judge_urls(check_pages(read_table(spark, data_dir, "pages")), failed_column="failed")
