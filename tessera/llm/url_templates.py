"""URL filters from curated rules and a path-template tree, in DataFrame operations only.

Each host's paths are generalised: a segment stays literal if several paths of the host have it at
its place and becomes ``*`` otherwise.  The templates of a host form a tree.  Every node has the blocked and
allowed pages below it; a branch whose share of blocked pages does not differ significantly from
its parent's is merged into the parent.  A page follows its deepest unmerged node and is blocked
when the smoothed share of blocked pages there is above one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow"))
SMOOTHING = 2.0
Z_SCORE = 1.96


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits columns host and path, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _segments() -> Column:
    return F.filter(F.split("path", "/"), lambda s: s != "")


def template_verdicts(urls: DataFrame, inherit: bool = True) -> DataFrame:
    """(host, template, blocked_share) from ``urls``: host, template, blocked and allowed page counts.

    Branches without labelled pages follow their parent if ``inherit`` is set and are allowed otherwise.
    """
    steps = F.sequence(F.lit(0), F.size("template"))
    nodes = (urls.withColumn("depth", F.explode(steps))
             .select("host", F.slice("template", 1, F.col("depth")).alias("node"), "depth", "blocked", "allowed")
             .groupBy("host", "node", "depth").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")))
    parents = nodes.select("host", F.col("node").alias("parent"), F.col("blocked").alias("parent_blocked"),
                           F.col("allowed").alias("parent_allowed"))
    seen, parent_seen = F.col("blocked") + F.col("allowed"), F.col("parent_blocked") + F.col("parent_allowed")
    parent_share = (F.col("parent_blocked") + 1) / (parent_seen + 2)
    differs = (F.abs(F.col("blocked") - seen * parent_share)
               > Z_SCORE * F.sqrt(seen * parent_share * (1 - parent_share)))
    own = (nodes.withColumn("parent", F.when(F.col("depth") > 0, F.slice("node", 1, F.greatest(F.col("depth") - 1, F.lit(0)))))
           .join(parents, ["host", "parent"], "left")
           .where((F.col("depth") == 0) | differs | (F.lit(not inherit) & (seen == 0)))
           .select("host", "node", "depth", (F.col("blocked") / (seen + SMOOTHING)).alias("share")))
    return (urls.select("host", "template").distinct()
            .withColumn("depth", F.explode(steps))
            .select("host", "template", F.slice("template", 1, F.col("depth")).alias("node"))
            .join(own, ["host", "node"]).groupBy("host", "template").agg(F.max_by("share", "depth").alias("blocked_share")))


def path_templates(paths: DataFrame) -> DataFrame:
    """(host, path, template) of distinct hosts and paths that have segments."""
    parts = paths.select("host", "path", F.posexplode(_segments()).alias("place", "segment"))
    common = (parts.groupBy("host", "place", "segment").agg(F.count("*").alias("n")).where("n > 1")
              .select("host", "place", "segment", F.col("segment").alias("literal")))
    step = F.struct("place", F.coalesce("literal", F.lit("*")).alias("segment"))
    return (parts.join(common, ["host", "place", "segment"], "left").groupBy("host", "path")
            .agg(F.array_sort(F.collect_list(step))["segment"].alias("template")))


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = URL_RULES,
                labels: DataFrame | None = None) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, template and blocked_share.

    ``rules`` are (host, path, verdict).  A rule fits its host and all subdomains if the path starts
    with the rule's path; the longest one decides.  The templates learn from ``labels`` (page_id,
    blocked); a template without labelled pages follows the nearest branch above it that has some,
    and a host without any is allowed.  Without ``labels``, pages with a rule are the labelled ones;
    as a rule says nothing about other branches, those are allowed.  A null url, or one without ``://``, has an empty host and path and is allowed.  Repeated rows get equal
    verdicts, a null page_id is returned as it is, other columns are ignored and an empty table
    gives an empty result.
    """
    rows = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .withColumn("found", best_rule(rules)))
    label = F.col("found.verdict") == "block"
    known = rows
    if labels is not None:
        given = labels.where("blocked IS NOT NULL").groupBy("page_id").agg(F.bool_or("blocked").alias("given"))
        known, label = rows.join(given, "page_id", "left"), F.col("given")
    paths = known.withColumn("label", label).groupBy("host", "path").agg(
        F.count_if("label").alias("blocked"), F.count_if(~F.col("label")).alias("allowed"))
    templates = path_templates(paths)
    template = F.coalesce("template", F.array().cast("array<string>"))
    urls = (paths.join(templates, ["host", "path"], "left").withColumn("template", template)
            .groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")))
    shares = template_verdicts(urls, inherit=labels is not None)
    return (rows.join(templates, ["host", "path"], "left").withColumn("template", template)
            .join(shares, ["host", "template"], "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")).alias("verdict"),
                    F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "blocked_share"))


def page_labels(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(page_id, blocked) of the pages that hold a labelled document; poor and toxic ones are blocked.

    The number at the end of a page's path names its document, whose text must begin with the page's title.
    """
    def plain(text: Column) -> Column:
        return F.trim(F.regexp_replace(text, r"\s+", " "))

    title = F.regexp_extract("html", r"(?s)<title>(.*?)</title>", 1)
    for mark, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&#39;", "'"), ("&amp;", "&")):
        title = F.replace(title, F.lit(mark), F.lit(sign))
    held = pages.select("page_id", F.regexp_extract(url_path(F.col("url")), r"/(\d+)/?$", 1).try_cast("long").alias("doc_id"),
                        plain(title).alias("title")).where("doc_id IS NOT NULL AND title <> ''")
    judged = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked")).where("blocked IS NOT NULL")
    begins = documents.select("doc_id", plain(F.col("text")).alias("begin"))
    return (held.join(judged, "doc_id").join(begins, "doc_id").where(F.startswith("begin", "title"))
            .select("page_id", "blocked"))


def page_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address; templates learn from the labelled documents."""
    pages, documents, labels = (read_table(spark, data_dir, t) for t in ("pages", "documents", "labels"))
    return filter_urls(pages, labels=page_labels(pages, documents, labels))
