"""URL filtering by explicit host rules and by learned path templates.

Per host, path segments with too few labels of their own become wildcards, templates with few labels are judged
together with siblings of a like share of good pages, and templates whose smoothed share is too low are
rejected. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.operators.common import bounded_broadcast
from contrail.session import checkpoint_root
from contrail.sources.tables import read_table

# Action, host and path start; a rule also covers the host's subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# A segment with so many labelled pages is judged by them, whatever its siblings are like.
ENOUGH_LABELS = 10
# Shares of good pages that differ by fewer standard errors than this are alike.
ALIKE = 2.0
# Labelled pages at the overall share that every template is credited with.
PRIOR_PAGES = 5.0
MIN_PURITY = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"


def url_host(url: Column) -> Column:
    """Host of a URL, A to Z in lower case; empty for NULL or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule (host and path start) that fits, and its action; NULL when none does."""
    rule = action = F.lit(None).cast("string")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(rule_path))
        rule = F.when(fits, F.lit(rule_host + rule_path)).otherwise(rule)
        action = F.when(fits, F.lit(verdict)).otherwise(action)
    return rule, action


def path_shape(path: Column) -> Column:
    """The path with every number replaced by ``*``: a segment that starts with digits only, or has three in a row."""
    shape = F.regexp_replace(path, r"(?<=/)([0-9]+(?![^/.])[^/]*|[^/]*[0-9]{3}[^/]*)", "*")
    return F.array_join(F.array_remove(F.split(shape, "/"), ""), "/")


def generalise(shapes: DataFrame, share: float) -> DataFrame:
    """Add ``template`` to ``host``, ``shape``, ``labelled`` and ``good`` rows: the path as far as labels tell pages apart.

    From the host down, a segment stays if it has enough labelled pages, or if their share
    of good ones differs significantly from that of its siblings; the others become ``*``
    together. A path ends where fewer than two labelled pages lead further.
    """
    tree, depth = shapes.withColumn("template", F.lit("")), 0
    while True:
        here = tree.withColumn("branch", F.get(F.array_remove(F.split("shape", "/"), ""), F.lit(depth)))
        branches = (here.where("labelled > 0 and branch is not null").groupBy("host", "template", "branch")
                    .agg(F.sum("labelled").alias("n"), F.sum("good").alias("n_good")).checkpoint())
        places = (branches.groupBy("host", "template").agg(F.sum("n").alias("all"), F.sum("n_good").alias("all_good"))
                  .where(F.col("all") > 1).checkpoint())
        if places.isEmpty():
            return tree
        places = bounded_broadcast(places)
        others = ((F.col("all_good") - F.col("n_good") + PRIOR_PAGES * share)
                  / (F.col("all") - F.col("n") + PRIOR_PAGES))
        error = F.sqrt((F.col("n") + PRIOR_PAGES) * others * (1 - others))
        apart = F.abs(F.col("n_good") - F.col("n") * others) > ALIKE * error
        kept = (branches.join(places, ["host", "template"]).where((F.col("n") >= ENOUGH_LABELS) | apart)
                .select("host", "template", "branch", F.col("branch").alias("segment")).checkpoint())
        further = F.concat("template", F.lit("/" if depth else ""), F.coalesce("segment", F.lit("*")))
        tree = (here.join(places, ["host", "template"], "left")
                .join(bounded_broadcast(kept), ["host", "template", "branch"], "left")
                .withColumn("template", F.when(F.col("all").isNotNull() & F.col("branch").isNotNull(), further)
                            .otherwise(F.col("template"))).select(shapes.columns + ["template"]).checkpoint())
        depth += 1


def template_purity(templates: DataFrame, share: float) -> DataFrame:
    """Smoothed share of good pages of every ``host`` and ``template``; those with few labels borrow from alike siblings.

    ``templates`` has ``labelled`` and ``good`` counts. Siblings are the templates of a host
    that differ only in their first segment. A template with enough labels is judged by
    these alone. Any other is pooled with all siblings whose share does not differ
    significantly from its own. The arc sine makes shares comparable by one fixed distance.
    """
    smoothed = lambda good, labelled: (good + PRIOR_PAGES * share) / (labelled + PRIOR_PAGES)
    own = smoothed(F.col("good"), F.col("labelled"))
    rows = templates.withColumn("rest", F.regexp_replace("template", "^[^/]*", "")).withColumn("angle", (10_000 * F.asin(F.sqrt(own))).cast("long"))
    distance = int(10_000 * ALIKE / 2 / (ENOUGH_LABELS + PRIOR_PAGES) ** 0.5)
    alike = Window.partitionBy("host", "rest").orderBy("angle").rangeBetween(-distance, distance)
    pooled = smoothed(F.sum("good").over(alike), F.sum("labelled").over(alike))
    return rows.select("host", "template", F.when(F.col("labelled") >= ENOUGH_LABELS, own).otherwise(pooled).alias("purity"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules=RULES, min_purity: float = MIN_PURITY) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of every row of ``pages``.

    ``labelled`` holds ``url`` and ``good`` (boolean) of pages that were judged by hand; a
    NULL ``good`` is ignored. A rule that fits decides; otherwise the purity of the page's
    template does. Without any labels everything is allowed that no rule blocks.
    """
    checkpoint_root(pages.sparkSession)
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    seen = pages.select(host.alias("host"), path_shape(path).alias("shape"), F.lit(0).alias("labelled"),
                        F.lit(0).alias("good"))
    marked = labelled.where(F.col("good").isNotNull()).select(
        host.alias("host"), path_shape(path).alias("shape"), F.lit(1).alias("labelled"), F.col("good").cast("int"))
    shapes = (seen.unionAll(marked).groupBy("host", "shape")
              .agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good")))
    shapes = shapes.checkpoint()
    total = shapes.agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled")).first()
    share = total["good"] / total["labelled"] if total["labelled"] else 1.0
    tree = generalise(shapes, share)
    templates = tree.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good"))
    known = tree.select("host", "shape", "template").join(template_purity(templates, share), ["host", "template"])
    rule, action = matching_rule(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("purity") < min_purity, "block").otherwise("allow")
    return (pages.select("page_id", host.alias("host"), path.alias("path"), path_shape(path).alias("shape"))
            .join(bounded_broadcast(known.checkpoint()), ["host", "shape"], "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.coalesce(action, learned).alias("verdict"),
                    "template", "purity"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every crawled page, learning from the labels of the documents that pages were made from.

    The last number in a page's path is its document's id. A page is good when its
    document is labelled of good quality and not toxic.
    """
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = read_table(spark, base_dir, "labels").select("doc_id", good.alias("good"))
    number = F.regexp_extract(url_path(F.col("url")), r"^.*/([0-9]+)[^/]*/?$", 1).try_cast("long")
    return judge_urls(pages, pages.select("url", number.alias("doc_id")).join(labels, "doc_id").select("url", "good"))
