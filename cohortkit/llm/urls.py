"""URL filters: listed sites first, then a tree of path templates judged by labelled pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.sources.storage import materialize

#: Pages a segment needs to be a branch, and how many standard errors part it from its siblings.
BRANCH_PAGES, APART = 30, 2.5
#: Weight of the overall share of bad pages in each template's share, in labelled pages.
PRIOR_PAGES = 10.0


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def listed(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``(host/path, verdict)`` that fits, as a struct ``rule, verdict``, or null.

    A rule fits its host and all subdomains, if the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(pages: DataFrame) -> DataFrame:
    """Give every row of ``host, path, bad`` its ``template``, like ``example.org/en/*``.

    The tree grows one segment at a time. A segment stays a branch only if enough pages share it
    and its labelled share of bad pages differs from that of its siblings; all others merge
    into the wildcard ``*``, variable ones and statistically similar ones alike. Growth ends when no
    template has enough pages with a further segment. ``bad`` is null for pages without a label. Counts
    combine before they are shuffled, and only branches are joined back, so a host with most of the
    pages is no special case.
    """
    segments = F.array_remove(F.split(F.col("path"), "/"), "")
    level = pages.withColumn("_segments", segments).withColumn("template", F.col("host"))
    depth, ended = 0, []
    while True:
        level = materialize(level.withColumn("_segment", F.get("_segments", F.lit(depth))), "templates")
        further = level.where("_segment is not null")
        counts = further.groupBy("template", "_segment").agg(
            F.count(F.lit(1)).alias("pages"),
            F.count("bad").alias("labelled"),
            F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0)).alias("found"),
        )
        most = counts.groupBy("template").agg(F.sum("pages").alias("pages")).agg(F.max("pages")).first()[0]
        if (most or 0) < BRANCH_PAGES:
            break
        siblings = counts.groupBy("template").agg(F.sum("labelled").alias("all"), F.sum("found").alias("all_found"))
        others = F.col("all") - F.col("labelled")
        share = F.col("all_found") / F.col("all")
        error = F.sqrt(share * (1 - share) * (1 / F.col("labelled") + 1 / others))
        gap = F.abs(F.col("found") / F.col("labelled") - (F.col("all_found") - F.col("found")) / others)
        branches = (
            counts.where((F.col("pages") >= BRANCH_PAGES) & (F.col("labelled") > 0))
            .join(siblings, "template")
            .where((others > 0) & (gap > APART * error))
            .select("template", "_segment", F.col("_segment").alias("_branch"))
        )
        ended.append(level.where("_segment is null"))
        level = further.join(branches, ["template", "_segment"], "left").withColumn(
            "template", F.concat("template", F.lit("/"), F.coalesce("_branch", F.lit("*")))
        ).drop("_segment", "_branch")
        depth += 1
    wildcards = F.repeat(F.lit("/*"), F.greatest(F.size("_segments") - depth, F.lit(0)))
    placed = level.withColumn("template", F.concat("template", wildcards))
    for pages_ended in ended:
        placed = placed.unionByName(pages_ended)
    return placed.drop("_segments", "_segment")


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    bad_col: str = "bad",
    most_bad: float = 0.5,
) -> DataFrame:
    """Allow or block every page by its url.

    Listed rules decide first. Any other page follows its path template: blocked if the share of bad
    among the template's labelled pages, smoothed towards the share of all, exceeds ``most_bad``.
    Returns ``page_id, host, path, rule, verdict, template, purity``, one row per input row;
    ``rule`` is null where no rule fits. A null url, or one without ``://``, has an empty host and path.
    ``bad_col`` (boolean) is null for unlabelled pages; without labels every unlisted page is allowed.
    """
    url = F.col(url_col)
    parts = pages.select(
        F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"), F.col(bad_col).alias("bad")
    )
    placed = materialize(path_templates(parts), "templates")
    overall = F.lit(placed.agg(F.avg(F.col("bad").cast("int"))).first()[0] or 0.0)
    found = F.coalesce(F.sum(F.col("bad").cast("int")), F.lit(0))
    purity = placed.groupBy("template").agg(
        (1 - (found + PRIOR_PAGES * overall) / (F.count("bad") + PRIOR_PAGES)).alias("purity")
    )
    rule = listed(F.col("host"), F.col("path"), rules)
    learnt = F.when(F.col("purity") < 1 - most_bad, "block").otherwise("allow")
    return placed.join(purity, "template").withColumn("_rule", rule).select(
        "page_id", "host", "path", "_rule.rule", F.coalesce("_rule.verdict", learnt).alias("verdict"), "template", "purity"
    )
