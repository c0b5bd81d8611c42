"""Accept or reject pages by url rules and by path templates.

Rules decide the urls they fit.  They also label the pages from which the
filter learns to judge the rest:

1. The paths of each host form a tree.  A segment that leads to enough different
   pages of its host stays.  Others are variable and become ``*``, unless other hosts
   have a section of that name at the same level.  An id leads to its own page only,
   however often that is in the table, so ids become wildcards at any size.
2. A page is judged by the branches on its way down the tree.  Each branch is seen
   on all hosts first and then on the page's own, so a host with few pages in a
   section is judged by what other hosts show about that section.
3. The blocked share of a branch is smoothed towards the estimate so far, and
   ignored where it does not differ from it statistically.  Pages with an
   estimate of one half or more are blocked.

Everything is counted over all pages, and all levels of all paths at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.rows import set_aside
from kiln.runtime import cut_lineage, read_table

#: (verdict, host, beginning of the path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://`` and the path up to ``?`` or ``#``; both empty without a host."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, CAPITALS, CAPITALS.lower()), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def longest_rule(rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits ``host`` and ``path``, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def with_templates(paths: DataFrame, least: int = 5) -> DataFrame:
    """Add ``template``: the path with variable segments as ``*``, several in a row as one.

    A segment stays if at least ``least`` different ways lead on from it on its host (the next
    segment and the last one), or if it stays at the same level of another host.
    """
    parts = F.slice(F.split("path", "/"), 2, 2**31 - 1)
    paths = cut_lineage(paths.withColumn("parts", parts))
    size = F.size("parts")
    ways = F.transform("parts", lambda part, k: F.struct(
        part.alias("segment"), F.when(k + 1 < size, F.xxhash64(F.get("parts", k + 1), F.get("parts", size - 1))).alias("way")))
    steps = paths.select("host", "path", F.posexplode(ways).alias("level", "step")).select("host", "path", "level", "step.*")
    on = steps.filter("way is not null").select("host", "level", "segment", "way").distinct()
    sections = on.groupBy("host", "level", "segment").agg(F.count("way").alias("n")).filter(F.col("n") >= least)
    sections = cut_lineage(sections.select("level", "segment", F.col("segment").alias("kept")).distinct())
    named = steps.join(sections, ["level", "segment"], "left").groupBy("host", "path").agg(
        F.sort_array(F.collect_list(F.struct("level", F.coalesce("kept", F.lit("*")).alias("name")))).alias("names"))
    template = F.regexp_replace(F.concat_ws("/", F.lit(""), "names.name"), r"(/\*)+(?=/|$)", "/*")
    return paths.drop("parts").join(named, ["host", "path"], "left").withColumn("template", F.coalesce(template, F.lit(""))).drop("names")


def judge_templates(paths: DataFrame, weight: float = 5.0, z: float = 1.96) -> DataFrame:
    """(host, template, blocked_share) from the ``labelled`` and ``blocked`` pages of all branches above each template."""
    counts = paths.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"))
    names = F.split("template", "/")
    branches = F.transform(names, lambda _, i: F.array_join(F.slice(names, 1, i + 1), "/"))
    steps = counts.select("host", "template", "n", "bad", F.posexplode(branches).alias("level", "branch"))
    own = steps.groupBy("host", "branch").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    everywhere = own.groupBy("branch").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    seen = steps.drop("n", "bad").join(own, ["host", "branch"]).join(everywhere, "branch")
    ways = seen.groupBy("host", "template").agg(F.sort_array(F.collect_list(F.struct("level", "all_n", "all_bad", "n", "bad"))).alias("way"))

    def refined(share: Column, n: Column, bad: Column) -> Column:
        smoothed = (bad + weight * share) / (n + weight)
        differs = F.abs(smoothed - share) > z * F.sqrt(share * (1 - share) / F.greatest(n, F.lit(1)))
        return F.when(differs, smoothed).otherwise(share)

    # two entries for each branch: all hosts, then the own one
    pairs = F.flatten(F.transform("way", lambda w: F.array(
        F.struct(w["all_n"].alias("n"), w["all_bad"].alias("bad")), F.struct(w["n"].alias("n"), w["bad"].alias("bad")))))
    return ways.select("host", "template", F.aggregate(pairs, F.lit(0.5), lambda share, x: refined(share, x["n"], x["bad"])).alias("blocked_share"))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, url_col: str = "url") -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every page; columns of these names are replaced, all others stay.

    A null url, or one without ``://``, has an empty host and path and is judged like any other template.
    """
    host, path = host_and_path(F.col(url_col))
    new = ("host", "path", "rule", "verdict")
    rows, back = set_aside(pages.drop(*(c for c in new if c != url_col)), url_col)
    rows = rows.withColumns({"host": host, "path": path}).withColumn("found", longest_rule(rules))
    blocked = F.count(F.when(F.col("found.verdict") == "block", 1))
    paths = rows.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"), F.count("found.verdict").alias("labelled"), blocked.alias("blocked"))
    paths = with_templates(paths)
    shares = paths.select("host", "path", "template").join(judge_templates(paths), ["host", "template"]).select("host", "path", "blocked_share")
    learned = F.when(F.col("blocked_share") >= 0.5, "block").otherwise("allow")
    verdict = F.coalesce("found.verdict", learned).alias("verdict")
    return rows.join(shares, ["host", "path"], "left").select(*back, "host", "path", F.col("found.rule").alias("rule"), verdict)


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to keep each of the ``pages``, by its url."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
