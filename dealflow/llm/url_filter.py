"""URL filtering by rules and by an empirical-Bayes reputation of hosts.

A host with few labelled pages says little about itself, so its share of good
pages is shrunk towards that of its registered domain, which is shrunk towards
that of its suffix, and that towards all pages: a chain of beta-binomial
models. How strongly each level shrinks is estimated from how much the shares
of its members differ. A host passes if the lower bound of its posterior does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.tables import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Host of a url, A-Z lower-cased; empty for null or a url without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, HOST_AND_PATH, 2), F.lit(""))


def suffix_of(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """The longest of the given suffixes (such as ``co.uk``) that ends the host, else its last label."""
    found = [F.when(F.endswith(host, F.lit("." + s)), F.lit(s)) for s in sorted(suffixes, key=len, reverse=True)]
    return F.coalesce(*found, F.substring_index(host, ".", -1))


def name_of(host: Column) -> Column:
    """The host's name, without a user before it or a port after it."""
    return F.regexp_replace(host, r"^.*@|:[0-9]*$", "")


def domain_of(host: Column, suffix: Column) -> Column:
    """The suffix and the label before it."""
    rest = F.substr(host, F.lit(1), F.length(host) - F.length(suffix) - 1)
    return F.when(F.length(host) > F.length(suffix), F.concat(F.substring_index(rest, ".", -1), F.lit("."), suffix)).otherwise(host)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, else null.

    ``rules`` are (verdict, host, path). A rule fits its host and all subdomains
    if the path starts with the rule's. Of equally long rules the first wins.
    """
    fits = [F.when(((host == h) | F.endswith(host, F.lit("." + h))) & F.startswith(path, F.lit(p)),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _shrunk(members: DataFrame, parents: DataFrame, parent: str) -> DataFrame:
    """Add to each member (n labelled, good) its parent's mean as ``prior`` and the
    ``strength`` of that prior in pages, from the spread of members around parents."""
    both = members.join(parents.select(parent, F.col("mean").alias("prior")), parent)
    off = F.col("n") * F.pow(F.col("good") / F.greatest("n", F.lit(1)) - F.col("prior"), 2)
    chance = F.col("prior") * (1 - F.col("prior"))
    got = both.filter("n > 0").agg(F.sum(off).alias("off"), F.sum(chance).alias("binomial"),
                                   F.sum(F.col("n") * chance).alias("most")).first()
    # Share of the variance that lies between members: 0 if they differ by chance alone.
    spread = ((got["off"] or 0) - (got["binomial"] or 0)) / max((got["most"] or 0) - (got["binomial"] or 0), 1e-9)
    spread = min(max(spread, 1e-3), 0.999)
    return both.withColumn("strength", F.lit(1 / spread - 1))


def _with_mean(df: DataFrame) -> DataFrame:
    return df.withColumn("mean", (F.col("prior") * F.col("strength") + F.col("good")) / (F.col("strength") + F.col("n")))


def host_reputation(pages: DataFrame, suffixes: Sequence[str] = (), z: float = 1.645) -> DataFrame:
    """Reputation of every host in ``pages`` (host, good: true, false or null if unlabelled).

    Returns host, n (labelled pages), good, mean and bound: the posterior mean
    less ``z`` posterior standard deviations. Without any labelled page, the
    mean is a half. Grows with the number of hosts, not of pages.
    """
    name = name_of(F.col("host"))
    hosts = saved(pages.groupBy("host").agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
                  .withColumn("suffix", suffix_of(name, suffixes)).withColumn("domain", domain_of(name, F.col("suffix"))), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = ((total["good"] or 0) + 1) / ((total["n"] or 0) + 2)
    counts = F.sum("n").alias("n"), F.sum("good").alias("good")
    tops = hosts.groupBy("suffix").agg(*counts).withColumn("all", F.lit(1))
    everything = hosts.sparkSession.range(1).select(F.lit(1).alias("all"), F.lit(overall).alias("mean"))
    tops = _with_mean(_shrunk(tops, everything, "all"))
    domains = _with_mean(_shrunk(hosts.groupBy("suffix", "domain").agg(*counts), tops, "suffix"))
    judged = _with_mean(_shrunk(hosts, domains, "domain"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + F.col("n") + 1))
    return judged.select("host", "n", "good", "mean", (F.col("mean") - z * deviation).alias("bound"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], least: float = 0.5,
               suffixes: Sequence[str] = (), z: float = 1.645) -> DataFrame:
    """Allow or block every row of ``pages`` (page_id, url, good).

    ``good`` is the outcome of a labelled page, null for the others. The longest
    fitting rule decides; without one, a url is allowed if the bound of its
    host's reputation is at least ``least``. Null urls and urls without ``://``
    have an empty host and path and are judged as one host. Repeated rows are
    judged one by one. Returns page_id, host, path, rule, verdict and bound.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "good")
    # Written, so that the join reads two plain shuffles, of which Spark can split a large host.
    known = saved(host_reputation(urls, suffixes, z).select("host", "bound"), "host-reputation")
    ruled = urls.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("bound") >= least, "allow").otherwise("block")
    return ruled.join(known, "host").select("page_id", "host", "path", "ruled.rule",
                                            F.coalesce("ruled.verdict", own).alias("verdict"), "bound")
