"""Which pages to keep, by the reputation of their hosts.

Some pages are labelled good or bad. A host's share of bad pages is estimated
with a beta-binomial model whose prior is the registered domain's share, whose
prior is the suffix's, whose prior is that of all pages. A host with few labels
thus looks like its surroundings. How much siblings differ is itself learnt
from the labels. A host is blocked when even the lower bound of its share is
high. A short list of rules overrides the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.sources.tables import stored

MOST_BAD = 0.5
DEVIATIONS = 1.645
# Common ones; pass the whole public suffix list where hosts of all countries matter.
SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "org.nz", "co.jp", "ne.jp", "or.jp",
            "ac.jp", "com.br", "co.in", "com.cn", "net.cn", "org.cn", "co.kr", "co.za", "com.mx", "com.ar", "com.tr", "com.tw")
LEVELS = ("suffix", "domain", "host")


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, n), F.lit("")) for n in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _with_domains(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``suffix``, the longest of ``suffixes`` that ends the host or else its last label, and ``domain``, one label more."""
    rules = hosts.sparkSession.createDataFrame(
        [(s.lstrip("!").removeprefix("*."), -1 if s.startswith("!") else int(s.startswith("*."))) for s in suffixes],
        "name string, more int")
    size = F.size(F.split("host", r"\."))
    ends = hosts.withColumn("size", size).withColumn("labels", F.explode(F.sequence(F.lit(1), size))).withColumn(
        "name", F.expr("substring_index(host, '.', -labels)"))
    length = F.col("labels") + F.col("more")
    fits = F.when(length <= F.col("size"), F.struct((F.col("more") < 0).alias("exception"), length.alias("length")))
    found = ends.join(F.broadcast(rules), "name", "left").groupBy(*hosts.columns).agg(F.max(fits).alias("found"))
    return found.withColumn("labels", F.coalesce("found.length", F.lit(1))).select(
        *hosts.columns, F.expr("substring_index(host, '.', -labels)").alias("suffix"),
        F.expr("substring_index(host, '.', -labels - 1)").alias("domain"))


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``(host, pages, bad_pages, bad_share, lower_bound)`` for every host of ``outcomes``.

    ``outcomes`` has ``host`` and ``bad``: true, false, or null for a page without a label.
    ``suffixes`` are rules as in the public suffix list, also with ``*.`` and ``!``, under which domains are registered.
    """
    pages = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("k"))
    hosts = stored(_with_domains(pages, suffixes), "hosts")
    n, k = hosts.agg(F.sum("n"), F.sum("k")).first()
    parent = None
    for level in LEVELS:
        above = LEVELS[LEVELS.index(level) - 1] if parent is not None else None
        own = hosts.groupBy(level, *([above] if above else [])).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        own = own.join(parent, above) if above else own.withColumn("m", F.lit(((k or 0) + 0.5) / ((n or 0) + 1)))
        own = stored(own, f"{level}-outcomes")
        # Moments of the beta-binomial: siblings that differ more than chance allows make the prior weaker.
        chance = F.col("m") * (1 - F.col("m"))
        over, pairs = own.agg(F.sum((F.col("k") - F.col("n") * F.col("m")) ** 2 - F.col("n") * chance),
                              F.sum(F.col("n") * (F.col("n") - 1) * chance)).first()
        alike = min(0.99, max(0.001, (over or 0) / pairs)) if pairs else 0.5
        strength = 1 / alike - 1
        total = F.col("n") + strength
        share = (F.col("k") + strength * F.col("m")) / total
        if level != "host":
            parent = own.select(level, share.alias("m"))
    bound = F.greatest(F.lit(0.0), share - DEVIATIONS * F.sqrt(share * (1 - share) / (total + 1)))
    return own.select("host", F.col("n").alias("pages"), F.col("k").alias("bad_pages"), share.alias("bad_share"),
                      bound.alias("lower_bound"))


def matching_rule(rules: Sequence[tuple[str, str, str]], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none fits.

    A rule is ``(verdict, host, path)``. It fits its host and all subdomains, on paths that begin with its own.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, of_host, of_path in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((F.col(host) == of_host) | F.col(host).endswith("." + of_host)) & F.col(path).startswith(of_path)
        rule = F.when(fits, F.lit(of_host + of_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = (), most_bad: float = MOST_BAD,
                suffixes: Sequence[str] = SUFFIXES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, bad_share, lower_bound)`` for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``bad`` (null: not labelled). Pages
    without a host share one reputation, that of the empty host.
    """
    host, path = url_parts()
    parted = pages.select("page_id", host.alias("host"), path.alias("path"), "bad")
    known = stored(host_reputation(parted, suffixes), "reputation").select("host", "bad_share", "lower_bound")
    rule, verdict = matching_rule(rules)
    judged = F.when(F.col("lower_bound") > most_bad, "block").otherwise("allow")
    return parted.join(known, "host").select("page_id", "host", "path", rule.alias("rule"),
                                             F.coalesce(verdict, judged).alias("verdict"), "bad_share", "lower_bound")
