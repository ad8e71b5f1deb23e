"""URL filter: fixed rules first, then the reputation of the host.

A host's rate of bad pages is estimated from labelled pages. Few labels say little, so each rate
is drawn towards that of the registered domain, the domain's towards that of its suffix, and the
suffix's towards the overall rate, by beta-binomial priors whose weight is estimated from how
much the rates differ. A page is blocked only if even the lower bound of its host's posterior
rate is above the limit.

The suffix of a host is the longest public suffix that it ends with, such as ``co.uk``, by the rules
in ``public_suffixes.txt``; where none fits, it is the last label. The registered domain has one
label more.
"""

from __future__ import annotations

import string
from functools import lru_cache
from importlib import resources

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import read_table, stored

#: Verdicts for a host with its subdomains and the start of a path; the longest that fits decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """The host, A-Z in lower case; empty for a null url or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


@lru_cache(maxsize=1)
def public_suffixes() -> frozenset[str]:
    """The rules for suffixes of several labels, international names also in their ASCII form."""
    lines = resources.files("martforge.llm").joinpath("public_suffixes.txt").read_text("utf-8").splitlines()
    rules = [line for line in lines if not line.startswith("//")]
    return frozenset(rules + [rule.encode("idna").decode() for rule in rules if not rule.isascii()])


def registered_domain(host: str, rules: frozenset[str]) -> tuple[str, str]:
    """Registered domain and public suffix of a host; a port or closing dot belongs to neither."""
    labels = host.partition(":")[0].rstrip(".").split(".")
    start = len(labels) - 1
    for i in range(len(labels) - 1):
        rest = ".".join(labels[i + 1 :])
        name = f"{labels[i]}.{rest}"
        if "!" + name in rules:
            start = i + 1
            break
        if name in rules or "*." + rest in rules:
            start = i
            break
    return ".".join(labels[max(start - 1, 0) :]), ".".join(labels[start:])


def _prior_weight(groups: DataFrame) -> float:
    """How many labelled pages the prior is worth, from the spread of the groups' rates (moments)."""
    row = groups.where("n > 0").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count("*").alias("k"),
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("bb")).first()
    if not row.n or row.k < 2:
        return 10.0
    rate = row.bad / row.n
    chance = rate * (1 - rate)
    between = (row.bb - row.n * rate * rate - (row.k - 1) * chance) / (row.n - row.nn / row.n)
    return min(1000.0, max(1.0, chance / between - 1)) if between > 0 and chance > 0 else 1000.0


def host_reputation(pages: DataFrame, z: float = 1.645) -> DataFrame:
    """``host, bad_rate, lower, upper`` for every host of ``pages`` (columns ``host``, ``bad``: 1, 0 or null).

    Hosts without labelled pages get the rate of their domain or suffix. Without any label the
    overall rate is taken as one half with a wide bound, so nothing is blocked.
    """
    rules = public_suffixes()

    @F.pandas_udf("domain string, suffix string")
    def split(host: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([registered_domain(h, rules) for h in host], columns=["domain", "suffix"])

    # Stored, since every level of the prior looks at it.
    hosts = stored(
        pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad"))
        .withColumn("name", split("host"))
        .select("host", "n", "bad", "name.*"), "hosts")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(((F.coalesce(F.sum("bad"), F.lit(0.0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("rate")).first().rate
    shrunk = lambda weight, prior: (F.col("bad") + weight * prior) / (F.col("n") + weight)
    by_suffix = suffixes.select("suffix", shrunk(_prior_weight(suffixes), F.lit(total)).alias("suffix_rate"))
    by_domain = domains.join(by_suffix, "suffix").select("domain", shrunk(_prior_weight(domains), F.col("suffix_rate")).alias("domain_rate"))
    weight = _prior_weight(hosts)
    rate = shrunk(weight, F.col("domain_rate"))
    spread = z * F.sqrt(rate * (1 - rate) / (F.col("n") + weight + 1))
    return hosts.join(by_domain, "domain").select(
        "host", rate.alias("bad_rate"), F.greatest(F.lit(0.0), rate - spread).alias("lower"), F.least(F.lit(1.0), rate + spread).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], max_bad_rate: float = 0.5,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict, bad_rate`` for every row of ``pages``.

    ``outcomes`` has ``id`` and ``bad`` (1 or 0) for labelled pages; an id labelled more than
    once is bad if any label says so. Repeated pages are judged alike. Null urls have an empty
    host, whose reputation is that of all such pages.
    """
    url = F.col(url_column)
    parsed = pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    labels = outcomes.where("bad IS NOT NULL").groupBy("id").agg(F.max("bad").alias("bad"))
    reputation = host_reputation(parsed.join(labels, "id", "left"))
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item])
    return (
        parsed.join(reputation, "host")
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("verdict", F.coalesce(verdicts[F.col("rule")], F.when(F.col("lower") > max_bad_rate, "block").otherwise("allow")))
        .select("id", "host", "path", "rule", "verdict", "bad_rate")
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict. Labels of the page's document, poor or toxic, count as bad outcomes."""
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    return judge_urls(read_table(spark, data_dir, "pages"), labels, RULES).withColumnRenamed("id", "page_id")
