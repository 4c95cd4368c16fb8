"""URL filter: explicit host and path rules, then an empirical-Bayes host reputation.

The reputation comes from labelled pages, unwanted or not; the rules play no part in it.
A host's share of unwanted pages is shrunk towards its registered domain's, that
towards its suffix's, and that towards the share of all pages, each by a beta prior
whose strength is estimated from how much the children of a level differ.  A page without a rule is
blocked when the lower bound of its host's posterior exceeds one half: few
outcomes never suffice.  A prior is never surer than the parent it comes from.

Defined results: a null url, or one without ``://``, has an empty host and path,
and matches no rule; such pages count as those of one host.  Repeated rows count
as separate outcomes.  Pages without a label don't count, and without any labels every
page that no rule blocks is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.rows import pages, stored

#: (rule, verdict); a rule is a host followed by the start of a path.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))
#: Terms of unwanted offers; a page that has one as a word is labelled unwanted.
UNWANTED_TERMS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "viagra")
#: Labels that form a suffix together with a country, as in co.uk.
SHARED_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
_PARTS = "://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEVELS = ("suffix", "domain", "host")


def host_of(url: str = "url") -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: str = "url") -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(rules: Sequence[tuple[str, str]], host: str = "host", path: str = "path") -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):  # the last one wraps the others, so it is tried first
        name, slash, start = rule.partition("/")
        fits = (((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith(slash + start))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _with_posteriors(counts: DataFrame) -> DataFrame:
    """Add to per-host counts (bad, seen) the beta posterior (a, b) of each host."""
    shares = counts.groupBy().agg(F.sum("bad").alias("all_bad"), F.sum("seen").alias("all_seen"))
    # One pseudo page of each outcome keeps the overall share inside (0, 1).
    top = F.expr("(coalesce(all_bad, 0) + 1) / (coalesce(all_seen, 0) + 2)")
    level = counts.withColumns({"parent_mean": F.lit(shares.select(top).scalar()),
                                "parent_pages": F.lit(shares.select(F.expr("coalesce(all_seen, 0) + 2.0")).scalar())})
    for i, name in enumerate(LEVELS):
        keys = list(LEVELS[:i + 1])
        nodes = level.groupBy(*keys).agg(F.sum("bad").alias("node_bad"), F.sum("seen").alias("node_seen"),
                                         F.first("parent_mean").alias("mean"), F.first("parent_pages").alias("pages"))
        # Method of moments: the spread of the children's shares beyond binomial
        # noise gives the prior's strength, held between 1 and 1000 pages.
        error = F.expr("node_seen * pow(node_bad / node_seen - mean, 2)")
        noise = F.expr("mean * (1 - mean)")
        spread = nodes.where("node_seen > 0").agg(
            F.sum(error).alias("error"), F.sum(noise).alias("noise"), F.sum(noise * F.col("node_seen")).alias("total"))
        strength = F.expr("""coalesce(CASE WHEN error > noise
            THEN least(1000.0, greatest(1.0, try_divide(total - noise, error - noise) - 1)) ELSE 1000.0 END, 1.0)""")
        nodes = (nodes.withColumn("strength", F.least("pages", F.lit(spread.select(strength).scalar())))
                 .select(*keys, F.expr("mean * strength + node_bad").alias("a"),
                         F.expr("(1 - mean) * strength + node_seen - node_bad").alias("b")))
        level = (level.drop("parent_mean", "parent_pages", "a", "b").join(nodes, keys)
                 .withColumns({"parent_mean": F.expr("a / (a + b)"), "parent_pages": F.expr("a + b")}))
        # Each level uses the one above several times; a stored table keeps the plan small.
        level = stored(level, f"{name}-shares")
    return level.select("host", "a", "b")


def judge(urls: DataFrame, rules: Sequence[tuple[str, str]] = RULES, deviations: float = 2.0,
          limit: float = 0.5) -> DataFrame:
    """Judge each row of ``urls`` (page_id, url, unwanted): page_id, host, path, rule, verdict, unwanted_share, lower_bound.

    ``unwanted`` is the page's label, null without one.
    ``deviations`` posterior standard deviations below the mean make the bound
    that must exceed ``limit`` for a host to be blocked.
    """
    split = urls.select("page_id", host_of().alias("host"), path_of().alias("path"), "unwanted").withColumn(
        "fit", longest_rule(rules))
    labels = F.split("host", r"\.")
    shared = (F.char_length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(*SHARED_LABELS)

    def last(n: int) -> Column:
        n = F.least(F.size(labels), F.when(shared, n + 1).otherwise(n))
        return F.array_join(F.slice(labels, F.size(labels) - n + 1, n), ".")

    counts = (
        split.groupBy("host").agg(F.count_if("unwanted").alias("bad"), F.count("unwanted").alias("seen"))
        .withColumn("suffix", last(1)).withColumn("domain", last(2))
    )
    hosts = _with_posteriors(counts).withColumn("share", F.expr("a / (a + b)")).withColumn(
        "bound", F.expr(f"share - {float(deviations)} * sqrt(share * (1 - share) / (a + b + 1))"))
    method = F.when(F.col("bound") > limit, "block").otherwise("allow")
    return split.join(hosts, "host").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", method).alias("verdict"),
        F.col("share").alias("unwanted_share"), F.col("bound").alias("lower_bound"))


def has_unwanted_terms(html: str = "html") -> Column:
    """Whether a page has an unwanted term as a word; null without a page."""
    return F.col(html).rlike(rf"(?i)\b(?:{'|'.join(UNWANTED_TERMS)})\b")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url under the default rules; what the pages offer makes their hosts' reputation."""
    return judge(pages(spark, data_dir).select("page_id", "url", has_unwanted_terms().alias("unwanted")))
