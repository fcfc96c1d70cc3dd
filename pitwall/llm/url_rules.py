"""URL filters: stated host and path rules first, then association rules mined from labelled URLs."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.shared import Scratch, packed, unpacked

BAD = "=bad"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def stated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest (verdict, host, path) rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains, if the URL's path starts with the rule's.
    Of equally long rules the one with the longer host wins.
    """
    fitting = F.lit(None)
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        fitting = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def url_tokens(url: Column) -> Column:
    """The different words of a URL: host labels, path segments and parameter names, without numbers and values."""
    names = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[^:]*://|=[^&#]*|#.*$", " ")
    return F.array_sort(F.array_distinct(F.filter(F.split(names, r"[^\p{L}\p{N}_-]+"), lambda t: t.rlike(r"\p{L}"))))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float, min_lift: float = 1.5, min_count: int = 20) -> DataFrame:
    """Token combinations that go with bad URLs: ``antecedent``, ``confidence``, ``lift`` and ``support``.

    ``labelled`` has ``url`` and boolean ``bad``; rows without a label are left out.  A
    combination counts if it and the bad label occur together in at least
    ``min_support`` of the URLs and ``min_count`` times, if at least ``min_confidence`` of
    its URLs are bad, and if that is ``min_lift`` times the usual share.  With fewer than
    ``min_count`` labelled rows there are no rules.
    """
    items = F.concat(url_tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(BAD))).otherwise(F.array().cast("array<string>")))
    baskets = labelled.filter(F.col("bad").isNotNull()).select(items.alias("items"))
    support = max(min_support, min_count / max(baskets.count(), min_count))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets).associationRules
    return mined.filter((F.col("consequent") == F.array(F.lit(BAD))) & (F.col("lift") >= min_lift)).drop("consequent")


def judge_urls(pages: DataFrame, url: str, stated: Sequence[tuple[str, str, str]], mined: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest stated rule decides.  Where none fits, a URL is blocked if it holds all
    tokens of a mined rule, and allowed otherwise; ``rule`` is then null.  Missing and
    empty URLs have no tokens and are allowed.  Existing columns of the four names are
    replaced.

    Mined rules are matched by an inverted index from token to rule: a rule applies where
    as many of its tokens meet as it has.  URLs with the same tokens are matched once.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    index = mined.select(F.monotonically_increasing_id().alias("id"), F.size("antecedent").alias("needed"), "antecedent")
    index = scratch.save(index, "rules").select("id", "needed", F.explode("antecedent").alias("token"))
    rows = pages.select(packed(pages), F.col(url).alias("url"), url_tokens(F.col(url)).alias("tokens"))
    kinds = rows.select("tokens").distinct()
    matched = (kinds.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
               .groupBy("tokens", "id", "needed").agg(F.count("*").alias("met")).filter(F.col("met") == F.col("needed"))
               .select(F.col("tokens").alias("blocked")).distinct())
    matched = scratch.save(matched, "blocked")
    judged = rows.join(matched, rows["tokens"] == matched["blocked"], "left").withColumn(
        "stated", stated_rule(host_of(F.col("url")), path_of(F.col("url")), stated))
    return unpacked(judged, pages.columns, {
        "host": host_of(F.col("url")), "path": path_of(F.col("url")), "rule": F.col("stated.rule"),
        "verdict": F.coalesce("stated.verdict", F.when(F.col("blocked").isNotNull(), "block").otherwise("allow"))})
