"""Judge urls by host rules, and where none fits, by token combinations mined from the judged ones.

Urls that a host rule allows or blocks are the labels. FP-growth finds the token
combinations that occur often among them and go with one verdict; combinations
that a shorter one predicts as well are dropped. The rest match through an
inverted index: each rule is filed under its rarest token and only compared with
urls that hold it.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with its subdomains, where the path begins with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


HOST_RULES = (
    HostRule(ALLOW, "org", "/"),
    HostRule(BLOCK, "example.org", "/es/"),
    HostRule(BLOCK, "example.org", "/en/1"),
    HostRule(ALLOW, "com", "/fr/"),
    HostRule(BLOCK, "com", "/de/"),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or a url without `://`."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: tuple[HostRule, ...]) -> Column:
    """A struct (length, rule, verdict) of the longest rule that fits; null if none does."""
    none = F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(len(r.name)).alias("length"), F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    return F.greatest(none, none, *fits)


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct labels of the host and words of the path, each marked with its part."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host "), x))
    words = F.transform(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda x: F.concat(F.lit("path "), x))
    return F.array_distinct(F.filter(F.concat(labels, words), lambda x: F.length(x) > 5))


def mine_rules(labelled: DataFrame, min_support: float, min_count: int, min_confidence: float) -> DataFrame:
    """Token combinations (tokens, verdict, confidence, support) that go with one verdict.

    `labelled` has tokens and verdict. A combination must occur in `min_support`
    of the urls and in `min_count` of them. It is dropped if leaving out one of its
    tokens gives a combination with the same verdict and no less confidence.
    """
    urls = labelled.count()
    if not urls:
        return labelled.select("tokens", "verdict", F.lit(0.0).alias("confidence"), F.lit(0.0).alias("support"))
    mark = F.lit("verdict ")
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, max(min_support, min_count / urls)), minConfidence=min_confidence)
    found = growth.fit(labelled.select(F.concat("tokens", F.array(F.concat(mark, "verdict"))).alias("items"))).associationRules
    verdict = F.col("consequent")[0]
    found = found.filter(verdict.startswith("verdict ") & ~F.exists("antecedent", lambda x: x.startswith("verdict ")))
    found = materialize(
        found.select(
            F.array_sort("antecedent").alias("tokens"), F.regexp_replace(verdict, "^verdict ", "").alias("verdict"), "confidence", "support"
        )
    )
    shorter = found.select("tokens", "verdict", F.col("confidence").alias("shorter_confidence"))
    worse = (
        found.withColumn("left_out", F.explode("tokens"))
        .select(F.array_remove("tokens", F.col("left_out")).alias("part"), F.col("tokens").alias("whole"), "verdict", "confidence")
        .join(shorter.withColumnRenamed("tokens", "part"), ["part", "verdict"])
        .filter("shorter_confidence >= confidence")
        .select(F.col("whole").alias("tokens"), "verdict")
    )
    return found.join(worse, ["tokens", "verdict"], "left_anti")


def match_rules(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best rule (confidence, support, verdict, tokens) to token lists that hold all of a rule's tokens.

    Each rule is filed under the token that the fewest rules hold.
    """
    tokens = rules.select("*", F.explode("tokens").alias("token"))
    use = tokens.groupBy("token").agg(F.count("*").alias("rules"))
    index = tokens.join(use, "token").groupBy("tokens", "verdict", "confidence", "support")
    index = index.agg(F.min(F.struct("rules", "token"))["token"].alias("token"))
    best = F.struct("confidence", "support", F.size("rule_tokens").alias("length"), "verdict", F.col("rule_tokens").alias("tokens"))
    return (
        profiles.select("profile", F.explode("profile").alias("token"))
        .join(index.withColumnRenamed("tokens", "rule_tokens"), "token")
        .filter(F.size(F.array_except("rule_tokens", "profile")) == 0)
        .groupBy("profile")
        .agg(F.max(best).alias("best"))
    )


def judge_urls(
    pages: DataFrame,
    rules: tuple[HostRule, ...] = HOST_RULES,
    min_support: float = 0.002,
    min_count: int = 5,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Allow or block every url.

    Returns one row for each row of `pages`: `page`, the row with all its columns,
    host, path, rule (the longest host rule that fits, else null), verdict, and for
    urls without a host rule the mined `tokens` and their `confidence`. A url that
    no mined combination fits gets the more frequent verdict of the labels, and
    `allow` if there are none. Null urls and urls without `://` have no host.
    """
    host, path = split_url(F.col("url"))
    urls = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    urls = urls.withColumns(
        {"fit": longest_rule(F.col("host"), F.col("path"), rules), "tokens": url_tokens(F.col("host"), F.col("path"))}
    )
    labelled = urls.filter("fit is not null").select("tokens", F.col("fit.verdict").alias("verdict"))
    mined = materialize(mine_rules(labelled, min_support, min_count, min_confidence))
    usual = labelled.groupBy("verdict").count().orderBy(F.desc("count"), "verdict").first()

    # Combinations are frequent, so the tokens they use are few: at most a url's tokens divided by the support.
    used = [r.token for r in mined.select(F.explode("tokens").alias("token")).distinct().orderBy("token").collect()]
    open_urls = F.when(F.col("fit").isNull(), F.array_intersect(F.array(*[F.lit(t) for t in used]).cast("array<string>"), "tokens"))
    urls = urls.withColumn("profile", open_urls)
    best = match_rules(urls.select("profile").filter("size(profile) > 0").distinct(), mined)
    urls = urls.join(best, "profile", "left")
    return urls.select(
        "page",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "best.verdict", F.lit(usual.verdict if usual else ALLOW)).alias("verdict"),
        F.col("best.tokens").alias("tokens"),
        F.col("best.confidence").alias("confidence"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the url of every page."""
    judged = judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "tokens", "confidence")
