"""Judge URLs by host and path rules, and by gradient-boosted trees where no rule fits.

The trees see only the spelling of a URL: lengths, depth, digits, entropy, parameters
and how often URLs with the same suffix or first folder are blocked. All of it runs as DataFrame
functions and Spark ML, without Python on the executors.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresheet.llm.storage import landed, table

#: Up to the first "://", then the host, then the path.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
FEATURES = ("url_length", "host_length", "path_length", "depth", "labels", "digits", "hyphens", "parameters",
            "has_fragment", "entropy", "suffix_share", "section_share")


def split_url(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` (A-Z in lower case) and ``path``; both are empty without a ``://`` or a URL."""
    def part(number: int) -> Column:
        return F.coalesce(F.regexp_extract("url", URL_PARTS, number), F.lit(""))

    return urls.withColumn("host", F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase)).withColumn(
        "path", part(2))


def match_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule of (verdict, host/path) pairs, and its verdict; NULL if none fits.

    A rule fits its host and all subdomains of it, on paths that start with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, slash, path = text.partition("/")
        fits = (((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host)))
                & F.startswith(F.col("path"), F.lit(slash + path)))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _endings() -> dict[str, Column]:
    """Parts of a URL whose share of blocked URLs is a feature: the host's last label and the path's first folder."""
    return {"suffix": F.regexp_extract("host", r"([^.]*)$", 1), "section": F.regexp_extract("path", "^/([^/]*)/", 1)}


def _count(text: str, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (with ``url``, ``host``, ``path``) with all ``FEATURES`` but the shares. A NULL URL reads as empty."""
    url = F.coalesce("url", F.lit(""))
    # All characters outside ASCII count as one, so a URL has at most 128 different ones.
    plain = F.regexp_replace(url, r"[^\x00-\x7F]", "\u007f")
    length = F.greatest(F.char_length("plain"), F.lit(1))
    shares = F.transform(F.array_distinct(F.split("plain", "")), lambda c: 1 - F.char_length(
        F.replace(F.col("plain"), c, F.lit(""))) / length)
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return urls.withColumn("plain", plain).withColumns({
        "url_length": F.char_length("plain"), "host_length": F.char_length("host"),
        "path_length": F.char_length("path"), "depth": _count("path", "/"), "labels": _count("host", "."),
        "digits": _count("plain", string.digits) / length, "hyphens": _count("plain", "-_"),
        "parameters": _count("plain", "=&"), "has_fragment": F.contains("plain", F.lit("#")).cast("int"),
        "entropy": entropy}).drop("plain")


def score_urls(urls: DataFrame, labelled: DataFrame, most_labelled: int = 20_000, least_seen: int = 20,
               trees: int = 12, seed: int = 1) -> DataFrame:
    """``urls`` (with ``url``, ``host``, ``path``) with the probability ``block_score`` of being blocked.

    ``labelled`` has the same columns and ``blocked`` (0 or 1). The trees learn from
    about ``most_labelled`` of its distinct URLs, chosen by hash; suffixes and folders count if
    that sample has ``least_seen`` of them, so there are few enough to broadcast. If
    all labels are alike, every URL gets that label; without labels the score is 0.
    """
    distinct = labelled.where("blocked is not null").groupBy("url", "host", "path").agg(
        F.max("blocked").cast("double").alias("blocked"))
    share = min(1.0, most_labelled / max(distinct.count(), 1))
    sample = landed(distinct.where(F.pmod(F.xxhash64("url", F.lit(seed)), F.lit(1 << 20)) < int(share * (1 << 20))),
                    "labelled-urls")
    average, low, high = sample.agg(F.avg("blocked"), F.min("blocked"), F.max("blocked")).first()
    if low == high:
        return urls.withColumn("block_score", F.lit(float(average or 0)))
    shares = {name: sample.groupBy(part.alias(name)).agg(F.avg("blocked").alias(f"{name}_share"), F.count("*").alias("n"))
              .where(F.col("n") >= least_seen).drop("n") for name, part in _endings().items()}
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def prepared(rows: DataFrame) -> DataFrame:
        for name, part in _endings().items():
            rows = rows.withColumn(name, part).join(F.broadcast(shares[name]), name, "left").drop(name)
        return assembler.transform(lexical_features(rows.fillna(average, [f"{name}_share" for name in shares])))

    model = GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=4, seed=seed).fit(
        prepared(sample).select("features", "blocked"))
    scored = model.transform(prepared(urls)).withColumn("block_score", vector_to_array("probability")[1])
    return scored.select(*urls.columns, "block_score")


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]] = RULES, most_score: float = 0.5) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The rules decide the URLs they fit, and those serve as labelled URLs for the
    trees, which decide the rest: *block* from a score of ``most_score``. NULL URLs and
    those without ``://`` have an empty host and path; no rule fits them.
    """
    rule, verdict = match_rule(rules)
    ruled = split_url(urls).withColumn("rule", rule).withColumn("verdict", verdict)
    labelled = ruled.where("rule is not null").withColumn("blocked", (F.col("verdict") == "block").cast("int"))
    scored = score_urls(ruled, labelled.select("url", "host", "path", "blocked"))
    by_trees = F.when(F.col("block_score") >= most_score, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce("verdict", by_trees))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return judge_urls(table(spark, sf_dir, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")
