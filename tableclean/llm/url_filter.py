"""URL filter: allow and block rules first, a classifier on character n-grams for every other URL.

A rule is ``host/path-prefix``. It fits its host and all subdomains when the URL's path starts
with the rule's path; of several fitting rules the longest decides. URLs without a rule get the
verdict of a logistic regression on hashed character n-grams of host and path, trained from a small
table of labelled URLs. Everything runs as built-in column expressions and Spark's own estimator.

Odd input: a null URL and one without ``://`` have an empty host and path and are judged like any
other; repeated rows are judged alike; other columns of the input pass through untouched, except
that columns named like a result column are replaced. Without labelled URLs of both kinds, the
only kind present is the verdict; without any, the verdict is ``allow``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``pattern`` is a host, a slash and any path prefix; ``verdict`` is allow or block."""

    verdict: str
    pattern: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    authority = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(authority) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(authority, UPPER, LOWER), path


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as struct(pattern, verdict), or null.

    ``rules`` is a short list kept in the plan; equally long rules decide by their text.
    """
    found = F.lit(None).cast("struct<pattern:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.pattern), r.pattern)):
        rule_host, slash, rule_path = rule.pattern.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def url_features(host: Column, path: Column, sizes: Sequence[int] = (3, 4)) -> Column:
    """Character n-grams of host and path; each part has marked ends and its own name space."""
    def grams(mark: str, part: Column, n: int) -> Column:
        letters = F.split(F.concat(F.lit("^"), part, F.lit("$")), "")
        last = F.greatest(F.size(letters) - n + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last),
                           lambda i: F.concat(F.lit(mark), F.array_join(F.slice(letters, i, n), "")))

    return F.concat(*[grams(mark, part, n) for mark, part in (("h", host), ("p", path)) for n in sizes])


def train_url_model(labelled: DataFrame, n_features: int = 1 << 16,
                    max_rows: int = 20_000) -> tuple[HashingTF, LogisticRegressionModel | str]:
    """Fit the classifier on ``labelled`` (host, path, verdict).

    At most ``max_rows`` different URLs are used, half of each verdict, chosen by hash. Returns the
    hashing step with the model, or with a fixed verdict where only one kind is labelled.
    """
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=n_features, binary=True)
    distinct = labelled.select("host", "path", "verdict").where("verdict IS NOT NULL").distinct()
    chosen = None
    for verdict in ("allow", "block"):
        part = (distinct.where(F.col("verdict") == verdict)
                .orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_rows // 2))
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (chosen.withColumn("label", (F.col("verdict") == "block").cast("double"))
            .withColumn("_grams", url_features(F.col("host"), F.col("path"))))
    rows = hashing.transform(rows).select("label", "_features").persist()
    try:
        kinds = [r.label for r in rows.select("label").distinct().collect()]
        if len(kinds) < 2:
            return hashing, "block" if kinds == [1.0] else "allow"
        return hashing, LogisticRegression(featuresCol="_features", regParam=0.01, maxIter=40,
                                           probabilityCol="_probability", rawPredictionCol="_raw",
                                           predictionCol="_predicted").fit(rows)
    finally:
        rows.unpersist()


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None,
               url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """Add host, path, rule, verdict and block_score to every row of ``pages``.

    ``labelled`` (host, path, verdict) trains the classifier. By default it is the URLs on which
    the rules already decide, so the classifier carries the rules' judgement over to URLs they
    don't name.
    """
    host, path = split_url(F.col(url_col))
    parts = pages.drop("host", "path", "rule", "verdict", "block_score").withColumns({"host": host, "path": path})
    ruled = parts.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        labelled = ruled.select("host", "path", F.col("_rule.verdict").alias("verdict"))
    hashing, model = train_url_model(labelled)
    if isinstance(model, str):
        scored = ruled.withColumn("block_score", F.lit(1.0 if model == "block" else 0.0))
    else:
        scored = model.transform(hashing.transform(
            ruled.withColumn("_grams", url_features(F.col("host"), F.col("path")))))
        scored = scored.withColumn("block_score", vector_to_array("_probability")[1])
    learned = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return (scored.withColumns({"rule": F.col("_rule.pattern"), "verdict": F.coalesce("_rule.verdict", learned)})
            .drop("_rule", "_grams", "_features", "_raw", "_probability", "_predicted"))
