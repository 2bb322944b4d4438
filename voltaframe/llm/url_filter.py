"""Allow or block URLs by rules, and by boosted trees where no rule fits.

A rule names a host and the start of a path; it fits the host and all its
subdomains, and the longest fitting rule decides. Other URLs are judged by
gradient-boosted trees over lexical features: length, depth, digits, entropy, number
of parameters, and how often the host's last two labels occur and are blocked among the
labelled URLs. The trees are trained on labelled URLs, at most ``MAX_LABELLED`` of them
(those with the smallest hash).

Everything is built-in SQL functions and Spark ML. A null URL, or one without
``://``, has an empty host and path. With fewer than two classes among the labelled
URLs nothing can be learned and the only class seen (or ``allow``) is the verdict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELLED = 20_000
TREES = 10
DEPTH = 4

Rule = tuple[str, str, str]
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, PARTS, i), F.lit(""))
    return urls.withColumns({"host": F.translate(part(1), CAPITALS, CAPITALS.lower()), "path": part(2)})


def longest_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule = F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, rule).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Entropy in bits of the characters of a short text."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    letters = F.array_distinct(F.array_remove(F.split(text, ""), ""))
    return F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def lexical_features(url: str = "url") -> dict[str, Column]:
    """Features of a URL whose host and path are known."""
    whole, host, path = F.coalesce(F.col(url), F.lit("")), F.col("host"), F.col("path")
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    suffix = F.substring_index(host, ".", -2)
    return {
        "url_length": F.length(whole).cast("double"),
        "host_length": F.length(host).cast("double"),
        "depth": count(path, "/[^/]"),
        "digit_ratio": count(whole, "[0-9]") / F.greatest(F.length(whole), F.lit(1)),
        "host_digits": count(host, "[0-9]"),
        "host_hyphens": count(host, "-"),
        "entropy": _entropy(host),
        "parameters": count(whole, "[?&][^=&#]+="),
        "host_labels": count(host, "[^.]+"),
        "suffix_length": F.length(suffix).cast("double"),
        "top_level_length": F.length(F.substring_index(host, ".", -1)).cast("double"),
    }


def suffix_features(seen: Column, blocked: Column) -> dict[str, Column]:
    """How often other labelled URLs have the host's suffix, and how often they are blocked."""
    seen, blocked = F.coalesce(seen, F.lit(0.0)), F.coalesce(blocked, F.lit(0.0))
    return {"suffix_seen": F.log1p(seen), "suffix_blocked": (blocked + 1) / (seen + 2)}


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (null where the trees decide) and ``verdict``.

    ``labelled`` has a column of URLs and a boolean ``blocked``; rows without a label
    are ignored.
    """
    sample = (
        labelled.filter(F.col("blocked").isNotNull())
        .select(url, F.col("blocked").cast("double").alias("label"))
        .distinct()
        .orderBy(F.xxhash64(url), url, "label")
        .limit(MAX_LABELLED)
    )
    suffix = F.substring_index("host", ".", -2).alias("suffix")
    # At most MAX_LABELLED rows, and so many suffixes.
    examples = with_parts(sample, url).select("label", "host", suffix, *(c.alias(n) for n, c in lexical_features(url).items())).cache()
    classes = sorted(r["label"] for r in examples.select("label").distinct().collect())
    # The input's own columns stay together, whatever their names are.
    own = F.struct(*(c for c in urls.columns if c not in ("host", "path", "rule", "verdict"))).alias("row")
    parts = with_parts(urls, url).select(
        own, "host", "path", longest_rule(rules).alias("found"), suffix, *(c.alias(n) for n, c in lexical_features(url).items())
    )
    if len(classes) < 2:
        learned = F.lit("block" if classes == [1.0] else "allow")
    else:
        suffixes = examples.groupBy("suffix").agg(F.count("label").cast("double").alias("seen"), F.sum("label").alias("blocked"))
        suffixes = F.broadcast(suffixes)
        # An example's own label must not give it away.
        others = suffix_features(F.col("seen") - 1, F.col("blocked") - F.col("label"))
        names = [*lexical_features(url), *others]
        vector = VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep")
        training = vector.transform(examples.join(suffixes, "suffix").withColumns(others)).select("label", "features")
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=3).fit(training)
        known = parts.join(suffixes, "suffix", "left").withColumns(suffix_features(F.col("seen"), F.col("blocked")))
        parts = model.transform(vector.transform(known))
        learned = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return parts.select(
        "row.*", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(F.col("found.verdict"), learned).alias("verdict")
    )
