"""Judge urls by rules and, where none fits, by boosted trees.

A rule names a host and the start of a path; the longest rule that fits a url
decides. Urls decided by a rule are the labelled examples from which
gradient-boosted trees learn to judge the rest by lexical features: lengths,
depth, share of digits, character entropy, parameters, and how often urls with
the same host suffix or first path segment were blocked.

A null url, or one without ``://``, has an empty host and path, fits no rule
and is judged by the trees like any other. Repeated urls are judged alike.
With no blocked (or no allowed) example there is nothing to tell apart, and the
verdict is the only one seen, ``allow`` if there is none.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulso.llm.staging import staged
from pulso.operators.fences import fence

FEATURES = (
    "url_length", "host_length", "path_length", "depth", "labels", "digit_ratio",
    "hyphens", "parameters", "entropy", "suffix_blocked", "section_blocked",
)
#: Urls that the trees are fitted on, at most about so many.
MAX_EXAMPLES = 20_000
#: Examples without a verdict of their own that each suffix and segment starts with.
PRIOR_WEIGHT = 10.0


def split_url(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``."""
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.regexp_extract(text, r"^(?s:.*?)://([^/?#]*)", 1)
    return fence(df.withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract(text, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1),
    }))


def fits(rule: str) -> Column:
    """Whether a rule such as ``example.com/en/`` fits a row's host and path."""
    name, _, path = rule.partition("/")
    host = (F.col("host") == name) | F.col("host").endswith(f".{name}")
    return host & F.col("path").startswith(f"/{path}")


def apply_rules(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add the longest fitting ``rule`` and its ``ruled`` verdict, null where none fits."""
    rule = F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))), F.lit(None))
    verdict = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None))
    return fence(fence(df.withColumn("rule", rule.cast("string"))).withColumn("ruled", verdict.cast("string")))


def entropy(text: Column) -> Column:
    """Bits per character of a string, 0 if it is empty."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    bits = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(c != "", -share(c) * F.log2(share(c))).otherwise(0.0))
    return F.when(size > 0, F.aggregate(bits, F.lit(0.0), lambda a, b: a + b)).otherwise(0.0)


def lexical(df: DataFrame, url: str = "url") -> DataFrame:
    """Add the features that a url has by itself, and its ``suffix`` and ``section``."""
    text = F.coalesce(F.col(url), F.lit(""))
    count = lambda pattern, of=text: F.regexp_count(of, F.lit(pattern)).cast("double")
    return df.withColumns({
        "url_length": F.length(text).cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "depth": count("/[^/]", F.col("path")),
        "labels": count(r"\.", F.col("host")) + 1,
        "digit_ratio": count("[0-9]") / F.greatest(F.length(text), F.lit(1)),
        "hyphens": count("-"),
        "parameters": count("[?&][^=&#]+="),
        "entropy": entropy(text),
        "suffix": F.substring_index("host", ".", -2),
        "section": F.regexp_extract("path", "^/([^/]*)", 1),
    })


def blocked_rates(labelled: DataFrame, key: str, prior: float) -> DataFrame:
    """Share of blocked examples per value of ``key``, drawn towards the overall share."""
    rate = (F.sum("label") + PRIOR_WEIGHT * prior) / (F.count("*") + PRIOR_WEIGHT)
    return labelled.groupBy(key).agg(rate.alias(f"{key}_blocked"))


def filter_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``p_block`` and ``verdict`` to every page.

    The trees learn from about ``max_examples`` different urls that rules decide,
    picked by hash; the blocked rates count all rows.
    """
    columns = [c for c in pages.columns if c not in ("host", "path", "rule", "p_block", "verdict")]
    judged = apply_rules(split_url(pages.select(*columns), url), rules)
    label = F.when(F.col("ruled") == "block", 1.0).when(F.col("ruled") == "allow", 0.0)
    examples = staged(lexical(judged, url).withColumn("label", label).filter("label is not null").select(url, "label", "suffix", "section", *FEATURES[:-2]), "url-examples")
    n, blocked = examples.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < blocked < n:
        only = "block" if blocked else "allow"
        return judged.select(*columns, "host", "path", "rule", F.lit(float(only == "block")).alias("p_block"), F.coalesce("ruled", F.lit(only)).alias("verdict"))
    rates = {key: staged(blocked_rates(examples, key, blocked / n), f"url-{key}") for key in ("suffix", "section")}

    def vectors(df: DataFrame) -> DataFrame:
        for key, table in rates.items():
            df = df.join(table, key, "left").fillna(blocked / n, [f"{key}_blocked"])
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)

    share = min(1.0, max_examples / examples.select(url).distinct().count())
    picked = examples.filter(F.pmod(F.xxhash64(url), F.lit(1 << 20)) < int((1 << 20) * share)).dropDuplicates([url])
    trees = GBTClassifier(maxIter=10, maxDepth=3, maxBins=32, stepSize=0.3, seed=1, cacheNodeIds=False)
    model = trees.fit(vectors(picked).select("features", "label").coalesce(8))
    scored = model.transform(vectors(lexical(judged, url)))
    p_block = vector_to_array("probability")[1]
    verdict = F.coalesce("ruled", F.when(p_block >= 0.5, "block").otherwise("allow"))
    return scored.select(*columns, "host", "path", "rule", p_block.alias("p_block"), verdict.alias("verdict"))
