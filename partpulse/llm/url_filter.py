"""Decide by its URL whether a page enters the corpus.

A short list of rules settles the hosts and paths it names.  For all other URLs a
logistic regression on hashed character n-grams of host and path decides.  It is
trained from a small table of labelled URLs, which may come from the rules.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The curated rules: a host with a path prefix, and the verdict.  A rule covers subdomains.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
#: Labelled URLs that the classifier is fitted on; a larger table is sampled down to about this size.
MAX_LABELLED = 20_000
_FEATURES = 1 << 16


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        at_host = (host == rule_host) | host.endswith(f".{rule_host}")
        fitting.append(F.when(at_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def character_ngrams(text: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """All substrings of the given lengths; none for a null text."""
    starts = lambda n: F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(F.array().cast("array<int>"))
    grams = [F.transform(starts(n), lambda i, n=n: F.substring(text, i, F.lit(n))) for n in sizes]
    return F.coalesce(F.concat(*grams), F.array().cast("array<string>"))


def _with_features(urls: DataFrame) -> DataFrame:
    """Adds ``features``: the n-grams of host and path, hashed apart from each other."""
    of_host = F.transform(character_ngrams(F.concat(F.lit("^"), "host", F.lit("$"))), lambda g: F.concat(F.lit("h"), g))
    of_path = F.transform(character_ngrams(F.concat(F.lit("^"), "path", F.lit("$"))), lambda g: F.concat(F.lit("p"), g))
    hashed = HashingTF(numFeatures=_FEATURES, binary=True, inputCol="ngrams", outputCol="features")
    return hashed.transform(urls.withColumn("ngrams", F.concat(of_host, of_path))).drop("ngrams")


def train(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> LogisticRegressionModel | None:
    """A classifier from rows (host, path, blocked); None unless both labels occur."""
    labelled = labelled.where(F.col("blocked").isNotNull())
    counts = dict(labelled.groupBy("blocked").count().collect())
    if len(counts) < 2:
        return None
    kept = labelled.where(F.pmod(F.xxhash64("host", "path"), F.lit(1_000_000)) < 1_000_000 * max_labelled / sum(counts.values()))
    examples = _with_features(kept).select("features", F.col("blocked").cast("double").alias("label"))
    return LogisticRegression(maxIter=30, regParam=1e-4).fit(examples.repartition(4))


def judge_urls(urls: DataFrame, url_column: str, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    ``labelled`` has columns (url, blocked); without it, the URLs that a rule
    settles are the examples.  Where the examples are all of one kind, or there
    are none, URLs without a rule are allowed.  A null URL, or one without
    ``://``, has an empty host and path.  Columns with the four names are replaced.
    """
    parsed = lambda df, url: df.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    named = parsed(urls.withColumn("_url", F.col(url_column)), "_url").drop("_url")
    ruled = named.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None).cast("string")
    if labelled is None:
        examples = ruled.select("host", "path", (by_rule == "block").alias("blocked"))
    else:
        examples = parsed(labelled, "url").select("host", "path", F.col("blocked").cast("boolean").alias("blocked"))
    model = train(examples)
    if model is None:
        return ruled.withColumn("verdict", F.coalesce(by_rule, F.lit("allow")))
    scored = model.transform(_with_features(ruled))
    by_model = F.when(vector_to_array("probability")[1] > 0.5, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce(by_rule, by_model)).select(*ruled.drop("verdict").columns, "verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, "url", RULES).select("page_id", "host", "path", "rule", "verdict")
