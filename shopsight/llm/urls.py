"""Decide which web pages to take from their addresses alone.

Hand-written rules decide the hosts and paths they name.  Every other address
gets the verdict of gradient-boosted trees that learn from the addresses the
rules have labelled: how long and deep an address is, its share of digits, how
random its characters look, how many parameters it carries, and how often
addresses with the same top-level domain are blocked.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.session import freeze
from shopsight.sources.tables import read_source

# Action and address; a rule also holds for all subdomains, and the longest one wins.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]

# About how many labelled addresses the trees learn from.
TRAINING_ROWS = 20_000
# The trees learn from about so many of each label at least, or from all there are.
LEAST_OF_LABEL = 30

FEATURES = ["length", "depth", "digit_share", "entropy", "parameters", "labels", "suffix_rows", "suffix_blocked"]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return lower_ascii(host), path


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """Action and address of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<action:string,rule:string>")
    for action, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(action).alias("action"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits a character of ``text`` carries, from the counts of its characters."""
    size = F.length(text)
    letters = F.array_distinct(F.filter(F.split(text, ""), lambda c: c != ""))
    counts = F.transform(letters, lambda c: (size - F.length(F.replace(text, c, F.lit("")))).cast("double"))
    total = F.aggregate(counts, F.lit(0.0), lambda s, n: s + n * F.log2(n))
    return F.when(size > 0, F.log2(size.cast("double")) - total / size).otherwise(0.0)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    size = F.length(url)
    digits = size - F.length(F.translate(url, "0123456789", ""))
    return {
        "length": size.cast("double"),
        "depth": (F.length(path) - F.length(F.translate(path, "/", ""))).cast("double"),
        "digit_share": F.when(size > 0, digits / size).otherwise(0.0),
        "entropy": entropy(url),
        "parameters": (size - F.length(F.translate(url, "=", ""))).cast("double"),
        "labels": F.size(F.split(host, r"\.")).cast("double"),
        "suffix": F.substring_index(host, ".", -1),
    }


def _with_suffix_statistics(rows: DataFrame, statistics: DataFrame) -> DataFrame:
    # Labelled hosts end like the rules that label them, so there are no more suffixes than rules.
    joined = rows.join(F.broadcast(statistics), "suffix", "left")
    return joined.fillna({"suffix_rows": 0.0, "suffix_blocked": 0.5})


def _train(labelled: DataFrame, training_rows: int, seed: int):
    """The fitted trees and the suffix statistics, or None where the labels don't differ."""
    counts = {r[0]: r[1] for r in labelled.groupBy("blocked").count().collect()}
    if len(counts) < 2:
        return None, None
    wanted = {label: max(training_rows * n / sum(counts.values()), LEAST_OF_LABEL) for label, n in counts.items()}
    shares = {label: 1.0 if n <= LEAST_OF_LABEL else min(0.5, wanted[label] / n) for label, n in counts.items()}
    share = F.when(F.col("blocked") == 1, shares[1.0]).otherwise(shares[0.0])
    # A hash decides, so that both passes over the rows part them alike.
    learns = F.pmod(F.xxhash64("_key", "_url", F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30)
    # The trees learn from rows that the statistics haven't seen.
    statistics = freeze(
        labelled.where(~learns).groupBy("suffix").agg(
            F.count("*").cast("double").alias("suffix_rows"),
            ((F.sum("blocked") + 1) / (F.count("*") + 2)).alias("suffix_blocked"),
        )
    )
    # Weights give each label the part it has among all rows.
    sample = labelled.where(learns).select("suffix", *FEATURES[:6], "blocked", (1 / share).alias("weight"))
    rest = _with_suffix_statistics(freeze(sample), statistics)
    if rest.select("blocked").distinct().count() < 2:
        return None, None
    trees = GBTClassifier(featuresCol="features", labelCol="blocked", weightCol="weight", maxIter=10, maxDepth=4, seed=seed)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(rest.coalesce(4))
    return model, statistics


def filter_urls(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    rules: list[tuple[str, str]] = RULES,
    training_rows: int = TRAINING_ROWS,
    seed: int = 7,
) -> DataFrame:
    """One row per row of ``pages``: host, path, the rule that decides it if any, and allow or block.

    Null and malformed addresses have an empty host and path and are judged
    like any other address without a rule.  Without both allowed and blocked
    addresses to learn from, what no rule names is allowed.  Repeated rows are
    judged row by row; other columns are not read.
    """
    address = F.coalesce(pages[url], F.lit(""))
    rows = pages.select(pages[key].alias("_key"), address.alias("_url"))
    host, path = url_parts(F.col("_url"))
    rows = rows.withColumns({"host": host, "path": path})
    rows = rows.withColumn("_match", matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumns(lexical_features(F.col("_url"), F.col("host"), F.col("path")))
    labelled = rows.where("_match is not null").withColumn("blocked", (F.col("_match.action") == "block").cast("double"))
    model, statistics = _train(labelled, training_rows, seed)
    if model is None:
        rows = rows.withColumn("prediction", F.lit(0.0))
    else:
        rows = model.transform(_with_suffix_statistics(rows, statistics))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return rows.select(
        F.col("_key").alias(key), "host", "path", F.col("_match.rule").alias("rule"),
        F.coalesce("_match.action", learned).alias("verdict"), learned.alias("learned_verdict"),
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which crawled pages to take, judged by their addresses."""
    return filter_urls(read_source(spark, source_dir, "pages"))
