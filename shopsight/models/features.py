"""Model inputs, exact reproducible splits and fitted preprocessing.

Preprocessing is fitted with one aggregation and frozen into
``SQLTransformer`` stages of plain column expressions, so it runs inside
whole-stage code generation and is saved and loaded with the model:

- z-scores use the fitting rows' mean and population deviation (a deviation
  of 0 counts as 1);
- persona indicators keep every category seen when fitting except the first
  in code-point order; an unseen persona gives all zeros.

Splits rank customers inside each stratum by a seeded 64-bit hash of the id
and take exact quotas, found as order statistics, so the assignment is the
same on any cluster layout and needs no sampling.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction

from pyspark import inheritable_thread_target
from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.config import CATEGORY_FEATURE, NUMERIC_FEATURES, SEED, TEST_SHARE
from shopsight.operators.ranking import order_statistics

TRAIN, TEST = "train", "test"
FEATURES = "features"
# A forest of 200 trees takes several seconds a level for this many customers.
ROWS_PER_TRAINING_PARTITION = 25_000


def model_inputs(gold: DataFrame) -> DataFrame:
    """The seven numeric features, persona and both labels, keyed by customer."""
    return gold.select(
        "customer_id", *NUMERIC_FEATURES, CATEGORY_FEATURE, "is_churned", "holdout_monetary"
    )


def spend_training_set(gold: DataFrame) -> DataFrame:
    """Customers with holdout spend, labelled with ln(1 + spend)."""
    return gold.where(F.col("holdout_monetary") > 0).withColumn(
        "log_spend", F.log1p(F.col("holdout_monetary"))
    )


def _hash_key(seed: int, purpose: str) -> F.Column:
    return F.xxhash64(F.lit(purpose), F.lit(seed), F.col("customer_id"))


def split_quotas(class_sizes: dict, test_share: float) -> dict:
    """Test places per class: floor shares of ceil(share x n), leftovers by largest remainder."""
    n = sum(class_sizes.values())
    t = math.ceil(Fraction(repr(test_share)) * n) if n else 0
    quotas, rema = {}, []
    for c, nc in sorted(class_sizes.items()):
        exact = Fraction(t * nc, n)
        quotas[c] = math.floor(exact)
        rema.append((exact - quotas[c], c))
    left = t - sum(quotas.values())
    for _, c in sorted(rema, key=lambda x: (-x[0], x[1]))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame, label: str | None = "is_churned", test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split``: exactly ceil(share x n) test rows, shared out by class.

    Within a class the test rows are those with the smallest seeded hash of
    the customer id (ties by id).  With ``label=None`` the split is not
    stratified, and independent of a stratified one with the same seed.
    """
    keyed = df.withColumn("_h", _hash_key(seed, label or "all")).withColumn(
        "_stratum", F.col(label).cast("long") if label else F.lit(0).cast("long")
    )
    sizes = {
        r["_stratum"]: r["n"]
        for r in keyed.groupBy("_stratum").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    quotas = split_quotas(sizes, test_share)
    offsets, off = {}, 0
    for c in sorted(sizes, key=lambda v: (v is None, v)):
        offsets[c] = off
        off += sizes[c]
    positions = {c: offsets[c] + q for c, q in quotas.items() if q > 0}
    stats = (
        order_statistics(keyed, ["_stratum", "_h", "customer_id"], sorted(positions.values()))
        if positions
        else {}
    )
    is_test = F.lit(False)
    for c, pos in positions.items():
        _, h, cid = stats[pos]
        within = (F.col("_h") < F.lit(h)) | ((F.col("_h") == F.lit(h)) & (F.col("customer_id") <= F.lit(cid)))
        is_test = is_test | ((F.col("_stratum") == F.lit(c)) & within)
    return keyed.withColumn("split", F.when(is_test, F.lit(TEST)).otherwise(F.lit(TRAIN))).drop(
        "_h", "_stratum"
    )


def random_split(df: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Unstratified split with exactly ceil(share x n) test rows."""
    return stratified_split(df, None, test_share, seed)


def _double(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fit_standardizer(train: DataFrame, cols=NUMERIC_FEATURES, prefix: str = "z_") -> SQLTransformer:
    """Z-score expressions with the fitting rows' mean and population deviation."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    stats = train.agg(*aggs).first()
    exprs = []
    for c in cols:
        mean = stats[f"m_{c}"] or 0.0
        sd = stats[f"s_{c}"]
        sd = 1.0 if not sd else sd
        exprs.append(f"(CAST({c} AS DOUBLE) - {_double(mean)}) / {_double(sd)} AS {prefix}{c}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def fit_categories(train: DataFrame, col: str = CATEGORY_FEATURE) -> list[str]:
    """Categories kept as indicators: the distinct values sorted by code point, first dropped."""
    seen = sorted(
        (r[col] for r in train.select(col).distinct().collect() if r[col] is not None),
        key=lambda s: [ord(ch) for ch in s],
    )
    return seen[1:]


def one_hot(categories: list[str], col: str = CATEGORY_FEATURE, prefix: str = "persona_") -> SQLTransformer:
    """Indicator expressions for the kept categories; anything else gives all zeros."""
    exprs = [
        f"CAST(CASE WHEN {col} = {_quote(c)} THEN 1.0 ELSE 0.0 END AS DOUBLE) AS `{prefix}{c}`"
        for c in categories
    ]
    body = ", ".join(exprs) if exprs else ""
    sep = ", " if exprs else ""
    return SQLTransformer(statement=f"SELECT *{sep}{body} FROM __THIS__")


def feature_names(categories: list[str], cols=NUMERIC_FEATURES, prefix: str = "persona_") -> list[str]:
    """Model feature names in vector order."""
    return list(cols) + [f"{prefix}{c}" for c in categories]


def preprocessing(train: DataFrame) -> tuple[list[Transformer], list[str]]:
    """Fitted stages (z-scores, indicators, assembler) and the feature names."""
    categories = fit_categories(train)
    scaler = fit_standardizer(train)
    encoder = one_hot(categories)
    inputs = [f"z_{c}" for c in NUMERIC_FEATURES] + [f"persona_{c}" for c in categories]
    assembler = VectorAssembler(inputCols=inputs, outputCol=FEATURES, handleInvalid="error")
    return [scaler, encoder, assembler], feature_names(categories)


def balanced_weights(df: DataFrame, label: str = "is_churned", out: str = "weight") -> DataFrame:
    """Row weight n / (k x n_c) for a row of class c, with k classes present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    everything = Window.partitionBy()
    n = F.sum("_nc").over(everything)
    k = F.count(F.lit(1)).over(everything)
    weights = counts.select(label, (n / (k * F.col("_nc"))).cast("double").alias(out))
    # One row per class present: at most two rows.
    return df.join(F.broadcast(weights), label)


def training_frame(df: DataFrame, rows_per_partition: int = ROWS_PER_TRAINING_PARTITION) -> DataFrame:
    """``df`` spread over partitions in proportion to its rows, and kept for the fits.

    Tree learners run one Spark job per tree level and round, so a partition
    count sized to the data (not to the cluster) keeps per-task overhead from
    dominating on small customer bases while large ones still spread out.
    """
    n = df.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    return df.repartition(parts).persist()


def fit_concurrently(
    spark: SparkSession, names: Sequence, fit: Callable[..., object], at_once: int | None = None
) -> dict:
    """Fit independent candidates at the same time, one driver thread each.

    Each fit submits its own Spark jobs; a small fit leaves most task slots
    idle, so running the candidates side by side finishes in about the time of
    the slowest one.  ``at_once`` limits how many run together.  Results keep
    the order of ``names``.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(1, len(names))) as pool:
        target = inheritable_thread_target(spark)(fit)
        futures = {n: pool.submit(target, n) for n in names}
        return {n: futures[n].result() for n in names}
