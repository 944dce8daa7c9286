"""Default parameters of the analytics jobs.

Every job takes these as arguments; the defaults reproduce the customer
analytics this package was built to run (90-day holdout, quintile scores,
two campaign thresholds, seed 42).
"""

from __future__ import annotations

from dataclasses import dataclass, field

HOLDOUT_DAYS = 90
SCORE_BINS = 5
HIGH_VALUE_CLV = 500.0
URGENT_MIN_CLV = 300.0
SEED = 42
TEST_SHARE = 0.2

# Numeric model features, in the order the models see them.
NUMERIC_FEATURES = (
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_score_sum",
)
CATEGORY_FEATURE = "persona"


@dataclass(frozen=True)
class ChurnParams:
    """Hyperparameters of the three churn classifiers."""

    logistic_c: float = 1.0
    logistic_max_iter: int = 1000
    forest_trees: int = 200
    forest_depth: int = 8
    boosting_rounds: int = 150
    boosting_rate: float = 0.05
    boosting_depth: int = 5
    max_bins: int = 128
    seed: int = SEED


@dataclass(frozen=True)
class SpendParams:
    """Hyperparameters of the three spend regressors."""

    ridge_alpha: float = 1.0
    forest_trees: int = 150
    forest_depth: int = 6
    boosting_rounds: int = 100
    boosting_rate: float = 0.05
    boosting_depth: int = 4
    max_bins: int = 128
    seed: int = SEED


@dataclass(frozen=True)
class RunParams:
    """Parameters of a full run from raw lines to campaign lists."""

    holdout_days: int = HOLDOUT_DAYS
    score_bins: int = SCORE_BINS
    high_value_clv: float = HIGH_VALUE_CLV
    urgent_min_clv: float = URGENT_MIN_CLV
    seed: int = SEED
    test_share: float = TEST_SHARE
    churn: ChurnParams = field(default_factory=ChurnParams)
    spend: SpendParams = field(default_factory=SpendParams)
