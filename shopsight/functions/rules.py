"""Business rules as native CASE expressions built from ordered rule lists.

Rules are data: a list of (condition, outputs) pairs tried in order, with a
fallback.  They compile to one ``CASE WHEN`` inside whole-stage code
generation, so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Persona names.
CHAMPIONS = "Champions"
LOYAL = "Loyal Customers"
NEW = "New Customers"
PROMISING = "Promising / Potential"
AT_RISK = "At Risk"
CANT_LOSE = "Can't Lose Them"
ABOUT_TO_SLEEP = "About to Sleep"
HIBERNATING = "Hibernating / Lost"
OTHERS = "Others / Need Attention"

# Persona rules on (r_score, f_score), first match wins; each entry is
# (minimum R, maximum R, minimum F, maximum F, persona); None is no maximum.
PERSONA_RULES = [
    (4, None, 4, None, CHAMPIONS),
    (3, None, 3, None, LOYAL),
    (4, None, 1, 1, NEW),
    (3, None, 2, 2, PROMISING),
    (2, 2, 3, None, AT_RISK),
    (1, 1, 4, None, CANT_LOSE),
    (2, 2, 1, 2, ABOUT_TO_SLEEP),
    (1, 1, 1, 2, HIBERNATING),
]
PERSONA_FALLBACK = OTHERS

LAPSED_VALUABLE = (AT_RISK, CANT_LOSE)

# Campaign names and strategy notes, output values of the campaign rules.
VIP = ("VIP Loyalty Program", "Early access to new launches, zero discount needed.")
CROSS_SELL = ("Cross-Sell Drive", "Recommend bundle products based on purchase history.")
ONBOARDING = ("Onboarding Sequence", "10% discount on 2nd purchase within 30 days.")
WIN_BACK = ("High-Value Win-Back", "20% off limited promo code + direct outreach.")
RETENTION = ("Standard Retention Push", "Automated email re-engagement.")
EXECUTIVE = ("Executive Outreach", "Feedback survey + customized high-value offer.")
SUPPRESS = ("Suppress / Low-Cost Ads", "Exclude from paid campaigns to save marketing budget.")


def _between(c: Column, lo: int, hi: int | None) -> Column:
    return c >= lo if hi is None else (c >= lo) & (c <= hi)


def persona(r_score: str = "r_score", f_score: str = "f_score") -> Column:
    """Persona of a customer from the recency and frequency scores; M is not used."""
    r, f = F.col(r_score), F.col(f_score)
    expr = None
    for r_lo, r_hi, f_lo, f_hi, name in PERSONA_RULES:
        cond = _between(r, r_lo, r_hi) & _between(f, f_lo, f_hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(PERSONA_FALLBACK))


def campaign_rules(high_value: float) -> list[tuple[Column, tuple[str, str]]]:
    """Campaign rules on persona and expected value, first match wins.

    The value test is strict, and a null value never passes it, so a null
    value of an At Risk customer gives the standard retention push.
    """
    p, clv = F.col("persona"), F.col("expected_clv")
    return [
        (p == CHAMPIONS, VIP),
        (p.isin(LOYAL, PROMISING), CROSS_SELL),
        (p == NEW, ONBOARDING),
        ((p == AT_RISK) & F.coalesce(clv > F.lit(high_value), F.lit(False)), WIN_BACK),
        (p == AT_RISK, RETENTION),
        (p == CANT_LOSE, EXECUTIVE),
    ]


def campaign(high_value: float) -> Column:
    """Struct of (campaign, campaign_note) for each customer."""
    expr = None
    for cond, (name, note) in campaign_rules(high_value):
        value = F.struct(F.lit(name).alias("campaign"), F.lit(note).alias("campaign_note"))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    name, note = SUPPRESS
    return expr.otherwise(
        F.struct(F.lit(name).alias("campaign"), F.lit(note).alias("campaign_note"))
    )
