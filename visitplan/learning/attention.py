"""Acceptance as a function of visit size, used to optimise and compare weekly schedules.

A customer pays attention to roughly the first ``span`` offers of a visit. The model is a mixture
over spans that are powers of two, each weighted by a share. A visit of n offers is equivalent to

    effective_offers(n) = sum of share * n / sqrt(1 + (n / span)^2)

first offers. The function is strictly increasing and concave, which lets a solver find the optimal
week exactly. It saturates beyond the largest observed visits, so overloading a single day is never
rewarded.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitplan.learning.acceptance import (
    OfferCounts,
    enrich_offers,
    fit_visit_effects,
    logistic,
    with_channel_effects,
)

_FITTING_STEPS = 500
_KNEE_POINT = 8


@dataclass(frozen=True, eq=False)
class AttentionCurve:
    """Weekday log odds, the rate ``scale`` of a visit's first offer and mixture weights by span."""

    weekdays: np.ndarray
    scale: float
    spans: np.ndarray
    shares: np.ndarray

    def day_rates(self) -> Column:
        """Return the first-offer acceptance probability per visit day. Requires ``channel_effect``.

        Scaled rates near or above 1 are smoothly capped below 1 to preserve the ranking of days.
        """
        logits = (
            F.col("channel_effect") + day_effect
            for day_effect in self.weekdays[:6].tolist()
        )
        rates = (self.scale * logistic(logit) for logit in logits)
        return F.array(
            *((1 + rate**-_KNEE_POINT) ** (-1 / _KNEE_POINT) for rate in rates)
        )

    def chance(self) -> Column:
        """Return the acceptance probability per offer.

        Requires ``channel_effect``, ``day_id`` and ``visit_size``.
        """
        attention = sum(
            share / F.hypot(F.lit(1), F.col("visit_size") / span)
            for span, share in zip(self.spans.tolist(), self.shares.tolist())
        )
        return self.day_rates()[F.col("day_id") - 1] * attention


def learn_attention(
    offer_log: DataFrame, accounts: DataFrame
) -> tuple[AttentionCurve, DataFrame]:
    """Fit the curve on answered offers and return it with each account's ``channel_effect``."""
    effects = fit_visit_effects(enrich_offers(offer_log, accounts))
    customers = with_channel_effects(
        accounts.select("customerid", "channel"), effects.channels
    )
    curve = _fit_curve(effects.cells, effects.weekdays, effects.sizes)
    return curve, customers.drop("channel")


def estimate_acceptances(
    plans: DataFrame, offer_log: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Estimate the number of accepted offers per plan, treating all products as average."""
    curve, channel_effects = learn_attention(offer_log, accounts)
    return (
        plans.groupBy("plan_name", "customerid", "day_id")
        .agg(F.count("*").alias("visit_size"))
        .join(channel_effects, "customerid", "left")
        .fillna(0, "channel_effect")
        .groupBy("plan_name")
        .agg(
            F.sum("visit_size").alias("offers"),
            F.sum(F.col("visit_size") * curve.chance()).alias("expected_accepted"),
        )
        .withColumn("acceptance_rate", F.expr("expected_accepted / offers"))
    )


def _fit_curve(
    counts: OfferCounts, weekdays: np.ndarray, sizes: np.ndarray
) -> AttentionCurve:
    """Fit mixture weights by expectation maximisation, given the rates at a typical visit size."""
    spans = np.exp2(np.arange(1, counts.doublings.max(initial=0) + 3))
    size_effects = np.interp(counts.doublings, np.arange(len(sizes)), sizes)
    base_logits = weekdays + counts.answered @ size_effects / max(
        counts.answered.sum(), 1
    )
    rates = 1 / (
        1
        + np.exp(-counts.channel_effects - base_logits[counts.day_ids.astype(int) - 1])
    )
    attention = 1 / np.hypot(1, np.exp2(counts.doublings)[:, None] / spans)
    exposure = (counts.answered * rates)[:, None] * attention
    # A pseudocount of one acceptance, split across the spans, keeps every share positive.
    shares = np.full(len(spans), 1 / len(spans))
    for _ in range(_FITTING_STEPS):
        expected_counts = shares * (counts.accepted / (exposure @ shares) @ exposure)
        shares = (expected_counts + 1 / len(spans)) / (exposure.sum(axis=0) + 1)
    return AttentionCurve(
        base_logits, float(shares.sum()), spans, shares / shares.sum()
    )
