"""Logistic model of offer acceptance by visit size, weekday, channel and product.

Spark aggregates the answered offers into a bounded contingency table, pooling channels with similar
acceptance rates, and the weekday and size effects are fitted on that table. Channel and product
cardinality is unbounded, so their individual effects are then estimated in Spark from the
residuals. Visits larger than any in the training data get the size effect of the largest.
"""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.scratch import materialize
from visitplan.cluster.skew import split_by_skew
from visitplan.operators.offers import VISIT_KEY, with_offer_dates, deduplicate_offers

# When fitting weekday and size effects, channels whose log odds round to the same step are pooled.
_STEPS_PER_LOGIT = 16
_CHANNEL_STEPS = 30
_STEPS_PER_DOUBLING = 8
# Value and weight of the weak prior on each feature group's learned variance.
_GUESSED_VARIANCE, _GUESS_WEIGHT = 0.05, 0.1
_INTERCEPT_VARIANCE = 10.0
# Product effects use a single Newton step, which would overshoot with a larger variance.
_MAX_PRODUCT_VARIANCE = 0.25
_MAX_STEPS = 200
_MAX_LOGIT = 20.0


class OfferCounts(NamedTuple):
    """Offer counts by channel pool, weekday and log2 visit size."""

    channel_effects: np.ndarray
    day_ids: np.ndarray
    doublings: np.ndarray
    answered: np.ndarray
    accepted: np.ndarray


@dataclass(frozen=True, eq=False)
class VisitEffects:
    """Log-odds effects by weekday, visit size (1, 2, 4, ...) and channel."""

    weekdays: np.ndarray
    sizes: np.ndarray
    channels: DataFrame
    cells: OfferCounts

    def with_logit(self, offers: DataFrame) -> DataFrame:
        """Add ``logit`` to rows with a ``channel``, ``day_id`` and ``visit_size``."""
        base_logit = _visit_logit(
            self.weekdays, self.sizes, F.col("day_id"), F.log2("visit_size")
        )
        enriched = with_channel_effects(offers, self.channels)
        return enriched.withColumn("logit", base_logit + F.col("channel_effect")).drop(
            "channel_effect"
        )


@dataclass(frozen=True, eq=False)
class AcceptanceModel:
    """Fitted visit effects and a table of per-product effects."""

    visits: VisitEffects
    products: DataFrame

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add ``probability`` to rows with a product, channel, day id and visit size."""
        keyed = offers.withColumn("product_key", _product_key())
        by_product = split_by_skew(
            self.visits.with_logit(keyed), "product_key", like=keyed
        )
        probability = logistic(F.col("logit") + F.zeroifnull("product_effect")).alias(
            "probability"
        )
        return (
            by_product.join(self.products, "left")
            .union()
            .select(*offers.columns, probability)
        )


def logistic(logit: Column) -> Column:
    """Convert log odds to a probability, clipping them so that the result is never 0 or 1."""
    return 1 / (
        1 + F.exp(F.least(-F.least(logit, F.lit(_MAX_LOGIT)), F.lit(_MAX_LOGIT)))
    )


def with_channel_effects(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Add ``channel_effect`` with a null-safe join. Channels without answered offers get 0."""
    keyed = split_by_skew(
        df.withColumn("channel_key", F.struct("channel")), "channel_key"
    )
    return (
        keyed.join(channels, "left")
        .union()
        .fillna(0, "channel_effect")
        .drop("channel_key")
    )


def enrich_offers(offer_log: DataFrame, accounts: DataFrame) -> DataFrame:
    """Deduplicate offers and add the visit size and the customer's channel."""
    offers = with_offer_dates(offer_log)
    visits = (
        split_by_skew(offers, "customerid")
        .colocate()
        .map(
            lambda df: deduplicate_offers(
                df, *VISIT_KEY, "product", "day_id", "accepted"
            )
        )
        .with_totals({"visit_size": F.count("*")}, within=["visit_date"])
    )
    return materialize(
        visits.join(accounts.select("customerid", "channel"), "left").union()
    )


def fit_acceptance(offers: DataFrame) -> AcceptanceModel:
    """Fit the acceptance model on the answered offers from `enrich_offers`."""
    visit_effects = fit_visit_effects(offers)
    return AcceptanceModel(
        visit_effects,
        _estimate_product_effects(offers.filter("accepted IS NOT NULL"), visit_effects),
    )


def fit_visit_effects(offers: DataFrame) -> VisitEffects:
    """Fit the product-independent part of `fit_acceptance`: weekday, size and channel effects."""
    log2_size = (
        F.round(F.log2("visit_size") * _STEPS_PER_DOUBLING) / _STEPS_PER_DOUBLING
    )
    counts = (
        offers.filter("accepted IS NOT NULL")
        .groupBy("channel", "day_id", log2_size.alias("doublings"))
        .agg(F.count("*").alias("answered"), F.count_if("accepted").alias("accepted"))
    )
    log_odds = "ln((sum(accepted) + 5) / (sum(answered - accepted) + 5))"
    by_channel = materialize(
        counts.groupBy(F.struct("channel").alias("channel_key")).agg(
            F.expr(f"round({_STEPS_PER_LOGIT} * {log_odds}) AS pool"),
            F.sort_array(F.collect_list(F.struct(*counts.columns[1:]))).alias("cells"),
        )
    )
    pooled = by_channel.select("pool", F.inline("cells")).groupBy(
        "pool", "day_id", "doublings"
    )
    pooled_counts = np.array(
        sorted(map(tuple, pooled.sum("answered", "accepted").collect()))
    )
    cells, weekdays, sizes, variance = _fit_logistic_regression(
        pooled_counts.reshape(-1, 5)
    )
    effect = _estimate_channel_effect(weekdays, sizes, variance).alias("channel_effect")
    channels = materialize(by_channel.select("channel_key", effect))
    return VisitEffects(weekdays, sizes, channels, cells)


def score_later_offers(
    offer_log: DataFrame, accounts: DataFrame, train_before: date
) -> DataFrame:
    """Train on offers before ``train_before`` and predict acceptance probability for the rest."""
    offers = enrich_offers(offer_log, accounts)
    is_training = F.col("visit_date") < train_before
    scored = fit_acceptance(offers.filter(is_training)).predict(
        offers.filter(~is_training)
    )
    return scored.select("offer_id", "visit_size", "accepted", "probability")


def _fit_logistic_regression(
    cells: np.ndarray,
) -> tuple[OfferCounts, np.ndarray, np.ndarray, float]:
    """Fit a ridge logistic regression on counts, with one slope per doubling of the visit size.

    Each feature group's penalty follows MacKay's evidence update, so uninformative groups shrink
    to zero. Returns the counts with their pool effects, the weekday and size effects, and the
    variance between pools.
    """
    pool, day_id, log2_size, answered, accepted = cells.T
    feature_groups = [
        np.ones((len(cells), 1)),
        pool[:, None] == np.unique(np.append(pool, 0)),
        day_id[:, None] == np.arange(1, 8),
        np.clip(log2_size[:, None] - np.arange(log2_size.max(initial=0)), 0, 1),
    ]
    design = np.hstack(feature_groups)
    group_ids = np.repeat(
        np.arange(len(feature_groups)), [group.shape[1] for group in feature_groups]
    )
    effects, variance = np.zeros(len(group_ids)), np.full(
        len(group_ids), _GUESSED_VARIANCE
    )
    for _ in range(_MAX_STEPS):
        variance[0] = _INTERCEPT_VARIANCE
        prob = 1 / (1 + np.exp(-design @ effects))
        hessian = (design.T * answered * prob * (1 - prob)) @ design + np.diag(
            1 / variance
        )
        covariance = np.linalg.inv(hessian)
        step = covariance @ (
            design.T @ (accepted - answered * prob) - effects / variance
        )
        effects += step / (1 + np.abs(step).max())
        if np.abs(step).max() < 1e-10:
            break
        sum_squares = (
            np.bincount(group_ids, effects**2) + _GUESS_WEIGHT * _GUESSED_VARIANCE
        )
        effective_dof = (
            np.bincount(group_ids, 1 - covariance.diagonal() / variance) + _GUESS_WEIGHT
        )
        variance = (sum_squares / effective_dof)[group_ids]
    intercept, pools, weekdays, slopes = (
        effects[group_ids == i] for i in range(len(feature_groups))
    )
    fitted = OfferCounts(
        feature_groups[1] @ pools, day_id, log2_size, answered, accepted
    )
    return (
        fitted,
        weekdays + intercept,
        np.cumsum(np.append(0, slopes)),
        float(variance[1]),
    )


def _estimate_channel_effect(
    weekdays: np.ndarray, sizes: np.ndarray, variance: float
) -> Column:
    """Compute the MAP estimate of a channel's effect by damped Newton steps over its ``cells``."""

    def with_base_logit(cell: Column) -> Column:
        return cell.withField(
            "logit", _visit_logit(weekdays, sizes, cell.day_id, cell.doublings)
        )

    def newton_step(state: Column, _: Column) -> Column:
        def sum_derivatives(acc: Column, cell: Column) -> Column:
            prob = logistic(cell.logit + state.effect)
            expected = cell.answered * prob
            return F.array(
                acc[0] + cell.accepted - expected, acc[1] + expected * (1 - prob)
            )

        prior = F.array(-state.effect / variance, F.lit(1 / variance))
        step = F.aggregate(
            state.cells,
            prior,
            sum_derivatives,
            lambda acc: acc[0] / (acc[1] + F.abs(acc[0])),
        )
        return state.withField("effect", state.effect + step)

    initial = F.struct(
        F.lit(0.0).alias("effect"), F.transform("cells", with_base_logit).alias("cells")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_CHANNEL_STEPS)), initial, newton_step
    )["effect"]


def _visit_logit(
    weekdays: np.ndarray, sizes: np.ndarray, day_id: Column, log2_size: Column
) -> Column:
    log2_size = F.least(log2_size, F.lit(len(sizes) - 1))
    lower_index = log2_size.cast("int")
    slope = _lookup_value(np.diff(sizes, append=sizes[-1]), lower_index)
    return (
        _lookup_value(weekdays, day_id - 1)
        + _lookup_value(sizes, lower_index)
        + slope * (log2_size - lower_index)
    )


def _estimate_product_effects(
    answered: DataFrame, visit_effects: VisitEffects
) -> DataFrame:
    """Estimate each product's log-odds effect from its residual acceptances, with shrinkage.

    Shrinkage depends on the variance between products, a method-of-moments estimate that is 0 when
    products have no effect. Sums use decimals so that they are independent of row order.
    """
    probability = logistic(F.col("logit")).cast("decimal(8, 7)")
    scored = visit_effects.with_logit(answered).withColumn("chance", probability)
    product_stats = scored.groupBy(_product_key().alias("product_key")).agg(
        F.expr("double(sum(int(accepted) - chance)) AS surplus"),
        F.expr("double(sum(chance * (1 - chance))) AS evidence"),
    )
    excess, scale = (
        f"double(sum(CAST({term} / (evidence + 1) AS DECIMAL(28, 9))))"
        for term in ("(surplus * surplus - evidence)", "evidence * evidence")
    )
    estimate = product_stats.agg(
        F.expr(f"greatest(try_divide({excess}, {scale}), 0D)")
    ).first()[0]
    variance = min(estimate, _MAX_PRODUCT_VARIANCE)
    effect = F.col("surplus") * variance / (F.col("evidence") * variance + 1)
    return product_stats.select("product_key", effect.alias("product_effect"))


def _product_key() -> Column:
    """Return a non-null join key, so that offers without a product share one effect."""
    return F.expr("nvl(product, '')")


def _lookup_value(values: np.ndarray, index: Column) -> Column:
    return F.get(F.lit(values.tolist()), index)
