"""Check whether every product that was due in a week was offered in that week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.skew import split_by_skew
from visitplan.functions.days import week_start
from visitplan.operators.changes import EDIT_ORDER, filter_valid_edits
from visitplan.operators.eligibility import (
    HAS_PAIR_KEY,
    PAIR_KEY,
    filter_schedulable_rows,
)
from visitplan.operators.offers import PAIR_WEEK_KEY, with_offer_dates


def weekly_missed_offers(
    offer_log: DataFrame, eligibility: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count products ``due``, ``missed`` and ``missed_again`` per customer and week with offers.

    A product is due if it had a valid day when the week began, and missed again if it was also
    missed in the customer's previous week with offers. A pair's edits and offers are pre-aggregated
    to one entry per week, so row size depends only on the number of weeks.
    """
    offers = with_offer_dates(offer_log).filter(HAS_PAIR_KEY).select(*PAIR_WEEK_KEY)
    customer_weeks = offers.groupBy("customerid").agg(
        F.sort_array(F.collect_set("week_start")).alias("weeks")
    )
    # Baseline eligibility rows act as edits with a null timestamp, so they sort first.
    events = (
        filter_valid_edits(changes)
        .withColumns(
            {"week_start": week_start("changed_at"), "days": F.zeroifnull("days")}
        )
        .unionByName(
            filter_schedulable_rows(eligibility).filter(HAS_PAIR_KEY),
            allowMissingColumns=True,
        )
        .unionByName(offers, allowMissingColumns=True)
    )
    pairs = split_by_skew(events, "customerid").colocate().map(_aggregate_pair_weeks)
    weekly_counts = pairs.join(customer_weeks).map(_count_missed_offers).union()
    return weekly_counts.withColumn("coverage", F.expr("try_divide(due - missed, due)"))


def _aggregate_pair_weeks(events: DataFrame) -> DataFrame:
    """Collect each pair's ``offered`` weeks and its ``states`` at the end of weeks with edits."""
    weeks = events.groupBy(*PAIR_WEEK_KEY).agg(
        F.max(F.struct(*EDIT_ORDER, "days"))["days"].alias("days"),
        F.bool_or(F.isnull("days")).alias("offered"),
    )
    state = F.when(F.isnotnull("days"), F.struct("week_start", "days"))
    return weeks.groupBy(*PAIR_KEY).agg(
        F.sort_array(F.collect_list(state)).alias("states"),
        F.collect_list(F.when(F.col("offered"), F.col("week_start"))).alias("offered"),
    )


def _count_missed_offers(pairs: DataFrame) -> DataFrame:
    days_at_start = (
        "aggregate(states, 0, (days, s) -> if(s.week_start >= week, days, s.days))"
    )
    # Null where the pair was not due.
    is_missed = f"if({days_at_start} > 0, NOT array_contains(offered, week), NULL)"
    weekly = pairs.withColumn(
        "missed", F.expr(f"transform(weeks, week -> {is_missed})")
    ).select("customerid", "missed", F.posexplode("weeks").alias("at", "week_start"))
    return weekly.groupBy("customerid", "week_start").agg(
        F.expr("count(missed[at]) AS due"),
        F.expr("count_if(missed[at]) AS missed"),
        F.expr("count_if(missed[at] AND get(missed, at - 1)) AS missed_again"),
    )
