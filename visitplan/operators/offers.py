"""Compare logged offers with the schedule, eligibility and daily caps.

A *visit* is all of a customer's offers on one calendar date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.skew import Split, split_by_skew
from visitplan.functions.days import has_day, week_start, weekday_id
from visitplan.operators.accounts import join_accounts
from visitplan.operators.changes import EDIT_ORDER, filter_valid_edits
from visitplan.operators.eligibility import HAS_PAIR_KEY, PAIR_KEY, offerable_pairs
from visitplan.operators.reports import planned_days

VISIT_KEY = ["customerid", "visit_date"]
PAIR_WEEK_KEY = [*PAIR_KEY, "week_start"]


def with_offer_dates(offer_log: DataFrame) -> DataFrame:
    """Add ``visit_date``, ``day_id`` and ``week_start``; drop rows with a null customer or time."""
    return offer_log.filter(
        "customerid IS NOT NULL AND offered_at IS NOT NULL"
    ).withColumns(
        {
            "visit_date": F.col("offered_at").cast("date"),
            "day_id": weekday_id("offered_at"),
            "week_start": week_start("offered_at"),
        }
    )


def deduplicate_offers(offers: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` once per offer, assuming rows that share an ``offer_id`` are identical."""
    return offers.select("offer_id", *columns).distinct()


def size_bucket(size_col: str) -> Column:
    """Return ``floor(log2(n))`` for a column of positive counts."""
    return F.length(F.bin(size_col)) - 1


def overload_response_curve(offer_log: DataFrame) -> DataFrame:
    """Compute the acceptance rate by visit size, in buckets starting at 1, 2, 4, 8 and so on."""
    offers = deduplicate_offers(with_offer_dates(offer_log), *VISIT_KEY, "accepted")
    visits = offers.groupBy(*VISIT_KEY).agg(
        F.count("*").alias("offers"),
        F.count("accepted").alias("answered"),
        F.count_if("accepted").alias("accepted_offers"),
    )
    bucketed = visits.withColumn("band", size_bucket("offers"))
    curve = bucketed.groupBy(F.expr("shiftleft(1L, band) AS size_from")).agg(
        F.count("*").alias("visits"),
        *(
            F.sum(name).alias(name)
            for name in ("offers", "answered", "accepted_offers")
        ),
    )
    return curve.withColumn(
        "acceptance_rate", F.try_divide("accepted_offers", "answered")
    )


def schedule_adherence(
    offer_log: DataFrame, assigned: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count the offers made on plan, on another day or without a plan, per week and district.

    Offers are pre-aggregated by pair and date before the first join, and by customer and week
    before the second. This limits skew: no join key has more rows than the log has days.
    """
    offers = deduplicate_offers(
        with_offer_dates(offer_log).filter(HAS_PAIR_KEY), *PAIR_WEEK_KEY, "day_id"
    )
    daily_counts = offers.groupBy(*PAIR_WEEK_KEY, "day_id").agg(
        F.count("*").alias("offers")
    )
    outcome = (
        F.when(F.isnull("days"), "unplanned")
        .when(has_day("days", "day_id"), "on_plan")
        .otherwise("other_day")
    )
    outcomes = ("on_plan", "other_day", "unplanned")
    weekly_counts = (
        daily_counts.join(planned_days(assigned), PAIR_KEY, "left")
        .withColumn("outcome", outcome)
        .groupBy("customerid", "week_start")
        .agg(
            *(
                F.expr(f"sum(if(outcome = '{name}', offers, 0)) AS {name}")
                for name in outcomes
            )
        )
    )
    return (
        join_accounts(weekly_counts, accounts)
        .groupBy("week_start", "district")
        .agg(*(F.sum(name).alias(name) for name in outcomes))
        .withColumn("adherence", F.expr("on_plan / (on_plan + other_day + unplanned)"))
    )


def offers_against_history(
    offer_log: DataFrame, eligibility: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return whether each offer was valid when it was made, and the edit in effect at that time.

    This as-of join avoids joining offers to edits directly: it unions them into one timeline per
    pair and forward-fills the latest edit. Before the first edit, ``eligibility`` applies.
    """
    edits = filter_valid_edits(changes).select(
        *PAIR_KEY,
        F.col("changed_at").alias("moment"),
        F.struct(*EDIT_ORDER, "days").alias("edit"),
    )
    offers = with_offer_dates(offer_log).filter(HAS_PAIR_KEY)
    timeline = offers.selectExpr(
        *PAIR_KEY, "offered_at AS moment", "offer_id"
    ).unionByName(edits, allowMissingColumns=True)
    # Edits have a null offer_id, so they sort before offers with the same timestamp.
    offers_as_of = (
        split_by_skew(timeline, *PAIR_KEY)
        .distinct()
        .with_running_max(
            "in_force", "edit", order=["moment", "offer_id", "edit.change_id"]
        )
        .map(lambda df: df.filter("offer_id IS NOT NULL"))
        .join(offerable_pairs(eligibility), "left")
        .union()
        .withColumn("day_id", weekday_id("moment"))
    )
    was_valid = has_day("nvl2(in_force, in_force.days, days)", "day_id")
    return offers_as_of.select(
        "offer_id", "in_force.change_id", was_valid.alias("was_valid")
    )


def weekly_fitness(offers: DataFrame) -> DataFrame:
    """Compute offers, visits and maximum visit size per customer and week. Supports streaming."""
    day_counts_sql = ", ".join(f"count_if(day_id = {day})" for day in range(1, 8))
    return offers.groupBy("customerid", "week_start").agg(
        F.count("*").alias("offers"),
        F.expr(f"size(array_remove(array({day_counts_sql}), 0L)) AS visits"),
        F.expr(f"int(greatest({day_counts_sql})) AS fitness"),
    )


def overload_alerts(offers: Split) -> DataFrame:
    """Return the visits that exceed ``daily_cap``, with the time of the first offer over the cap.

    ``offers`` must be deduplicated, include the customer's cap and be split by `VISIT_KEY`.
    """
    visits = offers.with_rank(["offered_at", "offer_id"]).map(
        lambda ranked: ranked.groupBy(*VISIT_KEY, "daily_cap").agg(
            F.count("*").alias("offers"),
            F.expr("max(offered_at) FILTER (WHERE rank = daily_cap) AS crossed_at"),
        )
    )
    return visits.union().filter("offers > daily_cap")


def offer_violations(offers: Split) -> DataFrame:
    """Return offers flagged as ``not_eligible``, ``invalid_day`` or ``duplicate`` within a week.

    ``offers`` must be deduplicated, include the pair's valid ``days`` and be split by
    `PAIR_WEEK_KEY`.
    """
    sort_key = F.struct("offered_at", "offer_id")
    violation = (
        F.when(F.isnull("days"), "not_eligible")
        .when(~has_day("days", "day_id"), "invalid_day")
        .when(sort_key > F.col("first_offer"), "duplicate")
    )
    with_first_offer = offers.with_totals({"first_offer": F.min(sort_key)}).union()
    flagged = with_first_offer.select(
        "offer_id", *PAIR_KEY, violation.alias("violation")
    )
    return flagged.filter("violation IS NOT NULL")
