"""Mid-week rescheduling."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.skew import split_by_skew
from visitplan.functions.days import ALL_DAYS_MASK, day_name, first_day
from visitplan.operators.eligibility import (
    HAS_PAIR_KEY,
    PAIR_KEY,
    filter_schedulable_rows,
)
from visitplan.operators.offers import with_offer_dates, deduplicate_offers
from visitplan.solvers.classes import assign_days_by_quota, rank_in_class
from visitplan.solvers.exact import fit_to_best


def catch_up_schedule(
    eligibility: DataFrame, offer_log: DataFrame, today: date
) -> DataFrame:
    """Return each pair's ``status`` for this week: ``offered``, ``planned`` or ``missed``.

    Offered pairs report the day of their first offer. Planned pairs are assigned to valid days
    from today onward, minimising the peak load on those days (``remaining_peak``). ``fitness``
    also includes completed visits, counting all their offers.
    """
    monday = today - timedelta(today.weekday())
    yesterday = today - timedelta(1)
    is_earlier_this_week = F.col("visit_date").between(monday, yesterday)
    past_offers = deduplicate_offers(
        with_offer_dates(offer_log).filter(is_earlier_this_week), *PAIR_KEY, "day_id"
    )
    visits = past_offers.groupBy("customerid", "day_id").count()
    past_peaks = visits.groupBy("customerid").agg(
        F.max("count").cast("int").alias("busiest_visit")
    )
    remaining_days_mask = ALL_DAYS_MASK >> today.weekday() << today.weekday()

    def restrict_to_remaining_days(df: DataFrame) -> DataFrame:
        pairs = df.groupBy(*PAIR_KEY).agg(
            F.bit_or("days").alias("days"), F.min("day_id").alias("done")
        )
        remaining_days = F.expr(f"if(done IS NULL, days & {remaining_days_mask}, 0)")
        restricted = pairs.filter("days > 0").withColumn("days", remaining_days)
        return restricted.withColumn("start_day", F.zeroifnull(first_day("days")))

    unioned = filter_schedulable_rows(eligibility).unionByName(
        past_offers, allowMissingColumns=True
    )
    by_customer = split_by_skew(unioned.filter(HAS_PAIR_KEY), "customerid").colocate()
    ranked = rank_in_class(by_customer.map(restrict_to_remaining_days))
    solutions = ranked.map(lambda pairs: fit_to_best(pairs.filter("days > 0")))
    return assign_days_by_quota(
        ranked.join(past_peaks, "left"), solutions, "left"
    ).select(
        *PAIR_KEY,
        F.expr(
            "if(done IS NOT NULL, 'offered', if(days > 0, 'planned', 'missed')) AS status"
        ),
        day_name("nvl(done, day_id)").alias("day"),
        F.zeroifnull("fitness").alias("remaining_peak"),
        F.expr("greatest(fitness, busiest_visit, 0) AS fitness"),
    )
