"""Estimation of roulette-wheel weights from another system's day assignments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitplan.cluster.skew import alias_columns
from visitplan.functions.estimates import fit_max_likelihood_weights
from visitplan.operators.eligibility import HAS_PAIR_KEY, PAIR_KEY
from visitplan.operators.fitness import LOAD_COLUMNS, day_load_aggregates


def learn_day_weights(assigned: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Fit six day weights to a schedule's assignments by maximum likelihood.

    An assignment's probability is its day's weight divided by the total weight of the pair's valid
    days. The likelihood depends only on the assignment counts per day and per each of 63 day masks.
    """
    combined = eligibility.unionByName(assigned, allowMissingColumns=True).filter(
        HAS_PAIR_KEY
    )
    pairs = combined.groupBy(*PAIR_KEY).agg(
        F.bit_or("days").alias("days"), *alias_columns(day_load_aggregates())
    )
    valid_loads = {
        load: F.expr(f"sum({load} * getbit(days, {bit}))")
        for bit, load in enumerate(LOAD_COLUMNS)
    }
    by_mask = (
        pairs.filter("bit_count(days) > 1")
        .groupBy("days")
        .agg(*alias_columns(valid_loads))
    )
    counts = by_mask.agg(
        F.array(*(F.zeroifnull(F.sum(load)) for load in LOAD_COLUMNS)).alias("picks"),
        F.expr(
            f"collect_list(struct(days, {' + '.join(LOAD_COLUMNS)} AS picks)) AS choices"
        ),
    )
    fitted = counts.withColumn(
        "weights", fit_max_likelihood_weights("picks", "choices")
    )
    return fitted.selectExpr(
        "inline(arrays_zip(sequence(1, 6), picks, weights)) AS (day_id, picks, weight)"
    )
