"""ML queries. These have no reference SQL and are tested on held-out and synthetic data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from visitplan.learning import (
    acceptance,
    attention,
    day_weights,
    imputation,
    segments,
    tuned_schedule,
)
from visitplan.plans.inputs import load_assigned, load_plans, load_schedulable_rows
from visitplan.sources.tables import load_table, load_tables


def customer_day_segments(
    spark: SparkSession, data_dir: str, count: int = 8
) -> DataFrame:
    """Cluster customers by weekly availability."""
    return segments.segment_customers(load_schedulable_rows(spark, data_dir), count)


def learn_day_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit roulette selection weights to the existing schedule's day assignments."""
    return day_weights.learn_day_weights(
        load_assigned(spark, data_dir), load_schedulable_rows(spark, data_dir)
    )


def impute_missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict valid-day probabilities for missing flags and for held-out validation cells."""
    return imputation.impute_missing_flags(load_table(spark, data_dir, "eligibility"))


def offer_acceptance_model(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 4, 15)
) -> DataFrame:
    """Train on offers before ``train_before`` and predict acceptance probability for later ones."""
    offer_log, accounts = load_tables(spark, data_dir, "offer_log", "accounts")
    return acceptance.score_later_offers(offer_log, accounts, train_before)


def plan_expected_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of accepted offers per candidate plan from the fitted effects."""
    offer_log, accounts = load_tables(spark, data_dir, "offer_log", "accounts")
    return attention.estimate_acceptances(
        load_plans(spark, data_dir), offer_log, accounts
    )


def acceptance_tuned_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a valid schedule that increases the expected number of accepted offers."""
    tables = load_tables(spark, data_dir, "eligibility", "offer_log", "accounts")
    return tuned_schedule.build_acceptance_tuned_schedule(*tables)
