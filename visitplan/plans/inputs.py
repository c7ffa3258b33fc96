"""Loaders for the preprocessed input tables shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from visitplan.operators.eligibility import filter_schedulable_rows
from visitplan.operators.fitness import filter_assigned_rows, with_day_id
from visitplan.sources.tables import load_table


def load_schedulable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the schedulable rows of the current eligibility table."""
    return filter_schedulable_rows(load_table(spark, data_dir, "eligibility"))


def load_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all existing schedule rows, adding ``day_id`` where the day is recognised."""
    return with_day_id(load_table(spark, data_dir, "incumbent_schedule"))


def load_assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the existing schedule rows that have a customer and a visit day."""
    return filter_assigned_rows(load_schedule(spark, data_dir))


def load_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candidate plan rows that have a customer and a visit day."""
    return filter_assigned_rows(load_table(spark, data_dir, "candidate_schedules"))
