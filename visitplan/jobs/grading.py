"""Score and grade stored four-column schedules without rerunning the scheduler."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitplan.cluster.folders import Folder
from visitplan.operators.comparison import (
    grade_against,
    score_totals,
    reported_score_totals,
)
from visitplan.operators.fitness import (
    filter_assigned_rows,
    customer_fitness,
    with_day_id,
)
from visitplan.sources.delivery import MissingColumnError
from visitplan.sources.versions import VersionStore

_SCHEDULE_COLUMNS = ("customerid", "product", "day", "fitness")
_METRIC_COLUMNS = ("offers", "customers", "score", "true_score", "misstated")


def score_stored_schedules(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Compute score metrics over the union of the stored schedules.

    Each path is a scheduling job output or any Parquet table with the four columns. ``score`` is
    the mean reported fitness, ``true_score`` is the mean fitness recomputed from the rows, and
    ``misstated`` is the number of customers for which the two differ.
    """
    totals_df = reported_score_totals(_read_schedules(spark, paths))
    return totals_df.withColumn("score", F.try_divide("points", "statements")).select(
        *_METRIC_COLUMNS
    )


def grade_stored_schedules(
    spark: SparkSession, paths: Sequence[str], baseline: str | Fraction
) -> DataFrame:
    """Return the `score_stored_schedules` metrics, plus the gap to a baseline and its grade.

    The baseline is a score, or the path of a schedule with a ``day`` or ``day_name`` column.
    """
    if isinstance(baseline, str):
        schedule_df = _read_schedule(spark, baseline, ("customerid", "day"))
        baseline_df = score_totals(
            customer_fitness(filter_assigned_rows(with_day_id(schedule_df, "day")))
        )
    else:
        points, customers = (
            Fraction(baseline).limit_denominator(10**9).as_integer_ratio()
        )
        baseline_df = spark.range(1).withColumns(
            {"points": F.lit(points), "customers": F.lit(customers)}
        )
    graded_df = grade_against(
        reported_score_totals(_read_schedules(spark, paths)),
        baseline_df,
        per="statements",
    )
    return graded_df.select(*_METRIC_COLUMNS, "incumbent_score", "gap", "grade")


def _read_schedules(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (_read_schedule(spark, path, _SCHEDULE_COLUMNS) for path in paths),
    )


def _read_schedule(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    if not Folder(spark, path).count():
        raise FileNotFoundError(f"There is no schedule at {path}")
    store = VersionStore(spark, path)
    df = spark.read.parquet(store.latest() if store.listed() else path)
    df = df.toDF(*map(str.lower, df.columns))
    if "day" not in df.columns:
        df = df.withColumnRenamed("day_name", "day")
    if missing_cols := [column for column in columns if column not in df.columns]:
        raise MissingColumnError(
            f"The schedule at {path} lacks: {', '.join(missing_cols)}"
        )
    return df.select(*columns)
