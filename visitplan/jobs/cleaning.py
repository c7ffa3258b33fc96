"""Jobs that write a delivery's valid rows and quarantine the rest, in a single output version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitplan.operators.eligibility import HAS_PAIR_KEY
from visitplan.operators.quality import consolidate_duplicates, judge_rows
from visitplan.sources.tables import ELIGIBILITY_COLUMNS, SCHEMAS
from visitplan.sources.versions import VersionStore


class ReconciliationError(RuntimeError):
    """Raised when input and output row counts do not match. The version is not published."""


def validate_delivery(raw_df: DataFrame, output_path: str) -> DataFrame:
    """Write valid rows as typed columns, quarantine the rest, and return all with their verdict.

    The new version has ``outcome=sound`` and ``outcome=quarantined`` partitions, written in one
    pass. Quarantined rows keep their raw text in ``original``.
    """
    spark = raw_df.sparkSession
    classified_df = judge_rows(raw_df).withColumns(
        {
            "outcome": F.expr("if(verdict = 'ok', 'sound', 'quarantined')"),
            "original": F.expr("if(verdict = 'ok', NULL, original)"),
        }
    )
    with VersionStore(spark, output_path).write() as folder:
        classified_df.write.partitionBy("outcome").parquet(folder)
        results_df = _read_validation_results(spark, folder)
        output_count = results_df.count()
        input_count = raw_df.count()
        if output_count != input_count:
            raise ReconciliationError(
                f"{input_count} rows were delivered but {output_count} stored"
            )
    return results_df.select(*ELIGIBILITY_COLUMNS, "verdict")


def read_validated(
    spark: SparkSession, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the latest version's typed valid rows, and raw quarantined rows with their verdict."""
    results_df = _read_validation_results(
        spark, VersionStore(spark, output_path).latest()
    )
    valid_df = results_df.filter("outcome = 'sound'").select(*ELIGIBILITY_COLUMNS)
    return valid_df, results_df.filter("outcome = 'quarantined'").select(
        "original.*", "verdict"
    )


def _read_validation_results(spark: SparkSession, folder: str) -> DataFrame:
    typed_schema = SCHEMAS["eligibility"]
    raw_schema = SCHEMAS["eligibility_raw"]
    schema = (
        f"{typed_schema}, original struct<{raw_schema}>, verdict string, outcome string"
    )
    return spark.read.schema(schema).parquet(folder)


def store_consolidated(eligibility: DataFrame, output_path: str) -> DataFrame:
    """Write one row per pair to ``consolidated`` and the rows with a missing key to ``keyless``."""
    spark = eligibility.sparkSession
    consolidated_df = consolidate_duplicates(eligibility)
    with VersionStore(spark, output_path).write() as folder:
        consolidated_df.write.parquet(f"{folder}/consolidated")
        eligibility.filter(f"NOT ({HAS_PAIR_KEY})").write.parquet(f"{folder}/keyless")
    return spark.read.schema(consolidated_df.schema).parquet(f"{folder}/consolidated")
