"""Streaming ingestion of branch files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitplan.operators.eligibility import HAS_PAIR_KEY
from visitplan.sources.branch_files import parse_files
from visitplan.sources.stored import AppendTable
from visitplan.sources.tables import ELIGIBILITY_COLUMNS, SCHEMAS
from visitplan.streaming.job import StreamJob


class FileIntake(StreamJob):
    """Loads each incoming file's valid lines, quarantines the rest and records the counts in a ledger."""

    feed_table = "eligibility_files"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)

        def make_table(name: str, columns_ddl: str) -> AppendTable:
            return AppendTable(
                spark, f"{folder}/{name}", f"file_name string, {columns_ddl}"
            )

        self.loaded = make_table("loaded", SCHEMAS["eligibility_raw"])
        self.quarantined = make_table("quarantined", "line string")
        self.ledger = make_table("ledger", "loaded bigint, quarantined bigint")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("file_name", "csv_text")

    def absorb(self, batch: DataFrame, version: int) -> None:
        lines = parse_files(batch)
        is_valid = F.expr(f"well_formed AND {HAS_PAIR_KEY}")
        valid_lines = lines.filter(is_valid).select("file_name", *ELIGIBILITY_COLUMNS)
        loaded = self.loaded.append(valid_lines, version)
        quarantined = self.quarantined.append(
            lines.filter(~is_valid).select("file_name", "line"), version
        )

        # The ledger counts persisted rows and is written last, so any file it lists is fully ingested.
        counts = (
            batch.selectExpr("file_name", "0 AS loaded", "0 AS quarantined")
            .union(loaded.selectExpr("file_name", "1", "0"))
            .union(quarantined.selectExpr("file_name", "0", "1"))
        )
        totals = [F.sum(name).alias(name) for name in ("loaded", "quarantined")]
        self.ledger.append(counts.groupBy("file_name").agg(*totals), version)

    def result(self) -> DataFrame:
        return self.ledger.read()
