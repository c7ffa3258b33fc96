"""Loaders for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitplan.llm.joins import SideTable
from visitplan.sources.tables import table_path


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def load_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents with a ``quality`` label of 1."""
    trusted_ids = (
        load(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    docs = load(spark, data_dir, "documents").select("doc_id", "text").dropna()
    return SideTable(trusted_ids).attach(docs, "doc_id", "left_semi")
