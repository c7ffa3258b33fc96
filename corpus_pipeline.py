"""Build a filtered, deduplicated, decontaminated, mixed and sharded corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns, regardless of their names. The first stage drops null
and empty texts, and the second drops duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from visitplan.cluster.scratch import create_scratch_folder, scratch_scope
from visitplan.llm.columns import pack_row
from visitplan.llm.decontamination import drop_contaminated
from visitplan.llm.mixing import assign_cyclic_weights, mix_documents
from visitplan.llm.near_duplicates import drop_near_duplicates
from visitplan.llm.quality import fit_log_ratios, score_quality
from visitplan.llm.sharding import assign_shards, write_shards
from visitplan.llm.tables import load, load_trusted_documents
from visitplan.session import get_spark_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those labelled high quality.

    Null and empty texts count as short. Long texts are scored in full, and duplicate rows get the
    same result. Without high-quality labels, only the length and repetition filters apply.
    """
    log_ratios = fit_log_ratios(load_trusted_documents(spark, sf_dir), docs)
    scored_df = score_quality(docs.select(pack_row(), "text"), log_ratios)
    return scored_df.filter("kept").select("row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of exact and near duplicates.

    Texts are compared in full, and null and empty texts form one cluster. Null IDs sort last, ties
    are broken by row hash, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage anywhere in their text.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows get the same
    result; different texts with the same ID or a null ID are checked independently.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match cyclic source weights (1, 2, 3, 1, ...).

    Texts are never truncated, and null or empty texts are included once. The null source sorts
    last, and duplicate rows are treated as separate documents.
    """
    return mix_documents(docs, assign_cyclic_weights(docs))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` (one of eight) and a ``slot`` within that shard.

    Duplicate rows and rows with nulls are included. Existing ``row_number``, ``shard`` and
    ``slot`` columns are overwritten.
    """
    return assign_shards(docs, shards=8)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = load(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline and write one folder of Parquet files per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    write_shards(run(get_spark_session(), args.data), args.output)


if __name__ == "__main__":
    main()
